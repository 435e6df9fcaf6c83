"""Tables kept up to date load by load: sales with checked keys, and a summary of sales.

Rows of the raw tables arrive in loads, divided and ordered in any way; a sale may come before its
store, product or time. Every load is one committed snapshot, known by its name: a load that stops
leaves nothing behind that readers see, and one that is run again after its commit changes nothing.
One load runs at a time. Earlier rows are read in their narrowest form, never loaded again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.keys import canonical_uuid, uuid_bytes
from tillroll.operators.constraints import not_among, union_all
from tillroll.plans import load
from tillroll.plans.star import INCREMENTAL_ORDERS, orders_with_level
from tillroll.plans.tables import Arrivals
from tillroll.schemas import MONEY_TOTAL, RAW_DATE_RECORDS, RAW_STORE_RESPONSES
from tillroll.session import scratch_path
from tillroll.sources.rest import latest_usable_calls
from tillroll.sources.warehouse import Warehouse


def _current(wh: Warehouse, name: str, schema: T.StructType) -> DataFrame:
    found = wh.table(name)
    return wh.spark.createDataFrame([], schema) if found is None else found


# -- sales with checked keys ------------------------------------------------------------------

# In the order in which missing keys are listed.
FACT_KEYS = ("date_uuid", "user_uuid", "card_number", "store_code", "product_code")

KNOWN_KEYS = T.StructType([T.StructField(n, T.StringType()) for n in ("key_name", "key_value")])
STORE_CODES = T.StructType([T.StructField("store_code", T.StringType())])
HELD = T.StructType([*INCREMENTAL_ORDERS.fields, T.StructField("missing_keys", T.StringType())])


def _key_bytes(key_name: Column, value: Column) -> Column:
    """Key values as bytes, which are shorter to send: most of a sale is its keys."""
    return F.when(key_name.endswith("_uuid"), uuid_bytes(value)).otherwise(value.cast("binary"))


def _key_text(key: str) -> Column:
    return canonical_uuid(F.hex(key)) if key.endswith("_uuid") else F.col(key).cast("string")


def _written(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` worked out once, for several readers."""
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def accepted_sales(wh: Warehouse) -> DataFrame:
    """Sales whose keys are all known, NULL keys aside, with their ``level_0``.

    When a store code disappears, its earlier sales stop counting here from that load on.
    """
    recalled = wh.batches("recalled_stores", STORE_CODES).groupBy("store_code").agg(F.max("_snapshot").alias("_recalled"))
    sales = wh.batches("accepted", INCREMENTAL_ORDERS).join(recalled, "store_code", "left")
    return sales.where("_recalled IS NULL OR _snapshot >= _recalled").select(*INCREMENTAL_ORDERS.names)


def held_sales(wh: Warehouse) -> DataFrame:
    """Sales kept aside, with the names of their unknown keys."""
    return _current(wh, "held", HELD)


def checked_sales(wh: Warehouse) -> DataFrame:
    """Every sale so far: accepted, or the unknown keys for which it is held."""
    return union_all([accepted_sales(wh).select("level_0", F.lit(True).alias("accepted"), F.lit(None).cast("string").alias("missing_keys")),
                      held_sales(wh).select("level_0", F.lit(False).alias("accepted"), "missing_keys")])


def load_checked_sales(spark: SparkSession, arrived: dict[str, DataFrame], root: str, load_name: str) -> Warehouse:
    """Add one load of any of the six raw tables to the warehouse at ``root``.

    Only new sales, held sales and sales of stores that disappeared are checked. Keys of users,
    cards, products and times only ever increase, so each load adds its own to those known. A
    store's newer answer can change its code, so the newest answer of each store is kept and the
    codes are worked out again. Of a held sale, only missing keys and the store code are looked up.
    """
    wh = Warehouse(spark, root)
    if wh.holds_load(load_name):
        return wh
    t = Arrivals(spark, arrived)
    calls = union_all([_current(wh, "store_calls", RAW_STORE_RESPONSES), t.raw("store_responses")])
    snapshot = wh.stage({"store_calls": latest_usable_calls(calls)})

    def stage(name: str, df: DataFrame) -> DataFrame:
        wh.stage({name: df}, snapshot=snapshot)
        return wh.staged(snapshot, name)

    codes = stage("store_codes", load.load_stores(wh.staged(snapshot, "store_calls"))
                  .select("store_code").where("store_code IS NOT NULL").distinct())
    gone = stage("recalled_stores", _current(wh, "store_codes", STORE_CODES).join(codes, "store_code", "left_anti"))
    new_keys = stage("known_keys", union_all([
        df.select(F.lit(key).alias("key_name"), F.col(key).alias("key_value")).where("key_value IS NOT NULL")
        for key, df in (("date_uuid", t.date_times), ("user_uuid", t.users), ("card_number", t.card_rows),
                        ("product_code", t.products))]))

    unchecked = [orders_with_level(t.raw("order_rows")).withColumn("_doubtful", F.lit(",".join(FACT_KEYS))),
                 held_sales(wh).withColumnRenamed("missing_keys", "_doubtful")]
    if not gone.isEmpty():
        recalled = accepted_sales(wh).join(gone, "store_code", "left_semi")
        unchecked.append(recalled.withColumn("_doubtful", F.lit("store_code")))
    sales = union_all(unchecked).withColumns({k: _key_bytes(F.lit(k), F.col(k)) for k in FACT_KEYS})
    doubtful = lambda k: F.lit(k == "store_code") | (F.find_in_set(F.lit(k), "_doubtful") > 0)
    keys = F.array(*[F.struct(F.lit(k).alias("key_name"), F.when(doubtful(k), F.col(k)).alias("key_value")) for k in FACT_KEYS])
    wanted = sales.select(F.inline(keys)).where("key_value IS NOT NULL").distinct()
    known = union_all([wh.batches("known_keys", KNOWN_KEYS).drop("_snapshot"), new_keys,
                       codes.select(F.lit("store_code").alias("key_name"), F.col("store_code").alias("key_value"))])
    known = known.withColumn("key_value", _key_bytes(F.col("key_name"), F.col("key_value")))
    missing = _written(not_among(wanted, known, KNOWN_KEYS.names), "missing-keys")
    sales = sales.drop("_doubtful")
    for key in FACT_KEYS:
        of_key = missing.where(F.col("key_name") == key)
        sales = sales.join(of_key.select(F.col("key_value").alias(key), F.lit(True).alias(f"_no_{key}")), key, "left")
    names = F.concat_ws(",", *[F.when(F.col(f"_no_{k}"), F.lit(k)) for k in FACT_KEYS])
    sales = sales.select("level_0", *FACT_KEYS, "product_quantity", F.nullif(names, F.lit("")).alias("missing_keys"))
    sales = _written(sales, "sales-with-missing-keys").withColumns({k: _key_text(k) for k in FACT_KEYS})
    stage("accepted", sales.where("missing_keys IS NULL").select(*INCREMENTAL_ORDERS.names))
    stage("held", sales.where("missing_keys IS NOT NULL").select(*HELD.names))
    wh.commit(snapshot, ["store_calls", "store_codes", "recalled_stores", "known_keys", "accepted", "held"],
              load_name=load_name)
    return wh


# -- summary of sales per month and store -----------------------------------------------------

GROUP = ("year", "month", "store_code")

# Terms count what went into a sum: a sum from which all terms were taken back is NULL, not 0.
MEASURES = {"sales": T.LongType(), "units": T.LongType(), "unit_terms": T.LongType(),
            "revenue": MONEY_TOTAL, "revenue_terms": T.LongType()}
MEASURE_FIELDS = [T.StructField(n, kind) for n, kind in MEASURES.items()]
SUMMARY = T.StructType([T.StructField(n, T.StringType()) for n in GROUP] + MEASURE_FIELDS)
MEASURED_SALES = T.StructType([T.StructField(n, T.StringType()) for n in ("date_uuid", "store_code")] + MEASURE_FIELDS)
SALE_MONTHS = T.StructType([T.StructField(n, T.StringType()) for n in ("date_uuid", "year", "month")])


def _measured(t: Arrivals) -> DataFrame:
    """What each sale adds to its group; a product code in several rows counts once for each."""
    prices = t.products.groupBy("product_code").agg(
        F.count(F.lit(1)).alias("_matches"), F.count("product_price").alias("_priced"), F.sum("product_price").alias("_price"))
    units, matches = F.col("product_quantity"), F.coalesce("_matches", F.lit(1))
    values = {"sales": matches, "units": units * matches, "unit_terms": F.when(units.isNotNull(), matches).otherwise(0),
              "revenue": units.cast("decimal(5,0)") * F.col("_price"),
              "revenue_terms": F.when(units.isNotNull(), F.coalesce("_priced", F.lit(0))).otherwise(0)}
    return t.orders.join(prices, "product_code", "left").select(
        "date_uuid", "store_code", *[v.cast(MEASURES[n]).alias(n) for n, v in values.items()])


def update_sales_summary(spark: SparkSession, arrived: dict[str, DataFrame], root: str, load_name: str) -> Warehouse:
    """Add one load of ``order_rows`` and ``date_records`` to the summary at ``root``.

    ``product_rows`` comes whole with every load and doesn't change between them. New sales are
    added under the months known for them. New time records meet the earlier sales that name them:
    these are added under the new month and, if it is their first, taken from the group without one.
    """
    wh = Warehouse(spark, root)
    if wh.holds_load(load_name):
        return wh
    t = Arrivals(spark, arrived)
    records = not_among(t.raw("date_records").dropna("any").distinct(), wh.batches("date_records", RAW_DATE_RECORDS),
                        RAW_DATE_RECORDS.names)
    snapshot = wh.stage({"date_records": records, "measured_sales": _measured(t)})
    months = load.load_date_times(wh.staged(snapshot, "date_records")).select(*SALE_MONTHS.names)
    wh.stage({"sale_months": months.where("date_uuid IS NOT NULL")}, snapshot=snapshot)
    sales, months = (wh.staged(snapshot, n) for n in ("measured_sales", "sale_months"))
    earlier = wh.batches("sale_months", SALE_MONTHS).drop("_snapshot")

    known = union_all([earlier.join(sales.select("date_uuid").distinct(), "date_uuid", "left_semi"), months])
    added = sales.join(known, "date_uuid", "left")
    first = not_among(months.select("date_uuid").distinct(), earlier, ["date_uuid"])
    moves = union_all([months.withColumn("_sign", F.lit(1)), first.withColumn("_sign", F.lit(-1))])
    moved = wh.batches("measured_sales", MEASURED_SALES).join(moves, "date_uuid").withColumns(
        {n: (F.col(n) * F.col("_sign")).cast(kind) for n, kind in MEASURES.items()})

    parts = [df.select(*SUMMARY.names) for df in (_current(wh, "summary", SUMMARY), added, moved)]
    summary = union_all(parts).groupBy(*GROUP).agg(*[F.sum(n).cast(kind).alias(n) for n, kind in MEASURES.items()])
    wh.stage({"summary": summary.where("sales > 0")}, snapshot=snapshot)
    wh.commit(snapshot, ["date_records", "measured_sales", "sale_months", "summary"], load_name=load_name)
    return wh


def sales_summary(wh: Warehouse) -> DataFrame:
    """Sales, units and revenue per year, month and store code, as of the last load."""
    return _current(wh, "summary", SUMMARY).select(
        *GROUP, F.col("sales").alias("number_of_sales"), F.when(F.col("unit_terms") > 0, F.col("units")).alias("units"),
        F.when(F.col("revenue_terms") > 0, F.col("revenue")).alias("revenue"))


def top_year_months(wh: Warehouse, k: int = 10) -> DataFrame:
    """The ``k`` year-month pairs with most revenue, from the summary alone."""
    months = sales_summary(wh).groupBy("year", "month").agg(F.sum("revenue").cast(MONEY_TOTAL).alias("total_sales"))
    return months.select("total_sales", "year", "month").orderBy(
        F.desc_nulls_first("total_sales"), F.asc_nulls_last("year"), F.asc_nulls_last("month")).limit(k)
