"""Star-schema jobs: per-table loads with writes, type and key checks, publishing, incremental
loads and merges.

Checks report violations as tables instead of failing, so a data team can see every bad key at
once. Publishing follows write-audit-publish: tables are staged, checked from the staged copy
(reading only the key and flag columns), and committed only when the checks pass.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.operators.constraints import (foreign_key_violations, primary_key_violations,
                                            union_all)
from tillroll.operators.ordering import dense_row_index, previous_value
from tillroll.plans import load
from tillroll.plans.reports import SALE_TIME, with_sale_time
from tillroll.plans.tables import Retail, as_retail
from tillroll.schemas import DIMENSION_KEYS, ORDERS, STAR_SCHEMAS, STORES
from tillroll.session import checkpoint_root, scratch_path
from tillroll.sources.documents import read_documents
from tillroll.sources.paged import parse_card_pages as parse_pages
from tillroll.sources.rest import fetch_store_records as fetch_records
from tillroll.sources.rest import parse_store_body
from tillroll.sources.warehouse import AppendLog, Warehouse

# Published name of each star table.
WAREHOUSE_NAMES = {
    "orders": "orders_table",
    "users": "dim_users",
    "cards": "dim_card_details",
    "stores": "dim_store_details",
    "products": "dim_products",
    "date_times": "dim_date_times",
}

# Nearly every sale has a time record of its own: dealt alike, both tables meet without a shuffle.
BUCKET_KEY = "date_uuid"

TABLE_ORDER = ("orders", "users", "cards", "stores", "products", "date_times")


def default_root(spark: SparkSession, name: str) -> str:
    return f"{checkpoint_root(spark)}/tillroll/{name}"


def source_root(spark: SparkSession, name: str, t: Retail) -> str:
    """Default target of a stateful job for one source folder: reruns on the same source find
    their earlier state, and different sources never share it."""
    tag = hashlib.sha1(t.source_dir.encode("utf-8")).hexdigest()[:16]
    return default_root(spark, f"{name}/{tag}")


def flagged_tables(t: Retail) -> dict[str, DataFrame]:
    """The six load outputs with their ``_failed_<column>`` conversion flags."""
    return {
        "orders": load.orders_with_flags(t.raw("order_rows")),
        "users": load.users_with_flags(t.raw("user_rows")),
        "cards": load.cards_with_flags(t.raw("card_pages")),
        "stores": load.stores_with_flags(t.raw("store_responses")),
        "products": load.products_with_flags(t.raw("product_rows")),
        "date_times": load.date_times_with_flags(t.raw("date_records")),
    }


# -- single-table jobs ----------------------------------------------------------------------

def _published(spark: SparkSession, source, name: str, target: str | None) -> DataFrame:
    """Publish one loaded table under ``target`` (by default a folder of the source's own) and read
    that version: later loads add versions and leave it alone."""
    t = as_retail(spark, source)
    wh = Warehouse(spark, target or source_root(spark, f"tables/{name}", t))
    snapshot = wh.stage({name: getattr(t, name)})
    wh.commit(snapshot, [name])
    return wh.staged(snapshot, name)


def load_orders_job(spark: SparkSession, source, target: str | None = None) -> DataFrame:
    """Load the sales fact and publish it in place of any earlier version."""
    return _published(spark, source, "orders", target)


def load_users_job(spark: SparkSession, source, target: str | None = None) -> DataFrame:
    """Load the users dimension and publish it in place of any earlier version."""
    return _published(spark, source, "users", target)


def load_cards_job(spark: SparkSession, source, target: str | None = None) -> DataFrame:
    """Load the cards dimension from the document pages and publish it."""
    return _published(spark, source, "cards", target)


def load_stores_job(spark: SparkSession, source, target: str | None = None) -> DataFrame:
    """Load the stores dimension from the API call log and publish it."""
    return _published(spark, source, "stores", target)


def load_products_job(spark: SparkSession, source, target: str | None = None) -> DataFrame:
    """Load the products dimension and publish it."""
    return _published(spark, source, "products", target)


def load_date_times_job(spark: SparkSession, source, target: str | None = None) -> DataFrame:
    """Load the date-times dimension and publish it."""
    return _published(spark, source, "date_times", target)


def parse_card_pages(spark: SparkSession, source) -> DataFrame:
    """Raw card lines of every page of every card document."""
    return parse_pages(as_retail(spark, source).raw("card_pages"))


def fetch_store_records(spark: SparkSession, source) -> DataFrame:
    """One store record per store id, from its latest usable API call."""
    return fetch_records(as_retail(spark, source).raw("store_responses"))


def arrival_row_index(spark: SparkSession, source, partitions: int | None = None) -> DataFrame:
    """Raw sales numbered 0..n-1 in arrival (``level_0``) order."""
    raw = as_retail(spark, source).raw("order_rows").select("level_0")
    return dense_row_index(raw, ["level_0"], "row_index", partitions)


def previous_sale_time(spark: SparkSession, source,
                       partitions: int | None = None) -> DataFrame:
    """Every sale time beside the sale time just before it over the whole table."""
    dt = with_sale_time(as_retail(spark, source).date_times).where(F.col(SALE_TIME).isNotNull())
    keys = [SALE_TIME, "date_uuid", "timestamp", "month", "year", "day", "time_period"]
    out = previous_value(dt.select(*keys), keys, SALE_TIME, "previous_time", partitions)
    return out.select("date_uuid", SALE_TIME, "previous_time")


# -- key checks -----------------------------------------------------------------------------

def _primary_key_report(tables: dict[str, DataFrame]) -> DataFrame:
    return union_all([primary_key_violations(tables[name].select(key), key, name)
                      for name, key in DIMENSION_KEYS.items()])


def _foreign_key_report(tables: dict[str, DataFrame]) -> DataFrame:
    fact = tables["orders"]
    return union_all([foreign_key_violations(fact.select(key), key, tables[name].select(key), key)
                      for name, key in DIMENSION_KEYS.items()])


def check_primary_keys(spark: SparkSession, source) -> DataFrame:
    """Dimension keys that are repeated or NULL, per table."""
    t = as_retail(spark, source)
    return _primary_key_report({"users": t.users, "cards": t.card_rows, "stores": t.stores,
                                "products": t.products, "date_times": t.date_times})


def check_foreign_keys(spark: SparkSession, source) -> DataFrame:
    """Non-NULL fact key values that match no dimension row, with the fact rows affected."""
    t = as_retail(spark, source)
    return _foreign_key_report({"orders": t.orders, "users": t.users, "cards": t.card_rows,
                                "stores": t.stores, "products": t.products,
                                "date_times": t.date_times})


def orphan_fact_keys(spark: SparkSession, source) -> DataFrame:
    """Distinct product and store codes of sales with no product or store row, NULL included."""
    t = as_retail(spark, source)
    out = []
    for key, dim in (("product_code", t.products), ("store_code", t.stores)):
        codes = t.orders.select(key).distinct()
        known = dim.select(key).where(F.col(key).isNotNull()).distinct()
        out.append(codes.join(known, key, "left_anti").select(
            F.lit(key).alias("key_name"), F.col(key).alias("key_value")))
    return union_all(out)


# -- typing report and the full load ---------------------------------------------------------

def failed_cast_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and output column, rows whose value failed its type conversion."""
    parts = []
    for name in TABLE_ORDER:
        df = tables[name]
        cols = [f.name for f in STAR_SCHEMAS[name].fields]
        flags = set(load.flag_columns(df))
        sums = [F.sum(F.col(load.FLAG + c).cast("bigint")).alias(c) if load.FLAG + c in flags
                else F.lit(0).cast("bigint").alias(c) for c in cols]
        agg = df.agg(*sums)
        stack = ", ".join(f"'{c}', coalesce(`{c}`, 0L)" for c in cols)
        parts.append(agg.selectExpr(
            f"'{name}' AS table_name",
            f"stack({len(cols)}, {stack}) AS (column_name, failed_casts)"))
    return union_all(parts)


def conform_star(spark: SparkSession, source, target: str | None = None) -> DataFrame:
    """Publish the six typed tables under ``target`` (by default a folder of the source's own) and
    count, per column, values that failed their conversion."""
    t = as_retail(spark, source)
    wh = Warehouse(spark, target or source_root(spark, "typed_tables", t))
    snapshot = wh.stage(flagged_tables(t))
    wh.commit(snapshot, list(TABLE_ORDER))
    return failed_cast_counts({name: wh.staged(snapshot, name) for name in TABLE_ORDER})


def etl_star(spark: SparkSession, source, warehouse: str | None = None,
             strict: bool = True) -> DataFrame:
    """Extract, clean, type and check all six tables; publish them together only if clean.

    Tables are staged under a new snapshot, then casts and keys are checked from the staged
    copy. In strict mode any failed cast or key violation leaves the published tables as they
    were and the staged copy is deleted; otherwise the snapshot is committed. A run stopped before its commit leaves no trace
    readers can see, so rerunning ends in the same state as a single run.
    """
    t = as_retail(spark, source)
    wh = Warehouse(spark, warehouse or source_root(spark, "warehouse", t))
    snapshot = wh.stage(flagged_tables(t), buckets=dict.fromkeys(("orders", "date_times"), BUCKET_KEY))
    staged = {n: wh.staged(snapshot, n) for n in TABLE_ORDER}
    failed = failed_cast_counts(staged).groupBy("table_name").agg(
        F.sum("failed_casts").cast("bigint").alias("failed_casts"))
    keys = union_all([
        _primary_key_report(staged).groupBy("table_name").agg(
            F.count(F.lit(1)).alias("key_violations")),
        _foreign_key_report(staged).agg(F.count(F.lit(1)).alias("key_violations"))
        .select(F.lit("orders").alias("table_name"), "key_violations"),
    ])
    counts = union_all([staged[n].agg(F.count(F.lit(1)).alias("row_count"))
                        .select(F.lit(n).alias("table_name"), "row_count") for n in TABLE_ORDER])
    summary = (counts.join(failed, "table_name", "left").join(keys, "table_name", "left")
               .fillna(0, subset=["failed_casts", "key_violations"])
               .select("table_name", "row_count", "failed_casts",
                       F.col("key_violations").cast("bigint"))).collect()
    clean = all(r["failed_casts"] == 0 and r["key_violations"] == 0 for r in summary)
    publish = clean or not strict
    if publish:
        wh.commit(snapshot, list(TABLE_ORDER))
    else:
        wh.discard(snapshot)
    rows = [(r["table_name"], r["row_count"], r["failed_casts"], r["key_violations"], publish)
            for r in summary]
    return spark.createDataFrame(
        rows, "table_name string, row_count bigint, failed_casts bigint, "
              "key_violations bigint, published boolean")


def publish_warehouse(spark: SparkSession, source, warehouse: str | None = None) -> DataFrame:
    """Replace the six warehouse tables with the loaded star; returns rows written per table."""
    t = as_retail(spark, source)
    tables = {WAREHOUSE_NAMES["orders"]: t.orders, WAREHOUSE_NAMES["users"]: t.users,
              WAREHOUSE_NAMES["cards"]: t.cards, WAREHOUSE_NAMES["stores"]: t.stores,
              WAREHOUSE_NAMES["products"]: t.products,
              WAREHOUSE_NAMES["date_times"]: t.date_times}
    wh = Warehouse(spark, warehouse or source_root(spark, "warehouse_tables", t))
    buckets = {WAREHOUSE_NAMES[name]: BUCKET_KEY for name in ("orders", "date_times")}
    return wh.publish(tables, buckets).select("table_name", "rows_written")


# -- incremental load and merge ---------------------------------------------------------------

INCREMENTAL_ORDERS = T.StructType([T.StructField("level_0", T.LongType())] + list(ORDERS.fields))


def orders_with_level(order_rows: DataFrame) -> DataFrame:
    """``load_orders`` output with the source row label ``level_0`` kept in front."""
    return load.without_flags(load.orders_with_flags(order_rows, keep=("level_0",)),
                              INCREMENTAL_ORDERS)


def load_new_orders(spark: SparkSession, order_rows: DataFrame, target: str) -> int:
    """Append sales whose ``level_0`` is above the highest already loaded; returns rows added.

    Each run is one committed batch, so a stopped run adds nothing and the next run loads the
    rest exactly once.
    """
    log = AppendLog(spark, target, "orders")
    top = log.max_key()
    new = order_rows if top is None else order_rows.where(F.col("level_0") > F.lit(top))
    return log.append(orders_with_level(new), "level_0")


def incremental_orders_load(spark: SparkSession, source, target: str | None = None,
                            runs: int = 2) -> DataFrame:
    """Run the incremental sales load ``runs`` times and return the loaded fact with level_0."""
    t = as_retail(spark, source)
    target = target or source_root(spark, "incremental_orders", t)
    for _ in range(runs):
        load_new_orders(spark, t.raw("order_rows"), target)
    return AppendLog(spark, target, "orders").read(INCREMENTAL_ORDERS)


def merge_store_responses(spark: SparkSession, responses: DataFrame, target: str) -> DataFrame:
    """Merge usable store API calls into the stores table by store code, newest call winning.

    The merge is one aggregation over the current table and the new records, written as a new
    version of the table; rerunning with the same calls produces the same table.
    """
    calls = parse_store_body(responses).where(F.col("usable"))
    records = load.stores_with_flags_from_records(calls, merge_copies=False)
    records = records.where(F.col("store_code").isNotNull()).select(
        "fetched_at", *[f.name for f in STORES.fields])
    wh = Warehouse(spark, target)
    current = wh.table("stores")
    merged = records if current is None else current.unionByName(records)
    row = F.struct(*[c for c in merged.columns if c != "store_code"])
    latest = merged.groupBy("store_code").agg(
        F.max_by(row, F.struct("fetched_at", "store_number")).alias("_r"))
    out = latest.select("store_code", "_r.*")
    wh.publish({"stores": out})
    return wh.table("stores")


def upsert_store_details(spark: SparkSession, source, target: str | None = None) -> DataFrame:
    """Merge the store API call log into the stores table keyed by store code."""
    t = as_retail(spark, source)
    out = merge_store_responses(spark, t.raw("store_responses"),
                                target or source_root(spark, "upserted_stores", t))
    return out.select("store_code", "store_number", "address", "longitude", "locality",
                      "staff_numbers", "opening_date", "store_type", "latitude",
                      "country_code", "continent")


def cards_from_documents(spark: SparkSession, path: str, decode: Callable[[bytes], Iterable[tuple[int, str]]],
                         name: Column | None = None, target: str | None = None) -> DataFrame:
    """Read the card pages of all document files at ``path`` and publish the cards on them.

    Returns every page, and a row with ``readable`` false for each file that ``decode`` can't read.
    """
    stored = scratch_path(spark, "card-documents")
    read_documents(spark, path, decode, name).write.parquet(stored)
    pages = spark.read.parquet(stored)
    cards = load.load_cards(pages.where("readable").drop("readable"))
    Warehouse(spark, target or default_root(spark, "document_cards")).publish({"cards": cards})
    return pages
