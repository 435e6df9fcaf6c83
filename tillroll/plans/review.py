"""What cleaning removed, and why.

Every raw row a load job drops is tagged with the first cleaning rule that removes it, and the
tagged rows are written aside for review. Copies removed by de-duplication are kept aside in
aggregated form (one row per distinct record with the number of extra copies), so a record
copied millions of times stays one row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions import ALLOWED_COUNTRIES, is_ascii_digits, replace_text, strip_pound
from tillroll.plans import load
from tillroll.plans.star import source_root
from tillroll.plans.tables import Retail, as_retail
from tillroll.schemas import STORE_BODY_TEXT_FIELDS, USERS
from tillroll.sources.paged import CARD_FIELDS, parse_card_pages
from tillroll.sources.rest import parse_store_body
from tillroll.sources.warehouse import new_snapshot_id


def _first_rule(rules: list[tuple[str, Column]]) -> Column:
    """Name of the first rule whose condition holds (a NULL condition counts as not holding)."""
    out = None
    for name, cond in rules:
        c = F.coalesce(cond, F.lit(False))
        out = F.when(c, F.lit(name)) if out is None else out.when(c, F.lit(name))
    return out


def _copies(df: DataFrame, cols: list[str]) -> DataFrame:
    """Distinct records that occur more than once, with the number of extra copies."""
    return (df.groupBy(*cols).agg((F.count(F.lit(1)) - 1).alias("extra_copies"))
            .where(F.col("extra_copies") > 0))


def _tagged(t: Retail) -> dict[str, tuple[DataFrame, DataFrame | None]]:
    """Per table: raw rows tagged with the rule that drops them, and removed copies."""
    out: dict[str, tuple[DataFrame, DataFrame | None]] = {}

    users = t.raw("user_rows")
    cols = [f.name for f in USERS.fields]
    passed = users.where(F.coalesce(load.user_row_kept(F.col("country_code"),
                                                       F.col("user_uuid")), F.lit(False)))
    filtered = users.join(passed.select("index"), "index", "left_anti").withColumn(
        "rule", F.lit("country_or_uuid_length"))
    typed = passed.select("index", *load.user_columns())
    incomplete = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])
    missing = (typed.where(incomplete).select("index").join(users, "index")
               .withColumn("rule", F.lit("missing_value")))
    out["users"] = (filtered.unionByName(missing),
                    _copies(typed.where(~incomplete), cols))

    lines = parse_card_pages(t.raw("card_pages"))
    bad_lines = lines.where(~F.col("well_formed")).withColumn("rule", F.lit("malformed_line"))
    good = load.card_lines(t.raw("card_pages"), numbered=False)
    firsts = good.groupBy(*CARD_FIELDS).agg(F.min("index").alias("index"))
    number = replace_text(F.col("card_number"), "?", "")
    rule = _first_rule([
        ("placeholder_or_missing_cell", (F.col("card_number") == "NULL")
         | reduce(lambda a, b: a | b, [F.col(c).isNull() for c in CARD_FIELDS])),
        ("number_not_digits", ~is_ascii_digits(number)),
    ])
    card_drops = firsts.withColumn("rule", rule).where(F.col("rule").isNotNull())
    out["cards"] = (bad_lines.select("doc_name", "page_number", "line_number", "rule")
                    .unionByName(card_drops, allowMissingColumns=True),
                    _copies(good, list(CARD_FIELDS)))

    calls = parse_store_body(t.raw("store_responses"))
    latest = calls.where(F.col("usable")).groupBy("store_number").agg(
        F.max("fetched_at").alias("_keep"))
    unused = (calls.join(latest, "store_number", "left")
              .where(F.col("_keep").isNull() | (F.col("fetched_at") != F.col("_keep")))
              .drop("_keep").withColumn("rule", F.lit("unusable_or_superseded_call")))
    records = calls.join(latest, "store_number").where(F.col("fetched_at") == F.col("_keep"))
    merged = records.groupBy(*STORE_BODY_TEXT_FIELDS).agg(F.min("store_number").alias("store_number"))
    wrong_country = merged.where(~F.coalesce(F.col("country_code").isin(list(ALLOWED_COUNTRIES)),
                                             F.lit(False))).withColumn(
        "rule", F.lit("country_not_allowed"))
    out["stores"] = (unused.select("store_number", "fetched_at", "rule").unionByName(
        wrong_country.select("store_number", "rule"), allowMissingColumns=True),
        _copies(records, list(STORE_BODY_TEXT_FIELDS)))

    products = t.raw("product_rows")
    price = strip_pound(F.col("product_price"))
    out["products"] = (products.withColumn("rule", _first_rule([
        ("price_missing_or_has_letters", price.isNull() | price.rlike("[A-Za-z]"))]))
        .where(F.col("rule").isNotNull()), None)

    dates = t.raw("date_records")
    rule = _first_rule([
        ("month_not_numeric", ~is_ascii_digits(F.col("month")) | F.col("month").isNull()),
        ("missing_value", reduce(lambda a, b: a | b, [F.col(c).isNull() for c in dates.columns])),
    ])
    tagged = dates.withColumn("rule", rule)
    out["date_times"] = (tagged.where(F.col("rule").isNotNull()),
                         _copies(tagged.where(F.col("rule").isNull()).drop("rule"), dates.columns))
    out["orders"] = (t.raw("order_rows").where(F.lit(False)).withColumn("rule", F.lit("none")),
                     None)
    return out


def cleaning_drop_counts(spark: SparkSession, source, review_dir: str | None = None) -> DataFrame:
    """Rows each load job removed, per table and rule, with the removed rows written aside.

    Each run writes to a folder of its own, ``review_dir/<run>``: removed rows to
    ``<table>/rows/rule=<rule>``, removed copies to ``<table>/copies``. Returns ``table_name``, ``rule`` and ``dropped_rows``.
    """
    t = as_retail(spark, source)
    root = f"{review_dir or source_root(spark, 'cleaning_review', t)}/{new_snapshot_id()}"
    counts = []
    for name, (dropped, copies) in _tagged(t).items():
        path = f"{root}/{name}"
        dropped.write.partitionBy("rule").parquet(f"{path}/rows")
        counts.append(spark.read.schema(dropped.schema).parquet(f"{path}/rows").groupBy("rule").agg(
            F.count(F.lit(1)).alias("dropped_rows")).select(
            F.lit(name).alias("table_name"), "rule", "dropped_rows"))
        if copies is not None:
            copies.write.parquet(f"{path}/copies")
            counts.append(spark.read.schema(copies.schema).parquet(f"{path}/copies").agg(
                F.coalesce(F.sum("extra_copies"), F.lit(0)).cast("bigint").alias("dropped_rows"))
                .select(F.lit(name).alias("table_name"), F.lit("duplicate").alias("rule"),
                        "dropped_rows"))
    return reduce(lambda a, b: a.unionByName(b), counts)
