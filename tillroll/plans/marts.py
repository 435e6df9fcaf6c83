"""Tables that analysts and marketing work from: wide sales, store versions, buyer scores, sales that
the source sent twice, and cards that travelled too fast."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions import line_revenue, micros_between
from tillroll.operators.aggregates import rollup
from tillroll.operators.geo import EARTH_RADIUS_KM, haversine_km
from tillroll.operators.ordering import previous_value, running_total
from tillroll.plans import load
from tillroll.plans.reports import SALE_TIME, user_lifetime_value, with_sale_time
from tillroll.plans.star import orders_with_level, source_root
from tillroll.plans.tables import as_retail
from tillroll.schemas import ORDERS, STORES
from tillroll.session import checkpoint_root
from tillroll.sources.rest import parse_store_body
from tillroll.sources.warehouse import Warehouse


def _first(rows: DataFrame, key: str, order: str, *columns: str) -> DataFrame:
    """One row per ``key``: the columns of its row with the smallest ``order``."""
    return rows.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.min_by(F.struct(*columns), order).alias("_first")).select(key, "_first.*")


def sales_mart(spark: SparkSession, source, target: str | None = None) -> DataFrame:
    """One wide row per sale, published by year and month, so that analysts need no joins.

    Each dimension counts with one row per key; sales without a match or a time stay.
    """
    t = as_retail(spark, source)
    times = with_sale_time(t.date_times).groupBy("date_uuid").agg(F.min(SALE_TIME).alias("sold_at"))
    users = t.users.groupBy("user_uuid").agg(F.min("country_code").alias("user_country"))
    stores = _first(t.stores, "store_code", "store_number", "store_type", "country_code")
    products = _first(t.products, "product_code", "index", "product_name", "category", "product_price")
    sales = orders_with_level(t.raw("order_rows"))
    for dimension, key in ((times, "date_uuid"), (stores, "store_code"), (products, "product_code"), (users, "user_uuid"),
                           (_first(t.card_rows, "card_number", "index", "card_provider"), "card_number")):
        sales = sales.join(dimension, key, "left")
    wide = sales.select(
        "level_0", "sold_at", "store_code", "store_type", F.col("country_code").alias("store_country"), "product_code",
        "product_name", "category", "user_uuid", "user_country", "card_provider", "product_quantity", "product_price",
        line_revenue(F.col("product_quantity"), F.col("product_price")).alias("revenue"))
    wh = Warehouse(spark, target or source_root(spark, "sales_mart", t))
    divided = wide.withColumns({"year": F.year("sold_at"), "month": F.month("sold_at")})
    snapshot = wh.stage({"sales": divided}, divide_by=("year", "month"))
    wh.commit(snapshot, ["sales"])
    return wh.staged(snapshot, "sales").select(*wide.columns)


def store_history(spark: SparkSession, source, target: str | None = None) -> DataFrame:
    """Every version of each store's details, with the time from which and until which it held.

    Calls of earlier runs are kept beside the history, so calls may arrive in any order and loading
    them again changes nothing.
    """
    t = as_retail(spark, source)
    wh = Warehouse(spark, target or source_root(spark, "store_history", t))
    calls = parse_store_body(t.raw("store_responses")).where("usable")
    records = load.stores_with_flags_from_records(calls, merge_copies=False).where(
        F.col("store_code").isNotNull()).select("fetched_at", *STORES.names)
    known = wh.table("calls")
    records = (records if known is None else known.unionByName(records)).distinct()
    snapshot = wh.stage({"calls": records})

    details = [c for c in STORES.names if c not in ("store_number", "store_code")]
    seen = wh.staged(snapshot, "calls").groupBy("store_code", "fetched_at").agg(
        F.min_by(F.struct("store_code", *details), "store_number").alias("state"))
    beside = previous_value(seen, ["store_code", "fetched_at"], "state", "before")
    # The row before a store's first call belongs to another store and so always differs.
    starts = beside.where(~F.col("state").eqNullSafe(F.col("before")))
    later = Window.partitionBy("store_code").orderBy("fetched_at")
    history = starts.select("store_code", F.col("fetched_at").alias("valid_from"),
                            F.lead("fetched_at").over(later).alias("valid_to"), *(f"state.{c}" for c in details))
    versions = wh.stage({"history": history})
    wh.commit(versions, ["history"])
    wh.commit(snapshot, ["calls"])
    return wh.staged(versions, "history")


def _fifth(buyers: DataFrame, value: str, total: Column) -> DataFrame:
    """Score 1 to 5 of every distinct ``value`` by the share of buyers with a lower one."""
    levels = buyers.groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    lower = F.col("_so_far") - F.col("_n")
    return running_total(levels, [value], "_n", "_so_far").select(
        F.col(value).alias("_value"), (1 + F.floor(5 * lower / total)).cast("int").alias("_score"))


def buyer_scores(spark: SparkSession, source) -> DataFrame:
    """Each known buyer scored from 1 to 5 by last purchase, number of purchases and revenue.

    Equal values get equal scores; a missing value is below every other.
    """
    checkpoint_root(spark)
    buyers = user_lifetime_value(spark, source).checkpoint()
    total = F.lit(max(1, buyers.count()))
    out = buyers
    for value, score in (("last_sale", "recency"), ("purchases", "frequency"), ("revenue", "spending")):
        scores = _fifth(buyers, value, total)
        out = out.join(scores, F.col(value).eqNullSafe(F.col("_value"))).withColumnRenamed("_score", score).drop("_value")
    return out.select("user_uuid", "recency", "frequency", "spending")


def resent_sales(spark: SparkSession, source) -> DataFrame:
    """Sales that the source sent several times, with the units and revenue they wrongly add."""
    t = as_retail(spark, source)
    sent = orders_with_level(t.raw("order_rows")).where(F.col("date_uuid").isNotNull())
    again = sent.groupBy(*ORDERS.names).agg(
        F.min("level_0").alias("first_level_0"), F.count(F.lit(1)).alias("copies")).where("copies > 1")
    prices = _first(t.products, "product_code", "index", "product_price")
    units = (F.col("copies") - 1) * F.col("product_quantity")
    return again.join(prices, "product_code", "left").select(
        "first_level_0", "date_uuid", "store_code", "product_code", "copies", units.alias("extra_units"),
        (units.cast("decimal(20,0)") * F.col("product_price")).cast("decimal(38,2)").alias("extra_revenue"))


def impossible_card_journeys(spark: SparkSession, source, max_speed: float = 900.0) -> DataFrame:
    """Pairs of sales with one card at stores too far apart to travel between them at ``max_speed``
    (km/h), a sign of a copied card.

    No two stores are further apart than half the globe, so sales meet only within the time that
    this distance takes: a card's history is never compared whole.
    """
    t = as_retail(spark, source)
    times = with_sale_time(t.date_times).where(F.col(SALE_TIME).isNotNull()).groupBy("date_uuid").agg(
        F.min(SALE_TIME).alias("at"))
    places = _first(t.stores, "store_code", "store_number", "latitude", "longitude").where(
        F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180))
    longest = math.ceil(math.pi * EARTH_RADIUS_KM / max_speed * 3600) + 1
    second = F.floor(micros_between(F.col("at"), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")) / 1_000_000)
    sales = orders_with_level(t.raw("order_rows")).where(F.col("card_number").isNotNull()).join(
        times, "date_uuid").join(places, "store_code").select(
        "card_number", F.floor(second / longest).alias("span"), F.struct(
            "at", "level_0", "store_code", "latitude", "longitude").alias("sale"))
    first = sales.select("card_number", F.explode(F.array(F.col("span"), F.col("span") + 1)).alias("span"),
                         F.col("sale").alias("first"))
    pairs = first.join(sales.withColumnRenamed("sale", "second"), ["card_number", "span"]).where(
        (F.struct("first.at", "first.level_0") < F.struct("second.at", "second.level_0"))
        & (F.col("first.store_code") != F.col("second.store_code")))
    micros = micros_between(F.col("second.at"), F.col("first.at"))
    far = haversine_km(*(F.col(f"{s}.{c}") for s in ("first", "second") for c in ("latitude", "longitude")))
    return pairs.select(
        "card_number", F.col("first.level_0").alias("first_level_0"), F.col("second.level_0").alias("second_level_0"),
        F.col("first.store_code").alias("first_store_code"), F.col("second.store_code").alias("second_store_code"),
        F.floor(micros / 1_000_000).cast("bigint").alias("seconds_between"), far.alias("distance_km"),
        (micros / 3_600_000_000 * max_speed).alias("_reach")).where("distance_km > _reach").drop("_reach")


def sales_by_country_year_category(spark: SparkSession, source) -> DataFrame:
    """Sales, units and revenue at known stores per store country, sale year and product category."""
    t = as_retail(spark, source)
    timed = t.orders.join(t.date_times.select("date_uuid", "year"), "date_uuid").join(
        t.stores.select("store_code", "country_code"), "store_code")
    rows = t.products.select("product_code", "category", "product_price")
    per = timed.groupBy("country_code", "year", "product_code").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("product_quantity").alias("_units")).join(rows, "product_code", "left")
    revenue = F.col("_units").cast("decimal(19,0)") * F.col("product_price")
    return rollup(per.withColumn("_rev", revenue), ["country_code", "year", "category"])
