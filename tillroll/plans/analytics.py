"""Analytical jobs: approximate aggregates, linked-entity groups, store geography, anomaly
flags and a revenue forecast. All run as distributed aggregations over whole tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions import fold_for_matching, money_total
from tillroll.operators.aggregates import priced_measures, rollup
from tillroll.operators.geo import haversine_km, nearest_neighbours, unit_vector
from tillroll.operators.graph import bipartite_components
from tillroll.plans.reports import with_sale_time
from tillroll.plans.tables import as_retail


# -- approximate aggregates ------------------------------------------------------------------

def approx_distinct_users_by_store(spark: SparkSession, source,
                                   relative_sd: float = 0.01) -> DataFrame:
    """Distinct buyers per store code estimated with HyperLogLog++ sketches.

    Sketches merge map-side, so a store holding a large share of sales costs one small sketch
    per partition. ``relative_sd`` is the sketch's standard error.
    """
    o = as_retail(spark, source).orders
    return o.groupBy("store_code").agg(
        F.approx_count_distinct("user_uuid", relative_sd).cast("double").alias("approx_users"))


def approx_quantity_quantiles(spark: SparkSession, source, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of units per sale for each store type.

    Uses mergeable quantile summaries; the rank error is at most n / ``accuracy``.
    """
    t = as_retail(spark, source)
    j = (t.orders.where(F.col("product_quantity").isNotNull()).select("store_code", "product_quantity")
         .join(t.stores.select("store_code", "store_type"), "store_code"))
    q = F.percentile_approx("product_quantity", [0.5, 0.9, 0.99], accuracy)
    out = j.groupBy("store_type").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return out.select("store_type", "n", *[F.col("_q")[i].cast("bigint").alias(name)
                                           for i, name in enumerate(("p50", "p90", "p99"))])


def approx_top_products(spark: SparkSession, source, support: float = 0.01) -> DataFrame:
    """Products with at least ``support`` of all sales rows, with their row counts.

    One pass over the fact: counts per product are combined map-side and the total comes from
    the same per-product counts (the NULL code's rows included), so the result is exact, well
    within any sketch's error bound.
    """
    o = as_retail(spark, source).orders
    counts = o.groupBy("product_code").agg(F.count(F.lit(1)).alias("_c"))
    total = counts.agg(F.sum("_c")).scalar()
    out = counts.where(F.col("product_code").isNotNull() & (F.col("_c") >= total * F.lit(support)))
    return out.select("product_code", F.col("_c").cast("double").alias("approx_sales"))


# -- linked-entity groups ---------------------------------------------------------------------

def shared_card_user_groups(spark: SparkSession, source) -> DataFrame:
    """Users linked through cards they share, directly or via other users.

    ``group_id`` is the smallest user uuid of the group; ``cards`` counts distinct cards used
    by the group's sales. A user with no shared card is a group of one.
    """
    o = as_retail(spark, source).orders
    edges = (o.where(F.col("user_uuid").isNotNull() & F.col("card_number").isNotNull())
             .select("user_uuid", "card_number").distinct())
    comp = bipartite_components(edges, "user_uuid", "card_number").checkpoint()
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    # All users of a card are in one group, so the card counts once, through its smallest user.
    owners = edges.groupBy("card_number").agg(F.min("user_uuid").alias("user_uuid"))
    cards = owners.join(comp, "user_uuid").groupBy("component").agg(F.count(F.lit(1)).alias("cards"))
    return comp.join(sizes, "component").join(cards, "component").select(
        "user_uuid", F.col("component").alias("group_id"), "group_size", "cards")


def duplicate_user_groups(spark: SparkSession, source) -> DataFrame:
    """Users who are probably one person: same name and birth date, or same e-mail.

    Names and e-mail are trimmed and lower-cased; matches chain transitively. Only groups with
    at least two distinct user uuids are listed.
    """
    u = as_retail(spark, source).users
    name_key = F.when(F.col("first_name").isNotNull() & F.col("last_name").isNotNull()
                      & F.col("date_of_birth").isNotNull(),
                      F.concat_ws("\u0001", F.lit("n"), fold_for_matching(F.col("first_name")),
                                  fold_for_matching(F.col("last_name")),
                                  F.col("date_of_birth").cast("string")))
    mail_key = F.when(F.col("email_address").isNotNull(),
                      F.concat_ws("\u0001", F.lit("e"), fold_for_matching(F.col("email_address"))))
    edges = u.select("user_uuid", F.explode(F.array(name_key, mail_key)).alias("match_key")).where(
        F.col("match_key").isNotNull() & F.col("user_uuid").isNotNull())
    comp = bipartite_components(edges, "user_uuid", "match_key")
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return comp.join(sizes, "component").where(F.col("group_size") >= 2).select(
        "user_uuid", F.col("component").alias("group_id"), "group_size")


# -- store geography ---------------------------------------------------------------------------

def _physical_stores(spark: SparkSession, source) -> DataFrame:
    s = as_retail(spark, source).stores
    return s.where(F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180))


def nearest_store(spark: SparkSession, source) -> DataFrame:
    """For each store with coordinates, the nearest other store and the great-circle distance."""
    s = _physical_stores(spark, source)
    nn = nearest_neighbours(s, "store_number", "latitude", "longitude")
    return nn.join(s.select("store_number", "store_code"), "store_number").select(
        "store_number", "store_code", "nearest_store_number", "distance_km")


def store_geo_clusters(spark: SparkSession, source, k: int = 8, seed: int = 7) -> DataFrame:
    """Group stores with coordinates into ``k`` regions by k-means on the sphere.

    Stores are clustered as 3-D unit vectors, so regions do not tear at the date line. Each
    row gives the store, its region and the great-circle distance to the region's centre.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    s = _physical_stores(spark, source).select("store_number", "store_code", "latitude",
                                                "longitude")
    xyz = s.select("*", *[c.alias(n) for c, n in zip(unit_vector(F.col("latitude"),
                                                                 F.col("longitude")),
                                                     ("x", "y", "z"))])
    n = xyz.count()
    if n == 0:
        return xyz.select("store_number", "store_code", F.lit(0).alias("region"),
                          F.lit(0.0).alias("centre_latitude"), F.lit(0.0).alias("centre_longitude"),
                          F.lit(0.0).alias("distance_km"))
    features = VectorAssembler(inputCols=["x", "y", "z"], outputCol="features").transform(xyz)
    model = KMeans(k=max(1, min(k, n)), seed=seed, featuresCol="features",
                   predictionCol="region").fit(features)
    assigned = model.transform(features)
    centres = assigned.groupBy("region").agg(F.avg("x").alias("cx"), F.avg("y").alias("cy"),
                                             F.avg("z").alias("cz"))
    centres = centres.select(
        "region",
        F.degrees(F.atan2("cz", F.sqrt(F.col("cx") ** 2 + F.col("cy") ** 2))).alias("centre_latitude"),
        F.degrees(F.atan2("cy", "cx")).alias("centre_longitude"))
    out = assigned.join(F.broadcast(centres), "region")
    return out.select("store_number", "store_code", F.col("region").cast("int"),
                      "centre_latitude", "centre_longitude",
                      haversine_km(F.col("latitude"), F.col("longitude"),
                                   F.col("centre_latitude"), F.col("centre_longitude"))
                      .alias("distance_km"))


# -- anomalies and forecast ----------------------------------------------------------------------

def daily_sales_anomalies(spark: SparkSession, source, threshold: float = 3.0) -> DataFrame:
    """Days on which a store's sales count is more than ``threshold`` standard deviations from
    its mean over every day from its first to its last sale day (days without sales count 0).

    Mean and deviation come from per-store sums, so quiet days are never materialised unless
    they themselves are anomalous.
    """
    t = as_retail(spark, source)
    dates = with_sale_time(t.date_times).select("date_uuid", "sale_date").where(
        F.col("sale_date").isNotNull())
    timed = t.orders.where(F.col("store_code").isNotNull()).join(dates, "date_uuid")
    daily = timed.groupBy("store_code", "sale_date").agg(F.count(F.lit(1)).alias("sales"))
    stats = daily.groupBy("store_code").agg(
        F.min("sale_date").alias("_first"), F.max("sale_date").alias("_last"),
        F.sum("sales").cast("decimal(38,0)").alias("_s"),
        F.sum(F.col("sales").cast("decimal(38,0)") * F.col("sales")).alias("_q"))
    days = (F.datediff("_last", "_first") + 1).cast("decimal(38,0)")
    stats = stats.select(
        "store_code", "_first", "_last",
        (F.col("_s").cast("double") / days.cast("double")).alias("mean"),
        (F.sqrt((days * F.col("_q") - F.col("_s") * F.col("_s")).cast("double"))
         / days.cast("double")).alias("stddev"))
    stats = stats.where(F.col("stddev") > 0)
    limit = F.lit(threshold) * F.col("stddev")
    busy = daily.join(stats, "store_code").where(F.abs(F.col("sales") - F.col("mean")) > limit)
    quiet_stores = stats.where(F.col("mean") > limit)
    quiet = (quiet_stores.select("*", F.explode(F.sequence("_first", "_last")).alias("sale_date"))
             .join(daily.select("store_code", "sale_date"), ["store_code", "sale_date"], "left_anti")
             .withColumn("sales", F.lit(0).cast("bigint")))
    cols = ["store_code", "sale_date", F.col("sales").cast("bigint").alias("sales"), "mean",
            "stddev", ((F.col("sales") - F.col("mean")) / F.col("stddev")).alias("z")]
    return busy.select(*cols).unionByName(quiet.select(*cols))


def monthly_revenue_forecast(spark: SparkSession, source, horizon: int = 3) -> DataFrame:
    """Revenue per store country for the ``horizon`` months after its last month of sales.

    Each country's monthly revenue is fitted with a least-squares linear trend over its months
    with sales; the fit needs only five sums per country.
    """
    t = as_retail(spark, source)
    dates = with_sale_time(t.date_times).where(F.col("sale_date").isNotNull()).select(
        "date_uuid", (F.year("sale_date") * 12 + F.month("sale_date") - 1).alias("m"))
    per = priced_measures(t.orders.join(dates, "date_uuid"), t.products, ["store_code", "m"])
    per = per.join(t.stores.select("store_code", "country_code"), "store_code")
    monthly = rollup(per, ["country_code", "m"], sales=None, units=None)
    y = F.coalesce(F.col("revenue"), F.lit(0)).cast("double")
    x = F.col("m").cast("double")
    fit = monthly.groupBy("country_code").agg(
        F.count(F.lit(1)).alias("n"), F.sum(x).alias("sx"), F.sum(y).alias("sy"),
        F.sum(x * y).alias("sxy"), F.sum(x * x).alias("sxx"), F.max("m").alias("last_m"))
    denom = F.col("n") * F.col("sxx") - F.col("sx") * F.col("sx")
    slope = F.when(denom != 0, (F.col("n") * F.col("sxy") - F.col("sx") * F.col("sy")) / denom
                   ).otherwise(F.lit(0.0))
    fit = fit.select("country_code", "n", "last_m", slope.alias("slope"),
                     ((F.col("sy") - slope * F.col("sx")) / F.col("n")).alias("intercept"))
    ahead = fit.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"))
    m = F.col("last_m") + F.col("step")
    return ahead.select(
        "country_code", (F.floor(m / 12)).cast("int").alias("year"),
        (m % 12 + 1).cast("int").alias("month"),
        money_total((F.col("intercept") + F.col("slope") * m).cast("decimal(38,4)"))
        .alias("forecast_revenue"),
        F.col("n").alias("history_months"))


__all__ = [
    "approx_distinct_users_by_store", "approx_quantity_quantiles", "approx_top_products",
    "shared_card_user_groups", "duplicate_user_groups", "nearest_store", "store_geo_clusters",
    "daily_sales_anomalies", "monthly_revenue_forecast",
]
