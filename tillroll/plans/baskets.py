"""Products that share buyers, for recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.plans.tables import as_retail

PART = 64  # products of one buyer that meet each other in one piece


def pairs_in_common(bought: DataFrame, who: str, what: str, part: int = PART) -> DataFrame:
    """How many ``who`` have both of two ``what``: columns ``first`` < ``second`` and ``common``.

    ``bought`` holds each combination once. What belongs to one ``who`` falls into parts of about
    ``part`` rows, and every two parts meet in a piece of their own. A buyer of everything thus
    spreads over many tasks, while most have a single part and are sent once.
    """
    sizes = bought.groupBy(who).agg(F.ceil(F.count(F.lit(1)) / part).cast("int").alias("parts"))
    rows = bought.join(sizes.where("parts > 1"), who, "left").select(
        who, F.col(what).alias("item"), F.coalesce("parts", F.lit(1)).alias("parts"))
    rows = rows.withColumn("own", F.pmod(F.xxhash64("item"), F.col("parts")).cast("int"))
    rows = rows.withColumn("met", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).select(
        who, F.least("own", "met").alias("low"), F.greatest("own", "met").alias("high"), "own", "item")
    left, right = (rows.withColumnsRenamed({"own": f"{side}_part", "item": side}) for side in ("first", "second"))
    # A piece of two parts only compares across them.
    pairs = left.join(right, [who, "low", "high"]).where(
        (F.col("first") < F.col("second")) & ((F.col("low") == F.col("high")) | (F.col("first_part") != F.col("second_part"))))
    return pairs.groupBy("first", "second").agg(F.count(F.lit(1)).alias("common"))


def products_bought_together(spark: SparkSession, source, k: int = 10) -> DataFrame:
    """For each product the ``k`` others that most of its buyers also bought, at any time.

    ``lift`` compares the common buyers with those expected if purchases were independent. Only
    known products and sales with a buyer count; ties go to the smaller code.
    """
    t = as_retail(spark, source)
    known = t.products.select("product_code").where(F.col("product_code").isNotNull()).distinct()
    bought = t.orders.where(F.col("user_uuid").isNotNull()).select("user_uuid", "product_code").distinct().join(
        known, "product_code", "left_semi")
    buyers = bought.groupBy("product_code").agg(F.count(F.lit(1)).alias("buyers"))
    users = bought.agg(F.count_distinct("user_uuid")).scalar()
    pairs = pairs_in_common(bought, "user_uuid", "product_code")
    both_ways = F.explode(F.array(F.struct(F.col("first").alias("product_code"), F.col("second").alias("other_code")),
                                  F.struct(F.col("second").alias("product_code"), F.col("first").alias("other_code"))))
    place = Window.partitionBy("product_code").orderBy(F.desc("common_buyers"), "other_code")
    best = pairs.select(F.col("common").alias("common_buyers"), both_ways.alias("pair")).select(
        "pair.*", "common_buyers").withColumn("position", F.row_number().over(place)).where(F.col("position") <= k)
    others = buyers.select(F.col("product_code").alias("other_code"), F.col("buyers").alias("other_buyers"))
    return best.join(buyers, "product_code").join(others, "other_code").select(
        "product_code", "other_code", "position", "buyers", "common_buyers",
        (F.col("common_buyers") * users / F.col("buyers") / F.col("other_buyers")).alias("lift"))
