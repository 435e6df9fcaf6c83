"""Primary and foreign key checks that report violations instead of failing a load."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def primary_key_violations(table: DataFrame, key: str, table_name: str) -> DataFrame:
    """Key values held by more than one row, and one row for NULL keys when any exist.

    Columns ``table_name``, ``key_value``, ``row_count``.
    """
    counts = table.groupBy(key).agg(F.count(F.lit(1)).alias("row_count"))
    bad = counts.where(F.col(key).isNull() | (F.col("row_count") > 1))
    return bad.select(F.lit(table_name).alias("table_name"),
                      F.col(key).cast("string").alias("key_value"), "row_count")


def foreign_key_violations(fact: DataFrame, fact_key: str, dim: DataFrame,
                           dim_key: str) -> DataFrame:
    """Non-NULL fact key values with no dimension row, and how many fact rows hold each.

    The fact is counted per key first (combined map-side, so a hot key costs one row per
    partition), and only those counts meet the dimension.
    """
    counts = (fact.where(F.col(fact_key).isNotNull()).groupBy(fact_key)
              .agg(F.count(F.lit(1)).alias("fact_rows")))
    keys = dim.select(F.col(dim_key).alias(fact_key)).where(F.col(fact_key).isNotNull()).distinct()
    missing = counts.join(keys, fact_key, "left_anti")
    return missing.select(F.lit(fact_key).alias("key_name"),
                          F.col(fact_key).cast("string").alias("key_value"), "fact_rows")


def not_among(new: DataFrame, known: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``new`` whose ``keys`` (not NULL) aren't in the much larger ``known``.

    ``known`` is first reduced to keys of ``new``, so that a small load is sent to it and it is
    read in place instead of being shuffled.
    """
    found = known.join(new.select(*keys).distinct(), keys, "left_semi").select(*keys)
    return new.join(found, keys, "left_anti")


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
