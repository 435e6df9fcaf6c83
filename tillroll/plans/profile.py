"""A profile of the raw tables, from which a data team chooses types and cleaning rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.operators.constraints import union_all
from tillroll.plans.tables import as_retail
from tillroll.schemas import RAW_SCHEMAS


def profile_columns(table: DataFrame) -> DataFrame:
    """Per column of text or whole numbers or times: rows, gaps, distinct values, text lengths and
    the commonest value (ties to the smallest text). Times have no lengths and no commonest value.

    Equal values are counted where they are read, so a column that holds one value in most rows
    sends a row per task, and only different values are shuffled.
    """
    names = table.columns
    timed = [f.name for f in table.schema if isinstance(f.dataType, (T.TimestampNTZType, T.TimestampType))]
    texts = table.select(*[F.col(n).cast("string").alias(n) for n in names])
    counts = texts.unpivot([], names, "column_name", "value").groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    # A table without rows still has its columns.
    every = table.sparkSession.createDataFrame([(n, None, 0) for n in names], "column_name string, value string, n bigint")
    known, text = F.col("value").isNotNull(), ~F.col("column_name").isin(timed)
    top = F.min_by(F.struct("value", "n"), F.when(known & text, F.struct(-F.col("n"), F.col("value"))))
    return counts.unionByName(every).groupBy("column_name").agg(
        F.sum("n").alias("row_count"), F.sum(F.when(known, 0).otherwise(F.col("n"))).cast("bigint").alias("null_count"),
        F.count("value").alias("distinct_values"),
        F.min(F.when(text, F.length("value"))).alias("min_length"), F.max(F.when(text, F.length("value"))).alias("max_length"),
        top.alias("_top")).select("*", F.col("_top.value").alias("top_value"), F.col("_top.n").alias("top_count")).drop("_top")


def profile_sources(spark: SparkSession, source) -> DataFrame:
    """The profile of every column of the six raw tables, nothing cleaned."""
    t = as_retail(spark, source)
    return union_all([profile_columns(t.raw(name)).select(F.lit(name).alias("table_name"), "*") for name in RAW_SCHEMAS])
