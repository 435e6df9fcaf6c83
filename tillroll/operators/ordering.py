"""Whole-table order without a single-task window.

A window with no partition runs in one task. Instead, rows are range-partitioned on the sort
key (Spark samples the bounds and places rows by binary search) and sorted within each block;
``monotonically_increasing_id`` then gives each row its block and its position inside the block
(the block id sits in the upper bits, the position in the lower 33). A tiny per-block summary -
row counts, sums or last values, one row per block - is combined in a window over the blocks
and broadcast back to stitch the blocks together. The ordered blocks are checkpointed first: their
bounds come from a sample, so a second computation could cut the rows into other blocks.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import checkpoint_root

POSITION_BITS = 33
ROWS_PER_BLOCK = 1_000_000


def _blocks(df: DataFrame, keys: list[str], partitions: int | None) -> DataFrame:
    """``df`` sorted into contiguous key ranges with ``_block`` and ``_pos`` columns.

    Without ``partitions``, blocks of about a million rows each are made from a row count, so
    a small input stays one block (no sampling pass) and a large one is spread as far as its
    size asks.
    """
    if partitions is None:
        partitions = max(1, math.ceil(df.count() / ROWS_PER_BLOCK))
    checkpoint_root(df.sparkSession)
    mid = F.monotonically_increasing_id()
    return (df.repartitionByRange(max(1, partitions), *keys).sortWithinPartitions(*keys)
            .withColumn("_mid", mid)
            .withColumn("_block", F.shiftright(F.col("_mid"), POSITION_BITS))
            .withColumn("_pos", F.col("_mid").bitwiseAND((1 << POSITION_BITS) - 1))
            .drop("_mid").checkpoint())


def _before(order_col: str) -> Window:
    return Window.orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)


def dense_row_index(df: DataFrame, keys: list[str], index_col: str = "row_index",
                    partitions: int | None = None) -> DataFrame:
    """Number rows ``0..n-1`` in ascending order of ``keys`` (which should be unique).

    The result is dense and the same whatever the input partitioning, unlike a bare
    ``monotonically_increasing_id``.
    """
    blocks = _blocks(df, keys, partitions)
    sizes = blocks.groupBy("_block").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select("_block", F.coalesce(F.sum("_n").over(_before("_block")),
                                                F.lit(0)).alias("_offset"))
    return (blocks.join(F.broadcast(offsets), "_block")
            .withColumn(index_col, (F.col("_pos") + F.col("_offset")).cast("bigint"))
            .drop("_block", "_pos", "_offset"))


def previous_value(df: DataFrame, keys: list[str], value: str, out_col: str,
                   partitions: int | None = None) -> DataFrame:
    """Add ``out_col``: ``value`` of the row just before, in ascending order of ``keys``.

    NULL for the first row. Rows with equal keys are equal rows for every caller here, so any
    order among them gives the same answer.
    """
    blocks = _blocks(df, keys, partitions)
    inside = Window.partitionBy("_block").orderBy("_pos")
    local = blocks.withColumn("_lag_in_block", F.lag(value).over(inside))
    lasts = blocks.groupBy("_block").agg(F.max_by(F.col(value), F.col("_pos")).alias("_block_last"))
    carry = lasts.select(
        "_block",
        F.lag("_block_last").over(Window.orderBy("_block")).alias("_last_before_block"))
    return (local.join(F.broadcast(carry), "_block")
            .withColumn(out_col, F.when(F.col("_pos") == 0, F.col("_last_before_block"))
                        .otherwise(F.col("_lag_in_block")))
            .drop("_block", "_pos", "_lag_in_block", "_last_before_block"))


def running_total(df: DataFrame, keys: list[str], value: str, out_col: str,
                  partitions: int | None = None) -> DataFrame:
    """Add ``out_col``: the sum of ``value`` over all rows up to and including this one, in
    ascending order of ``keys`` (which should be unique). NULL values add nothing."""
    blocks = _blocks(df, keys, partitions)
    inside = (Window.partitionBy("_block").orderBy("_pos")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = blocks.withColumn("_local", F.sum(value).over(inside))
    sums = blocks.groupBy("_block").agg(F.sum(value).alias("_s"))
    offsets = sums.select("_block", F.sum("_s").over(_before("_block")).alias("_offset"))
    return (local.join(F.broadcast(offsets), "_block")
            .withColumn(out_col, F.coalesce(F.col("_local"), F.lit(0))
                        + F.coalesce(F.col("_offset"), F.lit(0)))
            .drop("_block", "_pos", "_local", "_offset"))
