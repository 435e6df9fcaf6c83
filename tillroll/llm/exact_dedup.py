"""Exact copies of texts, found without gathering a group of copies anywhere.

Texts are compared after every run of blanks became one space. Copies are combined in three
steps: inside each input partition, then per digest and salt, then per digest. A text with a
million copies is thus one row per partition after the first step and one row per salt after the
second. The full text is part of the grouping key in each step, so a digest only decides where
texts meet, never whether they are equal. When rows then look up their group, the few groups that
hold many of the rows come to them instead, so those rows needn't meet anywhere.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.storage import saved

# Runs of blanks other than a single space; replacing these alone leaves the same text as
# replacing every run.
UNEVEN_BLANKS = r"\x20[\x20\x09-\x0D]+|[\x09-\x0D][\x20\x09-\x0D]*"

LARGE_GROUPS = 1000  # at most so many groups hold more than one in so many of the repeated rows


def single_spaced(text: Column) -> Column:
    """``text`` with every run of ASCII blanks as one space; NULL becomes the empty text."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), UNEVEN_BLANKS, " ")


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", salts: int = 16,
                digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """One row per input row with the group of equal texts it belongs to.

    Columns: ``id_col``, ``keep_id`` (smallest id of the group), ``group_size``, ``kept`` (this
    row has that id) and ``digest``. NULL and blank-only texts are compared like any others. A
    NULL id never wins against another id. Rows that repeat an id are counted each; other
    columns of ``docs`` are not read. An empty table gives an empty result.
    """
    rows = _with_groups(docs.select(F.struct(F.col(id_col).alias(id_col)).alias("row"),
                                    F.col(id_col).alias("id"), F.col(text_col).alias("text")),
                        salts, digest)
    return rows.select(f"row.{id_col}", "keep_id", "group_size", "kept", "digest")


def without_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay when each text is kept once, with all their columns.

    Of equal texts the row with the smallest id stays; among rows that also share that id (or
    have none) any one of them does.
    """
    kept = _with_groups(docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"),
                                    F.col(text_col).alias("text")), 16, sha256).where("kept")
    # Only rows that share an id, or have none, can still meet here.
    same = Window.partitionBy("digest", "keep_id").orderBy("keep_id")
    return kept.withColumn("n", F.row_number().over(same)).where("n = 1").select("row.*")


def _with_groups(rows: DataFrame, salts: int, digest: Callable[[Column], Column]) -> DataFrame:
    """``rows`` (``row``, ``id``, ``text``) with the columns that describe their groups."""
    keyed = rows.withColumn("text", single_spaced(F.col("text")))
    keyed = keyed.withColumn("digest", digest(F.col("text")))
    salted = (keyed.withColumn("salt", F.pmod(F.spark_partition_id(), F.lit(salts)))
              .groupBy("digest", "salt", "text")
              .agg(F.min("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")))
    texts = _combine(salted.repartition("digest"), F.sum("group_size"))
    repeated = saved(
        texts.groupBy("digest").agg(F.count(F.lit(1)).alias("texts"),
                                    F.min("keep_id").alias("keep_id"),
                                    F.sum("group_size").alias("group_size"))
        .where("texts > 1 OR group_size > 1"), "copy-groups")
    found = _looked_up(keyed.select("row", "id", "digest"), repeated)
    out = _described(found.where("texts IS NULL OR texts = 1"))
    clashing = repeated.where("texts > 1").select("digest")
    if not clashing.isEmpty():
        # Different texts under one digest: their rows meet their group by the text itself.
        mixed = keyed.join(clashing, "digest")
        groups = _combine(mixed.withColumn("keep_id", F.col("id")), F.count(F.lit(1)))
        out = out.unionByName(_described(mixed.join(groups, ["digest", "text"])))
    return out


def _looked_up(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """``rows`` with their group, if any."""
    size = groups.agg(F.sum("group_size")).head()[0] or 0
    group = F.struct("texts", "keep_id", "group_size")
    large = groups.where(F.col("group_size") * LARGE_GROUPS > size).select("digest", group.alias("large"))
    rows = rows.join(F.broadcast(large), "digest", "left")
    # Rows of large groups have theirs already and spread by a short key that matches no digest.
    key = F.when(F.col("large").isNull(), F.col("digest")).otherwise(F.unhex(F.hex(F.xxhash64("row"))))
    found = rows.withColumn("key", key).join(groups.select(F.col("digest").alias("key"), group.alias("group")), "key", "left")
    return found.withColumn("group", F.coalesce("large", "group")).select("row", "id", "digest", "group.*")


def _combine(rows: DataFrame, size: Column) -> DataFrame:
    return rows.groupBy("digest", "text").agg(F.min("keep_id").alias("keep_id"),
                                              size.alias("group_size"))


def _described(rows: DataFrame) -> DataFrame:
    keep_id = F.coalesce("keep_id", "id")
    return rows.select("row", keep_id.alias("keep_id"),
                       F.coalesce("group_size", F.lit(1)).cast("bigint").alias("group_size"),
                       keep_id.eqNullSafe(F.col("id")).alias("kept"), "digest")
