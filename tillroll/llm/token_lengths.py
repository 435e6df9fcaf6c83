"""How many tokens a corpus holds under any context limit, from one exact histogram.

Documents are encoded once and only their number per length is kept. Running sums over that
histogram then answer every later question: totals, quantiles, and what remains when longer
documents are cut at a limit.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.encoding import encoder

LENGTHS_PER_BLOCK = 4096


def length_histogram(docs: DataFrame, tokenizer: str, text_col: str = "text") -> DataFrame:
    """``length`` (in tokens) and ``documents`` (how many texts have it). NULL has no tokens."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, lengths = encoder(tokenizer), Counter()
        for batch in batches:
            lengths.update(len(encode(t.as_py() or "")) for t in batch.column(0))
        yield pa.RecordBatch.from_arrays([pa.array(lengths.keys(), pa.int64()),
                                          pa.array(lengths.values(), pa.int64())], ["length", "documents"])

    counts = docs.select(text_col).mapInArrow(count, "length long, documents long")
    return counts.groupBy("length").agg(F.sum("documents").alias("documents"))


def limit_table(histogram: DataFrame) -> DataFrame:
    """What every distinct length would keep as a context limit.

    Columns: ``context_limit``, ``documents`` (of just that length), ``documents_longer``,
    ``tokens`` (of all documents), ``tokens_whole`` (in documents that fit), ``tokens_kept`` (when
    longer documents are cut at the limit) and ``quantile`` (share of documents that fit). Between
    two rows, ``tokens_kept`` grows by the lower row's ``documents_longer`` per token of limit.
    """
    lengths = histogram.select("length", "documents", (F.col("length") * F.col("documents")).alias("tokens"),
                               F.floor(F.col("length") / LENGTHS_PER_BLOCK).alias("block"))
    # Suffix sums: within blocks of lengths, and over the few blocks.
    above = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    blocks = lengths.groupBy("block").agg(F.sum("documents").alias("n"), F.sum("tokens").alias("t"))
    blocks = blocks.select("block", F.coalesce(F.sum("n").over(above), F.lit(0)).alias("n_above"),
                           F.coalesce(F.sum("t").over(above), F.lit(0)).alias("t_above"))
    longer = (Window.partitionBy("block").orderBy(F.desc("length"))
              .rowsBetween(Window.unboundedPreceding, -1))
    sums = lengths.join(blocks, "block").select(
        "length", "documents",
        (F.coalesce(F.sum("documents").over(longer), F.lit(0)) + F.col("n_above")).alias("n_longer"),
        (F.coalesce(F.sum("tokens").over(longer), F.lit(0)) + F.col("t_above")).alias("t_longer"))
    total = histogram.agg(F.sum("documents").alias("n"), F.sum(F.col("length") * F.col("documents")).alias("t"))
    whole = F.col("t") - F.col("t_longer")
    return sums.crossJoin(F.broadcast(total)).select(
        F.col("length").alias("context_limit"), "documents", F.col("n_longer").alias("documents_longer"),
        F.col("t").alias("tokens"), whole.alias("tokens_whole"),
        (whole + F.col("length") * F.col("n_longer")).alias("tokens_kept"),
        (1 - F.col("n_longer") / F.col("n")).alias("quantile"))


def tokens_kept(limits: DataFrame, context_limits: Iterable[int]) -> dict[int, int]:
    """Tokens left when every document is cut at each given limit, from a ``limit_table``."""
    out = {}
    for limit in context_limits:
        below = limits.where(F.col("context_limit") <= limit).orderBy(F.desc("context_limit")).head()
        if below:
            out[limit] = below.tokens_kept + (limit - below.context_limit) * below.documents_longer
        else:  # every document is longer
            first = limits.orderBy("context_limit").head()
            out[limit] = limit * (first.documents + first.documents_longer) if first else 0
    return out


def length_quantiles(limits: DataFrame, probabilities: Sequence[float]) -> list[int | None]:
    """The smallest length that at least each share of the documents does not exceed."""
    return [limits.where(F.col("quantile") >= p).agg(F.min("context_limit")).head()[0]
            for p in probabilities]
