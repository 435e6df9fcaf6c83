"""From raw documents to packed training sequences.

Each stage is a function of ``(spark, docs, source_dir)`` and returns a DataFrame, which is written
and read again as the next stage's ``docs``. All stages but the last return the columns of the
documents. ``source_dir`` also holds the ``labels`` that the toxicity model learns from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import exact_dedup, near_copies, packing, source_mix, toxicity
from tillroll.llm.encoding import default_tokenizer
from tillroll.llm.jobs import rising_weights
from tillroll.llm.storage import saved


def remove_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drops documents that are more probably toxic than not."""
    labels = spark.read.parquet(f"{source_dir}/labels.parquet")
    model = toxicity.fit(docs, labels.select("doc_id", F.col("toxic").alias("label")))
    return model.score(docs).where("score < 0.5").select("row.*")


def remove_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keeps the first of documents with equal texts."""
    return exact_dedup.without_copies(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keeps the first of each group of documents with similar texts; those without an id stay."""
    return near_copies.without_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drops or repeats documents so that each source gets its weight's share of the words."""
    return source_mix.mixed_documents(docs, F.array("source"), rising_weights)


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Places every document in training sequences of 1,024 tokens."""
    return packing.pack(docs, default_tokenizer())


STAGES = [
    ("toxicity", remove_toxic),
    ("exact dedup", remove_copies),
    ("n-gram Jaccard join", remove_near_copies),
    ("mixing sources to target weights", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the ``documents`` of ``source_dir``."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, source_dir), name.replace(" ", "-"))
    return docs
