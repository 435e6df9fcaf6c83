"""Jobs that apply the corpus operators to whole tables.

Each is a function of ``(spark, source_dir)``; the folder holds the tables as ``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import bit_search, exact_dedup, interpolated_lm, language_id, near_copies, packing, source_mix, token_lengths, toxicity, url_rules
from tillroll.llm.encoding import default_tokenizer
from tillroll.llm.storage import saved

SITE_RULES = (
    url_rules.site_rule("com/", "allow"),
    url_rules.site_rule("example.com/en/", "block"),
    url_rules.site_rule("www.example.com/en/", "allow"),
    url_rules.site_rule("net/es/", "block"),
    url_rules.site_rule("net/fr/", "block"),
)


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def exact_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with the copy of its text that stays."""
    groups = exact_dedup.copy_groups(_table(spark, source_dir, "documents"))
    return groups.select("doc_id", "keep_id", "group_size", "kept",
                         F.lower(F.hex("digest")).alias("text_sha256"))


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every page's URL judged by site rules, and by unwanted words where none of them fits.

    ``rule`` is the site rule that decided, ``word`` the unwanted word that did.
    """
    words = tuple(map(url_rules.word_rule, url_rules.UNWANTED_WORDS))
    judged = url_rules.judge_urls(_table(spark, source_dir, "pages"), SITE_RULES + words)
    by_site = F.col("rule").isin(*(r.name for r in SITE_RULES))
    return judged.select("page_id", "host", "path", F.when(by_site, F.col("rule")).alias("rule"),
                         "verdict", F.when(~by_site, F.col("rule")).alias("word"))


def context_limits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents and tokens that every possible context limit keeps."""
    lengths = token_lengths.length_histogram(_table(spark, source_dir, "documents"), default_tokenizer())
    return token_lengths.limit_table(saved(lengths, "token-lengths"))


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's pieces in sequences of 1,024 tokens."""
    return packing.pack(_table(spark, source_dir, "documents"), default_tokenizer())


def rising_weights(sources: list[str | None]) -> list[int]:
    """1, 2, 3, and again from 1, in the order of the sources."""
    return [i % 3 + 1 for i in range(len(sources))]


def source_mix_words(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words that a weighted mix of all sources takes from every document."""
    docs = _table(spark, source_dir, "documents")
    chosen, sources = source_mix.mix(source_mix.measured(docs, F.array("source")), rising_weights)
    quotas = spark.createDataFrame([(s, *n) for s, n in sources.items()],
                                   "source string, source_size long, target double")
    quotas = quotas.select(F.to_json(F.array("source")).alias("sources"), "source_size", "target")
    return chosen.join(F.broadcast(quotas), "sources").select(
        F.col("id").alias("doc_id"), "size", "source_size", "target",
        (F.col("size") * F.col("copies")).alias("taken"))


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten vectors closest to every hundredth one."""
    return bit_search.top_products(_table(spark, source_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def _fold(doc_id: str) -> Column:
    return F.crc32(F.col(doc_id).cast("string")) % 5


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's toxicity, learned from the labelled ones outside the held-out fifth."""
    docs = _table(spark, source_dir, "documents").select("doc_id", "text")
    labels = _table(spark, source_dir, "labels").select("doc_id", F.col("toxic").alias("label"))
    model = toxicity.fit(docs, labels.where(_fold("doc_id") != 0))
    return model.score(docs).select("row.doc_id", "score").select(
        "doc_id", (_fold("doc_id") == 0).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def text_likelihoods(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's log-probability, learned from all but one fifth of them."""
    scores = interpolated_lm.score_texts(_table(spark, source_dir, "documents"), _fold("doc_id") != 1)
    return scores.select("doc_id", (_fold("doc_id") == 1).alias("held_out"), "n_tokens", "n_known",
                         "train_tokens", "base_score", "score")


def similar_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's group of near copies and the number of its links."""
    return near_copies.near_copies(_table(spark, source_dir, "documents"))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's language, learned from the known languages of three quarters of them."""
    docs = _table(spark, source_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language_id.fit(docs.where(~held_out))
    found = model.predict(docs.select("doc_id", "text")).select("row.doc_id", "language", "score")
    return found.select("doc_id", held_out.alias("held_out"), F.col("language").alias("lang_pred"), "score")
