"""Calibrated toxicity scores from a few dense features of whole texts.

Insults are found by whole words and stems, which are learned from labelled documents: inflected and
compound forms count for a stem where it marks toxic texts as surely as its words do, and letters
replaced by look-alikes count as those letters. Gradient-boosted trees score the
features, and an isotonic curve, fitted on labelled documents that the trees haven't seen, turns
their output into a probability. Neither ids nor any column but the text has a part in a score.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.storage import saved

STEM_LETTERS = range(4, 13)  # whole words may have any length
MAX_LABELLED = 60_000
NEAR = 4  # words between an insult and the person it may be meant for

# Words for "you" and "your" in English, German, French and Spanish.
SECOND_PERSON = frozenset((
    "you", "your", "yours", "yourself", "u", "ur",
    "du", "dich", "dir", "dein", "deine", "ihr", "euch", "euer", "eure",
    "tu", "te", "toi", "ton", "ta", "tes", "vous", "votre", "vos",
    "tú", "ti", "tus", "usted", "ustedes", "vosotros", "vuestro", "vuestra",
))
# Signs that stand for letters in disguised words.
LOOK_ALIKES = str.maketrans("013457@$!", "oieastasi")
WORD = re.compile(r"[^\W_](?:[\w@$*!]*[^\W_])?")
DISGUISED = re.compile(r"[^\W\d_][\d@$*!]+[^\W\d_]")
FEATURES = ("words", "insults", "insult_share", "insults_near_you", "you_share", "capitals",
            "shouting", "exclamations", "punctuation", "disguised")


def _word_of(token: str) -> str:
    return token if token.isalpha() else token.translate(LOOK_ALIKES)


def _forms(word: str) -> set[str]:
    """The stems a word may count for, and the word itself, which ends in a space."""
    return {word[:n] for n in STEM_LETTERS if n <= len(word)} | {word + " "}


@lru_cache(maxsize=4)
def _by_start(stems: frozenset[str]) -> dict[str, tuple[str, ...]]:
    found: dict[str, tuple[str, ...]] = {}
    for stem in stems:
        start = stem[:STEM_LETTERS[0]].rstrip()
        found[start] = (*found.get(start, ()), stem)
    return found


def features(text: str | None, stems: Iterable[str]) -> list[float]:
    """The values named in FEATURES. NULL counts as empty; all are then 0.

    A word is an insult if it starts with one of ``stems``; one that ends in a space is a whole word.
    """
    text = text or ""
    raw = WORD.findall(text)
    words = [_word_of(w) for w in map(str.lower, raw)]
    n = max(1, len(words))
    known, start = _by_start(frozenset(stems)), STEM_LETTERS[0]
    hits = [i for i, w in enumerate(words) if w[:start] in known and f"{w} ".startswith(known[w[:start]])]
    you = sum(w in SECOND_PERSON for w in words)
    near = sum(not SECOND_PERSON.isdisjoint(words[max(0, i - NEAR):i + NEAR + 1]) for i in hits)
    signs = np.bincount(np.frombuffer(text.encode("utf-8", "replace"), np.uint8), minlength=256)
    size, letters = max(1, int(signs.sum())), max(1, int(signs[65:91].sum() + signs[97:123].sum()))
    marks = int(signs[33:48].sum() + signs[58:65].sum() + signs[91:97].sum() + signs[123:127].sum())
    return [float(np.log1p(len(words))), float(len(hits)), len(hits) / n, near / n, you / n,
            float(signs[65:91].sum()) / letters, sum(len(w) > 2 and w.isupper() for w in raw) / n,
            float(signs[33]) / size, marks / size,
            sum(1 for w in raw if not w.isalpha() and DISGUISED.search(w)) / n]


def _features_of(text: Column, stems: frozenset[str]) -> Column:
    @F.pandas_udf("array<double>")
    def measure(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: features(t, stems))
    return measure(text)


def insult_stems(texts: DataFrame, toxic: int) -> frozenset[str]:
    """Words and stems that mark toxic texts; ``texts`` has ``text`` and ``label``.

    Each needs one in a hundred of the ``toxic`` texts, 4 at least, and nine out of ten of the texts
    with it must be toxic. A stem must also be as sure a mark as every such word that starts with it.
    """
    @F.pandas_udf("array<string>")
    def forms(column: pd.Series) -> pd.Series:
        return column.map(lambda t: list(set().union(*map(_forms, {
            _word_of(w) for w in WORD.findall((t or "").lower())}))))

    counts = texts.select(F.explode(forms("text")).alias("form"), "label").groupBy("form").agg(
        F.sum("label").alias("toxic"), F.count(F.lit(1)).alias("n"))
    found = counts.where((F.col("toxic") >= max(4, toxic / 100)) & (F.col("toxic") >= 0.9 * F.col("n")))
    return _surest({r.form: r.toxic / r.n for r in found.collect()})


def _surest(shares: dict[str, float]) -> frozenset[str]:
    """Words, and stems whose share of toxic texts is no lower than that of their words."""
    needed: dict[str, float] = {}
    for word in shares:
        if word.endswith(" "):
            for stem in _forms(word[:-1]):
                needed[stem] = max(needed.get(stem, 0.0), shares[word])
    kept = {form for form, share in shares.items() if share >= needed.get(form, 0.0)}
    # What starts with a shorter stem is found by that one.
    return frozenset(form for form in kept if not any(form[:n] in kept for n in STEM_LETTERS if n < len(form)))


@dataclass
class ToxicityModel:
    """Scores texts. Without trees, every text gets the ``base`` rate."""
    stems: frozenset[str]
    base: float
    trees: GBTClassificationModel | None = None
    curve: IsotonicRegressionModel | None = None

    def score(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """``docs`` as the struct ``row``, and ``score`` from 0 to 1."""
        rows = docs.select(F.struct("*").alias("row"), F.col(text_col).alias("text"))
        if self.trees is None:
            return rows.select("row", F.lit(self.base).alias("score"))
        found = rows.select("row", array_to_vector(_features_of(F.col("text"), self.stems)).alias("features"))
        raw = self.trees.transform(found).withColumn("raw", vector_to_array("probability")[1])
        # The curve is flat in places; a trace of the trees' own output keeps the order there.
        return self.curve.transform(raw).select("row", (0.998 * F.greatest(F.lit(0.0), F.least(
            F.lit(1.0), F.col("calibrated"))) + 0.002 * F.col("raw")).alias("score"))


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
        max_labelled: int = MAX_LABELLED, seed: int = 1) -> ToxicityModel:
    """Learns from the documents that ``labels`` (``id_col``, ``label`` 0 or 1) names.

    At most about ``max_labelled`` of them are used, drawn by a hash of their ids. A quarter of
    those only fits the calibration. Labels that are NULL or name no document are ignored; with
    fewer than two toxic or clean texts in either part, the model knows only the base rate.
    """
    known = labels.where("label IS NOT NULL").select(F.col(id_col).alias("id"), F.col("label").cast("int").alias("label"))
    share = min(1.0, max_labelled / max(1, known.count()))
    draw = F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(1_000_000))
    known = known.where(draw < int(share * 1_000_000)).withColumn("calibrates", draw % 4 == 0)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def of(ids: DataFrame) -> DataFrame:  # never more than about max_labelled ids
        return rows.join(F.broadcast(ids), "id")

    used = saved(of(known).select("id", "label", "calibrates", F.xxhash64("text").alias("copy")), "labelled-ids")
    parts = {r.calibrates: r for r in used.groupBy("calibrates").agg(
        F.sum("label").alias("toxic"), F.count(F.lit(1)).alias("n")).collect()}
    n = sum(r.n for r in parts.values())
    base = sum(r.toxic for r in parts.values()) / n if n else 0.0
    if len(parts) < 2 or any(min(r.toxic, r.n - r.toxic) < 2 for r in parts.values()):
        return ToxicityModel(frozenset(), base)
    # Copies of a text count once.
    once = saved(used.where("NOT calibrates").groupBy("copy").agg(
        F.min("id").alias("id"), F.max("label").alias("label")).drop("copy"), "labelled-once")
    stems = insult_stems(of(once), once.agg(F.sum("label")).head()[0])
    measured = saved(of(known).select("label", "calibrates", _features_of(F.col("text"), stems).alias("values")),
                     "labelled-features").withColumn("features", array_to_vector("values"))
    trees = GBTClassifier(labelCol="label", maxIter=15, maxDepth=3, stepSize=0.3, seed=seed,
                          minInstancesPerNode=5).fit(measured.where("NOT calibrates"))
    raw = trees.transform(measured.where("calibrates")).withColumn("raw", vector_to_array("probability")[1])
    curve = IsotonicRegression(featuresCol="raw", labelCol="label", predictionCol="calibrated").fit(
        raw.select("raw", F.col("label").cast("double").alias("label")))
    return ToxicityModel(stems, base, trees, curve)
