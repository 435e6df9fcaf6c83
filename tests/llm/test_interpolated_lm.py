"""Corpus counts against counting in memory, and the model against the plain baseline."""

import math
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tillroll.llm import interpolated_lm as lm

# Made up for the test: NULL, blanks at the edges, repeated rows, odd letters and a long text.
ODD = [(900, None), (901, ""), (902, " \t\n"), (903, "  Éa b\x0bB "), (904, "b b b"), (904, "b b b"),
       (905, "a b"), (906, "long word " * 30_000)]


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(2)
    phrases = [" ".join(draw.choices([f"w{i}" for i in range(300)], k=6)) for _ in range(60)]
    return [(i, " ".join(draw.choices(phrases, k=draw.randint(1, 9)))) for i in range(400)] + ODD


def tokens_of(text):
    lower = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lower), None]


def scored(spark, texts, learns):
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts], "doc_id long, text string, score string")
    return sorted(map(tuple, lm.score_texts(docs.repartition(3), learns).collect()), key=lambda r: (r[0], r[5]))


def test_counts_and_baseline_are_exact(spark, texts):
    got = scored(spark, texts, F.col("doc_id") % 4 != 1)
    counts = Counter(w for i, t in texts if i % 4 != 1 for w in tokens_of(t))
    n, v = sum(counts.values()), len(counts)
    assert len(got) == len(texts)
    for (i, t), row in zip(sorted(texts, key=lambda r: r[0]), got):
        words = tokens_of(t)
        base = sum(math.log10((counts[w] + 0.5) / (n + 0.5 * (v + 1))) for w in words)
        assert row[:4] == (i, len(words), sum(counts[w] > 0 for w in words), n)
        assert row[4] == pytest.approx(base, rel=1e-9) and -math.inf < row[5] < 0


def test_model_beats_baseline_on_unseen_texts(spark, texts):
    rows = [r for r in scored(spark, texts, F.col("doc_id") % 4 != 1) if r[0] < 900 and r[0] % 4 == 1]
    assert sum(r[5] for r in rows) > 0.7 * sum(r[4] for r in rows)


def test_blocks_and_buckets_do_not_matter(spark, texts, monkeypatch):
    whole = scored(spark, texts, F.lit(True))
    monkeypatch.setattr(lm, "BLOCK_TOKENS", 500)
    monkeypatch.setattr(lm, "ENTRIES_AT_ONCE", 70)
    for a, b in zip(whole, scored(spark, texts, F.lit(True))):
        assert a == pytest.approx(b, rel=1e-9)


def test_memory_of_a_bucket_stays_near_its_entries():
    """Adding up a million entries takes less than 60 bytes each, answers of 16 bytes included."""
    keys = [np.sort(np.random.default_rng(i).integers(0, 2**60, 25_000, np.uint64)) for i in range(40)]
    requests = pa.table({
        "kind": [lm.PAIR] * 40, "bucket": [0] * 40, "block": range(40), "use": [lm.COUNTED, lm.DELETED] * 20,
        "keys": [lm.to_bytes(np.diff(k, prepend=np.uint64(0))) for k in keys],
        "counts": [lm.to_bytes(np.ones(len(k), np.uint32)) for k in keys]})
    tracemalloc.start()
    answers = lm._added_up(requests)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert sum(answers["tokens"].to_pylist()) == 1_000_000 and peak < 60_000_000


def test_nothing_learned_and_nothing_to_score(spark, texts):
    for row in scored(spark, texts[:5], F.lit(False)):
        assert row[2:5] == (0, 0, 0.0)
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert lm.score_texts(docs, F.lit(True)).count() == 0


def test_weights_are_mixtures():
    weights = lm.learned_weights([(3, 0.5, 0.01, 20.0), (3, 0.0, 0.02, 10.0), (9, 0.9, 0.1, 1e6)], 1e-3)
    assert weights.sum(axis=1) == pytest.approx(1) and (weights >= 0).all()
    assert weights[0][0] == 0 and weights[9][0] > weights[3][0] > 0
