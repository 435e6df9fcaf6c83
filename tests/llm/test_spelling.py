"""Near words against comparing all pairs by edits."""

import random
import re
from collections import Counter

import pytest

from tillroll.llm import spelling


def edits(word, letters):
    """Everything one deletion, replacement or insertion away."""
    cut = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    out = {a + b[1:] for a, b in cut if b}
    out |= {a + c + rest for a, b in cut for c in letters for rest in (b, b[1:])}
    return out - {word}


def expected(texts):
    counts = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) if len(w) > 6)
    counts = {w: n for w, n in counts.items() if n > 1}
    letters, rows = set("".join(counts)), {}
    for word, n in counts.items():
        near = edits(word, letters) & counts.keys()
        form = min(near, key=lambda w: (-counts[w], w), default=None)
        if form and counts[form] < 10 * n:
            form = None
        rows[word] = [form, word, n, len(near), counts[form] if form else None]
    for word, row in rows.items():
        while rows[row[1]][0]:
            row[1] = rows[row[1]][0]
    return {w: tuple(r) for w, r in rows.items()}


@pytest.fixture(scope="module")
def texts():
    """Made up for the test: few letters, so that most words are near others; chains of forms."""
    draw = random.Random(8)
    words = ["".join(draw.choices("abé", k=draw.randint(6, 10))) for _ in range(500)]
    chain = " ".join(w + " " for w, n in (("mistakes", 2500), ("mistaks", 240), ("mistakks", 22), ("mistakkss", 2)) for _ in range(n))
    long = "ab" * 3_000
    return [*(" ".join(draw.choices(words, k=20)) for _ in range(300)), chain, None, "", "Mistakes, MISTAKES; É-Éclairs éclairs\n",
            f"{long} {long}b {long[1:]} {long} {long}b {long[1:]} {long[:1000]}c{long[1001:]} " * 2, "aaaaaaaa aaaaaaa " * 3, "short words"]


def got(spark, texts):
    docs = spark.createDataFrame([(1, t, "x") for t in texts], "doc_id long, text string, word string")
    rows = spelling.spelling_variants(docs.repartition(3)).collect()
    assert len({r[0] for r in rows}) == len(rows)
    return {r[0]: tuple(r)[1:] for r in rows}


def test_all_near_words_are_found(spark, texts):
    short = [t for t in texts if not t or len(t) < 50_000 and "ab" * 50 not in t]
    want = expected(texts[:300] + short[-6:] + [texts[300]])
    assert want["mistakkss"][1] == "mistakes"
    assert got(spark, texts[:300] + short[-6:] + [texts[300]]) == want


def test_small_blocks_and_tasks_and_long_words(spark, texts, monkeypatch):
    whole = got(spark, texts)
    long = {w: r for w, r in whole.items() if len(w) > 5_000}
    assert sorted((len(w), r[3]) for w, r in long.items()) == [(5999, 1), (6000, 1), (6000, 3), (6001, 1)]
    for name, value in {"BLOCK": 4, "CELLS": 64, "ROWS_PER_TASK": 900, "WORDS_AT_ONCE": 50}.items():
        monkeypatch.setattr(spelling, name, value)
    assert got(spark, texts[:300]) == expected(texts[:300])


def test_nothing_to_count(spark):
    assert got(spark, [None, "", "few short ones"]) == {}
