"""Near copies against comparing every pair of texts."""

import random
import re

import numpy as np
import pytest

from tillroll.llm import near_copies as nc


def made_up_texts():
    draw = random.Random(11)
    words = [f"w{i}" for i in range(2000)]
    rows, n = [], 0
    for size in (1, 1, 3, 8, 40, 2, 5, 1, 90):
        base = draw.choices(words, k=draw.randint(60, 400))
        for _ in range(size):
            text = base.copy()
            for _ in range(draw.randint(0, len(text) // 40)):
                text[draw.randrange(len(text))] = draw.choice(words)
            rows.append((n := n + 1, " ".join(text)))
    # Made up for the test: NULL, blanks, short and equal texts, a shared passage, and a long text.
    passage = " ".join(words[:80])
    return rows + [(500, None), (501, ""), (502, " \t"), (503, "one two"), (504, "One  two"), (505, "one two three"),
                   (506, "a b c d é"), (507, "A b,\nc *** d É!"), (508, "?! ..."), *((600 + i, f"{passage} {' '.join(draw.choices(words, k=99))}")
                                                          for i in range(30)), (700, "long run of words " * 20_000)]


def brute_force(rows):
    def runs(text):
        w = re.findall(r"\w+", (text or "").lower())
        return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    sets = {i: runs(t) for i, t in rows}
    links = {i: {j for j, b in sets.items() if i != j and a and b and len(a & b) / len(a | b) >= 0.8}
             for i, a in sets.items()}
    group = {}
    for i in sorted(sets):
        stack = [i]
        while stack:
            j = stack.pop()
            if j not in group:
                group[j] = i
                stack += links[j]
    copy = {i: min([j for j in links[i] if sets[i] == sets[j]] + [i]) for i in sets}
    return sorted((i, copy[i], group[i], len(links[i])) for i in sets)


@pytest.mark.parametrize("block", [16, 512])
def test_finds_every_link(spark, block, monkeypatch):
    monkeypatch.setattr(nc, "BLOCK", block)
    monkeypatch.setattr(nc, "TEXTS_PER_TASK", 60)
    rows = made_up_texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, node string")
    assert sorted(map(tuple, nc.near_copies(docs.repartition(4)).collect())) == brute_force(rows)


def test_repeated_and_missing_ids(spark):
    text = "one two three four five six seven"
    docs = spark.createDataFrame([(1, text), (1, text), (2, text + " eight"), (3, text), (None, text), (2, "other")],
                                 "doc_id long, text string")
    got = nc.near_copies(docs).collect()
    assert sorted(r.doc_id for r in got) == [1, 1, 2, 2, 3]
    assert {r.copy_id for r in got if r.doc_id in (1, 3)} == {1}
    assert nc.near_copies(docs.limit(0)).count() == 0


def test_pruning_keeps_pairs_above_the_threshold():
    draw = np.random.default_rng(5)
    for similarity, least in ((0.8, 0.999), (0.9, 1.0)):
        same = draw.random((4000, nc.BANDS * nc.BAND_SIZE)) < similarity
        signatures = np.concatenate([np.zeros_like(same, np.uint16), (~same).astype(np.uint16)])
        left, _ = nc.probable_pairs(signatures, np.arange(4000), np.arange(4000, 8000))
        assert len(left) >= least * 4000
    far = (draw.random((4000, 180)) > 0.4).astype(np.uint16)
    assert not len(nc.probable_pairs(np.concatenate([0 * far, far]), np.arange(4000), np.arange(4000, 8000))[0])


def test_different_texts_of_one_id(spark):
    texts = [" ".join(f"{name}{i}" for i in range(60)) for name in "abc"]
    rows = [(1, texts[0]), (2, texts[1]), (2, texts[0] + " end"), (3, texts[1] + " end"), (4, texts[2]),
            (4, texts[2] + " end"), (None, texts[0])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((r.doc_id, r.group_id, r.links) for r in nc.near_copies(docs).collect())
    assert got == [(1, 1, 1), (2, 1, 1), (2, 2, 1), (3, 2, 1), (4, 4, 1), (4, 4, 1)]
    kept = [tuple(r) for r in nc.without_near_copies(docs).collect()]
    assert {rows[0], rows[1], rows[6]} < set(kept) and sorted(i or 0 for i, _ in kept) == [0, 1, 2, 4]
