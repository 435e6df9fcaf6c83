"""Runs against a search of all periods, on strings that are hard for it."""

import random
import re

import numpy as np
from pyspark.sql import functions as F

from tillroll.llm.periodic_runs import collapse_repeats, find_runs


def every_run(words, least=12):
    """Start, end and smallest period of all runs, by trying every period everywhere."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        for i in range(period, len(words) + 1):
            if i == len(words) or words[i] != words[i - period]:
                if i - start >= max(least, 2 * period):
                    found.setdefault((start, i), period)
                start = i - period + 1
    return sorted((s, p, e) for (s, e), p in found.items())


def hard_texts(draw):
    """Made up for the test: few letters, broken and nested repeats, and repeats out of step."""
    for _ in range(100):
        letters = "ab" if draw.random() < 0.6 else "abcd"
        yield "".join(draw.choices(letters, k=draw.randint(0, 150)))
        unit = "".join(draw.choices(letters, k=draw.randint(1, 6)))
        yield "".join((unit * 60)[:draw.randint(1, 120)] for _ in range(draw.randint(2, 4)))
        inner = (unit * 40)[:draw.randint(20, 90)] + draw.choice(["", "x", "ab"])
        text = (inner * 5)[draw.randint(0, 20):][:draw.randint(100, 400)]
        yield text
        at = draw.randrange(len(text))
        yield text[:at] + draw.choice("abx") + text[at + draw.randint(0, 1):]
    fibonacci = ["a", "ab"]
    while len(fibonacci[-1]) < 600:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    yield fibonacci[-1]


def test_all_runs_with_their_smallest_periods():
    codes = {c: np.uint64(hash((c, 1)) % 2**64) for c in "abcdx"}
    for text in hard_texts(random.Random(3)):
        words = np.array([codes[c] for c in text], np.uint64)
        got = [(s, p, e) for s, e, p in find_runs(words, len(words)).tolist()]
        assert got == every_run(text), text


def collapsed(words):
    dropped = set()
    for start, period, end in every_run(words):
        dropped.update(range(start + period, end))
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_texts_without_their_repeats(spark):
    draw = random.Random(4)
    line = "buy now and save \t more"
    texts = [None, "", " \n", "no repeats here", "a a a a a a a a a a a", "a " * 12, f"start {line * 9} end", f" {line} " * 7,
             "é É " * 40_000, " ".join(draw.choices("abc", k=400)), "one", *(" ".join(draw.choices("ab", k=60)) for _ in range(30))]
    rows = [(i % 12, t, "x") for i, t in enumerate(texts)] * 2  # ids and rows that repeat
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string").repartition(3)
    got = collapse_repeats(docs).select("row.text", F.expr("transform(runs, r -> array(r.start, r.period, r.start + r.length))"), "collapsed")
    got = got.collect()
    assert len(got) == len(rows)
    for text, runs, short in got:
        if text is None or len(text) < 10_000:
            words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
            assert (list(map(tuple, runs)), short) == (every_run(words), collapsed(words))
        else:
            assert (runs, short) == ([[0, 2, 80_000]], "é É")
    assert collapse_repeats(docs.limit(0)).count() == 0
