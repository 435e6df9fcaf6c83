"""Phrases against a search in the sample, and languages of held-out texts."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tillroll.llm import language_id as lid


def phrases_of(text, sample):
    n, at = 0, 0
    while at < len(text):
        end = at + 1
        while end < len(text) and text[at:end + 1] in sample:
            end += 1
        n, at = n + 1, end
    return n


def test_phrases_are_the_longest_stretches_of_the_sample():
    draw = random.Random(5)
    for _ in range(100):
        sample = "".join(draw.choices("abc ", k=draw.randint(1, 80))).split()
        sample = " ".join(sample)
        texts = [" ".join("".join(draw.choices("abcd ", k=draw.randint(0, 60))).split()) for _ in range(5)]
        learned = lid.learn_sample("x", pa.array([sample]))
        got = lid.phrases(learned, *lid.letters(pa.array(texts)))
        assert got.tolist() == [phrases_of(t, sample) for t in texts]


def test_letters():
    points, sizes = lid.letters(pa.array(["Ab,  c1D!", None, "...", "", " É", "x"]))
    assert "".join(map(chr, points)) == "ab c d éx" and sizes.tolist() == [7, 0, 0, 0, 1, 1]


@pytest.fixture(scope="module")
def made_up():
    """Made-up languages for the test: words of different syllables, one with letters of many shapes."""
    draw = random.Random(6)
    syllables = {"aa": "ka lo mi ten dra", "bb": "ça lo né tion que", "cc": "".join(f"{chr(0x4E00 + i)} " for i in range(300))}

    def text(lang, n):
        return " ".join("".join(draw.choices(syllables[lang].split(), k=draw.randint(1, 4))) for _ in range(n))
    return [(i, text(lang, draw.randint(3, 60)), lang) for i, lang in enumerate(["aa", "bb", "cc"] * 60)], text


def test_held_out_texts(spark, made_up):
    rows, text = made_up
    odd = [(900, None, "aa"), (901, "", "aa"), (902, "kalo", None), (0, rows[0][1], "aa")]
    docs = spark.createDataFrame([(i, t, lang, "x") for i, t, lang in rows + odd], "doc_id long, text string, lang string, score string")
    model = lid.fit(docs.repartition(3), sample_letters=3_000)
    assert [s.language for s in model.samples] == ["aa", "bb", "cc"]
    fresh = [(i, text(lang, 8), lang) for i, lang in enumerate(["aa", "bb", "cc"] * 30)]
    fresh += [(90, None, "und"), (91, "12 !?", "und"), (92, "", "und"), (93, text("bb", 50_000), "bb")]
    got = model.predict(spark.createDataFrame(fresh, "score long, text string, language string")).collect()
    assert len(got) == len(fresh)
    assert sum(r.row.language == r.language for r in got) >= len(fresh) - 1
    assert all((r.score == 0) == (r.language == "und") and 0 <= r.score <= 1 for r in got)


def test_nothing_learned(spark):
    docs = spark.createDataFrame([(1, "text", None)], "doc_id long, text string, lang string")
    assert [tuple(r)[1:] for r in lid.fit(docs).predict(docs).collect()] == [("und", 0.0)]
    assert lid.fit(docs.limit(0)).predict(docs.limit(0)).count() == 0
