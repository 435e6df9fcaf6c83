"""Toxicity scores on held-out texts, and on rows that carry nothing to learn from."""

import random

import pytest

from tillroll.llm.toxicity import FEATURES, features, fit

INSULTS = ("grumbol", "snarkle", "blethrix")  # made-up insults for the test


def made_up_texts(n, seed):
    draw = random.Random(seed)
    words = ["".join(draw.choices("aeiourstln", k=6)) for _ in range(400)]
    for i in range(n):
        text = draw.choices(words, k=draw.randint(5, 80))
        if i % 5 == 0:
            text[draw.randrange(len(text))] = f"you {draw.choice(INSULTS)}{draw.choice(['', 's', 'ish'])}"
        yield i + seed * 10_000, " ".join(text), int(i % 5 == 0)


def test_features():
    text = "YOU gru.mb0ls, n0t you! fine"
    got = dict(zip(FEATURES, features("You are a GRUMB0L! fine", {"grum"})))
    assert got["insults"] == 1 and got["insult_share"] == got["insults_near_you"] == got["you_share"] == 0.2
    assert got["exclamations"] == 1 / 23 and got["disguised"] == 0.2
    assert features(None, {"grum"}) == features("", set()) == [0.0] * len(FEATURES)
    assert len(features(text * 50_000, {"grum"})) == len(FEATURES)


def test_held_out_accuracy(spark):
    train, test = list(made_up_texts(600, 1)), list(made_up_texts(300, 2))
    schema = "doc_id long, text string, score string"
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in train], schema)
    labels = spark.createDataFrame([(i, y) for i, _, y in train] + [(-1, 1), (10_001, None)],
                                   "doc_id long, label int")
    model = fit(docs, labels)
    assert {s[:4] for s in INSULTS} <= model.stems
    odd = [(None, None, None), (7, "", "x"), (7, "", "x")]
    scored = model.score(spark.createDataFrame([(i, t, "x") for i, t, _ in test] + odd, schema)).collect()
    assert len(scored) == 303 and all(0 <= r.score <= 1 for r in scored)
    assert {r.row.score for r in scored} == {"x", None}
    truth = {i: y for i, _, y in test}
    right = sum((r.score >= 0.5) == truth[r.row.doc_id] for r in scored if r.row.doc_id in truth)
    assert right >= 290


def test_insults_that_start_like_clean_words(spark):
    # Made-up insults; every clean text has words that share their first letters.
    pairs = [("grumbol", "grumling"), ("snarkle", "snarfen"), ("zot", "zotter")]

    def texts(n, seed):
        for i, (_, text, toxic) in enumerate(made_up_texts(n, seed)):
            insult, clean = pairs[i // 5 % 3]
            words = [w for w in text.split() if not w.startswith(INSULTS) and w != "you"]
            yield i + seed * 10_000, " ".join([*words, insult if toxic else clean]), toxic

    train, test = list(texts(600, 3)), list(texts(300, 4))
    docs = spark.createDataFrame([(i, t) for i, t, _ in train], "doc_id long, text string")
    model = fit(docs, spark.createDataFrame([(i, y) for i, _, y in train], "doc_id long, label int"))
    for insult, clean in pairs:
        found = [dict(zip(FEATURES, features(w, model.stems)))["insults"] for w in (insult, clean)]
        assert found == [1, 0]
    scored = model.score(spark.createDataFrame([(i, t) for i, t, _ in test], docs.schema)).collect()
    truth = {i: y for i, _, y in test}
    assert sum((r.score >= 0.5) == truth[r.row.doc_id] for r in scored) >= 290


@pytest.mark.parametrize("label", [[], [0] * 9, [1] * 9])
def test_nothing_to_learn(spark, label):
    docs = spark.createDataFrame([(i, "a b") for i in range(9)], "doc_id long, text string")
    labels = spark.createDataFrame(list(enumerate(label)), "doc_id long, label int")
    want = float(label[0]) if label else 0.0
    assert {r.score for r in fit(docs, labels).score(docs).collect()} == {want}
