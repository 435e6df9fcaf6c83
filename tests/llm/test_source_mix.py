"""Quotas, flows and drawn documents of a training mix."""

import random
from collections import Counter

from pyspark.sql import functions as F

from tillroll.llm.source_mix import fair_targets, measured, mix, mixed_documents, route


def test_targets_share_everything_that_fits():
    assert fair_targets([100, 100], [1, 3]) == [50.0, 150.0]
    # The small source stops at 3 x 10; the others share the rest by weight.
    assert fair_targets([10, 400, 590], [2, 1, 1]) == [30.0, 485.0, 485.0]
    assert fair_targets([0, 5], [1, 1]) == [0.0, 5.0]


def test_routes_meet_quotas_before_repeating():
    members = {"a": ["x"], "b": ["y"], "ab": ["x", "y"]}
    flow = route({"a": 10, "b": 50, "ab": 40}, members, {"x": 50, "y": 50})
    assert flow == {("a", "x"): 10, ("ab", "x"): 40, ("b", "y"): 50}
    # x has only the shared words; y must give them back and repeat its own.
    flow = route({"b": 30, "ab": 30}, members, {"x": 60, "y": 50})
    assert flow[("ab", "x")] == 60 and flow[("b", "y")] == 50


def test_mix_meets_targets(spark):
    draw = random.Random(5)
    rows = [(i, "w " * draw.choice([0, 1, 5, 20, 300, 900]), draw.choice(["a", "b", None]), 7) for i in range(900)]
    rows += [(1000 + i, "w " * 10, "rare", 7) for i in range(20)] + [(5, "again", "a", 7), (None, None, "a", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, copies int")
    weigh = lambda sources: [1 + (s == "b") for s in sources]
    chosen, sources = mix(measured(docs, F.array("source")), weigh)
    got = chosen.collect()
    assert len(got) == len(rows) and {r.copies for r in got} <= {0, 1, 2, 3}
    assert list(sources) == ["a", "b", "rare", None]
    for name, (size, target) in sources.items():
        label = "[null]" if name is None else f'["{name}"]'
        mine = [r for r in got if r.sources == label]
        assert sum(r.size for r in mine) == size
        assert abs(sum(r.size * r.copies for r in mine) - target) <= 5
    again, _ = mix(measured(docs.repartition(7), F.array("source")), weigh)
    assert Counter(map(tuple, again.collect())) == Counter(map(tuple, got))

    used = mixed_documents(docs, F.array("source"), weigh)
    assert used.schema == docs.schema
    want = Counter({r.id: r.copies for r in got if r.copies and r.id not in (5, None)})
    assert Counter(r.doc_id for r in used.collect() if r.doc_id not in (5, None)) == want


def test_short_documents_fill_the_gap_before_a_huge_one(spark):
    rows = [(10_000 * s + i, "w " * (4 if i else 4000), f"s{s:02}") for s in range(12) for i in range(2001)]
    rows += [(200_000 + i, "w " * 100, "z") for i in range(480)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    chosen, sources = mix(measured(docs, F.array("source")), lambda names: [20 if s == "z" else 1 for s in names])
    taken = {r.sources: r.n for r in chosen.groupBy("sources").agg(F.sum(F.col("size") * F.col("copies")).alias("n")).collect()}
    for name, (_, target) in sources.items():
        assert 0 <= target - taken[f'["{name}"]'] < (100 if name == "z" else 4)


def test_shared_documents_and_empty_tables(spark):
    docs = spark.createDataFrame([(i, "w " * 10, ["x", "y"] if i % 2 else ["x"]) for i in range(100)] + [
        (200, "alone", None), (201, "alone", [])], "doc_id long, text string, sources array<string>")
    chosen, sources = mix(measured(docs, F.col("sources")), lambda names: [1] * len(names))
    assert sources["x"][0] == 1000 and sources["y"][0] == 500
    taken = chosen.groupBy("sources").agg(F.sum(F.col("size") * F.col("copies"))).collect()
    assert sum(n for _, n in taken) == round(sum(t for _, t in sources.values()))
    assert mixed_documents(docs.limit(0), F.col("sources"), lambda names: []).count() == 0
