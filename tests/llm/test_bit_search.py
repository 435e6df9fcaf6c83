"""The bit-sliced index against scoring every vector."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.llm import bit_search
from tillroll.llm.bit_search import add_slices, top_products

NAN = float("nan")


def brute_force(rows, k):
    usable = {i: [int(np.floor(1024 * x)) for x in v] for i, v, *_ in rows
              if i is not None and v and all(x is not None and np.isfinite(x) for x in v)}
    out = []
    for q, w in usable.items():
        scored = sorted((-sum(a * b for a, b in zip(v, w)), i) for i, v in usable.items()
                        if i != q and len(v) == len(w))
        out += [(q, n + 1, i, -s) for n, (s, i) in enumerate(scored[:k])] if q % 3 == 0 else []
    return sorted(out)


def test_bitmaps_add_up():
    values = np.random.default_rng(3).integers(0, 2, (5, 9, 100)).astype(bool)
    total = add_slices([[bit_search._packed(v)] for v in values])
    bits = [np.unpackbits(t.view(np.uint8), bitorder="little")[:100].astype(int) for t in total]
    assert (sum(b << p for p, b in enumerate(bits)) == sum(v.sum(0) << p for p, v in enumerate(values))).all()


@pytest.mark.parametrize("block", [7, 10_000])
def test_search_is_exact(spark, block, monkeypatch):
    monkeypatch.setattr(bit_search, "VECTORS_PER_BLOCK", block)
    monkeypatch.setattr(bit_search, "QUERIES_PER_BLOCK", block)
    made = np.random.default_rng(7)
    rows = [(i, (made.normal(size=8) * 0.3).tolist(), "x") for i in range(90)]
    rows += [(100 + i, [0.25] * 8, "tie") for i in range(12)]
    # Made up for the test: vectors that take no part, zeros, other lengths and huge components.
    rows += [(201, None, ""), (204, [], ""), (207, [NAN] * 8, ""), (210, [None, 1.0], ""), (213, [0.0] * 8, ""),
             (216, [1.0, 2.0], ""), (217, [-1.0, 0.5], ""), (218, [float("inf")] * 8, ""), (219, [3e5] + [1e-3] * 7, "")]
    got = top_products(spark.createDataFrame(rows, "vec_id long, embedding array<double>, score string"),
                       F.col("vec_id") % 3 == 0, 5)
    assert sorted(map(tuple, got.collect())) == brute_force(rows, 5)


def test_no_rows(spark):
    assert top_products(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.lit(True)).count() == 0
