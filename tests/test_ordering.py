"""Whole-table order operators against single-window brute force, over several key ranges."""

import random
from collections import Counter

import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from tillroll.operators.ordering import dense_row_index, previous_value


def test_dense_index_spans_ranges(spark):
    random.seed(3)
    keys = random.sample(range(-10_000, 10_000), 3_000)
    df = spark.createDataFrame([(k, f"v{k}") for k in keys], "k long, v string").repartition(7)
    got = dense_row_index(df, ["k"], "i", partitions=15).toPandas().sort_values("k")
    assert list(got["i"]) == list(range(len(keys)))


def test_dense_index_composite_string_keys(spark):
    rows = [(f"doc{d % 5}", p, line) for d in range(40) for p in range(1, 4) for line in (1, 3, 7)]
    rows = list(dict.fromkeys(rows))
    df = spark.createDataFrame(rows, "doc string, page int, line int")
    got = dense_row_index(df, ["doc", "page", "line"], "i", partitions=150).toPandas()
    want = sorted(rows)
    got = got.sort_values("i")
    assert [tuple(r) for r in got[["doc", "page", "line"]].itertuples(index=False)] == want


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 50), st.sampled_from(["a", "b", None])), min_size=1,
                max_size=120))
def test_previous_value_matches_lag(spark, rows):
    df = spark.createDataFrame(rows, "t long, tag string")
    keys = ["t", "tag"]
    got = previous_value(df, keys, "t", "prev", partitions=200).toPandas()
    want = df.withColumn("prev", F.lag("t").over(Window.orderBy(*keys))).toPandas()
    cols = ["t", "tag", "prev"]
    norm = (lambda p: Counter(tuple(None if pd.isna(v) else v for v in r)
                              for r in p[cols].itertuples(index=False)))
    assert norm(got) == norm(want)


def test_running_total_matches_cumsum(spark):
    random.seed(9)
    rows = [(i, random.choice([None, 1.5, 2.0, 7.25])) for i in random.sample(range(5000), 900)]
    df = spark.createDataFrame(rows, "k long, v double")
    from tillroll.operators.ordering import running_total
    got = running_total(df, ["k"], "v", "run", partitions=30).toPandas().sort_values("k")
    want = pd.Series([v or 0.0 for _, v in sorted(rows)]).cumsum().tolist()
    assert [round(x, 6) for x in got["run"]] == [round(x, 6) for x in want]


def test_gap_means_with_interleaved_year_texts(spark):
    # Made-up sale times where two year texts ("993", "0993") share one calendar year.
    import datetime as dt
    from tillroll.plans.reports import _mean_gap_by_year, _mean_gap_by_year_ordered
    rows = [("993", dt.datetime(993, 1, 1, 0, 0, 0), 1), ("0993", dt.datetime(993, 1, 1, 1, 0, 0), 2),
            ("993", dt.datetime(993, 1, 1, 3, 0, 0), 1), ("994", dt.datetime(994, 1, 1), 1)]
    df = spark.createDataFrame(rows, "year string, sale_time timestamp_ntz, _w long")
    got = {r.year: r._mean_us for r in _mean_gap_by_year(df).collect()}
    hour = 3_600_000_000
    assert got == {"0993": hour // 2, "993": 2 * hour, "994": (dt.datetime(994, 1, 1)
                   - dt.datetime(993, 1, 1, 3)) // dt.timedelta(microseconds=1)}
    contiguous = df.where("year != '0993'")
    assert sorted(_mean_gap_by_year(contiguous).collect()) == sorted(
        _mean_gap_by_year_ordered(contiguous).collect())
