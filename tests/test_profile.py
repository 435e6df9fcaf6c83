"""The profile of a table against counting its values one by one."""

import datetime as dt
from collections import Counter

from tillroll.plans.profile import profile_columns, profile_sources
from tillroll.plans.tables import Retail
from tillroll.schemas import RAW_SCHEMAS


def expected(values):
    known = Counter(str(v) for v in values if v is not None)
    timed = any(isinstance(v, dt.datetime) for v in values)
    out = [len(values), values.count(None), len(known)]
    if timed or not known:
        return (*out, None, None, None, None)
    top = min(known, key=lambda v: (-known[v], v))
    return (*out, min(map(len, known)), max(map(len, known)), top, known[top])


def test_profile(spark, odd_dir):
    got = {(r[0], r[1]): tuple(r)[2:] for r in profile_sources(spark, odd_dir).collect()}
    want = {}
    for name in RAW_SCHEMAS:
        table = Retail(spark, odd_dir).raw(name)
        for column, values in zip(table.columns, zip(*table.collect())):
            want[name, column] = expected(values)
    assert got == want


def test_ties_odd_texts_and_empty_tables(spark):
    # Made up for the test.
    texts = ["NULL", "", "é", "é", "𝄞", "𝄞", "￿", "￿", None]
    df = spark.createDataFrame([(t, -7 if t else None) for t in texts], "a string, n bigint")
    got = {r[0]: tuple(r)[1:] for r in profile_columns(df).collect()}
    assert got == {"a": (9, 1, 6, 0, 4, "￿", 2), "n": (9, 2, 1, 2, 2, "-7", 7)}
    assert [tuple(r) for r in profile_columns(df.limit(0).select("a")).collect()] == [("a", 0, 0, 0, None, None, None, None)]
