"""Exact copies against a brute-force grouping."""

import hashlib
import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from tillroll.llm.exact_dedup import copy_groups, without_copies

SCHEMA = "doc_id long, text string, digest string, keep_id int"
# Made up for the test: copies that differ in blanks only, NULL and blank texts, a repeated row.
ROWS = [(1, "a  b\tc", "x", 1), (5, "a b c", "y", 2), (0, "a b\n\x0bc", None, 3), (7, None, "z", 4),
        (6, "", "z", 5), (8, " ", "z", 6), (9, "\t\n", "z", 7), (10, "a b c ", "q", 8),
        (11, "ä " * 40_000, "long", 9), (12, "ä  " * 40_000, "long", 10), (13, "once", "o", 11),
        (13, "once", "o", 11), (14, "a\u00a0b", "o", 12), (15, "A b c", "o", 13)]


def expected(rows):
    groups = defaultdict(list)
    for r in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", r[1] or "")].append(r[0])
    return sorted((i, min(ids), len(ids), i == min(ids)) for ids in groups.values() for i in ids)


def test_groups_match_brute_force(spark):
    got = copy_groups(spark.createDataFrame(ROWS, SCHEMA).repartition(5))
    assert sorted(tuple(r)[:4] for r in got.collect()) == expected(ROWS)
    want = hashlib.sha256(b"a b c").hexdigest()
    assert [bytes(r.digest).hex() for r in got.where("doc_id = 5").collect()] == [want]


def test_texts_decide_when_digests_collide(spark):
    weak = copy_groups(spark.createDataFrame(ROWS, SCHEMA).repartition(3),
                       digest=lambda t: F.unhex(F.substring(F.sha2(t, 256), 1, 1)))
    assert sorted(tuple(r)[:4] for r in weak.collect()) == expected(ROWS)


def test_kept_rows_have_all_columns(spark):
    docs = spark.createDataFrame(ROWS, SCHEMA)
    kept = without_copies(docs)
    assert kept.schema == docs.schema
    want = {i for i, keep, _, _ in expected(ROWS) if i == keep}
    assert sorted(r.doc_id for r in kept.collect()) == sorted(want)


def test_missing_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a"), (None, "a"), (3, "b"), (None, "b")],
                                 "doc_id long, text string")
    assert sorted(map(str, without_copies(docs).collect())) == [
        "Row(doc_id=3, text='b')", "Row(doc_id=None, text='a')"]
    assert copy_groups(docs.limit(0)).count() == without_copies(docs.limit(0)).count() == 0


def test_copies_of_a_common_text_spread_over_tasks(spark):
    texts = F.when(F.col("id") % 2 == 0, "the same").otherwise(F.concat(F.lit("text "), F.floor(F.col("id") / 4)))
    docs = spark.range(8000).select(F.col("id").alias("doc_id"), texts.alias("text"))
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = copy_groups(docs).select("keep_id", "group_size", F.spark_partition_id().alias("task")).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    tasks = Counter(r.task for r in found)
    assert sum(r.group_size == 4000 and r.keep_id == 0 for r in found) == 4000 and len(found) == 8000
    assert max(tasks.values()) < 1.3 * 8000 / 8
