"""Readers of paged documents, API call logs, CSV and JSON, on made-up inputs."""

import datetime as dt
import json

from tillroll.schemas import  RAW_STORE_RESPONSES
from tillroll.sources.paged import CARD_HEADER, parse_card_pages
from tillroll.sources.rest import fetch_store_records, stores_without_usable_response


def test_card_pages(spark):
    # Made-up card pages: header, blank lines, a merged-cell line and a trailing line feed.
    page = "\n".join([CARD_HEADER, "4111\t01/26\tAcme\t2001-03-04", "", "bad line",
                      "?4111\t01/26\t\t2001-03-04", ""])
    df = spark.createDataFrame([("d2.pdf", 1, page), ("d1.pdf", 2, CARD_HEADER)],
                               "doc_name string, page_number int, page_text string")
    rows = sorted(tuple(r) for r in parse_card_pages(df).collect())
    assert rows == [
        ("d2.pdf", 1, 2, "4111", "01/26", "Acme", "2001-03-04", True),
        ("d2.pdf", 1, 4, None, None, None, None, False),
        ("d2.pdf", 1, 5, "?4111", "01/26", None, "2001-03-04", True),
    ]


def test_store_records_take_latest_usable_call(spark):
    t0 = dt.datetime(2024, 3, 4, 8, 0, 0)
    body = lambda staff: json.dumps({"index": 3, "store_code": "AB-1", "staff_numbers": staff,
                                     "lat": None, "address": "1 Road\nTown"})
    calls = [
        (3, 500, t0, None),
        (3, 200, t0 + dt.timedelta(seconds=1), body("12")),
        (3, 200, t0 + dt.timedelta(seconds=2), body("13")),
        (3, 200, t0 + dt.timedelta(seconds=3), '{"index": 3, "store_code": "AB'),  # truncated
        (4, 200, t0, "[1, 2]"),
        (4, 504, t0 + dt.timedelta(seconds=1), None),
    ]
    df = spark.createDataFrame(calls, RAW_STORE_RESPONSES)
    got = fetch_store_records(df).collect()
    assert len(got) == 1
    r = got[0]
    assert (r.store_number, r.attempts, r["index"], r.staff_numbers, r.lat, r.address) == (
        3, 4, 3, "13", None, "1 Road\nTown")
    assert r.fetched_at == t0 + dt.timedelta(seconds=2)
    assert [tuple(x) for x in stores_without_usable_response(df).collect()] == [(4, 2)]


def test_parallel_fetch_with_file_backed_api(spark, tmp_path):
    # A made-up store API answered from local files; store 2 times out, store 3 sends junk.
    from tillroll.sources.rest import fetch_store_pages
    for n in range(5):
        if n != 2:
            body = "{not json" if n == 3 else json.dumps({"index": n, "store_code": f"S-{n}"})
            (tmp_path / f"{n}.json").write_text(body)
    folder = str(tmp_path)

    def fetch(store_number):
        import os
        path = os.path.join(folder, f"{store_number}.json")
        if not os.path.exists(path):
            return 504, None
        with open(path) as f:
            return 200, f.read()

    calls = fetch_store_pages(spark, 5, fetch, partitions=3).persist()
    assert calls.count() == 5
    records = {r.store_number: r.store_code for r in fetch_store_records(calls).collect()}
    assert records == {0: "S-0", 1: "S-1", 4: "S-4"}
    assert sorted(r.store_number for r in stores_without_usable_response(calls).collect()) == [2, 3]
    calls.unpersist()


def test_parallel_fetch_with_retries(spark):
    # A made-up store API: store 0 answers at the second try, store 1 was never called.
    from datetime import datetime

    from tillroll.sources.rest import fetch_store_pages
    tries = [(503, None, datetime(2024, 1, 1)), (200, '{"index": 0, "store_code": "S-0"}', datetime(2024, 1, 2))]
    calls = fetch_store_pages(spark, 2, lambda n: [] if n else tries)
    assert sorted((r.store_number, r.http_status, r.body, r.fetched_at) for r in calls.collect()) == [
        (0, 200, *tries[1][1:]), (0, 503, *tries[0][1:])]
    record = fetch_store_records(calls).first()
    assert (record.store_code, record.attempts, record.fetched_at) == ("S-0", 2, tries[1][2])
