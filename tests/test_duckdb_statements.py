"""Every job that has a DuckDB statement returns exactly the statement's rows."""

import datetime
from collections import Counter

import duckdb
import pytest

from tillroll.plans import duckdb_sql, reports, star

RAW_TABLES = ("order_rows", "date_records", "user_rows", "card_pages", "store_responses",
              "product_rows")
STATEMENTS = {name[:-4].lower(): getattr(duckdb_sql, name)
              for name in dir(duckdb_sql) if name.endswith("_SQL")}


def job(name):
    for module, candidate in ((star, name + "_job"), (star, name), (reports, name)):
        if hasattr(module, candidate):
            return getattr(module, candidate)
    raise KeyError(name)


def canon(row):
    return tuple(round(v, 6) if isinstance(v, float) else v for v in row)


def duck(folder):
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_statement(spark, data_root, folder_name, name):
    folder = f"{data_root}/{folder_name}"
    expected = duck(folder).execute(STATEMENTS[name]).fetchall()
    got = job(name)(spark, folder).collect()
    assert Counter(canon(r) for r in got) == Counter(canon(r) for r in expected)


@pytest.mark.parametrize("name,columns", [
    ("top_sales_months", ["sales", "month"]),
    ("stores_by_country", ["country_code", "total_no_stores"]),
    ("staff_by_country", ["staff_numbers", "country_code"]),
    ("sales_by_store_type", ["store_type", "total_sales"]),
])
def test_ordered_reports_keep_statement_order(spark, sf001, name, columns):
    cur = duck(sf001).execute(STATEMENTS[name])
    names = [d[0] for d in cur.description]
    expected = [tuple(r[names.index(c)] for c in columns) for r in cur.fetchall()]
    got = job(name)(spark, sf001).collect()
    assert [tuple(r[c] for c in columns) for r in got] == expected


def test_interval_type_of_gap_report(spark, sf001):
    row = reports.date_gap_by_year(spark, sf001).first()
    assert isinstance(row["actual_time_taken"], datetime.timedelta)
