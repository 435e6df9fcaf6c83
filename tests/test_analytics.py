"""Approximate and analytical jobs against exact or brute-force answers."""

import math
from collections import Counter

import pandas as pd
from pyspark.sql import functions as F

from tillroll.plans import analytics, reports
from tillroll.plans.tables import Retail


def test_approx_distinct_within_bound(spark, sf001):
    t = Retail(spark, sf001)
    exact = {r[0]: r[1] for r in t.orders.groupBy("store_code").agg(
        F.countDistinct("user_uuid")).collect()}
    got = {r[0]: r[1] for r in analytics.approx_distinct_users_by_store(spark, t).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= (0.05 * n if n > 100 else 5)


def test_quantiles_within_rank_bound(spark, sf001):
    t = Retail(spark, sf001)
    j = (t.orders.where(F.col("product_quantity").isNotNull())
         .join(t.stores.select("store_code", "store_type"), "store_code")).toPandas()
    got = {r.store_type: r for r in analytics.approx_quantity_quantiles(spark, t).collect()}
    for store_type, g in j.groupby("store_type", dropna=False):
        values = sorted(g["product_quantity"].tolist())
        n = len(values)
        row = got[None if pd.isna(store_type) else store_type]
        assert row.n == n
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert min(abs(r - target) for r in ranks) <= math.ceil(0.01 * n)


def test_top_products_bounds(spark, sf001):
    t = Retail(spark, sf001)
    counts = Counter(r[0] for r in t.orders.select("product_code").collect())
    n = sum(counts.values())
    got = {r[0]: r[1] for r in analytics.approx_top_products(spark, t).collect()}
    for code, c in counts.items():
        if code is not None and c >= 0.011 * n:
            assert code in got
        if code in got:
            assert c >= 0.009 * n and abs(got[code] - c) <= 0.001 * n


def test_anomalies_brute_force(spark, sf001):
    t = Retail(spark, sf001)
    dates = reports.with_sale_time(t.date_times).select("date_uuid", "sale_date").where(
        F.col("sale_date").isNotNull())
    rows = (t.orders.where(F.col("store_code").isNotNull()).join(dates, "date_uuid")
            .select("store_code", "sale_date").toPandas())
    expected = set()
    for store, g in rows.groupby("store_code"):
        c = g["sale_date"].value_counts()
        days = pd.date_range(min(c.index), max(c.index)).date
        series = pd.Series([int(c.get(d, 0)) for d in days], index=days)
        mean, sd = series.mean(), series.std(ddof=0)
        if sd > 0:
            expected |= {(store, d) for d, v in series.items() if abs(v - mean) > 3 * sd}
    got = {(r.store_code, r.sale_date) for r in
           analytics.daily_sales_anomalies(spark, t).collect()}
    assert got == expected


def test_duplicate_users_on_made_up_rows(spark, tmp_path):
    # Made-up users: two spellings of one person and a shared e-mail chain.
    rows = [
        (0, "Ann", "Lee", "1990-01-02", "c", "ann@x.example", "a", "UK", "GB", "1", "2020-01-01",
         "00000000-0000-0000-0000-00000000000a"),
        (1, " ann ", "LEE", "1990-01-02", "c", "other@x.example", "a", "UK", "GB", "1",
         "2020-01-01", "00000000-0000-0000-0000-00000000000b"),
        (2, "Bob", "Ray", "1980-05-05", "c", "OTHER@x.example ", "a", "UK", "GB", "1",
         "2020-01-01", "00000000-0000-0000-0000-00000000000c"),
        (3, "Cy", "Dot", "1970-05-05", "c", "cy@x.example", "a", "UK", "GB", "1", "2020-01-01",
         "00000000-0000-0000-0000-00000000000d"),
    ]
    from tillroll.schemas import RAW_USER_ROWS
    folder = tmp_path / "users"
    spark.createDataFrame(rows, RAW_USER_ROWS).write.parquet(str(folder / "user_rows.parquet"))
    got = sorted(tuple(r) for r in analytics.duplicate_user_groups(spark, str(folder)).collect())
    a = "00000000-0000-0000-0000-00000000000a"
    assert got == [(a, a, 3), ("00000000-0000-0000-0000-00000000000b", a, 3),
                   ("00000000-0000-0000-0000-00000000000c", a, 3)]


def test_shared_card_groups_cover_every_user(spark, sf001):
    t = Retail(spark, sf001)
    got = analytics.shared_card_user_groups(spark, t)
    users = t.orders.where(F.col("user_uuid").isNotNull() & F.col("card_number").isNotNull()) \
        .select("user_uuid").distinct().count()
    assert got.count() == users
    assert got.where(F.col("group_id") > F.col("user_uuid")).count() == 0


def _exact_country_revenue(spark, t):
    per_store = reports.revenue_by_store(spark, t)
    return {r[0]: float(r[1]) for r in per_store.join(
        t.stores.select("store_code", "country_code"), "store_code")
        .groupBy("country_code").agg(F.sum("revenue")).collect()}


def test_full_sample_is_exact(spark, sf001):
    t = Retail(spark, sf001)
    exact = _exact_country_revenue(spark, t)
    est = {r.country_code: r.est_revenue for r in
           reports.sampled_revenue_by_country(spark, t, fraction=1.0).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[k] - exact[k]) < 1e-6 * max(1.0, exact[k]) for k in exact)


def test_sampled_revenue_is_unbiased(spark, data_root):
    t = Retail(spark, f"{data_root}/sf0.1")
    exact = _exact_country_revenue(spark, t)
    seeds = range(1, 9)
    runs = [{r.country_code: r.est_revenue for r in
             reports.sampled_revenue_by_country(spark, t, fraction=0.2, seed=s).collect()}
            for s in seeds]
    for country, revenue in exact.items():
        mean = sum(run.get(country, 0.0) for run in runs) / len(runs)
        assert abs(mean - revenue) <= 0.1 * revenue


def test_store_concentration_shares(spark, sf001):
    t = Retail(spark, sf001)
    got = reports.store_sales_concentration(spark, t).toPandas()
    assert abs(float(got["sales_share_pct"].astype(float).sum()) - 100) < 0.5
    ordered = got.sort_values("running_revenue_share_pct")
    assert float(ordered["running_revenue_share_pct"].astype(float).iloc[-1]) == 100.0
    unanswered = reports.unanswered_store_calls(spark, t).collect()
    calls = t.raw("store_responses").groupBy("store_number").count().collect()
    assert {r.store_number for r in unanswered} <= {r.store_number for r in calls}
