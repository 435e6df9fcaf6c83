"""Reports and loads of the small made-up shop, with results worked out by hand."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

import small_shop
from small_shop import uuid
from tillroll.functions import fold_for_matching, rounded_ratio, share_in_whole_percent, weight_kilograms
from tillroll.operators.ordering import dense_row_index, previous_value, running_total
from tillroll.plans import marts, reports, review, star
from tillroll.plans.tables import Retail
from tillroll.schemas import STAR_SCHEMAS
from tillroll.sources.rest import fetch_store_records
from tillroll.sources.warehouse import Warehouse
from tillroll.streaming import jobs

T1, T3 = "2020-01-10 10:00:00", "2021-01-05 09:00:00"
REPORTS = {
    "stores_by_country": ["DE 2", "GB 1"],
    "top_localities": ["Ulm 2", "N/A 1"],
    "staff_by_country": ["30 DE", "5 GB"],
    "top_sales_months": ["56.00 1", "10.00 2"],
    "sales_by_channel": ["1 2 WEB", "4 5 offline"],
    # AA-1 sold P1 and P2, and P2 has two rows: three joined rows of five sales.
    "sales_by_store_type": ["None None 20.00", "Super Store 30.00 20.00", "Web Portal 20.00 20.00", "Local 16.00 60.00"],
    "top_year_months": ["None None None", "30.00 2021 1", "26.00 2020 1", "10.00 2020 2"],
    "country_store_sales": ["16.00 Local DE", "30.00 Super Store DE"],
    "sale_gap_by_year": ['2021 "Hours": 7914, "minutes" :0, "seconds" :0, "milliseconds" :0',
                         '2020 "Hours": 374, "minutes" :30, "seconds" :0, "milliseconds" :0'],
    "date_gap_by_year": ["2021 329 days, 18:00:00", "2020 31 days, 5:00:00"],
    "user_lifetime_value": [f"{uuid(1)} 4 7 66.00 {T1} {T3}"],
    "top_users_by_revenue": [f"{uuid(1)} 4 66.00"],
    "revenue_by_country_month": ["GB 2020 1 1 20.00", "DE 2020 1 2 6.00", "DE 2020 2 1 10.00", "DE 2021 1 1 30.00"],
    "revenue_by_category": ["food 3 6 1 60.00", "home 2 2 1 6.00"],
    "revenue_by_weight_class": ["Light 4 7 2.20 62.50", "Heavy 1 1 50.00 3.50"],
    "sales_by_card_provider": ["Visa 4 5 36.00", "Maestro 1 3 30.00"],
    "top_products_by_revenue": ["P1  tea  6 60.00", "P2 pot 1 2.50"],
    "sales_by_hour": ["9 1 30.00", "10 3 26.00", "15 1 10.00"],
    "monthly_revenue_growth": ["2020 1 26.00 None None", "2020 2 10.00 26.00 -61.54", "2021 1 30.00 None None"],
    "running_revenue_by_year": ["2020 36.00 36.00", "2021 30.00 66.00"],
    "store_rank_within_country": ["2 BB-1 DE 30.00 1", "1 AA-1 DE 16.00 2", "0 WEB-1 GB 20.00 1"],
    "expired_card_sales": [f"{uuid(3)} {uuid(1)} 4000000000002 Maestro 2020-01-01 2021-01-05"],
    "cross_border_sales": ["GB DE 4 46.00", "GB GB 1 20.00"],
    "repeat_purchase_gaps": [f"{uuid(1)} 4 {T1} {T3} 10395600000000"],
    "new_vs_returning_users": ["2020 1 0", "2021 0 1"],
    "inactive_users": [f"{uuid(2)} Ann Lee GB 2019-05-06"],
    "idle_stores": [],
    "store_sales_concentration": ["BB-1 1 30.00 20.00 45.45 45.45", "WEB-1 1 20.00 20.00 30.30 75.76",
                                  "AA-1 2 16.00 40.00 24.24 100.00", "ZZ-1 1 None 20.00 None 100.00"],
    "weekly_store_revenue": ["WEB-1 2020 2 1 20.00", "AA-1 2020 2 2 6.00", "AA-1 2020 7 1 10.00", "BB-1 2021 1 1 30.00"],
    "revenue_by_store": ["WEB-1 1 2 20.00", "AA-1 3 3 16.00", "BB-1 1 3 30.00", "ZZ-1 1 None None"],
    "revenue_by_continent": ["Europe 5 3 66.00"],
    "revenue_by_opening_year": ["2001 3 5 66.00"],
    "revenue_per_staff": ["0 WEB-1 Web Portal GB 5 20.00 4.00", "1 AA-1 Local DE 10 16.00 1.60", "2 BB-1 Super Store DE 20 30.00 1.50"],
    "removed_product_sales": ["P2 pot 1 1 2.50"],
    "sales_by_store_type_and_year": ["Web Portal 2020 1 20.00", "Local 2020 3 16.00", "Super Store 2021 1 30.00"],
    "sales_by_time_period": ["Morning 4 56.00", "Afternoon 1 10.00"],
    "sales_by_weekday": ["5 3 26.00", "1 1 10.00", "2 1 30.00"],
    "daily_revenue": ["2020-01-10 3 4 26.00", "2020-02-10 1 1 10.00", "2021-01-05 1 3 30.00"],
    "sales_by_web_code": ["1 2 Web", "4 5 Offline"],
    "column_value_sets": ["Europe 3"],
    "user_join_cohorts": ["2019 2020 1 4 36.00", "2019 2021 1 1 30.00"],
    "user_age_bands": ["25_34 5 66.00"],
}
CHECKS = {
    "check_primary_keys": ["products P2 2"],
    "check_foreign_keys": [f"date_uuid {uuid(99)} 1", "store_code ZZ-1 1"],
    "orphan_fact_keys": ["product_code None", "store_code ZZ-1"],
}
ORDERED = {"stores_by_country", "top_localities", "staff_by_country", "top_sales_months", "sales_by_store_type",
           "top_year_months", "country_store_sales", "sale_gap_by_year", "date_gap_by_year", "top_users_by_revenue"}


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    return small_shop.write(spark, tmp_path_factory.mktemp("shop"))


def lines(df):
    return [" ".join(map(str, r)) for r in df.collect()]


@pytest.mark.parametrize("name", REPORTS)
def test_report(spark, shop, name):
    got, want = lines(getattr(reports, name)(spark, shop)), REPORTS[name]
    assert got == want if name in ORDERED else sorted(got) == sorted(want)


@pytest.mark.parametrize("name", CHECKS)
def test_key_check(spark, shop, name):
    assert sorted(lines(getattr(star, name)(spark, shop))) == CHECKS[name]


def test_sales_beside_their_products(spark, shop):
    found = reports.product_drilldown(spark, shop).select("store_code", "product_quantity", "dp_product_name", "dp_product_price", "dp_weight_class")
    assert sorted(lines(found)) == [
        "AA-1 1  tea  10.00 Light", "AA-1 1 pot 2.50 Light", "AA-1 1 pot, big 3.50 Heavy", "BB-1 3  tea  10.00 Light",
        "WEB-1 2  tea  10.00 Light", "ZZ-1 None None None None"]
    assert reports.product_drilldown(spark, shop, "P2").count() == 2


def test_unreadable_weights_and_card_spellings(spark, shop):
    # Made up for the test: the first product's weight is no weight, and a card is printed a second time.
    t = Retail(spark, shop)
    page = [("cards", 2, "4000000000001\t12/31\tVisa\t2020-01-10")]
    changed = {"product_rows": t.raw("product_rows").withColumn("weight", F.when(F.col("index") > 1, F.col("weight")).otherwise("some")),
               "card_pages": t.raw("card_pages").union(spark.createDataFrame(page, "a string, b int, c string"))}
    t.raw = lambda name: changed[name]
    assert sorted(r["index"] for r in reports.drop_weightless_products(spark, t).collect()) == [2, 3]
    clash = reports.card_spelling_clashes(spark, t).collect()
    assert [(r.card_number, r.copies, r.spellings) for r in clash] == [("4000000000001", 2, 2)]


def test_lookup_and_preview(spark, shop):
    assert [r["index"] for r in reports.lookup_rows(spark, shop, value="P1").collect()] == [1]
    assert reports.lookup_rows(spark, shop).count() == reports.lookup_rows(spark, shop, value="p1").count() == 0
    assert [r.product_code for r in reports.best_seller_rows(spark, shop).collect()] == ["P1"]
    assert reports.preview_table(spark, shop, 2).count() == 2 and reports.preview_table(spark, shop, None).count() == 3


def test_marts(spark, shop):
    sales = {r.level_0: r for r in marts.sales_mart(spark, shop).collect()}
    assert len(sales) == 5 and sales[5].sold_at is None and str(sales[2].revenue) == "2.50"
    assert (sales[4].store_country, sales[4].user_country, sales[4].card_provider) == ("DE", "GB", "Maestro")
    assert lines(marts.buyer_scores(spark, shop)) == [f"{uuid(1)} 1 1 1"]
    again = Retail(spark, shop)
    raw = again.raw("order_rows")
    again.raw = lambda name: raw.union(raw.withColumn("level_0", F.col("level_0") + 10)) if name == "order_rows" \
        else Retail.raw(again, name)
    assert sorted(lines(marts.resent_sales(spark, again)))[1] == f"2 {uuid(1)} AA-1 P2 2 1 2.50"


def test_store_history_keeps_every_version(spark, shop, tmp_path):
    t = Retail(spark, shop)
    calls = t.raw("store_responses")
    later = [calls.where("store_number = 1").withColumns({
        "fetched_at": F.expr(f"fetched_at + INTERVAL {day} DAY"),
        "body": F.replace("body", F.lit("1O0"), F.lit(staff))}) for day, staff in ((1, "77"), (2, "1O0"), (3, "1O0"))]
    got = []
    for batch in (later[0], later[2].union(later[1]), calls, calls):  # in any order, and repeated
        t.raw = lambda name, batch=batch: batch
        got = marts.store_history(spark, t, str(tmp_path)).where("store_code = 'AA-1'").orderBy("valid_from").collect()
    assert [(r.valid_from.day, r.valid_to and r.valid_to.day, r.staff_numbers) for r in got] == [
        (4, 5, 10), (5, 6, 77), (6, None, 10)]


def test_loads_can_be_repeated(spark, shop, sf001):
    first = {n: getattr(star, f"load_{n}_job")(spark, shop) for n in star.TABLE_ORDER}
    drops = review.cleaning_drop_counts(spark, shop)
    for source in (shop, sf001):
        star.load_orders_job(spark, source)
        star.load_stores_job(spark, source)
        review.cleaning_drop_counts(spark, source)
    assert {n: df.count() for n, df in first.items()} == {
        "orders": 5, "users": 2, "cards": 2, "stores": 3, "products": 3, "date_times": 3}
    assert drops.where("table_name = 'date_times' AND rule != 'duplicate'").head().dropped_rows == 1


def test_typed_tables(spark, shop, tmp_path):
    failed = star.conform_star(spark, shop, str(tmp_path)).where("failed_casts > 0")
    typed = {name: Warehouse(spark, str(tmp_path)).table(name) for name in star.TABLE_ORDER}
    assert lines(failed) == []
    assert {n: df.count() for n, df in typed.items()} == {
        "orders": 5, "users": 2, "cards": 2, "stores": 3, "products": 3, "date_times": 3}
    assert all([(f.name, f.dataType) for f in df.schema] == [(f.name, f.dataType) for f in STAR_SCHEMAS[n]]
               for n, df in typed.items())


def test_rejected_load_leaves_nothing(spark, shop, tmp_path):
    assert not star.etl_star(spark, shop, str(tmp_path / "wh")).head().published
    assert not list((tmp_path / "wh").rglob("*.parquet"))


@pytest.mark.parametrize("text, usable", [
    ('{"index": 1}\n', 1), (' {"index": 1} ', 1), ('{"index": 1}{"index": 2}', 0), ('{"index": 1} x', 0),
    ('[{"index": 1}]', 0), ('{"index": 1', 0), ('{"index": 1},{"index": 2}', 0), ("", 0), ("null", 0)])
def test_body_is_one_object(spark, shop, text, usable):
    calls = Retail(spark, shop).raw("store_responses").limit(1).withColumn("body", F.lit(text))
    assert fetch_store_records(calls).count() == usable


def test_ordering_over_many_blocks(spark):
    n = 240_000
    df = spark.range(n).select(((F.col("id") * 7919) % n).alias("k"), (F.col("id") % 5).alias("v"), F.lit("x").alias("other"))
    got = dense_row_index(df, ["k"], "i", partitions=9)
    assert got.where("i != k").count() == 0 and got.count() == n
    value = (F.col("k") * pow(7919, -1, n)) % n % 5
    assert previous_value(df, ["k"], "k", "p", 9).where("p != k - 1 OR (p IS NULL AND k != 0)").count() == 0
    total = running_total(df.where(F.col("v") == value), ["k"], "v", "s", 9)
    assert total.where(F.col("k") == n - 1).head().s == 2 * n


def test_streams_go_on_where_they_stopped(spark, shop):
    first = jobs.stream_revenue_by_store(spark, shop)
    assert sorted(lines(jobs.stream_revenue_by_store(spark, shop))) == sorted(lines(first))
    assert jobs.stream_card_page_ingest(spark, shop).count() == jobs.stream_card_page_ingest(spark, shop).count() == 2


def test_rounding_folding_and_long_multipacks(spark):
    d = lambda text: F.lit(text).cast("decimal(38,2)")
    got = spark.range(1).select(
        rounded_ratio(d("10000049999.99") - d("10000000000.00"), d("1000000000000.00"), 100),
        rounded_ratio(F.lit(-1), F.lit(8)), rounded_ratio(F.lit(1), F.lit(0)),
        share_in_whole_percent(F.lit(4999999), F.lit(1000000000)), share_in_whole_percent(F.lit(1), F.lit(200)),
        fold_for_matching(F.lit(" Weiß ")) == fold_for_matching(F.lit("WEISS")),
        weight_kilograms(F.lit("12345678901 x 1g")), weight_kilograms(F.lit("3 x 0.0016666kg"))).head()
    assert list(map(str, got)) == ["0.00", "-0.13", "None", "0.00", "1.00", "True", "12345678.9", "0.0"]


def test_card_seen_at_two_distant_stores(spark, shop):
    t = Retail(spark, shop)
    # WEB-1 moves to the other side of the world; sales 1 and 2 were made at the same time.
    t.stores = t.stores.withColumn("latitude", F.when(F.col("store_code") == "WEB-1", -48.0).otherwise(F.col("latitude")))
    got = marts.impossible_card_journeys(spark, t).collect()
    assert [tuple(r)[:6] for r in got] == [("4000000000001", 1, 2, "WEB-1", "AA-1", 0)]
    assert 10_600 < got[0].distance_km < 10_700
    # 31 days and 5 hours later it could have been there at 14.3 km/h.
    slow = marts.impossible_card_journeys(spark, t, max_speed=14.2).collect()
    assert sorted((r.first_level_0, r.second_level_0) for r in slow) == [(1, 2), (1, 3)]


def test_timed_sales_stream(spark, shop, tmp_path):
    run = lambda: jobs.stream_timed_sales(spark, shop, str(tmp_path / "ck"), str(tmp_path / "out"))
    assert sorted(str(r.sold_at) for r in run().collect()) == [T1, T1, "2020-02-10 15:00:00", T3]
    assert run().count() == 4
