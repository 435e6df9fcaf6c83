"""Publishing, incremental loading and merging keep whole, repeatable states."""

from collections import Counter

from pyspark.sql import functions as F

from tillroll.plans import star
from tillroll.plans.tables import Retail
from tillroll.sources.warehouse import AppendLog, Warehouse


def test_etl_star_strict_and_relaxed(spark, sf001, tmp_path):
    root = str(tmp_path / "wh")
    strict = {r.table_name: r for r in star.etl_star(spark, sf001, root).collect()}
    assert set(strict) == {"orders", "users", "cards", "stores", "products", "date_times"}
    dirty = any(r.failed_casts or r.key_violations for r in strict.values())
    assert all(r.published == (not dirty) for r in strict.values())
    wh = Warehouse(spark, root)
    if dirty:
        assert wh.table("orders") is None
    relaxed = star.etl_star(spark, sf001, root, strict=False).collect()
    assert all(r.published for r in relaxed)
    assert wh.table("orders").count() == strict["orders"].row_count
    assert set(wh.table("users").columns) == {
        "user_uuid", "first_name", "last_name", "date_of_birth", "company", "email_address",
        "address", "country", "country_code", "phone_number", "join_date"}


def test_publish_twice_same_state(spark, sf001, tmp_path):
    root = str(tmp_path / "pub")
    first = sorted(star.publish_warehouse(spark, sf001, root).collect())
    wh = Warehouse(spark, root)
    before = sorted(wh.table("dim_store_details").collect())
    # A run that stages but stops before committing must stay invisible.
    t = Retail(spark, sf001)
    wh.stage({"dim_store_details": t.stores.limit(1)})
    assert sorted(wh.table("dim_store_details").collect()) == before
    second = sorted(star.publish_warehouse(spark, sf001, root).collect())
    assert first == second
    assert sorted(wh.table("dim_store_details").collect()) == before


def test_incremental_load_exactly_once(spark, sf001, tmp_path):
    target = str(tmp_path / "inc")
    raw = Retail(spark, sf001).raw("order_rows")
    cut = raw.agg(F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY level_0)")).first()[0]
    first = star.load_new_orders(spark, raw.where(F.col("level_0") <= cut), target)
    # A stopped run: its batch is staged but never committed.
    log = AppendLog(spark, target, "orders")
    log.warehouse.stage({"orders": star.orders_with_level(raw)})
    rest = star.load_new_orders(spark, raw, target)
    again = star.load_new_orders(spark, raw, target)
    assert again == 0 and first + rest == raw.count()
    loaded = log.read(star.INCREMENTAL_ORDERS)
    assert loaded.count() == raw.count()
    assert loaded.select("level_0").distinct().count() == raw.count()
    expected = star.orders_with_level(raw)
    assert loaded.exceptAll(expected).count() == 0 and expected.exceptAll(loaded).count() == 0


def test_upsert_rerun_changes_nothing(spark, sf001, tmp_path):
    target = str(tmp_path / "stores")
    first = sorted(star.upsert_store_details(spark, sf001, target).collect())
    second = sorted(star.upsert_store_details(spark, sf001, target).collect())
    assert first == second
    codes = [r.store_code for r in first]
    assert len(codes) == len(set(codes))


def test_conform_star_counts_failed_conversions(spark, tmp_path):
    # Made-up sales with one failure in each converted column.
    from tillroll.schemas import RAW_ORDER_ROWS
    rows = [
        (0, 0, "not-a-uuid", None, None, "ABCDEF01-2345-6789-ABCD-EF0123456789",
         "12345678901234567890", "ST-1", "P-1", None, 40000),
        (1, 1, "abcdef0123456789abcdef0123456789", None, None, None, "1", "STORE-CODE-TOO-LONG",
         "PRODUCT-CODE-LONG", None, 5),
        (2, None, None, None, None, "xyz", None, None, None, None, None),
    ]
    from tillroll.plans import load
    flagged = load.orders_with_flags(spark.createDataFrame(rows, RAW_ORDER_ROWS))
    counts = {r.column_name: r.failed_casts for r in star.failed_cast_counts(
        {"orders": flagged, **{n: _empty_flagged(spark, n) for n in
                               ("users", "cards", "stores", "products", "date_times")}})
        .where(F.col("table_name") == "orders").collect()}
    assert counts == {"date_uuid": 1, "user_uuid": 1, "card_number": 1, "store_code": 1,
                      "product_code": 1, "product_quantity": 1}


def _empty_flagged(spark, name):
    from tillroll.schemas import STAR_SCHEMAS
    return spark.createDataFrame([], STAR_SCHEMAS[name])


def test_cleaning_drop_counts_account_for_every_row(spark, odd_dir, tmp_path):
    from tillroll.plans.review import cleaning_drop_counts
    t = Retail(spark, odd_dir)
    counts = {}
    for r in cleaning_drop_counts(spark, t, str(tmp_path / "review")).collect():
        counts[r.table_name] = counts.get(r.table_name, 0) + r.dropped_rows
    assert counts["users"] == t.raw("user_rows").count() - t.users.count()
    assert counts["products"] == t.raw("product_rows").count() - t.products.count()
    assert counts.get("orders", 0) == 0
    assert counts["date_times"] == t.raw("date_records").count() - t.date_times.count()


def test_reports_over_published_star_match_raw(spark, sf001, tmp_path):
    from tillroll.plans import reports
    from tillroll.plans.tables import PublishedStar
    root = str(tmp_path / "pub")
    star.publish_warehouse(spark, sf001, root)
    published = PublishedStar(spark, root)
    for job in (reports.top_sales_months, reports.revenue_by_store, reports.sales_by_channel,
                reports.user_lifetime_value):
        got = Counter(map(tuple, job(spark, published).collect()))
        assert got == Counter(map(tuple, job(spark, sf001).collect()))
