"""Tables kept up to date load by load equal those worked out at once, however the rows arrive."""

import json
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import small_shop
from small_shop import AT, body, uuid
from tillroll.plans import reports, upkeep
from tillroll.plans.tables import Arrivals, Retail
from tillroll.schemas import RAW_SCHEMAS, RAW_STORE_RESPONSES
from tillroll.sources.rest import ask_each, fetch_missing_stores
from tillroll.sources.warehouse import Warehouse


def rows(df):
    return Counter(map(tuple, df.collect()))


def frames(spark, tables):
    return {name: spark.createDataFrame(some, RAW_SCHEMAS[name]) for name, some in tables.items()}


def status(wh):
    return {r.level_0: r.missing_keys for r in upkeep.checked_sales(wh).collect()}


def test_sales_wait_for_their_keys(spark, tmp_path):
    shop, root = small_shop.TABLES, str(tmp_path)
    load = lambda name, **tables: status(upkeep.load_checked_sales(spark, frames(spark, tables), root, name))
    every = "date_uuid,user_uuid,card_number,store_code,product_code"
    assert load("a", order_rows=shop["order_rows"]) == {1: every, 2: every, 3: every, 4: every, 5: "date_uuid,store_code"}
    rest = {n: t for n, t in shop.items() if n not in ("order_rows", "store_responses")}
    assert load("b", **rest) == {**dict.fromkeys((1, 2, 3, 4), "store_code"), 5: "date_uuid,store_code"}
    settled = {1: None, 2: None, 3: None, 4: None, 5: "date_uuid,store_code"}
    assert load("c", store_responses=shop["store_responses"]) == settled
    assert upkeep.accepted_sales(Warehouse(spark, root)).count() == 4
    # Made up for the test: store 1 changes its code, and later takes it back.
    answer = lambda day, code: [(1, 200, AT.replace(day=day), json.dumps(body(code, "Local", "DE", "1", "Ulm")))]
    assert load("d", store_responses=answer(20, "ZZ-1")) == {**settled, 2: "store_code", 3: "store_code", 5: "date_uuid"}
    assert load("older", store_responses=answer(10, "AA-1")) == {**settled, 2: "store_code", 3: "store_code", 5: "date_uuid"}
    assert load("e", store_responses=answer(25, "AA-1")) == settled
    assert load("a", order_rows=shop["order_rows"]) == settled


def divided(spark, folder, names, draw):
    """Loads that hold every row once, each row in a load drawn for it."""
    loads = [{}, {}, {}]
    for name in names:
        parts = [[], [], []]
        for row in Retail(spark, folder).raw(name).collect():
            parts[draw.randrange(3)].append(tuple(row))
        for some, part in zip(loads, parts):
            some[name] = part
    return loads


@pytest.mark.parametrize("seed", [1, 2])
def test_checked_sales_in_any_division(spark, odd_dir, tmp_path, monkeypatch, seed):
    t = Retail(spark, odd_dir)
    known = {key: {r[0] for r in df.select(key).collect()} for key, df in (
        ("date_uuid", t.date_times), ("user_uuid", t.users), ("card_number", t.card_rows), ("store_code", t.stores),
        ("product_code", t.products))}
    want = {}
    for sale in upkeep.orders_with_level(t.raw("order_rows")).collect():
        want[sale.level_0] = ",".join(k for k in known if sale[k] is not None and sale[k] not in known[k]) or None
    for i, load in enumerate(divided(spark, odd_dir, RAW_SCHEMAS, random.Random(seed))):
        if i == 1:  # a run that stops just before its commit
            with monkeypatch.context() as stopped, pytest.raises(InterruptedError):
                stopped.setattr(Warehouse, "commit", lambda *_, **__: (_ for _ in ()).throw(InterruptedError()))
                upkeep.load_checked_sales(spark, frames(spark, load), str(tmp_path), "1")
        wh = upkeep.load_checked_sales(spark, frames(spark, load), str(tmp_path), str(i))
    found = upkeep.checked_sales(wh)
    assert status(wh) == want and found.count() == len(want)
    assert None in want.values() and len(set(want.values())) > 2


def test_a_load_joins_its_sales_once(spark, tmp_path, monkeypatch):
    """Accepted and held sales are both written from checked rows, not checked for each of the two tables."""
    plans, stage = {}, Warehouse.stage

    def noted(self, tables, **more):
        plans.update({name: df._jdf.queryExecution().optimizedPlan().toString() for name, df in tables.items()})
        return stage(self, tables, **more)

    monkeypatch.setattr(Warehouse, "stage", noted)
    upkeep.load_checked_sales(spark, frames(spark, small_shop.TABLES), str(tmp_path), "a")
    assert "Join" in plans["recalled_stores"] and not any("Join" in plans[name] for name in ("accepted", "held"))


def full_summary(t):
    sales = t.orders.join(t.date_times, "date_uuid", "left").join(t.products, "product_code", "left")
    return sales.groupBy("year", "month", "store_code").agg(
        F.count(F.lit(1)), F.sum("product_quantity"),
        F.sum(F.col("product_quantity") * F.col("product_price")).cast("decimal(38,2)"))


@pytest.mark.parametrize("source", ["odd", "shop"])
def test_summary_equals_a_full_count_after_each_load(spark, odd_dir, tmp_path, source):
    folder = odd_dir if source == "odd" else small_shop.write(spark, tmp_path / "shop")
    products, root, so_far = Retail(spark, folder).raw("product_rows"), str(tmp_path / "summary"), {}
    for i, load in enumerate(divided(spark, folder, ("order_rows", "date_records"), random.Random(5))):
        so_far = {name: so_far.get(name, []) + part for name, part in load.items()}
        for _ in range(2):  # the second run of a load changes nothing
            wh = upkeep.update_sales_summary(spark, {**frames(spark, load), "product_rows": products}, root, str(i))
        everything = Arrivals(spark, {**frames(spark, so_far), "product_rows": products})
        assert rows(upkeep.sales_summary(wh)) == rows(full_summary(everything))
    assert upkeep.top_year_months(wh).collect() == reports.top_year_months(spark, folder).collect()


def test_time_records_that_arrive_late_move_sales(spark, tmp_path):
    shop, root = small_shop.TABLES, str(tmp_path)
    # Made up for the test: sale 3 gets a second time record in the last load.
    again = [(uuid(2), "16:00:00", "3", "2020", "10", "Afternoon")]
    for i, load in enumerate(({"order_rows": shop["order_rows"]}, {"date_records": shop["date_records"]},
                              {"date_records": again + shop["date_records"]})):
        tables = frames(spark, {"product_rows": shop["product_rows"], **load})
        wh = upkeep.update_sales_summary(spark, tables, root, str(i))
        got = {(r.year, r.month, r.store_code): f"{r.number_of_sales} {r.units} {r.revenue}" for r in upkeep.sales_summary(wh).collect()}
        if i == 0:
            assert got == {(None, None, "WEB-1"): "1 2 20.00", (None, None, "AA-1"): "3 3 16.00",
                           (None, None, "BB-1"): "1 3 30.00", (None, None, "ZZ-1"): "1 None None"}
    assert got == {("2020", "1", "WEB-1"): "1 2 20.00", ("2020", "1", "AA-1"): "2 2 6.00", ("2020", "2", "AA-1"): "1 1 10.00",
                   ("2020", "3", "AA-1"): "1 1 10.00", ("2021", "1", "BB-1"): "1 3 30.00", (None, None, "ZZ-1"): "1 None None"}


def test_store_fetch_resumes(spark, tmp_path):
    """Store n answers only from its n-th repetition on; store 3 breaks the first run, 4 never works."""
    made = tmp_path / "broken"
    made.write_text("")

    def fetch(number, calls):
        if number == 3 and calls == 2 and made.exists():
            raise ConnectionError("the line is dead")
        with open(tmp_path / f"asked-{number}", "a") as f:
            f.write(f"{calls} ")
        if number == 4:
            return (500, None) if calls < 2 else None
        return (200, f'{{"index": {number}}}') if calls == number else (503, "busy")

    ids = spark.createDataFrame([(n,) for n in (0, 1, 1, 3, 4, None)], "store_number bigint")
    run = lambda **limit: {r.store_number: (r.calls, r.body) for r in fetch_missing_stores(
        spark, ids, ask_each(fetch, 2), str(tmp_path / "fetched"), **limit).collect()}
    with pytest.raises(Exception, match="the line is dead"):
        run()
    made.rename(tmp_path / "mended")
    assert run(max_calls=2) == {0: (1, '{"index": 0}'), 1: (2, '{"index": 1}'), 3: (2, None), 4: (2, None)}
    assert run() == {0: (1, '{"index": 0}'), 1: (2, '{"index": 1}'), 3: (4, '{"index": 3}'), 4: (2, None)}
    assert [(tmp_path / f"asked-{n}").read_text().split() for n in (0, 1)] == [["0"], ["0", "1"]]
    empty = spark.createDataFrame([], RAW_STORE_RESPONSES)
    assert fetch_missing_stores(spark, empty, ask_each(fetch), str(tmp_path / "none")).count() == 0
