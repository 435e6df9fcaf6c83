"""Products with common buyers against counting them one by one."""

import random
from collections import Counter
from itertools import permutations

import pytest

import small_shop
from small_shop import uuid
from tillroll.plans.baskets import pairs_in_common, products_bought_together


@pytest.fixture(scope="module")
def sales():
    """Made up for the test: buyers of a few products each, and one who bought every product."""
    draw = random.Random(9)
    codes = [f"P{i}" for i in range(150)]
    rows = [(draw.randint(1, 60), draw.choice(codes[:40] + ["unknown", None])) for _ in range(900)]
    return codes, rows + [(77, c) for c in codes] + [(None, codes[0])] * 5


def test_recommendations(spark, sales, tmp_path, monkeypatch):
    codes, rows = sales
    product = small_shop.TABLES["product_rows"][0]
    monkeypatch.setitem(small_shop.TABLES, "product_rows", [(i, *product[1:-1], c) for i, c in enumerate(codes + codes[:3])])
    monkeypatch.setitem(small_shop.TABLES, "order_rows", [
        (i, None, uuid(1), None, None, user and uuid(user), None, None, code, None, 1) for i, (user, code) in enumerate(rows)])
    bought = {(u, c) for u, c in rows if u and c in codes}
    buyers, users = Counter(c for _, c in bought), len({u for u, _ in bought})
    common = Counter()
    for user in {u for u, _ in bought}:
        common.update(permutations([c for u, c in bought if u == user], 2))
    want = set()
    for code in codes:
        others = sorted((-n, b) for (a, b), n in common.items() if a == code)[:10]
        want |= {(code, b, i, buyers[code], -n, round(-n * users / buyers[code] / buyers[b], 9)) for i, (n, b) in enumerate(others, 1)}
    got = products_bought_together(spark, small_shop.write(spark, tmp_path)).collect()
    assert {(*r[:5], round(r.lift, 9)) for r in got} == want and len(got) == len(want)


def test_a_buyer_of_everything_is_split(spark):
    bought = spark.range(1000).selectExpr("1 AS who", "id AS what")
    pairs = pairs_in_common(bought, "who", "what", part=50)
    assert pairs.count() == pairs.where("common = 1").count() == 999 * 500
