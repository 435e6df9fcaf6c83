"""Physical-plan checks: jobs stay in the JVM and never window whole tables in one task."""

import pytest

from tillroll.plans import analytics, reports, star
from tillroll.plans.tables import Retail

PYTHON_NODES = ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "MapInPandas",
                "FlatMapGroupsInPandas", "MapInArrow")
AGGREGATES = ("HashAggregate", "ObjectHashAggregate", "SortAggregate")

JOBS = {
    **{n: getattr(reports, n) for n in (
        "stores_by_country", "top_localities", "top_sales_months", "sales_by_channel",
        "sales_by_store_type", "top_year_months", "staff_by_country", "country_store_sales",
        "sale_gap_by_year", "date_gap_by_year", "revenue_by_store", "revenue_by_country_month",
        "revenue_by_category", "revenue_by_weight_class", "sales_by_card_provider",
        "top_products_by_revenue", "user_lifetime_value", "sales_by_hour", "daily_revenue",
        "monthly_revenue_growth", "running_revenue_by_year", "user_join_cohorts",
        "user_age_bands", "expired_card_sales", "cross_border_sales", "repeat_purchase_gaps",
        "new_vs_returning_users", "inactive_users", "store_rank_within_country",
        "store_sales_concentration", "sales_by_web_code")},
    **{n: getattr(star, n) for n in (
        "check_primary_keys", "check_foreign_keys", "orphan_fact_keys", "conform_star",
        "arrival_row_index", "previous_sale_time")},
    **{n: getattr(analytics, n) for n in (
        "approx_distinct_users_by_store", "approx_quantity_quantiles", "approx_top_products",
        "daily_sales_anomalies", "monthly_revenue_forecast")},
}


def children(node):
    if node.nodeName() == "InMemoryTableScan":
        return [node.relation().cachedPlan()]
    if node.nodeName() == "AdaptiveSparkPlan":
        return [node.inputPlan()]
    seq = node.children()
    return [seq.apply(i) for i in range(seq.size())]


def walk(node):
    yield node
    for child in children(node):
        yield from walk(child)


def has_aggregate_below(node) -> bool:
    """True when every path from ``node`` to a leaf passes an aggregation."""
    kids = children(node)
    if not kids:
        return False
    return all(c.nodeName() in AGGREGATES or has_aggregate_below(c) for c in kids)


@pytest.fixture(scope="module")
def retail(spark, sf001):
    return Retail(spark, sf001)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_plan_shape(spark, retail, name):
    plan = JOBS[name](spark, retail)._jdf.queryExecution().sparkPlan()
    for node in walk(plan):
        assert not any(p in node.nodeName() for p in PYTHON_NODES), (name, node.nodeName())
        if node.nodeName() == "Window" and node.partitionSpec().isEmpty():
            assert has_aggregate_below(node), (name, node.toString())
