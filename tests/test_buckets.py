"""Reports over the published star read sales and their times side by side."""

import re

import pytest

import small_shop
from tillroll.plans import reports, star
from tillroll.plans.tables import PublishedStar


@pytest.mark.parametrize("publish", [star.publish_warehouse, lambda *a, **k: star.etl_star(*a, **k, strict=False)])
def test_dated_reports_dont_shuffle_sales(spark, tmp_path, publish):
    shop, target = small_shop.write(spark, tmp_path / "shop"), str(tmp_path / "it's a warehouse")
    publish(spark, shop, warehouse=target)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for registered in (True, False):
            if not registered:  # as in a later session, whose catalog is empty
                for table in spark.catalog.listTables():
                    spark.sql(f"DROP TABLE `{table.name}`")
            months = reports.top_sales_months(spark, PublishedStar(spark, target))
            plan = months._jdf.queryExecution().executedPlan().toString()
            below = plan[plan.index("[date_uuid"):]  # the join of sales and times, with its inputs
            scans = [line for line in below.splitlines() if re.search("Exchange|Scan parquet", line)]
            assert "Scan" in scans[0] and "Scan" in scans[1] and "Bucketed: true" in scans[0] + scans[1], plan
            assert [f"{r.sales} {r.month}" for r in months.collect()] == ["56.00 1", "10.00 2"]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
