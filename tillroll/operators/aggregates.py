"""Sales measures that can be combined in stages.

Reports pre-aggregate the fact by the few keys they need (rows, units, revenue per key) before
joining dimensions, then roll the partial measures up to the report's groups. All three measures
are sums, so a dimension row matching several times still counts several times, exactly as a
row-level join would, while the join sees one row per key instead of one per sale.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.numbers import money_total

N, UNITS, REV = "_n", "_units", "_rev"
FACTS, FACT_UNITS = "_facts", "_fact_units"


def partial_measures(fact: DataFrame, keys: list) -> DataFrame:
    """Rows and units per ``keys``."""
    return fact.groupBy(*keys).agg(F.count(F.lit(1)).alias(N), F.sum("product_quantity").alias(UNITS))


def priced_measures(fact: DataFrame, products: DataFrame, keys: list, how: str = "left",
                    keep: dict | None = None) -> DataFrame:
    """Rows, units and exact revenue per ``keys`` of ``fact`` joined to ``products``.

    Sales are summed per key and product before they meet a price. A product code in several rows
    of ``products`` counts a sale once for each of them in the rows and units, as a join does;
    ``_facts`` and ``_fact_units`` count every sale once. ``keep`` names columns of ``fact`` to
    carry along, with the aggregate (such as ``F.min``) that combines them.
    """
    keep = keep or {}
    per_product = fact.groupBy(*dict.fromkeys([*keys, "product_code"])).agg(
        F.count(F.lit(1)).alias(FACTS), F.sum("product_quantity").alias(FACT_UNITS),
        *(combine(c).alias(c) for c, combine in keep.items()))
    prices = products.groupBy("product_code").agg(
        F.sum("product_price").alias("_price"), F.count(F.lit(1)).alias("_matches"))
    times = F.coalesce("_matches", F.lit(1))
    return per_product.join(prices, "product_code", how).groupBy(*keys).agg(
        F.sum(F.col(FACTS) * times).alias(N), F.sum(F.col(FACT_UNITS) * times).alias(UNITS),
        F.sum(F.col(FACT_UNITS).cast("decimal(19,0)") * F.col("_price").cast("decimal(18,2)")).alias(REV),
        F.sum(FACTS).alias(FACTS), F.sum(FACT_UNITS).alias(FACT_UNITS),
        *(combine(c).alias(c) for c, combine in keep.items()))


def rollup(df: DataFrame, keys: list, sales: str | None = "number_of_sales",
           units: str | None = "units", revenue: str | None = "revenue",
           extra: list[Column] | None = None) -> DataFrame:
    """Sum partial measures to ``keys``; revenue is rounded decimal(38,2), NULL if none."""
    aggs = []
    if sales:
        aggs.append(F.sum(N).cast("bigint").alias(sales))
    if units:
        aggs.append(F.sum(UNITS).cast("bigint").alias(units))
    if revenue:
        aggs.append(money_total(F.sum(REV)).alias(revenue))
    aggs += extra or []
    return df.groupBy(*keys).agg(*aggs)
