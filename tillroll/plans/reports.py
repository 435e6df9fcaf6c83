"""Business reports over the loaded star schema.

Every report takes ``(spark, source)`` where ``source`` is the folder of raw sources (or a
``Retail`` object), plus its own parameters, and returns a lazy DataFrame.

Revenue of a set of sales is the exact decimal sum of quantity times the product's price,
skipping sales where either is unknown, rounded to 2 places, NULL when nothing was summed.
Sales are summed per key and product before they meet prices and stores, so those joins and the
final grouping see one row per key, not one per sale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions import (calendar_date, format_gap, micros_between, micros_to_interval,
                                money_total, rounded_ratio, sale_timestamp, sales_channel,
                                seconds_of_day, share_in_whole_percent)
from tillroll.operators.aggregates import (FACT_UNITS, FACTS, N, REV, UNITS, partial_measures,
                                           priced_measures, rollup)
from tillroll.operators.ordering import previous_value, running_total
from tillroll.plans.tables import Retail, as_retail

SALE_TIME = "sale_time"


def with_sale_time(date_times: DataFrame) -> DataFrame:
    """Date-times with ``sale_time`` (zone-free) and ``sale_date``; NULL where impossible."""
    return date_times.withColumns({
        SALE_TIME: sale_timestamp(F.col("year"), F.col("month"), F.col("day"), F.col("timestamp")),
        "sale_date": calendar_date(F.col("year"), F.col("month"), F.col("day")),
    })


def _measures(t: Retail, keys: list, how: str = "left") -> DataFrame:
    return priced_measures(t.orders, t.products, keys, how)


def _top(df: DataFrame, order, k: int | None) -> DataFrame:
    df = df.orderBy(*order)
    return df if k is None else df.limit(k)


# -- store counts ---------------------------------------------------------------------------

def stores_by_country(spark: SparkSession, source) -> DataFrame:
    """Stores per country code, most first; a NULL country is its own group counted as 0."""
    s = as_retail(spark, source).stores
    out = s.groupBy("country_code").agg(F.count("country_code").alias("total_no_stores"))
    return out.select("country_code", "total_no_stores").orderBy(
        F.desc("total_no_stores"), F.asc_nulls_last("country_code"))


def top_localities(spark: SparkSession, source, k: int = 7) -> DataFrame:
    """The ``k`` localities with most stores, ties by locality name."""
    s = as_retail(spark, source).stores
    out = s.groupBy("locality").agg(F.count("locality").alias("total_no_stores"))
    return _top(out, [F.desc("total_no_stores"), F.asc_nulls_last("locality")], k)


def staff_by_country(spark: SparkSession, source) -> DataFrame:
    """Total staff per country code, most first (an all-unknown group first of all)."""
    s = as_retail(spark, source).stores
    out = s.groupBy("country_code").agg(F.sum("staff_numbers").cast("bigint").alias("staff_numbers"))
    return out.select("staff_numbers", "country_code").orderBy(
        F.desc_nulls_first("staff_numbers"), F.asc_nulls_last("country_code"))


def column_value_sets(spark: SparkSession, source, column: str = "continent") -> DataFrame:
    """Distinct values of one stores column with the number of stores holding each."""
    s = as_retail(spark, source).stores
    return s.groupBy(F.col(column).cast("string").alias("value")).agg(
        F.count(F.lit(1)).alias("rows"))


# -- channel and store type -----------------------------------------------------------------

def sales_by_channel(spark: SparkSession, source) -> DataFrame:
    """Sales and units online (``WEB``) and ``offline``; unknown stores count as offline."""
    t = as_retail(spark, source)
    per_store = partial_measures(t.orders, ["store_code"])
    joined = per_store.join(t.stores.select("store_code", "store_type"),
                            "store_code", "left")
    out = rollup(joined.withColumn("location", sales_channel(F.col("store_type"))), ["location"],
                 units="product_quantity_count", revenue=None)
    return out.select("number_of_sales", "product_quantity_count", "location")


def sales_by_web_code(spark: SparkSession, source, web_code: str | None = None) -> DataFrame:
    """Sales and units for the web portal's store code (``Web``) against all else (``Offline``).

    Needs no store join per sale: the web code is one value, found once from the stores table
    when not given.
    """
    t = as_retail(spark, source)
    per_store = partial_measures(t.orders.select("store_code", "product_quantity"), ["store_code"])
    if web_code is None:
        web = (t.stores.where(F.col("store_type") == "Web Portal")
               .agg(F.min_by("store_code", "store_number")).scalar())
    else:
        web = F.lit(web_code)
    flagged = per_store.withColumn(
        "location", F.when(F.col("store_code") == web, F.lit("Web")).otherwise(F.lit("Offline")))
    out = rollup(flagged, ["location"], units="product_quantity_count", revenue=None)
    return out.select("number_of_sales", "product_quantity_count", "location")


def sales_by_store_type(spark: SparkSession, source) -> DataFrame:
    """Revenue per store type and its share of all sales rows in whole percent."""
    t = as_retail(spark, source)
    per_store = _measures(t, ["store_code"])
    all_rows = t.orders.agg(F.count(F.lit(1))).scalar()
    joined = per_store.join(t.stores.select("store_code", "store_type"),
                            "store_code", "left")
    out = rollup(joined, ["store_type"], sales="_rows", units=None, revenue="total_sales")
    out = out.select(
        "store_type", "total_sales",
        share_in_whole_percent(F.col("_rows"), all_rows).alias("percentage_total"))
    return out.orderBy(F.desc_nulls_first("total_sales"), F.asc_nulls_last("store_type"))


def country_store_sales(spark: SparkSession, source, country: str = "DE") -> DataFrame:
    """Revenue per store type within one country, smallest first."""
    t = as_retail(spark, source)
    stores = t.stores.where(F.col("country_code") == country).select(
        "store_code", "store_type", "country_code")
    sales = t.orders.join(stores.select("store_code"), "store_code", "left_semi")
    per_store = priced_measures(sales, t.products, ["store_code"], "inner")
    out = rollup(per_store.join(stores, "store_code"), ["store_type", "country_code"],
                 sales=None, units=None, revenue="total_sales")
    return out.select("total_sales", "store_type", "country_code").orderBy(
        F.asc_nulls_last("total_sales"), F.asc_nulls_last("store_type"))


# -- calendar reports -----------------------------------------------------------------------

def _dated(t: Retail, keys: list, how_products: str = "left", how_dates: str = "inner",
           extra_fact_keys: list | None = None) -> DataFrame:
    """Partial measures per sale-time fields ``keys`` (and ``extra_fact_keys``)."""
    dates = with_sale_time(t.date_times).select("date_uuid", *keys)
    timed = t.orders.join(dates, "date_uuid", how_dates)
    return priced_measures(timed, t.products, keys + (extra_fact_keys or []), how_products)


def top_sales_months(spark: SparkSession, source, k: int = 6) -> DataFrame:
    """The ``k`` calendar months (as written, all years pooled) with most revenue."""
    t = as_retail(spark, source)
    out = rollup(_dated(t, ["month"], "inner"), ["month"], sales=None, units=None,
                 revenue="sales")
    return _top(out.select("sales", "month"),
                [F.desc_nulls_first("sales"), F.asc_nulls_last("month")], k)


def top_year_months(spark: SparkSession, source, k: int = 10) -> DataFrame:
    """The ``k`` year-month pairs with most revenue; sales without a sale time form a group."""
    t = as_retail(spark, source)
    out = rollup(_dated(t, ["year", "month"], "left", "left"), ["year", "month"],
                 sales=None, units=None, revenue="total_sales")
    return _top(out.select("total_sales", "year", "month"),
                [F.desc_nulls_first("total_sales"), F.asc_nulls_last("year"),
                 F.asc_nulls_last("month")], k)


def daily_revenue(spark: SparkSession, source) -> DataFrame:
    """Sales, units and revenue per calendar day."""
    t = as_retail(spark, source)
    d = _dated(t, ["sale_date"]).where(F.col("sale_date").isNotNull())
    return rollup(d, ["sale_date"])


def sales_by_time_period(spark: SparkSession, source) -> DataFrame:
    """Sales and revenue per part of the day as labelled by the sale-time records."""
    t = as_retail(spark, source)
    return rollup(_dated(t, ["time_period"]), ["time_period"], units=None)


def sales_by_hour(spark: SparkSession, source) -> DataFrame:
    """Sales and revenue per hour of the day (0-23)."""
    t = as_retail(spark, source)
    d = _dated(t, ["timestamp"]).withColumn(
        "hour", (seconds_of_day(F.col("timestamp")) / 3600).cast("int"))
    return rollup(d.where(F.col("hour").isNotNull()), ["hour"], units=None)


def sales_by_weekday(spark: SparkSession, source) -> DataFrame:
    """Sales and revenue per ISO day of week, 1 Monday to 7 Sunday."""
    t = as_retail(spark, source)
    d = _dated(t, ["sale_date"]).withColumn("weekday", (F.weekday("sale_date") + 1).cast("int"))
    return rollup(d.where(F.col("weekday").isNotNull()), ["weekday"], units=None)


def _year_month_revenue(t: Retail) -> DataFrame:
    d = _dated(t, ["year", "month", "sale_date"]).where(F.col("sale_date").isNotNull())
    d = d.withColumns({"year": F.col("year").cast("int"), "month": F.col("month").cast("int")})
    return rollup(d, ["year", "month"], sales=None, units=None)


def monthly_revenue_growth(spark: SparkSession, source) -> DataFrame:
    """Revenue per calendar month beside the month before and the growth in percent."""
    t = as_retail(spark, source)
    months = _year_month_revenue(t)
    before = months.select(
        (F.col("year") * 12 + F.col("month")).alias("_next"),
        F.col("revenue").alias("previous_revenue"))
    joined = months.withColumn("_next", F.col("year") * 12 + F.col("month") - 1).join(
        before, "_next", "left")
    prev = F.col("previous_revenue")
    growth = rounded_ratio(F.col("revenue") - prev, prev, 100)
    return joined.select("year", "month", "revenue", "previous_revenue", growth.alias("growth_pct"))


def running_revenue_by_year(spark: SparkSession, source) -> DataFrame:
    """Revenue per year and the running total up to each year.

    The running sum is a window over the per-year result (one row per calendar year).
    """
    t = as_retail(spark, source)
    d = _dated(t, ["year", "sale_date"]).where(F.col("sale_date").isNotNull())
    years = rollup(d.withColumn("year", F.col("year").cast("int")), ["year"],
                   sales=None, units=None)
    w = Window.orderBy("year").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return years.select("year", "revenue",
                        money_total(F.sum("revenue").over(w)).alias("running_revenue"))


def _stores_dated(t: Retail, keys: list, store_keys: list) -> DataFrame:
    per = _dated(t, keys, extra_fact_keys=["store_code"])
    return per.join(t.stores.select("store_code", *store_keys), "store_code")


def revenue_by_country_month(spark: SparkSession, source) -> DataFrame:
    """Monthly sales and revenue per store country."""
    t = as_retail(spark, source)
    d = _stores_dated(t, ["year", "month", "sale_date"], ["country_code"])
    d = d.where(F.col("sale_date").isNotNull()).withColumns(
        {"year": F.col("year").cast("int"), "month": F.col("month").cast("int")})
    return rollup(d, ["country_code", "year", "month"], units=None)


def sales_by_store_type_and_year(spark: SparkSession, source) -> DataFrame:
    """Sales and revenue per store type and sale year."""
    t = as_retail(spark, source)
    d = _stores_dated(t, ["year", "sale_date"], ["store_type"])
    d = d.where(F.col("sale_date").isNotNull()).withColumn("year", F.col("year").cast("int"))
    return rollup(d, ["store_type", "year"], units=None)


# -- store reports --------------------------------------------------------------------------

def revenue_by_store(spark: SparkSession, source) -> DataFrame:
    """Sales, units and revenue per store code of the fact, known to the stores table or not."""
    t = as_retail(spark, source)
    return rollup(_measures(t, ["store_code"]), ["store_code"])


def _store_join(t: Retail, store_keys: list) -> DataFrame:
    per_store = _measures(t, ["store_code"])
    return per_store.join(t.stores.select("store_code", *store_keys), "store_code")


def revenue_by_continent(spark: SparkSession, source) -> DataFrame:
    """Sales, distinct stores and revenue per (repaired) continent."""
    t = as_retail(spark, source)
    out = rollup(_store_join(t, ["continent"]), ["continent"], units=None,
                 extra=[F.countDistinct("store_code").alias("stores")])
    return out.select("continent", "number_of_sales", "stores", "revenue")


def revenue_by_opening_year(spark: SparkSession, source) -> DataFrame:
    """Distinct stores, sales and revenue per store opening year."""
    t = as_retail(spark, source)
    d = _store_join(t, ["opening_date"]).withColumn("opening_year",
                                                    F.year("opening_date").cast("int"))
    out = rollup(d, ["opening_year"], units=None,
                 extra=[F.countDistinct("store_code").alias("stores")])
    return out.select("opening_year", "stores", "number_of_sales", "revenue")


def _revenue_per_store_row(t: Retail) -> DataFrame:
    per_code = rollup(_measures(t, ["store_code"]), ["store_code"],
                      sales=None, units=None)
    return t.stores.join(per_code, "store_code", "left")


def revenue_per_staff(spark: SparkSession, source) -> DataFrame:
    """Revenue and revenue per staff member of every store row."""
    t = as_retail(spark, source)
    s = _revenue_per_store_row(t)
    staff = F.col("staff_numbers")
    per_staff = rounded_ratio(F.col("revenue"), staff)
    return s.select("store_number", "store_code", "store_type", "country_code", "staff_numbers",
                    "revenue", per_staff.alias("revenue_per_staff"))


def store_rank_within_country(spark: SparkSession, source) -> DataFrame:
    """Stores ranked by revenue within their country; equal revenue shares a rank."""
    t = as_retail(spark, source)
    s = _revenue_per_store_row(t).select("store_number", "store_code", "country_code", "revenue")
    # A rank is one more than the stores before it: those of better revenue, without other
    # countries'. One running count over all countries gives both.
    levels = s.groupBy("country_code", "revenue").agg(F.count(F.lit(1)).alias("_stores")).withColumns({
        "_unknown": F.col("revenue").isNull(), "_down": -F.coalesce("revenue", F.lit(0))})
    running = running_total(levels, ["country_code", "_unknown", "_down"], "_stores", "_so_far")
    before = F.col("_so_far") - F.col("_stores")
    firsts = running.groupBy(F.col("country_code").alias("_country")).agg(F.min(before).alias("_others"))
    ranks = running.join(firsts, F.col("country_code").eqNullSafe(F.col("_country"))).select(
        "_country", F.col("revenue").alias("_revenue"), (before - F.col("_others") + 1).cast("int").alias("revenue_rank"))
    return s.join(ranks, F.col("country_code").eqNullSafe(F.col("_country"))
                  & F.col("revenue").eqNullSafe(F.col("_revenue"))).drop("_country", "_revenue")


def idle_stores(spark: SparkSession, source) -> DataFrame:
    """Store rows that no sale refers to (a NULL store code never matches)."""
    t = as_retail(spark, source)
    used = t.orders.select("store_code").where(F.col("store_code").isNotNull()).distinct()
    return t.stores.join(used, "store_code", "left_anti").select(
        "store_number", "store_code", "store_type", "country_code", "opening_date")


def sampled_revenue_by_country(spark: SparkSession, source, fraction: float = 0.05,
                               seed: int = 42) -> DataFrame:
    """Revenue per store country estimated from a seeded Bernoulli sample of sales."""
    t = as_retail(spark, source)
    sample = t.orders.sample(withReplacement=False, fraction=fraction, seed=seed)
    per_store = priced_measures(sample, t.products, ["store_code"])
    joined = per_store.join(t.stores.select("store_code", "country_code"),
                            "store_code")
    return joined.groupBy("country_code").agg(
        F.sum(N).cast("bigint").alias("sample_rows"),
        (F.sum(REV).cast("double") / F.lit(fraction)).alias("est_revenue"))


# -- product reports ------------------------------------------------------------------------

def _first_product_rows(t: Retail) -> DataFrame:
    return t.products.groupBy("product_code").agg(
        F.min_by("product_name", "index").alias("product_name"),
        F.min_by("product_price", "index").alias("product_price"))


def revenue_by_category(spark: SparkSession, source) -> DataFrame:
    """Sales, units, distinct products sold and revenue per product category."""
    t = as_retail(spark, source)
    per_code = t.orders.groupBy("product_code").agg(
        F.count(F.lit(1)).alias("_rows"), F.sum("product_quantity").alias("_q"))
    prods = t.products.select("product_code", "category", "product_price")
    j = per_code.join(prods, "product_code").withColumns({
        N: F.col("_rows"), UNITS: F.col("_q"),
        REV: F.col("_q").cast("decimal(38,2)") * F.col("product_price")})
    out = rollup(j, ["category"], extra=[F.countDistinct("product_code").alias("products_sold")])
    return out.select("category", "number_of_sales", "units", "products_sold", "revenue")


def revenue_by_weight_class(spark: SparkSession, source) -> DataFrame:
    """Sales, units, shipped kilograms and revenue per delivery weight class."""
    t = as_retail(spark, source)
    per_code = t.orders.groupBy("product_code").agg(
        F.count(F.lit(1)).alias("_rows"), F.sum("product_quantity").alias("_q"))
    prods = t.products.select("product_code", "weight_class", "weight", "product_price")
    j = per_code.join(prods, "product_code").withColumns({
        N: F.col("_rows"), UNITS: F.col("_q"),
        REV: F.col("_q").cast("decimal(38,2)") * F.col("product_price"),
        "_kg": F.col("_q").cast("decimal(38,0)") * F.col("weight").cast("decimal(20,2)")})
    out = rollup(j, ["weight_class"], extra=[money_total(F.sum("_kg")).alias("shipped_kg")])
    return out.select("weight_class", "number_of_sales", "units", "shipped_kg", "revenue")


def top_products_by_revenue(spark: SparkSession, source, k: int = 10) -> DataFrame:
    """The ``k`` products earning most, each product code priced by its lowest-index row."""
    t = as_retail(spark, source)
    per_code = partial_measures(t.orders, ["product_code"])
    prods = _first_product_rows(t)
    j = per_code.join(prods, "product_code").withColumn(
        REV, F.col(UNITS).cast("decimal(38,2)") * F.col("product_price"))
    out = rollup(j, ["product_code", "product_name"], sales=None)
    return _top(out.select("product_code", "product_name", "units", "revenue"),
                [F.desc_nulls_last("revenue"), F.asc("product_code")], k)


def removed_product_sales(spark: SparkSession, source) -> DataFrame:
    """Sales of products marked no longer available, per product code."""
    t = as_retail(spark, source)
    names = t.products.groupBy("product_code").agg(
        F.min_by("product_name", "index").alias("product_name"))
    removed = t.products.where(F.col("still_available") == F.lit(False))
    out = rollup(priced_measures(t.orders, removed, ["product_code"], "inner"), ["product_code"])
    return out.join(names, "product_code", "left").select(
        "product_code", "product_name", "number_of_sales", "units", "revenue")


def product_drilldown(spark: SparkSession, source, code: str | None = None) -> DataFrame:
    """Sales beside the products they name (all, or one code); misses keep NULL product columns."""
    t = as_retail(spark, source)
    fact = t.orders if code is None else t.orders.where(F.col("product_code") == code)
    p = t.products.select(
        *[F.col(c).alias("dp_" + c) for c in
          ("product_code", "product_name", "product_price", "weight", "weight_class")])
    return fact.join(p, fact["product_code"] == p["dp_product_code"], "left")


def lookup_rows(spark: SparkSession, source, column: str = "product_code", value=None) -> DataFrame:
    """Products whose ``column`` equals ``value`` exactly; NULL finds nothing."""
    p = as_retail(spark, source).products
    return p.where(F.col(column) == F.lit(value))


def best_seller_rows(spark: SparkSession, source) -> DataFrame:
    """The product rows of the code with most sales; of several, the first by code."""
    t = as_retail(spark, source)
    best = partial_measures(t.orders.join(t.products.select("product_code").distinct(), "product_code", "left_semi"),
                            ["product_code"]).orderBy(F.desc(N), "product_code").head()
    return lookup_rows(spark, t, value=best and best.product_code)


def preview_table(spark: SparkSession, source, n: int | None = 10) -> DataFrame:
    """Any ``n`` rows of the products table, or all of it when ``n`` is None."""
    p = as_retail(spark, source).products
    return p if n is None else p.limit(n)


def drop_weightless_products(spark: SparkSession, source) -> DataFrame:
    """Products without the rows whose weight could not be read."""
    return as_retail(spark, source).products.where(F.col("weight").isNotNull())


# -- card reports ---------------------------------------------------------------------------

def _first_card_rows(t: Retail) -> DataFrame:
    return t.card_rows.groupBy("card_number").agg(
        F.min_by("card_provider", "index").alias("card_provider"),
        F.min_by("expiry_date", "index").alias("expiry_date"))


def sales_by_card_provider(spark: SparkSession, source) -> DataFrame:
    """Sales, units and revenue per card provider (each card counted by its first row)."""
    t = as_retail(spark, source)
    per_card = _measures(t, ["card_number"])
    j = per_card.join(_first_card_rows(t).select("card_number", "card_provider"), "card_number")
    return rollup(j, ["card_provider"])


def expired_card_sales(spark: SparkSession, source) -> DataFrame:
    """Sales paid with a card whose expiry month had ended before the sale date."""
    t = as_retail(spark, source)
    cards = _first_card_rows(t).where(F.col("expiry_date").isNotNull())
    dates = with_sale_time(t.date_times).select("date_uuid", "sale_date").where(
        F.col("sale_date").isNotNull())
    j = t.orders.join(cards, "card_number").join(dates, "date_uuid")
    return j.where(F.col("sale_date") > F.last_day("expiry_date")).select(
        "date_uuid", "user_uuid", "card_number", "card_provider", "expiry_date", "sale_date")


def card_spelling_clashes(spark: SparkSession, source) -> DataFrame:
    """Cards held by several rows after cleaning, with how many raw spellings led to them."""
    from tillroll.sources.paged import parse_card_pages
    t = as_retail(spark, source)
    clashes = t.cards.where(F.col("card_number").isNotNull()).groupBy("card_number").agg(
        F.count(F.lit(1)).alias("copies"), F.min("index").alias("min_index")).where(
        F.col("copies") > 1)
    raw = parse_card_pages(t.raw("card_pages")).where(F.col("well_formed")).select(
        F.col("card_number").alias("_raw"),
        F.replace(F.col("card_number"), F.lit("?"), F.lit("")).alias("card_number")).distinct()
    spellings = raw.groupBy("card_number").agg(F.count("_raw").alias("spellings"))
    return clashes.join(spellings, "card_number", "left").select(
        "card_number", "copies", F.coalesce("spellings", F.lit(0)).alias("spellings"),
        "min_index")


# -- customer reports -----------------------------------------------------------------------

def _known_user_keys(t: Retail) -> DataFrame:
    return t.users.select("user_uuid").distinct()


def user_lifetime_value(spark: SparkSession, source) -> DataFrame:
    """Purchases, units, revenue, first and last sale time of every known buyer."""
    t = as_retail(spark, source)
    dates = with_sale_time(t.date_times).groupBy("date_uuid").agg(
        F.min(SALE_TIME).alias("first_sale"), F.max(SALE_TIME).alias("last_sale"))
    timed = t.orders.where(F.col("user_uuid").isNotNull()).join(dates, "date_uuid", "left")
    buyers = priced_measures(timed, t.products, ["user_uuid"],
                             keep={"first_sale": F.min, "last_sale": F.max})
    return buyers.join(_known_user_keys(t), "user_uuid", "left_semi").select(
        "user_uuid", F.col(FACTS).alias("purchases"), F.col(FACT_UNITS).alias("units"),
        money_total(F.col(REV)).alias("revenue"), "first_sale", "last_sale")


def top_users_by_revenue(spark: SparkSession, source, k: int = 20) -> DataFrame:
    """The ``k`` buyers who spend most."""
    v = user_lifetime_value(spark, source).select("user_uuid", "purchases", "revenue")
    return _top(v, [F.desc_nulls_last("revenue"), F.asc("user_uuid")], k)


def _timed_user_sales(t: Retail) -> DataFrame:
    """Sales with a user and a valid sale time."""
    dates = with_sale_time(t.date_times).select("date_uuid", SALE_TIME, "sale_date").where(
        F.col(SALE_TIME).isNotNull())
    return t.orders.where(F.col("user_uuid").isNotNull()).join(dates, "date_uuid")


def user_join_cohorts(spark: SparkSession, source) -> DataFrame:
    """Per join year and sale year: active buyers, sales and revenue."""
    t = as_retail(spark, source)
    users = t.users.groupBy("user_uuid").agg(F.min("join_date").alias("join_date"))
    timed = _timed_user_sales(t).withColumn("sale_year", F.year(SALE_TIME).cast("int"))
    per = priced_measures(timed, t.products, ["user_uuid", "sale_year"])
    j = per.join(users, "user_uuid").withColumn("join_year", F.year("join_date").cast("int"))
    out = rollup(j, ["join_year", "sale_year"], units=None,
                 extra=[F.countDistinct("user_uuid").alias("active_users")])
    return out.select("join_year", "sale_year", "active_users", "number_of_sales", "revenue")


# Age bands: (upper bound exclusive in completed years, label).
AGE_BANDS = ((25, "under_25"), (35, "25_34"), (45, "35_44"), (55, "45_54"), (65, "55_64"))


def user_age_bands(spark: SparkSession, source) -> DataFrame:
    """Sales and revenue by the buyer's completed years of age on the sale date."""
    t = as_retail(spark, source)
    users = t.users.groupBy("user_uuid").agg(F.min("date_of_birth").alias("dob"))
    j = _timed_user_sales(t).join(users, "user_uuid")
    sd, dob = F.col("sale_date"), F.col("dob")
    before_birthday = ((F.month(sd) < F.month(dob))
                       | ((F.month(sd) == F.month(dob)) & (F.dayofmonth(sd) < F.dayofmonth(dob))))
    age = F.year(sd) - F.year(dob) - F.when(before_birthday, 1).otherwise(0)
    band = F.when(age < 0, F.lit("invalid"))
    for bound, label in AGE_BANDS:
        band = band.when(age < bound, F.lit(label))
    band = F.when(age.isNotNull(), band.otherwise(F.lit("65_plus")))
    return rollup(priced_measures(j.withColumn("age_band", band), t.products, ["age_band"]), ["age_band"], units=None)


def cross_border_sales(spark: SparkSession, source) -> DataFrame:
    """Sales and revenue by buyer country against store country."""
    t = as_retail(spark, source)
    per = _measures(t, ["user_uuid", "store_code"])
    users = t.users.groupBy("user_uuid").agg(F.min("country_code").alias("user_country"))
    stores = t.stores.select("store_code", F.col("country_code").alias("store_country"))
    j = per.join(stores, "store_code").join(users, "user_uuid")
    return rollup(j, ["user_country", "store_country"], units=None)


def repeat_purchase_gaps(spark: SparkSession, source) -> DataFrame:
    """Mean time between consecutive purchases of buyers with at least two timed purchases.

    The mean of consecutive gaps telescopes to (last - first) / (purchases - 1), so it needs
    only a per-user aggregate, not a sort of each user's history.
    """
    t = as_retail(spark, source)
    j = _timed_user_sales(t).groupBy("user_uuid").agg(
        F.count(F.lit(1)).alias("purchases"),
        F.min(SALE_TIME).alias("first_sale"), F.max(SALE_TIME).alias("last_sale"))
    j = j.where(F.col("purchases") >= 2)
    gap = F.floor(micros_between(F.col("last_sale"), F.col("first_sale"))
                  / (F.col("purchases") - 1)).cast("bigint")
    return j.select("user_uuid", "purchases", "first_sale", "last_sale",
                    gap.alias("mean_gap_us"))


def new_vs_returning_users(spark: SparkSession, source) -> DataFrame:
    """Per sale year: buyers whose first purchase falls in it, and buyers seen in earlier years."""
    t = as_retail(spark, source)
    user_years = _timed_user_sales(t).select("user_uuid", F.year(SALE_TIME).cast("int").alias("year")).distinct()
    first = user_years.groupBy("user_uuid").agg(F.min("year").alias("_first_year"))
    flagged = user_years.join(first, "user_uuid")
    return flagged.groupBy("year").agg(
        F.count(F.when(F.col("year") == F.col("_first_year"), 1)).alias("new_users"),
        F.count(F.when(F.col("year") > F.col("_first_year"), 1)).alias("returning_users"))


def inactive_users(spark: SparkSession, source) -> DataFrame:
    """Registered users who never bought, described by their earliest-joined row."""
    t = as_retail(spark, source)
    buyers = t.orders.select("user_uuid").where(F.col("user_uuid").isNotNull()).distinct()
    first = t.users.groupBy("user_uuid").agg(F.min_by(
        F.struct("first_name", "last_name", "country_code", "join_date"),
        F.struct("join_date", "email_address")).alias("_u"))
    return first.join(buyers, "user_uuid", "left_anti").select(
        "user_uuid", "_u.first_name", "_u.last_name", "_u.country_code", "_u.join_date")


# -- time between sales ---------------------------------------------------------------------

def _mean_gap_by_year(timed: DataFrame) -> DataFrame:
    """Mean gap per year text of sales ``(year, sale_time, _w)`` sorted by time, where ``_w``
    counts the sales at that time and year (copies at one time add gaps of zero).

    When every year text's sales form one contiguous run in time, its gaps telescope: their sum
    is the year's latest time minus the latest time before the year (or minus its own earliest
    time for the first year, which has one gap fewer), so only one summary row per year is
    ordered. The summary is kept in memory (one pass over the sales; a lost copy is recomputed),
    then a one-row check on it confirms the runs do not overlap; if they do (two texts for one calendar year), the gaps are
    taken from an ordered pass instead.
    """
    per_year = timed.groupBy("year").agg(
        F.min(SALE_TIME).alias("_lo"), F.max(SALE_TIME).alias("_hi"),
        F.sum("_w").alias("_n")).persist()
    w = Window.orderBy("_lo", "year")
    prev_hi = F.lag("_hi").over(w)
    overlapping = per_year.select(prev_hi.alias("_prev_hi"), "_lo").where(
        F.col("_prev_hi") >= F.col("_lo")).limit(1).count() > 0
    if overlapping:
        return _mean_gap_by_year_ordered(timed)
    total = F.when(prev_hi.isNull(), micros_between(F.col("_hi"), F.col("_lo"))).otherwise(
        micros_between(F.col("_hi"), prev_hi))
    gaps = F.when(prev_hi.isNull(), F.col("_n") - 1).otherwise(F.col("_n"))
    out = per_year.select("year", total.alias("_total"), gaps.alias("_gaps"))
    return out.where(F.col("_gaps") > 0).select(
        "year", F.floor(F.col("_total") / F.col("_gaps")).cast("bigint").alias("_mean_us"))


def _mean_gap_by_year_ordered(timed: DataFrame) -> DataFrame:
    """The same means from a range-partitioned ordered pass over distinct (time, year) rows."""
    points = timed.groupBy(SALE_TIME, "year").agg(F.sum("_w").alias("_w"))
    ordered = previous_value(points, [SALE_TIME, "year"], SALE_TIME, "_prev")
    gap = F.when(F.col("_prev").isNotNull(), micros_between(F.col(SALE_TIME), F.col("_prev")))
    count = F.when(F.col("_prev").isNotNull(), F.col("_w")).otherwise(F.col("_w") - 1)
    per_year = ordered.groupBy("year").agg(F.sum(gap).alias("_total"), F.sum(count).alias("_gaps"))
    return per_year.where(F.col("_gaps") > 0).select(
        "year", F.floor(F.coalesce(F.col("_total"), F.lit(0)) / F.col("_gaps"))
        .cast("bigint").alias("_mean_us"))


def date_gap_by_year(spark: SparkSession, source, k: int = 5) -> DataFrame:
    """The ``k`` years with the longest mean time between consecutive sale-time records."""
    t = as_retail(spark, source)
    timed = with_sale_time(t.date_times).where(F.col(SALE_TIME).isNotNull()).select(
        "year", SALE_TIME, F.lit(1).alias("_w"))
    means = _mean_gap_by_year(timed)
    top = _top(means, [F.desc("_mean_us"), F.asc("year")], k)
    return top.select("year", micros_to_interval(F.col("_mean_us")).alias("actual_time_taken"))


def sale_gap_by_year(spark: SparkSession, source, k: int = 5) -> DataFrame:
    """The ``k`` years with the longest mean time between consecutive sales at known stores,
    as hours, minutes, seconds and milliseconds."""
    t = as_retail(spark, source)
    known = t.orders.select("date_uuid", "store_code").join(t.stores.select("store_code"), "store_code")
    per = known.groupBy("date_uuid").agg(F.count(F.lit(1)).alias("_w"))
    timed = (with_sale_time(t.date_times).where(F.col(SALE_TIME).isNotNull())
             .select("date_uuid", "year", SALE_TIME).join(per, "date_uuid"))
    means = _mean_gap_by_year(timed)
    top = _top(means, [F.desc("_mean_us"), F.asc("year")], k)
    return top.select("year", format_gap(F.col("_mean_us")).alias("actual_time_taken"))


def unanswered_store_calls(spark: SparkSession, source) -> DataFrame:
    """Store ids called without ever getting a usable record, with their number of calls."""
    from tillroll.sources.rest import stores_without_usable_response
    return stores_without_usable_response(as_retail(spark, source).raw("store_responses"))


def store_sales_concentration(spark: SparkSession, source) -> DataFrame:
    """Each store code's share of all sales rows and revenue, with the running revenue share
    from the largest store down (ties by store code), to show how concentrated sales are.

    The running share uses range-partitioned prefix sums, so even a fact with very many store
    codes is never ordered in one task.
    """
    t = as_retail(spark, source)
    per_store = _measures(t, ["store_code"]).select(
        "store_code", F.col(FACTS).alias("number_of_sales"), money_total(F.col(REV)).alias("revenue"))
    all_n = per_store.agg(F.sum("number_of_sales")).scalar()
    all_rev = per_store.agg(F.sum("revenue")).scalar()
    keyed = per_store.withColumns({
        "_no_rev": F.col("revenue").isNull(),
        "_neg_rev": -F.coalesce(F.col("revenue"), F.lit(0)),
        "_code_missing": F.col("store_code").isNull(),
    })
    running = running_total(keyed, ["_no_rev", "_neg_rev", "_code_missing", "store_code"],
                            "revenue", "_running")
    share = lambda part, whole: rounded_ratio(part, whole, 100)
    return running.select(
        "store_code", "number_of_sales", "revenue",
        share(F.col("number_of_sales"), all_n).alias("sales_share_pct"),
        share(F.col("revenue"), all_rev).alias("revenue_share_pct"),
        share(F.col("_running"), all_rev).alias("running_revenue_share_pct"))


def weekly_store_revenue(spark: SparkSession, source) -> DataFrame:
    """Sales and revenue per store code and ISO week of the sale date, for trend dashboards.

    Sales without a real sale date are left out; unknown store codes keep their own rows.
    """
    t = as_retail(spark, source)
    d = _dated(t, ["sale_date"], extra_fact_keys=["store_code"]).where(
        F.col("sale_date").isNotNull())
    d = d.withColumns({
        "iso_year": F.year(F.date_add("sale_date", 3 - (F.weekday("sale_date")))).cast("int"),
        "iso_week": F.weekofyear("sale_date").cast("int")})
    return rollup(d, ["store_code", "iso_year", "iso_week"], units=None)
