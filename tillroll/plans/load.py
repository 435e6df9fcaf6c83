"""The six load jobs: raw source rows in, one cleaned and typed star-schema table out.

Each job is a chain of column expressions and at most one shuffle (to drop copies), so it runs
as a single pass over its source. Every type conversion also yields a ``_failed_<column>`` flag
(non-NULL before, NULL after), which ``conform_star`` counts; the public ``load_*`` functions
return the table without the flags.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions import (ALLOWED_COUNTRIES, CONTINENT_REPAIRS, availability_flag,
                                bounded_text, canonical_uuid, flatten_lines, has_ascii_letter,
                                is_ascii_digits, keep_ascii_digits, map_whole_values,
                                merge_text, normalize_phone, parse_expiry_month, parse_mixed_date,
                                parse_money, replace_text, strip_pound, text_to_double,
                                text_to_smallint, to_smallint, weight_class, weight_kilograms)
from tillroll.operators.frames import drop_columns
from tillroll.operators.ordering import dense_row_index
from tillroll.schemas import (CARDS, CARDS_TEXT_BOUNDS, DATE_TIMES, DATE_TIMES_TEXT_BOUNDS,
                              ORDERS, ORDERS_TEXT_BOUNDS, PRODUCTS, PRODUCTS_TEXT_BOUNDS, STORES,
                              STORES_TEXT_BOUNDS, STORE_BODY_TEXT_FIELDS, USERS,
                              USERS_TEXT_BOUNDS)
from tillroll.sources.paged import CARD_FIELDS, parse_card_pages
from tillroll.sources.rest import fetch_store_records

FLAG = "_failed_"


def _converted(name: str, before: Column, after: Column) -> list[Column]:
    """The converted column and its failure flag."""
    return [after.alias(name),
            (before.isNotNull() & after.isNull()).alias(FLAG + name)]


def _bounded(name: str, c: Column, bounds: dict) -> list[Column]:
    return _converted(name, c, bounded_text(c, bounds[name]))


def output_columns(schema) -> list[str]:
    return [f.name for f in schema.fields]


def flag_columns(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c.startswith(FLAG)]


def without_flags(df: DataFrame, schema) -> DataFrame:
    return df.select(*output_columns(schema))


# -- orders ---------------------------------------------------------------------------------

# Columns of the sales source that carry nothing for the fact table.
LEFTOVER_ORDER_COLUMNS = ("level_0", "index", "first_name", "last_name", "unnamed_1")


def orders_with_flags(order_rows: DataFrame, keep: tuple = ()) -> DataFrame:
    """Every sale row stays; leftover columns go (but ``keep``); keys become canonical;
    quantity becomes smallint."""
    r = drop_columns(order_rows, [c for c in LEFTOVER_ORDER_COLUMNS if c not in keep])
    return r.select(
        *keep,
        *_converted("date_uuid", F.col("date_uuid"), canonical_uuid(F.col("date_uuid"))),
        *_converted("user_uuid", F.col("user_uuid"), canonical_uuid(F.col("user_uuid"))),
        *_bounded("card_number", F.col("card_number"), ORDERS_TEXT_BOUNDS),
        *_bounded("store_code", F.col("store_code"), ORDERS_TEXT_BOUNDS),
        *_bounded("product_code", F.col("product_code"), ORDERS_TEXT_BOUNDS),
        *_converted("product_quantity", F.col("product_quantity"),
                    to_smallint(F.col("product_quantity"))),
    )


def load_orders(order_rows: DataFrame) -> DataFrame:
    return without_flags(orders_with_flags(order_rows), ORDERS)


# -- users ----------------------------------------------------------------------------------

def user_columns() -> list[Column]:
    """Typed user columns (and conversion flags) computed from one raw user row."""
    return [
        *_converted("user_uuid", F.col("user_uuid"), canonical_uuid(F.col("user_uuid"))),
        *_bounded("first_name", F.col("first_name"), USERS_TEXT_BOUNDS),
        *_bounded("last_name", F.col("last_name"), USERS_TEXT_BOUNDS),
        parse_mixed_date(F.col("date_of_birth")).alias("date_of_birth"),
        F.col("company"), F.col("email_address"),
        flatten_lines(F.col("address")).alias("address"),
        F.col("country"),
        replace_text(F.col("country_code"), "GGB", "GB").alias("country_code"),
        normalize_phone(F.col("phone_number")).alias("phone_number"),
        parse_mixed_date(F.col("join_date")).alias("join_date"),
    ]


def user_row_kept(country_code: Column, user_uuid: Column) -> Column:
    """Users are kept in the three trading countries (GGB read as GB) with a 36-char uuid."""
    country = replace_text(country_code, "GGB", "GB")
    return country.isin(list(ALLOWED_COUNTRIES)) & (F.length(user_uuid) == 36)


def users_with_flags(user_rows: DataFrame) -> DataFrame:
    """Users in the three trading countries with a 36-character uuid, cleaned, complete, unique."""
    kept = user_rows.where(user_row_kept(F.col("country_code"), F.col("user_uuid")))
    out = kept.select(*user_columns())
    cols = output_columns(USERS)
    return out.dropna(how="any", subset=cols).dropDuplicates(cols)


def load_users(user_rows: DataFrame) -> DataFrame:
    return without_flags(users_with_flags(user_rows), USERS)


# -- cards ----------------------------------------------------------------------------------

LINE = ["doc_name", "page_number", "line_number"]


def card_lines(card_pages: DataFrame, numbered: bool = True) -> DataFrame:
    """Well-formed card lines of all pages, with an ``index`` in the order of document, page and
    line: 0 to n-1 when ``numbered``, else those three values themselves."""
    lines = parse_card_pages(card_pages).where(F.col("well_formed"))
    return dense_row_index(lines, LINE, "index") if numbered else lines.withColumn("index", F.struct(*LINE))


def cards_with_flags(card_pages: DataFrame, numbered: bool = True) -> DataFrame:
    """Cards from the document lines: copies dropped before ``?`` is removed, then validated."""
    lines = card_lines(card_pages, numbered)
    firsts = lines.groupBy(*CARD_FIELDS).agg(F.min("index").alias("index"))
    complete = firsts.where((F.col("card_number") != "NULL")
                            & F.col("card_number").isNotNull()
                            & F.col("expiry_date").isNotNull()
                            & F.col("card_provider").isNotNull()
                            & F.col("date_payment_confirmed").isNotNull())
    number = replace_text(F.col("card_number"), "?", "")
    digits = complete.withColumn("card_number", number).where(is_ascii_digits(F.col("card_number")))
    return digits.select(
        "index",
        *_bounded("card_number", F.col("card_number"), CARDS_TEXT_BOUNDS),
        parse_expiry_month(F.col("expiry_date")).alias("expiry_date"),
        "card_provider",
        parse_mixed_date(F.col("date_payment_confirmed")).alias("date_payment_confirmed"),
    )


def load_cards(card_pages: DataFrame) -> DataFrame:
    return without_flags(cards_with_flags(card_pages), CARDS)


# -- stores ---------------------------------------------------------------------------------

def stores_with_flags_from_records(records: DataFrame, merge_copies: bool = True) -> DataFrame:
    """Clean fetched store records. With ``merge_copies``, records equal in every body field
    but ``index`` count once, keeping the lowest store number."""
    if merge_copies:
        records = records.groupBy(*STORE_BODY_TEXT_FIELDS).agg(
            F.min("store_number").alias("store_number"))
    kept = records.where(F.col("country_code").isin(list(ALLOWED_COUNTRIES)))
    na_null = (lambda c: F.when(F.col(c) != "N/A", F.col(c)))
    staff_digits = keep_ascii_digits(F.col("staff_numbers"))
    latitude_text = merge_text(na_null("lat"), na_null("latitude"))
    continent = map_whole_values(F.col("continent"), CONTINENT_REPAIRS)
    extra = [c for c in ("fetched_at",) if c in records.columns]
    return kept.select(
        "store_number",
        flatten_lines(F.col("address")).alias("address"),
        *_converted("longitude", na_null("longitude"), text_to_double(na_null("longitude"))),
        *_bounded("locality", F.col("locality"), STORES_TEXT_BOUNDS),
        *_bounded("store_code", F.col("store_code"), STORES_TEXT_BOUNDS),
        *_converted("staff_numbers", staff_digits, text_to_smallint(staff_digits)),
        parse_mixed_date(F.col("opening_date")).alias("opening_date"),
        *_bounded("store_type", F.col("store_type"), STORES_TEXT_BOUNDS),
        *_converted("latitude", latitude_text, text_to_double(latitude_text)),
        "country_code",
        *_converted("continent", continent, bounded_text(continent, STORES_TEXT_BOUNDS["continent"])),
        *extra,
    )


def stores_with_flags(store_responses: DataFrame) -> DataFrame:
    return stores_with_flags_from_records(fetch_store_records(store_responses))


def load_stores(store_responses: DataFrame) -> DataFrame:
    return without_flags(stores_with_flags(store_responses), STORES)


# -- products -------------------------------------------------------------------------------

def products_with_flags(product_rows: DataFrame) -> DataFrame:
    """Priced products with weights in kg, weight classes, availability and typed dates."""
    price_text = strip_pound(F.col("product_price"))
    priced = product_rows.where(price_text.isNotNull() & ~has_ascii_letter(price_text))
    price_text = strip_pound(F.col("product_price"))
    kg = weight_kilograms(F.col("weight"))
    return priced.select(
        "index", "product_name",
        *_converted("product_price", price_text, parse_money(price_text)),
        kg.alias("weight"),
        *_bounded("category", F.col("category"), PRODUCTS_TEXT_BOUNDS),
        *_bounded("EAN", F.col("EAN"), PRODUCTS_TEXT_BOUNDS),
        parse_mixed_date(F.col("date_added")).alias("date_added"),
        *_converted("uuid", F.col("uuid"), canonical_uuid(F.col("uuid"))),
        availability_flag(F.col("removed")).alias("still_available"),
        *_bounded("product_code", F.col("product_code"), PRODUCTS_TEXT_BOUNDS),
        weight_class(kg).alias("weight_class"),
    )


def load_products(product_rows: DataFrame) -> DataFrame:
    return without_flags(products_with_flags(product_rows), PRODUCTS)


# -- date-times -----------------------------------------------------------------------------

def date_times_with_flags(date_records: DataFrame) -> DataFrame:
    """Sale-time records with a numeric month, no missing field, each distinct record once."""
    kept = (date_records.where(is_ascii_digits(F.col("month")))
            .dropna(how="any").dropDuplicates())
    return kept.select(
        *_converted("date_uuid", F.col("date_uuid"), canonical_uuid(F.col("date_uuid"))),
        "timestamp",
        *_bounded("month", F.col("month"), DATE_TIMES_TEXT_BOUNDS),
        *_bounded("year", F.col("year"), DATE_TIMES_TEXT_BOUNDS),
        *_bounded("day", F.col("day"), DATE_TIMES_TEXT_BOUNDS),
        *_bounded("time_period", F.col("time_period"), DATE_TIMES_TEXT_BOUNDS),
    )


def load_date_times(date_records: DataFrame) -> DataFrame:
    return without_flags(date_times_with_flags(date_records), DATE_TIMES)
