"""Declared schemas of the raw sources and the typed star schema.

Raw tables are read with these schemas instead of inferring types, so identifiers such as card
numbers stay text and a surprising file cannot change a column's type.
"""

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()

RAW_ORDER_ROWS = T.StructType([
    T.StructField("level_0", L), T.StructField("index", L), T.StructField("date_uuid", S),
    T.StructField("first_name", S), T.StructField("last_name", S), T.StructField("user_uuid", S),
    T.StructField("card_number", S), T.StructField("store_code", S),
    T.StructField("product_code", S), T.StructField("unnamed_1", S),
    T.StructField("product_quantity", L),
])

RAW_DATE_RECORDS = T.StructType([
    T.StructField(n, S) for n in ("date_uuid", "timestamp", "month", "year", "day", "time_period")
])

RAW_USER_ROWS = T.StructType([T.StructField("index", L)] + [
    T.StructField(n, S) for n in (
        "first_name", "last_name", "date_of_birth", "company", "email_address", "address",
        "country", "country_code", "phone_number", "join_date", "user_uuid")
])

RAW_CARD_PAGES = T.StructType([
    T.StructField("doc_name", S), T.StructField("page_number", T.IntegerType()),
    T.StructField("page_text", S),
])

RAW_STORE_RESPONSES = T.StructType([
    T.StructField("store_number", L), T.StructField("http_status", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampNTZType()), T.StructField("body", S),
])

RAW_PRODUCT_ROWS = T.StructType([T.StructField("index", L)] + [
    T.StructField(n, S) for n in (
        "product_name", "product_price", "weight", "category", "EAN", "date_added", "uuid",
        "removed", "product_code")
])

RAW_SCHEMAS = {
    "order_rows": RAW_ORDER_ROWS,
    "date_records": RAW_DATE_RECORDS,
    "user_rows": RAW_USER_ROWS,
    "card_pages": RAW_CARD_PAGES,
    "store_responses": RAW_STORE_RESPONSES,
    "product_rows": RAW_PRODUCT_ROWS,
}

# Text fields of one store API response body, in the order the API sends them.
STORE_BODY_TEXT_FIELDS = (
    "address", "longitude", "lat", "locality", "store_code", "staff_numbers", "opening_date",
    "store_type", "latitude", "country_code", "continent",
)

STORE_BODY = T.StructType(
    [T.StructField("index", S)] + [T.StructField(n, S) for n in STORE_BODY_TEXT_FIELDS]
)

MONEY = T.DecimalType(12, 2)
MONEY_TOTAL = T.DecimalType(38, 2)

ORDERS = T.StructType([
    T.StructField("date_uuid", S), T.StructField("user_uuid", S), T.StructField("card_number", S),
    T.StructField("store_code", S), T.StructField("product_code", S),
    T.StructField("product_quantity", T.ShortType()),
])

USERS = T.StructType([
    T.StructField("user_uuid", S), T.StructField("first_name", S), T.StructField("last_name", S),
    T.StructField("date_of_birth", T.DateType()), T.StructField("company", S),
    T.StructField("email_address", S), T.StructField("address", S), T.StructField("country", S),
    T.StructField("country_code", S), T.StructField("phone_number", S),
    T.StructField("join_date", T.DateType()),
])

CARDS = T.StructType([
    T.StructField("index", L), T.StructField("card_number", S),
    T.StructField("expiry_date", T.DateType()), T.StructField("card_provider", S),
    T.StructField("date_payment_confirmed", T.DateType()),
])

STORES = T.StructType([
    T.StructField("store_number", L), T.StructField("address", S),
    T.StructField("longitude", T.DoubleType()), T.StructField("locality", S),
    T.StructField("store_code", S), T.StructField("staff_numbers", T.ShortType()),
    T.StructField("opening_date", T.DateType()), T.StructField("store_type", S),
    T.StructField("latitude", T.DoubleType()), T.StructField("country_code", S),
    T.StructField("continent", S),
])

PRODUCTS = T.StructType([
    T.StructField("index", L), T.StructField("product_name", S),
    T.StructField("product_price", MONEY), T.StructField("weight", T.DoubleType()),
    T.StructField("category", S), T.StructField("EAN", S),
    T.StructField("date_added", T.DateType()), T.StructField("uuid", S),
    T.StructField("still_available", T.BooleanType()), T.StructField("product_code", S),
    T.StructField("weight_class", S),
])

DATE_TIMES = RAW_DATE_RECORDS

STAR_SCHEMAS = {
    "orders": ORDERS,
    "users": USERS,
    "cards": CARDS,
    "stores": STORES,
    "products": PRODUCTS,
    "date_times": DATE_TIMES,
}

# Primary key of each dimension and the fact column that refers to it.
DIMENSION_KEYS = {
    "users": "user_uuid",
    "cards": "card_number",
    "stores": "store_code",
    "products": "product_code",
    "date_times": "date_uuid",
}

# Longest text each bounded column may hold; longer values become NULL and count as failed.
ORDERS_TEXT_BOUNDS = {"card_number": 19, "store_code": 12, "product_code": 11}
USERS_TEXT_BOUNDS = {"first_name": 225, "last_name": 225}
CARDS_TEXT_BOUNDS = {"card_number": 19}
STORES_TEXT_BOUNDS = {"locality": 255, "store_type": 255, "continent": 255, "store_code": 12}
PRODUCTS_TEXT_BOUNDS = {"category": 18, "EAN": 17, "product_code": 11}
DATE_TIMES_TEXT_BOUNDS = {"month": 2, "day": 2, "year": 4, "time_period": 10}
