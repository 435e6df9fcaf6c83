"""DuckDB statements that state what the load jobs and reports return.

Each statement runs over the raw tables registered as views under their own names
(``order_rows``, ``date_records``, ``user_rows``, ``card_pages``, ``store_responses``,
``product_rows``). They are written independently of the Spark jobs, in plain SQL over whole
tables, and serve as cross-checks in the test suite.
"""

from __future__ import annotations


def _uuid(c: str) -> str:
    h = f"lower(regexp_replace({c}, '[-{{}}]', '', 'g'))"
    return (f"CASE WHEN regexp_full_match({h}, '[0-9a-f]{{32}}') THEN substr({h}, 1, 8) || '-' || "
            f"substr({h}, 9, 4) || '-' || substr({h}, 13, 4) || '-' || substr({h}, 17, 4) || '-' || "
            f"substr({h}, 21, 12) END")


def _date(c: str) -> str:
    formats = ("['%Y-%m-%d', '%Y/%m/%d', '%Y %B %d', '%B %Y %d', '%d %B %Y', '%B %d, %Y', "
               "'%m/%d/%Y', '%d/%m/%Y', '%Y-%m-%d %H:%M:%S']")
    return (f"CASE WHEN {c} = trim({c}) AND regexp_matches({c}, '[0-9]{{4}}') "
            f"THEN CAST(try_strptime({c}, {formats}) AS DATE) END")


def _bound(c: str, n: int) -> str:
    return f"CASE WHEN length({c}) <= {n} THEN {c} END"


NUMBER = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)"
WEIGHT = r"^(?:([0-9]+) x )?([0-9]+(?:\.[0-9]*)?|\.[0-9]+)(kg|g|ml|oz)?$"

SALE_TIME = ("try_strptime(year || '-' || month || '-' || day || ' ' || \"timestamp\", "
             "'%Y-%m-%d %H:%M:%S')")

ORDERS_CTE = f"""orders AS (
  SELECT {_uuid('date_uuid')} AS date_uuid, {_uuid('user_uuid')} AS user_uuid,
         {_bound('card_number', 19)} AS card_number, {_bound('store_code', 12)} AS store_code,
         {_bound('product_code', 11)} AS product_code,
         CASE WHEN product_quantity BETWEEN -32768 AND 32767
              THEN CAST(product_quantity AS SMALLINT) END AS product_quantity
  FROM order_rows)"""

USERS_CTE = f"""users AS (
  SELECT DISTINCT * FROM (
    SELECT {_uuid('user_uuid')} AS user_uuid, {_bound('first_name', 225)} AS first_name,
           {_bound('last_name', 225)} AS last_name, {_date('date_of_birth')} AS date_of_birth,
           company, email_address, replace(address, chr(10), ' ') AS address, country,
           replace(country_code, 'GGB', 'GB') AS country_code,
           regexp_replace(regexp_replace(phone_number, '[().+ -]', '', 'g'), '[A-Za-z%]', '', 'g')
             AS phone_number,
           {_date('join_date')} AS join_date
    FROM user_rows
    WHERE replace(country_code, 'GGB', 'GB') IN ('GB', 'US', 'DE') AND length(user_uuid) = 36)
  WHERE user_uuid IS NOT NULL AND first_name IS NOT NULL AND last_name IS NOT NULL
    AND date_of_birth IS NOT NULL AND company IS NOT NULL AND email_address IS NOT NULL
    AND address IS NOT NULL AND country IS NOT NULL AND country_code IS NOT NULL
    AND phone_number IS NOT NULL AND join_date IS NOT NULL)"""

CARD_LINES_CTE = """card_parts AS (
  SELECT doc_name, page_number, unnest(parts) AS line,
         unnest(range(1, len(parts) + 1)) AS line_number
  FROM (SELECT doc_name, page_number, string_split(page_text, chr(10)) AS parts FROM card_pages)),
card_lines AS (
  SELECT doc_name, page_number, CAST(line_number AS INTEGER) AS line_number,
         CASE WHEN len(cells) = 4 THEN nullif(cells[1], '') END AS card_number,
         CASE WHEN len(cells) = 4 THEN nullif(cells[2], '') END AS expiry_date,
         CASE WHEN len(cells) = 4 THEN nullif(cells[3], '') END AS card_provider,
         CASE WHEN len(cells) = 4 THEN nullif(cells[4], '') END AS date_payment_confirmed,
         len(cells) = 4 AS well_formed
  FROM (SELECT *, string_split(line, chr(9)) AS cells FROM card_parts)
  WHERE line <> '' AND line <> 'card_number' || chr(9) || 'expiry_date' || chr(9)
        || 'card_provider' || chr(9) || 'date_payment_confirmed')"""

CARDS_CTE = f"""{CARD_LINES_CTE},
card_indexed AS (
  SELECT *, row_number() OVER (ORDER BY doc_name, page_number, line_number) - 1 AS idx
  FROM card_lines WHERE well_formed),
card_firsts AS (
  SELECT card_number, expiry_date, card_provider, date_payment_confirmed, min(idx) AS idx
  FROM card_indexed GROUP BY ALL),
cards AS (
  SELECT CAST(idx AS BIGINT) AS "index", {_bound("replace(card_number, '?', '')", 19)} AS card_number,
         CASE WHEN regexp_full_match(expiry_date, '[0-9]{{1,2}}/[0-9]{{2}}')
              THEN CAST(try_strptime(expiry_date, '%m/%y') AS DATE) END AS expiry_date,
         card_provider, {_date('date_payment_confirmed')} AS date_payment_confirmed
  FROM card_firsts
  WHERE card_number <> 'NULL' AND expiry_date IS NOT NULL AND card_provider IS NOT NULL
    AND date_payment_confirmed IS NOT NULL
    AND regexp_full_match(replace(card_number, '?', ''), '[0-9]+'))"""

STORE_FIELDS = ("address", "longitude", "lat", "locality", "store_code", "staff_numbers",
                "opening_date", "store_type", "latitude", "country_code", "continent")

_body_fields = ",\n         ".join(
    f"json_extract_string(body, '$.{f}') AS {f}" for f in STORE_FIELDS)

STORE_RECORDS_CTE = f"""store_calls AS (
  SELECT store_number, fetched_at,
         coalesce(http_status = 200 AND body IS NOT NULL AND json_valid(body)
                  AND (CASE WHEN json_valid(body) THEN json_type(body) END) = 'OBJECT', false)
           AS usable,
         body
  FROM store_responses),
store_latest AS (
  SELECT store_number, count(*) AS attempts,
         arg_max(fetched_at, fetched_at) FILTER (WHERE usable) AS fetched_at
  FROM store_calls GROUP BY store_number),
store_records AS (
  SELECT c.store_number, c.fetched_at, l.attempts,
         TRY_CAST(json_extract_string(body, '$.index') AS BIGINT) AS "index",
         {_body_fields}
  FROM store_calls c JOIN store_latest l
    ON c.store_number = l.store_number AND c.fetched_at = l.fetched_at)"""

_na = (lambda c: f"CASE WHEN {c} <> 'N/A' THEN {c} END")
_lat_text = f"nullif(concat_ws('', {_na('lat')}, {_na('latitude')}), '')"

def _store_columns() -> str:
    return f"""store_number, replace(address, chr(10), ' ') AS address,
         CASE WHEN regexp_full_match({_na('longitude')}, '{NUMBER}')
              THEN TRY_CAST(longitude AS DOUBLE) END AS longitude,
         {_bound('locality', 255)} AS locality, {_bound('store_code', 12)} AS store_code,
         TRY_CAST(regexp_replace(staff_numbers, '[^0-9]', '', 'g') AS SMALLINT) AS staff_numbers,
         {_date('opening_date')} AS opening_date, {_bound('store_type', 255)} AS store_type,
         CASE WHEN regexp_full_match({_lat_text}, '{NUMBER}')
              THEN TRY_CAST({_lat_text} AS DOUBLE) END AS latitude,
         country_code,
         {_bound("CASE continent WHEN 'eeEurope' THEN 'Europe' WHEN 'eeAmerica' THEN 'America' ELSE continent END", 255)}
           AS continent"""


STORES_CTE = f"""{STORE_RECORDS_CTE},
store_merged AS (
  SELECT {', '.join(STORE_FIELDS)}, min(store_number) AS store_number
  FROM store_records GROUP BY ALL),
stores AS (
  SELECT {_store_columns()}
  FROM store_merged WHERE country_code IN ('GB', 'US', 'DE'))"""

_kg = (f"CAST(round(coalesce(TRY_CAST(nullif(regexp_extract(weight, '{WEIGHT}', 1), '') AS DECIMAL(9,0)), 1)"
       f" * TRY_CAST(regexp_extract(weight, '{WEIGHT}', 2) AS DECIMAL(18,6))"
       f" * CASE regexp_extract(weight, '{WEIGHT}', 3) WHEN 'g' THEN 0.001 WHEN 'ml' THEN 0.001"
       f" WHEN 'oz' THEN 0.0283495 ELSE 1.0 END, 2) AS DOUBLE)")

PRODUCTS_CTE = f"""product_base AS (
  SELECT *, replace(product_price, '£', '') AS price_text,
         CASE WHEN regexp_matches(weight, '{WEIGHT}') THEN {_kg} END AS kg
  FROM product_rows),
products AS (
  SELECT "index", product_name,
         CASE WHEN regexp_full_match(price_text, '{NUMBER}')
              THEN TRY_CAST(price_text AS DECIMAL(12,2)) END AS product_price,
         kg AS weight, {_bound('category', 18)} AS category, {_bound('EAN', 17)} AS EAN,
         {_date('date_added')} AS date_added, {_uuid('uuid')} AS uuid,
         removed = 'still_available' AS still_available,
         {_bound('product_code', 11)} AS product_code,
         CASE WHEN kg IS NULL THEN NULL WHEN kg < 2 THEN 'Light' WHEN kg < 40 THEN 'Mid_Sized'
              WHEN kg < 140 THEN 'Heavy' ELSE 'Truck_Required' END AS weight_class
  FROM product_base
  WHERE price_text IS NOT NULL AND NOT regexp_matches(price_text, '[A-Za-z]'))"""

DATE_TIMES_CTE = f"""date_times AS (
  SELECT {_uuid('date_uuid')} AS date_uuid, "timestamp", {_bound('month', 2)} AS month,
         {_bound('year', 4)} AS year, {_bound('day', 2)} AS day,
         {_bound('time_period', 10)} AS time_period
  FROM (SELECT DISTINCT * FROM date_records
        WHERE regexp_full_match(month, '[0-9]+') AND date_uuid IS NOT NULL
          AND "timestamp" IS NOT NULL AND year IS NOT NULL AND day IS NOT NULL
          AND time_period IS NOT NULL))"""

STAR = ",\n".join([ORDERS_CTE, USERS_CTE, CARDS_CTE, STORES_CTE, PRODUCTS_CTE, DATE_TIMES_CTE])

REVENUE = "CAST(round(sum(o.product_quantity * p.product_price), 2) AS DECIMAL(38,2))"


def _with(body: str) -> str:
    """Prefix the star-schema CTEs; a body starting with a comma adds CTEs of its own."""
    return f"WITH {STAR}{body}" if body.startswith(",") else f"WITH {STAR}\n{body}"


LOAD_ORDERS_SQL = _with("SELECT * FROM orders")
LOAD_USERS_SQL = _with("SELECT * FROM users")
LOAD_CARDS_SQL = _with("SELECT * FROM cards")
LOAD_STORES_SQL = _with("SELECT * FROM stores")
LOAD_PRODUCTS_SQL = _with("SELECT * FROM products")
LOAD_DATE_TIMES_SQL = _with("SELECT * FROM date_times")
PARSE_CARD_PAGES_SQL = _with("SELECT * FROM card_lines")
FETCH_STORE_RECORDS_SQL = _with(
    "SELECT store_number, fetched_at, attempts, \"index\", " + ", ".join(STORE_FIELDS)
    + " FROM store_records")

STORES_BY_COUNTRY_SQL = _with("""
SELECT country_code, count(country_code) AS total_no_stores
FROM stores GROUP BY country_code
ORDER BY total_no_stores DESC, country_code ASC NULLS LAST""")

TOP_LOCALITIES_SQL = _with("""
SELECT locality, count(locality) AS total_no_stores
FROM stores GROUP BY locality
ORDER BY total_no_stores DESC, locality ASC NULLS LAST LIMIT 7""")

TOP_SALES_MONTHS_SQL = _with(f"""
SELECT {REVENUE} AS sales, d.month
FROM orders o JOIN date_times d ON o.date_uuid = d.date_uuid
JOIN products p ON o.product_code = p.product_code
GROUP BY d.month ORDER BY sales DESC NULLS FIRST, d.month ASC LIMIT 6""")

SALES_BY_CHANNEL_SQL = _with("""
SELECT count(*) AS number_of_sales, CAST(sum(o.product_quantity) AS BIGINT) AS product_quantity_count,
       CASE WHEN s.store_type = 'Web Portal' THEN 'WEB' ELSE 'offline' END AS location
FROM orders o LEFT JOIN stores s ON o.store_code = s.store_code
GROUP BY location""")

SALES_BY_STORE_TYPE_SQL = _with(f"""
SELECT s.store_type, {REVENUE} AS total_sales,
       CAST(round(count(*) / (SELECT count(*) FROM orders), 2) * 100 AS DECIMAL(38,2))
         AS percentage_total
FROM orders o LEFT JOIN stores s ON o.store_code = s.store_code
LEFT JOIN products p ON o.product_code = p.product_code
GROUP BY s.store_type ORDER BY total_sales DESC NULLS FIRST, s.store_type ASC NULLS LAST""")

TOP_YEAR_MONTHS_SQL = _with(f"""
SELECT {REVENUE} AS total_sales, d.year, d.month
FROM orders o LEFT JOIN date_times d ON o.date_uuid = d.date_uuid
LEFT JOIN products p ON o.product_code = p.product_code
GROUP BY d.year, d.month
ORDER BY total_sales DESC NULLS FIRST, d.year ASC NULLS LAST, d.month ASC NULLS LAST LIMIT 10""")

STAFF_BY_COUNTRY_SQL = _with("""
SELECT CAST(sum(staff_numbers) AS BIGINT) AS staff_numbers, country_code
FROM stores GROUP BY country_code
ORDER BY staff_numbers DESC NULLS FIRST, country_code ASC NULLS LAST""")

COUNTRY_STORE_SALES_SQL = _with(f"""
SELECT {REVENUE} AS total_sales, s.store_type, s.country_code
FROM orders o JOIN products p ON o.product_code = p.product_code
JOIN stores s ON o.store_code = s.store_code
WHERE s.country_code = 'DE'
GROUP BY s.store_type, s.country_code ORDER BY total_sales ASC NULLS LAST, s.store_type""")

_GAPS = """
gaps AS (
  SELECT year, sale_time - lag(sale_time) OVER (ORDER BY sale_time) AS gap FROM timed),
means AS (
  SELECT year, CAST(floor(avg(epoch_us(gap))) AS BIGINT) AS us
  FROM (SELECT year, gap FROM gaps WHERE gap IS NOT NULL) GROUP BY year)"""

DATE_GAP_BY_YEAR_SQL = _with(f""",
timed AS (SELECT year, {SALE_TIME} AS sale_time FROM date_times WHERE {SALE_TIME} IS NOT NULL),
{_GAPS.strip()}
SELECT year, to_microseconds(us) AS actual_time_taken FROM means
ORDER BY us DESC, year ASC LIMIT 5""")

SALE_GAP_BY_YEAR_SQL = _with(f""",
timed AS (
  SELECT d.year, {SALE_TIME.replace('year ||', 'd.year ||').replace('|| month', '|| d.month').replace('|| day', '|| d.day').replace('"timestamp"', 'd."timestamp"')} AS sale_time
  FROM date_times d JOIN orders o ON d.date_uuid = o.date_uuid
  JOIN stores s ON o.store_code = s.store_code),
{_GAPS.strip()}
SELECT year,
       '"Hours": ' || (us // 3600000000) || ', "minutes" :' || ((us // 60000000) % 60)
       || ', "seconds" :' || ((us // 1000000) % 60) || ', "milliseconds" :' || ((us // 1000) % 1000)
       AS actual_time_taken
FROM means ORDER BY us DESC, year ASC LIMIT 5""")

_DATED = f"""orders o JOIN date_times d ON o.date_uuid = d.date_uuid
LEFT JOIN products p ON o.product_code = p.product_code"""

_REAL_DATE = "try_strptime(d.year || '-' || d.month || '-' || d.day, '%Y-%m-%d')"

REVENUE_BY_STORE_SQL = _with(f"""
SELECT o.store_code, count(*) AS number_of_sales, CAST(sum(o.product_quantity) AS BIGINT) AS units,
       {REVENUE} AS revenue
FROM orders o LEFT JOIN products p ON o.product_code = p.product_code GROUP BY o.store_code""")

REVENUE_BY_COUNTRY_MONTH_SQL = _with(f"""
SELECT s.country_code, CAST(d.year AS INTEGER) AS year, CAST(d.month AS INTEGER) AS month,
       count(*) AS number_of_sales, {REVENUE} AS revenue
FROM {_DATED} JOIN stores s ON o.store_code = s.store_code
WHERE {_REAL_DATE} IS NOT NULL GROUP BY ALL""")

REVENUE_BY_CATEGORY_SQL = _with(f"""
SELECT p.category, count(*) AS number_of_sales, CAST(sum(o.product_quantity) AS BIGINT) AS units,
       count(DISTINCT o.product_code) AS products_sold, {REVENUE} AS revenue
FROM orders o JOIN products p ON o.product_code = p.product_code GROUP BY p.category""")

REVENUE_BY_WEIGHT_CLASS_SQL = _with(f"""
SELECT p.weight_class, count(*) AS number_of_sales,
       CAST(sum(o.product_quantity) AS BIGINT) AS units,
       CAST(round(sum(o.product_quantity * CAST(p.weight AS DECIMAL(20,2))), 2) AS DECIMAL(38,2))
         AS shipped_kg,
       {REVENUE} AS revenue
FROM orders o JOIN products p ON o.product_code = p.product_code GROUP BY p.weight_class""")

SALES_BY_CARD_PROVIDER_SQL = _with(f""",
first_cards AS (SELECT card_number, arg_min(card_provider, "index") AS card_provider
                FROM cards GROUP BY card_number)
SELECT c.card_provider, count(*) AS number_of_sales,
       CAST(sum(o.product_quantity) AS BIGINT) AS units, {REVENUE} AS revenue
FROM orders o JOIN first_cards c ON o.card_number = c.card_number
LEFT JOIN products p ON o.product_code = p.product_code GROUP BY c.card_provider""")

TOP_PRODUCTS_BY_REVENUE_SQL = _with(f""",
first_products AS (
  SELECT product_code, arg_min(product_name, "index") AS product_name,
         arg_min(product_price, "index") AS product_price
  FROM products GROUP BY product_code)
SELECT o.product_code, p.product_name, CAST(sum(o.product_quantity) AS BIGINT) AS units,
       {REVENUE} AS revenue
FROM orders o JOIN first_products p ON o.product_code = p.product_code
GROUP BY o.product_code, p.product_name
ORDER BY revenue DESC NULLS LAST, o.product_code ASC LIMIT 10""")

USER_LIFETIME_VALUE_SQL = _with(f""",
known AS (SELECT DISTINCT user_uuid FROM users),
measures AS (
  SELECT o.user_uuid, count(*) AS purchases, CAST(sum(o.product_quantity) AS BIGINT) AS units,
         {REVENUE} AS revenue
  FROM orders o LEFT JOIN products p ON o.product_code = p.product_code
  WHERE o.user_uuid IN (SELECT user_uuid FROM known) GROUP BY o.user_uuid),
times AS (
  SELECT o.user_uuid, min({SALE_TIME.replace('year ||', 'd.year ||')}) AS first_sale,
         max({SALE_TIME.replace('year ||', 'd.year ||')}) AS last_sale
  FROM orders o JOIN date_times d ON o.date_uuid = d.date_uuid GROUP BY o.user_uuid)
SELECT m.user_uuid, m.purchases, m.units, m.revenue, t.first_sale, t.last_sale
FROM measures m LEFT JOIN times t ON m.user_uuid = t.user_uuid""")

SALES_BY_TIME_PERIOD_SQL = _with(f"""
SELECT d.time_period, count(*) AS number_of_sales, {REVENUE} AS revenue
FROM {_DATED} GROUP BY d.time_period""")

SALES_BY_HOUR_SQL = _with(f"""
SELECT CAST(hour(try_strptime(d."timestamp", '%H:%M:%S')) AS INTEGER) AS hour,
       count(*) AS number_of_sales, {REVENUE} AS revenue
FROM {_DATED} WHERE try_strptime(d."timestamp", '%H:%M:%S') IS NOT NULL GROUP BY ALL""")

SALES_BY_WEEKDAY_SQL = _with(f"""
SELECT CAST(isodow({_REAL_DATE}) AS INTEGER) AS weekday, count(*) AS number_of_sales,
       {REVENUE} AS revenue
FROM {_DATED} WHERE {_REAL_DATE} IS NOT NULL GROUP BY ALL""")

DAILY_REVENUE_SQL = _with(f"""
SELECT CAST({_REAL_DATE} AS DATE) AS sale_date, count(*) AS number_of_sales,
       CAST(sum(o.product_quantity) AS BIGINT) AS units, {REVENUE} AS revenue
FROM {_DATED} WHERE {_REAL_DATE} IS NOT NULL GROUP BY ALL""")

SALES_BY_STORE_TYPE_AND_YEAR_SQL = _with(f"""
SELECT s.store_type, CAST(d.year AS INTEGER) AS year, count(*) AS number_of_sales,
       {REVENUE} AS revenue
FROM {_DATED} JOIN stores s ON o.store_code = s.store_code
WHERE {_REAL_DATE} IS NOT NULL GROUP BY ALL""")

REVENUE_BY_CONTINENT_SQL = _with(f"""
SELECT s.continent, count(*) AS number_of_sales, count(DISTINCT o.store_code) AS stores,
       {REVENUE} AS revenue
FROM orders o JOIN stores s ON o.store_code = s.store_code
LEFT JOIN products p ON o.product_code = p.product_code GROUP BY s.continent""")

REVENUE_BY_OPENING_YEAR_SQL = _with(f"""
SELECT CAST(year(s.opening_date) AS INTEGER) AS opening_year,
       count(DISTINCT o.store_code) AS stores, count(*) AS number_of_sales, {REVENUE} AS revenue
FROM orders o JOIN stores s ON o.store_code = s.store_code
LEFT JOIN products p ON o.product_code = p.product_code GROUP BY ALL""")

_STORE_REVENUE = f"""store_revenue AS (
  SELECT o.store_code, {REVENUE} AS revenue
  FROM orders o LEFT JOIN products p ON o.product_code = p.product_code
  GROUP BY o.store_code)"""

REVENUE_PER_STAFF_SQL = _with(f""",
{_STORE_REVENUE}
SELECT s.store_number, s.store_code, s.store_type, s.country_code, s.staff_numbers, r.revenue,
       CAST(CASE WHEN s.staff_numbers <> 0 THEN round(r.revenue / s.staff_numbers, 2) END
            AS DECIMAL(38,2)) AS revenue_per_staff
FROM stores s LEFT JOIN store_revenue r ON s.store_code = r.store_code""")

STORE_RANK_WITHIN_COUNTRY_SQL = _with(f""",
{_STORE_REVENUE}
SELECT s.store_number, s.store_code, s.country_code, r.revenue,
       CAST(rank() OVER (PARTITION BY s.country_code ORDER BY r.revenue DESC NULLS LAST)
            AS INTEGER) AS revenue_rank
FROM stores s LEFT JOIN store_revenue r ON s.store_code = r.store_code""")

_MONTHS = f"""months AS (
  SELECT CAST(d.year AS INTEGER) AS year, CAST(d.month AS INTEGER) AS month, {REVENUE} AS revenue
  FROM {_DATED} WHERE {_REAL_DATE} IS NOT NULL GROUP BY ALL)"""

MONTHLY_REVENUE_GROWTH_SQL = _with(f""",
{_MONTHS}
SELECT m.year, m.month, m.revenue, b.revenue AS previous_revenue,
       CAST(CASE WHEN b.revenue <> 0 THEN round((m.revenue - b.revenue) * 100 / b.revenue, 2) END
            AS DECIMAL(38,2)) AS growth_pct
FROM months m LEFT JOIN months b ON b.year * 12 + b.month = m.year * 12 + m.month - 1""")

RUNNING_REVENUE_BY_YEAR_SQL = _with(f""",
years AS (
  SELECT CAST(d.year AS INTEGER) AS year, {REVENUE} AS revenue
  FROM {_DATED} WHERE {_REAL_DATE} IS NOT NULL GROUP BY ALL)
SELECT year, revenue,
       CAST(sum(revenue) OVER (ORDER BY year ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
            AS DECIMAL(38,2)) AS running_revenue
FROM years""")

_TIMED_SALES = f"""timed_sales AS (
  SELECT o.*, p.product_price, {SALE_TIME.replace('year ||', 'd.year ||')} AS sale_time
  FROM orders o JOIN date_times d ON o.date_uuid = d.date_uuid
  LEFT JOIN products p ON o.product_code = p.product_code
  WHERE {SALE_TIME.replace('year ||', 'd.year ||')} IS NOT NULL)"""

USER_JOIN_COHORTS_SQL = _with(f""",
{_TIMED_SALES},
joined AS (SELECT user_uuid, min(join_date) AS join_date FROM users GROUP BY user_uuid)
SELECT CAST(year(u.join_date) AS INTEGER) AS join_year, CAST(year(o.sale_time) AS INTEGER) AS sale_year,
       count(DISTINCT o.user_uuid) AS active_users, count(*) AS number_of_sales,
       CAST(round(sum(o.product_quantity * o.product_price), 2) AS DECIMAL(38,2)) AS revenue
FROM timed_sales o JOIN joined u ON o.user_uuid = u.user_uuid GROUP BY ALL""")

USER_AGE_BANDS_SQL = _with(f""",
{_TIMED_SALES},
born AS (SELECT user_uuid, min(date_of_birth) AS dob FROM users GROUP BY user_uuid),
aged AS (
  SELECT o.*, year(o.sale_time) - year(b.dob)
         - CASE WHEN month(o.sale_time) < month(b.dob)
                  OR (month(o.sale_time) = month(b.dob) AND day(o.sale_time) < day(b.dob))
                THEN 1 ELSE 0 END AS age
  FROM timed_sales o JOIN born b ON o.user_uuid = b.user_uuid)
SELECT CASE WHEN age < 0 THEN 'invalid' WHEN age < 25 THEN 'under_25' WHEN age < 35 THEN '25_34'
            WHEN age < 45 THEN '35_44' WHEN age < 55 THEN '45_54' WHEN age < 65 THEN '55_64'
            ELSE '65_plus' END AS age_band,
       count(*) AS number_of_sales,
       CAST(round(sum(product_quantity * product_price), 2) AS DECIMAL(38,2)) AS revenue
FROM aged GROUP BY ALL""")

EXPIRED_CARD_SALES_SQL = _with(f""",
first_cards AS (SELECT card_number, arg_min(card_provider, "index") AS card_provider,
                       arg_min(expiry_date, "index") AS expiry_date
                FROM cards GROUP BY card_number)
SELECT o.date_uuid, o.user_uuid, o.card_number, c.card_provider, c.expiry_date,
       CAST({_REAL_DATE} AS DATE) AS sale_date
FROM orders o JOIN first_cards c ON o.card_number = c.card_number
JOIN date_times d ON o.date_uuid = d.date_uuid
WHERE c.expiry_date IS NOT NULL AND {_REAL_DATE} IS NOT NULL
  AND CAST({_REAL_DATE} AS DATE) > last_day(c.expiry_date)""")

CROSS_BORDER_SALES_SQL = _with(f""",
buyers AS (SELECT user_uuid, min(country_code) AS user_country FROM users GROUP BY user_uuid)
SELECT u.user_country, s.country_code AS store_country, count(*) AS number_of_sales,
       {REVENUE} AS revenue
FROM orders o JOIN buyers u ON o.user_uuid = u.user_uuid
JOIN stores s ON o.store_code = s.store_code
LEFT JOIN products p ON o.product_code = p.product_code GROUP BY ALL""")

REMOVED_PRODUCT_SALES_SQL = _with(f""",
names AS (SELECT product_code, arg_min(product_name, "index") AS product_name
          FROM products GROUP BY product_code)
SELECT o.product_code, n.product_name, count(*) AS number_of_sales,
       CAST(sum(o.product_quantity) AS BIGINT) AS units, {REVENUE} AS revenue
FROM orders o JOIN products p ON o.product_code = p.product_code
LEFT JOIN names n ON o.product_code = n.product_code
WHERE p.still_available = false GROUP BY ALL""")

REPEAT_PURCHASE_GAPS_SQL = _with(f""",
{_TIMED_SALES}
SELECT user_uuid, count(*) AS purchases, min(sale_time) AS first_sale, max(sale_time) AS last_sale,
       CAST(floor((epoch_us(max(sale_time)) - epoch_us(min(sale_time))) / (count(*) - 1)) AS BIGINT)
         AS mean_gap_us
FROM timed_sales WHERE user_uuid IS NOT NULL GROUP BY user_uuid HAVING count(*) >= 2""")

NEW_VS_RETURNING_USERS_SQL = _with(f""",
{_TIMED_SALES},
user_years AS (SELECT DISTINCT user_uuid, CAST(year(sale_time) AS INTEGER) AS year
               FROM timed_sales WHERE user_uuid IS NOT NULL),
firsts AS (SELECT user_uuid, min(year) AS first_year FROM user_years GROUP BY user_uuid)
SELECT y.year, count(*) FILTER (WHERE y.year = f.first_year) AS new_users,
       count(*) FILTER (WHERE y.year > f.first_year) AS returning_users
FROM user_years y JOIN firsts f ON y.user_uuid = f.user_uuid GROUP BY y.year""")

INACTIVE_USERS_SQL = _with("""
SELECT user_uuid, arg_min(first_name, (join_date, email_address)) AS first_name,
       arg_min(last_name, (join_date, email_address)) AS last_name,
       arg_min(country_code, (join_date, email_address)) AS country_code,
       min(join_date) AS join_date
FROM users WHERE user_uuid NOT IN (SELECT user_uuid FROM orders WHERE user_uuid IS NOT NULL)
GROUP BY user_uuid""")

IDLE_STORES_SQL = _with("""
SELECT store_number, store_code, store_type, country_code, opening_date FROM stores s
WHERE s.store_code IS NULL
   OR NOT EXISTS (SELECT 1 FROM orders o WHERE o.store_code = s.store_code)""")

SALES_BY_WEB_CODE_SQL = _with("""
SELECT count(*) AS number_of_sales, CAST(sum(product_quantity) AS BIGINT) AS product_quantity_count,
       CASE WHEN store_code = (SELECT arg_min(store_code, store_number) FROM stores
                               WHERE store_type = 'Web Portal') THEN 'Web' ELSE 'Offline' END
         AS location
FROM orders GROUP BY location""")

CHECK_PRIMARY_KEYS_SQL = _with("""
SELECT * FROM (
  SELECT 'users' AS table_name, user_uuid AS key_value, count(*) AS row_count FROM users GROUP BY 2
  UNION ALL SELECT 'cards', card_number, count(*) FROM cards GROUP BY 2
  UNION ALL SELECT 'stores', store_code, count(*) FROM stores GROUP BY 2
  UNION ALL SELECT 'products', product_code, count(*) FROM products GROUP BY 2
  UNION ALL SELECT 'date_times', date_uuid, count(*) FROM date_times GROUP BY 2)
WHERE key_value IS NULL OR row_count > 1""")

CHECK_FOREIGN_KEYS_SQL = _with("""
SELECT 'date_uuid' AS key_name, date_uuid AS key_value, count(*) AS fact_rows FROM orders
WHERE date_uuid IS NOT NULL AND date_uuid NOT IN (SELECT date_uuid FROM date_times WHERE date_uuid IS NOT NULL) GROUP BY 2
UNION ALL SELECT 'user_uuid', user_uuid, count(*) FROM orders
WHERE user_uuid IS NOT NULL AND user_uuid NOT IN (SELECT user_uuid FROM users WHERE user_uuid IS NOT NULL) GROUP BY 2
UNION ALL SELECT 'card_number', card_number, count(*) FROM orders
WHERE card_number IS NOT NULL AND card_number NOT IN (SELECT card_number FROM cards WHERE card_number IS NOT NULL) GROUP BY 2
UNION ALL SELECT 'store_code', store_code, count(*) FROM orders
WHERE store_code IS NOT NULL AND store_code NOT IN (SELECT store_code FROM stores WHERE store_code IS NOT NULL) GROUP BY 2
UNION ALL SELECT 'product_code', product_code, count(*) FROM orders
WHERE product_code IS NOT NULL AND product_code NOT IN (SELECT product_code FROM products WHERE product_code IS NOT NULL) GROUP BY 2""")

ORPHAN_FACT_KEYS_SQL = _with("""
SELECT DISTINCT 'product_code' AS key_name, o.product_code AS key_value FROM orders o
WHERE NOT EXISTS (SELECT 1 FROM products p WHERE p.product_code = o.product_code)
UNION ALL
SELECT DISTINCT 'store_code', o.store_code FROM orders o
WHERE NOT EXISTS (SELECT 1 FROM stores s WHERE s.store_code = o.store_code)""")

PRODUCT_DRILLDOWN_SQL = _with("""
SELECT o.*, p.product_code AS dp_product_code, p.product_name AS dp_product_name,
       p.product_price AS dp_product_price, p.weight AS dp_weight,
       p.weight_class AS dp_weight_class
FROM orders o LEFT JOIN products p ON o.product_code = p.product_code""")

DROP_WEIGHTLESS_PRODUCTS_SQL = _with("SELECT * FROM products WHERE weight IS NOT NULL")

COLUMN_VALUE_SETS_SQL = _with(
    "SELECT continent AS value, count(*) AS rows FROM stores GROUP BY continent")

ARRIVAL_ROW_INDEX_SQL = """
SELECT level_0, row_number() OVER (ORDER BY level_0) - 1 AS row_index FROM order_rows"""

PREVIOUS_SALE_TIME_SQL = _with(f""",
timed AS (SELECT *, {SALE_TIME} AS sale_time FROM date_times WHERE {SALE_TIME} IS NOT NULL)
SELECT date_uuid, sale_time,
       lag(sale_time) OVER (ORDER BY sale_time, date_uuid, "timestamp", month, year, day,
                            time_period) AS previous_time
FROM timed""")

CARD_SPELLING_CLASHES_SQL = _with(""",
clashes AS (SELECT card_number, count(*) AS copies, min("index") AS min_index FROM cards
            WHERE card_number IS NOT NULL GROUP BY card_number HAVING count(*) > 1),
spellings AS (SELECT replace(card_number, '?', '') AS card_number,
                     count(DISTINCT card_number) AS spellings
              FROM card_lines WHERE well_formed GROUP BY 1)
SELECT c.card_number, c.copies, coalesce(s.spellings, 0) AS spellings, c.min_index
FROM clashes c LEFT JOIN spellings s ON c.card_number = s.card_number""")

CONFORM_STAR_COLUMNS = {
    "orders": ["date_uuid", "user_uuid", "card_number", "store_code", "product_code",
               "product_quantity"],
}

UPSERT_STORE_DETAILS_SQL = _with(f""",
usable_calls AS (
  SELECT store_number, fetched_at, {_body_fields}
  FROM store_calls WHERE usable),
cleaned_calls AS (
  SELECT fetched_at, {_store_columns()}
  FROM usable_calls WHERE country_code IN ('GB', 'US', 'DE')),
latest AS (
  SELECT * FROM cleaned_calls WHERE store_code IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY store_code ORDER BY fetched_at DESC, store_number DESC) = 1)
SELECT store_code, store_number, address, longitude, locality, staff_numbers, opening_date,
       store_type, latitude, country_code, continent
FROM latest""")

WEEKLY_STORE_REVENUE_SQL = _with(f"""
SELECT o.store_code, CAST(isoyear({_REAL_DATE}) AS INTEGER) AS iso_year,
       CAST(weekofyear({_REAL_DATE}) AS INTEGER) AS iso_week, count(*) AS number_of_sales,
       {REVENUE} AS revenue
FROM {_DATED} WHERE {_REAL_DATE} IS NOT NULL GROUP BY ALL""")
