"""A made-up shop, small enough to work out every report by hand.

Product code P2 is in two rows, at 2.50 and 3.50. The last sale names nothing that exists.
"""

import datetime as dt
import json

from tillroll.schemas import RAW_SCHEMAS


def uuid(n):
    return f"00000000-0000-4000-8000-{n:012d}"


def body(code, kind, country, staff, locality):
    return {"index": 1, "address": "1 Road\nTown", "longitude": "8.0", "lat": None, "locality": locality,
            "store_code": code, "staff_numbers": staff, "opening_date": "2001-02-03", "store_type": kind,
            "latitude": "48.0", "country_code": country, "continent": "Europe"}


AT = dt.datetime(2024, 3, 4, 8)
STORES = [body("WEB-1", "Web Portal", "GB", "5", "N/A"), body("AA-1", "Local", "DE", "1O0", "Ulm"),
          body("BB-1", "Super Store", "DE", "20", "Ulm")]
TABLES = {
    "order_rows": [
        (level, None, uuid(date), None, None, user and uuid(user), card, store, product, None, n)
        for level, date, user, card, store, product, n in (
            (1, 1, 1, "4000000000001", "WEB-1", "P1", 2), (2, 1, 1, "4000000000001", "AA-1", "P2", 1),
            (3, 2, 1, "4000000000001", "AA-1", "P1", 1), (4, 3, 1, "4000000000002", "BB-1", "P1", 3),
            (5, 99, None, None, "ZZ-1", None, None))],
    "date_records": [(uuid(1), "10:00:00", "1", "2020", "10", "Morning"), (uuid(2), "15:00:00", "2", "2020", "10", "Afternoon"),
                     (uuid(3), "09:00:00", "1", "2021", "5", "Morning"), ("junk", "x", "y", None, None, None)],
    "user_rows": [(n, "Ann", "Lee", "1990-01-01", "Co", f"{n}@x.org", "1 Road", "United Kingdom", "GGB", "+44 1", "2019-05-06", uuid(n))
                  for n in (1, 2)],
    "card_pages": [("cards", 1, "card_number\texpiry_date\tcard_provider\tdate_payment_confirmed\n"
                    "??4000000000001\t12/30\tVisa\t2020-01-10\n4000000000002\t01/20\tMaestro\t2021-01-05")],
    "store_responses": [(n, 200, AT, json.dumps(b)) for n, b in enumerate(STORES)] + [(2, 500, AT + dt.timedelta(1), None)],
    "product_rows": [(1, " tea ", "£10.00", "2 x 100g", "food", "1", "2020-01-01", uuid(11), "still_available", "P1"),
                     (2, "pot", "£2.50", "1kg", "home", "2", "2020-01-01", uuid(12), "removed", "P2"),
                     (3, "pot, big", "£3.50", "50kg", "home", "3", "2020-01-01", uuid(13), "still_available", "P2")],
}


def write(spark, folder):
    for name, rows in TABLES.items():
        spark.createDataFrame(rows, RAW_SCHEMAS[name]).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)
