import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillroll import functions as X
from tillroll.functions.dates import instant_as_ntz, ntz_as_instant
from tillroll.functions.keys import uuid_bytes


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_phone_numbers(spark):
    got = one_col(spark, ["+44 (0)20-7946.0001", "555-0100x42", None, "(555) 12%3"],
                  X.normalize_phone)
    assert got == ["4402079460001", "555010042", None, "555123"]


def test_canonical_uuid(spark):
    got = one_col(spark, ["{ABCDEF01-2345-6789-ABCD-EF0123456789}",
                          "abcdef0123456789abcdef0123456789", "abc", None,
                          "abcdef01-2345-6789-abcd-ef012345678\n"], X.canonical_uuid)
    assert got == ["abcdef01-2345-6789-abcd-ef0123456789"] * 2 + [None, None, None]


def test_uuid_bytes_lead_back(spark):
    uuid = "abcdef01-2345-6789-abcd-ef0123456789"
    assert one_col(spark, [uuid, None], uuid_bytes) == [bytes.fromhex(uuid.replace("-", "")), None]
    assert one_col(spark, [uuid, None], lambda c: X.canonical_uuid(F.hex(uuid_bytes(c)))) == [uuid, None]


def test_mixed_dates(spark):
    values = ["2001-03-04", "2001/03/04", "2001 March 04", "March 2001 04", "4 March 2001",
              "March 4, 2001", "03/04/2001", "2001-03-04 10:20:30"]
    assert one_col(spark, values, X.parse_mixed_date) == [dt.date(2001, 3, 4)] * len(values)
    odd = ["25/03/2001", "2001-02-30", "NULL", "", None, " 2001-03-04", "2001-03-04x"]
    assert one_col(spark, odd, X.parse_mixed_date) == [dt.date(2001, 3, 25)] + [None] * 6


def test_expiry_months(spark):
    got = one_col(spark, ["9/26", "01/68", "01/69", "13/26", "001/26", None, "1/2026"],
                  X.parse_expiry_month)
    assert got == [dt.date(2026, 9, 1), dt.date(2068, 1, 1), dt.date(1969, 1, 1),
                   None, None, None, None]


@pytest.mark.parametrize("text,kg", [
    ("1.6kg", 1.6), ("590g", 0.59), ("500ml", 0.5), ("3.2", 3.2), ("2 x 200g", 0.4),
    ("16oz", 0.45), ("5g", 0.01), ("11.5g", 0.01), ("7.5ml", 0.01), ("2 x 250ml", 0.5),
    ("125g", 0.13), ("77g .", None), ("XCD69KUI0K", None), ("", None), (None, None),
    (".5kg", 0.5), ("12 x 100g", 1.2),
])
def test_weights(spark, text, kg):
    assert one_col(spark, [text], X.weight_kilograms) == [kg]


def test_weight_classes(spark):
    got = one_col(spark, [1.99, 2.0, 39.5, 40.0, 139.5, 140.0, None], X.weight_class, "double")
    assert got == ["Light", "Mid_Sized", "Mid_Sized", "Heavy", "Heavy", "Truck_Required", None]


def test_money(spark):
    got = one_col(spark, ["9.99", "12", "1,200.00", "5f", "nan", None, "-3.5"], X.parse_money)
    assert got == [Decimal("9.99"), Decimal("12.00"), None, None, None, None, Decimal("-3.50")]


def test_share_in_whole_percent(spark):
    df = spark.createDataFrame([(1, 3), (1, 8), (0, 5)], "a long, b long")
    got = [r[0] for r in df.select(X.share_in_whole_percent(F.col("a"), F.col("b"))).collect()]
    assert got == [Decimal("33.00"), Decimal("13.00"), Decimal("0.00")]


def test_doubles_reject_spark_only_forms(spark):
    got = one_col(spark, ["51.5", "-0.1", "+2", "5f", "nan", "Infinity", "1e3", None],
                  X.text_to_double)
    assert got == [51.5, -0.1, 2.0, None, None, None, None, None]


def test_gap_text(spark):
    us = ((1 * 24 + 2) * 3600 + 3 * 60 + 4) * 1_000_000 + 567_890
    got = one_col(spark, [us], X.format_gap, "long")
    assert got == ['"Hours": 26, "minutes" :3, "seconds" :4, "milliseconds" :567']


def test_sale_timestamp_is_zone_free(spark):
    # 02:30 on this date does not exist in the test session's zone (clocks jump at 02:00).
    df = spark.createDataFrame([("2021", "3", "14", "2:30:05"), ("2021", "02", "30", "10:00:00"),
                                ("2021", "1", "1", "24:00:00"), (None, "1", "1", "1:1:1")],
                               "y string, m string, d string, t string")
    got = [r[0] for r in df.select(X.sale_timestamp(F.col("y"), F.col("m"), F.col("d"),
                                                    F.col("t"))).collect()]
    assert got == [dt.datetime(2021, 3, 14, 2, 30, 5), None, None, None]
    back = df.limit(1).select(instant_as_ntz(ntz_as_instant(
        X.sale_timestamp(F.col("y"), F.col("m"), F.col("d"), F.col("t"))))).first()[0]
    assert back == dt.datetime(2021, 3, 14, 2, 30, 5)


def test_text_helpers(spark):
    assert one_col(spark, ["a\nb\nc", None], X.flatten_lines) == ["a b c", None]
    assert one_col(spark, ["K41", "abc", None], X.keep_ascii_digits) == ["41", "", None]
    assert one_col(spark, ["eeEurope", "xeeEurope", None],
                   lambda c: X.map_whole_values(c, X.CONTINENT_REPAIRS)) == [
        "Europe", "xeeEurope", None]
    assert one_col(spark, ["13", "1a", "", "123\n", None], X.is_ascii_digits) == [
        True, False, False, False, None]
    assert one_col(spark, ["abc", "abcd", None], lambda c: X.bounded_text(c, 3)) == [
        "abc", None, None]


def test_frame_operators(spark):
    from tillroll.operators.frames import drop_columns
    df = spark.createDataFrame([(1, "N/A", 2.0)], "i long, lat string, w double")
    with pytest.raises(ValueError):
        drop_columns(df, ["lat", "nope"])
    assert drop_columns(df, ["lat"]).columns == ["i", "w"]
