"""Column expressions used by the load jobs and reports."""

from tillroll.functions.dates import (DATE_LAYOUTS, calendar_date, format_gap, micros_between,
                                      micros_to_interval, parse_expiry_month, parse_mixed_date,
                                      sale_timestamp, seconds_of_day)
from tillroll.functions.keys import canonical_uuid, text_to_double, text_to_smallint, to_smallint
from tillroll.functions.numbers import (availability_flag, line_revenue, money_total,
                                        parse_money, rounded_ratio, sales_channel,
                                        share_in_whole_percent, strip_pound, weight_class, weight_kilograms)
from tillroll.functions.text import (ALLOWED_COUNTRIES, CONTINENT_REPAIRS, bounded_text,
                                     flatten_lines, fold_for_matching, has_ascii_letter,
                                     is_ascii_digits, keep_ascii_digits, map_whole_values,
                                     merge_text, normalize_phone, replace_text)

__all__ = [
    "DATE_LAYOUTS", "calendar_date", "format_gap", "micros_between", "micros_to_interval",
    "parse_expiry_month", "parse_mixed_date", "sale_timestamp", "seconds_of_day",
    "canonical_uuid", "text_to_double", "text_to_smallint", "to_smallint",
    "availability_flag", "line_revenue", "money_total", "parse_money", "rounded_ratio", "sales_channel",
    "share_in_whole_percent", "strip_pound", "weight_class", "weight_kilograms",
    "ALLOWED_COUNTRIES", "CONTINENT_REPAIRS", "bounded_text", "flatten_lines",
    "fold_for_matching", "has_ascii_letter", "is_ascii_digits", "keep_ascii_digits",
    "map_whole_values", "merge_text", "normalize_phone", "replace_text",
]
