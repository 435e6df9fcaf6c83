"""Text cleaning expressions. Each takes and returns a Column and runs inside Spark's codegen."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Country codes the business operates in.
ALLOWED_COUNTRIES = ("GB", "US", "DE")

# Continent names that arrive with a stray prefix, and their repaired form.
CONTINENT_REPAIRS = {"eeEurope": "Europe", "eeAmerica": "America"}


def flatten_lines(c: Column) -> Column:
    """Turn every line feed into a space, so multi-line addresses fit one line."""
    return F.translate(c, "\n", " ")


def normalize_phone(c: Column) -> Column:
    """Delete brackets, dots, hyphens, plus signs and spaces, then ASCII letters and ``%``.

    Extension digits stay attached: ``555-0100x42`` becomes ``555010042``.
    """
    return F.regexp_replace(F.translate(c, "().-+ ", ""), "[A-Za-z%]", "")


def replace_text(c: Column, old: str, new: str) -> Column:
    """Replace every occurrence of ``old`` with ``new`` (plain text, not a pattern)."""
    return F.replace(c, F.lit(old), F.lit(new))


def keep_ascii_digits(c: Column) -> Column:
    """Delete everything but ASCII digits; the result may be empty text."""
    return F.regexp_replace(c, "[^0-9]", "")


def is_ascii_digits(c: Column) -> Column:
    """True when the text is one or more ASCII digits and nothing else; NULL stays NULL."""
    return c.rlike(r"\A[0-9]+\z")


def has_ascii_letter(c: Column) -> Column:
    return c.rlike("[A-Za-z]")


def map_whole_values(c: Column, mapping: dict) -> Column:
    """Replace values equal to a mapping key by its value; other values pass unchanged."""
    out = None
    for old, new in mapping.items():
        out = (F.when(c == old, F.lit(new)) if out is None else out.when(c == old, F.lit(new)))
    return c if out is None else out.otherwise(c)


def bounded_text(c: Column, max_chars: int) -> Column:
    """The text when it has at most ``max_chars`` characters, else NULL (never truncated)."""
    return F.when(F.length(c) <= max_chars, c)


def merge_text(a: Column, b: Column) -> Column:
    """``a`` followed by ``b`` with NULLs skipped; NULL when the result is empty."""
    return F.nullif(F.concat_ws("", a, b), F.lit(""))


def fold_for_matching(c: Column) -> Column:
    """Trim Unicode white space and fold case (``ß`` matches ``SS``), to match names and e-mail."""
    return F.lower(F.upper(F.regexp_replace(c, r"(?U)^\s+|\s+$", "")))
