"""Key canonicalisation: uuids and numeric identifiers."""

from pyspark.sql import Column
from pyspark.sql import functions as F


HEX_DIGITS = "0123456789abcdef"


def canonical_uuid(c: Column) -> Column:
    """Lower-case 8-4-4-4-12 form of a uuid written with any case, hyphens or braces.

    The value, with hyphens and braces removed, must be exactly 32 hex digits; otherwise NULL.
    Canonical keys make joins insensitive to how a source happened to spell them. Checked and
    regrouped with plain string functions, which cost far less per row than regular expressions.
    """
    digits = F.lower(F.translate(c, "-{}", ""))
    all_hex = (F.length(digits) == 32) & (F.length(F.translate(digits, HEX_DIGITS, "")) == 0)
    grouped = F.concat_ws(
        "-",
        F.substring(digits, 1, 8), F.substring(digits, 9, 4), F.substring(digits, 13, 4),
        F.substring(digits, 17, 4), F.substring(digits, 21, 12),
    )
    return F.when(all_hex, grouped)


def uuid_bytes(c: Column) -> Column:
    """The 16 bytes of a canonical uuid, less than half its text; ``canonical_uuid(F.hex(...))`` leads back."""
    return F.unhex(F.translate(c, "-", ""))


def to_smallint(c: Column) -> Column:
    """An integer column as smallint; NULL when outside -32768..32767."""
    return F.when(c.between(-32768, 32767), c.cast("smallint"))


def text_to_smallint(c: Column) -> Column:
    """Digit text as smallint; NULL when empty, not a number or out of range."""
    return c.try_cast("smallint")


SIGNED_DECIMAL = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def text_to_double(c: Column) -> Column:
    """An optionally signed plain decimal number as double; anything else (``5f``, ``nan``) NULL."""
    return F.when(c.rlike(SIGNED_DECIMAL), c.try_cast("double"))
