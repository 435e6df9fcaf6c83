"""Money, weight and banding expressions, computed in decimal so results never depend on the
order in which partitions are summed."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions.keys import SIGNED_DECIMAL
from tillroll.schemas import MONEY, MONEY_TOTAL

# Kilograms per unit of each weight unit the product file uses; no unit means kilograms.
KILOGRAMS_PER_UNIT = {"kg": "1", "g": "0.001", "ml": "0.001", "oz": "0.0283495"}

# A weight is an optional "N x " multipack count, a decimal amount and an optional unit.
WEIGHT_PATTERN = r"\A(?:([0-9]+) x )?([0-9]+(?:\.[0-9]*)?|\.[0-9]+)(kg|g|ml|oz)?\z"

# Upper bounds (exclusive, kg) of the delivery weight classes and their labels.
WEIGHT_CLASS_BOUNDS = ((2, "Light"), (40, "Mid_Sized"), (140, "Heavy"))
WEIGHT_CLASS_TOP = "Truck_Required"

STILL_AVAILABLE = "still_available"


def strip_pound(c: Column) -> Column:
    return F.replace(c, F.lit("£"), F.lit(""))


def parse_money(c: Column) -> Column:
    """A plain decimal number (no thousands separators) as decimal(12,2), else NULL."""
    return F.when(c.rlike(SIGNED_DECIMAL), c.try_cast(MONEY))


def weight_kilograms(c: Column) -> Column:
    """Kilograms of a product weight text, rounded half up to 2 places, as double.

    ``1.6kg`` is 1.6, ``590g`` 0.59, ``500ml`` 0.5 (1 ml counts as 1 g), ``16oz`` 0.45,
    ``12 x 100g`` 1.2 and a bare ``3.2`` 3.2 kg. Anything else, trailing junk included, is NULL.
    """
    count_text = F.regexp_extract(c, WEIGHT_PATTERN, 1)
    amount_text = F.regexp_extract(c, WEIGHT_PATTERN, 2)
    unit = F.regexp_extract(c, WEIGHT_PATTERN, 3)
    factor = F.lit("1").cast("decimal(8,7)")
    for u, f in KILOGRAMS_PER_UNIT.items():
        factor = F.when(unit == u, F.lit(f).cast("decimal(8,7)")).otherwise(factor)
    count = F.when(count_text == "", F.lit("1")).otherwise(count_text)
    exact = F.round(count.try_cast("decimal(9,0)") * amount_text.try_cast("decimal(20,6)") * factor, 2)
    # Numbers too long or too fine for exact decimals: a double's precision is all there is to keep.
    long = (F.length(count) > 9) | (F.length(amount_text) > 14) | amount_text.rlike(r"\.[0-9]{7}")
    rough = F.round(count.cast("double") * amount_text.cast("double") * factor.cast("double"), 2)
    return F.when(c.rlike(WEIGHT_PATTERN), F.when(long, rough).otherwise(exact.cast("double")))


def weight_class(kg: Column) -> Column:
    """Delivery band of a weight in kg; NULL for NULL."""
    out = None
    for bound, label in WEIGHT_CLASS_BOUNDS:
        cond = kg < bound
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return F.when(kg.isNotNull(), out.otherwise(F.lit(WEIGHT_CLASS_TOP)))


def availability_flag(c: Column, token: str = STILL_AVAILABLE) -> Column:
    """True when the text is exactly ``token``, false for other text, NULL for NULL."""
    return c == F.lit(token)


def line_revenue(quantity: Column, price: Column) -> Column:
    """Exact revenue of one sale line; NULL when either side is NULL."""
    return (quantity.cast("decimal(10,0)") * price).cast(MONEY_TOTAL)


def money_total(c: Column) -> Column:
    """A decimal sum as decimal(38,2), rounded half away from zero."""
    return F.round(c, 2).cast(MONEY_TOTAL)


def rounded_ratio(part: Column, whole: Column, times: int = 1, places: int = 2) -> Column:
    """``times * part / whole`` rounded once, half away from zero; NULL when ``whole`` is 0.

    Both sides may have up to 2 places. Whole-number division keeps every digit that decides the
    rounding, which decimal division would round away first.
    """
    a = (part.cast("decimal(36,2)") * 100).cast("decimal(38,0)") * F.lit(2 * times * 10**places).cast("decimal(12,0)")
    b = (whole.cast("decimal(36,2)") * 100).cast("decimal(38,0)")
    size = F.call_function("div", F.abs(a).cast("decimal(38,0)") + F.abs(b), 2 * F.abs(b))
    sign = F.when((a < 0) != (b < 0), -1).otherwise(1)
    return F.when(b != 0, (sign * size).cast("decimal(38,0)") / F.lit(10**places).cast("decimal(12,0)")).cast(MONEY_TOTAL)


def share_in_whole_percent(part: Column, total: Column) -> Column:
    """``part / total`` rounded half up to 2 places, times 100 (a share in whole percent)."""
    return rounded_ratio(part, total, 100, 0)


def sales_channel(store_type: Column) -> Column:
    """``WEB`` for the web portal, ``offline`` for every other store type, NULL included."""
    return F.when(store_type == "Web Portal", F.lit("WEB")).otherwise(F.lit("offline"))
