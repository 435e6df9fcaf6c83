"""Date and time expressions: mixed-layout dates, card expiry months, sale timestamps, gaps."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date layouts accepted in user, card, store and product dates, tried in this order; the first
# that reads the whole value as a real calendar date wins.
DATE_LAYOUTS = (
    "yyyy-M-d",
    "yyyy/M/d",
    "yyyy MMMM d",
    "MMMM yyyy d",
    "d MMMM yyyy",
    "MMMM d, yyyy",
    "M/d/yyyy",
    "d/M/yyyy",
    "yyyy-M-d H:mm:ss",
)


def parse_mixed_date(c: Column, layouts=DATE_LAYOUTS) -> Column:
    """Parse each value by the first layout that fits; NULL when none does.

    Values in one column may use different layouts; an impossible date such as 30 February
    matches no layout.
    """
    return F.coalesce(*[F.try_to_date(c, fmt) for fmt in layouts])


def parse_expiry_month(c: Column) -> Column:
    """``M/yy`` or ``MM/yy`` to the first day of that month; years 69-99 mean 19xx."""
    d = F.try_to_date(c, "M/yy")
    d = F.when(F.year(d) >= 2069, F.add_months(d, -1200)).otherwise(d)
    return F.when(c.rlike(r"\A[0-9]{1,2}/[0-9]{2}\z"), d)


def calendar_date(year: Column, month: Column, day: Column) -> Column:
    """The date of year, month and day texts (padded or not); NULL unless a real date."""
    ok = (year.rlike(r"\A[0-9]{1,4}\z") & month.rlike(r"\A[0-9]{1,2}\z")
          & day.rlike(r"\A[0-9]{1,2}\z"))
    midnight = F.try_make_timestamp_ntz(year.cast("int"), month.cast("int"), day.cast("int"),
                                        F.lit(0), F.lit(0), F.lit(0))
    return F.when(ok, midnight.cast("date"))


def seconds_of_day(time_text: Column) -> Column:
    """Seconds since midnight of ``H:M:S`` text (unpadded allowed); NULL unless a valid time."""
    parts = F.split(time_text, ":")
    h, m, s = (parts.getItem(i).try_cast("int") for i in range(3))
    ok = (time_text.rlike(r"\A[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}\z")
          & (h < 24) & (m < 60) & (s < 60))
    return F.when(ok, h * 3600 + m * 60 + s)


def sale_timestamp(year: Column, month: Column, day: Column, time_text: Column) -> Column:
    """Zone-free timestamp of a sale from its year, month, day and time-of-day texts.

    Built from calendar fields with ``try_make_timestamp_ntz``, so no session time zone or
    daylight-saving gap can shift or drop a time. NULL when the parts form no real date or time.
    """
    parts = F.split(time_text, ":")
    ok = (year.rlike(r"\A[0-9]{1,4}\z") & month.rlike(r"\A[0-9]{1,2}\z")
          & day.rlike(r"\A[0-9]{1,2}\z")
          & time_text.rlike(r"\A[0-9]{1,2}:[0-9]{1,2}:[0-5]?[0-9]\z"))
    return F.when(ok, F.try_make_timestamp_ntz(
        year.cast("int"), month.cast("int"), day.cast("int"), parts.getItem(0).cast("int"),
        parts.getItem(1).cast("int"), parts.getItem(2).cast("decimal(8,6)")))


MICROS_PER_DAY = 86_400_000_000


def ntz_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 00:00 of a zone-free timestamp, from its calendar fields.

    Spark's own timestamp arithmetic on zone-free values passes through the session time zone;
    counting days and clock fields keeps the result the same in every zone.
    """
    seconds = F.date_part(F.lit("SECOND"), ts)
    return (F.unix_date(ts.cast("date")).cast("bigint") * F.lit(MICROS_PER_DAY)
            + F.hour(ts).cast("bigint") * F.lit(3_600_000_000)
            + F.minute(ts).cast("bigint") * F.lit(60_000_000)
            + (seconds * 1_000_000).cast("bigint"))


def ntz_from_micros(us: Column) -> Column:
    """Zone-free timestamp ``us`` microseconds after 1970-01-01 00:00 (inverse of ntz_micros)."""
    day = F.floor(us / F.lit(MICROS_PER_DAY))
    rest = us - day * F.lit(MICROS_PER_DAY)
    d = F.date_from_unix_date(day.cast("int"))
    return F.make_timestamp_ntz(
        F.year(d), F.month(d), F.dayofmonth(d), F.floor(rest / 3_600_000_000).cast("int"),
        (F.floor(rest / 60_000_000) % 60).cast("int"),
        ((rest % 60_000_000) / F.lit(1_000_000)).cast("decimal(8,6)"))


def micros_between(later: Column, earlier: Column) -> Column:
    """Microseconds from ``earlier`` to ``later`` (zone-free timestamps) as bigint."""
    return ntz_micros(later) - ntz_micros(earlier)


def micros_to_interval(us: Column) -> Column:
    """Whole microseconds as a day-to-second interval."""
    return F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), (us / F.lit(1000000)).cast("decimal(18,6)"))


def format_gap(us: Column) -> Column:
    """Hours, minutes, seconds and milliseconds of a microsecond gap, each rounded down.

    Hours are total hours (whole days fold into them), e.g.
    ``"Hours": 26, "minutes" :3, "seconds" :4, "milliseconds" :567``.
    """
    hours = F.floor(us / F.lit(3600000000))
    minutes = F.floor(us / F.lit(60000000)) % 60
    seconds = F.floor(us / F.lit(1000000)) % 60
    millis = F.floor(us / F.lit(1000)) % 1000
    return F.format_string(
        '"Hours": %d, "minutes" :%d, "seconds" :%d, "milliseconds" :%d',
        hours, minutes, seconds, millis)


def ntz_as_instant(ts: Column) -> Column:
    """A zone-free timestamp as the instant with the same wall clock in UTC.

    Event-time watermarks need instants; mapping through UTC keeps hour windows aligned to the
    wall clock whatever the session time zone.
    """
    return F.timestamp_micros(ntz_micros(ts))


def instant_as_ntz(ts: Column) -> Column:
    """Inverse of ``ntz_as_instant``: the UTC wall clock of an instant."""
    return ntz_from_micros(F.unix_micros(ts))
