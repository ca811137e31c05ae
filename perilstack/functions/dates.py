"""Date helpers: parsing text dates and calendar arithmetic."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Accepted layouts of a text date, tried in this order: year-month-day with
# '-', year/month/day with '/', month/day/year with '/'.  The year has exactly
# four digits; month and day have one or two.  Slashed dates are never read
# day-first.
DATE_LAYOUTS = [
    (r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$", "yyyy-M-d"),
    (r"^[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}$", "yyyy/M/d"),
    (r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$", "M/d/yyyy"),
]


def parse_text_date(c: str | Column) -> Column:
    """Parse a text date in one of ``DATE_LAYOUTS``; anything else is NULL.

    The text is trimmed of spaces first.  A layout matches only when the whole
    text has its shape and names a real calendar day (no month 13, no
    February 30), so junk, two-digit years and day-first dates become NULL.
    """
    text = F.trim(F.col(c) if isinstance(c, str) else c)
    parsed = [
        F.when(text.rlike(shape), F.try_to_date(text, fmt))
        for shape, fmt in DATE_LAYOUTS
    ]
    return F.coalesce(*parsed)


def month_start(c: str | Column) -> Column:
    """First day of the date's month, as a date (``trunc``, not ``date_trunc``)."""
    return F.trunc(F.col(c) if isinstance(c, str) else c, "month")


def to_day_key(c: str | Column) -> Column:
    """Integer ``yyyymmdd`` key of a date."""
    d = F.col(c) if isinstance(c, str) else c
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def day_start(c: str | Column) -> Column:
    """Midnight of a date as a timestamp without time zone."""
    d = F.col(c) if isinstance(c, str) else c
    return d.cast("timestamp_ntz")


def date_text(c: str | Column) -> Column:
    """``YYYY-MM-DD`` text of a date."""
    d = F.col(c) if isinstance(c, str) else c
    return F.date_format(d, "yyyy-MM-dd")


def timestamp_text(c: str | Column) -> Column:
    """``YYYY-MM-DD HH:MM:SS`` text of a timestamp."""
    t = F.col(c) if isinstance(c, str) else c
    return F.date_format(t, "yyyy-MM-dd HH:mm:ss")


def ntz_literal(value) -> Column:
    """A timestamp-without-time-zone literal from a Python datetime, built
    from its text so that no time zone (session or process) is applied."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def ntz_micros(c: str | Column) -> Column:
    """Microseconds since 1970-01-01 00:00 of a timestamp without time zone.

    Computed from the date and time fields, which ignore the session time
    zone; casting to a zoned timestamp would shift wall-clock times inside a
    daylight-saving gap and break their order.
    """
    t = F.col(c) if isinstance(c, str) else c
    days = F.datediff(F.to_date(t), F.lit("1970-01-01").cast("date")).cast("bigint")
    seconds = (F.hour(t) * 3600 + F.minute(t) * 60).cast("bigint")
    micros_in_minute = (F.extract(F.lit("SECOND"), t) * 1_000_000).cast("bigint")
    return days * 86_400_000_000 + seconds * 1_000_000 + micros_in_minute
