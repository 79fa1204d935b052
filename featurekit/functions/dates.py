"""Date and time column expressions.

All calendar dates of instants are taken in UTC from the epoch microseconds, so
results never depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000

# A year, an optional month and an optional day, optionally followed by 'T' or a
# blank and anything else (a time, a fraction, a zone offset).
LOOSE_DATE_PATTERN = r"^(\d{4})(?:-(\d{1,2})(?:-(\d{1,2}))?)?(?:[T ].*)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def loose_date(c: Column | str) -> Column:
    """Calendar date of a loosely formatted timestamp text.

    Surrounding blanks are ignored. ``yyyy``, ``yyyy-m`` or ``yyyy-m-d``,
    optionally followed by ``T`` or a blank and anything, gives that date, a
    missing month or day counting as 1. Impossible dates (``2024-02-31``), other
    shapes (``03/05/2024``, ``not recorded``) and null give null. Zone offsets
    are ignored: the date is the one written in the text.
    """
    text = F.trim(_col(c))
    year = F.regexp_extract(text, LOOSE_DATE_PATTERN, 1)
    month = F.regexp_extract(text, LOOSE_DATE_PATTERN, 2)
    day = F.regexp_extract(text, LOOSE_DATE_PATTERN, 3)
    ymd = F.concat_ws(
        "-",
        year,
        F.when(month == "", F.lit("1")).otherwise(month),
        F.when(day == "", F.lit("1")).otherwise(day),
    )
    return F.when(text.rlike(LOOSE_DATE_PATTERN), F.try_to_date(ymd, "yyyy-M-d"))


# Day text read as year-month-day with one or two digit month and day.
YMD_PATTERN = r"^\d{4}-\d{1,2}-\d{1,2}$"


def ymd_date(c: Column | str) -> Column:
    """Date of a ``yyyy-m-d`` text (blanks around it ignored); null otherwise."""
    text = F.trim(_col(c))
    return F.when(text.rlike(YMD_PATTERN), F.try_to_date(text, "yyyy-M-d"))


MDY_PATTERN = r"^\d{1,2}/\d{1,2}/\d{4}$"


def mdy_date(c: Column | str) -> Column:
    """Date of a ``m/d/yyyy`` text, month first (blanks around it ignored); null otherwise."""
    text = F.trim(_col(c))
    return F.when(text.rlike(MDY_PATTERN), F.try_to_date(text, "M/d/yyyy"))


def utc_date(c: Column | str) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_micros(_col(c)) / F.lit(_MICROS_PER_DAY)).cast("int")
    )


def utc_month(c: Column | str) -> Column:
    """``yyyy-MM`` text of the UTC calendar month of a timestamp."""
    return F.date_format(utc_date(c), "yyyy-MM")


# Partition grains for tables maintained by period.
GRAINS = ("day", "month")


def period_start(c: Column | str, grain: str = "month") -> Column:
    """First day of the ``grain`` ('day' or 'month') holding a date."""
    if grain == "day":
        return _col(c)
    if grain == "month":
        return F.trunc(_col(c), "month")
    raise ValueError(f"unknown grain {grain!r}; use one of {GRAINS}")
