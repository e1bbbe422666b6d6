"""Date and time helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000

# Hour-of-day slots used for departure and arrival buckets and booking slots:
# 0-4 Late Night, 5-11 Morning, 12-16 Afternoon, 17-20 Evening, 21-23 Night.
HOUR_SLOTS = (
    (0, 4, "Late Night"),
    (5, 11, "Morning"),
    (12, 16, "Afternoon"),
    (17, 20, "Evening"),
    (21, 23, "Night"),
)

# Lead-time buckets in days, bounds inclusive; None means open-ended.
LEAD_BUCKETS = (
    (0, 3, "0-3"),
    (4, 7, "4-7"),
    (8, 14, "8-14"),
    (15, 30, "15-30"),
    (31, None, "31+"),
)


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_hour(ts: Column) -> Column:
    """Hour of day (0-23) of an instant in UTC."""
    return F.pmod(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_HOUR)), F.lit(24)).cast("int")


def hour_slot(hour: Column) -> Column:
    """Name of the hour slot; NULL for a NULL or out-of-range hour."""
    expr = None
    for lo, hi, name in HOUR_SLOTS:
        cond = (hour >= lo) & (hour <= hi)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def lead_bucket(days: Column) -> Column:
    """Lead-time bucket label; NULL for NULL or negative days."""
    expr = None
    for lo, hi, name in LEAD_BUCKETS:
        cond = days >= lo if hi is None else (days >= lo) & (days <= hi)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def weekday_number(d: Column) -> Column:
    """Day of week of a date, 1 = Sunday to 7 = Saturday."""
    return F.dayofweek(d)


def weekday_name(d: Column) -> Column:
    """English weekday name, capitalised ('Saturday')."""
    return F.date_format(d, "EEEE")


def is_weekend(d: Column) -> Column:
    """Saturday or Sunday."""
    return F.dayofweek(d).isin(1, 7)


def iso_date(text: Column) -> Column:
    """Parse strict yyyy-MM-dd text; anything else gives NULL, never an error."""
    return F.when(
        text.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(text, "yyyy-MM-dd")
    )
