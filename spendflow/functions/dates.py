"""Date parsing and calendar keys (month start, month label, billing cycle)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from spendflow.functions.numeric import strip

ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
ISO_DATE_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$"


def parse_statement_date(text: Column) -> Column:
    """``yyyy-MM-dd`` or ``yyyy-MM-dd HH:mm:ss`` (time dropped) to DATE; anything else NULL."""
    t = strip(text)
    day = F.substring(t, 1, 10)
    return F.when(t.rlike(ISO_DATE) | t.rlike(ISO_DATE_TIME), F.try_to_date(day, "yyyy-MM-dd"))


def local_day(ts: Column, offset_minutes: Column) -> Column:
    """Calendar day of an instant shifted by a UTC offset, independent of the session time zone."""
    secs = F.unix_seconds(ts) + offset_minutes.cast("bigint") * 60
    return F.date_from_unix_date(F.floor(secs / 86400).cast("int"))


def month_start(d: Column) -> Column:
    return F.trunc(d, "MM")


def month_key(d: Column) -> Column:
    """``yyyy-MM`` label of a date."""
    return F.date_format(d, "yyyy-MM")


def month_name(d: Column) -> Column:
    """Full English month name and year, e.g. ``October 2024``."""
    return F.date_format(d, "MMMM yyyy")


def cycle_start(d: Column, cycle_day: int = 15) -> Column:
    """Start of the billing cycle running from ``cycle_day`` to the day before it next month."""
    shift = cycle_day - 1
    return F.date_add(F.trunc(F.date_sub(d, shift), "MM"), shift)


def parse_month_label(label: Column) -> Column:
    """``October 2023`` or ``2023-10`` back to the month start; anything else NULL."""
    t = F.trim(label)
    return F.coalesce(F.try_to_date(t, "MMMM yyyy"), F.try_to_date(F.concat(t, F.lit("-01")), "yyyy-MM-dd"))
