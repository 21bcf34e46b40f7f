"""Reading dates typed by hand."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted birthday layouts, tried in this order: ISO date, day/month/year,
# ISO date with a midnight time part.
BIRTHDAY_FORMATS = ("yyyy-MM-dd", "dd/MM/yyyy", "yyyy-MM-dd HH:mm:ss")


def strip_blanks(col: Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def parse_birthday(col: Column, formats: tuple[str, ...] = BIRTHDAY_FORMATS) -> Column:
    """Text to DATE, trying each layout; empty, impossible or unknown text gives NULL.

    ``try_to_date`` never raises, so one bad record cannot fail a load, and the
    strict parser rejects impossible dates such as 1999-02-30.
    """
    text = strip_blanks(col)
    return F.coalesce(*[F.try_to_date(text, fmt) for fmt in formats])


def unreadable_birthday(col: Column, formats: tuple[str, ...] = BIRTHDAY_FORMATS) -> Column:
    """True when the text is present and non-blank but no layout reads it."""
    text = strip_blanks(col)
    return (F.length(text) > 0) & parse_birthday(col, formats).isNull()


def iso_date(col: Column) -> Column:
    """Text of exactly four, two and two digits (yyyy-MM-dd) to DATE; anything else gives NULL."""
    return F.when(col.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), col.try_cast("date"))


def utc_midnight(col: Column) -> Column:
    """The instant at which a DATE begins in UTC, whatever the session's time zone."""
    return F.timestamp_seconds(F.unix_date(col) * F.lit(86400))
