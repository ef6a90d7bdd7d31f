"""Strict calendar-date parsing of text columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exactly four digits, hyphen, two digits, hyphen, two digits; no blanks or line ends.
ISO_DAY_PATTERN = "^[0-9]{4}-[0-9]{2}-[0-9]{2}\\z"


def strict_date(text: Column | str) -> Column:
    """Parse ``yyyy-MM-dd`` text into a date.

    Anything that is not exactly that shape, or that names no real day
    (30 February, month 13), gives null instead of an error, also with ANSI
    mode on. A leading or trailing blank makes the text invalid.
    """
    c = F.col(text) if isinstance(text, str) else text
    return F.when(c.rlike(ISO_DAY_PATTERN), c.try_cast("date"))


def date_text(date: Column | str) -> Column:
    """Write a date as ``yyyy-MM-dd`` text; null stays null."""
    c = F.col(date) if isinstance(date, str) else date
    return c.cast("string")
