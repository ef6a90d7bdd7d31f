"""Numeric helpers: missing values, rounding, truncation and memory units."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: Column | str) -> Column:
    """True when the value is null or NaN (the meaning of "missing" used by
    ``DataFrame.na``)."""
    c = _col(c)
    return c.isNull() | F.isnan(c)


def missing_to(c: Column | str, value: float) -> Column:
    """Replace null and NaN by ``value``."""
    c = _col(c)
    return F.coalesce(F.nanvl(c, F.lit(value)), F.lit(value))


def half_up(c: Column | str, scale: int = 2) -> Column:
    """Round half away from zero on the shortest decimal text of a double,
    so 1.005 gives 1.01; NaN stays NaN and null stays null."""
    return F.round(_col(c), scale)


def truncate_int(c: Column | str, factor: float, to: str = "int") -> Column:
    """``value * factor`` truncated toward zero, as an integer type."""
    return (_col(c) * F.lit(factor)).cast(to)


# Trimmed memory text: a decimal number then a unit letter, g for gigabytes
# (counted as 1000 MB) or m for megabytes.
MEMORY_PATTERN = r"^([0-9]+(\.[0-9]+)?|\.[0-9]+)([gGmM])$"


def memory_mb(text: Column | str) -> Column:
    """Memory text such as ``2g``, `` 4G``, ``1.5g`` or ``512m`` in whole MB
    (1g = 1000), truncated; anything else gives null."""
    t = F.trim(_col(text))
    ok = t.rlike(MEMORY_PATTERN)
    number = F.regexp_extract(t, MEMORY_PATTERN, 1).cast("double")
    unit = F.lower(F.regexp_extract(t, MEMORY_PATTERN, 3))
    factor = F.when(unit == "g", F.lit(1000.0)).otherwise(F.lit(1.0))
    return F.when(ok, (number * factor).try_cast("int"))
