"""Column expressions used by the operators: date parsing, league rules,
match keys, rounding and unit conversion. All are built from
``pyspark.sql.functions`` so they stay inside whole-stage code generation."""

from touchline.functions.dates import strict_date, date_text
from touchline.functions.leagues import COUNTRY_RULES, country_from_league
from touchline.functions.keys import match_key
from touchline.functions.numbers import (
    half_up,
    is_missing,
    memory_mb,
    missing_to,
    truncate_int,
)

__all__ = [
    "COUNTRY_RULES",
    "country_from_league",
    "date_text",
    "half_up",
    "is_missing",
    "match_key",
    "memory_mb",
    "missing_to",
    "strict_date",
    "truncate_int",
]
