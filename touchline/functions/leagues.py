"""Country of a league code, used when a club's country is unknown."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Ordered rules from league code to country, first match wins. A rule is
# (prefix, country); the entry (None, None) stands for "a code of exactly three
# characters is its own country". Anything else, and a null code, is "Other".
COUNTRY_RULES: tuple[tuple[str | None, str | None], ...] = (
    ("EC", "ENG"),
    ("SC", "SCO"),
    ("SP", "ESP"),
    (None, None),
    ("E", "ENG"),
    ("I", "ITA"),
    ("T", "TUR"),
    ("F", "FRA"),
    ("N", "NLD"),
    ("D", "GER"),
    ("P", "PRT"),
    ("B", "BEL"),
    ("G", "GRE"),
)
FALLBACK_COUNTRY = "Other"


def country_from_league(
    league: Column | str,
    rules: Sequence[tuple[str | None, str | None]] = COUNTRY_RULES,
    fallback: str = FALLBACK_COUNTRY,
) -> Column:
    """A CASE expression applying ``rules`` in order, case-sensitively, to the
    code as given (no trimming)."""
    code = F.col(league) if isinstance(league, str) else league
    expr = None
    for prefix, country in rules:
        if prefix is None:
            cond, value = F.length(code) == 3, code
        else:
            cond, value = code.startswith(prefix), F.lit(country)
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    if expr is None:
        return F.lit(fallback)
    return expr.otherwise(F.lit(fallback))
