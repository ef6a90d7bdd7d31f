"""The curation job as DataFrame operators: one lazy plan from raw match
records and rating snapshots to clean, enriched match rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.dates import strict_date
from touchline.functions.keys import match_key
from touchline.functions.leagues import COUNTRY_RULES, country_from_league
from touchline.functions.numbers import half_up, is_missing, missing_to
from touchline.operators.intervals import backfill_by_intervals
from touchline.operators.ratings import PEAK, backfill_ratings, join_club_country, standard_ratings

# Columns leading every curated row, in this order; the rest keep input order.
LEADING_COLUMNS = (
    "Country",
    "League",
    "Date",
    "HomeTeam",
    "AwayTeam",
    "EloDiff",
    "FTResult",
    "FTHome",
    "FTAway",
    "ID",
)
FORM_COLUMNS = ("Form3Home", "Form5Home", "Form3Away", "Form5Away")
RESULT_COLUMNS = ("FTHome", "FTAway", "FTResult")
# Removed from curated rows: kick-off time, two over/under maximum prices,
# half-time scores and the in-play counts.
DROPPED_COLUMNS = (
    "MatchTime",
    "MaxOver25",
    "MaxUnder25",
    "HomeShots",
    "AwayShots",
    "HomeFouls",
    "AwayFouls",
    "HomeCorners",
    "AwayCorners",
    "HomeYellow",
    "AwayYellow",
    "HomeRed",
    "AwayRed",
    "HTHome",
    "HTAway",
    "HTResult",
)


def standard_matches(raw: DataFrame) -> DataFrame:
    """Raw records with ``Division`` named ``League`` and ``MatchDate`` parsed
    strictly into ``Date``, both in place; other columns unchanged."""
    cols = []
    for c in raw.columns:
        if c == "Division":
            cols.append(F.col(c).alias("League"))
        elif c == "MatchDate":
            cols.append(strict_date(c).alias("Date"))
        else:
            cols.append(F.col(c))
    return raw.select(*cols)


def with_country(matches: DataFrame, ratings: DataFrame, rules=COUNTRY_RULES) -> DataFrame:
    """Home club's country from the ratings, else the league rule."""
    joined = join_club_country(matches, ratings, country="_club_country")
    return joined.withColumn(
        "Country", F.coalesce(F.col("_club_country"), country_from_league("League", rules))
    ).drop("_club_country")


def has_any_result(columns: Sequence[str] = RESULT_COLUMNS):
    """True unless all result columns are null."""
    cond = None
    for c in columns:
        cond = F.col(c).isNotNull() if cond is None else cond | F.col(c).isNotNull()
    return cond


def curate(
    matches_raw: DataFrame,
    ratings_raw: DataFrame,
    strategy: str = PEAK,
    rules=COUNTRY_RULES,
    keep_match_time: bool = False,
    lookup: str = "window",
    interval_tables=None,
    played: bool = True,
) -> DataFrame:
    """Clean and enrich raw match records.

    Steps: country of the home club (else from the league code), the text key
    ``ID``, missing form values as 0, missing ratings filled from the rating
    history (``strategy`` ``"peak"``: highest so far; ``"latest"``: most recent
    snapshot), rows still lacking a real rating dropped, ``EloDiff`` rounded
    half-up to 2 places, rows without any result dropped, an empty country or
    league replaced by null, and the leading columns moved to the front. With
    ``played`` off, the rows without any result are kept instead of the others. The rows are not sorted: stored order is not
    kept by a partitioned write anyway (see ``chronological_order``).

    ``lookup`` picks the rating lookup plan: ``"window"`` (batch; one running
    window per club over distinct days) or ``"intervals"`` (joins with static
    interval tables only, so ``matches_raw`` may be a stream; prebuilt tables
    may be passed as ``interval_tables``).
    """
    ratings = standard_ratings(ratings_raw)
    m = standard_matches(matches_raw).where(has_any_result() if played else ~has_any_result())
    m = m.withColumn("ID", match_key())
    m = m.withColumns({c: missing_to(c, 0.0) for c in FORM_COLUMNS if c in m.columns})
    if lookup == "window":
        m = backfill_ratings(m, ratings, strategy)
    elif lookup == "intervals":
        m = backfill_by_intervals(m, ratings, strategy, tables=interval_tables)
    else:
        raise ValueError(f"unknown lookup plan {lookup!r}")
    m = m.where(~is_missing("HomeElo") & ~is_missing("AwayElo"))
    # The country join comes after the lookup so that the lookup requests
    # are built from the records alone.
    m = with_country(m, ratings, rules)
    m = m.withColumn("EloDiff", half_up(F.col("HomeElo") - F.col("AwayElo"), 2))
    m = m.withColumns({c: F.nullif(F.col(c), F.lit("")) for c in ("Country", "League")})
    dropped = set(DROPPED_COLUMNS)
    if keep_match_time:
        dropped.discard("MatchTime")
    rest = [c for c in m.columns if c not in LEADING_COLUMNS and c not in dropped]
    return m.select(*LEADING_COLUMNS, *rest)
