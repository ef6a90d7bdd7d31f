"""Profiling, validation-style and lookup queries over the raw match records,
the rating snapshots and the curated rows.

Every ``*(spark, tables)`` function reads the tables under ``tables`` and
returns a lazy DataFrame. The ``*_SQL`` constants state the same results in
DuckDB SQL over views named after the tables, written the plain way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.functions.dates import strict_date
from touchline.functions.keys import match_key
from touchline.functions.names import canonical_name
from touchline.functions.numbers import half_up, is_missing
from touchline.operators.curation import curate, standard_matches
from touchline.operators.profile import (
    distinct_with_null,
    duplicate_groups,
    global_position,
    null_profile as null_counts,
    sides,
)
from touchline.operators.ratings import (
    PEAK,
    asof_ratings,
    backfill_ratings as backfill,
    join_club_country as attach_country,
    standard_ratings,
)
from touchline.operators.similar_names import similar_names
from touchline.plans._sql import (
    KEYED_MATCHES_SQL,
    RATINGS_SQL,
    country_rule_sql,
    curated_sql,
    half_up_sql,
    nan_sql,
    strict_date_sql,
)
from touchline.sources.tables import MATCH_COLUMNS, read_matches, read_ratings


def _inputs(spark: SparkSession, tables: str):
    return read_matches(spark, tables), read_ratings(spark, tables)


def keyed_matches(matches_raw: DataFrame) -> DataFrame:
    """Raw records with ``League``, strict ``Date`` and the text key ``ID``."""
    return standard_matches(matches_raw).withColumn("ID", match_key())


CURATED_SQL = curated_sql("peak")

# ---------------------------------------------------------------- dates, keys

PARSE_DATES_SQL = f"""
SELECT MatchDate, {strict_date_sql('MatchDate')} AS Date, count(*) AS rows
FROM matches WHERE MatchDate IS NOT NULL GROUP BY MatchDate
"""


def parse_dates(spark: SparkSession, tables: str) -> DataFrame:
    """Each distinct match-date text, the day it names (null when invalid)
    and how many records carry it."""
    m = read_matches(spark, tables, keep_extra=False)
    return (
        m.where(F.col("MatchDate").isNotNull())
        .groupBy("MatchDate")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select("MatchDate", strict_date("MatchDate").alias("Date"), "rows")
    )


COUNTRY_FROM_LEAGUE_SQL = f"""
SELECT Division, {country_rule_sql('Division')} AS Country FROM (SELECT DISTINCT Division FROM matches)
"""


def country_from_league(spark: SparkSession, tables: str) -> DataFrame:
    """Country derived from each distinct league code by the ordered rules."""
    from touchline.functions.leagues import country_from_league as rule

    codes = read_matches(spark, tables, keep_extra=False).select("Division").distinct()
    return codes.select("Division", rule("Division").alias("Country"))


MATCH_KEY_SQL = f"SELECT Date, HomeTeam, AwayTeam, ID FROM ({KEYED_MATCHES_SQL})"


def match_key_query(spark: SparkSession, tables: str) -> DataFrame:
    """The text key of every match record."""
    return keyed_matches(read_matches(spark, tables, keep_extra=False)).select(
        "Date", "HomeTeam", "AwayTeam", "ID"
    )


RATING_DIFFERENCE_SQL = f"""
SELECT {strict_date_sql('MatchDate')} AS Date, HomeTeam, AwayTeam, HomeElo, AwayElo,
  {half_up_sql('HomeElo - AwayElo')} AS EloDiff
FROM matches WHERE HomeElo IS NOT NULL AND AwayElo IS NOT NULL
"""


def rating_difference(spark: SparkSession, tables: str) -> DataFrame:
    """Home-minus-away rating gap, rounded half-up to 2 places, for records
    that supply both ratings (NaN kept)."""
    m = standard_matches(read_matches(spark, tables, keep_extra=False))
    return m.where(F.col("HomeElo").isNotNull() & F.col("AwayElo").isNotNull()).select(
        "Date",
        "HomeTeam",
        "AwayTeam",
        "HomeElo",
        "AwayElo",
        half_up(F.col("HomeElo") - F.col("AwayElo"), 2).alias("EloDiff"),
    )


# ------------------------------------------------------------ club countries

DISTINCT_CLUB_COUNTRY_SQL = "SELECT DISTINCT club, country FROM ratings"


def distinct_club_country(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct (club, country) pairs of the snapshots, nulls as values."""
    return read_ratings(spark, tables).select("club", "country").distinct()


JOIN_CLUB_COUNTRY_SQL = f"""
WITH pairs AS (SELECT DISTINCT club, country FROM ratings WHERE club IS NOT NULL)
SELECT Division AS League, {strict_date_sql('MatchDate')} AS Date, HomeTeam, AwayTeam, p.country AS Country
FROM matches m LEFT JOIN pairs p ON p.club = m.HomeTeam
"""


def join_club_country(spark: SparkSession, tables: str) -> DataFrame:
    """Each record with its home club's country pairs; records without one
    keep a single row with a null country."""
    m, r = _inputs(spark, tables)
    base = standard_matches(m).select("League", "Date", "HomeTeam", "AwayTeam")
    return attach_country(base, standard_ratings(r)).select(
        "League", "Date", "HomeTeam", "AwayTeam", "Country"
    )


CLUB_COUNTRY_CHANGES_SQL = f"""
WITH r AS (SELECT club, country, {strict_date_sql('date')} AS d FROM ratings
           WHERE club IS NOT NULL AND country IS NOT NULL)
SELECT club, list_sort(list(DISTINCT country)) AS countries, min(d) AS first_date, max(d) AS last_date
FROM r GROUP BY club HAVING count(DISTINCT country) > 1
"""


def club_country_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Clubs the ratings place in more than one country, with the countries
    and the span of their dated snapshots."""
    r = read_ratings(spark, tables).where(
        F.col("club").isNotNull() & F.col("country").isNotNull()
    )
    per_pair = r.groupBy("club", "country").agg(
        F.min(strict_date("date")).alias("_first"), F.max(strict_date("date")).alias("_last")
    )
    return (
        per_pair.groupBy("club")
        .agg(
            F.sort_array(F.collect_list("country")).alias("countries"),
            F.min("_first").alias("first_date"),
            F.max("_last").alias("last_date"),
        )
        .where(F.size("countries") > 1)
    )


RATING_CONFLICTS_SQL = f"""
WITH r AS (SELECT club, date, elo, {nan_sql('elo')} AS isn FROM ratings WHERE club IS NOT NULL AND date IS NOT NULL)
SELECT club, date, count(*) AS rows,
  count(DISTINCT CASE WHEN NOT isn THEN elo END) + max(CASE WHEN isn THEN 1 ELSE 0 END) AS distinct_elos,
  min(CASE WHEN NOT isn THEN elo END) AS min_elo, max(CASE WHEN NOT isn THEN elo END) AS max_elo
FROM r GROUP BY club, date
HAVING count(DISTINCT CASE WHEN NOT isn THEN elo END) + max(CASE WHEN isn THEN 1 ELSE 0 END) > 1
"""


def rating_conflicts(spark: SparkSession, tables: str) -> DataFrame:
    """Clubs with more than one different rating on one snapshot day.

    Rows are first counted per (club, day, rating), which collapses repeats
    map-side; NaN is one value (Spark groups NaN with NaN).
    """
    r = read_ratings(spark, tables).where(F.col("club").isNotNull() & F.col("date").isNotNull())
    per_value = r.groupBy("club", "date", "elo").agg(F.count(F.lit(1)).alias("_n"))
    real = F.when(~F.isnan("elo"), F.col("elo"))
    return (
        per_value.groupBy("club", "date")
        .agg(
            F.sum("_n").alias("rows"),
            F.count("elo").alias("distinct_elos"),
            F.min(real).alias("min_elo"),
            F.max(real).alias("max_elo"),
        )
        .where(F.col("distinct_elos") > 1)
    )


# --------------------------------------------------------------- as-of lookup

def _asof_by_key(spark: SparkSession, tables: str, team: str, out: str) -> DataFrame:
    m, r = _inputs(spark, tables)
    keyed = keyed_matches(m).where(F.col("ID").isNotNull()).select("ID", team, "Date")
    # A key names one fixture unless team names contain "_"; then the first of
    # its fixtures by team and date stands for it.
    first = F.min(F.struct(team, "Date")).alias("_f")
    per_key = keyed.groupBy("ID").agg(first).select("ID", f"_f.{team}", "_f.Date")
    lookup = asof_ratings(per_key.select(F.col(team).alias("Club"), "Date"), standard_ratings(r))
    return per_key.join(
        lookup.select(F.col("Club").alias(team), "Date", F.col("peak").alias(out)),
        [team, "Date"],
        "left",
    ).select("ID", team, "Date", out)


def _asof_sql(team: str, out: str) -> str:
    return f"""
WITH r AS ({RATINGS_SQL}), m AS ({KEYED_MATCHES_SQL}),
k AS (SELECT DISTINCT ON (ID) ID, {team}, Date FROM m WHERE ID IS NOT NULL ORDER BY ID, {team}, Date)
SELECT k.ID, k.{team}, k.Date, max(r.Elo) AS {out}
FROM k LEFT JOIN r ON r.Club = k.{team} AND r.Date <= k.Date
GROUP BY k.ID, k.{team}, k.Date
"""


ASOF_HOME_RATING_SQL = _asof_sql("HomeTeam", "LatestHomeElo")
ASOF_AWAY_RATING_SQL = _asof_sql("AwayTeam", "LatestAwayElo")


def asof_home_rating(spark: SparkSession, tables: str) -> DataFrame:
    """Per match key, the home club's highest rating on or before match day."""
    return _asof_by_key(spark, tables, "HomeTeam", "LatestHomeElo")


def asof_away_rating(spark: SparkSession, tables: str) -> DataFrame:
    """Per match key, the away club's highest rating on or before match day."""
    return _asof_by_key(spark, tables, "AwayTeam", "LatestAwayElo")


LATEST_RATING_ASOF_SQL = f"""
WITH r AS ({RATINGS_SQL}), k AS ({KEYED_MATCHES_SQL}),
req AS (SELECT DISTINCT HomeTeam AS club, Date FROM k WHERE HomeTeam IS NOT NULL AND Date IS NOT NULL
        UNION SELECT DISTINCT AwayTeam, Date FROM k WHERE AwayTeam IS NOT NULL AND Date IS NOT NULL),
s AS (SELECT req.club, req.Date,
        (SELECT max(r.Date) FROM r WHERE r.Club = req.club AND r.Date <= req.Date
           AND r.Elo IS NOT NULL AND NOT {nan_sql('r.Elo')}) AS snapshot_date FROM req)
SELECT s.club, s.Date, s.snapshot_date,
  (SELECT max(r.Elo) FROM r WHERE r.Club = s.club AND r.Date = s.snapshot_date AND NOT {nan_sql('r.Elo')}) AS elo
FROM s
"""


def latest_rating_asof(spark: SparkSession, tables: str) -> DataFrame:
    """Per (club, match day), the most recent real rating snapshot on or before
    the day and its date."""
    m, r = _inputs(spark, tables)
    k = standard_matches(m).where(F.col("Date").isNotNull())
    req = k.select(F.col("HomeTeam").alias("Club"), "Date").unionByName(
        k.select(F.col("AwayTeam").alias("Club"), "Date")
    )
    lookup = asof_ratings(req, standard_ratings(r))
    return lookup.select(
        F.col("Club").alias("club"), "Date", "snapshot_date", F.col("latest").alias("elo")
    )


BACKFILL_RATINGS_SQL = f"""
WITH r AS ({RATINGS_SQL}), k AS ({KEYED_MATCHES_SQL}),
f AS (SELECT k.*,
  CASE WHEN HomeElo IS NULL AND ID IS NOT NULL
       THEN (SELECT max(r.Elo) FROM r WHERE r.Club = k.HomeTeam AND r.Date <= k.Date) END AS lh,
  CASE WHEN AwayElo IS NULL AND ID IS NOT NULL
       THEN (SELECT max(r.Elo) FROM r WHERE r.Club = k.AwayTeam AND r.Date <= k.Date) END AS la
  FROM k)
SELECT Date, HomeTeam, AwayTeam, coalesce(HomeElo, lh) AS HomeElo, coalesce(AwayElo, la) AS AwayElo,
  (HomeElo IS NULL AND lh IS NOT NULL) AS home_filled, (AwayElo IS NULL AND la IS NOT NULL) AS away_filled
FROM f
"""


def backfill_ratings(spark: SparkSession, tables: str) -> DataFrame:
    """Every record with missing ratings filled from the rating history
    (highest so far) and flags telling which were filled."""
    m, r = _inputs(spark, tables)
    filled = backfill(keyed_matches(m), standard_ratings(r), PEAK, flags=True)
    return filled.select(
        "Date", "HomeTeam", "AwayTeam", "HomeElo", "AwayElo", "home_filled", "away_filled"
    )


BACKFILL_COVERAGE_SQL = f"""
WITH r AS ({RATINGS_SQL}), k AS ({KEYED_MATCHES_SQL}),
f AS (SELECT Division, HomeElo IS NULL AS hm, AwayElo IS NULL AS am,
  CASE WHEN HomeElo IS NULL AND ID IS NOT NULL
       THEN (SELECT max(r.Elo) FROM r WHERE r.Club = k.HomeTeam AND r.Date <= k.Date) ELSE HomeElo END AS h,
  CASE WHEN AwayElo IS NULL AND ID IS NOT NULL
       THEN (SELECT max(r.Elo) FROM r WHERE r.Club = k.AwayTeam AND r.Date <= k.Date) ELSE AwayElo END AS a
  FROM k)
SELECT Division, count(*) AS rows,
  count(*) FILTER (WHERE hm) AS home_missing, count(*) FILTER (WHERE hm AND h IS NOT NULL) AS home_filled,
  count(*) FILTER (WHERE am) AS away_missing, count(*) FILTER (WHERE am AND a IS NOT NULL) AS away_filled,
  count(*) FILTER (WHERE h IS NULL OR a IS NULL OR {nan_sql('h')} OR {nan_sql('a')}) AS unusable
FROM f GROUP BY Division
"""


def backfill_coverage(spark: SparkSession, tables: str) -> DataFrame:
    """Per league code: missing ratings, how many the history fills, and rows
    still unusable (null or NaN rating) after filling."""
    m, r = _inputs(spark, tables)
    keyed = keyed_matches(m).withColumns(
        {"_hm": F.col("HomeElo").isNull(), "_am": F.col("AwayElo").isNull()}
    )
    filled = backfill(keyed, standard_ratings(r), PEAK, flags=True)
    return filled.groupBy(F.col("League").alias("Division")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if("_hm").alias("home_missing"),
        F.count_if("home_filled").alias("home_filled"),
        F.count_if("_am").alias("away_missing"),
        F.count_if("away_filled").alias("away_filled"),
        F.count_if(is_missing("HomeElo") | is_missing("AwayElo")).alias("unusable"),
    )


def season_of(day):
    """Season of a match day, named by the year it starts: July to June."""
    return F.when(F.month(day) >= 7, F.year(day)).otherwise(F.year(day) - 1)


BACKFILL_COVERAGE_BY_SEASON_SQL = f"""
WITH r AS ({RATINGS_SQL}), k AS ({KEYED_MATCHES_SQL}),
f AS (SELECT CASE WHEN month(Date) >= 7 THEN year(Date) ELSE year(Date) - 1 END AS season, Division,
  HomeElo IS NULL AS hm, AwayElo IS NULL AS am,
  CASE WHEN HomeElo IS NULL AND ID IS NOT NULL
       THEN (SELECT max(r.Elo) FROM r WHERE r.Club = k.HomeTeam AND r.Date <= k.Date) ELSE HomeElo END AS h,
  CASE WHEN AwayElo IS NULL AND ID IS NOT NULL
       THEN (SELECT max(r.Elo) FROM r WHERE r.Club = k.AwayTeam AND r.Date <= k.Date) ELSE AwayElo END AS a
  FROM k WHERE Date IS NOT NULL)
SELECT CAST(season AS INTEGER) AS season, Division, count(*) AS rows,
  count(*) FILTER (WHERE hm OR am) AS missing,
  count(*) FILTER (WHERE (hm OR am) AND h IS NOT NULL AND a IS NOT NULL AND NOT {nan_sql('h')} AND NOT {nan_sql('a')}) AS completed,
  count(*) FILTER (WHERE (hm OR am) AND h IS NOT NULL AND a IS NOT NULL AND NOT {nan_sql('h')} AND NOT {nan_sql('a')})
    / nullif(count(*) FILTER (WHERE hm OR am), 0) AS completed_share
FROM f GROUP BY season, Division
"""


def backfill_coverage_by_season(spark: SparkSession, tables: str) -> DataFrame:
    """Per season (July to June) and league code, for records with a valid
    date: rows, rows missing a rating, how many of those the rating history
    completes (both ratings real after the highest-so-far fill) and that share.
    Shows in which seasons the rating source thinned out and whether the
    history makes up for it."""
    m, r = _inputs(spark, tables)
    keyed = keyed_matches(m).where(F.col("Date").isNotNull()).withColumn(
        "_missing", F.col("HomeElo").isNull() | F.col("AwayElo").isNull()
    )
    filled = backfill(keyed, standard_ratings(r), PEAK)
    complete = F.col("_missing") & ~is_missing("HomeElo") & ~is_missing("AwayElo")
    return (
        filled.groupBy(season_of(F.col("Date")).alias("season"), F.col("League").alias("Division"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if("_missing").alias("missing"),
            F.count_if(complete).alias("completed"),
        )
        .withColumn("completed_share", F.col("completed") / F.nullif(F.col("missing"), F.lit(0)))
    )


STRATEGY_DISAGREEMENT_SQL = f"""
WITH r AS ({RATINGS_SQL}), k AS ({KEYED_MATCHES_SQL}),
req AS (SELECT DISTINCT HomeTeam AS club, Date FROM k WHERE ID IS NOT NULL AND HomeElo IS NULL
        UNION SELECT DISTINCT AwayTeam, Date FROM k WHERE ID IS NOT NULL AND AwayElo IS NULL),
s AS (SELECT req.*,
        (SELECT max(r.Elo) FROM r WHERE r.Club = req.club AND r.Date <= req.Date) AS peak,
        (SELECT max(r.Date) FROM r WHERE r.Club = req.club AND r.Date <= req.Date
           AND r.Elo IS NOT NULL AND NOT {nan_sql('r.Elo')}) AS sd FROM req),
t AS (SELECT club, Date, peak,
        (SELECT max(r.Elo) FROM r WHERE r.Club = s.club AND r.Date = s.sd AND NOT {nan_sql('r.Elo')}) AS latest FROM s)
SELECT club, Date, peak, latest,
  NOT ((peak IS NULL AND latest IS NULL) OR coalesce(peak = latest, false)
       OR coalesce({nan_sql('peak')} AND {nan_sql('latest')}, false)) AS differs
FROM t
"""


def rating_requests(keyed: DataFrame) -> DataFrame:
    """(Club, Date) pairs needing a filled rating: the home club where the
    home rating is null, the away club likewise, for records with a key."""
    has_key = F.col("ID").isNotNull()
    return keyed.where(has_key & F.col("HomeElo").isNull()).select(
        F.col("HomeTeam").alias("Club"), "Date"
    ).unionByName(
        keyed.where(has_key & F.col("AwayElo").isNull()).select(F.col("AwayTeam").alias("Club"), "Date")
    )


def strategy_disagreement(spark: SparkSession, tables: str) -> DataFrame:
    """For every club and day needing a filled rating, the highest-so-far and
    most-recent ratings and whether they differ."""
    m, r = _inputs(spark, tables)
    lookup = asof_ratings(rating_requests(keyed_matches(m)), standard_ratings(r))
    same = F.col("peak").eqNullSafe(F.col("latest")) | (F.isnan("peak") & F.isnan("latest"))
    return lookup.select(
        F.col("Club").alias("club"), "Date", "peak", "latest", (~F.coalesce(same, F.lit(False))).alias("differs")
    )


RATING_STALENESS_SQL = f"""
WITH r AS ({RATINGS_SQL}), k AS ({KEYED_MATCHES_SQL}),
l AS (SELECT Division, HomeTeam AS club, Date FROM k WHERE ID IS NOT NULL AND HomeElo IS NULL
      UNION ALL SELECT Division, AwayTeam, Date FROM k WHERE ID IS NOT NULL AND AwayElo IS NULL),
s AS (SELECT l.*, (SELECT max(r.Date) FROM r WHERE r.Club = l.club AND r.Date <= l.Date
        AND r.Elo IS NOT NULL AND NOT {nan_sql('r.Elo')}) AS sd FROM l)
SELECT Division, count(*) AS lookups, count(sd) AS found,
  avg(datediff('day', sd, Date)) AS mean_age_days, CAST(max(datediff('day', sd, Date)) AS INTEGER) AS max_age_days
FROM s GROUP BY Division
"""


def rating_staleness(spark: SparkSession, tables: str) -> DataFrame:
    """Per league code, the age in days of the most recent snapshots that
    would fill missing ratings."""
    m, r = _inputs(spark, tables)
    keyed = keyed_matches(m)
    has_key = F.col("ID").isNotNull()
    lookups = keyed.where(has_key & F.col("HomeElo").isNull()).select(
        F.col("League").alias("Division"), F.col("HomeTeam").alias("Club"), "Date"
    ).unionByName(
        keyed.where(has_key & F.col("AwayElo").isNull()).select(
            F.col("League").alias("Division"), F.col("AwayTeam").alias("Club"), "Date"
        )
    )
    snap = asof_ratings(lookups.select("Club", "Date"), standard_ratings(r)).select(
        "Club", "Date", "snapshot_date"
    )
    aged = lookups.join(snap, ["Club", "Date"], "left").withColumn(
        "_age", F.datediff("Date", "snapshot_date")
    )
    return aged.groupBy("Division").agg(
        F.count(F.lit(1)).alias("lookups"),
        F.count("snapshot_date").alias("found"),
        F.avg("_age").alias("mean_age_days"),
        F.max("_age").cast("int").alias("max_age_days"),
    )


# ---------------------------------------------------------------- counting

ROW_COUNTS_SQL = f"""
SELECT 'ratings' AS table_name, count(*) AS rows FROM ratings
UNION ALL SELECT 'matches', count(*) FROM matches
UNION ALL SELECT 'curated', count(*) FROM ({CURATED_SQL})
"""


def row_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Rows of the ratings, the raw matches and the curated matches."""
    m, r = _inputs(spark, tables)
    counted = [
        ("ratings", r),
        ("matches", m),
        ("curated", curate(m, r, PEAK)),
    ]
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias("table_name"), "rows") for n, df in counted]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


DISTINCT_COUNTS_SQL = """
SELECT 'ratings' AS table_name, 'country' AS column_name, count(DISTINCT country) + max(CASE WHEN country IS NULL THEN 1 ELSE 0 END) AS distinct FROM ratings
UNION ALL SELECT 'ratings', 'club', count(DISTINCT club) + max(CASE WHEN club IS NULL THEN 1 ELSE 0 END) FROM ratings
UNION ALL SELECT 'matches', 'Division', count(DISTINCT Division) + max(CASE WHEN Division IS NULL THEN 1 ELSE 0 END) FROM matches
"""


def distinct_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Exact distinct countries, clubs and league codes, a null being one value."""
    m, r = _inputs(spark, tables)
    rc = r.agg(distinct_with_null("country").alias("country"), distinct_with_null("club").alias("club"))
    mc = m.agg(distinct_with_null("Division").alias("Division"))
    return (
        rc.select(F.inline(F.array(
            F.struct(F.lit("ratings").alias("table_name"), F.lit("country").alias("column_name"), F.col("country").alias("distinct")),
            F.struct(F.lit("ratings").alias("table_name"), F.lit("club").alias("column_name"), F.col("club").alias("distinct")),
        )))
        .unionByName(mc.select(F.lit("matches").alias("table_name"), F.lit("Division").alias("column_name"), F.col("Division").alias("distinct")))
    )


EXPLORE_INPUTS_SQL = """
SELECT 'countries' AS measure, (SELECT count(*) FROM (SELECT DISTINCT country FROM ratings)) AS value
UNION ALL SELECT 'ratings', (SELECT count(*) FROM ratings)
UNION ALL SELECT 'clubs', (SELECT count(*) FROM (SELECT DISTINCT club FROM ratings))
UNION ALL SELECT 'leagues', (SELECT count(*) FROM (SELECT DISTINCT Division FROM matches))
UNION ALL SELECT 'matches', (SELECT count(*) FROM matches)
UNION ALL SELECT 'teams', (SELECT count(*) FROM (SELECT HomeTeam FROM matches UNION SELECT AwayTeam FROM matches))
"""


def explore_inputs(spark: SparkSession, tables: str) -> DataFrame:
    """Rows, countries, clubs, leagues and teams of the two raw inputs; one
    aggregate per table (plus one for teams), null counted as a value."""
    m, r = _inputs(spark, tables)
    rc = r.agg(
        distinct_with_null("country").alias("countries"),
        F.count(F.lit(1)).alias("ratings"),
        distinct_with_null("club").alias("clubs"),
    )
    mc = m.agg(distinct_with_null("Division").alias("leagues"), F.count(F.lit(1)).alias("matches"))
    tc = sides(m.select("HomeTeam", "AwayTeam")).agg(distinct_with_null("team").alias("teams"))

    def unfold(df, names):
        return df.select(F.inline(F.array(*[
            F.struct(F.lit(n).alias("measure"), F.col(n).cast("long").alias("value")) for n in names
        ])))

    return unfold(rc, ["countries", "ratings", "clubs"]).unionByName(
        unfold(mc, ["leagues", "matches"])
    ).unionByName(unfold(tc, ["teams"]))


NULL_PROFILE_SQL = "SELECT " + ", ".join(
    f"count(*) FILTER (WHERE {n} IS NULL) AS {n}" for n, _ in MATCH_COLUMNS
) + " FROM matches"


def null_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Null count of every raw match column, in table order, in one row."""
    return null_counts(read_matches(spark, tables, keep_extra=True))


CURATED_NULL_PROFILE_SQL = "SELECT " + ", ".join(
    f"count(*) FILTER (WHERE {n} IS NULL) AS {n}"
    for n in (
        "Country League Date HomeTeam AwayTeam EloDiff FTResult FTHome FTAway ID HomeElo AwayElo "
        "Form3Home Form5Home Form3Away Form5Away OddHome OddDraw OddAway MaxHome MaxDraw MaxAway "
        "Over25 Under25 HandiSize HandiHome HandiAway"
    ).split()
) + f" FROM ({CURATED_SQL})"


def curated_null_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Null count of every curated column in one row, to check the cleaning."""
    m, r = _inputs(spark, tables)
    return null_counts(curate(m, r, PEAK))


TEAM_UNIVERSE_SQL = "SELECT HomeTeam AS team FROM matches UNION SELECT AwayTeam FROM matches"


def team_universe(spark: SparkSession, tables: str) -> DataFrame:
    """Every distinct team name on either side, exactly as spelled; one scan."""
    m = read_matches(spark, tables, keep_extra=False)
    return sides(m.select("HomeTeam", "AwayTeam")).select("team").distinct()


UNRATED_TEAMS_SQL = """
WITH s AS (SELECT HomeTeam AS team, 1 AS h, 0 AS a FROM matches UNION ALL SELECT AwayTeam, 0, 1 FROM matches)
SELECT team, sum(h) AS home_rows, sum(a) AS away_rows FROM s
WHERE team IS NOT NULL AND team NOT IN (SELECT club FROM ratings WHERE club IS NOT NULL)
GROUP BY team
"""


def unrated_teams(spark: SparkSession, tables: str) -> DataFrame:
    """Team names never seen as a rated club, with their home and away rows."""
    m, r = _inputs(spark, tables)
    played = (
        sides(m.select("HomeTeam", "AwayTeam"))
        .where(F.col("team").isNotNull())
        .groupBy("team")
        .agg(
            F.count_if(F.col("side") == "home").alias("home_rows"),
            F.count_if(F.col("side") == "away").alias("away_rows"),
        )
    )
    clubs = r.select(F.col("club").alias("team")).where(F.col("team").isNotNull()).distinct()
    return played.join(clubs, "team", "left_anti")


def _canonical_sql(col: str) -> str:
    return f"lower(nfc_normalize(trim(regexp_replace({col}, '\\s+', ' ', 'g'))))"


TEAM_SPELLING_VARIANTS_SQL = f"""
WITH s AS (SELECT HomeTeam AS team FROM matches UNION ALL SELECT AwayTeam FROM matches),
played AS (SELECT team, count(*) AS rows FROM s WHERE team IS NOT NULL GROUP BY team),
clubs AS (SELECT DISTINCT club AS rating_club FROM ratings WHERE club IS NOT NULL),
unrated AS (SELECT * FROM played WHERE team NOT IN (SELECT rating_club FROM clubs))
SELECT u.team, {_canonical_sql('u.team')} AS canonical, c.rating_club, u.rows
FROM unrated u JOIN clubs c ON {_canonical_sql('u.team')} = {_canonical_sql('c.rating_club')}
"""


def team_spelling_variants(spark: SparkSession, tables: str) -> DataFrame:
    """Team names of the match records that equal no rated club exactly but
    match one after normalising case, blanks and accent composition, with the
    ratings spelling to use and how many records carry the variant. These are
    the spellings that keep the rating backfill from finding a club."""
    m, r = _inputs(spark, tables)
    played = (
        sides(m.select("HomeTeam", "AwayTeam"))
        .where(F.col("team").isNotNull())
        .groupBy("team")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    clubs = r.select(F.col("club").alias("rating_club")).where(F.col("rating_club").isNotNull()).distinct()
    unrated = played.join(clubs, played["team"] == clubs["rating_club"], "left_anti")
    keyed_teams = unrated.withColumn("canonical", canonical_name(F.col("team")))
    keyed_clubs = clubs.withColumn("canonical", canonical_name(F.col("rating_club")))
    return keyed_teams.join(keyed_clubs, "canonical").select("team", "canonical", "rating_club", "rows")


def match_similar_clubs(spark: SparkSession, tables: str) -> DataFrame:
    """For each unrated team name, the rated clubs whose names are at most two slips
    away, case, accent composition and blanks aside, and the team's record count: what
    to look at when names in the records need repair."""
    teams = unrated_teams(spark, tables)
    clubs = read_ratings(spark, tables).where("club is not null").select(F.col("club").alias("name")).distinct()
    form = canonical_name(F.col("name"), blank=" ").alias("form")
    found = similar_names(teams.select(F.col("team").alias("name")).select("name", form), clubs.select("name", form))
    return found.withColumnsRenamed({"left_name": "team", "right_name": "club"}).join(teams, "team").select(
        "team", "club", "distance", (F.col("home_rows") + F.col("away_rows")).alias("rows")
    )


DUPLICATE_MATCH_KEYS_SQL = """
SELECT MatchDate, HomeTeam, AwayTeam, sum(n) AS rows, count(*) AS distinct_rows
FROM (SELECT MatchDate, HomeTeam, AwayTeam, n FROM (SELECT *, count(*) AS n FROM matches GROUP BY ALL)) g
GROUP BY MatchDate, HomeTeam, AwayTeam HAVING sum(n) > 1
"""


def duplicate_match_keys(spark: SparkSession, tables: str) -> DataFrame:
    """Fixtures delivered more than once, and how many distinct versions."""
    m = read_matches(spark, tables, keep_extra=True)
    return duplicate_groups(m, ["MatchDate", "HomeTeam", "AwayTeam"])


PREVIEW_ROWS_SQL = """
SELECT date, club, country, elo FROM ratings
ORDER BY date NULLS FIRST, club NULLS FIRST, country NULLS FIRST, elo NULLS FIRST LIMIT 5
"""


def preview_rows(spark: SparkSession, tables: str, n: int = 5) -> DataFrame:
    """The first ``n`` snapshots under a total order; planned as a top-k, so
    each task keeps only ``n`` rows."""
    r = read_ratings(spark, tables)
    return r.orderBy(
        F.col("date").asc_nulls_first(),
        F.col("club").asc_nulls_first(),
        F.col("country").asc_nulls_first(),
        F.col("elo").asc_nulls_first(),
    ).limit(n)


CHRONOLOGICAL_ORDER_SQL = f"""
SELECT row_number() OVER (ORDER BY Date NULLS FIRST, League NULLS FIRST, MatchTime NULLS FIRST,
  HomeTeam NULLS FIRST, AwayTeam NULLS FIRST, Country NULLS FIRST) AS position,
  Date, League, MatchTime, HomeTeam, AwayTeam, Country, ID
FROM ({curated_sql('peak', extra=', MatchTime')})
"""

CHRONOLOGICAL_KEYS = ("Date", "League", "MatchTime", "HomeTeam", "AwayTeam", "Country")


def chronological_order(spark: SparkSession, tables: str) -> DataFrame:
    """Curated rows with their kick-off time, numbered by date, league, time,
    teams and country (nulls first)."""
    m, r = _inputs(spark, tables)
    rows = curate(m, r, PEAK, keep_match_time=True).select(*CHRONOLOGICAL_KEYS, "ID")
    placed = global_position(rows, [F.col(c).asc_nulls_first() for c in CHRONOLOGICAL_KEYS])
    return placed.select("position", "Date", "League", "MatchTime", "HomeTeam", "AwayTeam", "Country", "ID")


# --------------------------------------------------------- curated summaries

RESULT_DISTRIBUTION_BY_LEAGUE_SQL = f"""
SELECT Country, League, FTResult, count(*) AS rows,
  count(*) / sum(count(*)) OVER (PARTITION BY Country, League) AS share
FROM ({CURATED_SQL}) GROUP BY Country, League, FTResult
"""


def result_distribution_by_league(spark: SparkSession, tables: str) -> DataFrame:
    """Share of each result code among the curated rows of each league.

    The window runs over the aggregated rows, a handful per league."""
    m, r = _inputs(spark, tables)
    counts = curate(m, r, PEAK).groupBy("Country", "League", "FTResult").agg(
        F.count(F.lit(1)).alias("rows")
    )
    league = Window.partitionBy("Country", "League")
    return counts.withColumn("share", F.col("rows") / F.sum("rows").over(league))


HIGHER_RATING_BASELINE_SQL = f"""
SELECT count(*) AS rows,
  count(*) FILTER (WHERE FTResult = CASE WHEN EloDiff > 0 THEN 'H' WHEN EloDiff < 0 THEN 'A' ELSE 'D' END) AS correct,
  correct / nullif(rows, 0) AS accuracy
FROM ({CURATED_SQL}) WHERE FTResult IS NOT NULL
"""


def higher_rating_baseline(spark: SparkSession, tables: str) -> DataFrame:
    """Accuracy of "the higher-rated side wins, equal ratings draw"."""
    m, r = _inputs(spark, tables)
    labelled = curate(m, r, PEAK).where(F.col("FTResult").isNotNull())
    guess = F.when(F.col("EloDiff") > 0, "H").when(F.col("EloDiff") < 0, "A").otherwise("D")
    return labelled.agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("FTResult") == guess).alias("correct")
    ).withColumn("accuracy", F.col("correct") / F.nullif(F.col("rows"), F.lit(0)))


MAJORITY_CLASS_BASELINE_SQL = f"""
WITH c AS (SELECT FTResult, count(*) AS n FROM ({CURATED_SQL}) WHERE FTResult IS NOT NULL GROUP BY FTResult)
SELECT (SELECT FTResult FROM c ORDER BY n DESC, FTResult LIMIT 1) AS majority_result,
  (SELECT sum(n) FROM c) AS rows, (SELECT max(n) FROM c) / (SELECT sum(n) FROM c) AS accuracy
"""


def majority_class_baseline(spark: SparkSession, tables: str) -> DataFrame:
    """Accuracy of always predicting the most frequent result."""
    m, r = _inputs(spark, tables)
    counts = (
        curate(m, r, PEAK)
        .where(F.col("FTResult").isNotNull())
        .groupBy("FTResult")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    best = F.min(F.struct((-F.col("n")).alias("neg"), F.col("FTResult").alias("code")))
    return counts.agg(best.alias("best"), F.sum("n").alias("rows")).select(
        F.col("best.code").alias("majority_result"),
        "rows",
        (-F.col("best.neg") / F.col("rows")).alias("accuracy"),
    )


# ---------------------------------------------------------- approximations

APPROX_DISTINCT_RSD = 0.01


def approx_distinct_counts(spark: SparkSession, tables: str) -> DataFrame:
    """HyperLogLog++ estimates (1% relative standard deviation) of distinct
    clubs, countries, league codes and teams; each sketch is built per task
    and merged, so the cost is one scan per table."""
    m, r = _inputs(spark, tables)
    rc = r.agg(
        F.approx_count_distinct("club", APPROX_DISTINCT_RSD).alias("clubs"),
        F.approx_count_distinct("country", APPROX_DISTINCT_RSD).alias("countries"),
    )
    mc = m.agg(F.approx_count_distinct("Division", APPROX_DISTINCT_RSD).alias("leagues"))
    tc = sides(m.select("HomeTeam", "AwayTeam")).agg(
        F.approx_count_distinct("team", APPROX_DISTINCT_RSD).alias("teams")
    )

    def unfold(df, names):
        return df.select(F.inline(F.array(*[
            F.struct(F.lit(n).alias("measure"), F.col(n).cast("long").alias("estimate")) for n in names
        ])))

    return unfold(rc, ["clubs", "countries"]).unionByName(unfold(mc, ["leagues"])).unionByName(
        unfold(tc, ["teams"])
    )


def approx_team_counts_by_league(spark: SparkSession, tables: str) -> DataFrame:
    """Per league code, an HyperLogLog++ estimate of its distinct teams."""
    m = read_matches(spark, tables, keep_extra=False).where(F.col("Division").isNotNull())
    pair = F.array(F.col("HomeTeam"), F.col("AwayTeam"))
    teams = m.select("Division", F.explode(pair).alias("team"))
    return teams.groupBy("Division").agg(
        F.approx_count_distinct("team", APPROX_DISTINCT_RSD).alias("estimate")
    )


QUANTILE_ACCURACY = 10_000


def approx_elo_diff_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Per curated league, the 10th, 50th and 90th percentiles of the rating
    gap from a mergeable quantile sketch (rank error 1/10,000 of the rows)."""
    m, r = _inputs(spark, tables)
    q = F.percentile_approx("EloDiff", [0.1, 0.5, 0.9], QUANTILE_ACCURACY)
    return (
        curate(m, r, PEAK)
        .groupBy("Country", "League")
        .agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
        .select(
            "Country",
            "League",
            "rows",
            F.col("_q")[0].alias("p10"),
            F.col("_q")[1].alias("p50"),
            F.col("_q")[2].alias("p90"),
        )
    )
