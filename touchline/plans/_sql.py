"""Shared fragments of the DuckDB reference SQL kept beside each query.

The reference SQL states each query's result the plain way (range joins,
correlated maxima) over views named after the tables, independent of the
Spark plans, and the tests compare both.
"""


def strict_date_sql(col: str) -> str:
    """DuckDB: ``yyyy-MM-dd`` text naming a real day, else null."""
    return (
        f"(CASE WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"THEN CAST(try_strptime({col}, '%Y-%m-%d') AS DATE) END)"
    )


def country_rule_sql(col: str) -> str:
    """DuckDB: the ordered league-to-country rules."""
    return (
        f"(CASE WHEN starts_with({col}, 'EC') THEN 'ENG' "
        f"WHEN starts_with({col}, 'SC') THEN 'SCO' "
        f"WHEN starts_with({col}, 'SP') THEN 'ESP' "
        f"WHEN length({col}) = 3 THEN {col} "
        f"WHEN starts_with({col}, 'E') THEN 'ENG' "
        f"WHEN starts_with({col}, 'I') THEN 'ITA' "
        f"WHEN starts_with({col}, 'T') THEN 'TUR' "
        f"WHEN starts_with({col}, 'F') THEN 'FRA' "
        f"WHEN starts_with({col}, 'N') THEN 'NLD' "
        f"WHEN starts_with({col}, 'D') THEN 'GER' "
        f"WHEN starts_with({col}, 'P') THEN 'PRT' "
        f"WHEN starts_with({col}, 'B') THEN 'BEL' "
        f"WHEN starts_with({col}, 'G') THEN 'GRE' "
        f"ELSE 'Other' END)"
    )


def nan_sql(expr: str) -> str:
    """DuckDB: true when a double is NaN. DuckDB's ``isnan`` misses some NaN
    bit patterns read from Parquet, while its text form is always ``nan``."""
    return f"(lower(CAST({expr} AS VARCHAR)) LIKE '%nan')"


def half_up_sql(expr: str) -> str:
    """DuckDB: round half away from zero to 2 places on the shortest decimal
    text of a double (DuckDB's own ``round`` works on the binary value)."""
    return (
        f"(CASE WHEN {nan_sql(expr)} THEN {expr} "
        f"ELSE CAST(round(CAST(CAST({expr} AS VARCHAR) AS DECIMAL(38, 12)), 2) AS DOUBLE) END)"
    )


def missing0_sql(col: str) -> str:
    return f"(CASE WHEN {col} IS NULL OR {nan_sql(col)} THEN 0.0 ELSE {col} END)"


RATINGS_SQL = (
    f"SELECT {strict_date_sql('date')} AS Date, club AS Club, country AS Country, elo AS Elo FROM ratings"
)

# Matches with League, parsed Date and the text key, before any filtering.
KEYED_MATCHES_SQL = f"""
SELECT *, Division AS League, {strict_date_sql('MatchDate')} AS Date,
       strftime({strict_date_sql('MatchDate')}, '%Y-%m-%d') || '_' || HomeTeam || '_' || AwayTeam AS ID
FROM matches
"""


def curated_sql(strategy: str = "peak", extra: str = "") -> str:
    """DuckDB: the curated rows, with ``extra`` additional columns of ``f``."""
    if strategy == "peak":
        home = "(SELECT max(r.Elo) FROM r WHERE r.Club = k.HomeTeam AND r.Date <= k.Date)"
        away = "(SELECT max(r.Elo) FROM r WHERE r.Club = k.AwayTeam AND r.Date <= k.Date)"
    else:
        home = (
            "(SELECT max(r.Elo) FROM r WHERE r.Club = k.HomeTeam AND r.Date = "
            "(SELECT max(r2.Date) FROM r r2 WHERE r2.Club = k.HomeTeam AND r2.Date <= k.Date "
            f"AND r2.Elo IS NOT NULL AND NOT {nan_sql('r2.Elo')}) AND NOT {nan_sql('r.Elo')})"
        )
        away = (
            "(SELECT max(r.Elo) FROM r WHERE r.Club = k.AwayTeam AND r.Date = "
            "(SELECT max(r2.Date) FROM r r2 WHERE r2.Club = k.AwayTeam AND r2.Date <= k.Date "
            f"AND r2.Elo IS NOT NULL AND NOT {nan_sql('r2.Elo')}) AND NOT {nan_sql('r.Elo')})"
        )
    return f"""
WITH r AS ({RATINGS_SQL}),
pairs AS (SELECT DISTINCT Club, Country FROM r WHERE Club IS NOT NULL),
k AS ({KEYED_MATCHES_SQL}),
f AS (
  SELECT k.*,
    coalesce(p.Country, {country_rule_sql('k.League')}) AS Country_,
    CASE WHEN k.HomeElo IS NULL AND k.ID IS NOT NULL THEN {home} ELSE k.HomeElo END AS HomeElo_,
    CASE WHEN k.AwayElo IS NULL AND k.ID IS NOT NULL THEN {away} ELSE k.AwayElo END AS AwayElo_
  FROM k LEFT JOIN pairs p ON p.Club = k.HomeTeam
  WHERE k.FTHome IS NOT NULL OR k.FTAway IS NOT NULL OR k.FTResult IS NOT NULL
)
SELECT nullif(Country_, '') AS Country, nullif(League, '') AS League, Date, HomeTeam, AwayTeam,
  {half_up_sql('HomeElo_ - AwayElo_')} AS EloDiff,
  FTResult, FTHome, FTAway, ID, HomeElo_ AS HomeElo, AwayElo_ AS AwayElo,
  {missing0_sql('Form3Home')} AS Form3Home, {missing0_sql('Form5Home')} AS Form5Home,
  {missing0_sql('Form3Away')} AS Form3Away, {missing0_sql('Form5Away')} AS Form5Away,
  OddHome, OddDraw, OddAway, MaxHome, MaxDraw, MaxAway, Over25, Under25,
  HandiSize, HandiHome, HandiAway{extra}
FROM f
WHERE HomeElo_ IS NOT NULL AND NOT {nan_sql('HomeElo_')} AND AwayElo_ IS NOT NULL AND NOT {nan_sql('AwayElo_')}
"""


# The curated rows, as the stored curated dataset holds them.
CURATED_MATCHES_VIEW = curated_sql("peak")
