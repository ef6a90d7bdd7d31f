"""Validated ingestion of the raw inputs, and the live results feed: current
state per fixture and its merge into the stored curated dataset."""

from __future__ import annotations

from functools import reduce
from operator import or_
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.functions.dates import date_text, strict_date
from touchline.operators.ratings import PEAK
from touchline.plans._sql import CURATED_MATCHES_VIEW, nan_sql, strict_date_sql
from touchline.plans.curation import ONE_LEAGUE_COLUMNS, store_curated
from touchline.sources.curated import PARTITION_COLUMNS, curated_schema, read_curated
from touchline.sources.tables import load_table, read_matches, read_ratings, stored, workspace

# ------------------------------------------------------------------ ingestion

VALID_RESULTS = ("H", "D", "A")


def validate_matches(raw: DataFrame) -> DataFrame:
    """Raw match records with ``League``, strict ``Date`` and ``reason``: null
    for a valid record, else the first failed check (``bad_date``: text that
    is not a real ``yyyy-MM-dd`` day; ``negative_score``; ``bad_result``: a
    result code other than H, D or A, case-sensitive)."""
    bad_date = F.col("MatchDate").isNotNull() & strict_date("MatchDate").isNull()
    negative = (F.col("FTHome") < 0) | (F.col("FTAway") < 0)
    bad_result = F.col("FTResult").isNotNull() & ~F.col("FTResult").isin(*VALID_RESULTS)
    reason = (
        F.when(bad_date, "bad_date")
        .when(F.coalesce(negative, F.lit(False)), "negative_score")
        .when(bad_result, "bad_result")
    )
    cols = []
    for c in raw.columns:
        if c == "Division":
            cols.append(F.col(c).alias("League"))
        elif c == "MatchDate":
            cols += [strict_date(c).alias("Date"), F.col(c)]
        else:
            cols.append(F.col(c))
    return raw.select(*cols, reason.alias("reason"))


def split_valid(checked: DataFrame, keep_raw: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """(accepted rows without ``reason``, quarantined rows with it)."""
    accepted = checked.where(F.col("reason").isNull()).drop("reason", *keep_raw)
    quarantined = checked.where(F.col("reason").isNotNull())
    return accepted, quarantined


def ingest_match_records(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted records, quarantined records with their reason). Accepted
    rows keep every input column under its name, except ``Division`` named
    ``League`` and ``MatchDate`` typed as ``Date``; text is not trimmed or
    re-cased. Accepted plus quarantined rows equal the input rows."""
    return split_valid(validate_matches(raw), keep_raw=("MatchDate",))


def validate_ratings(raw: DataFrame) -> DataFrame:
    """Snapshots as ``Date, Club, Country, Elo`` plus the raw ``_raw_date`` and a
    ``reason`` (``bad_date`` or ``nan_rating``) for invalid ones."""
    bad_date = F.col("date").isNotNull() & strict_date("date").isNull()
    reason = F.when(bad_date, "bad_date").when(F.isnan("elo"), "nan_rating")
    return raw.select(
        strict_date("date").alias("Date"),
        F.col("club").alias("Club"),
        F.col("country").alias("Country"),
        F.col("elo").alias("Elo"),
        F.col("date").alias("_raw_date"),
        reason.alias("reason"),
    )


def ingest_rating_records(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted snapshots, quarantined snapshots with their reason)."""
    return split_valid(validate_ratings(raw), keep_raw=("_raw_date",))


INGESTED_MATCH_COLUMNS = (
    "League",
    "Date",
    "MatchTime",
    "HomeTeam",
    "AwayTeam",
    "HomeElo",
    "AwayElo",
    "Form3Home",
    "Form5Home",
    "Form3Away",
    "Form5Away",
    "FTHome",
    "FTAway",
    "FTResult",
    "OddHome",
    "OddDraw",
    "OddAway",
    "Over25",
    "Under25",
)

INGEST_MATCHES_SQL = f"""
SELECT Division AS League, {strict_date_sql('MatchDate')} AS Date, MatchTime, HomeTeam, AwayTeam,
  HomeElo, AwayElo, Form3Home, Form5Home, Form3Away, Form5Away, FTHome, FTAway, FTResult,
  OddHome, OddDraw, OddAway, Over25, Under25
FROM matches
WHERE NOT (MatchDate IS NOT NULL AND {strict_date_sql('MatchDate')} IS NULL)
  AND NOT coalesce(FTHome < 0 OR FTAway < 0, false)
  AND NOT coalesce(FTResult NOT IN ('H', 'D', 'A'), false)
"""


def run_ingest(
    checked_accepted: DataFrame, quarantined: DataFrame, accepted_path: str, quarantine_path: str
) -> None:
    """Store accepted records and, separately, quarantined records with their
    reason, replacing both datasets."""
    checked_accepted.write.mode("overwrite").parquet(accepted_path)
    quarantined.write.mode("overwrite").parquet(quarantine_path)


def ingest_matches(spark: SparkSession, tables: str) -> DataFrame:
    """Validate the raw match records, store accepted and quarantined records
    (with the reason) and return the accepted ones, typed and renamed."""
    accepted, quarantined = ingest_match_records(read_matches(spark, tables))
    base = workspace(spark, "ingest-matches")
    run_ingest(accepted, quarantined, f"{base}/accepted", f"{base}/quarantine")
    return spark.read.parquet(f"{base}/accepted").select(*INGESTED_MATCH_COLUMNS)


INGEST_RATINGS_SQL = f"""
SELECT {strict_date_sql('date')} AS Date, club AS Club, country AS Country, elo AS Elo FROM ratings
WHERE NOT (date IS NOT NULL AND {strict_date_sql('date')} IS NULL) AND NOT coalesce({nan_sql('elo')}, false)
"""


def ingest_ratings(spark: SparkSession, tables: str) -> DataFrame:
    """Validate the rating snapshots, store accepted and quarantined snapshots
    (with the reason) and return the accepted ones, typed and renamed."""
    accepted, quarantined = ingest_rating_records(read_ratings(spark, tables))
    base = workspace(spark, "ingest-ratings")
    run_ingest(accepted, quarantined, f"{base}/accepted", f"{base}/quarantine")
    return spark.read.parquet(f"{base}/accepted").select("Date", "Club", "Country", "Elo")


# ---------------------------------------------------------- results feed

FIXTURE = ("MatchDate", "HomeTeam", "AwayTeam")
REPORTED = ("Division", "FTHome", "FTAway", "FTResult", "status", "update_id", "received_at")


def current_results(updates: DataFrame) -> DataFrame:
    """One row per fixture (exact text of date and both teams): the fields of
    its latest message by ``received_at``, ties by larger ``update_id``, and
    ``messages``, the distinct message ids (redelivered copies count once).

    A single aggregate: Spark plans the distinct count as a partial aggregate
    on (fixture, id) and the latest message as a running struct maximum, both
    combined map-side, with one shuffle on the fixture.
    """
    latest = F.max(
        F.struct(
            F.col("received_at").alias("_at"),
            F.col("update_id").alias("_id"),
            *[F.col(c) for c in REPORTED],
        )
    )
    agg = updates.groupBy(*FIXTURE).agg(
        latest.alias("_m"), F.count_distinct("update_id").alias("messages")
    )
    return agg.select(*FIXTURE, *[F.col(f"_m.{c}").alias(c) for c in REPORTED], "messages")


CURRENT_MATCH_RESULTS_SQL = """
WITH u AS (SELECT DISTINCT * FROM match_updates),
ranked AS (SELECT *, row_number() OVER (PARTITION BY MatchDate, HomeTeam, AwayTeam
                                         ORDER BY received_at DESC, update_id DESC) AS rn FROM u),
n AS (SELECT MatchDate, HomeTeam, AwayTeam, count(DISTINCT update_id) AS messages FROM u GROUP BY ALL)
SELECT r.MatchDate, r.HomeTeam, r.AwayTeam, Division, FTHome, FTAway, FTResult, status, update_id, received_at, messages
FROM ranked r JOIN n USING (MatchDate, HomeTeam, AwayTeam) WHERE rn = 1
"""


def current_match_results(spark: SparkSession, tables: str) -> DataFrame:
    """The current result and status of every fixture in the feed."""
    return current_results(load_table(spark, tables, "match_updates"))


RESULTS_KNOWN_AT_SQL = """
WITH u AS (SELECT DISTINCT * FROM match_updates
           QUALIFY row_number() OVER (PARTITION BY MatchDate, HomeTeam, AwayTeam, received_at ORDER BY update_id DESC) = 1)
SELECT MatchDate, HomeTeam, AwayTeam, received_at AS known_from,
  lead(received_at) OVER (PARTITION BY MatchDate, HomeTeam, AwayTeam ORDER BY received_at) AS known_until,
  Division, FTHome, FTAway, FTResult, status, update_id FROM u
"""


def result_periods(updates: DataFrame) -> DataFrame:
    """Every reported result with the period in which it was the current one: from
    its message's arrival until that of the fixture's next message. Of messages that
    arrive together the one with the largest id counts."""
    values = ("Division", "FTHome", "FTAway", "FTResult", "status", "update_id")
    last = updates.groupBy(*FIXTURE, "received_at").agg(F.max_by(F.struct(*values), "update_id").alias("m"))
    following = F.lead("received_at").over(Window.partitionBy(*FIXTURE).orderBy("received_at"))
    return last.select(*FIXTURE, F.col("received_at").alias("known_from"), following.alias("known_until"), "m.*")


def results_known_at(spark: SparkSession, tables: str) -> DataFrame:
    """All results ever reported, each with its period."""
    return result_periods(load_table(spark, tables, "match_updates"))


APPLIED = ("final", "corrected")
REMOVED = ("void", "abandoned")


def _merged(rows: DataFrame, current: DataFrame) -> DataFrame:
    """Curated ``rows`` with the feed applied: results corrected for final and
    corrected fixtures, rows of void or abandoned fixtures removed, and a
    ``_changed`` flag on rows whose values change."""
    feed = current.where(F.col("status").isin(*APPLIED, *REMOVED)).select(
        F.col("MatchDate").alias("_u_date"),
        F.col("HomeTeam").alias("_u_home"),
        F.col("AwayTeam").alias("_u_away"),
        F.col("status").alias("_u_status"),
        F.col("FTHome").alias("_u_fthome"),
        F.col("FTAway").alias("_u_ftaway"),
        F.col("FTResult").alias("_u_ftresult"),
    )
    on = (
        (date_text("Date") == F.col("_u_date"))
        & (F.col("HomeTeam") == F.col("_u_home"))
        & (F.col("AwayTeam") == F.col("_u_away"))
    )
    joined = rows.join(feed, on, "left")
    apply = F.coalesce(F.col("_u_status").isin(*APPLIED), F.lit(False))
    remove = F.coalesce(F.col("_u_status").isin(*REMOVED), F.lit(False))
    new = {
        "FTHome": F.when(apply, F.col("_u_fthome")).otherwise(F.col("FTHome")),
        "FTAway": F.when(apply, F.col("_u_ftaway")).otherwise(F.col("FTAway")),
        "FTResult": F.when(apply, F.col("_u_ftresult")).otherwise(F.col("FTResult")),
    }
    differs = None
    for c, v in new.items():
        d = ~F.col(c).eqNullSafe(v)
        differs = d if differs is None else differs | d
    out = joined.withColumn("_changed", remove | differs).withColumn("_remove", remove)
    out = out.withColumns(new)
    return out.drop("_u_date", "_u_home", "_u_away", "_u_status", "_u_fthome", "_u_ftaway", "_u_ftresult")


def _empty_partition(spark: SparkSession, path: str, keys: dict[str, str | None]) -> None:
    """Overwrite one partition with no rows. Its folder's name comes from its files,
    as Spark writes some characters of a key in another form."""
    rows = spark.read.schema(curated_schema(spark, path)).parquet(path)
    for key, value in keys.items():
        rows = rows.where(F.col(key).eqNullSafe(F.lit(value)))
    folders = {unquote(r[0]).rpartition("/")[0] for r in rows.select("_metadata.file_path").distinct().collect()}
    for folder in folders:
        rows.drop(*keys).limit(0).write.mode("overwrite").parquet(folder)


# Changed fixtures that are sent to all tasks at once, some 30 MB.
FIXTURES_AT_ONCE = 200_000


def _changes(dataset: DataFrame, current: DataFrame) -> DataFrame:
    """The fixtures of ``current`` that change ``dataset``, once for each partition that
    they change, with the number of changed ``rows``."""
    merged = _merged(dataset, current).where("_changed")
    kept = {c: F.when(~F.col("_remove"), F.col(c)) for c in ("FTHome", "FTAway", "FTResult")}
    status = F.when(F.col("_remove"), F.lit(REMOVED[0])).otherwise(F.lit(APPLIED[0]))
    fields = merged.withColumns({"MatchDate": date_text("Date"), "status": status, **kept})
    return fields.groupBy(*PARTITION_COLUMNS, *FIXTURE, "status", *kept).agg(F.count("*").alias("rows"))


def _in_groups(partitions: list[tuple], most: int) -> list[list[tuple]]:
    """``partitions``, each with its number of fixtures at the end, in groups of at most
    ``most`` fixtures. A larger partition is a group of its own."""
    groups: list[list[tuple]] = []
    room = 0
    for partition in sorted(partitions, key=lambda p: p[-1]):
        if not groups or partition[-1] > room:
            groups.append([])
            room = most
        groups[-1].append(partition)
        room -= partition[-1]
    return groups


def _only(partitions: list[tuple]):
    """Condition for the rows of ``partitions``: plain filters on the partition columns,
    so that a scan opens no other folder."""
    return reduce(or_, [F.col("Country").eqNullSafe(F.lit(c)) & F.col("League").eqNullSafe(F.lit(n)) for c, n, *_ in partitions])


def upsert_results(
    spark: SparkSession, path: str, current: DataFrame, fixtures_at_once: int = FIXTURES_AT_ONCE
) -> list[tuple[str, str]]:
    """Merge current fixture results into the curated dataset at ``path``.

    Only partitions holding a row that changes are rewritten, by dynamic
    partition overwrite; other partitions' files are not touched. The changes
    are found from the narrow columns that the merge compares. They are few beside
    the dataset, so they are sent to its rows, group by group of partitions, and the
    whole rows stay in the tasks that read them. Spark replaces a group's files
    when all its rows are written. Rerunning with the same feed changes nothing.
    Returns the rewritten (Country, League) partitions.

    A dynamic overwrite only replaces partitions that receive rows. Where the
    feed removes every row of one, its folder is overwritten by itself.
    """
    dataset = read_curated(spark, path)
    keys = list(PARTITION_COLUMNS)
    changes = stored(_changes(dataset, current), "changed-fixtures")
    # Partitions are bounded by countries times leagues, so these summaries are small.
    removed = F.sum(F.when(F.col("status").isin(*REMOVED), F.col("rows")).otherwise(0))
    touched = [tuple(r) for r in changes.groupBy(*keys).agg(removed, F.count("*")).collect()]
    if not touched:
        return []
    sizes = {(country, league): n for country, league, n in dataset.where(_only(touched)).groupBy(*keys).count().collect()}
    for group in _in_groups(touched, fixtures_at_once):
        feed = changes.where(_only(group)).drop(*keys, "rows").distinct()
        if sum(p[-1] for p in group) <= fixtures_at_once:
            feed = F.broadcast(feed)
        (
            _merged(dataset.where(_only(group)), feed)
            .where(~F.col("_remove"))
            .select(*dataset.columns)
            .sortWithinPartitions(*keys, "Date")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*keys)
            .parquet(path)
        )
    for country, league, n, _ in touched:
        if n == sizes[country, league]:
            _empty_partition(spark, path, {"Country": country, "League": league})
    return [(country, league) for country, league, *_ in touched]


UPSERT_MATCH_UPDATES_SQL = f"""
WITH c AS ({CURATED_MATCHES_VIEW}),
u AS ({CURRENT_MATCH_RESULTS_SQL})
SELECT Country, League, Date, c.HomeTeam, c.AwayTeam, EloDiff,
  CASE WHEN u.status IN ('final', 'corrected') THEN u.FTResult ELSE c.FTResult END AS FTResult,
  CASE WHEN u.status IN ('final', 'corrected') THEN u.FTHome ELSE c.FTHome END AS FTHome,
  CASE WHEN u.status IN ('final', 'corrected') THEN u.FTAway ELSE c.FTAway END AS FTAway,
  ID, HomeElo, AwayElo
FROM c LEFT JOIN u ON strftime(c.Date, '%Y-%m-%d') = u.MatchDate AND c.HomeTeam = u.HomeTeam AND c.AwayTeam = u.AwayTeam
WHERE u.status IS NULL OR u.status NOT IN ('void', 'abandoned')
"""


def upsert_match_updates(spark: SparkSession, tables: str) -> DataFrame:
    """Store the curated dataset, merge the feed's current results into it
    (rewriting only changed partitions) and return the whole merged table."""
    path = store_curated(spark, tables, PEAK)
    current = stored(current_results(load_table(spark, tables, "match_updates")), "current-results")
    upsert_results(spark, path, current)
    return read_curated(spark, path).select(*ONE_LEAGUE_COLUMNS)
