"""Curation jobs: raw records to the stored, partitioned curated dataset, and
the reads of that dataset.

Each ``*(spark, tables)`` function takes the folder holding the input tables
and returns a DataFrame; the ones that store data write into a fresh folder
under the session's shared checkpoint folder (see ``sources.tables.workspace``)
and return what they stored, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators.curation import curate
from touchline.operators.ratings import LATEST, PEAK
from touchline.plans._sql import curated_sql
from touchline.sources.curated import (
    partition_inventory as inventory_of,
    read_curated,
    read_partition,
    storage_footprint as footprint_of,
    write_curated,
)
from touchline.sources.tables import (
    read_matches,
    read_matches_csv,
    read_ratings,
    read_ratings_csv,
    table_path,
    typed_matches,
    workspace,
)


def curated_rows(spark: SparkSession, tables: str, strategy: str = PEAK, **kw) -> DataFrame:
    """Curated rows of the tables under ``tables``, not stored."""
    return curate(read_matches(spark, tables), read_ratings(spark, tables), strategy, **kw)


def run_curation(
    spark: SparkSession,
    matches_path: str,
    ratings_path: str,
    output_path: str,
    strategy: str = PEAK,
    fmt: str = "parquet",
) -> DataFrame:
    """The curation job: read raw match records and rating snapshots
    (``fmt`` ``"parquet"`` or ``"csv"`` with a header), curate them with
    ``strategy``, replace the dataset at ``output_path`` (partitioned by
    Country, then League) and return it, read back."""
    if fmt == "csv":
        matches = read_matches_csv(spark, matches_path)
        ratings = read_ratings_csv(spark, ratings_path)
    else:
        matches = typed_matches(spark.read.parquet(matches_path))
        ratings = spark.read.parquet(ratings_path)
    curated = curate(matches, ratings, strategy)
    write_curated(curated, output_path)
    return read_curated(spark, output_path, schema=curated.schema)


def store_and_reload(spark: SparkSession, tables: str, strategy: str = PEAK) -> tuple[str, DataFrame]:
    """Curate the tables under ``tables`` into a fresh folder; return its path
    and the stored rows, read back."""
    out = workspace(spark, f"curated-{strategy}")
    stored = run_curation(spark, table_path(tables, "matches"), table_path(tables, "ratings"), out, strategy)
    return out, stored


def store_curated(spark: SparkSession, tables: str, strategy: str = PEAK) -> str:
    """Curate the tables under ``tables`` into a fresh folder; return its path."""
    return store_and_reload(spark, tables, strategy)[0]


# Curated rows, the plain way: correlated maxima instead of the windowed lookup.
CURATE_MATCHES_SQL = curated_sql("peak")
CURATE_MATCHES_LATEST_SQL = curated_sql("latest")


def curate_matches(spark: SparkSession, tables: str) -> DataFrame:
    """Curate with the highest-rating-so-far backfill, store, return stored rows."""
    return store_and_reload(spark, tables, PEAK)[1]


def curate_matches_latest(spark: SparkSession, tables: str) -> DataFrame:
    """Curate with the most-recent-snapshot backfill, store, return stored rows."""
    return store_and_reload(spark, tables, LATEST)[1]


RELOAD_CURATED_MATCHES_SQL = CURATE_MATCHES_SQL


def reload_curated_matches(spark: SparkSession, tables: str) -> DataFrame:
    """Write the curated dataset, then read it back with partition keys as
    text and the curated column order restored."""
    return store_and_reload(spark, tables, PEAK)[1]


READ_ONE_LEAGUE_SQL = f"""
SELECT Country, League, Date, HomeTeam, AwayTeam, EloDiff, FTResult, FTHome, FTAway, ID, HomeElo, AwayElo
FROM ({CURATE_MATCHES_SQL}) c WHERE Country = 'ENG' AND League = 'E1'
"""

ONE_LEAGUE_COLUMNS = (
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
    "HomeElo",
    "AwayElo",
)


def read_one_league(
    spark: SparkSession, tables: str, country: str = "ENG", league: str = "E1"
) -> DataFrame:
    """Load one competition from the stored dataset, scanning only its folder."""
    path = store_curated(spark, tables, PEAK)
    return read_partition(spark, path, country, league).select(*ONE_LEAGUE_COLUMNS)


PARTITION_INVENTORY_SQL = f"""
WITH p AS (SELECT DISTINCT nullif(Country, '') AS Country, nullif(League, '') AS League FROM ({CURATE_MATCHES_SQL}) c)
SELECT Country,
  CASE WHEN bool_or(League IS NULL)
       THEN list_concat([NULL::VARCHAR], list_sort(list(League) FILTER (WHERE League IS NOT NULL)))
       ELSE list_sort(list(League) FILTER (WHERE League IS NOT NULL)) END AS leagues,
  CAST(count(*) AS INTEGER) AS league_count
FROM p GROUP BY Country
"""


def partition_inventory(spark: SparkSession, tables: str) -> DataFrame:
    """Leagues stored under each country of the written dataset."""
    path = store_curated(spark, tables, PEAK)
    return inventory_of(read_curated(spark, path))


def storage_footprint(spark: SparkSession, tables: str) -> DataFrame:
    """Bytes and files of the raw match table and the stored curated dataset,
    and the storage saving in percent."""
    path = store_curated(spark, tables, PEAK)
    return footprint_of(spark, {"raw": table_path(tables, "matches"), "curated": path})


LEAGUE_SUMMARY_SQL = f"""
SELECT Country, League, count(*) AS matches, avg(EloDiff) AS mean_elo_diff,
  count(*) FILTER (WHERE FTResult = 'H') / nullif(count(FTResult), 0) AS home_win_share
FROM ({CURATE_MATCHES_SQL}) c GROUP BY Country, League
"""


def summarize_leagues(curated: DataFrame) -> DataFrame:
    """Per (Country, League): curated rows, mean rating gap and home-win share
    among rows with a result. One partial aggregate; the groups are bounded
    by the number of leagues."""
    return curated.groupBy("Country", "League").agg(
        F.count(F.lit(1)).alias("matches"),
        F.avg("EloDiff").alias("mean_elo_diff"),
        (F.count_if(F.col("FTResult") == "H") / F.nullif(F.count("FTResult"), F.lit(0))).alias(
            "home_win_share"
        ),
    )


def league_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Usable curated matches, mean rating gap and home-win share per country
    and league."""
    return summarize_leagues(curated_rows(spark, tables, PEAK))


def main(argv: list[str] | None = None) -> None:
    """Command line: ``python -m touchline.plans.curation MATCHES RATINGS OUTPUT
    [--strategy peak|latest] [--format parquet|csv]`` (also under spark-submit)."""
    import argparse

    parser = argparse.ArgumentParser(description="Curate match records into a partitioned dataset.")
    parser.add_argument("matches")
    parser.add_argument("ratings")
    parser.add_argument("output")
    parser.add_argument("--strategy", choices=[PEAK, LATEST], default=PEAK)
    parser.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("touchline-curation").getOrCreate()
    run_curation(spark, args.matches, args.ratings, args.output, args.strategy, args.format)


if __name__ == "__main__":
    main()
