"""Keep the per-country, per-league summary current while match records
arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from touchline.operators.curation import curate
from touchline.operators.ratings import PEAK
from touchline.sources.tables import read_ratings, typed_matches, workspace
from touchline.streaming.sources import static_rating_tables, stream_table, table_glob

SUMMARY_COLUMNS = ("Country", "League", "matches", "mean_elo_diff", "home_win_share")


def running_summary(curated: DataFrame) -> DataFrame:
    """Streaming aggregate per (Country, League): counts and sums kept in the
    state store, from which the mean gap and home-win share follow. Late
    records for old dates count like any other; nothing expires."""
    return curated.groupBy("Country", "League").agg(
        F.count(F.lit(1)).alias("matches"),
        F.avg("EloDiff").alias("mean_elo_diff"),
        F.count_if(F.col("FTResult") == "H").alias("_home_wins"),
        F.count("FTResult").alias("_results"),
    )


def _finish(df: DataFrame) -> DataFrame:
    share = F.col("_home_wins") / F.nullif(F.col("_results"), F.lit(0))
    return df.select("Country", "League", "matches", "mean_elo_diff", share.alias("home_win_share"))


def start_summary_stream(
    spark: SparkSession,
    matches: DataFrame,
    ratings_raw: DataFrame,
    output_path: str,
    checkpoint: str,
    strategy: str = PEAK,
    available_now: bool = True,
) -> StreamingQuery:
    """Start maintaining the league summary of the match-record stream.

    The running counts live in the checkpointed state store, so a restart
    resumes from the last committed batch without double counting. Each
    batch receives the whole (small, one row per league) summary and
    replaces the stored table with it, which makes a replayed batch harmless.
    """
    summary = running_summary(curate(
        matches, ratings_raw, strategy, lookup="intervals", interval_tables=static_rating_tables(ratings_raw)
    ))

    def publish(batch: DataFrame, batch_id: int) -> None:
        _finish(batch).write.mode("overwrite").parquet(output_path)

    writer = (
        summary.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(publish)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def stream_league_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Stream the match table through curation into the running league
    summary, process everything available, and return the stored summary."""
    base = workspace(spark, "stream-summary")
    matches = typed_matches(stream_table(spark, table_glob(tables, "matches")))
    query = start_summary_stream(
        spark, matches, read_ratings(spark, tables), f"{base}/summary", f"{base}/checkpoint"
    )
    query.awaitTermination()
    return spark.read.parquet(f"{base}/summary").select(*SUMMARY_COLUMNS)
