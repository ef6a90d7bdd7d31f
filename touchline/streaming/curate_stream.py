"""Curate match records as they arrive and append them to the partitioned
curated dataset, exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from touchline.operators.curation import curate
from touchline.operators.ratings import PEAK
from touchline.sources.curated import PARTITION_COLUMNS, read_curated
from touchline.sources.tables import read_ratings, typed_matches, workspace
from touchline.streaming.sources import static_rating_tables, stream_table, table_glob


def start_curation_stream(
    spark: SparkSession,
    matches: DataFrame,
    ratings_raw: DataFrame,
    output_path: str,
    checkpoint: str,
    strategy: str = PEAK,
    available_now: bool = True,
) -> StreamingQuery:
    """Start curating the match-record stream ``matches`` against the fixed
    rating table and appending to the dataset at ``output_path``, partitioned
    by Country, then League.

    The rating lookup uses only joins with static interval tables (no window
    over the stream). The Parquet file sink records each batch's files in its
    metadata log, and readers of ``output_path`` see only committed batches,
    so a stop and restart with the same ``checkpoint`` neither loses nor
    repeats rows. ``available_now`` processes what has arrived, then stops.
    """
    curated = curate(
        matches, ratings_raw, strategy, lookup="intervals", interval_tables=static_rating_tables(ratings_raw)
    )
    writer = (
        curated.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .partitionBy(*PARTITION_COLUMNS)
        .outputMode("append")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(output_path)


def stream_curate_matches(spark: SparkSession, tables: str) -> DataFrame:
    """Stream the match table through curation into a fresh dataset, process
    everything available, and return the stored rows."""
    base = workspace(spark, "stream-curated")
    source = table_glob(tables, "matches")
    matches = typed_matches(stream_table(spark, source))
    query = start_curation_stream(
        spark, matches, read_ratings(spark, tables), f"{base}/data", f"{base}/checkpoint"
    )
    query.awaitTermination()
    return read_curated(spark, f"{base}/data")
