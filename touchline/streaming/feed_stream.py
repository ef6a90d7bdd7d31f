"""Consume the live results feed and keep a table of each fixture's current
result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from touchline.plans.feed import FIXTURE, REPORTED
from touchline.sources.tables import workspace
from touchline.streaming.sources import stream_table, table_glob

RESULT_COLUMNS = FIXTURE + REPORTED + ("messages",)


def running_results(updates: DataFrame) -> DataFrame:
    """Streaming state per fixture: redelivered messages dropped by id, then
    the latest message by arrival time (ties by larger id) and the message
    count. No watermark: a message months late still counts, and an older
    message never replaces a newer one because the maximum is kept."""
    latest = F.max(
        F.struct(
            F.col("received_at").alias("_at"),
            F.col("update_id").alias("_id"),
            *[F.col(c) for c in REPORTED],
        )
    )
    return (
        updates.dropDuplicates(["update_id"])
        .groupBy(*FIXTURE)
        .agg(latest.alias("_m"), F.count(F.lit(1)).alias("messages"))
        .select(*FIXTURE, *[F.col(f"_m.{c}").alias(c) for c in REPORTED], "messages")
    )


def start_results_stream(
    spark: SparkSession,
    updates: DataFrame,
    table_path: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start keeping the results table at ``table_path`` current from the
    ``updates`` stream. Progress and per-fixture state are in ``checkpoint``.

    Each batch writes the current rows of its changed fixtures to a folder of
    its own id and touches nothing else. A batch that broke off at any point is
    replayed with the same id and replaces only itself, so a stop and restart
    neither loses nor double-counts messages."""
    state = running_results(updates)

    def store(batch: DataFrame, batch_id: int) -> None:
        # The first batch is stored even if empty, so that the table exists.
        batch.write.mode("overwrite").parquet(f"{table_path}/batch={batch_id}")

    writer = (
        state.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(store)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_results(spark: SparkSession, table_path: str) -> DataFrame:
    """The results table, one row per fixture: that of its latest batch."""
    rows = spark.read.parquet(table_path)
    latest = F.max(F.struct("batch", *[F.col(c) for c in RESULT_COLUMNS if c not in FIXTURE])).alias("_m")
    return rows.groupBy(*FIXTURE).agg(latest).select(*FIXTURE, *[F.col(f"_m.{c}") for c in RESULT_COLUMNS if c not in FIXTURE])


def compact_results(spark: SparkSession, table_path: str, new_path: str) -> None:
    """Store the current rows alone in a new table, as its batch -1, to which a
    stopped stream can go on writing."""
    read_results(spark, table_path).write.parquet(f"{new_path}/batch=-1")


def stream_match_updates(spark: SparkSession, tables: str) -> DataFrame:
    """Stream the results feed into a fresh results table, process everything
    available, and return the table."""
    base = workspace(spark, "stream-results")
    updates = stream_table(spark, table_glob(tables, "match_updates"))
    query = start_results_stream(spark, updates, f"{base}/results", f"{base}/checkpoint")
    query.awaitTermination()
    return read_results(spark, f"{base}/results")
