"""Table profiling operators: null counts, distinct counts, duplicates and
global ordering. Each is one scan with partial (map-side) aggregation, so no
group is ever collected into one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.sources.tables import checkpoint_root, stored


def null_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row: for each column, the number of rows where it is null.

    NaN is a value, not a null, and empty text is not null.
    """
    cols = list(columns) if columns is not None else df.columns
    return df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])


def distinct_with_null(c: str):
    """Exact distinct count of a column where null, when present, is one value."""
    return F.count_distinct(F.col(c)) + F.coalesce(F.max(F.col(c).isNull()).cast("long"), F.lit(0))


def sides(df: DataFrame, home: str = "HomeTeam", away: str = "AwayTeam") -> DataFrame:
    """One row per team appearance: ``team`` and ``side`` (home or away).
    ``inline`` keeps nulls, so a null team stays a row."""
    pair = F.array(
        F.struct(F.col(home).alias("team"), F.lit("home").alias("side")),
        F.struct(F.col(away).alias("team"), F.lit("away").alias("side")),
    )
    return df.select(F.inline(pair))


def duplicate_groups(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Groups of ``keys`` holding more than one row, with ``rows`` and
    ``distinct_rows`` (distinct full rows, nulls equal to nulls and NaN to NaN).

    Repeated keys are found by their hashes, and only rows with such a hash are
    compared at full width. Of these, first all columns are grouped (one partial
    aggregate that also collapses exact copies on the map side), then the copies
    per key are summed, so a key with very many rows never meets in one buffer.
    """
    key = F.xxhash64(*keys)
    # Stored, so that Spark knows its size before it plans the join.
    repeated = stored(df.groupBy(key.alias("_key")).count().where("count > 1").select("_key"), "repeated-keys")
    copies = df.join(repeated, key == F.col("_key"), "left_semi").groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return (
        copies.groupBy(*keys)
        .agg(F.sum("_copies").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
        .where(F.col("rows") > 1)
    )


def global_position(df: DataFrame, order: Sequence, name: str = "position") -> DataFrame:
    """Add the 1-based position of each row under a global sort.

    The sort is a range-partitioned ``orderBy``; the sorted rows are
    checkpointed so the partition layout is fixed, then each partition's
    offset is the running total of the sizes of the partitions before it.
    The offsets table has one row per partition, so its window and broadcast
    are bounded by the partition count, never by the data, unlike a
    ``row_number`` window without a partition key, which would sort all rows
    in one task.
    """
    checkpoint_root(df.sparkSession)
    sorted_rows = (
        df.orderBy(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    sizes = sorted_rows.groupBy("_pid").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first")
    )
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_pid", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    placed = sorted_rows.join(F.broadcast(offsets), "_pid")
    position = (F.col("_offset") + F.col("_mid") - F.col("_first") + 1).cast("long")
    return placed.select(position.alias(name), *df.columns)
