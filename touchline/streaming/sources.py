"""Streaming reads of stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline.operators.intervals import rating_intervals
from touchline.operators.ratings import standard_ratings


def table_glob(folder: str, name: str) -> str:
    """A glob naming table ``name`` under ``folder`` whether it is stored as one
    file or as a folder of part files. A file-stream source needs a folder or
    a glob; the bracket makes this a glob that matches only the table."""
    return f"{folder.rstrip('/')}/{name}.parque[t]"


def stream_table(
    spark: SparkSession, path: str, schema_path: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Parquet files under ``path`` (a folder or glob) as a stream, oldest
    files first. The schema is taken from ``schema_path`` (a batch read of
    the footers) or given by the files at ``path``; streams do not infer."""
    schema = spark.read.parquet(schema_path or path).schema
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def static_rating_tables(ratings_raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rating interval tables of a fixed rating table, persisted for the
    life of a stream (recomputed from the table if an executor is lost)."""
    by_month, open_ended = rating_intervals(standard_ratings(ratings_raw))
    return by_month.persist(), open_ended.persist()
