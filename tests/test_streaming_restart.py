"""Streams stopped part-way and restarted from their checkpoint neither lose
nor repeat records, and late messages never overwrite newer ones."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from touchline.operators.curation import curate
from touchline.plans.curation import summarize_leagues
from touchline.plans.feed import current_results
from touchline.sources.curated import read_curated
from touchline.sources.tables import read_ratings, table_path, typed_matches
from touchline.streaming.curate_stream import start_curation_stream
from touchline.streaming.feed_stream import read_results, start_results_stream
from touchline.streaming.sources import stream_table
from touchline.streaming.summary_stream import SUMMARY_COLUMNS, start_summary_stream

from conftest import rows_of


def _split_into_files(df, folder, parts):
    """Write ``df`` as ``parts`` separate file drops, one sub-step at a time,
    so a stream sees them as arrivals in order."""
    with_bucket = df.withColumn("_b", F.pmod(F.xxhash64(*df.columns), F.lit(parts)))
    for b in range(parts):
        with_bucket.where(F.col("_b") == b).drop("_b").coalesce(1).write.mode("append").parquet(folder)


def test_curation_stream_restart(spark, sf0001, scratch_dir):
    raw = spark.read.parquet(table_path(sf0001, "matches"))
    second = os.path.join(scratch_dir, "in")
    _split_into_files(raw.where(F.col("FTHome") % 2 == 0), second, 2)
    ratings = read_ratings(spark, sf0001)
    out, ck = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ck")
    stream = typed_matches(stream_table(spark, second, table_path(sf0001, "matches"), files_per_batch=1))
    start_curation_stream(spark, stream, ratings, out, ck).awaitTermination()
    # More records arrive (including repeated rows); the restarted stream picks up only those.
    _split_into_files(raw.where(~(F.col("FTHome") % 2 == 0) | F.col("FTHome").isNull()), second, 2)
    stream = typed_matches(stream_table(spark, second, table_path(sf0001, "matches"), files_per_batch=1))
    start_curation_stream(spark, stream, ratings, out, ck).awaitTermination()
    # A third run with nothing new adds nothing.
    stream = typed_matches(stream_table(spark, second, table_path(sf0001, "matches"), files_per_batch=1))
    start_curation_stream(spark, stream, ratings, out, ck).awaitTermination()
    batch = curate(typed_matches(raw), ratings)
    assert rows_of(read_curated(spark, out)) == rows_of(batch)


def test_summary_stream_restart(spark, sf0001, scratch_dir):
    raw = spark.read.parquet(table_path(sf0001, "matches"))
    src = os.path.join(scratch_dir, "in")
    ratings = read_ratings(spark, sf0001)
    out, ck = os.path.join(scratch_dir, "summary"), os.path.join(scratch_dir, "ck")
    _split_into_files(raw.where(F.col("Division") < "F"), src, 2)
    start_summary_stream(spark, typed_matches(stream_table(spark, src, table_path(sf0001, "matches"))), ratings, out, ck).awaitTermination()
    _split_into_files(raw.where(~(F.col("Division") < "F") | F.col("Division").isNull()), src, 2)
    start_summary_stream(spark, typed_matches(stream_table(spark, src, table_path(sf0001, "matches"))), ratings, out, ck).awaitTermination()
    want = summarize_leagues(curate(typed_matches(raw), ratings)).select(*SUMMARY_COLUMNS)
    assert rows_of(spark.read.parquet(out).select(*SUMMARY_COLUMNS)) == rows_of(want)


def test_results_stream_restart_and_late_messages(spark, sf0001, scratch_dir):
    updates = spark.read.parquet(table_path(sf0001, "match_updates"))
    src = os.path.join(scratch_dir, "in")
    out, ck = os.path.join(scratch_dir, "results"), os.path.join(scratch_dir, "ck")
    # Newer messages first, then the older ones arrive late, with redeliveries.
    cut = updates.approxQuantile("update_id", [0.5], 0.0)[0]
    _split_into_files(updates.where(F.col("update_id") >= cut), src, 2)
    start_results_stream(spark, stream_table(spark, src, table_path(sf0001, "match_updates")), out, ck).awaitTermination()
    _split_into_files(updates.where(F.col("update_id") < cut).unionByName(updates.limit(5)), src, 2)
    start_results_stream(spark, stream_table(spark, src, table_path(sf0001, "match_updates")), out, ck).awaitTermination()
    assert rows_of(read_results(spark, out)) == rows_of(current_results(updates))
