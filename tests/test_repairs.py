"""Jobs that meet bad settings, broken-off batches and unusual values."""

from __future__ import annotations

import os
import shutil

from pyspark.sql import functions as F
from touchline.operators.profile import distinct_with_null
from touchline.plans.feed import current_results
from touchline.plans.profiling import asof_home_rating
from touchline.sources.tables import  table_path
from touchline.streaming.feed_stream import compact_results, read_results, start_results_stream
from touchline.streaming.sources import stream_table

from conftest import rows_of


def test_results_stream_survives_a_broken_batch(spark, sf0001, scratch_dir):
    updates = spark.read.parquet(table_path(sf0001, "match_updates"))
    src, out, ck = (os.path.join(scratch_dir, x) for x in ("in", "results", "ck"))
    half = F.col("update_id") % 2 == 0

    def go(out, ck):
        stream = stream_table(spark, src, table_path(sf0001, "match_updates"))
        start_results_stream(spark, stream, out, ck).awaitTermination()

    updates.where(half).coalesce(1).write.parquet(src)
    go(out, ck)
    updates.where(~half).coalesce(1).write.mode("append").parquet(src)
    go(out, ck)
    # As if the last batch had stopped before its rows and its commit were
    # stored: the stream restarted from such a copy has to replay it.
    last = max(int(f) for f in os.listdir(os.path.join(ck, "commits")) if f.isdigit())
    lost = shutil.ignore_patterns(f"batch={last}")
    shutil.copytree(out, out + "-stopped", ignore=lost)
    shutil.copytree(ck, ck + "-stopped", ignore=lambda d, _: [str(last), f".{last}.crc"] if d.endswith("commits") else [])
    out, ck = out + "-stopped", ck + "-stopped"
    assert rows_of(read_results(spark, out)) != rows_of(current_results(updates))
    go(out, ck)
    want = rows_of(current_results(updates))
    assert rows_of(read_results(spark, out)) == want
    compact_results(spark, out, out + "-2")
    assert rows_of(read_results(spark, out + "-2")) == want


def test_an_empty_feed_gives_an_empty_table(spark, sf0001, scratch_dir):
    updates = spark.read.parquet(table_path(sf0001, "match_updates"))
    src, out, ck = (os.path.join(scratch_dir, x) for x in ("in", "results", "ck"))
    updates.limit(0).coalesce(1).write.parquet(src)
    start_results_stream(spark, stream_table(spark, src, table_path(sf0001, "match_updates")), out, ck).awaitTermination()
    assert read_results(spark, out).count() == 0


def test_distinct_count_of_no_rows(spark):
    assert spark.range(0).agg(distinct_with_null("id").alias("n")).first()["n"] == 0


def test_a_shared_key_gives_the_rating_of_its_own_club(spark, scratch_dir):
    # Both invented fixtures have the key 2020-01-05_A_B_C.
    matches = [("E0", "2020-01-05", "A", "B_C"), ("E0", "2020-01-05", "A_B", "C")]
    spark.createDataFrame(matches, "Division string, MatchDate string, HomeTeam string, AwayTeam string").write.parquet(f"{scratch_dir}/matches.parquet")
    ratings = [("2020-01-01", "A", "ENG", 1000.0), ("2020-01-01", "A_B", "ENG", 2000.0)]
    spark.createDataFrame(ratings, "date string, club string, country string, elo double").write.parquet(f"{scratch_dir}/ratings.parquet")
    assert [tuple(r)[1::2] for r in asof_home_rating(spark, scratch_dir).collect()] == [("A", 1000.0)]
