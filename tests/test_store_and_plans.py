"""Stored datasets round-trip exactly, overwrite replaces everything, reads
prune partitions and push filters down, and plans stay on the JVM."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from touchline.operators.curation import curate
from touchline.operators.ratings import join_club_country, standard_ratings
from touchline.plans.curation import run_curation
from touchline.plans.feed import current_results, upsert_results
from touchline.sources.curated import read_curated, read_partition, write_curated
from touchline.sources.tables import read_matches, read_ratings, table_path

from conftest import rows_of


def _plan(df) -> str:
    """The physical plan as ``explain`` prints it."""
    import contextlib
    import io

    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="extended")
    return out.getvalue()


def test_round_trip_and_key_types(spark, scratch_dir):
    df = spark.createDataFrame(
        [("ENG", "01", 1.0), ("ENG", "", 2.0), ("ESP", None, 3.0), ("ESP", "a/b", 4.0)],
        "Country string, League string, x double",
    )
    path = os.path.join(scratch_dir, "store")
    write_curated(df, path)
    back = read_curated(spark, path)
    assert back.columns == ["Country", "League", "x"]
    assert {f.name: f.dataType.simpleString() for f in back.schema.fields}["League"] == "string"
    got = {(r.League, r.x) for r in back.collect()}
    # "01" stays text; an empty key comes back null, like a null key.
    assert got == {("01", 1.0), (None, 2.0), (None, 3.0), ("a/b", 4.0)}


def test_overwrite_replaces_old_partitions(spark, scratch_dir):
    path = os.path.join(scratch_dir, "store")
    write_curated(spark.createDataFrame([("ENG", "E1", 1.0)], "Country string, League string, x double"), path)
    write_curated(spark.createDataFrame([("ESP", "SP1", 2.0)], "Country string, League string, x double"), path)
    assert [(r.Country, r.League) for r in read_curated(spark, path).collect()] == [("ESP", "SP1")]


def test_curated_round_trip_and_pruning(spark, sf0001, scratch_dir):
    out = os.path.join(scratch_dir, "curated")
    stored = run_curation(spark, table_path(sf0001, "matches"), table_path(sf0001, "ratings"), out)
    computed = curate(read_matches(spark, sf0001), read_ratings(spark, sf0001))
    assert stored.columns == computed.columns
    assert rows_of(stored) == rows_of(computed)
    one = read_partition(spark, out, "ENG", "E1").where(F.col("Date") >= "2010-01-01")
    plan = _plan(one)
    assert "PartitionFilters: [isnotnull(Country" in plan and "ENG" in plan
    assert "PushedFilters: [IsNotNull(Date), GreaterThanOrEqual(Date" in plan


def test_scan_reads_only_needed_columns(spark, sf0001):
    m = read_matches(spark, sf0001).select("HomeTeam", "FTResult").where(F.col("FTResult") == "H")
    plan = _plan(m)
    assert "ReadSchema: struct<HomeTeam:string,FTResult:string>" in plan
    assert "PushedFilters: [IsNotNull(FTResult), EqualTo(FTResult,H)]" in plan


def test_no_python_in_curation_plan(spark, sf0001):
    plan = _plan(curate(read_matches(spark, sf0001), read_ratings(spark, sf0001)))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert python_node not in plan
    # Every window is partitioned by club.
    assert "Window [" in plan and "SinglePartition" not in plan


def test_matches_are_not_shuffled_for_their_clubs_countries(spark, sf0001):
    matches, ratings = read_matches(spark, sf0001), standard_ratings(read_ratings(spark, sf0001))
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "1k")
    try:
        joined = join_club_country(matches, ratings)
        plan = _plan(joined).split("== Physical Plan ==")[1]
    finally:
        spark.conf.set(limit, before)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan and "HomeTeam" not in "".join(x for x in plan.split("\n") if "Exchange" in x)


def test_upsert_rewrites_only_changed_partitions_and_is_idempotent(spark, sf0001, scratch_dir):
    out = os.path.join(scratch_dir, "curated")
    run_curation(spark, table_path(sf0001, "matches"), table_path(sf0001, "ratings"), out)
    before = {}
    for root, _, files in os.walk(out):
        for f in files:
            if f.endswith(".parquet"):
                before[os.path.join(root, f)] = os.stat(os.path.join(root, f)).st_mtime_ns
    current = current_results(spark.read.parquet(table_path(sf0001, "match_updates")))
    touched = upsert_results(spark, out, current)
    assert touched
    after_first = rows_of(read_curated(spark, out))
    touched_dirs = {f"Country={c}/League={l}" for c, l in touched}
    for path, mtime in before.items():
        if not any(d in path for d in touched_dirs):
            assert os.path.exists(path) and os.stat(path).st_mtime_ns == mtime
    assert upsert_results(spark, out, current) == []
    assert rows_of(read_curated(spark, out)) == after_first


def test_ingest_accepted_plus_quarantined_is_everything(spark, odd):
    from touchline.plans.feed import ingest_match_records, ingest_rating_records

    raw = read_matches(spark, odd)
    accepted, quarantined = ingest_match_records(raw)
    assert accepted.count() + quarantined.count() == raw.count()
    reasons = {r.reason for r in quarantined.select("reason").distinct().collect()}
    assert reasons <= {"bad_date", "negative_score", "bad_result"} and reasons
    # Accepted rows keep every other input column.
    assert "HTResult" in accepted.columns and "reason" not in accepted.columns
    r = read_ratings(spark, odd)
    ok, bad = ingest_rating_records(r)
    assert ok.count() + bad.count() == r.count()


def test_csv_inputs_read_by_name(spark, sf0001, scratch_dir):
    from touchline.sources.tables import csv_writer, read_matches_csv, read_ratings_csv

    m = read_matches(spark, sf0001)
    r = read_ratings(spark, sf0001)
    # Columns written in another order, plus one the jobs do not know.
    shuffled = m.select(*reversed(m.columns)).withColumn("Referee", F.lit("x"))
    mp, rp = os.path.join(scratch_dir, "m.csv"), os.path.join(scratch_dir, "r.csv")
    csv_writer(shuffled).csv(mp)
    csv_writer(r).csv(rp)
    back = read_matches_csv(spark, mp)
    assert back.columns[: len(m.columns)] == m.columns and back.columns[-1] == "Referee"
    assert rows_of(back.select(*m.columns)) == rows_of(m)
    assert rows_of(read_ratings_csv(spark, rp)) == rows_of(r)
    out = os.path.join(scratch_dir, "curated")
    stored = run_curation(spark, mp, rp, out, fmt="csv")
    assert rows_of(stored.drop("Referee")) == rows_of(curate(m, r))


def test_curation_with_no_rows_reads_back_empty(spark, sf0001, scratch_dir):
    m = read_matches(spark, sf0001).where(F.lit(False))
    mp = os.path.join(scratch_dir, "m")
    m.write.parquet(mp)
    out = os.path.join(scratch_dir, "curated")
    stored = run_curation(spark, mp, table_path(sf0001, "ratings"), out)
    assert stored.count() == 0 and stored.columns[:3] == ["Country", "League", "Date"]


def test_upsert_that_empties_a_partition_leaves_no_stale_rows(spark, scratch_dir):
    import datetime as dt

    rows = [
        ("ENG", "E1", dt.date(2020, 1, 1), "A", "B", 1.0, "H", 1, 0),
        ("ENG", "E1", dt.date(2020, 1, 2), "C", "D", 2.0, "D", 0, 0),
        ("ESP", "SP1", dt.date(2020, 1, 3), "E", "F", 3.0, "A", 0, 1),
    ]
    df = spark.createDataFrame(
        rows,
        "Country string, League string, Date date, HomeTeam string, AwayTeam string, EloDiff double, "
        "FTResult string, FTHome int, FTAway int",
    )
    path = os.path.join(scratch_dir, "store")
    write_curated(df, path)
    feed_rows = [("2020-01-03", "E", "F", "SP1", None, None, None, "void", 7, dt.datetime(2020, 2, 1), 1)]
    current = spark.createDataFrame(
        feed_rows,
        "MatchDate string, HomeTeam string, AwayTeam string, Division string, FTHome int, FTAway int, "
        "FTResult string, status string, update_id bigint, received_at timestamp, messages bigint",
    )
    assert upsert_results(spark, path, current) == [("ESP", "SP1")]
    assert sorted(r.HomeTeam for r in read_curated(spark, path).collect()) == ["A", "C"]
    assert upsert_results(spark, path, current) == []
