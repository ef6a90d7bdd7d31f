"""Queries whose results are estimates or learned: their stated error bounds
and laws, checked against exact computations."""

from __future__ import annotations

import bisect
import os

import pytest
from pyspark.sql import functions as F

from touchline.plans import curation, profiling, runs
from touchline.sources.tables import table_path

from conftest import duck


def test_approx_distinct_counts_within_five_percent(spark, sf001):
    got = dict(profiling.approx_distinct_counts(spark, sf001).collect())
    con = duck(sf001)
    exact = {
        "clubs": con.sql("SELECT count(DISTINCT club) FROM ratings").fetchall()[0][0],
        "countries": con.sql("SELECT count(DISTINCT country) FROM ratings").fetchall()[0][0],
        "leagues": con.sql("SELECT count(DISTINCT Division) FROM matches").fetchall()[0][0],
        "teams": con.sql(
            "SELECT count(*) FROM (SELECT HomeTeam t FROM matches UNION SELECT AwayTeam FROM matches) WHERE t IS NOT NULL"
        ).fetchall()[0][0],
    }
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.05 * v, (k, got[k], v)


def test_approx_team_counts_by_league_within_five_percent(spark, sf001):
    got = dict(profiling.approx_team_counts_by_league(spark, sf001).collect())
    exact = dict(
        duck(sf001)
        .sql(
            "SELECT Division, count(DISTINCT t) FROM (SELECT Division, HomeTeam t FROM matches "
            "UNION ALL SELECT Division, AwayTeam FROM matches) WHERE Division IS NOT NULL GROUP BY Division"
        )
        .fetchall()
    )
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.05 * v, (k, got[k], v)


def _rank_ok(values, got, q):
    """The rank of ``got`` among sorted ``values`` is within 1% of the count
    (at least one row) of the exact rank of quantile ``q``."""
    values = sorted(values)
    n = len(values)
    tol = max(1, int(0.01 * n))
    target = q * (n - 1)
    lo, hi = bisect.bisect_left(values, got), bisect.bisect_right(values, got) - 1
    return lo - tol <= target <= hi + tol


def test_approx_elo_diff_quantiles_rank_error(spark, sf001):
    got = profiling.approx_elo_diff_quantiles(spark, sf001).collect()
    groups = {}
    for r in curation.curated_rows(spark, sf001).select("Country", "League", "EloDiff").collect():
        groups.setdefault((r.Country, r.League), []).append(r.EloDiff)
    assert len(got) == len(groups)
    for r in got:
        vals = groups[(r.Country, r.League)]
        assert r.rows == len(vals)
        for q, v in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            assert _rank_ok(vals, v, q), (r.Country, r.League, q)


def test_approx_median_run_times_rank_error(spark, sf001):
    got = runs.approx_median_run_times(spark, sf001).collect()
    log = spark.read.parquet(table_path(sf001, "run_log")).where(F.col("model_type").isNotNull()).collect()
    assert got
    for r in got:
        mine = [x for x in log if x.model_type == r.model_type]
        assert r.runs == len(mine)
        assert _rank_ok([x.training_time for x in mine], r.median_training_time, 0.5)
        assert _rank_ok([x.total_time for x in mine], r.median_total_time, 0.5)


def test_storage_footprint_matches_file_listing(spark, sf0001):
    rows = {r.dataset: r for r in curation.storage_footprint(spark, sf0001).collect()}
    raw = os.path.getsize(table_path(sf0001, "matches"))
    assert rows["raw"].files == 1 and rows["raw"].bytes == raw
    assert rows["curated"].files > 1 and rows["curated"].bytes > 0
    want = int(100 - 100 * rows["curated"].bytes / raw + 0.5) if raw else None
    assert rows["curated"].saving_percent == rows["raw"].saving_percent
    assert abs(rows["raw"].saving_percent - want) <= 1
