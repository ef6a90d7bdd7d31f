"""Club ratings, forecasts, tests on unseen seasons and logs that grow, against plain
versions and the laws they keep. All matches and runs here are made up."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict

import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType
from touchline.operators.curation import curate
from touchline.operators.strength import rate_clubs, rate_in_order
from touchline.plans import feed
from touchline.plans.feed import RESULTS_KNOWN_AT_SQL, current_results, result_periods, results_known_at, upsert_results
from touchline.plans.runs import EXTEND_RUN_LOG_SQL, add_earlier_log, add_runs, by_factor, extend_run_log, read_lasting_log
from touchline.sources.curated import read_curated, write_curated
from touchline.sources.tables import MATCHES_SCHEMA, load_table, read_matches, read_ratings, stored

from conftest import assert_same_rows, rows_of

SQL = {
    "results_known_at": (results_known_at, RESULTS_KNOWN_AT_SQL),
    "extend_run_log": (extend_run_log, EXTEND_RUN_LOG_SQL),
}


@pytest.mark.parametrize("name", SQL)
def test_equals_plain_sql(spark, sf001, odd, name):
    query, sql = SQL[name]
    assert_same_rows(query(spark, sf001), sql, sf001)
    assert_same_rows(query(spark, odd), sql, odd)


# ------------------------------------------------------------------- ratings


def _fixtures():
    """Three leagues, of which two share a club, over two years."""
    pick, day = random.Random(2), dt.date(2019, 11, 20)
    clubs = {"A": ["a1", "a2", "a3", "shared"], "B": ["b1", "b2", "shared"], "C": ["c1", "c2", "c3"]}
    for i in range(200):
        league = pick.choice("ABC")
        home, away = pick.sample(clubs[league], 2)
        yield league, day + dt.timedelta(days=i * 4), home, away, pick.randrange(4), pick.randrange(4)


@pytest.mark.parametrize("group_fixtures", [10**6, 100, 0])
def test_ratings_equal_a_plain_loop(spark, group_fixtures):
    months = defaultdict(list)
    for _, day, *game in _fixtures():
        months[day.replace(day=1)].append(game)
    if group_fixtures < 10**6:  # joins take a while per month
        months = dict(sorted(months.items())[:8])
    elo, want = defaultdict(lambda: 1500.0), {}
    for month, games in sorted(months.items()):
        changes, n = defaultdict(float), defaultdict(int)
        for home, away, h, a in games:
            change = 20 * ((h > a) + 0.5 * (h == a) - 1 / (1 + 10 ** ((elo[away] - elo[home]) / 400)))
            for club, c in ((home, change), (away, -change)):
                changes[club] += c
                n[club] += 1
        assert sum(changes.values()) == pytest.approx(0, abs=1e-9)
        for club, c in changes.items():
            elo[club] += c
            want[club, (month + dt.timedelta(days=31)).replace(day=1)] = (pytest.approx(elo[club], abs=1e-6), n[club])
    fixtures = [f for f in _fixtures() if f[1].replace(day=1) in months]
    schema = "Division string, Date date, HomeTeam string, AwayTeam string, FTHome int, FTAway int"
    rated = rate_clubs(spark.createDataFrame(fixtures, schema), group_fixtures=group_fixtures).collect()
    assert {(r["club"], r["date"]): (r["elo"], r["matches"]) for r in rated} == want and len(rated) == len(want)


def test_ratings_are_given_before_later_fixtures_are_read():
    read = []

    def batches():
        for month in (1, 1, 2, 3):
            read.append(month)
            yield pd.DataFrame({"group": "L", "holds_from": dt.date(2020, month, 1), "HomeTeam": ["a"], "AwayTeam": ["b"], "score": [1.0]})

    months = rate_in_order(1500.0, 20.0)(batches())
    first = next(months)
    assert read == [1, 1, 2]
    assert [*first["club"]] == ["a", "b"] and [*first["elo"]] == [1520.0, 1480.0] and [*first["matches"]] == [2, 2]
    assert [len(m) for m in months] == [2, 2]


def test_no_fixtures_give_no_ratings(spark):
    schema = "Division string, Date date, HomeTeam string, AwayTeam string, FTHome int, FTAway int"
    assert rate_clubs(spark.createDataFrame([], schema)).collect() == []


# ----------------------------------------------------------------- forecasts


@pytest.fixture(scope="module")
def curated(spark, sf0001):
    return curate(read_matches(spark, sf0001), read_ratings(spark, sf0001)).cache()


# --------------------------------------------------------------- lasting logs


def test_adding_runs_again_changes_nothing(spark, sf0001, scratch_dir):
    path, runs = f"{scratch_dir}/log", load_table(spark, sf0001, "training_runs")
    earlier = load_table(spark, sf0001, "run_log").drop("cores")
    add_earlier_log(earlier, path)
    add_runs(runs.where("run_id % 2 = 0"), path)
    add_runs(runs, path)
    once = rows_of(read_lasting_log(spark, path))
    add_runs(runs, path)
    log = read_lasting_log(spark, path)
    assert rows_of(log) == once and log.count() == earlier.count() + runs.count()
    assert log.where("run_id is null and cores is not null").isEmpty() and not log.where("status = 'failed'").isEmpty()
    factors = {r["factor"] for r in by_factor(earlier, {"mean": F.avg("total_time")}).collect()}
    assert factors == {"executor_memory_size", "driver_memory_size"}


def test_periods_rebuild_every_past_state(spark, sf0001):
    updates = load_table(spark, sf0001, "match_updates")
    periods = result_periods(updates)
    times = [r[0] for r in updates.select("received_at").distinct().orderBy(F.xxhash64("received_at")).limit(3).collect()]
    for t in times:
        then = periods.where((F.col("known_from") <= F.lit(t)) & (F.col("known_until").isNull() | (F.col("known_until") > F.lit(t))))
        want = current_results(updates.where(F.col("received_at") <= F.lit(t))).drop("messages").withColumnRenamed("received_at", "known_from")
        assert rows_of(then.select(want.columns)) == rows_of(want)


# ------------------------------------------------------- the curated dataset


def test_empty_country_and_league_are_null(spark):
    match = {f: None for f in MATCHES_SCHEMA.names} | {"Division": "", "HomeTeam": "x", "AwayTeam": "y", "HomeElo": 1.0, "AwayElo": 2.0, "FTHome": 1}
    matches = spark.createDataFrame([tuple(match.values())], MATCHES_SCHEMA)
    ratings = spark.createDataFrame([("2020-01-01", "x", "", 1.0)], "date string, club string, country string, elo double")
    assert [tuple(r) for r in curate(matches, ratings).select("Country", "League").collect()] == [(None, None)]


def test_an_emptied_partition_leaves_the_others_alone(spark, scratch_dir):
    path, day = f"{scratch_dir}/matches", dt.date(2020, 1, 1)
    rows = [(c, lg, day, f"{c}{lg}", "z", "H", 1, 0) for c, lg in (("ENG", "E1"), ("ENG", "a b:c/d"), ("GER", "D1"), ("GER", "D2"))]
    schema = "Country string, League string, Date date, HomeTeam string, AwayTeam string, FTResult string, FTHome int, FTAway int"
    write_curated(spark.createDataFrame(rows, schema), path)

    def files():
        found = spark.read.parquet(path).select("Country", "League", "_metadata.file_path", "_metadata.file_modification_time")
        return {(r[0], r[1]): (r[2], r[3]) for r in found.collect()}

    before = files()
    updates = [("2020-01-01", "ENGa b:c/d", "z", "void", None, None, None), ("2020-01-01", "GERD2", "z", "final", 2, 2, "D")]
    columns = "MatchDate string, HomeTeam string, AwayTeam string, status string, FTHome int, FTAway int, FTResult string"
    changed = upsert_results(spark, path, spark.createDataFrame(updates, columns))
    assert sorted(changed) == [("ENG", "a b:c/d"), ("GER", "D2")]
    spark.catalog.refreshByPath(path)
    after = files()
    assert sorted(after) == [("ENG", "E1"), ("GER", "D1"), ("GER", "D2")]
    assert all(after[k] == before[k] for k in (("ENG", "E1"), ("GER", "D1"))) and after["GER", "D2"] != before["GER", "D2"]
    assert {r["FTResult"] for r in read_curated(spark, path).where("League = 'D2'").collect()} == {"D"}


def test_a_merge_moves_changes_and_not_whole_rows(spark, scratch_dir, monkeypatch):
    # Made-up matches: A0 is played in two leagues, and the feed removes all of league L2.
    day = dt.date(2020, 1, 1)
    rows = [("ENG", f"L{lg}", day, f"{'A' if lg < 2 else lg}{i}", "z", "H", 1, 0, 1.5) for lg in range(4) for i in range(3)]
    schema = "Country string, League string, Date date, HomeTeam string, AwayTeam string, FTResult string, FTHome int, FTAway int, OddHome double"
    updates = [("2020-01-01", "A0", "z", "corrected", 0, 0, "D"), ("2020-01-01", "A1", "z", "final", 1, 0, "H")]
    updates += [("2020-01-01", f"2{i}", "z", "void", None, None, None) for i in range(3)]
    current = spark.createDataFrame(updates, "MatchDate string, HomeTeam string, AwayTeam string, status string, FTHome int, FTAway int, FTResult string")
    moved, keep = [], feed.stored
    monkeypatch.setattr(feed, "stored", lambda df, name: moved.append(df.columns) or keep(df, name))
    want = [(*r[:5], "D", 0, 0, r[8]) if r[3] == "A0" else r for r in rows if r[1] != "L2"]
    for at_once in (100, 3, 1):
        path = f"{scratch_dir}/matches-{at_once}"
        write_curated(spark.createDataFrame(rows, schema), path)
        assert sorted(upsert_results(spark, path, current, at_once)) == [("ENG", "L0"), ("ENG", "L1"), ("ENG", "L2")]
        assert sorted(map(tuple, read_curated(spark, path).collect())) == sorted(want)
        assert upsert_results(spark, path, current, at_once) == []
    assert moved and not any("OddHome" in columns for columns in moved)
