"""A hot club holding most rows, and global positions under ties and nulls."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from touchline.operators.profile import global_position
from touchline.operators.ratings import asof_ratings, backfill_ratings

BASE = dt.date(2020, 1, 1)


def test_hot_club_lookup_is_exact_and_per_day(spark):
    # Made-up data: club "Hot" has 3,000 of the 3,030 match rows on 30 days
    # and every snapshot repeated 50 times.
    snaps = [("Hot", BASE + dt.timedelta(days=d), 1000.0 + d) for d in range(0, 30, 3) for _ in range(50)]
    snaps += [("Cold", BASE, 900.0)]
    ratings = spark.createDataFrame(snaps, "Club string, Date date, Elo double")
    rows = [(BASE + dt.timedelta(days=i % 30), "Hot", "Cold", None, 1.0, f"k{i}") for i in range(3000)]
    rows += [(BASE + dt.timedelta(days=i), "Cold", "Hot", None, None, f"c{i}") for i in range(30)]
    matches = spark.createDataFrame(
        rows, "Date date, HomeTeam string, AwayTeam string, HomeElo double, AwayElo double, ID string"
    )
    requests = matches.select(F.col("HomeTeam").alias("Club"), "Date")
    lookup = asof_ratings(requests, ratings)
    # One answer per distinct (club, day), however many rows asked.
    assert lookup.count() == 60
    filled = backfill_ratings(matches, ratings).where(F.col("HomeTeam") == "Hot").collect()
    assert len(filled) == 3000
    for r in filled:
        days = (r.Date - BASE).days
        assert r.HomeElo == 1000.0 + days - days % 3
    cold = backfill_ratings(matches, ratings).where(F.col("HomeTeam") == "Cold").collect()
    assert all(r.HomeElo == 900.0 and r.AwayElo == 1000.0 + ((r.Date - BASE).days // 3) * 3 for r in cold)


def test_global_position_matches_a_sort(spark):
    # Keys with nulls and many ties; positions must be 1..n in key order.
    data = [(i % 7 if i % 5 else None, f"t{i % 3}", i) for i in range(500)]
    df = spark.createDataFrame(data, "a int, b string, c int").repartition(6)
    placed = global_position(df, [F.col("a").asc_nulls_first(), F.col("b").asc_nulls_first()])
    rows = sorted(placed.collect(), key=lambda r: r.position)
    assert [r.position for r in rows] == list(range(1, 501))
    keys = [((r.a is not None, r.a if r.a is not None else 0), r.b) for r in rows]
    assert keys == sorted(keys)
    assert sorted(r.c for r in rows) == list(range(500))
