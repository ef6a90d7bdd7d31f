"""Property tests: the windowed and the interval rating lookups both equal a
brute-force range lookup, and a snapshot after the match day never changes
the result."""

from __future__ import annotations

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from touchline.operators.intervals import lookup_ratings, rating_intervals
from touchline.operators.ratings import asof_ratings

CLUBS = ["A", "B", "C"]
BASE = dt.date(2020, 1, 1)

snapshot = st.tuples(
    st.sampled_from(CLUBS + [None]),
    st.one_of(st.none(), st.integers(0, 120).map(lambda d: BASE + dt.timedelta(days=d))),
    st.one_of(st.none(), st.just(float("nan")), st.integers(1000, 2000).map(float)),
)
request = st.tuples(st.sampled_from(CLUBS), st.integers(0, 150).map(lambda d: BASE + dt.timedelta(days=d)))


def brute(snaps, club, day):
    rows = [(d, e) for c, d, e in snaps if c == club and d is not None and d <= day]
    elos = [e for _, e in rows if e is not None]
    peak = None
    if elos:
        peak = float("nan") if any(math.isnan(e) for e in elos) else max(elos)
    real = [(d, e) for d, e in rows if e is not None and not math.isnan(e)]
    if not real:
        return peak, None, None
    last = max(d for d, _ in real)
    return peak, max(e for d, e in real if d == last), last


def same(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and math.isnan(a):
        return isinstance(b, float) and math.isnan(b)
    return a == b


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(snapshot, max_size=25), st.lists(request, min_size=1, max_size=10))
def test_lookups_equal_brute_force(spark, snaps, reqs):
    ratings = spark.createDataFrame(snaps, "Club string, Date date, Elo double")
    requests = spark.createDataFrame(reqs, "Club string, Date date")
    window = {(r.Club, r.Date): (r.peak, r.latest, r.snapshot_date) for r in asof_ratings(requests, ratings).collect()}
    by_month, open_ended = rating_intervals(ratings)
    iv = requests.distinct()
    for v in ("peak", "latest", "snapshot_date"):
        iv = lookup_ratings(iv, by_month, open_ended, "Club", "Date", v, f"_{v}")
    intervals = {(r.Club, r.Date): (r._peak, r._latest, r._snapshot_date) for r in iv.collect()}
    for club, day in set(reqs):
        want = brute(snaps, club, day)
        for got in (window[(club, day)], intervals[(club, day)]):
            assert all(same(g, w) for g, w in zip(got, want)), (club, day, got, want)


def test_future_snapshot_changes_nothing(spark):
    snaps = [("A", BASE, 1500.0), ("A", BASE + dt.timedelta(days=10), 1400.0)]
    req = spark.createDataFrame([("A", BASE + dt.timedelta(days=5))], "Club string, Date date")
    before = asof_ratings(req, spark.createDataFrame(snaps, "Club string, Date date, Elo double")).first()
    later = snaps + [("A", BASE + dt.timedelta(days=6), 9999.0)]
    after = asof_ratings(req, spark.createDataFrame(later, "Club string, Date date, Elo double")).first()
    assert (before.peak, before.latest) == (after.peak, after.latest) == (1500.0, 1500.0)
