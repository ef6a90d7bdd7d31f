"""Similar club names, attack and defence, history before a match, feature drift and
what explains run times, against plain versions and the laws they keep. All names,
matches and runs built here are made up."""

from __future__ import annotations

import datetime as dt
import itertools
import random
import unicodedata

import pytest
from pyspark.sql import functions as F

from touchline.ml.drift import feature_drift
from touchline.operators.similar_names import LONG_NAME, similar_names
from touchline.plans.profiling import match_similar_clubs, unrated_teams
from touchline.plans.runs import EXPLAIN_RUN_TIMES_SQL, explain_run_times, explained_times
from touchline.sources.tables import load_table, read_ratings

from conftest import assert_same_rows

SQL = {
    "explain_run_times": (explain_run_times, EXPLAIN_RUN_TIMES_SQL),
}


@pytest.mark.parametrize("name", SQL)
def test_equals_plain_sql(spark, sf001, odd, name):
    query, sql = SQL[name]
    assert_same_rows(query(spark, sf001), sql, sf001)
    assert_same_rows(query(spark, odd), sql, odd)


# --------------------------------------------------------------------- names


def _edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def _slip(pick: random.Random, name: str) -> str:
    at, how = pick.randrange(len(name) + 1), pick.randrange(3)
    return name[:at] + pick.choice("abø") * (how > 0) + name[at + (how < 2) :]


def test_similar_names_equal_a_search_over_all_pairs(spark):
    pick = random.Random(5)
    lengths = [0, 1, 2, 3, 5, 9, *range(LONG_NAME - 3, LONG_NAME + 6), 80, 400]
    names = {"".join(pick.choices("abcø𝒳", k=n)) for n in lengths for _ in range(4)}
    others = {_slip(pick, _slip(pick, _slip(pick, n) if pick.random() < 0.4 else n)) for n in names for _ in range(6)}
    left, right = (spark.createDataFrame([(n, n) for n in sorted(x)] + [("none", None)], "name string, form string") for x in (names, others))
    want = {(a, b, d) for a, b in itertools.product(names, others) if abs(len(a) - len(b)) < 3 and (d := _edits(a, b)) <= 2}
    found = [tuple(r) for r in similar_names(left, right).collect()]
    assert len(found) == len(set(found)) and set(found) == want
    assert similar_names(left.limit(0), right).count() == 0


def test_the_keys_of_names_are_not_broadcast(spark):
    # Few names after a shuffle, as the tables give them, look small enough to broadcast.
    names = spark.range(2000).select(F.format_string("Club number %d", "id").alias("name")).distinct().select("name", F.col("name").alias("form"))
    pairs = similar_names(names, names)
    assert pairs.count() > 2000
    pairs.collect()
    assert "Broadcast" not in pairs._jdf.queryExecution().executedPlan().toString()


def test_similar_clubs_on_the_tables(spark, sf001):
    def form(name):
        return " ".join(x for x in unicodedata.normalize("NFC", name).lower().split(" ") if x)

    clubs = {r[0] for r in read_ratings(spark, sf001).select("club").distinct().collect()} - {None}
    teams = {r["team"]: r["home_rows"] + r["away_rows"] for r in unrated_teams(spark, sf001).collect()}
    want = {(t, c, d, n) for t, n in teams.items() for c in clubs if (d := _edits(form(t), form(c))) <= 2}
    assert {tuple(r) for r in match_similar_clubs(spark, sf001).collect()} == want


# ----------------------------------------------------------------- strengths


# ------------------------------------------------------------------- history


# --------------------------------------------------------------------- drift


def test_a_shifted_feature_drifts_and_an_equal_one_does_not(spark):
    rows = [(s, float(v), float(v + 30 * (s == 2005)), None if s == 2005 else 1.0) for s in (2001, 2003, 2005) for v in range(100)]
    df = spark.createDataFrame([*rows, (2005, float("nan"), 500.0, None)], "season int, same double, moved double, lost double")
    found = {(r["season"], r["feature"]): r for r in feature_drift(df, ["same", "moved", "lost"]).collect()}
    assert {s for s, _ in found} == {2003, 2005}
    assert found[2003, "moved"]["drift"] == found[2005, "same"]["drift"] == 0
    assert found[2005, "moved"]["drift"] == pytest.approx(31 / 101, abs=0.01)
    assert found[2005, "same"]["missing"] == pytest.approx(1 / 101)
    lost = found[2005, "lost"]
    assert (lost["missing"], lost["missing_before"], lost["drift"]) == (1.0, 0.0, None)
    assert feature_drift(df.limit(0), ["same"]).count() == 0


# ----------------------------------------------------------------- run times


def test_a_factor_that_sets_the_time_explains_it(spark, sf001):
    rows = [("m", cores, memory, 1, 100 * cores) for cores in (1, 2, 4) for memory in (1000, 2000)] + [("one", 1, 1000, 1, 7)]
    log = spark.createDataFrame(rows, "model_type string, cores int, executor_memory_size int, driver_memory_size int, total_time bigint")
    found = {(r["model_type"], r["factor"]): tuple(r)[2:] for r in explained_times(log).collect()}
    assert found["m", "cores"] == (6, 3, 1, 1.0, 2 / 5)
    assert found["m", "executor_memory_size"] == (6, 2, 1000, 0.0, 1 / 5)
    assert found["one", "cores"] == (1, 1, 1, None, None)
    older = explained_times(load_table(spark, sf001, "run_log").drop("cores"))
    assert {r[0] for r in older.select("factor").distinct().collect()} == {"executor_memory_size", "driver_memory_size"}
