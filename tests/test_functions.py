"""Column expressions: strict dates, league rules, keys, rounding, memory
text and last-wins maps."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from touchline.functions import country_from_league, half_up, match_key, memory_mb, strict_date
from touchline.plans.runs import last_wins_map


def test_strict_date(spark):
    texts = ["2020-02-29", "2021-02-29", "2021-13-01", " 2021-01-01", "2021-01-01 ", "20210101",
             "01/02/2021", "n/a", "", "2021-1-01", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = dict(df.select("t", strict_date("t").alias("d")).collect())
    assert got["2020-02-29"] == dt.date(2020, 2, 29)
    assert all(v is None for k, v in got.items() if k != "2020-02-29")


def test_country_rules_first_match_wins(spark):
    codes = ["EC", "SC0", "SP1", "FIN", "E1", "I2", "T1", "F1", "N1", "D1", "P1", "B1", "G1", "X1", "e1", "KOR1", None]
    df = spark.createDataFrame([(c,) for c in codes], "c string")
    got = dict(df.select("c", country_from_league("c").alias("k")).collect())
    assert got == {
        "EC": "ENG", "SC0": "SCO", "SP1": "ESP", "FIN": "FIN", "E1": "ENG", "I2": "ITA", "T1": "TUR",
        "F1": "FRA", "N1": "NLD", "D1": "GER", "P1": "PRT", "B1": "BEL", "G1": "GRE", "X1": "Other",
        "e1": "Other", "KOR1": "Other", None: "Other",
    }


def test_match_key_null_when_any_part_null(spark):
    df = spark.createDataFrame(
        [(dt.date(2020, 1, 2), "A_b", " C"), (None, "A", "B"), (dt.date(2020, 1, 2), None, "B")],
        "Date date, HomeTeam string, AwayTeam string",
    )
    got = [r[0] for r in df.select(match_key()).collect()]
    assert got == ["2020-01-02_A_b_ C", None, None]


def test_half_up_on_shortest_decimal_text(spark):
    df = spark.createDataFrame([(1.005,), (-1.005,), (2.675,), (float("nan"),), (None,)], "x double")
    got = [r[0] for r in df.select(half_up("x")).collect()]
    assert got[:3] == [1.01, -1.01, 2.68]
    assert got[3] != got[3] and got[4] is None


def test_memory_text(spark):
    texts = ["2g", "2G", " 4g", "1.5g", "2048m", "512M", "0.5g", "4.35g", "2gb", "g", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(memory_mb("t")).collect()]
    assert got[:8] == [2000, 2000, 4000, 1500, 2048, 512, 500, int(4.35 * 1000)]
    assert got[8:] == [None, None, None, None]


def test_last_wins_map(spark):
    df = spark.createDataFrame(
        [([("a", 1.0), ("b", 2.0), ("a", 3.0), (None, 9.0)],), ([],), (None,)],
        "m array<struct<name:string,value:double>>",
    )
    got = [r[0] for r in df.select(last_wins_map(F.col("m"))).collect()]
    assert got == [{"a": 3.0, "b": 2.0}, None, None]


def test_text_typed_never_fails_on_bad_numbers(spark):
    from touchline.sources.tables import text_typed

    df = spark.createDataFrame(
        [("3.0", "1.5", "x"), ("abc", "", " 2 "), (None, "NaN", "y")], "a string, b string, c string"
    )
    got = text_typed(df, (("a", "int"), ("b", "double"), ("c", "string"), ("d", "bigint"))).collect()
    assert got[0].a == 3 and got[0].b == 1.5 and got[0].c == "x" and got[0].d is None
    assert got[1].a is None and got[1].b is None and got[1].c == " 2 "
    assert got[2].a is None and got[2].b != got[2].b


def test_canonical_names_join_spelling_variants(spark):
    from touchline.functions.names import canonical_name

    # Made-up club names: composed and decomposed accents, case and blanks.
    names = ["Bøvard FC", "Sévard", "Sévard", "  SÉVARD  ", "Sévard  Town", "Sévard Town", "Other"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = dict(df.select("n", canonical_name(F.col("n")).alias("k")).collect())
    assert got["Sévard"] == got["Sévard"] == got["  SÉVARD  "] == "sévard"
    assert got["Sévard  Town"] == got["Sévard Town"]
    assert got["Other"] == "other"
