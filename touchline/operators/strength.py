"""Club ratings from match results alone: one number per club and month, or attack and
defence per season.

A monthly rating after a month depends on all earlier months, so months are rated in order.
Clubs only influence each other through the leagues they play in: leagues without a
common club, even over a chain of others, are rated side by side, each group of
leagues in one task. A group with more fixtures than a task should hold is rated by
joins instead, a month at a time over all of its clubs."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.sources.tables import stored

START_RATING = 1500.0
FACTOR = 20.0
# Fixtures that one task rates, which takes minutes. Its memory does not depend on them.
GROUP_FIXTURES = 50_000_000
# Months after which the joins' current ratings are written anew.
STORE_MONTHS = 6

RATING_COLUMNS = "club string, date date, elo double, matches long"


def league_groups(fixtures: DataFrame) -> dict[str, str]:
    """For each ``Division`` the first one, by name, that it is linked with through
    common clubs. Only pairs of league codes reach the driver, never clubs."""
    clubs = fixtures.select("Division", F.explode(F.array("HomeTeam", "AwayTeam")).alias("club")).distinct()
    leagues = clubs.join(clubs.groupBy("club").agg(F.min("Division").alias("least")), "club").select("Division", "least").distinct()
    group: dict[str, str] = {}

    def first(league: str) -> str:
        while group.setdefault(league, league) != league:
            league = group[league]
        return league

    for a, b in leagues.collect():
        a, b = sorted((first(a), first(b)))
        group[b] = a
    return {league: first(league) for league in group}


def _change(home: Column, away: Column, score: Column, factor: float) -> Column:
    """What the home club wins and the away club loses."""
    return factor * (score - 1 / (1 + F.pow(F.lit(10.0), (away - home) / 400)))


def _group_months(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[tuple, pd.DataFrame]]:
    """The fixtures of each (group, month), which lie together in ``batches`` but may
    begin in one and end in another."""
    parts: list[pd.DataFrame] = []
    current = None
    for batch in batches:
        for key, rows in batch.groupby(["group", "holds_from"], sort=False):
            if parts and key != current:
                yield current, pd.concat(parts)
                parts = []
            current = key
            parts.append(rows)
    if parts:
        yield current, pd.concat(parts)


def rate_in_order(start: float, factor: float) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Rates sorted fixtures as they pass: only the current month and one rating per
    club are held."""

    def rate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ratings: dict[str, float] = {}
        rated = None
        for (group, date), games in _group_months(batches):
            if group != rated:
                ratings, rated = {}, group
            codes, clubs = pd.factorize(np.r_[games["HomeTeam"], games["AwayTeam"]])
            home, away = codes[: len(games)], codes[len(games) :]
            elo = np.array([ratings.get(club, start) for club in clubs])
            change = factor * (games["score"].to_numpy() - 1 / (1 + 10 ** ((elo[away] - elo[home]) / 400)))
            np.add.at(elo, codes, np.r_[change, -change])
            ratings.update(zip(clubs, elo))
            yield pd.DataFrame({"club": clubs, "date": date, "elo": elo, "matches": np.bincount(codes)})

    return rate


def _rate_by_joins(games: DataFrame, start: float, factor: float) -> Iterator[DataFrame]:
    """The ratings after each month, written once each."""
    months = [r[0] for r in games.select("holds_from").distinct().orderBy("holds_from").collect()]
    now = stored(games.sparkSession.createDataFrame([], RATING_COLUMNS), "current-ratings")
    for i, month in enumerate(months, 1):
        before = now.select("club", "elo")
        home, away = (before.withColumnsRenamed({"club": f"{side}Team", "elo": f"{side}Before"}) for side in ("Home", "Away"))
        played = games.where(F.col("holds_from") == month).join(home, "HomeTeam", "left").join(away, "AwayTeam", "left")
        change = _change(*(F.coalesce(f"{side}Before", F.lit(start)) for side in ("Home", "Away")), F.col("score"), factor)
        moves = F.array(*(F.struct(F.col(f"{s}Team").alias("club"), (sign * change).alias("change")) for s, sign in (("Home", 1), ("Away", -1))))
        changes = played.select(F.inline(moves)).groupBy("club").agg(F.sum("change").alias("change"), F.count("*").alias("matches"))
        after = changes.join(before, "club", "left").select(
            "club", F.lit(month).alias("date"), (F.coalesce("elo", F.lit(start)) + F.col("change")).alias("elo"), "matches"
        )
        after = stored(after, "month-ratings")
        yield after
        now = now.join(after.select("club"), "club", "left_anti").unionByName(after)
        if i % STORE_MONTHS == 0:
            now = stored(now, "current-ratings")


def rate_clubs(
    fixtures: DataFrame, start: float = START_RATING, factor: float = FACTOR, group_fixtures: int = GROUP_FIXTURES
) -> DataFrame:
    """One row per club and month with a fixture of it: ``club``, the ``date`` from
    which the rating holds (the first day of the next month), the rating ``elo`` and
    the number of ``matches`` in the month.

    ``fixtures`` has each fixture once: ``Division``, ``Date``, ``HomeTeam``,
    ``AwayTeam``, ``FTHome`` and ``FTAway``, none of them null. All fixtures of a month
    count with the ratings from its beginning; a new club has ``start``. What one
    club gains, its opponent loses. The result is the same for any
    ``group_fixtures`` but for rounding in the last digits."""
    home_goals, away_goals = F.col("FTHome"), F.col("FTAway")
    games = stored(
        fixtures.select(
            "Division",
            "Date",
            "HomeTeam",
            "AwayTeam",
            F.add_months(F.trunc("Date", "month"), 1).alias("holds_from"),
            F.when(home_goals > away_goals, 1.0).when(home_goals == away_goals, 0.5).otherwise(0.0).alias("score"),
        ),
        "fixtures",
    )
    groups, sizes = league_groups(games), Counter()
    for league, n in games.groupBy("Division").count().collect():
        sizes[groups[league]] += n
    small = {league: group for league, group in groups.items() if sizes[group] <= group_fixtures}
    if not small:
        rated = games.sparkSession.createDataFrame([], RATING_COLUMNS)
    else:
        group_of = F.create_map(*[F.lit(x) for pair in small.items() for x in pair])
        grouped = games.where(F.col("Division").isin(*small)).withColumn("group", group_of[F.col("Division")])
        # The order of additions is fixed, so that reruns agree to the last digit.
        in_order = grouped.repartition("group").sortWithinPartitions("group", "holds_from", "Date", "HomeTeam", "AwayTeam", "Division")
        rated = in_order.mapInPandas(rate_in_order(start, factor), RATING_COLUMNS)
    if len(small) < len(groups):
        for month in _rate_by_joins(games.where(~F.col("Division").isin(*small)), start, factor):
            rated = rated.unionByName(month)
    return rated


# ------------------------------------------------------- attack and defence

# Largest relative error of a strength.
TOLERANCE = 1e-4


def _solve_strengths(clubs: pd.DataFrame) -> pd.DataFrame:
    """Attack and defence of one league's clubs in one season.

    Each is what the other side's values leave over, in turn. A step shrinks every
    relative error at least by the factor ``rate``, as the added 1 is never scaled; this
    bounds the error that is left."""
    place = {club: i for i, club in enumerate(clubs["club"])}
    games = clubs["opponents"].map(len).to_numpy()
    owner = np.repeat(np.arange(len(clubs)), games)
    met = np.fromiter((place[o] for opponents in clubs["opponents"] for o in opponents), np.int64, games.sum())

    def against(values: np.ndarray) -> np.ndarray:
        return 1 + np.bincount(owner, values[met], len(clubs))

    scored, conceded = (1.0 + clubs[c].to_numpy() for c in ("goals_for", "goals_against"))
    attack, change, rate = np.ones(len(clubs)), np.inf, 1.0
    while change * rate > TOLERANCE * (1 - rate):
        defence = conceded / against(attack)
        before, attack = attack, scored / against(defence)
        change = np.abs(np.log(attack / before)).max()
        rate = (1 - 1 / against(attack).max()) * (1 - 1 / against(defence).max())
    return clubs.drop(columns="opponents").assign(attack=attack, defence=conceded / against(attack))


def attack_and_defence(appearances: DataFrame) -> DataFrame:
    """Strengths of every club in each ``season`` and ``Division``: ``attack`` times the
    opponent's ``defence`` is the number of goals to expect in a fixture.

    ``appearances`` has one row per fixture and side: ``season``, ``Division``, ``club``,
    ``opponent``, ``goals_for`` and ``goals_against``, none of them null. All clubs
    together score what the strengths expect of them, with one more goal for and
    against a club of strength 1, so a club without goals has strengths too. A task
    holds the fixture list of one league's season, which more seasons or leagues
    do not lengthen."""
    clubs = appearances.groupBy("season", "Division", "club").agg(
        F.count("*").alias("played"),
        F.sum("goals_for").alias("goals_for"),
        F.sum("goals_against").alias("goals_against"),
        F.collect_list("opponent").alias("opponents"),
    )
    schema = "season int, Division string, club string, played long, goals_for long, goals_against long, attack double, defence double"
    return clubs.groupBy("season", "Division").applyInPandas(_solve_strengths, schema)
