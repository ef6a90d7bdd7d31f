"""Rating lookup for streams: the rating history as validity intervals, joined
by equality on (club, month) so a stream-static join can answer as-of
questions without a window over the stream.

Each club's distinct snapshot days become intervals ``[valid_from, valid_to)``
carrying the peak so far, the latest real rating and its date. An interval is
listed once per calendar month it overlaps, so a match day finds its interval
by equality on (club, month) and at most one range check passes; the open last
interval is listed only in its first month, and a second join on the club
alone covers later months. Both tables are bounded by the number of distinct
snapshot days plus month gaps, however many match rows arrive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.operators.ratings import PEAK, STRATEGIES, daily_ratings

VALUES = ("peak", "latest", "snapshot_date")


def month_index(day: Column) -> Column:
    return F.year(day) * 12 + F.month(day)


def rating_intervals(ratings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(``by_month``: Club, month, valid_from, valid_to and values, one row per
    interval and month it overlaps; ``open_ended``: Club, valid_from and values
    of each club's last interval)."""
    daily = daily_ratings(ratings)
    by_day = Window.partitionBy("Club").orderBy("Date")
    so_far = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    runs = daily.select(
        "Club",
        F.col("Date").alias("valid_from"),
        F.lead("Date").over(by_day).alias("valid_to"),
        F.max("day_peak").over(so_far).alias("peak"),
        F.last("day_latest", ignorenulls=True).over(so_far).alias("latest"),
        F.last(F.when(F.col("day_latest").isNotNull(), F.col("Date")), ignorenulls=True)
        .over(so_far)
        .alias("snapshot_date"),
    )
    last_month = F.when(
        F.col("valid_to").isNotNull(), month_index(F.date_sub("valid_to", 1))
    ).otherwise(month_index(F.col("valid_from")))
    by_month = runs.withColumn(
        "month", F.explode(F.sequence(month_index(F.col("valid_from")), last_month))
    )
    open_ended = runs.where(F.col("valid_to").isNull()).drop("valid_to")
    return by_month, open_ended


def lookup_ratings(
    rows: DataFrame,
    by_month: DataFrame,
    open_ended: DataFrame,
    club: str,
    day: str,
    value: str,
    out: str,
    when: Column | None = None,
) -> DataFrame:
    """Add ``out``: ``value`` of ``club``'s rating history as of ``day``, for
    rows where ``when`` holds (all rows when None). Works on streams: both
    joins are left outer joins of ``rows`` with static tables."""
    cond = F.lit(True) if when is None else when
    a = by_month.select(
        F.col("Club").alias("_a_club"),
        F.col("month").alias("_a_month"),
        F.col("valid_from").alias("_a_from"),
        F.col("valid_to").alias("_a_to"),
        F.col(value).alias("_a_val"),
    )
    b = open_ended.select(
        F.col("Club").alias("_b_club"), F.col("valid_from").alias("_b_from"), F.col(value).alias("_b_val")
    )
    d = F.col(day)
    first = rows.join(
        a,
        cond
        & (F.col(club) == F.col("_a_club"))
        & (month_index(d) == F.col("_a_month"))
        & (F.col("_a_from") <= d)
        & (F.col("_a_to").isNull() | (d < F.col("_a_to"))),
        "left",
    )
    second = first.join(
        b,
        cond & (F.col(club) == F.col("_b_club")) & (month_index(d) > month_index(F.col("_b_from"))),
        "left",
    )
    found = F.when(F.col("_a_club").isNotNull(), F.col("_a_val")).otherwise(F.col("_b_val"))
    return second.withColumn(out, found).drop(
        "_a_club", "_a_month", "_a_from", "_a_to", "_a_val", "_b_club", "_b_from", "_b_val"
    )


def backfill_by_intervals(
    matches: DataFrame,
    ratings: DataFrame,
    strategy: str = PEAK,
    key: str = "ID",
    tables: tuple[DataFrame, DataFrame] | None = None,
) -> DataFrame:
    """The same fill as ``ratings.backfill_ratings``, built only from joins
    with static tables, so ``matches`` may be a stream. ``tables`` are
    prebuilt ``rating_intervals`` (a long-running stream builds and persists
    them once instead of recomputing them for every micro-batch)."""
    if strategy not in STRATEGIES:
        raise ValueError(f"unknown rating strategy {strategy!r}; expected one of {STRATEGIES}")
    value = "peak" if strategy == PEAK else "latest"
    by_month, open_ended = tables if tables is not None else rating_intervals(ratings)
    # Few rows lack a rating, so this is tested before the key, whose text costs far more.
    rated = F.col("HomeElo").isNotNull() & F.col("AwayElo").isNotNull()
    marks = {"_need_h": F.col("HomeElo").isNull(), "_need_a": F.col("AwayElo").isNull()}
    need_home, need_away = map(F.col, marks)
    # Rows with both ratings (usually most) pass by the joins, so they are never shuffled for them.
    todo = matches.where(~rated & F.col(key).isNotNull()).withColumns(marks)
    m = lookup_ratings(todo, by_month, open_ended, "HomeTeam", "Date", value, "_fill_h", need_home)
    m = lookup_ratings(m, by_month, open_ended, "AwayTeam", "Date", value, "_fill_a", need_away)
    filled = m.withColumns(
        {
            "HomeElo": F.when(need_home, F.col("_fill_h")).otherwise(F.col("HomeElo")),
            "AwayElo": F.when(need_away, F.col("_fill_a")).otherwise(F.col("AwayElo")),
        }
    ).drop("_fill_h", "_fill_a", *marks)
    return filled.unionByName(matches.where(rated | F.col(key).isNull()))
