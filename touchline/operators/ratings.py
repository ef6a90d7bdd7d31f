"""Rating snapshots and point-in-time (as-of) rating lookups.

The lookup answers, for each requested (club, day), the club's highest rating
so far ("peak") and the rating of its most recent snapshot ("latest"), where a
snapshot dated on the day itself counts and there is no age limit.

Plan, designed so that no task ever holds more than one club's calendar:

1. Ratings are reduced to one row per (club, day) with a partial (map-side)
   aggregate: the day's maximum (NaN ranks highest, as in Spark's ``max``)
   and the day's maximum over real numbers only.
2. Requests are reduced to distinct (club, day) the same way.
3. Both are unioned, tagged so a rating sorts before a request of the same day,
   and one running window per club carries the peak, the latest value and its
   date forward. The window's input per club is bounded by the number of
   distinct days (about 9,000 in 25 years), however many match rows or
   repeated snapshots the club has, so a very hot club cannot overload a task.
4. Only request rows are kept; they are joined back on the equi-key
   (club, day). Adaptive execution turns that join into a broadcast when the
   measured lookup is small and otherwise splits skewed partitions.

A plain range join (club equal, snapshot date on or before the match day)
would instead emit every match paired with its club's whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.dates import strict_date

PEAK = "peak"
LATEST = "latest"
STRATEGIES = (PEAK, LATEST)


def standard_ratings(raw: DataFrame) -> DataFrame:
    """Raw ``date, club, country, elo`` as ``Date`` (strict date), ``Club``,
    ``Country``, ``Elo``; nothing is filtered."""
    return raw.select(
        strict_date("date").alias("Date"),
        F.col("club").alias("Club"),
        F.col("country").alias("Country"),
        F.col("elo").cast("double").alias("Elo"),
    )


def daily_ratings(ratings: DataFrame) -> DataFrame:
    """One row per (Club, Date) with a non-null club and valid date.

    ``day_peak``: the day's highest rating, NaN above all numbers.
    ``day_latest``: the day's highest real rating, ignoring NaN and null.
    """
    return (
        ratings.where(F.col("Club").isNotNull() & F.col("Date").isNotNull())
        .groupBy("Club", "Date")
        .agg(
            F.max("Elo").alias("day_peak"),
            F.max(F.when(~F.isnan("Elo"), F.col("Elo"))).alias("day_latest"),
        )
    )


def asof_ratings(requests: DataFrame, ratings: DataFrame) -> DataFrame:
    """For each distinct non-null (Club, Date) of ``requests``, the club's
    rating history as of that day.

    Returns ``Club, Date, peak, latest, snapshot_date`` where ``peak`` is the
    highest rating on or before the day (NaN highest), ``latest`` the highest
    real rating of the most recent such snapshot day with one, and
    ``snapshot_date`` that day. All are null when nothing qualifies.
    """
    history = daily_ratings(ratings).select(
        "Club", "Date", F.lit(0).alias("_tag"), "day_peak", "day_latest"
    )
    wanted = (
        requests.select("Club", "Date")
        .where(F.col("Club").isNotNull() & F.col("Date").isNotNull())
        .distinct()
        .select(
            "Club",
            "Date",
            F.lit(1).alias("_tag"),
            F.lit(None).cast("double").alias("day_peak"),
            F.lit(None).cast("double").alias("day_latest"),
        )
    )
    so_far = (
        Window.partitionBy("Club")
        .orderBy("Date", "_tag")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        history.unionByName(wanted)
        .select(
            "Club",
            "Date",
            "_tag",
            F.max("day_peak").over(so_far).alias("peak"),
            F.last("day_latest", ignorenulls=True).over(so_far).alias("latest"),
            F.last(F.when(F.col("day_latest").isNotNull(), F.col("Date")), ignorenulls=True)
            .over(so_far)
            .alias("snapshot_date"),
        )
        .where(F.col("_tag") == 1)
        .drop("_tag")
    )


def club_countries(ratings: DataFrame) -> DataFrame:
    """Distinct (Club, Country) pairs of the snapshots with a non-null club,
    a null country kept as a value. A club rated under two countries gives
    two pairs."""
    return ratings.select("Club", "Country").where(F.col("Club").isNotNull()).distinct()


def join_club_country(matches: DataFrame, ratings: DataFrame, country: str = "Country") -> DataFrame:
    """Left-join each match to the country pairs of its home club.

    A home club listed under two countries duplicates its matches; a match
    whose home club has no pair keeps one row with a null country. The away
    club is ignored. Clubs are few beside their matches (300,000 take some 30 MB),
    so their pairs are broadcast and the whole match rows are never shuffled.
    """
    pairs = club_countries(ratings).select(
        F.col("Club").alias("_cc_club"), F.col("Country").alias(country)
    )
    joined = matches.join(F.broadcast(pairs), matches["HomeTeam"] == pairs["_cc_club"], "left")
    return joined.drop("_cc_club")


def backfill_ratings(
    matches: DataFrame,
    ratings: DataFrame,
    strategy: str = PEAK,
    home: str = "HomeElo",
    away: str = "AwayElo",
    key: str = "ID",
    flags: bool = False,
) -> DataFrame:
    """Fill null (not NaN) home and away ratings of rows with a non-null key
    from the clubs' rating history; supplied values stay as they are.

    ``matches`` needs ``Date`` (date), ``HomeTeam``, ``AwayTeam``, the two
    rating columns and ``key``. With ``flags`` the result also has
    ``home_filled`` and ``away_filled``: the value was null and is now set.
    """
    if strategy not in STRATEGIES:
        raise ValueError(f"unknown rating strategy {strategy!r}; expected one of {STRATEGIES}")
    value = "peak" if strategy == PEAK else "latest"
    # Few rows lack a rating, so this is tested before the key, whose text costs far more.
    need_home = F.col(home).isNull() & F.col(key).isNotNull()
    need_away = F.col(away).isNull() & F.col(key).isNotNull()
    rated = F.col(home).isNotNull() & F.col(away).isNotNull()
    requests = (
        matches.where(need_home)
        .select(F.col("HomeTeam").alias("Club"), "Date")
        .unionByName(matches.where(need_away).select(F.col("AwayTeam").alias("Club"), "Date"))
    )
    lookup = asof_ratings(requests, ratings).select("Club", "Date", value)
    lk_home = lookup.select(
        F.col("Club").alias("_h_club"), F.col("Date").alias("_h_date"), F.col(value).alias("_h_val")
    )
    lk_away = lookup.select(
        F.col("Club").alias("_a_club"), F.col("Date").alias("_a_date"), F.col(value).alias("_a_val")
    )
    marked = matches.withColumns({"_need_h": need_home, "_need_a": need_away})
    # Only rows missing a rating go through the lookup joins; the others
    # (usually most) keep their partitioning and are never shuffled.
    todo = marked.where(~rated & F.col(key).isNotNull())
    done = marked.where(rated | F.col(key).isNull()).withColumns(
        {
            "_h_club": F.lit(None).cast("string"),
            "_h_date": F.lit(None).cast("date"),
            "_h_val": F.lit(None).cast("double"),
            "_a_club": F.lit(None).cast("string"),
            "_a_date": F.lit(None).cast("date"),
            "_a_val": F.lit(None).cast("double"),
        }
    )
    joined = todo.join(
        lk_home,
        F.col("_need_h") & (F.col("HomeTeam") == F.col("_h_club")) & (F.col("Date") == F.col("_h_date")),
        "left",
    ).join(
        lk_away,
        F.col("_need_a") & (F.col("AwayTeam") == F.col("_a_club")) & (F.col("Date") == F.col("_a_date")),
        "left",
    )
    joined = joined.unionByName(done)
    filled = {
        home: F.when(F.col("_need_h"), F.col("_h_val")).otherwise(F.col(home)),
        away: F.when(F.col("_need_a"), F.col("_a_val")).otherwise(F.col(away)),
    }
    if flags:
        filled["home_filled"] = F.coalesce(F.col("_need_h") & F.col("_h_val").isNotNull(), F.lit(False))
        filled["away_filled"] = F.coalesce(F.col("_need_a") & F.col("_a_val").isNotNull(), F.lit(False))
    out = joined.withColumns(filled)
    return out.drop("_need_h", "_need_a", "_h_club", "_h_date", "_h_val", "_a_club", "_a_date", "_a_val")
