"""How far the distribution of model features moves from one season to the next."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.ml.features import DEFAULT_FEATURES
from touchline.sources.tables import stored


def feature_drift(rows: DataFrame, features: Sequence[str] = DEFAULT_FEATURES) -> DataFrame:
    """Per feature and ``season`` but the earliest: the share of rows without a value,
    now and in the season before (``missing_before``), and the ``drift``, the largest
    difference between the two cumulative distributions. It is null if either season
    has no value. Null and NaN are no values.

    Equal values are counted first. A season's counts then serve twice, for itself and
    for the season after it, so the seasons are never joined value by value."""
    values = F.array(*[F.struct(F.lit(f).alias("feature"), F.nanvl(F.col(f).cast("double"), F.lit(None)).alias("value")) for f in features])
    counts = stored(
        rows.where("season is not null").select("season", F.inline(values)).groupBy("season", "feature", "value").agg(F.count("*").alias("n")),
        "feature-values",
    )
    # One row per season.
    after = counts.select("season").distinct().withColumn("after", F.lead("season").over(Window.orderBy("season")))
    uses = F.array(
        F.struct(F.col("season").alias("of"), F.col("n").alias("now"), F.lit(0).cast("long").alias("before")),
        F.struct(F.col("after").alias("of"), F.lit(0).cast("long").alias("now"), F.col("n").alias("before")),
    )
    both = (
        counts.join(F.broadcast(after), "season")
        .select("feature", "value", F.inline(uses))
        .where("of is not null")
        .groupBy("of", "feature", "value")
        .agg(F.sum("now").alias("now"), F.sum("before").alias("before"))
    )
    whole = Window.partitionBy("of", "feature")
    upto = whole.orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    known = {c: F.when(F.col("value").isNotNull(), F.col(c)) for c in ("now", "before")}
    share = {c: F.sum(v).over(upto) / F.nullif(F.sum(v).over(whole), F.lit(0)) for c, v in known.items()}

    def missing(c: str):
        return F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col(c))), F.lit(0)) / F.sum(c)

    return (
        both.withColumn("apart", F.abs(share["now"] - share["before"]))
        .groupBy(F.col("of").alias("season"), "feature")
        .agg(missing("now").alias("missing"), missing("before").alias("missing_before"), F.max("apart").alias("drift"), F.sum("before").alias("_rows"))
        .where("_rows > 0")
        .drop("_rows")
    )
