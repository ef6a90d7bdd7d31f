"""Mix sources to target weights, to the exact word where lengths allow it.

Every source gets a word budget from its weight. Whole passes over the source
use up most of it; what remains is a subset-sum problem over the source's
histogram of document lengths, solved by a bounded knapsack. Documents of the
chosen lengths are then picked by a seeded hash order, so reruns agree."""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.llm.texts import join_on, word_count
from touchline.sources.tables import load_table, stored

WEIGHTS = (5, 2, 1)
BUDGET_SHARE = 1.5
MAX_PASSES = 2
SEED = 17

# Words of budget that the knapsack settles exactly. What exceeds it is first
# spent evenly over all lengths and then on the longest documents.
KNAPSACK_WORDS = 1 << 16

# Slices of the hash order in which the documents of one length are counted,
# so that no task ranks all documents of a very common length.
SLICES = 256

_PLAN = "source string, size long, take long, passes long"


def source_targets(
    totals: DataFrame, weights: Sequence[float], budget_share: float, max_passes: float
) -> DataFrame:
    """Adds ``target`` to one row per source with its ``source_size``.

    The budget is split by weight; a target stops at ``max_passes`` times its
    source, and the excess goes to the others by weight until none is above.
    In order of cap per weight, the capped sources come first; the first
    source below its cap fixes the words per weight of all that follow. Among
    sources of equal cap per weight that is the one with the highest level."""
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    by_cap = Window.orderBy("cap_per_weight", F.col("source").isNull(), "source")
    everything = Window.partitionBy()
    before, after = by_cap.rowsBetween(Window.unboundedPreceding, -1), by_cap.rowsBetween(0, Window.unboundedFollowing)
    weight = F.element_at(
        F.array(*[F.lit(float(w)) for w in weights]), ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int")
    )
    level = (F.sum("source_size").over(everything) * budget_share - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum(
        "weight"
    ).over(after)
    return (
        totals.withColumn("weight", weight)
        .withColumn("cap", F.col("source_size") * float(max_passes))
        .withColumn("cap_per_weight", F.col("cap") / F.col("weight"))
        .withColumn("level", level)
        .withColumn("level", F.min(F.when(F.col("level") < F.col("cap_per_weight"), F.struct("cap_per_weight", -F.col("level")))).over(everything)["col2"])
        .select(
            "source",
            "source_size",
            F.least(F.col("cap"), F.coalesce(-F.col("level") * F.col("weight"), F.col("cap"))).alias("target"),
        )
    )


def choose_lengths(sizes: list[int], counts: list[int], budget: int) -> list[int]:
    """How many documents of each size to take, so that their sizes sum to
    ``budget`` or to the nearest sum below it. The knapsack settles the last
    ``KNAPSACK_WORDS`` of the budget, so smaller budgets are met as well as they can be."""
    total = sum(s * c for s, c in zip(sizes, counts))
    if total <= budget:
        return list(counts)
    take = [c * max(budget - KNAPSACK_WORDS, 0) // total for c in counts]
    left = budget - sum(s * t for s, t in zip(sizes, take))
    order = sorted(range(len(sizes)), key=lambda i: -sizes[i])
    for i in order:
        if left <= KNAPSACK_WORDS:
            break
        if sizes[i]:
            more = min(counts[i] - take[i], (left - KNAPSACK_WORDS) // sizes[i])
            take[i] += more
            left -= more * sizes[i]
    # Bit b of ``reach`` is set if some choice sums to b words. Powers of two
    # of each length keep the number of steps logarithmic in its count.
    full, reach, steps = (1 << (left + 1)) - 1, 1, []
    for i in order:
        spare, part = min(counts[i] - take[i], left // sizes[i] if sizes[i] else 0), 1
        while spare > 0 and not reach >> left:
            n = min(part, spare)
            steps.append((i, n, reach))
            reach |= (reach << n * sizes[i]) & full
            spare -= n
            part *= 2
    at = reach.bit_length() - 1
    for i, n, earlier in reversed(steps):
        if not earlier >> at & 1:
            take[i] += n
            at -= n * sizes[i]
    return take


def _plan_source(lengths: pd.DataFrame) -> pd.DataFrame:
    lengths = lengths.sort_values("size")
    sizes, counts = lengths["size"].tolist(), lengths["count"].tolist()
    whole = sum(s * c for s, c in zip(sizes, counts))
    passes, budget = divmod(int(lengths["target"].iloc[0] + 0.5), whole) if whole else (0, 0)
    return pd.DataFrame(
        {"source": lengths["source"], "size": sizes, "take": choose_lengths(sizes, counts, budget), "passes": passes}
    )


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    budget_share: float = BUDGET_SHARE,
    max_passes: int = MAX_PASSES,
    seed: int = SEED,
) -> DataFrame:
    """One row per document: ``doc_id``, ``source``, its ``size`` in words,
    ``source_size``, the source's ``target`` and the words ``taken`` from it,
    a whole multiple of its size.

    Weights go to the sources in code point order, a null source last. Null or
    empty texts have size 0 and give no words; a source of only such texts has
    target 0. Repeated rows are documents of their own. Other columns of
    ``docs`` are ignored."""
    order = F.xxhash64(F.lit(seed), "doc_id")
    sized = stored(
        docs.select("doc_id", "source", word_count(F.col("text")).alias("size")).withColumn("order", order),
        "mix-sizes",
    ).withColumn("slice", F.pmod(F.shiftright("order", 40), F.lit(SLICES)))
    slices = sized.groupBy("source", "size", "slice").agg(F.count("*").alias("count"))
    slices = stored(slices, "mix-slices")
    lengths = slices.groupBy("source", "size").agg(F.sum("count").alias("count"))
    totals = lengths.groupBy("source").agg(F.sum(F.col("size") * F.col("count")).alias("source_size"))
    targets = stored(source_targets(totals, weights, budget_share, max_passes), "mix-targets")

    plan = join_on(lengths, targets, ("source",)).groupBy("source").applyInPandas(_plan_source, _PLAN)
    earlier = Window.partitionBy("source", "size").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("count").over(earlier), F.lit(0))
    quotas = join_on(slices.withColumn("before", before), plan, ("source", "size")).select(
        "source", "size", "slice", (F.col("take") - F.col("before")).alias("quota"), "passes"
    )
    rank = F.row_number().over(Window.partitionBy("source", "size", "slice").orderBy("order", "doc_id"))
    chosen = join_on(sized, quotas, ("source", "size", "slice")).withColumn("rank", rank)
    passes = F.col("passes") + (F.col("rank") <= F.col("quota")).cast("long")
    return join_on(chosen, targets, ("source",)).select(
        "doc_id", "source", "size", "source_size", "target", (F.col("size") * passes).alias("taken")
    )


def mix_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The mixture over all documents: how many words each contributes."""
    return mix_sources(load_table(spark, sf_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )
