"""Quality rules from text statistics, with a robust multivariate outlier test.

Fixed rules reject very short and very repetitive texts. The others are
compared with their own language and source: a minimum-covariance-determinant
estimate describes the bulk of the group, and a text far from it by
Mahalanobis distance is rejected. Everything is column expressions and grouped
aggregates; the estimates are one small row per language and source."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.texts import WORD, join_on, words
from touchline.sources.tables import load_table, stored

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Share of a group that the estimate rests on, and what makes the covariance of
# that share consistent for normal data in four dimensions.
CORE_SHARE = 0.75
CORE_SCALE = 1.49
STEPS = 3
# 99.99 % of normal data in four dimensions lie within this squared distance.
MAX_DISTANCE = 23.5

# Spread below which a difference means nothing, per feature. It keeps the
# covariance regular where a statistic is the same in most texts.
SPREAD = {"word_length": 0.1, "symbols": 0.05, "repeated_lines": 0.15, "repeated_words": 0.15}
FEATURES = tuple(SPREAD)


def text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without its text, plus ``n_words``, ``word_chars``,
    ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words`` of the whole text.

    Equal 3-word windows are found within the row: each window becomes one
    number, its hash in the high bits and its position in the low ones, so
    that equal windows are neighbours once the numbers are sorted. The cost
    stays near-linear for very long texts and nothing is shuffled."""
    rest = [c for c in docs.columns if c != text]
    raw = F.coalesce(F.col(text), F.lit(""))
    # Steps refer to earlier columns several times, so Spark keeps them apart
    # and computes each array once per row.
    step = docs.select(
        *rest,
        words(F.col(text)).alias("_words"),
        F.filter(F.split(raw, "\n"), lambda x: x.rlike(WORD)).alias("_lines"),
        F.length(F.regexp_replace(raw, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
    )
    step = step.select(
        *rest,
        "n_symbols",
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.transform("_words", lambda w: F.xxhash64(w)).alias("_hashes"),
        F.length(F.bin(F.size("_words").cast("long"))).alias("_bits"),
    )
    bits = F.col("_bits")

    def with_next(a: str, f) -> Column:
        """``f`` of every element and the one after it."""
        return F.zip_with(F.slice(a, 1, F.greatest(F.size(a) - 1, F.lit(0))), F.slice(a, 2, F.greatest(F.size(a), F.lit(1))), f)

    step = step.withColumn("_pairs", with_next("_hashes", lambda x, y: F.xxhash64(x, y)))
    step = step.withColumn("_triples", with_next("_pairs", lambda x, y: F.xxhash64(x, y)))
    numbered = F.transform("_triples", lambda x, i: F.call_function("shiftleft", x, bits).bitwiseOR(i.cast("long")))
    step = step.withColumn("_windows", F.sort_array(numbered))
    position = F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1

    def places_if_equal(x: Column, y: Column) -> Column:
        equal = F.call_function("shiftright", x.bitwiseXOR(y), bits) == 0
        return F.when(equal, F.array(x.bitwiseAND(position), y.bitwiseAND(position)))

    places = F.flatten(F.array_compact(with_next("_windows", places_if_equal)))
    step = step.withColumn("_at", F.sort_array(F.array_distinct(places)))
    covered = with_next("_at", lambda i, j: F.least(F.lit(3), j - i))
    total = F.aggregate(covered, F.when(F.size("_at") > 0, F.lit(3)).otherwise(F.lit(0)).cast("long"), lambda a, x: a + x)
    return step.select(*rest, "n_words", "word_chars", "n_symbols", "n_dup_lines", total.alias("n_repeat_words"))


def _features() -> dict[str, Column]:
    n = F.greatest(F.col("n_words"), F.lit(1))
    return {
        "word_length": F.log(F.greatest(F.col("word_chars"), F.lit(1)) / n),
        "symbols": F.log1p(F.col("n_symbols") / n),
        "repeated_lines": F.log1p(F.col("n_dup_lines") / n * 10),
        "repeated_words": F.sqrt(F.col("n_repeat_words") / n),
    }


def _distance(rows: DataFrame) -> DataFrame:
    """Adds the squared Mahalanobis ``distance`` from the joined estimate, by
    forward substitution through its Cholesky factor."""
    for i, f in enumerate(FEATURES):
        rest = F.col(f) - F.col(f"m{i}")
        for j in range(i):
            rest -= F.col(f"l{i}{j}") * F.col(f"y{j}")
        rows = rows.withColumn(f"y{i}", rest / F.col(f"l{i}{i}"))
    return rows.withColumn("distance", sum((F.col(f"y{i}") * F.col(f"y{i}") for i in range(1, len(FEATURES))), F.col("y0") * F.col("y0")))


def _factor(model: DataFrame) -> DataFrame:
    """Cholesky factor l of the covariance c, plus the least spread."""
    for i, f in enumerate(FEATURES):
        for j in range(i + 1):
            c = F.col(f"c{i}{j}") + (SPREAD[f] ** 2 if i == j else 0)
            for k in range(j):
                c -= F.col(f"l{i}{k}") * F.col(f"l{j}{k}")
            model = model.withColumn(f"l{i}{j}", F.sqrt(F.greatest(c, F.lit(SPREAD[f] ** 2 / 100))) if i == j else c / F.col(f"l{j}{j}"))
    return model


def _with(rows: DataFrame, per_group: DataFrame) -> DataFrame:
    """Joins one row per language and source; a null is a group of its own."""
    return join_on(rows, per_group, ("lang", "source"), "left")


def group_estimates(rows: DataFrame, core_share: float = CORE_SHARE, steps: int = STEPS) -> DataFrame:
    """Centre and Cholesky factor of the features per ``lang`` and ``source``.

    Starts from medians and their absolute deviations; each step then
    re-estimates mean and covariance from the ``core_share`` of rows nearest to
    the last estimate, which never raises the covariance determinant."""
    k = range(len(FEATURES))
    centre = stored(
        rows.groupBy("lang", "source").agg(*[F.percentile_approx(f, 0.5).alias(f"m{i}") for i, f in enumerate(FEATURES)]), "centres"
    )
    spread = [F.percentile_approx(F.abs(F.col(f) - F.col(f"m{i}")), 0.5).alias(f"d{i}") for i, f in enumerate(FEATURES)]
    model = _with(centre, _with(rows, centre).groupBy("lang", "source").agg(*spread))
    zero = F.lit(0.0)
    model = model.select(
        "lang", "source", *[f"m{i}" for i in k], *[((1.4826 * F.col(f"d{i}")) ** 2 if i == j else zero).alias(f"c{i}{j}") for i in k for j in range(i + 1)]
    )
    for _ in range(steps):
        model = stored(_factor(model), "estimates")
        near = _distance(_with(rows, model)).select("lang", "source", *FEATURES, "distance")
        cut = stored(near.groupBy("lang", "source").agg(F.percentile_approx("distance", core_share, 1000).alias("cut")), "cores")
        core = _with(near, cut).where(F.col("distance") <= F.col("cut"))
        model = core.groupBy("lang", "source").agg(
            *[F.avg(f).alias(f"m{i}") for i, f in enumerate(FEATURES)],
            *[(CORE_SCALE * F.covar_pop(FEATURES[i], FEATURES[j])).alias(f"c{i}{j}") for i in k for j in range(i + 1)],
        )
    return stored(_factor(model), "estimates")


def judge_statistics(docs: DataFrame, max_distance: float = MAX_DISTANCE) -> DataFrame:
    """One row per document: ``doc_id``, its text statistics, ``base_failed``
    (too short, or mostly repeated word windows), the squared ``distance`` from
    its language and source, and ``kept``.

    A null or empty text has no words and fails the fixed rules. Null languages
    or sources form groups of their own. Only texts that pass the fixed rules
    shape the estimates. Repeated rows are judged alike; other columns are
    ignored."""
    stats = text_statistics(docs.select("doc_id", "lang", "source", "text"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    rows = stored(stats.withColumn("base_failed", failed), "text-statistics").withColumns(_features())
    model = group_estimates(rows.where(~F.col("base_failed")))
    return _distance(_with(rows, model)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        (~F.col("base_failed") & (F.coalesce(F.col("distance"), F.lit(0.0)) <= max_distance)).alias("kept"),
        "distance",
    )


def judge_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Text statistics and the verdict of the quality rules for all documents."""
    return judge_statistics(load_table(spark, sf_dir, "documents"))
