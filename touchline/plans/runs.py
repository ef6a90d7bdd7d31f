"""The training-run log: normalising nested run records, storing and reading
the flat log, and summarising run times and accuracy per model family.

The summaries are single scans with partial aggregation; the three resource
factors are unfolded per row (``inline``) so one grouping covers them all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.functions.numbers import MEMORY_PATTERN, memory_mb
from touchline.sources.runlog import RUN_LOG_COLUMNS, read_run_log as read_log, typed_by_name, write_run_log
from touchline.sources.tables import load_table, table_path, workspace

FACTORS = ("executor_memory_size", "driver_memory_size", "cores")
TIME_MEASURES = ("training_time", "prediction_time", "total_time")

# ------------------------------------------------------------- normalising


def last_wins_map(entries: Column) -> Column:
    """An array of (name, value) structs as a map, the last occurrence of a
    repeated name winning; null names are left out, and a null or empty
    array gives null."""
    named = F.filter(entries, lambda e: e["name"].isNotNull())
    last = F.filter(
        named,
        lambda e, i: ~F.exists(F.slice(named, i + 2, F.size(named) + 1), lambda o: o["name"] == e["name"]),
    )
    return F.when(F.size(last) > 0, F.map_from_entries(last))


def normalize_runs(runs: DataFrame) -> DataFrame:
    """Nested training-run records as flat run-log rows.

    Memory text becomes whole MB (1g = 1000, truncated), accuracy a whole
    percent and times whole milliseconds (both truncated). Tree settings are
    kept only for ``gbt`` runs, with 3 and 16 standing for unset or 0.
    """
    model = F.col("config.model")
    gbt = model["model_type"] == "gbt"
    depth = F.when(gbt, F.when(F.coalesce(model["max_depth"], F.lit(0)) == 0, 3).otherwise(model["max_depth"]))
    bins = F.when(gbt, F.when(F.coalesce(model["max_bins"], F.lit(0)) == 0, 16).otherwise(model["max_bins"]))
    m = F.col("metrics")
    return runs.select(
        "run_id",
        F.col("config.cores").alias("cores"),
        memory_mb(F.col("config.executor_memory_size")).alias("executor_memory_size"),
        memory_mb(F.col("config.driver_memory_size")).alias("driver_memory_size"),
        F.col("config.instances").alias("instances"),
        model["model_type"].alias("model_type"),
        model["max_iter"].alias("max_iter"),
        model["parallelism"].alias("parallelism"),
        memory_mb(model["max_memory"]).alias("max_memory"),
        depth.cast("int").alias("max_depth"),
        bins.cast("int").alias("max_bins"),
        F.col("config.test_size").alias("test_size"),
        F.col("config.train_size").alias("train_size"),
        (m["accuracy"] * 100).try_cast("int").alias("accuracy"),
        *[(m[t] * 1000).try_cast("long").alias(t) for t in TIME_MEASURES],
        last_wins_map(F.col("resource_metrics")).alias("extras"),
    )


def _memory_sql(expr: str) -> str:
    t = f"trim({expr})"
    return (
        f"(CASE WHEN regexp_full_match({t}, '{MEMORY_PATTERN[1:-1]}') THEN "
        f"CAST(trunc(CAST(regexp_extract({t}, '{MEMORY_PATTERN}', 1) AS DOUBLE) * "
        f"CASE WHEN lower(regexp_extract({t}, '{MEMORY_PATTERN}', 3)) = 'g' THEN 1000.0 ELSE 1.0 END) AS INTEGER) END)"
    )


_NORMALIZED_FLAT_SQL = f"""
SELECT run_id, config.cores AS cores,
  {_memory_sql('config.executor_memory_size')} AS executor_memory_size,
  {_memory_sql('config.driver_memory_size')} AS driver_memory_size,
  config.instances AS instances, config.model.model_type AS model_type,
  config.model.max_iter AS max_iter, config.model.parallelism AS parallelism,
  {_memory_sql('config.model.max_memory')} AS max_memory,
  CASE WHEN config.model.model_type = 'gbt' THEN CASE WHEN coalesce(config.model.max_depth, 0) = 0 THEN 3 ELSE config.model.max_depth END END AS max_depth,
  CASE WHEN config.model.model_type = 'gbt' THEN CASE WHEN coalesce(config.model.max_bins, 0) = 0 THEN 16 ELSE config.model.max_bins END END AS max_bins,
  config.test_size AS test_size, config.train_size AS train_size,
  CAST(trunc(metrics.accuracy * 100) AS INTEGER) AS accuracy,
  CAST(trunc(metrics.training_time * 1000) AS BIGINT) AS training_time,
  CAST(trunc(metrics.prediction_time * 1000) AS BIGINT) AS prediction_time,
  CAST(trunc(metrics.total_time * 1000) AS BIGINT) AS total_time
FROM training_runs
"""

NORMALIZE_RUN_LOG_SQL = f"""
WITH e AS (SELECT run_id, unnest(resource_metrics) AS e, unnest(generate_series(1, len(resource_metrics))) AS pos
           FROM training_runs),
l AS (SELECT run_id, e.name AS name, arg_max(e.value, pos) AS value FROM e WHERE e.name IS NOT NULL GROUP BY run_id, e.name),
x AS (SELECT run_id, map_from_entries(list({{'k': name, 'v': value}})) AS extras FROM l GROUP BY run_id)
SELECT f.*, x.extras FROM ({_NORMALIZED_FLAT_SQL}) f LEFT JOIN x USING (run_id)
"""


def normalize_run_log(spark: SparkSession, tables: str) -> DataFrame:
    """Flat run-log rows from the nested training-run records."""
    return normalize_runs(load_table(spark, tables, "training_runs"))


RECORDED_COLUMNS = tuple(n for n, _ in RUN_LOG_COLUMNS) + ("test_size", "train_size", "run_id")
RECORDED_SCHEMA = RUN_LOG_COLUMNS + (("test_size", "double"), ("train_size", "double"), ("run_id", "bigint"))

RECORD_TRAINING_RUNS_SQL = f"SELECT {', '.join(RECORDED_COLUMNS)} FROM ({_NORMALIZED_FLAT_SQL})"


def record_runs(runs: DataFrame, path: str) -> None:
    """Store normalised runs as a flat CSV run log at ``path``, replacing it."""
    write_run_log(normalize_runs(runs).select(*RECORDED_COLUMNS), path)


def record_training_runs(spark: SparkSession, tables: str) -> DataFrame:
    """Write the normalised runs as a CSV run log and return the rows read
    back from it."""
    path = workspace(spark, "run-log")
    record_runs(load_table(spark, tables, "training_runs"), path)
    return read_log(spark, path, "csv", RECORDED_SCHEMA)


READ_RUN_LOG_SQL = f"""
SELECT {', '.join(f'CAST(trunc({n}) AS INTEGER) AS {n}' if n in ('max_depth', 'max_bins') else n for n, _ in RUN_LOG_COLUMNS)}
FROM run_log
"""


def read_run_log(spark: SparkSession, tables: str) -> DataFrame:
    """The stored run log with its declared schema."""
    return read_log(spark, table_path(tables, "run_log"))


# --------------------------------------------------------- the lasting log

LASTING_COLUMNS = (("run_id", "bigint"), ("status", "string"), *RUN_LOG_COLUMNS, ("test_size", "double"), ("train_size", "double"))

EXTEND_RUN_LOG_SQL = f"""
SELECT NULL::BIGINT AS run_id, 'ok' AS status, *, NULL::DOUBLE AS test_size, NULL::DOUBLE AS train_size FROM ({READ_RUN_LOG_SQL})
UNION ALL
SELECT run_id, CASE WHEN metrics IS NULL THEN 'failed' ELSE 'ok' END, {', '.join(n for n, _ in RUN_LOG_COLUMNS)}, test_size, train_size
FROM ({_NORMALIZED_FLAT_SQL}) JOIN (SELECT run_id, metrics FROM training_runs) USING (run_id)
"""


def read_lasting_log(spark: SparkSession, path: str) -> DataFrame:
    """The whole log at ``path``. Its files may lack columns that runs were not
    logged with at the time, such as ``cores``: these are null."""
    return typed_by_name(spark.read.option("mergeSchema", True).parquet(path), LASTING_COLUMNS)


def add_earlier_log(log: DataFrame, path: str) -> None:
    """Add the rows of a flat run log from before runs had ids, in its own columns.
    As nothing tells such rows apart, adding them twice logs them twice."""
    known = [(n, t) for n, t in LASTING_COLUMNS if n in log.columns]
    typed_by_name(log, known).withColumn("status", F.lit("ok")).write.mode("append").parquet(path)


def add_runs(runs: DataFrame, path: str) -> None:
    """Add recorded runs whose ``run_id`` the log at ``path`` lacks, failed ones
    included. Files already there are never changed, so adding a series again, or
    after a run that broke off, completes the log and repeats nothing."""
    spark = runs.sparkSession
    status = runs.select("run_id", F.when(F.col("metrics").isNull(), "failed").otherwise("ok").alias("status"))
    rows = normalize_runs(runs).dropDuplicates(["run_id"]).join(status.dropDuplicates(["run_id"]), "run_id")
    new = rows.join(read_lasting_log(spark, path).select("run_id"), "run_id", "left_anti")
    new.select(*[n for n, _ in LASTING_COLUMNS]).write.mode("append").parquet(path)


def extend_run_log(spark: SparkSession, tables: str) -> DataFrame:
    """The run log of earlier series with the newly recorded runs added to it."""
    path = workspace(spark, "lasting-log")
    add_earlier_log(load_table(spark, tables, "run_log"), path)
    add_runs(load_table(spark, tables, "training_runs"), path)
    return read_lasting_log(spark, path)


# ------------------------------------------------------------- summaries

FILTER_RUNS_BY_MODEL_SQL = "SELECT * FROM run_log WHERE model_type = 'gbt'"


def runs_of_model(log: DataFrame, model_type: str) -> DataFrame:
    """Rows of one model family, exact case; a null family never matches."""
    return log.where(F.col("model_type") == F.lit(model_type))


def filter_runs_by_model(spark: SparkSession, tables: str, model_type: str = "gbt") -> DataFrame:
    """Run-log rows of one model family, unchanged."""
    return runs_of_model(load_table(spark, tables, "run_log"), model_type)


def by_factor(log: DataFrame, measures: dict[str, Column], factors=FACTORS) -> DataFrame:
    """Per model family, resource factor and level: ``runs`` and ``measures``.

    Each row is unfolded into one (factor, level) row per factor, so a single
    scan and a single grouping serve every factor; rows with a null family or
    a null level are left out of that factor only. A factor that the log has no
    column for is left out, as logs once had no ``cores``.
    """
    levels = F.array(
        *[F.struct(F.lit(f).alias("factor"), F.col(f).cast("int").alias("level")) for f in factors if f in log.columns]
    )
    unfolded = log.select(F.inline(levels), *[F.col(c) for c in log.columns])
    return (
        unfolded.where(F.col("model_type").isNotNull() & F.col("level").isNotNull())
        .groupBy("model_type", "factor", "level")
        .agg(F.count(F.lit(1)).alias("runs"), *[agg.alias(name) for name, agg in measures.items()])
    )


def _by_factor_sql(measures: str) -> str:
    parts = [
        f"SELECT model_type, '{f}' AS factor, CAST({f} AS INTEGER) AS level, count(*) AS runs, {measures} "
        f"FROM run_log WHERE model_type IS NOT NULL AND {f} IS NOT NULL GROUP BY ALL"
        for f in FACTORS
    ]
    return "\nUNION ALL\n".join(parts)


MEAN_TIME_BY_FACTOR_SQL = _by_factor_sql("avg(total_time) AS mean_total_time")
MEAN_ACCURACY_BY_FACTOR_SQL = _by_factor_sql("avg(accuracy) AS mean_accuracy")
SUMMARIZE_RUN_LOG_SQL = _by_factor_sql("avg(total_time) AS mean_total_time, avg(accuracy) AS mean_accuracy")


def mean_time_by_factor(spark: SparkSession, tables: str) -> DataFrame:
    """Mean total run time per model family and resource level."""
    log = load_table(spark, tables, "run_log")
    return by_factor(log, {"mean_total_time": F.avg("total_time")})


def mean_accuracy_by_factor(spark: SparkSession, tables: str) -> DataFrame:
    """Mean logged accuracy per model family and resource level."""
    log = load_table(spark, tables, "run_log")
    return by_factor(log, {"mean_accuracy": F.avg("accuracy")})


def summarize_run_log(spark: SparkSession, tables: str) -> DataFrame:
    """Mean time and mean accuracy per model family and resource level, from
    one scan of the log read with its declared schema."""
    log = read_log(spark, table_path(tables, "run_log"))
    return by_factor(log, {"mean_total_time": F.avg("total_time"), "mean_accuracy": F.avg("accuracy")})


_EXPLAIN_PARTS = "\nUNION ALL\n".join(
    f"SELECT model_type, '{f}' AS factor, CAST({f} AS INTEGER) AS level, total_time AS t FROM run_log WHERE model_type IS NOT NULL AND {f} IS NOT NULL"
    for f in FACTORS
)
EXPLAIN_RUN_TIMES_SQL = f"""
WITH r AS ({_EXPLAIN_PARTS}),
m AS (SELECT *, avg(t) OVER (PARTITION BY model_type, factor, level) AS own, avg(t) OVER (PARTITION BY model_type, factor) AS mean FROM r)
SELECT model_type, factor, count(*) AS runs, count(DISTINCT level) AS levels, arg_min(level, (own, level)) AS best_level,
  CASE WHEN min(t) < max(t) THEN sum((own - mean) ** 2) / sum((t - mean) ** 2) END AS explained,
  CASE WHEN count(*) > 1 THEN (count(DISTINCT level) - 1) / (count(*) - 1) END AS by_chance
FROM m GROUP BY ALL
"""


def explained_times(log: DataFrame) -> DataFrame:
    """Per model family and resource factor, the share of the variation in total run
    time that the factor's levels explain, beside the share to expect ``by_chance``
    from a factor without effect, and the level with the lowest mean time.

    The variation splits into that between levels and that within them, so one row
    per level is enough for both."""
    time = F.col("total_time")
    levels = by_factor(
        log, {"mean": F.avg(time), "within": F.var_pop(time) * F.count(time), "least": F.min(time), "most": F.max(time)}
    )
    whole = Window.partitionBy("model_type", "factor")
    overall = F.sum(F.col("runs") * F.col("mean")).over(whole) / F.sum("runs").over(whole)
    between, within = F.sum("between"), F.sum("within")
    return (
        levels.withColumn("between", F.col("runs") * F.pow(F.col("mean") - overall, F.lit(2)))
        .groupBy("model_type", "factor")
        .agg(
            F.sum("runs").alias("runs"),
            F.count("*").alias("levels"),
            F.min_by("level", F.struct("mean", "level")).alias("best_level"),
            F.when(F.min("least") < F.max("most"), between / (between + within)).alias("explained"),
        )
        .withColumn("by_chance", F.when(F.col("runs") > 1, (F.col("levels") - 1) / (F.col("runs") - 1)))
    )


def explain_run_times(spark: SparkSession, tables: str) -> DataFrame:
    """Whether memory and cores affect run times, or the differences are chance."""
    return explained_times(load_table(spark, tables, "run_log"))


def exact_median(df: DataFrame, groups: list[str], value: str) -> DataFrame:
    """Exact median of ``value`` per group: the middle value, or the mean of
    the two middle values for an even count.

    Values are first counted per (group, value), so the running window that
    locates the middle ranks sees each distinct value once; a group's task
    holds its distinct values, never all of its rows.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(*groups, value).agg(F.count(F.lit(1)).alias("_c"))
    upto = Window.partitionBy(*groups).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy(*groups)
    ranked = counts.select(
        *groups,
        value,
        F.sum("_c").over(upto).alias("_cum"),
        F.sum("_c").over(whole).alias("_n"),
    )
    low = F.floor((F.col("_n") + 1) / 2)
    high = F.ceil((F.col("_n") + 1) / 2)
    return ranked.groupBy(*groups).agg(
        ((F.min(F.when(F.col("_cum") >= low, F.col(value))) + F.min(F.when(F.col("_cum") >= high, F.col(value)))) / 2.0).alias("median")
    )


RUN_TIME_STATISTICS_SQL = "\nUNION ALL\n".join(
    f"SELECT model_type, '{t}' AS measure, count(*) AS runs, avg({t}) AS mean, median({t}) AS median, "
    f"min({t}) AS min, max({t}) AS max FROM run_log WHERE model_type IS NOT NULL GROUP BY model_type"
    for t in TIME_MEASURES
)


def run_time_statistics(spark: SparkSession, tables: str) -> DataFrame:
    """Runs, mean, exact median, minimum and maximum of fit, predict and total
    time per model family."""
    log = load_table(spark, tables, "run_log").where(F.col("model_type").isNotNull())
    measures = F.array(*[F.struct(F.lit(t).alias("measure"), F.col(t).alias("v")) for t in TIME_MEASURES])
    long = log.select("model_type", F.inline(measures))
    stats = long.groupBy("model_type", "measure").agg(
        F.count(F.lit(1)).alias("runs"),
        F.avg("v").alias("mean"),
        F.min("v").alias("min"),
        F.max("v").alias("max"),
    )
    med = exact_median(long, ["model_type", "measure"], "v")
    return stats.join(med, ["model_type", "measure"], "left").select(
        "model_type", "measure", "runs", "mean", "median", "min", "max"
    )


MEDIAN_ACCURACY = 10_000


def approx_median_run_times(spark: SparkSession, tables: str) -> DataFrame:
    """Median fit and total time per model family from a mergeable quantile
    sketch (rank error 1/10,000 of the runs) and the exact run count."""
    log = load_table(spark, tables, "run_log").where(F.col("model_type").isNotNull())
    return log.groupBy("model_type").agg(
        F.count(F.lit(1)).alias("runs"),
        F.percentile_approx("training_time", 0.5, MEDIAN_ACCURACY).cast("long").alias("median_training_time"),
        F.percentile_approx("total_time", 0.5, MEDIAN_ACCURACY).cast("long").alias("median_total_time"),
    )


FASTEST_RUN_PER_MODEL_SQL = """
SELECT model_type, total_time, training_time, cores, executor_memory_size, driver_memory_size FROM (
  SELECT *, row_number() OVER (PARTITION BY model_type ORDER BY total_time, cores NULLS LAST,
    executor_memory_size, driver_memory_size, training_time) AS rn
  FROM run_log WHERE model_type IS NOT NULL) WHERE rn = 1
"""


def fastest_run_per_model(spark: SparkSession, tables: str) -> DataFrame:
    """Each model family's fastest run and its resources: a struct minimum,
    combined map-side, ordered by total time, then fewest cores (unknown
    last), executor memory, driver memory and fit time."""
    log = load_table(spark, tables, "run_log").where(F.col("model_type").isNotNull())
    best = F.min(
        F.struct(
            F.col("total_time").alias("total_time"),
            F.col("cores").isNull().alias("_no_cores"),
            F.col("cores").alias("cores"),
            F.col("executor_memory_size").alias("executor_memory_size"),
            F.col("driver_memory_size").alias("driver_memory_size"),
            F.col("training_time").alias("training_time"),
        )
    )
    return log.groupBy("model_type").agg(best.alias("b")).select(
        "model_type",
        "b.total_time",
        "b.training_time",
        "b.cores",
        "b.executor_memory_size",
        "b.driver_memory_size",
    )


MODEL_TIME_RATIO_SQL = """
SELECT count(*) FILTER (WHERE model_type = 'gbt') AS gbt_runs,
  count(*) FILTER (WHERE model_type = 'logistic') AS logistic_runs,
  avg(total_time) FILTER (WHERE model_type = 'gbt') / avg(total_time) FILTER (WHERE model_type = 'logistic') AS total_ratio,
  avg(training_time) FILTER (WHERE model_type = 'gbt') / avg(training_time) FILTER (WHERE model_type = 'logistic') AS fit_ratio
FROM run_log
"""


def model_time_ratio(spark: SparkSession, tables: str) -> DataFrame:
    """How many times slower boosted trees run than logistic regression."""
    log = load_table(spark, tables, "run_log")
    gbt = F.col("model_type") == "gbt"
    lr = F.col("model_type") == "logistic"
    return log.agg(
        F.count_if(gbt).alias("gbt_runs"),
        F.count_if(lr).alias("logistic_runs"),
        (F.avg(F.when(gbt, F.col("total_time"))) / F.avg(F.when(lr, F.col("total_time")))).alias("total_ratio"),
        (F.avg(F.when(gbt, F.col("training_time"))) / F.avg(F.when(lr, F.col("training_time")))).alias("fit_ratio"),
    )


FAILED_RUNS_SQL = """
SELECT run_id, started_at, config.model.model_type AS model_type, config.model.max_iter AS max_iter,
  config.cores AS cores FROM training_runs WHERE metrics IS NULL
"""


def failed_runs(spark: SparkSession, tables: str) -> DataFrame:
    """Training runs that produced no metrics, with what is needed to rerun."""
    runs = load_table(spark, tables, "training_runs")
    return runs.where(F.col("metrics").isNull()).select(
        "run_id",
        "started_at",
        F.col("config.model.model_type").alias("model_type"),
        F.col("config.model.max_iter").alias("max_iter"),
        F.col("config.cores").alias("cores"),
    )
