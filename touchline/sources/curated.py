"""The curated match dataset: Parquet partitioned by Country, then League."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PARTITION_COLUMNS = ("Country", "League")


def write_curated(df: DataFrame, path: str, partition_by=PARTITION_COLUMNS) -> None:
    """Replace the whole dataset at ``path`` with ``df``, partitioned by
    ``partition_by``.

    Rows are rebalanced on the partition keys first, so each task writes
    whole partitions and few files, while adaptive execution splits a key
    that holds an outsized share of the rows instead of sending it to one
    task. Within each task rows are sorted by partition keys and date, which
    the writer needs anyway and which gives tight per-file date statistics
    for later filter pushdown. Static overwrite removes old partitions even
    when the session defaults to dynamic overwrite.
    """
    keys = list(partition_by)
    order = keys + (["Date"] if "Date" in df.columns else [])
    (
        df.hint("rebalance", *keys)
        .sortWithinPartitions(*order)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(*keys)
        .parquet(path)
    )


def curated_schema(spark: SparkSession, path: str, partition_by=PARTITION_COLUMNS) -> T.StructType:
    """Schema of the stored dataset with the partition keys first, as text.

    Spark would otherwise infer key types from folder names (``01`` becoming
    the number 1) and move the keys to the end.
    """
    stored = spark.read.parquet(path).schema
    keys = [T.StructField(k, T.StringType(), True) for k in partition_by]
    rest = [f for f in stored.fields if f.name not in partition_by]
    return T.StructType(keys + rest)


def read_curated(
    spark: SparkSession, path: str, partition_by=PARTITION_COLUMNS, schema: T.StructType | None = None
) -> DataFrame:
    """Read the stored dataset back in its original column order and types.

    An empty or null key comes back null (both are stored as the default
    partition). ``schema``, when the writer knows it, is used as given, which
    also reads back a dataset with no rows.
    """
    if schema is None:
        schema = curated_schema(spark, path, partition_by)
    else:
        keys = [T.StructField(k, T.StringType(), True) for k in partition_by]
        schema = T.StructType(
            [f for f in keys] + [f for f in schema.fields if f.name not in partition_by]
        )
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def read_partition(spark: SparkSession, path: str, country: str, league: str) -> DataFrame:
    """Rows of one (Country, League) partition.

    The equality filters on partition columns let the scan prune to the one
    folder (``PartitionFilters`` in the plan); no other folder is listed for
    data or opened.
    """
    df = read_curated(spark, path)
    return df.where((F.col("Country") == F.lit(country)) & (F.col("League") == F.lit(league)))


def partition_inventory(stored: DataFrame) -> DataFrame:
    """For each Country of a stored dataset, its League partitions sorted by
    code point with a null league first, and their number.

    Only partition columns are selected, so the scan reads file footers and no
    column data; pairs are made distinct before the per-country list is built.
    """
    pairs = stored.select("Country", "League").distinct()
    grouped = pairs.groupBy("Country").agg(
        F.sort_array(F.collect_list("League")).alias("_known"),
        F.max(F.col("League").isNull()).alias("_has_null"),
        F.count(F.lit(1)).cast("int").alias("league_count"),
    )
    leagues = F.when(
        F.col("_has_null"), F.concat(F.array(F.lit(None).cast("string")), F.col("_known"))
    ).otherwise(F.col("_known"))
    return grouped.select("Country", leagues.alias("leagues"), "league_count")


def data_files(spark: SparkSession, path: str) -> DataFrame:
    """``path`` and ``length`` of every data file under ``path``, recursively.

    Hidden and marker files (names starting with ``.`` or ``_``) are left out
    by the file listing. Only metadata columns are selected, so no file
    content is read; this works on any Hadoop-compatible file system.
    """
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(path)
        .select("path", "length")
    )


def storage_footprint(spark: SparkSession, datasets: dict[str, str]) -> DataFrame:
    """Files and bytes per named dataset, and the saving of ``curated`` against
    ``raw``: ``round(100 - 100 * curated / raw)`` half-up, on every row.

    One aggregate over the file listings gives all sizes in a single row,
    which is then unfolded into one row per dataset.
    """
    listing = None
    for name, p in datasets.items():
        part = data_files(spark, p).select(F.lit(name).alias("dataset"), "length")
        listing = part if listing is None else listing.unionByName(part)
    sizes = []
    for name in datasets:
        mine = F.col("dataset") == name
        sizes += [
            F.count_if(mine).alias(f"{name}__files"),
            F.coalesce(F.sum(F.when(mine, F.col("length"))), F.lit(0)).cast("long").alias(f"{name}__bytes"),
        ]
    totals = listing.agg(*sizes)
    if "raw" in datasets and "curated" in datasets:
        saving = F.round(
            F.lit(100.0) - F.lit(100.0) * F.col("curated__bytes") / F.col("raw__bytes")
        ).cast("int")
    else:
        saving = F.lit(None).cast("int")
    rows = F.array(
        *[
            F.struct(
                F.lit(name).alias("dataset"),
                F.col(f"{name}__files").alias("files"),
                F.col(f"{name}__bytes").alias("bytes"),
            )
            for name in datasets
        ]
    )
    return totals.select(F.inline(rows), saving.alias("saving_percent"))
