"""Raw input tables and the shared working folder.

Tables are stored one dataset per name under a folder (``<folder>/<name>.parquet``,
a file or a directory of part files). Columns are selected by name, never by
position, so extra source columns or a different column order do not matter.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The raw match record columns in delivery order, with their types.
MATCH_COLUMNS: tuple[tuple[str, str], ...] = (
    ("Division", "string"),
    ("MatchDate", "string"),
    ("MatchTime", "string"),
    ("HomeTeam", "string"),
    ("AwayTeam", "string"),
    ("HomeElo", "double"),
    ("AwayElo", "double"),
    ("Form3Home", "double"),
    ("Form5Home", "double"),
    ("Form3Away", "double"),
    ("Form5Away", "double"),
    ("FTHome", "int"),
    ("FTAway", "int"),
    ("FTResult", "string"),
    ("HTHome", "int"),
    ("HTAway", "int"),
    ("HTResult", "string"),
    ("HomeShots", "int"),
    ("AwayShots", "int"),
    ("HomeFouls", "int"),
    ("AwayFouls", "int"),
    ("HomeCorners", "int"),
    ("AwayCorners", "int"),
    ("HomeYellow", "int"),
    ("AwayYellow", "int"),
    ("HomeRed", "int"),
    ("AwayRed", "int"),
    ("OddHome", "double"),
    ("OddDraw", "double"),
    ("OddAway", "double"),
    ("MaxHome", "double"),
    ("MaxDraw", "double"),
    ("MaxAway", "double"),
    ("Over25", "double"),
    ("Under25", "double"),
    ("MaxOver25", "double"),
    ("MaxUnder25", "double"),
    ("HandiSize", "double"),
    ("HandiHome", "double"),
    ("HandiAway", "double"),
)

RATING_COLUMNS: tuple[tuple[str, str], ...] = (
    ("date", "string"),
    ("club", "string"),
    ("country", "string"),
    ("elo", "double"),
)

_TYPES = {"string": T.StringType(), "double": T.DoubleType(), "int": T.IntegerType()}

MATCHES_SCHEMA = T.StructType([T.StructField(n, _TYPES[t], True) for n, t in MATCH_COLUMNS])


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` under ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one stored table as it is."""
    return spark.read.parquet(table_path(folder, name))


def _typed(df: DataFrame, columns: tuple[tuple[str, str], ...], keep_extra: bool) -> DataFrame:
    """Select known columns by name with their declared types; a known column
    missing from the source comes back null. Extra source columns follow,
    unchanged, when ``keep_extra`` is set."""
    present = set(df.columns)
    known = [n for n, _ in columns]
    cols = [
        (F.col(n).cast(t) if n in present else F.lit(None).cast(t)).alias(n)
        for n, t in columns
    ]
    if keep_extra:
        cols += [F.col(c) for c in df.columns if c not in known]
    return df.select(*cols)


def typed_matches(df: DataFrame, keep_extra: bool = True) -> DataFrame:
    """Raw match records (a table or a stream), known columns in delivery
    order with their declared types."""
    return _typed(df, MATCH_COLUMNS, keep_extra)


def read_matches(spark: SparkSession, folder: str, keep_extra: bool = True) -> DataFrame:
    """Raw match records, known columns in delivery order."""
    return typed_matches(load_table(spark, folder, "matches"), keep_extra)


def text_typed(df: DataFrame, columns: tuple[tuple[str, str], ...], keep_extra: bool = True) -> DataFrame:
    """Text columns (as CSV delivers them) converted by name to ``columns``'
    types without failing on bad text: whole numbers keep every digit, ``3.0``
    becomes the integer 3, text that is no number becomes null, and extra
    columns pass through as text."""
    present = set(df.columns)
    known = [n for n, _ in columns]
    out = []
    for name, kind in columns:
        if name not in present:
            out.append(F.lit(None).cast(kind).alias(name))
        elif kind == "string":
            out.append(F.col(name).cast("string").alias(name))
        elif kind in ("int", "bigint"):
            exact = F.col(name).try_cast(kind)
            out.append(F.coalesce(exact, F.col(name).try_cast("double").try_cast(kind)).alias(name))
        else:
            out.append(F.col(name).try_cast(kind).alias(name))
    if keep_extra:
        out += [F.col(c) for c in df.columns if c not in known]
    return df.select(*out)


def read_csv_text(spark: SparkSession, path: str, line_breaks: bool = False) -> DataFrame:
    """CSV files with a header row, every column as text. No inference pass
    (inference would type ``20:00:00`` as a timestamp on today's date), and
    columns are later bound by header name, never by position. Blanks around
    values are kept: names differ by them. An empty field is null, a quoted empty
    one is empty text. With ``line_breaks``, quoted text may
    hold line breaks, and a file is then read by one task."""
    return (
        spark.read.option("header", True)
        .option("multiLine", line_breaks)
        .option("inferSchema", False)
        .option("nullValue", "\0")  # no text is read as null
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def csv_writer(df: DataFrame):
    """A CSV writer with a header row, nulls as empty fields, empty text as quoted
    ones, and blanks around text kept (Spark trims them on write by default)."""
    return (
        df.write.option("header", True)
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )


def read_matches_csv(spark: SparkSession, path: str, keep_extra: bool = True) -> DataFrame:
    """Raw match records from CSV, typed by column name like ``read_matches``."""
    return text_typed(read_csv_text(spark, path), MATCH_COLUMNS, keep_extra)


def read_ratings_csv(spark: SparkSession, path: str) -> DataFrame:
    """Rating snapshots from CSV, typed by column name like ``read_ratings``."""
    return text_typed(read_csv_text(spark, path), RATING_COLUMNS, keep_extra=False)


def read_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rating snapshots: ``date``, ``club``, ``country``, ``elo``."""
    return _typed(load_table(spark, folder, "ratings"), RATING_COLUMNS, keep_extra=False)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints, registered with the
    SparkContext so ``DataFrame.checkpoint`` can use it.

    It is read from the session: ``SparkContext.getCheckpointDir()``, else the
    ``spark.checkpoint.dir`` setting. Only when neither is set (a local
    session) does this set one, under the session's warehouse folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    base = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if not base:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        base = f"{warehouse.rstrip('/')}/_touchline_checkpoints"
    sc.setCheckpointDir(base)
    return sc.getCheckpointDir() or base


def workspace(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder for outputs of this run, under the shared
    checkpoint folder (see ``checkpoint_root``), so every executor reaches it."""
    return f"{checkpoint_root(spark).rstrip('/')}/touchline/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet to the shared folder and read back.

    It is computed once however often it is used, survives lost executors,
    and Spark knows its size: a small table is broadcast in joins, a large
    one is not."""
    path = workspace(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
