"""Drop lines whose template recurs across documents.

A fixed-depth tree parses lines as log messages: by their number of fields, then
by their leading fields. A template in a leaf is a line with one stretch of its
other fields blanked, a stretch at a time; numbers are blanked too where they are
few. Lines of one template thus share a hash, and no line is compared with
another. A template found in several documents is boilerplate: its first document
keeps the line, and all others lose it. Only column expressions, joins and grouped
aggregates are used."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.texts import join_counted
from touchline.sources.tables import load_table, stored

LEADING_FIELDS = 3
# Shorter lines have no variable fields.
MIN_FIELDS = 5
MIN_SIMILARITY = 0.8
# Documents that make a template with variable fields boilerplate.
MIN_VARIED_DOCUMENTS = 3
# Lines of few fields and bytes recur by chance, so they count as boilerplate from
# this many documents on. Text written without spaces has few fields but many bytes.
BRIEF_BYTES = 40
MIN_BRIEF_DOCUMENTS = 5
# Share of a text that comes from one earlier document if it is a copy of it.
COPY_SHARE = 0.9


def recurring_lines(
    docs: DataFrame,
    leading_fields: int = LEADING_FIELDS,
    min_fields: int = MIN_FIELDS,
    min_similarity: float = MIN_SIMILARITY,
    min_varied_documents: int = MIN_VARIED_DOCUMENTS,
    brief_bytes: int = BRIEF_BYTES,
    min_brief_documents: int = MIN_BRIEF_DOCUMENTS,
) -> DataFrame:
    """``doc_id`` and ``pos`` of the lines to drop, their length ``chars`` and the
    ``first`` document that has the line or its template.

    Equal lines recur from the second document on; those of less than ``min_fields``
    fields and ``brief_bytes`` bytes from ``min_brief_documents`` on. Templates with
    variable fields need ``min_varied_documents``. At a ``min_similarity`` of 0.8 a
    fifth of the fields is blanked at a time, and numbers are blanked if they are in
    no more fields than that, so dates of birth stay apart. Lines without a letter, such as
    numbers and brackets, are never dropped."""
    line, size, start = F.col("line"), F.col("size"), F.col("start")
    long = size >= min_fields
    brief = ~long & (F.octet_length(line) < brief_bytes)
    stretch = F.greatest(F.floor(size * (1 - min_similarity) + 1e-9), F.lit(1)).cast("int")
    few_numbers = F.regexp_count(line, F.lit("[^ 0-9]*[0-9][^ ]*")) <= F.col("stretch")
    starts = F.when(long, F.sequence(F.lit(leading_fields), size - 1, F.col("stretch"))).otherwise(F.array())
    before, after = (F.call_function("substring_index", F.col("pattern"), F.lit(" "), n) for n in (start, F.least(start + F.col("stretch") - size, F.lit(0))))
    lines = (
        docs.where(F.col("doc_id").isNotNull())
        .select("doc_id", F.posexplode(F.split("text", "\n")).alias("pos", "line"))
        .select("doc_id", "pos", F.trim("line").alias("line"))
        .where(line.rlike(r"\p{L}"))
        .withColumn("size", F.length(line) - F.length(F.replace(line, F.lit(" "))) + 1)
        .withColumn("stretch", stretch)
        .withColumn("pattern", F.when(few_numbers, F.regexp_replace(line, "[0-9]+", "0")).otherwise(line))
        # Start 0 stands for the line as it is.
        .withColumn("start", F.explode(F.concat(F.array(F.lit(0)), starts)))
        .select(
            "doc_id",
            "pos",
            F.length(line).alias("chars"),
            F.when(start == 0, F.xxhash64(line)).otherwise(F.xxhash64(size, start, before, after)).alias("key"),
            F.when(start > 0, max(min_varied_documents, 2)).when(brief, max(min_brief_documents, 2)).otherwise(2).alias("needed"),
        )
    )
    lines = stored(lines, "line-templates")
    counted = lines.groupBy("key", "needed").agg(
        F.count_distinct("doc_id").alias("documents"), F.min("doc_id").alias("first"), F.count("*").alias("n")
    )
    recurring = stored(counted.where(F.col("documents") >= F.col("needed")).select("key", "first", "n"), "recurring-templates")
    found = join_counted(lines.select("doc_id", "pos", "chars", "key"), recurring, ["key"]).where("first < doc_id")
    return found.groupBy("doc_id", "pos", "chars").agg(F.min("first").alias("first"))


def drop_recurring_lines(docs: DataFrame, keep_copies: bool = False, copy_share: float = COPY_SHARE, **settings) -> DataFrame:
    """``docs`` without recurring lines in ``text``, plus ``n_lines`` before and
    ``n_dropped``, which replace columns of these names. ``settings`` are those of
    ``recurring_lines``.

    With ``keep_copies``, a document whose text comes from one earlier document, to
    ``copy_share`` of what no third document has, loses the same lines as that one
    and no more. Copies then stay equal, so a later search for near duplicates finds
    them; without it, nothing but their brief lines would be left.

    The other lines stay byte for byte. A null text stays null and an empty one
    empty. A document without ``doc_id`` is left as it is. Rows with the same
    ``doc_id`` count as one document. Other columns pass through."""
    found = recurring_lines(docs.select("doc_id", "text"), **settings)
    by_first = found.groupBy("doc_id", "first").agg(F.sum("chars").alias("chars"), F.collect_list("pos").alias("lines"))
    drops = by_first.groupBy("doc_id").agg(F.collect_list(F.struct("chars", "first", "lines")).alias("_sources"))
    main = F.array_max(F.transform("_sources", lambda s: F.struct(s["chars"], -s["first"])))
    left = F.length("text") - F.aggregate("_sources", F.lit(0).cast("long"), lambda n, s: n + s["chars"]) + main["chars"]
    original = F.when(F.lit(keep_copies) & (main["chars"] >= copy_share * left), -main["col2"])
    gone = F.flatten(F.transform(F.filter("_sources", lambda s: ~s["first"].eqNullSafe(F.col("_original"))), lambda s: s["lines"]))
    kept = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), "_dropped")
    text = F.array_join(F.transform(kept, lambda i: F.get("_lines", i)), "\n")
    others = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    return (
        # One side is small, but texts move at every size, so that needs can be foreseen.
        docs.join(drops.hint("shuffle_hash"), "doc_id", "left")
        .withColumn("_original", original)
        .withColumn("_dropped", gone)
        .withColumn("_lines", F.split("text", "\n"))
        .withColumn("text", F.when(F.size("_dropped") > 0, text).otherwise(F.col("text")))
        .withColumn("n_lines", F.greatest(F.size("_lines"), F.lit(0)))
        .withColumn("n_dropped", F.greatest(F.size("_dropped"), F.lit(0)))
        .select(*others, "n_lines", "n_dropped")
    )


def clean_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents without the lines that recur across documents."""
    docs = load_table(spark, sf_dir, "documents").select("doc_id", "text")
    return drop_recurring_lines(docs)
