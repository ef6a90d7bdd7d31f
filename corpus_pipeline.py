"""Clean a document corpus and mix it for training.

Every stage works on all documents that the one before it kept, and hands on
whole documents: low quality goes, lines that recur across documents go, of near
duplicates one stays, documents with benchmark items go, and the rest is mixed to
the sources' target weights."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.benchmark_leaks import leaked_items
from touchline.llm.golay_simhash import near_duplicate_groups
from touchline.llm.line_templates import drop_recurring_lines
from touchline.llm.mixing import mix_sources
from touchline.llm.quality_gam import GOOD_FROM, fit_quality_model, score_quality
from touchline.sources.tables import load_table, stored


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts. A null text is judged like
    an empty one, and repeated rows alike."""
    model = fit_quality_model(docs, load_table(spark, sf_dir, "labels"))
    return score_quality(docs, model, "_quality").where(F.col("_quality") >= GOOD_FROM).select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, each without lines that an earlier document has. Copies of a
    document lose the same lines as that one, so they stay copies. Null and empty
    texts stay as they are, and rows with the same ``doc_id`` lose the same lines."""
    own = {c: f"_own_{c}" for c in ("n_lines", "n_dropped")}
    found = drop_recurring_lines(docs.withColumnsRenamed(own), keep_copies=True).drop(*own)
    return found.withColumnsRenamed({v: k for k, v in own.items()}).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def _without(docs: DataFrame, ids: DataFrame, name: str) -> DataFrame:
    """``docs`` without those that ``ids`` names. The texts move at every size of
    the ids, so that a larger corpus needs in proportion what a small one did."""
    return docs.join(stored(ids, name).hint("shuffle_hash"), "doc_id", "left_anti").select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group. Documents
    without words are one group. Rows with the same ``doc_id`` stay or go together."""
    groups = near_duplicate_groups(docs)
    return _without(docs, groups.where("doc_id <> component_id").select("doc_id").distinct(), "near-duplicates")


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a benchmark item. Null and empty texts hold none."""
    leaks = leaked_items(docs, load_table(spark, sf_dir, "benchmark"))
    return _without(docs, leaks.select("doc_id").distinct(), "leaks")


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents of the mixture, with the number of ``passes`` over each in
    place of a column of that name. Null and empty texts are never taken, nor is a
    row without ``doc_id``."""
    mixed = mix_sources(docs).where("taken > 0").groupBy("doc_id").agg(F.max(F.col("taken") / F.col("size")).cast("int").alias("passes"))
    return docs.drop("passes").join(stored(mixed, "mixture").hint("shuffle_hash"), "doc_id")


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_documents),
    ("source mixing", mix_by_source),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``, each stored before the next begins."""
    docs = load_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
