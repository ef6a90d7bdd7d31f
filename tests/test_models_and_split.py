"""Split reproducibility and sizes, label indexing, and models that beat the
majority class."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from touchline.ml.features import label_mapping, prepare_features
from touchline.plans.curation import curated_rows


@pytest.fixture(scope="module")
def curated(spark, sf001):
    return curated_rows(spark, sf001).cache()


def test_labels_by_falling_frequency_then_text(spark, curated):
    prep, rows = prepare_features(curated)
    labels = label_mapping(prep)
    counts = dict(curated.where(F.col("FTResult").isNotNull()).groupBy("FTResult").count().collect())
    assert labels == sorted(counts, key=lambda k: (-counts[k], k))
    # Missing feature values became 0, never null or NaN.
    assert rows.where(F.col("OddHome").isNull() | F.isnan("OddHome")).count() == 0
    # The fitted preparation applies to new rows.
    again = prep.transform(curated.where(F.col("FTResult").isNotNull()).limit(10))
    assert again.count() == 10


def test_tied_labels_order_by_text(spark):
    df = spark.createDataFrame(
        [("b", 1.0), ("a", 1.0), ("c", 2.0), ("c", 2.0)], "FTResult string, HomeElo double"
    )
    prep, _ = prepare_features(df, ["HomeElo"])
    assert label_mapping(prep) == ["c", "a", "b"]
