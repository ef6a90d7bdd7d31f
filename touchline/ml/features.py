"""Model table: numeric features with missing values replaced, packed into a
vector, and the match result indexed as a numeric class label."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import keyword_only
from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.numbers import missing_to

# Default model features, in vector order.
DEFAULT_FEATURES = (
    "HomeElo",
    "AwayElo",
    "EloDiff",
    "Form3Home",
    "Form3Away",
    "OddHome",
    "OddDraw",
    "OddAway",
    "Over25",
    "Under25",
)
FEATURES_COL = "Features"
LABEL_COL = "Label"
RESULT_COL = "FTResult"


class MissingAsValue(Transformer, HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    """Replace null and NaN in ``inputCols`` by ``value``, in place.

    A pipeline stage, so a fitted preparation applies the same rule to new
    rows; it is one projection, kept inside whole-stage code generation.
    """

    value = Param(
        Params._dummy(), "value", "replacement for null and NaN", typeConverter=TypeConverters.toFloat
    )

    @keyword_only
    def __init__(self, *, inputCols: list[str] | None = None, value: float = 0.0):
        super().__init__()
        self._setDefault(value=0.0)
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        v = self.getOrDefault(self.value)
        return dataset.withColumns(
            {c: missing_to(F.col(c).cast("double"), v) for c in self.getInputCols()}
        )


def feature_pipeline(features: Sequence[str] = DEFAULT_FEATURES, fill: float = 0.0) -> Pipeline:
    """Missing values to ``fill``, features to a vector, results to labels.

    Labels are numbered from 0 by falling frequency, ties in code-point order
    of the result text; every distinct text, odd codes included, is a class.
    """
    return Pipeline(
        stages=[
            MissingAsValue(inputCols=list(features), value=fill),
            VectorAssembler(inputCols=list(features), outputCol=FEATURES_COL),
            StringIndexer(
                inputCol=RESULT_COL, outputCol=LABEL_COL, stringOrderType="frequencyDesc"
            ),
        ]
    )


def labelled(curated: DataFrame) -> DataFrame:
    """Curated rows that carry a result; rows kept with a partial result and no
    result code cannot be labelled."""
    return curated.where(F.col(RESULT_COL).isNotNull())


def prepare_features(
    curated: DataFrame, features: Sequence[str] = DEFAULT_FEATURES, fill: float = 0.0
) -> tuple[PipelineModel, DataFrame]:
    """Fit the feature preparation on the labelled curated rows (all of them,
    before any split) and return it with the prepared rows. Fitting runs one
    distributed count of the result codes."""
    rows = labelled(curated)
    model = feature_pipeline(features, fill).fit(rows)
    return model, model.transform(rows)


def label_mapping(model: PipelineModel) -> list[str]:
    """Result text of each label index of a fitted preparation."""
    return list(model.stages[-1].labels)
