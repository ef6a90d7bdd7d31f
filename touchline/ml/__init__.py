"""Features, reproducible splits and MLlib models of the match result."""

from touchline.ml.features import DEFAULT_FEATURES, MissingAsValue, feature_pipeline, prepare_features

__all__ = [
    "DEFAULT_FEATURES",
    "MissingAsValue",
    "feature_pipeline",
]
