"""Comparison form of club names.

Spark has no Unicode normalization function, so composing accents is an
Arrow-batched pandas UDF; callers apply it to distinct names only, never to
every record.
"""

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


@F.pandas_udf(T.StringType())
def _composed_lower(names: pd.Series) -> pd.Series:
    return names.map(lambda v: None if v is None else unicodedata.normalize("NFC", v).lower())


def canonical_name(name: Column, blank: str = r"\s") -> Column:
    """Unicode-composed (NFC), lower-case name with runs of ``blank`` (a pattern)
    collapsed and outer blanks removed."""
    collapsed = F.trim(F.regexp_replace(name, f"(?:{blank})+", " "))
    return _composed_lower(collapsed)
