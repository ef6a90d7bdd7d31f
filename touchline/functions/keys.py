"""Text key of a match record."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from touchline.functions.dates import date_text


def match_key(date: str = "Date", home: str = "HomeTeam", away: str = "AwayTeam") -> Column:
    """``yyyy-MM-dd_Home_Away`` with names exactly as given.

    ``concat`` (not ``concat_ws``) so the key is null when any part is null.
    The key is not unique: repeated or corrected records share it, and names
    containing ``_`` can make two fixtures collide.
    """
    return F.concat(date_text(date), F.lit("_"), F.col(home), F.lit("_"), F.col(away))
