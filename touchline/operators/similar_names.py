"""A similarity join of names: all pairs that are at most two typing slips apart.

Two short names within two edits have a common remainder after at most two letters
are deleted from each. Long names have too many remainders; but of the three thirds
of a long name, two edits leave one whole, at most two letters from its place. Both
give keys for an ordinary join, so no name is compared with all others."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_EDITS = 2
# Names of more code points are joined by their thirds. Shorter ones have up to 500 remainders.
LONG_NAME = 30


def _remainders(name: Column) -> Column:
    """Hashes of ``name`` without any two, any one or none of its code points."""

    def without_one(text: Column) -> Column:
        # Place 0 deletes nothing.
        return F.transform(
            F.sequence(F.lit(0), F.char_length(text)), lambda i: F.concat(F.substr(text, F.lit(1), i - 1), F.substr(text, i + 1))
        )

    return F.array_distinct(F.transform(F.flatten(F.transform(without_one(name), without_one)), lambda t: F.xxhash64(t)))


def _thirds(name: Column, length: Column, shifts: range) -> Column:
    """Hashes of the parts of ``name`` that lie where a name of ``length`` has its
    thirds, moved by each of ``shifts``."""
    parts = []
    for i in range(3):
        start, end = (F.floor(length * k / 3).cast("int") for k in (i, i + 1))
        parts += [F.xxhash64(length, F.lit(i), F.substr(name, start + s + 1, end - start)) for s in shifts if i or s >= 0]
    return F.array(*parts)


def _keys(name: Column, searched: bool) -> Column:
    """Join keys of a name. Lengths near the limit have both kinds, as a pair may lie
    on both sides of it."""
    length, near = F.char_length(name), range(-MAX_EDITS, MAX_EDITS + 1)
    thirds = F.flatten(F.array(*[_thirds(name, length + d, near) for d in near])) if searched else _thirds(name, length, range(1))
    none = F.array().cast("array<bigint>")
    return F.concat(
        F.when(length <= LONG_NAME + MAX_EDITS, _remainders(name)).otherwise(none), F.when(length > LONG_NAME, thirds).otherwise(none)
    )


def similar_names(left: DataFrame, right: DataFrame) -> DataFrame:
    """``left_name``, ``right_name`` and their ``distance`` for all pairs at most
    ``MAX_EDITS`` inserted, deleted or replaced code points apart.

    Both inputs hold distinct names: ``name`` as given and ``form``, which is compared.
    A null form is like no other."""
    sides = [
        df.select(F.col("name").alias(f"{side}_name"), F.col("form").alias(f"{side}_form"), F.explode(_keys(F.col("form"), side == "left")).alias("key"))
        for side, df in (("left", left), ("right", right))
    ]
    distance = F.levenshtein("left_form", "right_form", MAX_EDITS)  # -1 beyond the limit
    # A name has hundreds of keys. Spark judges a side by the size of its names and would
    # broadcast all their keys through the driver.
    return sides[0].hint("merge").join(sides[1], "key").select("left_name", "right_name", distance.alias("distance")).where("distance >= 0").distinct()
