"""Word splitting and narrow intermediate tables shared by the text operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word is a run of anything but the six ASCII white-space characters.
BLANK = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def words(text: Column) -> Column:
    """The words in order; an empty array for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BLANK + "+"), "")


def join_on(left: DataFrame, right: DataFrame, keys: tuple[str, ...], how: str = "inner") -> DataFrame:
    """Join on equal ``keys`` where null equals null; the keys appear once."""
    renamed = right.withColumnsRenamed({k: f"_right_{k}" for k in keys})
    on = F.lit(True)
    for k in keys:
        on &= F.col(k).eqNullSafe(F.col(f"_right_{k}"))
    return left.join(renamed, on, how).drop(*[f"_right_{k}" for k in keys])


def join_counted(left: DataFrame, counted: DataFrame, keys: list[str], most: int = 20_000) -> DataFrame:
    """Join ``left`` to the rows of ``counted``, which has each key once, with the
    number ``n`` of its rows in ``left``.

    A key with more than one in ``most`` of these rows is common. There are at
    most ``most`` such keys, so they are broadcast and their rows stay where they
    are. All others are shuffled, and none of them can fill a task."""
    total = counted.agg(F.sum("n")).first()[0] or 0
    is_common = F.col("n") * most > total
    common = F.broadcast(counted.where(is_common).drop("n"))
    rare = left.join(common.select(keys), keys, "left_anti").join(counted.where(~is_common).drop("n").hint("merge"), keys)
    return left.join(common, keys).unionByName(rare)


def whole_groups(batches: Iterator[pd.DataFrame], key: str, most: int | None = None) -> Iterator[pd.DataFrame]:
    """Batches sorted by ``key``, cut anew so that no key spans two of them.
    Only the last key of a batch waits for the next batch. A key with ``most``
    rows or more comes in several parts, the first of at least so many rows."""
    waiting: list[pd.DataFrame] = []
    for batch in batches:
        if not len(batch):
            continue
        waiting.append(batch)
        keys = batch[key].to_numpy()
        if keys[-1] != waiting[0][key].iat[0]:
            rows = pd.concat(waiting, ignore_index=True) if len(waiting) > 1 else batch
            last = len(rows) - (len(keys) - int(np.flatnonzero(keys != keys[-1])[-1]) - 1 if keys[0] != keys[-1] else len(keys))
            yield rows.iloc[:last]
            waiting = [rows.iloc[last:]]
        elif most and sum(map(len, waiting)) >= most:
            yield pd.concat(waiting, ignore_index=True)
            waiting = []
    if waiting:
        yield pd.concat(waiting, ignore_index=True)


def text_chunks(batch: pd.DataFrame, characters: int) -> Iterator[pd.DataFrame]:
    """Parts of a batch that hold about so many characters of ``text`` each."""
    sizes = np.array([len(t) if t else 0 for t in batch["text"]], dtype=np.int64)
    for _, part in batch.groupby(np.cumsum(sizes) // characters):
        yield part
