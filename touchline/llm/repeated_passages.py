"""Remove byte passages that an earlier document already has.

Every byte string of the given length that also starts in a document with a
smaller id is removed, overlaps included. Comparing all strings would multiply
the corpus by their length, so neighbouring strings are handled as one run: the
runs are cut where the least hash of short substrings moves, which depends on
the content alone, so equal passages are cut alike. An external sort in Spark
brings equal runs together and settles nearly all of them. Only where a passage
begins or ends inside a run are its strings compared one by one."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.texts import text_chunks, whole_groups
from touchline.sources.tables import load_table, stored

PASSAGE_BYTES = 50
# Length of the substrings whose least hash cuts the runs.
GRAM_BYTES = 16
# Characters of text handled at once.
CHUNK = 2_000_000

# Runs with the same cutting substring that one task compares among themselves.
COMMON_RUNS = 500_000
# Added to the strings of a run whose strings are to be compared alone.
_ALONE = 1 << 20

_MIX = np.uint64(0x9E3779B97F4A7C15)
_PLACE_BITS = np.uint64(30)


def _mix(h: np.ndarray, x: np.ndarray) -> np.ndarray:
    h = (h ^ x) * _MIX
    return h ^ (h >> np.uint64(32))


class Strings:
    """Hashes of the byte strings of many texts laid end to end."""

    def __init__(self, texts: Iterable[bytes], length: int) -> None:
        texts = list(texts)
        self.length = length
        self.sizes = np.array([len(t) for t in texts], dtype=np.int64)
        self.ends = np.cumsum(self.sizes)
        word = np.frombuffer(b"".join(texts) + bytes(length + 16), dtype=np.uint8).astype(np.uint64)
        for step in (1, 2, 4):  # each number becomes the 8 bytes from its place on
            word = word[:-step] | (word[step:] << np.uint64(8 * step))
        self.word = word

    def hashes(self, at: np.ndarray) -> np.ndarray:
        """Hash of the string that starts at each place."""
        h = np.full(len(at), self.length, dtype=np.uint64)
        for offset in [*range(0, self.length - 8, 8), self.length - 8]:
            h = _mix(h, self.word[at + offset])
        return h

    def runs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Text number, start, number of strings, hash of the cutting substring
        and hash of the whole run, for all runs."""
        total = int(self.ends[-1]) if len(self.ends) else 0
        grams = _mix(_mix(np.zeros(total + 1, np.uint64), self.word[: total + 1]), self.word[GRAM_BYTES - 8 :][: total + 1])
        # High bits of the hash, then the place: the first of equal hashes wins.
        least = (grams >> _PLACE_BITS << _PLACE_BITS) | np.arange(total + 1, dtype=np.uint64)
        width, span = self.length - GRAM_BYTES + 1, 1
        while span < width:
            step = min(span, width - span)
            least = np.minimum(least[:-step], least[step:])
            span += step
        last = np.repeat(self.ends - self.length, self.sizes)[: len(least)]
        least = least[: len(last)]
        inside = np.arange(len(least)) <= last
        moved = np.r_[True, least[1:] != least[:-1]][: len(least)]
        start = np.flatnonzero(inside & (moved | ~np.r_[False, inside[:-1]][: len(least)]))
        end = np.flatnonzero(inside & np.r_[moved[1:] | ~inside[1:], True][: len(least)])
        gram = grams[(least[start] & ((np.uint64(1) << _PLACE_BITS) - np.uint64(1))).astype(np.int64)]
        # First and last string overlap, so together they cover the run.
        run = _mix(_mix((end - start).astype(np.uint64), self.hashes(start)), self.hashes(end))
        return np.searchsorted(self.ends, start, side="right"), start, end - start + 1, gram, run


def _earlier(keys: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Whether a smaller id has the same key."""
    order = np.lexsort((ids, keys))
    k, i = keys[order], ids[order]
    first = np.flatnonzero(np.r_[True, k[1:] != k[:-1]][: len(k)])
    found = np.zeros(len(keys), bool)
    found[order] = i > np.repeat(i[first], np.diff(np.r_[first, len(k)]))
    return found


# A row is a run of strings in a document. What an earlier document in the same
# chunk settles is marked by a negative ``strings`` and takes no further part, so
# a passage of a third of all documents is sent on once per chunk only.
_RUNS = "gram long, run long, doc_id long, start int, strings int"


def _rows(text: np.ndarray, ids: np.ndarray, start: np.ndarray, count: np.ndarray, gram: np.ndarray, run: np.ndarray) -> pd.DataFrame:
    """Rows of the runs, those settled here that follow each other as one."""
    done = _earlier(run, ids)
    follows = (start[1:] == start[:-1] + count[:-1]) & (text[1:] == text[:-1]) & done[:-1]
    rows = np.flatnonzero(~(done & np.r_[False, follows][: len(done)]))
    count = np.add.reduceat(count, rows) if len(rows) else count
    return pd.DataFrame(
        {
            "gram": gram[rows].view(np.int64),
            "run": run[rows].view(np.int64),
            "doc_id": ids[rows],
            "start": start[rows].astype(np.int32),
            "strings": np.where(done[rows], -count, count).astype(np.int32),
        }
    )


def _find_runs(length: int):
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in (p for b in batches for p in text_chunks(b, CHUNK)):
            strings = Strings([(t or "").encode() for t in part["text"]], length)
            text, start, count, gram, run = strings.runs()
            ids = part["doc_id"].to_numpy()[text]
            yield _rows(text, ids, start - (strings.ends - strings.sizes)[text], count, gram, run)

    return find


def _settle_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Runs that an earlier document has whole (negative ``strings``), and those
    to be compared string by string, as another document cuts at the same
    substring but differs elsewhere in the run.

    If one substring cuts more runs than a task should hold, all of them are
    compared string by string, each string under a key of its own."""
    common = None
    for rows in whole_groups(batches, "gram", COMMON_RUNS):
        if len(rows) >= COMMON_RUNS and rows["gram"].iat[0] == rows["gram"].iat[-1]:
            common = rows["gram"].iat[0]
        count = rows["strings"].to_numpy()
        open_ = count > 0
        settled, rows, count = rows[~open_], rows[open_], count[open_]
        gram, run, ids = (rows[c].to_numpy() for c in ("gram", "run", "doc_id"))
        found = _earlier(run, ids)
        at = np.flatnonzero(np.r_[True, gram[1:] != gram[:-1]][: len(gram)])
        varied = np.zeros(len(gram), bool)
        if len(at):
            runs_differ, ids_differ = (np.minimum.reduceat(x, at) != np.maximum.reduceat(x, at) for x in (run, ids))
            varied = np.repeat(runs_differ & ids_differ, np.diff(np.r_[at, len(gram)]))
        alone = ~found & (gram == common if common is not None else False)
        rows = rows.assign(strings=np.where(found, -count, count + alone * _ALONE))[found | varied | alone]
        yield pd.concat([settled, rows])[["doc_id", "start", "strings"]]


_OPEN = "key long, doc_id long, start int, strings int, bytes binary"


def _open_runs(length: int):
    """The bytes of runs that are still open, by the substring that cuts them,
    or of their single strings by their hash."""

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in (p for b in batches for p in text_chunks(b[b["marks"].notna()], CHUNK)):
            found, single = [], []
            for doc_id, text, marks in zip(part["doc_id"], part["text"], part["marks"]):
                start, count = _unpack(np.asarray(marks, dtype=np.int64))
                raw = (text or "").encode()
                for a, n in zip(start[count > 0].tolist(), count[count > 0].tolist()):
                    if n < _ALONE:
                        found.append((doc_id, a, n, raw[a : a + n - 1 + length]))
                    else:
                        single += [(doc_id, k, 1, raw[k : k + length]) for k in range(a, a + n - _ALONE)]
            for rows, alone in ((found, False), (single, True)):
                frame = pd.DataFrame(rows, columns=["doc_id", "start", "strings", "bytes"])
                strings = Strings(frame["bytes"], length)
                keys = strings.hashes(strings.ends - strings.sizes) if alone else strings.runs()[3]
                if alone:  # one document of a chunk stands for all with the string
                    later = _earlier(keys, frame["doc_id"].to_numpy(dtype=np.int64))
                    frame = frame.assign(strings=np.where(later, -1, 1), bytes=frame["bytes"].where(~later, None))
                yield frame.assign(key=keys.view(np.int64))[["key", "doc_id", "start", "strings", "bytes"]]

    return find


def _settle_strings(length: int):
    """Strings of open runs that an earlier document has."""

    def settle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_groups(batches, "key"):
            settled, rows = rows[rows["strings"] < 0], rows[rows["strings"] > 0]
            strings, count = Strings(rows["bytes"], length), rows["strings"].to_numpy(dtype=np.int64)
            row = np.repeat(np.arange(len(rows)), count)
            place = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
            later = _earlier(strings.hashes(place + (strings.ends - strings.sizes)[row]), rows["doc_id"].to_numpy()[row])
            start = (rows["start"].to_numpy()[row] + place)[later]
            found = pd.DataFrame({"doc_id": rows["doc_id"].to_numpy()[row][later], "start": start, "strings": -1})
            yield pd.concat([settled[["doc_id", "start", "strings"]], found]).astype({"start": "int32", "strings": "int32"})

    return settle


def _pack(start, strings):
    """Start and signed number of strings as one long."""
    return F.shiftleft(start.cast("long"), 32).bitwiseOR(strings.cast("long").bitwiseAND(F.lit(0xFFFFFFFF)))


def _unpack(marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return marks >> 32, marks.astype(np.int32).astype(np.int64)


def remove_repeated_passages(docs: DataFrame, length: int = PASSAGE_BYTES) -> DataFrame:
    """One row per document: ``doc_id``, the ``kept`` bytes of its text in
    UTF-8, ``n_bytes``, ``n_removed`` and the number ``n_spans`` of removed
    stretches.

    A null text counts as empty. Strings never cross documents and are judged on
    the texts as given. Rows with the same ``doc_id`` never remove each other's
    bytes; they must have the same text. A null ``doc_id`` is left as it is.
    Other columns are ignored."""
    if length < GRAM_BYTES + 8:
        raise ValueError(f"passages need at least {GRAM_BYTES + 8} bytes")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    marked = "doc_id long, start int, strings int"

    def by_key(rows: DataFrame, key: str) -> DataFrame:
        return rows.repartition(key).sortWithinPartitions(key)

    runs = by_key(texts.where("doc_id is not null").mapInPandas(_find_runs(length), _RUNS), "gram").mapInPandas(_settle_runs, marked)
    mark = _pack(F.col("start"), F.col("strings")).alias("mark")
    marks = stored(runs.select("doc_id", mark).groupBy("doc_id").agg(F.collect_list("mark").alias("marks")), "passage-runs")
    # Both joins shuffle the same texts by the same key: Spark does that once.
    open_runs = texts.join(marks, "doc_id", "left").mapInPandas(_open_runs(length), _OPEN)
    singles = by_key(open_runs, "key").mapInPandas(_settle_strings(length), marked)
    found = marks.select("doc_id", F.filter("marks", lambda m: m.bitwiseAND(F.lit(1 << 31)) != 0).alias("marks")).unionByName(
        singles.select("doc_id", mark).groupBy("doc_id").agg(F.collect_list("mark").alias("marks"))
    )
    spans = found.groupBy("doc_id").agg(F.flatten(F.collect_list("marks")).alias("marks"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text, marks in zip(batch["doc_id"], batch["text"], batch["marks"]):
                raw, removed, n_spans = (text or "").encode(), 0, 0
                kept = raw
                if marks is not None and len(marks):
                    start, count = _unpack(np.asarray(marks, dtype=np.int64))
                    edge = np.zeros(len(raw) + 1, np.int64)
                    np.add.at(edge, start, 1)
                    np.add.at(edge, start - count + length - 1, -1)
                    gone = np.cumsum(edge)[:-1] > 0
                    removed, n_spans = int(gone.sum()), int((gone & ~np.r_[False, gone[:-1]]).sum())
                    kept = np.frombuffer(raw, np.uint8)[~gone].tobytes()
                rows.append((doc_id, kept, len(raw), removed, n_spans))
            yield pd.DataFrame(rows, columns=["doc_id", "kept", "n_bytes", "n_removed", "n_spans"]).astype({"doc_id": "Int64"})

    return texts.join(spans, "doc_id", "left").mapInPandas(
        cut, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long"
    )


def deduplicate_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without earlier documents' passages, as
    sizes and a checksum."""
    left = remove_repeated_passages(load_table(spark, sf_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
