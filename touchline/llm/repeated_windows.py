"""Remove passages of words that an earlier document already has.

A passage is a window of consecutive words. All windows are suffixes of the
corpus, cut to the window's length, and those that start several documents'
suffixes are the deep inner nodes of its suffix tree. That tree is built in parts:

1. Each suffix belongs to the part of its variable-length prefix that ends with
   the least-hashed group of words inside the window. Neighbouring suffixes mostly
   end in the same group, so one row stands for a run of about twenty.
2. Equal runs are settled by their hashes alone: the first document keeps the run.
3. Only prefixes with different runs of different documents can branch. Their words
   are fetched, and each subtree is grown from the top. A node with a single
   document is a leaf and is not grown further.
4. A prefix with too many runs for one task is lengthened to the whole window."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.texts import join_counted, text_chunks, whole_groups
from touchline.sources.tables import load_table, stored

WINDOW_WORDS = 50
# Words of the hashed groups that end the prefixes; also the words by which a
# subtree grows at a time.
GROUP_WORDS = 8
# Different runs under one prefix that a task grows a subtree from.
SUBTREE_RUNS = 20_000
# Characters of text handled at once.
CHUNK = 4_000_000

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_PLACE_BITS = np.uint64(30)


def _mix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    h = (a ^ (b >> np.uint64(29)) ^ (b * _FACTOR)) * _FACTOR
    return h ^ (h >> np.uint64(32))


class Words:
    """The words of many texts laid end to end, and hashes of their groups."""

    def __init__(self, texts: list[bytes], window: int) -> None:
        from xxhash import xxh3_64_intdigest

        split = [t.split() for t in texts]  # bytes: at the six ASCII blanks only
        self.window = window
        self.sizes = np.array([len(w) for w in split], dtype=np.int64)
        self.ends = np.cumsum(self.sizes)
        hashes = np.zeros(int(self.sizes.sum()) + 2 * window, dtype=np.uint64)
        hashes[: len(hashes) - 2 * window] = np.fromiter((xxh3_64_intdigest(w) for ws in split for w in ws), dtype=np.uint64)
        span = 1
        while 2 * span <= window:
            hashes = _mix(hashes[:-span], hashes[span:])
            span *= 2
            if span == GROUP_WORDS:
                self.groups = hashes
        # Two overlapping spans cover the window.
        self.windows = _mix(hashes[: len(hashes) - window + span], hashes[window - span :])

    def runs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Text number, start, number of windows, hash of the prefixes' end and
        hash of all words, for all runs."""
        n = int(self.sizes.sum())
        # High bits of the hash, then the place: the first of equal hashes wins.
        least = (self.groups[: n + self.window] >> _PLACE_BITS << _PLACE_BITS) | np.arange(n + self.window, dtype=np.uint64)
        width, span = self.window - GROUP_WORDS + 1, 1
        while span < width:
            step = min(span, width - span)
            least = np.minimum(least[:-step], least[step:])
            span += step
        at = np.flatnonzero(np.arange(n) <= np.repeat(self.ends - self.window, self.sizes))
        end = (least[at] & ((np.uint64(1) << _PLACE_BITS) - np.uint64(1))).astype(np.int64)
        first = np.flatnonzero(np.r_[True, end[1:] != end[:-1]][: len(end)])
        count = np.diff(np.r_[first, len(at)])
        start = at[first]
        run = _mix(_mix(self.windows[start], self.windows[start + count - 1]), count.astype(np.uint64))
        return np.searchsorted(self.ends, start, side="right"), start, count, self.groups[end[first]], run


def _find_runs(window: int):
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in (p for b in batches for p in text_chunks(b, CHUNK)):
            words = Words([(t or "").encode() for t in part["text"]], window)
            text, start, count, prefix, run = words.runs()
            yield pd.DataFrame(
                {
                    "prefix": prefix.view(np.int64),
                    "run": run.view(np.int64),
                    "doc_id": part["doc_id"].to_numpy()[text],
                    "row": part["row"].to_numpy()[text],
                    "start": (start - (words.ends - words.sizes)[text]).astype(np.int32),
                    "windows": count.astype(np.int32),
                }
            )

    return find


def _later(keys: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Whether a smaller id has the same key."""
    order = np.argsort(keys)
    first = np.flatnonzero(np.r_[True, np.diff(keys[order]) != 0][: len(keys)])
    found = np.zeros(len(keys), bool)
    if len(first):
        found[order] = ids[order] > np.repeat(np.minimum.reduceat(ids[order], first), np.diff(np.r_[first, len(keys)]))
    return found


_OPEN = "key long, doc_id long, row long, start int, windows int, words binary"


def _open_runs(window: int):
    """The words of runs under branching prefixes. Where the prefix is the whole
    window, each window is a row without words; of those that are equal within a
    chunk the first document's is searched on, and the others are settled, marked by
    no ``windows`` and spread by their own document."""

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in (p for b in batches for p in text_chunks(b, CHUNK)):
            rows, alone = [], []
            for doc_id, row, text, runs in zip(part["doc_id"], part["row"], part["text"], part["runs"]):
                words = text.encode().split()
                for r in runs:
                    at = r["start"]
                    found = (r["prefix"], doc_id, row, at, r["windows"], b" ".join(words[at : at + r["windows"] + window - 1]))
                    (alone if r["lengthened"] else rows).append(found)
            yield pd.DataFrame(rows, columns=["key", "doc_id", "row", "start", "windows", "words"])
            frame = pd.DataFrame(alone, columns=["key", "doc_id", "row", "start", "windows", "words"])
            text, at, place = _places(frame)
            keys = Words(list(frame["words"]), window).windows[at].view(np.int64)
            singles = frame.iloc[text].assign(key=keys, start=frame["start"].to_numpy(dtype=np.int64)[text] + place, words=None)
            later = _later(keys, singles["doc_id"].to_numpy(dtype=np.int64))
            yield singles.assign(key=np.where(later, singles["row"], keys), windows=np.where(later, 0, 1))

    return find


def _places(runs: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of each window of the runs: the run, its place among all runs' words laid
    end to end, and its place in the run."""
    count = runs["windows"].to_numpy(dtype=np.int64)
    run = np.repeat(np.arange(len(runs)), count)
    place = np.arange(len(run)) - np.repeat(np.cumsum(count) - count, count)
    sizes = np.array([w.count(b" ") + 1 for w in runs["words"]], dtype=np.int64)
    return run, (np.cumsum(sizes) - sizes)[run] + place, place


def repeated_suffixes(words: Words, at: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Which of the suffixes that start ``at`` share a node as deep as the window
    with a document of a smaller id.

    All subtrees grow together, a group of words per step. Nodes of a single
    document are dropped on the way, so few suffixes reach the last step."""
    node, alive = np.zeros(len(at), np.uint64), np.arange(len(at))
    for depth in [*range(0, words.window - GROUP_WORDS, GROUP_WORDS), words.window - GROUP_WORDS]:
        node = _mix(node, words.groups[at[alive] + depth])
        order = np.argsort(node)
        first = np.flatnonzero(np.r_[True, np.diff(node[order]) != 0][: len(node)])
        if not len(first):
            break
        docs = ids[alive][order]
        branching = np.minimum.reduceat(docs, first) != np.maximum.reduceat(docs, first)
        kept = order[np.repeat(branching, np.diff(np.r_[first, len(node)]))]
        node, alive = node[kept], alive[kept]
    found = np.zeros(len(at), bool)
    found[alive] = _later(node, ids[alive])
    return found


def _search_subtrees(window: int):
    """Windows of open runs that an earlier document has."""

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_groups(batches, "key"):
            single = rows["words"].isna().to_numpy()
            settled, singles, runs = rows[rows["windows"] == 0], rows[single & (rows["windows"] > 0)], rows[~single]
            again = singles[_later(singles["key"].to_numpy(), singles["doc_id"].to_numpy())]
            run, at, place = _places(runs)
            found = repeated_suffixes(Words(list(runs["words"]), window), at, runs["doc_id"].to_numpy()[run])
            inner = pd.DataFrame({"row": runs["row"].to_numpy()[run[found]], "start": runs["start"].to_numpy()[run[found]] + place[found]})
            yield pd.concat([settled[["row", "start"]], again[["row", "start"]], inner]).astype({"row": "int64", "start": "int32"})

    return search


def _cut(window: int):
    """Texts without the words that the marked windows cover."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text, marks in zip(batch["doc_id"], batch["text"], batch["marks"]):
                words = (text or "").encode().split()
                kept = words
                if marks is not None and len(marks):
                    marks = np.asarray(marks, dtype=np.int64)
                    edge = np.zeros(len(words) + 1, np.int64)
                    np.add.at(edge, marks >> 32, 1)
                    np.add.at(edge, (marks >> 32) + (marks & 0xFFFFFFFF) + window - 1, -1)
                    kept = [words[i] for i in np.flatnonzero(np.cumsum(edge)[:-1] == 0).tolist()]
                rows.append((doc_id, b" ".join(kept).decode(), len(words), len(words) - len(kept)))
            yield pd.DataFrame(rows, columns=["doc_id", "kept", "n_words", "n_removed"]).astype({"doc_id": "Int64"})

    return cut


def remove_repeated_windows(docs: DataFrame, window: int = WINDOW_WORDS, subtree_runs: int = SUBTREE_RUNS) -> DataFrame:
    """One row per document: ``doc_id``, the ``kept`` words joined by one space,
    ``n_words`` and ``n_removed``.

    A word goes if it lies in a window of ``window`` words that also starts in a
    document with a smaller id; windows are judged on the texts as given. A null
    or blank text has no words. Rows with the same ``doc_id`` never remove each
    other's words, and a row without one keeps all. Other columns are ignored.

    The result is the same for every ``subtree_runs``: a smaller number lengthens
    more prefixes to whole windows."""
    if window < GROUP_WORDS:
        raise ValueError(f"windows need at least {GROUP_WORDS} words")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("doc_id", "text").alias("row"))
    found = texts.where("doc_id is not null").mapInPandas(
        _find_runs(window), "prefix long, run long, doc_id long, row long, start int, windows int"
    )
    runs = stored(found, "window-runs")
    firsts = stored(
        runs.groupBy("prefix", "run").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), F.count("*").alias("rows")),
        "different-runs",
    )
    branching = (
        firsts.groupBy("prefix")
        .agg(F.count("*").alias("n"), (F.min("first") < F.max("first")).alias("open"))
        .where("open")
        .withColumn("lengthened", F.col("n") > subtree_runs)
    )
    open_ = join_counted(firsts, stored(branching, "branching-prefixes"), ["prefix"])
    settled = firsts.where("first < last").join(open_.select("prefix", "run"), ["prefix", "run"], "left_anti")
    known = open_.unionByName(settled, allowMissingColumns=True).withColumnRenamed("rows", "n").drop("last")
    judged = stored(join_counted(runs, stored(known, "judged-runs"), ["prefix", "run"]).where("open or doc_id > first"), "shared-runs")

    run = F.struct("prefix", "start", "windows", "lengthened")
    to_search = judged.where("doc_id = first").groupBy("row").agg(F.collect_list(run).alias("runs"))
    # Both joins shuffle the same texts by the same key: Spark does that once.
    words = texts.join(to_search.hint("merge"), "row").mapInPandas(_open_runs(window), _OPEN)
    inner = words.repartition("key").sortWithinPartitions("key").mapInPandas(_search_subtrees(window), "row long, start int")
    spans = judged.where("doc_id > first").select("row", "start", "windows").unionByName(inner.withColumn("windows", F.lit(1)))
    mark = F.shiftleft(F.col("start").cast("long"), 32) + F.col("windows")
    marks = spans.groupBy("row").agg(F.collect_list(mark).alias("marks"))
    return texts.join(marks.hint("merge"), "row", "left").mapInPandas(_cut(window), "doc_id long, kept string, n_words long, n_removed long")


def deduplicate_windows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without earlier documents' passages, as
    word counts and a checksum."""
    left = remove_repeated_windows(load_table(spark, sf_dir, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
