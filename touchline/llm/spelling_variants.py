"""Group spelling variants of words: link each to a much commoner one an edit away.

Words one edit apart have nearly the same letters: a replaced letter lowers one
letter's count and raises another's by one, and an inserted letter only raises one.
Words are therefore points of letter counts in a k-d tree. Spark deals them to the
tree's cells by length. Each word also visits the cells that one edit can reach, and
a smaller tree inside the cell narrows the search before the order of the letters is
verified. Searching words of the same length and of the next one finds every pair."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.sources.tables import stored

LETTERS = r"[A-Za-zÀ-ÿ]+"
MIN_LETTERS = 6
MIN_COUNT = 5
MIN_RATIO = 5

# Words that a cell should hold, about how many lay out the cells by their letters,
# and words that are compared one by one at the bottom of a cell's own tree. None of
# these changes the result.
CELL_WORDS = 20_000
LAYOUT_WORDS = 50_000
LEAF_WORDS = 48

# Letters beyond a to z share counts with these.
COUNTS = 32


def letter_counts(words: list[str]) -> np.ndarray:
    """One row of letter counts per word."""
    letters = np.frombuffer("".join(words).encode("utf-32-le"), dtype=np.uint32).astype(np.int64)
    row = np.repeat(np.arange(len(words)), np.fromiter(map(len, words), dtype=np.int64, count=len(words)))
    return np.bincount(row * COUNTS + letters % COUNTS, minlength=len(words) * COUNTS).reshape(-1, COUNTS)


class LetterTree:
    """A k-d tree over letter counts. A node is a letter, a limit and the nodes
    of words with at most that many of the letter and of the others; a leaf is
    its number in ``leaves``."""

    def __init__(self, counts: np.ndarray, leaf_words: float) -> None:
        self.leaves: list[np.ndarray] = []
        self.root = self._grow(counts, np.arange(len(counts)), leaf_words)

    def _grow(self, counts: np.ndarray, rows: np.ndarray, leaf_words: float):
        if len(rows) > leaf_words:
            here = counts[rows]
            low = np.stack([(here <= limit).sum(0) for limit in range(4)])
            limit, letter = np.unravel_index(np.abs(2 * low - len(rows)).argmin(), low.shape)
            if 0 < low[limit, letter] < len(rows):
                left = here[:, letter] <= limit
                return int(letter), int(limit), self._grow(counts, rows[left], leaf_words), self._grow(counts, rows[~left], leaf_words)
        self.leaves.append(rows)
        return len(self.leaves) - 1

    def within_an_edit(self, counts: np.ndarray, replace: bool) -> Iterator[tuple[np.ndarray, int]]:
        """Leaves and the rows of ``counts`` that reach them when one letter is
        added and, with ``replace``, another one removed."""
        none = np.full(len(counts), -1)
        waiting = [(self.root, np.arange(len(counts)), none, none)]
        while waiting:
            node, rows, added, removed = waiting.pop()
            if not len(rows):
                continue
            if isinstance(node, int):
                yield rows, node
                continue
            letter, limit, left, right = node
            n = counts[rows, letter]
            up = (n == limit) & ((added < 0) | (added == letter))
            down = (n == limit + 1) & ((removed < 0) | (removed == letter)) & replace
            for child, stays, moves in ((left, n <= limit, down), (right, n > limit, up)):
                go = stays | moves
                to = np.where(moves, letter, removed if child is left else added)[go]
                waiting.append((child, rows[go], added[go] if child is left else to, to if child is left else removed[go]))


def _bits(counts: np.ndarray) -> np.ndarray:
    """Two bits per letter, for one and for two or more: one more or less of a
    letter changes one bit at most."""
    return np.packbits(np.concatenate([counts > 0, counts > 1], axis=1), axis=1).view(np.uint64)[:, 0]


def _one_edit_apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Rows in which ``a`` becomes ``b`` by one replaced or one inserted letter."""
    if a.shape[1] == b.shape[1]:
        return (a != b).sum(1) == 1
    same_start = np.logical_and.accumulate(a == b[:, :-1], axis=1).sum(1)
    same_end = np.logical_and.accumulate((a == b[:, 1:])[:, ::-1], axis=1).sum(1)
    return same_start + same_end >= a.shape[1]


def _spelled(words: list[str]) -> np.ndarray:
    return np.frombuffer("".join(words).encode("utf-32-le"), dtype=np.uint32).reshape(len(words), -1)


def near_pairs(words: list[str], others: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of ``words`` and ``others`` one edit apart. All ``words`` have
    one length, and all ``others`` that length or the next."""
    if not words or not others:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    a, b, replace = letter_counts(words), letter_counts(others), len(words[0]) == len(others[0])
    tree, a_bits, b_bits, a_text, b_text = LetterTree(b, LEAF_WORDS), _bits(a), _bits(b), _spelled(words), _spelled(others)
    left, right = [], []
    for rows, leaf in tree.within_an_edit(a, replace):
        inside = tree.leaves[leaf]
        for part in np.array_split(rows, len(rows) * len(inside) // 1_000_000 + 1):
            i, j = np.nonzero(np.bitwise_count(a_bits[part][:, None] ^ b_bits[inside]) <= (2 if replace else 1))
            for some in np.array_split(np.arange(len(i)), len(i) * a_text.shape[1] // 10_000_000 + 1):
                x, y = part[i[some]], inside[j[some]]
                near = _one_edit_apart(a_text[x], b_text[y])
                left.append(x[near])
                right.append(y[near])
    return np.concatenate(left or [np.zeros(0, np.int64)]), np.concatenate(right or [np.zeros(0, np.int64)])


def _deal(tree: LetterTree):
    """Each word in its own cell, and as a ``guest`` in all cells of its length
    and the next that one edit reaches."""

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in (b for b in batches if len(b)):
            counts, length = letter_counts(batch["word"].tolist()), batch["word"].str.len().to_numpy()
            for rows, leaf in tree.within_an_edit(counts, True):
                yield batch.iloc[rows].assign(length=length[rows], cell=leaf, guest=True)
            for rows, leaf in tree.within_an_edit(counts, False):
                yield batch.iloc[rows].assign(length=length[rows] + 1, cell=leaf, guest=True)
            yield batch.assign(length=length, cell=_home(tree, counts), guest=False)

    return deal


def _home(tree: LetterTree, counts: np.ndarray) -> np.ndarray:
    cell, waiting = np.zeros(len(counts), np.int64), [(tree.root, np.arange(len(counts)))]
    while waiting:
        node, rows = waiting.pop()
        if isinstance(node, int):
            cell[rows] = node
        else:
            low = counts[rows, node[0]] <= node[1]
            waiting += [(node[2], rows[low]), (node[3], rows[~low])]
    return cell


def _search_cell(rows: pd.DataFrame) -> pd.DataFrame:
    """Near pairs in a cell, from both words' view."""
    own, guests, found = rows[~rows["guest"]], rows[rows["guest"]], []
    for shorter, some in guests.groupby(guests["word"].str.len() < guests["length"]):
        i, j = near_pairs(some["word"].tolist(), own["word"].tolist())
        a, b = some.iloc[i], own.iloc[j]
        for x, y in ((a, b), (b, a)) if shorter else ((a, b),):
            found.append(pd.DataFrame({"word": x["word"].to_numpy(), "near": y["word"].to_numpy(), "near_n": y["n"].to_numpy()}))
    return pd.concat(found) if found else pd.DataFrame({"word": [], "near": [], "near_n": []})


def near_words(counted: DataFrame) -> DataFrame:
    """``word``, ``near`` and ``near_n`` for all pairs of different words of
    ``counted`` (``word``, ``n``) that are one edit apart, each in both directions."""
    n = counted.count()
    chosen = F.pmod(F.xxhash64("word"), F.lit(n // LAYOUT_WORDS + 1)) == 0
    layout = [r[0] for r in counted.where(chosen).select("word").collect()]
    cells = max(1.0, n / CELL_WORDS)
    tree = LetterTree(letter_counts(layout), len(layout) / cells)
    tree.leaves = []  # only the cells' limits are needed
    dealt = counted.select("word", "n").mapInPandas(_deal(tree), "word string, n long, length long, cell long, guest boolean")
    return dealt.groupBy("length", "cell").applyInPandas(_search_cell, "word string, near string, near_n long")


def _last_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the end of its chain of forms. Each round doubles
    the steps taken; as counts grow along a chain, few rounds are needed."""
    now = stored(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        onward = now.select(F.col("word").alias("root"), F.col("root").alias("beyond"))
        now = stored(now.join(onward, "root", "left").select("word", F.coalesce("beyond", "root").alias("root"), "beyond"), "forms")
        if now.where("beyond is not null").isEmpty():
            return now.select("word", "root")
        now = now.drop("beyond")


def group_spellings(
    docs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT, min_ratio: float = MIN_RATIO
) -> DataFrame:
    """One row per word of at least ``min_letters`` letters that all texts together
    hold at least ``min_count`` times: ``word``, its ``form``, its ``root``, ``n``,
    the number ``n_near`` of words one edit away, and ``form_n``.

    A form is the commonest near word, the first by code point among equals, if it is
    at least ``min_ratio`` times as common; otherwise null. The root is the last
    word of the chain of forms, or the word itself. Only A to Z are lower-cased.
    Null and blank texts have no words, repeated rows count again, and other columns
    are ignored."""
    text = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    found = docs.select(F.explode(F.regexp_extract_all(text, F.lit(LETTERS), F.lit(0))).alias("word"))
    counted = found.where(F.length("word") >= min_letters).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)
    counted = stored(counted, "words")
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word"))).alias("best")
    near = near_words(counted).groupBy("word").agg(F.count("*").alias("n_near"), best)
    is_form = -F.col("best.n") >= min_ratio * F.col("n")
    forms = stored(
        counted.join(near, "word", "left").select(
            "word",
            F.when(is_form, F.col("best.word")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(is_form, -F.col("best.n")).alias("form_n"),
        ),
        "word-forms",
    )
    roots = _last_forms(forms.where("form is not null"))
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
