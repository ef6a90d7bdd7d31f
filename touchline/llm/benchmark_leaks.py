"""Find benchmark items that leaked into training texts.

The test items are the indexed side: an inverted index with BM25 weights, and
every passage of every training text is a query. A weight is the share of the
item's whole BM25 sum, so one threshold suits short and long items. As in
block-max WAND, upper bounds come first: the largest weight of each term over
all items, then over blocks of items, and only blocks whose bound reaches the
threshold have their items scored. What passes is verified word by word on both
the question and the answer part of the item."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline.llm.texts import text_chunks
from touchline.sources.tables import load_table, stored

MIN_SCORE = 0.7
SHINGLE_WORDS = 5
MIN_OVERLAP = 0.8
# The last part of an item is taken as its answer, the rest as its question.
ANSWER_SHARE = 0.25

K1, B = 1.2, 0.75
BLOCK_ITEMS = 16
# Items in one broadcast index; a larger benchmark takes several passes.
INDEX_ITEMS = 20_000
# Characters of text searched at once.
CHUNK = 6_000_000

# ASCII letters in lower case, digits and all other scripts are word characters;
# ASCII punctuation and blanks part words.
_CHARACTERS = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in bytes(range(256)).lower())

# What the rarer words of an item must add to a passage's score for it to be
# looked at. Commoner words are left out of that first search: together they
# stay too small to reach the threshold alone.
RARE_SCORE = 0.2


def _words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_CHARACTERS).split()


def _shingles(words: list[bytes]) -> set[tuple[bytes, ...]]:
    n = min(SHINGLE_WORDS, len(words))
    return {tuple(words[i : i + n]) for i in range(len(words) - n + 1)} if n else set()


def _overlap(part: list[bytes], passage: list[bytes]) -> float:
    """Share of the part's word shingles that the passage has."""
    own = _shingles(part)
    n = min(SHINGLE_WORDS, len(part))
    return len(own & {tuple(passage[i : i + n]) for i in range(len(passage) - n + 1)}) / len(own) if own else 1.0


def _spread(starts: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All positions of the ranges, and the range that each belongs to."""
    owner = np.repeat(np.arange(len(counts)), counts)
    return np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts) + starts[owner], owner


def _sums(keys: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys, the place of each key among them, and the weight sums."""
    found, at = np.unique(keys, return_inverse=True)
    return found, at, np.bincount(at, weights, len(found))


@dataclass
class ItemStatistics:
    """What word weights and passages depend on, over all items of a benchmark, so that
    they are the same in each of its indexes."""

    items: int
    mean_words: float
    most_words: int
    # In how many items each word occurs, for the words of one index at least.
    frequencies: dict[bytes, int]


class ItemIndex:
    """Inverted index of benchmark items with block maxima."""

    def __init__(self, items: list[str | None], whole: ItemStatistics, min_score: float = MIN_SCORE) -> None:
        self.min_score = min_score
        self.items = [_words(t) for t in items]
        self.terms = {t: i + 1 for i, t in enumerate(sorted({t for x in self.items for t in x}))}
        lengths = np.array([len(x) for x in self.items] or [0])
        postings = [
            (self.terms[t], i // BLOCK_ITEMS, i, x.count(t)) for i, x in enumerate(self.items) for t in dict.fromkeys(x)
        ]
        term, block, item, tf = (np.array(c, dtype=np.int64) for c in zip(*sorted(postings))) if postings else [np.zeros(0, np.int64)] * 4
        df = np.array([0, *map(whole.frequencies.__getitem__, self.terms)])
        idf = np.log1p((whole.items - df + 0.5) / (df + 0.5))
        norm = K1 * (1 - B + B * lengths / max(whole.mean_words, 1))
        weight = idf[term] * tf * (K1 + 1) / (tf + norm[item])
        self.item, self.weight = item, weight / np.bincount(item, weight, len(self.items))[item]
        # One entry per term and block: where its postings are, and their maximum.
        first = np.flatnonzero(np.r_[True, (term[1:] != term[:-1]) | (block[1:] != block[:-1])]) if len(term) else term
        self.entry_start, self.entry_count = first, np.diff(np.r_[first, len(term)])
        self.entry_block = block[first]
        self.entry_max = np.maximum.reduceat(self.weight, first) if len(first) else self.weight
        self.term_start = np.searchsorted(term[first], np.arange(len(self.terms) + 1))
        self.term_count = np.diff(np.r_[self.term_start, len(first)])
        self.term_max = np.zeros(len(self.terms) + 1)
        np.maximum.at(self.term_max, term, self.weight)
        # Set terms aside, the commonest and shortest first, as long as they
        # leave every item the score that its rarer terms must reach.
        aside, common = np.zeros(len(self.items)), set()
        for t, i in sorted(self.terms.items(), key=lambda x: (-df[x[1]], len(x[0]))):
            own = slice(*np.searchsorted(term, [i, i + 1]))
            if (aside[item[own]] + self.weight[own] <= min_score - RARE_SCORE).all():
                aside[item[own]] += self.weight[own]
                common.add(t)
        self.telling = {t: i for t, i in self.terms.items() if t not in common}
        # Passages are two neighbouring stretches, each as long as the longest
        # item, so every item that a text holds lies whole in one passage.
        self.stretch = max(whole.most_words, SHINGLE_WORDS)

    def search(self, texts: list[list[bytes]]) -> Iterator[tuple[int, int, float, list[bytes]]]:
        """Text number, item number, score and passage of all passages that
        reach the least score for an item."""
        sizes = np.array([len(t) for t in texts])
        stretches = -(-sizes // self.stretch)
        first, ends = np.cumsum(stretches) - stretches, np.cumsum(sizes)
        ids = np.fromiter(map(self.telling.get, chain.from_iterable(texts), repeat(0)), np.int64, int(sizes.sum()))
        at = np.flatnonzero(ids)
        text = np.searchsorted(ends, at, side="right")
        width = len(self.terms) + 1
        pairs = np.unique((first[text] + (at - ends[text] + sizes[text]) // self.stretch) * width + ids[at])
        bound = np.bincount(pairs // width, self.term_max[pairs % width], int(stretches.sum()))
        # A passage is numbered by its first stretch; the last one of a text
        # has no second.
        last = np.zeros(len(bound), bool)
        last[(first + stretches - 1)[stretches > 0]] = True
        wanted = bound + np.where(last, 0, np.r_[bound[1:], 0.0][: len(bound)]) >= RARE_SCORE
        follows = np.r_[False, wanted[:-1] & ~last[:-1]][: len(bound)]
        stretch = pairs // width
        rare = np.unique(np.r_[pairs[wanted[stretch]], pairs[follows[stretch]] - width])
        wanted = np.unique(self._blocks(rare // width, rare % width, RARE_SCORE)[1])
        text = np.searchsorted(first + stretches, wanted, side="right")
        passages = [
            texts[t][k * self.stretch : (k + 2) * self.stretch] for t, k in zip(text.tolist(), (wanted - first[text]).tolist())
        ]
        query = [(n, i) for n, words in enumerate(passages) for i in set(map(self.terms.get, words, repeat(0))) if i]
        entry, passage = self._blocks(*np.array(query, dtype=np.int64).reshape(-1, 2).T, self.min_score)
        posting, owner = _spread(self.entry_start[entry], self.entry_count[entry])
        found, _, scores = _sums(passage[owner] * len(self.items) + self.item[posting], self.weight[posting])
        high = scores >= self.min_score
        for key, score in zip(found[high].tolist(), scores[high].tolist()):
            n, item = divmod(key, len(self.items))
            yield int(text[n]), item, score, passages[n]

    def _blocks(self, passage: np.ndarray, term: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
        """The entries of a passage's terms in those blocks of items whose
        maxima sum to ``least`` or more, and the passage of each."""
        entry, owner = _spread(self.term_start[term], self.term_count[term])
        blocks = len(self.items) // BLOCK_ITEMS + 1
        _, at, bounds = _sums(passage[owner] * blocks + self.entry_block[entry], self.entry_max[entry])
        live = bounds[at] >= least
        return entry[live], passage[owner[live]]

    def overlaps(self, item: int, passage: list[bytes]) -> tuple[float, float]:
        """Shares of the item's question and answer that the passage has."""
        words = self.items[item]
        cut = len(words) - max(1, round(len(words) * ANSWER_SHARE))
        return _overlap(words[:cut], passage), _overlap(words[cut:], passage)


@F.pandas_udf(T.ArrayType(T.BinaryType()))
def _item_words(texts: pd.Series) -> pd.Series:
    return texts.map(_words)


def leaked_items(
    docs: DataFrame,
    benchmark: DataFrame,
    min_score: float = MIN_SCORE,
    min_overlap: float = MIN_OVERLAP,
    index_items: int = INDEX_ITEMS,
) -> DataFrame:
    """One row per document and benchmark item found in it: ``doc_id``,
    ``item_id``, the best passage's ``score`` and its ``question_overlap`` and
    ``answer_overlap``, both at least ``min_overlap``.

    Null or empty texts and items match nothing. Repeated items are found each;
    repeated documents give repeated rows. Other columns are ignored. The result does
    not depend on ``index_items``, the items that one search of the texts looks for."""
    spark = docs.sparkSession
    items = stored(
        benchmark.where(F.col("text").isNotNull()).select("item_id", "text", _item_words("text").alias("words")).where(F.size("words") > 0),
        "benchmark-items",
    )
    id_type = dict(items.dtypes)["item_id"]
    n_items, mean_words, most_words = items.agg(F.count("*"), F.avg(F.size("words")), F.max(F.size("words"))).first()
    vocabulary = items.select("item_id", "text", F.explode(F.array_distinct("words")).alias("word"))
    frequencies = stored(vocabulary.groupBy("word").agg(F.count("*").alias("n")), "word-frequencies")
    passes = -(-n_items // index_items) or 1
    out_type = f"doc_id {dict(docs.dtypes)['doc_id']}, item_id {id_type}, score double, question_overlap double, answer_overlap double"

    def found_in(index, names) -> DataFrame:
        def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for part in text_chunks(batch, CHUNK):
                    best: dict[tuple[int, int], tuple[float, float, float]] = {}
                    for t, item, score, passage in index.value.search([_words(x) for x in part["text"]]):
                        question, answer = index.value.overlaps(item, passage)
                        if min(question, answer) >= min_overlap:
                            best[t, item] = max(best.get((t, item), (0, 0, 0)), (score, question, answer))
                    ids = part["doc_id"].tolist()
                    rows = [(ids[t], names.value[i], *found) for (t, i), found in best.items()]
                    yield pd.DataFrame(rows, columns=["doc_id", "item_id", "score", "question_overlap", "answer_overlap"])

        return docs.select("doc_id", "text").mapInPandas(search, out_type)

    result = None
    for k in range(passes):
        here = F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k
        block = items.where(here).select("item_id", "text").orderBy("item_id", "text").collect()
        known = frequencies.join(vocabulary.where(here).select("word").distinct(), "word").collect()
        whole = ItemStatistics(n_items, mean_words or 0.0, most_words or 0, {bytes(r["word"]): r["n"] for r in known})
        found = found_in(
            spark.sparkContext.broadcast(ItemIndex([r["text"] for r in block], whole, min_score)),
            spark.sparkContext.broadcast([r["item_id"] for r in block]),
        )
        result = found if result is None else result.unionByName(found)
    return result


def find_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark items found in any document."""
    return leaked_items(load_table(spark, sf_dir, "documents"), load_table(spark, sf_dir, "benchmark"))
