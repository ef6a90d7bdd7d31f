"""Exact token counts of every prefix of a text, for a sentencepiece BPE model.

Pieces of such a vocabulary never continue past the end of a word into the next
space. So the tokens of a text are those of its segments, words with the spaces
before them, one after the other: the count at a segment's end is the count at its start plus the segment's own.
That recurrence gives the count of every prefix from counts of short segments,
which repeat a lot and are remembered. Truncation and budget questions are then
look-ups in the stored counts, without encoding the text again."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.texts import text_chunks
from touchline.sources.tables import load_table, stored

TOKEN_LIMIT = 4096
MODEL = "piece_bpe_32k.model"

# Segments a Python worker remembers before it starts over, and the characters
# of text whose new segments it encodes at once.
MEMORY = 1_000_000
CHUNK = 4_000_000

# The model writes a space as U+2581, so that character in a text is a space.
_SEGMENT = re.compile("[ ▁]([ ▁]*[^ ▁]*)")


def _segments(text: str) -> list[str]:
    """Words with the spaces before them, each without its first space. The
    model puts a space before every text, so every segment has one."""
    text = " " + text
    return _SEGMENT.findall(text) if "  " in text or "▁" in text else text[1:].split(" ")


class PrefixCounter:
    """Token counts by segment, without begin, end or added special tokens."""

    def __init__(self, model_file: str) -> None:
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=model_file)
        pieces = map(self.model.id_to_piece, range(self.model.get_piece_size()))
        if any("\n" in p or re.search("[^▁]▁", p) for p in pieces):
            raise ValueError(f"{model_file}: its pieces cross segments, so prefix counts would be wrong")
        self.known: dict[str, int] = {}

    def _count(self, segments: list[str]) -> list[int]:
        # A line feed keeps the segment apart from the space that the model
        # puts first: two tokens that are not the segment's.
        return [len(x) - 2 for x in self.model.encode(["\n " + s for s in segments], num_threads=1)]

    def at_words(self, texts: list[str | None]) -> list[np.ndarray]:
        """For each text, the tokens of its prefixes that end with a segment."""
        known, split = self.known, [_segments(t) if t else [] for t in texts]
        if len(known) > MEMORY:
            known.clear()
        new = list({s for segments in split for s in segments if s not in known})
        known.update(zip(new, self._count(new)))
        return [np.fromiter(map(known.__getitem__, x), np.int32, len(x)).cumsum(dtype=np.int32) for x in split]

    def at_every_prefix(self, text: str) -> list[int]:
        """Tokens of ``text[:k]`` for k from 0 to the length of the text.

        A longer prefix can have fewer tokens, as a merge joins earlier ones."""
        counts, before = [0], 0
        for i, s in enumerate(_segments(text) if text else []):
            within = self._count([s[:k] for k in range(len(s) + 1)])
            counts += [before + c for c in within[i == 0 :]]
            before += within[-1]
        return counts


@lru_cache(maxsize=2)
def _counter(model_file: str) -> PrefixCounter:
    return PrefixCounter(model_file)


def longest_prefix(counts: list[int], budget: int) -> int:
    """Characters of the longest prefix of at most ``budget`` tokens."""
    return next((k for k in range(len(counts) - 1, -1, -1) if counts[k] <= budget), 0)


def prefix_counts(docs: DataFrame, model_file: str) -> DataFrame:
    """One row per document: ``doc_id`` and ``counts``, the exact number of
    tokens of every prefix by characters, from 0 to the whole text.

    A null or empty text has the one prefix without tokens. Repeated rows give
    repeated results; other columns are ignored."""

    @F.pandas_udf("array<int>")
    def counts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield texts.map(lambda t: _counter(model_file).at_every_prefix(t or ""))

    return docs.select("doc_id", counts("text").alias("counts"))


def word_prefix_counts(docs: DataFrame, model_file: str) -> DataFrame:
    """One row per document: ``doc_id``, ``n_bytes`` in UTF-8 and ``counts``, the exact
    number of tokens of every prefix that ends with a word, a word being what lies
    between two spaces. The counts never fall.

    A null text counts as empty: no bytes, no counts. Repeated rows give repeated
    results; other columns are ignored."""

    @F.pandas_udf("array<int>")
    def counts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            parts = text_chunks(texts.to_frame("text"), CHUNK)
            yield pd.Series([c for part in parts for c in _counter(model_file).at_words(part["text"].tolist())], dtype=object)

    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return docs.select("doc_id", n_bytes.alias("n_bytes"), counts("text").alias("counts"))


def words_within(counts: Column, budget: int) -> Column:
    """How many words of a text, from its first, fit into ``budget`` tokens."""
    return F.size(F.filter(counts, lambda c: c <= budget))


def count_tokens(docs: DataFrame, model_file: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """One row per document: ``doc_id``, ``n_bytes`` in UTF-8, ``n_tokens`` of the whole
    text, whether they exceed ``limit``, and the ``words_kept`` if the text is cut to it.

    All of these are read from the stored counts of the text's prefixes. A null text
    counts as empty. Repeated rows give repeated results; other columns are ignored."""
    counts = F.col("counts")
    n_tokens = F.coalesce(F.get(counts, F.size(counts) - 1), F.lit(0)).cast("long")
    return stored(word_prefix_counts(docs, model_file), "prefix-counts").select(
        "doc_id", "n_bytes", n_tokens.alias("n_tokens"), (n_tokens > limit).alias("over_limit"), words_within(counts, limit).alias("words_kept")
    )


def count_document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token counts of all documents, with the model in ``TOKENIZER_DIR``."""
    return count_tokens(load_table(spark, sf_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], MODEL))
