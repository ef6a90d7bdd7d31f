"""Align the tokens of two tokenizers on the same texts.

Both tokenizers encode each whole text. Where a token of either ends at the same
byte and the next ones begin with a space, the text can be cut: the alignment on one
side does not depend on the other. Most such windows are single words, which recur
all the time, so an alignment is worked out once per pair of token-id tuples and
remembered. Spark then counts in how many documents each pair of ids is linked."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import cached_property, lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.llm.texts import join_counted, text_chunks
from touchline.sources.tables import load_table, stored

BYTE_MODEL = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"

# How byte-level vocabularies split texts before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_LONG_STRETCH = re.compile(r"\S{2000}|\s{2000}")

# Characters of text encoded at once, and windows that a Python worker remembers
# before it starts over.
CHUNK = 300_000
MEMORY = 250_000
# Added to the second kind's ids in a window, to tell them from the first kind's.
SECOND = 1 << 24


def byte_letters() -> dict[str, int]:
    """The letters that byte-level vocabularies write for each byte: printable
    Latin-1 characters for themselves, the other bytes from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}


class ByteTokens:
    """A byte-level vocabulary in the tokenizers library's format.

    Its merges come in the order of the ids they make, so tiktoken gives the same
    tokens in a fraction of the time. Texts with a very long stretch of letters or
    blanks go to the tokenizers library, whose time does not grow with its square."""

    def __init__(self, path: str) -> None:
        from tiktoken import Encoding

        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        vocabulary, letters = stored["model"]["vocab"], byte_letters()
        merges = [m.split(" ") if isinstance(m, str) else m for m in stored["model"]["merges"]]
        split = stored["pre_tokenizer"] or {}
        in_order = all(vocabulary["".join(m)] == i for i, m in enumerate(merges, len(letters)))
        if not in_order or stored["normalizer"] or split.get("type") != "ByteLevel" or split.get("add_prefix_space"):
            raise ValueError(f"{path}: not a plain byte-level vocabulary in merge order")
        self.path = path
        self.bytes = [bytes(letters[c] for c in token) for token in sorted(vocabulary, key=vocabulary.get)]
        ranks = {token: i for i, token in enumerate(self.bytes)}
        self.model = Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    @cached_property
    def steady(self):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker per core
        from tokenizers import Tokenizer

        model = Tokenizer.from_file(self.path)
        model.encode_special_tokens = True
        return model

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [
            self.steady.encode(f" {t}", add_special_tokens=False).ids if _LONG_STRETCH.search(t) else self.model.encode_ordinary(f" {t}")
            for t in texts
        ]

    def decode(self, ids: list[int]) -> bytes:
        return self.model.decode_bytes(ids)


class PieceTokens:
    """A sentencepiece vocabulary with byte fallback; it adds the first space."""

    def __init__(self, path: str) -> None:
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        ids = range(self.model.get_piece_size())
        self.bytes = [
            bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else p.replace("▁", " ").encode()
            for i, p in zip(ids, map(self.model.id_to_piece, ids))
        ]

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.model.encode(texts, num_threads=1)

    def decode(self, ids: list[int]) -> bytes:
        return b"".join([self.bytes[i] for i in ids])


class Aligner:
    """Alignments of whole texts, put together from remembered windows.

    A window is known by the bytes of its token ids. What new windows a chunk of
    texts has is aligned at once: every end of a token of either kind closes one
    stretch that exactly one token of each kind covers, which is a link."""

    def __init__(self, byte_model: str, piece_model: str) -> None:
        self.kinds = ByteTokens(byte_model), PieceTokens(piece_model)
        self.sizes = [np.array([len(t) for t in v.bytes], dtype=np.int64) for v in self.kinds]
        self.spaced = [np.array([t[:1] == b" " for t in v.bytes]) for v in self.kinds]
        # Each id as text, followed by a comma or by what closes its half of a group.
        self.names = [f"{i}{mark}" for v, end in zip(self.kinds, "|;") for mark in f",{end}" for i in range(len(v.bytes))]
        self._forget()

    def _forget(self) -> None:
        self.known: dict[bytes, int] = {}
        self.texts: list[str] = []
        self.groups, self.links, self.pairs = np.zeros(0, np.int64), np.zeros(1, np.int64), np.zeros(0, np.int64)

    def _learn(self, windows: list[bytes]) -> None:
        """Align windows and remember them: groups as text and their number, and the
        linked pairs, from ``links[i]`` to ``links[i + 1]``."""
        ids = np.frombuffer(b"".join(windows), dtype=np.int32)
        window = np.repeat(np.arange(len(windows)), [len(w) // 4 for w in windows])
        second = ids >= SECOND
        counts = [np.bincount(window[~second]), np.bincount(window[second])]
        ids = ids[~second], ids[second] - SECOND
        # Both kinds have the same bytes in every window, so their ends compare.
        a, b = (np.cumsum(size[i]) for size, i in zip(self.sizes, ids))
        close = a[np.cumsum(counts[0]) - 1]
        common, ends = np.intersect1d(a, b, assume_unique=True), np.union1d(a, b)
        pairs = ids[0][np.searchsorted(a, ends)].astype(np.int64) << 32 | ids[1][np.searchsorted(b, ends)]
        group, other = np.searchsorted(common, a), np.searchsorted(common, b)
        names = np.zeros(len(a) + len(b), dtype=np.int64)
        half = len(self.sizes[0])
        names[np.arange(len(a)) + np.searchsorted(other, group)] = ids[0] + half * (common[group] == a)
        names[np.arange(len(b)) + np.searchsorted(group, other, side="right")] = (
            2 * half + ids[1] + len(self.sizes[1]) * (common[other] == b)
        )
        names, to = [self.names[i] for i in names.tolist()], np.cumsum(counts[0] + counts[1]).tolist()
        self.known.update(zip(windows, range(len(self.texts), len(self.texts) + len(windows))))
        self.texts += ["".join(names[i:j]) for i, j in zip([0, *to], to)]
        self.groups = np.r_[self.groups, np.diff(np.searchsorted(common, close, side="right"), prepend=0)]
        self.links = np.r_[self.links, len(self.pairs) + np.searchsorted(ends, close, side="right")]
        self.pairs = np.r_[self.pairs, pairs]

    def _windows(self, a: np.ndarray, b: np.ndarray) -> list[bytes]:
        """The tokens of a text between the places where it can be cut: for each
        window the ids of both kinds, one after the other."""
        ends = np.cumsum(self.sizes[0][a]), np.cumsum(self.sizes[1][b])
        _, i, j = np.intersect1d(*ends, assume_unique=True, return_indices=True)
        i, j = i[:-1] + 1, j[:-1] + 1
        cut = self.spaced[0][a[i]] & self.spaced[1][b[j]]
        i, j = [0, *(4 * i[cut]).tolist(), 4 * len(a)], [0, *(4 * j[cut]).tolist(), 4 * len(b)]
        a, b = a.tobytes(), (b + np.int32(SECOND)).tobytes()
        return [a[i0:i1] + b[j0:j1] for i0, i1, j0, j1 in zip(i, i[1:], j, j[1:])]

    def align_texts(self, texts: list[str]) -> Iterator[tuple]:
        """Per text: tokens of both kinds, groups, the groups as text, and the
        distinct linked pairs with their numbers of links."""
        found = []
        for text, *ids in zip(texts, *(v.encode(texts) for v in self.kinds)):
            raw = b" " + text.encode()
            whole = text and all(v.decode(x) == raw for v, x in zip(self.kinds, ids))
            a, b = (np.array(x if whole else [], dtype=np.int32) for x in ids)
            found.append((len(a), len(b), self._windows(a, b) if whole else []))
        new = list({w for _, _, windows in found for w in windows if w not in self.known})
        if len(self.known) + len(new) > MEMORY:
            self._forget()
            new = list({w for _, _, windows in found for w in windows})
        if new:
            self._learn(new)
        for n_a, n_b, windows in found:
            at = np.array([self.known[w] for w in windows], dtype=np.int64)
            first, n = self.links[at], self.links[at + 1] - self.links[at]
            links = np.arange(n.sum()) + np.repeat(first - np.cumsum(n) + n, n)
            groups = "".join([self.texts[i] for i in at.tolist()])[:-1] if windows else None
            yield n_a, n_b, int(self.groups[at].sum()), groups, *np.unique(self.pairs[links], return_counts=True)


@lru_cache(maxsize=1)
def _aligner(byte_model: str, piece_model: str) -> Aligner:
    return Aligner(byte_model, piece_model)


_ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<long>, links array<long>"


def align_documents(docs: DataFrame, byte_model: str, piece_model: str) -> DataFrame:
    """One row per document: ``doc_id``, tokens ``n_a`` and ``n_b`` of both kinds,
    ``n_groups`` between common ends, ``n_links`` of tokens that overlap, the
    ``groups`` as text, and distinct linked id ``pairs`` with their ``links``. A pair
    holds the first id in its upper 32 bits.

    A text that is null, empty or not given back byte by byte by both tokenizers has
    no tokens and null ``groups``. Repeated rows give repeated results; other
    columns are ignored."""

    def aligned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in (p for b in batches for p in text_chunks(b, CHUNK)):
            found = _aligner(byte_model, piece_model).align_texts([t or "" for t in part["text"]])
            rows = [(d, *r[:3], int(r[5].sum()), *r[3:]) for d, r in zip(part["doc_id"], found)]
            columns = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "pairs", "links"]
            yield pd.DataFrame(rows, columns=columns).astype({"doc_id": "Int64"})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(aligned, _ALIGNED)


def linked_pairs(pairs: DataFrame) -> DataFrame:
    """``pair``, the number ``n`` of its rows, and whether no other pair with the
    same first id has more (``best``)."""
    # At most one window per entry of the first vocabulary.
    of_first = Window.partitionBy(F.shiftright("pair", 32))
    return pairs.groupBy("pair").agg(F.count("*").alias("n")).withColumn("best", F.col("n") == F.max("n").over(of_first))


def score_alignment(docs: DataFrame, byte_model: str, piece_model: str) -> DataFrame:
    """``align_documents`` with a checksum in place of the groups (empty without
    tokens), and for each document over its links: ``n_best``, how many are the
    commonest of their first id, and ``count_sum``, the sum of the numbers of
    documents that have the pair linked."""
    aligned = align_documents(docs, byte_model, piece_model)
    digest = F.when(F.col("groups").isNull(), "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    aligned = stored(aligned.select(F.monotonically_increasing_id().alias("row"), "*", digest).drop("groups"), "aligned-documents")
    pairs = aligned.select("row", F.explode(F.arrays_zip("pairs", "links")).alias("link")).select(
        "row", F.col("link.pairs").alias("pair"), F.col("link.links").alias("links")
    )
    counts = stored(linked_pairs(pairs), "linked-pairs")
    # The count is used after the join, too.
    scored = join_counted(pairs, counts.withColumn("documents", F.col("n")), ["pair"]).groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("links"))).alias("n_best"), F.sum(F.col("links") * F.col("documents")).alias("count_sum")
    )
    zero = F.lit(0).cast("long")
    return aligned.join(scored, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links",
        F.coalesce("n_best", zero).alias("n_best"), F.coalesce("count_sum", zero).alias("count_sum"), "groups_sha256",
    )


def align_all_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token alignment of all documents, with the models in ``TOKENIZER_DIR``."""
    models = [os.path.join(os.environ["TOKENIZER_DIR"], m) for m in (BYTE_MODEL, PIECE_MODEL)]
    return score_alignment(load_table(spark, sf_dir, "documents"), *models)
