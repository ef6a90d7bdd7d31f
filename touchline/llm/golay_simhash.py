"""Near-duplicate groups from SimHash fingerprints and Golay-code keys.

Two 64-bit fingerprints that differ in at most three bits have at most one
differing bit in at least two of three segments. The perfect binary Golay code
maps every 23-bit word to the codewords near it so that words one bit apart
always share one. A pair of segments and a shared codeword in each is therefore
a join key that every such link has in common; pairs that meet under a key are
verified by their bit distance."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.components import connected_components
from touchline.llm.texts import join_on, whole_groups
from touchline.sources.tables import load_table, stored

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42

# Generator polynomial of the (23, 12) Golay code; three segments of at most 23
# bits hold a fingerprint.
GENERATOR = 0b101011100011
SEGMENTS = ((0, 23), (23, 23), (46, 18))

# Fingerprints under one key above which they are searched outward from linked
# ones instead of pair by pair.
SMALL_GROUP = 32


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of the lower-cased text's word shingles, repeats included; of
    all its words if they are fewer; 0 without words."""
    from xxhash import xxh64_intdigest

    words = (text or "").encode().lower().split()  # bytes: only A-Z and ASCII blanks count
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    ends = ends[min(shingle_words, len(words)) - 1 :].tolist()
    hashes = np.array([xxh64_intdigest(line[a:b], HASH_SEED) for a, b in zip(starts, ends)], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for part in np.array_split(hashes, len(hashes) // 65536 + 1):
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def _syndrome(words: np.ndarray) -> np.ndarray:
    """Remainder of 23-bit words by the generator: 0 for codewords."""
    words = words.copy()
    for bit in range(22, 10, -1):
        words ^= np.where(words >> bit & 1, GENERATOR << (bit - 11), 0)
    return words


@lru_cache(maxsize=1)
def _near_errors() -> tuple[np.ndarray, np.ndarray]:
    """Per syndrome, the bit errors that lead to near codewords, and their
    number: the one of at most three bits, and where that has three, the five of
    four bits."""
    near = np.zeros((2048, 6), dtype=np.int64)
    count = np.zeros(2048, dtype=np.int64)
    for weight in range(5):
        errors = np.array([sum(1 << b for b in bits) for bits in combinations(range(23), weight)])
        for error, s in zip(errors.tolist(), _syndrome(errors).tolist()):
            near[s, count[s]] = error
            count[s] += 1
    return near, count


def codeword_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Join keys of fingerprints: row numbers and keys, side by side."""
    near, count = _near_errors()
    words, found = [], []
    for start, width in SEGMENTS:
        word = (prints >> np.uint64(start)).astype(np.int64) & ((1 << width) - 1)
        s = _syndrome(word)
        words.append((word[:, None] ^ near[s]) >> 11)
        found.append(np.arange(6) < count[s][:, None])
    rows, keys = [], []
    for pair, (i, j) in enumerate(combinations(range(3), 2)):
        key = (pair << 24) | (words[i][:, :, None] << 12) | words[j][:, None, :]
        row, a, b = np.nonzero(found[i][:, :, None] & found[j][:, None, :])
        rows.append(row)
        keys.append(key[row, a, b])
    return np.concatenate(rows), np.concatenate(keys)


def _keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        prints = batch["print"].to_numpy()
        for part in np.array_split(prints, len(prints) // 2000 + 1):
            rows, keys = codeword_keys(part.view(np.uint64))
            yield pd.DataFrame({"key": keys.astype(np.int32), "print": part[rows]})


def _close(a: np.ndarray, b: np.ndarray, max_bits: int) -> np.ndarray:
    return np.bitwise_count(a ^ b) <= max_bits


def _linked(keys: np.ndarray, prints: np.ndarray, max_bits: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links among fingerprints with the same key, which come side by side:
    all of them in small groups, enough to connect all linked ones in others."""
    bounds = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1], True])
    sizes = np.diff(bounds)
    links = []
    for start in bounds[:-1][sizes > SMALL_GROUP].tolist():
        rest = prints[start : bounds[np.searchsorted(bounds, start) + 1]]
        reached: list[int] = []
        while len(rest):
            at = reached.pop() if reached else rest[0]
            if at == rest[0]:
                rest = rest[1:]
            near = _close(rest, at, max_bits)
            if near.any():
                new = rest[near]
                links.append((np.full(len(new), at, dtype=np.uint64), new))
                reached.extend(new)
                rest = rest[~near]
    small = np.repeat(sizes <= SMALL_GROUP, sizes)
    keys, prints = keys[small], prints[small]
    at = np.arange(len(keys))
    for step in range(1, SMALL_GROUP):
        at = at[at + step < len(keys)]
        at = at[keys[at] == keys[at + step]]
        if not len(at):
            break
        near = at[_close(prints[at], prints[at + step], max_bits)]
        links.append((prints[near], prints[near + step]))
    return links


def links_within_keys(max_bits: int):
    """Verified links from rows sorted by key."""

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_groups(batches, "key"):
            found = _linked(rows["key"].to_numpy(), rows["print"].to_numpy().view(np.uint64), max_bits)
            a, b = (np.concatenate([x[i] for x in found] or [np.zeros(0, np.uint64)]).view(np.int64) for i in (0, 1))
            yield pd.DataFrame({"a": np.minimum(a, b), "b": np.maximum(a, b)}).drop_duplicates()

    return search


def with_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and the ``print`` of every document, as a signed number."""

    @F.pandas_udf("long")
    def simhash(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(np.array([fingerprint(t, shingle_words) for t in texts], dtype=np.uint64).view(np.int64))

    return docs.select("doc_id", simhash("text").alias("print"))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per document: ``doc_id``, its ``fingerprint`` as 16 hexadecimal
    digits and ``component_id``, the least ``doc_id`` reachable over links
    between fingerprints that differ in at most ``max_bits`` bits.

    Equal fingerprints are compared once, however many documents have them.
    Null, empty and blank texts have fingerprint 0 and are linked with each
    other. Repeated rows give repeated results; other columns are ignored."""
    if max_bits > MAX_BITS:
        raise ValueError(f"the keys find links of at most {MAX_BITS} bits")
    prints = stored(with_fingerprints(docs, shingle_words), "fingerprints")
    firsts = stored(prints.groupBy("print").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    keys = firsts.select("print").mapInPandas(_keys, "key int, print long")
    links = (
        keys.repartition("key")
        .sortWithinPartitions("key")
        .mapInPandas(links_within_keys(max_bits), "a long, b long")
        .distinct()
    )
    groups = connected_components(links).select(F.col("node").alias("print"), "component")
    rooted = firsts.join(groups, "print", "left").withColumn("component", F.coalesce("component", "print"))
    roots = rooted.groupBy("component").agg(F.min("first").alias("component_id"))
    members = stored(rooted.join(roots, "component").select("print", "component_id"), "fingerprint-groups")
    return join_on(prints, members, ("print",)).select(
        "doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id"
    )


def group_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicate_groups(load_table(spark, sf_dir, "documents"))
