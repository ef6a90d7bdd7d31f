"""Repeated word windows, spelling variants and token alignment against plain
searches over all of them, on texts made up for the tests."""

from __future__ import annotations

import bisect
import os
import random
import re
from collections import Counter, defaultdict

import pytest

from touchline.llm.repeated_windows import remove_repeated_windows
from touchline.llm.spelling_variants import group_spellings, near_pairs
from touchline.llm.texts import join_counted
from touchline.llm.token_alignment import BYTE_MODEL, PIECE_MODEL, align_documents, byte_letters, score_alignment

# Names that the operators use inside.
CLASHING = "row long, word string, n long, runs string, marks string, pairs string, key long"


def _table(spark, texts):
    rows = [(i, t, *[None] * 7) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, f"doc_id long, text string, {CLASHING}")


def _texts():
    """Random words with passages copied from text to text, some cut short."""
    pick = random.Random(5)
    texts = [None, "", " \n\t ", "one"]
    shared = [" ".join(pick.choices("abcdefgh", k=n)) for n in (9, 12, 13, 30, 60)]
    for i in range(120):
        own = [" ".join(pick.choices("ijklmnop", k=pick.randrange(1, 30))) for _ in range(3)]
        texts.append("\n".join([own[0], pick.choice(shared), own[1], shared[0] if i % 3 else pick.choice(shared), own[2]]))
    return [*texts, texts[-1], texts[-1], " ".join(["same"] * 3000), " ".join(["same"] * 40)]


def _without_windows(rows, window):
    first = {}
    for doc_id, text in rows:
        words = (text or "").split()
        for i in range(len(words) - window + 1):
            key = tuple(words[i : i + window])
            first[key] = min(first.get(key, doc_id), doc_id)
    for doc_id, text in rows:
        words = (text or "").split()
        gone = set()
        for i in range(len(words) - window + 1):
            if first[tuple(words[i : i + window])] < doc_id:
                gone |= set(range(i, i + window))
        yield doc_id, " ".join(w for i, w in enumerate(words) if i not in gone), len(words), len(gone)


@pytest.mark.parametrize("window, subtree_runs", [(12, 20_000), (12, 2), (25, 20_000), (8, 5)])
def test_windows_equal_a_plain_search(spark, window, subtree_runs):
    docs = _table(spark, _texts())
    found = [tuple(r) for r in remove_repeated_windows(docs, window, subtree_runs).collect()]
    assert sorted(found) == sorted(_without_windows(list(enumerate(_texts())), window))
    assert sum(r[3] for r in found) > 1000


def test_windows_of_odd_rows(spark):
    long = " ".join(str(i) for i in range(100))
    rows = [(1, long), (1, long), (2, long), (2, f"{long} x"), (None, long), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = Counter((r["doc_id"], r["n_words"], r["n_removed"]) for r in remove_repeated_windows(docs).collect())
    assert found == Counter([(1, 100, 0), (1, 100, 0), (2, 100, 100), (2, 101, 100), (None, 100, 0), (None, 0, 0)])
    assert remove_repeated_windows(docs.where("doc_id < 0")).collect() == []


def test_common_keys_join_like_others(spark):
    left = spark.createDataFrame([(k % 7 if k % 2 else 0, k) for k in range(200)], "k long, v long")
    right = left.groupBy("k").count().withColumnRenamed("count", "n").where("k <> 3").withColumn("twice", 2 * left.k)
    for most in (1, 5, 1000):
        found = sorted(tuple(r) for r in join_counted(left, right, ["k"], most).collect())
        assert found == sorted((r["k"], r["v"], 2 * r["k"]) for r in left.collect() if r["k"] != 3)


def _edits(a, b):
    """Whether one replaced, added or removed letter turns a into b."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(b[:i] + b[i + 1 :] == a for i in range(len(b))) and len(b) == len(a) + 1


def test_spellings_equal_a_search_over_all_pairs(spark):
    pick = random.Random(8)
    words = ["".join(pick.choices("abcé", k=pick.randrange(5, 9))) for _ in range(400)]
    texts = [" ".join([w, *[w.upper() if w.isascii() else w] * pick.choice([3, 4, 30, 200])]) for w in words]
    texts += [None, "", "12 34", "Österreich, Österreich; Osterreich", "a" * 3000, "chaini " * 5 + "chainin " * 30 + "chaining " * 200]
    counts = Counter(m.translate({i: i + 32 for i in range(65, 91)}) for t in texts for m in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    known = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    near = {w: [x for x in known if _edits(w, x)] for w in known}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda x: (-known[x], x), default=None)
        if best and known[best] >= 5 * known[w]:
            form[w] = best

    def root(w):
        return root(form[w]) if w in form else w

    want = [(w, form.get(w), root(w), n, len(near[w]), known[form[w]] if w in form else None) for w, n in known.items()]
    docs = _table(spark, texts)
    assert {tuple(r) for r in group_spellings(docs).collect()} == set(want)
    assert any(form.get(f) for f in form.values()), "some chain has two steps"
    assert group_spellings(docs.where("doc_id < 0")).collect() == []


def test_near_pairs_of_many_anagrams():
    pick = random.Random(3)
    words = list({"".join(pick.sample("abcdefg", 7)) for _ in range(900)})
    longer = list({w[:3] + pick.choice("abz") + w[3:] for w in words[::3]})
    for others in (words, longer):
        i, j = near_pairs(words, others)
        found = {(words[a], others[b]) for a, b in zip(i.tolist(), j.tolist())}
        assert len(found) == len(i) and found == {(a, b) for a in words for b in others if a != b and _edits(a, b)}


@pytest.fixture(scope="module")
def models():
    pytest.importorskip("tokenizers")
    pytest.importorskip("sentencepiece")
    paths = [os.path.join(os.environ.get("TOKENIZER_DIR", ""), m) for m in (BYTE_MODEL, PIECE_MODEL)]
    if not all(map(os.path.exists, paths)):
        pytest.skip("TOKENIZER_DIR holds no models")
    return paths


def _plain_alignment(texts, models):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    byte_model, piece_model = Tokenizer.from_file(models[0]), SentencePieceProcessor(model_file=models[1])
    byte_model.encode_special_tokens = True
    letters, found = byte_letters(), []
    for text in texts:
        a = byte_model.encode(f" {text}", add_special_tokens=False) if text else None
        a = [(i, bytes(letters[c] for c in t)) for i, t in zip(a.ids, a.tokens)] if a else []
        b = [(i, piece_model.id_to_piece(i)) for i in piece_model.encode(text or "")]
        b = [(i, bytes([int(p[3:5], 16)]) if piece_model.is_byte(i) else p.replace("▁", " ").encode()) for i, p in b]
        if not text or any(b"".join(t for _, t in x) != f" {text}".encode() for x in (a, b)):
            found.append((0, 0, [], None))
            continue
        a, b = ([(i, sum(len(t) for _, t in x[:k]), len(t)) for k, (i, t) in enumerate(x)] for x in (a, b))
        links = [(i, j) for i, s, n in a for j, t, m in b if s < t + m and t < s + n]
        ends = sorted({s + n for _, s, n in a} & {s + n for _, s, n in b})
        groups = [[[], []] for _ in ends]
        for side, tokens in enumerate((a, b)):
            for i, s, n in tokens:
                groups[bisect.bisect_left(ends, s + n)][side].append(str(i))
        found.append((len(a), len(b), links, ";".join("|".join(map(",".join, g)) for g in groups)))
    return found


ODD_TEXTS = [None, "", " ", "a", "Hello  world\n\nagain, Hello world", "<|endoftext|> <s> naïve café", "▁x", "é" * 40, "\x00 日本語 text", "ab" * 1500 + " " * 2500 + "x"]


def test_alignment_equals_a_plain_one(spark, models):
    texts = [*ODD_TEXTS, "Hello world", "Hello world", "unbelievable misalignments 12345 " * 20]
    want = _plain_alignment(texts, models)
    docs = _table(spark, texts)
    found = {r["doc_id"]: r for r in align_documents(docs, *models).collect()}
    for i, (n_a, n_b, links, groups) in enumerate(want):
        r = found[i]
        assert (r["n_a"], r["n_b"], r["n_links"], r["groups"]) == (n_a, n_b, len(links), groups)
        assert dict(zip(r["pairs"], r["links"])) == Counter(a << 32 | b for a, b in links)
    documents = Counter(p for _, _, links, _ in want for p in set(links))
    most = defaultdict(int)
    for (a, _), n in documents.items():
        most[a] = max(most[a], n)
    for r in score_alignment(docs, *models).collect():
        links = want[r["doc_id"]][2]
        assert r["n_best"] == sum(documents[p] == most[p[0]] for p in links)
        assert r["count_sum"] == sum(documents[p] for p in links)
        assert (r["groups_sha256"] == "") == (not links)
    assert score_alignment(docs.where("doc_id < 0"), *models).collect() == []
