"""Text operators against plain reference versions, on rows made up for the
tests, and on tables with nulls, blanks, repeated rows and no rows at all."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from corpus_pipeline import drop_repeated_lines, keep_one_of_each_group, mix_by_source
from touchline.llm import repeated_passages
from touchline.llm.benchmark_leaks import leaked_items
from touchline.llm.components import connected_components
from touchline.llm.golay_simhash import codeword_keys, fingerprint, near_duplicate_groups
from touchline.llm.line_templates import drop_recurring_lines
from touchline.llm.mixing import choose_lengths, mix_sources, source_targets
from touchline.llm.outliers import judge_statistics, text_statistics
from touchline.llm.quality_gam import FEATURES, fit_additive_model, fit_quality_model, score_quality
from touchline.llm.repeated_passages import remove_repeated_passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LONG = " ".join(f"w{i % 977}" for i in range(30_000))
TEXTS = [
    None,
    "",
    " \n\t ",
    "one",
    "a b",
    "a b c a b c",
    "a b c d a b c x y a b c",
    "x\n\n x\nx\x0b\nx",
    "É é É é # $ %",
    LONG,
    LONG,
    "the quick brown fox jumps over the lazy dog near the river bank today " * 6,
    "The quick brown fox jumps over the lazy dog near the river bank today " * 6,
]
# Extra columns whose names operators use inside.
CLASHING = "size long, score double, gram long, run long, fields long, w long, marks string, target double, taken long"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, ["en", None, "de"][i % 3], ["a", "b", None][i % 3], *[None] * 9) for i, t in enumerate(TEXTS)]
    rows.append(rows[5])
    return spark.createDataFrame(rows, f"doc_id long, text string, lang string, source string, {CLASHING}").cache()


def _operators(spark):
    labels = spark.createDataFrame([(3, 1, 0), (11, 1, 0), (4, 0, 0), (5, None, 0)], "doc_id long, quality int, toxic int")
    items = spark.createDataFrame([(1, None), (2, ""), (3, "over the lazy dog near the river bank")], "item_id long, text string")
    return {
        "mix": mix_sources,
        "rules": judge_statistics,
        "quality": lambda d: score_quality(d.select("doc_id", "text"), fit_quality_model(d, labels)),
        "groups": near_duplicate_groups,
        "lines": drop_recurring_lines,
        "passages": remove_repeated_passages,
        "leaks": lambda d: leaked_items(d, items),
    }


@pytest.mark.parametrize("name", ["mix", "rules", "quality", "groups", "lines", "passages", "leaks"])
def test_odd_rows_and_no_rows(spark, docs, name):
    operator = _operators(spark)[name]
    rows = operator(docs).collect()
    assert Counter(r["doc_id"] for r in rows) == ({11: 1, 12: 1} if name == "leaks" else Counter([*range(13), 5]))
    assert operator(docs.where("doc_id < 0")).collect() == []


def test_text_statistics(spark, docs):
    def plain(text):
        words, seen, repeated_lines = WORD.findall(text or ""), set(), 0
        for line in (text or "").split("\n"):
            if WORD.search(line):
                repeated_lines += line in seen
                seen.add(line)
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        often = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
        symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
        return len(words), sum(map(len, words)), symbols, repeated_lines, len(covered)

    for row in text_statistics(docs.select("doc_id", "text")).collect():
        assert tuple(row)[1:] == plain(TEXTS[row["doc_id"]])


def test_rules_reject_an_outlier_and_keep_its_source(spark):
    rng = np.random.default_rng(3)
    def text(n):
        return " ".join("".join(rng.choice(list("abcdefgh"), 5)) for _ in range(n))

    rows = [(i, text(80 + i), "en", "a") for i in range(60)] + [(60, text(100).replace(" ", "$$$ "), "en", "a")]
    kept = {r["doc_id"]: r["kept"] for r in judge_statistics(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert [i for i, k in kept.items() if not k] == [60]


@settings(max_examples=60, deadline=None)
@given(st.dictionaries(st.integers(1, 60), st.integers(1, 4), min_size=1, max_size=6), st.integers(0, 300))
def test_lengths_fill_the_budget_as_well_as_possible(counts, budget):
    sizes = sorted(counts)
    reach = {0}
    for s in sizes:
        reach = {r + k * s for r in reach for k in range(counts[s] + 1)}
    take = choose_lengths(sizes, [counts[s] for s in sizes], budget)
    assert all(0 <= t <= counts[s] for s, t in zip(sizes, take))
    assert sum(s * t for s, t in zip(sizes, take)) == max(r for r in reach if r <= budget)


def test_targets_equal_shares_handed_out_in_rounds(spark):
    """Full sources leave, and what they cannot take goes to the others."""
    rng = np.random.default_rng(4)
    for sizes in ([400] * 5, [100, 40, 20, 100, 40, 20], [7], [0, 0], [0, 900, 5], *rng.integers(0, 2000, (4, 7)).tolist()):
        totals = spark.createDataFrame([(f"s{i}", n) for i, n in enumerate(sizes)], "source string, source_size long")
        weight = {i: (5, 2, 1)[i % 3] for i in range(len(sizes))}
        want, budget, open_ = {}, 1.5 * sum(sizes), set(weight)
        while open_:
            level = budget / sum(weight[i] for i in open_)
            full = {i for i in open_ if level * weight[i] >= 2 * sizes[i]}
            want |= {i: 2.0 * sizes[i] for i in full} if full else {i: level * weight[i] for i in open_}
            budget -= sum(2 * sizes[i] for i in full)
            open_ = open_ - full if full else set()
        found = {int(r["source"][1:]): r["target"] for r in source_targets(totals, (5, 2, 1), 1.5, 2).collect()}
        assert found == pytest.approx(want)
        assert sum(found.values()) == pytest.approx(1.5 * sum(sizes))


def test_mixture_meets_its_targets(spark):
    rows = [(i, "w " * (1 + i % 17), f"s{i % 4}") for i in range(400)]
    mixed = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).toPandas()
    assert set(mixed["taken"] // mixed["size"]) <= {0, 1, 2}
    per_source = mixed.groupby("source").agg(size=("size", "sum"), target=("target", "first"), taken=("taken", "sum"))
    assert per_source["target"].sum() == pytest.approx(1.5 * per_source["size"].sum())
    assert (per_source["target"] <= 2 * per_source["size"] + 1e-6).all()
    assert ((per_source["target"] - per_source["taken"]).abs() <= 1).all()
    assert per_source["taken"]["s0"] == 2 * per_source["size"]["s0"]


def test_near_words_share_a_codeword_key():
    rng = np.random.default_rng(1)
    prints = rng.integers(0, 1 << 63, 500, dtype=np.uint64)
    near = prints.copy()
    for i in range(len(near)):
        for bit in rng.choice(64, 3, replace=False).tolist():
            near[i] ^= np.uint64(1 << bit)
    keys = []
    for x in (prints, near):
        rows, found = codeword_keys(x)
        keys.append(set(zip(rows.tolist(), found.tolist())))
    assert {row for row, _ in keys[0] & keys[1]} == set(range(500))


def test_groups_equal_a_search_over_all_pairs(spark, docs):
    texts = {i: t for i, t in enumerate(TEXTS)}
    texts |= {100 + i: " ".join(f"t{k}" for k in range(900) if k != 41 * i) for i in range(20)}
    prints = {i: fingerprint(t) for i, t in texts.items()}
    group = {i: i for i in texts}
    for _ in texts:
        for i in texts:
            group[i] = min(group[j] for j in texts if (prints[i] ^ prints[j]).bit_count() <= 3)
    found = near_duplicate_groups(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in found} == {i: (f"{prints[i]:016x}", group[i]) for i in texts}
    assert fingerprint(None) == fingerprint(" \n") == 0


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    assert {tuple(r) for r in connected_components(edges).collect()} == {(i, 0) for i in range(1, 41)} | {(101, 100)}


def _plain_removal(rows, length=50):
    first = {}
    for i, t in sorted(rows):
        for k in range(len(t) - length + 1):
            first.setdefault(t[k : k + length], i)
    for i, t in rows:
        gone = np.zeros(len(t) + 1, bool)
        for k in range(len(t) - length + 1):
            if first[t[k : k + length]] < i:
                gone[k : k + length] = True
        gone = gone[: len(t)]
        yield i, bytes(b for b, g in zip(t, gone) if not g), int(gone.sum())


@pytest.mark.parametrize("common", [3, 500_000])
def test_repeated_passages_equal_a_search_over_all_strings(spark, monkeypatch, common):
    monkeypatch.setattr(repeated_passages, "COMMON_RUNS", common)
    rng = np.random.default_rng(5)
    passages = ["".join(rng.choice(list("ab é"), n)) for n in (49, 50, 51, 90, 400)]
    rows = [(i, "".join(rng.choice([*passages, "x", "ab" * 40, "yz"], 6))) for i in range(60)]
    left = remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    want = {i: (kept, n) for i, kept, n in _plain_removal([(i, t.encode()) for i, t in rows])}
    assert {r["doc_id"]: (bytes(r["kept"]), r["n_removed"]) for r in left} == want


def test_recurring_lines_stay_in_their_first_document(spark):
    lines = ["Posted on 12 May by the editors", "Posted on 7 May by the editors", "Posted on 9 May by our editors"]
    own = [f"own{i} words that only this document {i * 7919} has here" for i in range(3)]
    rows = [(i, f"{own[i].replace('own', 'own' + 'abc'[i])}\n{lines[i]}\nshort line") for i in range(3)] + [(None, lines[0])]
    found = {r["doc_id"]: r["text"] for r in drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[0] == rows[0][1] and found[None] == lines[0]
    assert found[1] == rows[1][1].replace(lines[1] + "\n", "")
    assert found[2] == rows[2][1].replace(lines[2] + "\n", "")
    assert "short line" in found[2]


def test_a_leaf_can_hold_several_templates(spark):
    templates = ["Read all the news about cars and roads from {}", "Read all the mail that our oldest friends sent {}"]
    rows = [(i, templates[i % 2].format(name)) for i, name in enumerate(["Rome", "Oslo", "Bonn", "Bern", "Kyiv", "Lima"])]
    found = {r["doc_id"]: r["text"] for r in drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {i: text if i < 2 else "" for i, text in rows}


def test_lines_of_few_fields_recur_exactly(spark):
    chinese = "本网站的所有内容均受版权保护,未经许可不得转载。"
    rows = [(i, f"All rights reserved.\n}}\nPage {i}\n7") for i in range(6)] + [(6, chinese), (7, chinese)]
    found = {r["doc_id"]: r["text"] for r in drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {i: text if i in (0, 6) else f"}}\nPage {i}\n7" if i < 6 else "" for i, text in rows}


def test_numbers_and_dates_of_birth_stay(spark):
    lines = [f"{day} {day * 3} {100 + day} 4 2\nBorn {day} May {1870 + day} in Rome" for day in range(1, 9)]
    rows = list(enumerate([*lines, "Read on page 12 of our paper", "Read on page 31 of our paper"]))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r["doc_id"]: r["text"] for r in drop_recurring_lines(docs).collect()} == dict(rows)
    found = {r["doc_id"]: r["text"] for r in drop_recurring_lines(docs, min_varied_documents=2).collect()}
    assert found == dict(rows[:-1]) | {9: ""}


def test_clashing_columns_pass_through_the_stages(spark):
    text = "\n".join(f"line {i} has words enough to be found in both texts" for i in "abcdefgh")
    rows = [(i, text + f"\nown{i} " * (i % 2), 5, 6, 7, 8.5, "x") for i in range(4)] + [(9, None, 5, 6, 7, 8.5, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long, n_lines long, passes long, score double, source string")
    cleaned = drop_repeated_lines(spark, docs, "")
    assert cleaned.columns == docs.columns and {tuple(r)[3:6] for r in cleaned.collect()} == {(6, 7, 8.5)}
    mixed = mix_by_source(spark, docs, "")
    assert sorted(mixed.columns) == sorted(docs.columns) and {r["passes"] for r in mixed.collect()} <= {1, 2}


def test_copies_can_stay_whole(spark):
    shared = [f"the {word} line has more than enough fields to recur" for word in ("first", "second", "third")]
    own = [f"{word} stands in one of the documents only, whatever the others say" for word in ("Apple", "Pear", "Plum", "Fig")]
    rows = [(1, "\n".join(shared)), (2, "\n".join(shared)), (3, "\n".join([*own, shared[0]]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for keep_copies, copy, dropped in ((False, "", 3), (True, rows[1][1], 0)):
        found = {r["doc_id"]: r for r in drop_recurring_lines(docs, keep_copies).collect()}
        assert (found[2]["text"], found[2]["n_dropped"]) == (copy, dropped)
        assert found[3]["text"] == "\n".join(own)


def test_no_copy_and_no_repeated_line_outlasts_the_pipeline(spark):
    a, b, c, d = ("\n".join(f"{k}{i} starts line {k} of text {k}{i} here" for i in "pqrstuvw") for k in "abcd")
    rows = [(1, a), (2, b), (3, f"{a[:131]}\n{c}"), (4, f"{a[:131]}\n{c}"), (5, f"{a}\n{b}\n{d[:32]}")]
    docs = spark.createDataFrame([(i, t, len(t)) for i, t in rows], "doc_id long, text string, n_chars long")
    left = keep_one_of_each_group(spark, drop_repeated_lines(spark, docs, ""), "").collect()
    lines = [line for r in left for line in r["text"].split("\n")]
    assert {r["doc_id"] for r in left} == {1, 2, 3, 5} and len(lines) == len(set(lines))


def test_leaks_need_question_and_answer(spark):
    item = " ".join(f"term{i}" for i in range(24))
    words = item.split()
    rows = [(1, "Before it. " + item.upper() + ", after."), (2, " ".join(words[:18])), (3, " ".join(words[::-1])), (4, f"{LONG} {item} {LONG}")]
    items = spark.createDataFrame([(9, item), (10, "other text of some length that nobody copied")], "item_id long, text string")
    found = leaked_items(spark.createDataFrame(rows, "doc_id long, text string"), items).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in found) == [(1, 9), (4, 9)]


def test_leak_scores_do_not_depend_on_the_number_of_indexes(spark):
    pick = random.Random(4)
    texts = [" ".join(f"w{int(pick.paretovariate(0.5)) % 400}" for _ in range(pick.randrange(12, 40))) for _ in range(60)]
    items = spark.createDataFrame([*enumerate(texts), (60, texts[0]), (61, None), (62, "...")], "item_id long, text string")
    docs = [(i, f"{texts[i]} and {' '.join(texts[i + 1].split()[:-1])} {texts[-i]}") for i in range(0, 50, 3)]
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    one, many = ({tuple(r) for r in leaked_items(docs, items, index_items=n).collect()} for n in (1000, 20))
    assert {r[:2] for r in one} >= {(i, i) for i in range(0, 50, 3)} | {(0, 60)}
    assert {(*r[:2], *(round(x, 9) for x in r[2:])) for r in one} == {(*r[:2], *(round(x, 9) for x in r[2:])) for r in many}


def test_additive_model_learns_an_interaction():
    rng = np.random.default_rng(2)
    x = rng.random((4000, len(FEATURES)))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.5)).astype(float)
    model = fit_additive_model(x[:3000], y[:3000])
    assert ((model.score(x[3000:]) > 0.5) == y[3000:]).mean() > 0.9


def test_quality_on_held_out_labels(spark, data_dir):
    from touchline.llm.quality_gam import score_documents

    tables = f"{data_dir}/sf0.01"
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    rows = score_documents(spark, tables).where("held_out").join(labels, "doc_id").toPandas()
    assert (rows["predicted"] == rows["quality"]).mean() > 0.97


def test_checksum_of_kept_bytes(spark, data_dir):
    from touchline.llm.repeated_passages import deduplicate_passages

    tables = f"{data_dir}/sf0.001"
    texts = {r["doc_id"]: (r["text"] or "").encode() for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}
    want = {i: (n, hashlib.sha256(kept).hexdigest()) for i, kept, n in _plain_removal(list(texts.items()))}
    assert {r["doc_id"]: (r["n_removed"], r["kept_sha256"]) for r in deduplicate_passages(spark, tables).collect()} == want
