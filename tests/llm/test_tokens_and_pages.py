"""Token counts against the tokenizer itself, article extraction and URL rules
on pages made up for the tests."""

from __future__ import annotations

import os

import pytest

from touchline.llm.host_trust import judge_urls, spread_ranks
from touchline.llm.page_templates import article_text, extract_articles

TEXTS = [None, "", " ", "a", " a", "a ", "a  b", "\n", " \n a  b", "▁x ▁", "a \r\n b", "é€\x00 x", "<s> </s>", "Hello  world\n\nfoo   "]

PAGE = """<html><body class="has-sidebar"><header><h1>Site</h1></header><div id="cookieNotice">We use</div><main><article>
<h1>T &amp; t</h1><p>One  <b>two</b>&nbsp;x<br>y<p>Three<table><tr><td>a<td>b</tr></table><form><p>Mail</form>
<section class="comments"><article><p>Nice</p></article></section></article></main><aside>rel</aside><footer>(c)</footer>"""


def test_counts_equal_the_tokenizer(spark):
    sentencepiece = pytest.importorskip("sentencepiece")
    from touchline.llm.token_prefixes import MODEL, PrefixCounter, count_tokens, longest_prefix, prefix_counts, word_prefix_counts

    path = os.path.join(os.environ.get("TOKENIZER_DIR", ""), MODEL)
    if not os.path.exists(path):
        pytest.skip("TOKENIZER_DIR holds no model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    for row in prefix_counts(docs, path).collect():
        text = TEXTS[row["doc_id"]] or ""
        assert row["counts"] == [len(model.encode(text[:k])) for k in range(len(text) + 1)]
    for row in count_tokens(docs, path, limit=3).collect():
        text = TEXTS[row["doc_id"]] or ""
        n = len(model.encode(text))
        assert tuple(row)[1:4] == (len(text.encode()), n, n > 3)
    assert count_tokens(docs.where("doc_id < 0"), path).collect() == []

    # Words repeat, texts repeat, one text is very long, and columns clash.
    long = "Some words, déjà vu  and more▁of them\n" * 20_000
    rows = [(1, long, 7), (1, long, 8), (2, "one two three four", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, counts long")
    by_word = {r["doc_id"]: r["counts"] for r in word_prefix_counts(docs, path).collect()}
    assert by_word[2] == [len(model.encode(t)) for t in ("one", "one two", "one two three", "one two three four")]
    found = [tuple(r) for r in count_tokens(docs, path, limit=by_word[2][2]).collect()]
    n, limit = len(model.encode(long)), by_word[2][2]
    kept = sum(c <= limit for c in by_word[1])
    assert sorted(found) == [(1, len(long.encode()), n, True, kept)] * 2 + [(2, 18, by_word[2][3], True, 3)]

    counts = PrefixCounter(path).at_every_prefix("Hello world again")
    assert counts[longest_prefix(counts, 2)] <= 2 < counts[longest_prefix(counts, 2) + 1]


def test_article_without_its_surroundings():
    assert article_text(PAGE, set()) == "T & t\nOne two x y\nThree\na b"
    assert article_text(None, set()) == ""
    assert article_text("<div>a<div class='ad'>b</div>c</div>", set()) == "a\nc"


def test_texts_of_the_host_template_are_left_out(spark):
    page = "<body><div class=intro><p>Welcome to our site</p></div><div><p>Story {0}</p><p>More of {0}</p></div></body>"
    rows = [(i, f"http://a.example/{i}", page.format(i), 1) for i in range(12)] + [(20, None, None, 1), (21, "x", "", 1), (1, "http://a.example/1", page.format(1), 1)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, template long")
    found = {r["page_id"]: (r["text"], r["n_chars"]) for r in extract_articles(pages).collect()}
    assert found[3] == ("Story 3\nMore of 3", 17) and found[20] == found[21] == ("", 0)
    assert extract_articles(pages.where("page_id < 0")).collect() == []


def test_slots_are_told_by_what_fills_them(spark):
    """No name tells the slots of these made-up pages apart."""
    menu = "<div class=qa>" + "".join(f"<div><a href=/{i}>Part {i} of page {{0}}</a></div>" for i in range(9)) + "</div>"
    story = "<div class=qb><h2>Title {0}</h2><div class=qd>In short {0}</div>" + "<p>Story {0} has many words, and no page tells the same one.</p>" * 5 + "</div>"
    other = story.replace("qb", "qe")
    html = "<body>{}{}<div class=qc>Printed for reader {{0}}</div></body>"
    rows = [(i, "http://a.example/", html.format(menu, story if i < 40 else other).format(i)) for i in range(52)]
    rows += [(i, "http://few.example/", rows[0][2]) for i in range(100, 103)]
    found = {r["page_id"]: r["text"].split("\n") for r in extract_articles(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    for i in range(52):
        assert found[i][:2] == [f"Title {i}", f"In short {i}"] and len(found[i]) == 7
    assert len(found[100]) == 17  # too few pages for a template, so nothing is taken for granted


def test_rules_and_trust(spark):
    link = '<a href="https://{}/x">x</a>'
    urls = [
        ("http://A.Example.NET/en/1?x#y", None, "a.example.net", "/en/1", "example.net/en/", "allow"),
        ("https://b.net/en/", None, "b.net", "/en/", "net/", "block"),
        ("https://b.net", None, "b.net", "", None, "block"),
        ("https://x.org/fr/2", link.format("friend.example"), "x.org", "/fr/2", "org/fr/", "allow"),
        ("https://farm.example/1", link.format("b.net") * 3, "farm.example", "/1", None, "block"),
        ("https://friend.example/1", link.format("b.net"), "friend.example", "/1", None, "allow"),
        ("https://notnet/", None, "notnet", "/", None, "allow"),
        ("no url", None, "", "", None, "allow"),
        (None, None, "", "", None, "allow"),
    ]
    more = [("https://b.net/2", None), ("https://b.net/3", None)]
    rows = [(i, u[0], u[1], "r") for i, u in enumerate([*urls, *more])]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, rank string")
    found = {r["page_id"]: tuple(r)[1:5] for r in judge_urls(pages).collect()}
    assert [found[i] for i in range(len(urls))] == [u[2:] for u in urls]
    assert judge_urls(pages.where("page_id < 0")).collect() == []


def test_distrust_reaches_the_far_end_of_a_chain(spark):
    rows = [(i, f"http://h{i}.example/", f'<a href="http://h{i + 1}.example/">x</a>') for i in range(12)] + [(12, "http://h12.example/", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r["page_id"]: r for r in judge_urls(pages, [("block", "h12.example/")]).collect()}
    assert {r["verdict"] for r in found.values()} == {"block"}
    assert found[0]["distrust"] == pytest.approx(0.15 * 0.85**12)


def test_ranks_equal_a_plain_loop(spark):
    links = {"a": "bc", "b": "ca", "c": "a", "d": "c"}
    rows = [("trust", s, d, 1 / len(out)) for s, out in links.items() for d in out]
    seeds = spark.createDataFrame([("trust", "a", 0.5), ("trust", "d", 0.5)], "kind string, host string, weight double")
    want = dict.fromkeys(links, 0.0)
    for _ in range(200):
        want = {h: 0.075 * (h in "ad") + 0.85 * sum(want[s] * share for _, s, d, share in rows if d == h) for h in links}
    found = spread_ranks(spark.createDataFrame(rows, "kind string, src string, dst string, share double"), seeds)
    assert {r["host"]: r["rank"] for r in found.collect()} == pytest.approx(want, abs=1e-5)
