"""Main text of web pages, by deducing each host's page template.

Tokens are a page's tags and text blocks, told apart by their path of enclosing
tags. Tokens that occur equally often on every page of a host form an
equivalence class, found by one hash of their occurrence vector. Paths nest the
classes into the host's template: a text that shares its vector with a tag around
it is there whenever the tag is, so it belongs to the template. The texts that
remain fill the template's slots, the elements that no page has twice. What fills
them over all pages tells the article's slot from those of links and of brief
texts. Slots that are named as menus, headers, footers, adverts, forms or comments
are left out too, also on hosts with too few pages for a template."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from html import unescape

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from touchline.llm.host_trust import split_url
from touchline.sources.tables import load_table, stored

# On hosts with fewer pages, equal vectors say little.
MIN_PAGES = 10

# Share of a host's unlinked words that the element around its articles holds.
MAIN_SHARE = 0.7
# Other slots with less than this share of its words on a page are brief.
BRIEF_SHARE = 0.1

# Elements that never hold article text.
ASIDE_TAGS = frozenset("head nav header footer aside form menu dialog button select option svg canvas iframe object audio video map".split())
# Words in an element's class, id or role that mark such a slot.
ASIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments contentinfo cookie "
    "cookies consent copyright disqus footer form gdpr header login masthead menu modal nav navbar navigation newsletter "
    "notice overlay pagination popup promo promotion recommended related replies reply search share sharing sidebar signup "
    "social sponsor sponsored subscribe toolbar widget".split()
)
# Elements that hold whole pages or articles, whatever they are called.
WHOLE_TAGS = frozenset("html body main".split())
# Other elements flow inside their block.
BLOCK_TAGS = frozenset(
    "html body main article section div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table caption thead tbody tfoot tr blockquote "
    "pre figure figcaption address details summary hgroup hr fieldset legend center".split()
) | ASIDE_TAGS
# Blocks that hold one piece of text each, and are no slots.
TEXT_TAGS = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd caption tr pre figcaption summary hr legend".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta source track wbr".split())
# An open element of the first kind ends where one of the others begins.
ENDED_BY = {"p": BLOCK_TAGS, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "option": {"option"}}

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:[^'\">]|\"[^\"]*\"|'[^']*')*+|[^>]*)>"
    r"|<[!?][^>]*>",
    re.S | re.I,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)


@lru_cache(maxsize=10_000)
def _names(attributes: str) -> tuple[str, ...]:
    """Words of an element's class, id and role."""
    values = " ".join(next(filter(None, m.groups()), "") for m in _NAMES.finditer(attributes))
    return tuple(re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", values).lower()))


class Page:
    """Tags and text blocks of a page.

    ``tags`` counts the paths of its elements, the page itself being the empty path.
    ``words`` and ``linked`` count the words in them and those in links. ``blocks`` has the path of each
    text block, its text, whether its slot is one for article text, and whether
    it stands inside an article element."""

    def __init__(self, html: str) -> None:
        self.tags: Counter[str] = Counter([""])
        self.words: Counter[str] = Counter()
        self.linked: Counter[str] = Counter()
        self.blocks: list[tuple[str, str, bool, bool]] = []
        self._open: list[tuple[str, str, bool, bool]] = [("", "", True, False)]
        self._inline: list[str] = []
        self._links = 0
        at = 0
        for m in _TOKEN.finditer(html):
            self._text(html[at : m.start()])
            at = m.end()
            if m[3]:
                self._tag(m[3].lower(), bool(m[2]), m[4])
        self._text(html[at:])
        self._end_block()

    def _text(self, text: str) -> None:
        self._inline.append(text)
        if any(x[0] == "a" for x in self._open):
            self._links += len(text.split())

    def _end_block(self) -> None:
        text = " ".join(unescape("".join(self._inline)).split())
        self._inline.clear()
        if text:
            _, path, main, article = next(x for x in reversed(self._open) if x[0] in BLOCK_TAGS or not x[0])
            self.blocks.append((path, text, main, article))
            n = text.count(" ") + 1
            for around in {x[1] for x in self._open if x[0] not in TEXT_TAGS}:
                self.words[around] += n
                self.linked[around] += min(self._links, n)
        self._links = 0

    def _tag(self, tag: str, closing: bool, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
        elif tag in ("br", "td", "th"):
            self._inline.append(" ")
        if closing:
            depth = next((i for i in range(len(self._open) - 1, 0, -1) if self._open[i][0] == tag), 0)
            if depth:
                del self._open[depth:]
            return
        for depth in range(len(self._open) - 1, 0, -1):
            name = self._open[depth][0]
            if tag in ENDED_BY.get(name, ()):
                del self._open[depth:]
                break
            if name in BLOCK_TAGS:
                break
        names = _names(attributes) if "=" in attributes else ()
        _, path, main, article = self._open[-1]
        path = f"{path}/{tag}" + "".join(f".{n}" for n in names)
        self.tags[path] += 1
        if tag not in VOID_TAGS:
            aside = tag in ASIDE_TAGS or (tag not in WHOLE_TAGS and not ASIDE_NAMES.isdisjoint(names))
            self._open.append((tag, path, main and not aside, article or tag in ("article", "main")))


def _token(path: str, text: str) -> int:
    return xxh64_intdigest(f"{path}\n{text}".encode()) - (1 << 63)


def article_text(html: str | None, template: set[int], asides: tuple[str, ...] = ()) -> str:
    """Blocks of the page that fill article slots, one per line: neither texts of the
    ``template`` nor in an element whose path is one of ``asides``. If the page
    has article elements with such text, only theirs count."""
    within = tuple(f"{a}/" for a in asides)
    blocks = [b for b in Page(html or "").blocks if b[2] and not f"{b[0]}/".startswith(within)]
    if any(b[3] for b in blocks):
        blocks = [b for b in blocks if b[3]]
    return "\n".join(text for path, text, _, _ in blocks if not template or _token(path, text) not in template)


def _occurrences(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for page_id, host, html in zip(batch["page_id"], batch["host"], batch["html"]):
            page = Page(html or "")
            rows += [(page_id, host, path, None, n, page.words[path], page.linked[path]) for path, n in page.tags.items()]
            texts = Counter((path, _token(path, text)) for path, text, main, _ in page.blocks if main)
            rows += [(page_id, host, path, token, n, 0, 0) for (path, token), n in texts.items()]
        frame = pd.DataFrame(rows, columns=["page_id", "host", "path", "token", "n", "words", "linked"], dtype=object)
        yield frame.astype({"token": "Int64", "n": "int64", "words": "int64", "linked": "int64"})


def occurrence_vectors(pages: DataFrame, min_pages: int = MIN_PAGES) -> DataFrame:
    """Per ``host`` the elements (``path``) and texts (``path`` and ``token``) that at
    least ``min_pages`` pages have: their occurrence ``vector``, the ``most`` on one
    page, and the ``words`` in an element with those ``linked``.

    A vector is summed up as one hash over pages and counts, so a host with a
    large share of all pages is pre-aggregated in every task."""
    page_type = dict(pages.dtypes)["page_id"]
    found = pages.mapInPandas(_occurrences, f"page_id {page_type}, host string, path string, token long, n long, words long, linked long")
    return (
        found.groupBy("host", "path", "token")
        .agg(
            F.count("*").alias("pages"),
            F.bit_xor(F.xxhash64("page_id", "n")).alias("vector"),
            F.max("n").alias("most"),
            F.sum("words").alias("words"),
            F.sum("linked").alias("linked"),
        )
        .where(F.col("pages") >= min_pages)
    )


def _is_within(path: Column, around: Column) -> Column:
    return F.startswith(F.concat(path, F.lit("/")), F.concat(around, F.lit("/")))


def template_texts(vectors: DataFrame) -> DataFrame:
    """Per ``host``, the ``template``: tokens of texts in the equivalence class
    of a tag around them."""
    tags = vectors.where("token is null").select("host", "vector", "pages", F.col("path").alias("around"))
    texts = vectors.where("token is not null").select("host", "vector", "pages", "path", "token")
    same_class = texts.join(tags, ["host", "vector", "pages"]).where(_is_within(F.col("path"), F.col("around")))
    return same_class.groupBy("host").agg(F.collect_set("token").alias("template"))


def aside_slots(vectors: DataFrame, main_share: float = MAIN_SHARE, brief_share: float = BRIEF_SHARE) -> DataFrame:
    """Per ``host``, the paths of the slots beside its articles, as ``asides``.

    The articles' slot is the innermost with ``main_share`` of the host's unlinked
    words, but none inside an article or main element. Of the slots outside it, those
    are left out that hold mostly links, or less than ``brief_share`` of its words on
    a page that has them. Slots inside one that stays are part of its text."""
    path, plain = F.col("path"), F.col("words") - F.col("linked")
    slots = vectors.where("token is null and most = 1 and words > 0").select("host", "path", "words", "linked", (plain / F.col("pages")).alias("per_page"), plain.alias("plain"))
    everything = slots.where(path == "").select("host", F.col("plain").alias("total"))
    around = (F.col("plain") >= main_share * F.col("total")) & ~path.rlike(r"/(article|main)\b[^/]*/")
    main = (
        slots.join(everything, "host")
        .where(around)
        .groupBy("host")
        .agg(F.max(F.struct(F.length("path"), "path", "per_page")).alias("main"))
        .select("host", F.col("main.path").alias("main"), F.col("main.per_page").alias("main_per_page"))
    )
    beside = ~_is_within(path, F.col("main")) & ~_is_within(F.col("main"), path)
    poor = (2 * F.col("linked") > F.col("words")) | (F.col("per_page") < brief_share * F.col("main_per_page"))
    judged = slots.join(main, "host").where(beside).groupBy("host")
    sides = judged.agg(F.collect_set(F.when(poor, path)).alias("poor"), F.collect_set(F.when(~poor, path)).alias("rich"))
    asides = F.filter("poor", lambda p: ~F.exists("rich", lambda r: _is_within(p, r)))
    return sides.select("host", asides.alias("asides"))


def extract_articles(pages: DataFrame, min_pages: int = MIN_PAGES) -> DataFrame:
    """One row per page: ``page_id``, ``url``, the article's ``text``, one block
    per line, and its length ``n_chars``.

    Character references are decoded and white space inside a block becomes one
    space. Null or empty HTML, or a page without article text, gives an empty
    text. Pages without a host share one template. Repeated rows give repeated
    results; other columns are ignored."""
    host, _ = split_url(F.col("url"))
    pages = pages.select("page_id", "url", "html", host.alias("host"))
    vectors = stored(occurrence_vectors(pages.select("page_id", "host", "html"), min_pages), "page-tokens")
    templates = stored(template_texts(vectors).join(aside_slots(vectors), "host", "full"), "page-templates")

    @F.pandas_udf("string")
    def extract(html: pd.Series, template: pd.Series, asides: pd.Series) -> pd.Series:
        known = ((set() if t is None else set(t), () if a is None else tuple(a)) for t, a in zip(template, asides))
        return pd.Series([article_text(h, *k) for h, k in zip(html, known)], dtype=object)

    return (
        pages.join(templates, "host", "left")
        .select("page_id", "url", extract("html", "template", "asides").alias("text"))
        .withColumn("n_chars", F.length("text").cast("long"))
    )


def extract_page_articles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The article text of every page."""
    return extract_articles(load_table(spark, sf_dir, "pages"))
