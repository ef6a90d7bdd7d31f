"""Judge URLs by rules, and the rest by trust that spreads over host links.

Hosts that the rules allow pass trust along their links; hosts that the rules
block pass distrust back along the links that lead to them. Both are
personalised PageRanks over the host graph, computed by joins and grouped sums.
A host with more distrust than trust is blocked where no rule decides."""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.sources.tables import load_table, stored

# (verdict, host and path): a rule fits its host, all subdomains, and every path
# that starts with its own. The longest fitting rule wins.
RULES = (
    ("block", "net/"),
    ("allow", "example.net/en/"),
    ("block", "example.com/de/"),
    ("allow", "org/fr/"),
)
DAMPING = 0.85
# Ranks are spread until a round would move less than this share of them.
TOLERANCE = 1e-6
# Rounds after which the ranks are written.
STORE_ROUNDS = 4

_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_LINK = r"""(?i)\bhref\s*=\s*["']?\s*(?:[a-z][a-z0-9+.-]*:)?//([^/?#"'\s>]+)"""


def _lower(text: Column) -> Column:
    """A-Z in lower case, every other character as it is."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def split_url(url: Column) -> tuple[Column, Column]:
    """Host and path of a URL; both empty for null or without ``://``."""
    url = F.coalesce(url, F.lit(""))
    return _lower(F.regexp_extract(url, _URL, 1)), F.regexp_extract(url, _URL, 2)


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest fitting rule as a struct of ``verdict`` and ``rule``."""
    found = F.lit(None)
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        own_host, slash, own_path = rule.partition("/")
        fits = ((host == own_host) | host.endswith("." + own_host)) & path.startswith(slash + own_path)
        found = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))).otherwise(found)
    return found


def spread_ranks(links: DataFrame, seeds: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE) -> DataFrame:
    """Personalised PageRank of each ``kind`` of rank at once.

    ``links``: ``kind``, ``src``, ``dst`` and the ``share`` of its rank that the
    source passes on. ``seeds``: ``kind``, ``host`` and ``weight``.

    Each round reaches hosts one link further away and only ever adds rank, so the
    growth of the total tells how much still moves."""
    base = seeds.select("kind", "host", (F.col("weight") * (1 - damping)).alias("rank"))
    ranks, total = base, 0.0
    while True:
        for _ in range(STORE_ROUNDS):
            passed = links.join(ranks.withColumnRenamed("host", "src"), ["kind", "src"]).select(
                "kind", F.col("dst").alias("host"), (F.col("rank") * F.col("share") * damping).alias("rank")
            )
            ranks = base.unionByName(passed).groupBy("kind", "host").agg(F.sum("rank").alias("rank"))
        ranks = stored(ranks, "host-ranks")
        before, total = total, ranks.agg(F.sum("rank")).first()[0] or 0.0
        if total - before <= tolerance:
            return ranks


def host_links(pages: DataFrame) -> DataFrame:
    """``src``, ``dst`` and the number of links ``n`` between different hosts,
    from the absolute links in the pages' HTML."""
    found = pages.select(F.col("host").alias("src"), F.explode(F.regexp_extract_all("html", F.lit(_LINK), 1)).alias("dst"))
    return (
        found.withColumn("dst", _lower(F.col("dst")))
        .where("src <> '' and src <> dst")
        .groupBy("src", "dst")
        .agg(F.count("*").alias("n"))
    )


def judge_urls(
    pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES, damping: float = DAMPING, tolerance: float = TOLERANCE
) -> DataFrame:
    """One row per page: ``page_id``, ``host``, ``path``, the ``rule`` that fits
    (else null), the ``verdict`` and the host's ``trust`` and ``distrust``.

    A host of which the rules block more than half of the pages is a seed of
    distrust; another host with an allowed page is a seed of trust, weighted by
    such pages. A URL without a host matches no rule and is allowed, as is a
    host that neither rank reaches. Null HTML has no links; repeated rows count
    as pages of their own; other columns are ignored."""
    host, path = split_url(F.col("url"))
    judged = (
        pages.select("page_id", host.alias("host"), path.alias("path"), "html")
        .withColumn("match", matching_rule(F.col("host"), F.col("path"), rules))
    )
    allowed, blocked = (F.count_if(F.col("match.verdict") == v) for v in ("allow", "block"))
    hosts = judged.groupBy("host").agg(F.count("*").alias("pages"), allowed.alias("allowed"), blocked.alias("blocked"))
    bad = F.col("blocked") * 2 > F.col("pages")
    seeds = hosts.select(
        F.when(bad, "distrust").when(F.col("allowed") > 0, "trust").alias("kind"),
        "host",
        F.when(bad, F.col("blocked")).otherwise(F.col("allowed")).cast("double").alias("weight"),
    ).where("kind is not null and host <> ''")
    totals = seeds.groupBy("kind").agg(F.sum("weight").alias("total"))
    seeds = stored(seeds.join(totals, "kind").select("kind", "host", (F.col("weight") / F.col("total")).alias("weight")), "seeds")

    links = stored(host_links(judged), "host-links")
    ways = links.select(F.lit("trust").alias("kind"), "src", "dst", "n").unionByName(
        links.select(F.lit("distrust").alias("kind"), F.col("dst").alias("src"), F.col("src").alias("dst"), "n")
    )
    passed_on = ways.groupBy("kind", "src").agg(F.sum("n").alias("total"))
    ways = stored(ways.join(passed_on, ["kind", "src"]).select("kind", "src", "dst", (F.col("n") / F.col("total")).alias("share")), "host-shares")
    ranks = (
        spread_ranks(ways, seeds, damping, tolerance)
        .groupBy("host")
        .agg(*[F.sum(F.when(F.col("kind") == k, F.col("rank")).otherwise(0.0)).alias(k) for k in ("trust", "distrust")])
    )
    trust, distrust = (F.coalesce(F.col(k), F.lit(0.0)) for k in ("trust", "distrust"))
    return judged.drop("html").join(ranks, "host", "left").select(
        "page_id",
        "host",
        "path",
        F.col("match.rule").alias("rule"),
        F.coalesce("match.verdict", F.when(distrust > trust, "block").otherwise("allow")).alias("verdict"),
        trust.alias("trust"),
        distrust.alias("distrust"),
    )


def judge_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The verdict on the URL of every page."""
    return judge_urls(load_table(spark, sf_dir, "pages"))
