"""URL filter: rules for hosts and paths, and trust that spreads over links between hosts for the rest.

Personalised PageRank carries trust from hosts that rules vouch for along
their links, and distrust from blocked hosts back to those that link to them.
A host takes on distrust by the share of its links that lead to distrusted
hosts, so a few bad links among many do little.  It is blocked if its distrust
is large and exceeds its trust.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kinora.llm.rows import read_table, stored

ALLOW, BLOCK = "allow", "block"
DAMPING = 0.85
#: Ranks have settled once no host's rank changes by more than this; far fewer than ``ROUNDS`` rounds get there.
SETTLED = 1e-3
ROUNDS = 100
#: A host is blocked from this distrust on, unless it has as much trust.  Blocked seeds have at least 1.
BLOCKED_FROM = 0.5
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """Holds for a host, its subdomains, and paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __str__(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith("." + self.host)) & path.startswith(self.path)


RULES = (Rule(BLOCK, "net"), Rule(ALLOW, "example.net", "/en/"), Rule(BLOCK, "example.com", "/de/"), Rule(ALLOW, "org", "/fr/"))


def url_host(url: str | Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: str | Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_for(host: Column, path: Column, rules: tuple[Rule, ...]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; null if none does."""
    found = [
        F.when(rule.fits(host, path), F.struct(F.lit(str(rule)).alias("rule"), F.lit(rule.verdict).alias("verdict")))
        for rule in sorted(rules, key=lambda rule: len(str(rule)), reverse=True)
    ]
    none = F.lit(None).cast("struct<rule: string, verdict: string>")
    return F.coalesce(*found, none)


def host_links(pages: DataFrame) -> DataFrame:
    """``(source, target, n)``: links from pages of one host to another host."""
    address = r"""(?i)\bhref\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s>]+)"""
    targets = F.explode(F.array_distinct(F.regexp_extract_all("html", F.lit(address), F.lit(1))))
    links = pages.select(url_host("url").alias("source"), targets.alias("target"))
    links = links.withColumn("target", F.translate("target", _UPPER, _LOWER)).where("source <> target AND source <> ''")
    return links.groupBy("source", "target").agg(F.count("*").alias("n"))


def spread_trust(links: DataFrame, seeds: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """``(host, trust, distrust)`` of all hosts that seeds reach.

    ``seeds`` is ``(host, kind)`` with kind ``trust`` or ``distrust``; each
    starts with weight 1.  Trust follows ``links``, divided among a host's
    targets by their number.  Distrust goes against them: a host has the mean
    of its targets', each link counting once.
    """
    both = links.select(F.lit("trust").alias("kind"), F.col("source").alias("host"), F.col("target").alias("to"), "n")
    both = both.unionByName(
        links.select(F.lit("distrust").alias("kind"), F.col("target").alias("host"), F.col("source").alias("to"), "n")
    )
    # Either way a link's share is that of all links of the host it stands on.
    sums = stored(links.groupBy(F.col("source").alias("page_host")).agg(F.sum("n").alias("of")), "host-link-sums")
    page_host = F.when(F.col("kind") == "trust", F.col("host")).otherwise(F.col("to"))
    share = (F.lit(DAMPING) * F.col("n") / F.col("of")).alias("share")
    edges = both.withColumn("page_host", page_host).join(sums, "page_host").select("kind", "host", "to", share)
    edges = stored(edges, "host-links")
    seeds = stored(seeds.select("kind", "host", F.lit(1.0).alias("rank")).distinct(), "host-seeds")
    ranks, change = seeds, 0.0 if edges.isEmpty() else 1.0
    for _ in range(rounds):
        if change <= SETTLED:
            break
        passed = ranks.join(edges, ["kind", "host"]).select(
            "kind", F.col("to").alias("host"), (F.col("rank") * F.col("share")).alias("rank")
        )
        now = stored(passed.unionByName(seeds).groupBy("kind", "host").agg(F.sum("rank").alias("rank")), "host-ranks")
        before = ranks.select("kind", "host", F.col("rank").alias("before"))
        moved = F.max(F.abs(F.col("rank") - F.coalesce("before", F.lit(0.0))))
        change = now.join(before, ["kind", "host"], "left").agg(moved).first()[0] or 0.0
        ranks = now
    else:
        raise RuntimeError(f"ranks of hosts did not settle within {rounds} rounds")
    return ranks.groupBy("host").agg(
        *[
            F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("rank"))), F.lit(0.0)).alias(kind)
            for kind in ("trust", "distrust")
        ]
    )


def judged_pages(pages: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``page_id, host, path, rule, verdict`` of every row of ``pages``.

    The longest fitting rule decides, else the host's trust.  A host whose
    front page is blocked spreads distrust; any other host with a page that a
    rule allows spreads trust; hosts that neither reaches are allowed.  A null
    url, or one without ``://``, has an empty host and path and is allowed.
    Null pages have no links.  Repeated rows are judged alike.
    """
    places = pages.select("page_id", url_host("url").alias("host"), url_path("url").alias("path"))
    ruled = places.withColumn("found", rule_for(F.col("host"), F.col("path"), rules))
    front = rule_for(F.col("host"), F.lit("/"), rules)["verdict"]
    hosts = ruled.where("host <> ''").groupBy("host").agg(F.max(F.col("found.verdict") == ALLOW).alias("allowed"))
    kind = F.when(front == BLOCK, "distrust").when(F.col("allowed"), "trust")
    seeds = hosts.select("host", kind.alias("kind")).where("kind IS NOT NULL")
    ranks = spread_trust(host_links(pages), seeds)
    blocked = stored(ranks.where((F.col("distrust") >= BLOCKED_FROM) & (F.col("distrust") > F.col("trust"))).select("host"), "blocked-hosts")
    marked = ruled.join(blocked.withColumn("blocked", F.lit(True)), "host", "left")
    learned = F.when(F.col("blocked"), BLOCK).otherwise(ALLOW)
    return marked.select(
        "page_id", "host", "path", F.col("found.rule").alias("rule"), F.coalesce("found.verdict", learned).alias("verdict")
    )


def page_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Whether to allow or block every page of the crawl."""
    return judged_pages(read_table(spark, tables, "pages"))
