"""URL filtering: host and path rules, and trust that spreads over links for hosts without a rule.

Personalised PageRank spreads trust from hosts that the rules allow along links, and distrust from
hosts that they block against the links' direction (who links to bad hosts is suspect). A host is
blocked when its distrust exceeds its trust by a threshold. Every seed starts with a score of 1, so a
host's scores depend on the links around it and not on how many seeds there are elsewhere.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lateflow.llm.storage import saved

_LOWER = ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")

#: An absolute or scheme-relative address in a link, form or resource attribute; the group is its host.
LINK = r"""(?i)\b(?:href|src|action)\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s<>:@]+)"""


@dataclass(frozen=True)
class Rule:
    """A rule for a host, all its subdomains, and paths that start with ``path`` (with its leading slash)."""

    host: str
    path: str
    allow: bool

    @property
    def text(self) -> str:
        return self.host + self.path


def parse_rule(text: str, allow: bool) -> Rule:
    host, _, path = text.partition("/")
    return Rule(host.lower(), f"/{path}", allow)


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, query or fragment, A-Z lower-cased; empty without one."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), *_LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to a query or fragment; empty without one."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest rule that fits, or null; of equally long ones, the first given."""
    fits = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.text)):
        same_host = (host == rule.host) | host.endswith(f".{rule.host}")
        fits = F.when(same_host & path.startswith(rule.path), rule.text).otherwise(fits)
    return fits


def propagated(edges: DataFrame, seeds: DataFrame, damping: float = 0.85, rounds: int = 12) -> DataFrame:
    """Personalised PageRank: (host, score) after ``rounds`` steps from ``seeds`` (host, score) over (a, b, share).

    ``share`` is the part of a's score that b receives. Only hosts that any score reaches are held, and
    every fourth round is stored so that plans stay short.
    """
    start = seeds.select("host", (F.col("score") * (1 - damping)).alias("score"))
    scores = seeds.select("host", "score")
    for k in range(rounds):
        passed = edges.join(scores, edges.a == scores.host).groupBy("b").agg(F.sum(F.col("score") * F.col("share") * damping).alias("score"))
        scores = start.unionByName(passed.select(F.col("b").alias("host"), "score")).groupBy("host").agg(F.sum("score").alias("score"))
        if k % 4 == 3:
            scores = saved(scores)
    return scores


def host_links(pages: DataFrame) -> DataFrame:
    """(a, b, links): how many links pages of host a hold to another host b."""
    found = pages.select(host_of(F.col("url")).alias("a"), F.explode(F.regexp_extract_all("html", F.lit(LINK), F.lit(1))).alias("b"))
    return found.select("a", F.translate("b", *_LOWER).alias("b")).where("a <> '' and b <> '' and a <> b").groupBy("a", "b").agg(F.count("*").alias("links"))


def judge(pages: DataFrame, rules: list[Rule], threshold: float = 1e-9) -> DataFrame:
    """page_id, host, path, rule and verdict (allow or block) of every page, with the host's trust and distrust.

    A page with a matching rule follows it. Other pages follow their host: blocked when its distrust
    exceeds its trust by more than ``threshold``, else allowed, also when no link reaches it or the url
    has no host. Seeds are hosts most of whose pages the
    rules allow, or block; each starts with 1, the unit of trust, distrust and ``threshold``. Null urls have an empty host
    and path, null html has no links, repeated rows are judged each.
    """
    named = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    judged = named.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    allowed = F.col("rule").isin([r.text for r in rules if r.allow])
    decided = F.when(F.col("rule").isNull(), 0).when(allowed, 1).otherwise(-1)
    sides = judged.groupBy("host").agg(F.avg(decided).alias("side")).where("abs(side) > 0.5")
    seeds = saved(sides)
    links = saved(host_links(pages))
    out = links.groupBy("a").agg(F.sum("links").alias("all"))
    into = links.groupBy("b").agg(F.sum("links").alias("all"))
    forward = links.join(out, "a").select("a", "b", (F.col("links") / F.col("all")).alias("share"))
    backward = links.join(into, "b").select(F.col("b").alias("a"), F.col("a").alias("b"), (F.col("links") / F.col("all")).alias("share"))
    trust = propagated(saved(forward), seeds.where("side > 0").select("host", F.lit(1.0).alias("score")))
    distrust = propagated(saved(backward), seeds.where("side < 0").select("host", F.lit(1.0).alias("score")))
    both = trust.select("host", F.col("score").alias("trust"), F.lit(0.0).alias("distrust")).unionByName(distrust.select("host", F.lit(0.0).alias("trust"), F.col("score").alias("distrust")))
    hosts = saved(both.groupBy("host").agg(F.sum("trust").alias("trust"), F.sum("distrust").alias("distrust")))
    known = judged.join(hosts, "host", "left").fillna(0.0, ["trust", "distrust"])
    by_host = F.when(F.col("distrust") - F.col("trust") > threshold, "block").otherwise("allow")
    verdict = F.when(F.col("rule").isNull(), by_host).when(allowed, "allow").otherwise("block")
    return known.select("page_id", "host", "path", "rule", verdict.alias("verdict"), "trust", "distrust")
