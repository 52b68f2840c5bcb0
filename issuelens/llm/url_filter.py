"""URL filter: prefix rules first, then trust and distrust along links.

Pages that a rule decides make their hosts seeds: trusted ones where it allows,
blocked ones where it blocks. Trust flows from trusted hosts to the hosts they
link to, and distrust flows backwards, from blocked hosts to those that link to
them, both as personalised PageRank. A host whose distrust outweighs its trust
by the threshold is blocked. Hosts that no seed reaches are allowed.

A null URL, or one without ``://``, has an empty host and path, fits no rule
and is allowed. Repeated rows are judged alike. No rows in, no rows out."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from issuelens.session import cut_lineage

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LINKED = r"""(?i)(?:[a-z][a-z0-9+.-]*:)?//([^/?#"'\s<>]+)"""


@dataclass(frozen=True)
class Rule:
    """``prefix`` is a host, a slash and the start of a path. The rule holds
    for the host and all its subdomains."""

    prefix: str
    verdict: str

    def fits(self, host: Column, path: Column) -> Column:
        own, slash, rest = self.prefix.partition("/")
        return ((host == own) | host.endswith(f".{own}")) & path.startswith(slash + rest)


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z lower-cased, and path."""
    begin = F.instr(url, "://")
    rest = F.when(begin > 0, F.substring(url, begin + 3, F.length(url))).otherwise("")
    host = F.coalesce(F.regexp_extract(rest, r"^[^/?#]*", 0), F.lit(""))
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, CAPITALS, SMALL), F.coalesce(path, F.lit(""))


def first_fit(rules: list[Rule], host: Column, path: Column, value) -> Column:
    """``value`` of the longest rule that fits, else null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r.prefix), r.prefix)):
        found = F.when(rule.fits(host, path), F.lit(value(rule))).otherwise(found)
    return found


def host_links(pages: DataFrame) -> DataFrame:
    """(source, target, links) between different hosts; ``pages`` has host and
    html. Links without a host stay on their own one and carry nothing."""
    linked = F.explode(F.regexp_extract_all("html", F.lit(LINKED), 1))
    return (
        pages.select(F.col("host").alias("source"), linked.alias("target"))
        .withColumn("target", F.translate("target", CAPITALS, SMALL))
        .filter("source <> target and source <> ''")
        .groupBy("source", "target")
        .agg(F.count("*").alias("links"))
    )


def propagate(
    links: DataFrame, seeds: DataFrame, follow: float = 0.75, steps: int = 12, cut_every: int = 4
) -> DataFrame:
    """(host, trust, distrust) from ``seeds`` (host, trusted, blocked).

    What is left to follow after ``steps`` is ``follow ** steps`` of a seed."""
    edges = links.select(F.lit("trust").alias("kind"), "source", "target", "links").unionByName(
        links.select(
            F.lit("distrust").alias("kind"),
            F.col("target").alias("source"),
            F.col("source").alias("target"),
            "links",
        )
    )
    out = edges.groupBy("kind", "source").agg(F.sum("links").alias("all_links"))
    edges = cut_lineage(
        edges.join(out, ["kind", "source"]).select(
            "kind", "source", "target", (F.col("links") / F.col("all_links")).alias("share")
        )
    )
    start = cut_lineage(
        seeds.select("host", F.expr("stack(2, 'trust', trusted, 'distrust', blocked) as (kind, rank)"))
        .filter("rank > 0")
        .select("kind", "host", F.col("rank").cast("double").alias("rank"))
    )
    ranks = start
    for step in range(1, steps + 1):
        moved = (
            ranks.withColumnRenamed("host", "source")
            .join(edges, ["kind", "source"])
            .select("kind", F.col("target").alias("host"), (F.col("rank") * F.col("share") * follow).alias("rank"))
        )
        ranks = (
            start.withColumn("rank", F.col("rank") * (1 - follow))
            .unionByName(moved)
            .groupBy("kind", "host")
            .agg(F.sum("rank").alias("rank"))
        )
        if step % cut_every == 0:
            ranks = cut_lineage(ranks)
    of = lambda kind: F.sum(F.when(F.col("kind") == kind, F.col("rank")).otherwise(0.0)).alias(kind)
    return ranks.groupBy("host").agg(of("trust"), of("distrust"))


def judge_urls(pages: DataFrame, rules: list[Rule], most_distrust: float = 0.5) -> DataFrame:
    """Per page: page_id, host, path, rule, verdict, and the host's trust and
    distrust. ``most_distrust`` is the share of distrust in their sum above
    which a host is blocked."""
    host, path = url_parts(F.col("url"))
    pages = pages.select("page_id", "html", host.alias("host"), path.alias("path"))
    for name, value in (("rule", lambda r: r.prefix), ("ruled", lambda r: r.verdict)):
        pages = pages.withColumn(name, first_fit(rules, F.col("host"), F.col("path"), value))
    seeds = pages.groupBy("host").agg(
        F.avg((F.coalesce("ruled", F.lit("")) == "allow").cast("double")).alias("trusted"),
        F.avg((F.coalesce("ruled", F.lit("")) == "block").cast("double")).alias("blocked"),
    )
    hosts = propagate(host_links(pages), seeds)
    blocked = F.col("distrust") > most_distrust * (F.col("trust") + F.col("distrust"))
    return pages.join(hosts, "host", "left").select(
        "page_id",
        "host",
        "path",
        "rule",
        F.coalesce("ruled", F.when(blocked, "block").otherwise("allow")).alias("verdict"),
        F.coalesce("trust", F.lit(0.0)).alias("trust"),
        F.coalesce("distrust", F.lit(0.0)).alias("distrust"),
    )
