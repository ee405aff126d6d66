"""Filter URLs by host rules and, where no rule fits, by trust spread over the host link graph.

Trust flows from hosts with allowed pages along links; distrust flows from hosts with blocked pages
against them, since a host that links to bad ones vouches for them. Both are personalised PageRank on
host edges, which are counted once before the first step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_dir
from .text import lower_ascii, packed, table

# Host, path prefix and verdict. A rule fits the host and all its subdomains; the longest fitting one wins.
RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]
_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
# Hosts that a page refers to: absolute link targets, and the site named in its copyright line.
_TARGET = r"""(?:(?:href|src)\s*=\s*["']?(?:https?:)?//|&copy;\s*)([A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)"""


def host_of(url: Column) -> Column:
    return lower_ascii(F.regexp_extract(F.coalesce(url, F.lit("")), _URL, 1))


def path_of(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL, 2)


def fitting_rule(host: Column, path: Column, rules: list = RULES) -> Column:
    """Struct (rule, verdict) of the longest rule that fits, else NULL."""
    chain = None
    for name, prefix, verdict in sorted(rules, key=lambda r: -len(r[0] + r[1])):
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(prefix)
        value = F.struct(F.lit(name + prefix).alias("rule"), F.lit(verdict).alias("verdict"))
        chain = F.when(fits, value) if chain is None else chain.when(fits, value)
    return chain


def propagate(edges: DataFrame, seeds: DataFrame, steps: int = 10, damping: float = 0.85) -> DataFrame:
    """Personalised PageRank: (host, score) after ``steps`` steps from ``seeds`` (host, seed).

    ``edges`` has one row (source, target, share) per linked pair, shares of a source adding up to 1. Walks end
    at hosts without links. Lineage is cut in the shared checkpoint folder every few steps.
    """
    checkpoint_dir(edges.sparkSession)
    restart = seeds.select("host", (F.col("seed") * (1 - damping)).alias("score"))
    scores = restart
    for step in range(1, steps + 1):
        moved = edges.join(scores, edges["source"] == scores["host"]).select(
            F.col("target").alias("host"), (F.col("score") * F.col("share") * damping).alias("score"))
        scores = moved.unionAll(restart).groupBy("host").agg(F.sum("score").alias("score"))
        if step % 5 == 0 and step < steps:
            scores = scores.checkpoint()
    return scores


def _shares(links: DataFrame, source: str, target: str) -> DataFrame:
    out = Window.partitionBy(source)
    return links.select(F.col(source).alias("source"), F.col(target).alias("target"),
                        (F.col("links") / F.sum("links").over(out)).alias("share"))


def distrusted_hosts(pages: DataFrame, factor: float = 1.0) -> DataFrame:
    """Hosts whose distrust exceeds ``factor`` times their trust, from ``pages`` (host, rule_verdict, html).

    Seeds weigh by the share of allowed or blocked pages on them. Pages without a host take no part.
    """
    checkpoint_dir(pages.sparkSession)
    named = pages.filter(F.col("host") != "")
    links = (named.select("host", F.explode(F.regexp_extract_all("html", F.lit(_TARGET), F.lit(1))).alias("linked"))
             .select("host", lower_ascii(F.col("linked")).alias("linked")).filter("host != linked")
             .groupBy("host", "linked").agg(F.count(F.lit(1)).alias("links")).checkpoint())
    counts = named.groupBy("host").agg(F.count_if(F.col("rule_verdict") == "allow").alias("allow"),
                                       F.count_if(F.col("rule_verdict") == "block").alias("block")).checkpoint()
    total = counts.agg(F.sum("allow").alias("all_allow"), F.sum("block").alias("all_block"))
    seeds = counts.crossJoin(F.broadcast(total))  # a single row of totals
    trusted = seeds.filter("allow > 0").select("host", (F.col("allow") / F.col("all_allow")).alias("seed"))
    blocked = seeds.filter("block > 0").select("host", (F.col("block") / F.col("all_block")).alias("seed"))
    trust = propagate(_shares(links, "host", "linked"), trusted).withColumnRenamed("score", "trust")
    distrust = propagate(_shares(links, "linked", "host"), blocked).withColumnRenamed("score", "distrust")
    return distrust.join(trust, "host", "left").filter(
        F.col("distrust") > factor * F.coalesce(F.col("trust"), F.lit(0.0))).select("host")


def judge_urls(pages: DataFrame) -> DataFrame:
    """``row`` (the whole input row), host, path, rule and verdict of every page.

    URLs that are NULL or lack ``://`` have an empty host and path, fit no rule and are allowed. NULL html has
    no links. Repeated rows are judged alike.
    """
    host, path = host_of(F.col("url")), path_of(F.col("url"))
    read = pages.select(packed(pages), "html", host.alias("host"), path.alias("path"))
    read = read.withColumn("fit", fitting_rule(F.col("host"), F.col("path")))
    bad = distrusted_hosts(read.select("host", F.col("fit.verdict").alias("rule_verdict"), "html"))
    bad = bad.select(F.col("host").alias("bad_host"))
    judged = read.drop("html").join(bad, F.col("host") == F.col("bad_host"), "left")
    own = F.when(F.col("bad_host").isNotNull(), "block").otherwise("allow")
    return judged.select("row", "host", "path", "fit.rule", F.coalesce("fit.verdict", own).alias("verdict"))


def judge_pages(spark, folder: str) -> DataFrame:
    """Host, path, fitting rule and verdict of every crawled page."""
    judged = judge_urls(table(spark, folder, "pages").select("page_id", "url", "html"))
    return judged.select("row.page_id", "host", "path", "rule", "verdict")
