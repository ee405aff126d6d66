"""Connected components of a link table, by rounds of distributed joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_dir


def _stars(edges: DataFrame, larger: bool) -> DataFrame:
    """Link each node's larger (or smaller) neighbours to the least node around it."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    seen = both if larger else both.filter("b < a")
    least = seen.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    chosen = both.filter("b > a") if larger else seen.unionByName(least.select("a", F.col("a").alias("b")))
    moved = chosen.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.filter("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); ``component`` is its least reachable node.

    Alternating large and small stars end in one star per component after about log(n) rounds. Only links are
    shuffled, and each round is written to the shared checkpoint folder.
    """
    checkpoint_dir(links.sparkSession)
    edges = links.filter("a <> b").select("a", "b").distinct().checkpoint()
    state = None
    while True:
        edges = _stars(_stars(edges, larger=True), larger=False).checkpoint()
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = edges.select("b").distinct().select(F.col("b").alias("node"), F.col("b").alias("component"))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
