"""Merkle manifest of a dataset: one root digest for all rows, and for every row a proof that it belongs to it.

The rows of each group (such as a source) are the leaves of a tree, and the groups' roots are the leaves of the tree
above. On every level each node finds its siblings by equijoins on their computed positions, and the first node of
each run of siblings gives the parent. Only digests are shuffled, and each level has a fraction of the rows below.
"""

from __future__ import annotations

from functools import reduce
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.ordering import global_position
from ..session import checkpoint_dir

WIDTH = 3  # siblings that make one parent
DOCUMENT = ["doc_id", "source", "lang", "n_chars", "text"]


def digest(*parts: Column) -> Column:
    """SHA-256 of the concatenated parts, as lower-case hex."""
    return F.sha2(F.concat(*parts), 256)


def leaf(columns: list[str]) -> Column:
    """A row's digest. Each value goes in with its byte length, NULL as ``-``, so that no two rows read alike."""
    def written(name: str) -> Column:
        value = F.col(f"`{name}`").cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))
    return digest(*[written(c) for c in columns])


def _stored(rows: DataFrame) -> DataFrame:
    """``rows`` written to the shared checkpoint folder and read back.

    Rows from ``checkpoint()`` keep what the optimizer knows about them, which doubles with each level of a tree.
    """
    path = f"{checkpoint_dir(rows.sparkSession)}/manifest-{uuid4().hex}"
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def _with_siblings(nodes: DataFrame) -> DataFrame:
    """Add the digests ``before`` and ``after`` each node (tree, at, digest) in its run of ``WIDTH`` nodes."""
    slot, found, siblings = F.col("at") % WIDTH, nodes, []
    for shift in range(1, WIDTH):
        place = (slot + shift) % WIDTH
        other = nodes.select("tree", F.col("at").alias("_place"), F.col("digest").alias(f"_{shift}"))
        found = found.withColumn("_place", F.col("at") - slot + place).join(other, ["tree", "_place"], "left").drop("_place")
        siblings.append((place, F.coalesce(f"_{shift}", F.lit(""))))

    def joined(chosen) -> Column:
        """The siblings in the chosen slots, from left to right."""
        return F.concat(*[reduce(lambda rest, s, k=k: F.when((s[0] == k) & chosen(s[0]), s[1]).otherwise(rest), siblings, F.lit(""))
                          for k in range(WIDTH)])

    return found.select(*nodes.columns, joined(lambda place: place < slot).alias("before"),
                        joined(lambda place: place > slot).alias("after"))


def climb(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Build the trees over the leaves ``nodes`` (tree, at: place from 0, n: leaves of the tree, digest).

    Returns the nodes with siblings of every level, and (tree, height, digest) of the trees' roots.
    """
    levels, roots = [], []
    while True:
        roots.append(nodes.filter("n = 1").select("tree", F.lit(len(levels)).alias("height"), "digest"))
        nodes = nodes.filter("n > 1")
        if nodes.isEmpty():
            return levels, reduce(DataFrame.unionByName, roots)
        levels.append(_stored(_with_siblings(nodes)))
        nodes = levels[-1].filter(F.col("at") % WIDTH == 0).select(
            "tree", F.floor(F.col("at") / WIDTH).alias("at"), F.ceil(F.col("n") / WIDTH).alias("n"),
            digest(F.col("digest"), F.col("after")).alias("digest"))


def descend(nodes: DataFrame, levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """Give every leaf in ``nodes`` what ``tops`` (tree, height, path, ...) holds for its tree's root.

    ``path`` grows on the way down: it lists the siblings (before, after) of each level from the leaf up.
    """
    given = [c for c in tops.columns if c not in ("tree", "height", "path")]
    known = None
    for height in range(len(levels), -1, -1):
        level = levels[height] if height < len(levels) else None
        here = tops.filter(F.col("height") == height).drop("height")
        alone = nodes.filter("n = 1").join(here, "tree") if height == 0 else here.withColumn("at", F.lit(0).cast("long"))
        if level is not None:
            above = known.select("tree", F.col("at").alias("_up"), F.col("path").alias("_rest"), *given)
            below = level.withColumn("_up", F.floor(F.col("at") / WIDTH)).join(above, ["tree", "_up"])
            own = F.array(F.struct("before", "after"))
            below = below.withColumn("path", F.concat(own, "_rest")).select(*alone.columns)
            alone = below.unionByName(alone)
        known = _stored(alone) if height else alone
    return known


def folded(leaf_digest: Column, path: Column) -> Column:
    """The root that a leaf leads to with the siblings of ``path``."""
    return F.aggregate(path, leaf_digest, lambda node, s: digest(s["before"], node, s["after"]))


def proof_digest(path: Column) -> Column:
    """Digest of all siblings of a path, level by level from the leaf and from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda s: F.concat(s["before"], s["after"])), ""), 256)


def _leaves(docs: DataFrame, columns: list[str], group: str, key: str) -> DataFrame:
    return docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{group}`").alias("group"), leaf(columns).alias("digest"))


def manifest(docs: DataFrame, columns: list[str] = DOCUMENT, group: str = "source", key: str = "doc_id",
             copy: DataFrame | None = None) -> DataFrame:
    """One row per row of ``docs``: its key, ``leaf``, ``subroot`` (of its group), ``root`` (of all) and ``path``.

    Leaves are ordered by key and groups by value, NULL first; rows with the same key are ordered by their leaves, so
    equal tables have equal roots however they are stored. A table without rows has no manifest rows.

    With ``copy``, another copy of the same table, ``found`` is the leaf of its row with the same key: the equal one
    if there is one, else the least, else NULL.
    """
    leaves = _leaves(docs, columns, group, key)
    kept = ["key", "digest"]
    if copy is not None:
        there = _leaves(copy, columns, group, key).groupBy("key", "digest").agg(F.lit(True).alias("same"))
        there = _stored(there)
        least = there.groupBy(F.col("key").alias("_key")).agg(F.min("digest").alias("least"))
        equal = there.select(F.col("key").alias("_key"), F.col("digest").alias("_digest"), "same")
        leaves = leaves.join(equal, F.col("key").eqNullSafe(F.col("_key")) & (F.col("digest") == F.col("_digest")), "left").drop(
            "_key", "_digest").join(least, F.col("key").eqNullSafe(F.col("_key")), "left").select(
            "key", "group", "digest", F.when(F.col("same"), F.col("digest")).otherwise(F.col("least")).alias("found"))
        kept.append("found")
    placed = global_position(_stored(leaves), [F.col(c).asc_nulls_first() for c in ("group", "key", "digest")], "place")
    groups = global_position(placed.groupBy("group").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n")),
                             [F.col("group").asc_nulls_first()], "tree").withColumnRenamed("group", "_group")
    nodes = placed.join(groups, F.col("group").eqNullSafe(F.col("_group"))).select(
        "tree", (F.col("place") - F.col("first")).alias("at"), "n", *kept)
    nodes = _stored(nodes)
    levels, roots = climb(nodes)
    roots = _stored(roots)

    subroots = roots.select(F.lit(0).cast("long").alias("tree"), (F.col("tree") - 1).alias("at"),
                            F.lit(roots.count()).cast("long").alias("n"), "digest", F.col("tree").alias("group"), "height")
    subroots = _stored(subroots)
    upper, root = climb(subroots)
    start = F.expr("CAST(array() AS array<struct<before: string, after: string>>)")
    whole = descend(subroots, upper, root.select("tree", "height", start.alias("path"), F.col("digest").alias("root")))
    tops = whole.select(F.col("group").alias("tree"), "height", "path", F.col("digest").alias("subroot"), "root")
    return descend(nodes, levels, _stored(tops)).select(
        F.col("key").alias(key), F.col("digest").alias("leaf"), *kept[2:], "subroot", "root", "path")


def verify(docs: DataFrame, copy: DataFrame, columns: list[str] = DOCUMENT, group: str = "source",
           key: str = "doc_id") -> DataFrame:
    """Check a copy of ``docs`` row by row against the root of ``docs``.

    ``folded_root`` is the root that the copy's row leads to with the siblings proven for the original one, NULL if the
    copy lacks the row; ``verified`` tells whether it is the true root.
    """
    proven = manifest(docs, columns, group, key, copy).withColumn("folded_root", folded(F.col("found"), F.col("path")))
    return proven.select(F.col(f"`{key}`"), "leaf", "subroot", "root", proof_digest(F.col("path")).alias("proof_sha256"),
                         "folded_root", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)).alias("verified"))
