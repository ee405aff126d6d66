"""Near duplicates among embeddings: links of a cosine of 0.9 or more, found with small-world graphs.

Vectors are dealt to shards. In each shard, vectors within half the linking angle of a head form its ball: they are
all linked with each other, so even a very large group of copies costs no comparison of its pairs. A small-world
graph is built over the heads of every shard and each head is looked up in all graphs, far enough to reach every
ball that may hold a link. The vectors of the balls found are then compared in double precision.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_dir, ship_package
from .components import components
from .small_world import SmallWorld, at_once, units
from .text import table

COSINE = 0.9
SHARD = 50_000  # vectors of a shard; there are LEAST_SHARDS at least
LEAST_SHARDS = 4
ASKED = 16_384  # heads looked up in one task, which is sent the whole graph of a shard
_ANGLE = math.acos(COSINE)
_BALL = math.cos(_ANGLE / 2 - 1e-6)
_SLACK = 1e-3  # single precision of the graphs, in radians


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Vectors of one length as rows, scaled to length one."""
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return units(flat.reshape(len(column), -1).astype("f8"))


def heads_of(vectors: np.ndarray) -> np.ndarray:
    """For each unit vector the index of its ball's head, which is within half the linking angle of it."""
    head = np.full(len(vectors), -1)
    heads, centres, count = np.zeros(len(vectors), "i8"), np.empty_like(vectors), 0
    start = 0
    while start < len(vectors):
        part = vectors[start:start + at_once(count, 1024)]
        if count:
            near = part @ centres[:count].T
            best = near.argmax(axis=1)
            inside = near[np.arange(len(part)), best] >= _BALL
            head[start:start + len(part)][inside] = heads[best[inside]]
        free = start + np.flatnonzero(head[start:start + len(part)] < 0)
        near = vectors[free] @ vectors[free].T >= _BALL
        for k, one in enumerate(free):
            if head[one] < 0:
                head[free[near[k] & (head[free] < 0)]] = one
                head[one] = one
        new = free[head[free] == free]
        heads[count:count + len(new)], centres[count:count + len(new)] = new, vectors[new]
        count, start = count + len(new), start + len(part)
    return head


def balls(vectors: DataFrame) -> DataFrame:
    """Add each vector's ``head`` (an id) and its ``angle`` to it, found among the vectors of its shard."""
    def group(rows: pa.Table) -> pa.Table:
        found = _matrix(rows["vector"])
        head = heads_of(found)
        angle = np.arccos(np.clip((found * found[head]).sum(axis=1), -1, 1))
        angle[head == np.arange(len(head))] = 0
        return rows.append_column("head", rows["id"].take(pa.array(head))).append_column("angle", pa.array(angle))

    return vectors.groupBy("width", "shard").applyInArrow(
        group, "id long, vec_id long, width int, shard int, vector array<double>, head long, angle double")


def near_balls(heads: DataFrame, shards: int) -> DataFrame:
    """Pairs (a, b) of heads (id, width, shard, vector, radius) whose balls may hold vectors that link."""
    def build(rows: pa.Table) -> pa.Table:
        rows = rows.take(pa.array(np.random.default_rng(1).permutation(len(rows))))
        graph = SmallWorld(_matrix(rows["vector"]))
        return pa.table({"width": rows["width"][:1], "shard": rows["shard"][:1], "graph": pa.array([graph.dump()], pa.binary()),
                         "ids": pa.array([rows["id"].to_pylist()], pa.list_(pa.int64())),
                         "radii": pa.array([rows["radius"].to_pylist()], pa.list_(pa.float64()))})

    graphs = heads.groupBy("width", "shard").applyInArrow(
        build, "width int, shard int, graph binary, ids array<long>, radii array<double>").checkpoint()
    blocks = -(-heads.count() // ASKED) or 1
    stored = graphs.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    asked = heads.select("id", "width", "vector", "radius", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"),
                         F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"))

    def search(graph: pa.Table, rows: pa.Table) -> pa.Table:
        if not len(graph) or not len(rows):
            return pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64())})
        world = SmallWorld.load(graph["graph"][0].as_py())
        ids, radii = (graph[c].combine_chunks().flatten().to_numpy() for c in ("ids", "radii"))
        queries, own = _matrix(rows["vector"]), rows["radius"].to_numpy()
        reach = np.cos(np.minimum(math.pi, _ANGLE + own + radii.max() + _SLACK))
        i, j = world.within(queries, reach)
        angle = np.arccos(np.clip(np.einsum("ij,ij->i", queries[i], world.vectors[j]), -1, 1))
        close = angle <= _ANGLE + own[i] + radii[j] + _SLACK
        one, other = rows["id"].to_numpy()[i[close]], ids[j[close]]
        apart = one != other
        return pa.table({"a": np.minimum(one, other)[apart], "b": np.maximum(one, other)[apart]})

    keys = ["width", "shard", "block"]
    return stored.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(search, "a long, b long").distinct()


def links_between(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """(id, links, a, b): how many vectors of the other ball each vector links with, for the ball pairs (a, b)."""
    def compare(rows: pa.Table) -> pa.Table:
        side = rows["head"].to_numpy() == rows["b"].to_numpy()
        vectors, ids = _matrix(rows["vector"]), rows["id"].to_numpy()
        left, right = vectors[~side], vectors[side]
        ours, theirs = np.zeros(len(left), "i8"), np.zeros(len(right), "i8")
        step = at_once(len(right), 1024)
        for start in range(0, len(left), step):
            linked = left[start:start + step] @ right.T >= COSINE
            ours[start:start + step] = linked.sum(axis=1)
            theirs += linked.sum(axis=0)
        ids, links = np.concatenate([ids[~side], ids[side]]), np.concatenate([ours, theirs])
        found = pa.table({"id": ids, "links": links})
        for name in ("a", "b"):
            found = found.append_column(name, pa.array(np.full(len(ids), rows[name][0].as_py())))
        return found.filter(pa.array(links > 0))

    sides = pairs.withColumn("head", F.explode(F.array("a", "b"))).join(members.select("head", "id", "vector"), "head")
    return sides.groupBy("a", "b").applyInArrow(compare, "id long, links long, a long, b long")


def near_vectors(vectors: DataFrame) -> DataFrame:
    """vec_id, n_links, component_id and kept for every row of ``vectors`` (vec_id, embedding).

    ``n_links`` counts the other rows with a cosine of ``COSINE`` or more, repeated rows included; ``component_id`` is the
    least vec_id reachable over such links, and ``kept`` tells whether it is the row's own. Vectors that are NULL,
    empty or zero or hold NULL or non-finite components link with nothing, and vectors of different lengths don't
    link. A row without vec_id takes part, and is its own component (NULL) if it links with nothing.
    """
    spark = vectors.sparkSession
    checkpoint_dir(spark)
    ship_package(spark)
    part = F.col("embedding").cast("array<double>")
    sound = F.forall(part, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(part, lambda x: x != 0)
    rows = vectors.select(F.monotonically_increasing_id().alias("id"), "vec_id",
                          F.when(sound, part).alias("vector")).checkpoint()
    usable = rows.filter("vector IS NOT NULL")
    shards = max(LEAST_SHARDS, -(-usable.count() // SHARD))
    dealt = usable.select("id", "vec_id", F.size("vector").alias("width"),
                          F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int").alias("shard"), "vector")
    members = balls(dealt).checkpoint()
    sizes = members.groupBy("head").agg(F.count(F.lit(1)).alias("size"), F.max("angle").alias("radius"),
                                        F.min("vec_id").alias("least")).checkpoint()
    heads = members.filter("id = head").join(sizes, "head").select("id", "width", "shard", "vector", "radius")
    across = links_between(near_balls(heads, shards), members).checkpoint()
    joined = components(across.select("a", "b").distinct()).withColumnRenamed("node", "head")
    grouped = sizes.join(joined, "head", "left").withColumn("component", F.coalesce("component", "head"))
    least = grouped.groupBy("component").agg(F.min("least").alias("component_id"))
    named = grouped.join(least, "component").select("head", "size", "component_id")
    outside = across.groupBy("id").agg(F.sum("links").alias("links"))
    found = members.select("id", "head").join(named, "head").join(outside, "id", "left").select(
        "id", (F.col("size") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), "component_id")
    return rows.select("id", "vec_id").join(found, "id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")
    ).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))


def group_embeddings(spark, folder: str) -> DataFrame:
    """Links and component of every embedding."""
    return near_vectors(table(spark, folder, "embeddings").select("vec_id", "embedding"))
