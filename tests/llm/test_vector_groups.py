"""Vector links and components against all pairs, and the recall of the graphs they are found with."""

from __future__ import annotations

import tracemalloc
from collections import Counter

import numpy as np
import pytest

from parkline.llm import vector_groups
from parkline.llm.small_world import SmallWorld, units

SCHEMA = "vec_id long, embedding array<float>, label int, head string"


def _rows(width: int, seed: int) -> list[tuple]:
    """Loose and tight groups, single vectors, and one large group of near copies."""
    draw = np.random.default_rng(seed)
    made = []
    for size, noise in [(1, 0), (1, 0), (2, .05), (5, .3), (40, .33), (60, .25), (150, .05)] * 3:
        centre = draw.normal(size=width)
        made += [(centre + noise * draw.normal(size=width)) * draw.choice([0.01, 1, 90]) for _ in range(size)]
    made += made[:4]
    return [(int(k), v.astype("f4").tolist(), 0, "own") for k, v in zip(draw.permutation(len(made)), made, strict=True)]


def _expected(rows: list[tuple]) -> Counter:
    rows = sorted(rows)
    vectors = units(np.array([r[1] for r in rows], "f8"))
    linked = vectors @ vectors.T >= 0.9
    least = np.arange(len(rows))
    while (new := np.where(linked, least, len(rows)).min(axis=1)).tolist() != least.tolist():
        least = new
    return Counter((r[0], int(linked[i].sum()) - 1, rows[least[i]][0], least[i] == i) for i, r in enumerate(rows))


@pytest.mark.parametrize("width", [16, 64])
def test_links_and_components_equal_all_pairs(spark, width):
    rows = _rows(width, width)
    odd = [(9001, None, 1, None), (9002, [], 1, None), (9003, [0.0] * width, 1, None), (9004, [1.0, None] * 8, 1, None),
           (9005, [float("nan")] * width, 1, None), (9006, [float("inf")] * width, 1, None), (9007, [1.0, 2.0], 1, None)]
    found = vector_groups.near_vectors(spark.createDataFrame(rows + odd, SCHEMA).repartition(3))
    assert Counter(map(tuple, found.collect())) == _expected(rows) + Counter((r[0], 0, r[0], True) for r in odd)


def test_no_vectors_give_no_rows(spark):
    assert vector_groups.near_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


def test_graph_finds_near_copies_and_most_neighbours():
    draw = np.random.default_rng(2)
    vectors = units(draw.normal(size=(6000, 48)))
    world = SmallWorld.load(SmallWorld(vectors).dump())
    copies = units(vectors[:500] + 0.02 * draw.normal(size=(500, 48)))
    i, j = world.within(copies, np.full(500, 0.9))
    assert sorted(zip(i.tolist(), j.tolist(), strict=True)) == [(k, k) for k in range(500)]
    nodes, _ = world.search(vectors[:500], 256)
    true = np.argsort(-(vectors[:500] @ vectors.T), axis=1)[:, :10]
    assert np.mean([len(set(a) & set(b)) / 10 for a, b in zip(nodes.tolist(), true.tolist(), strict=True)]) >= 0.9


def test_beams_full_of_near_nodes_are_widened():
    draw = np.random.default_rng(3)
    centre = draw.normal(size=32)
    near = units(centre + 0.2 * draw.normal(size=(900, 32)))
    world = SmallWorld(units(np.concatenate([near, draw.normal(size=(5000, 32))]))[draw.permutation(5900)])
    i, _ = world.within(units(centre[None]), np.array([0.8]))
    assert len(i) == (world.vectors @ units(centre[None])[0] >= 0.8).sum() >= 890


def test_memory_of_a_shard_is_bounded():
    vectors = units(np.random.default_rng(4).normal(size=(16_000, 16)))
    tracemalloc.start()
    vector_groups.heads_of(vectors)
    SmallWorld(vectors).within(vectors[:2000], np.full(2000, 0.9))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 100e6
