"""Merkle manifests against a tree built in memory."""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict

import pytest

from parkline.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, leaf string, tree int"
ROWS = ([(i, s, "en" if i % 3 else None, i, f"text {i}\nline", "own", 1)
         for s, count in [("a", 28), ("b", 9), ("ß", 1), (None, 4), ("Z", 2)] for i in range(count)]
        + [(5, "a", "en", 5, None, None, None)] + [(7, "b", "en", 7, "twice", None, 2)] * 2 + [(None, "a", "en", 1, "", None, None)])


def _hash(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(row) -> str:
    return _hash(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]])


def _tree(leaves: list[str]) -> tuple[str, list[list]]:
    nodes, at, paths = list(leaves), list(range(len(leaves))), [[] for _ in leaves]
    while len(nodes) > 1:
        for leaf, place in enumerate(at):
            run = place - place % 3
            paths[leaf].append((nodes[run:place], nodes[place + 1:run + 3]))
        at = [place // 3 for place in at]
        nodes = [_hash(*nodes[k:k + 3]) for k in range(0, len(nodes), 3)]
    return nodes[0], paths


def _expected(rows, changed) -> Counter:
    by = defaultdict(list)
    for row in rows:
        by[row[1]].append(row)
    groups = sorted(by, key=lambda s: (s is not None, (s or "").encode()))
    members = [sorted(by[g], key=lambda r: (r[0] is not None, r[0] or 0, _leaf(r))) for g in groups]
    trees = [_tree([_leaf(r) for r in m]) for m in members]
    root, above = _tree([t[0] for t in trees])
    found = Counter()
    for rows_of, (subroot, paths), upper in zip(members, trees, above, strict=True):
        for row, path in zip(rows_of, paths, strict=True):
            node = _leaf(changed(row))
            for before, after in path + upper:
                node = _hash(*before, node, *after)
            proof = _hash(*[x for before, after in path + upper for x in before + after])
            found[(row[0], _leaf(row), subroot, root, proof, node, node == root)] += 1
    return found


@pytest.mark.parametrize("rows", [ROWS, ROWS[:1], ROWS[:3], ROWS[:4], [ROWS[0], ROWS[30]]])
def test_proofs_equal_a_tree_in_memory(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4)
    found = manifest.verify(docs, docs)
    assert Counter(map(tuple, found.collect())) == _expected(rows, lambda row: row)


def test_changed_and_missing_rows_are_told_apart(spark):
    rows = [r for r in dict.fromkeys(ROWS) if r[0] is not None and r[1] == "a" and r[4]]
    alter = lambda r: (*r[:4], r[4].replace("\n", ""), *r[5:]) if r[0] % 4 == 1 else r
    docs = spark.createDataFrame(rows, SCHEMA)
    found = manifest.verify(docs, spark.createDataFrame([alter(r) for r in rows], SCHEMA))
    assert Counter(map(tuple, found.collect())) == _expected(rows, alter)
    part = manifest.verify(docs, docs.filter("doc_id <> 3")).collect()
    assert {(r.doc_id, r.folded_root is None) for r in part if not r.verified} == {(3, True)}


def test_an_empty_table_has_no_manifest_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert manifest.verify(empty, empty).count() == 0
