"""Exact similarity join of documents on their word shingles, with partition signatures.

Two sets of sizes a and b with Jaccard similarity t or more differ in at most (a + b)(1 - t)/(1 + t) shingles. Sets
are put in size bands, and for each band the shingle domain is cut into more parts than two similar sets of the
band can differ in, so they agree on a whole part. Every part's content is a signature. Shingles found in many
documents are left out of the domain: sets differ in no more of what remains, and shared boilerplate makes no
signatures. Sets that share a signature with the least set that has it form that set's family; all links lie inside
families, where sets are compared block by block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_dir
from .components import components
from .text import packed, table

SHINGLE = 5
PERCENT = 80  # least similarity
BLOCK = 1000  # sets compared at once
COMMON = 200_000  # most shingles left out of the domain; the result is the same for any choice
_U = np.uint64
_STEP, _MIX = 0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly, each to its own value."""
    x = (x ^ (x >> _U(31))) * _U(_STEP)
    x = (x ^ (x >> _U(29))) * _U(_MIX)
    return x ^ (x >> _U(32))


_BYTES = _mixed(np.arange(1, 257, dtype="u8"))
_BYTES[65:91] = _BYTES[97:123]  # A-Z count as a-z


def word_hashes(body: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word in UTF-8 bytes: differences of one running polynomial, moved to its origin."""
    inside = np.concatenate([[False], (body != 0x20) & ((body < 0x09) | (body > 0x0D)), [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    power, back = _powers(len(body) + 1)
    running = np.concatenate([[_U(0)], np.cumsum(_BYTES[body] * power[:len(body)], dtype="u8")])
    return _mixed((running[ends] - running[starts]) * back[starts])


_cached = [np.ones(1, "u8"), np.ones(1, "u8")]


def _powers(n: int) -> list[np.ndarray]:
    """Powers of an odd number and of its inverse modulo 2**64."""
    if len(_cached[0]) < n:
        for i, base in enumerate((_STEP, pow(_STEP, -1, 1 << 64))):
            steps = np.full(2 * n, base, "u8")
            steps[0] = 1
            _cached[i] = np.cumprod(steps, dtype="u8")
    return _cached


def shingles(text: bytes) -> np.ndarray:
    """The distinct ``SHINGLE``-word shingles of a text as ascending 64-bit hashes; short texts are one shingle."""
    words = word_hashes(np.frombuffer(text, "u1"))
    if not len(words):
        return words
    width = min(SHINGLE, len(words))
    count = len(words) - width + 1
    joined = np.full(count, width, "u8")
    for k in range(width):
        joined = joined * _U(_MIX) + words[k:k + count]
    return np.unique(_mixed(joined))


def set_id(members: np.ndarray) -> int:
    """Equal sets have equal ids."""
    return int(_mixed(np.array([_mixed(members + _U(1)).sum(dtype="u8") + _U(len(members))], "u8")).view("i8")[0])


def bands(longest: int, percent: int = PERCENT) -> np.ndarray:
    """First size of each band. A band ends where its least set can still have a similar one."""
    first = [1]
    while first[-1] <= longest:
        first.append(first[-1] * 100 // percent + 1)
    return np.array([*first, first[-1] * 100 // percent + 1])


_BANDS = bands(1 << 40)


def signatures(members: np.ndarray, common: np.ndarray, percent: int = PERCENT) -> np.ndarray:
    """Signatures of a set over the domain without ``common``: two similar sets share at least one.

    A set takes part in its own band and the next, where its larger partners are. Empty parts are no signatures.
    A set with too few filled parts to be sure of a common one also gives the first members by hash that any similar
    set must share one of.
    """
    size, found, unsure = len(members), [], False
    own = int(np.searchsorted(_BANDS, size, side="right")) - 1
    rest = members
    if len(common):
        rest = members[common[np.minimum(np.searchsorted(common, members), len(common) - 1)] != members]
    running = np.concatenate([[_U(0)], np.cumsum(_mixed(rest), dtype="u8")])
    for band in (own, own + 1):
        differ = 2 * (int(_BANDS[band + 1]) - 1) * (100 - percent) // (100 + percent)
        parts = differ + 1 + differ * 15 // 100
        bounds = np.arange(1, parts, dtype="u8") * _U((2 ** 64 - 1) // parts)
        at = np.concatenate([[0], np.searchsorted(rest, bounds), [len(rest)]])
        filled = np.flatnonzero(at[1:] > at[:-1])
        unsure |= len(filled) <= differ
        content = running[at[filled + 1]] - running[at[filled]]
        found.append(_mixed(content + _mixed(filled.astype("u8") + _U(band << 32))))
    if unsure:
        found.append(_mixed(members[:size - -(-size * percent // 100) + 1] ^ _U(_MIX)))
    return np.concatenate(found)


def links_within(sets: list[np.ndarray], percent: int = PERCENT) -> np.ndarray:
    """For each set the index of the first one it is connected with by links among ``sets``."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, column, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = seen[column] > 1
    column, owner = np.unique(column[shared], return_inverse=True)[1], owner[shared]
    common = np.zeros((len(sets), len(sets)), "f4")
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    width = 4096
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        part = slice(*np.searchsorted(column, [low, low + width]))
        filled = np.zeros((len(sets), width), "f4")
        filled[owner[part], column[part] - low] = 1
        common += filled @ filled.T
    linked = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
    np.fill_diagonal(linked, True)  # members of one set only were left out of ``common``
    first = np.arange(len(sets))
    while True:  # each set takes the least label among its links
        least = np.where(linked, first[None, :], len(sets)).min(axis=1)
        if (least == first).all():
            return first
        first = least


def _texts(batch: pa.RecordBatch) -> Iterator[tuple]:
    for text in batch["text"].cast(pa.binary()):
        yield text.as_buffer() or b""


def describe(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and set_id (NULL without words) of every document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingles(t) for t in _texts(batch)]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([set_id(s) if len(s) else None for s in sets], pa.int64())], ["doc_id", "n_shingles", "set_id"])
    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_shingles long, set_id long")


def common_shingles(docs: DataFrame, least: int = 5) -> np.ndarray:
    """Shingles that occur in ``least`` or more different sets of one batch of rows, the most frequent ``COMMON`` of them."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = {s.tobytes(): s for t in _texts(batch) if len(s := shingles(t)) > 3}
            if sets:
                found, times = np.unique(np.concatenate(list(sets.values())), return_counts=True)
                yield pa.record_batch({"shingle": found[times >= least].view("i8"), "times": times[times >= least]})
    counted = docs.select("text").mapInArrow(count, "shingle long, times long").groupBy("shingle").agg(F.sum("times").alias("n"))
    top = counted.orderBy(F.desc("n"), "shingle").limit(COMMON).select("shingle").toArrow()["shingle"].to_numpy()
    return np.sort(top.view("u8"))


def families(docs: DataFrame) -> DataFrame:
    """(family, set_id): sets that share a signature with the set ``family``, itself included."""
    common = docs.sparkSession.sparkContext.broadcast(common_shingles(docs))  # at most COMMON numbers

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [s for t in _texts(batch) if len(s := shingles(t)) > 3]  # smaller sets are similar only if equal
            ids = {set_id(s): s for s in sets}
            signed = [signatures(s, common.value) for s in ids.values()]
            if signed:
                yield pa.record_batch({
                    "signature": pa.array(np.concatenate(signed).view("i8")),
                    "set_id": pa.array(np.repeat(np.array(list(ids), "i8"), [len(s) for s in signed]))})

    def group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come ordered by signature and set; the first set of a signature is the family of the others."""
        last, head = None, None
        for batch in batches:
            if not batch.num_rows:
                continue
            signature, sets = batch["signature"].to_numpy(), batch["set_id"].to_numpy()
            new = np.concatenate([[signature[0] != last], signature[1:] != signature[:-1]])
            begin = np.maximum.accumulate(np.where(new, np.arange(len(new)), -1))
            family = np.where(begin >= 0, sets[begin], head if head is not None else 0)
            last, head = signature[-1], family[-1]
            other = family != sets
            heads = np.unique(family[other])
            pairs = pd.DataFrame({"family": np.concatenate([family[other], heads]),
                                  "set_id": np.concatenate([sets[other], heads])}).drop_duplicates()
            yield pa.RecordBatch.from_pandas(pairs, preserve_index=False)

    signed = docs.select("text").mapInArrow(sign, "signature long, set_id long")
    ordered = signed.repartition("signature").sortWithinPartitions("signature", "set_id")
    return ordered.mapInArrow(group, "family long, set_id long").distinct()


def set_texts(docs: DataFrame) -> DataFrame:
    """(set_id, text): one of the texts of every set."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingles(t) for t in _texts(batch)]
            ids = pa.array([set_id(s) if len(s) > 3 else None for s in sets], pa.int64())
            yield pa.RecordBatch.from_arrays([ids, batch["text"]], ["set_id", "text"]).filter(ids.is_valid())
    return docs.select("text").mapInArrow(run, "set_id long, text string").dropDuplicates(["set_id"])


def family_links(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Links (a, b) that connect the similar sets of every family; ``texts`` has (set_id, text) for each set.

    A family of more than ``BLOCK`` sets is dealt to blocks, and every two blocks meet in a task of their own. Sets
    are compared in memory; what comes out is one link at most per set and comparison.
    """
    blocks = members.groupBy("family").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int")
    meets = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda j: F.struct(
        F.least(j, F.col("own")).alias("i"), F.greatest(j, F.col("own")).alias("j")))
    dealt = members.join(blocks, "family").withColumn("own", own).select("family", "set_id", F.explode(meets).alias("m"))
    placed = dealt.join(texts, "set_id").select(F.xxhash64("family", "m.i", "m.j").alias("task"), "set_id", "text")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, ids, sets = None, [], []

        def links() -> pa.RecordBatch:
            first = links_within(sets)
            known = np.array(ids, "i8")
            joined = first != np.arange(len(first))
            return pa.record_batch({"a": known[joined], "b": known[first[joined]]})

        for batch in batches:
            for key, one, text in zip(batch["task"].to_pylist(), batch["set_id"].to_pylist(), _texts(batch), strict=True):
                if key != task and len(sets) > 1:
                    yield links()
                if key != task:
                    task, ids, sets = key, [], []
                ids.append(one)
                sets.append(shingles(text))
        if len(sets) > 1:
            yield links()

    return placed.repartition("task").sortWithinPartitions("task").mapInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id of every row of ``docs`` (doc_id, text).

    ``component_id`` is the least doc_id reachable over links of 80 % similarity or more. Rows without words, NULL
    texts included, link with nothing and are their own component. Equal sets form one class before any comparison,
    so copies cost nothing.
    """
    checkpoint_dir(docs.sparkSession)
    described = describe(docs).checkpoint()
    members = families(docs).checkpoint()
    least = described.filter("set_id IS NOT NULL").groupBy("set_id").agg(F.min("doc_id").alias("least"))
    found = components(family_links(members, set_texts(docs))).withColumnRenamed("node", "set_id")
    classes = least.join(found, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    lowest = classes.groupBy("component").agg(F.min("least").alias("component_id"))
    named = classes.join(lowest, "component").select("set_id", "component_id")
    return described.join(named, "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def one_of_each(docs: DataFrame) -> DataFrame:
    """The documents without near duplicates: of each component the row with the least doc_id stays, NULL last.

    Rows are told apart by doc_id and text, so different texts that share a doc_id both stay, and of rows alike in
    both one stays. Rows without words all stay.
    """
    identity = F.xxhash64("doc_id", "text")
    found = near_duplicates(docs.select(identity.alias("doc_id"), "text")).withColumnRenamed("doc_id", "id").distinct()
    named = docs.select(identity.alias("id"), "doc_id").distinct().join(found, "id")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "id"))
    kept = named.filter("n_shingles > 0").groupBy("component_id").agg(first.alias("first")).select(
        F.col("first.id").alias("id"), F.lit(False).alias("wordless")).unionByName(
        named.filter("n_shingles = 0").select("id", F.lit(True).alias("wordless")).distinct())
    rows = docs.select(packed(docs), identity.alias("id"), "doc_id").join(kept, "id")
    copy = F.row_number().over(Window.partitionBy("id", "doc_id").orderBy("id"))
    return rows.withColumn("copy", copy).filter(F.col("wordless") | (F.col("copy") == 1)).select("row.*")


def link_documents(spark, folder: str) -> DataFrame:
    """Shingle count and near-duplicate component of every document."""
    return near_duplicates(table(spark, folder, "documents").select("doc_id", "text"))
