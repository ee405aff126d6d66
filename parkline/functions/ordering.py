"""Positions in a total order without pulling all rows into one task.

A window with no partition moves every row to a single task. Instead the rows
are range-partitioned by a distributed sort; each partition's row count gives
the offset of its first row (a table with one row per partition, so its size
is bounded by the partition count); a row's position is its partition's offset
plus its index inside the partition.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from uuid import uuid4

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructField, StructType

from ..session import checkpoint_dir

_LOW_BITS = (1 << 33) - 1  # monotonically_increasing_id keeps the row index in its low 33 bits
BLOCK = "_block"
BUSY = 1_000_000  # rows of one key that a single task may take in order


def stored(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder as Parquet, a fraction of what ``checkpoint()`` writes, and read back."""
    path = f"{checkpoint_dir(df.sparkSession)}/rows-{uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def global_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add a 1-based position following ``order``, which must break every tie.

    A column named ``position`` is an int, as listings return it; numbers under any other name are longs.
    """
    ranked = (
        df.orderBy(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    # Materialise once so that the partition layout seen by the counts below is
    # the same one the positions are computed on, even after a task is retried.
    ranked = stored(ranked)
    counts = ranked.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).select("_pid", "_offset")
    return (
        ranked.join(F.broadcast(offsets), "_pid")
        .withColumn(name, (F.col("_offset") + F.col("_mid").bitwiseAND(F.lit(_LOW_BITS)) + 1).cast("int" if name == "position" else "long"))
        .drop("_pid", "_mid", "_offset")
    )


def into_blocks(df: DataFrame, keys: list[str], order: str) -> DataFrame:
    """Number the blocks of a distributed sort by ``keys`` and ``order`` in a column ``_block``.

    A key with many rows spans several blocks, each holding one stretch of its
    order, so that ``running`` can total it in several tasks. The result is
    stored: all later steps, and retried tasks, see the same blocks.
    """
    return stored(df.repartitionByRange(*keys, order).withColumn(BLOCK, F.spark_partition_id()))


def running(df: DataFrame, keys: list[str], order: str, own: bool = True, **measures: tuple[str, Column]) -> DataFrame:
    """Add running values per key, in ``order``, without gathering a key's rows in one task.

    ``df`` carries the blocks of ``into_blocks`` for the same order; ``keys`` must not be
    NULL. Each measure is ``name=("sum" or "min", column)`` over the key's rows up to this one, which
    ``own=False`` leaves out. Values are computed inside each block, then combined with
    those of the key's earlier blocks, a table with one row per key and block.
    """
    inside = Window.partitionBy(*keys, BLOCK).orderBy(order).rowsBetween(Window.unboundedPreceding, 0 if own else -1)
    before = Window.partitionBy(*keys).orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    aggregate = {"sum": F.sum, "min": F.min}
    zero = F.lit(0)
    earlier = df.groupBy(*keys, BLOCK).agg(*[aggregate[how](col).alias(f"_all_{name}") for name, (how, col) in measures.items()])
    earlier = earlier.select(*keys, BLOCK, *[aggregate[how](f"_all_{name}").over(before).alias(f"_before_{name}")
                                             for name, (how, _) in measures.items()])
    out = df.select("*", *[aggregate[how](col).over(inside).alias(name) for name, (how, col) in measures.items()])
    out = out.join(earlier, [*keys, BLOCK])
    for name, (how, _) in measures.items():
        here, past = F.col(name), F.col(f"_before_{name}")
        out = out.withColumn(name, F.coalesce(here, zero) + F.coalesce(past, zero) if how == "sum" else F.least(here, past))
    return out.drop(*[f"_before_{name}" for name in measures])


def join_per_key(df: DataFrame, per_key: DataFrame, keys: list[str]) -> DataFrame:
    """Left-join a table with one row per key to rows in blocks, block by block, so that a hot key is spread."""
    spread = df.select(*keys, BLOCK).distinct().join(per_key, keys)
    return df.join(spread, [*keys, BLOCK], "left")


def busy_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Keys with more than ``BUSY`` rows, too many to be taken in order by one task."""
    many = F.count(F.lit(1)) > BUSY
    first = df.groupBy(keys[0]).agg(many.alias("_many")).filter("_many").select(keys[0])
    # Few keys are left to count where the first column alone tells that all others are small.
    return stored(df.join(F.broadcast(first), keys[0], "left_semi").groupBy(*keys).agg(many.alias("_many"))
                  .filter("_many").select(*keys))


def fold_per_key(rows: DataFrame, start: DataFrame, keys: list[str], order: str, value: str,
                 step: Callable[[tuple | None, object], tuple[tuple | None, tuple]], results: str) -> DataFrame:
    """Add ``results`` (name type, ...) to ``rows``, taking each key's rows one after another in ``order``.

    ``step(state, value)`` returns the next state and the row's results. A key's first state is its row of
    ``start`` without the key columns, or None where it has none, as for NULL keys. Each row is shuffled once,
    together with the start rows, and tasks hold one batch of rows at a time. Leave out ``busy_keys``.
    """
    given = [c for c in start.columns if c not in keys]
    begin = [F.col(c).alias(f"_start_{c}") for c in given]
    both = rows.withColumn("_opens", F.lit(False)).unionByName(
        start.dropna(subset=keys).select(*keys, *begin, F.lit(True).alias("_opens")), allowMissingColumns=True)
    ordered = both.repartition(*keys).sortWithinPartitions(*keys, F.col("_opens").desc(), order)
    kept, made = rows.columns, StructType.fromDDL(results)
    types = {f.name: to_arrow_type(f.dataType) for f in made}

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = state = None
        for batch in batches:
            columns = lambda names: zip(*[batch.column(c).to_pylist() for c in names])
            found = []
            for key, opens, first, one in zip(columns(keys), batch.column("_opens").to_pylist(),
                                              columns([f"_start_{c}" for c in given]), batch.column(value).to_pylist()):
                if key != last:
                    last, state = key, None
                if opens:
                    state = first
                else:
                    state, result = step(state, one)
                    found.append(result)
            if found:
                out = batch.filter(pc.invert(batch.column("_opens"))).select(kept)
                for name, values in zip(made.names, zip(*found)):
                    out = out.append_column(name, pa.array(values, types[name]))
                yield out

    return ordered.mapInArrow(scan, StructType([StructField(f.name, f.dataType) for f in [*rows.schema, *made]]))


def spread_null_key(key: str, salt_from: str, buckets: int = 4096) -> Column:
    """Join key in which NULLs become distinct negative values that match nothing.

    Most visits have no member; as a join key their NULLs would all hash to one
    partition. Spreading them over ``buckets`` out-of-range values keeps a single
    scan of the fact table and an even shuffle, with outer-join results unchanged.
    """
    salt = F.pmod(F.xxhash64(F.col(salt_from)), F.lit(buckets))
    return F.coalesce(F.col(key), F.lit(-(2 ** 62)) - salt)
