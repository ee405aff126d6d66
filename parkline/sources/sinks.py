"""Result tables: Parquet snapshots under the session's output folder.

Parquet tables take no UPDATE or MERGE, so every job writes a new snapshot of
what it changes. Partitioned tables are written with dynamic partition overwrite:
a rerun replaces exactly the partitions it produces and leaves the others alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import table_path


def write_table(df: DataFrame, name: str, partition_by: list[str] | None = None,
                mode: str = "overwrite", path: str | None = None, replace_partitions_only: bool = False) -> str:
    """Write ``df`` as the named result table and return its location.

    An overwrite replaces the whole table, unless ``replace_partitions_only``:
    then only the partitions present in ``df`` are replaced (incremental loads).
    """
    spark = df.sparkSession
    target = path or table_path(spark, name)
    writer = df.write.mode(mode).format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by).option(
            "partitionOverwriteMode", "dynamic" if replace_partitions_only else "static")
    writer.save(target)
    return target


def read_table(spark: SparkSession, name: str, path: str | None = None) -> DataFrame:
    return spark.read.parquet(path or table_path(spark, name))


def write_and_read(df: DataFrame, name: str, partition_by: list[str] | None = None,
                   path: str | None = None) -> DataFrame:
    """Write a result table and return it re-read from storage (cutting lineage)."""
    target = write_table(df, name, partition_by=partition_by, path=path)
    out = df.sparkSession.read.parquet(target)
    # Keep the producer's column order; partition columns come last on read.
    return out.select(*df.columns)


def write_json(df: DataFrame, name: str, path: str | None = None) -> str:
    """Write a nested result as JSON lines (for receipts and similar documents)."""
    target = path or table_path(df.sparkSession, name)
    df.write.mode("overwrite").json(target)
    return target


def replace_partitions(df: DataFrame, name: str, column: str, values: list, path: str | None = None) -> str:
    """Replace exactly the partitions ``column = v`` for each ``v`` in ``values``.

    Each listed partition is overwritten with its rows from ``df``, also when
    there are none any more, so a reloaded range never keeps stale rows; other
    partitions are left untouched.
    """
    from pyspark.sql import functions as F

    target = path or table_path(df.sparkSession, name)
    for value in values:
        part = df.filter(F.col(column) == F.lit(value)).drop(column)
        part.write.mode("overwrite").format("parquet").save(f"{target}/{column}={value}")
    return target
