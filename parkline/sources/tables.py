"""Typed scans of the stored venue tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .schemas import SCHEMAS, SHOP_SCHEMAS, VENUE_TABLES

DECLARED = SCHEMAS | SHOP_SCHEMAS


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it with another type."""


def table_location(source: str, name: str, fmt: str = "parquet") -> str:
    return f"{source.rstrip('/')}/{name}.{fmt}"


def check_stored_schema(spark: SparkSession, name: str, source: str, fmt: str = "parquet") -> None:
    """Compare a table's stored schema with the declared one; raise on any gap.

    Only file footers are read. Without this check a declared column that is
    missing from the files would silently read as NULL.
    """
    declared = DECLARED[name]
    stored = {f.name: f.dataType for f in spark.read.format(fmt).load(table_location(source, name, fmt)).schema}
    problems = []
    for field in declared:
        if field.name not in stored:
            problems.append(f"{name}.{field.name} is missing")
        elif stored[field.name] != field.dataType:
            problems.append(f"{name}.{field.name} is {stored[field.name].simpleString()}, "
                            f"declared {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch("; ".join(problems))


def load_table(spark: SparkSession, source: str, name: str, fmt: str = "parquet", verify: bool = False) -> DataFrame:
    """Scan one venue table with its declared schema (never inferred)."""
    if verify:
        check_stored_schema(spark, name, source, fmt)
    return spark.read.format(fmt).schema(DECLARED[name]).load(table_location(source, name, fmt))


class Tables:
    """Lazy accessor for the venue tables stored under one folder."""

    def __init__(self, spark: SparkSession, source: str, fmt: str = "parquet"):
        self.spark = spark
        self.source = source
        self.fmt = fmt

    def __getattr__(self, name: str) -> DataFrame:
        if name in DECLARED:
            return load_table(self.spark, self.source, name, self.fmt)
        raise AttributeError(name)

    def __getitem__(self, name: str) -> DataFrame:
        return load_table(self.spark, self.source, name, self.fmt)


def load_typed_tables(spark: SparkSession, source: str, names: list[str] | None = None,
                      fmt: str = "parquet") -> DataFrame:
    """Row count of every venue table, read with its declared schema.

    Fails before any row is read when a column is missing or mistyped. Nothing is
    filtered or deduplicated: repeated rows count each time.
    """
    names = names or VENUE_TABLES
    for name in names:
        check_stored_schema(spark, name, source, fmt)
    counts = [
        load_table(spark, source, name, fmt).groupBy().agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name).alias("table_name"), "row_count")
        for name in names
    ]
    return reduce(DataFrame.unionByName, counts)
