"""Data-quality and ingestion jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import quality
from ..sources import tables as table_io
from ..sources.sinks import write_and_read, write_table
from .reports import _tables

AUDIT_NOW = "2026-01-01 00:00:00"
AUDITED = ["locations", "employees", "rides", "ticket_types", "membership_types", "promotions", "weather_events",
           "members", "visits", "work_orders"]


def _all(spark: SparkSession, source: str) -> dict[str, DataFrame]:
    t = _tables(spark, source)
    return {name: t[name] for name in AUDITED}


def check_constraints(spark: SparkSession, source: str) -> DataFrame:
    return quality.check_constraints(_all(spark, source))


def check_unique(spark: SparkSession, source: str) -> DataFrame:
    return quality.check_unique(_all(spark, source))


def check_foreign_keys(spark: SparkSession, source: str) -> DataFrame:
    return quality.check_foreign_keys(_all(spark, source))


def check_business_rules(spark: SparkSession, source: str) -> DataFrame:
    t = _tables(spark, source)
    return quality.check_business_rules(t.employees, t.locations, t.weather_events, t.membership_types, AUDIT_NOW)


def check_domains(spark: SparkSession, source: str) -> DataFrame:
    return quality.check_domains(_all(spark, source))


def quality_audit(spark: SparkSession, source: str) -> DataFrame:
    """Nightly audit: every check written as one violations table."""
    return write_and_read(quality.quality_audit(_all(spark, source), AUDIT_NOW), "quality_violations")


def ingest_visits(spark: SparkSession, source: str) -> DataFrame:
    """Validate raw visits: clean rows by visit month, quarantined rows with their rules.

    Both outputs use dynamic partition overwrite, so a rerun on the same input
    replaces the same partitions and yields identical tables.
    """
    t = _tables(spark, source)
    checked = quality.validate_visits(t.visits, t.ticket_types, t.members, t.employees).persist()
    try:
        clean = checked.filter(F.size("rules") == 0).drop("rules").withColumn(
            "visit_year", F.year("visit_date")).withColumn("visit_month", F.month("visit_date"))
        write_table(clean, "visits_clean", partition_by=["visit_year", "visit_month"], replace_partitions_only=True)
        bad = checked.filter(F.size("rules") > 0)
        path = write_table(bad, "visits_quarantine")
    finally:
        checked.unpersist()
    return spark.read.parquet(path).select("visit_id", F.explode("rules").alias("rule"))


def load_typed_tables(spark: SparkSession, source: str) -> DataFrame:
    _tables(spark, source)
    return table_io.load_typed_tables(spark, source)
