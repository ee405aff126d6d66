"""Maintenance jobs: report rows and figures, history, transfers and assignment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import maintenance
from ..sources.sinks import write_table
from .reports import _tables


def _report(spark: SparkSession, source: str, **filters) -> DataFrame:
    t = _tables(spark, source)
    return maintenance.maintenance_report(t.work_orders, t.rides, t.locations, t.employees, **filters)


def maintenance_report(spark: SparkSession, source: str, **filters) -> DataFrame:
    """Report rows; ``filters`` are those of the operator: days, area and ride type."""
    return _report(spark, source, **filters)


def maintenance_kpis(spark: SparkSession, source: str) -> DataFrame:
    return maintenance.maintenance_kpis(_report(spark, source))


def maintenance_by_type(spark: SparkSession, source: str) -> DataFrame:
    return maintenance.maintenance_by_type(_report(spark, source))


def maintenance_timeline(spark: SparkSession, source: str) -> DataFrame:
    return maintenance.maintenance_timeline(_report(spark, source))


def maintenance_history(spark: SparkSession, source: str) -> DataFrame:
    t = _tables(spark, source)
    return maintenance.maintenance_history(t.work_orders, t.employees)


def pending_reassignments(spark: SparkSession, source: str) -> DataFrame:
    t = _tables(spark, source)
    return maintenance.pending_reassignments(t.work_orders, t.employees, t.rides)


def assign_work_orders(spark: SparkSession, source: str) -> DataFrame:
    """Assign open, unassigned orders and write the work orders with their new assignees."""
    t = _tables(spark, source)
    assignments = maintenance.assign_work_orders(t.work_orders, t.employees).persist()
    try:
        write_table(maintenance.apply_assignments(t.work_orders, assignments), "work_orders_assigned")
        out = write_table(assignments, "work_order_assignments")
    finally:
        assignments.unpersist()
    return spark.read.parquet(out)


def approval_backlog(spark: SparkSession, source: str) -> DataFrame:
    t = _tables(spark, source)
    return maintenance.approval_backlog(t.employees, t.work_orders)


def ride_downtime(spark: SparkSession, source: str) -> DataFrame:
    from .reports import AS_OF

    t = _tables(spark, source)
    return maintenance.ride_downtime(t.work_orders, t.rides, AS_OF)
