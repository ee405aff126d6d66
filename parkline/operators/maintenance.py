"""Work orders: the maintenance report and its figures, history, transfers and assignment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.filters import matching
from ..functions.ordering import global_position
from ..functions.text import full_name


def _names(employees: DataFrame, key: str, name: str) -> DataFrame:
    return employees.select(F.col("employee_id").alias(key), full_name("first_name", "last_name").alias(name))


def maintenance_report(work_orders: DataFrame, rides: DataFrame, locations: DataFrame, employees: DataFrame,
                       first_day: str | None = None, last_day: str | None = None, location_id: int | None = None,
                       ride_type: str | None = None) -> DataFrame:
    """Orders on rides with a known area, with ride, area, assignee, status and repair days.

    Optional filters: report dates from ``first_day`` to ``last_day``, one area, one ride type.
    """
    placed = matching(rides.select("ride_id", "ride_name", "ride_type", "location_id"), location_id=location_id,
                      ride_type=ride_type).join(locations.select("location_id", "location_name"), "location_id")
    if first_day:
        work_orders = work_orders.filter(F.col("report_date") >= F.to_date(F.lit(first_day)))
    if last_day:
        work_orders = work_orders.filter(F.col("report_date") <= F.to_date(F.lit(last_day)))
    rows = work_orders.join(placed, "ride_id").join(_names(employees, "employee_id", "assignee"), "employee_id", "left")
    return rows.select(
        "maintenance_id", "report_date", "ride_name", "ride_type", "location_name", "assignee",
        F.when(F.col("end_date").isNull(), "Open").otherwise("Complete").alias("status"),
        "cost",
        F.when(F.col("end_date").isNotNull(), F.datediff("end_date", "report_date")).alias("repair_days"),
    )


def maintenance_kpis(report: DataFrame, first_day: str | None = None, last_day: str | None = None) -> DataFrame:
    """Per report year: orders, monthly rate, total cost and mean repair days.

    A report of the days from ``first_day`` to ``last_day`` has its rate over the part of each year that they cover.
    """
    year = F.year("report_date")
    # least and greatest leave out the NULL of an open side.
    end = F.least(F.make_date(year, F.lit(12), F.lit(31)), F.to_date(F.lit(last_day)))
    start = F.greatest(F.make_date(year, F.lit(1), F.lit(1)), F.to_date(F.lit(first_day)))
    days = F.datediff(end, start) + 1
    per_year = report.groupBy(year.cast("int").alias("year")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("cost").alias("_cost"),
        F.avg(F.col("repair_days").cast("double")).alias("_days"),
        F.first(days).alias("_range"),
    )
    months = F.greatest(F.lit(1.0), F.col("_range") / F.lit(30.44))
    return per_year.select(
        "year", "orders",
        F.round((F.col("orders") / months).cast("decimal(20,6)"), 1).cast("double").alias("monthly_rate"),
        F.coalesce("_cost", F.lit(0)).cast("decimal(20,2)").alias("total_cost"),
        F.coalesce(F.round(F.col("_days").cast("decimal(20,6)"), 1).cast("double"), F.lit(0.0)).alias("avg_repair_days"),
    )


def maintenance_by_type(report: DataFrame) -> DataFrame:
    return report.groupBy(F.year("report_date").cast("int").alias("year"), "ride_type").agg(
        F.count(F.lit(1)).alias("orders"))


def maintenance_timeline(report: DataFrame) -> DataFrame:
    """Orders per report month, labelled ``MMM yyyy``, numbered in time order."""
    per_month = report.groupBy(F.trunc("report_date", "month").alias("month_start")).agg(
        F.count(F.lit(1)).alias("orders"))
    w = Window.orderBy("month_start")  # one row per month: a small, bounded window
    return per_month.select("month_start", F.date_format("month_start", "MMM yyyy").alias("label"), "orders",
                            F.row_number().over(w).alias("position"))


def maintenance_history(work_orders: DataFrame, employees: DataFrame) -> DataFrame:
    """Every order with assignee (or ``Unassigned``) and pending name, newest first per ride."""
    rows = (work_orders.join(_names(employees, "employee_id", "_assignee"), "employee_id", "left")
            .join(_names(employees, "pending_employee_id", "pending_name"), "pending_employee_id", "left"))
    w = Window.partitionBy("ride_id").orderBy(F.col("report_date").desc(), F.col("maintenance_id").desc())
    return rows.select(
        "maintenance_id", "ride_id", F.row_number().over(w).alias("position"), "report_date", "end_date", "summary",
        F.coalesce("_assignee", F.lit("Unassigned")).alias("assignee"), "pending_name",
        F.when(F.col("end_date").isNull(), "Open").otherwise("Complete").alias("status"),
    )


def pending_reassignments(work_orders: DataFrame, employees: DataFrame, rides: DataFrame) -> DataFrame:
    """Open orders with a proposed transfer whose proposer and proposed technician exist."""
    open_pending = work_orders.filter(F.col("end_date").isNull() & F.col("pending_employee_id").isNotNull())
    rows = (
        open_pending.join(_names(employees, "pending_employee_id", "proposed_name"), "pending_employee_id")
        .join(_names(employees, "assignment_requested_by", "requested_by_name"), "assignment_requested_by")
        .join(_names(employees, "employee_id", "_current"), "employee_id", "left")
        .join(rides.select("ride_id", "ride_name"), "ride_id", "left")
    )
    return rows.select("maintenance_id", "ride_name", "report_date",
                       F.coalesce("_current", F.lit("Unassigned")).alias("current_name"), "proposed_name",
                       "requested_by_name")


def assign_work_orders(work_orders: DataFrame, employees: DataFrame) -> DataFrame:
    """Give each open, unassigned order to the least-loaded active technician, in turn.

    Sequential greedy assignment picks (load, technician) pairs in increasing
    order, so it equals matching the n-th order with the n-th "slot": each
    technician contributes one slot per load level from its current load up to
    the level the batch can reach, and slots are numbered by (level, id). Orders
    are numbered by (report_date, maintenance_id) with a distributed sort, so
    neither side is ever gathered into one task.
    """
    techs = employees.filter((F.col("employee_type") == "Maintenance") & F.col("is_active")).select("employee_id")
    loads = work_orders.filter(F.col("end_date").isNull() & F.col("employee_id").isNotNull()).groupBy(
        "employee_id").agg(F.count(F.lit(1)).alias("_load"))
    tech_loads = techs.join(loads, "employee_id", "left").select(
        "employee_id", F.coalesce("_load", F.lit(0)).alias("load"))

    todo = work_orders.filter(F.col("end_date").isNull() & F.col("employee_id").isNull()).select(
        "maintenance_id", "report_date")
    numbered = global_position(todo, [F.col("report_date"), F.col("maintenance_id")], "_n")

    # Three scalars bound the slot table: technicians, their total load, orders to place.
    k, total = tech_loads.agg(F.count(F.lit(1)), F.coalesce(F.sum("load"), F.lit(0))).first()
    orders = numbered.count()
    if k == 0 or orders == 0:
        return numbered.select("maintenance_id", F.lit(None).cast("long").alias("employee_id"),
                               F.lit(None).cast("long").alias("load_before"))
    top = -(-(total + orders) // k)  # highest level any slot needs: ceil((load + orders) / technicians)
    slots = tech_loads.filter(F.col("load") < top).select(
        "employee_id", F.explode(F.sequence(F.col("load"), F.lit(top - 1).cast("long"))).alias("level"))
    per_level = slots.groupBy("level").agg(F.count(F.lit(1)).alias("_at_level"))
    below = per_level.withColumn(
        "_before", F.coalesce(F.sum("_at_level").over(
            Window.orderBy("level").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    slot_no = (
        slots.join(below.select("level", "_before"), "level")
        .withColumn("_n", F.col("_before") + F.row_number().over(Window.partitionBy("level").orderBy("employee_id")))
        .select("_n", F.col("employee_id").alias("_tech"), F.col("level").alias("load_before"))
    )
    assigned = numbered.join(slot_no, "_n", "left")
    return assigned.select("maintenance_id", F.col("_tech").alias("employee_id"),
                           F.col("load_before").cast("long").alias("load_before"))


def apply_assignments(work_orders: DataFrame, assignments: DataFrame) -> DataFrame:
    """New snapshot of the work orders with the assigned technicians written in."""
    a = assignments.select("maintenance_id", F.col("employee_id").alias("_new"))
    return work_orders.join(a, "maintenance_id", "left").withColumn(
        "employee_id", F.coalesce("employee_id", "_new")).drop("_new").select(*work_orders.columns)


_REPORT_CTE = """
rep AS (SELECT w.maintenance_id, w.report_date, r.ride_name, r.ride_type, l.location_name,
  e.first_name || ' ' || e.last_name AS assignee, CASE WHEN w.end_date IS NULL THEN 'Open' ELSE 'Complete' END AS status,
  w.cost, CAST(CASE WHEN w.end_date IS NOT NULL THEN w.end_date - w.report_date END AS INTEGER) AS repair_days
  FROM work_orders w JOIN rides r USING (ride_id) JOIN locations l ON l.location_id = r.location_id
  LEFT JOIN employees e ON e.employee_id = w.employee_id)
"""

MAINTENANCE_REPORT_SQL = "WITH " + _REPORT_CTE + " SELECT * FROM rep"

MAINTENANCE_KPIS_SQL = "WITH " + _REPORT_CTE + """
SELECT CAST(year(report_date) AS INTEGER) AS year, count(*) AS orders,
  CAST(round(CAST(count(*) / greatest(1, (make_date(year(report_date), 12, 31) - make_date(year(report_date), 1, 1) + 1) / 30.44) AS DECIMAL(20,6)), 1) AS DOUBLE) AS monthly_rate,
  CAST(coalesce(sum(cost), 0) AS DECIMAL(20,2)) AS total_cost,
  coalesce(CAST(round(CAST(avg(repair_days) AS DECIMAL(20,6)), 1) AS DOUBLE), 0.0) AS avg_repair_days
FROM rep GROUP BY year(report_date)
"""

MAINTENANCE_BY_TYPE_SQL = "WITH " + _REPORT_CTE + """
SELECT CAST(year(report_date) AS INTEGER) AS year, ride_type, count(*) AS orders FROM rep GROUP BY 1, 2
"""

MAINTENANCE_TIMELINE_SQL = "WITH " + _REPORT_CTE + """
SELECT CAST(date_trunc('month', report_date) AS DATE) AS month_start, strftime(date_trunc('month', report_date), '%b %Y') AS label,
  count(*) AS orders, CAST(row_number() OVER (ORDER BY date_trunc('month', report_date)) AS INTEGER) AS position
FROM rep GROUP BY date_trunc('month', report_date)
"""

MAINTENANCE_HISTORY_SQL = """
SELECT w.maintenance_id, w.ride_id,
  CAST(row_number() OVER (PARTITION BY w.ride_id ORDER BY w.report_date DESC, w.maintenance_id DESC) AS INTEGER) AS position,
  w.report_date, w.end_date, w.summary, coalesce(a.first_name || ' ' || a.last_name, 'Unassigned') AS assignee,
  p.first_name || ' ' || p.last_name AS pending_name, CASE WHEN w.end_date IS NULL THEN 'Open' ELSE 'Complete' END AS status
FROM work_orders w LEFT JOIN employees a ON a.employee_id = w.employee_id LEFT JOIN employees p ON p.employee_id = w.pending_employee_id
"""

PENDING_REASSIGNMENTS_SQL = """
SELECT w.maintenance_id, r.ride_name, w.report_date, coalesce(c.first_name || ' ' || c.last_name, 'Unassigned') AS current_name,
  p.first_name || ' ' || p.last_name AS proposed_name, q.first_name || ' ' || q.last_name AS requested_by_name
FROM work_orders w JOIN employees p ON p.employee_id = w.pending_employee_id
JOIN employees q ON q.employee_id = w.assignment_requested_by
LEFT JOIN employees c ON c.employee_id = w.employee_id LEFT JOIN rides r ON r.ride_id = w.ride_id
WHERE w.end_date IS NULL AND w.pending_employee_id IS NOT NULL
"""

ASSIGN_WORK_ORDERS_SQL = """
WITH RECURSIVE
techs AS (SELECT e.employee_id, (SELECT count(*) FROM work_orders w WHERE w.end_date IS NULL AND w.employee_id = e.employee_id) AS load
          FROM employees e WHERE e.employee_type = 'Maintenance' AND e.is_active),
todo AS (SELECT maintenance_id, row_number() OVER (ORDER BY report_date, maintenance_id) AS n
         FROM work_orders WHERE end_date IS NULL AND employee_id IS NULL),
steps(n, loads, tech, before) AS (
  SELECT 0, coalesce((SELECT list([load, employee_id] ORDER BY load, employee_id) FROM techs), []),
    CAST(NULL AS BIGINT), CAST(NULL AS BIGINT)
  UNION ALL
  SELECT n + 1,
    CASE WHEN len(loads) = 0 THEN loads ELSE list_sort(list_concat([[loads[1][1] + 1, loads[1][2]]], loads[2:])) END,
    CASE WHEN len(loads) = 0 THEN NULL ELSE loads[1][2] END,
    CASE WHEN len(loads) = 0 THEN NULL ELSE loads[1][1] END
  FROM steps WHERE n < (SELECT count(*) FROM todo))
SELECT todo.maintenance_id, steps.tech AS employee_id, steps.before AS load_before
FROM todo JOIN steps ON steps.n = todo.n
"""


def approval_backlog(employees: DataFrame, work_orders: DataFrame, last_seen: DataFrame | None = None,
                     pending_restocks: DataFrame | None = None) -> DataFrame:
    """Per active employee: approvals waiting for them and their own open orders.

    Admins and Park Managers approve technician transfers (open orders with a
    proposal whose proposer and proposed technician exist). Restock requests
    (``pending_restocks``: vendor location per pending request) are approved by
    Admins and Park Managers everywhere and by Location Managers at their own
    location. ``new`` counts items beyond what the viewer last saw
    (``last_seen``: viewer_id, seen). Technicians also see their open orders.
    """
    ids = employees.select("employee_id")
    transfers = (work_orders.filter(F.col("end_date").isNull() & F.col("pending_employee_id").isNotNull())
                 .join(ids.withColumnRenamed("employee_id", "pending_employee_id"), "pending_employee_id", "left_semi")
                 .join(ids.withColumnRenamed("employee_id", "assignment_requested_by"), "assignment_requested_by",
                       "left_semi")
                 .agg(F.count(F.lit(1)).alias("n")).first()[0])
    viewers = employees.filter(F.col("is_active")).select(
        F.col("employee_id").alias("viewer_id"), F.col("employee_type").alias("role"), F.col("location_id"))
    approves_all = F.col("role").isin("Admin", "Park Manager")
    out = viewers.withColumn("pending_transfers", F.when(approves_all, F.lit(transfers)).otherwise(0).cast("long"))
    if pending_restocks is not None:
        per_loc = pending_restocks.groupBy("location_id").agg(F.count(F.lit(1)).alias("_n"))
        total = pending_restocks.count()
        out = out.join(per_loc, "location_id", "left").withColumn(
            "pending_restocks",
            F.when(approves_all, F.lit(total)).when(F.col("role") == "Location Manager", F.coalesce("_n", F.lit(0)))
            .otherwise(0).cast("long")).drop("_n")
    else:
        out = out.withColumn("pending_restocks", F.lit(0).cast("long"))
    seen = last_seen if last_seen is not None else out.sparkSession.createDataFrame([], "viewer_id long, seen long")
    own = work_orders.filter(F.col("end_date").isNull() & F.col("employee_id").isNotNull()).groupBy(
        F.col("employee_id").alias("viewer_id")).agg(F.count(F.lit(1)).alias("_open"))
    out = out.join(seen, "viewer_id", "left").join(own, "viewer_id", "left")
    waiting = F.col("pending_transfers") + F.col("pending_restocks")
    return out.select(
        "viewer_id", "role", "pending_transfers", "pending_restocks",
        F.greatest(F.lit(0), waiting - F.coalesce("seen", F.lit(0))).cast("long").alias("new_items"),
        F.when(F.col("role") == "Maintenance", F.coalesce("_open", F.lit(0))).cast("long").alias("open_orders"),
    )


def ride_downtime(work_orders: DataFrame, rides: DataFrame, as_of: str) -> DataFrame:
    """Per ride and report year: work orders and days out of service.

    An order keeps its ride out of service from its report date to its end
    date (or to ``as_of`` while open); orders ending before they were reported
    count 0 days. Days of overlapping orders are added, as separate repair jobs.
    """
    d = F.to_date(F.lit(as_of))
    days = F.greatest(F.lit(0), F.datediff(F.coalesce("end_date", d), "report_date"))
    per_ride = work_orders.groupBy("ride_id", F.year("report_date").cast("int").alias("year")).agg(
        F.count(F.lit(1)).alias("orders"), F.count_if(F.col("end_date").isNull()).alias("open_orders"),
        F.sum(days).cast("long").alias("days_out"))
    return per_ride.join(rides.select("ride_id", "ride_name", "ride_type"), "ride_id", "left").select(
        "ride_id", "ride_name", "ride_type", "year", "orders", "open_orders", "days_out")


RIDE_DOWNTIME_SQL = """
SELECT w.ride_id, r.ride_name, r.ride_type, CAST(year(w.report_date) AS INTEGER) AS year, count(*) AS orders,
  count(*) FILTER (WHERE w.end_date IS NULL) AS open_orders,
  CAST(sum(greatest(0, coalesce(w.end_date, DATE '2025-06-30') - w.report_date)) AS BIGINT) AS days_out
FROM work_orders w LEFT JOIN rides r USING (ride_id) GROUP BY w.ride_id, r.ride_name, r.ride_type, year(w.report_date)
"""
