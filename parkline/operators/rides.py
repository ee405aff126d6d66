"""Ride dispatch log: cleaning, daily counters, popularity and totals.

The dispatch log arrives with redelivered copies (same ``seq``) and late rows.
Each ``seq`` is used once; a run is rejected when its ride is unknown or its
rider count is NULL, negative or above the ride's capacity (NULL capacity is no
limit). Accepted runs count on the calendar day of their own timestamp.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def classify_runs(runs: DataFrame, rides: DataFrame) -> DataFrame:
    """One row per ``seq`` with ``reason`` (NULL when accepted) and ``dat_date``.

    Copies share a ``seq`` and are identical, so one shuffle on ``seq`` (an
    evenly spread key) removes them before anything else.
    """
    unique = runs.select("seq", "ts", "ride_id", "rider_count").dropDuplicates(["seq"])
    cap = rides.select("ride_id", F.col("capacity").alias("_capacity"), F.lit(True).alias("_known"))
    joined = unique.join(cap, "ride_id", "left")
    reason = (
        F.when(F.col("_known").isNull(), "unknown_ride")
        .when(F.col("rider_count").isNull(), "null_riders")
        .when(F.col("rider_count") < 0, "negative_riders")
        .when(F.col("_capacity").isNotNull() & (F.col("rider_count") > F.col("_capacity")), "over_capacity")
    )
    return joined.select(
        "seq", "ts", "ride_id", "rider_count", F.to_date("ts").alias("dat_date"), reason.alias("reason")
    )


def accepted_runs(runs: DataFrame, rides: DataFrame) -> DataFrame:
    return classify_runs(runs, rides).filter(F.col("reason").isNull()).drop("reason")


def daily_ride_counts(accepted: DataFrame) -> DataFrame:
    """Runs and riders per (ride, day); map-side partial aggregation absorbs hot rides."""
    return accepted.groupBy("ride_id", "dat_date").agg(
        F.count(F.lit(1)).alias("run_count"), F.sum("rider_count").alias("ride_count")
    )


def add_into_daily(existing: DataFrame | None, increments: DataFrame) -> DataFrame:
    """Add counts into a daily ride table: summed on a key clash, inserted otherwise."""
    from .table_changes import upsert

    if existing is None:
        return increments
    return upsert(existing.select("ride_id", "dat_date", "run_count", "ride_count"), increments,
                  ["ride_id", "dat_date"], "add", ["run_count", "ride_count"])


def ride_run_rollup(runs: DataFrame, rides: DataFrame, existing: DataFrame | None = None
                    ) -> tuple[DataFrame, DataFrame]:
    """Return (daily ride table, rejected runs with reasons)."""
    classified = classify_runs(runs, rides)
    accepted = classified.filter(F.col("reason").isNull())
    rejects = classified.filter(F.col("reason").isNotNull()).select("seq", "ride_id", "ts", "rider_count", "reason")
    return add_into_daily(existing, daily_ride_counts(accepted)), rejects


def daily_riders(daily_ride: DataFrame) -> DataFrame:
    """Riders and runs per day over all rides."""
    return daily_ride.groupBy("dat_date").agg(
        F.sum("ride_count").alias("riders"), F.sum("run_count").alias("runs")
    )


def ride_daily_log(daily_ride: DataFrame) -> DataFrame:
    """Runs, riders and riders per run for each ride and day, newest day first per ride.

    The window is partitioned by ride over the daily table, so a partition holds
    at most one row per day.
    """
    w = Window.partitionBy("ride_id").orderBy(F.col("dat_date").desc())
    return daily_ride.select(
        "ride_id", "dat_date", "run_count", "ride_count",
        F.when(F.col("run_count") != 0, F.col("ride_count") / F.col("run_count")).alias("riders_per_run"),
        F.row_number().over(w).alias("position"),
    )


def ride_totals(daily_ride: DataFrame, rides: DataFrame, as_of: str) -> DataFrame:
    """Runs and riders per ride on ``as_of`` and over all time; 0 when a ride has none."""
    day = F.to_date(F.lit(as_of))
    per_ride = daily_ride.groupBy("ride_id").agg(
        F.sum(F.when(F.col("dat_date") == day, F.col("run_count")).otherwise(0)).alias("runs_today"),
        F.sum(F.when(F.col("dat_date") == day, F.col("ride_count")).otherwise(0)).alias("riders_today"),
        F.sum("run_count").alias("runs_total"),
        F.sum("ride_count").alias("riders_total"),
    )
    out = rides.select("ride_id", "ride_name").join(per_ride, "ride_id", "left")
    return out.select(
        "ride_id", "ride_name",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
          for c in ("runs_today", "riders_today", "runs_total", "riders_total")],
    )


def ride_popularity(accepted: DataFrame, rides: DataFrame, locations: DataFrame, month: str | None = None,
                    location_id: int | None = None, ride_type: str | None = None) -> DataFrame:
    """Riders per ride and month, ranked within the month with a top-five flag and share.

    Runs are summed per (month, ride) before any join, so the joins and the
    window see one row per ride and month. Optional filters: one month
    (``yyyy-MM``, applied as a time range), an area and a ride type; the share
    is then of the filtered total.
    """
    if month:
        start = F.to_timestamp_ntz(F.lit(f"{month}-01 00:00:00"))
        accepted = accepted.filter((F.col("ts") >= start) & (F.col("ts") < start + F.expr("INTERVAL 1 MONTH")))
    if location_id is not None:
        rides = rides.filter(F.col("location_id") == F.lit(location_id))
    if ride_type:
        rides = rides.filter(F.col("ride_type") == F.lit(ride_type))
    monthly = (
        accepted.groupBy(F.date_format("ts", "yyyy-MM").alias("month"), "ride_id")
        .agg(F.sum("rider_count").alias("total_riders"))
        .filter(F.col("total_riders") > 0)
    )
    placed = rides.select("ride_id", "ride_name", "ride_type", "location_id").join(
        locations.select("location_id", "location_name"), "location_id"
    )
    rows = monthly.join(placed, "ride_id")
    by_month = Window.partitionBy("month")
    ranked = Window.partitionBy("month").orderBy(F.col("total_riders").desc(), F.col("ride_id"))
    total = F.sum("total_riders").over(by_month)
    rank = F.row_number().over(ranked)
    return rows.select(
        "month", "ride_id", "ride_name", "ride_type", "location_name",
        F.col("total_riders").cast("long").alias("total_riders"),
        rank.alias("rank"),
        (rank <= 5).alias("is_top5"),
        total.cast("long").alias("month_total"),
        F.round(F.col("total_riders").cast("decimal(38,0)") * 100 / total.cast("decimal(38,0)"), 1)
        .cast("double").alias("share_pct"),
    )


def retire_closed_rides(rides: DataFrame, work_orders: DataFrame, runs: DataFrame
                        ) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Delete CLOSED rides with their work orders and dispatch rows (cascading deletes).

    Returns the three new snapshots and a report of rows removed and left per
    table; a repeated dispatch row counts each time.
    """
    from .table_changes import cascade_delete

    closed = rides.filter(F.col("ride_status") == "CLOSED").select("ride_id")
    tables = {"rides": rides, "work_orders": work_orders, "ride_runs": runs}
    snaps, removed = cascade_delete(tables, "rides", "ride_id", closed,
                                    [("work_orders", "ride_id", "cascade"), ("ride_runs", "ride_id", "cascade")])
    before = (rides.agg(F.count(F.lit(1)).alias("_n")).select(F.lit("rides").alias("table_name"), "_n")
              .unionByName(work_orders.agg(F.count(F.lit(1)).alias("_n")).select(F.lit("work_orders").alias("table_name"), "_n"))
              .unionByName(runs.agg(F.count(F.lit(1)).alias("_n")).select(F.lit("ride_runs").alias("table_name"), "_n")))
    report = removed.join(before, "table_name").select(
        "table_name", F.col("rows_removed").cast("long"), (F.col("_n") - F.col("rows_removed")).alias("rows_left"))
    return snaps["rides"], snaps["work_orders"], snaps["ride_runs"], report


RIDE_RUN_ROLLUP_SQL = """
WITH u AS (SELECT DISTINCT seq, ts, ride_id, rider_count FROM ride_runs),
ok AS (
  SELECT u.* FROM u JOIN rides r USING (ride_id)
  WHERE u.rider_count IS NOT NULL AND u.rider_count >= 0
    AND (r.capacity IS NULL OR u.rider_count <= r.capacity))
SELECT ride_id, CAST(ts AS DATE) AS dat_date, count(*) AS run_count, CAST(sum(rider_count) AS BIGINT) AS ride_count
FROM ok GROUP BY 1, 2
"""

RIDE_POPULARITY_SQL = """
WITH u AS (SELECT DISTINCT seq, ts, ride_id, rider_count FROM ride_runs),
ok AS (
  SELECT u.* FROM u JOIN rides r USING (ride_id)
  WHERE u.rider_count IS NOT NULL AND u.rider_count >= 0
    AND (r.capacity IS NULL OR u.rider_count <= r.capacity)),
m AS (SELECT strftime(ts, '%Y-%m') AS month, ride_id, CAST(sum(rider_count) AS BIGINT) AS total_riders
      FROM ok GROUP BY 1, 2 HAVING sum(rider_count) > 0),
j AS (SELECT m.*, r.ride_name, r.ride_type, l.location_name FROM m JOIN rides r USING (ride_id)
      JOIN locations l ON l.location_id = r.location_id)
SELECT month, ride_id, ride_name, ride_type, location_name, total_riders,
  CAST(row_number() OVER (PARTITION BY month ORDER BY total_riders DESC, ride_id) AS INTEGER) AS rank,
  row_number() OVER (PARTITION BY month ORDER BY total_riders DESC, ride_id) <= 5 AS is_top5,
  CAST(sum(total_riders) OVER (PARTITION BY month) AS BIGINT) AS month_total,
  CAST(round(CAST(total_riders AS DECIMAL(38,0)) * 100 / CAST(sum(total_riders) OVER (PARTITION BY month) AS DECIMAL(38,0)), 1) AS DOUBLE) AS share_pct
FROM j
"""

RIDE_TOTALS_SQL = """
WITH u AS (SELECT DISTINCT seq, ts, ride_id, rider_count FROM ride_runs),
ok AS (
  SELECT u.* FROM u JOIN rides r USING (ride_id)
  WHERE u.rider_count IS NOT NULL AND u.rider_count >= 0
    AND (r.capacity IS NULL OR u.rider_count <= r.capacity))
SELECT r.ride_id, r.ride_name,
  CAST(count(ok.seq) FILTER (WHERE CAST(ok.ts AS DATE) = DATE '2025-06-30') AS BIGINT) AS runs_today,
  CAST(coalesce(sum(ok.rider_count) FILTER (WHERE CAST(ok.ts AS DATE) = DATE '2025-06-30'), 0) AS BIGINT) AS riders_today,
  CAST(count(ok.seq) AS BIGINT) AS runs_total,
  CAST(coalesce(sum(ok.rider_count), 0) AS BIGINT) AS riders_total
FROM rides r LEFT JOIN ok USING (ride_id) GROUP BY r.ride_id, r.ride_name
"""

RIDE_DAILY_LOG_SQL = """
WITH u AS (SELECT DISTINCT seq, ts, ride_id, rider_count FROM ride_runs),
ok AS (
  SELECT u.* FROM u JOIN rides r USING (ride_id)
  WHERE u.rider_count IS NOT NULL AND u.rider_count >= 0
    AND (r.capacity IS NULL OR u.rider_count <= r.capacity)),
d AS (SELECT ride_id, CAST(ts AS DATE) AS dat_date, count(*) AS run_count, sum(rider_count) AS ride_count FROM ok GROUP BY 1, 2)
SELECT ride_id, dat_date, run_count, CAST(ride_count AS BIGINT) AS ride_count,
  CASE WHEN run_count = 0 THEN NULL ELSE ride_count / run_count END AS riders_per_run,
  CAST(row_number() OVER (PARTITION BY ride_id ORDER BY dat_date DESC) AS INTEGER) AS position
FROM d
"""

RETIRE_CLOSED_RIDES_SQL = """
WITH c AS (SELECT ride_id FROM rides WHERE ride_status = 'CLOSED')
SELECT 'rides' AS table_name, count(*) FILTER (WHERE ride_id IN (SELECT ride_id FROM c)) AS rows_removed,
  count(*) FILTER (WHERE ride_id NOT IN (SELECT ride_id FROM c)) AS rows_left FROM rides
UNION ALL
SELECT 'work_orders', count(*) FILTER (WHERE ride_id IN (SELECT ride_id FROM c)),
  count(*) FILTER (WHERE ride_id NOT IN (SELECT ride_id FROM c)) FROM work_orders
UNION ALL
SELECT 'ride_runs', count(*) FILTER (WHERE ride_id IN (SELECT ride_id FROM c)),
  count(*) FILTER (WHERE ride_id NOT IN (SELECT ride_id FROM c)) FROM ride_runs
"""


def top_rides_per_month(popularity: DataFrame, k: int) -> DataFrame:
    """The ``k`` most ridden rides of every month (a top-k report over the ranked popularity)."""
    return popularity.filter(F.col("rank") <= k)


TOP_RIDES_PER_MONTH_SQL = "SELECT * FROM (" + RIDE_POPULARITY_SQL + ") WHERE rank <= 3"
