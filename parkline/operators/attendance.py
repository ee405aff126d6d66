"""Attendance: the daily visitor table, monthly spike report and periodic spikes.

Every visits row counts as one visitor (member guests included); rows with a
NULL ``visit_date`` are ignored. Buckets without visits are absent, never
zero-filled. Visits are aggregated before any window, so windows only ever see
one row per bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.numeric import score_spikes


def visit_days(visits: DataFrame) -> DataFrame:
    """One pass over the visits: per calendar day, visitors and net admission revenue.

    Revenue sums ``ticket_price - discount_amount`` over rows where both are set.
    """
    net = F.col("ticket_price") - F.col("discount_amount")
    return (visits.filter(F.col("visit_date").isNotNull())
            .groupBy(F.to_date("visit_date").alias("date_rec"))
            .agg(F.count(F.lit(1)).alias("visitor_count"), F.sum(net).alias("revenue")))


def daily_visitor_rollup(visits: DataFrame, runs: DataFrame, by_day: DataFrame | None = None) -> DataFrame:
    """Visitors per calendar day; days with ride runs but no visits appear with 0.

    Both sides are reduced to one row per day (partial aggregation on each) and
    merged with a union and a tiny final aggregate instead of a join. ``by_day``
    (from ``visit_days``) lets a caller share one pass over the visits.
    """
    by_visits = (by_day if by_day is not None else visit_days(visits)).select("date_rec", "visitor_count")
    by_runs = runs.select(F.to_date("ts").alias("date_rec")).filter(F.col("date_rec").isNotNull()).distinct() \
        .select("date_rec", F.lit(0).cast("long").alias("visitor_count"))
    return by_visits.unionByName(by_runs).groupBy("date_rec").agg(
        F.sum("visitor_count").cast("long").alias("visitor_count")
    )


def monthly_visits(visits: DataFrame) -> DataFrame:
    return (
        visits.filter(F.col("visit_date").isNotNull())
        .groupBy(F.year("visit_date").alias("year"), F.date_format("visit_date", "yyyy-MM").alias("bucket"))
        .agg(F.count(F.lit(1)).alias("visitors"))
    )


def attendance_report(visits: DataFrame) -> DataFrame:
    """Visits per month, each month scored against the other months of its year."""
    scored = score_spikes(monthly_visits(visits), "visitors", ["year"])
    return scored.select(F.col("year").cast("int"), "bucket", F.col("visitors").cast("long"), "z_score", "is_spike")


def attendance_summary(visits: DataFrame) -> DataFrame:
    """Per year: total visitors, non-empty months and the rounded mean per month."""
    m = monthly_visits(visits)
    return m.groupBy("year").agg(
        F.sum("visitors").cast("long").alias("total_visitors"),
        F.count(F.lit(1)).cast("int").alias("buckets"),
    ).select(
        F.col("year").cast("int"), "total_visitors", "buckets",
        F.round(F.col("total_visitors").cast("decimal(38,6)") / F.col("buckets"), 0).cast("long").alias("mean_per_bucket"),
    )


def periodic_spikes(daily: DataFrame) -> DataFrame:
    """The spike rule on mean daily visitors per week (Monday start) and per month."""
    week = daily.select(F.lit("week").alias("grain"), F.date_trunc("week", "date_rec").cast("date").alias("bucket_start"),
                        "visitor_count")
    month = daily.select(F.lit("month").alias("grain"), F.trunc("date_rec", "month").alias("bucket_start"),
                         "visitor_count")
    buckets = (
        week.unionByName(month)
        .groupBy("grain", "bucket_start")
        .agg(F.avg(F.col("visitor_count").cast("double")).alias("mean_daily_visitors"))
        .withColumn("year", F.year("bucket_start").cast("int"))
    )
    scored = score_spikes(buckets, "mean_daily_visitors", ["grain", "year"])
    return scored.select("grain", "bucket_start", "year", "mean_daily_visitors", "z_score", "is_spike")


def hourly_attendance(visits: DataFrame) -> DataFrame:
    """Visitors per hour, labelled ``yyyy-MM-dd HH:00``."""
    return (
        visits.filter(F.col("visit_date").isNotNull())
        .groupBy(F.date_format("visit_date", "yyyy-MM-dd HH:00").alias("hour"))
        .agg(F.count(F.lit(1)).alias("visitors"))
    )


DAILY_VISITOR_ROLLUP_SQL = """
WITH v AS (SELECT CAST(visit_date AS DATE) AS d, count(*) AS n FROM visits WHERE visit_date IS NOT NULL GROUP BY 1),
r AS (SELECT DISTINCT CAST(ts AS DATE) AS d FROM ride_runs WHERE ts IS NOT NULL)
SELECT coalesce(v.d, r.d) AS date_rec, CAST(coalesce(v.n, 0) AS BIGINT) AS visitor_count
FROM v FULL OUTER JOIN r ON v.d = r.d
"""

ATTENDANCE_REPORT_SQL = """
WITH b AS (
  SELECT CAST(year(visit_date) AS INTEGER) AS year, strftime(visit_date, '%Y-%m') AS bucket, count(*) AS visitors
  FROM visits WHERE visit_date IS NOT NULL GROUP BY 1, 2),
s AS (SELECT *, avg(visitors) OVER (PARTITION BY year) AS mu, stddev_pop(visitors) OVER (PARTITION BY year) AS sd,
        count(*) OVER (PARTITION BY year) AS n FROM b),
z AS (SELECT *, CASE WHEN sd > 0 THEN (visitors - mu) / sd ELSE 0.0 END AS z FROM s)
SELECT year, bucket, CAST(visitors AS BIGINT) AS visitors, round(z, 1) AS z_score, (z >= 1.25 AND n > 3) AS is_spike FROM z
"""

ATTENDANCE_SUMMARY_SQL = """
WITH b AS (SELECT year(visit_date) AS year, strftime(visit_date, '%Y-%m') AS bucket, count(*) AS visitors
           FROM visits WHERE visit_date IS NOT NULL GROUP BY 1, 2)
SELECT CAST(year AS INTEGER) AS year, CAST(sum(visitors) AS BIGINT) AS total_visitors, CAST(count(*) AS INTEGER) AS buckets,
  CAST(round(CAST(sum(visitors) AS DECIMAL(38,6)) / count(*), 0) AS BIGINT) AS mean_per_bucket
FROM b GROUP BY year
"""

PERIODIC_SPIKES_SQL = """
WITH v AS (SELECT CAST(visit_date AS DATE) AS d, count(*) AS n FROM visits WHERE visit_date IS NOT NULL GROUP BY 1),
r AS (SELECT DISTINCT CAST(ts AS DATE) AS d FROM ride_runs WHERE ts IS NOT NULL),
daily AS (SELECT coalesce(v.d, r.d) AS date_rec, coalesce(v.n, 0) AS visitor_count FROM v FULL OUTER JOIN r ON v.d = r.d),
g AS (
  SELECT 'week' AS grain, CAST(date_trunc('week', date_rec) AS DATE) AS bucket_start, avg(visitor_count) AS m FROM daily GROUP BY 1, 2
  UNION ALL
  SELECT 'month', CAST(date_trunc('month', date_rec) AS DATE), avg(visitor_count) FROM daily GROUP BY 1, 2),
s AS (SELECT *, CAST(year(bucket_start) AS INTEGER) AS year FROM g),
t AS (SELECT *, avg(m) OVER w AS mu, stddev_pop(m) OVER w AS sd, count(*) OVER w AS k FROM s
      WINDOW w AS (PARTITION BY grain, year)),
z AS (SELECT *, CASE WHEN sd > 0 THEN (m - mu) / sd ELSE 0.0 END AS z FROM t)
SELECT grain, bucket_start, year, m AS mean_daily_visitors, round(z, 1) AS z_score, (z >= 1.25 AND k > 3) AS is_spike FROM z
"""

HOURLY_ATTENDANCE_SQL = """
SELECT strftime(visit_date, '%Y-%m-%d %H:00') AS hour, count(*) AS visitors FROM visits WHERE visit_date IS NOT NULL GROUP BY 1
"""


def report_period(date: str, grouping: str) -> tuple[str, str, str]:
    """The period containing ``date`` and its bucket format.

    ``grouping`` names the span: 'day' gives hourly buckets of that day, 'week'
    (Monday to Sunday) and 'month' give daily buckets, 'year' gives monthly
    buckets. Returns (first day, last day, bucket format).
    """
    import datetime as dt

    d = dt.date.fromisoformat(date)
    if grouping == "day":
        return d.isoformat(), d.isoformat(), "yyyy-MM-dd HH:00"
    if grouping == "week":
        monday = d - dt.timedelta(days=d.weekday())
        return monday.isoformat(), (monday + dt.timedelta(days=6)).isoformat(), "yyyy-MM-dd"
    if grouping == "month":
        nxt = (d.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
        return d.replace(day=1).isoformat(), (nxt - dt.timedelta(days=1)).isoformat(), "yyyy-MM-dd"
    if grouping == "year":
        return d.replace(month=1, day=1).isoformat(), d.replace(month=12, day=31).isoformat(), "yyyy-MM"
    raise ValueError(f"unknown grouping {grouping!r}: use day, week, month or year")


def visits_in_period(visits: DataFrame, first_day: str, last_day: str, members: DataFrame | None = None,
                     employees: DataFrame | None = None, tier=None, location: int | None = None,
                     ticket: int | None = None) -> DataFrame:
    """Visits of the days ``first_day``..``last_day``, chosen as in ``chosen_visits``.

    The day range is a half-open timestamp range on the stored column, so it is
    pushed to the Parquet scan.
    """
    start = F.to_timestamp_ntz(F.lit(first_day + " 00:00:00"))
    end = F.to_timestamp_ntz(F.lit(last_day + " 00:00:00")) + F.expr("INTERVAL 1 DAY")
    v = visits.filter((F.col("visit_date") >= start) & (F.col("visit_date") < end))
    return chosen_visits(v, members, employees, tier, location, ticket)


def chosen_visits(v: DataFrame, members: DataFrame | None = None, employees: DataFrame | None = None, tier=None,
                  location: int | None = None, ticket: int | None = None) -> DataFrame:
    """Visits with optional tier, location and ticket filters.

    ``tier`` is a tier id or 'non-member'; it uses the member's current tier.
    ``location`` is that of the employee who logged the visit. Joins are added
    only for the filters that need them.
    """
    if ticket is not None:
        v = v.filter(F.col("ticket_type_id") == F.lit(ticket))
    if tier == "non-member":
        v = v.filter(F.col("membership_id").isNull())
    elif tier is not None:
        tiers = members.filter(F.col("type_id") == F.lit(tier)).select("membership_id")
        v = v.join(tiers, "membership_id", "left_semi")
    if location is not None:
        staff = employees.filter(F.col("location_id") == F.lit(location)).select(
            F.col("employee_id").alias("logged_by_employee_id"))
        v = v.join(staff, "logged_by_employee_id", "left_semi")
    return v


def attendance_counts(visits: DataFrame, date: str, grouping: str, members: DataFrame | None = None,
                      employees: DataFrame | None = None, tier=None, location: int | None = None,
                      ticket: int | None = None) -> DataFrame:
    """Visits per bucket of the period containing ``date``, scored for spikes within the period."""
    first, last, fmt = report_period(date, grouping)
    v = visits_in_period(visits, first, last, members, employees, tier, location, ticket)
    counts = v.groupBy(F.date_format("visit_date", fmt).alias("bucket")).agg(F.count(F.lit(1)).alias("visitors"))
    scored = score_spikes(counts.withColumn("_period", F.lit(first)), "visitors", ["_period"])
    return scored.select("bucket", F.col("visitors").cast("long"), "z_score", "is_spike")


ATTENDANCE_COUNTS_SQL = """
WITH b AS (SELECT strftime(visit_date, '%Y-%m-%d') AS bucket, count(*) AS visitors FROM visits
           WHERE visit_date >= TIMESTAMP '2025-06-01 00:00:00' AND visit_date < TIMESTAMP '2025-07-01 00:00:00' GROUP BY 1),
s AS (SELECT *, avg(visitors) OVER () AS mu, stddev_pop(visitors) OVER () AS sd, count(*) OVER () AS n FROM b),
z AS (SELECT *, CASE WHEN sd > 0 THEN (visitors - mu) / sd ELSE 0.0 END AS z FROM s)
SELECT bucket, CAST(visitors AS BIGINT) AS visitors, round(z, 1) AS z_score, (z >= 1.25 AND n > 3) AS is_spike FROM z
"""
