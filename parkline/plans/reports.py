"""Report jobs: read the stored tables under ``source``, run the operators, write results.

Every job takes ``(spark, source)`` where ``source`` is the folder holding the
venue tables, and returns its result as a DataFrame. Jobs whose output is a
maintained table write it under the session's output folder first and return
the written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import attendance, closures, promotions, rides
from ..session import apply_defaults
from ..sources.sinks import replace_partitions, write_and_read, write_table
from ..sources.tables import Tables

AS_OF = "2025-06-30"
SPAN = ("2023-01-01", "2025-12-31")


def _tables(spark: SparkSession, source: str) -> Tables:
    apply_defaults(spark)
    return Tables(spark, source)


def _daily(t: Tables) -> DataFrame:
    return attendance.daily_visitor_rollup(t.visits, t.ride_runs)


def _daily_ride(t: Tables) -> DataFrame:
    return rides.daily_ride_counts(rides.accepted_runs(t.ride_runs, t.rides))


def _totals(t: Tables) -> DataFrame:
    return closures.day_totals(_daily(t), rides.daily_riders(_daily_ride(t)))


def attendance_report(spark: SparkSession, source: str) -> DataFrame:
    """Monthly visits per year with spike scores; written as the attendance report table."""
    t = _tables(spark, source)
    return write_and_read(attendance.attendance_report(t.visits), "attendance_report")


def attendance_summary(spark: SparkSession, source: str) -> DataFrame:
    return attendance.attendance_summary(_tables(spark, source).visits)


def daily_visitor_rollup(spark: SparkSession, source: str, reload_years: list[int] | None = None) -> DataFrame:
    """Write the daily statistics table, partitioned by year.

    With ``reload_years`` only those years are recomputed and replaced (days
    that no longer have rows disappear); other years stay as stored.
    """
    from pyspark.sql import functions as F

    t = _tables(spark, source)
    daily = _daily(t).withColumn("year", F.year("date_rec"))
    if reload_years:
        path = replace_partitions(daily, "daily_stats", "year", sorted(set(reload_years)))
    else:
        path = write_table(daily, "daily_stats", partition_by=["year"])
    return spark.read.parquet(path).select("date_rec", "visitor_count")


def periodic_spikes(spark: SparkSession, source: str) -> DataFrame:
    return attendance.periodic_spikes(_daily(_tables(spark, source)))


def ride_run_rollup(spark: SparkSession, source: str, load: str | None = None) -> DataFrame:
    """Clean a dispatch log, write its rejects and add its counts into the daily ride table.

    Counts are stored per load (by default named after the source), and the daily table sums all loads. Running a
    load again replaces its own counts, so nothing is added twice. Returns the counts of this load.
    """
    from hashlib import sha1

    load = load or sha1(source.rstrip("/").encode()).hexdigest()
    t = _tables(spark, source)
    classified = rides.classify_runs(t.ride_runs, t.rides).persist()
    try:
        rejects = classified.filter("reason IS NOT NULL").select("seq", "ride_id", "ts", "rider_count", "reason")
        write_table(rejects, "ride_run_rejects")
        increments = rides.daily_ride_counts(classified.filter("reason IS NULL").drop("reason"))
        path = replace_partitions(increments.withColumn("load", F.lit(f"load-{load}")), "daily_ride_loads", "load", [f"load-{load}"])
    finally:
        classified.unpersist()
    loads = spark.read.parquet(path)
    write_table(loads.groupBy("ride_id", "dat_date").agg(
        F.sum("run_count").alias("run_count"), F.sum("ride_count").alias("ride_count")), "daily_ride")
    return loads.filter(F.col("load") == f"load-{load}").select(*increments.columns)


def ride_popularity_report(spark: SparkSession, source: str) -> DataFrame:
    t = _tables(spark, source)
    return rides.ride_popularity(rides.accepted_runs(t.ride_runs, t.rides), t.rides, t.locations)


def ride_totals(spark: SparkSession, source: str) -> DataFrame:
    t = _tables(spark, source)
    return rides.ride_totals(_daily_ride(t), t.rides, AS_OF)


def ride_daily_log(spark: SparkSession, source: str) -> DataFrame:
    return rides.ride_daily_log(_daily_ride(_tables(spark, source)))


def retire_closed_rides(spark: SparkSession, source: str) -> DataFrame:
    """Delete CLOSED rides with their work orders and runs; write the new snapshots."""
    t = _tables(spark, source)
    keep_rides, keep_orders, keep_runs, report = rides.retire_closed_rides(t.rides, t.work_orders, t.ride_runs)
    write_table(keep_rides, "rides_snapshot")
    write_table(keep_orders, "work_orders_snapshot")
    write_table(keep_runs, "ride_runs_snapshot")
    return report


def closure_impact_report(spark: SparkSession, source: str) -> DataFrame:
    t = _tables(spark, source)
    return closures.closure_impact_report(_totals(t), t.weather_events)


def closure_impact_totals(spark: SparkSession, source: str) -> DataFrame:
    t = _tables(spark, source)
    return closures.closure_impact_totals(closures.closure_impact_report(_totals(t), t.weather_events, exact=True))


def closure_loss_by_type(spark: SparkSession, source: str) -> DataFrame:
    return closures.closure_loss_by_type(closure_impact_report(spark, source))


def demand_factors(spark: SparkSession, source: str) -> DataFrame:
    t = _tables(spark, source)
    return closures.demand_factors(_daily(t), t.weather_events)


def daily_scorecard(spark: SparkSession, source: str) -> DataFrame:
    t = _tables(spark, source)
    return closures.daily_scorecard(attendance.visit_days(t.visits), t.ride_runs, rides.daily_riders(_daily_ride(t)),
                                    t.weather_events, t.promotions)


def best_promotion(spark: SparkSession, source: str) -> DataFrame:
    return promotions.best_promotion(_tables(spark, source).promotions, *SPAN)


def promotion_calendar(spark: SparkSession, source: str) -> DataFrame:
    return promotions.promotion_calendar(_tables(spark, source).promotions, AS_OF)


def promotion_summary(spark: SparkSession, source: str) -> DataFrame:
    return promotions.promotion_summary(_tables(spark, source).promotions, AS_OF)


def upcoming_promotions(spark: SparkSession, source: str) -> DataFrame:
    return promotions.upcoming_promotions(_tables(spark, source).promotions, AS_OF, 3)


def hourly_attendance(spark: SparkSession, source: str) -> DataFrame:
    """Visitors per hour over the whole table (the batch twin of the live hourly stream)."""
    return attendance.hourly_attendance(_tables(spark, source).visits)


def attendance_counts(spark: SparkSession, source: str, date: str = AS_OF, grouping: str = "month",
                      tier=None, location: int | None = None, ticket: int | None = None) -> DataFrame:
    """Visits per bucket of one period (default: the days of the as-of month), with spike scores."""
    t = _tables(spark, source)
    return attendance.attendance_counts(t.visits, date, grouping, t.members, t.employees, tier, location, ticket)


def top_rides_per_month(spark: SparkSession, source: str, k: int = 3) -> DataFrame:
    t = _tables(spark, source)
    popularity = rides.ride_popularity(rides.accepted_runs(t.ride_runs, t.rides), t.rides, t.locations)
    return rides.top_rides_per_month(popularity, k)


def ride_weather_factors(spark: SparkSession, source: str) -> DataFrame:
    """Weather multiplier of every ride-day in the daily ride table."""
    t = _tables(spark, source)
    return closures.ride_weather_factors(_daily_ride(t), t.rides, t.weather_events)


def promotion_results(spark: SparkSession, source: str) -> DataFrame:
    """Paid tickets, discount and revenue of every promotion's own days."""
    t = _tables(spark, source)
    return promotions.promotion_results(t.promotions, t.visits)
