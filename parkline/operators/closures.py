"""Weather closures against a typical day, demand factors and the daily scorecard.

All inputs here are day-grained tables (the daily visitor table, riders per day,
weather and promotion days), so the joins are between small, already
aggregated relations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.filters import matching
from ..functions.numeric import js_round
from .promotions import best_discount_by_day


def day_totals(daily: DataFrame, riders_per_day: DataFrame) -> DataFrame:
    """The daily visitor table (and any extra columns it carries) with riders and runs, 0 without runs."""
    return daily.join(riders_per_day.withColumnRenamed("dat_date", "date_rec"), "date_rec", "left").select(
        *daily.columns,
        F.coalesce("riders", F.lit(0)).cast("long").alias("riders"),
        F.coalesce("runs", F.lit(0)).cast("long").alias("runs"),
    )


def weekday_baseline(totals: DataFrame, weather: DataFrame) -> DataFrame:
    """Mean visitors and riders per (year, month, weekday) over days with no closure."""
    closure_days = weather.filter(F.col("park_closure")).select(F.to_date("event_date").alias("date_rec")).distinct()
    open_days = totals.join(closure_days, "date_rec", "left_anti")
    return open_days.groupBy(
        F.year("date_rec").alias("_y"), F.month("date_rec").alias("_m"), F.dayofweek("date_rec").alias("_w")
    ).agg(
        F.avg(F.col("visitor_count").cast("double")).alias("baseline_visitors"),
        F.avg(F.col("riders").cast("double")).alias("baseline_riders"),
        F.sum("visitor_count").alias("_sum_visitors"), F.sum("riders").alias("_sum_riders"),
        F.count(F.lit(1)).alias("_days"),
    )


# A (year, month, weekday) baseline averages at most 5 days, so 60 times any
# baseline, and any impact, is a whole number: yearly sums are then exact.
EXACT_SCALE = 60


def _times_scale(actual, total, days):
    """``EXACT_SCALE * (actual - total / days)`` as an exact integer (``total / days`` is 0 without days)."""
    scaled = (total * EXACT_SCALE).cast("decimal(38,0)")
    return (actual * EXACT_SCALE - F.when(days > 0, scaled / days).otherwise(0).cast("long")).cast("long")


def closure_impact_report(totals: DataFrame, weather: DataFrame, exact: bool = False, year: int | None = None,
                          weather_type: str | None = None) -> DataFrame:
    """Per park-closure event: its day's actuals against the weekday baseline, signed.

    ``year`` and ``weather_type`` choose events; the baseline leaves out the days of all closures.

    With ``exact``, two more columns carry 60 times each impact as an exact
    integer, for totals that are rounded once.
    """
    events = weather.filter(F.col("park_closure")).select(
        "weather_id", "event_date", "weather_type", F.to_date("event_date").alias("date_rec")
    )
    events = matching(events, weather_type=weather_type)
    if year is not None:
        events = events.filter(F.year("date_rec") == year)
    base = weekday_baseline(totals, weather)
    joined = (
        events.join(totals, "date_rec", "left")
        .withColumn("_y", F.year("date_rec")).withColumn("_m", F.month("date_rec")).withColumn("_w", F.dayofweek("date_rec"))
        .join(base, ["_y", "_m", "_w"], "left")
    )
    av = F.coalesce("visitor_count", F.lit(0)).cast("long")
    ar = F.coalesce("riders", F.lit(0)).cast("long")
    bv = F.coalesce("baseline_visitors", F.lit(0.0))
    br = F.coalesce("baseline_riders", F.lit(0.0))
    cols = [
        "weather_id", "event_date", "weather_type",
        av.alias("actual_visitors"), ar.alias("actual_riders"),
        bv.alias("baseline_visitors"), br.alias("baseline_riders"),
        (av - bv).alias("visitor_impact"), (ar - br).alias("rider_impact"),
    ]
    if exact:
        days = F.coalesce("_days", F.lit(0))
        cols += [_times_scale(av, F.col("_sum_visitors"), days).alias("_visitor_impact_x60"),
                 _times_scale(ar, F.col("_sum_riders"), days).alias("_rider_impact_x60")]
    return joined.select(*cols)


def _half_up_from_scaled(total_x60):
    """``floor(x + 0.5)`` of ``x = total_x60 / 60`` in exact integer arithmetic."""
    shifted = total_x60 + F.lit(EXACT_SCALE // 2)
    return ((shifted - F.pmod(shifted, F.lit(EXACT_SCALE))) / EXACT_SCALE).cast("long")


def closure_impact_totals(report: DataFrame) -> DataFrame:
    """Per year: summed signed impacts, rounded once as ``floor(x + 0.5)``.

    ``report`` comes from ``closure_impact_report(..., exact=True)``: the sums
    are taken over exact integers, so a total of exactly -2.5 gives -2 whatever
    order the rows are added in.
    """
    return report.groupBy(F.year("event_date").cast("int").alias("year")).agg(
        F.count(F.lit(1)).alias("events"),
        _half_up_from_scaled(F.sum("_visitor_impact_x60")).alias("visitor_impact"),
        _half_up_from_scaled(F.sum("_rider_impact_x60")).alias("rider_impact"),
    )


def closure_loss_by_type(report: DataFrame) -> DataFrame:
    """Visitors lost per year and weather type: only shortfalls count."""
    loss = F.greatest(F.lit(0), js_round(F.col("baseline_visitors") - F.col("actual_visitors")))
    return report.groupBy(F.year("event_date").cast("int").alias("year"), "weather_type").agg(
        F.count(F.lit(1)).alias("events"), F.sum(loss).cast("long").alias("lost_visitors")
    )


def demand_factors(daily: DataFrame, weather: DataFrame, base: int = 50) -> DataFrame:
    """Weekday, season, holiday and weather multipliers and expected visitors per day.

    Factors are exact decimals so that the product is floored without binary
    rounding error; several events on one day take the lowest weather factor.
    """
    dec = "decimal(4,2)"
    dow = F.dayofweek("date_rec")  # Sunday = 1
    weekday = F.when(dow == 7, 2.5).when(dow == 1, 2.0).when(dow == 6, 1.5).otherwise(1.0)
    m = F.month("date_rec")
    month = (
        F.when(m.isin(6, 7, 8), 1.8).when(m == 12, 1.5).when(m.isin(3, 4, 10), 1.2).otherwise(0.9)
    )
    # Fixed-date holidays (month-day).
    holidays = ["01-01", "05-25", "07-04", "09-01", "10-31", "11-28", "12-24", "12-25", "12-31"]
    holiday = F.when(F.date_format("date_rec", "MM-dd").isin(*holidays), 3.0).otherwise(1.0)

    wm = F.month("event_date")
    wt = F.col("weather_type")
    w_factor = (
        F.when(wm.isin(6, 7, 8) & (wt == "Thunderstorm"), 0.2)
        .when(wm.isin(6, 7, 8) & (wt == "Rain"), 0.6)
        .when(wm.isin(6, 7, 8) & (wt == "Heatwave"), 0.8)
        .when(wm.isin(3, 4, 5, 9, 10) & (wt == "Thunderstorm"), 0.3)
        .when(wm.isin(3, 4, 5, 9, 10) & (wt == "Rain"), 0.7)
        .otherwise(1.0)
    )
    weather_days = weather.groupBy(F.to_date("event_date").alias("date_rec")).agg(
        F.min(w_factor.cast(dec)).alias("_wf")
    )
    out = daily.join(weather_days, "date_rec", "left").select(
        "date_rec", "visitor_count",
        weekday.cast(dec).alias("_a"), month.cast(dec).alias("_b"), holiday.cast(dec).alias("_c"),
        F.coalesce("_wf", F.lit(1.0).cast(dec)).alias("_d"),
    )
    product = F.lit(base).cast("decimal(10,0)") * F.col("_a") * F.col("_b") * F.col("_c") * F.col("_d")
    return out.select(
        "date_rec", "visitor_count",
        F.col("_a").cast("double").alias("weekday_factor"), F.col("_b").cast("double").alias("month_factor"),
        F.col("_c").cast("double").alias("holiday_factor"), F.col("_d").cast("double").alias("weather_factor"),
        F.floor(product).cast("long").alias("expected_visitors"),
    )


def daily_scorecard(by_day: DataFrame, runs: DataFrame, riders_per_day: DataFrame, weather: DataFrame,
                    promotions: DataFrame) -> DataFrame:
    """One row per park day: visitors, runs, riders, net revenue, weather and best discount.

    ``by_day`` is the per-day visit aggregate (``attendance.visit_days``); days
    are those of the daily visitor table (visit days plus days with ride runs).
    Visitors and revenue come from the same single pass over the visits.
    """
    run_days = runs.select(F.to_date("ts").alias("date_rec")).filter(F.col("date_rec").isNotNull()).distinct()
    days = by_day.join(run_days, "date_rec", "full_outer").select(
        "date_rec", F.coalesce("visitor_count", F.lit(0)).cast("long").alias("visitor_count"),
        F.col("revenue").alias("_rev"))
    totals = day_totals(days, riders_per_day)
    wx = weather.groupBy(F.to_date("event_date").alias("date_rec")).agg(
        F.array_sort(F.collect_set("weather_type")).alias("_types"),
        F.max(F.col("park_closure").cast("int")).alias("_closure"),
    )
    best = best_discount_by_day(promotions).select(F.col("day").alias("date_rec"), F.col("discount_percent").alias("_p"))
    return (
        totals.join(wx, "date_rec", "left").join(best, "date_rec", "left")
        .select(
            "date_rec", "visitor_count", "runs", "riders",
            F.coalesce("_rev", F.lit(0)).cast("decimal(20,2)").alias("net_revenue"),
            F.coalesce("_types", F.array().cast("array<string>")).alias("weather_types"),
            F.coalesce(F.col("_closure") == 1, F.lit(False)).alias("closure"),
            F.coalesce("_p", F.lit(0)).cast("decimal(10,2)").alias("best_discount"),
        )
        .withColumnRenamed("visitor_count", "visitors")
    )


_DAILY_CTE = """
v AS (SELECT CAST(visit_date AS DATE) AS d, count(*) AS n FROM visits WHERE visit_date IS NOT NULL GROUP BY 1),
rd AS (SELECT DISTINCT CAST(ts AS DATE) AS d FROM ride_runs WHERE ts IS NOT NULL),
daily AS (SELECT coalesce(v.d, rd.d) AS date_rec, coalesce(v.n, 0) AS visitor_count FROM v FULL OUTER JOIN rd ON v.d = rd.d),
u AS (SELECT DISTINCT seq, ts, ride_id, rider_count FROM ride_runs),
ok AS (SELECT u.* FROM u JOIN rides r USING (ride_id)
       WHERE u.rider_count IS NOT NULL AND u.rider_count >= 0 AND (r.capacity IS NULL OR u.rider_count <= r.capacity)),
rday AS (SELECT CAST(ts AS DATE) AS date_rec, sum(rider_count) AS riders, count(*) AS runs FROM ok GROUP BY 1),
tot AS (SELECT daily.date_rec, daily.visitor_count, coalesce(rday.riders, 0) AS riders, coalesce(rday.runs, 0) AS runs
        FROM daily LEFT JOIN rday USING (date_rec))
"""

CLOSURE_IMPACT_REPORT_SQL = "WITH " + _DAILY_CTE + """,
cd AS (SELECT DISTINCT CAST(event_date AS DATE) AS d FROM weather_events WHERE park_closure),
base AS (SELECT year(date_rec) AS y, month(date_rec) AS m, dayofweek(date_rec) AS w,
           avg(visitor_count) AS bv, avg(riders) AS br FROM tot WHERE date_rec NOT IN (SELECT d FROM cd) GROUP BY 1, 2, 3),
ev AS (SELECT weather_id, event_date, weather_type, CAST(event_date AS DATE) AS d FROM weather_events WHERE park_closure)
SELECT ev.weather_id, ev.event_date, ev.weather_type,
  CAST(coalesce(tot.visitor_count, 0) AS BIGINT) AS actual_visitors, CAST(coalesce(tot.riders, 0) AS BIGINT) AS actual_riders,
  CAST(coalesce(base.bv, 0) AS DOUBLE) AS baseline_visitors, CAST(coalesce(base.br, 0) AS DOUBLE) AS baseline_riders,
  coalesce(tot.visitor_count, 0) - CAST(coalesce(base.bv, 0) AS DOUBLE) AS visitor_impact,
  coalesce(tot.riders, 0) - CAST(coalesce(base.br, 0) AS DOUBLE) AS rider_impact
FROM ev LEFT JOIN tot ON tot.date_rec = ev.d
LEFT JOIN base ON base.y = year(ev.d) AND base.m = month(ev.d) AND base.w = dayofweek(ev.d)
"""

CLOSURE_IMPACT_TOTALS_SQL = "WITH " + _DAILY_CTE + """,
cd AS (SELECT DISTINCT CAST(event_date AS DATE) AS d FROM weather_events WHERE park_closure),
base AS (SELECT year(date_rec) AS y, month(date_rec) AS m, dayofweek(date_rec) AS w,
           sum(visitor_count) AS sv, sum(riders) AS sr, count(*) AS n FROM tot WHERE date_rec NOT IN (SELECT d FROM cd) GROUP BY 1, 2, 3),
ev AS (SELECT weather_id, event_date, CAST(event_date AS DATE) AS d FROM weather_events WHERE park_closure),
x AS (SELECT year(ev.event_date) AS year,
  coalesce(tot.visitor_count, 0) * 60 - coalesce(base.sv * 60 // base.n, 0) AS v60,
  coalesce(tot.riders, 0) * 60 - coalesce(base.sr * 60 // base.n, 0) AS r60
  FROM ev LEFT JOIN tot ON tot.date_rec = ev.d
  LEFT JOIN base ON base.y = year(ev.d) AND base.m = month(ev.d) AND base.w = dayofweek(ev.d))
SELECT CAST(year AS INTEGER) AS year, count(*) AS events,
  CAST(floor((sum(v60) + 30) / 60) AS BIGINT) AS visitor_impact, CAST(floor((sum(r60) + 30) / 60) AS BIGINT) AS rider_impact
FROM x GROUP BY 1
"""

CLOSURE_LOSS_BY_TYPE_SQL = """
SELECT CAST(year(event_date) AS INTEGER) AS year, weather_type, count(*) AS events,
  CAST(sum(greatest(0, floor(baseline_visitors - actual_visitors + 0.5))) AS BIGINT) AS lost_visitors
FROM (""" + CLOSURE_IMPACT_REPORT_SQL + """) GROUP BY 1, 2
"""

DEMAND_FACTORS_SQL = "WITH " + _DAILY_CTE + """,
wf AS (SELECT CAST(event_date AS DATE) AS d, min(CASE
    WHEN month(event_date) IN (6,7,8) AND weather_type = 'Thunderstorm' THEN 0.2
    WHEN month(event_date) IN (6,7,8) AND weather_type = 'Rain' THEN 0.6
    WHEN month(event_date) IN (6,7,8) AND weather_type = 'Heatwave' THEN 0.8
    WHEN month(event_date) IN (3,4,5,9,10) AND weather_type = 'Thunderstorm' THEN 0.3
    WHEN month(event_date) IN (3,4,5,9,10) AND weather_type = 'Rain' THEN 0.7
    ELSE 1.0 END) AS f FROM weather_events GROUP BY 1),
x AS (SELECT date_rec, visitor_count,
  CASE dayofweek(date_rec) WHEN 6 THEN 2.5 WHEN 0 THEN 2.0 WHEN 5 THEN 1.5 ELSE 1.0 END AS a,
  CASE WHEN month(date_rec) IN (6,7,8) THEN 1.8 WHEN month(date_rec) = 12 THEN 1.5
       WHEN month(date_rec) IN (3,4,10) THEN 1.2 ELSE 0.9 END AS b,
  CASE WHEN strftime(date_rec, '%m-%d') IN ('01-01','05-25','07-04','09-01','10-31','11-28','12-24','12-25','12-31') THEN 3.0 ELSE 1.0 END AS c,
  coalesce(wf.f, 1.0) AS e
  FROM daily LEFT JOIN wf ON wf.d = daily.date_rec)
SELECT date_rec, CAST(visitor_count AS BIGINT) AS visitor_count, CAST(a AS DOUBLE) AS weekday_factor, CAST(b AS DOUBLE) AS month_factor,
  CAST(c AS DOUBLE) AS holiday_factor, CAST(e AS DOUBLE) AS weather_factor,
  CAST(floor(CAST(50 AS DECIMAL(18,0)) * CAST(a AS DECIMAL(4,2)) * CAST(b AS DECIMAL(4,2)) * CAST(c AS DECIMAL(4,2)) * CAST(e AS DECIMAL(4,2))) AS BIGINT) AS expected_visitors
FROM x
"""

DAILY_SCORECARD_SQL = "WITH " + _DAILY_CTE + """,
rev AS (SELECT CAST(visit_date AS DATE) AS d, sum(ticket_price - discount_amount) AS r FROM visits
        WHERE visit_date IS NOT NULL AND ticket_price IS NOT NULL AND discount_amount IS NOT NULL GROUP BY 1),
wx AS (SELECT CAST(event_date AS DATE) AS d, list_sort(list_distinct(list(weather_type))) AS t, bool_or(park_closure) AS c
       FROM weather_events GROUP BY 1),
bp AS (SELECT tot.date_rec AS d, max(p.discount_percent) AS p FROM tot JOIN promotions p
       ON p.start_date <= tot.date_rec AND tot.date_rec <= p.end_date GROUP BY 1)
SELECT tot.date_rec, CAST(tot.visitor_count AS BIGINT) AS visitors, CAST(tot.runs AS BIGINT) AS runs, CAST(tot.riders AS BIGINT) AS riders,
  CAST(coalesce(rev.r, 0) AS DECIMAL(20,2)) AS net_revenue, coalesce(wx.t, []::VARCHAR[]) AS weather_types,
  coalesce(wx.c, false) AS closure, CAST(coalesce(bp.p, 0) AS DECIMAL(10,2)) AS best_discount
FROM tot LEFT JOIN rev ON rev.d = tot.date_rec LEFT JOIN wx ON wx.d = tot.date_rec LEFT JOIN bp ON bp.d = tot.date_rec
"""


def ride_weather_factors(daily_ride: DataFrame, rides: DataFrame, weather: DataFrame) -> DataFrame:
    """Weather multiplier of each ride-day: 0 on a closure day; rain halves coasters and water rides;
    a heatwave lifts water rides by half; otherwise 1. Rain wins over a heatwave on the same day."""
    days = weather.groupBy(F.to_date("event_date").alias("dat_date")).agg(
        F.max(F.col("park_closure").cast("int")).alias("_closure"),
        F.max((F.col("weather_type") == "Rain").cast("int")).alias("_rain"),
        F.max((F.col("weather_type") == "Heatwave").cast("int")).alias("_heat"))
    rows = daily_ride.join(rides.select("ride_id", "ride_type"), "ride_id", "left").join(days, "dat_date", "left")
    t = F.col("ride_type")
    factor = (F.when(F.col("_closure") == 1, 0.0)
              .when((F.col("_rain") == 1) & t.isin("Rollercoaster", "Water Ride"), 0.5)
              .when((F.col("_heat") == 1) & (t == "Water Ride"), 1.5)
              .otherwise(1.0))
    return rows.select("ride_id", "dat_date", "ride_type", "run_count", "ride_count", factor.alias("weather_factor"))


RIDE_WEATHER_FACTORS_SQL = "WITH " + _DAILY_CTE + """,
dr AS (SELECT ride_id, CAST(ts AS DATE) AS dat_date, count(*) AS run_count, CAST(sum(rider_count) AS BIGINT) AS ride_count
       FROM ok GROUP BY 1, 2),
wd AS (SELECT CAST(event_date AS DATE) AS d, bool_or(park_closure) AS c, bool_or(weather_type = 'Rain') AS r,
         bool_or(weather_type = 'Heatwave') AS h FROM weather_events GROUP BY 1)
SELECT dr.ride_id, dr.dat_date, rides.ride_type, dr.run_count, dr.ride_count,
  CASE WHEN wd.c THEN 0.0 WHEN wd.r AND rides.ride_type IN ('Rollercoaster', 'Water Ride') THEN 0.5
       WHEN wd.h AND rides.ride_type = 'Water Ride' THEN 1.5 ELSE 1.0 END AS weather_factor
FROM dr LEFT JOIN rides USING (ride_id) LEFT JOIN wd ON wd.d = dr.dat_date
"""
