"""Physical plans: filters reach the scan, facts are scanned once, no row-at-a-time Python."""

from __future__ import annotations

import pytest

from parkline.operators import attendance, members, rides
from parkline.plans import maintenance as maintenance_jobs
from parkline.plans import members as member_jobs
from parkline.plans import quality as quality_jobs
from parkline.plans import reports
from parkline.sources.tables import Tables


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_period_filter_is_pushed_to_the_visits_scan(spark, sf001):
    t = Tables(spark, sf001)
    plan = plan_text(attendance.attendance_counts(t.visits, "2025-06-30", "month"))
    assert "PushedFilters: [IsNotNull(visit_date), GreaterThanOrEqual(visit_date" in plan
    assert "LessThan(visit_date" in plan


def test_visit_detail_scans_visits_once(spark, sf001):
    t = Tables(spark, sf001)
    plan = plan_text(members.visit_detail_log(t.visits, t.ticket_types, t.members, t.employees))
    assert plan.count("visits.parquet") == 1


def test_dispatch_log_is_aggregated_before_its_shuffles(spark, sf001):
    t = Tables(spark, sf001)
    plan = plan_text(rides.daily_ride_counts(rides.accepted_runs(t.ride_runs, t.rides)))
    assert plan.count("partial_") >= 2
    assert "ReadSchema: struct<seq:bigint,ts:timestamp_ntz,ride_id:bigint,rider_count:bigint>" in plan


@pytest.mark.parametrize("job", [
    reports.attendance_report, reports.closure_impact_report, reports.daily_scorecard, reports.ride_popularity_report,
    member_jobs.household_visit_history, member_jobs.visit_detail_log, member_jobs.active_weather_alerts,
    maintenance_jobs.maintenance_kpis, quality_jobs.check_unique,
])
def test_batch_jobs_run_no_row_at_a_time_python(spark, sf001, job):
    plan = plan_text(job(spark, sf001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scorecard_scans_visits_once(spark, sf001):
    assert plan_text(reports.daily_scorecard(spark, sf001)).count("visits.parquet") == 1
