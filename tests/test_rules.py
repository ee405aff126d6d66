"""Small hand-built cases with known answers for the business rules."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F
from parkline.functions.numeric import js_round, score_spikes
from parkline.operators import closures, maintenance, members
from parkline.sources.schemas import SCHEMAS


def _rows(spark, table, rows):
    """Rows for one venue table: missing columns are NULL."""
    schema = SCHEMAS[table]
    full = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(full, schema)


def test_spike_scores_flag_only_with_enough_buckets(spark):
    df = spark.createDataFrame([("a", 1, 10), ("a", 2, 10), ("a", 3, 10), ("a", 4, 50),
                                ("b", 1, 10), ("b", 2, 10), ("b", 3, 50),
                                ("c", 1, 7), ("c", 2, 7), ("c", 3, 7), ("c", 4, 7)], "g string, b int, v long")
    got = {(r.g, r.b): (r.z_score, r.is_spike) for r in score_spikes(df, "v", ["g"]).collect()}
    assert got[("a", 4)] == (1.7, True)
    assert got[("a", 1)] == (-0.6, False)
    assert not any(s for (g, _), (_, s) in got.items() if g == "b")
    assert all(z == 0.0 for (g, _), (z, _) in got.items() if g == "c")


def test_spike_scores_on_a_year_of_monthly_sums(spark):
    sums = [65800, 56700, 86300, 154100, 147800, 187400, 218000, 226050, 122800, 143000, 174600, 246700]
    df = spark.createDataFrame([(i + 1, v) for i, v in enumerate(sums)], "m int, v long").withColumn("y", F.lit(1))
    got = {r.m: (r.z_score, r.is_spike) for r in score_spikes(df, "v", ["y"]).collect()}
    assert [m for m, (_, s) in got.items() if s] == [12]
    assert got[12][0] == 1.6 and got[8][0] == 1.2


def test_js_round_rounds_halves_up(spark):
    df = spark.createDataFrame([(-2.5,), (2.5,), (-2.4,)], "x double")
    assert [r[0] for r in df.select(js_round(F.col("x"))).collect()] == [-2, 3, -2]


def _members(spark):
    # Made-up members for the tests.
    return _rows(spark, "members", [
        dict(membership_id=1, first_name="Ana", last_name="Lee", date_of_birth=dt.date(1990, 1, 1), type_id=1,
             start_date=dt.date(2025, 1, 1), end_date=dt.date(2025, 12, 31), guest_passes_remaining=4),
        dict(membership_id=2, primary_member_id=1, first_name="Bo", last_name="Lee", date_of_birth=dt.date(2015, 1, 1),
             type_id=1, start_date=dt.date(2025, 1, 1), end_date=dt.date(2025, 12, 31), guest_passes_remaining=0),
        dict(membership_id=3, first_name="Cy", last_name="Ray", date_of_birth=dt.date(1980, 1, 1), type_id=1,
             start_date=dt.date(2024, 2, 29), end_date=dt.date(2025, 3, 1), guest_passes_remaining=1),
    ])


def test_renewal_quotes_terms_and_prices(spark):
    tiers = _rows(spark, "membership_types", [dict(type_id=1, type_name="Duo", base_price=Decimal("798.00"),
                                                   base_members=2, additional_member_price=Decimal("249.00"),
                                                   guest_pass_limit=2, is_active=True, blackout_dates=[])])
    quotes = {r.membership_id: r for r in members.renewal_quotes(_members(spark), tiers, "2025-06-30").collect()}
    assert quotes[1].people == 2 and quotes[1].price == Decimal("798.00") and not quotes[1].eligible
    assert quotes[3].eligible and quotes[3].new_start == dt.date(2025, 6, 30)
    leap = spark.createDataFrame([(dt.date(2024, 2, 29),)], "d date").select(members.add_one_year(F.col("d"))).first()
    assert leap[0] == dt.date(2025, 3, 1)


def test_assignment_follows_lowest_load_then_id(spark):
    emps = _rows(spark, "employees", [
        dict(employee_id=i, first_name="T", last_name=str(i), gender="Other", birth_date=dt.date(1990, 1, 1),
             hire_date=dt.date(2015, 1, 1), employee_type="Maintenance", is_active=True) for i in (1, 2, 3)])
    open_orders = [(100 + i, 1) for i in range(2)] + [(110, 3)]
    rows = [dict(maintenance_id=m, ride_id=1, report_date=dt.date(2025, 1, 1), employee_id=e) for m, e in open_orders]
    rows += [dict(maintenance_id=200 + i, ride_id=1, report_date=dt.date(2025, 2, 1 + i)) for i in range(4)]
    got = maintenance.assign_work_orders(_rows(spark, "work_orders", rows), emps).orderBy("maintenance_id").collect()
    assert [r.employee_id for r in got] == [2, 2, 3, 1]
    assert [r.load_before for r in got] == [0, 1, 1, 2]


def test_closure_loss_rounds_half_up(spark):
    totals = spark.createDataFrame(
        [(dt.date(2025, 7, 1), 100, 0, 0), (dt.date(2025, 7, 8), 105, 0, 0), (dt.date(2025, 7, 15), 100, 0, 0)],
        "date_rec date, visitor_count long, riders long, runs long")
    weather = _rows(spark, "weather_events", [dict(weather_id=1, event_date=dt.datetime(2025, 7, 15, 14, 0),
                                                   weather_type="Rain", park_closure=True)])
    report = closures.closure_impact_report(totals, weather, exact=True)
    row = report.first()
    assert row.baseline_visitors == 102.5 and row.visitor_impact == -2.5
    assert closures.closure_impact_totals(report).first().visitor_impact == -2
    assert closures.closure_loss_by_type(report).first().lost_visitors == 3


def test_report_periods():
    from parkline.operators.attendance import report_period

    assert report_period("2025-07-06", "week")[:2] == ("2025-06-30", "2025-07-06")
    assert report_period("2024-02-10", "month")[:2] == ("2024-02-01", "2024-02-29")
    assert report_period("2025-06-30", "day") == ("2025-06-30", "2025-06-30", "yyyy-MM-dd HH:00")
    assert report_period("2025-06-30", "year")[2] == "yyyy-MM"


def test_attendance_counts_filters(spark):
    from parkline.operators.attendance import attendance_counts

    t = dt.datetime(2025, 7, 1, 9)
    visits = _rows(spark, "visits", [
        dict(visit_id=1, ticket_type_id=1, visit_date=t, membership_id=None, logged_by_employee_id=5),
        dict(visit_id=2, ticket_type_id=2, visit_date=t, membership_id=1, logged_by_employee_id=6),
        dict(visit_id=3, ticket_type_id=1, visit_date=t + dt.timedelta(hours=2), membership_id=3),
        dict(visit_id=4, ticket_type_id=1, visit_date=dt.datetime(2025, 7, 2, 9)),
    ])
    emps = _rows(spark, "employees", [dict(employee_id=5, location_id=10), dict(employee_id=6, location_id=11)])
    day = {r.bucket: r.visitors for r in attendance_counts(visits, "2025-07-01", "day").collect()}
    assert day == {"2025-07-01 09:00": 2, "2025-07-01 11:00": 1}
    guests = attendance_counts(visits, "2025-07-01", "month", _members(spark), emps, tier="non-member")
    assert {r.bucket: r.visitors for r in guests.collect()} == {"2025-07-01": 1, "2025-07-02": 1}
    tier1 = attendance_counts(visits, "2025-07-01", "year", _members(spark), emps, tier=1)
    assert {r.bucket: r.visitors for r in tier1.collect()} == {"2025-07": 2}
    at_loc = attendance_counts(visits, "2025-07-01", "week", _members(spark), emps, location=11, ticket=2)
    assert {r.bucket: r.visitors for r in at_loc.collect()} == {"2025-07-01": 1}


def test_ride_popularity_filters_share_the_filtered_total(spark):
    from parkline.operators import rides as ride_ops

    t = dt.datetime(2025, 7, 3, 10)
    runs = _rows(spark, "ride_runs", [
        dict(seq=1, request_id="a", ts=t, ride_id=1, rider_count=30),
        dict(seq=2, request_id="b", ts=t, ride_id=2, rider_count=10),
        dict(seq=3, request_id="c", ts=t, ride_id=3, rider_count=60),
        dict(seq=4, request_id="d", ts=dt.datetime(2025, 8, 1, 9), ride_id=1, rider_count=5),
    ])
    rides = _rows(spark, "rides", [dict(ride_id=1, ride_name="A", ride_type="Show", location_id=1),
                                   dict(ride_id=2, ride_name="B", ride_type="Show", location_id=1),
                                   dict(ride_id=3, ride_name="C", ride_type="Other", location_id=2)])
    locations = _rows(spark, "locations", [dict(location_id=1, location_name="North"),
                                           dict(location_id=2, location_name="South")])
    accepted = ride_ops.accepted_runs(runs, rides)
    got = {r.ride_id: (r.rank, r.share_pct) for r in
           ride_ops.ride_popularity(accepted, rides, locations, month="2025-07", location_id=1).collect()}
    assert got == {1: (1, 75.0), 2: (2, 25.0)}
    shows = ride_ops.ride_popularity(accepted, rides, locations, ride_type="Show")
    assert sorted((r.month, r.ride_id) for r in shows.collect()) == [("2025-07", 1), ("2025-07", 2), ("2025-08", 1)]


def test_member_directory_filters_and_sorts(spark):
    tiers = _rows(spark, "membership_types", [dict(type_id=1, type_name="Duo", base_price=Decimal("1.00"),
                                                   base_members=2, guest_pass_limit=0, is_active=True,
                                                   blackout_dates=[])])
    visits = _rows(spark, "visits", [dict(visit_id=1, ticket_type_id=1, membership_id=3)])
    out = members.member_directory(_members(spark), tiers, visits, "2025-06-30", status="Active", sort="last_name",
                                   descending=True)
    assert [(r.membership_id, r.position) for r in out.orderBy("position").collect()] == [(1, 1), (2, 2)]
    plain = members.member_directory(_members(spark), tiers, visits, "2025-06-30")
    assert {r.membership_id: r.visit_count for r in plain.collect()} == {1: 0, 2: 0, 3: 1}
