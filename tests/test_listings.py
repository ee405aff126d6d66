"""Filters and sorts of the listings and reports, each on rows that it could get wrong."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from parkline.operators import closures, inventory, listings, maintenance, members

from .test_rules import _members, _rows


def _ids(rows, key):
    return [r[key] for r in rows.orderBy("position").collect()]


def _places(spark):
    rides = _rows(spark, "rides", [
        dict(ride_id=1, ride_name="Comet", ride_type="Show", ride_status="OPEN", location_id=1),
        dict(ride_id=2, ride_name="alpine", ride_type="Show", ride_status="CLOSED", location_id=1),
        dict(ride_id=3, ride_name="Brook", ride_type="Other", ride_status="OPEN", location_id=2)])
    locations = _rows(spark, "locations", [dict(location_id=1, location_name="North", manager_id=5),
                                           dict(location_id=2, location_name="South")])
    return rides, locations


def _staff(spark):
    # Made-up staff for the tests.
    return _rows(spark, "employees", [
        dict(employee_id=5, first_name="Ed", last_name="Zorn", employee_type="Location Manager", location_id=1, is_active=True),
        dict(employee_id=6, first_name="Flo", last_name="Abel", employee_type="Staff", location_id=2, is_active=False),
        dict(employee_id=7, first_name="Gus", last_name="Moor", employee_type="Staff", location_id=2, is_active=True)])


def test_ride_directory_filters_and_sorts(spark):
    listed = lambda **choice: _ids(listings.ride_directory(*_places(spark), **choice), "ride_id")
    assert listed() == [2, 3, 1]
    assert listed(descending=True) == [1, 3, 2]
    assert listed(term="north") == [2, 1]
    assert listed(ride_type="Show", status="OPEN") == [1]
    assert listed(location_id=2) == [3]
    assert listed(sort="location", descending=True) == [3, 1, 2]


def test_employee_directory_keeps_active_staff_first(spark):
    listed = lambda **choice: _ids(listings.employee_directory(_staff(spark), _places(spark)[1], **choice), "employee_id")
    assert listed() == [7, 5, 6]
    assert listed(sort="id", descending=True) == [7, 5, 6]
    assert listed(sort="location") == [5, 7, 6]
    assert listed(role="Staff", active=True) == [7]
    assert listed(location_id=1) == [5]


def test_location_directory_by_manager(spark):
    listed = lambda want: [r.location_id for r in listings.location_directory(
        _places(spark)[1], _staff(spark), assigned=want).collect()]
    assert listed(True) == [1] and listed(False) == [2] and sorted(listed(None)) == [1, 2]


def test_weather_log_filters_and_sorts(spark):
    weather = _rows(spark, "weather_events", [
        dict(weather_id=1, event_date=dt.datetime(2025, 1, 1), weather_type="Rain", park_closure=True),
        dict(weather_id=2, event_date=dt.datetime(2025, 2, 1), weather_type="Heatwave", park_closure=False),
        dict(weather_id=3, event_date=dt.datetime(2025, 3, 1), weather_type="Rain", park_closure=False)])
    listed = lambda **choice: _ids(listings.weather_log(weather, **choice), "weather_id")
    assert listed() == [3, 2, 1]
    assert listed(weather_type="Rain", closure=False) == [3]
    assert listed(sort="type", descending=False) == [2, 1, 3]


def test_whole_price_list_has_retired_and_member_items(spark):
    tickets = _rows(spark, "ticket_types", [
        dict(ticket_type_id=i, type_name="T", base_price=Decimal(i), is_active=active, is_member_type=member)
        for i, active, member in [(1, True, True), (2, False, False), (3, True, False)]])
    tiers = _rows(spark, "membership_types", [dict(type_id=9, type_name="Duo", base_price=Decimal(1), is_active=False)])
    listed = lambda **choice: sorted(r.item_id for r in listings.price_list(tickets, tiers, **choice).collect())
    assert listed() == [3] and listed(on_sale=False) == [1, 2, 3, 9]


def test_maintenance_report_filters_and_rate_over_the_days_asked(spark):
    orders = _rows(spark, "work_orders", [
        dict(maintenance_id=i, ride_id=ride, report_date=dt.date(2025, month, 1))
        for i, ride, month in [(1, 1, 1), (2, 3, 6), (3, 1, 6), (4, 2, 12)]])
    rides, locations = _places(spark)
    report = lambda **choice: maintenance.maintenance_report(orders, rides, locations, _staff(spark), **choice)
    listed = lambda **choice: sorted(r.maintenance_id for r in report(**choice).collect())
    assert listed(first_day="2025-06-01", last_day="2025-11-30") == [2, 3]
    assert listed(location_id=1) == [1, 3, 4]
    assert listed(ride_type="Other") == [2]
    june = dict(first_day="2025-06-01", last_day="2025-06-30")
    assert maintenance.maintenance_kpis(report(**june), **june).first().monthly_rate == 2.0
    assert maintenance.maintenance_kpis(report()).first().monthly_rate == 0.3


def test_closure_impact_by_year_and_type(spark):
    totals = spark.createDataFrame([(dt.date(2025, 7, 1), 100, 0, 0)], "date_rec date, visitor_count long, riders long, runs long")
    weather = _rows(spark, "weather_events", [
        dict(weather_id=i, event_date=dt.datetime(year, 7, 15), weather_type=kind, park_closure=True)
        for i, year, kind in [(1, 2024, "Rain"), (2, 2025, "Rain"), (3, 2025, "Other")]])
    listed = lambda **choice: sorted(r.weather_id for r in closures.closure_impact_report(totals, weather, **choice).collect())
    assert listed(year=2025) == [2, 3] and listed(weather_type="Rain") == [1, 2] and listed() == [1, 2, 3]


def test_household_search_shows_only_valid_members(spark):
    found = members.household_search(_members(spark), "a", valid_on="2025-06-30")
    assert sorted(r.membership_id for r in found.collect()) == [1, 2]
    assert members.household_search(_members(spark), "a", tier=2).count() == 0


def _shops(spark):
    shops = spark.createDataFrame([(1, "v1", "Zoo Shop", 1, "OPEN"), (2, "v2", "Bakery", 2, "CLOSED"), (3, "v3", "Cart", 2, "OPEN")],
                                  "vendor_id long, public_vendor_id string, vendor_name string, location_id long, vendor_status string")
    goods = spark.createDataFrame([(1, "i1", "Food", "Bun", Decimal("3.00"), "sweet"), (2, "i2", "Other", "Map", Decimal("1.00"), None)],
                                  "item_id long, public_item_id string, item_type string, item_name string, price decimal(10,2), summary string")
    return shops, goods


def test_shop_and_product_listings(spark):
    shops, goods = _shops(spark)
    listed = lambda **choice: _ids(inventory.vendor_directory(shops, _places(spark)[1], **choice), "vendor_id")
    assert listed() == [2, 3, 1]
    assert listed(location_id=2, status="OPEN") == [3]
    assert listed(term="north") == [1]
    assert _ids(inventory.item_catalog(goods, sort="price"), "item_id") == [2, 1]
    assert _ids(inventory.item_catalog(goods, term="sweet"), "item_id") == [1]


def test_pending_restocks_and_queue(spark):
    shops, goods = _shops(spark)
    requests = spark.createDataFrame(
        [(1, 1, 1, 40, 5, 1, dt.date(2025, 6, 1), "Pending"), (2, 2, 1, 30, None, 2, dt.date(2025, 6, 2), "Pending"),
         (3, 2, 2, 20, 99, 2, dt.date(2025, 6, 3), "Pending"), (4, 1, 2, 10, 5, 1, dt.date(2025, 6, 9), "Approved")],
        "request_id long, vendor_id long, item_id long, requested_count long, requested_by_id long, location_id long, "
        "request_date date, status string")
    stock = spark.createDataFrame([(1, 1, 7)], "vendor_id long, item_id long, count long")
    rows = {r.request_id: (r.requested_by, r.current_stock) for r in inventory.pending_restocks(
        requests, shops, goods, stock, _staff(spark)).collect()}
    assert rows == {1: ("Ed Zorn", 7), 2: ("System Auto-Restock", 0), 3: ("99", 0)}
    assert inventory.pending_restocks(requests, shops, goods, stock, _staff(spark), viewer_location=1).count() == 1
    assert _ids(inventory.restock_queue(requests, shops, goods), "request_id") == [3, 2, 1, 4]

    seen = spark.createDataFrame([(5, 1)], "viewer_id long, seen long")
    backlog = maintenance.approval_backlog(_staff(spark), _rows(spark, "work_orders", []), seen,
                                           inventory.pending_requests(requests.filter("location_id = 1 OR request_id = 2")))
    assert {r.viewer_id: (r.pending_restocks, r.new_items) for r in backlog.collect()} == {5: (1, 0), 7: (0, 0)}
