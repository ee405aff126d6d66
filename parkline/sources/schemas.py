"""Declared schemas of the stored venue tables and the enum domains of their columns.

Types are declared, never inferred. Money is decimal(10,2); times are wall-clock
``timestamp_ntz`` values; enum columns are strings with an ordered domain.
"""

from __future__ import annotations

from pyspark.sql import types as T

L = T.LongType()
S = T.StringType()
D = T.DateType()
TS = T.TimestampNTZType()
B = T.BooleanType()
MONEY = T.DecimalType(10, 2)
PIN = T.DecimalType(5, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


BLACKOUT = T.StructType(
    [
        T.StructField("blackout_id", L, True),
        T.StructField("blackout_date", D, True),
        T.StructField("reason", S, True),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "locations": _schema(
        ("location_id", L), ("public_location_id", S), ("location_name", S), ("summary", S),
        ("manager_id", L), ("manager_start", D), ("pin_x", PIN), ("pin_y", PIN),
    ),
    "employees": _schema(
        ("employee_id", L), ("public_employee_id", S), ("first_name", S), ("last_name", S),
        ("gender", S), ("phone_number", S), ("email", S), ("street_address", S), ("city", S),
        ("state", S), ("zip_code", S), ("birth_date", D), ("hire_date", D), ("termination_date", D),
        ("employee_type", S), ("location_id", L), ("supervisor_id", L), ("hourly_rate", MONEY),
        ("is_active", B),
    ),
    "rides": _schema(
        ("ride_id", L), ("public_ride_id", S), ("ride_name", S), ("ride_type", S), ("ride_status", S),
        ("max_weight", L), ("min_height", L), ("capacity", L), ("location_id", L),
    ),
    "ticket_types": _schema(
        ("ticket_type_id", L), ("public_ticket_type_id", S), ("type_name", S), ("base_price", MONEY),
        ("description", S), ("is_active", B), ("is_member_type", B),
    ),
    "membership_types": _schema(
        ("type_id", L), ("public_type_id", S), ("type_name", S), ("base_price", MONEY),
        ("base_members", L), ("additional_member_price", MONEY), ("guest_pass_limit", L),
        ("description", S), ("is_active", B), ("blackout_dates", T.ArrayType(BLACKOUT, True)),
    ),
    "promotions": _schema(
        ("event_id", L), ("event_name", S), ("event_type", S), ("start_date", D), ("end_date", D),
        ("discount_percent", MONEY), ("summary", S),
    ),
    "weather_events": _schema(
        ("weather_id", L), ("event_date", TS), ("end_time", TS), ("weather_type", S), ("park_closure", B),
    ),
    "members": _schema(
        ("membership_id", L), ("public_membership_id", S), ("primary_member_id", L), ("first_name", S),
        ("last_name", S), ("email", S), ("phone_number", S), ("date_of_birth", D), ("type_id", L),
        ("start_date", D), ("end_date", D), ("guest_passes_remaining", L),
    ),
    "visits": _schema(
        ("visit_id", L), ("membership_id", L), ("visit_date", TS), ("exit_time", S), ("ticket_type_id", L),
        ("ticket_price", MONEY), ("discount_amount", MONEY), ("logged_by_employee_id", L),
        ("visit_group_id", S),
    ),
    "ride_runs": _schema(
        ("seq", L), ("request_id", S), ("ts", TS), ("ride_id", L), ("rider_count", L), ("operator_id", L),
    ),
    "work_orders": _schema(
        ("maintenance_id", L), ("public_maintenance_id", S), ("ride_id", L), ("report_date", D),
        ("start_date", D), ("end_date", D), ("summary", S), ("employee_id", L), ("cost", MONEY),
        ("pending_employee_id", L), ("assignment_requested_by", L),
    ),
    "gate_requests": _schema(
        ("seq", L), ("request_id", S), ("ts", TS), ("kind", S), ("employee_id", L), ("ticket_type_id", L),
        ("quantity", L), ("membership_id", L), ("email", S), ("phone_number", S), ("ticket_code", S),
    ),
}

VENUE_TABLES = list(SCHEMAS)

# Tables of the shops' products, places and stock log.
SHOP_SCHEMAS: dict[str, T.StructType] = {
    "shop_products": _schema(
        ("item_id", L), ("public_item_id", S), ("item_type", S), ("item_name", S), ("price", MONEY), ("summary", S),
    ),
    "venue_shops": _schema(
        ("vendor_id", L), ("public_vendor_id", S), ("vendor_name", S), ("location_id", L), ("vendor_status", S),
    ),
    "shop_log": _schema(
        ("seq", L), ("request_id", S), ("ts", TS), ("kind", S), ("vendor_id", L), ("item_id", L), ("quantity", L),
        ("min_count", L), ("def_count", L), ("employee_id", L),
    ),
}

# Declared enum domains, in their sort order.
ENUMS: dict[str, list[str]] = {
    "employees.gender": ["Male", "Female", "Other"],
    "employees.employee_type": ["Staff", "Maintenance", "Location Manager", "Park Manager", "Admin"],
    "rides.ride_type": ["Rollercoaster", "Water Ride", "Flat Ride", "Show", "Other"],
    "rides.ride_status": ["OPEN", "CLOSED", "BROKEN", "WEATHER CLOSURE"],
    "weather_events.weather_type": ["Rain", "Thunderstorm", "Tornado Warning", "Heatwave", "Other"],
    "promotions.event_type": ["Holiday", "Seasonal", "Special", "Weekend"],
}

# Maximum text lengths from the source schema (VARCHAR sizes).
TEXT_LIMITS: dict[str, dict[str, int]] = {
    "locations": {"public_location_id": 36, "location_name": 50, "summary": 250},
    "employees": {
        "public_employee_id": 36, "first_name": 50, "last_name": 50, "phone_number": 15, "email": 50,
        "street_address": 255, "city": 100, "state": 2, "zip_code": 10,
    },
    "rides": {"public_ride_id": 36, "ride_name": 50},
    "ticket_types": {"public_ticket_type_id": 36, "type_name": 50, "description": 250},
    "membership_types": {"public_type_id": 36, "type_name": 50, "description": 250},
    "promotions": {"event_name": 100, "summary": 250},
    "weather_events": {},
    "members": {"public_membership_id": 36, "first_name": 25, "last_name": 25, "email": 50, "phone_number": 15},
    "visits": {"exit_time": 8, "visit_group_id": 36},
    "work_orders": {"public_maintenance_id": 36, "summary": 250},
}

# NOT NULL columns of the source schema.
NOT_NULL: dict[str, list[str]] = {
    "locations": ["location_id", "location_name"],
    "employees": ["employee_id", "first_name", "last_name", "gender", "birth_date", "hire_date", "employee_type"],
    "rides": ["ride_id", "ride_name", "ride_type"],
    "ticket_types": ["ticket_type_id", "type_name", "base_price", "is_active", "is_member_type"],
    "membership_types": ["type_id", "type_name", "base_price", "base_members", "guest_pass_limit", "is_active"],
    "promotions": ["event_id", "event_name", "event_type", "start_date", "end_date", "discount_percent"],
    "weather_events": ["weather_id", "event_date", "weather_type", "park_closure"],
    "members": [
        "membership_id", "first_name", "last_name", "date_of_birth", "type_id", "start_date", "end_date",
        "guest_passes_remaining",
    ],
    "visits": ["visit_id", "ticket_type_id"],
    "work_orders": ["maintenance_id", "ride_id", "report_date"],
}

# Employee roles allowed to supervise each role.
SUPERVISOR_OF = {
    "Staff": "Location Manager",
    "Location Manager": "Park Manager",
    "Maintenance": "Park Manager",
    "Park Manager": "Admin",
}

PARK_WIDE_ROLES = ["Admin", "Park Manager", "Maintenance"]
