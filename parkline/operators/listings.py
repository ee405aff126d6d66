"""Searchable listings, their summary counts, filter menus and viewer scoping.

Listings share one shape: a search term matched as a substring ignoring case
and accents over several columns, then a stable ``position``. The listed
tables are dimensions (rides, staff, areas, weather events, tiers), so a
position over the whole listing is a small window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.filters import directed, matching
from ..functions.text import any_contains, fold, full_name, us_date
from ..sources.schemas import ENUMS, PARK_WIDE_ROLES, SUPERVISOR_OF


def ride_directory(rides: DataFrame, locations: DataFrame, term: str | None = None, ride_type: str | None = None,
                   status: str | None = None, location_id: int | None = None, sort: str = "name",
                   descending: bool = False) -> DataFrame:
    """Rides with their area, searched by ``term`` in name, area, status and type.

    Sorts by name, type, location or status; ties go to the lower id.
    """
    rows = rides.join(locations.select("location_id", "location_name"), "location_id", "left")
    if term:
        rows = rows.filter(any_contains(["ride_name", "location_name", "ride_status", "ride_type"], term))
    hits = matching(rows, ride_type=ride_type, ride_status=status, location_id=location_id)
    keys = {"name": "ride_name", "type": "ride_type", "location": "location_name", "status": "ride_status"}
    w = Window.orderBy(directed(fold(keys[sort]), descending), F.col("ride_id"))
    return hits.select("ride_id", "ride_name", "ride_type", "ride_status", "location_name",
                       F.row_number().over(w).alias("position"))


def ride_summary(rides: DataFrame) -> DataFrame:
    """Total, per status (weather closures only in the total) and per type; 0 over no rows."""
    s, t = F.col("ride_status"), F.col("ride_type")
    return rides.groupBy().agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(s == "OPEN").alias("open_rides"),
        F.count_if(s == "CLOSED").alias("closed_rides"),
        F.count_if(s == "BROKEN").alias("broken_rides"),
        F.count_if(t == "Rollercoaster").alias("coasters"),
        F.count_if(t == "Water Ride").alias("water_rides"),
        F.count_if(t == "Flat Ride").alias("flat_rides"),
        F.count_if(t == "Show").alias("shows"),
        F.count_if(t == "Other").alias("other_rides"),
    )


def location_label(employees: DataFrame, locations: DataFrame) -> DataFrame:
    rows = employees.join(locations.select("location_id", "location_name"), "location_id", "left")
    label = (
        F.when(F.col("location_name").isNotNull(), F.col("location_name"))
        .when(F.col("employee_type").isin(*PARK_WIDE_ROLES), "Park-wide")
        .otherwise("Unassigned")
    )
    return rows.withColumn("location_label", label)


def employee_directory(employees: DataFrame, locations: DataFrame, term: str | None = None, role: str | None = None,
                       location_id: int | None = None, active: bool | None = None, sort: str = "name",
                       descending: bool = False) -> DataFrame:
    """Staff with their area, searched by ``term``; active first, then inactive, then unknown.

    Within a status staff are sorted by name, id, email, role or location; ties go to the lower id.
    """
    rows = location_label(employees, locations)
    if term:
        rows = rows.filter(any_contains(
            ["public_employee_id", "first_name", "last_name", full_name("first_name", "last_name"), "email",
             "employee_type", "location_name"], term))
    hits = matching(rows, employee_type=role, location_id=location_id, is_active=active)
    status_rank = F.when(F.col("is_active"), 0).when(~F.col("is_active"), 1).otherwise(2)
    keys = {"name": [fold("last_name"), fold("first_name")], "id": [F.col("employee_id")], "email": [fold("email")],
            "role": [fold("employee_type")], "location": [fold("location_name")]}
    w = Window.orderBy(status_rank, *[directed(k, descending) for k in keys[sort]], F.col("employee_id"))
    return hits.select("employee_id", "first_name", "last_name", "email", "employee_type", "is_active",
                       "location_label", F.row_number().over(w).alias("position"))


def employee_summary(employees: DataFrame) -> DataFrame:
    return employees.groupBy().agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("is_active")).alias("active"),
        F.count_if(~F.col("is_active")).alias("inactive"),
    )


def location_directory(locations: DataFrame, employees: DataFrame, term: str | None = None,
                       assigned: bool | None = None) -> DataFrame:
    """Areas with their manager's name; optionally searched by id, name, summary or manager.

    ``assigned`` keeps the areas with (or without) a manager.
    """
    mgr = employees.select(F.col("employee_id").alias("manager_id"),
                           full_name("first_name", "last_name").alias("manager_name"))
    rows = locations.join(mgr, "manager_id", "left")
    if term:
        rows = rows.filter(any_contains(
            [F.col("location_id").cast("string"), "location_name", "summary", "manager_name"], term))
    rows = rows.select("location_id", "public_location_id", "location_name", "summary", "manager_name",
                       "manager_start", F.col("manager_id").isNotNull().alias("assigned"))
    return matching(rows, assigned=assigned)


def location_summary(locations: DataFrame) -> DataFrame:
    return locations.groupBy().agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("manager_id").isNotNull()).alias("with_manager"),
        F.count_if(F.col("manager_id").isNull()).alias("without_manager"),
    )


def location_overview(locations: DataFrame, rides: DataFrame) -> DataFrame:
    """Each area with its pin and its rides as a name-sorted list, with counts."""
    per_area = rides.filter(F.col("location_id").isNotNull()).groupBy("location_id").agg(
        F.array_sort(F.collect_list("ride_name")).alias("_names"),
        F.count_if(F.col("ride_status") == "OPEN").alias("_open"),
    )
    rows = locations.join(per_area, "location_id", "left")
    names = F.coalesce("_names", F.array().cast("array<string>"))
    return rows.select(
        "location_id", "location_name", "pin_x", "pin_y", names.alias("ride_names"),
        F.size(names).alias("ride_count"), F.coalesce("_open", F.lit(0)).cast("int").alias("open_rides"),
    )


def weather_log(weather: DataFrame, term: str | None = None, weather_type: str | None = None,
                closure: bool | None = None, sort: str = "date", descending: bool = True) -> DataFrame:
    """Events, newest first, searched by ``term`` in type and ``MM/dd/yyyy`` start date.

    Also sorts by end_time, type or closure; ties follow the id in the same direction.
    """
    text = us_date("event_date")
    hits = matching(weather, weather_type=weather_type, park_closure=closure)
    if term:
        t = F.lower(F.lit(term))
        hits = hits.filter(F.coalesce(F.lower("weather_type").contains(t), F.lit(False)) | F.lower(text).contains(t))
    keys = {"date": "event_date", "end_time": "end_time", "type": "weather_type", "closure": "park_closure"}
    w = Window.orderBy(directed(F.col(keys[sort]), descending), directed(F.col("weather_id"), descending))
    return hits.select("weather_id", "event_date", "end_time", "weather_type", "park_closure",
                       text.alias("date_text"), F.row_number().over(w).alias("position"))


def weather_summary(weather: DataFrame) -> DataFrame:
    """Events, closures and rain events per month, plus a grand-total row (month NULL)."""
    return weather.rollup(F.date_format("event_date", "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("park_closure")).alias("closures"),
        F.count_if(F.col("weather_type") == "Rain").alias("rain_events"),
    )


def facet_values(tables: dict[str, DataFrame]) -> DataFrame:
    """Distinct values of each enum column present in the data, with their declared place."""
    parts = []
    for name in ["employees.employee_type", "rides.ride_type", "rides.ride_status", "weather_events.weather_type",
                 "promotions.event_type"]:
        table, column = name.split(".")
        domain = F.array(*[F.lit(v) for v in ENUMS[name]])
        parts.append(
            tables[table].select(F.col(column).alias("value")).distinct()
            .select(F.lit(name).alias("column_name"), "value",
                    F.array_position(domain, F.col("value")).cast("int").alias("position"))
            .filter(F.col("position") > 0)
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def price_list(ticket_types: DataFrame, membership_types: DataFrame, on_sale: bool = True) -> DataFrame:
    """Tickets and tiers, cheapest first within each kind.

    Without ``on_sale`` the list also has retired items and the tickets that members enter with.
    """
    if on_sale:
        ticket_types = ticket_types.filter(F.col("is_active") & ~F.col("is_member_type"))
        membership_types = membership_types.filter(F.col("is_active"))
    tickets = ticket_types.select(
        F.lit("ticket").alias("kind"), F.col("ticket_type_id").alias("item_id"), F.col("type_name").alias("name"),
        F.col("base_price").alias("price"), F.lit(None).cast("long").alias("base_members"),
        F.lit(None).cast("decimal(10,2)").alias("additional_member_price"),
    )
    tiers = membership_types.select(
        F.lit("tier").alias("kind"), F.col("type_id").alias("item_id"), F.col("type_name").alias("name"),
        F.col("base_price").alias("price"), "base_members", "additional_member_price",
    )
    w = Window.partitionBy("kind").orderBy("price", "item_id")
    return tickets.unionByName(tiers).withColumn("position", F.row_number().over(w))


def role_scope(employees: DataFrame, rides: DataFrame) -> DataFrame:
    """Rows of ``rides`` and ``employees`` each active employee may see.

    Scoped roles join on their own location; park-wide roles see the whole
    table. Both are equi-joins on a scope key (``*`` for park-wide), so the
    visible pairs are produced by hash joins rather than a cartesian product.
    """
    viewers = employees.filter(F.col("is_active")).select(
        F.col("employee_id").alias("viewer_id"), F.col("employee_type").alias("_role"),
        F.col("location_id").alias("_loc"),
    )
    ride_scope = (
        F.when(F.col("_role").isin("Admin", "Park Manager", "Maintenance"), F.lit("*"))
        .when(F.col("_role").isin("Staff", "Location Manager") & F.col("_loc").isNotNull(),
              F.col("_loc").cast("string"))
    )
    emp_scope = (
        F.when(F.col("_role").isin("Admin", "Park Manager"), F.lit("*"))
        .when((F.col("_role") == "Location Manager") & F.col("_loc").isNotNull(), F.col("_loc").cast("string"))
    )

    def keyed(df: DataFrame, id_col: str) -> DataFrame:
        by_loc = df.filter(F.col("location_id").isNotNull()).select(
            F.col("location_id").cast("string").alias("_scope"), F.col(id_col).alias("row_id"))
        everything = df.select(F.lit("*").alias("_scope"), F.col(id_col).alias("row_id"))
        return by_loc.unionByName(everything)

    seen_rides = viewers.select("viewer_id", ride_scope.alias("_scope")).filter(F.col("_scope").isNotNull()) \
        .join(keyed(rides, "ride_id"), "_scope").select("viewer_id", F.lit("rides").alias("table_name"), "row_id")
    seen_emps = viewers.select("viewer_id", emp_scope.alias("_scope")).filter(F.col("_scope").isNotNull()) \
        .join(keyed(employees, "employee_id"), "_scope") \
        .select("viewer_id", F.lit("employees").alias("table_name"), "row_id")
    return seen_rides.unionByName(seen_emps)


def eligible_staff(employees: DataFrame) -> DataFrame:
    """Active candidates per purpose: manager, technician, or supervisor of each employee."""
    active = employees.filter(F.col("is_active")).select(
        F.col("employee_id").alias("candidate_id"), F.col("employee_type").alias("_ctype"))
    managers = active.filter(F.col("_ctype") == "Location Manager").select(
        F.lit("manager").alias("purpose"), F.lit(None).cast("long").alias("for_employee_id"), "candidate_id")
    techs = active.filter(F.col("_ctype") == "Maintenance").select(
        F.lit("technician").alias("purpose"), F.lit(None).cast("long").alias("for_employee_id"), "candidate_id")
    rules = employees.sparkSession.createDataFrame(list(SUPERVISOR_OF.items()), "_etype string, _ctype string")
    subjects = employees.select(F.col("employee_id").alias("for_employee_id"), F.col("employee_type").alias("_etype"))
    sup = (
        subjects.join(F.broadcast(rules), "_etype").join(active, "_ctype")
        .filter(F.col("for_employee_id") != F.col("candidate_id"))
        .select(F.lit("supervisor").alias("purpose"), "for_employee_id", "candidate_id")
    )
    return managers.unionByName(techs).unionByName(sup)


RIDE_DIRECTORY_SQL = """
WITH r AS (SELECT r.*, l.location_name FROM rides r LEFT JOIN locations l USING (location_id)),
h AS (SELECT * FROM r WHERE contains(strip_accents(lower(ride_name)), 'loop')
   OR coalesce(contains(strip_accents(lower(location_name)), 'loop'), false)
   OR coalesce(contains(strip_accents(lower(ride_status)), 'loop'), false)
   OR contains(strip_accents(lower(ride_type)), 'loop'))
SELECT ride_id, ride_name, ride_type, ride_status, location_name,
  CAST(row_number() OVER (ORDER BY strip_accents(lower(ride_name)), ride_id) AS INTEGER) AS position FROM h
"""

RIDE_SUMMARY_SQL = """
SELECT count(*) AS total, count(*) FILTER (WHERE ride_status = 'OPEN') AS open_rides,
  count(*) FILTER (WHERE ride_status = 'CLOSED') AS closed_rides, count(*) FILTER (WHERE ride_status = 'BROKEN') AS broken_rides,
  count(*) FILTER (WHERE ride_type = 'Rollercoaster') AS coasters, count(*) FILTER (WHERE ride_type = 'Water Ride') AS water_rides,
  count(*) FILTER (WHERE ride_type = 'Flat Ride') AS flat_rides, count(*) FILTER (WHERE ride_type = 'Show') AS shows,
  count(*) FILTER (WHERE ride_type = 'Other') AS other_rides
FROM rides
"""

EMPLOYEE_DIRECTORY_SQL = """
WITH e AS (SELECT e.*, l.location_name,
  coalesce(l.location_name, CASE WHEN e.employee_type IN ('Admin','Park Manager','Maintenance') THEN 'Park-wide' ELSE 'Unassigned' END) AS location_label
  FROM employees e LEFT JOIN locations l USING (location_id)),
h AS (SELECT * FROM e WHERE
  coalesce(contains(strip_accents(lower(public_employee_id)), 'mar'), false) OR
  contains(strip_accents(lower(first_name)), 'mar') OR contains(strip_accents(lower(last_name)), 'mar') OR
  contains(strip_accents(lower(first_name || ' ' || last_name)), 'mar') OR
  coalesce(contains(strip_accents(lower(email)), 'mar'), false) OR
  contains(strip_accents(lower(employee_type)), 'mar') OR
  coalesce(contains(strip_accents(lower(location_name)), 'mar'), false))
SELECT employee_id, first_name, last_name, email, employee_type, is_active, location_label,
  CAST(row_number() OVER (ORDER BY CASE WHEN is_active THEN 0 WHEN NOT is_active THEN 1 ELSE 2 END,
    strip_accents(lower(last_name)), strip_accents(lower(first_name)), employee_id) AS INTEGER) AS position
FROM h
"""

EMPLOYEE_SUMMARY_SQL = """
SELECT count(*) AS total, count(*) FILTER (WHERE is_active) AS active, count(*) FILTER (WHERE NOT is_active) AS inactive
FROM employees
"""

LOCATION_DIRECTORY_SQL = """
SELECT l.location_id, l.public_location_id, l.location_name, l.summary, e.first_name || ' ' || e.last_name AS manager_name,
  l.manager_start, l.manager_id IS NOT NULL AS assigned
FROM locations l LEFT JOIN employees e ON e.employee_id = l.manager_id
"""

LOCATION_SUMMARY_SQL = """
SELECT count(*) AS total, count(manager_id) AS with_manager, count(*) - count(manager_id) AS without_manager FROM locations
"""

LOCATION_OVERVIEW_SQL = """
WITH r AS (SELECT location_id, list_sort(list(ride_name)) AS names, count(*) FILTER (WHERE ride_status = 'OPEN') AS o
           FROM rides WHERE location_id IS NOT NULL GROUP BY 1)
SELECT l.location_id, l.location_name, l.pin_x, l.pin_y, coalesce(r.names, []::VARCHAR[]) AS ride_names,
  CAST(coalesce(len(r.names), 0) AS INTEGER) AS ride_count, CAST(coalesce(r.o, 0) AS INTEGER) AS open_rides
FROM locations l LEFT JOIN r USING (location_id)
"""

WEATHER_LOG_SQL = """
SELECT weather_id, event_date, end_time, weather_type, park_closure, strftime(event_date, '%m/%d/%Y') AS date_text,
  CAST(row_number() OVER (ORDER BY event_date DESC, weather_id DESC) AS INTEGER) AS position
FROM weather_events
WHERE contains(lower(weather_type), '07/') OR contains(strftime(event_date, '%m/%d/%Y'), '07/')
"""

WEATHER_SUMMARY_SQL = """
SELECT strftime(event_date, '%Y-%m') AS month, count(*) AS events, count(*) FILTER (WHERE park_closure) AS closures,
  count(*) FILTER (WHERE weather_type = 'Rain') AS rain_events FROM weather_events GROUP BY ROLLUP (1)
"""

FACET_VALUES_SQL = """
SELECT 'employees.employee_type' AS column_name, v AS value,
  CAST(list_position(['Staff','Maintenance','Location Manager','Park Manager','Admin'], v) AS INTEGER) AS position
  FROM (SELECT DISTINCT employee_type AS v FROM employees) WHERE list_position(['Staff','Maintenance','Location Manager','Park Manager','Admin'], v) IS NOT NULL
UNION ALL
SELECT 'rides.ride_type', v, CAST(list_position(['Rollercoaster','Water Ride','Flat Ride','Show','Other'], v) AS INTEGER)
  FROM (SELECT DISTINCT ride_type AS v FROM rides) WHERE list_position(['Rollercoaster','Water Ride','Flat Ride','Show','Other'], v) IS NOT NULL
UNION ALL
SELECT 'rides.ride_status', v, CAST(list_position(['OPEN','CLOSED','BROKEN','WEATHER CLOSURE'], v) AS INTEGER)
  FROM (SELECT DISTINCT ride_status AS v FROM rides) WHERE list_position(['OPEN','CLOSED','BROKEN','WEATHER CLOSURE'], v) IS NOT NULL
UNION ALL
SELECT 'weather_events.weather_type', v, CAST(list_position(['Rain','Thunderstorm','Tornado Warning','Heatwave','Other'], v) AS INTEGER)
  FROM (SELECT DISTINCT weather_type AS v FROM weather_events) WHERE list_position(['Rain','Thunderstorm','Tornado Warning','Heatwave','Other'], v) IS NOT NULL
UNION ALL
SELECT 'promotions.event_type', v, CAST(list_position(['Holiday','Seasonal','Special','Weekend'], v) AS INTEGER)
  FROM (SELECT DISTINCT event_type AS v FROM promotions) WHERE list_position(['Holiday','Seasonal','Special','Weekend'], v) IS NOT NULL
"""

PRICE_LIST_SQL = """
WITH x AS (
  SELECT 'ticket' AS kind, ticket_type_id AS item_id, type_name AS name, base_price AS price,
    CAST(NULL AS BIGINT) AS base_members, CAST(NULL AS DECIMAL(10,2)) AS additional_member_price
  FROM ticket_types WHERE is_active AND NOT is_member_type
  UNION ALL
  SELECT 'tier', type_id, type_name, base_price, base_members, additional_member_price FROM membership_types WHERE is_active)
SELECT *, CAST(row_number() OVER (PARTITION BY kind ORDER BY price, item_id) AS INTEGER) AS position FROM x
"""

ROLE_SCOPE_SQL = """
WITH v AS (SELECT employee_id AS viewer_id, employee_type AS role, location_id AS loc FROM employees WHERE is_active)
SELECT v.viewer_id, 'rides' AS table_name, r.ride_id AS row_id FROM v JOIN rides r
  ON v.role IN ('Admin','Park Manager','Maintenance') OR (v.role IN ('Staff','Location Manager') AND r.location_id = v.loc)
UNION ALL
SELECT v.viewer_id, 'employees', e.employee_id FROM v JOIN employees e
  ON v.role IN ('Admin','Park Manager') OR (v.role = 'Location Manager' AND e.location_id = v.loc)
"""

ELIGIBLE_STAFF_SQL = """
WITH a AS (SELECT employee_id, employee_type FROM employees WHERE is_active),
rules(etype, ctype) AS (VALUES ('Staff','Location Manager'), ('Location Manager','Park Manager'),
  ('Maintenance','Park Manager'), ('Park Manager','Admin'))
SELECT 'manager' AS purpose, CAST(NULL AS BIGINT) AS for_employee_id, employee_id AS candidate_id FROM a WHERE employee_type = 'Location Manager'
UNION ALL
SELECT 'technician', NULL, employee_id FROM a WHERE employee_type = 'Maintenance'
UNION ALL
SELECT 'supervisor', e.employee_id, a.employee_id FROM employees e JOIN rules ON rules.etype = e.employee_type
  JOIN a ON a.employee_type = rules.ctype WHERE a.employee_id <> e.employee_id
"""
