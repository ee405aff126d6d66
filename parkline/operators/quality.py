"""Data-quality checks over the stored tables, each returning violation rows.

Every check is a single pass per table: rule predicates are evaluated side by
side, broken ones are gathered into an array and exploded, so a table is read
once however many rules it has. A rule whose result is unknown because of a
NULL passes, as a SQL CHECK constraint would.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.ordering import spread_null_key
from ..functions.text import fold
from ..sources.schemas import ENUMS, NOT_NULL, SCHEMAS, SUPERVISOR_OF, TEXT_LIMITS


def _c(name: str) -> Column:
    return F.col(name)


def check_rules() -> dict[str, list[tuple[str, Column]]]:
    """CHECK rules of the source schema, by table: (rule name, condition that must hold)."""
    return {
        "employees": [
            ("employees:termination_date>=hire_date", _c("termination_date") >= _c("hire_date")),
            ("employees:hire_date>=birth_date+16y", _c("hire_date") >= F.add_months(_c("birth_date"), 16 * 12)),
            ("employees:hourly_rate>=0", _c("hourly_rate") >= 0),
        ],
        "rides": [
            ("rides:max_weight>=0", _c("max_weight") >= 0),
            ("rides:min_height>=0", _c("min_height") >= 0),
            ("rides:capacity>=0", _c("capacity") >= 0),
        ],
        "work_orders": [
            ("work_orders:start_date>=report_date", _c("start_date") >= _c("report_date")),
            ("work_orders:end_date>=start_date", _c("end_date") >= _c("start_date")),
            ("work_orders:cost>=0", _c("cost") >= 0),
        ],
        "membership_types": [
            ("membership_types:base_price>=0", _c("base_price") >= 0),
            ("membership_types:guest_pass_limit>=0", _c("guest_pass_limit") >= 0),
        ],
        "members": [
            ("members:end_date>start_date", _c("end_date") > _c("start_date")),
            ("members:guest_passes_remaining>=0", _c("guest_passes_remaining") >= 0),
        ],
        "ticket_types": [("ticket_types:base_price>=0", _c("base_price") >= 0)],
        "visits": [
            ("visits:ticket_price>=0", _c("ticket_price") >= 0),
            ("visits:discount_amount>=0", _c("discount_amount") >= 0),
            ("visits:discount_amount<=ticket_price", _c("discount_amount") <= _c("ticket_price")),
        ],
        "weather_events": [("weather_events:end_time>=event_date", _c("end_time") >= _c("event_date"))],
        "promotions": [
            ("promotions:end_date>=start_date", _c("end_date") >= _c("start_date")),
            ("promotions:discount_percent between 0 and 100", _c("discount_percent").between(0, 100)),
        ],
    }

# References between the venue tables: (referring table, column, target table, target key).
FOREIGN_KEYS = [
    ("employees", "location_id", "locations", "location_id"),
    ("rides", "location_id", "locations", "location_id"),
    ("employees", "supervisor_id", "employees", "employee_id"),
    ("locations", "manager_id", "employees", "employee_id"),
    ("work_orders", "employee_id", "employees", "employee_id"),
    ("work_orders", "pending_employee_id", "employees", "employee_id"),
    ("work_orders", "assignment_requested_by", "employees", "employee_id"),
    ("visits", "logged_by_employee_id", "employees", "employee_id"),
    ("work_orders", "ride_id", "rides", "ride_id"),
    ("members", "primary_member_id", "members", "membership_id"),
    ("visits", "membership_id", "members", "membership_id"),
    ("members", "type_id", "membership_types", "type_id"),
    ("visits", "ticket_type_id", "ticket_types", "ticket_type_id"),
]


def first_column(table: str) -> str:
    return SCHEMAS[table].fields[0].name


def _broken(df: DataFrame, table: str, rules: list[tuple[str, Column]]) -> DataFrame:
    """One row per (rule, row_id) whose condition is false."""
    flags = F.array_compact(F.array(*[F.when(~cond, F.lit(name)) for name, cond in rules]))
    return df.select(F.col(first_column(table)).alias("row_id"), F.explode(flags).alias("rule")).select("rule", "row_id")


def check_constraints(tables: dict[str, DataFrame]) -> DataFrame:
    parts = [_broken(tables[t], t, rules) for t, rules in check_rules().items()]
    return reduce(DataFrame.unionByName, parts)


def _dups(df: DataFrame, key_name: str, value: Column) -> DataFrame:
    return (
        df.select(value.alias("value")).filter(F.col("value").isNotNull())
        .groupBy("value").agg(F.count(F.lit(1)).alias("occurrences"))
        .filter(F.col("occurrences") > 1)
        .select(F.lit(key_name).alias("key_name"), "value", "occurrences")
    )


def check_unique(tables: dict[str, DataFrame]) -> DataFrame:
    """Duplicated keys (text compared ignoring case and accents) and e-mails shared across staff and members."""
    parts = []
    for table in ["locations", "employees", "rides", "ticket_types", "membership_types", "promotions",
                  "weather_events", "members", "visits", "work_orders"]:
        df = tables[table]
        key = first_column(table)
        parts.append(_dups(df, f"{table}.{key}", F.col(key).cast("string")))
        for col in [f.name for f in SCHEMAS[table].fields if f.name.startswith("public_")]:
            parts.append(_dups(df, f"{table}.{col}", fold(col)))
    for table, col in [("locations", "location_name"), ("ticket_types", "type_name"),
                       ("membership_types", "type_name"), ("promotions", "event_name"),
                       ("employees", "email"), ("members", "email")]:
        parts.append(_dups(tables[table], f"{table}.{col}", fold(col)))
    blackout = tables["membership_types"].select("type_id", F.explode("blackout_dates").alias("b"))
    parts.append(_dups(blackout, "membership_types.blackout",
                       F.concat(F.col("type_id").cast("string"), F.lit("|"),
                                F.date_format("b.blackout_date", "yyyy-MM-dd"))))
    staff = tables["employees"].select(fold("email").alias("value")).filter(F.col("value").isNotNull()) \
        .groupBy("value").agg(F.count(F.lit(1)).alias("_e"))
    people = tables["members"].select(fold("email").alias("value")).filter(F.col("value").isNotNull()) \
        .groupBy("value").agg(F.count(F.lit(1)).alias("_m"))
    parts.append(staff.join(people, "value").select(F.lit("cross.email").alias("key_name"), "value",
                                                   (F.col("_e") + F.col("_m")).alias("occurrences")))
    return reduce(DataFrame.unionByName, parts)


def check_foreign_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Referring rows whose non-NULL value has no target row (one anti join per reference)."""
    parts = []
    for table, col, target, key in FOREIGN_KEYS:
        refs = tables[table].filter(F.col(col).isNotNull()).select(
            F.col(first_column(table)).alias("row_id"), F.col(col).alias("missing_value"))
        keys = tables[target].select(F.col(key).alias("missing_value"))
        parts.append(refs.join(keys, "missing_value", "left_anti").select(
            F.lit(f"{table}.{col}").alias("reference"), "row_id", "missing_value"))
    return reduce(DataFrame.unionByName, parts)


def check_business_rules(employees: DataFrame, locations: DataFrame, weather: DataFrame,
                         membership_types: DataFrame, now: str) -> DataFrame:
    rules = employees.sparkSession.createDataFrame(list(SUPERVISOR_OF.items()), "_etype string, _need string")
    sup = employees.select(F.col("employee_id").alias("supervisor_id"), F.col("employee_type").alias("_stype"),
                           F.col("location_id").alias("_sloc"))
    e = (employees.filter(F.col("supervisor_id").isNotNull())
         .join(sup, "supervisor_id")
         .join(F.broadcast(rules), F.col("employee_type") == F.col("_etype"), "left"))
    role = e.filter(F.col("_need").isNull() | (F.col("_need") != F.col("_stype"))).select(
        F.lit("supervisor_role").alias("rule"), F.lit("employees").alias("table_name"),
        F.col("employee_id").alias("row_id"))
    loc = e.filter((F.col("employee_type") == "Staff") & (F.col("_stype") == "Location Manager")
                   & (F.col("location_id").isNull() | F.col("_sloc").isNull()
                      | (F.col("location_id") != F.col("_sloc")))).select(
        F.lit("supervisor_location").alias("rule"), F.lit("employees").alias("table_name"),
        F.col("employee_id").alias("row_id"))
    mgr = locations.filter(F.col("manager_id").isNotNull() & F.col("manager_start").isNull()).select(
        F.lit("manager_start").alias("rule"), F.lit("locations").alias("table_name"),
        F.col("location_id").alias("row_id"))
    limit = F.to_timestamp_ntz(F.lit(now)) + F.expr("INTERVAL 5 SECONDS")
    wx = weather.filter(F.col("end_time") > limit).select(
        F.lit("weather_future_end").alias("rule"), F.lit("weather_events").alias("table_name"),
        F.col("weather_id").alias("row_id"))
    addon = membership_types.filter(F.col("additional_member_price").isNotNull() & (F.col("base_members") <= 1)).select(
        F.lit("addon_single").alias("rule"), F.lit("membership_types").alias("table_name"),
        F.col("type_id").alias("row_id"))
    return reduce(DataFrame.unionByName, [role, loc, mgr, wx, addon])


def check_domains(tables: dict[str, DataFrame]) -> DataFrame:
    """NOT NULL, text-length and enum-domain violations: (table_name, column_name, rule, row_id)."""
    parts = []
    for table, df in tables.items():
        if table not in NOT_NULL:
            continue
        checks: list[tuple[str, str, Column]] = []
        for col in NOT_NULL[table]:
            checks.append((col, "not_null", F.col(col).isNull()))
        for col, limit in TEXT_LIMITS.get(table, {}).items():
            checks.append((col, f"max_length_{limit}", F.length(col) > limit))
        for name, domain in ENUMS.items():
            t, col = name.split(".")
            if t == table:
                checks.append((col, "enum_domain", F.col(col).isNotNull() & ~F.col(col).isin(*domain)))
        flags = F.array_compact(F.array(*[
            F.when(cond, F.struct(F.lit(col).alias("column_name"), F.lit(rule).alias("rule")))
            for col, rule, cond in checks]))
        parts.append(df.select(F.col(first_column(table)).alias("row_id"), F.explode(flags).alias("v")).select(
            F.lit(table).alias("table_name"), "v.column_name", "v.rule", "row_id"))
    return reduce(DataFrame.unionByName, parts)


def quality_audit(tables: dict[str, DataFrame], now: str) -> DataFrame:
    """All checks as one violations table: (check, table_name, rule, row_id, detail)."""
    c = check_constraints(tables).select(
        F.lit("constraint").alias("check"), F.split("rule", ":").getItem(0).alias("table_name"), "rule", "row_id",
        F.lit(None).cast("string").alias("detail"))
    u = check_unique(tables).select(
        F.lit("unique").alias("check"), F.split("key_name", r"\.").getItem(0).alias("table_name"),
        F.col("key_name").alias("rule"), F.lit(None).cast("long").alias("row_id"),
        F.concat(F.col("value"), F.lit(" x"), F.col("occurrences").cast("string")).alias("detail"))
    f = check_foreign_keys(tables).select(
        F.lit("foreign_key").alias("check"), F.split("reference", r"\.").getItem(0).alias("table_name"),
        F.col("reference").alias("rule"), "row_id", F.col("missing_value").cast("string").alias("detail"))
    b = check_business_rules(tables["employees"], tables["locations"], tables["weather_events"],
                             tables["membership_types"], now).select(
        F.lit("business").alias("check"), "table_name", "rule", "row_id", F.lit(None).cast("string").alias("detail"))
    d = check_domains(tables).select(
        F.lit("domain").alias("check"), "table_name", F.concat_ws(":", "column_name", "rule").alias("rule"), "row_id",
        F.lit(None).cast("string").alias("detail"))
    return reduce(DataFrame.unionByName, [c, u, f, b, d])


# Rules for raw visits: (name, breaking condition). NULL inputs pass, except the date rule.
VISIT_RULES = ["no_visit_date", "negative_amount", "discount_over_price", "unknown_ticket_type", "unknown_member",
               "unknown_employee"]


def validate_visits(visits: DataFrame, ticket_types: DataFrame, members: DataFrame,
                    employees: DataFrame) -> DataFrame:
    """Visits with a ``rules`` array of every rule each breaks (empty when clean).

    Ticket types and employees are dimensions; for the member check, day guests
    get spread non-matching keys so the single scan shuffles evenly.
    """
    tt = ticket_types.select("ticket_type_id", F.lit(True).alias("_tt"))
    emp = employees.select(F.col("employee_id").alias("logged_by_employee_id"), F.lit(True).alias("_emp"))
    mem = members.select(F.col("membership_id").alias("_mkey"), F.lit(True).alias("_mem"))
    rows = (visits.join(tt, "ticket_type_id", "left").join(emp, "logged_by_employee_id", "left")
            .withColumn("_mkey", spread_null_key("membership_id", "visit_id"))
            .join(mem, "_mkey", "left"))
    price, disc = F.col("ticket_price"), F.col("discount_amount")
    flags = F.array_compact(F.array(
        F.when(F.col("visit_date").isNull(), F.lit("no_visit_date")),
        F.when(F.coalesce((price < 0) | (disc < 0), F.lit(False)), F.lit("negative_amount")),
        F.when(F.coalesce(disc > price, F.lit(False)), F.lit("discount_over_price")),
        F.when(F.col("_tt").isNull(), F.lit("unknown_ticket_type")),
        F.when(F.col("membership_id").isNotNull() & F.col("_mem").isNull(), F.lit("unknown_member")),
        F.when(F.col("logged_by_employee_id").isNotNull() & F.col("_emp").isNull(), F.lit("unknown_employee")),
    ))
    return rows.select(*[F.col(c) for c in visits.columns], flags.alias("rules"))


CHECK_CONSTRAINTS_SQL = """
SELECT 'employees:termination_date>=hire_date' AS rule, employee_id AS row_id FROM employees WHERE NOT (termination_date >= hire_date)
UNION ALL SELECT 'employees:hire_date>=birth_date+16y', employee_id FROM employees WHERE NOT (hire_date >= birth_date + INTERVAL 16 YEAR)
UNION ALL SELECT 'employees:hourly_rate>=0', employee_id FROM employees WHERE NOT (hourly_rate >= 0)
UNION ALL SELECT 'rides:max_weight>=0', ride_id FROM rides WHERE NOT (max_weight >= 0)
UNION ALL SELECT 'rides:min_height>=0', ride_id FROM rides WHERE NOT (min_height >= 0)
UNION ALL SELECT 'rides:capacity>=0', ride_id FROM rides WHERE NOT (capacity >= 0)
UNION ALL SELECT 'work_orders:start_date>=report_date', maintenance_id FROM work_orders WHERE NOT (start_date >= report_date)
UNION ALL SELECT 'work_orders:end_date>=start_date', maintenance_id FROM work_orders WHERE NOT (end_date >= start_date)
UNION ALL SELECT 'work_orders:cost>=0', maintenance_id FROM work_orders WHERE NOT (cost >= 0)
UNION ALL SELECT 'membership_types:base_price>=0', type_id FROM membership_types WHERE NOT (base_price >= 0)
UNION ALL SELECT 'membership_types:guest_pass_limit>=0', type_id FROM membership_types WHERE NOT (guest_pass_limit >= 0)
UNION ALL SELECT 'members:end_date>start_date', membership_id FROM members WHERE NOT (end_date > start_date)
UNION ALL SELECT 'members:guest_passes_remaining>=0', membership_id FROM members WHERE NOT (guest_passes_remaining >= 0)
UNION ALL SELECT 'ticket_types:base_price>=0', ticket_type_id FROM ticket_types WHERE NOT (base_price >= 0)
UNION ALL SELECT 'visits:ticket_price>=0', visit_id FROM visits WHERE NOT (ticket_price >= 0)
UNION ALL SELECT 'visits:discount_amount>=0', visit_id FROM visits WHERE NOT (discount_amount >= 0)
UNION ALL SELECT 'visits:discount_amount<=ticket_price', visit_id FROM visits WHERE NOT (discount_amount <= ticket_price)
UNION ALL SELECT 'weather_events:end_time>=event_date', weather_id FROM weather_events WHERE NOT (end_time >= event_date)
UNION ALL SELECT 'promotions:end_date>=start_date', event_id FROM promotions WHERE NOT (end_date >= start_date)
UNION ALL SELECT 'promotions:discount_percent between 0 and 100', event_id FROM promotions WHERE NOT (discount_percent BETWEEN 0 AND 100)
"""


def _dup_sql(table: str, key_name: str, expr: str) -> str:
    return (f"SELECT '{key_name}' AS key_name, v AS value, count(*) AS occurrences FROM "
            f"(SELECT {expr} AS v FROM {table}) WHERE v IS NOT NULL GROUP BY v HAVING count(*) > 1")


def _unique_sql() -> str:
    fold_sql = "strip_accents(lower({}))"
    parts = []
    for table in ["locations", "employees", "rides", "ticket_types", "membership_types", "promotions",
                  "weather_events", "members", "visits", "work_orders"]:
        key = first_column(table)
        parts.append(_dup_sql(table, f"{table}.{key}", f"CAST({key} AS VARCHAR)"))
        for col in [f.name for f in SCHEMAS[table].fields if f.name.startswith("public_")]:
            parts.append(_dup_sql(table, f"{table}.{col}", fold_sql.format(col)))
    for table, col in [("locations", "location_name"), ("ticket_types", "type_name"),
                       ("membership_types", "type_name"), ("promotions", "event_name"),
                       ("employees", "email"), ("members", "email")]:
        parts.append(_dup_sql(table, f"{table}.{col}", fold_sql.format(col)))
    parts.append(_dup_sql("(SELECT type_id, unnest(blackout_dates) AS b FROM membership_types)",
                          "membership_types.blackout",
                          "CAST(type_id AS VARCHAR) || '|' || strftime(b.blackout_date, '%Y-%m-%d')"))
    parts.append(
        "SELECT 'cross.email', e.v, e.n + m.n FROM "
        "(SELECT strip_accents(lower(email)) AS v, count(*) AS n FROM employees WHERE email IS NOT NULL GROUP BY 1) e "
        "JOIN (SELECT strip_accents(lower(email)) AS v, count(*) AS n FROM members WHERE email IS NOT NULL GROUP BY 1) m "
        "ON e.v = m.v")
    return "\nUNION ALL\n".join(parts)


CHECK_UNIQUE_SQL = _unique_sql()

CHECK_FOREIGN_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}.{c}' AS reference, {first_column(t)} AS row_id, {c} AS missing_value FROM {t} "
    f"WHERE {c} IS NOT NULL AND {c} NOT IN (SELECT {k} FROM {tt} WHERE {k} IS NOT NULL)"
    for t, c, tt, k in FOREIGN_KEYS
)

CHECK_BUSINESS_RULES_SQL = """
WITH rules(etype, need) AS (VALUES ('Staff','Location Manager'), ('Location Manager','Park Manager'),
  ('Maintenance','Park Manager'), ('Park Manager','Admin')),
e AS (SELECT e.employee_id, e.employee_type, e.location_id, s.employee_type AS stype, s.location_id AS sloc, r.need
      FROM employees e JOIN employees s ON s.employee_id = e.supervisor_id LEFT JOIN rules r ON r.etype = e.employee_type)
SELECT 'supervisor_role' AS rule, 'employees' AS table_name, employee_id AS row_id FROM e WHERE need IS NULL OR need <> stype
UNION ALL
SELECT 'supervisor_location', 'employees', employee_id FROM e
  WHERE employee_type = 'Staff' AND stype = 'Location Manager' AND (location_id IS NULL OR sloc IS NULL OR location_id <> sloc)
UNION ALL
SELECT 'manager_start', 'locations', location_id FROM locations WHERE manager_id IS NOT NULL AND manager_start IS NULL
UNION ALL
SELECT 'weather_future_end', 'weather_events', weather_id FROM weather_events WHERE end_time > TIMESTAMP '2026-01-01 00:00:05'
UNION ALL
SELECT 'addon_single', 'membership_types', type_id FROM membership_types WHERE additional_member_price IS NOT NULL AND base_members <= 1
"""

INGEST_VISITS_SQL = """
SELECT visit_id, 'no_visit_date' AS rule FROM visits WHERE visit_date IS NULL
UNION ALL SELECT visit_id, 'negative_amount' FROM visits WHERE ticket_price < 0 OR discount_amount < 0
UNION ALL SELECT visit_id, 'discount_over_price' FROM visits WHERE discount_amount > ticket_price
UNION ALL SELECT visit_id, 'unknown_ticket_type' FROM visits WHERE ticket_type_id NOT IN (SELECT ticket_type_id FROM ticket_types)
UNION ALL SELECT visit_id, 'unknown_member' FROM visits WHERE membership_id IS NOT NULL
  AND membership_id NOT IN (SELECT membership_id FROM members)
UNION ALL SELECT visit_id, 'unknown_employee' FROM visits WHERE logged_by_employee_id IS NOT NULL
  AND logged_by_employee_id NOT IN (SELECT employee_id FROM employees)
"""

LOAD_TYPED_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}" for t in SCHEMAS
)
