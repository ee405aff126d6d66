"""Members and households: searches, rosters, histories, activity and renewal quotes.

A household is ``coalesce(primary_member_id, membership_id)``: households are
one level deep, so a dependent whose primary is missing still groups with the
other dependents of that id. Most visits are day guests with a NULL
``membership_id``; those rows are filtered out before any member join so they
never reach a member shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.contacts import masked_phone, phone_digits, phone_display
from ..functions.filters import matching
from ..functions.ordering import spread_null_key
from ..functions.text import any_contains, full_name, us_date


def household_id() -> Column:
    return F.coalesce(F.col("primary_member_id"), F.col("membership_id"))


def add_one_year(col: Column) -> Column:
    """One year later, where Feb 29 plus a year is Mar 1."""
    return F.date_add(F.add_months(F.trunc(col, "month"), 12), F.dayofmonth(col) - 1)


def household_search(members: DataFrame, term: str, tier: int | None = None, valid_on: str | None = None) -> DataFrame:
    """Every member of each household in which someone matches ``term``.

    ``tier`` and ``valid_on`` (a day that the membership lasts to) narrow the members shown, not the search.
    """
    m = members.withColumn("household_id", household_id()).withColumn("matched", any_contains(
        ["first_name", "last_name", full_name("first_name", "last_name"), "email", "phone_number",
         "public_membership_id", F.col("membership_id").cast("string")], term))
    hit_households = m.filter("matched").select("household_id").distinct()
    shown = matching(m.join(hit_households, "household_id", "left_semi"), type_id=tier)
    if valid_on:
        shown = shown.filter(F.col("end_date") >= F.to_date(F.lit(valid_on)))
    return shown.select("membership_id", "household_id", "matched")


def gate_member_search(members: DataFrame, as_of: str, id_term: str | None = None, phone_term: str | None = None,
                       email_term: str | None = None, name_term: str | None = None) -> DataFrame:
    """Active members matching by id, phone or e-mail prefix or name substring, with their active household."""
    active = members.filter(F.col("end_date") >= F.to_date(F.lit(as_of))).withColumn("household_id", household_id())
    cond = F.lit(False)
    if id_term:
        cond = cond | F.coalesce(F.lower("public_membership_id").startswith(id_term.strip().lower()), F.lit(False))
    if phone_term:
        cond = cond | phone_digits("phone_number").startswith(phone_term.strip().lower())
    if email_term:
        cond = cond | F.coalesce(F.lower("email"), F.lit("")).startswith(email_term.strip().lower())
    if name_term:
        cond = cond | F.coalesce(F.lower(full_name("first_name", "last_name")).contains(name_term.strip().lower()),
                                 F.lit(False))
    hits = active.filter(cond).select("household_id").distinct()
    return active.join(hits, "household_id", "left_semi").select("membership_id", "household_id")


def household_roster(members: DataFrame) -> DataFrame:
    """For each member, the others of their household: primary first, then by id.

    A member's list is the household's order with the member taken out, so the
    position is the other's place in the household minus one when the member
    comes before it. Each window partition is one household.
    """
    m = members.select("membership_id", "primary_member_id").withColumn("household_id", household_id())
    w = Window.partitionBy("household_id").orderBy(F.col("primary_member_id").isNotNull(), F.col("membership_id"))
    ranked = m.withColumn("_r", F.row_number().over(w))
    me = ranked.select("household_id", "membership_id", F.col("_r").alias("_my_r"))
    other = ranked.select("household_id", F.col("membership_id").alias("other_id"),
                          F.col("primary_member_id").isNull().alias("other_is_primary"), F.col("_r").alias("_other_r"))
    pairs = me.join(other, "household_id").filter(F.col("membership_id") != F.col("other_id"))
    position = F.col("_other_r") - F.when(F.col("_my_r") < F.col("_other_r"), 1).otherwise(0)
    return pairs.select("membership_id", "other_id", "other_is_primary", position.cast("int").alias("position"))


def household_visit_history(visits: DataFrame, members: DataFrame, ticket_types: DataFrame,
                            employees: DataFrame) -> DataFrame:
    """Per household, party, ticket type and staff name: first visit, party size, amount paid.

    Visits are first reduced per (member, party, ticket type, staff id) so the
    member join sees one row per group, not one per visit.
    """
    amount = F.col("ticket_price") - F.col("discount_amount")
    pre = (
        visits.filter(F.col("membership_id").isNotNull() & F.col("visit_group_id").isNotNull())
        .groupBy("membership_id", "visit_group_id", "ticket_type_id", "logged_by_employee_id")
        .agg(F.min("visit_id").alias("_vid"), F.min("visit_date").alias("_at"), F.count(F.lit(1)).alias("_n"),
             F.sum(amount).alias("_paid"))
    )
    hh = members.select("membership_id", household_id().alias("household_id"))
    tt = ticket_types.select("ticket_type_id", "type_name")
    staff = employees.select(F.col("employee_id").alias("logged_by_employee_id"),
                             full_name("first_name", "last_name").alias("staff_name"))
    rows = pre.join(hh, "membership_id").join(tt, "ticket_type_id").join(staff, "logged_by_employee_id", "left")
    return rows.groupBy("household_id", "visit_group_id", "type_name", "staff_name").agg(
        F.min("_vid").alias("first_visit_id"), F.min("_at").alias("first_visit_at"),
        F.sum("_n").cast("long").alias("party_size"), F.sum("_paid").cast("decimal(20,2)").alias("total_paid"),
    )


def member_visit_stats(visits: DataFrame) -> DataFrame:
    return visits.filter(F.col("membership_id").isNotNull()).groupBy("membership_id").agg(
        F.count(F.lit(1)).alias("visits"), F.max("visit_date").alias("last_visit")
    )


def member_activity(members: DataFrame, visits: DataFrame, as_of: str) -> DataFrame:
    d = F.to_date(F.lit(as_of))
    rows = members.join(member_visit_stats(visits), "membership_id", "left")
    return rows.select(
        "membership_id",
        F.when(F.col("end_date") >= d, "Active").otherwise("Expired").alias("status"),
        F.coalesce("visits", F.lit(0)).cast("long").alias("visits"),
        "last_visit",
        F.year("start_date").alias("member_since"),
        F.greatest(F.lit(0), F.datediff("end_date", d)).alias("days_left"),
        (d >= F.date_sub("end_date", 60)).alias("can_renew"),
    )


MEMBER_SORT_KEYS = ["membership_id", "first_name", "last_name", "email", "tier_name", "start_date", "end_date",
                    "visit_count", "status"]


def member_directory(members: DataFrame, membership_types: DataFrame, visits: DataFrame, as_of: str,
                     tier: int | None = None, status: str | None = None, sort: str | None = None,
                     descending: bool = False) -> DataFrame:
    """Members with tier, ``MM/dd/yyyy`` term dates, visit count and status on ``as_of``.

    Optional filters on tier and status; with ``sort`` (one of
    ``MEMBER_SORT_KEYS``; others keep the default) a ``position`` column orders
    the listing, ties by lower id, through a distributed sort.
    """
    d = F.to_date(F.lit(as_of))
    tiers = membership_types.select("type_id", F.col("type_name").alias("tier_name"))
    rows = members.join(tiers, "type_id", "left").join(member_visit_stats(visits), "membership_id", "left")
    rows = rows.select(
        "membership_id", "first_name", "last_name", "email", "tier_name", "start_date", "end_date", "type_id",
        us_date("start_date").alias("start_text"), us_date("end_date").alias("end_text"),
        F.coalesce("visits", F.lit(0)).cast("long").alias("visit_count"),
        F.when(F.col("end_date") >= d, "Active").otherwise("Expired").alias("status"),
    )
    if tier is not None:
        rows = rows.filter(F.col("type_id") == F.lit(tier))
    if status:
        rows = rows.filter(F.col("status") == F.lit(status))
    cols = ["membership_id", "first_name", "last_name", "email", "tier_name", "start_text", "end_text",
            "visit_count", "status"]
    if sort is None:
        return rows.select(*cols)
    from ..functions.ordering import global_position

    key = F.col(sort if sort in MEMBER_SORT_KEYS else "membership_id")
    order = [key.desc_nulls_last() if descending else key.asc_nulls_first(), F.col("membership_id")]
    return global_position(rows, order, "position").select(*cols, "position")


def member_summary(members: DataFrame, as_of: str) -> DataFrame:
    d = F.to_date(F.lit(as_of))
    return members.groupBy().agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("end_date") >= d).alias("active"),
        F.count_if(~(F.col("end_date") >= d) | F.col("end_date").isNull()).alias("expired"),
    )


def clean_contacts(members: DataFrame) -> DataFrame:
    return members.select("membership_id", phone_digits("phone_number").alias("match_key"),
                          phone_display("phone_number").alias("phone_display"))


def masked_export(members: DataFrame) -> DataFrame:
    return members.select(
        "membership_id", F.upper(F.substring("public_membership_id", 1, 8)).alias("short_id"),
        masked_phone("phone_number").alias("masked_phone"), "last_name", "end_date",
    )


def lookup_records(members: DataFrame, pairs: DataFrame | None = None) -> DataFrame:
    """Resolve (public-id prefix, e-mail) pairs to members.

    Without ``pairs``, every member with an e-mail supplies its own short code.
    The join is on the normalised e-mail; the prefix is a residual condition.
    """
    if pairs is None:
        pairs = members.filter(F.col("email").isNotNull()).select(
            F.upper(F.substring("public_membership_id", 1, 8)).alias("prefix"), "email").distinct()
    keyed_pairs = pairs.withColumn("_k", F.lower(F.trim("email")))
    keyed_members = members.filter(F.col("email").isNotNull()).select(
        "membership_id", "public_membership_id", F.lower(F.trim("email")).alias("_k"))
    return keyed_pairs.join(keyed_members, "_k").filter(
        F.lower("public_membership_id").startswith(F.lower("prefix"))
    ).select("prefix", "email", "membership_id")


def renewal_quotes(members: DataFrame, membership_types: DataFrame, as_of: str) -> DataFrame:
    """Per household primary: eligibility on ``as_of``, the new term and the price for today's size."""
    d = F.to_date(F.lit(as_of))
    dependents = members.filter(F.col("primary_member_id").isNotNull()).groupBy(
        F.col("primary_member_id").alias("membership_id")).agg(F.count(F.lit(1)).alias("_deps"))
    primaries = members.filter(F.col("primary_member_id").isNull())
    tiers = membership_types.select("type_id", "base_price", "base_members", "additional_member_price")
    rows = primaries.join(dependents, "membership_id", "left").join(tiers, "type_id", "left")
    people = (F.lit(1) + F.coalesce("_deps", F.lit(0))).cast("long")
    new_start = F.greatest(F.col("end_date"), d)
    extra = F.greatest(F.lit(0), people - F.col("base_members"))
    price = F.col("base_price") + extra * F.coalesce("additional_member_price", F.lit(0).cast("decimal(10,2)"))
    return rows.select(
        "membership_id", "end_date", (d >= F.date_sub("end_date", 60)).alias("eligible"),
        new_start.alias("new_start"), add_one_year(new_start).alias("new_end"), people.alias("people"),
        price.cast("decimal(12,2)").alias("price"),
    )


def visit_detail_log(visits: DataFrame, ticket_types: DataFrame, members: DataFrame,
                     employees: DataFrame) -> DataFrame:
    """Every visit with ticket name, visitor or ``Day Guest``, member id or ``N/A``, staff or ``System``.

    Day-guest rows (NULL member) get spread, non-matching join keys, so one scan
    of the visits feeds the member join without piling them into one partition.
    """
    tt = ticket_types.select("ticket_type_id", F.col("type_name").alias("ticket_name"))
    staff = employees.select(F.col("employee_id").alias("logged_by_employee_id"),
                             full_name("first_name", "last_name").alias("_staff"))
    who = members.select(F.col("membership_id").alias("_mkey"), full_name("first_name", "last_name").alias("_visitor"),
                         F.col("public_membership_id").alias("_pub"), F.lit(True).alias("_known"))
    rows = (visits.join(tt, "ticket_type_id", "left").join(staff, "logged_by_employee_id", "left")
            .withColumn("_mkey", spread_null_key("membership_id", "visit_id"))
            .join(who, "_mkey", "left"))
    return rows.select(
        "visit_id", "visit_date", "ticket_name",
        F.when(F.col("_known"), F.col("_visitor")).otherwise("Day Guest").alias("visitor"),
        F.coalesce("_pub", F.lit("N/A")).alias("member_public_id"),
        F.coalesce("_staff", F.lit("System")).alias("staff"),
        (F.col("ticket_price") - F.col("discount_amount")).cast("decimal(11,2)").alias("net_paid"),
    )


def active_weather_alerts(visits: DataFrame, weather: DataFrame) -> DataFrame:
    """Weather events in force at each visit's entry time.

    An interval join made an equi-join: each event is expanded to the calendar
    days it spans (open-ended events up to the last visit day), joined on the
    visit's day, and the exact time condition is applied as a residual.
    """
    # One scalar: the last visit day bounds the span of events that are still going.
    last_day = visits.agg(F.max(F.to_date("visit_date"))).first()[0]
    horizon = F.lit(last_day) if last_day is not None else F.to_date("event_date")
    valid = weather.filter(F.col("end_time").isNull() | (F.col("end_time") >= F.col("event_date")))
    end_day = F.coalesce(F.to_date("end_time"), horizon)
    spans = valid.select(
        "weather_id", "weather_type", "park_closure", "event_date", "end_time",
        F.explode(F.sequence(F.to_date("event_date"), F.greatest(F.to_date("event_date"), end_day))).alias("_day"),
    )
    v = visits.filter(F.col("visit_date").isNotNull()).select("visit_id", "visit_date",
                                                              F.to_date("visit_date").alias("_day"))
    hits = v.join(spans, "_day").filter(
        (F.col("event_date") <= F.col("visit_date"))
        & (F.col("end_time").isNull() | (F.col("end_time") >= F.col("visit_date")))
    )
    return hits.select("visit_id", "weather_id", "weather_type",
                       F.when(F.col("park_closure"), "closure").otherwise("warning").alias("alert"))


HOUSEHOLD_SEARCH_SQL = """
WITH m AS (SELECT *, coalesce(primary_member_id, membership_id) AS household_id,
  coalesce(contains(strip_accents(lower(first_name)), 'ara'), false) OR coalesce(contains(strip_accents(lower(last_name)), 'ara'), false)
  OR coalesce(contains(strip_accents(lower(first_name || ' ' || last_name)), 'ara'), false)
  OR coalesce(contains(strip_accents(lower(email)), 'ara'), false) OR coalesce(contains(strip_accents(lower(phone_number)), 'ara'), false)
  OR coalesce(contains(strip_accents(lower(public_membership_id)), 'ara'), false)
  OR contains(CAST(membership_id AS VARCHAR), 'ara') AS matched FROM members)
SELECT membership_id, household_id, matched FROM m WHERE household_id IN (SELECT household_id FROM m WHERE matched)
"""

GATE_MEMBER_SEARCH_SQL = """
WITH a AS (SELECT *, coalesce(primary_member_id, membership_id) AS household_id FROM members WHERE end_date >= DATE '2025-06-30'),
h AS (SELECT household_id FROM a WHERE starts_with(lower(public_membership_id), 'a1')
   OR starts_with(coalesce(regexp_replace(phone_number, '[^0-9]', '', 'g'), ''), '5552')
   OR starts_with(coalesce(lower(email), ''), 'ka')
   OR contains(lower(first_name || ' ' || last_name), 'ren'))
SELECT membership_id, household_id FROM a WHERE household_id IN (SELECT household_id FROM h)
"""

HOUSEHOLD_ROSTER_SQL = """
WITH m AS (SELECT membership_id, primary_member_id, coalesce(primary_member_id, membership_id) AS h FROM members)
SELECT a.membership_id, b.membership_id AS other_id, b.primary_member_id IS NULL AS other_is_primary,
  CAST(row_number() OVER (PARTITION BY a.membership_id ORDER BY b.primary_member_id IS NOT NULL, b.membership_id) AS INTEGER) AS position
FROM m a JOIN m b ON a.h = b.h AND a.membership_id <> b.membership_id
"""

HOUSEHOLD_VISIT_HISTORY_SQL = """
SELECT coalesce(m.primary_member_id, m.membership_id) AS household_id, v.visit_group_id, t.type_name,
  e.first_name || ' ' || e.last_name AS staff_name, min(v.visit_id) AS first_visit_id, min(v.visit_date) AS first_visit_at,
  count(*) AS party_size, CAST(sum(v.ticket_price - v.discount_amount) AS DECIMAL(20,2)) AS total_paid
FROM visits v JOIN members m ON m.membership_id = v.membership_id JOIN ticket_types t ON t.ticket_type_id = v.ticket_type_id
LEFT JOIN employees e ON e.employee_id = v.logged_by_employee_id
WHERE v.visit_group_id IS NOT NULL GROUP BY 1, 2, 3, 4
"""

MEMBER_ACTIVITY_SQL = """
WITH s AS (SELECT membership_id, count(*) AS n, max(visit_date) AS last_visit FROM visits WHERE membership_id IS NOT NULL GROUP BY 1)
SELECT m.membership_id, CASE WHEN m.end_date >= DATE '2025-06-30' THEN 'Active' ELSE 'Expired' END AS status,
  coalesce(s.n, 0) AS visits, s.last_visit, CAST(year(m.start_date) AS INTEGER) AS member_since,
  CAST(greatest(0, m.end_date - DATE '2025-06-30') AS INTEGER) AS days_left,
  DATE '2025-06-30' >= m.end_date - INTERVAL 60 DAY AS can_renew
FROM members m LEFT JOIN s USING (membership_id)
"""

MEMBER_DIRECTORY_SQL = """
WITH s AS (SELECT membership_id, count(*) AS n FROM visits WHERE membership_id IS NOT NULL GROUP BY 1)
SELECT m.membership_id, m.first_name, m.last_name, m.email, t.type_name AS tier_name,
  strftime(m.start_date, '%m/%d/%Y') AS start_text, strftime(m.end_date, '%m/%d/%Y') AS end_text,
  coalesce(s.n, 0) AS visit_count, CASE WHEN m.end_date >= DATE '2025-06-30' THEN 'Active' ELSE 'Expired' END AS status
FROM members m LEFT JOIN membership_types t USING (type_id) LEFT JOIN s USING (membership_id)
"""

MEMBER_SUMMARY_SQL = """
SELECT count(*) AS total, count(*) FILTER (WHERE end_date >= DATE '2025-06-30') AS active,
  count(*) FILTER (WHERE NOT (end_date >= DATE '2025-06-30') OR end_date IS NULL) AS expired FROM members
"""

CLEAN_CONTACTS_SQL = """
WITH d AS (SELECT membership_id, phone_number AS p, coalesce(regexp_replace(phone_number, '[^0-9]', '', 'g'), '') AS k FROM members)
SELECT membership_id, k AS match_key,
  CASE WHEN p IS NULL OR p = '' THEN NULL
       WHEN length(k) = 10 THEN '(' || k[1:3] || ') ' || k[4:6] || '-' || k[7:10]
       ELSE substr(p, 1, 15) END AS phone_display
FROM d
"""

MASKED_EXPORT_SQL = """
WITH d AS (SELECT *, coalesce(regexp_replace(phone_number, '[^0-9]', '', 'g'), '') AS k FROM members)
SELECT membership_id, upper(substr(public_membership_id, 1, 8)) AS short_id,
  CASE WHEN phone_number IS NULL OR phone_number = '' THEN 'N/A'
       WHEN length(k) = 10 THEN '(***) ***-' || right(k, 4)
       WHEN length(k) > 4 THEN repeat('*', length(k) - 4) || '-' || right(k, 4)
       ELSE phone_number END AS masked_phone,
  last_name, end_date
FROM d
"""

LOOKUP_RECORDS_SQL = """
WITH p AS (SELECT DISTINCT upper(substr(public_membership_id, 1, 8)) AS prefix, email FROM members WHERE email IS NOT NULL)
SELECT p.prefix, p.email, m.membership_id FROM p JOIN members m
  ON lower(trim(m.email)) = lower(trim(p.email)) AND starts_with(lower(m.public_membership_id), lower(p.prefix))
"""

RENEWAL_QUOTES_SQL = """
WITH d AS (SELECT primary_member_id AS membership_id, count(*) AS n FROM members WHERE primary_member_id IS NOT NULL GROUP BY 1),
p AS (SELECT m.*, 1 + coalesce(d.n, 0) AS people, greatest(m.end_date, DATE '2025-06-30') AS ns
      FROM members m LEFT JOIN d USING (membership_id) WHERE m.primary_member_id IS NULL)
SELECT p.membership_id, p.end_date, DATE '2025-06-30' >= p.end_date - INTERVAL 60 DAY AS eligible,
  p.ns AS new_start,
  CAST(date_trunc('month', p.ns) + INTERVAL 12 MONTH + (day(p.ns) - 1) * INTERVAL 1 DAY AS DATE) AS new_end,
  CAST(p.people AS BIGINT) AS people,
  CAST(t.base_price + greatest(0, p.people - t.base_members) * coalesce(t.additional_member_price, 0) AS DECIMAL(12,2)) AS price
FROM p LEFT JOIN membership_types t USING (type_id)
"""

VISIT_DETAIL_LOG_SQL = """
SELECT v.visit_id, v.visit_date, t.type_name AS ticket_name,
  CASE WHEN m.membership_id IS NOT NULL THEN m.first_name || ' ' || m.last_name ELSE 'Day Guest' END AS visitor,
  coalesce(m.public_membership_id, 'N/A') AS member_public_id,
  CASE WHEN e.employee_id IS NOT NULL THEN e.first_name || ' ' || e.last_name ELSE 'System' END AS staff,
  CAST(v.ticket_price - v.discount_amount AS DECIMAL(11,2)) AS net_paid
FROM visits v LEFT JOIN ticket_types t USING (ticket_type_id) LEFT JOIN members m ON m.membership_id = v.membership_id
LEFT JOIN employees e ON e.employee_id = v.logged_by_employee_id
"""

ACTIVE_WEATHER_ALERTS_SQL = """
SELECT v.visit_id, w.weather_id, w.weather_type, CASE WHEN w.park_closure THEN 'closure' ELSE 'warning' END AS alert
FROM visits v JOIN weather_events w ON w.event_date <= v.visit_date AND (w.end_time IS NULL OR w.end_time >= v.visit_date)
WHERE v.visit_date IS NOT NULL
"""


def party_receipts(visits: DataFrame, members: DataFrame, membership_types: DataFrame,
                   employees: DataFrame) -> DataFrame:
    """One nested receipt per member party.

    The receipt names the household's primary member (even when absent), their
    tier and masked phone, the staff member who logged the party, the other
    members who came (sorted by id) and the number of guests. Guest rows carry
    the host's ``membership_id``, so guests are the rows beyond one per member.
    Day-guest parties have no receipt. Visits are first reduced to one row per
    (party, member), so a party's list holds one entry per attending member.
    """
    per_member = (
        visits.filter(F.col("membership_id").isNotNull() & F.col("visit_group_id").isNotNull())
        .groupBy("visit_group_id", "membership_id")
        .agg(F.count(F.lit(1)).alias("_rows"), F.min("visit_date").alias("_at"),
             F.min("logged_by_employee_id").alias("_emp"))
    )
    who = members.select("membership_id", household_id().alias("household_id"),
                         full_name("first_name", "last_name").alias("name"))
    rows = per_member.join(who, "membership_id", "left")
    party = rows.groupBy("visit_group_id").agg(
        F.min("_at").alias("visited_at"), F.min("_emp").alias("_emp"),
        F.min("household_id").alias("household_id"),
        F.sum("_rows").alias("_rows"), F.count(F.lit(1)).alias("_members"),
        F.array_sort(F.collect_list(F.struct("membership_id", "name"))).alias("_attendees"),
    )
    primary = members.select(F.col("membership_id").alias("household_id"),
                             full_name("first_name", "last_name").alias("primary_name"),
                             masked_phone("phone_number").alias("masked_phone"), "type_id")
    tiers = membership_types.select("type_id", F.col("type_name").alias("tier_name"))
    staff = employees.select(F.col("employee_id").alias("_emp"), full_name("first_name", "last_name").alias("staff"))
    out = party.join(primary, "household_id", "left").join(tiers, "type_id", "left").join(staff, "_emp", "left")
    return out.select(
        "visit_group_id", "household_id", "primary_name", "tier_name", "masked_phone",
        F.coalesce("staff", F.lit("System")).alias("staff"), "visited_at",
        F.filter("_attendees", lambda a: a["membership_id"] != F.col("household_id")).alias("other_attendees"),
        (F.col("_rows") - F.col("_members")).alias("guests"),
    )


def visit_log(visits: DataFrame, ticket_types: DataFrame, members: DataFrame, employees: DataFrame,
              bucket_start: str, bucket_end: str) -> DataFrame:
    """Visits in one half-open time bucket [start, end), with names as in ``visit_detail_log``.

    The bucket is a range on the stored timestamp, pushed to the scan.
    """
    start = F.to_timestamp_ntz(F.lit(bucket_start))
    end = F.to_timestamp_ntz(F.lit(bucket_end))
    in_bucket = visits.filter((F.col("visit_date") >= start) & (F.col("visit_date") < end))
    return visit_detail_log(in_bucket, ticket_types, members, employees)


VISIT_LOG_SQL = """
SELECT v.visit_id, v.visit_date, t.type_name AS ticket_name,
  CASE WHEN m.membership_id IS NOT NULL THEN m.first_name || ' ' || m.last_name ELSE 'Day Guest' END AS visitor,
  coalesce(m.public_membership_id, 'N/A') AS member_public_id,
  CASE WHEN e.employee_id IS NOT NULL THEN e.first_name || ' ' || e.last_name ELSE 'System' END AS staff,
  CAST(v.ticket_price - v.discount_amount AS DECIMAL(11,2)) AS net_paid
FROM visits v LEFT JOIN ticket_types t USING (ticket_type_id) LEFT JOIN members m ON m.membership_id = v.membership_id
LEFT JOIN employees e ON e.employee_id = v.logged_by_employee_id
WHERE v.visit_date >= TIMESTAMP '2025-06-30 00:00:00' AND v.visit_date < TIMESTAMP '2025-07-01 00:00:00'
"""
