"""Membership transactions: enrolment, renewal, payment methods and the purchase ledger.

Prices: ``base_price + max(0, people - base_members) * coalesce(add-on, 0)``.
Terms last one year; Feb 29 plus a year is Mar 1. In-park enrolment ends a day
earlier than online enrolment. New keys follow the stored maximum in a
distributed order; public ids are hashes of the request, so reruns agree.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.ordering import global_position
from ..session import checkpoint_dir
from .members import add_one_year, household_id


def _public_id(prefix: str, *cols: Column) -> Column:
    h = F.sha2(F.concat_ws("|", F.lit(prefix), *[c.cast("string") for c in cols]), 256)
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


def household_price(people: Column) -> Column:
    extra = F.greatest(F.lit(0), people - F.col("base_members"))
    return (F.col("base_price") + extra * F.coalesce("additional_member_price", F.lit(0).cast("decimal(10,2)"))) \
        .cast("decimal(12,2)")


def _norm_email(col: str) -> Column:
    return F.lower(F.trim(F.col(col)))


def enroll_members(applications: DataFrame, members: DataFrame, membership_types: DataFrame,
                   employees: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Enrol households from applications.

    ``applications``: seq, ts, channel ('online' or 'in_park'), type_id,
    first_name, last_name, email, phone_number, date_of_birth, dependents
    (array of first_name, last_name, date_of_birth). An application is refused
    when its tier is unknown (online: also inactive), when its e-mail is
    missing or already used by a member (online: also by an employee), or when
    an earlier valid application in the batch claimed the same e-mail. Dependents get
    no e-mail or phone. Returns (new member rows, new ledger rows, one row per
    application with status and reason).
    """
    apps = applications.dropDuplicates(["seq"])
    tiers = membership_types.select("type_id", "type_name", "base_price", "base_members", "additional_member_price",
                                    F.col("is_active").alias("_tier_active"))
    used_members = members.filter(F.col("email").isNotNull()).select(_norm_email("email").alias("_e")).distinct() \
        .withColumn("_member_clash", F.lit(True))
    used_staff = employees.filter(F.col("email").isNotNull()).select(_norm_email("email").alias("_e")).distinct() \
        .withColumn("_staff_clash", F.lit(True))
    a = apps.withColumn("_e", _norm_email("email"))
    a = a.join(tiers, "type_id", "left").join(used_members, "_e", "left").join(used_staff, "_e", "left")
    online = F.col("channel") == "online"
    reason = (F.when(F.col("base_price").isNull(), "unknown_tier")
              .when(online & ~F.coalesce(F.col("_tier_active"), F.lit(False)), "inactive_tier")
              .when(F.col("_e").isNull() | (F.col("_e") == ""), "missing_email")
              .when(F.col("_member_clash").isNotNull(), "email_in_use")
              .when(online & F.col("_staff_clash").isNotNull(), "email_in_use"))
    a = a.withColumn("reason", reason)
    # Only an application that is valid otherwise claims its e-mail.
    first_claim = a.filter(F.col("reason").isNull()).groupBy("_e").agg(F.min("seq").alias("_first"))
    a = a.join(first_claim, "_e", "left").withColumn(
        "reason", F.coalesce("reason", F.when(F.col("seq") != F.col("_first"), "duplicate_email")))
    people = (F.lit(1) + F.coalesce(F.size("dependents"), F.lit(0))).cast("long")
    start = F.to_date("ts")
    end = F.when(online, add_one_year(start)).otherwise(F.date_sub(add_one_year(start), 1))
    ok = a.filter(F.col("reason").isNull()).select(
        "seq", "ts", "type_id", "type_name", "first_name", "last_name", "email", "phone_number", "date_of_birth",
        "dependents", people.alias("people"), start.alias("start_date"), end.alias("end_date"),
        household_price(people).alias("price"))
    # One new row per person: position 0 is the primary, then each dependent.
    persons = ok.select("*", F.posexplode(F.concat(
        F.array(F.struct(F.col("first_name"), F.col("last_name"), F.col("date_of_birth"))),
        F.coalesce(F.col("dependents"), F.array().cast(
            "array<struct<first_name:string,last_name:string,date_of_birth:date>>")))).alias("_pos", "_p"))
    top = members.agg(F.coalesce(F.max("membership_id"), F.lit(0))).first()[0]
    numbered = global_position(persons, [F.col("seq"), F.col("_pos")], "_n").withColumn(
        "membership_id", (F.lit(top) + F.col("_n")).cast("long"))
    primary_ids = numbered.filter(F.col("_pos") == 0).select("seq", F.col("membership_id").alias("_primary"))
    rows = numbered.join(primary_ids, "seq")
    is_primary = F.col("_pos") == 0
    new_members = rows.select(
        "membership_id", _public_id("member", F.col("seq"), F.col("_pos")).alias("public_membership_id"),
        F.when(is_primary, F.lit(None).cast("long")).otherwise(F.col("_primary")).alias("primary_member_id"),
        F.col("_p.first_name").alias("first_name"), F.col("_p.last_name").alias("last_name"),
        F.when(is_primary, F.col("email")).alias("email"), F.when(is_primary, F.col("phone_number")).alias("phone_number"),
        F.col("_p.date_of_birth").alias("date_of_birth"), "type_id", "start_date", "end_date",
        F.lit(0).cast("long").alias("guest_passes_remaining"))
    ledger = rows.filter(is_primary).select(
        _public_id("purchase", F.col("seq")).alias("public_purchase_id"), "membership_id",
        F.col("ts").alias("purchase_date"), "type_id", F.col("type_name").alias("type_name_snapshot"),
        F.col("price").alias("price_paid"), F.col("start_date").alias("purchased_start_date"),
        F.col("end_date").alias("purchased_end_date"), F.lit(None).cast("long").alias("payment_method_id"))
    outcome = a.select("seq", F.when(F.col("reason").isNull(), "enrolled").otherwise("refused").alias("status"),
                       "reason", F.when(F.col("reason").isNull(), people).otherwise(0).alias("people"),
                       F.when(F.col("reason").isNull(), household_price(people)).alias("price"))
    return new_members, ledger, outcome


def renew_memberships(requests: DataFrame, members: DataFrame, membership_types: DataFrame,
                      payment_methods: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Apply renewal requests of household primaries.

    ``requests``: seq, ts, membership_id, payment_method_id. A request needs a
    known primary member, a payment method of that member, and eligibility on
    the request's day (from 60 days before the end date, or already expired).
    Each request is judged by the end date that the member's renewals before it left, so
    one batch may renew a member several times, a year apart. The new term starts at the later of the end date and the request
    day and lasts a year; the price uses today's household size. The end date
    moves for the member and the dependents; start dates and passes stay.
    Returns (members after, new ledger rows, one row per request with outcome).
    """
    r = requests.dropDuplicates(["seq"])
    deps = members.filter(F.col("primary_member_id").isNotNull()).groupBy(
        F.col("primary_member_id").alias("membership_id")).agg(F.count(F.lit(1)).alias("_deps"))
    prim = members.filter(F.col("primary_member_id").isNull()).select(
        "membership_id", "type_id", "end_date", F.lit(True).alias("_known")).join(deps, "membership_id", "left")
    tiers = membership_types.select("type_id", "type_name", "base_price", "base_members", "additional_member_price")
    methods = payment_methods.select("payment_method_id", F.col("membership_id").alias("_owner"))
    j = r.join(prim, "membership_id", "left").join(tiers, "type_id", "left").join(methods, "payment_method_id", "left")
    day = F.to_date("ts")
    reason = (F.when(F.col("_known").isNull(), "unknown_member")
              .when(F.col("payment_method_id").isNull() | (F.col("_owner").isNull())
                    | (F.col("_owner") != F.col("membership_id")), "invalid_payment_method")
              .when(F.col("base_price").isNull(), "unknown_tier"))
    j = j.withColumn("_static", reason)
    terms = renewal_terms(j.filter(F.col("_static").isNull()).select("seq", "membership_id", day.alias("day"), "end_date"))
    j = j.join(terms.drop("membership_id"), "seq", "left").withColumn(
        "reason", F.coalesce("_static", F.when(F.col("_end").isNull(), F.lit("not_eligible"))))
    people = (F.lit(1) + F.coalesce("_deps", F.lit(0))).cast("long")
    renewed = j.filter(F.col("reason").isNull()).select(
        "seq", "ts", "membership_id", "type_id", "type_name", "payment_method_id", "_start", "_end",
        household_price(people).alias("_price"))
    ledger = renewed.select(
        _public_id("renewal", F.col("seq")).alias("public_purchase_id"), "membership_id",
        F.col("ts").alias("purchase_date"), "type_id", F.col("type_name").alias("type_name_snapshot"),
        F.col("_price").alias("price_paid"), F.col("_start").alias("purchased_start_date"),
        F.col("_end").alias("purchased_end_date"), "payment_method_id")
    new_end = terms.groupBy(F.col("membership_id").alias("_hh")).agg(F.max("_end").alias("_new_end"))
    after = members.withColumn("_hh", household_id()).join(new_end, "_hh", "left").withColumn(
        "end_date", F.coalesce("_new_end", "end_date")).drop("_hh", "_new_end")
    outcome = j.select("seq", "membership_id", F.when(F.col("reason").isNull(), "renewed").otherwise("refused")
                       .alias("status"), "reason")
    return after, ledger, outcome


def renewal_terms(requests: DataFrame) -> DataFrame:
    """The requests that renew, with their new terms: (seq, membership_id, _start, _end).

    ``requests``: seq, membership_id, day, end_date. Each round takes every member's first request that is
    eligible against the current end date, refuses those before it, and judges those after
    it by the new end date. A renewal adds a year, so the rounds are at most the years that the batch spans.
    """
    checkpoint_dir(requests.sparkSession)
    pending, found = requests, []
    while True:
        due = pending.filter(F.col("day") >= F.date_sub(F.coalesce("end_date", "day"), 60))
        start = F.greatest("_first.end_date", "_first.day")
        renewed = (due.groupBy("membership_id").agg(F.min(F.struct("seq", "day", "end_date")).alias("_first"))
                   .select("_first.seq", "membership_id", start.alias("_start"), add_one_year(start).alias("_end"))
                   .checkpoint(eager=True))
        found.append(renewed)
        if renewed.isEmpty():
            return reduce(DataFrame.unionByName, found)
        moved = renewed.select("membership_id", F.col("seq").alias("_after"), F.col("_end").alias("end_date"))
        pending = (pending.drop("end_date").join(moved, "membership_id").filter(F.col("seq") > F.col("_after"))
                   .select("seq", "membership_id", "day", "end_date").checkpoint(eager=True))


def apply_payment_events(events: DataFrame, methods: DataFrame | None = None) -> DataFrame:
    """Replay add, delete and set-default events on member payment methods.

    ``events``: seq, membership_id, action ('add', 'delete', 'set_default'),
    payment_method_id (new id for adds, target otherwise), payment_type,
    label, make_default. A member's method added while they have none becomes
    the default; an add marked default, or a set-default, clears the others;
    a set-default whose target is gone leaves no default; deleting the
    default promotes none. Returns the methods that remain, with ``is_default``
    and ``position`` (default first, then by id) per member.
    """
    e = events.dropDuplicates(["seq"])
    if methods is not None:
        # Stored methods replay as adds before every event.
        base = methods.select(F.lit(-(2 ** 62)).cast("long") + F.col("payment_method_id").alias("seq"),
                              "membership_id", F.lit("add").alias("action"), "payment_method_id", "payment_type",
                              F.col("mock_identifier").alias("label"), F.col("is_default").alias("make_default"))
        e = base.unionByName(e.select(*base.columns))
    adds = e.filter(F.col("action") == "add").select(
        "membership_id", "payment_method_id", F.col("seq").alias("_add_seq"), "payment_type", "label", "make_default")
    deletes = e.filter(F.col("action") == "delete").select(
        "membership_id", "payment_method_id", F.col("seq").alias("_del_seq"))
    # A delete takes effect on a method of the same member that exists at that time.
    life = adds.join(deletes, ["membership_id", "payment_method_id"], "left").filter(
        F.col("_del_seq").isNull() | (F.col("_del_seq") > F.col("_add_seq"))).groupBy(
        "membership_id", "payment_method_id", "_add_seq", "payment_type", "label", "make_default").agg(
        F.min("_del_seq").alias("_end_seq"))
    steps = life.select("membership_id", F.col("_add_seq").alias("seq"), F.lit(1).alias("_d")).unionByName(
        life.filter(F.col("_end_seq").isNotNull()).select("membership_id", F.col("_end_seq").alias("seq"),
                                                          F.lit(-1).alias("_d")))
    w = Window.partitionBy("membership_id").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    live_before = steps.withColumn("_live_before", F.coalesce(F.sum("_d").over(w), F.lit(0))).filter(F.col("_d") == 1) \
        .select("membership_id", F.col("seq").alias("_add_seq"), "_live_before")
    life = life.join(live_before, ["membership_id", "_add_seq"])
    add_defaults = life.filter(F.coalesce(F.col("make_default"), F.lit(False)) | (F.col("_live_before") == 0)).select(
        "membership_id", F.col("_add_seq").alias("seq"), "payment_method_id")
    sets = e.filter(F.col("action") == "set_default").select("membership_id", "seq", "payment_method_id")
    default_events = add_defaults.unionByName(sets)
    last_default = default_events.groupBy("membership_id").agg(
        F.max_by("payment_method_id", "seq").alias("_target"), F.max("seq").alias("_dseq"))
    alive = life.filter(F.col("_end_seq").isNull())
    out = alive.join(last_default, "membership_id", "left")
    # The target must have existed when it was chosen; it is alive now, so it was
    # added before the choice (ids are unique per add).
    is_default = (F.col("payment_method_id") == F.col("_target")) & (F.col("_add_seq") <= F.col("_dseq"))
    out = out.withColumn("is_default", F.coalesce(is_default, F.lit(False)))
    pos = Window.partitionBy("membership_id").orderBy(F.col("is_default").desc(), "payment_method_id")
    return out.select("payment_method_id", "membership_id", "payment_type", F.col("label").alias("mock_identifier"),
                      "is_default", F.row_number().over(pos).alias("position"))


def purchase_history(ledger: DataFrame, members: DataFrame, payment_methods: DataFrame | None = None) -> DataFrame:
    """Purchases newest first per member, with the tier name as sold, payment label and current dependents."""
    deps = members.filter(F.col("primary_member_id").isNotNull()).groupBy(
        F.col("primary_member_id").alias("membership_id")).agg(
        F.array_sort(F.collect_list(F.concat_ws(" ", "first_name", "last_name"))).alias("dependents"))
    rows = ledger.join(members.select("membership_id", "public_membership_id", "first_name", "last_name"),
                       "membership_id").join(deps, "membership_id", "left")
    if payment_methods is not None:
        rows = rows.join(payment_methods.select("payment_method_id", F.col("mock_identifier").alias("payment_label")),
                         "payment_method_id", "left")
    else:
        rows = rows.withColumn("payment_label", F.lit(None).cast("string"))
    w = Window.partitionBy("membership_id").orderBy(F.col("purchase_date").desc(), F.col("public_purchase_id"))
    return rows.select(
        "public_purchase_id", "membership_id", "public_membership_id", "purchase_date",
        F.col("type_name_snapshot").alias("type_name"), "price_paid", "purchased_start_date", "purchased_end_date",
        F.coalesce("payment_label", F.lit("N/A")).alias("payment_label"),
        F.coalesce("dependents", F.array().cast("array<string>")).alias("dependents"),
        F.row_number().over(w).alias("position"))
