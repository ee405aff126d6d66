"""Member and household jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import members
from ..operators.attendance import chosen_visits
from .reports import AS_OF, _tables


def household_search(spark: SparkSession, source: str, term: str = "ara") -> DataFrame:
    return members.household_search(_tables(spark, source).members, term)


def gate_member_search(spark: SparkSession, source: str) -> DataFrame:
    return members.gate_member_search(_tables(spark, source).members, AS_OF, id_term="a1", phone_term="5552",
                                      email_term="ka", name_term="ren")


def household_roster(spark: SparkSession, source: str) -> DataFrame:
    return members.household_roster(_tables(spark, source).members)


def household_visit_history(spark: SparkSession, source: str) -> DataFrame:
    t = _tables(spark, source)
    return members.household_visit_history(t.visits, t.members, t.ticket_types, t.employees)


def member_activity(spark: SparkSession, source: str) -> DataFrame:
    t = _tables(spark, source)
    return members.member_activity(t.members, t.visits, AS_OF)


def member_directory(spark: SparkSession, source: str) -> DataFrame:
    t = _tables(spark, source)
    return members.member_directory(t.members, t.membership_types, t.visits, AS_OF)


def member_summary(spark: SparkSession, source: str) -> DataFrame:
    return members.member_summary(_tables(spark, source).members, AS_OF)


def clean_contacts(spark: SparkSession, source: str) -> DataFrame:
    return members.clean_contacts(_tables(spark, source).members)


def masked_export(spark: SparkSession, source: str) -> DataFrame:
    return members.masked_export(_tables(spark, source).members)


def lookup_records(spark: SparkSession, source: str) -> DataFrame:
    return members.lookup_records(_tables(spark, source).members)


def renewal_quotes(spark: SparkSession, source: str) -> DataFrame:
    t = _tables(spark, source)
    return members.renewal_quotes(t.members, t.membership_types, AS_OF)


def visit_detail_log(spark: SparkSession, source: str) -> DataFrame:
    t = _tables(spark, source)
    return members.visit_detail_log(t.visits, t.ticket_types, t.members, t.employees)


def active_weather_alerts(spark: SparkSession, source: str) -> DataFrame:
    t = _tables(spark, source)
    return members.active_weather_alerts(t.visits, t.weather_events)


def party_receipts(spark: SparkSession, source: str) -> DataFrame:
    """One nested receipt per member party, as stored in JSON documents."""
    from ..sources.sinks import write_json

    t = _tables(spark, source)
    receipts = members.party_receipts(t.visits, t.members, t.membership_types, t.employees)
    path = write_json(receipts, "party_receipts")
    return spark.read.schema(receipts.schema).json(path)


def visit_log(spark: SparkSession, source: str, bucket_start: str = "2025-06-30 00:00:00",
              bucket_end: str = "2025-07-01 00:00:00", tier=None, location: int | None = None,
              ticket: int | None = None) -> DataFrame:
    """Visits of one time bucket (default: the as-of day) with ticket, visitor, member id, staff and net paid.

    Optional filters: the member's tier (or 'non-member'), the area of the staff member, the ticket type.
    """
    t = _tables(spark, source)
    visits = chosen_visits(t.visits, t.members, t.employees, tier, location, ticket)
    return members.visit_log(visits, t.ticket_types, t.members, t.employees, bucket_start, bucket_end)
