"""Listing, summary, menu and scoping jobs over the dimension tables.

Directories and logs take the filters and sorts of their operators as further arguments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import listings
from .reports import _tables


def ride_directory(spark: SparkSession, source: str, term: str | None = "loop", **filters) -> DataFrame:
    t = _tables(spark, source)
    return listings.ride_directory(t.rides, t.locations, term, **filters)


def ride_summary(spark: SparkSession, source: str) -> DataFrame:
    return listings.ride_summary(_tables(spark, source).rides)


def employee_directory(spark: SparkSession, source: str, term: str | None = "mar", **filters) -> DataFrame:
    t = _tables(spark, source)
    return listings.employee_directory(t.employees, t.locations, term, **filters)


def employee_summary(spark: SparkSession, source: str) -> DataFrame:
    return listings.employee_summary(_tables(spark, source).employees)


def location_directory(spark: SparkSession, source: str, term: str | None = None, **filters) -> DataFrame:
    t = _tables(spark, source)
    return listings.location_directory(t.locations, t.employees, term, **filters)


def location_summary(spark: SparkSession, source: str) -> DataFrame:
    return listings.location_summary(_tables(spark, source).locations)


def location_overview(spark: SparkSession, source: str) -> DataFrame:
    t = _tables(spark, source)
    return listings.location_overview(t.locations, t.rides)


def weather_log(spark: SparkSession, source: str, term: str | None = "07/", **filters) -> DataFrame:
    return listings.weather_log(_tables(spark, source).weather_events, term, **filters)


def weather_summary(spark: SparkSession, source: str) -> DataFrame:
    return listings.weather_summary(_tables(spark, source).weather_events)


def facet_values(spark: SparkSession, source: str) -> DataFrame:
    t = _tables(spark, source)
    return listings.facet_values({n: t[n] for n in ("employees", "rides", "weather_events", "promotions")})


def price_list(spark: SparkSession, source: str) -> DataFrame:
    t = _tables(spark, source)
    return listings.price_list(t.ticket_types, t.membership_types)


def role_scope(spark: SparkSession, source: str) -> DataFrame:
    t = _tables(spark, source)
    return listings.role_scope(t.employees, t.rides)


def eligible_staff(spark: SparkSession, source: str) -> DataFrame:
    return listings.eligible_staff(_tables(spark, source).employees)
