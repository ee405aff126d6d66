"""Jobs change the tables they are meant to change, and folds and merges keep what they should."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from parkline.functions.text import contains_term
from parkline.operators import memberships
from parkline.plans import members, reports
from parkline.session import OUTPUT_DIR_KEY, table_path
from parkline.sources.tables import Tables


def test_search_ignores_accents_of_all_latin_letters_and_loose_marks(spark):
    names = spark.createDataFrame([("Thế",), ("Nguyễn",), (None,)], "name string")
    assert [r.hit for r in names.select(contains_term("name", "the").alias("hit")).collect()] == [True, False, False]
    assert [r.hit for r in names.select(contains_term("name", "nguyen").alias("hit")).collect()] == [False, True, False]
    greek = spark.createDataFrame([("Άννα",), ("\u0391\u0301ννα",), ("Йосиф",), ("И\u0306осиф",)], "name string")
    for term, hits in [("αννα", [True, True, False, False]), ("йосиф", [False, False, True, True])]:
        assert [r.hit for r in greek.select(contains_term("name", term).alias("hit")).collect()] == hits


@pytest.fixture
def own_output(spark, tmp_path):
    """An output folder that no other test writes to."""
    before = spark.conf.get(OUTPUT_DIR_KEY)
    spark.conf.set(OUTPUT_DIR_KEY, str(tmp_path))
    yield
    spark.conf.set(OUTPUT_DIR_KEY, before)


def test_a_load_without_accepted_runs_clears_its_counts(spark, sf0001, tmp_path, own_output):
    reports.ride_run_rollup(spark, sf0001, "first")
    once = reports.ride_run_rollup(spark, sf0001, "second").agg(F.sum("run_count")).first()[0]
    tables = Tables(spark, sf0001)
    tables.ride_runs.withColumn("rider_count", F.lit(-1).cast("long")).write.parquet(f"{tmp_path}/bad/ride_runs.parquet")
    tables.rides.write.parquet(f"{tmp_path}/bad/rides.parquet")
    assert reports.ride_run_rollup(spark, f"{tmp_path}/bad", "second").count() == 0
    assert spark.read.parquet(table_path(spark, "daily_ride")).agg(F.sum("run_count")).first()[0] == once


def test_daily_ride_table_adds_loads_and_a_rerun_changes_nothing(spark, sf0001, own_output):
    once = reports.ride_run_rollup(spark, sf0001, "first").agg(F.sum("run_count")).first()[0]
    reports.ride_run_rollup(spark, sf0001, "second")
    total = lambda: spark.read.parquet(table_path(spark, "daily_ride")).agg(F.sum("run_count")).first()[0]
    assert total() == 2 * once
    again = reports.ride_run_rollup(spark, sf0001, "second").agg(F.sum("run_count")).first()[0]
    assert again == once and total() == 2 * once


def test_one_receipt_per_party(spark, sf0001):
    receipts = members.party_receipts(spark, sf0001)
    assert receipts.count() == receipts.select("visit_group_id").distinct().count() > 0


def test_a_refused_application_does_not_claim_its_email(spark, sf0001):
    t = Tables(spark, sf0001)
    tier = t.membership_types.filter("is_active").first().type_id
    day = datetime(2025, 7, 1, 10)
    # Applicants made up for this test.
    rows = [(1, day, "online", -1, "new@mail.example"), (2, day, "online", tier, "new@mail.example"),
            (3, day, "online", tier, "new@mail.example")]
    asked = spark.createDataFrame(rows, "seq long, ts timestamp_ntz, channel string, type_id long, email string").select(
        "*", F.lit("Ann").alias("first_name"), F.lit("Lee").alias("last_name"), F.lit("1").alias("phone_number"),
        F.lit("1990-01-01").cast("date").alias("date_of_birth"),
        F.lit(None).cast("array<struct<first_name:string,last_name:string,date_of_birth:date>>").alias("dependents"))
    _, _, outcome = memberships.enroll_members(asked, t.members, t.membership_types, t.employees)
    assert {r.seq: r.reason for r in outcome.collect()} == {1: "unknown_tier", 2: None, 3: "duplicate_email"}
