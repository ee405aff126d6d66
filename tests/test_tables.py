"""Typed loading and maintained tables: schema checks, partition reloads, idempotent reruns."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from parkline.plans import quality as quality_jobs
from parkline.plans import reports
from parkline.sources.schemas import SCHEMAS
from parkline.sources.tables import SchemaMismatch, load_typed_tables


def _write(spark, folder, table, rows):
    schema = SCHEMAS[table]
    spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema) \
        .write.mode("overwrite").parquet(os.path.join(folder, f"{table}.parquet"))


def test_reload_replaces_only_the_listed_years(spark):
    source = tempfile.mkdtemp(prefix="reload-src-")
    days = [dt.datetime(2023, 5, 1, 10), dt.datetime(2023, 5, 2, 10), dt.datetime(2024, 6, 1, 10)]
    _write(spark, source, "visits", [dict(visit_id=i, ticket_type_id=1, visit_date=d) for i, d in enumerate(days)])
    _write(spark, source, "ride_runs", [dict(seq=1, request_id="r", ts=dt.datetime(2024, 6, 2, 9), ride_id=1)])
    first = sorted((r.date_rec, r.visitor_count) for r in reports.daily_visitor_rollup(spark, source).collect())
    assert first == [(dt.date(2023, 5, 1), 1), (dt.date(2023, 5, 2), 1), (dt.date(2024, 6, 1), 1),
                     (dt.date(2024, 6, 2), 0)]
    # 2024 loses all of its rows and 2023 changes; only 2024 is reloaded.
    _write(spark, source, "visits", [dict(visit_id=9, ticket_type_id=1, visit_date=dt.datetime(2023, 7, 1, 10))])
    _write(spark, source, "ride_runs", [dict(seq=1, request_id="r", ts=dt.datetime(2023, 7, 1, 9), ride_id=1)])
    after = sorted((r.date_rec, r.visitor_count)
                   for r in reports.daily_visitor_rollup(spark, source, reload_years=[2024]).collect())
    assert after == [(dt.date(2023, 5, 1), 1), (dt.date(2023, 5, 2), 1)]


def test_ingest_rerun_gives_identical_tables(spark, sf0001):
    first = sorted(tuple(r) for r in quality_jobs.ingest_visits(spark, sf0001).collect())
    again = sorted(tuple(r) for r in quality_jobs.ingest_visits(spark, sf0001).collect())
    assert first == again and first


def test_load_typed_tables_rejects_a_mistyped_column(spark, sf0001):
    counts = {r.table_name: r.row_count for r in load_typed_tables(spark, sf0001).collect()}
    assert set(counts) == set(SCHEMAS) and all(v >= 0 for v in counts.values())
    broken = tempfile.mkdtemp(prefix="typed-")
    for name in SCHEMAS:
        df = spark.read.parquet(os.path.join(sf0001, f"{name}.parquet"))
        if name == "rides":
            df = df.withColumn("capacity", df["capacity"].cast("string"))
        df.write.parquet(os.path.join(broken, f"{name}.parquet"))
    with pytest.raises(SchemaMismatch):
        load_typed_tables(spark, broken)
