"""Shapes of the physical plans the jobs rely on to scale: the full index scans the
rates once and broadcasts the size-checked weights, stamp filters reach the Parquet
scan, and no lookup needs a nested-loop or cartesian join."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import os
import re

from pyspark.sql import functions as F

from twindex.operators import index as ix
from twindex.operators import lookups, weighting
from twindex.plans.common import start
from twindex.plans.index_jobs import index_watermark
from twindex.sources import tables


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def _scans_of(plan: str, table: str) -> int:
    return len(re.findall(rf"Location: InMemoryFileIndex[^\n]*{table}\.parquet", plan))


def _weighted(spark, tables_dir):
    run = start(spark, tables_dir, "plan_shapes")
    weights = run.weights()
    return weighting.weighted_rates(run.table("fx_rates"), weights, run.small(weights))


def test_full_index_reads_rates_once_and_broadcasts_weights(spark, data_root):
    plan = _plan(ix.full_index(_weighted(spark, os.path.join(data_root, "sf0.001"))))
    assert _scans_of(plan, "fx_rates") == 1
    assert "BroadcastHashJoin" in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_basket_reads_only_the_columns_it_needs(spark, data_root):
    plan = _plan(weighting.basket_value(_weighted(spark, os.path.join(data_root, "sf0.001"))))
    schemas = re.findall(r"ReadSchema: (struct<[^\n]*>)", plan)
    rates_schema = [s for s in schemas if "rate:" in s]
    assert rates_schema and all("created_at" not in s and "updated_at" not in s for s in rates_schema)


def test_stamp_filter_reaches_the_scan(spark, data_root):
    weighted = _weighted(spark, os.path.join(data_root, "sf0.001"))
    plan = _plan(ix.changed_dates(weighted, dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)))
    assert re.search(r"PushedFilters: \[[^\n]*GreaterThan\(updated_at", plan)


def test_incremental_index_reads_rates_of_touched_months_only(spark, data_root):
    tables_dir = os.path.join(data_root, "sf0.001")
    watermark = index_watermark(tables.read_index(spark, tables_dir))
    plan = _plan(ix.refreshed_pairs(_weighted(spark, tables_dir), watermark))
    rate_scans = re.findall(r"PushedFilters: \[([^\n]*)\]\nReadSchema: struct<[^\n]*\brate:", plan)
    assert rate_scans and all("GreaterThanOrEqual(date" in f and "LessThan(date" in f for f in rate_scans)


def test_months_are_stated_as_ranges(spark):
    days = [dt.date(2024, 11, 30), dt.date(2024, 12, 1), dt.date(2025, 1, 31), dt.date(2025, 3, 5)]
    touched = ix.in_months_of(spark.createDataFrame([(d,) for d in days], "date date"))
    asked = ["2024-10-31", "2024-11-01", "2025-01-31", "2025-02-01", "2025-02-28", "2025-03-31", "2025-04-01"]
    rows = spark.createDataFrame([(d,) for d in asked], "day string").withColumn("date", F.to_date("day"))
    assert sorted(r["day"] for r in rows.where(touched).collect()) == ["2024-11-01", "2025-01-31", "2025-03-31"]


def test_batch_lookup_uses_equi_joins_only(spark, data_root):
    tables_dir = os.path.join(data_root, "sf0.001")
    requests = lookups.validate_requests(tables.read_lookup_requests(spark, tables_dir))
    rows = lookups.answer_requests(requests, tables.read_index(spark, tables_dir), True, False)
    for df in (rows, lookups.request_status(requests, rows)):
        plan = _plan(df)
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
