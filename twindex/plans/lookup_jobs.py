"""Lookup jobs over the published index: single lookups and a whole request table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from twindex.operators import lookups
from twindex.plans.common import Run, start

# Parameters of the single lookups run over the bundled tables.
LOOKUP_BASE = "EUR"
POINT_DATE = dt.date(2026, 6, 15)
RANGE_START = dt.date(2026, 11, 2)
RANGE_END = dt.date(2026, 12, 31)
RANGE_LIMIT = 20


def latest(spark: SparkSession, tables_dir: str, base_iso: str = LOOKUP_BASE) -> DataFrame:
    """Latest index value of one base; fails with 'No data found' when it has none."""
    return lookups.lookup_latest(start(spark, tables_dir, "lookup_latest").table("published_index"), base_iso)


def on_date(spark: SparkSession, tables_dir: str, base_iso: str = LOOKUP_BASE, day: dt.date = POINT_DATE) -> DataFrame:
    """Index value of one base on one exact date, or nothing."""
    return lookups.lookup_date(start(spark, tables_dir, "lookup_date").table("published_index"), base_iso, day)


def in_range(
    spark: SparkSession,
    tables_dir: str,
    base_iso: str = LOOKUP_BASE,
    first: dt.date = RANGE_START,
    last: dt.date = RANGE_END,
    limit: int = RANGE_LIMIT,
) -> DataFrame:
    """Index values of one base over an inclusive range, ascending, up to ``limit`` rows."""
    index = start(spark, tables_dir, "lookup_range").table("published_index")
    return lookups.lookup_range(index, base_iso, first, last, limit)


def latest_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest published value of every base in one pass."""
    return lookups.latest_per_base(start(spark, tables_dir, "index_latest_all").table("published_index"))


def validate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mode, status and message of every lookup request."""
    run = start(spark, tables_dir, "lookup_validate")
    return lookups.validate_requests(run.table("lookup_requests")).select(
        "request_id", "mode", "status", "detail", "base_iso", "row_limit"
    )


def answer(run: Run) -> DataFrame:
    """Answer the request table; returns the stored answers. The status table is drawn up from these."""
    validated, index = lookups.validate_requests(run.table("lookup_requests")), run.table("published_index")
    answers = lookups.answer_requests(validated, index, run.small(index.select("base_iso").distinct()), run.small(index))
    answers.write.parquet(run.path("answers"))
    rows = run.spark.read.schema(answers.schema).parquet(run.path("answers"))
    lookups.request_status(validated, rows).write.parquet(run.path("request_status"))
    return rows


def batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All lookup requests answered in one job; statuses go to the status table."""
    return answer(start(spark, tables_dir, "lookup_batch"))


def export_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answered lookups as client JSON records, written to an output folder.

    The records are written once as a table; the JSON-lines folder for clients is
    written from that table and the returned DataFrame reads it back.
    """
    run = start(spark, tables_dir, "export_lookup_json")
    records = lookups.json_records(answer(run))
    table_path = run.path("lookup_records")
    records.write.mode("overwrite").parquet(table_path)
    stored = spark.read.parquet(table_path)
    stored.select("json").write.mode("overwrite").text(run.path("lookup_json"))
    return stored
