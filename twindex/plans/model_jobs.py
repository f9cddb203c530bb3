"""Published tables: rates (full or incremental), weights, and the rate sinks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twindex import schemas
from twindex.functions.dates import instant_lit
from twindex.plans.common import Run, start
from twindex.plans.index_jobs import index_watermark
from twindex.sinks import tables as sink


def newer_than(staging: DataFrame, watermark: dt.datetime) -> DataFrame:
    """Staging rows stamped strictly after ``watermark``; NULL stamps never qualify.

    The watermark is a literal, so the filter is pushed into the Parquet scan.
    """
    return staging.where(F.col("updated_at") > instant_lit(watermark))


def changed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staging rows an incremental run of the published rates would take."""
    run = start(spark, tables_dir, "changed_rows")
    return newer_than(run.table("rate_updates"), index_watermark(run.table("fx_rates")))


def publish_rates_incremental(run: Run, published: DataFrame, staging: DataFrame, path: str) -> int:
    """Upsert into the published rates at ``path`` the staging rows newer than its watermark.

    ``published`` is the table's current content, used to create it at ``path`` when
    missing. Returns the number of rows written.
    """
    sink.append_first_load(run.spark, published.select(*schemas.RATE_COLUMNS), path, schemas.RATE_KEY)
    current = sink.read(run.spark, path)
    fresh = newer_than(staging.select(*schemas.RATE_COLUMNS), index_watermark(current))
    return sink.upsert(run.spark, fresh, path, schemas.RATE_KEY)


def model_rates_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published rates updated with the staging rows stamped after their newest stamp."""
    run = start(spark, tables_dir, "model_rates_incremental")
    path = run.path("published_rates")
    publish_rates_incremental(run, run.table("fx_rates"), run.table("rate_updates"), path)
    return sink.read(spark, path).select(*schemas.RATE_COLUMNS)


def model_rates_full(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published rates rebuilt in full from staging: every row, six declared columns."""
    run = start(spark, tables_dir, "model_rates_full")
    path = run.path("published_rates")
    sink.replace(run.table("fx_rates").select(*schemas.RATE_COLUMNS), path, schemas.RATE_KEY)
    return sink.read(spark, path).select(*schemas.RATE_COLUMNS)


def publish_weights_table(run: Run, seed: DataFrame, path: str) -> DataFrame:
    """Replace the published weights with the seed's lines, as given."""
    sink.replace_unpartitioned(seed.select(*schemas.WEIGHT_COLUMNS), path)
    return run.spark.read.schema(schemas.WEIGHTS).parquet(path)


def publish_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published weights rebuilt from the seed on every run."""
    run = start(spark, tables_dir, "publish_weights")
    return publish_weights_table(run, run.table("basket_weights"), run.path("published_weights"))


def first_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create a missing rates table by appending an incoming batch unchanged."""
    run = start(spark, tables_dir, "sink_first_load")
    path = run.path("rates")
    if not sink.append_first_load(spark, run.table("rate_updates"), path, schemas.RATE_KEY):
        raise RuntimeError(f"{path} already exists; merge into it with an upsert instead")
    return sink.read(spark, path).select(*schemas.RATE_COLUMNS)


def upsert_batch(run: Run, stored: DataFrame, incoming: DataFrame, path: str) -> DataFrame:
    """Create the stored table from ``stored`` if missing, then merge ``incoming`` by key."""
    sink.append_first_load(run.spark, stored, path, schemas.RATE_KEY)
    sink.upsert(run.spark, incoming, path, schemas.RATE_KEY)
    return sink.read(run.spark, path)


def upsert_updates_twice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same merge run again on its own result, as after a retried load."""
    run = start(spark, tables_dir, "index_repeat_upsert")
    upsert_batch(run, run.table("fx_rates"), run.table("rate_updates"), run.path("rates"))
    stored = upsert_batch(run, run.table("fx_rates"), run.table("rate_updates"), run.path("rates"))
    return stored.select(*schemas.RATE_COLUMNS)


def upsert_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the staged updates into the stored rates by key, replacing whole rows."""
    run = start(spark, tables_dir, "sink_upsert")
    stored = upsert_batch(run, run.table("fx_rates"), run.table("rate_updates"), run.path("rates"))
    return stored.select(*schemas.RATE_COLUMNS)
