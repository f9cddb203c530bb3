"""The whole daily job, from landed responses to the published index and check report.

Steps run in order, each committing its table before the next reads it:

1. load every valid landed response into the staging rates, quarantining the rest;
2. publish the staging rows stamped after the published rates' watermark;
3. replace the published weights with the seed;
4. update the index incrementally from the published rates and weights;
5. check the staging rates and the seed and write the report.

Failed checks are reported and do not stop the run.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from twindex import schemas
from twindex.operators.index import full_index
from twindex.operators.weighting import weighted_rates
from twindex.plans import check_jobs, load_jobs, model_jobs
from twindex.plans.common import Run, start
from twindex.plans.index_jobs import refresh_index
from twindex.sinks import tables as sink
from twindex.sources.tables import stored_exists


@dataclass(frozen=True)
class DailyTables:
    """Locations of the tables one daily run maintains."""

    staging_rates: str
    published_rates: str
    published_weights: str
    index: str


def run_day(
    run: Run,
    payloads: DataFrame,
    staging: DataFrame,
    published: DataFrame,
    seed: DataFrame,
    stored_index: DataFrame,
    where: DailyTables,
) -> DataFrame:
    """Run the five daily steps; returns the index table after step 4.

    The DataFrames give each table's current content and are only copied to their
    location when no table exists there yet.
    """
    load_jobs.seed_store(run, staging, where.staging_rates)
    load_jobs.ingest(run, payloads, staging, where.staging_rates, strict=False)
    staged = sink.read(run.spark, where.staging_rates).select(*schemas.RATE_COLUMNS)

    model_jobs.publish_rates_incremental(run, published, staged, where.published_rates)
    rates = sink.read(run.spark, where.published_rates).select(*schemas.RATE_COLUMNS)

    weights = model_jobs.publish_weights_table(run, seed, where.published_weights)

    index = refresh_index(run, rates, weights, stored_index, where.index)

    check_jobs.write_report(run, staged, seed)
    return index


def run_next_day(run: Run, seed: DataFrame, fetch: Callable[[DataFrame], DataFrame], where: DailyTables) -> DataFrame:
    """The daily run over stored tables alone, asking the provider for the missing days.

    Every table that does not exist yet is created, so the first run starts from nothing.
    Returns the index.
    """
    spark = run.spark
    load_jobs.load_missing_days(run, seed, where.staging_rates, fetch)
    staged = sink.read(spark, where.staging_rates).select(*schemas.RATE_COLUMNS)
    model_jobs.publish_rates_incremental(run, staged, staged, where.published_rates)
    rates = sink.read(spark, where.published_rates).select(*schemas.RATE_COLUMNS)
    weights = model_jobs.publish_weights_table(run, seed, where.published_weights)
    if stored_exists(spark, where.index):
        refresh_index(run, rates, weights, sink.read(spark, where.index), where.index)
    else:
        sink.replace(full_index(weighted_rates(rates, weights)), where.index, schemas.INDEX_KEY)
    check_jobs.write_report(run, staged, seed)
    return sink.read(spark, where.index).select(*schemas.INDEX_COLUMNS)


def daily_run(spark: SparkSession, tables_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """One entry point for the whole day over a tables folder; returns the index."""
    run = start(spark, tables_dir, "daily_run", as_of)
    where = DailyTables(
        staging_rates=run.path("staging_rates"),
        published_rates=run.path("published_rates"),
        published_weights=run.path("published_weights"),
        index=run.path("index"),
    )
    rates = run.table("fx_rates")
    return run_day(
        run,
        run.table("rate_payloads"),
        rates,
        rates,
        run.table("basket_weights"),
        run.table("published_index"),
        where,
    )
