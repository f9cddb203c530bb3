"""Index jobs over a tables folder: weighting, basket, rebase, full and incremental index."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twindex import params, schemas
from twindex.functions.dates import as_utc
from twindex.operators import chained, checks, payloads
from twindex.operators import index as index_ops
from twindex.operators import rebase as rebase_ops
from twindex.operators import weighting
from twindex.plans.common import Run, start
from twindex.sinks import tables as sink


def _weighted(run: Run, rates: DataFrame | None = None) -> tuple[DataFrame, bool]:
    weights = run.weights()
    small = run.small(weights)
    source = rates if rates is not None else run.table("fx_rates")
    return weighting.weighted_rates(source, weights, small), small


def weighted_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rates with the weight of their basket line attached (inner join)."""
    weighted, _ = _weighted(start(spark, tables_dir, "weighted_rates"))
    return weighted


def basket_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weighted basket per base and day: sum of rate times weight, not renormalised."""
    weighted, _ = _weighted(start(spark, tables_dir, "basket_value"))
    return weighting.basket_value(weighted)


def base_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each base's earliest weighted day and its basket."""
    weighted, _ = _weighted(start(spark, tables_dir, "base_period"))
    return rebase_ops.base_period(weighting.basket_value(weighted))


def rebase_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each base's basket series rebased to 100 at its base date."""
    weighted, _ = _weighted(start(spark, tables_dir, "rebase_series"))
    return rebase_ops.rebase_series(weighting.basket_value(weighted))


def _contributions(run: Run, weighted: DataFrame) -> DataFrame:
    """Contributions from the stored rates, over as many tasks as these fill."""
    tasks = math.ceil(run.table("fx_rates").count() / params.ROWS_PER_TASK)
    return weighting.basket_contributions(weighted, max(tasks, run.spark.sparkContext.defaultParallelism))


def basket_contributions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-currency contribution to, and share of, each base's daily basket."""
    run = start(spark, tables_dir, "basket_contributions")
    return _contributions(run, _weighted(run)[0])


def contribution_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sum of each daily basket's currency shares, which is 1 up to rounding, and whether
    the basket has all of its weighted currencies."""
    run = start(spark, tables_dir, "contribution_totals")
    weighted, small = _weighted(run)
    totals = _contributions(run, weighted).groupBy("base_iso", "date").agg(F.sum("share").alias("share_total"))
    lacking = weighting.incomplete_baskets(weighted, run.weights(), small).select("base_iso", "date", F.lit(False).alias("whole"))
    return totals.join(lacking, ["base_iso", "date"], "left").select(
        "base_iso", "date", "share_total", F.coalesce("whole", F.lit(True)).alias("complete")
    )


def change_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each currency did to each base's index, month by month, in index points."""
    weighted, _ = _weighted(start(spark, tables_dir, "index_change_drivers"))
    return index_ops.change_drivers(weighted)


def incomplete_baskets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Base days whose basket lacks some weighted currency."""
    run = start(spark, tables_dir, "incomplete_baskets")
    weighted, small = _weighted(run)
    return weighting.incomplete_baskets(weighted, run.weights(), small)


def index_watermark(index: DataFrame) -> dt.datetime:
    """Greatest ``updated_at`` of an index or rates table, or the 1900 floor if none."""
    # As a number, since a collected timestamp takes on the time zone of the driver's host.
    micros = index.agg(F.unix_micros(F.max("updated_at"))).first()[0]
    if micros is None:
        return params.WATERMARK_FLOOR
    return dt.datetime(1970, 1, 1, tzinfo=params.UTC) + dt.timedelta(microseconds=micros)


def changed_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(base, date) pairs an incremental index run must rewrite, with their newest stamps."""
    run = start(spark, tables_dir, "changed_dates")
    weighted, _ = _weighted(run)
    return index_ops.changed_dates(weighted, index_watermark(run.table("published_index")))


def build_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full refresh of the index: rebuild every base and day and replace the table."""
    run = start(spark, tables_dir, "twi")
    return rebuild_index(run, run.table("fx_rates"), run.path("index"))


def rebuild_index(run: Run, rates: DataFrame, path: str) -> DataFrame:
    """Replace the index table at ``path`` by the index of ``rates`` and the run's weights."""
    weighted, _ = _weighted(run, rates)
    sink.replace(index_ops.full_index(weighted), path, schemas.INDEX_KEY)
    return sink.read(run.spark, path).select(*schemas.INDEX_COLUMNS)


def refresh_index(run: Run, rates: DataFrame, weights: DataFrame, stored_index: DataFrame, path: str) -> DataFrame:
    """Incremental index run: rewrite the pairs changed since the stored index's newest stamp.

    The stored index is copied to ``path`` when it lives elsewhere; the refreshed
    pairs are then upserted into it, leaving every other row as it was.
    """
    small = run.small(weights)
    weighted = weighting.weighted_rates(rates, weights, small)
    watermark = index_watermark(stored_index)
    fresh = index_ops.refreshed_pairs(weighted, watermark)
    sink.append_first_load(run.spark, stored_index.select(*schemas.INDEX_COLUMNS), path, schemas.INDEX_KEY)
    sink.upsert(run.spark, fresh, path, schemas.INDEX_KEY)
    return sink.read(run.spark, path).select(*schemas.INDEX_COLUMNS)


def update_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incremental update of the published index from the stored rates and weights."""
    run = start(spark, tables_dir, "twi_incremental")
    return refresh_index(
        run, run.table("fx_rates"), run.weights(), run.table("published_index"), run.path("index")
    )


def publish_checked_load(
    run: Run, load: DataFrame, stored: DataFrame, weights: DataFrame, stored_index: DataFrame
) -> DataFrame:
    """Store the rows of ``load`` that pass the checks declared for rates, and update the index from them.

    Rows that break a check go to the run's ``set_aside`` table with the first ``reason``; of rows that
    share a key all but the survivor do. Nothing else of them is stored. Returns the index.
    """
    sorted_out = checks.sort_out(load.select(*schemas.RATE_COLUMNS), as_utc(run.as_of).date()).checkpoint(eager=True)
    sorted_out.where("reason IS NOT NULL").write.parquet(run.path("set_aside"))
    sound = sorted_out.where("reason IS NULL").drop("reason")
    path = run.path("rates")
    sink.append_first_load(run.spark, stored.select(*schemas.RATE_COLUMNS), path, schemas.RATE_KEY)
    sink.upsert(run.spark, sound, path, schemas.RATE_KEY)
    rates = sink.read(run.spark, path).select(*schemas.RATE_COLUMNS)
    return refresh_index(run, rates, weights, stored_index, run.path("index"))


def publish_checked_updates(spark: SparkSession, tables_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """The staged updates checked, stored and published in the index."""
    run = start(spark, tables_dir, "publish_checked_load", as_of)
    return publish_checked_load(
        run, run.table("rate_updates"), run.table("fx_rates"), run.weights(), run.table("published_index")
    )


def index_without_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The index linked from day to day, which missing quotes do not move."""
    run = start(spark, tables_dir, "index_without_gaps")
    weights = run.weights()
    return chained.chained_index(
        chained.used_rates(run.table("fx_rates")), chained.used_weights(weights), small=run.small(weights)
    )


def index_from_one_base(spark: SparkSession, tables_dir: str, through: str = "USD") -> DataFrame:
    """The linked index of every base from quotes against one currency alone."""
    run = start(spark, tables_dir, "index_from_one_base")
    weights, small = chained.used_weights(run.weights()), run.small(run.weights())
    prices = chained.used_rates(run.table("fx_rates").where(F.col("to_iso") == through))
    return chained.chained_index(chained.cross_rates(prices, weights, through, small), weights, small=small)


def switch_basket(run: Run, later: DataFrame, since: dt.date) -> DataFrame:
    """The linked index with the weights ``later`` from the day ``since`` on; earlier days stay as they were."""
    weights = run.weights()
    index = chained.chained_index(
        chained.used_rates(run.table("fx_rates")), chained.used_weights(weights), later, since, run.small(weights)
    )
    return index.select("base_iso", "date", "rate")


def index_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the provider's later corrections moved each base's index."""
    run = start(spark, tables_dir, "index_revisions")
    answers = payloads.first_and_latest(payloads.parse(payloads.classified(run.table("rate_payloads"))))
    weights = run.weights()
    return index_ops.revisions(answers, weights, run.small(weights))


def index_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published index values that are missing, stale or different from a full rebuild."""
    run = start(spark, tables_dir, "twi_drift")
    weighted, _ = _weighted(run)
    return index_ops.drift(index_ops.full_index(weighted), run.table("published_index"))


def replay_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The index as daily incremental runs would have published it, load by load.

    All loads are replayed in one job (see :func:`twindex.operators.index.replayed_index`)
    and the resulting index table is written once.
    """
    run = start(spark, tables_dir, "replay_daily_loads")
    weighted, _ = _weighted(run)
    path = run.path("index")
    sink.replace(index_ops.replayed_index(weighted), path, schemas.INDEX_KEY)
    return sink.read(spark, path).select(*schemas.INDEX_COLUMNS)
