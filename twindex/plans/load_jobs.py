"""Loading landed provider responses into the stored rates table, and planning loads."""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twindex import schemas
from twindex.operators import payloads as payload_ops
from twindex.operators import planning
from twindex.plans.common import Run, start
from twindex.sinks import tables as sink
from twindex.sources import rate_feed
from twindex.sources.tables import stored_exists

log = logging.getLogger(__name__)


class InvalidPayloads(RuntimeError):
    """Raised when a strict load finds a response the loader would reject."""


def _classified(run: Run) -> DataFrame:
    return payload_ops.classified(run.table("rate_payloads"))


def parse_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid response flattened to one row per quoted currency."""
    return payload_ops.parse(_classified(start(spark, tables_dir, "parse_payloads")))


def quarantine_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every response the loader would reject, with its first failing reason."""
    return payload_ops.quarantine(_classified(start(spark, tables_dir, "quarantine_payloads")))


def dedupe_last_wins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed rates reduced to the latest fetched value per base, currency and date."""
    classified = _classified(start(spark, tables_dir, "dedupe_last_wins"))
    return payload_ops.dedupe_last_wins(payload_ops.parse(classified))


def load_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows one load of all valid responses writes, valid and quarantined responses."""
    return payload_ops.load_metrics(_classified(start(spark, tables_dir, "load_metrics")))


def retry_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requested base and day pairs with no valid response yet."""
    return payload_ops.retry_requests(_classified(start(spark, tables_dir, "retry_requests")))


def load_window(spark: SparkSession, tables_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Calendar days the next incremental load must request."""
    run = start(spark, tables_dir, "load_window", as_of)
    return planning.load_window(run.table("fx_rates"), run.as_of)


def basket_currencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each base's basket codes in seed order, as the loader requests them."""
    return planning.basket_currencies(start(spark, tables_dir, "basket_currencies").table("basket_weights"))


def request_plan(spark: SparkSession, tables_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """One provider request per base and day of the next load window."""
    run = start(spark, tables_dir, "request_plan", as_of)
    first, last = planning.window_bounds(run.table("fx_rates"), run.as_of)
    return planning.request_plan(run.table("basket_weights"), first, last)


def load_rows(examined: DataFrame, run: Run, by: tuple[str, ...] = payload_ops.LATEST_FETCH) -> DataFrame:
    """Deduplicated rows of the valid responses, stamped with the run instant."""
    return payload_ops.stamped(payload_ops.last_wins(payload_ops.parse(examined), by), run.as_of)


def seed_store(run: Run, rates: DataFrame, path: str) -> None:
    """Create the stored rates table at ``path`` from ``rates`` when it is missing."""
    sink.append_first_load(run.spark, rates.select(*schemas.RATE_COLUMNS), path, schemas.RATE_KEY)


def _report(run: Run, outcome: str, loaded: int, rejected: int) -> None:
    """Add a load's outcome and row counts to the run's load report."""
    row = [(run.as_of, outcome, loaded, rejected)]
    report = run.spark.createDataFrame(row, "as_of timestamp, outcome string, loaded_rows long, rejected long")
    report.write.mode("append").parquet(run.path("load_report"))


def ingest(
    run: Run, payloads: DataFrame, stored: DataFrame, path: str, strict: bool, by: tuple[str, ...] = payload_ops.LATEST_FETCH
) -> dict[str, int]:
    """Load landed responses into the stored rates table at ``path``.

    Every response is classified first. ``strict`` fails the whole load, writing
    nothing, when any response is invalid, as the daily loader does; otherwise the
    invalid responses are written to a quarantine table and the valid ones load.
    Of responses that quote the same rate, the greatest in ``by`` wins. The loaded rows
    are upserted by key; returns the loaded and quarantined counts.
    """
    # A response landed twice is a copy, of which each rate and the quarantine table take one.
    examined = payload_ops.examined(payloads).checkpoint(eager=True)
    rejected = payload_ops.rejected(examined).select("payload_id", "reason")
    n_rejected = rejected.count()
    if strict and n_rejected:
        _report(run, "refused", 0, n_rejected)
        raise InvalidPayloads(f"{n_rejected} landed responses are invalid; nothing was loaded")
    if not strict:
        rejected.write.mode("overwrite").parquet(run.path("quarantine"))
    seed_store(run, stored, path)
    loaded = sink.upsert(run.spark, load_rows(examined, run, by), path, schemas.RATE_KEY)
    _report(run, "loaded", loaded, n_rejected)
    return {"loaded_rows": loaded, "quarantined": n_rejected}


def load_missing_days(run: Run, seed: DataFrame, path: str, fetch: Callable[[DataFrame], DataFrame]) -> int:
    """Bring the stored rates at ``path`` up to date; returns the number of rows loaded.

    Works out the days missing since the table's last date (or since the default start
    if there is no table yet), plans a request per base of ``seed`` and day, has ``fetch``
    answer them, lands the answers in the run's folder and loads them. ``fetch`` takes the
    plan and returns responses in the landed layout, as :func:`rate_feed.fetch_rates` does
    with the live provider. A weekend is answered with the last business day's rates, so the
    answer to the latest day asked for wins, in whatever order the answers came. Any invalid
    answer fails the job before anything is stored; an empty plan loads nothing.
    """
    spark = run.spark
    stored = sink.read(spark, path) if stored_exists(spark, path) else spark.createDataFrame([], schemas.RATES)
    plan = planning.request_plan(seed, *planning.window_bounds(stored, run.as_of))
    landing = run.path(f"landed-{uuid.uuid4().hex[:8]}")  # a retry starts anew
    rate_feed.land(fetch(plan), landing)
    landed = spark.read.schema(schemas.PAYLOADS).parquet(landing)
    return ingest(run, landed, stored, path, strict=True, by=payload_ops.LATEST_REQUEST)["loaded_rows"]


def backfill_history(run: Run, seed: DataFrame, path: str, fetch: Callable[[DataFrame], DataFrame]) -> int:
    """Fill gaps in the stored rates at ``path``; returns the number of rates added.

    A load asks for days after the last stored one alone, so a currency new to a basket has no
    history, and a code that an answer lacked stays missing. Here the provider is asked for
    every stored day on which a basket lacks some currency (see :func:`planning.history_gaps`), for
    the missing codes only. ``fetch`` answers the plan as in :func:`load_missing_days`. Only rates that
    fill a gap are added, and only if they are of the day asked for; stored rows never change, so
    a second run adds nothing. Invalid answers go to the run's ``quarantine`` table and gaps that no
    answer filled to its ``open_gaps`` table; neither is an error.
    """
    stored = sink.read(run.spark, path)
    gaps = planning.history_gaps(stored, seed, run.small(seed)).checkpoint(eager=True)
    plan = gaps.select("base_iso", F.col("date").alias("request_date"), F.array_join("missing", ",").alias("symbols"))
    landing = run.path(f"landed-{uuid.uuid4().hex[:8]}")
    rate_feed.land(fetch(plan), landing)
    landed = run.spark.read.schema(schemas.PAYLOADS).parquet(landing)
    classified = payload_ops.classified(landed).checkpoint(eager=True)
    payload_ops.quarantine(classified).write.mode("append").parquet(run.path("quarantine"))
    wanted = gaps.select("base_iso", F.explode("missing").alias("to_iso"), "date")
    answers = payload_ops.parse(classified).where(F.col("date") == F.col("request_date"))
    filling = payload_ops.last_wins(answers.join(wanted, schemas.RATE_KEY, "left_semi"), payload_ops.LATEST_REQUEST)
    filling = payload_ops.stamped(filling, run.as_of).checkpoint(eager=True)
    added = sink.insert_missing(run.spark, filling, path, schemas.RATE_KEY)
    wanted.join(filling, schemas.RATE_KEY, "left_anti").write.mode("append").parquet(run.path("open_gaps"))
    _report(run, "backfilled", added, classified.where("reason IS NOT NULL").count())
    return added


def ingest_payloads(spark: SparkSession, tables_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Strict loads of the landed and of the collected responses, in turn.

    A load that holds any invalid response changes nothing, and the next one still runs;
    the run's load report has the outcome of each.
    """
    run = start(spark, tables_dir, "ingest_payloads", as_of)
    path = run.path("rates")
    seed_store(run, run.table("fx_rates"), path)
    for load in ("rate_payloads", "provider_responses"):
        try:
            ingest(run, run.table(load), run.table("fx_rates"), path, strict=True)
        except InvalidPayloads as refusal:
            log.warning("%s: %s", load, refusal)
    return sink.read(spark, path).select(*schemas.RATE_COLUMNS)


def ingest_with_quarantine(spark: SparkSession, tables_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Load every valid response; invalid ones go to the quarantine table with a reason."""
    run = start(spark, tables_dir, "ingest_with_quarantine", as_of)
    path = run.path("rates")
    ingest(run, run.table("rate_payloads"), run.table("fx_rates"), path, strict=False)
    return sink.read(spark, path).select(*schemas.RATE_COLUMNS)

