"""A live trade-weighted index kept current as rate loads stream in.

The input is an append-only folder of rate loads, each load's rows appended
once (not a stored table that upserts rewrite, whose rewritten files would
bring old rows back). It is read as a file stream; each micro-batch holds one or more
loads (rows sharing an ``updated_at`` stamp), or part of one when a load spans
more files than a trigger takes. Every pair with a weighted row in the
batch is recomputed from all rows received so far and upserted into the index;
other pairs keep their values, and no row is dropped for being late.

All rows received so far are not rescanned: the stream keeps, beside the index,
the running basket of every (base, date) and the base date of every base. A
batch reads that state only for the pairs and bases it touches and replays its
loads in stamp order on top of it (:func:`twindex.operators.index.replay_loads`),
so several loads in one trigger give the same index as one trigger per load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from twindex import params, schemas
from twindex.operators import weighting
from twindex.operators.index import replay_loads
from twindex.session import join
from twindex.sinks import tables as sink
from twindex.sources.tables import read_stored, stored_exists, table_exists
from twindex.streaming.commits import run_batch

BASKET_ORDER = sink.Survivor(("basket",))


def rates_stream(spark: SparkSession, loads_dir: str, files_per_trigger: int) -> DataFrame:
    """Rate rows as a stream with the declared schema; unstamped rows never count as a load."""
    return (
        spark.readStream.schema(schemas.RATES)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(loads_dir)
        .where(F.col("updated_at").isNotNull())
    )


def _split_load_pairs(spark: SparkSession, weighted: DataFrame, index_path: str) -> DataFrame:
    """Stored pairs last written by a load that this batch continues, as rows adding nothing.

    A load can arrive over several micro-batches. Its pairs from earlier batches were
    divided by the base value known then; if this batch's part of the load changes
    that base value, they must be divided again. Each such pair comes back as a row
    stamped with the load, a NULL rate and its stored ``created_at``, so the replay
    recomputes it without changing its basket. The index scan skips what was written
    before the batch's first load or after its last.
    """
    loads = weighted.where(F.col("updated_at").isNotNull()).select("base_iso", "updated_at").distinct()
    # As numbers, since a collected timestamp takes on the time zone of the driver's host.
    first, last = loads.agg(F.unix_micros(F.min("updated_at")), F.unix_micros(F.max("updated_at"))).first()
    within = F.col("updated_at").between(*(F.timestamp_micros(F.lit(x).cast("long")) for x in (first, last)))
    stored = sink.read(spark, index_path).where(within)
    return stored.join(loads, ["base_iso", "updated_at"], "left_semi").select(
        "base_iso",
        F.lit(None).cast("string").alias("to_iso"),
        "date",
        F.lit(None).cast("double").alias("rate"),
        F.lit(None).cast("double").alias("weight"),
        "created_at",
        "updated_at",
    )


def index_batch(
    spark: SparkSession,
    batch: DataFrame,
    batch_id: int,
    weights: DataFrame,
    small_weights: bool,
    index_path: str,
    state_dir: str,
) -> None:
    """Recompute and upsert the pairs one micro-batch touches, exactly once."""
    baskets_path = join(state_dir, "baskets")
    periods_path = join(state_dir, "periods")

    def compute() -> dict[str, DataFrame]:
        weighted = weighting.weighted_rates(batch, weights, small_weights)
        if stored_exists(spark, index_path):
            weighted = weighted.unionByName(_split_load_pairs(spark, weighted, index_path))
        prior_periods = spark.read.parquet(periods_path) if table_exists(spark, periods_path) else None
        prior_baskets = None
        if prior_periods is not None and stored_exists(spark, baskets_path):
            # Baskets are read of the days the batch touches and of the base dates alone.
            days = weighted.select("date").unionByName(prior_periods.select(F.col("base_date").alias("date")))
            months = days.where("date is not null").select(sink.month_of().alias("month")).distinct().collect()
            prior_baskets = read_stored(spark, baskets_path, [r["month"] for r in months]).drop(sink.PARTITION)
        index_rows, baskets, periods = replay_loads(weighted, prior_baskets, prior_periods)
        if prior_periods is not None:
            periods = prior_periods.join(periods.select("base_iso"), "base_iso", "left_anti").unionByName(periods)
        return {"index": index_rows, "baskets": baskets, "periods": periods}

    def apply(results: dict[str, DataFrame]) -> None:
        sink.upsert(spark, results["index"], index_path, schemas.INDEX_KEY)
        sink.upsert(spark, results["baskets"], baskets_path, schemas.INDEX_KEY, BASKET_ORDER)
        sink.replace_unpartitioned(results["periods"], periods_path)

    run_batch(spark, state_dir, batch_id, compute, apply)


def start_index(
    spark: SparkSession,
    loads_dir: str,
    weights: DataFrame,
    small_weights: bool,
    index_path: str,
    state_dir: str,
    files_per_trigger: int = params.STREAM_FILES_PER_TRIGGER,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the live index over the rate loads landing in ``loads_dir``.

    ``weights`` are the basket lines, fixed for the life of the query;
    ``small_weights`` states that they passed a size check and may be broadcast.
    Progress lives in ``state_dir``, so a restarted query resumes after its last
    committed batch.
    """
    writer = (
        rates_stream(spark, loads_dir, files_per_trigger)
        .writeStream.foreachBatch(
            lambda df, batch_id: index_batch(
                spark, df, batch_id, weights, small_weights, index_path, state_dir
            )
        )
        .option("checkpointLocation", join(state_dir, "checkpoint"))
        .queryName("live_index_stream")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
