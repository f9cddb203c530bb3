"""Continuous ingestion of landed provider responses into the stored rates table.

The landing folder is read as a file stream with the declared payload schema.
Each micro-batch is parsed on the JVM, its invalid responses go to the
quarantine table, and its rates are merged into the stored table.

Which value of a key wins never depends on how responses are split into batches:
the stored table keeps, beside each rate, the (fetched_at, request_date, payload_id)
of the response that wrote it, and another response replaces the row only when
its version is greater. The result therefore equals one batch load of every
response, in whatever order or grouping the files arrive.

A response that lands again needs no streaming state to be ignored: its copy is
exact, so its version equals the stored one and replaces nothing, and the
quarantine table takes each ``payload_id`` once. For the same reason a micro-batch
that Spark runs again after a failure changes nothing that it had already stored.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from twindex import params, schemas
from twindex.functions.dates import instant_lit
from twindex.operators import payloads as payload_ops
from twindex.session import join
from twindex.sinks import tables as sink

VERSION = ["fetched_at", "request_date", "payload_id"]
#: The request day parts the quarantine table by month, and copies of a response agree in it.
QUARANTINE_KEY = ["payload_id", "date"]


def landed_stream(spark: SparkSession, landing_dir: str, files_per_trigger: int) -> DataFrame:
    """Landed responses as a stream with the declared schema."""
    return (
        spark.readStream.schema(schemas.PAYLOADS)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(landing_dir)
    )


def ingest_batch(spark: SparkSession, batch: DataFrame, rates_path: str, state_dir: str) -> None:
    """Load one micro-batch of landed responses; loading it again changes nothing."""
    # Parsed once, to the shared checkpoint folder: both tables are written from it.
    examined = payload_ops.newest_answers(payload_ops.examined(batch)).checkpoint(eager=True)
    sink.insert_missing(spark, payload_ops.rejected(examined), join(state_dir, "quarantine"), QUARANTINE_KEY)
    stamp = instant_lit(dt.datetime.now(params.UTC))
    rows = payload_ops.parse(examined).select(
        *schemas.RATE_KEY, "rate", stamp.alias("created_at"), stamp.alias("updated_at"), *VERSION
    )
    sink.upsert_newer(rows, rates_path, schemas.RATE_KEY, VERSION)


def start_ingest(
    spark: SparkSession,
    landing_dir: str,
    rates_path: str,
    state_dir: str,
    files_per_trigger: int = params.STREAM_FILES_PER_TRIGGER,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the ingestion stream from ``landing_dir`` into the table at ``rates_path``.

    Progress lives in ``state_dir`` (the query checkpoint and the quarantine table), so a restarted query resumes after its
    last committed batch. ``available_now`` processes what has landed and stops;
    otherwise the query keeps running.
    """
    stream = landed_stream(spark, landing_dir, files_per_trigger)
    writer = (
        stream.writeStream.foreachBatch(
            lambda df, _: ingest_batch(spark, df, rates_path, state_dir)
        )
        .option("checkpointLocation", join(state_dir, "checkpoint"))
        .queryName("ingest_payloads_stream")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def quarantine_table(spark: SparkSession, state_dir: str) -> DataFrame:
    """The invalid responses the stream has set aside, each once: ``payload_id, reason``."""
    return sink.read(spark, join(state_dir, "quarantine")).select("payload_id", "reason")
