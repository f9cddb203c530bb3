"""Landed provider responses: parsing, quarantine, last-wins reduction and retries.

Responses landed twice share a ``payload_id`` and are exact copies, so they are
reduced to one row per id before anything is counted. Parsing runs on the JVM on
a VARIANT of the body (see :mod:`twindex.functions.payloads`).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from twindex import schemas
from twindex.functions.dates import instant_lit
from twindex.functions.payloads import classify

PARSED_COLUMNS = [
    "payload_id", "request_base", "request_date", "fetched_at", "base_iso", "to_iso", "date", "rate",
]


def examined(payloads: DataFrame) -> DataFrame:
    """Every landed row with the first failing reason (NULL when valid), without its body.

    Rows are dealt out evenly first: parsing takes far longer than reading, and a landed file is
    often read by one task.
    """
    tasks = 4 * payloads.sparkSession.sparkContext.defaultParallelism
    return classify(payloads.select(*schemas.PAYLOAD_COLUMNS).repartition(tasks)).drop("body")


def newest_answers(examined_payloads: DataFrame) -> DataFrame:
    """Of valid responses that quote the same base, day and currencies, the latest fetched; every invalid one, once.

    Weekends and repeated requests bring most quotes several times. An older answer to the same
    currencies can win no rate, so it is dropped here, before each response becomes a row per currency.
    """
    invalid = F.when(F.col("reason").isNotNull(), F.col("payload_id"))
    quoted = ["body_base", "body_date", F.array_sort(F.map_keys("body_rates")), invalid]
    order = Window.partitionBy(*quoted).orderBy(*(F.col(c).desc_nulls_last() for c in LATEST_FETCH))
    return examined_payloads.withColumn("_row", F.row_number().over(order)).where(F.col("_row") == 1).drop("_row")


def rejected(examined_payloads: DataFrame) -> DataFrame:
    """Invalid responses, each once, with the day asked for: ``payload_id, date, reason``."""
    invalid = examined_payloads.where(F.col("reason").isNotNull())
    return invalid.select("payload_id", F.col("request_date").alias("date"), "reason").dropDuplicates(["payload_id"])


def classified(payloads: DataFrame) -> DataFrame:
    """One row per ``payload_id`` with the first failing reason (NULL when valid).

    Rows landed twice under one id are copies. They are dropped after parsing, so that
    no response body is shuffled.
    """
    return classify(payloads.select(*schemas.PAYLOAD_COLUMNS)).drop("body").dropDuplicates(["payload_id"])


def quarantine(classified_payloads: DataFrame) -> DataFrame:
    """Invalid responses: ``payload_id, reason``."""
    return classified_payloads.where(F.col("reason").isNotNull()).select("payload_id", "reason")


def parse(classified_payloads: DataFrame) -> DataFrame:
    """One row per valid response and quoted currency.

    Base and date come from the body, not from the request; codes keep their case
    and spaces; an empty rates object gives no row.
    """
    valid = classified_payloads.where(F.col("reason").isNull())
    return valid.select(
        "payload_id",
        "request_base",
        "request_date",
        "fetched_at",
        F.col("body_base").alias("base_iso"),
        F.col("body_date").alias("date"),
        F.explode("body_rates").alias("to_iso", "rate"),
    ).select(*PARSED_COLUMNS)


#: What makes a response win over others that quote the same rate: the latest fetch, where
#: days are asked for again, or the latest day asked for, where one load asks for many at once.
LATEST_FETCH = ("fetched_at", "request_date", "payload_id")
LATEST_REQUEST = ("request_date", "fetched_at", "payload_id")


def last_wins(parsed: DataFrame, by: tuple[str, ...] = LATEST_FETCH) -> DataFrame:
    """One row per (base, currency, date): the value of the response greatest in ``by``.

    The window is per rate key, whose group holds one row per response that quoted it, and a
    rank-one filter lets Spark trim each group before the shuffle.
    """
    order = Window.partitionBy(*schemas.RATE_KEY).orderBy(*(F.col(c).desc() for c in by))
    return (
        parsed.withColumn("_rank", F.row_number().over(order))
        .where(F.col("_rank") == 1)
        .drop("_rank")
    )


def first_and_latest(parsed: DataFrame) -> DataFrame:
    """One row per (base, currency, date): the rate first answered, and the one that wins in the end."""
    order = F.struct(*LATEST_FETCH)
    return parsed.groupBy(*schemas.RATE_KEY).agg(F.min_by("rate", order).alias("first"), F.max_by("rate", order).alias("latest"))


def dedupe_last_wins(parsed: DataFrame) -> DataFrame:
    return last_wins(parsed).select(*schemas.RATE_KEY, "rate", "payload_id")


def stamped(rows: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Rate rows in the stored layout, both audit columns set to the load instant."""
    stamp = instant_lit(as_of)
    return rows.select(
        *schemas.RATE_KEY, "rate", stamp.alias("created_at"), stamp.alias("updated_at")
    ).select(*schemas.RATE_COLUMNS)


def load_metrics(classified_payloads: DataFrame) -> DataFrame:
    """One row: rows one load writes, valid responses and quarantined responses."""
    loaded = dedupe_last_wins(parse(classified_payloads)).agg(F.count(F.lit(1)).alias("loaded_rows"))
    counts = classified_payloads.agg(
        F.count_if(F.col("reason").isNull()).alias("valid_payloads"),
        F.count_if(F.col("reason").isNotNull()).alias("quarantined"),
    )
    none = F.lit(None).cast("long")
    both = loaded.select("loaded_rows", none.alias("valid_payloads"), none.alias("quarantined")).unionByName(
        counts.select(none.alias("loaded_rows"), "valid_payloads", "quarantined")
    )
    return both.agg(*[F.max(c).alias(c) for c in ["loaded_rows", "valid_payloads", "quarantined"]])


def retry_requests(classified_payloads: DataFrame) -> DataFrame:
    """Requested (base, day) pairs without a valid response, to ask for again.

    ``last_reason`` is the reason of the latest fetched attempt, ties going to the
    larger payload id.
    """
    latest_attempt = F.struct("fetched_at", "payload_id")
    return (
        classified_payloads.groupBy("request_base", "request_date")
        .agg(
            F.count_if(F.col("reason").isNull()).alias("_valid"),
            F.count(F.lit(1)).alias("attempts"),
            F.max("fetched_at").alias("last_fetched_at"),
            F.max_by("reason", latest_attempt).alias("last_reason"),
        )
        .where(F.col("_valid") == 0)
        .select("request_base", "request_date", "attempts", "last_fetched_at", "last_reason")
    )
