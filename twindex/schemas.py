"""Declared schemas of every stored and exchanged table.

Columns stay nullable so that dirty rows can be loaded and then reported by the
checks instead of being rejected by the writer.
"""

from __future__ import annotations

from pyspark.sql import types as T

RATE_KEY = ["base_iso", "to_iso", "date"]
INDEX_KEY = ["base_iso", "date"]
WEIGHT_KEY = ["base_iso", "to_iso"]

RATES = T.StructType(
    [
        T.StructField("base_iso", T.StringType()),
        T.StructField("to_iso", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("rate", T.DoubleType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)
RATE_COLUMNS = RATES.fieldNames()

SEED_LINES = T.StructType(
    [
        T.StructField("line_no", T.LongType()),
        T.StructField("base_iso", T.StringType()),
        T.StructField("to_iso", T.StringType()),
        T.StructField("weight", T.DoubleType()),
    ]
)

WEIGHTS = T.StructType(
    [
        T.StructField("base_iso", T.StringType()),
        T.StructField("to_iso", T.StringType()),
        T.StructField("weight", T.DoubleType()),
    ]
)
WEIGHT_COLUMNS = WEIGHTS.fieldNames()

INDEX = T.StructType(
    [
        T.StructField("base_iso", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("rate", T.DoubleType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)
INDEX_COLUMNS = INDEX.fieldNames()

PAYLOADS = T.StructType(
    [
        T.StructField("payload_id", T.LongType()),
        T.StructField("request_base", T.StringType()),
        T.StructField("request_date", T.DateType()),
        T.StructField("symbols", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)
PAYLOAD_COLUMNS = PAYLOADS.fieldNames()

LOOKUP_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("latest", T.BooleanType()),
        T.StructField("base_iso", T.StringType()),
        T.StructField("at_date", T.DateType()),
        T.StructField("start_date", T.DateType()),
        T.StructField("end_date", T.DateType()),
        T.StructField("row_limit", T.IntegerType()),
    ]
)

# Tables the jobs read from a tables folder, with their declared schemas.
TABLES = {
    "fx_rates": RATES,
    "rate_updates": RATES,
    "basket_weights": SEED_LINES,
    "published_index": INDEX,
    "rate_payloads": PAYLOADS,
    "provider_responses": PAYLOADS,
    "lookup_requests": LOOKUP_REQUESTS,
}
