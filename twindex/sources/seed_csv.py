"""The weights seed as a headered CSV file.

Read with a declared schema and ``FAILFAST``: a missing file fails at once, and a
line whose weight does not parse as a number fails the read. Empty fields read as
NULL; spaces inside fields are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twindex import schemas

CSV_OPTIONS = {
    "header": "true",
    "mode": "FAILFAST",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "enforceSchema": "false",
}


def read_seed_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the seed at ``path``: ``base_iso, to_iso, weight``, one row per data line.

    Every weight is parsed at once, as a later reader may not ask for that column and would
    then miss a malformed line.
    """
    seed = spark.read.options(**CSV_OPTIONS).schema(schemas.WEIGHTS).csv(path)
    seed.agg(F.count("weight")).first()
    return seed
