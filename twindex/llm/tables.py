"""Reading the corpus tables and settling intermediate results in shared storage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from twindex import session


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(session.join(tables_dir, f"{name}.parquet"))


def settle(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``df`` once under the shared ``folder`` and read it back.

    What follows starts from the stored rows, so the loss of an executor never
    makes Spark repeat the work behind them.
    """
    path = session.join(folder, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fold(column: str, folds: int) -> Column:
    """The fold of a row: the CRC-32 of its id, written as text, modulo ``folds``.

    A missing id belongs to fold 0.
    """
    return F.coalesce(F.crc32(F.col(column).cast("string").cast("binary")) % folds, F.lit(0))


def thinned(df: DataFrame, key: str, at_most: int) -> DataFrame:
    """About ``at_most`` rows of ``df``, chosen by a hash of ``key``; all if it has fewer.

    The choice depends on the ids and the row count alone, so reruns and lost
    tasks choose the same rows.
    """
    n = df.count()
    if n <= at_most:
        return df
    share = int(at_most / n * 2**31)
    return df.where(F.pmod(F.xxhash64(F.col(key), F.lit("sample")), F.lit(2**31)) < share)


def extended(df: DataFrame, *names: str) -> T.StructType:
    """The schema of ``df`` followed by new columns of doubles."""
    return T.StructType([*df.schema.fields, *(T.StructField(n, T.DoubleType()) for n in names)])
