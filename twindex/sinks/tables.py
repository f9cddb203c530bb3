"""Stored tables on Parquet, partitioned by the month of their ``date``.

Every write goes to a folder of its own, and a table switches to it by one small pointer
file, written last. It names, for each month, the write that holds its rows. Readers
therefore see a table before a write or after it, never in between, and a job that
stops half-way leaves the table as it was. Folders that the pointer no longer names are
left for readers that still use them; nothing reads them otherwise.

The month is part of every stored key, so a row never changes partition, and an upsert reads
and rewrites only the months its batch touches. Files are range-clustered by month, base
and currency, so that later scans can skip row groups by base.
"""

from __future__ import annotations

import functools
import math
import operator
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from twindex import params
from twindex.session import join
from twindex.sources.tables import months_in, read_pointer, read_stored, stored_exists, write_pointer

PARTITION = "month"


def month_of(date_col: str = "date") -> Column:
    """Partition value: the ``yyyy-MM`` of the date, NULL for an undated row."""
    return F.date_format(F.col(date_col), "yyyy-MM")


def _cluster(keys: list[str]) -> list[str]:
    return [PARTITION, *[k for k in keys if k != "date"]]


def _dealt(df: DataFrame, keys: list[str], rows: int = 0) -> DataFrame:
    """``df`` dealt out in the order of its keys; many ``rows`` go to as many tasks as they fill."""
    tasks = math.ceil(rows / params.ROWS_PER_TASK)
    many = tasks > df.sparkSession.sparkContext.defaultParallelism
    return df.repartitionByRange(*([tasks] if many else []), *_cluster(keys))


def _clustered(df: DataFrame, keys: list[str], rows: int = 0) -> DataFrame:
    return _dealt(df, keys, rows).sortWithinPartitions(*_cluster(keys), "date")


def _write(
    df: DataFrame, path: str, keys: list[str], held: dict | None = None, batch: str | None = None, rows: int = 0
) -> None:
    """Cluster and write ``df`` (with its month), see :func:`_write_clustered`."""
    _write_clustered(_clustered(df, keys, rows), path, held, batch)


def _write_clustered(df: DataFrame, path: str, held: dict | None = None, batch: str | None = None) -> None:
    """Write ``df`` (with its month) as it is dealt out and switch the table to it and to what ``held``, an
    earlier pointer, says of other months and columns. ``batch`` tells what was merged in."""
    spark, write = df.sparkSession, f"write={uuid.uuid4().hex}"
    df.write.partitionBy(PARTITION).parquet(join(path, write))
    months = {m: write for m in months_in(spark, join(path, write))}
    fields = {f.name: f for f in df.schema.fields if f.name != PARTITION}
    if held:
        months = held["months"] | months
        fields = {f.name: f for f in T.StructType.fromJson(held["schema"]).fields} | fields
    schema = T.StructType([T.StructField(f.name, f.dataType) for f in fields.values()])
    write_pointer(spark, path, {"schema": schema.jsonValue(), "months": months, "batch": batch})


def _dated(df: DataFrame) -> DataFrame:
    return df.withColumn(PARTITION, month_of())


def read(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored table, without its partition column."""
    return read_stored(spark, path).drop(PARTITION)


def append_first_load(spark: SparkSession, incoming: DataFrame, path: str, keys: list[str]) -> bool:
    """Create the table at ``path`` from ``incoming`` when it does not exist yet.

    Every incoming row is appended unchanged, repeats and NULLs included, since there
    is nothing to merge with. Returns False, writing nothing, when the table exists.
    """
    if stored_exists(spark, path):
        return False
    _write(_dated(incoming), path, keys, rows=incoming.count())
    return True


def replace(incoming: DataFrame, path: str, keys: list[str]) -> None:
    """Replace the whole table at ``path`` by ``incoming``; months it lacks are gone."""
    _write(_dated(incoming), path, keys)


def replace_unpartitioned(incoming: DataFrame, path: str) -> None:
    """Rewrite a small undated table, such as the published weights, as a whole."""
    incoming.write.mode("overwrite").parquet(path)


@dataclass(frozen=True)
class Survivor:
    """Order that picks the surviving incoming row among rows sharing a full key:
    the greatest value of each named column in turn, NULL lowest."""

    columns: tuple[str, ...]

    def order(self) -> list[Column]:
        return [F.col(c).desc_nulls_last() for c in self.columns]


# Greatest updated_at, then greatest rate (NULL lowest, NaN above all numbers);
# created_at last, so that the choice never depends on arrival order.
LATEST_STAMP = Survivor(("updated_at", "rate", "created_at"))


def survivors(incoming: DataFrame, keys: list[str], rule: Survivor = LATEST_STAMP) -> DataFrame:
    """Reduce ``incoming`` to one row per full key; rows with a NULL key pass as they are.

    A key's group holds the batch's versions of one row, so the window stays small.
    """
    full = F.lit(True)
    for k in keys:
        full = full & F.col(k).isNotNull()
    keyed = incoming.where(full)
    unkeyed = incoming.where(~full)
    order = Window.partitionBy(*keys).orderBy(*rule.order())
    best = keyed.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") == 1).drop("_rank")
    return best.unionByName(unkeyed)


def _together(target: DataFrame, batch: DataFrame, keys: list[str], rows: int = 0) -> DataFrame:
    """The rows of both (with their months), those of the batch marked as ``_new``, clustered as they are stored.

    All rows of a key meet, so a merge needs this one shuffle, and its result can be written as it is
    dealt out. Columns new in either side are added, NULL in the other.
    """
    both = target.withColumn("_new", F.lit(False)).unionByName(batch.withColumn("_new", F.lit(True)), allowMissingColumns=True)
    return _dealt(both, keys, rows)


def merge_rows(target: DataFrame, batch: DataFrame, keys: list[str]) -> DataFrame:
    """Target rows whose key equals no batch key, plus the batch rows, clustered as they are stored.

    Rows with a NULL key match no key: the target's stay and the batch's are added, repeats
    included.
    """
    unkeyed = functools.reduce(operator.or_, [F.col(k).isNull() for k in keys])
    new_first = Window.partitionBy(*_cluster(keys), "date").orderBy(F.col("_new").desc())
    ranked = _together(target, batch, keys).withColumn("_rank", F.rank().over(new_first))
    return ranked.where((F.col("_rank") == 1) | unkeyed).drop("_rank", "_new")


def _digest(columns: list[str]) -> Column:
    """The sum of the rows' hashes, whatever their order; NULLs count by their place."""
    return F.sum(F.xxhash64(*columns, *(F.col(c).isNull() for c in columns)).cast("decimal(38,0)"))


def _settled(batch: DataFrame, columns: list[str]) -> tuple[DataFrame, int, list[str | None], str]:
    """Checkpoint a batch (with its month); its rows, months and digest are gathered in the same job."""
    seen = Observation()
    undated = "undated"
    batch = batch.observe(
        seen, F.count(F.lit(1)).alias("rows"), F.collect_set(F.coalesce(PARTITION, F.lit(undated))).alias("months"),
        _digest(columns).alias("digest"),
    ).checkpoint(eager=True)
    found = seen.get
    return batch, found["rows"], [None if m == undated else m for m in found["months"]], str(found["digest"])


def insert_missing(spark: SparkSession, incoming: DataFrame, path: str, keys: list[str]) -> int:
    """Add the rows of ``incoming`` whose key the table at ``path`` lacks; returns how many.

    Stored rows never change, and doing it again adds nothing. ``incoming`` has one row per key and
    is computed once; keys are compared exactly, NULLs included. Only the months that gain rows are
    rewritten. A missing table is created.
    """
    batch, added, months, _ = _settled(incoming.withColumn(PARTITION, month_of()), incoming.columns)
    held = read_pointer(spark, path)
    if held is not None and added:
        known = read_stored(spark, path, months).select(*(F.col(k).alias(f"_{k}") for k in keys))
        same = functools.reduce(operator.and_, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys])
        batch, added, months, _ = _settled(batch.join(known, same, "left_anti"), incoming.columns)
    if held is None:
        _write(batch, path, keys)
    elif added:
        _write(read_stored(spark, path, months).unionByName(batch, allowMissingColumns=True), path, keys, held)
    return added


def upsert(
    spark: SparkSession,
    incoming: DataFrame,
    path: str,
    keys: list[str],
    rule: Survivor = LATEST_STAMP,
) -> int:
    """Merge ``incoming`` into the table at ``path`` by ``keys``; returns rows written.

    Incoming rows sharing a full key reduce to one survivor, which replaces the
    stored row(s) of that key in all columns; rows with a NULL key are added. The table notes
    the last batch merged, so a load that is retried after it succeeded changes nothing. Only
    the months the batch touches are read and rewritten. The batch is checkpointed to
    the shared folder first, so that it is computed once and a lost executor does
    not recompute it from its sources. A missing table is created by appending.
    """
    batch = survivors(incoming, keys, rule).withColumn(PARTITION, month_of())
    batch, written, months, merged_in = _settled(batch, incoming.columns)
    held = read_pointer(spark, path)
    if held is None:
        _write(batch, path, keys, batch=merged_in)
        return written
    if not written or held.get("batch") == merged_in:
        return written
    _write_clustered(merge_rows(read_stored(spark, path, months), batch, keys), path, held, merged_in)
    return written


def upsert_newer(incoming: DataFrame, path: str, keys: list[str], version: list[str]) -> None:
    """Merge ``incoming`` into the table at ``path``, where the row of greatest ``version`` holds each key.

    The version's columns are stored with the row; stored rows without one count as oldest. Of rows with
    equal versions the stored one stays, so merging a batch again changes nothing, in whatever order
    batches come. ``incoming`` has no NULL keys, may repeat keys, and is computed up to three times.
    """
    spark = incoming.sparkSession
    days = incoming.groupBy("date").agg(F.count(F.lit(1)).alias("n"))
    found = days.groupBy(month_of().alias("month")).agg(F.sum("n").alias("n")).collect()
    months, rows = [r["month"] for r in found], sum(r["n"] for r in found)
    held = read_pointer(spark, path)
    if held is not None and not months:
        return
    batch = _dated(incoming)
    stored = read_stored(spark, path, months) if held else batch.limit(0)
    newest = [F.col(c).desc_nulls_last() for c in version]
    of_key = Window.partitionBy(*_cluster(keys), "date").orderBy(*newest, "_new")
    together = _together(stored, batch, keys, rows + stored.count())
    ranked = together.select("*", F.rank().over(of_key).alias("_rank"), F.row_number().over(of_key).alias("_row"))
    # Stored rows may repeat a key from before; copies of an incoming row count once.
    merged = ranked.where((F.col("_rank") == 1) & (~F.col("_new") | (F.col("_row") == 1))).drop("_rank", "_row", "_new")
    _write_clustered(merged, path, held)
