"""Scans of the project's tables with their declared schemas.

Reading with a declared schema skips schema inference and keeps the columns the
jobs rely on typed as documented; Catalyst still prunes columns and pushes
filters into the Parquet scan.
"""

from __future__ import annotations

import json
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from twindex import schemas
from twindex.session import join


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` in a tables folder."""
    return join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one of the project's tables from ``folder`` with its declared schema."""
    schema = schemas.TABLES[name]
    return spark.read.schema(schema).parquet(table_path(folder, name))


def read_seed_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "basket_weights")


def read_weights(spark: SparkSession, folder: str) -> DataFrame:
    """The weights seed as published: base, quoted currency and weight per line."""
    return read_seed_lines(spark, folder).select(*schemas.WEIGHT_COLUMNS)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "published_index")


def read_lookup_requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "lookup_requests")


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a readable Parquet table.

    A missing folder, or one without data files, counts as a missing table, as the
    loader treats a first run.
    """
    try:
        spark.read.parquet(path).schema
    except AnalysisException:
        return False
    return True


POINTER = "_table.json"


def _files(spark: SparkSession, path: str):
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where, where.getFileSystem(spark._jsc.hadoopConfiguration())


def read_pointer(spark: SparkSession, path: str) -> dict | None:
    """What a stored table holds: its ``schema``, and for each month the write that has its
    rows. None when there is no table."""
    where, files = _files(spark, join(path, POINTER))
    if not files.exists(where):
        return None
    stream = files.open(where)
    try:
        return json.loads(spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def write_pointer(spark: SparkSession, path: str, content: dict) -> None:
    """Switch a stored table to new content by renaming one small file into place."""
    jvm = spark._jvm
    draft, files = _files(spark, join(path, f"{POINTER}.{uuid.uuid4().hex}"))
    stream = files.create(draft)
    stream.write(bytearray(json.dumps(content).encode()))
    stream.close()
    overwrite = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    overwrite[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    target = files.makeQualified(_files(spark, join(path, POINTER))[0])
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(target.toUri(), spark._jsc.hadoopConfiguration())
    context.rename(files.makeQualified(draft), target, overwrite)


def months_in(spark: SparkSession, folder: str) -> list[str]:
    """The month folders of one write."""
    where, files = _files(spark, folder)
    return [s.getPath().getName() for s in files.listStatus(where) if s.isDirectory()] if files.exists(where) else []


def stored_exists(spark: SparkSession, path: str) -> bool:
    """True when the sinks have written a table at ``path``, an empty one included."""
    return read_pointer(spark, path) is not None


def read_stored(spark: SparkSession, path: str, months: list[str | None] | None = None) -> DataFrame:
    """Read a table written by the sinks, or only some of its months (None: undated rows).

    The pointer names the folders to read and the schema, so no footer is read to find
    either; a column added later reads as NULL in months written before.
    """
    pointer = read_pointer(spark, path)
    if pointer is None:
        raise FileNotFoundError(f"no stored table at {path}")
    schema = T.StructType.fromJson(pointer["schema"])
    held = pointer["months"]
    if months is not None:
        asked = {f"month={m or '__HIVE_DEFAULT_PARTITION__'}" for m in months}
        held = {m: write for m, write in held.items() if m in asked}
    schema = T.StructType([*schema.fields, T.StructField("month", T.StringType())])
    if not held:
        return spark.createDataFrame([], schema)
    folders = [join(path, write, month) for month, write in sorted(held.items())]
    return spark.read.schema(schema).option("basePath", path).parquet(*folders).drop("write")
