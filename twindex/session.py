"""Session settings and the shared work folder of the jobs.

Jobs write their tables under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), in a fresh sub-folder per run, so that executors on
any host can read what another stage wrote and so that a lost executor never
takes a table with it.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

from twindex import params

_CHECKPOINT_CONF = "spark.checkpoint.dir"


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the settings the jobs rely on: UTC dates and adaptive execution.

    Dates are derived from UTC instants, so the session time zone must be UTC.
    Adaptive execution coalesces small shuffle partitions and splits skewed
    join partitions at run time; one base currency may hold a large share of
    all rows.
    """
    conf = spark.conf
    conf.set("spark.sql.session.timeZone", "UTC")
    conf.set("spark.sql.adaptive.enabled", "true")
    conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    # A response that names a currency twice counts with the last value, as in most JSON readers.
    conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder named by the session.

    When the session names none and runs in local mode, a private folder is
    created and registered, as a test session would; a cluster session
    without a shared folder is an error, since executor-local paths do not
    survive the loss of an executor.
    """
    root = spark.conf.get(_CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getConf().get(_CHECKPOINT_CONF, None)
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                f"set {_CHECKPOINT_CONF} to a folder every executor can reach before running jobs"
            )
        root = tempfile.mkdtemp(prefix="twindex-")
        spark.conf.set(_CHECKPOINT_CONF, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, job: str) -> str:
    """Return a new, unique folder for one run of ``job`` under the checkpoint root."""
    root = checkpoint_root(spark)
    stamp = dt.datetime.now(params.UTC).strftime("%Y%m%dT%H%M%S")
    return join(root, "twindex", f"{job}-{stamp}-{uuid.uuid4().hex[:8]}")


def join(base: str, *parts: str) -> str:
    """Join path parts, keeping URI schemes such as ``hdfs://`` or ``s3a://`` intact."""
    if "://" in base:
        return "/".join([base.rstrip("/"), *parts])
    return os.path.join(base, *parts)


def run_as_of(spark: SparkSession) -> dt.datetime:
    """Return the run instant: the session's ``twindex.run.asOf``, or else the current time."""
    value = spark.conf.get(params.AS_OF_CONF, None)
    if not value:
        return dt.datetime.now(params.UTC)
    parsed = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if parsed.tzinfo is None:
        parsed = parsed.replace(tzinfo=params.UTC)
    return parsed.astimezone(params.UTC)
