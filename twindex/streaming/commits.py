"""Exactly-once micro-batches over idempotent table writes.

``foreachBatch`` may run a micro-batch again after a failure. Each batch therefore
first computes its results from the state left by the previous batch and writes
them, as absolute values rather than deltas, to a pending folder named by the
batch id; only then are they applied to the target tables, and a commit mark is
written last. A batch run again after a failure reuses its pending results when
they are complete, so applying them twice gives the same tables as once, and a
committed batch is skipped outright.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from twindex.session import join
from twindex.sources.tables import table_exists

_COMPLETE = "_complete"


def _mark(spark: SparkSession, path: str, batch_id: int) -> None:
    spark.range(1).selectExpr(f"CAST({int(batch_id)} AS BIGINT) AS batch_id").write.mode(
        "overwrite"
    ).parquet(path)


def run_batch(
    spark: SparkSession,
    state_dir: str,
    batch_id: int,
    compute: Callable[[], dict[str, DataFrame]],
    apply: Callable[[dict[str, DataFrame]], None],
) -> bool:
    """Run one micro-batch exactly once; returns False when it was already committed.

    ``compute`` returns the batch's results by name; each is written under
    ``state_dir/pending/<batch_id>/<name>`` and read back before ``apply`` sees it,
    which also cuts the lineage to the micro-batch source.
    """
    commit = join(state_dir, "commits", str(batch_id))
    if table_exists(spark, commit):
        return False
    pending = join(state_dir, "pending", str(batch_id))
    complete = join(pending, _COMPLETE)
    if not table_exists(spark, complete):
        results = compute()
        for name, df in results.items():
            df.write.mode("overwrite").parquet(join(pending, name))
        names = list(results)
        spark.createDataFrame([(n,) for n in names], "name STRING").write.mode("overwrite").parquet(complete)
    names = [r["name"] for r in spark.read.parquet(complete).collect()]
    apply({n: spark.read.parquet(join(pending, n)) for n in names})
    _mark(spark, commit, batch_id)
    return True
