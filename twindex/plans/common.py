"""What every job needs: a prepared session, its inputs and a fresh work folder."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from twindex import params, session
from twindex.functions.sizing import fits_broadcast
from twindex.sources import tables


@dataclass
class Run:
    """One run of a job over a tables folder."""

    spark: SparkSession
    tables_dir: str
    job: str
    as_of: dt.datetime
    _work: str | None = field(default=None, repr=False)

    @property
    def work(self) -> str:
        """The run's own folder under the shared checkpoint root, made on first use."""
        if self._work is None:
            self._work = session.work_dir(self.spark, self.job)
        return self._work

    def path(self, name: str) -> str:
        return session.join(self.work, name)

    def table(self, name: str) -> DataFrame:
        return tables.read_table(self.spark, self.tables_dir, name)

    def weights(self) -> DataFrame:
        return tables.read_weights(self.spark, self.tables_dir)

    def small(self, df: DataFrame) -> bool:
        """Size check before broadcasting ``df`` (or anything bounded by its rows)."""
        return fits_broadcast(df, params.BROADCAST_MAX_ROWS)


def start(spark: SparkSession, tables_dir: str, job: str, as_of: dt.datetime | None = None) -> Run:
    session.prepare(spark)
    session.checkpoint_root(spark)
    return Run(spark, tables_dir, job, as_of or session.run_as_of(spark))
