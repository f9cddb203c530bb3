"""Exactly-once micro-batches: a batch that fails after applying its results, or
while writing them, gives the same table when run again, and a committed batch
is skipped."""

from __future__ import annotations

import datetime as dt

import pytest

from twindex import schemas
from twindex.sinks import tables as sink
from twindex.streaming.commits import run_batch

T = dt.datetime(2026, 3, 2, 16, 30)


class Crash(RuntimeError):
    pass


def _rows(spark):
    return spark.createDataFrame(
        [("EUR", "USD", dt.date(2026, 3, 2), 1.1, T, T), ("EUR", "GBP", dt.date(2026, 3, 2), 0.8, T, T)],
        schemas.RATES,
    )


def test_batch_run_again_after_a_crash_applies_once(spark, tmp_path):
    state, target = str(tmp_path / "state"), str(tmp_path / "rates")
    computed = []

    def compute():
        computed.append(1)
        return {"rows": _rows(spark)}

    def apply_then_crash(results):
        sink.upsert(spark, results["rows"], target, schemas.RATE_KEY)
        raise Crash("lost before the commit mark")

    def apply(results):
        sink.upsert(spark, results["rows"], target, schemas.RATE_KEY)

    with pytest.raises(Crash):
        run_batch(spark, state, 0, compute, apply_then_crash)
    assert run_batch(spark, state, 0, compute, apply) is True
    assert len(computed) == 1  # the second run reused the pending results
    assert run_batch(spark, state, 0, compute, apply) is False
    got = sorted(tuple(r) for r in sink.read(spark, target).select(*schemas.RATE_COLUMNS).collect())
    assert got == sorted(tuple(r) for r in _rows(spark).collect())


def test_batch_that_failed_while_writing_is_computed_again(spark, tmp_path):
    state, target = str(tmp_path / "state"), str(tmp_path / "rates")
    calls = []

    def compute():
        calls.append(1)
        if len(calls) == 1:
            raise Crash("lost while computing")
        return {"rows": _rows(spark)}

    def apply(results):
        sink.upsert(spark, results["rows"], target, schemas.RATE_KEY)

    with pytest.raises(Crash):
        run_batch(spark, state, 3, compute, apply)
    assert run_batch(spark, state, 3, compute, apply) is True
    assert len(calls) == 2
    assert sink.read(spark, target).count() == 2
