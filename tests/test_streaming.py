"""The two streams on small hand-built loads, one file per micro-batch and stopped
once midway: the streamed ingest equals one batch load of every response, whatever
order the responses land in and however often, and the live index equals a replay
of the loads in stamp order. Every response body below
is made up for the test."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from twindex import schemas
from twindex.operators import index as ix
from twindex.operators import payloads as ops
from twindex.operators import weighting
from twindex.sinks import tables as sink
from twindex.streaming import index as live_index
from twindex.streaming import ingest as live_ingest

WEIGHTS = [("EUR", "USD", 0.4), ("EUR", "GBP", 0.6), ("GBP", "USD", 1.0)]
DAYS = [dt.date(2026, 3, 2) + dt.timedelta(days=i) for i in range(8)]


def _land(spark, rows, schema, folder, files):
    spark.createDataFrame(rows, schema).repartition(files).write.mode("append").parquet(folder)


def _run(start):
    query = start()
    query.awaitTermination()
    assert query.exception() is None


@pytest.fixture
def scratch(tmp_path):
    return str(tmp_path)


def _body(base, day, rates):
    inner = ",".join(f'"{c}":{v}' for c, v in rates.items())
    return f'{{"amount":1.0,"base":"{base}","date":"{day.isoformat()}","rates":{{{inner}}}}}'


def _responses(rnd):
    payloads, pid = [], 0
    for hours in range(0, 72, 6):
        fetched = dt.datetime(2026, 3, 10) + dt.timedelta(hours=hours)
        for base in ("EUR", "GBP"):
            day = rnd.choice(DAYS)
            pid += 1
            body = _body(base, day, {"USD": round(rnd.uniform(0.5, 2), 4), "JPY": round(rnd.uniform(100, 200), 2)})
            if pid % 7 == 0:
                body = body[:-5]  # truncated, so quarantined
            payloads.append((pid, base, day, "USD,JPY", fetched, 200, body))
    return payloads


def _stored_rates(spark, rates_path):
    stored = [("EUR", "CHF", DAYS[0], 0.9, dt.datetime(2026, 3, 1), dt.datetime(2026, 3, 1))]
    sink.append_first_load(spark, spark.createDataFrame(stored, schemas.RATES), rates_path, schemas.RATE_KEY)
    return stored


def _one_batch_load(spark, payloads, stored):
    cols = ["base_iso", "to_iso", "date", "rate"]
    batch = ops.last_wins(ops.parse(ops.classified(spark.createDataFrame(payloads, schemas.PAYLOADS))))
    return sorted([tuple(r) for r in batch.select(cols).collect()] + [s[:4] for s in stored])


def _stored(spark, rates_path):
    cols = ["base_iso", "to_iso", "date", "rate"]
    return sorted(tuple(r) for r in sink.read(spark, rates_path).select(cols).collect())


def test_streamed_ingest_equals_one_batch_load(spark, scratch):
    payloads = _responses(random.Random(7))
    payloads.append(payloads[3])  # the same valid response landed twice, in both halves
    payloads.append(payloads[6])  # the same invalid response landed twice, in both halves
    rates_path, state, landing = f"{scratch}/rates", f"{scratch}/state", f"{scratch}/landing"
    stored = _stored_rates(spark, rates_path)

    half = len(payloads) // 2
    start = lambda: live_ingest.start_ingest(spark, landing, rates_path, state, files_per_trigger=1)
    _land(spark, payloads[:half], schemas.PAYLOADS, landing, 3)
    _run(start)
    _land(spark, payloads[half:], schemas.PAYLOADS, landing, 3)
    _run(start)

    assert _stored(spark, rates_path) == _one_batch_load(spark, payloads, stored)
    rejected = live_ingest.quarantine_table(spark, state).count()
    assert rejected == len({p[0] for p in payloads if p[0] % 7 == 0})


def test_streamed_ingest_ignores_arrival_order(spark, scratch):
    payloads = _responses(random.Random(13))
    rates_path, state, landing = f"{scratch}/rates", f"{scratch}/state", f"{scratch}/landing"
    stored = _stored_rates(spark, rates_path)

    newest_first = sorted(payloads, key=lambda p: p[4], reverse=True)
    start = lambda: live_ingest.start_ingest(spark, landing, rates_path, state, files_per_trigger=1)
    for part in (newest_first[:8], newest_first[8:16], newest_first[16:]):
        _land(spark, part, schemas.PAYLOADS, landing, 2)
        _run(start)
    _land(spark, newest_first[:4], schemas.PAYLOADS, landing, 1)  # the newest responses again
    _run(start)

    assert _stored(spark, rates_path) == _one_batch_load(spark, payloads, stored)


def test_live_index_equals_load_replay(spark, scratch):
    rnd = random.Random(11)
    loads = []
    for k in range(6):
        stamp = dt.datetime(2026, 3, 3, 16, 30) + dt.timedelta(days=k)
        # each load quotes its own day and corrects some earlier days, late rows included
        days = sorted({DAYS[min(k, len(DAYS) - 1)], *rnd.sample(DAYS[: k + 1], min(k + 1, 2))})
        rows = [
            (b, c, d, round(rnd.uniform(0.5, 2.0), 4), stamp, stamp)
            for d in days
            for b, c, _ in WEIGHTS
        ]
        rows.append(("EUR", "JPY", days[0], 150.0, stamp, stamp))  # unweighted: no effect
        loads.append(rows)
    weights = spark.createDataFrame(WEIGHTS, schemas.WEIGHTS)
    index_path, state, landing = f"{scratch}/index", f"{scratch}/state", f"{scratch}/loads"
    start = lambda: live_index.start_index(spark, landing, weights, True, index_path, state, files_per_trigger=1)
    for rows in loads[:3]:
        _land(spark, rows, schemas.RATES, landing, 2)
    _run(start)
    for rows in loads[3:]:
        _land(spark, rows, schemas.RATES, landing, 2)
    _run(start)

    got = {(r.base_iso, r.date): (r.rate, r.updated_at) for r in sink.read(spark, index_path).collect()}
    everything = spark.createDataFrame([r for rows in loads for r in rows], schemas.RATES)
    want = {
        (r.base_iso, r.date): (r.rate, r.updated_at)
        for r in ix.replayed_index(weighting.weighted_rates(everything, weights, True)).collect()
    }
    assert set(got) == set(want)
    for key, (rate, stamp) in want.items():
        assert got[key][0] == pytest.approx(rate, rel=1e-12)
        assert got[key][1] == stamp
