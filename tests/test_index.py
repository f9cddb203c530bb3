"""The index on small hand-built rates and weights, checked against direct
computation in Python: full build, incremental update and load replay."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from twindex import schemas
from twindex.operators import index as ix
from twindex.operators import weighting

D1, D2, D3 = dt.date(2026, 1, 2), dt.date(2026, 1, 5), dt.date(2026, 1, 6)
S1 = dt.datetime(2026, 1, 2, 16, 30)
S2 = dt.datetime(2026, 1, 5, 16, 30)
S3 = dt.datetime(2026, 1, 6, 16, 30)

WEIGHTS = [("EUR", "USD", 0.5), ("EUR", "GBP", 0.5), ("GBP", "USD", 1.0), (None, "USD", 0.3)]


def _rates(spark, rows):
    return spark.createDataFrame(rows, schemas.RATES)


def _weights(spark, rows=WEIGHTS):
    return spark.createDataFrame(rows, schemas.WEIGHTS)


def _index(df):
    return {(r["base_iso"], r["date"]): r for r in df.collect()}


def test_full_index_hand_computed(spark):
    rows = [
        ("EUR", "USD", D1, 1.0, S1, S1),
        ("EUR", "GBP", D1, 3.0, S1, S1),
        ("EUR", "USD", D2, 2.0, S2, S2),
        ("EUR", "GBP", D2, 4.0, S2, S2),
        ("EUR", "JPY", D2, 100.0, S2, S2),  # no weight: dropped
        ("eur", "USD", D2, 9.0, S2, S2),  # codes compare as given: no weight
        ("EUR", "USD", None, 7.0, S2, S2),  # undated: no index row
        ("GBP", "USD", D2, 1.25, S2, S2),
        ("GBP", "USD", D3, None, S3, S3),  # NULL rate: NULL basket
        (None, "USD", D1, 1.0, S1, S1),  # NULL base matches nothing
    ]
    got = _index(ix.full_index(weighting.weighted_rates(_rates(spark, rows), _weights(spark))))
    assert set(got) == {("EUR", D1), ("EUR", D2), ("GBP", D2), ("GBP", D3)}
    assert got[("EUR", D1)]["rate"] == pytest.approx(100.0)
    assert got[("EUR", D2)]["rate"] == pytest.approx((2.0 * 0.5 + 4.0 * 0.5) / (1.0 * 0.5 + 3.0 * 0.5) * 100)
    assert got[("GBP", D2)]["rate"] == pytest.approx(100.0)
    assert got[("GBP", D3)]["rate"] is None
    assert got[("EUR", D2)]["updated_at"] == S2


def test_repeated_rows_count_twice(spark):
    rows = [("EUR", "USD", D1, 1.0, S1, S1), ("EUR", "GBP", D1, 1.0, S1, S1), ("EUR", "USD", D2, 1.0, S2, S2)] * 1
    rows += [("EUR", "USD", D2, 1.0, S2, S2), ("EUR", "GBP", D2, 1.0, S2, S2)]
    got = _index(ix.full_index(weighting.weighted_rates(_rates(spark, rows), _weights(spark))))
    assert got[("EUR", D2)]["rate"] == pytest.approx(150.0)


def test_zero_base_basket_fails(spark):
    rows = [("GBP", "USD", D1, 0.0, S1, S1), ("GBP", "USD", D2, 1.0, S2, S2)]
    with pytest.raises((PySparkException, Py4JJavaError)):
        ix.full_index(weighting.weighted_rates(_rates(spark, rows), _weights(spark))).collect()


def test_refresh_rewrites_only_changed_pairs(spark):
    rows = [
        ("EUR", "USD", D1, 1.0, S1, S1),
        ("EUR", "GBP", D1, 1.0, S1, S1),
        ("EUR", "USD", D2, 3.0, S1, S1),
        ("EUR", "GBP", D2, 1.0, S3, S3),
    ]
    fresh = _index(ix.refreshed_pairs(weighting.weighted_rates(_rates(spark, rows), _weights(spark)), S2))
    assert set(fresh) == {("EUR", D2)}
    assert fresh[("EUR", D2)]["rate"] == pytest.approx(200.0)
    assert fresh[("EUR", D2)]["updated_at"] == S3


def _replay_by_hand(rows, weights):
    """Each pair's value as of its own newest weighted stamp U, from rows stamped <= U."""
    w = defaultdict(list)
    for b, t, wt in weights:
        w[(b, t)].append(wt)
    weighted = [
        (b, d, r * wt if r is not None and wt is not None else None, c, u)
        for b, t, d, r, c, u in rows
        if u is not None and (b, t) in w and b is not None and t is not None
        for wt in w[(b, t)]
    ]
    out = {}
    for b, d in {(x[0], x[1]) for x in weighted if x[1] is not None}:
        mine = [x for x in weighted if x[0] == b and x[1] == d]
        u = max(x[4] for x in mine)
        seen = [x for x in weighted if x[0] == b and x[4] <= u and x[1] is not None]
        d0 = min(x[1] for x in seen)

        def basket(day):
            vals = [x[2] for x in seen if x[1] == day and x[2] is not None]
            return sum(vals) if vals else None

        num, den = basket(d), basket(d0)
        rate = None if num is None or den is None else num / den * 100.0
        stamped = [x for x in mine if x[4] == u]
        out[(b, d)] = (rate, max(x[3] for x in stamped if x[3] is not None) if any(x[3] for x in stamped) else None, u)
    return out


def test_replay_matches_direct_computation(spark):
    rnd = random.Random(7)
    days = [dt.date(2026, 1, 1) + dt.timedelta(days=i) for i in range(12)]
    stamps = [dt.datetime(2026, 1, 1, 16, 30) + dt.timedelta(days=i) for i in range(15)]
    rows = []
    for _ in range(160):
        b = rnd.choice(["EUR", "GBP"])
        t = rnd.choice(["USD", "GBP", "JPY"])
        d = rnd.choice(days)
        s = rnd.choice(stamps)
        rate = rnd.choice([None, round(rnd.uniform(0.5, 2.0), 4)]) if rnd.random() < 0.1 else round(rnd.uniform(0.5, 2.0), 4)
        rows.append((b, t, d, rate, s, s if rnd.random() > 0.05 else None))
    rows.append(rows[3])  # an exact repeat
    got = _index(ix.replayed_index(weighting.weighted_rates(_rates(spark, rows), _weights(spark))))
    want = _replay_by_hand(rows, WEIGHTS)
    assert set(got) == set(want)
    for key, (rate, created, updated) in want.items():
        r = got[key]
        if rate is None:
            assert r["rate"] is None, key
        else:
            assert math.isclose(r["rate"], rate, rel_tol=1e-9), key
        assert r["updated_at"] == updated, key
        assert r["created_at"] == created, key
