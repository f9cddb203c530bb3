"""The linked index on a few invented quotes, with levels worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from twindex.operators import chained


def test_missing_quotes_and_late_currencies_cause_no_jump(spark):
    """The pound is missing on the 6th and long gone on the 19th; the yen starts on the 7th; no currency has both the 19th and the 30th."""
    day = lambda d: dt.date(2026, 1, d)
    quotes = {"USD": {5: 1.0, 6: 1.1, 7: 1.1, 19: 2.2}, "GBP": {5: 2.0, 7: 2.2, 30: 3.0}, "JPY": {7: 100.0, 19: 100.0}}
    rates = spark.createDataFrame(
        [("EUR", to, day(d), x) for to, found in quotes.items() for d, x in found.items()], "base_iso string, to_iso string, date date, rate double"
    )
    weights = spark.createDataFrame([("EUR", "USD", 0.5), ("EUR", "GBP", 0.25), ("EUR", "JPY", 0.01)], "base_iso string, to_iso string, weight double")
    rows = lambda df: {r["date"].day: r["rate"] for r in df.collect()}
    plain = chained.chained_index(rates, weights)
    # 5 to 6: 1.05 / 1.0 with the pound carried; 6 to 7: 1.1 / 1.05; 7 to 19: 2.1 / 1.55 without the pound.
    last = 110 * 2.1 / 1.55
    assert rows(plain) == pytest.approx({5: 100, 6: 105, 7: 110, 19: last, 30: last})
    assert {r["date"].day: r["n_carried"] for r in plain.collect()} == {5: 0, 6: 1, 7: 0, 19: 0, 30: 0}
    later = spark.createDataFrame([("EUR", "USD", 1.0)], weights.schema)
    switched = chained.chained_index(rates, weights, later, day(6))
    assert rows(switched) == pytest.approx({5: 100, 6: 110, 7: 110, 19: 220, 30: 220})
    assert rows(chained.chained_index(rates, weights, weights, day(6))) == pytest.approx(rows(plain))
