"""Planning, lookups and checks on small tables, with results written by hand."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from twindex import schemas
from twindex.functions.dates import publication_end
from twindex.operators import lookups, planning
from twindex.plans import lookup_jobs

UTC = dt.timezone.utc


def jan(day):
    return dt.date(2026, 1, day)


def days(df, column="date"):
    return [r[column].day for r in df.collect()]


@pytest.mark.parametrize("hour,minute,second,last", [(15, 59, 59, 4), (16, 0, 0, 5), (17, 0, 0, 5)])
def test_a_day_can_be_loaded_from_four_in_the_afternoon(hour, minute, second, last):
    assert publication_end(dt.datetime(2026, 1, 5, hour, minute, second, tzinfo=UTC)) == jan(last)
    east = dt.timezone(dt.timedelta(hours=3))
    assert publication_end(dt.datetime(2026, 1, 5, hour, minute, second, tzinfo=UTC).astimezone(east)) == jan(last)


@pytest.mark.parametrize("stored,hour,expected", [(None, 15, [2, 3, 4]), ([None], 15, [2, 3, 4]), ([2, 1], 16, [3, 4, 5]), ([5], 17, [])])
def test_the_next_load_asks_for_the_missing_days(spark, stored, hour, expected):
    rates = spark.createDataFrame([(d and jan(d),) for d in stored or []], "date date")
    as_of = dt.datetime(2026, 1, 5, hour, tzinfo=UTC)
    assert sorted(days(planning.load_window(rates, as_of), "request_date")) == expected
    seed = spark.createDataFrame(
        [(3, "EUR", "USD"), (1, "EUR", "gbp"), (2, "EUR", "JPY"), (4, "EUR", "gbp"), (5, "EUR", None), (6, "EUR", ""), (7, "CHF", None), (8, None, "USD"), (9, "SEK", "EUR")],
        "line_no long, base_iso string, to_iso string",
    )
    plan = planning.request_plan(seed, *planning.window_bounds(rates, as_of)).collect()
    assert sorted((r["base_iso"], r["request_date"].day, r["symbols"]) for r in plan) == sorted(
        (b, d, s) for b, s in (("EUR", "gbp,JPY,USD"), ("SEK", "EUR")) for d in expected
    )
    assert sorted(map(tuple, planning.basket_currencies(seed).collect())) == [("EUR", "gbp,JPY,USD", 3), ("SEK", "EUR", 1)]


@pytest.fixture
def index(spark):
    levels = {2: 100.0, 5: 101.0, 6: 108.9, 7: 100.1, 8: 10.5}
    stamp = dt.datetime(2026, 1, 9)
    rows = [("EUR", jan(d), x, stamp, stamp) for d, x in levels.items()] + [("CHF", jan(6), None, stamp, stamp)]
    return spark.createDataFrame(rows, schemas.INDEX)


def test_single_lookups(index):
    assert [tuple(r) for r in lookups.lookup_latest(index, "EUR").collect()] == [("EUR", jan(8), 10.5)]
    assert [tuple(r) for r in lookups.lookup_latest(index, "CHF").collect()] == [("CHF", jan(6), None)]
    assert sorted(map(str, map(tuple, lookups.latest_per_base(index).collect()))) == sorted(map(str, [("EUR", jan(8), 10.5), ("CHF", jan(6), None)]))
    with pytest.raises(Exception, match="No data found"):
        lookups.lookup_latest(index, "eur").collect()
    assert [tuple(r) for r in lookups.lookup_date(index, "EUR", jan(5)).collect()] == [("EUR", jan(5), 101.0)]
    assert days(lookups.lookup_date(index, "EUR", jan(3))) == []
    for first, last, limit, expected in ((2, 6, 100, [2, 5, 6]), (2, 8, 2, [2, 5]), (8, 2, 100, []), (9, 20, 100, []), (3, 5, 1, [5])):
        assert days(lookups.lookup_range(index, "EUR", jan(first), jan(last), limit)) == expected


#: id, latest, base, date, start, end, limit; then the outcome and the days returned.
REQUESTS = [
    ((1, True, None, None, None, None, None), ("latest", 200, None), [8]),
    ((2, True, "eur", None, None, None, None), ("latest", 404, "No data found"), []),
    ((3, False, "EUR", 3, None, None, None), ("point", 200, None), []),
    ((4, False, None, None, 2, 6, None), ("range", 200, None), [2, 5, 6]),
    ((5, False, "EUR", None, 2, 8, 2), ("range", 200, None), [2, 5]),
    ((6, False, "EUR", None, 8, 2, None), ("range", 200, None), []),
    ((7, False, "EUR", None, 2, 8, 0), ("error", 422, None), []),
    ((8, False, "EUR", None, 2, 8, 1001), ("error", 422, None), []),
    ((9, False, "EUR", None, None, None, None), ("error", 400, "invalid parameters"), []),
    ((10, False, "EUR", None, 2, None, None), ("error", 400, "start and end must be provided together"), []),
    ((11, False, "EUR", 2, 2, 8, None), ("error", 400, "date cannot be combined with start or end"), []),
    ((12, False, "CHF", 6, None, None, None), ("point", 200, None), [6]),
]


def asked(spark):
    moment = dt.datetime(2026, 1, 9)
    rows = [(i, moment, latest, base, *(d and jan(d) for d in dates), limit) for (i, latest, base, *dates, limit), _, _ in REQUESTS]
    return spark.createDataFrame(rows, schemas.LOOKUP_REQUESTS)


@pytest.mark.parametrize("broadcast", [True, False])
def test_a_table_of_requests(spark, index, broadcast):
    requests = lookups.validate_requests(asked(spark))
    rows = lookups.answer_requests(requests, index, broadcast, broadcast)
    got = {r["request_id"]: (r["mode"], r["status"], r["detail"], r["n_rows"]) for r in lookups.request_status(requests, rows).collect()}
    assert got == {i: (*outcome, len(found)) for (i, *_), outcome, found in REQUESTS}
    assert sorted((r["request_id"], r["date"].day) for r in rows.collect()) == [(i, d) for (i, *_), _, found in REQUESTS for d in found]


def test_requests_for_one_base_are_never_gathered(spark, index):
    """With most requests for one base, those stay spread over the tasks that read them."""
    rows = lookups.answer_requests(lookups.validate_requests(asked(spark)), index, True, True)
    plan = rows._jdf.queryExecution().executedPlan().toString()
    for exchange in plan.split("Exchange hashpartitioning(")[1:]:
        assert "request_id" not in exchange.split("\n")[1]


def test_exported_records_read_back_as_json(spark, index, tmp_path):
    asked(spark).write.parquet(str(tmp_path / "lookup_requests.parquet"))
    index.write.parquet(str(tmp_path / "published_index.parquet"))
    records = [(r["request_id"], json.loads(r["json"])) for r in lookup_jobs.export_json(spark, str(tmp_path)).collect()]
    assert (1, {"base_iso": "EUR", "date": "2026-01-08", "rate": 10.5}) in records
    assert (12, {"base_iso": "CHF", "date": "2026-01-06", "rate": None}) in records
    assert len(records) == sum(len(found) for *_, found in REQUESTS)
