"""Two days from nothing, reruns, and what a stopped or repeated write leaves behind."""

from __future__ import annotations

import datetime as dt
import json
import os
import time

import pytest
from pyspark.sql import functions as F

from twindex import schemas
from twindex.operators import lookups
from twindex.plans import daily, load_jobs
from twindex.plans.common import start
from twindex.plans.index_jobs import index_watermark
from twindex.sinks import tables as sink
from twindex.sources.seed_csv import read_seed_csv

UTC = dt.timezone.utc
#: Invented quotes of one dollar and one pound by day.
QUOTES = {2: (1.2, 0.8), 3: (1.2, 0.8), 4: (1.2, 0.8), 5: (1.3, 0.9), 6: (1.5, 0.9)}


def provider(spark, broken=()):
    """Answers requests of the first days of 2026 with invented responses."""
    def body(day):
        usd, gbp = QUOTES[day]
        return json.dumps({"base": "EUR", "date": f"2026-01-0{day}", "rates": {"USD": usd, "GBP": gbp}})

    rows = [(d, dt.date(2026, 1, d), 500 if d in broken else 200, body(d)) for d in QUOTES]
    answers = spark.createDataFrame(rows, "payload_id long, request_date date, http_status int, body string")
    return lambda plan: plan.withColumnRenamed("base_iso", "request_base").join(answers, "request_date", "left").withColumn(
        "fetched_at", F.lit(dt.datetime(2026, 1, 7))).select(*schemas.PAYLOAD_COLUMNS)


def seed(spark):
    return spark.createDataFrame([(1, "EUR", "USD", 0.5), (2, "EUR", "GBP", 0.5)], "line_no long, base_iso string, to_iso string, weight double")


def test_two_days_from_nothing(spark, tmp_path):
    where = daily.DailyTables(*(str(tmp_path / n) for n in ("staging", "rates", "weights", "index")))
    levels = []
    for day in (5, 6, 6):
        run = start(spark, str(tmp_path), "test", dt.datetime(2026, 1, day, 18, tzinfo=UTC))
        index = daily.run_next_day(run, seed(spark), provider(spark), where)
        levels.append([round(r["rate"], 6) for r in index.orderBy("date").collect()])
    assert levels == [[100, 100, 100, 110], [100, 100, 100, 110, 120], [100, 100, 100, 110, 120]]


def test_an_invalid_answer_stores_nothing(spark, tmp_path):
    run = start(spark, str(tmp_path), "test", dt.datetime(2026, 1, 5, 18, tzinfo=UTC))
    path = str(tmp_path / "rates")
    with pytest.raises(load_jobs.InvalidPayloads):
        load_jobs.load_missing_days(run, seed(spark), path, provider(spark, broken=(4,)))
    assert not os.path.exists(path)
    assert load_jobs.load_missing_days(run, seed(spark), path, provider(spark)) == 8
    report = spark.read.parquet(run.path("load_report")).collect()
    assert {(r["outcome"], r["loaded_rows"], r["rejected"]) for r in report} == {("refused", 0, 1), ("loaded", 8, 0)}


def rates(spark, *rows):
    now = dt.datetime(2026, 3, 1)
    return spark.createDataFrame([("EUR", to, dt.date(2026, m, 1), float(x), now, now) for to, m, x in rows], schemas.RATES)


def held(spark, path):
    return sorted((r["to_iso"] or "", r["date"].month, r["rate"]) for r in sink.read(spark, path).collect())


def test_writes_are_whole_and_repeatable(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "table")
    sink.replace(rates(spark, ("USD", 1, 1), ("USD", 2, 2), (None, 1, 5)), path, schemas.RATE_KEY)
    before = held(spark, path)
    batch = rates(spark, ("USD", 1, 3), ("GBP", 2, 4), (None, 1, 6))
    with monkeypatch.context() as stopped:
        stopped.setattr(sink, "write_pointer", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt))
        with pytest.raises(KeyboardInterrupt):
            sink.upsert(spark, batch, path, schemas.RATE_KEY)
    assert held(spark, path) == before
    for _ in range(2):
        sink.upsert(spark, batch, path, schemas.RATE_KEY)
        assert held(spark, path) == [("", 1, 5), ("", 1, 6), ("GBP", 2, 4), ("USD", 1, 3), ("USD", 2, 2)]
    sink.replace(rates(spark, ("USD", 2, 9)), path, schemas.RATE_KEY)
    assert held(spark, path) == [("USD", 2, 9)]
    sink.replace(rates(spark, ("USD", 2, 9)).limit(0), path, schemas.RATE_KEY)
    assert held(spark, path) == []


@pytest.mark.parametrize("zone", ["America/New_York", "Asia/Tokyo"])
def test_the_watermark_ignores_the_host_time_zone(spark, monkeypatch, zone):
    monkeypatch.setenv("TZ", zone)
    time.tzset()
    try:
        stamped = spark.sql("SELECT timestamp '2026-03-01 12:00:00' AS updated_at")
        assert index_watermark(stamped) == dt.datetime(2026, 3, 1, 12, tzinfo=UTC)
    finally:
        monkeypatch.undo()
        time.tzset()


def test_a_missing_base_and_a_malformed_weight_fail_whatever_is_read(spark, tmp_path):
    index = spark.createDataFrame([("EUR", dt.date(2026, 1, 1), 1.0)], "base_iso string, date date, rate double")
    with pytest.raises(Exception, match="No data found"):
        lookups.lookup_latest(index, "eur").count()
    (tmp_path / "seed.csv").write_text("base_iso,to_iso,weight\nEUR,USD,half\n")
    with pytest.raises(Exception, match="MALFORMED|half"):
        read_seed_csv(spark, str(tmp_path / "seed.csv"))


def answering(spark, rows):
    """A provider of invented answers: (day asked for, instant of the answer, day answered, rates as JSON text)."""
    answers = spark.createDataFrame(
        [(i, asked, at, 200, f'{{"base": "EUR", "date": "{day}", "rates": {quotes}}}') for i, (asked, at, day, quotes) in enumerate(rows)],
        "payload_id long, request_date date, fetched_at timestamp, http_status int, body string",
    )
    return lambda plan: plan.withColumnRenamed("base_iso", "request_base").join(answers, "request_date").select(*schemas.PAYLOAD_COLUMNS)


def test_the_latest_day_asked_for_wins_whatever_answer_came_first(spark, tmp_path):
    """Saturday's answer restates Friday and comes before Friday's own; a name given twice counts with its last value."""
    friday, saturday = dt.date(2026, 1, 2), dt.date(2026, 1, 3)
    fetch = answering(spark, [
        (saturday, dt.datetime(2026, 1, 5, 9), friday, '{"USD": 1.0, "USD": 1.3}'),
        (friday, dt.datetime(2026, 1, 5, 10), friday, '{"USD": 1.2, "GBP": 0.8}'),
    ])
    run = start(spark, str(tmp_path), "test", dt.datetime(2026, 1, 3, 18, tzinfo=UTC))
    path = str(tmp_path / "rates")
    assert load_jobs.load_missing_days(run, seed(spark), path, fetch) == 2
    assert held(spark, path) == [("GBP", 1, 0.8), ("USD", 1, 1.3)]


def test_gaps_in_history_are_filled_once(spark, tmp_path):
    """EUR has dollars on three days and a pound, stored as NULL, on the last one; CHF has no basket."""
    days = [dt.date(2026, 1, d) for d in (5, 6, 7)]
    stamp = dt.datetime(2026, 1, 8)
    rows = [("EUR", "USD", d, 1.5, stamp, stamp) for d in days] + [("EUR", "GBP", days[2], None, stamp, stamp)]
    rows += [("CHF", "USD", days[0], 1.1, stamp, stamp), ("EUR", None, None, 1.0, stamp, stamp)]
    path, asked = str(tmp_path / "rates"), []
    sink.replace(spark.createDataFrame(rows, schemas.RATES), path, schemas.RATE_KEY)
    answers = answering(spark, [
        (days[0], stamp, days[0], '{"USD": 9.9, "GBP": "0.9", "JPY": 160}'),
        (days[1], stamp, days[0], '{"GBP": 0.7}'),  # of another day than asked for
        (days[2], stamp, days[2], '{"GBP": 0.6}'),
    ])

    def fetch(plan):
        asked.append(sorted((r["base_iso"], r["request_date"], r["symbols"]) for r in plan.collect()))
        return answers(plan)

    run = start(spark, str(tmp_path), "test", dt.datetime(2026, 1, 9, 18, tzinfo=UTC))
    assert load_jobs.backfill_history(run, seed(spark), path, fetch) == 1
    after = sorted(map(tuple, sink.read(spark, path).collect()), key=str)
    assert after == sorted([*rows, ("EUR", "GBP", days[0], 0.9, *[dt.datetime(2026, 1, 9, 18)] * 2)], key=str)
    assert asked == [[("EUR", days[0], "GBP"), ("EUR", days[1], "GBP")]]
    assert [tuple(r) for r in spark.read.parquet(run.path("open_gaps")).collect()] == [("EUR", "GBP", days[1])]
    assert load_jobs.backfill_history(run, seed(spark), path, fetch) == 0
    assert sorted(map(tuple, sink.read(spark, path).collect()), key=str) == after


def test_missing_rows_are_inserted_and_stored_ones_kept(spark, tmp_path):
    path = str(tmp_path / "table")
    assert sink.insert_missing(spark, rates(spark, ("USD", 1, 1), (None, 2, 2)), path, schemas.RATE_KEY) == 2
    assert sink.insert_missing(spark, rates(spark, ("USD", 1, 7), (None, 2, 7), ("GBP", 1, 3)), path, schemas.RATE_KEY) == 1
    assert held(spark, path) == [("", 2, 2), ("GBP", 1, 3), ("USD", 1, 1)]


def test_an_empty_batch_changes_nothing(spark, tmp_path):
    path, nothing = str(tmp_path / "table"), spark.createDataFrame([], schemas.RATES)
    for change in (sink.upsert, sink.insert_missing):
        assert change(spark, nothing, path + change.__name__, schemas.RATE_KEY) == 0
        assert change(spark, rates(spark, ("USD", 1, 1)), path + change.__name__, schemas.RATE_KEY) == 1
        for empty in (nothing, nothing.limit(0), rates(spark, ("USD", 2, 2)).where("false")):
            assert change(spark, empty, path + change.__name__, schemas.RATE_KEY) == 0
        assert held(spark, path + change.__name__) == [("USD", 1, 1)]
