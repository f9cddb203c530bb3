"""Merging into stored tables: one shuffle, and the newest version of a key wins in any order."""

from __future__ import annotations

import datetime as dt

from twindex import schemas
from twindex.operators import payloads, weighting
from twindex.sinks import tables as sink

DAY = dt.date(2026, 3, 2)
T = dt.datetime(2026, 3, 2, 16, 30)
COLUMNS = "base_iso string, to_iso string, date date, rate double"


def _rates(spark, rows):
    return spark.createDataFrame([(b, c, DAY, r) for b, c, r in rows], COLUMNS)


def test_merge_shuffles_all_rows_once(spark):
    stored = _rates(spark, [("EUR", "USD", 1.0), ("EUR", "USD", 1.5), ("EUR", "GBP", 2.0), (None, "GBP", 3.0)])
    batch = _rates(spark, [("EUR", "USD", 9.0), (None, "GBP", 4.0)])
    dated = [df.withColumn(sink.PARTITION, sink.month_of()) for df in (stored, batch)]
    merged = sink.merge_rows(*dated, schemas.RATE_KEY)
    plan = merged._jdf.queryExecution().sparkPlan().toString()
    assert "Join" not in plan
    assert sorted(r["rate"] for r in merged.collect()) == [2.0, 3.0, 4.0, 9.0]


def test_newest_version_wins_in_any_order_and_once(spark, tmp_path):
    path = str(tmp_path / "rates")
    sink.append_first_load(spark, _rates(spark, [("EUR", "GBP", 2.0), ("EUR", "GBP", 2.0), ("EUR", "USD", 1.0)]), path, schemas.RATE_KEY)
    version = lambda rate, number: spark.createDataFrame([("EUR", "USD", DAY, rate, number)] * 2, f"{COLUMNS}, version int")
    for rate, number in ((5.0, 5), (4.0, 4), (5.0, 5)):
        sink.upsert_newer(version(rate, number), path, schemas.RATE_KEY, ["version"])
        assert sorted(r["rate"] for r in sink.read(spark, path).collect()) == [2.0, 2.0, 5.0]


def test_responses_of_one_file_are_parsed_by_many_tasks(spark):
    # made up for the test
    rows = [(i, "EUR", DAY, "USD", T, 200, '{"base":"EUR","date":"2026-03-02","rates":{"USD":1.1}}') for i in range(400)]
    landed = spark.createDataFrame(rows, schemas.PAYLOADS).coalesce(1)
    examined = payloads.examined(landed)
    assert examined.rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism
    assert examined.where("reason IS NULL").count() == 400


def test_contributions_spread_over_the_tasks_asked_for(spark):
    weighted = _rates(spark, [("EUR", "USD", 1.0), ("EUR", "GBP", 3.0)]).selectExpr("*", "0.5D AS weight")
    shares = weighting.basket_contributions(weighted, 13)
    assert shares.rdd.getNumPartitions() == 13
    assert sorted(r["share"] for r in shares.collect()) == [0.25, 0.75]


def test_large_merges_spread_over_as_many_tasks_as_their_rows_fill(spark, tmp_path, monkeypatch):
    path, tasks = str(tmp_path / "rates"), 2 * spark.sparkContext.defaultParallelism
    monkeypatch.setattr(sink.params, "ROWS_PER_TASK", 10)
    codes = [f"C{i:04d}" for i in range(10 * tasks)]
    sink.append_first_load(spark, _rates(spark, [("EUR", c, 1.0) for c in codes]), path, schemas.RATE_KEY)
    assert len(sink.read(spark, path).inputFiles()) > spark.sparkContext.defaultParallelism
    assert sorted(r["to_iso"] for r in sink.read(spark, path).collect()) == codes


def test_only_the_newest_answer_to_the_same_currencies_is_kept(spark):
    # made up for the test
    body = '{"base":"EUR","date":"2026-03-02","rates":{%s}}'
    answers = [
        (1, 0, 200, body % '"USD":1.1,"GBP":0.8'), (2, 1, 200, body % '"GBP":0.9,"USD":1.2'), (3, 0, 200, body % '"USD":1.3'),
        (4, 0, 503, None), (4, 0, 503, None), (5, 0, 503, None),
    ]
    rows = [(i, "EUR", DAY, "USD,GBP", T + dt.timedelta(hours=h), status, text) for i, h, status, text in answers]
    kept = payloads.newest_answers(payloads.examined(spark.createDataFrame(rows, schemas.PAYLOADS)))
    assert sorted(r["payload_id"] for r in kept.collect()) == [2, 3, 4, 5]
