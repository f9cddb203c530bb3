"""Validation, parsing and last-wins reduction of provider responses, on small
hand-built responses. Every body below is made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest

from twindex import schemas, session
from twindex.functions import payloads as fp
from twindex.operators import payloads as ops

T0 = dt.datetime(2026, 12, 28, 16, 30)
D = dt.date(2026, 12, 28)

# (payload_id, status, body, expected reason)
CASES = [
    (1, 200, '{"amount":1.0,"base":"EUR","date":"2026-12-28","rates":{"USD":1.1,"GBP":0.85}}', None),
    (2, 200, '{"amount":1.0,"base":"EUR","date":"2026-12-28","rates":{"USD":"1.2"}}', None),
    (3, 200, '{"amount":1.0,"base":"EUR","date":"2026-12-28","rates":{}}', None),
    (4, 429, '{"message":"too many requests"}', fp.REASON_STATUS),
    (5, None, None, fp.REASON_STATUS),
    (6, 503, "<html><body>unavailable</body></html>", fp.REASON_STATUS),
    (7, 200, '{"amount":1.0,"base":"EUR","date":"2026-12-28","rates":{"USD":1.1', fp.REASON_UNPARSABLE),
    (8, 200, '{"amount":1.0,"base":"EUR","rates":{"USD":1.1}}', fp.REASON_MISSING_FIELD),
    (9, 200, '{"amount":1.0,"base":"EUR","date":"2026-12-28"}', fp.REASON_MISSING_FIELD),
    (10, 200, '{"amount":1.0,"base":"EUR","date":"2026-12-28","rates":{"USD":null}}', fp.REASON_BAD_RATE),
    (11, 200, '{"amount":1.0,"base":"EUR","date":"2026-12-28","rates":{"USD":"n/a"}}', fp.REASON_BAD_RATE),
    (12, 200, '{"amount":1.0,"base":"EUR","date":"28/12/2026","rates":{"USD":1.1}}', fp.REASON_MISSING_FIELD),
    (13, 200, '["not", "an", "object"]', fp.REASON_UNPARSABLE),
    (14, 200, '{"amount":1.0,"base":7,"date":"2026-12-28","rates":{"USD":1.1}}', fp.REASON_MISSING_FIELD),
]


def _payloads(spark, rows):
    return spark.createDataFrame(rows, schemas.PAYLOADS)


def _landed(spark, cases, fetched=T0):
    return _payloads(spark, [(pid, "EUR", D, "USD,GBP", fetched, status, body) for pid, status, body, _ in cases])


def test_reasons(spark):
    got = {r["payload_id"]: r["reason"] for r in ops.classified(_landed(spark, CASES)).collect()}
    assert got == {pid: reason for pid, _, _, reason in CASES}


def test_parse_reads_numbers_and_numeric_strings(spark):
    rows = ops.parse(ops.classified(_landed(spark, CASES))).collect()
    got = sorted((r["payload_id"], r["base_iso"], r["to_iso"], r["date"], r["rate"]) for r in rows)
    assert got == [
        (1, "EUR", "GBP", D, 0.85),
        (1, "EUR", "USD", D, 1.1),
        (2, "EUR", "USD", D, 1.2),
    ]


def test_rows_landed_twice_count_once(spark):
    once = CASES[:1]
    twice = _landed(spark, once).unionByName(_landed(spark, once))
    assert ops.classified(twice).count() == 1


def test_last_wins_order(spark):
    body = '{"amount":1.0,"base":"EUR","date":"2026-12-24","rates":{"USD":%s}}'
    later = T0 + dt.timedelta(hours=5)
    rows = [
        # same key from four responses: latest fetch wins, then later request day, then larger id
        (21, "EUR", dt.date(2026, 12, 24), "USD", T0, 200, body % "1.0"),
        (22, "EUR", dt.date(2026, 12, 26), "USD", later, 200, body % "2.0"),
        (23, "EUR", dt.date(2026, 12, 27), "USD", later, 200, body % "3.0"),
        (24, "EUR", dt.date(2026, 12, 25), "USD", later, 200, body % "4.0"),
    ]
    out = ops.dedupe_last_wins(ops.parse(ops.classified(_payloads(spark, rows)))).collect()
    assert [(r["payload_id"], r["rate"]) for r in out] == [(23, 3.0)]


def test_retry_lists_pairs_without_a_valid_response(spark):
    rows = [
        (31, "EUR", D, "USD", T0, 429, "{}"),
        (32, "EUR", D, "USD", T0 + dt.timedelta(hours=1), 500, None),
        (33, "GBP", D, "USD", T0, 200, '{"amount":1.0,"base":"GBP","date":"2026-12-28","rates":{"USD":1.3}}'),
    ]
    out = ops.retry_requests(ops.classified(_payloads(spark, rows))).collect()
    assert [(r["request_base"], r["attempts"], r["last_reason"]) for r in out] == [("EUR", 2, fp.REASON_STATUS)]


@pytest.mark.parametrize("text,ok", [("1", True), ("-2.5e-3", True), (".5", True), ("1.", True), ("", False), ("1,5", False), ("NaN", False)])
def test_numeric_strings(spark, text, ok):
    body = '{"amount":1.0,"base":"EUR","date":"2026-12-28","rates":{"USD":"%s"}}' % text
    got = ops.classified(_payloads(spark, [(41, "EUR", D, "USD", T0, 200, body)])).first()["reason"]
    assert (got is None) == ok


def test_plain_answers_are_held_to_the_same_rules(spark):
    session.prepare(spark)
    body = '{"amount":1.0,"base":"EUR","date":"%s","rates":{%s}}'
    cases = [(51, 200, body % ("2026-02-30", '"USD":1.1'), None), (52, 200, body % ("2026-02-27", '"USD":1.1,"USD":1.2'), None)]
    classified = ops.classified(_landed(spark, cases))
    assert {r["payload_id"]: r["reason"] for r in classified.collect()} == {51: fp.REASON_MISSING_FIELD, 52: None}
    assert [r["rate"] for r in ops.parse(classified).collect()] == [1.2]
