"""Payload validation, parsing, last-wins reduction, load counts and the retry list
over the bundled landed responses, compared with a plain-Python reading of the
same rules: json.loads, type tests and the decimal-text pattern."""

from __future__ import annotations

import datetime as dt
import json
import math
import os
import re
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from twindex.plans import load_jobs

DECIMAL = re.compile(r"[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?")
DAY = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")


def _no_constants(name):
    raise ValueError(name)


def _day(text):
    if not isinstance(text, str) or not DAY.fullmatch(text):
        return None
    try:
        return dt.date.fromisoformat(text)
    except ValueError:
        return None


def _rate(x):
    if isinstance(x, bool) or x is None:
        return None
    if isinstance(x, (int, float)):
        return float(x)
    if isinstance(x, str) and DECIMAL.fullmatch(x):
        return float(x)
    return None


def assess(status, body):
    """``(reason, parsed)``: the first failing reason, or None and (base, day, rates)."""
    if status is None or status != 200:
        return "http_status", None
    if body is None:
        return "unparsable", None
    try:
        v = json.loads(body, parse_constant=_no_constants)
    except ValueError:
        return "unparsable", None
    if not isinstance(v, dict):
        return "unparsable", None
    base, day, rates = v.get("base"), _day(v.get("date")), v.get("rates")
    if not isinstance(base, str) or day is None or not isinstance(rates, dict):
        return "missing_field", None
    values = {code: _rate(x) for code, x in rates.items()}
    if any(r is None for r in values.values()):
        return "bad_rate", None
    return None, (base, day, values)


def _landed(tables_dir):
    rows = pq.read_table(os.path.join(tables_dir, "rate_payloads.parquet")).to_pylist()
    return list({r["payload_id"]: r for r in rows}.values())


def _plain(ts):
    return ts.replace(tzinfo=None) if ts is not None and ts.tzinfo else ts


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def case(request, data_root):
    tables_dir = os.path.join(data_root, request.param)
    landed = _landed(tables_dir)
    assessed = {r["payload_id"]: assess(r["http_status"], r["body"]) for r in landed}
    return tables_dir, landed, assessed


def test_quarantine(spark, case):
    tables_dir, _, assessed = case
    got = {r.payload_id: r.reason for r in load_jobs.quarantine_payloads(spark, tables_dir).collect()}
    assert got == {pid: reason for pid, (reason, _) in assessed.items() if reason is not None}


def _parsed(landed, assessed):
    out = []
    for r in landed:
        reason, parsed = assessed[r["payload_id"]]
        if reason is None:
            base, day, values = parsed
            for code, rate in values.items():
                out.append((r["payload_id"], r["request_base"], r["request_date"], _plain(r["fetched_at"]), base, code, day, rate))
    return out


def _same_rows(got, want):
    key = lambda row: tuple((x is None, "" if x is None else str(x)) for x in row)
    got, want = sorted(got, key=key), sorted(want, key=key)
    assert len(got) == len(want)
    for a, b in zip(got, want):
        assert len(a) == len(b)
        for x, y in zip(a, b):
            if isinstance(y, float):
                assert x == y or (math.isnan(x) and math.isnan(y))
            else:
                assert x == y


def test_parse(spark, case):
    tables_dir, landed, assessed = case
    got = [tuple(r) for r in load_jobs.parse_payloads(spark, tables_dir).collect()]
    _same_rows(got, _parsed(landed, assessed))


def _last_wins(landed, assessed):
    best = {}
    for pid, req_base, req_day, fetched, base, code, day, rate in _parsed(landed, assessed):
        order = (fetched, req_day, pid)
        key = (base, code, day)
        if key not in best or order > best[key][0]:
            best[key] = (order, rate, pid)
    return [(*key, rate, pid) for key, (_, rate, pid) in best.items()]


def test_dedupe_last_wins(spark, case):
    tables_dir, landed, assessed = case
    got = [tuple(r) for r in load_jobs.dedupe_last_wins(spark, tables_dir).collect()]
    _same_rows(got, _last_wins(landed, assessed))


def test_load_metrics(spark, case):
    tables_dir, landed, assessed = case
    row = load_jobs.load_metrics(spark, tables_dir).collect()
    assert len(row) == 1
    assert row[0].loaded_rows == len(_last_wins(landed, assessed))
    assert row[0].valid_payloads == sum(1 for reason, _ in assessed.values() if reason is None)
    assert row[0].quarantined == sum(1 for reason, _ in assessed.values() if reason is not None)


def test_retry_requests(spark, case):
    tables_dir, landed, assessed = case
    pairs = defaultdict(list)
    for r in landed:
        pairs[(r["request_base"], r["request_date"])].append(r)
    want = []
    for (base, day), rows in pairs.items():
        if any(assessed[r["payload_id"]][0] is None for r in rows):
            continue
        last = max(rows, key=lambda r: (r["fetched_at"], r["payload_id"]))
        want.append((base, day, len(rows), _plain(last["fetched_at"]), assessed[last["payload_id"]][0]))
    got = [tuple(r) for r in load_jobs.retry_requests(spark, tables_dir).collect()]
    _same_rows(got, want)
