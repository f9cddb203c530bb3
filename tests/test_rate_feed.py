"""The parallel rate feed with stand-in openers and fetchers; no request leaves the
process. Every response body below is made up for the test."""

from __future__ import annotations

import datetime as dt
import io
import urllib.error

import pandas as pd

from twindex import schemas
from twindex.sources import rate_feed
from twindex.sources.feed_format import RateFeed


class _Response(io.BytesIO):
    status = 200


def _opener(calls):
    def open_url(url, timeout):
        calls.append((url, timeout))
        if "2026-01-03" in url:
            raise urllib.error.HTTPError(url, 429, "Too Many Requests", {}, io.BytesIO(b'{"message":"slow down"}'))
        if "2026-01-04" in url:
            raise urllib.error.URLError("timed out")
        return _Response(b'{"amount":1.0,"base":"EUR","date":"2026-01-02","rates":{"USD":1.1}}')

    return open_url


def test_request_url_has_day_base_and_codes():
    url = rate_feed.request_url("https://example.test/v1/", "EUR", dt.date(2026, 1, 2), "USD,GBP")
    assert url == "https://example.test/v1/2026-01-02?base=EUR&symbols=USD%2CGBP"


def test_http_fetcher_keeps_error_status_and_nulls_a_timeout():
    calls = []
    fetch = rate_feed.http_fetcher("https://example.test/v1", timeout=5, threads=2, opener=_opener(calls))
    requests = pd.DataFrame(
        {
            "request_base": ["EUR", "EUR", "EUR"],
            "request_date": [dt.date(2026, 1, 2), dt.date(2026, 1, 3), dt.date(2026, 1, 4)],
            "symbols": ["USD", "USD", "USD"],
        }
    )
    got = fetch(requests)
    assert list(got["http_status"][:2]) == [200, 429]
    assert pd.isna(got["http_status"][2])
    assert got["body"][0].startswith('{"amount"')
    assert got["body"][1] == '{"message":"slow down"}'
    assert got["body"][2] is None
    assert sorted(t for _, t in calls) == [5, 5, 5]


def test_fetch_rates_answers_every_request_once(spark):
    days = [dt.date(2026, 1, 1) + dt.timedelta(days=i) for i in range(40)]
    plan = spark.createDataFrame(
        [(b, d, "USD,GBP") for b in ("EUR", "GBP", "usd ") for d in days] + [("EUR", days[0], None)],
        "base_iso string, request_date date, symbols string",
    )

    def echo(requests: pd.DataFrame) -> pd.DataFrame:
        bodies = [f'{{"base":"{b}","date":"{d.isoformat()}"}}' for b, d in zip(requests["request_base"], requests["request_date"])]
        return pd.DataFrame(
            {"fetched_at": [dt.datetime(2026, 2, 1, 12, tzinfo=dt.timezone.utc)] * len(requests), "http_status": 200, "body": bodies}
        )

    got = rate_feed.fetch_rates(plan, echo, tasks=4).collect()
    assert len(got) == plan.count()
    for row in got:
        assert row.body == f'{{"base":"{row.request_base}","date":"{row.request_date.isoformat()}"}}'
        assert row.http_status == 200
        assert row.fetched_at == dt.datetime(2026, 2, 1, 12)
    assert all(r.payload_id is not None for r in got)


def test_the_feed_reads_as_a_data_source(spark):
    """A stand-in provider that times out on the 5th."""
    class StandIn(RateFeed):
        @classmethod
        def name(cls):
            return "stand_in_feed"

        def fetcher(self):
            def answer(requests):
                late = [d.day == 5 for d in requests["request_date"]]
                body = [None if x else f"{b} {s}" for x, b, s in zip(late, requests["request_base"], requests["symbols"])]
                at = [dt.datetime(2026, 2, 1, 12, tzinfo=dt.timezone.utc)] * len(requests)
                return pd.DataFrame({"fetched_at": at, "http_status": [None if x else 200 for x in late], "body": body})

            return answer

    spark.dataSource.register(StandIn)
    feed = spark.read.format("stand_in_feed").option("start", "2026-01-01").option("end", "2026-01-10")
    rows = feed.option("span", 4).option("baskets", '{"EUR": "USD,GBP", "CHF": "EUR"}').load()
    assert rows.schema == schemas.PAYLOADS and rows.rdd.getNumPartitions() == 6
    got = sorted((r["request_base"], r["request_date"].day, r["http_status"], r["body"], r["fetched_at"]) for r in rows.collect())
    at, days = dt.datetime(2026, 2, 1, 12), range(1, 11)
    expected = [(b, d, *((None, None) if d == 5 else (200, f"{b} {s}")), at) for b, s in (("CHF", "EUR"), ("EUR", "USD,GBP")) for d in days]
    assert got == expected and rows.select("payload_id").distinct().count() == 20
