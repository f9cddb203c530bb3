"""The provider's rates as a Spark data source.

    spark.dataSource.register(RateFeed)
    spark.read.format("rate_feed").option("start", "2026-01-02").option("end", "2026-01-30") \\
        .option("baskets", '{"EUR": "USD,GBP", "CHF": "EUR,USD"}').load()

The rows have the landed-responses layout, one per base and day, failed requests included.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import StructType

from twindex import params, schemas
from twindex.sources.rate_feed import Fetcher, http_fetcher

#: Days that one task asks for, unless the ``span`` option says otherwise.
SPAN = 31


@dataclass
class Requests(InputPartition):
    """One base's requests from ``first`` to ``last``, for one task."""

    base: str
    symbols: str
    first: dt.date
    last: dt.date


class RateFeed(DataSource):
    """Options: ``start`` and ``end`` (inclusive days), ``baskets`` (a JSON object of each base's currencies,
    comma-joined), ``url`` of the provider, and ``span``, the days of a task. For another way to fetch,
    override :meth:`fetcher`."""

    @classmethod
    def name(cls) -> str:
        return "rate_feed"

    def schema(self) -> StructType:
        return schemas.PAYLOADS

    def fetcher(self) -> Fetcher:
        return http_fetcher(self.options.get("url", params.PROVIDER_URL))

    def reader(self, schema: StructType) -> DataSourceReader:
        return _Reader(self)


class _Reader(DataSourceReader):
    def __init__(self, source: RateFeed):
        self.source = source
        self.first, self.last = (dt.date.fromisoformat(source.options[k]) for k in ("start", "end"))
        self.span = int(source.options.get("span", SPAN))
        self.baskets = json.loads(source.options["baskets"])

    def partitions(self) -> list[InputPartition]:
        """A task per base and span of days, so one much-quoted base is fetched by many."""
        days = range(0, (self.last - self.first).days + 1, self.span)
        starts = [self.first + dt.timedelta(days=d) for d in days]
        return [
            Requests(base, symbols, start, min(self.last, start + dt.timedelta(days=self.span - 1)))
            for base, symbols in sorted(self.baskets.items()) for start in starts
        ]

    def read(self, partition: Requests) -> Iterator[tuple]:
        days = [partition.first + dt.timedelta(days=d) for d in range((partition.last - partition.first).days + 1)]
        requests = pd.DataFrame({"request_base": partition.base, "request_date": days, "symbols": partition.symbols})
        answers = self.source.fetcher()(requests)
        for day, at, status, body in zip(days, answers["fetched_at"], answers["http_status"], answers["body"]):
            at = pd.Timestamp(at).to_pydatetime()
            key = f"{partition.base} {day} {at.isoformat()}".encode()
            number = int.from_bytes(hashlib.blake2b(key, digest_size=8).digest(), "big", signed=True)
            yield (
                number, partition.base, day, partition.symbols, at,
                None if pd.isna(status) else int(status), None if pd.isna(body) else body,
            )
