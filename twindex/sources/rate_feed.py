"""Fetching daily rates from the provider in parallel, one request per base and day.

The request plan is a DataFrame (see ``planning.request_plan``), so the fetch is
spread over Spark tasks instead of a serial loop on one machine: the plan is
hashed on ``(base_iso, request_date)`` into ``tasks`` partitions, and each task
asks the provider for its requests through a *fetcher*, a function from a pandas
batch of requests to their responses. The task count bounds how many requests
are in flight against the provider at once (times the fetcher's own threads).

Every response lands as it came back, in the landed-responses layout
(``schemas.PAYLOADS``): a failed request becomes a row with its HTTP status, or
NULL status and body when it timed out or never connected. The loaders then
classify, quarantine or reject those rows, so one bad day never loses the rest
of the fetch. A fetch is a GET and can be repeated, so a task lost with its
executor is simply fetched again; write the result out once (``land``) and read
it back instead of fetching the plan twice.
"""

from __future__ import annotations

import datetime as dt
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from twindex import params, schemas

Fetcher = Callable[[pd.DataFrame], pd.DataFrame]
"""Takes ``request_base``, ``request_date`` and ``symbols``; returns one row per input
row, in the same order, with ``fetched_at``, ``http_status`` and ``body``."""

_FETCHED = T.StructType(
    [
        T.StructField("request_base", T.StringType()),
        T.StructField("request_date", T.DateType()),
        T.StructField("symbols", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)


def request_url(base_url: str, base: str, day: dt.date, symbols: str) -> str:
    """The provider address of one day's rates of ``base`` in the ``symbols`` codes."""
    query = urllib.parse.urlencode({"base": base, "symbols": symbols})
    return f"{base_url.rstrip('/')}/{day.isoformat()}?{query}"


def http_fetcher(
    base_url: str = params.PROVIDER_URL,
    timeout: float = params.FETCH_TIMEOUT_SECONDS,
    threads: int = 4,
    opener: Callable[..., object] = urllib.request.urlopen,
) -> Fetcher:
    """A fetcher that sends each request to the provider over HTTP.

    ``threads`` requests of one task are in flight together. A response with an
    error status keeps its status and body; a timeout or connection failure gives
    NULL status and body. ``opener`` is ``urllib.request.urlopen`` unless replaced.
    """

    def one(base: str, day: dt.date, symbols: str) -> tuple[dt.datetime, int | None, str | None]:
        url = request_url(base_url, base, day, symbols)
        try:
            with opener(url, timeout=timeout) as response:
                status = getattr(response, "status", 200)
                body = response.read().decode("utf-8", errors="replace")
        except urllib.error.HTTPError as err:
            status, body = err.code, err.read().decode("utf-8", errors="replace")
        except (urllib.error.URLError, TimeoutError, OSError):
            status, body = None, None
        return dt.datetime.now(params.UTC), status, body

    def fetch(requests: pd.DataFrame) -> pd.DataFrame:
        rows = zip(requests["request_base"], requests["request_date"], requests["symbols"])
        with ThreadPoolExecutor(max_workers=max(1, threads)) as pool:
            answers = list(pool.map(lambda r: one(*r), rows))
        out = pd.DataFrame(answers, columns=["fetched_at", "http_status", "body"])
        out["http_status"] = out["http_status"].astype("Int32")
        return out

    return fetch


def _fetch_batches(fetcher: Fetcher) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if batch.empty:
                continue
            batch = batch.reset_index(drop=True)
            answers = fetcher(batch[["request_base", "request_date", "symbols"]]).reset_index(drop=True)
            if len(answers) != len(batch):
                raise ValueError(f"fetcher answered {len(answers)} of {len(batch)} requests")
            out = batch[["request_base", "request_date", "symbols"]].copy()
            out["fetched_at"] = pd.to_datetime(answers["fetched_at"], utc=True)
            out["http_status"] = answers["http_status"].astype("Int32")
            out["body"] = answers["body"].astype(object).where(answers["body"].notna(), None)
            yield out

    return run


def fetch_rates(plan: DataFrame, fetcher: Fetcher, tasks: int) -> DataFrame:
    """Responses to every request of ``plan``, in the landed-responses layout.

    ``plan`` holds ``base_iso`` (or ``request_base``), ``request_date`` and
    ``symbols``. Requests are spread over ``tasks`` partitions by hash of base and
    day; each response gets a ``payload_id`` hashed from its request and fetch
    instant.
    """
    if "request_base" not in plan.columns:
        plan = plan.withColumnRenamed("base_iso", "request_base")
    fetched = (
        plan.select("request_base", "request_date", "symbols")
        .repartition(tasks, "request_base", "request_date")
        .mapInPandas(_fetch_batches(fetcher), _FETCHED)
    )
    return fetched.select(
        F.xxhash64("request_base", "request_date", "fetched_at").alias("payload_id"),
        *_FETCHED.fieldNames(),
    ).select(*schemas.PAYLOAD_COLUMNS)


def land(responses: DataFrame, folder: str) -> None:
    """Append fetched responses to the landed-responses folder, by request month."""
    (
        responses.withColumn("request_month", F.date_format("request_date", "yyyy-MM"))
        .write.mode("append")
        .partitionBy("request_month")
        .parquet(folder)
    )
