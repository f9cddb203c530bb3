"""Index lookups: latest value, exact date and date range, one at a time or in batch.

A batch of requests is answered with equi-joins only. Range requests are turned
into positions in each base's date-ordered series, so a request is matched to
exactly the rows it returns (at most its row limit) and never to every row of its
base; a popular base therefore does not turn into a hot all-pairs join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from twindex import params
from twindex.functions.sizing import maybe_broadcast

LOOKUP_COLUMNS = ["base_iso", "date", "rate"]


def latest_per_base(index: DataFrame) -> DataFrame:
    """The row with the greatest date of every base, in one grouped pass.

    ``max_by`` keeps a NULL rate of the latest row; the aggregation is partial on
    every mapper, so a base holding most rows costs one row per mapper.
    """
    return index.groupBy("base_iso").agg(
        F.max("date").alias("date"), F.max_by("rate", "date").alias("rate")
    )


def lookup_latest(index: DataFrame, base_iso: str) -> DataFrame:
    """One row for the base's latest date; the job fails with 'No data found' if none."""
    found = index.where(F.col("base_iso") == F.lit(base_iso)).agg(
        F.count(F.lit(1)).alias("_n"), F.max("date").alias("date"), F.max_by("rate", "date").alias("rate")
    )
    # In a filter, so that the job fails whichever columns are asked for.
    guard = F.when(F.col("_n") == 0, F.raise_error(F.lit(params.MSG_NO_DATA)).cast("boolean")).otherwise(True)
    return found.where(guard).select(F.lit(base_iso).alias("base_iso"), "date", "rate")


def lookup_date(index: DataFrame, base_iso: str, day: dt.date) -> DataFrame:
    """The row of ``base_iso`` on exactly ``day``, or nothing."""
    return (
        index.where((F.col("base_iso") == F.lit(base_iso)) & (F.col("date") == F.lit(day)))
        .select(*LOOKUP_COLUMNS)
        .limit(1)
    )


def lookup_range(index: DataFrame, base_iso: str, start: dt.date, end: dt.date, limit: int) -> DataFrame:
    """The earliest ``limit`` rows of ``base_iso`` with ``start <= date <= end``, ascending."""
    return (
        index.where((F.col("base_iso") == F.lit(base_iso)) & F.col("date").between(F.lit(start), F.lit(end)))
        .select(*LOOKUP_COLUMNS)
        .orderBy("date")
        .limit(limit)
    )


def _given(c: str) -> Column:
    return F.col(c).isNotNull()


def _outcome(mode: str, status: int, detail: str | None = None) -> Column:
    return F.struct(
        F.lit(mode).alias("m"), F.lit(status).alias("s"), F.lit(detail).cast("string").alias("d")
    )


def validate_requests(requests: DataFrame) -> DataFrame:
    """Classify each request as latest, range, point or error, with status and detail.

    The first rule that applies wins; the base defaults to EUR and the row limit to 100.
    """
    limit = F.coalesce(F.col("row_limit"), F.lit(params.DEFAULT_ROW_LIMIT))
    base = F.coalesce(F.col("base_iso"), F.lit(params.DEFAULT_BASE))
    has_date, has_start, has_end = _given("at_date"), _given("start_date"), _given("end_date")
    latest = F.coalesce(F.col("latest"), F.lit(False))
    limit_bad = (limit < params.MIN_ROW_LIMIT) | (limit > params.MAX_ROW_LIMIT)
    outcome = (
        F.when(latest, _outcome("latest", 200))
        .when(limit_bad, _outcome("error", 422))
        .when(has_date & (has_start | has_end), _outcome("error", 400, params.MSG_DATE_WITH_RANGE))
        .when(has_start & has_end, _outcome("range", 200))
        .when(has_start | has_end, _outcome("error", 400, params.MSG_BOUNDS_TOGETHER))
        .when(has_date, _outcome("point", 200))
        .otherwise(_outcome("error", 400, params.MSG_INVALID))
    )
    return requests.select(
        "request_id",
        outcome.getField("m").alias("mode"),
        outcome.getField("s").cast("int").alias("status"),
        outcome.getField("d").alias("detail"),
        base.alias("base_iso"),
        limit.cast("int").alias("row_limit"),
        "at_date",
        "start_date",
        "end_date",
    )


def series_positions(index: DataFrame) -> DataFrame:
    """Number each base's rows 1, 2, ... in date order.

    The window runs per base over one row per date, so its size is bounded by the
    length of the calendar, not by the volume of rates behind the index.
    """
    order = Window.partitionBy("base_iso").orderBy("date")
    return index.select(*LOOKUP_COLUMNS, F.row_number().over(order).alias("pos"))


def day_positions(positioned: DataFrame) -> DataFrame:
    """For every calendar day in a base's span, the position of the last row dated on
    or before it (``le_pos``).

    The last row of each date covers the days up to the next date, so the table has
    one row per base and calendar day of its history.
    """
    order = Window.partitionBy("base_iso").orderBy("pos")
    nxt = F.lead("date").over(order)
    spans = positioned.select(
        "base_iso", "date", "pos", F.coalesce(F.date_sub(nxt, 1), F.col("date")).alias("_until")
    ).where(F.col("_until") >= F.col("date"))
    return spans.select(
        "base_iso",
        F.explode(F.sequence("date", "_until", F.expr("interval 1 day"))).alias("day"),
        F.col("pos").alias("le_pos"),
    )


def answer_requests(validated: DataFrame, index: DataFrame, few_bases: bool, small_index: bool) -> DataFrame:
    """Answer validated requests against the index: ``request_id, base_iso, date, rate``, one row
    per request and returned index row.

    Most requests may ask for one base. ``few_bases`` states that the index was found to have few
    bases; what it says of each base is then broadcast, so requests stay where they are. The same
    holds for its days if ``small_index`` states that it has few rows; else requests meet these by
    base and day, which spreads a base over its days.
    """
    idx = index.select(*LOOKUP_COLUMNS)
    req = validated.where(F.col("mode") != "error")

    latest = req.where(F.col("mode") == "latest").select("request_id", "base_iso").join(
        maybe_broadcast(latest_per_base(idx), few_bases), "base_iso", "inner"
    )
    point = (
        req.where(F.col("mode") == "point")
        .select("request_id", "base_iso", F.col("at_date").alias("date"))
        .join(maybe_broadcast(idx, small_index), ["base_iso", "date"], "inner")
    )

    positioned = series_positions(idx)
    spans = positioned.groupBy("base_iso").agg(
        F.min("date").alias("_first"), F.max("date").alias("_last"), F.max("pos").alias("_n")
    )
    days = day_positions(positioned)
    ranges = (
        req.where(F.col("mode") == "range")
        .select("request_id", "base_iso", "start_date", "end_date", "row_limit")
        .join(maybe_broadcast(spans, few_bases), "base_iso", "inner")
        .where((F.col("start_date") <= F.col("end_date")) & (F.col("start_date") <= F.col("_last")) & (F.col("end_date") >= F.col("_first")))
        .withColumn("_s", F.greatest("start_date", "_first"))
        .withColumn("_e", F.least("end_date", "_last"))
    )
    # First position: one past the rows dated before the start; last: rows up to the end.
    before_start = days.select(
        "base_iso", F.date_add(F.col("day"), 1).alias("_s"), F.col("le_pos").alias("_before")
    )
    end_days = days.select("base_iso", F.col("day").alias("_e"), F.col("le_pos").alias("_to"))
    bounded = (
        ranges.join(maybe_broadcast(before_start, small_index), ["base_iso", "_s"], "left")
        .join(maybe_broadcast(end_days, small_index), ["base_iso", "_e"], "inner")
        .withColumn("_from", F.coalesce(F.col("_before"), F.lit(0)) + 1)
        .withColumn("_to", F.least(F.col("_to"), F.col("_from") + F.col("row_limit") - 1))
        .where(F.col("_from") <= F.col("_to"))
    )
    wanted = bounded.select(
        "request_id", "base_iso", F.explode(F.sequence("_from", "_to")).alias("pos")
    )
    ranged = wanted.join(maybe_broadcast(positioned, small_index), ["base_iso", "pos"], "inner").select(
        "request_id", *LOOKUP_COLUMNS
    )

    cols = ["request_id", *LOOKUP_COLUMNS]
    return latest.select(*cols).unionByName(point.select(*cols)).unionByName(ranged.select(*cols))


def request_status(validated: DataFrame, rows: DataFrame) -> DataFrame:
    """One row per request with its mode, status, detail and number of ``rows``; an empty
    latest lookup is 404 'No data found'."""
    answered = rows.groupBy("request_id").agg(F.count(F.lit(1)).alias("n_rows"))
    empty_latest = (F.col("mode") == "latest") & F.col("n_rows").isNull()
    return validated.join(answered, "request_id", "left").select(
        "request_id",
        "mode",
        F.when(empty_latest, F.lit(404)).otherwise(F.col("status")).cast("int").alias("status"),
        F.when(empty_latest, F.lit(params.MSG_NO_DATA)).otherwise(F.col("detail")).alias("detail"),
        "base_iso",
        "row_limit",
        F.coalesce(F.col("n_rows"), F.lit(0)).alias("n_rows"),
    )


def json_records(rows: DataFrame) -> DataFrame:
    """Lookup rows as client JSON: ``base_iso``, ``date`` as ``yyyy-MM-dd``, ``rate``.

    NULL fields are written as ``null`` rather than dropped.
    """
    record = F.struct(
        F.col("base_iso"), F.date_format("date", "yyyy-MM-dd").alias("date"), F.col("rate")
    )
    return rows.select(
        "request_id", "date", F.to_json(record, {"ignoreNullFields": "false"}).alias("json")
    )
