"""Date and clock helpers: the publication cutoff, the load window and stamps."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from twindex import params


def as_utc(instant: dt.datetime) -> dt.datetime:
    """Return ``instant`` as an aware UTC datetime; naive values are taken as UTC."""
    if instant.tzinfo is None:
        return instant.replace(tzinfo=params.UTC)
    return instant.astimezone(params.UTC)


def publication_end(as_of: dt.datetime) -> dt.date:
    """Last day a run at ``as_of`` may load.

    The provider publishes a day's rates at 16:00 UTC, so a run at or after the
    cutoff loads today and an earlier run stops at yesterday.
    """
    instant = as_utc(as_of)
    if instant.hour >= params.PUBLICATION_CUTOFF_HOUR:
        return instant.date()
    return instant.date() - dt.timedelta(days=1)


def instant_lit(instant: dt.datetime) -> Column:
    """A timestamp literal for an instant, independent of the session time zone."""
    return F.lit(as_utc(instant)).cast("timestamp")


def day_spine(start: Column, end: Column) -> Column:
    """Array of every calendar day from ``start`` to ``end`` inclusive.

    Empty when ``start`` is after ``end``: an up-to-date table has nothing to load,
    and an unguarded ``sequence`` would count backwards instead.
    """
    return F.when(start <= end, F.sequence(start, end, F.expr("interval 1 day"))).otherwise(
        F.array().cast("array<date>")
    )
