"""Planning the next load: basket currencies, the load window and the request plan."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twindex import params
from twindex.functions.dates import day_spine, publication_end
from twindex.functions.sizing import maybe_broadcast


def basket_codes(seed: DataFrame) -> DataFrame:
    """``codes`` of each base: its quoted codes once each, in order of first appearance in the seed.

    Codes are kept as given, so 'usd', 'USD ' and 'USD' are three codes. Bases whose
    lines all have a NULL or empty code give no row. The list per base is bounded by
    the base's seed lines.
    """
    firsts = (
        seed.where(F.col("base_iso").isNotNull() & F.col("to_iso").isNotNull() & (F.col("to_iso") != ""))
        .groupBy("base_iso", "to_iso")
        .agg(F.min("line_no").alias("first_line"))
    )
    ordered = F.array_sort(F.collect_list(F.struct("first_line", "to_iso")))
    return (
        firsts.groupBy("base_iso")
        .agg(ordered.alias("_codes"))
        .select("base_iso", F.transform("_codes", lambda c: c["to_iso"]).alias("codes"))
    )


def basket_currencies(seed: DataFrame) -> DataFrame:
    """Each base's codes (see :func:`basket_codes`), comma-joined, and their number."""
    return basket_codes(seed).select(
        "base_iso", F.array_join("codes", ",").alias("symbols"), F.size("codes").alias("n_symbols")
    )


def history_gaps(rates: DataFrame, seed: DataFrame, small_seed: bool = False) -> DataFrame:
    """Days on which some currency of a base's basket has no stored rate: ``base_iso``, ``date`` and
    the ``missing`` codes.

    Only days count on which the base has some rate, whatever its currency; so holidays are no gaps.
    A stored NULL rate is no gap either. A day's list is no longer than the basket, and bases
    without a basket have no gaps.
    """
    baskets = maybe_broadcast(basket_codes(seed), small_seed)
    quoted = rates.where("base_iso IS NOT NULL AND date IS NOT NULL").select("base_iso", "date", "to_iso").join(baskets, "base_iso")
    held = F.collect_set(F.when(F.array_contains("codes", F.col("to_iso")), F.col("to_iso")))
    days = quoted.groupBy("base_iso", "date").agg(F.array_except(F.any_value("codes"), held).alias("missing"))
    return days.where(F.size("missing") > 0)


def load_window(rates: DataFrame, as_of: dt.datetime, default_start: dt.date = params.DEFAULT_START_DATE) -> DataFrame:
    """Every calendar day the next load must request, one row per ``request_date``.

    Starts the day after the table's greatest date (or at ``default_start`` when it
    has none) and ends at the publication cutoff of ``as_of``. Empty when the table is
    up to date. The greatest date is a single global aggregate, partial per mapper.
    """
    start = F.coalesce(F.date_add(F.max("date"), 1), F.lit(default_start))
    end = F.lit(publication_end(as_of))
    return rates.agg(start.alias("_start")).select(
        F.explode(day_spine(F.col("_start"), end)).alias("request_date")
    )


def window_bounds(rates: DataFrame, as_of: dt.datetime, default_start: dt.date = params.DEFAULT_START_DATE) -> tuple[dt.date, dt.date]:
    """First and last day of the next load as driver-side scalars."""
    row = rates.agg(F.max("date").alias("m")).first()
    start = row["m"] + dt.timedelta(days=1) if row and row["m"] is not None else default_start
    return start, publication_end(as_of)


def request_plan(seed: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """One request per base and day of the window, with the base's codes in seed order.

    Each base row expands to the window's days, so the plan grows with bases times
    days without a cross join.
    """
    return basket_currencies(seed).select(
        "base_iso",
        F.explode(day_spine(F.lit(start), F.lit(end))).alias("request_date"),
        "symbols",
    )
