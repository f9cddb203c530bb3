"""Weighted rates and the daily basket.

The basket of a base currency on a day is the plain sum of ``rate * weight`` over
its weighted currencies: missing currencies drop out and weights are never divided
by their total, so currencies quoted in large numbers dominate the level.

Plan shape: one scan of the rates, one join with the weights (broadcast when the
seed is proven small, otherwise a shuffle join split by adaptive execution on skew)
and one hash aggregation with a map-side partial step, so a base holding a large
share of the rows is pre-aggregated on every mapper before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from twindex.functions.sizing import maybe_broadcast

WEIGHTED_COLUMNS = ["base_iso", "to_iso", "date", "rate", "weight", "created_at", "updated_at"]


def weighted_rates(rates: DataFrame, weights: DataFrame, small_weights: bool = False) -> DataFrame:
    """Inner join of rates with weight lines on the exact base and quoted code.

    A repeated rate row or weight line repeats the output; NULL codes match nothing.
    ``small_weights`` states that the weights passed a size check and may be broadcast.
    """
    w = weights.select("base_iso", "to_iso", "weight")
    return rates.join(maybe_broadcast(w, small_weights), ["base_iso", "to_iso"], "inner").select(
        *WEIGHTED_COLUMNS
    )


def product() -> F.Column:
    return F.col("rate") * F.col("weight")


def basket_value(weighted: DataFrame) -> DataFrame:
    """One row per (base, date) with ``basket`` and ``n_rows``.

    NULL products are ignored, an all-NULL group gives NULL and a NaN product makes
    the basket NaN. Rows with a NULL date form one group per base.
    """
    return weighted.groupBy("base_iso", "date").agg(
        F.sum(product()).alias("basket"), F.count(F.lit(1)).alias("n_rows")
    )


def basket_with_stamps(weighted: DataFrame) -> DataFrame:
    """Basket per dated (base, date) with the newest audit stamps of its rows."""
    return (
        weighted.where(F.col("date").isNotNull())
        .groupBy("base_iso", "date")
        .agg(
            F.sum(product()).alias("basket"),
            F.max("created_at").alias("created_at"),
            F.max("updated_at").alias("updated_at"),
        )
    )


def basket_contributions(weighted: DataFrame, tasks: int) -> DataFrame:
    """Per-currency contribution and share of each dated basket.

    The rows are shuffled once by (base, date), to ``tasks`` tasks; the per-currency aggregation
    and the per-day window both run on that partitioning. A day's group is bounded by the
    size of the base's basket, so a task's memory is bounded if ``tasks`` grows with the rows.
    """
    day = Window.partitionBy("base_iso", "date")
    contributions = (
        weighted.where(F.col("date").isNotNull())
        .repartition(tasks, "base_iso", "date")
        .groupBy("base_iso", "date", "to_iso")
        .agg(F.sum(product()).alias("contribution"))
    )
    basket = F.sum("contribution").over(day)
    share = F.when(basket != 0, F.col("contribution") / basket)
    return contributions.select(
        "base_iso", "date", "to_iso", "contribution", share.alias("share")
    )


def incomplete_baskets(weighted: DataFrame, weights: DataFrame, small_weights: bool = False) -> DataFrame:
    """Dated baskets that lack at least one of the base's weighted currencies.

    Expected codes are the distinct non-NULL quoted codes of the base's weight lines;
    present codes are those with a weighted row that day. Both sets are bounded by
    the size of the basket, so collecting them per group is safe at any scale.
    """
    expected = (
        weights.where(F.col("base_iso").isNotNull() & F.col("to_iso").isNotNull())
        .groupBy("base_iso")
        .agg(F.collect_set("to_iso").alias("expected"))
    )
    present = (
        weighted.where(F.col("date").isNotNull())
        .groupBy("base_iso", "date")
        .agg(F.collect_set("to_iso").alias("present"))
    )
    missing = F.array_sort(F.array_except("expected", "present"))
    return (
        present.join(maybe_broadcast(expected, small_weights), "base_iso", "inner")
        .select(
            "base_iso",
            "date",
            F.size("expected").alias("n_expected"),
            F.size("present").alias("n_present"),
            missing.alias("missing"),
        )
        .where(F.size("missing") > 0)
    )
