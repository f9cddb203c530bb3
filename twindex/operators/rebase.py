"""Base period and rebasing of basket series to 100.

The base date of a base currency is its earliest dated weighted day. Rebasing
runs on the daily baskets, after the rates are aggregated: a window per base
attaches the basket of its base date to every day. A base's window holds one
row per calendar day it has, however many rates fed those days, so a base that
holds most of the rates still gives a small group, and the rates are scanned and
aggregated once for both the series and its base value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from twindex import params


def base_period(basket: DataFrame) -> DataFrame:
    """One row per base with a dated basket: ``base_date`` and ``base_basket``.

    ``base_basket`` is the basket on the base date and may be NULL or NaN.
    """
    return (
        basket.where(F.col("date").isNotNull())
        .groupBy("base_iso")
        .agg(
            F.min("date").alias("base_date"),
            F.min_by("basket", "date").alias("base_basket"),
        )
    )


def index_level(basket: Column, base_basket: Column) -> Column:
    """``(basket / base_basket) * 100``; a zero base basket fails the job.

    NULL and NaN propagate. The zero test is explicit so that the job fails whether
    or not the session runs in ANSI mode.
    """
    return F.when(
        base_basket == 0,
        F.raise_error(F.lit("base basket is zero: the index cannot be rebased")).cast("double"),
    ).otherwise((basket / base_basket) * F.lit(params.INDEX_BASE_LEVEL))


def rebased(basket: DataFrame) -> DataFrame:
    """Dated baskets with the ``base_basket`` of their base and the ``rate`` it gives."""
    per_base = Window.partitionBy("base_iso")
    return (
        basket.where(F.col("date").isNotNull())
        .withColumn("base_basket", F.min_by("basket", "date").over(per_base))
        .withColumn("rate", index_level(F.col("basket"), F.col("base_basket")))
    )


def rebase_series(basket: DataFrame) -> DataFrame:
    """One row per dated (base, date) with the basket rebased to 100 at the base date."""
    return rebased(basket).select("base_iso", "date", "rate")
