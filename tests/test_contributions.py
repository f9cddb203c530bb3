"""Basket contributions add back up to the basket they split.

Per base and day, the contributions sum to the basket value, and where the basket
is a non-zero finite number with every contribution known, the shares sum to one.
The checks run as Spark aggregations over the whole bundled tables; only the count
of days that break a rule reaches the test.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from twindex.plans import index_jobs

FOLDERS = ["sf0.001", "sf0.01", "odd"]
TOLERANCE = 1e-9


@pytest.mark.parametrize("folder", FOLDERS)
def test_contributions_add_up_to_basket(spark, data_root, folder):
    tables_dir = os.path.join(data_root, folder)
    parts = (
        index_jobs.basket_contributions(spark, tables_dir)
        .groupBy("base_iso", "date")
        .agg(
            F.sum("contribution").alias("total"),
            F.sum("share").alias("share_total"),
            F.count(F.lit(1)).alias("n"),
            F.count("contribution").alias("n_known"),
        )
    )
    baskets = index_jobs.basket_value(spark, tables_dir).where(F.col("date").isNotNull())
    joined = parts.join(baskets, ["base_iso", "date"], "full_outer")

    finite = F.col("basket").isNotNull() & ~F.isnan("basket")
    scale = F.greatest(F.lit(1.0), F.abs("basket"))
    total_off = F.abs(F.col("total") - F.col("basket")) > F.lit(TOLERANCE) * scale
    share_rule = finite & (F.col("basket") != 0) & (F.col("n") == F.col("n_known"))
    share_off = F.abs(F.col("share_total") - F.lit(1.0)) > F.lit(1e-6)

    counts = joined.agg(
        F.count(F.lit(1)).alias("days"),
        F.sum(F.when(F.col("n").isNull() | F.col("n_rows").isNull(), 1).otherwise(0)).alias("unmatched"),
        F.sum(F.when(finite & total_off, 1).otherwise(0)).alias("total_off"),
        F.sum(F.when(share_rule, 1).otherwise(0)).alias("share_days"),
        F.sum(F.when(share_rule & share_off, 1).otherwise(0)).alias("share_off"),
    ).first()

    assert counts["days"] > 0
    assert counts["unmatched"] == 0
    assert counts["total_off"] == 0
    assert counts["share_days"] > 0
    assert counts["share_off"] == 0
