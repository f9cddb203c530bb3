"""The trade-weighted index: full build, incremental update, drift and load replay.

``rate(b, d) = basket(b, d) / basket(b, d0(b)) * 100`` where ``d0(b)`` is the base's
earliest dated weighted day. The index table is keyed by (base, date).
"""

from __future__ import annotations

import datetime as dt
import functools
import operator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from twindex import schemas
from twindex.functions.dates import instant_lit
from twindex.functions.sizing import maybe_broadcast
from twindex.operators.rebase import index_level, rebased
from twindex.operators.weighting import basket_with_stamps, product


def full_index(weighted: DataFrame) -> DataFrame:
    """Index of every dated (base, date), with the newest stamps of its rows.

    One aggregation gives basket and stamps; the base value comes from a window
    per base over those daily baskets, so the rates are read once.
    """
    return rebased(basket_with_stamps(weighted)).select(*schemas.INDEX_COLUMNS)


def changed_dates(weighted: DataFrame, watermark: dt.datetime) -> DataFrame:
    """Dated (base, date) pairs with weighted rows stamped after ``watermark``.

    The stamps are the greatest of those newer rows only. ``watermark`` is a literal,
    so the comparison reaches the Parquet scan and can skip row groups.
    """
    return (
        weighted.where((F.col("updated_at") > instant_lit(watermark)) & F.col("date").isNotNull())
        .groupBy("base_iso", "date")
        .agg(F.max("created_at").alias("created_at"), F.max("updated_at").alias("updated_at"))
    )


def in_months_of(days: DataFrame) -> Column:
    """True for a ``date`` in a month that ``days`` has dates in.

    The months, few even in a long history, are collected and stated as ranges of literals,
    so that the scan can skip everything outside them.
    """
    months = sorted(r["month"] for r in days.select(F.trunc("date", "month").alias("month")).distinct().collect())
    ranges: list[list[dt.date]] = []
    for month in months:
        end = (month + dt.timedelta(days=31)).replace(day=1)
        if ranges and ranges[-1][1] == month:
            ranges[-1][1] = end
        else:
            ranges.append([month, end])
    held = ((F.col("date") >= F.lit(start)) & (F.col("date") < F.lit(end)) for start, end in ranges)
    return functools.reduce(operator.or_, held, F.lit(False))


def refreshed_pairs(weighted: DataFrame, watermark: dt.datetime) -> DataFrame:
    """New index rows for the pairs changed since ``watermark``.

    The basket and the base value use every current weighted row of their day, not only the
    changed ones; the stamps come from the changed rows. History is read for its keys
    alone, to find the base dates; rates are read only in the months of these and of
    the changed pairs.
    """
    changed = changed_dates(weighted, watermark)
    base_dates = weighted.groupBy("base_iso").agg(F.min("date").alias("date"))
    needed = changed.select("base_iso", "date").unionByName(
        base_dates.join(changed.select("base_iso"), "base_iso", "left_semi")
    )
    baskets = (
        weighted.where(in_months_of(needed))
        .groupBy("base_iso", "date")
        .agg(F.sum(product()).alias("basket"))
        .join(changed, ["base_iso", "date"], "left")
    )
    return rebased(baskets).where(F.col("updated_at").isNotNull()).select(*schemas.INDEX_COLUMNS)


def drift(rebuilt: DataFrame, published: DataFrame) -> DataFrame:
    """Pairs where the published index and a rebuild disagree.

    ``missing``: only the rebuild has the pair; ``stale``: only the published table;
    ``differs``: exactly one side is NULL or NaN, or the relative gap exceeds 1e-9.
    """
    r = rebuilt.select(*schemas.INDEX_KEY, F.col("rate").alias("rebuilt"), F.lit(True).alias("_r"))
    p = published.select(*schemas.INDEX_KEY, F.col("rate").alias("published"), F.lit(True).alias("_p"))
    both = p.join(r, schemas.INDEX_KEY, "full_outer")
    pub, reb = F.col("published"), F.col("rebuilt")
    pub_bad = pub.isNull() | F.isnan(pub)
    reb_bad = reb.isNull() | F.isnan(reb)
    gap = F.abs(pub - reb) > F.lit(1e-9) * F.abs(reb)
    differs = (pub_bad != reb_bad) | (~pub_bad & ~reb_bad & gap)
    status = (
        F.when(F.col("_p").isNull(), F.lit("missing"))
        .when(F.col("_r").isNull(), F.lit("stale"))
        .when(differs, F.lit("differs"))
    )
    return (
        both.select(*schemas.INDEX_KEY, "published", "rebuilt", status.alias("status"))
        .where(F.col("status").isNotNull())
    )


def revisions(answers: DataFrame, weights: DataFrame, small_weights: bool = False) -> DataFrame:
    """Each base's index from the rates first answered, beside that from the latest ones.

    ``answers`` has both per rate key, as ``first`` and ``latest``. ``n_revised`` counts the day's weighted
    currencies whose two rates differ. A revision on the base date moves all later rows.
    """
    weighted = answers.join(maybe_broadcast(weights, small_weights), schemas.WEIGHT_KEY)
    daily = weighted.groupBy("base_iso", "date").agg(
        F.sum(F.col("first") * F.col("weight")).alias("first"), F.sum(F.col("latest") * F.col("weight")).alias("latest"),
        F.count_distinct(F.when(F.col("first") != F.col("latest"), F.col("to_iso"))).cast("int").alias("n_revised"),
    )
    level = lambda c: index_level(F.col(c), F.min_by(c, "date").over(Window.partitionBy("base_iso")))
    return daily.select("base_iso", "date", level("first").alias("first_rate"), level("latest").alias("latest_rate"), "n_revised")


def change_drivers(weighted: DataFrame) -> DataFrame:
    """Index points that each currency added to, or took from, its base's index in a month.

    A month runs from the base's last day before it (in the first month, from the base
    date) to its last day in it. A currency missing on either day counts as zero there.
    The rates are aggregated once; what follows works on daily contributions, and windows
    hold the days or months of one base.
    """
    daily = (
        weighted.where(F.col("date").isNotNull())
        .groupBy("base_iso", "date", "to_iso")
        .agg(F.sum(product()).alias("contribution"))
    )
    baskets = daily.groupBy("base_iso", "date").agg(F.sum("contribution").alias("basket"))
    in_order = Window.partitionBy("base_iso").orderBy("month")
    months = (
        baskets.groupBy("base_iso", F.trunc("date", "month").alias("month"))
        .agg(F.max("date").alias("end_date"), F.min("date").alias("first"), F.min_by("basket", "date").alias("basket"))
        .withColumn("start_date", F.coalesce(F.lag("end_date").over(in_order), F.col("first")))
        .withColumn("base_basket", F.first("basket").over(in_order))
    )
    ends = F.explode(
        F.array(
            F.struct(F.col("start_date").alias("date"), F.lit(-1.0).alias("sign")),
            F.struct(F.col("end_date").alias("date"), F.lit(1.0).alias("sign")),
        )
    )
    span = ["base_iso", "month", "start_date", "end_date", "base_basket"]
    moves = (
        months.select(*span, ends.alias("end")).select(*span, "end.*")
        .join(daily, ["base_iso", "date"])
        .groupBy(*span, "to_iso")
        .agg(F.sum(F.col("sign") * F.coalesce("contribution", F.lit(0.0))).alias("move"))
    )
    return moves.select(
        "base_iso", "month", "to_iso", "start_date", "end_date", index_level(F.col("move"), F.col("base_basket")).alias("points")
    )


def _null_add(a: Column, b: Column) -> Column:
    """``a + b`` where a NULL side is ignored, NULL only when both are: how a sum grows."""
    return F.when(a.isNull(), b).when(b.isNull(), a).otherwise(a + b)


def replay_loads(
    weighted: DataFrame,
    prior_baskets: DataFrame | None = None,
    prior_periods: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Replay loads, in stamp order, on top of an index state.

    A load is the set of weighted rows sharing one ``updated_at`` stamp ``T``. The run
    at ``T`` rewrites the pairs with rows stamped ``T`` against the base value known
    at ``T``. So each touched pair ends with the values of its last load ``U``:
    ``rate = basket_U(b, d) / basket_U(b, d0_U(b)) * 100``, both using only rows
    stamped at or before ``U``, and its stamps are the greatest of its rows stamped ``U``.

    ``prior_baskets`` (``base_iso, date, basket``) and ``prior_periods``
    (``base_iso, base_date``) hold what earlier loads left behind; ``None`` means an
    empty index. Returns ``(index_rows, baskets, periods)``: the new index rows of
    the touched pairs, and the basket and base date of every touched pair and base
    after the last load, to be stored for the next call.

    Rather than loop over loads, every load's state is computed in one job:

    1. rows are aggregated per (base, date, stamp);
    2. a running sum per (base, date) over stamps, started at the prior basket,
       gives each pair's basket as of every stamp at which it changed;
    3. a running minimum per base over its stamps, started at the prior base date,
       gives the base date as of each stamp; an as-of fill per (base, base date)
       picks that day's basket as of the stamp, the base value of that run;
    4. every (pair, stamp) event is divided by the base value of its stamp, as the
       run at that stamp would, and each pair keeps its last event.

    Windows run per pair or per base over load stamps only, so a group is bounded
    by the number of loads, never by the number of rows; prior state is read only
    for touched pairs and bases.
    """
    rows = weighted.where(F.col("date").isNotNull() & F.col("updated_at").isNotNull())
    per_load = rows.groupBy("base_iso", "date", "updated_at").agg(
        F.sum(product()).alias("load_basket"),
        F.max("created_at").alias("load_created_at"),
    )
    touched_pairs = per_load.select("base_iso", "date").distinct()
    touched_bases = per_load.select("base_iso").distinct()
    if prior_baskets is None:
        prior_baskets = touched_pairs.select(
            "base_iso", "date", F.lit(None).cast("double").alias("basket")
        ).limit(0)
    if prior_periods is None:
        prior_periods = touched_bases.select(
            "base_iso", F.lit(None).cast("date").alias("base_date")
        ).limit(0)
    prior_periods = prior_periods.select(
        "base_iso", F.col("base_date").alias("prior_base_date")
    ).join(touched_bases, "base_iso", "left_semi")

    pair_history = Window.partitionBy("base_iso", "date").orderBy("updated_at").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    prior_of_pairs = prior_baskets.select(
        "base_iso", "date", F.col("basket").alias("prior_basket")
    ).join(touched_pairs, ["base_iso", "date"], "left_semi")
    running = (
        per_load.join(prior_of_pairs, ["base_iso", "date"], "left")
        .withColumn("_loads", F.sum("load_basket").over(pair_history))
        .withColumn("basket", _null_add(F.col("prior_basket"), F.col("_loads")))
        .drop("_loads")
    )

    base_history = Window.partitionBy("base_iso").orderBy("updated_at").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    timeline = (
        per_load.groupBy("base_iso", "updated_at")
        .agg(F.min("date").alias("load_min_date"))
        .join(prior_periods, "base_iso", "left")
        .withColumn(
            "base_date", F.least(F.col("prior_base_date"), F.min("load_min_date").over(base_history))
        )
    )

    # As-of fill: on each (base, day), interleave that day's baskets with the stamps at
    # which it is the base date. A day's prior basket sorts first, then its running
    # baskets; on a tie a running basket sorts before the stamp that reads it.
    fill_order = Window.partitionBy("base_iso", "date").orderBy("_order", "updated_at", "_kind").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    prior_base_baskets = prior_baskets.join(
        prior_periods.select("base_iso", F.col("prior_base_date").alias("date")), ["base_iso", "date"], "left_semi"
    )
    basket_marks = running.select(
        "base_iso", "date", F.lit(1).alias("_order"), "updated_at", F.lit(0).alias("_kind"), "basket"
    ).unionByName(
        prior_base_baskets.select(
            "base_iso",
            "date",
            F.lit(0).alias("_order"),
            F.lit(None).cast("timestamp").alias("updated_at"),
            F.lit(0).alias("_kind"),
            "basket",
        )
    )
    base_marks = timeline.select(
        "base_iso",
        F.col("base_date").alias("date"),
        F.lit(1).alias("_order"),
        "updated_at",
        F.lit(1).alias("_kind"),
        F.lit(None).cast("double").alias("basket"),
    )
    base_values = (
        basket_marks.unionByName(base_marks)
        .withColumn("base_basket", F.last("basket", ignorenulls=True).over(fill_order))
        .where(F.col("_kind") == 1)
        .select("base_iso", "updated_at", "base_basket")
    )

    events = running.join(base_values, ["base_iso", "updated_at"], "inner").withColumn(
        "rate", index_level(F.col("basket"), F.col("base_basket"))
    )
    last = events.groupBy("base_iso", "date").agg(
        F.max_by("rate", "updated_at").alias("rate"),
        F.max_by("load_created_at", "updated_at").alias("created_at"),
        F.max("updated_at").alias("updated_at"),
        F.max_by("basket", "updated_at").alias("basket"),
    )
    index_rows = last.select(*schemas.INDEX_COLUMNS)
    baskets = last.select("base_iso", "date", "basket")
    periods = timeline.groupBy("base_iso").agg(F.min("base_date").alias("base_date"))
    return index_rows, baskets, periods


def replayed_index(weighted: DataFrame) -> DataFrame:
    """Index as daily incremental runs would have published it, from an empty index."""
    index_rows, _, _ = replay_loads(weighted)
    return index_rows
