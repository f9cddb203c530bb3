"""An index without jumps where quotes are missing: each day is linked to the one before.

The plain index compares each day's basket with the base date's, so a currency that is missing for
a day, or that starts late, looks like a fall of the base. Here a day's change is measured on the
currencies known on both days alone, and the changes are multiplied.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from twindex import params, schemas
from twindex.functions.sizing import maybe_broadcast

#: Days for which a missing quote is replaced by the last one.
CARRIED_DAYS = 7


def used_rates(rates: DataFrame) -> DataFrame:
    """One sound rate per key: of rows with a finite rate above 0 the newest, then the greatest."""
    sound = rates.dropna(subset=schemas.RATE_KEY).where("rate > 0 AND rate < double('Infinity')")
    newest = F.max(F.struct("updated_at", "rate"))["rate"]
    return sound.groupBy(*schemas.RATE_KEY).agg(newest.alias("rate"))


def used_weights(weights: DataFrame) -> DataFrame:
    """One weight per pair: the sum of its lines above 0 and up to 1."""
    return weights.where("weight > 0 AND weight <= 1").dropna().groupBy(*schemas.WEIGHT_KEY).agg(F.sum("weight").alias("weight"))


def cross_rates(rates: DataFrame, weights: DataFrame, through: str, small: bool = False) -> DataFrame:
    """Rates of each pair in ``weights``, from ``rates`` against the currency ``through`` alone.

    That currency's own price is 1 on every day on which another has one.
    """
    prices = rates.where((F.col("to_iso") == through) & (F.col("base_iso") != through)).select("base_iso", "date", "rate")
    prices = prices.unionByName(prices.select(F.lit(through).alias("base_iso"), "date", F.lit(1.0).alias("rate")).distinct())
    pairs = maybe_broadcast(weights.where("base_iso <> to_iso").select(*schemas.WEIGHT_KEY), small)
    quoted = prices.select(F.col("base_iso").alias("to_iso"), "date", F.col("rate").alias("quoted"))
    return prices.join(pairs, "base_iso").join(quoted, ["to_iso", "date"]).select(
        *schemas.RATE_KEY, (F.col("rate") / F.col("quoted")).alias("rate")
    )


def chained_index(
    rates: DataFrame, weights: DataFrame, later: DataFrame | None = None, since: dt.date | None = None, small: bool = False
) -> DataFrame:
    """The linked index of each base: ``base_iso, date, rate, n_carried``.

    ``rates`` and ``weights`` have one row per key, as :func:`used_rates` and :func:`used_weights` give
    them. There is a row for each day on which a weighted currency has a rate; the first is 100. A
    missing rate is replaced by the last one, if that is at most a week old; ``n_carried`` counts these.
    If no currency is known on both days, the index stays. From the day ``since`` on, changes are
    measured with the weights ``later``, the first one from the day before included.
    """
    baskets = weights.withColumn("later", F.col("weight"))
    if later is not None:
        renewed = later.select(*schemas.WEIGHT_KEY, F.col("weight").alias("later"))
        baskets = weights.join(renewed, schemas.WEIGHT_KEY, "full_outer")
    weighted = rates.join(maybe_broadcast(baskets, small), schemas.WEIGHT_KEY)
    of_base = Window.partitionBy("base_iso").orderBy("date")
    days = weighted.select("base_iso", "date").distinct().withColumn("day", F.row_number().over(of_base))

    # A rate holds until the next one of its pair, a week at most, on the days that the base has.
    of_pair = Window.partitionBy(*schemas.WEIGHT_KEY).orderBy("date")
    until = F.least(F.date_add("date", CARRIED_DAYS), F.date_sub(F.lead("date").over(of_pair), 1))
    held = weighted.withColumn("until", until).select(
        *schemas.WEIGHT_KEY, "weight", "later", "rate", F.col("date").alias("quoted"),
        F.explode(F.sequence("date", "until", F.expr("interval 1 day"))).alias("date"),
    )
    levels = held.join(days, schemas.INDEX_KEY)
    before = F.when(F.lag("day").over(of_pair) == F.col("day") - 1, F.lag("rate").over(of_pair))
    weight = F.col("weight") if since is None else F.when(F.col("date") < F.lit(since), F.col("weight")).otherwise(F.col("later"))
    linked = levels.withColumn("before", before).withColumn("used", F.when(F.col("before").isNotNull(), weight))
    daily = linked.groupBy("base_iso", "date").agg(
        (F.sum(F.col("rate") * F.col("used")) / F.sum(F.col("before") * F.col("used"))).alias("change"),
        F.count_if(F.col("quoted") < F.col("date")).cast("int").alias("n_carried"),
    )
    growth = F.sum(F.log(F.coalesce("change", F.lit(1.0)))).over(of_base)
    return daily.select("base_iso", "date", (F.exp(growth) * params.INDEX_BASE_LEVEL).alias("rate"), "n_carried")
