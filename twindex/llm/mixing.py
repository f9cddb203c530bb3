"""Mixing sources to target weights by iterative proportional fitting, in DataFrame
functions alone.

Documents fall into cells by source, language and topic. The cells' shares of all
tokens are raked: scaled to the target shares of the sources, then of the languages, then
of the topics, again and again until all three hold. A document is then drawn
with its cell's raked share over its present share, scaled so that a stated share of all
tokens is kept. Cells too small for that are kept whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from twindex import session
from twindex.llm import tables

MARGINS = ("source", "lang", "topic")
#: By default a margin's target shares are its present shares to this power: large sources
#: shrink, languages move a little nearer to each other and topics stay as they are.
EVENNESS = {"source": 0.7, "lang": 0.9, "topic": 1.0}
#: Raking ends when every margin is this close to its target, or after this many sweeps.
TOLERANCE, SWEEPS = 1e-4, 40
#: Share of all tokens that a mix of a whole corpus keeps.
KEPT_SHARE = 0.85


def topic() -> Column:
    """A coarse topic told from what stands in a text: legal, contact, markup or prose."""
    text = F.coalesce("text", F.lit(""))
    return (
        F.when(text.contains("icense"), "legal")
        .when(text.contains("@"), "contact")
        .when(text.contains("<") | text.contains("{"), "markup")
        .otherwise("prose")
    )


def even_targets(cells: DataFrame, margin: str, evenness: float) -> DataFrame:
    """Target shares of a margin: ``value`` and ``target``, not yet scaled to sum to one."""
    return cells.groupBy(F.col(margin).alias("value")).agg(F.pow(F.sum("tokens"), F.lit(evenness)).alias("target"))


def rake(cells: DataFrame, targets: dict[str, DataFrame], folder: str) -> DataFrame:
    """Add ``weight`` to ``cells``: shares of all tokens whose margins meet ``targets``.

    ``cells`` has the margins and ``tokens``. Each target has ``value`` and ``target``,
    in any unit; values may be null, and a value without a target gets nothing. Where
    targets contradict each other the last sweep's weights stand.
    """
    goals = {}
    for margin, goal in targets.items():
        total = goal.agg(F.sum("target").alias("all"))
        goals[margin] = tables.settle(
            goal.join(F.broadcast(total)).select("value", (F.col("target") / F.col("all")).alias("goal")),
            folder, f"goal-{margin}",
        )
    cells = cells.withColumn("weight", F.col("tokens").cast("double"))
    for sweep in range(SWEEPS):
        off = F.lit(0.0)
        for margin, goal in goals.items():
            present = cells.groupBy(F.col(margin).alias("held")).agg(F.sum("weight").alias("present"))
            factor = present.join(goal, F.col("held").eqNullSafe(F.col("value")), "left").select(
                "held", (F.coalesce("goal", F.lit(0.0)) / F.col("present")).alias("factor")
            )
            cells = cells.join(factor, F.col(margin).eqNullSafe(F.col("held"))).drop("held")
            off = F.greatest(off, F.when(F.col("weight") > 0, F.abs(F.col("factor") - 1)).otherwise(0.0))
            cells = cells.select(
                *[c for c in cells.columns if c not in ("weight", "factor", "off")],
                (F.col("weight") * F.coalesce("factor", F.lit(0.0))).alias("weight"),
                off.alias("off"),
            )
            off = F.col("off")
        cells = tables.settle(cells, folder, f"sweep-{sweep}")
        if (cells.agg(F.max("off")).first()[0] or 0.0) < TOLERANCE:
            break
        cells = cells.drop("off")
    return cells.drop("off")


def scale_to(raked: DataFrame, keep: float | None) -> float:
    """The factor on ``lift`` with which chances, held at one, keep ``keep`` of all tokens.

    Cells whose chance reaches one are kept whole and the others make up for what these
    lack, until no further cell reaches one. If the cells with a weight hold fewer tokens,
    all of these are kept. Without ``keep`` the highest chance is one.
    """
    tokens, weight, highest = raked.agg(F.sum("tokens"), F.sum("weight"), F.max("lift")).first()
    if not highest:
        return 0.0
    if keep is None:
        return 1 / highest
    scale = keep * tokens / weight
    while True:
        whole = F.col("lift") * scale >= 1
        full, rest = raked.agg(
            F.sum(F.when(whole, F.col("tokens")).otherwise(0)), F.sum(F.when(whole, 0.0).otherwise(F.col("weight")))
        ).first()
        larger = (keep * tokens - full) / rest if rest > 0 else scale
        if larger <= scale * (1 + 1e-9):
            return scale
        scale = larger


def mix(
    docs: DataFrame, targets: dict[str, DataFrame] | None = None, seed: int = 7, keep: float | None = None
) -> DataFrame:
    """Decide for each document whether it enters the mix.

    Returns ``docs`` with ``topic``, ``tokens`` (words), ``probability`` and ``chosen``
    added (columns of these names are replaced). ``targets`` holds the target shares by
    margin (``source``, ``lang``, ``topic``); without one, a margin is evened out by
    ``EVENNESS``. ``keep`` is the share of all tokens to draw, about; sources too small for their
    target are then kept whole. Without it the targets hold exactly, so the scarcest cell
    limits how much is drawn. Null sources and languages are values of their own. Texts that
    are null or blank weigh nothing and are always chosen. The draw depends on ``doc_id``
    and ``seed`` alone, or on the text if the id is null, so reruns choose the same rows.
    """
    folder = session.work_dir(docs.sparkSession, "mix")
    kept = [c for c in docs.columns if c not in ("topic", "tokens", "probability", "chosen")]
    docs = docs.select(
        *kept, topic().alias("topic"), F.coalesce(F.regexp_count("text", F.lit(r"\S+")), F.lit(0)).alias("tokens")
    )
    cells = tables.settle(docs.groupBy(*MARGINS).agg(F.sum("tokens").alias("tokens")).where("tokens > 0"), folder, "cells")
    goals = {m: (targets or {}).get(m) or even_targets(cells, m, EVENNESS[m]) for m in MARGINS}
    raked = rake(cells, goals, folder).withColumn("lift", F.col("weight") / F.col("tokens"))
    chance = F.least(F.lit(1.0), F.col("lift") * scale_to(raked, keep))
    chances = tables.settle(
        raked.select(*(F.col(m).alias(f"cell_{m}") for m in MARGINS), chance.alias("probability")),
        folder, "probabilities",
    )
    same_cell = [docs[m].eqNullSafe(chances[f"cell_{m}"]) for m in MARGINS]
    weightless = docs["tokens"] == 0
    chance = F.when(weightless, 1.0).otherwise(chances["probability"])
    draw = F.xxhash64(F.coalesce(docs["doc_id"], F.xxhash64(docs["text"])), F.lit(seed))
    return docs.join(chances, same_cell, "left").select(
        *(docs[c] for c in [*kept, "topic", "tokens"]),
        chance.alias("probability"),
        (F.shiftrightunsigned(draw, 11) / F.lit(2.0**53) < chance).alias("chosen"),
    )


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mix drawn from all stored documents, with every document's chance."""
    mixed = mix(tables.read(spark, tables_dir, "documents"), keep=KEPT_SHARE)
    return mixed.select("doc_id", "source", "lang", "topic", "tokens", "probability", "chosen")
