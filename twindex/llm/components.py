"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twindex.llm.tables import settle


def connected_components(links: DataFrame, folder: str) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for every linked node.

    ``links`` has two long columns, ``a`` and ``b``; direction, repeats, nulls and
    links to oneself don't matter. Each pass ties every node's larger neighbours, then
    its smaller ones, to the smallest node it sees, until every component is one star.
    Passes grow with the logarithm of the longest path. Each is written under
    ``folder``, the shared work folder of this run.
    """
    pairs = settle(_larger_first(links.where("a is not null and b is not null and a <> b")), folder, "links-0")
    state = _state(pairs)
    for step in range(1, 200):
        # The smallest neighbours are stored, so that the join can split the centre of a large star.
        smallest = settle(_smallest_neighbours(pairs), folder, f"smallest-{step}")
        pairs = settle(_tie_smaller(_tie_larger(pairs, smallest)), folder, f"links-{step}")
        before, state = state, _state(pairs)
        if state == before:
            break
    else:
        raise RuntimeError("the components did not settle")
    roots = pairs.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct()
    return pairs.select(F.col("hi").alias("node"), F.col("lo").alias("component")).unionByName(roots)


def _larger_first(links: DataFrame) -> DataFrame:
    return links.select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).distinct()


def _state(pairs: DataFrame) -> tuple:
    """A digest of the pairs that does not depend on their order."""
    mixed = F.xxhash64("hi", "lo").cast("decimal(20,0)")
    return tuple(pairs.agg(F.count(F.lit(1)), F.sum(mixed)).first())


def _smallest_neighbours(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy(F.col("hi").alias("node")).agg(F.min("lo").alias("root"))


def _tie_larger(pairs: DataFrame, smallest: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node among it and its neighbours."""
    tied = pairs.join(smallest, pairs["lo"] == smallest["node"], "left")
    return tied.select("hi", F.coalesce("root", "lo").alias("lo")).distinct()


def _tie_smaller(pairs: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of these."""
    smallest = pairs.groupBy("hi").agg(F.min("lo").alias("root"))
    tied = pairs.join(smallest, "hi")
    return (
        tied.select(F.col("lo").alias("hi"), F.col("root").alias("lo")).where("hi <> lo")
        .unionByName(smallest.select("hi", F.col("root").alias("lo")))
        .distinct()
    )
