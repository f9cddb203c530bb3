"""Embedding near-duplicates by an epsilon grid order join.

On unit vectors a cosine of at least ``c`` is a distance of at most
``sqrt(2 - 2c)``. Vectors are projected on their leading principal directions,
where they can only come closer, and sorted by the grid cells of that width. Runs of
the sorted sequence are joined with each other: a pair of runs whose bounding boxes
lie further apart is skipped, a larger one is halved and joined piece by piece.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twindex import session
from twindex.llm import tables
from twindex.llm.components import connected_components

MIN_COSINE = 0.98
#: Leading principal directions in the grid.
GRID_DIMENSIONS = 6
#: Vectors the principal directions are fitted on, at most. They steer the order alone.
FITTED_VECTORS = 20_000
#: Vectors in a run of the sorted sequence, and in a piece that is compared outright.
RUN, PIECE = 2048, 256
#: Widens the boxes by more than a projection's rounding error.
SLACK = 1e-6


def near_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """Links and components of ``vectors`` (``vec_id``, ``embedding``, ``label``).

    Two vectors are linked if their labels are equal and their cosine, in double
    precision, is at least ``min_cosine`` (above 0). Returns for each row ``vec_id``,
    ``n_links`` (other rows linked directly), ``component_id`` (smallest ``vec_id``
    reachable, itself included) and ``kept`` (``vec_id`` is its ``component_id``).

    A vector that is null, empty, zero or has a null or non-finite component, or whose
    label or id is null, links with nothing; so do vectors of different lengths. Rows
    that repeat an id count as rows of their own. Other columns are ignored.
    """
    folder = session.work_dir(vectors.sparkSession, "near-vectors")
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("label"), F.col("embedding").cast("array<double>"))
    sound = rows.where(
        "vec_id is not null and label is not null and exists(embedding, x -> x <> 0)"
        " and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    )
    groups = sound.groupBy("label", "embedding").agg(
        F.min("vec_id").alias("rep"), F.count(F.lit(1)).alias("copies")
    )
    distinct = tables.settle(groups, folder, "distinct")
    runs = tables.settle(_runs(distinct, min_cosine), folder, "runs")
    near = tables.settle(_join_runs(runs, min_cosine), folder, "near")

    component = connected_components(near.select(F.col("rep").alias("a"), F.col("root").alias("b")), folder)
    linked = near.groupBy("rep").agg(F.sum("links").alias("links"))
    found = (
        distinct.join(linked, "rep", "left")
        .join(component, F.col("rep") == F.col("node"), "left")
        .select(
            "label", "embedding",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "rep").alias("component_id"),
        )
    )
    return (
        rows.join(found, ["label", "embedding"], "left")
        .withColumn("found", F.col("vec_id").isNotNull() & F.col("component_id").isNotNull())
        .select(
            "vec_id",
            F.when(F.col("found"), F.col("n_links")).otherwise(F.lit(0)).cast("long").alias("n_links"),
            F.when(F.col("found"), F.col("component_id")).otherwise(F.col("vec_id")).alias("component_id"),
        )
        .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
    )


def _axes(vectors: DataFrame) -> dict[int, np.ndarray]:
    """Leading principal directions, for each length of vector in a bounded sample."""
    sample = tables.thinned(vectors, "rep", FITTED_VECTORS).select("embedding").toPandas()["embedding"]
    axes = {}
    for size, same in sample.groupby(sample.map(len)):
        points = _unit(np.stack(same.to_list()))
        spread = np.linalg.eigh(np.cov(points, rowvar=False).reshape(size, size) if len(points) > 1 else np.eye(size))
        axes[int(size)] = spread[1][:, ::-1][:, :GRID_DIMENSIONS]
    return axes


def _unit(points: np.ndarray) -> np.ndarray:
    points = points / np.abs(points).max(axis=1, keepdims=True)  # no square over- or underflows
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def _runs(distinct: DataFrame, min_cosine: float) -> DataFrame:
    """Cut the vectors, in epsilon grid order, into runs with their bounding boxes."""
    axes, width = _axes(distinct), np.sqrt(max(0.0, 2 - 2 * min_cosine)) + SLACK

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sizes = batch["embedding"].map(len)
            for size, same in batch.groupby(sizes):
                units = _unit(np.stack(same["embedding"].to_list()))
                spots = units @ axes.get(size, np.eye(size)[:, :GRID_DIMENSIONS])
                yield pd.DataFrame(
                    {
                        "label": same["label"], "size": size, "rep": same["rep"], "copies": same["copies"],
                        "cells": list(np.floor(spots / width).astype(np.int32)),
                        "spot": list(spots), "vector": [u.tobytes() for u in units],
                    }
                )

    kind = distinct.schema["label"].dataType.simpleString()
    placed = distinct.mapInPandas(
        place,
        f"label {kind}, size int, rep long, copies long, cells array<int>, spot array<double>, vector binary",
    )
    order = ["label", "size", "cells", "rep"]  # the unique last key lets a crowded cell be split

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for (label, size), same in batch.groupby(["label", "size"]):
                for i in range(0, len(same), RUN):
                    run = same.iloc[i : i + RUN]
                    spots = np.stack(run["spot"].to_list())
                    yield pd.DataFrame(
                        {
                            "run": [run["rep"].iloc[0]], "label": [label], "size": [size],
                            "low": [spots.min(axis=0)], "high": [spots.max(axis=0)],
                            "first_cell": [int(np.floor(spots[:, 0].min() / width))],
                            "last_cell": [int(np.floor(spots[:, 0].max() / width))],
                            "reps": [run["rep"].to_numpy(np.int64).tobytes()],
                            "copies": [run["copies"].to_numpy(np.int64).tobytes()],
                            "spots": [spots.tobytes()], "vectors": [b"".join(run["vector"])],
                        }
                    )

    return placed.repartitionByRange(*order).sortWithinPartitions(*order).mapInPandas(
        cut,
        f"run long, label {kind}, size int, low array<double>, high array<double>, first_cell int, last_cell int,"
        " reps binary, copies binary, spots binary, vectors binary",
    )


def _join_runs(runs: DataFrame, min_cosine: float) -> DataFrame:
    """Join runs whose boxes lie near each other: for each vector with links in such a
    pair, how many (copies included) and the smallest vector of its part there."""
    boxes = runs.select("run", "label", "size", "low", "high", "first_cell", "last_cell")
    width = float(np.sqrt(max(0.0, 2 - 2 * min_cosine)) + SLACK)
    # Runs that can be near share a cell of the first direction, give or take one;
    # the pair is taken at the first cell they share.
    left = boxes.withColumn("cell", F.explode(F.sequence("first_cell", F.col("last_cell") + 1)))
    right = boxes.select(*(F.col(c).alias(f"other_{c}") for c in boxes.columns)).withColumn(
        "other_cell", F.explode(F.sequence("other_first_cell", F.col("other_last_cell") + 1))
    )
    gap = F.aggregate(
        F.zip_with(
            F.arrays_zip("low", "high"), F.arrays_zip("other_low", "other_high"),
            lambda a, b: F.greatest(F.lit(0.0), a["low"] - b["other_high"], b["other_low"] - a["high"]),
        ),
        F.lit(0.0), lambda total, x: total + x * x,
    )
    pairs = left.join(
        right,
        (F.col("label") == F.col("other_label")) & (F.col("size") == F.col("other_size"))
        & (F.col("cell") == F.col("other_cell")) & (F.col("run") <= F.col("other_run"))
        & (F.col("cell") == F.greatest("first_cell", "other_first_cell")) & (gap <= width**2),
    ).select("run", "other_run", "size")
    data = runs.select("run", "reps", "copies", "spots", "vectors")
    other = data.select(*(F.col(c).alias(f"other_{c}") for c in data.columns))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                pair = {name: batch[name][row].as_py() for name in batch.schema.names}
                one, two = _read_run(pair, ""), _read_run(pair, "other_")
                for links in _join(one, two, pair["run"] == pair["other_run"], min_cosine, width):
                    yield pa.record_batch(links, names=["rep", "links", "root"])

    return (
        pairs.join(data, "run").join(other, "other_run").repartition("run", "other_run")
        .mapInArrow(compare, "rep long, links long, root long")
    )


def _read_run(pair: dict, side: str) -> tuple[np.ndarray, ...]:
    reps, copies = (np.frombuffer(pair[side + c], np.int64) for c in ("reps", "copies"))
    return reps, copies, *(np.frombuffer(pair[side + c]).reshape(len(reps), -1) for c in ("spots", "vectors"))


def _join(one: tuple, two: tuple, same: bool, min_cosine: float, width: float) -> Iterator[list]:
    """Join two intervals of the sequence; ``same`` if they are one and the same."""
    gaps = np.maximum(0, np.maximum(one[2].min(0) - two[2].max(0), two[2].min(0) - one[2].max(0)))
    if gaps @ gaps > width**2:
        return
    if max(len(one[0]), len(two[0])) > PIECE:
        if same:
            a, b = _halves(one)
            yield from _join(a, a, True, min_cosine, width)
            yield from _join(b, b, True, min_cosine, width)
            yield from _join(a, b, False, min_cosine, width)
        elif len(one[0]) >= len(two[0]):
            for half in _halves(one):
                yield from _join(half, two, False, min_cosine, width)
        else:
            for half in _halves(two):
                yield from _join(one, half, False, min_cosine, width)
        return
    near = one[3] @ two[3].T >= min_cosine
    if same:
        np.fill_diagonal(near, False)
    if near.any():
        yield _links(near, one, two, same)


def _halves(run: tuple) -> tuple[tuple, tuple]:
    middle = len(run[0]) // 2
    return tuple(x[:middle] for x in run), tuple(x[middle:] for x in run)


def _links(near: np.ndarray, one: tuple, two: tuple, same: bool) -> list[np.ndarray]:
    """Links per vector, and each vector's smallest partner reachable within ``near``."""
    rows, columns = one[0].copy(), two[0].copy()
    top = np.iinfo(np.int64).max
    while True:  # the smallest id spreads along links
        new_columns = np.minimum(columns, np.where(near, rows[:, None], top).min(axis=0))
        new_rows = np.minimum(rows, np.where(near, new_columns[None, :], top).min(axis=1))
        if same:
            new_rows = new_columns = np.minimum(new_rows, new_columns)
        if (new_rows == rows).all() and (new_columns == columns).all():
            break
        rows, columns = new_rows, new_columns
    row_links, column_links = near @ two[1], one[1] @ near
    a, b = row_links > 0, (column_links > 0) & (not same)
    return [np.concatenate(x) for x in ((one[0][a], two[0][b]), (row_links[a], column_links[b]), (rows[a], columns[b]))]


def embedding_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicates among all stored embeddings."""
    return near_vectors(tables.read(spark, tables_dir, "embeddings"))
