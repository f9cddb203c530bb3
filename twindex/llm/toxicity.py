"""Toxicity in grades: cumulative-link ordinal regression on sparse word features.

The features are words, and beginnings of words for languages that inflect them, that toxic
texts hold more often than others, by more than chance explains among all words tried. A
part of the labels is held out to choose the score from which a text is toxic. Labels only tell
toxic from harmless, so a toxic training text is graded by how many of these features it
has: mild, strong or severe. One weight per feature is shared by all thresholds between
grades; what is returned is the expected grade and the probability of any but the lowest.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twindex import session
from twindex.llm import tables, words
from twindex.llm.quality import sigmoid

#: Labelled texts that a model is fitted on, at most.
TRAINING_TEXTS = 20_000
#: Texts that must hold a word or beginning for it to be tried as a feature.
LEAST_TEXTS = 4
#: Letters in the beginnings of words that are features too.
BEGINNINGS = (4, 5)
#: Grades above harmless.
GRADES = 3
#: Words expected to become features by chance alone, among all that are tried.
CHANCE_WORDS = 0.05
STEPS, RATE, DECAY = 1500, 0.05, 1e-5
#: One in so many labelled texts is held out, and the share of harmless ones among these that
#: may score as toxic.
HELD_OUT, HARMLESS_LOST = 5, 0.001

_MARKS = regex.compile(r"^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$")


def features(texts: pa.Array, known: dict[str, int] | None = None) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """Text and number of every distinct feature of each text, and the features.

    Words are lower-cased and stripped of marks around them; a beginning ends in a hyphen.
    With ``known`` only its features count, under its numbers.
    """
    bounds, found = words.split(texts)
    found = found.dictionary_encode()
    plain = [_MARKS.sub("", w).lower() for w in found.dictionary.to_pylist()]
    forms = [plain, *([w[:n] + "-" if len(w) > n else "" for w in plain] for n in BEGINNINGS)]
    index = known if known is not None else {w: i for i, w in enumerate(dict.fromkeys(w for form in forms for w in form))}
    owner, which, pairs = np.repeat(np.arange(len(texts)), np.diff(bounds)), found.indices.to_numpy(), []
    for form in forms:
        number = np.array([index.get(w, -1) for w in form] + [-1], dtype=np.int64)[which]
        pairs.append(owner[number >= 0] * (len(index) + 1) + number[number >= 0])
    pair = np.unique(np.concatenate(pairs))
    return pair // (len(index) + 1), pair % (len(index) + 1), list(index)


@dataclass(frozen=True)
class ToxicityModel:
    """``weights`` per feature of ``index``, rising ``cuts`` between the grades, and the
    ``threshold`` from which a score means toxic."""

    index: dict[str, int]
    weights: np.ndarray
    cuts: np.ndarray
    threshold: float = 0.5

    def score(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Expected grade, and probability of a grade above harmless, of each text."""
        owner, number, _ = features(texts, self.index)
        total = np.bincount(owner, self.weights[number], minlength=len(texts))
        above = sigmoid(total[:, None] - self.cuts)
        return above.sum(axis=1), above[:, 0]


def fit(docs: DataFrame, labels: DataFrame) -> ToxicityModel | None:
    """Fit on ``docs`` whose ``doc_id`` has a ``toxic`` of 0 or 1 in ``labels``, on at most
    about ``TRAINING_TEXTS`` of them. The threshold is
    chosen by a trial model that one in ``HELD_OUT`` is held out from; None if no word marks toxic texts."""
    folder = session.work_dir(docs.sparkSession, "toxicity")
    chosen = tables.thinned(labels.where("toxic in (0, 1) and doc_id is not null"), "doc_id", TRAINING_TEXTS)
    chosen = F.broadcast(chosen.select("doc_id", F.col("toxic").cast("long").alias("toxic")))
    sample = tables.settle(docs.select("doc_id", "text").join(chosen, "doc_id").repartition(16, "doc_id"), folder, "sample")

    held_out = tables.fold("doc_id", HELD_OUT) == 0
    model, trial = learn(sample, f"{folder}/all"), learn(sample.where(~held_out), f"{folder}/trial")
    if model is None or trial is None:
        return model
    unseen = score_toxicity(sample.where(held_out).select("text", F.col("toxic").alias("label")), trial)
    return replace(model, threshold=choose_threshold([(r["label"], r["score"]) for r in unseen.select("label", "score").collect()]))


def learn(sample: DataFrame, folder: str) -> ToxicityModel | None:
    """Fit on all rows of ``sample``, which has ``doc_id``, ``text`` and ``toxic``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.pieces(batches):
            owner, number, found = features(batch["text"])
            toxic = batch["toxic"].to_numpy()[owner] == 1
            columns = [np.bincount(number[rows], minlength=len(found)) for rows in (toxic, ~toxic)]
            yield pa.record_batch([pa.array(found, pa.string()), *map(pa.array, columns)], ["word", "toxic", "other"])

    held = sample.select("text", "toxic").mapInArrow(count, "word string, toxic long, other long")
    held = held.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
    size = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    if len(size) < 2:
        return None
    held = tables.settle(held.where((F.col("toxic") + F.col("other") >= LEAST_TEXTS) & (F.col("word") != "")), folder, "words")
    # The chance of so many toxic texts among those with a word is at most exp(-evidence).
    usual, many = size[1] / (size[0] + size[1]), F.col("toxic") + F.col("other")
    evidence = F.col("toxic") * F.log(F.col("toxic") / many / usual) + F.when(
        F.col("other") > 0, F.col("other") * F.log(F.col("other") / many / (1 - usual))
    ).otherwise(0.0)
    marked = held.where((F.col("toxic") > many * usual) & (evidence >= np.log(max(1, held.count()) / CHANCE_WORDS))).orderBy("word")
    index = {r["word"]: i for i, r in enumerate(marked.select("word").collect())}
    if not index:
        return None

    def look_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            owner, number, _ = features(pa.array(batch["text"], pa.string()), index)
            rows = np.split(number, np.searchsorted(owner, np.arange(1, len(batch))))
            yield pd.DataFrame({"toxic": batch["toxic"], "held": rows})

    rows = sample.mapInPandas(look_up, "toxic long, held array<long>")
    # Equal rows, such as those of texts without any feature, are counted and fitted once.
    often = sorted(Counter((r["toxic"], tuple(r["held"])) for r in rows.toLocalIterator()).items())
    marks = np.repeat([len(h) for (toxic, h), _ in often if toxic], [n for (toxic, _), n in often if toxic])
    steps = np.quantile(marks, np.arange(1, GRADES) / GRADES)
    grade = np.array([1 + np.searchsorted(steps, len(h)) if toxic else 0 for (toxic, h), _ in often])
    return ToxicityModel(index, *regress([h for (_, h), _ in often], grade, np.array([n for _, n in often]), len(index)))


def choose_threshold(scores: list[tuple[int, float]]) -> float:
    """The threshold for held-out texts, given as toxic or not, and score.

    It lies halfway between the highest score of harmless texts, but for the share
    ``HARMLESS_LOST`` of them, and the next score of a toxic one.
    """
    harmless = sorted((score for toxic, score in scores if not toxic), reverse=True)
    highest = harmless[int(HARMLESS_LOST * len(harmless))] if harmless else 0.0
    return (highest + min((score for toxic, score in scores if toxic and score > highest), default=1.0)) / 2


def regress(held: list[tuple[int, ...]], grade: np.ndarray, often: np.ndarray, features: int) -> tuple[np.ndarray, np.ndarray]:
    """Weights and cuts of a cumulative-link model with logistic links, by Adam.

    Each row has the numbers of the features it holds, x in what follows, a grade and how
    often it occurs.

    P(grade > k) is the logistic function of x @ weights - cuts[k]. The cuts are kept in
    order as a first one and the logarithms of the steps between them.
    """
    owner = np.repeat(np.arange(len(held)), [len(h) for h in held])
    number = np.array([i for h in held for i in h], dtype=np.int64)
    share = often / often.sum()
    theta = np.concatenate([np.zeros(features), [1.0], np.zeros(GRADES - 1)])
    speed, force = np.zeros_like(theta), np.zeros_like(theta)
    every = np.arange(len(grade))
    for step in range(1, STEPS + 1):
        weights, steps = theta[: features], np.exp(theta[features + 1 :])
        cuts = theta[features] + np.concatenate(([0], np.cumsum(steps)))
        above = sigmoid(np.bincount(owner, weights[number], len(held))[:, None] - cuts)
        edges = np.hstack([np.ones((len(held), 1)), above, np.zeros((len(held), 1))])
        slopes = edges * (1 - edges)
        chance = np.maximum(1e-9, edges[every, grade] - edges[every, grade + 1])
        low, high = share * slopes[every, grade] / chance, share * slopes[every, grade + 1] / chance
        by_cut = np.zeros((len(held), GRADES + 2))
        by_cut[every, grade] += low
        by_cut[every, grade + 1] -= high
        by_cut = by_cut[:, 1:-1].sum(axis=0)  # of the loss, by each cut
        slope = np.concatenate(
            [-np.bincount(number, (low - high)[owner], features) + DECAY * weights, [by_cut.sum()], np.cumsum(by_cut[::-1])[::-1][1:] * steps]
        )
        speed, force = 0.9 * speed + 0.1 * slope, 0.999 * force + 0.001 * slope**2
        theta = theta - RATE * speed / (1 - 0.9**step) / (np.sqrt(force / (1 - 0.999**step)) + 1e-8)
    cuts = theta[features] + np.concatenate(([0], np.cumsum(np.exp(theta[features + 1 :]))))
    return theta[: features], cuts


def score_toxicity(docs: DataFrame, model: ToxicityModel | None, threshold: float | None = None) -> DataFrame:
    """Add ``severity`` (expected grade, 0 to ``GRADES``), ``score`` (probability of being
    toxic at all) and ``toxic`` (``score`` at least ``threshold``, by default the model's) to ``docs``.

    Columns of these names are replaced. A null text is scored as an empty one, which holds
    no marked word. Without a model every text is harmless. Rows may repeat.
    """
    kept = [c for c in docs.columns if c not in ("severity", "score", "toxic")]
    if model is None:
        scored = docs.select(*kept, F.lit(0.0).alias("severity"), F.lit(0.0).alias("score"))
    else:
        shared = docs.sparkSession.sparkContext.broadcast(model)

        def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in words.pieces(batches):
                severity, chance = map(pa.array, shared.value.score(batch["text"]))
                yield batch.append_column("severity", severity).append_column("score", chance)

        rows = docs.select(*kept)
        scored = rows.mapInArrow(score, tables.extended(rows, "severity", "score"))
    if threshold is None:
        threshold = model.threshold if model else 1.0
    return scored.withColumn("toxic", F.col("score") >= threshold)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of all stored documents, learned from their labels."""
    docs = tables.read(spark, tables_dir, "documents")
    model = fit(docs, tables.read(spark, tables_dir, "labels"))
    return score_toxicity(docs.select("doc_id", "text"), model).drop("text")
