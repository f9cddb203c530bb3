"""Language identification: multinomial naive Bayes over hashed character n-grams.

Letters are lower-cased and everything between them counts as one kind of gap. Runs of
two and three characters are hashed into a fixed number of buckets. A model is one row
of log-probabilities per language; it is broadcast, and its size does not depend on the
number of documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twindex.llm import tables, words

BUCKETS = 1 << 15
#: Labelled texts that a model is fitted on, about, the same number for each language that has so many.
TRAINING_TEXTS = 20_000
SMOOTHING = 0.5
UNKNOWN = "und"


@cache
def _letters() -> np.ndarray:
    """For each code point itself if it is a letter, else 0."""
    return np.array([i if chr(i).isalpha() else 0 for i in range(0x110000)], dtype=np.uint32)


def ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all n-grams of ``texts``, where each text's begin (two buckets for each
    character), and whether a text has a letter."""
    lower = pc.utf8_lower(pc.fill_null(texts, ""))
    sizes = pc.utf8_length(lower).to_numpy(zero_copy_only=False).astype(np.int64) + 2
    line = "\0\0".join([*lower.to_pylist(), ""])  # a gap of two keeps texts apart
    points = _letters()[np.frombuffer(line.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)]
    one, two = np.roll(points, 1), np.roll(points, 2)
    pairs = points * np.uint32(0x9E3779B1) ^ one * np.uint32(0x85EBCA77)
    triples = pairs ^ two * np.uint32(0xC2B2AE3D) ^ np.uint32(0x27D4EB2F)
    hashes = np.stack([pairs, triples], axis=1)
    hashes = (hashes ^ (hashes >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
    buckets = (hashes >> np.uint32(17)).astype(np.int32)
    buckets[points == 0] = -1  # an n-gram ends in a letter
    bounds = np.concatenate(([0], np.cumsum(sizes)))
    return buckets, bounds, np.add.reduceat(points > 0, bounds[:-1], dtype=np.int64) > 0


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    #: Log-probability of each bucket (rows; the last, for gaps, is zero) in each language.
    weights: np.ndarray
    priors: np.ndarray

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """The likeliest language of each text and its probability."""
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        buckets, bounds, lettered = ngrams(texts)
        each = self.weights[buckets[:, 0]] + self.weights[buckets[:, 1]]
        total = np.add.reduceat(each, bounds[:-1], axis=0, dtype=np.float64) + self.priors
        best = total.argmax(axis=1)
        chance = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
        names = [self.languages[i] if seen else UNKNOWN for i, seen in zip(best, lettered)]
        return names, np.where(lettered, chance, 0.0)


def fit(labelled: DataFrame) -> LanguageModel:
    """Fit on ``text`` and non-null ``lang``, on at most about ``TRAINING_TEXTS`` rows, chosen by
    ``doc_id``. Every language has its share of these, so a rare one is learned from a large corpus too;
    how common it is counts over all rows. Without labelled rows every text stays unknown."""
    labelled = labelled.where("lang is not null and text is not null").select("doc_id", "text", "lang")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}  # one row per language
    drawn = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(2**31)) / 2**31
    shares = [x for lang, n in sizes.items() for x in (F.lit(lang), F.lit(TRAINING_TEXTS / len(sizes) / n))]
    sample = labelled.where(drawn < F.create_map(*shares)[F.col("lang")]) if sizes else labelled

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, np.ndarray] = {}
        for batch in words.pieces(batches):
            for lang in pc.unique(batch["lang"]).to_pylist():
                texts = batch["text"].filter(pc.equal(batch["lang"], lang))
                found = np.bincount(ngrams(texts)[0].ravel() + 1, minlength=BUCKETS + 1)
                found[0] = len(texts)  # so that a language without letters is known as well
                seen[lang] = seen.get(lang, 0) + found
        for lang, found in seen.items():
            held = np.flatnonzero(found)
            yield pa.record_batch(
                [pa.array([lang] * len(held)), pa.array(held.astype(np.int32)), pa.array(found[held])],
                names=["lang", "slot", "n"],
            )

    counts = sample.select("text", "lang").mapInArrow(count, "lang string, slot int, n long")
    table = counts.groupBy("lang", "slot").agg(F.sum("n").alias("n")).toPandas()  # languages x buckets at most
    languages = sorted(table["lang"].unique())
    seen = np.zeros((BUCKETS + 1, len(languages)))
    seen[table["slot"], table["lang"].map({x: i for i, x in enumerate(languages)}).astype(int)] = table["n"]
    chance = seen[1:] + SMOOTHING
    weights = np.log(chance / chance.sum(axis=0))
    return LanguageModel(
        languages,
        np.vstack([weights, np.zeros((1, len(languages)))]).astype(np.float32),
        np.log(np.array([sizes[x] for x in languages]) / sum(sizes.values())) if languages else np.zeros(0),
    )


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (its probability) of each whole text.

    A text that is null or has no letter is ``und`` with score 0. Only ``text`` matters
    for the prediction; rows may repeat and other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.pieces(batches):
            names, scores = shared.value.predict(batch["text"])
            yield pa.record_batch([batch["doc_id"], pa.array(names, pa.string()), pa.array(scores)], ["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        predict, "doc_id long, lang_pred string, score double"
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Languages of all stored documents, learned from two thirds of them."""
    docs = tables.read(spark, tables_dir, "documents")
    model = fit(docs.where(tables.fold("doc_id", 3) != 1))
    return identify(docs, model).select(
        "doc_id", (tables.fold("doc_id", 3) == 1).alias("held_out"), "lang_pred", "score"
    )
