"""Text quality: random-indexing word vectors, pooled per document, and a small network.

A word counts twice: by its spelling, and by its form, which is its letters' case, its digits,
its marks, and whether it repeats a recent word. Every spelling and form has a fixed sparse
random vector; its word vector is the sum of the random vectors around it in the training
texts. A document is the mean of its word vectors of either kind, and a network of two layers,
calibrated with a temperature, turns that into the probability that the text is good.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twindex.llm import tables, words

#: Slots that forms and spellings are hashed into, size of their vectors, words around that count.
FORMS, SPELLINGS, SIZE, AROUND = 1 << 12, 1 << 14, 64, 2
#: Non-zero entries of a random vector.
SPARKS = 6
#: Labelled texts that a model is fitted on, at most.
TRAINING_TEXTS = 12_000
#: How far back a repeated word is noticed.
MEMORY = 6
HIDDEN, STEPS, RATE, DECAY = 24, 600, 0.02, 1e-4
THRESHOLD = 0.7

_RUNS = [
    (re.compile(r"[^\W\d_a-zà-öø-ÿß]{2,}"), "AA"),  # capitals, or letters without case
    (re.compile(r"[a-zà-öø-ÿß]+"), "a"),
    (re.compile(r"\d+"), "0"),
    (re.compile(r"([^\w\s])\1+"), r"\1\1"),
]


def form(word: str) -> str:
    """What a word looks like: runs of letters, digits and marks, each in short."""
    for run, short in _RUNS:
        word = run.sub(short, word)
    return word[:12]


def slots(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each word's text, the slot of its form (even if it repeats a recent word), and that of its spelling."""
    bounds, found = words.split(texts, lower=False)
    owner = np.repeat(np.arange(len(texts)), np.diff(bounds))
    found = found.dictionary_encode()
    which, spelt = found.indices.to_numpy().astype(np.int64), found.dictionary.to_pylist()
    digest = xxhash.xxh32_intdigest
    form_slots = np.array([digest(form(w)) % (FORMS // 2) * 2 + 1 for w in spelt], dtype=np.int64)
    spelling_slots = np.array([digest(w.lower()) % SPELLINGS for w in spelt], dtype=np.int64)
    repeated = np.zeros(len(which), dtype=bool)
    for back in range(1, MEMORY + 1):
        repeated[back:] |= (which[back:] == which[:-back]) & (owner[back:] == owner[:-back])
    return owner, form_slots[which] - repeated, spelling_slots[which]


def random_vectors(count: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Sparse random vectors, always the same: ``SPARKS`` times the place and sign of an entry of each."""
    draw = np.random.default_rng(11)
    return [(draw.integers(0, SIZE, count), draw.choice([-1.0, 1.0], count)) for _ in range(SPARKS)]


def surroundings(owner: np.ndarray, found: np.ndarray, count: int) -> np.ndarray:
    """For each of ``count`` slots the sum of the random vectors of itself and the words around it."""
    total = np.zeros(count * SIZE)
    for place, sign in random_vectors(count):
        total += np.bincount(found * SIZE + place[found], sign[found], count * SIZE)
        for back in range(1, AROUND + 1):
            same = owner[back:] == owner[:-back]
            near, far = found[back:][same], found[:-back][same]
            total += np.bincount(near * SIZE + place[far], sign[far], count * SIZE)
            total += np.bincount(far * SIZE + place[near], sign[near], count * SIZE)
    return total.reshape(count, SIZE)


@dataclass(frozen=True)
class QualityModel:
    vectors: tuple[np.ndarray, np.ndarray]
    mean: np.ndarray
    spread: np.ndarray
    layers: list[np.ndarray]
    temperature: float

    def score(self, texts: pa.Array) -> np.ndarray:
        """The probability that each text is good."""
        x = np.nan_to_num((pool(texts, self.vectors) - self.mean) / self.spread)
        return sigmoid(_forward(self.layers, x)[1] / self.temperature)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def pool(texts: pa.Array, vectors: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The mean word vector of each text by form, zero without words, and by spelling, of
    the words met in training; NaN without any."""
    owner, by_form, by_spelling = slots(texts)
    met = vectors[1].any(axis=1)[by_spelling]
    n_words, n_met = np.bincount(owner, minlength=len(texts)), np.bincount(owner[met], minlength=len(texts))
    by_form = _sums(owner, by_form, vectors[0], len(texts)) / np.maximum(1, n_words)[:, None]
    by_spelling = _sums(owner[met], by_spelling[met], vectors[1], len(texts)) / np.where(n_met, n_met, np.nan)[:, None]
    return np.hstack([by_form, by_spelling])


def _sums(owner: np.ndarray, found: np.ndarray, vectors: np.ndarray, n_texts: int) -> np.ndarray:
    """Sum the words' vectors by text, a dimension at a time, as all vectors at once take much memory."""
    return np.column_stack([np.bincount(owner, column[found], n_texts) for column in np.ascontiguousarray(vectors.T)])


def _forward(layers: list[np.ndarray], x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    hidden = np.tanh(x @ layers[0] + layers[1])
    return hidden, hidden @ layers[2] + layers[3]


def train(x: np.ndarray, y: np.ndarray) -> tuple[list[np.ndarray], float]:
    """Fit the network on four fifths of the rows, with Adam, and its temperature on the rest."""
    draw = np.random.default_rng(5)
    rest = np.arange(len(y)) % 5 == 4 if len(y) >= 50 else np.zeros(len(y), dtype=bool)
    a, b = x[~rest], y[~rest]
    layers = [draw.normal(0, 1 / np.sqrt(x.shape[1]), (x.shape[1], HIDDEN)), np.zeros(HIDDEN), np.zeros(HIDDEN), np.zeros(1)]
    speed, force = [np.zeros_like(w) for w in layers], [np.zeros_like(w) for w in layers]
    for step in range(1, STEPS + 1):
        hidden, out = _forward(layers, a)
        error = (sigmoid(out) - b) / len(b)
        back = np.outer(error, layers[2]) * (1 - hidden**2)
        slopes = [a.T @ back, back.sum(0), hidden.T @ error, error.sum(keepdims=True)]
        for i, slope in enumerate(slopes):
            slope = slope + DECAY * layers[i]
            speed[i] = 0.9 * speed[i] + 0.1 * slope
            force[i] = 0.999 * force[i] + 0.001 * slope**2
            layers[i] = layers[i] - RATE * (speed[i] / (1 - 0.9**step)) / (np.sqrt(force[i] / (1 - 0.999**step)) + 1e-8)
    if not rest.any():
        return layers, 1.0
    out, truth = _forward(layers, x[rest])[1], y[rest]
    grid = np.geomspace(0.25, 8, 41)
    loss = [-np.mean(np.log(np.clip(np.where(truth == 1, p, 1 - p), 1e-9, 1))) for p in (sigmoid(out / t) for t in grid)]
    return layers, float(grid[int(np.argmin(loss))])


def fit(docs: DataFrame, labels: DataFrame) -> QualityModel | None:
    """Fit on ``docs`` whose ``doc_id`` has a ``quality`` of 0 or 1 in ``labels``, on at most
    about ``TRAINING_TEXTS`` of them. None if the labels don't hold both values."""
    chosen = tables.thinned(labels.where("quality in (0, 1) and doc_id is not null"), "doc_id", TRAINING_TEXTS)
    chosen = F.broadcast(chosen.select("doc_id", "quality"))
    folder = tables.session.work_dir(docs.sparkSession, "quality")
    sample = tables.settle(docs.select("doc_id", "text").join(chosen, "doc_id").repartition(16, "doc_id"), folder, "sample")
    kinds = (FORMS, SPELLINGS)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = [np.zeros((count, SIZE)) for count in kinds]
        for batch in words.pieces(batches):
            owner, *found = slots(batch["text"])
            for total, kind, count in zip(totals, found, kinds):
                total += surroundings(owner, kind, count)
        yield pa.record_batch([pa.array([np.vstack(totals).astype(np.float32).tobytes()])], ["total"])

    total = np.zeros((sum(kinds), SIZE))
    for row in sample.select("text").mapInArrow(gather, "total binary").toLocalIterator():  # 16 rows of one size
        total += np.frombuffer(row["total"], np.float32).reshape(total.shape)
    total /= np.maximum(1e-9, np.linalg.norm(total, axis=1, keepdims=True))
    word_vectors = total[:FORMS], total[FORMS:]

    def pooled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.pieces(batches):
            rows = pa.array([r.tobytes() for r in pool(batch["text"], word_vectors)], pa.binary())
            yield pa.record_batch([batch["doc_id"], rows, batch["quality"]], ["doc_id", "pooled", "quality"])

    quality = sample.schema["quality"].dataType.simpleString()
    rows = sample.mapInArrow(pooled, f"doc_id long, pooled binary, quality {quality}").toPandas().sort_values("doc_id")
    y = rows["quality"].to_numpy(dtype=np.float64)
    if len(np.unique(y)) < 2:
        return None
    x = np.frombuffer(b"".join(rows["pooled"])).reshape(len(rows), 2 * SIZE)
    known = np.ma.masked_invalid(x)
    mean, spread = known.mean(axis=0).filled(0), known.std(axis=0).filled(0) + 1e-6
    return QualityModel(word_vectors, mean, spread, *train(np.nan_to_num((x - mean) / spread), y))


def score_quality(docs: DataFrame, model: QualityModel | None, threshold: float = THRESHOLD) -> DataFrame:
    """Add ``score`` (0 to 1, higher: more likely good) and ``predicted`` (1 from
    ``threshold`` on, else 0) to ``docs``; columns of these names are replaced.

    Only ``text`` is looked at. A null text is scored as an empty one. Without a model,
    as nothing was labelled, every text scores 1. Rows may repeat.
    """
    kept = [c for c in docs.columns if c not in ("score", "predicted")]
    if model is None:
        scored = docs.select(*kept, F.lit(1.0).alias("score"))
    else:
        shared = docs.sparkSession.sparkContext.broadcast(model)

        def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in words.pieces(batches):
                yield batch.append_column("score", pa.array(shared.value.score(batch["text"])))

        rows = docs.select(*kept)
        scored = rows.mapInArrow(score, tables.extended(rows, "score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of all stored documents, learned from the labels of three quarters of them."""
    docs = tables.read(spark, tables_dir, "documents")
    model = fit(docs, tables.read(spark, tables_dir, "labels").where(tables.fold("doc_id", 4) != 2))
    return score_quality(docs.select("doc_id", "text"), model).select(
        "doc_id", (tables.fold("doc_id", 4) == 2).alias("held_out"), "score", "predicted"
    )
