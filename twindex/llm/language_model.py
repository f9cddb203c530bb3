"""Scoring texts with a bigram model in an Elias-Fano trie.

Every pair of words in the training texts is counted and kept. The vocabulary is cut into shards by
the words' hashes, so a shard holds some words and what follows them; the followers of a frequent
word are spread over all shards by their own hashes. A shard is one file in the shared
folder, mapped into memory where texts are scored: the words with their exact
counts, rising pointers to each word's followers, and the followers with quantised
counts. A follower is searched for among those of its context alone. A pair's probability is its
share of its context's count, smoothed by the follower's own probability, which counts as
``PRIOR`` more occurrences of the context.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.fs
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twindex import session
from twindex.llm import tables, words
from twindex.llm.elias_fano import EliasFano

PRIOR = 20.0
#: Characters of training text behind one shard, about.
SHARD_CHARACTERS = 16_000_000
#: Distinct pairs a task holds before it hands its counts on.
HELD_PAIRS = 1_500_000
#: Counts in one row on their way to a shard, at most, and in one batch of rows, about.
HANDED_PAIRS = 1 << 18
#: Texts in which frequent words are looked for, about, and the least share of all words that counts
#: as frequent. Which words are found so changes where their followers lie, and no score.
SAMPLED_TEXTS, LEAST_SHARE = 20_000, 1e-5
#: What a stored byte stands for: counts up to 128, then four steps to a doubling.
COUNTS = np.concatenate([np.arange(129), 128 * np.exp2(np.arange(1, 128) / 4)])
PAIRS = "shard long, first array<long>, second array<int>, n array<int>"
BEGIN, END = (xxhash.xxh64_intdigest(x, 1) for x in ("begin of text", "end of text"))
#: The upper 31 bits of a follower's hash are stored, and the lower half tells its shard.
_UPPER, _HALF = np.uint64(33), np.uint64(32)
#: In place of a follower: how often a word occurs with any.
_ANY = -1


def token_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct tokens' hashes, the tokens of all texts as places in them, and where each
    text begins. Each text has its words and then one end; the first two hashes are those
    of the beginning, which is no token, and of the end."""
    bounds, found = words.split(texts)
    found = found.dictionary_encode()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([BEGIN, END, *map(digest, found.dictionary.to_pylist())], dtype=np.uint64)
    tokens = np.insert(found.indices.to_numpy().astype(np.int64) + 2, bounds[1:], 1)
    return hashes, tokens, bounds + np.arange(len(bounds))


def contexts(tokens: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The token before each; the beginning for the first of a text."""
    before = np.roll(tokens, 1)
    before[bounds[:-1]] = 0
    return before


def _sum_by(keys: list[np.ndarray], n: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Sum ``n`` over equal rows of ``keys``, and sort by these."""
    order = np.lexsort(keys[::-1])
    keys, n = [k[order] for k in keys], n[order]
    new = np.ones(len(n), dtype=bool)
    if len(n):
        new[1:] = np.logical_or.reduce([k[1:] != k[:-1] for k in keys])
    return [k[new] for k in keys], np.add.reduceat(n, np.flatnonzero(new)) if len(n) else n


@dataclass(frozen=True)
class Places:
    """Which shard holds what: there are ``2 ** bits`` shards, and the followers of the words whose
    hashes are in ``frequent`` (rising) are spread."""

    bits: int
    frequent: np.ndarray

    def of_words(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(64 - self.bits)).astype(np.int64) if self.bits else np.zeros(len(hashes), np.int64)

    def spread(self, hashes: np.ndarray) -> np.ndarray:
        at = np.searchsorted(self.frequent, hashes)
        return np.append(self.frequent, np.uint64(0))[at] == hashes if len(self.frequent) else np.zeros(len(hashes), bool)

    def of_pairs(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """The shard of each pair of hashes."""
        return np.where(self.spread(first), self.of_words(second << _HALF), self.of_words(first))


def count_pairs(places: Places):
    """A task's counts of pairs of tokens, and of each token before another: a row per shard now and then."""

    def hand_on(held: list[tuple]) -> Iterator[pa.RecordBatch]:
        shard, first, second, n = (np.concatenate(x) for x in zip(*held))
        (shard, first, second), n = _sum_by([shard, first, second], n)
        starts = np.union1d(np.flatnonzero(np.diff(shard, prepend=-1)), np.arange(0, len(n), HANDED_PAIRS))
        bounds = pa.array(np.append(starts, len(n)), pa.int32())
        lists = [pa.ListArray.from_arrays(bounds, pa.array(x)) for x in (first.view(np.int64), second.astype(np.int32), n.astype(np.int32))]
        rows = pa.record_batch([pa.array(shard[starts]), *lists], ["shard", "first", "second", "n"])
        step = max(1, len(starts) * HANDED_PAIRS // len(n))
        for i in range(0, len(starts), step):
            yield rows.slice(i, step)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in words.pieces(batches):
            hashes, tokens, bounds = token_hashes(batch["text"])
            before = contexts(tokens, bounds)
            pair, n = np.unique(before * len(hashes) + tokens, return_counts=True)
            first, second = hashes[pair // len(hashes)], hashes[pair % len(hashes)]
            held.append((places.of_pairs(first, second), first, (second >> _UPPER).astype(np.int64), n))
            word, n = np.unique(before, return_counts=True)
            held.append((places.of_words(hashes[word]), hashes[word], np.full(len(word), _ANY), n))
            size += len(held[-2][3])
            if size > HELD_PAIRS:
                yield from hand_on(held)
                held, size = [], 0
        if held:
            yield from hand_on(held)

    return count


def _build(folder: str):
    """Write a shard's part of the trie from the counts that tasks handed on."""

    def build(table: pa.Table) -> pa.Table:
        shard = table["shard"][0].as_py()
        first, second, n = (table[c].combine_chunks().flatten().to_numpy() for c in ("first", "second", "n"))
        (first, second), n = _sum_by([first.view(np.uint64), second], n.astype(np.int64))
        word, owner = np.unique(first, return_inverse=True)
        whole = second == _ANY
        count = np.zeros(len(word), dtype=np.int64)  # 0 for a frequent word of another shard
        count[owner[whole]] = n[whole]
        owner, second, n = owner[~whole], second[~whole], n[~whole]
        stored = (np.searchsorted(COUNTS, n, side="right") - 1).astype(np.uint8)
        pointers = np.concatenate(([0], np.cumsum(np.bincount(owner, minlength=len(word))))).astype(np.uint64)
        begin = pointers[owner]
        followers = EliasFano.build(_relative(begin, pointers[owner + 1] - begin, second), 16)
        shift = max(0, int(np.log2(max(1, len(n)) / len(word))))
        rising = EliasFano.build(pointers, min(32, shift))
        _write(
            f"{folder}/{shard}",
            [word, count, stored]
            + [x for coded in (rising, followers) for x in (np.array([coded.shift]), coded.low, coded.bits, coded.ones)],
        )
        real = (word != BEGIN) & (count > 0)
        texts = int(count[word == BEGIN].sum())
        return pa.table({"shard": [shard], "tokens": [int(count[real].sum())], "distinct": [int(real.sum())], "texts": [texts]})

    return build


def _relative(begin: np.ndarray, size: np.ndarray, follower: np.ndarray) -> np.ndarray:
    """A follower's place in the rising sequence: its 31-bit hash, stretched over the range of
    its context's followers, which begins at ``begin``."""
    return (begin << np.uint64(16)) + (size * follower.astype(np.uint64) >> np.uint64(15))


def _write(uri: str, arrays: list[np.ndarray]) -> None:
    """Write arrays to one file, whole or not at all: a header of types and sizes, then each."""
    files, path = pyarrow.fs.FileSystem.from_uri(uri)
    files.create_dir(os.path.dirname(path), recursive=True)
    draft = f"{path}.{uuid.uuid4().hex}"
    with files.open_output_stream(draft) as out:
        header = np.array([[ord(a.dtype.kind), a.dtype.itemsize, len(a)] for a in arrays], dtype=np.int64)
        out.write(np.array([len(arrays)], dtype=np.int64).tobytes() + header.tobytes())
        for a in arrays:
            out.write(a.tobytes() + bytes(-a.nbytes % 8))
    files.move(draft, path)


def _map(uri: str) -> list[np.ndarray]:
    """Map the arrays of a file into memory; a file of a remote store is fetched first."""
    files, path = pyarrow.fs.FileSystem.from_uri(uri)
    if isinstance(files, pyarrow.fs.LocalFileSystem):
        data = np.memmap(path, dtype=np.uint8, mode="r")
    else:
        with tempfile.TemporaryFile() as copy, files.open_input_stream(path) as source:
            while block := source.read(1 << 24):
                copy.write(block)
            copy.flush()
            data = np.memmap(copy, dtype=np.uint8, mode="r")
    n = int(data[:8].view(np.int64)[0])
    at, arrays = 8 + 24 * n, []
    for kind, width, size in data[8:at].view(np.int64).reshape(n, 3):
        arrays.append(data[at : at + width * size].view(f"{chr(kind)}{width}"))
        at += width * size + -(width * size) % 8
    return arrays


@dataclass(frozen=True)
class Shard:
    words: np.ndarray
    counts: np.ndarray
    stored: np.ndarray
    pointers: EliasFano
    followers: EliasFano

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The places of words in this shard, or -1."""
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        return np.where(self.words[at] == hashes, at, -1)

    def follow(self, context: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """How often each word follows its context (a place here)."""
        begin = self.pointers.get(context)
        size = self.pointers.get(context + 1) - begin
        seen, some = np.zeros(len(context)), np.flatnonzero(size)
        sought = _relative(begin[some].astype(np.uint64), size[some].astype(np.uint64), hashes[some] >> _UPPER)
        at = self.followers.find(sought)
        seen[some[at >= 0]] = COUNTS[self.stored[at[at >= 0]]]
        return seen


@lru_cache(maxsize=4096)
def _shard(uri: str) -> Shard:
    word, counts, stored, *coded = _map(uri)
    pointers, followers = (EliasFano(int(c[0][0]), *c[1:]) for c in (coded[:4], coded[4:]))
    return Shard(word, counts, stored, pointers, followers)


@dataclass(frozen=True)
class LanguageModel:
    """``shards`` of the trie in ``folder``, what lies where in them, and the number of training
    texts, tokens and distinct tokens."""

    folder: str
    places: Places
    shards: frozenset[int]
    texts: int
    tokens: int
    distinct: int

    def score(self, texts: pa.Array) -> dict[str, np.ndarray]:
        """Tokens, known tokens, and log10 probabilities by word counts and by the model."""
        hashes, tokens, bounds = token_hashes(texts)
        pair, which = np.unique(contexts(tokens, bounds) * len(hashes) + tokens, return_inverse=True)
        first, second = pair // len(hashes), pair % len(hashes)
        shard_of, shard_of_pair = self.places.of_words(hashes), self.places.of_pairs(hashes[first], hashes[second])
        frequent = np.flatnonzero(self.places.spread(hashes))
        counts, place, seen = np.zeros(len(hashes)), np.full(len(hashes), -1), np.zeros(len(pair))
        by_shard, pairs_by_shard = np.argsort(shard_of, kind="stable"), np.argsort(shard_of_pair, kind="stable")
        every = np.arange((1 << self.places.bits) + 1)
        cuts, pair_cuts = np.searchsorted(shard_of[by_shard], every), np.searchsorted(shard_of_pair[pairs_by_shard], every)
        for s in self.shards:
            shard = _shard(f"{self.folder}/{s}")
            here = by_shard[cuts[s] : cuts[s + 1]]
            place[here] = shard.find(hashes[here])
            here = here[place[here] >= 0]
            counts[here] = shard.counts[place[here]]
            place[frequent] = shard.find(hashes[frequent])
            pairs = pairs_by_shard[pair_cuts[s] : pair_cuts[s + 1]]
            pairs = pairs[place[first[pairs]] >= 0]
            seen[pairs] = shard.follow(place[first[pairs]], hashes[second[pairs]])
        before = counts[first]
        counts[0], counts[1] = 0, self.texts
        alone = ((counts + 1) / (self.tokens + self.distinct + 1))[second]
        chance = (seen + PRIOR * alone) / (before + PRIOR)
        each = np.stack([(counts > 0)[second], np.log10(alone), np.log10(chance)], axis=1)
        total = np.add.reduceat(each[which], bounds[:-1], axis=0)
        return {"n_tokens": np.diff(bounds), "n_known": total[:, 0].astype(np.int64), "base_score": total[:, 1], "score": total[:, 2]}


def _frequent(docs: DataFrame, shards: int) -> np.ndarray:
    """Hashes (rising) of the words that would outweigh a quarter of a shard, in a bounded sample of texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.pieces(batches):
            hashes, tokens, bounds = token_hashes(batch["text"])
            word, n = np.unique(contexts(tokens, bounds), return_counts=True)
            yield pa.record_batch({"word": hashes[word].view(np.int64), "n": n})

    sample = tables.thinned(docs, "doc_id", SAMPLED_TEXTS).select("text")
    counted = sample.mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    whole = counted.agg(F.sum("n").alias("total"))
    often = F.col("n") > F.col("total") * max(LEAST_SHARE, 1 / (4 * shards))
    rows = counted.join(F.broadcast(whole), often).select("word").collect()  # at most one over the least share
    return np.sort(np.array([r["word"] for r in rows], dtype=np.int64).view(np.uint64))


def fit(docs: DataFrame) -> LanguageModel:
    """Count every text of ``docs`` and write the trie to the run's shared folder. A null text
    counts as empty."""
    folder = session.work_dir(docs.sparkSession, "language-model")
    folder = folder if "://" in folder else f"file://{folder}" if folder.startswith("/") else folder
    characters = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = max(0, int(np.ceil(np.log2(max(1, characters) / SHARD_CHARACTERS))))
    places = Places(bits, _frequent(docs, 1 << bits) if bits else np.zeros(0, np.uint64))
    counted = docs.select("text").mapInArrow(count_pairs(places), PAIRS)
    built = counted.groupBy("shard").applyInArrow(_build(f"{folder}/trie"), "shard long, tokens long, distinct long, texts long")
    rows = built.collect()  # one row per shard
    texts = sum(r["texts"] for r in rows)
    return LanguageModel(
        f"{folder}/trie", places, frozenset(r["shard"] for r in rows), texts,
        sum(r["tokens"] for r in rows) + texts, sum(r["distinct"] for r in rows) + (texts > 0),
    )


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Score every whole text of ``docs``.

    Returns ``doc_id``, ``n_tokens`` (words between ASCII white space, A-Z lower-cased, and
    one end), ``n_known`` (seen in training), ``base_score`` (log10 probability by the
    words' own counts, plus one each) and ``score`` (by the model). A null text counts as
    empty and has its end alone. Rows may repeat; other columns are ignored.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.pieces(batches):
            yield pa.record_batch({"doc_id": batch["doc_id"], **{k: pa.array(v) for k, v in model.score(batch["text"]).items()}})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        score, "doc_id long, n_tokens long, n_known long, base_score double, score double"
    )


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of all stored documents by a model of six sevenths of them."""
    docs = tables.read(spark, tables_dir, "documents")
    model = fit(docs.where(tables.fold("doc_id", 7) != 2))
    return score_texts(docs, model).select(
        "doc_id", (tables.fold("doc_id", 7) == 2).alias("held_out"), "n_tokens", "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score",
    )
