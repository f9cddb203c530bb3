"""Byte-pair encoding and decoding with the vocabulary of a public tokenizer.

White space parts a text into chunks, which repeat a lot, so a batch encodes each distinct
chunk once. Short words are merged side by side: an array holds their parts and the ranks
of adjacent parts; the lowest rank is found, the boundary there is deleted and the ranks
next to it are looked up again, until no merge is left.
"""

from __future__ import annotations

import heapq
import json
import os
import unicodedata
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twindex.llm import tables, words

VOCABULARY = "word_bpe_49k.json"
#: Words of at most so many bytes are merged side by side, longer ones by a heap.
SHORT_WORD = 48
_NO_MERGE = np.iinfo(np.int32).max


def _byte_letters() -> list[str]:
    """The printable letter that stands for each byte in the vocabulary: itself for printable
    Latin-1 characters other than the blanks, else the next one from U+0100 on."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


class Encoder:
    """Encodes and decodes with one vocabulary file of the ``tokenizers`` library, for a BPE
    model with word ends that lower-cases and drops white space."""

    def __init__(self, content: str):
        whole = json.loads(content)
        model, end = whole["model"], whole["model"]["end_of_word_suffix"]
        vocabulary, merges = model["vocab"], [tuple(m) for m in model["merges"]]
        self.special = {t["content"]: t["id"] for t in whole["added_tokens"]}
        self.tokens = np.full(max([*vocabulary.values(), *self.special.values()]) + 1, "", dtype=object)
        for token, i in [*vocabulary.items(), *self.special.items()]:
            self.tokens[i] = token
        self.inner, self.last = (
            np.array([vocabulary[letter + ending] for letter in _byte_letters()], dtype=np.int32) for ending in ("", end)
        )
        pairs = np.array([vocabulary[a] << 32 | vocabulary[b] for a, b in merges], dtype=np.int64)
        self.order = np.argsort(pairs)
        self.pairs = pairs[self.order]
        self.merged = np.array([vocabulary[a + b] for a, b in merges], dtype=np.int32)
        split = whole["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.words = regex.compile(split)
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The ranks of merging ``left`` with ``right``; ``_NO_MERGE`` where there is none."""
        pairs = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pairs, self.order[at], _NO_MERGE).astype(np.int32)

    def encode_words(self, found: list[bytes]) -> list[np.ndarray]:
        """The token ids of each word."""
        ids: list[np.ndarray] = [None] * len(found)
        sizes = np.fromiter(map(len, found), dtype=np.int64, count=len(found))
        for size in np.unique(sizes):
            rows = np.flatnonzero(sizes == size)
            if size > SHORT_WORD:
                for row in rows:
                    ids[row] = self._merge_long(found[row])
                continue
            parts = self.inner[np.frombuffer(b"".join([found[r] for r in rows]), np.uint8).reshape(len(rows), size)]
            parts[:, -1] = self.last[np.frombuffer(b"".join([found[r][-1:] for r in rows]), np.uint8)]
            self._merge_short(parts, rows, ids)
        return ids

    def _merge_short(self, parts: np.ndarray, rows: np.ndarray, ids: list[np.ndarray]) -> None:
        """Merge words of equal length; every pass takes one boundary from each that goes on."""
        ranks = self.rank(parts[:, :-1], parts[:, 1:])
        while True:
            lowest = ranks.min(axis=1) if ranks.shape[1] else np.full(len(parts), _NO_MERGE)
            goes_on = lowest < _NO_MERGE
            for row, done in zip(rows[~goes_on], parts[~goes_on]):
                ids[row] = done
            if not goes_on.any():
                return
            parts, ranks, rows, lowest = parts[goes_on], ranks[goes_on], rows[goes_on], lowest[goes_on]
            every, at = np.arange(len(rows)), ranks.argmin(axis=1)
            parts[every, at] = self.merged[lowest]
            parts = _without(parts, at + 1)
            ranks = _without(ranks, at)
            inner = np.flatnonzero(at > 0)
            ranks[inner, at[inner] - 1] = self.rank(parts[inner, at[inner] - 1], parts[inner, at[inner]])
            inner = np.flatnonzero(at < ranks.shape[1])
            ranks[inner, at[inner]] = self.rank(parts[inner, at[inner]], parts[inner, at[inner] + 1])

    def _merge_long(self, word: bytes) -> np.ndarray:
        """Merge one long word; a heap holds the ranks, as scans would grow with its square."""
        parts = [*self.inner[np.frombuffer(word[:-1], np.uint8)].tolist(), int(self.last[word[-1]])]
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        first = self.rank(np.array(parts[:-1]), np.array(parts[1:])).tolist()
        heap = [(rank, i, parts[i], parts[i + 1]) for i, rank in enumerate(first) if rank < _NO_MERGE]
        heapq.heapify(heap)
        while heap:
            rank, i, left, right = heapq.heappop(heap)
            j = after[i]
            if parts[i] != left or j >= len(parts) or parts[j] != right:
                continue  # one of the two has changed since
            parts[i], parts[j], after[i] = int(self.merged[rank]), -1, after[j]
            if after[j] < len(parts):
                before[after[j]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < len(parts):
                    new = int(self.rank(np.array([parts[a]]), np.array([parts[b]]))[0])
                    if new < _NO_MERGE:
                        heapq.heappush(heap, (new, a, parts[a], parts[b]))
        return np.array([p for p in parts if p >= 0], dtype=np.int32)

    def parse(self, chunk: str) -> list[bytes | int]:
        """The words of a chunk without white space, as bytes, and the ids of special tokens."""
        found: list[bytes | int] = []
        for part in self.specials.split(chunk) if self.specials and "<|" in chunk else (chunk,):
            if part in self.special:
                found.append(self.special[part])
            else:  # a sigma at a word's end stays an ordinary one
                part = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
                found += [w.encode() for w in self.words.findall(part)]
        return found

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
        """All ids, where each text's begin, and the decoded texts."""
        bounds, chunks = words.split(texts, lower=False)
        chunks = chunks.dictionary_encode()
        parsed = [self.parse(c) for c in chunks.dictionary.to_pylist()]
        index: dict[bytes, int] = {}
        for part in parsed:
            for word in part:
                if isinstance(word, bytes):
                    index.setdefault(word, len(index))
        coded = self.encode_words(list(index))
        lone = {i: np.array([i], dtype=np.int32) for i in self.special.values()}
        nothing = np.zeros(0, dtype=np.int32)
        pieces = [[coded[index[w]] if isinstance(w, bytes) else lone[w] for w in part] for part in parsed]
        each = [p[0] if len(p) == 1 else np.concatenate(p) if p else nothing for p in pieces]
        sizes = np.fromiter(map(len, each), dtype=np.int64, count=len(each))
        flat = np.concatenate([*each, nothing])
        starts = np.cumsum(sizes) - sizes

        which = chunks.indices.to_numpy()
        lengths = sizes[which]
        ends = np.cumsum(lengths)
        ids = flat[np.repeat(starts[which] - (ends - lengths), lengths) + np.arange(ends[-1] if len(ends) else 0)]
        text_bounds = np.concatenate(([0], ends))[bounds]
        return ids, text_bounds, self._decode(ids, text_bounds)

    def _decode(self, ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
        """Tokens joined by blanks, as the vocabulary has no decoder of its own."""
        tokens = pa.array(self.tokens, pa.string()).take(pa.array(ids))
        return pc.binary_join(pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), tokens), " ")


def _without(values: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Delete one column of each row."""
    keep = np.arange(values.shape[1]) != at[:, None]
    return values[keep].reshape(len(values), -1)


@cache
def _encoder(content: str) -> Encoder:
    return Encoder(content)


def encode_texts(docs: DataFrame, tokenizer_dir: str | None = None, vocabulary: str = VOCABULARY) -> DataFrame:
    """Encode each whole text and decode the ids again.

    Returns ``doc_id``, ``ids`` (unsigned 32-bit integers, little-endian, in one binary
    value) and ``decoded``. ``tokenizer_dir`` holds the vocabulary file and defaults to
    the environment's ``TOKENIZER_DIR``; the driver reads it. A null text counts as empty
    and has no ids. Rows may repeat; other columns are ignored.
    """
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], vocabulary), encoding="utf-8") as file:
        content = docs.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(content.value)
        for batch in words.pieces(batches):
            ids, bounds, decoded = encoder.encode(batch["text"])
            data = ids.astype("<u4").tobytes()
            coded = pa.array([data[4 * a : 4 * b] for a, b in zip(bounds[:-1], bounds[1:])], pa.binary())
            yield pa.record_batch([batch["doc_id"], coded, decoded], ["doc_id", "ids", "decoded"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        encode, "doc_id long, ids binary, decoded string"
    )


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of all stored documents' token ids and decoded texts."""
    coded = encode_texts(tables.read(spark, tables_dir, "documents"))
    return coded.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
