"""Token ids of a corpus as compact binary files, in the order of the documents' ids.

A file holds columns of whole numbers. A column is cut into blocks of fixed size; a block is
transposed, so that the first bytes of all its numbers lie together, then the second ones and
so on, and each of these byte planes is compressed by itself. High bytes hardly vary, so their
planes shrink to almost nothing. An index of all planes' sizes lets a reader take any range of
ids without reading the rest.
"""

from __future__ import annotations

import json
import os
import uuid
from array import array
from collections.abc import Iterator
from functools import cache
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from twindex import session
from twindex.llm import tables, words
from twindex.llm.bpe import VOCABULARY, Encoder, _byte_letters

MAGIC = b"idplanes"
#: Numbers in a block.
BLOCK = 1 << 16
#: Bytes of text behind one file, at most about; less where cores would have no file.
FILE_TEXT, LEAST_TEXT = 128 << 20, 8 << 20
#: Letters and signs that lower-casing and normalising treat one by one.
PLAIN = "^[!-~\u00C0-\u00FF]*$"
#: Distinct words whose ids a worker remembers, about.
REMEMBERED = 500_000
#: Ids handed on at once when files are read; a longer document makes a batch of its own.
READ_IDS = 1 << 20
FILES = "number int, path string, documents long, n_ids long"


class PlaneWriter:
    """Writes columns to a file; numbers of one column come first to last, in any portions."""

    def __init__(self, out: BinaryIO):
        self.out, self.at, self.columns, self.rest = out, 0, {}, {}
        self.compress = zstandard.ZstdCompressor(level=3).compress

    def add(self, name: str, values: np.ndarray, last: bool = False) -> None:
        """Add ``values`` to column ``name``. The last portion fills the last, shorter block."""
        column = self.columns.setdefault(name, {"type": values.dtype.str, "size": 0, "planes": []})
        column["size"] += len(values)
        held = np.concatenate([self.rest.pop(name, values[:0]), values])
        whole = len(held) if last else len(held) - len(held) % BLOCK
        for start in range(0, whole, BLOCK):
            block = held[start : min(whole, start + BLOCK)]
            for plane in np.ascontiguousarray(block.view(np.uint8).reshape(len(block), -1).T):
                packed = self.compress(plane)
                self.out.write(packed)
                column["planes"].append((self.at, len(packed)))
                self.at += len(packed)
        self.rest[name] = held[whole:]

    def close(self) -> None:
        """Write the index; every column must have had its last portion."""
        index = self.compress(json.dumps(self.columns).encode())
        self.out.write(index + len(index).to_bytes(8, "little") + MAGIC)


class PlaneFile:
    """Reads ranges of columns from a file opened for random access."""

    def __init__(self, file: BinaryIO, size: int):
        file.seek(size - 16)
        tail = file.read(16)
        if tail[8:] != MAGIC:
            raise ValueError("not a file of token ids, or one cut short")
        length = int.from_bytes(tail[:8], "little")
        file.seek(size - 16 - length)
        self.file, self.expand = file, zstandard.ZstdDecompressor().decompress
        self.columns = json.loads(self.expand(file.read(length)))

    def read(self, name: str, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Numbers ``start`` to ``stop`` of a column; only their blocks are read."""
        column = self.columns[name]
        kind, size = np.dtype(column["type"]), column["size"]
        stop = size if stop is None else min(stop, size)
        if start >= stop:
            return np.zeros(0, kind)
        first, last = start // BLOCK, (stop - 1) // BLOCK
        places = column["planes"][first * kind.itemsize : (last + 1) * kind.itemsize]
        begin = places[0][0]
        self.file.seek(begin)
        data = self.file.read(places[-1][0] + places[-1][1] - begin)
        planes = [np.frombuffer(self.expand(data[at - begin : at - begin + n]), np.uint8) for at, n in places]
        blocks = [np.stack(planes[i : i + kind.itemsize], axis=1).reshape(-1).view(kind) for i in range(0, len(planes), kind.itemsize)]
        return np.concatenate(blocks)[start - first * BLOCK : stop - first * BLOCK]


class _Ids:
    """Token ids of texts by the ``tokenizers`` library's model.

    White space parts tokens in this vocabulary, so a text's ids are those of its pieces between
    white space. Each distinct piece is cut into words once, and the library encodes each distinct
    word once; most of its time would otherwise go into places and masks that nobody asks for."""

    def __init__(self, content: str):
        encoder, self.tokenize = Encoder(content), Tokenizer.from_str(content).model.tokenize
        self.parse, self.word = encoder.parse, encoder.words.pattern
        self.special, self.letters = encoder.special, dict(enumerate(_byte_letters()))
        self._forget()

    def _forget(self) -> None:
        """Start with no known words. Word ``i`` has the ids from ``bounds[i]`` to ``bounds[i + 1]``."""
        self.known = {name: i for i, name in enumerate(self.special)}
        self.ids, self.bounds = array("I", self.special.values()), array("i", range(len(self.special) + 1))

    def _number(self, word: str) -> int:
        number = self.known.get(word)
        if number is None:
            letters = word if word.isalpha() and word.isascii() else word.encode().decode("latin-1").translate(self.letters)
            self.ids.extend([t.id for t in self.tokenize(letters)])
            number = self.known[word] = len(self.bounds) - 1
            self.bounds.append(len(self.ids))
        return number

    def _cut(self, pieces: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """The words of each piece: where they begin and end, and all of them. Special tokens
        count as words. Arrow cuts pieces of ASCII and plain Latin letters, and the vocabulary's own
        rules, which also normalise, cut the others."""
        plain = pc.and_not(pc.match_substring_regex(pieces, PLAIN), pc.match_substring(pieces, "<|"))
        spaced = pc.replace_substring_regex(pc.utf8_lower(pieces.filter(plain)), self.word, r"\0 ")
        simple = pc.ascii_split_whitespace(pc.ascii_rtrim_whitespace(spaced))
        names = {i: name for name, i in self.special.items()}
        others = [
            [names[w] if isinstance(w, int) else w.decode() for w in self.parse(piece)]
            for piece in pieces.filter(pc.invert(plain)).to_pylist()
        ]
        lists = pa.concat_arrays([simple, pa.array(others, pa.list_(pa.string()))])
        order = np.argsort(~plain.to_numpy(zero_copy_only=False), kind="stable")
        lists = lists.take(pa.array(np.argsort(order)))
        return lists.offsets.to_numpy(), lists.values

    def encode(self, texts: pa.Array, end: int | None) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each followed by ``end`` unless that is None, and the number
        of ids of each."""
        text_bounds, pieces = words.split(texts, lower=False)
        pieces = pieces.dictionary_encode()
        piece_bounds, found = self._cut(pieces.dictionary)
        found = found.dictionary_encode()
        if len(self.known) > REMEMBERED:
            self._forget()
        numbers = np.array([self._number(w) for w in found.dictionary.to_pylist()], np.int32)
        known = pa.ListArray.from_arrays(pa.array(np.array(self.bounds)), pa.array(np.array(self.ids)))
        coded = known.take(pa.array(numbers[found.indices.to_numpy()]))
        coded = pa.ListArray.from_arrays(coded.offsets.take(pa.array(piece_bounds)), coded.values).take(pieces.indices)
        ids, stops = coded.values.to_numpy(), coded.offsets.to_numpy()[text_bounds[1:]].astype(np.int64)
        counts = np.diff(stops, prepend=0)
        return (ids, counts) if end is None else (np.insert(ids, stops, np.uint32(end)), counts + 1)


@cache
def _ids(content: str) -> _Ids:
    return _Ids(content)


def write_token_files(
    docs: DataFrame, folder: str, end: int | None = None, tokenizer_dir: str | None = None, vocabulary: str = VOCABULARY
) -> DataFrame:
    """Encode each whole text and write all ids to files under ``folder``, in the order of ``doc_id``.

    ``end`` is an id to put after each document. ``tokenizer_dir`` holds the vocabulary file and
    defaults to the environment's ``TOKENIZER_DIR``; the driver reads it. A null text counts as
    empty. Documents without an id come first; rows that share an id stand in the order of a hash
    of their texts; other columns are ignored. An empty table gives no files.

    Returns the list of files, one row each: ``number`` (rising with the documents), ``path``,
    ``documents``, ``n_ids`` and ``start``, the number of ids in the files before. It is stored
    beside them, and only the files that it names count: a task that ran twice leaves one unnamed.
    """
    spark = docs.sparkSession
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], vocabulary), encoding="utf-8") as file:
        content = spark.sparkContext.broadcast(file.read())

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        files, root = pyarrow.fs.FileSystem.from_uri(folder)
        files.create_dir(root, recursive=True)
        number, name = TaskContext.get().partitionId(), f"{uuid.uuid4().hex}.ids"
        documents, without_id, n_ids = 0, 0, 0
        with files.open_output_stream(f"{root}/{name}") as out:
            planes = PlaneWriter(out)
            for batch in words.pieces(_chain(first, batches)):
                ids, sizes = _ids(content.value).encode(batch["text"], end)
                planes.add("ids", ids)
                planes.add("doc_id", batch["doc_id"].fill_null(0).to_numpy().astype("<i8"))
                planes.add("n_ids", sizes.astype("<i8"))
                documents, n_ids = documents + len(sizes), n_ids + len(ids)
                without_id += batch["doc_id"].null_count
            planes.add("ids", np.zeros(0, "<u4"), last=True)
            for column, values in (("doc_id", []), ("n_ids", []), ("without_id", [without_id])):
                planes.add(column, np.array(values, "<i8"), last=True)
            planes.close()
        yield pa.record_batch({
            "number": pa.array([number], pa.int32()), "path": [f"{folder}/{name}"], "documents": [documents], "n_ids": [n_ids],
        })

    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, -(-size // FILE_TEXT), min(spark.sparkContext.defaultParallelism, -(-size // LEAST_TEXT)))
    order = [F.col("doc_id").asc_nulls_first(), F.xxhash64("text")]
    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange(parts, *order).sortWithinPartitions(*order)
    written = tables.settle(ordered.mapInArrow(write, FILES), folder, "written")
    # One row per file, so a single task adds up the starts.
    before = Window.orderBy("number").rowsBetween(Window.unboundedPreceding, -1)
    return tables.settle(written.withColumn("start", F.coalesce(F.sum("n_ids").over(before), F.lit(0))), folder, "files")


def _chain(first: pa.RecordBatch, rest: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    yield first
    yield from rest


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the documents back from the files under ``folder``, a task per file.

    Returns ``doc_id``, ``start`` (the number of ids of all documents before it) and ``ids``,
    unsigned 32-bit integers, little-endian, in one binary value.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch["path"].to_pylist(), batch["start"].to_pylist()):
                files, place = pyarrow.fs.FileSystem.from_uri(path)
                with files.open_input_file(place) as file:
                    yield from _documents(PlaneFile(file, file.size()), start)

    files = spark.read.parquet(session.join(folder, "files"))
    return files.repartitionByRange(max(1, files.count()), "number").select("path", "start").mapInArrow(
        read, "doc_id long, start long, ids binary"
    )


def _documents(planes: PlaneFile, before: int) -> Iterator[pa.RecordBatch]:
    """The documents of one file, about ``READ_IDS`` ids at a time."""
    doc_id, bounds = planes.read("doc_id"), np.concatenate(([0], np.cumsum(planes.read("n_ids"))))
    known = np.arange(len(doc_id)) >= planes.read("without_id")[0]
    first = 0
    while first < len(doc_id):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + READ_IDS, side="right")) - 1)
        ids = planes.read("ids", bounds[first], bounds[last])
        offsets = (4 * (bounds[first : last + 1] - bounds[first])).astype(np.int32)
        coded = pa.Array.from_buffers(pa.binary(), last - first, [None, pa.py_buffer(offsets), pa.py_buffer(ids)])
        yield pa.record_batch({
            "doc_id": pa.array(doc_id[first:last], mask=~known[first:last]), "start": before + bounds[first:last], "ids": coded,
        })
        first = last


def stored_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the token ids of all stored documents to files, each with an end (id 1), read these back,
    and give each document's place in them, its number of ids and a checksum."""
    folder = session.work_dir(spark, "token-files")
    write_token_files(tables.read(spark, tables_dir, "documents"), folder, end=1)
    ids = F.col("ids")
    return read_token_files(spark, folder).select(
        "doc_id", "start", (F.octet_length(ids) / 4).cast("long").alias("n_tokens"), F.crc32(ids).alias("ids_crc32")
    )
