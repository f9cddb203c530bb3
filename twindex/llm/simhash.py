"""SimHash near-duplicates: texts whose 64-bit fingerprints differ in a few bits.

Candidates are found by meeting in the middle. A pair that differs in at most
``d`` bits has a half of the word in which it differs in at most ``d // 2`` of
them, so every fingerprint emits, for each half, all variants within that radius,
the variants are shuffled, and whoever has a variant as its own half is compared.
Where many fingerprints share a half, their other halves are split and matched in the
same way. Equal fingerprints are merged first, so copies cost nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from twindex import session
from twindex.llm import tables, words
from twindex.llm.components import connected_components

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
#: Fingerprints that share a half, from which on their other halves are split as well.
CROWD = 500
#: Shingle hashes whose bits are counted at once.
_HASHES = 1 << 16


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of one text; see :func:`fingerprints`."""
    parts = (text or "").encode().lower().split()
    if not parts:
        return 0
    line = b" ".join(parts)
    ends = np.cumsum([len(p) + 1 for p in parts]) - 1
    n = max(1, len(parts) - shingle_words + 1)
    starts = np.concatenate(([0], ends[: n - 1] + 1)).tolist()
    stops = ends[-n:].tolist()
    digest = xxhash.xxh64_intdigest
    set_bits = np.zeros(64, dtype=np.int64)
    for i in range(0, n, _HASHES):
        hashes = np.array(
            [digest(line[a:b], 42) for a, b in zip(starts[i : i + _HASHES], stops[i : i + _HASHES])], dtype=">u8"
        )
        set_bits += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(set_bits * 2 > n).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``bits``, the 64-bit SimHash of each whole text as a signed long.

    A-Z are lower-cased, words stand between ASCII white space, and every run of
    ``shingle_words`` words is hashed with XXH64, repeats included. A bit is set if
    it is set in over half of the hashes. A shorter text is one shingle; a null or
    blank text has fingerprint zero.
    """

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.pieces(batches):
            found = np.array([fingerprint(t, shingle_words) for t in batch["text"].to_pylist()], dtype=np.uint64)
            yield pa.record_batch({"doc_id": batch["doc_id"], "bits": pa.array(found.view(np.int64))})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(compute, "doc_id long, bits long")


def _halves(word: Column, width: int) -> Column:
    """A row for the upper (0) and the lower (1) half, of ``width`` bits each, of ``word``."""
    low = F.lit((1 << width) - 1)
    return F.inline(
        F.array(
            F.struct(F.lit(0), F.shiftrightunsigned(word, width).bitwiseAND(low)), F.struct(F.lit(1), word.bitwiseAND(low))
        )
    )


def _quarters(rows: DataFrame, word: str) -> DataFrame:
    """Each row twice, with either quarter of the half of ``word`` that is not its ``side``."""
    other = F.when(F.col("side") == 0, F.col(word)).otherwise(F.shiftrightunsigned(word, 32))
    return rows.select(word, "side", "value", _halves(other.bitwiseAND(F.lit(0xFFFFFFFF)), 16).alias("part", "piece"))


def _flips(width: int, radius: int) -> Column:
    """A row for each way to flip at most ``radius`` of ``width`` bits."""
    chosen = (bits for k in range(radius + 1) for bits in combinations(range(width), k))
    return F.explode(F.array(*(F.lit(sum(1 << i for i in bits)).cast("long") for bits in chosen)))


def near_fingerprints(prints: DataFrame, folder: str, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Pairs ``a`` < ``b`` of different fingerprints (column ``bits``) that differ in at
    most ``max_distance`` bits.

    A fingerprint has a bounded number of neighbours within that distance, so no group
    of copies makes pairs grow with its square. Neither do many fingerprints with a
    common half: they are compared only where a quarter of the other half nearly agrees.
    """
    radius = max_distance // 2
    near = (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance)
    half = ["side", "value"]
    own = prints.select("bits").distinct().select(F.col("bits").alias("b"), _halves(F.col("bits"), 32).alias(*half))
    crowded = own.groupBy(half).count().where(F.col("count") > CROWD).select(half)
    crowded = tables.settle(crowded, folder, "crowded")
    variants = own.select(F.col("b").alias("a"), "side", "value", _flips(32, radius).alias("flips")).select(
        "a", "side", F.col("value").bitwiseXOR(F.col("flips")).alias("value")
    )
    # Size estimates overlook that a fingerprint has many variants, so a broadcast is ruled out.
    alone = own.join(crowded, half, "left_anti").hint("merge")
    pairs = variants.hint("merge").join(alone, half).where(near).select("a", "b")
    if not crowded.isEmpty():
        nearly = _quarters(variants.join(crowded, half), "a").withColumn("flips", _flips(16, radius)).select(
            "a", *half, "part", F.col("piece").bitwiseXOR(F.col("flips")).alias("piece")
        )
        theirs = _quarters(own.join(crowded, half), "b")
        found = nearly.hint("merge").join(theirs.hint("merge"), [*half, "part", "piece"]).where(near)
        pairs = pairs.unionByName(found.select("a", "b"))
    return pairs.distinct()


def near_texts(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Components of texts whose fingerprints differ in at most ``max_distance`` bits.

    Returns for each row ``doc_id``, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest ``doc_id`` reachable over such links, itself
    included. Null and blank texts have fingerprint zero and link as any other. A row
    without an id keeps its fingerprint and gets its component's id, or null if all of
    the component lack one. Rows may repeat; columns other than ``doc_id`` and ``text``
    are ignored.
    """
    folder = session.work_dir(docs.sparkSession, "near-texts")
    prints = tables.settle(fingerprints(docs, shingle_words), folder, "fingerprints")
    part = connected_components(near_fingerprints(prints, folder, max_distance), folder)
    groups = prints.groupBy("bits").agg(F.min("doc_id").alias("first_doc"))
    groups = groups.join(part, F.col("bits") == F.col("node"), "left").select(
        "bits", "first_doc", F.coalesce("component", "bits").alias("component")
    )
    groups = tables.settle(groups, folder, "groups")
    # Stored, so that the join below can split a component that holds many of the rows.
    roots = tables.settle(groups.groupBy("component").agg(F.min("first_doc").alias("component_id")), folder, "roots")
    found = groups.select("bits", "component").join(roots, "component").select("bits", "component_id")
    return prints.join(found, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )


def simhash_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicates among all stored documents, by three-word shingles and three bits."""
    return near_texts(tables.read(spark, tables_dir, "documents"))
