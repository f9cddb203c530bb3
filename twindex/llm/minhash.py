"""One-permutation MinHash fingerprints, in DataFrame functions alone.

Every five-word shingle is hashed once. The hash's top bits name its bin, and each bin
keeps its smallest hash. An empty bin draws other bins at random, by hashes of its
own number, until one is filled, and copies that. Of each bin the lowest bits are
stored; how often these agree by chance is taken off when fingerprints are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from twindex import session
from twindex.llm import tables

SHINGLE_WORDS = 5
BIN_BITS = 7
BINS = 1 << BIN_BITS
#: Bits stored of each bin.
KEPT_BITS = 8
#: Draws before an empty bin ranks all filled bins at once, to the same effect.
_DRAWS = 6


def with_bins(docs: DataFrame, text: str, name: str) -> DataFrame:
    """Add column ``name``: the stored bits of each bin of column ``text``.

    Words stand between ASCII white space and are compared in lower case. A shorter text
    is one shingle. A null or blank text has null bins.
    """
    words, hashes, firsts = f"{name}_words", f"{name}_hashes", f"{name}_firsts"
    n = F.size(words)
    shingle = lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(SHINGLE_WORDS)))
    bin_of = lambda x: F.shiftrightunsigned(x, 64 - BIN_BITS).cast("int")
    split = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x20\x09-\x0D]+"), "")
    docs = docs.withColumn(words, F.transform(split, lambda w: F.xxhash64(w)))
    docs = docs.withColumn(
        hashes, F.sort_array(F.transform(F.sequence(F.lit(0), F.greatest(F.lit(0), n - SHINGLE_WORDS)), shingle))
    )
    docs = docs.withColumn(
        firsts,
        F.filter(hashes, lambda x, i: (i == 0) | (bin_of(x) != bin_of(F.get(hashes, F.greatest(i - 1, F.lit(0)))))),
    )
    filled = F.transform(firsts, bin_of)
    docs = docs.withColumn(f"{name}_filled", filled)

    def held(b: Column) -> Column:
        place = F.array_position(f"{name}_filled", b).cast("int")
        return F.when(place > 0, F.get(firsts, place - 1))

    def drawn(b: Column, k: int) -> Column:
        return held(F.pmod(F.xxhash64(b, F.lit(k)), F.lit(BINS)).cast("int"))

    def ranked(b: Column) -> Column:
        return F.array_min(F.transform(firsts, lambda x: F.struct(F.xxhash64(b, bin_of(x)), x.alias("x"))))["x"]

    bins = F.transform(
        F.sequence(F.lit(0), F.lit(BINS - 1)),
        lambda b: F.coalesce(held(b), *(drawn(b, k) for k in range(_DRAWS)), ranked(b))
        .bitwiseAND(F.lit((1 << KEPT_BITS) - 1)).cast("smallint"),
    )
    return docs.withColumn(name, F.when(n > 0, bins)).drop(words, hashes, firsts, f"{name}_filled")


def packed(bins: str) -> Column:
    """A fingerprint's bins as hexadecimal digits; empty for a text without words."""
    digits = KEPT_BITS // 4
    return F.coalesce(
        F.array_join(F.transform(bins, lambda x: F.lower(F.lpad(F.hex(x.cast("long")), digits, "0"))), ""), F.lit("")
    )


def likeness(a: str, b: str) -> Column:
    """Estimated Jaccard similarity of two texts' shingles from their bins, 0 to 1.

    Two texts without words are alike; one without words is like no other.
    """
    chance = 2.0**-KEPT_BITS
    same = F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda x: x)) / F.lit(float(BINS))
    estimate = F.greatest(F.lit(0.0), (same - chance) / (1 - chance))
    return (
        F.when(F.col(a).isNull() & F.col(b).isNull(), 1.0)
        .when(F.col(a).isNull() | F.col(b).isNull(), 0.0)
        .otherwise(estimate)
    )


def fingerprint_texts(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``fingerprint`` of each whole text."""
    bins = with_bins(docs.select("doc_id", "text"), "text", "bins")
    return bins.select("doc_id", packed("bins").alias("fingerprint"))


def neighbours(docs: DataFrame, folder: str) -> DataFrame:
    """For every distinct ``doc_id`` the next larger one, the last being followed by the first.

    Returns ``doc_id``, ``next_id`` and ``quarter``, a quarter of the text's code points
    (the most if the id repeats). Only these narrow rows are sorted, in ranges; one row
    per range ties the ranges together.
    """
    narrow = docs.where("doc_id is not null").groupBy("doc_id").agg(
        F.max(F.floor(F.char_length(F.coalesce("text", F.lit(""))) / 4)).cast("int").alias("quarter")
    )
    ranges = tables.settle(
        narrow.repartitionByRange("doc_id").withColumn("part", F.spark_partition_id()), folder, "ranges"
    )
    heads = ranges.groupBy("part").agg(F.min("doc_id").alias("head"))
    everywhere = W.orderBy("part")
    heads = heads.select(
        "part",
        F.coalesce(F.lead("head").over(everywhere), F.first("head").over(everywhere)).alias("next_head"),
    )
    following = F.lead("doc_id").over(W.partitionBy("part").orderBy("doc_id"))
    return ranges.withColumn("following", following).join(F.broadcast(heads), "part").select(
        "doc_id", F.coalesce("following", "next_head").alias("next_id"), "quarter"
    )


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every text, an edited form of it and the next document, and compare them.

    The edited text has its last quarter of code points, rounded down, replaced by the
    first as many of the next document in order of ``doc_id`` (all, if it has fewer).
    The first document follows the last. Returns ``doc_id``, ``n_chars``,
    ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``, ``near_edited`` and
    ``near_next``, for each row. A null text counts as empty. A row without an id follows
    nothing: it loses its last quarter and is compared with an empty text. If an id
    repeats, the document before it meets the text that begins with the smallest letters.
    """
    folder = session.work_dir(docs.sparkSession, "fingerprints")
    order = tables.settle(neighbours(docs, folder), folder, "order")
    texts = with_bins(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")), "text", "bins")
    nameless = texts.where("doc_id is null").withColumn("next", F.lit(None).cast("struct<opening string, bins array<smallint>>"))
    named = texts.where("doc_id is not null").repartition("doc_id")  # shuffled once, read by both sides of the join

    before = order.select(F.col("next_id").alias("doc_id"), F.col("doc_id").alias("before_id"), "quarter")
    openings = named.join(before, "doc_id").select(
        "before_id", F.struct(F.expr("substring(text, 1, quarter)").alias("opening"), "bins").alias("next")
    )
    following = openings.groupBy("before_id").agg(F.min("next").alias("next"))
    met = named.join(following, F.col("doc_id") == F.col("before_id"), "left").drop("before_id").unionByName(nameless)
    edited = met.select(
        "doc_id", "bins", F.col("next.bins").alias("next_bins"), F.char_length("text").cast("long").alias("n_chars"),
        F.concat(
            F.expr("substring(text, 1, char_length(text) - int(char_length(text) div 4))"),
            F.coalesce(F.expr("substring(next.opening, 1, int(char_length(text) div 4))"), F.lit("")),
        ).alias("edited"),
    )
    return with_bins(edited, "edited", "edited_bins").select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        packed("bins").alias("fingerprint"), packed("edited_bins").alias("edited_fingerprint"),
        likeness("bins", "edited_bins").alias("near_edited"), likeness("bins", "next_bins").alias("near_next"),
    )


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all stored documents and of their edited texts."""
    return compare_with_edits(tables.read(spark, tables_dir, "documents"))
