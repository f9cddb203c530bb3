"""From raw documents to token ids: the corpus pipeline, stage by stage.

Each stage takes ``(spark, docs, sf_dir)``, works on every row the one before it kept and
returns the columns of ``documents``; the last one returns token ids. Between stages the
rows are written as Parquet and read again, so no stage repeats another's work when an
executor is lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twindex import session
from twindex.llm import bpe, mixing, quality, simhash, tables, toxicity

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the toxicity model finds harmless."""
    model = toxicity.fit(docs, tables.read(spark, sf_dir, "labels"))
    return toxicity.score_toxicity(docs.select(*COLUMNS), model).where(~F.col("toxic")).select(*COLUMNS)


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the quality model finds good."""
    model = quality.fit(docs, tables.read(spark, sf_dir, "labels"))
    return quality.score_quality(docs.select(*COLUMNS), model).where(F.col("predicted") == 1).select(*COLUMNS)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near-duplicates: one with the smallest id, or any if
    none has an id.

    Rows are told apart by a stored number, as ids may be missing or repeat.
    """
    folder = session.work_dir(spark, "near-copies")
    rows = tables.settle(docs.select(*COLUMNS, F.monotonically_increasing_id().alias("row")), folder, "rows")
    groups = simhash.near_texts(rows.select(F.col("row").alias("doc_id"), "text"))
    groups = groups.select(F.col("doc_id").alias("row"), "component_id")
    order = F.struct(F.col("doc_id").isNull().alias("without_id"), "doc_id", "row")
    first = rows.select("row", "doc_id").join(groups, "row").groupBy("component_id").agg(F.min(order).alias("first"))
    return rows.join(first.select("first.row"), "row", "left_semi").select(*COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the mix draws."""
    return mixing.mix(docs.select(*COLUMNS), keep=mixing.KEPT_SHARE).where("chosen").select(*COLUMNS)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, their number, and a digest of the text they decode to."""
    return bpe.encode_texts(docs).select(
        "doc_id", "ids", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("quality classifier", drop_poor),
    ("SimHash near-dedup", drop_near_copies),
    ("mixing sources to target weights", mix_sources),
    ("BPE encoding and decoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    folder = session.work_dir(spark, "corpus-pipeline")
    docs = tables.read(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = tables.settle(stage(spark, docs, sf_dir), folder, f"stage-{number}")
    return docs
