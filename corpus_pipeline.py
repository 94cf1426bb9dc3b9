"""Prepare a document collection for training: filter, remove repeats, decontaminate, encode.

Each stage takes (spark, docs, tables_dir), works on all that the stage before
it kept, and returns a DataFrame with the columns of ``documents``; the last
adds the piece ids. Stages are stored as Parquet in the shared folder, so a
later one never repeats the work of an earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payscope.functions.skew import broadcast_limit, estimated_bytes
from payscope.llm import decontamination, line_dedup, ngram_join, pieces, toxicity
from payscope.llm.jobs import fold
from payscope.llm.shared import written


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with a toxicity probability of 0.3 or more go."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    model = toxicity.train(docs, labels, where=fold("id", 4) != 2)
    # Other columns wait in one, so that none clashes with what the model adds; each text is passed on only once.
    others = F.struct(*(c for c in docs.columns if c != "text")).alias("doc")
    scored = model.score(docs.select(others, "text"), keep_text=True).where("score < 0.3")
    return scored.select(*(c if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of lines that repeat across documents, only the first stays."""
    return line_dedup.without_repeats(docs)


def keyed(docs: DataFrame) -> DataFrame:
    """Each row as ``doc`` with a key of its own, since ids may be repeated or null."""
    return written(docs.select(F.monotonically_increasing_id().alias("key"), F.struct("*").alias("doc")), "keyed")


def without(rows: DataFrame, gone: DataFrame) -> DataFrame:
    """The documents of :func:`keyed` rows whose key is not in ``gone``.

    Keys are stored first, so their size is known. As long as they can be
    broadcast, the texts are not shuffled; up to four times the usual limit is
    allowed, since the texts are many times larger.
    """
    gone = written(gone, "gone")
    if estimated_bytes(gone) <= 4 * broadcast_limit(gone):
        gone = F.broadcast(gone)
    return rows.join(gone, "key", "left_anti").select("doc.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of each group of near-copies, repeated rows included, one row with the least id stays.

    Copies of which the removal of repeated lines left no text go too.
    """
    rows = keyed(docs.where(F.col("text").isNull() | F.col("text").rlike(r"[^\x20\x09-\x0D]")))
    groups = ngram_join.near_copies(rows, "key", "doc.text").select(F.col("doc_id").alias("key"), "component_id")
    first = F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "key"))
    kept = (groups.join(rows.select("key", F.col("doc.doc_id").alias("id")), "key")
            .groupBy("component_id").agg(first.alias("first")).select("first.key"))
    return without(rows, rows.select("key").join(kept, "key", "left_anti"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents of which benchmark passages make up a twentieth or more go."""
    items = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    rows = keyed(docs)
    gone = (decontamination.contamination(rows, items, id_col="key", text_col="doc.text")
            .where("contaminated").select(F.col("doc_id").alias("key")))
    return without(rows, gone)


def encode_pieces(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Add each text's SentencePiece ids."""
    return pieces.encode(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("ngram_jaccard_join", drop_near_copies),
    ("benchmark_decontamination", drop_contaminated),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``tables_dir``."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, tables_dir), name)
    return STAGES[-1][1](spark, docs, tables_dir)
