"""The training-text jobs: each takes (spark, tables_dir) and judges every whole document."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payscope.llm import (bpe, decontamination, host_quality, language_model, line_dedup, ngram_join, pieces,
                          secrets, toxicity)


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def fold(id_col: str, folds: int) -> Column:
    """A document's part of a split by id that other tools can repeat."""
    return F.pmod(F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit("")).cast("binary")), F.lit(folds))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability that each document is toxic, with a quarter of the ids held out of training."""
    docs = _table(spark, tables_dir, "documents")
    model = toxicity.train(docs, _table(spark, tables_dir, "labels"), where=fold("id", 4) != 2)
    return (model.score(docs.select("doc_id", "text"))
            .select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "score",
                    (F.col("score") >= 0.3).cast("int").alias("predicted")))


def near_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their five-word shingles."""
    return ngram_join.near_copies(_table(spark, tables_dir, "documents"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """log10 probability of each document under a model that a seventh of the ids never taught."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = fold("doc_id", 7) == 2
    scores = language_model.train(docs.where(~held_out)).score(docs)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line that repeats an earlier line, exactly or nearly, and the line that stays for it."""
    return line_dedup.repeated_lines(_table(spark, tables_dir, "documents")).drop("document")


def host_quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures of each document and whether it stays, given its source's record."""
    return host_quality.host_quality(_table(spark, tables_dir, "documents")).select(
        "doc_id", *host_quality.MEASURES, "base_failed", "kept", F.col("host").alias("source"), "host_failure_rate")


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document also stands in benchmark items, and in which."""
    found = decontamination.contamination(_table(spark, tables_dir, "documents"),
                                          _table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", "n_items",
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places of passwords, keys and random strings in each document."""
    return secrets.find_secrets(_table(spark, tables_dir, "documents"))


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's SentencePiece ids, and whether decoding them gives back the text."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", F.col("text").alias("original"), "text")
    decoded = pieces.decode(pieces.encode(docs))
    return decoded.select("doc_id", F.size("piece_ids").alias("n_pieces"), "piece_ids",
                          (F.coalesce("original", F.lit("")) == F.col("text")).alias("round_trip"))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and digest of each document's byte-pair tokens, and the digest of the text they decode to."""
    decoded = bpe.decode(bpe.encode(_table(spark, tables_dir, "documents").select("doc_id", "text")))
    return decoded.select("doc_id", F.floor(F.octet_length("token_ids") / 4).alias("n_tokens"),
                          F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))
