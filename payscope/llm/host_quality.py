"""Document quality rules whose verdict also depends on the document's host.

Each text is measured once, whole. A document fails on its own when it is too
short or repeats itself. Rule failures are then counted per host; each host's
failure rate is shrunk towards all hosts' mean with an empirical beta prior, so
a host with few documents is not condemned by chance; and documents of hosts
that mostly fail are rejected too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payscope.llm.shared import batch, written
from payscope.llm.words import EXACT_WORDS, blocks, grams, mix, words

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 5

#: What counts as a failure of a document, by rule; hosts are judged on each.
RULES = {
    "too_short": "n_words < 10",
    "repetitive": "100 * n_repeat_words > 20 * n_words",
    "symbols": "10 * n_symbols > word_chars",
    "repeated_lines": "n_dup_lines >= 10 and 20 * n_dup_lines > n_words",
}
#: A document that fails one of these is rejected whatever its host.
OWN_RULES = ["too_short", "repetitive"]

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _sums(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return total[bounds[1:]] - total[bounds[:-1]]


def repeated_words(hashes: np.ndarray, bounds: np.ndarray, window: int) -> np.ndarray:
    """Per text: words inside a run of ``window`` words that the text holds more than once."""
    covered = np.zeros(len(hashes) + 1, np.int64)
    if len(hashes) >= window:
        text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        start = np.arange(len(hashes) - window + 1)
        start = start[text[start] == text[start + window - 1]]
        runs = grams(hashes, window)[start] ^ mix(text[start].astype(np.uint64))
        _, which, count = np.unique(runs, return_inverse=True, return_counts=True)
        start = start[count[which] > 1]
        np.add.at(covered, start, 1)
        np.add.at(covered, start + window, -1)
    return _sums(np.cumsum(covered)[:-1] > 0, bounds)


def repeated_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def measures(texts: pa.Array) -> list[np.ndarray]:
    """The columns ``MEASURES`` for a column of texts."""
    found = [[np.zeros(0, np.int64)] for _ in MEASURES]
    for block in blocks(texts):
        w = words(block, EXACT_WORDS)
        begins = (block.data & 0xC0) != 0x80
        for column, values in zip(found, (
            w.counts,
            _sums(begins & EXACT_WORDS.member[block.data], block.bounds),
            _sums(np.isin(block.data, np.frombuffer(SYMBOLS, np.uint8)), block.bounds),
            np.array([repeated_lines(block.text(i)) for i in range(len(block))], np.int64),
            repeated_words(w.hashes, w.bounds, REPEAT_WINDOW),
        ), strict=True):
            column.append(values)
    return [np.concatenate(c) for c in found]


def document_measures(docs: DataFrame, id_col: str, text_col: str, host_col: str) -> DataFrame:
    """doc_id, host and ``MEASURES`` of every text."""
    source = docs.select(F.col(id_col).alias("doc_id"), F.col(host_col).cast("string").alias("host"),
                         F.col(text_col).alias("text"))
    own = source.drop("text").schema

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield pa.RecordBatch.from_arrays(
                [b.column("doc_id"), b.column("host"), *(pa.array(c) for c in measures(b.column("text")))],
                names=["doc_id", "host", *MEASURES])

    schema = own
    for name in MEASURES:
        schema = schema.add(name, "long")
    return source.mapInArrow(measured, schema)


def host_verdicts(measured: DataFrame, limit: float) -> DataFrame:
    """One row per host: documents, shrunk failure rate of its worst rule, host_failed.

    The prior of a rule is the beta distribution with the mean and variance of
    the hosts' rates (weighted by documents, sampling noise removed).
    """
    hosts = written(measured.groupBy("host").agg(
        F.count(F.lit(1)).alias("n"),
        *(F.sum(F.expr(rule).cast("long")).alias(name) for name, rule in RULES.items())), "hosts")
    spread = hosts.agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("hosts"),
                       *(F.sum(name).alias(name) for name in RULES),
                       *(F.sum(F.col(name) * F.col(name) / F.col("n")).alias(f"{name}_sq")
                         for name in RULES)).first()
    rates = []
    for name in RULES:
        total = max(spread["n"] or 0, 1)
        mean = (spread[name] or 0) / total
        noise = mean * (1 - mean)
        between = (spread[f"{name}_sq"] or 0) / total - mean ** 2 - noise * spread["hosts"] / total
        strength = min(max(noise / between - 1, 1.0), 1e6) if between > 0 else 1e6
        rates.append((F.col(name) + F.lit(mean * strength)) / (F.col("n") + F.lit(strength)))
    return hosts.select("host", F.col("n").alias("host_docs"),
                        F.greatest(*rates).alias("host_failure_rate")) \
        .withColumn("host_failed", F.col("host_failure_rate") > limit)


def host_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 host_col: str = "source", host_limit: float = 0.5) -> DataFrame:
    """Judge every document by its own measures and its host's record.

    Returns doc_id, host, the measures, ``base_failed`` (fails a rule of
    ``OWN_RULES``), ``host_failure_rate`` and ``kept``. A null or empty text has
    no words and fails; documents without a host form one host; repeated rows
    are judged each for itself; an empty table gives no rows.
    """
    measured = written(document_measures(docs, id_col, text_col, host_col)
                       .withColumn("host", F.coalesce("host", F.lit(""))), "measures")
    own = " or ".join(f"({RULES[name]})" for name in OWN_RULES)
    return (measured.join(host_verdicts(measured, host_limit), "host")
            .withColumn("base_failed", F.expr(own))
            .withColumn("kept", ~F.col("base_failed") & ~F.col("host_failed"))
            .select("doc_id", "host", *MEASURES, "base_failed", "kept", "host_docs", "host_failure_rate"))
