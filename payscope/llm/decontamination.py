"""Benchmark passages inside training texts, found by winnowed fingerprints.

A passage is ``span`` consecutive words of a benchmark item. Of the hashes of
every ``GRAM`` words, the least in each window that fills a span is kept, so
every shared span has at least one kept hash on both sides. Kept hashes are
joined, and each match is extended word by word to the whole shared run. Items
shorter than a span are matched whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payscope.llm.shared import bit_filter, passes, written
from payscope.llm.words import PLAIN_WORDS, U64, blocks, grams, words

GRAM = 5
LISTED = "fingerprints array<long>, starts array<int>, sizes array<int>, contexts array<binary>"


def _least(values: np.ndarray, width: int, pick=np.minimum) -> np.ndarray:
    """Least (or ``pick``) of every ``width`` consecutive values."""
    size = len(values) - width + 1
    found = values[:size]
    for i in range(1, width):
        found = pick(found, values[i:i + size])
    return found


def winnowed(hashes: np.ndarray, bounds: np.ndarray, span: int) -> tuple[np.ndarray, np.ndarray]:
    """(hash, place of its first word) of each kept gram; all equal least ones are kept."""
    if len(hashes) < span:
        return np.zeros(0, U64), np.zeros(0, np.int64)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    every, width = grams(hashes, GRAM), span - GRAM + 1
    least = _least(every, width)
    inside = text[:len(least)] == text[span - 1:]
    least = np.pad(np.where(inside, least, U64(0)), width - 1)
    kept = np.flatnonzero(_least(least, width, np.maximum) == every)
    return every[kept], kept


def _contexts(hashes: np.ndarray, bounds: np.ndarray, kept: np.ndarray, span: int) -> np.ndarray:
    """The words around each kept gram that a span with it can reach; 0 beyond the text."""
    reach = span - GRAM
    text = np.searchsorted(bounds, kept, "right") - 1
    at = kept[:, None] + np.arange(-reach, GRAM + reach)
    inside = (at >= bounds[text][:, None]) & (at < bounds[text + 1][:, None])
    return np.where(inside, hashes[np.clip(at, 0, len(hashes) - 1)], U64(0))


def fingerprints(texts: pa.Array, span: int, short: list[int] | None, wanted: np.ndarray | None):
    """Per text: words and fingerprints (hash, start, size, context).

    ``size`` is 0 for a winnowed gram and the number of words for a whole short
    passage. With ``short`` None the texts are items: one with fewer words than
    a span is one passage. Otherwise every run of those lengths is taken.
    ``wanted`` is a bit filter over the hashes of interest.
    """
    for block in blocks(texts):
        w = words(block, PLAIN_WORDS)
        found = [(*winnowed(w.hashes, w.bounds, span), 0)]
        for size in range(1, span) if short is None else short:
            runs = grams(w.hashes, size) ^ U64(size)
            start = np.arange(len(runs))
            text = np.searchsorted(w.bounds, start, "right") - 1
            inside = start + size <= w.bounds[text + 1]
            if short is None:
                inside &= w.counts[text] == size
            found.append((runs[inside], start[inside], size))
        prints = np.concatenate([f[0] for f in found])
        start = np.concatenate([f[1] for f in found])
        sizes = np.concatenate([np.full(len(f[0]), f[2]) for f in found])
        if wanted is not None:
            near = passes(wanted, prints)
            prints, start, sizes = prints[near], start[near], sizes[near]
        order = np.argsort(start, kind="stable")
        prints, start, sizes = prints[order], start[order], sizes[order]
        contexts = _contexts(w.hashes, w.bounds, start, span) if len(start) else np.zeros((0, 1), U64)
        yield w.counts, np.searchsorted(start, w.bounds), (
            prints.view(np.int64), start - w.bounds[np.searchsorted(w.bounds, start, "right") - 1],
            sizes, [c.tobytes() for c in contexts])


def _fingerprinted(source: DataFrame, span: int, short: list[int] | None,
                   wanted: np.ndarray | None) -> DataFrame:
    """``source`` without its text: n_words and the text's fingerprints as parallel arrays."""
    schema = source.drop("text").schema.add("n_words", "long")
    for field in source.sparkSession.createDataFrame([], LISTED).schema:
        schema = schema.add(field)

    def made(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            row = 0
            for counts, bounds, columns in fingerprints(b.column("text"), span, short, wanted):
                rest = [c for c, name in zip(b.columns, b.schema.names, strict=True) if name != "text"]
                kinds = (pa.int64(), pa.int32(), pa.int32(), pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [*(c.slice(row, len(counts)) for c in rest), pa.array(counts, pa.int64()),
                     *(pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(c, kind))
                       for c, kind in zip(columns, kinds, strict=True))], names=schema.names)
                row += len(counts)

    return source.mapInArrow(made, schema)


def _exploded(df: DataFrame, *keep: str) -> DataFrame:
    zipped = F.arrays_zip("fingerprints", "starts", "sizes", "contexts")
    return df.select(*keep, F.explode(zipped).alias("f")).select(
        *keep, F.col("f.fingerprints").alias("fingerprint"), F.col("f.starts").alias("start"),
        F.col("f.sizes").alias("size"), F.col("f.contexts").alias("context"))


def _extended(matches: DataFrame, span: int) -> DataFrame:
    """Turn matched fingerprints into shared runs (row, item_id, start, end) of at least a span."""
    reach = span - GRAM

    def extended(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if not b.num_rows:
                continue
            own, other = (np.frombuffer(b"".join(b.column(c).to_pylist()), U64).reshape(b.num_rows, -1)
                          for c in ("context", "item_context"))
            same = (own == other) & (own != 0)
            start, size = b.column("start").to_numpy(), b.column("size").to_numpy()
            left = np.cumprod(same[:, :reach][:, ::-1], axis=1).sum(axis=1)
            right = np.cumprod(same[:, reach + GRAM:], axis=1).sum(axis=1)
            middle = same[:, reach:reach + GRAM].all(axis=1)
            whole = size > 0
            first = np.where(whole, start, start - left)
            end = np.where(whole, start + size, start + GRAM + right)
            hit = whole | middle & (end - first >= span)
            yield pa.RecordBatch.from_arrays(
                [b.column("row").filter(pa.array(hit)), b.column("item_id").filter(pa.array(hit)),
                 pa.array(first[hit], pa.int32()), pa.array(end[hit], pa.int32())],
                names=["row", "item_id", "start", "end"])

    return matches.mapInArrow(extended, "row long, item_id string, start int, end int")


def shared_runs(docs: DataFrame, items: DataFrame, span: int = 13, id_col: str = "doc_id",
                text_col: str = "text", item_id_col: str = "item_id",
                item_text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """Each document's words that occur in benchmark items.

    Returns two tables: documents (row, doc_id, n_words) and runs (row, item_id,
    start, end), where row tells repeated ids apart and start and end count
    words, end exclusive. Case is ignored and punctuation separates words.
    """
    source = items.select(F.coalesce(F.col(item_id_col).cast("string"), F.lit("")).alias("item_id"),
                          F.col(item_text_col).alias("text"))
    passages = written(_fingerprinted(source, span, None, None), "passages")
    prints = _exploded(passages, "item_id")
    short = [r.n_words for r in passages.where(F.col("n_words").between(1, span - 1))
             .select("n_words").distinct().collect()]  # fewer than span values
    source = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    found = written(_fingerprinted(source, span, sorted(short), bit_filter(prints, F.col("fingerprint")))
                    .withColumn("row", F.monotonically_increasing_id()), "fingerprints")
    matches = _exploded(found, "row").join(
        prints.select("item_id", "fingerprint", "size", F.col("context").alias("item_context")),
        ["fingerprint", "size"])
    return found.select("row", "doc_id", "n_words"), written(_extended(matches, span).distinct(), "runs")


def contamination(docs: DataFrame, items: DataFrame, share: float = 0.05, **columns) -> DataFrame:
    """Judge every document by its words that benchmark items hold too.

    Returns doc_id, n_words, n_hit (words inside shared runs), n_items and
    item_ids (the items, sorted as text), and ``contaminated``: at least
    ``share`` of the words are hit. Null and empty texts have no words and are
    clean; repeated rows are judged each for itself; without items all are
    clean. Other arguments are those of :func:`shared_runs`.
    """
    documents, runs = shared_runs(docs, items, **columns)
    hit = (runs.select("row", F.explode(F.sequence("start", F.col("end") - 1)).alias("word"))
           .distinct().groupBy("row").agg(F.count("*").alias("n_hit")))
    which = (runs.select("row", "item_id").distinct().groupBy("row")
             .agg(F.array_sort(F.collect_list("item_id")).alias("item_ids")))
    return (documents.join(hit.join(which, "row"), "row", "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                    F.coalesce(F.size("item_ids"), F.lit(0)).cast("long").alias("n_items"),
                    F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"))
            .withColumn("contaminated", (F.col("n_hit") > 0)
                        & (F.col("n_hit") * round(1 / share) >= F.col("n_words"))))
