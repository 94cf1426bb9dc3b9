"""Hard negatives: for each anchor and positive, rows of other labels that score nearly as high.

Scores are inner products of whole-number vectors. They are computed in a
residue number system: both matrices are taken modulo a few small primes and
multiplied in float32, where every partial sum stays below 2**24 and is exact;
the signed score follows from its remainders (Chinese remaindering). Fast matrix
code thus gives scores without rounding, and ties and limits hold exactly.

Anchors are broadcast in blocks of a fixed size. For each block one pass over
the rows finds the positives and a second one the negatives in each positive's
window of scores. Tasks keep only the best rows of each list.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payscope.llm.shared import batch, written
from payscope.session import run_dir

#: Anchors in a block, and scores that a task holds at once.
BLOCK, SCORES = 4096, 1 << 22
#: Float32 holds all whole numbers up to here.
EXACT = 1 << 24
NONE = np.iinfo(np.int64).min
FOUND = "anchor long, number int, id long, score long"
RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def moduli(dimensions: int, greatest: int) -> list[int]:
    """Primes whose remainders tell all scores from ``-greatest`` to ``greatest`` apart."""
    # Remainders lie around zero, so a sum of products is at most dimensions * (p // 2) ** 2.
    p, found = min(4096, 2 * math.isqrt((EXACT - 1) // max(1, dimensions)) + 1), []
    while math.prod(found) <= 2 * greatest:
        while p > 2 and any(p % q == 0 for q in range(2, math.isqrt(p) + 1)):
            p -= 1
        if p <= 2:
            raise ValueError(f"vectors of {dimensions} components are too long for exact scores")
        found.append(p)
        p -= 1
    return found


def remainder(x: np.ndarray, p: int) -> np.ndarray:
    """The remainder nearest to zero, as float32."""
    return (x - p * np.rint(x * x.dtype.type(1 / p))).astype(np.float32)


class Residues:
    """A matrix of whole numbers by its remainders."""

    def __init__(self, matrix: np.ndarray, primes: list[int]):
        self.primes = primes
        self.parts = [((matrix + p // 2) % p - p // 2).astype(np.float32) for p in primes]

    def scores(self, other: Residues) -> np.ndarray:
        """Exact inner products of all rows of both."""
        digits: list[np.ndarray] = []
        for p, a, b in zip(self.primes, self.parts, other.parts, strict=True):
            digit = remainder(a @ b.T, p)
            for q, lower in zip(self.primes, digits, strict=False):
                digit = remainder(remainder(digit - lower, p) * np.float32(pow(q, -1, p)), p)
            digits.append(digit)
        total = digits[-1].astype(np.int64)
        for q, digit in zip(self.primes[-2::-1], digits[-2::-1], strict=True):
            total *= q
            total += digit.astype(np.int64)
        return total


class Best:
    """The ``size`` best (score, id) of each of many lists; higher scores first, then smaller ids."""

    def __init__(self, lists: int, size: int):
        self.size, self.least = size, np.full(lists, NONE + 1)
        self.lists, self.ids, self.scores = (np.zeros(0, np.int64) for _ in range(3))

    def add(self, lists: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        lists, ids, scores = (np.concatenate(x) for x in
                              ((self.lists, lists), (self.ids, ids), (self.scores, scores)))
        order = np.lexsort((ids, -scores, lists))
        lists = lists[order]
        place = np.arange(len(lists)) - np.searchsorted(lists, lists)
        order = order[place < self.size]
        full = lists[place == self.size - 1]
        self.lists, self.ids, self.scores = lists[place < self.size], ids[order], scores[order]
        self.least[full] = self.scores[np.searchsorted(self.lists, full, "right") - 1]


@dataclass
class Anchors:
    """One block; ``low`` and ``high`` bound each list's scores, with a column for each list of an anchor."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    low: np.ndarray
    high: np.ndarray
    same_label: bool


def matrix(lists: pa.Array, dimensions: int) -> np.ndarray:
    """Vectors as rows; a shorter one is filled up with zeros."""
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(lists), dimensions), np.int64)
    row = np.repeat(np.arange(len(lists)), sizes)
    out[row, np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = lists.flatten().to_numpy(zero_copy_only=False)
    return out


def best_rows(rows: DataFrame, anchors: Anchors, size: int, primes: list[int]) -> DataFrame:
    """The ``size`` best rows (id, score) of each anchor's list ``number``."""
    shared = rows.sparkSession.sparkContext.broadcast(anchors)
    schema = pa.schema([("anchor", pa.int64()), ("number", pa.int32()), ("id", pa.int64()), ("score", pa.int64())])

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a = shared.value
        own, seen = Residues(a.vectors, primes), 0
        best = [Best(len(a.ids), size) for _ in range(a.low.shape[1])]
        for b in batches:
            ids, labels = (b.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            vectors, first = matrix(b.column(2), a.vectors.shape[1]), 0
            while first < len(ids):
                # Start small: later rows need only beat those found by then.
                last = first + min(max(64, seen), max(1, SCORES // len(a.ids)))
                scores = own.scores(Residues(vectors[first:last], primes))
                other = (a.labels[:, None] != labels[first:last]) if a.same_label else (a.labels[:, None] == labels[first:last])
                scores[other | (a.ids[:, None] == ids[first:last])] = NONE
                for n, found in enumerate(best):
                    hits = (scores >= np.maximum(found.least, a.low[:, n])[:, None]) & (scores <= a.high[:, n, None])
                    anchor, row = np.nonzero(hits)
                    if len(row):
                        found.add(anchor, ids[first + row], scores[anchor, row])
                seen, first = seen + len(scores[0]), last
        for n, found in enumerate(best):
            yield batch(schema, [found.lists, np.full(len(found.ids), n), found.ids, found.scores])

    order = Window.partitionBy("anchor", "number").orderBy(F.desc("score"), "id")
    return (rows.select("id", "label", "vector").mapInArrow(kept, FOUND)
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size))


def anchor_blocks(anchors: DataFrame, dimensions: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, labels and vectors of ``BLOCK`` anchors at a time; the driver never holds more."""
    held = []
    for row in anchors.select("id", "label", "vector").toLocalIterator():
        held.append(row)
        if len(held) == BLOCK:
            yield _arrays(held, dimensions)
            held = []
    if held:
        yield _arrays(held, dimensions)


def _arrays(rows: list, dimensions: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return (np.array([r.id for r in rows]), np.array([r.label for r in rows]),
            matrix(pa.array([r.vector for r in rows], pa.list_(pa.int64())), dimensions))


def hard_negatives(rows: DataFrame, anchors: Column, id_col: str = "vec_id", vector_col: str = "embedding",
                   label_col: str = "label", positives: int = 5, negatives: int = 10,
                   percent: tuple[int, int] = (30, 90), scale: int = 256) -> DataFrame:
    """Per anchor and positive: up to ``negatives`` rows of other labels, best first.

    ``anchors`` says which rows are anchors. A component x counts as
    floor(scale * x). An anchor's positives are the best rows of its label; a
    negative scores at least and at most the given ``percent`` of the positive.
    Higher scores come first, ties by smaller id.

    Rows with a null id, label or vector or a component that is null or not
    finite take no part. Shorter vectors count as filled up with zeros. Rows
    that share an id count each for itself, but never for an anchor of that id;
    a repeated anchor gives its rows again. Other columns are ignored.
    """
    whole = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale))
    usable = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    numbers = written(rows.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & F.coalesce(usable, F.lit(False)))
                      .select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
                              whole.alias("vector"), F.coalesce(anchors, F.lit(False)).alias("is_anchor")), "vectors")
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    size = numbers.agg(F.max(F.size("vector")).alias("dimensions"), F.max(square).alias("square")).first()
    spark = rows.sparkSession
    if not size.dimensions:
        return spark.createDataFrame([], RESULT)
    # No score exceeds the greatest square of a length; a percentage of it must fit 64 bits.
    greatest = int(size.square * 1.001) + 1
    if greatest * max(100, *percent) >= 1 << 63:
        raise ValueError("components are too large for scores of 64 bits")
    primes = moduli(size.dimensions, greatest)
    target, done = f"{run_dir(spark, 'llm')}/negatives.parquet", False
    for ids, labels, vectors in anchor_blocks(numbers.where("is_anchor"), size.dimensions):
        limits = np.full((len(ids), 1), NONE + 1), np.full((len(ids), 1), -(NONE + 1))
        found = best_rows(numbers, Anchors(ids, labels, vectors, *limits, same_label=True), positives, primes).toPandas()
        # Lists without a positive keep limits that no score meets.
        low, high = np.zeros((len(ids), positives), np.int64), np.full((len(ids), positives), -1)
        place = found["anchor"].to_numpy(), found["rank"].to_numpy() - 1
        score = found["score"].to_numpy(np.int64)
        low[place], high[place] = -(-percent[0] * score // 100), percent[1] * score // 100
        chosen = spark.createDataFrame(
            [(int(a), int(r) - 1, int(ids[a]), int(i), int(s)) for a, r, i, s in zip(*place[:1], found["rank"], found["id"], score, strict=True)],
            "anchor long, number int, anchor_id long, positive_id long, positive_score long")
        best = best_rows(numbers, Anchors(ids, labels, vectors, low, high, same_label=False), negatives, primes)
        (best.join(chosen, ["anchor", "number"])
         .select("anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("id").alias("negative_id"),
                 "positive_score", F.col("score").alias("negative_score")).write.mode("append").parquet(target))
        done = True
    return spark.read.schema(RESULT).parquet(target) if done else spark.createDataFrame([], RESULT)
