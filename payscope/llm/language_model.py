"""An interpolated modified Kneser-Ney language model over words.

Spark counts words and word pairs, each distinct one once per flush of a map
task. The counts are stored as arrays sorted by hash or key, in files below the
shared folder, and every worker memory-maps them to score texts: no task or
driver ever holds the model. The files grow with the distinct pairs of the
training texts.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payscope.llm.shared import dealt, written
from payscope.llm.words import FOLDED_WORDS, U64, blocks, mix, words
from payscope.session import run_dir

#: The hash of a text's end, which counts as a word.
END = U64(0xE0D)
FLUSH_TOKENS = 1_500_000
TASK_PAIRS = 1_000_000
#: Word ids whose totals one task adds up.
RANGE = 1 << 16
STATISTICS = ["total", "once", "twice", "more", "followed"]


def tokens(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per block: the hashes of all words with an END after each text, and the texts' bounds."""
    for block in blocks(texts):
        w = words(block, FOLDED_WORDS)
        yield np.insert(w.hashes, w.bounds[1:], END), w.bounds + np.arange(len(w.bounds))


def planes(values: bytes, size: int) -> bytes:
    """Sorted numbers byte by byte: all first bytes, all second bytes..., which compresses well."""
    return np.frombuffer(values, np.uint8).reshape(-1, size).T.tobytes()


def unplaned(pieces, dtype) -> np.ndarray:
    size = np.dtype(dtype).itemsize
    return np.concatenate([np.zeros(0, dtype)] + [
        np.ascontiguousarray(np.frombuffer(p, np.uint8).reshape(size, -1).T).view(dtype).ravel() for p in pieces])


def added(keys: np.ndarray, *values: np.ndarray) -> tuple:
    """Distinct keys, sorted, each with the sums of its values."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    start = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, np.int64)
    return keys[start], *(np.add.reduceat(v[order].astype(np.int64), start) if len(keys) else v for v in values)


def local_folder(url: str) -> str:
    """The folder that every machine sees under this path."""
    path = url.removeprefix("file://")
    if "://" in path or path.startswith("hdfs:"):
        raise ValueError(f"{url}: the model's files are memory-mapped, so the folder named by "
                         "spark.checkpoint.dir must be mounted on every machine")
    return "/" + path.removeprefix("file:").lstrip("/")


def stored(folder: str, *arrays: np.ndarray) -> str:
    """Write arrays under a new name; a repeated task leaves a file that nothing refers to."""
    os.makedirs(folder, exist_ok=True)
    name = uuid.uuid4().hex
    for i, a in enumerate(arrays):
        a.tofile(f"{folder}/{name}.{i}")
    return name


@lru_cache(maxsize=100_000)
def mapped(path: str, dtype: str) -> np.ndarray:
    return np.memmap(path, dtype, "r") if os.path.getsize(path) else np.zeros(0, dtype)


def found(folder: str, names: list[str], part: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(place within its part or -1, count) of each key; keys are distinct and sorted within parts."""
    place, count = np.full(len(keys), -1, np.int64), np.zeros(len(keys), np.int64)
    order = np.argsort(part, kind="stable")
    bounds = np.searchsorted(part[order], np.arange(len(names) + 1))
    for name, a, b in zip(names, bounds[:-1], bounds[1:], strict=True):
        if a == b or not name:
            continue
        own = order[a:b]
        table = mapped(f"{folder}/{name}.0", "u8")
        at = np.searchsorted(table, keys[own])
        hit = at < len(table)
        hit[hit] = table[at[hit]] == keys[own[hit]]
        place[own[hit]] = at[hit]
        count[own[hit]] = mapped(f"{folder}/{name}.1", "i8")[at[hit]]
    return place, count


def discounts(n: list[int]) -> np.ndarray:
    """What modified Kneser-Ney takes off counts of 0, 1, 2 and more, from how many counts are 1 to 4."""
    if not all(n):
        return np.array([0, 0.5, 0.75, 0.9])
    y = n[0] / (n[0] + 2 * n[1])
    return np.clip([0, *(k - (k + 1) * y * n[k] / n[k - 1] for k in (1, 2, 3))], [0, 0.01, 0.01, 0.01], [0, 1, 2, 3])


@dataclass
class LanguageModel:
    """Names of the model's files and its few overall figures."""

    folder: str
    word_files: list[str]
    first_ids: np.ndarray
    pair_files: list[str]
    range_files: list[str]
    tokens: int
    vocabulary: int
    pairs: int
    pair_discounts: np.ndarray
    word_discounts: np.ndarray
    word_kinds: list[int]

    def word_ids(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(id or -1, count) of sorted distinct word hashes."""
        part = part_of(hashes, len(self.word_files))
        place, count = found(self.folder, self.word_files, part, hashes)
        return np.where(place >= 0, place + self.first_ids[part], -1), count

    def statistics(self, ids: np.ndarray) -> np.ndarray:
        """The columns STATISTICS of word ids; 0 for unknown ones."""
        values = np.zeros((len(ids), len(STATISTICS)), np.int64)
        order = np.argsort(ids, kind="stable")
        bounds = np.searchsorted(ids[order], np.arange(len(self.range_files) + 1) * RANGE)
        for name, a, b in zip(self.range_files, bounds[:-1], bounds[1:], strict=True):
            if name and a < b:
                own = order[a:b]
                values[own] = mapped(f"{self.folder}/{name}.0", "i8").reshape(-1, len(STATISTICS))[ids[own] % RANGE]
        return values

    def log_probabilities(self, hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """log10 probability and training count of every token of a block."""
        distinct, which = np.unique(hashes, return_inverse=True)
        ids, count = self.word_ids(distinct)
        ids, stats = np.append(ids, self.vocabulary), self.statistics(np.append(ids, self.vocabulary))
        total, once, twice, more, followed = stats.T
        d, e = self.pair_discounts, self.word_discounts
        # A word's own probability counts the different words before it.
        spread = (e[1:] * self.word_kinds).sum() / max(self.pairs, 1) if self.pairs else 1.0
        alone = np.maximum(followed - e[np.minimum(followed, 3)], 0) / max(self.pairs, 1) \
            + spread / (self.vocabulary + 1)
        left = np.where(total > 0, (d[1] * once + d[2] * twice + d[3] * more) / np.maximum(total, 1), 1.0)
        before = np.empty_like(which)
        before[1:] = which[:-1]
        before[bounds[:-1]] = len(distinct)
        known = (ids[before] >= 0) & (ids[which] >= 0)
        keys = (ids[before[known]].astype(U64) << U64(32)) | ids[which[known]].astype(U64)
        pair, back = np.unique(keys, return_inverse=True)
        seen = np.zeros(len(which), np.int64)
        seen[known] = found(self.folder, self.pair_files, part_of(mix(pair), len(self.pair_files)), pair)[1][back]
        pairs = (seen - d[np.minimum(seen, 3)]) / np.maximum(total[before], 1)
        return np.log10(pairs + left[before] * alone[which]), count[which]

    def score(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
        """log10 probability of every whole text, with its token counts.

        Returns doc_id, n_tokens, n_known (tokens seen in training),
        train_tokens, base_score (word frequencies with one added to each) and
        score. A null or empty text is its end alone; without training texts all
        words are equally unlikely.
        """
        model = self
        source = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
        schema = source.drop("text").schema
        for name, kind in (("n_tokens", "long"), ("n_known", "long"), ("train_tokens", "long"),
                           ("base_score", "double"), ("score", "double")):
            schema = schema.add(name, kind)

        def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for b in batches:
                row = 0
                for hashes, bounds in tokens(b.column("text")):
                    logs, count = model.log_probabilities(hashes, bounds)
                    base = np.log10((count + 1) / (model.tokens + model.vocabulary + 1))
                    n = len(bounds) - 1
                    yield pa.RecordBatch.from_arrays([
                        b.column("doc_id").slice(row, n), pa.array(np.diff(bounds), pa.int64()),
                        pa.array(np.add.reduceat(count > 0, bounds[:-1], dtype=np.int64)),
                        pa.array(np.full(n, model.tokens)), pa.array(np.add.reduceat(base, bounds[:-1])),
                        pa.array(np.add.reduceat(logs, bounds[:-1]))], names=schema.names)
                    row += n

        return source.mapInArrow(scored, schema)


def part_of(hashes: np.ndarray, parts: int) -> np.ndarray:
    """Which of ``parts`` equal ranges a hash is in."""
    return ((hashes >> U64(32)) * U64(parts) >> U64(32)).astype(np.int64)


def counted(texts: DataFrame, parts: int, keyed) -> DataFrame:
    """(part, keys, counts): ``keyed(hashes, bounds)`` gives the keys to count and their parts' hashes."""
    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0

        def flush() -> pa.RecordBatch:
            keys, counts = added(np.concatenate([w[0] for w in waiting]), np.concatenate([w[1] for w in waiting]))
            rows = [(p, planes(k, 8), planes(c, 8)) for p, k, c in
                    dealt(part_of(keyed.spread(keys), parts), keys, counts)]
            waiting.clear()
            return pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)],
                                              names=["part", "keys", "counts"])

        for b in batches:
            for hashes, bounds in tokens(b.column(0)):
                waiting.append(np.unique(keyed(hashes, bounds), return_counts=True))
                size += len(waiting[-1][0])
                if size >= FLUSH_TOKENS:
                    yield flush()
                    size = 0
        if waiting:
            yield flush()

    return texts.mapInArrow(packed, "part long, keys binary, counts binary")


class WordKeys:
    """Counts words by their hashes."""

    def __call__(self, hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        return hashes

    def spread(self, keys: np.ndarray) -> np.ndarray:
        return keys


@dataclass
class PairKeys:
    """Counts pairs of word ids; the start of a text is the id after the last word's."""

    model: LanguageModel

    def __call__(self, hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        distinct, which = np.unique(hashes, return_inverse=True)
        ids = self.model.word_ids(distinct)[0].astype(U64)[which]
        before = np.empty_like(ids)
        before[1:] = ids[:-1]
        before[bounds[:-1]] = self.model.vocabulary
        return before << U64(32) | ids

    def spread(self, keys: np.ndarray) -> np.ndarray:
        return mix(keys)


def train(docs: DataFrame, text_col: str = "text") -> LanguageModel:
    """Count all texts and store the model below the shared folder."""
    texts = docs.select(text_col)
    folder = local_folder(run_dir(docs.sparkSession, "language_model"))
    size = texts.agg(F.sum(F.length(text_col))).first()[0] or 0
    parts = size // (6 * TASK_PAIRS) + 1

    def store_words(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        keys, counts = added(unplaned(rows["keys"], "u8"), unplaned(rows["counts"], "i8"))
        return pd.DataFrame({"part": [key[0]], "file": [stored(folder, keys, counts)],
                             "n": [len(keys)], "tokens": [counts.sum()]})

    listed = written(counted(texts, parts, WordKeys()).groupBy("part").applyInPandas(
        store_words, "part long, file string, n long, tokens long"), "word_files").toPandas()
    sizes, names = np.zeros(parts, np.int64), [""] * parts
    for row in listed.itertuples():
        sizes[row.part], names[row.part] = row.n, row.file
    model = LanguageModel(folder, names, np.cumsum(sizes) - sizes, [""] * parts, [], int(listed["tokens"].sum()),
                          int(sizes.sum()), 0, discounts([0]), discounts([0]), [0, 0, 0])
    if model.vocabulary >= 1 << 32:
        raise ValueError(f"{model.vocabulary} different words: a pair's key has 32 bits for each")

    def store_pairs(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        keys, counts = added(unplaned(rows["keys"], "u8"), unplaned(rows["counts"], "i8"))
        name = stored(folder, keys, counts)
        kinds = [int((counts == k).sum()) for k in (1, 2, 3, 4)]
        before = added((keys >> U64(32)).astype(np.int64), counts, counts == 1, counts == 2, counts > 2)
        after, n = np.unique((keys & U64(0xFFFFFFFF)).astype(np.int64), return_counts=True)
        # The first four statistics are about words before another, the last about words after one.
        shares = [(r, first, planes(own, 4), planes(values, 8 * width))
                  for first, width, ids, columns in ((0, 4, before[0], before[1:]), (4, 1, after, (n,)))
                  for r, own, values in dealt(ids // RANGE, (ids % RANGE).astype(np.uint32), np.stack(columns, axis=1))]
        return pd.DataFrame(shares, columns=["range", "first", "ids", "values"]).assign(
            part=key[0], file=name, n=len(keys), kinds=[kinds] * len(shares))

    pairs = written(counted(texts, parts, PairKeys(model)).groupBy("part").applyInPandas(
        store_pairs, "part long, file string, n long, kinds array<long>, range long, first int, ids binary, values binary"),
        "pair_files")

    def store_range(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        total = np.zeros((RANGE, len(STATISTICS)), np.int64)
        for first, ids, values in zip(rows["first"], rows["ids"], rows["values"], strict=True):
            own = unplaned([ids], "u4")
            width = len(values) // (8 * len(own))
            # A share names each id once.
            total[own, first:first + width] += unplaned([values], f"V{8 * width}").view("i8").reshape(-1, width)
        followed = total[:, 4]
        return pd.DataFrame({"range": [key[0]], "file": [stored(folder, total)],
                             "kinds": [[int((followed == k).sum()) for k in (1, 2, 3, 4)] + [int((followed > 2).sum())]]})

    ranges = written(pairs.select("range", "first", "ids", "values").groupBy("range").applyInPandas(
        store_range, "range long, file string, kinds array<long>"), "range_files").toPandas()
    files = pairs.select("part", "file", "n", "kinds").distinct().toPandas()
    for row in files.itertuples():
        model.pair_files[row.part] = row.file
    model.range_files = [""] * (model.vocabulary // RANGE + 1)
    for row in ranges.itertuples():
        model.range_files[row.range] = row.file
    if len(files):
        kinds = np.sum(ranges["kinds"].to_list(), axis=0)
        model.pairs = int(files["n"].sum())
        model.pair_discounts = discounts(np.sum(files["kinds"].to_list(), axis=0).tolist())
        model.word_discounts = discounts(kinds[:4].tolist())
        model.word_kinds = [int(kinds[0]), int(kinds[1]), int(kinds[4])]
    return model
