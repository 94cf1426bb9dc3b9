"""Passages that repeat a group of words over and over, found in whole texts.

A run is a stretch of words with a smallest period q, so that words q apart are
equal, which goes on for at least four periods and six words and which no
neighbouring word extends.

The words are compressed again and again: first each block of equal symbols
becomes one symbol, then pairs of neighbours do, until one symbol is left. Equal
symbols of this run-length grammar stand for equal words, so how far two places
agree is found by comparing a few large symbols rather than all words. For each
period q only every q-th place is looked at; a run covers several of these, and
extending from one of them gives its exact ends.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import from_arrow_type

from payscope.llm.words import BASE, EXACT_WORDS, U64, blocks, grams, mix, words

LEAST_PERIODS, LEAST_WORDS = 4, 6
BLOCK_BYTES = 1 << 21
#: Of a long row of places that look alike, every so many are extended first; most others then lie in their runs.
STRIDE = 64
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


class Grammar:
    """All levels of a compressed sequence, one after the other; level 0 is the sequence itself.

    Its first and last symbols, and one between any two texts, must occur once,
    so no two places agree beyond a text.
    """

    def __init__(self, symbols: np.ndarray):
        level, size, salt = symbols, len(symbols), 0
        levels, first = [symbols], [np.full(size, -1, np.int32)]
        parent, same = [], [np.zeros(size, bool)]
        while len(level) > 1:
            changed = np.r_[True, level[1:] != level[:-1]]
            block = not changed.all()
            if block:
                starts = np.flatnonzero(changed)
                count = np.diff(np.r_[starts, len(level)])
                above = np.where(count > 1, mix(level[starts] + mix(count.astype(U64))), level[starts])
                same.append(count > 1)
            else:
                # A symbol that hashes to a left one joins a right one that follows it.
                salt += 1
                right = mix(level + U64(salt)) >> U64(63) == 1
                joined = np.r_[~right[:-1] & right[1:], False]
                changed[1:] = ~joined[:-1]
                starts = np.flatnonzero(changed)
                following = np.r_[level[1:], level[:1]]
                above = np.where(joined, mix(level * U64(BASE) + mix(following)), level)[starts]
                same.append(np.zeros(len(starts), bool))
            parent.append((size + np.cumsum(changed) - 1).astype(np.int32))
            first.append((size - len(level) + starts).astype(np.int32))
            levels.append(above)
            level, size = above, size + len(above)
        self.symbol, self.same = np.concatenate(levels), np.concatenate(same)
        # A symbol's parts end where the next one's begin, also from one level to the next.
        self.first = np.concatenate([*first, [size - 1]]).astype(np.int32)
        self.parent = np.concatenate([*parent, [size - 1]]).astype(np.int32)

    def agree(self, a: np.ndarray, b: np.ndarray, forward: bool) -> np.ndarray:
        """How many words are equal from places a and b on, or back from them."""
        x, y, found = a.astype(np.int64), b.astype(np.int64), np.zeros(len(a), np.int64)
        active = np.arange(len(a))

        def edge(of: np.ndarray) -> np.ndarray:
            return self.first[of] if forward else self.first[of + 1] - 1

        while len(active):
            up, over = self.parent[x], self.parent[y]
            equal = self.symbol[x] == self.symbol[y]
            rise = equal & (self.symbol[up] == self.symbol[over]) & (up != x) & (edge(up) == x) & (edge(over) == y)
            # Within blocks of one symbol, both go on to the end of the shorter.
            ends = [np.where(self.same[p], self.first[p + 1] - at if forward else at - self.first[p] + 1, 1)
                    for p, at in ((up, x), (over, y))]
            step = np.minimum(*ends) * (1 if forward else -1)
            done = ~equal & (self.first[x] < 0)
            found[active[done]] = np.abs(x - a[active])[done]
            x, y = (np.where(rise, p, np.where(equal, at + step, edge(at))) for p, at in ((up, x), (over, y)))
            active, x, y = active[~done], x[~done], y[~done]
        return found


def alike(symbols: np.ndarray, text: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """Places g and periods p with the same three words at g, g + p and g + 2p of one text.

    Only multiples of p are tried; each run of period p covers such a place.
    """
    three = grams(symbols, 3)
    places, periods = [], []
    for p in range(1, longest // LEAST_PERIODS + 1):
        grid = three[::p]
        equal = grid[1:] == grid[:-1]
        hits = np.flatnonzero(equal[1:] & equal[:-1])
        if len(hits):
            places.append(hits * p)
            periods.append(np.full(len(hits), p))
    if not places:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    g, p = np.concatenate(places), np.concatenate(periods)
    within = text[g] == text[g + 2 * p]
    return g[within], p[within]


def runs(hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, first word in the text, length and period of each run, by text, start and period.

    Text i has the words ``bounds[i]`` to ``bounds[i + 1]``.
    """
    counts = np.diff(bounds)
    # One symbol of its own before each text and after the last.
    symbols = np.insert(hashes, bounds, mix(np.arange(len(bounds), dtype=U64) ^ U64(BASE)))
    text = np.repeat(np.arange(len(bounds)), np.r_[counts + 1, 1])
    g, p = alike(symbols, text, int(counts.max(initial=0)))
    # Texts without such places need no grammar.
    chosen = np.zeros(len(bounds), bool)
    chosen[text[g]] = chosen[-1] = True
    kept = chosen[text]
    symbols, moved, origin = symbols[kept], np.cumsum(kept) - 1, np.flatnonzero(kept)
    g = moved[g]
    row = np.r_[True, (p[1:] != p[:-1]) | (g[1:] != g[:-1] + p[1:])] if len(g) else np.zeros(0, bool)
    nth = np.arange(len(g)) - np.flatnonzero(row)[np.cumsum(row) - 1] if len(g) else g
    starts, ends, periods = [], [], []
    grammar = Grammar(symbols) if len(g) else None
    for now in (nth % STRIDE == 0, nth % STRIDE != 0):
        at, q = g[now], p[now]
        if len(starts) and len(at):
            # Places in a stretch found already would give it again.
            key = starts[0] + periods[0] * len(symbols)
            order = np.argsort(key)
            before = np.searchsorted(key[order], at + q * len(symbols), "right") - 1
            last = order[np.maximum(before, 0)]
            open_ = (before < 0) | (periods[0][last] != q) | (at + q >= ends[0][last])
            at, q = at[open_], q[open_]
        if len(at):
            starts.append(at - grammar.agree(at - 1, at + q - 1, forward=False))
            ends.append(at + q + grammar.agree(at, at + q, forward=True))
            periods.append(q)
    if not starts:
        return (np.zeros(0, np.int64),) * 4
    start, end, q = (np.concatenate(x) for x in (starts, ends, periods))
    long = end - start >= np.maximum(LEAST_WORDS, LEAST_PERIODS * q)
    start, end, q = start[long], end[long], q[long]
    # Multiples of a period give the same stretch; the smallest one counts.
    order = np.lexsort((q, end, start))
    start, end, q = start[order], end[order], q[order]
    new = np.r_[True, (start[1:] != start[:-1]) | (end[1:] != end[:-1])] if len(start) else np.zeros(0, bool)
    start, end, q = start[new], end[new], q[new]
    order = np.lexsort((q, start))
    start, end, q = origin[start[order]], end[order] - start[order], q[order]
    return text[start], start - text[start] - 1 - bounds[text[start]], end, q


def collapsed(text: bytes, found: list[tuple[int, int, int]]) -> str:
    """The words joined by single spaces, each run cut down to its first period."""
    own = text.split()
    if found:
        ends = np.zeros(len(own) + 1, np.int64)
        for start, length, period in found:
            ends[start + period] += 1
            ends[start + length] -= 1
        own = [own[i] for i in np.flatnonzero(np.cumsum(ends)[:-1] == 0)]
    return b" ".join(own).decode()


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's runs, and its text with every run cut down to its first period.

    Returns doc_id, n_words, ``runs`` (start word from 0, length and period in
    words, by start and period) and ``collapsed``. Words end at white space.
    Null and blank texts have no words; repeated rows count each for itself and
    other columns are ignored.
    """
    source = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    schema = source.drop("text").schema.add("n_words", "long") \
        .add("runs", T.ArrayType(from_arrow_type(RUN))).add("collapsed", "string")

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for block in blocks(b.column("text"), BLOCK_BYTES):
                w = words(block, EXACT_WORDS)
                text, *columns = runs(w.hashes, w.bounds)
                cuts = np.searchsorted(text, np.arange(len(block) + 1))
                listed = list(zip(*(c.tolist() for c in columns), strict=True))
                texts = [collapsed(block.text(i), listed[cuts[i]:cuts[i + 1]]) for i in range(len(block))]
                values = pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], fields=list(RUN))
                yield pa.RecordBatch.from_arrays(
                    [b.column("doc_id").slice(block.first, len(block)), pa.array(w.counts, pa.int64()),
                     pa.ListArray.from_arrays(cuts.astype(np.int32), values), pa.array(texts, pa.string())],
                    names=schema.names)

    return source.mapInArrow(scanned, schema)
