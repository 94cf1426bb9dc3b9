"""Words of whole text columns as numpy arrays, one Arrow batch at a time.

The bytes of many texts are handled by a few array operations, so no Python
object is made per word. A word is a run of bytes from an :class:`Alphabet`;
each gets a 64-bit hash of its (optionally case-folded) bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

U64 = np.uint64
BLOCK_BYTES = 1 << 20
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the splitmix64 finalizer)."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


class Alphabet:
    """Which bytes form words, and whether A-Z count as a-z."""

    def __init__(self, separators: list[int], fold_case: bool):
        self.member = np.ones(256, bool)
        self.member[separators] = False
        folded = np.arange(256)
        if fold_case:
            folded[65:91] += 32
            self.member[65:91] = self.member[97:123]
        self.codes = mix(folded.astype(U64) + U64(1))


BLANKS = [32, *range(9, 14)]
#: Words end at white space only.
FOLDED_WORDS = Alphabet(BLANKS, fold_case=True)
EXACT_WORDS = Alphabet(BLANKS, fold_case=False)
#: Words hold letters, digits and everything beyond ASCII; case is ignored.
PLAIN_WORDS = Alphabet([*range(48), *range(58, 97), *range(123, 128)], fold_case=True)


@dataclass
class Block:
    """Some consecutive texts of a column: rows ``first`` to ``first + len(bounds) - 1``."""

    first: int
    data: np.ndarray     # the texts' bytes, one after the other
    bounds: np.ndarray   # where each text starts in data, and the end of the last

    def text(self, i: int) -> bytes:
        return self.data[self.bounds[i]:self.bounds[i + 1]].tobytes()

    def __len__(self) -> int:
        return len(self.bounds) - 1


def blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Split a string column into blocks of about ``block_bytes``; null counts as empty.

    A longer text is a block of its own, never cut.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(bounds, bounds[first] + block_bytes, "right")) - 1
        last = min(max(last, first + 1), len(texts))
        own = bounds[first:last + 1]
        yield Block(first, data[own[0]:own[-1]], own - own[0])
        first = last


@dataclass
class Words:
    """All words of a block; text i has words ``bounds[i]`` to ``bounds[i + 1]``."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)


_powers = [np.ones(1, U64), np.ones(1, U64)]


def powers(n: int) -> list[np.ndarray]:
    """The first n powers of the hash base and of its inverse, modulo 2**64."""
    if len(_powers[0]) < n:
        for i, base in enumerate((BASE, BASE_INVERSE)):
            steps = np.full(max(n, BLOCK_BYTES + 1), base, U64)
            steps[0] = 1
            _powers[i] = np.multiply.accumulate(steps)
    return _powers


class SpanHashes:
    """Hashes of any byte spans of a block, case-folded as its alphabet says."""

    def __init__(self, block: Block, alphabet: Alphabet):
        power, self.inverse = powers(len(block.data) + 1)
        self.sums = np.zeros(len(block.data) + 1, U64)
        np.cumsum(alphabet.codes[block.data] * power[:len(block.data)], out=self.sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.inverse[starts]
                   + (ends - starts).astype(U64))


def words(block: Block, alphabet: Alphabet, hashes: SpanHashes | None = None) -> Words:
    """Every word of a block; pass ``hashes`` to use one pass over the bytes again."""
    data, bounds = block.data, block.bounds
    member = alphabet.member[data]
    inner = bounds[(bounds > 0) & (bounds < len(data))]
    first, last = member.copy(), member.copy()
    first[1:] &= ~member[:-1]
    first[inner] = member[inner]
    last[:-1] &= ~member[1:]
    last[inner - 1] = member[inner - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return Words((hashes or SpanHashes(block, alphabet))(starts, ends), starts, ends,
                 np.searchsorted(starts, bounds))


def grams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hashes of every n consecutive values."""
    size = len(hashes) - n + 1
    if size <= 0:
        return np.zeros(0, U64)
    total = hashes[:size].copy()
    for i in range(1, n):
        total = total * U64(BASE) + hashes[i:i + size]
    return mix(total)


def shingle_set(hashes: np.ndarray, n: int) -> np.ndarray:
    """Sorted distinct n-word shingles of one text; a shorter text is one shingle."""
    if 0 < len(hashes) < n:
        return grams(hashes, len(hashes))
    return np.unique(grams(hashes, n))
