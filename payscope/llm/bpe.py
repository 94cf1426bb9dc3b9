"""Byte-pair encoding and decoding in time that grows with the text, not with its merges.

An Aho-Corasick automaton over the vocabulary finds the longest token at each
position of a word. Tokens are then laid end to end; each is accepted only if it
fits the one before it, that is, if merging the text of both would have left
exactly these two. A token that does not fit gives way to the next shorter one,
and a position from which no token goes on is closed and never tried again. The
only sequence that passes is the one that applying all merges in order gives.
Decoding copies each token's text from one long string by its offset.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from tokenizers import Tokenizer

CHUNK = re.compile(r"[^ \t-\r]+")
#: Visible characters of Latin-1, most of most texts: they have no other normal form than lower case.
PLAIN = re.compile("[!-~\xa1-\xff]+")
#: A symbol that ends its word is another symbol than the same one within a word.
FINAL = 0x400
#: Chunks and token pairs that a worker keeps; longer chunks are encoded each time.
REMEMBERED_CHUNKS, LONGEST_REMEMBERED, REMEMBERED_PAIRS = 400_000, 64, 500_000
#: Texts that a worker turns into a batch.
ROWS = 500


class Fits(dict):
    """Which tokens may follow which: one entry for each pair met so far."""

    def __init__(self, merges: Merges):
        self.merges = merges

    def __missing__(self, pair: tuple[int, int]) -> bool:
        if len(self) >= REMEMBERED_PAIRS:
            self.clear()
        self[pair] = found = self.merges.compatible(*pair)
        return found


class Merges:
    """The merges and tokens of a tokenizer file whose words end in a suffix of their own.

    White space must separate words and be dropped, as ``word_bpe_49k.json``
    does. Normal forms and word boundaries are those of the file.
    """

    def __init__(self, file: str):
        with open(file, encoding="utf-8") as f:
            spec = json.load(f)
        model, suffix = spec["model"], spec["model"].get("end_of_word_suffix")
        if model["type"] != "BPE" or not suffix or model.get("dropout") or model.get("continuing_subword_prefix") \
                or spec["decoder"] or any(t["normalized"] or t["lstrip"] or t["rstrip"] or t["single_word"]
                                          for t in spec["added_tokens"]):
            raise ValueError(f"{file} is no merge model of words with an end suffix")
        split = spec["pre_tokenizer"]["pretokenizers"][0]
        if split["type"] != "Split" or split["behavior"] != "Removed" or not split["invert"]:
            raise ValueError(f"{file} does not list its words by one pattern")
        self.plain_words = regex.compile(split["pattern"]["Regex"]).findall
        library = Tokenizer.from_file(file)
        self.normal, self.cut = library.normalizer.normalize_str, library.pre_tokenizer.pre_tokenize_str
        plain = "".join(filter(PLAIN.match, map(chr, range(256))))
        if self.normal(plain) != plain.lower():
            raise ValueError(f"{file} does not put its words into lower case")
        #: The file spells each byte of a character as a symbol.
        self.symbols = {ord(c): self.cut(c)[0][0] for c in plain.lower()}
        vocabulary, merges = model["vocab"], [tuple(m) for m in model["merges"]]

        size = max([*vocabulary.values(), *(t["id"] for t in spec["added_tokens"])]) + 1
        names = [""] * size
        for name, i in vocabulary.items():
            names[i] = name
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        for name, i in self.special.items():
            names[i] = name
        self.special_pattern = re.compile("|".join(
            f"({re.escape(name)})" for name in sorted(self.special, key=len, reverse=True)) or "(?!)")

        self.parts: list[tuple[int, int] | None] = [None] * size
        self.rank = [-1] * size
        self.merge_rank = {}
        for rank, (a, b) in enumerate(merges):
            left, right, whole = vocabulary[a], vocabulary[b], vocabulary[a + b]
            if self.parts[whole] or max(self.rank[left], self.rank[right]) >= rank:
                raise ValueError(f"merge {rank} makes a token again, or before its parts")
            self.parts[whole], self.rank[whole], self.merge_rank[left, right] = (left, right), rank, rank

        def symbols(name: str) -> str:
            return name.removesuffix(suffix)[:-1] + chr(ord(name[-len(suffix) - 1]) + FINAL) if name.endswith(suffix) else name

        spelled = {symbols(name): i for name, i in vocabulary.items()}
        self.length = [0] * size
        self.automaton = ahocorasick.Automaton()
        for text, i in spelled.items():
            parts = self.parts[i]
            # Leave out tokens that merging in order never reaches.
            if len(text) == 1 or parts and self.length[parts[0]] and self.length[parts[1]] \
                    and self.compatible(*parts, before=self.rank[i]):
                self.length[i] = len(text)
                self.automaton.add_word(text, (i, len(text)))
        self.automaton.make_automaton()
        self.shorter = [-1] * size
        for text, i in spelled.items():
            self.shorter[i] = next((spelled[text[:n]] for n in range(len(text) - 1, 0, -1)
                                    if self.length[spelled.get(text[:n], i)] == n), -1)
        self.fits = Fits(self)
        self.known: dict[str, bytes] = {}

        encoded = [f"{name} ".encode() for name in names]
        self.text = np.frombuffer(b"".join(encoded), np.uint8)
        self.offsets = np.concatenate([[0], np.cumsum([len(e) for e in encoded])]).astype(np.int32)

    def compatible(self, left: int, right: int, before: int | None = None) -> bool:
        """Whether no merge across the seam of two tokens comes before those that made them.

        Merges are undone from the last to the first, which shows the two
        tokens that met at the seam at each time.
        """
        before = len(self.merge_rank) if before is None else before
        while True:
            if self.merge_rank.get((left, right), before) < before:
                return False
            # Of equal merges the left one is done first.
            if self.rank[left] > self.rank[right]:
                before, left = self.rank[left], self.parts[left][1]
            elif self.parts[right]:
                before, right = self.rank[right] + 1, self.parts[right][0]
            else:
                return True

    def merged(self, word: str) -> list[int]:
        """The tokens of one word, whose last symbol is a final one."""
        longest, length, fits = [0] * len(word), self.length, self.fits
        for end, (token, size) in self.automaton.iter(word):
            longest[end + 1 - size] = token
        at, token = 0, longest[0]
        if length[token] == len(word):
            return [token]
        closed = bytearray(len(word) + 1)
        path: list[int] = []
        while True:
            end = at + length[token]
            if not closed[end] and (not path or fits[path[-1], token]):
                path.append(token)
                if end == len(word):
                    return path
                at, token = end, longest[end]
            elif self.shorter[token] >= 0:
                token = self.shorter[token]
            else:
                closed[at] = 1
                token = path.pop()
                at -= length[token]

    def chunk(self, chunk: str) -> bytes:
        """Packed tokens of some text without white space."""
        found = array("i")
        for piece in self.special_pattern.split(chunk) if "<" in chunk else [chunk]:
            if piece in self.special:
                found.append(self.special[piece])
            elif piece:
                if PLAIN.fullmatch(piece):
                    spelled = [w.translate(self.symbols) for w in self.plain_words(piece.lower())]
                else:
                    spelled = [w for w, _ in self.cut(self.normal(piece))]
                for word in spelled:
                    found.extend(self.merged(word[:-1] + chr(ord(word[-1]) + FINAL)))
        packed = found.tobytes()
        if len(chunk) <= LONGEST_REMEMBERED:
            if len(self.known) >= REMEMBERED_CHUNKS:
                self.known.clear()
            self.known[chunk] = packed
        return packed

    def encode(self, text: str) -> bytes:
        """Packed tokens of a whole text."""
        known = self.known
        return b"".join([known.get(c) or self.chunk(c) for c in CHUNK.findall(text)])

    def decode(self, packed: bytes) -> str:
        """The tokens as the vocabulary spells them, parted by spaces."""
        ids = np.frombuffer(packed, "<i4")
        starts, sizes = self.offsets[ids], self.offsets[ids + 1] - self.offsets[ids]
        ends = np.cumsum(sizes)
        places = np.repeat(starts - ends + sizes, sizes)
        places += np.arange(len(places), dtype=np.int32)
        return self.text[places[:-1]].tobytes().decode()


@lru_cache(maxsize=1)
def merges(file: str) -> Merges:
    return Merges(file)


def default_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows, few at a time, so that a worker holds little besides its tables."""
    for b in batches:
        for first in range(0, len(b), ROWS):
            yield b.slice(first, ROWS)


def encode(docs: DataFrame, text_col: str = "text", ids_col: str = "token_ids", file: str | None = None) -> DataFrame:
    """Add each whole text's token ids as ``ids_col`` (a column of that name is replaced).

    Ids are packed as little-endian 32-bit numbers, the form in which training
    reads them. ``file`` must be readable on every machine (default:
    word_bpe_49k.json in the folder named by TOKENIZER_DIR). A null or blank
    text has no ids. The file's special tokens count as such where a text
    spells them. All other columns and repeated rows stay as they are.
    """
    file = file or default_file()
    source = docs.drop(ids_col)
    schema = T.StructType([*source.schema, T.StructField(ids_col, T.BinaryType())])

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in _batches(batches):
            ids = [merges(file).encode(t.as_py() or "") for t in b.column(text_col)]
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(ids, pa.binary())], names=schema.names)

    return source.mapInArrow(encoded, schema)


def decode(encoded: DataFrame, ids_col: str = "token_ids", text_col: str = "text", file: str | None = None) -> DataFrame:
    """Add the tokens of each row's packed ids, joined by spaces, as ``text_col`` (null or no ids: empty)."""
    file = file or default_file()
    source = encoded.drop(text_col)
    schema = T.StructType([*source.schema, T.StructField(text_col, T.StringType())])

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in _batches(batches):
            texts = [merges(file).decode(i.as_py() or b"") for i in b.column(ids_col)]
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(texts, pa.string())], names=schema.names)

    return source.mapInArrow(decoded, schema)
