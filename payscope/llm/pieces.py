"""SentencePiece encoding and decoding with an Aho-Corasick automaton.

The automaton over all pieces reads a text once. At each position its output
links name every piece that ends there, and each relaxes the best score of that
position (Viterbi). Characters that no piece covers become byte pieces, so
decoding gives back the exact text.

No piece spans a word start or a line end, so texts are encoded word by word
and each worker keeps the words it has met.
"""

from __future__ import annotations

import math
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import types as T

SPACE = "▁"
UNIT = re.compile(f"\n|{SPACE}+[^{SPACE}\n]*|[^{SPACE}\n]+")
REMEMBERED = 200_000


class Known(dict):
    """The packed piece ids of words met so far; a new word is encoded when it is looked up."""

    def __init__(self, pieces: Pieces):
        self.pieces = pieces

    def __missing__(self, unit: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        self[unit] = found = array("i", self.pieces.best_path(unit)).tobytes()
        return found


class Pieces:
    """The pieces, scores and byte fallback of a SentencePiece model file.

    A unigram model's scores are used as stored. A merge model stores ranks
    instead of log probabilities; those become ``-log(rank + 3)``, the usual
    Zipf shape of frequencies by rank.
    """

    def __init__(self, model_file: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        normal = [i for i in range(len(model)) if not (model.is_byte(i) or model.is_control(i)
                                                       or model.is_unknown(i) or model.is_unused(i))]
        self.texts = [b""] * len(model)
        self.byte = [0] * 256
        for i in range(len(model)):
            if model.is_byte(i):
                value = int(model.id_to_piece(i)[1:-1], 16)
                self.texts[i], self.byte[value] = bytes([value]), i
        ranks = all(model.get_score(i) == int(model.get_score(i)) for i in normal[:1000])
        self.automaton = ahocorasick.Automaton()
        for i in normal:
            piece = model.id_to_piece(i)
            if re.search(f"[^{SPACE}]{SPACE}|.\n|\n.", piece):
                raise ValueError(f"piece {piece!r} spans a word start or a line end")
            score = model.get_score(i)
            self.texts[i] = piece.replace(SPACE, " ").encode()
            self.automaton.add_word(piece, (i, len(piece), -math.log(3 - score) if ranks else score))
        self.automaton.make_automaton()
        self.worst = min(v[2] for v in self.automaton.values()) - 10
        self.known = Known(self)

    def best_path(self, unit: str) -> list[int]:
        """Ids of the pieces with the highest total score that make up ``unit``.

        Only a unit that pieces alone cannot make up is partly spelled in bytes.
        """
        size = len(unit)
        # best[i] belongs to the text up to and with character i; the last entry, also best[-1], to no text.
        best = [-math.inf] * size + [0.0]
        came: list[tuple | None] = [None] * size
        for end, match in self.automaton.iter(unit):
            _, length, score = match
            total = best[end - length] + score
            if total > best[end]:
                best[end] = total
                came[end] = match
        if came[-1] is None:
            self._spell(unit, best, came)
        path: list[int] = []
        at = size - 1
        while at >= 0:
            if match := came[at]:
                path.append(match[0])
                at -= match[1]
            else:
                path.extend(self.byte[b] for b in reversed(unit[at].encode()))
                at -= 1
        path.reverse()
        return path

    def _spell(self, unit: str, best: list[float], came: list[tuple | None]) -> None:
        """Find the best path again, reaching by bytes each character that no piece reaches."""
        matches: list[list[tuple]] = [[] for _ in unit]
        for end, match in self.automaton.iter(unit):
            matches[end].append(match)
        for end, found in enumerate(matches):
            for match in found:
                total = best[end - match[1]] + match[2]
                if total > best[end]:
                    best[end] = total
                    came[end] = match
            if best[end] == -math.inf:
                best[end] = best[end - 1] + self.worst * len(unit[end].encode())

    def encode(self, text: str) -> np.ndarray:
        """Piece ids of a whole text; an empty text has none."""
        if not text:
            return np.zeros(0, np.int32)
        # A mark that the text itself holds is spelled in bytes, to tell it from a space.
        parts, mark = text.split(SPACE), np.array([self.byte[b] for b in SPACE.encode()], np.int32).tobytes()
        encoded = [b"".join(map(self.known.__getitem__, UNIT.findall((SPACE if i == 0 else "") + part.replace(" ", SPACE))))
                   for i, part in enumerate(parts)]
        return np.frombuffer(mark.join(encoded), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text that ``encode`` has turned into ``ids``."""
        return b"".join(map(self.texts.__getitem__, ids.tolist()))[1:].decode()


@lru_cache(maxsize=1)
def pieces(model_file: str) -> Pieces:
    return Pieces(model_file)


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode(docs: DataFrame, text_col: str = "text", ids_col: str = "piece_ids",
           model_file: str | None = None) -> DataFrame:
    """Add each whole text's piece ids as ``ids_col`` (a column of that name is replaced).

    ``model_file`` must be readable on every machine (default:
    piece_bpe_32k.model in the folder named by TOKENIZER_DIR). A null or empty
    text has no ids.
    """
    model_file = model_file or default_model()
    source = docs.drop(ids_col)
    schema = T.StructType([*source.schema, T.StructField(ids_col, T.ArrayType(T.IntegerType()))])

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            ids = [pieces(model_file).encode(t.as_py() or "") for t in b.column(text_col)]
            bounds = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int32)
            values = np.concatenate([np.zeros(0, np.int32), *ids])
            yield pa.RecordBatch.from_arrays(
                [*b.columns, pa.ListArray.from_arrays(bounds, values)], names=schema.names)

    return source.mapInArrow(encoded, schema)


def decode(encoded: DataFrame, ids_col: str = "piece_ids", text_col: str = "text",
           model_file: str | None = None) -> DataFrame:
    """Add the text that each row's piece ids spell as ``text_col`` (null ids: empty)."""
    model_file = model_file or default_model()
    source = encoded.drop(text_col)
    schema = T.StructType([*source.schema, T.StructField(text_col, T.StringType())])

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            texts = [pieces(model_file).decode(np.array(ids.as_py() or [], np.int32))
                     for ids in b.column(ids_col)]
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(texts, pa.string())], names=schema.names)

    return source.mapInArrow(decoded, schema)
