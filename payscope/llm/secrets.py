"""Find secrets in texts: assignments, access keys, long hex strings and random strings.

The first three kinds are patterns. Random strings are found by token
efficiency: a byte-pair vocabulary spends few characters per token on strings
that do not look like language or code. Digests of known lengths, UUIDs and
identifiers made of words are not reported as random strings.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Kinds with a pattern, in the order in which equal starts are listed, and each match's condition.
PATTERNS = {
    "assign": re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                         r"([A-Za-z0-9+/_.=-]+)"),
    "access": re.compile(r"AKIA[A-Z0-9]+"),
    "hex": re.compile(r"[0-9a-f]{24,}"),
}
CONDITIONS = {
    "assign": lambda m: len(m[1]) >= 6,
    "access": lambda m: m.end() - m.start() >= 20,
    "hex": lambda m: True,
}
KINDS = [*PATTERNS, "random"]

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
UUID = re.compile(r"[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}", re.I)
DIGEST = re.compile(r"[0-9a-f]+|[0-9A-F]+")
DIGEST_LENGTHS = {32, 40, 56, 64, 96, 128}
#: Words joined by case, underscores, hyphens or slashes, with short numbers between them. A part once
#: read is never tried again in another way, so the time grows with the length alone.
IDENTIFIER = re.compile(r"(?>[A-Z]?[a-z]{2,}|[A-Z]{2,}(?![a-z])|[0-9]{1,4}(?![0-9])|[_/=+-]+)++")


@lru_cache(maxsize=2)
def encoding(vocabulary: str) -> tiktoken.Encoding:
    with open(vocabulary, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def is_random(text: str, vocabulary: str, most_chars_per_token: float) -> bool:
    """Whether a string costs so many tokens that it cannot be words or a known digest."""
    if not re.search("[0-9]", text) and (text.islower() or text.isupper()):
        return False
    if UUID.fullmatch(text) or len(text) in DIGEST_LENGTHS and DIGEST.fullmatch(text) \
            or IDENTIFIER.fullmatch(text):
        return False
    return len(text) <= most_chars_per_token * len(encoding(vocabulary).encode_ordinary(text))


def secrets(text: str, vocabulary: str, most_chars_per_token: float) -> list[tuple[int, int, int]]:
    """(start, place of its kind in KINDS, end) of each secret in code points, sorted."""
    spans = [(m.start(), i, m.end()) for i, (kind, pattern) in enumerate(PATTERNS.items())
             for m in pattern.finditer(text) if CONDITIONS[kind](m)]
    known, at, reach = sorted((a, b) for a, _, b in spans), 0, 0
    for m in CANDIDATE.finditer(text):
        # How far the spans reach that start before this one ends.
        while at < len(known) and known[at][0] < m.end():
            reach, at = max(reach, known[at][1]), at + 1
        if reach <= m.start() and is_random(m[0], vocabulary, most_chars_per_token):
            spans.append((m.start(), len(PATTERNS), m.end()))
    return sorted(spans)


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 vocabulary: str | None = None, most_chars_per_token: float = 2.2) -> DataFrame:
    """Every document's secrets: counts by kind, a digest of the pattern spans, and all spans.

    ``vocabulary`` is a file of base64 tokens and ranks that every machine can
    open (default: byte_bpe_50k.tiktoken in the folder named by TOKENIZER_DIR).
    ``spans`` lists ``kind:start:end`` by start, comma-joined, ends exclusive;
    ``base_sha256`` covers the pattern kinds alone. Null and empty texts have no
    spans; repeated rows are scanned each for itself.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    source = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    schema = source.drop("text").schema
    for kind in KINDS:
        schema = schema.add(f"n_{kind}", "long")
    schema = schema.add("base_sha256", "string").add("spans", "string")

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            counts, digests, listed = [[] for _ in KINDS], [], []
            for text in b.column("text"):
                spans = secrets(text.as_py() or "", vocabulary, most_chars_per_token)
                told = [f"{KINDS[k]}:{start}:{end}" for start, k, end in spans]
                base = ",".join(t for t, (_, k, _) in zip(told, spans, strict=True) if k < len(PATTERNS))
                digests.append(hashlib.sha256(base.encode()).hexdigest())
                listed.append(",".join(told))
                for i, column in enumerate(counts):
                    column.append(sum(k == i for _, k, _ in spans))
            yield pa.RecordBatch.from_arrays(
                [b.column("doc_id"), *(pa.array(c, pa.int64()) for c in counts),
                 pa.array(digests, pa.string()), pa.array(listed, pa.string())], names=schema.names)

    return source.mapInArrow(scanned, schema)
