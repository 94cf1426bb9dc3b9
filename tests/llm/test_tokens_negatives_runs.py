"""Byte-pair tokens, hard negatives and periodic runs against plain versions.

All texts and vectors are made up for these tests.
"""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from payscope.llm import bpe, hard_negatives, periodic_runs

ALPHABETS = ["ab", "aeinrst", "abcdefghijklmnopqrstuvwxyz", "aA1 '<>|é́ \x1c\xa0ßΣİ中😀", "the<|endoftext|>'s \n"]


def odd_texts() -> list[str | None]:
    rng = random.Random(11)
    texts = ["".join(rng.choice(rng.choice(ALPHABETS)) for _ in range(rng.randint(0, 60))) for _ in range(400)]
    return [*texts, None, "", " \n\t", "a" * 5000, "haha" * 3000, "the cat " * 20_000, texts[0], texts[0]]


def test_tokens_match_the_tokenizers_library(spark):
    texts = odd_texts()
    docs = spark.createDataFrame([(i if i % 9 else None, t, "x", 1) for i, t in enumerate(texts)],
                                 "doc_id long, text string, token_ids string, ids long")
    back = bpe.decode(bpe.encode(docs)).collect()
    library = Tokenizer.from_file(bpe.default_file())
    expected = [library.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert Counter((r.doc_id, tuple(np.frombuffer(r.token_ids, '<i4').tolist()), r.text, r.ids) for r in back) == Counter(
        (i if i % 9 else None, tuple(ids), library.decode(ids, skip_special_tokens=False), 1)
        for i, ids in enumerate(expected))
    assert bpe.decode(bpe.encode(docs.limit(0))).count() == 0


def test_every_token_and_pair_is_merged_as_the_library_does():
    own, library = bpe.merges(bpe.default_file()), Tokenizer.from_file(bpe.default_file())
    names = sorted(name.removesuffix("</w>") for name in library.get_vocab() if name.removesuffix("</w>").isascii() and name.isalpha())
    rng = random.Random(2)
    texts = names[::7] + [rng.choice(names) + rng.choice(names) for _ in range(5000)]
    for text, found in zip(texts, library.encode_batch(texts, add_special_tokens=False), strict=True):
        assert np.frombuffer(own.encode(text), '<i4').tolist() == found.ids


def test_hard_negatives_match_all_scores(spark):
    rng = random.Random(8)
    rows = [(i, [rng.choice([-1.5, rng.gauss(0, 1), 0.25]) for _ in range(6)], rng.randint(0, 2)) for i in range(260)]
    rows += [(300 + i, rows[i % 3][1], 1) for i in range(40)]                                   # ties
    rows += [rows[5], rows[10], (900, [3.0], 1), (901, [], 2), (910, [0.5] * 6, 0)]             # repeated and short ones
    unusable = [(None, [1.0] * 6, 1), (700, None, 1), (710, [1.0] * 6, None), (720, [math.nan] * 6, 1),
                (730, [math.inf] + [0.0] * 5, 1), (740, [None] * 6, 1)]
    frame = spark.createDataFrame([(*r, 0.0, 5) for r in rows + unusable],
                                  "vec_id long, embedding array<double>, label int, score double, rank int")
    whole = [(i, label, [math.floor(256 * x) for x in v]) for i, v, label in rows]
    expected = Counter()
    for i, label, v in whole:
        if i % 10:
            continue
        scored = sorted((-sum(a * b for a, b in zip(v, w, strict=False)), j, m) for j, m, w in whole if j != i)
        for best, j, _ in [s for s in scored if s[2] == label][:5]:
            near = [s for s in scored if s[2] != label and -30 * best <= -100 * s[0] <= -90 * best]
            expected.update((i, j, n, k, -best, -s) for n, (s, k, _) in enumerate(near[:10], 1))
    found = hard_negatives.hard_negatives(frame, F.col("vec_id") % 10 == 0)
    assert Counter(map(tuple, found.collect())) == expected and expected
    assert hard_negatives.hard_negatives(frame.limit(0), F.lit(True)).count() == 0
    assert hard_negatives.hard_negatives(frame, F.lit(False)).count() == 0


def test_anchors_in_several_blocks_give_the_same_rows(spark, monkeypatch):
    rng = random.Random(3)
    frame = spark.createDataFrame([(i, [rng.random() for _ in range(4)], i % 3) for i in range(200)],
                                  "vec_id long, embedding array<float>, label int")
    whole = Counter(map(tuple, hard_negatives.hard_negatives(frame, F.col("vec_id") % 5 == 0).collect()))
    monkeypatch.setattr(hard_negatives, "BLOCK", 7)
    assert Counter(map(tuple, hard_negatives.hard_negatives(frame, F.col("vec_id") % 5 == 0).collect())) == whole


@pytest.mark.parametrize(("dimensions", "greatest"), [(1, 10), (64, 1 << 17), (768, 1 << 40), (20_000, 1 << 50)])
def test_scores_by_remainders_are_exact(dimensions, greatest):
    rng = np.random.default_rng(dimensions)
    most = max(1, math.isqrt(greatest // dimensions))
    a, b = (rng.integers(-most, most, (5, dimensions), endpoint=True) for _ in range(2))
    a[0], b[0] = most, -most
    primes = hard_negatives.moduli(dimensions, greatest)
    found = hard_negatives.Residues(a, primes).scores(hard_negatives.Residues(b, primes))
    assert (found == a @ b.T).all()


def plain_runs(words: list[str]) -> list[tuple[int, int, int]]:
    found: dict[tuple[int, int], int] = {}
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j > i and j + q - i >= max(6, 4 * q):
                found.setdefault((i, j + q), q)
            i = j + 1
    return sorted(((a, b - a, q) for (a, b), q in found.items()), key=lambda r: (r[0], r[2]))


def periodic_text(rng: random.Random) -> str:
    letters, words = rng.choice(["ab", "abc", "abcdefgh"]), []
    for _ in range(rng.randint(0, 9)):
        unit = [rng.choice(letters) for _ in range(rng.choice([1, 1, 2, 3, 5, 9]))]
        words += unit * rng.choice([1, 1, 2, 4, 5, 30]) + unit[:rng.randint(0, len(unit))]
    return " ".join(words)


def test_runs_match_every_period(spark):
    rng = random.Random(6)
    texts = [periodic_text(rng) for _ in range(300)]
    texts += [texts[0]] * 6 + [None, "", " \n ", "é \t" * 9, "x y z " * 30_000 + "end", "one two three"]
    docs = spark.createDataFrame([(i, t, 1, "a") for i, t in enumerate(texts)], "doc_id long, text string, n_words int, runs string")
    found = {r.doc_id: r for r in periodic_runs.periodic_runs(docs).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        words = (text or "").split()
        expected = [(0, 90_000, 3)] if len(words) > 50_000 else plain_runs(words)
        dropped = {j for a, n, q in expected for j in range(a + q, a + n)}
        assert [tuple(r) for r in found[i].runs] == expected and found[i].n_words == len(words)
        assert found[i].collapsed == " ".join(w for j, w in enumerate(words) if j not in dropped)
    assert periodic_runs.periodic_runs(docs.limit(0)).count() == 0
