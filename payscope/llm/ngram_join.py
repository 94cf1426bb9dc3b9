"""Groups of near-copies: an exact join on the Jaccard similarity of word shingles.

Two sets of sizes r and s with similarity t or more differ in at most
``(1 - t) / (1 + t) * (r + s)`` shingles. The universe of shingle hashes is cut
into more segments than that, by size band, so similar sets agree in a whole
segment (pigeonhole). A set pays for its guarantee in units:

* each segment it has shingles in costs one index entry and is worth one unit;
* if these don't exceed the possible difference, every segment also gets its
  one-deletion neighbourhood, which survives one difference and is worth two;
* if that is still too little (tiny sets only), every shingle is an entry.

Equal entries give candidates, which are verified on the full sets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payscope.llm.components import components
from payscope.llm.shared import bit_filter, dealt, joined, passes, written
from payscope.llm.words import BASE, FOLDED_WORDS, U64, blocks, mix, shingle_set, words

WORDS = 5
#: Similarity as a whole percentage, so that the limit is exact.
PERCENT = 80
#: Index entries that one task compares at a time.
TASK_ENTRIES = 2_000_000
#: Entries with more sets than this compare profiles in blocks instead of making all pairs first.
CROWDED = 8
#: A block of an entry's sets, and how many of its least crowded entries each set names.
BLOCK, NAMED = 1000, 8


def set_key(shingles: np.ndarray) -> int:
    """One number for a whole set (0 for the empty one)."""
    if not len(shingles):
        return 0
    with np.errstate(over="ignore"):
        return int(mix(np.array([mix(shingles).sum(dtype=U64) + U64(len(shingles))], U64)).view(np.int64)[0])


def text_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    for block in blocks(texts):
        w = words(block, FOLDED_WORDS)
        for a, b in zip(w.bounds[:-1], w.bounds[1:], strict=True):
            yield shingle_set(w.hashes[a:b], WORDS)


def entries(shingles: np.ndarray, percent: int = PERCENT) -> tuple[np.ndarray, np.ndarray]:
    """Index entries of a set, and for each how many others the set can do without.

    Sizes from 2**b up to 2**(b + 1) form band b. A set also enters the next
    band if a similar set can be in it; the two then meet there.
    """
    size = len(shingles)
    band = size.bit_length() - 1
    every, spare = [], []
    for own in (band, band + 1):
        largest = min(100 * size // percent, (2 << own) - 1)
        if largest < 1 << own:
            continue
        apart = (100 - percent) * (size + largest) // (100 + percent)
        segments = max(4, (1 << own) // 2)
        segment = shingles // U64((1 << 64) // segments + 1)
        start = np.flatnonzero(np.r_[True, segment[1:] != segment[:-1]])
        salt = mix(segment[start] + U64(own << 40))
        value = mix(shingles)
        total = np.add.reduceat(value, start)
        found = [mix(total + salt)]
        many = np.diff(np.r_[start, size])
        if len(start) <= apart:
            place = np.repeat(np.arange(len(start)), many)
            left = many[place] > 1
            found.append(mix((total[place] - value + salt[place])[left]))
            if (many == 1).sum() + 2 * (many > 1).sum() <= apart:
                found.append(mix(value ^ U64(own)))
        found = np.unique(np.concatenate(found))
        every.append(found)
        # So many entries may be left out while one of the rest is still sure to be shared.
        spare.append(np.full(len(found), max(len(start) - apart - 1, 0), np.int32))
    return np.concatenate(every), np.concatenate(spare)


def document_sets(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """doc_id, n_shingles and set_key of every row."""
    source = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = [(len(s), set_key(s)) for s in text_sets(b.column("text"))]
            yield pa.RecordBatch.from_arrays(
                [b.column("doc_id"), pa.array([f[0] for f in found], pa.int64()),
                 pa.array([f[1] for f in found], pa.int64())], names=["doc_id", "n_shingles", "set_key"])

    return source.mapInArrow(keyed, source.drop("text").schema.add("n_shingles", "long").add("set_key", "long"))


def shared_entries(docs: DataFrame, text_col: str, parts: int) -> DataFrame:
    """Index entries held by more than one distinct set: (entry, set_key, spare, n, low, high, some).

    The last three are sets of the entry: the least, the greatest and any one.

    Each map task sends the entries of a set once, however many copies it
    reads, packed by part of the entries' range. ``parts`` keeps a part within
    ``TASK_ENTRIES``.
    """
    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        waiting: list[tuple] = []

        def flush() -> pa.RecordBatch:
            entry, key, spare = (np.concatenate(c) for c in zip(*waiting, strict=True))
            waiting.clear()
            rows = list(dealt((entry >> U64(32)) * U64(parts) >> U64(32), entry.astype(np.uint32), key, spare.astype(np.uint16)))
            return pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)],
                                              names=["part", "entries", "set_keys", "spares"])

        size = 0
        for b in batches:
            for shingles in text_sets(b.column(0)):
                key = set_key(shingles)
                if not len(shingles) or key in seen:
                    continue
                seen.add(key)
                entry, spare = entries(shingles)
                waiting.append((entry, np.full(len(entry), key, np.int64), np.minimum(spare, 65535)))
                size += len(entry)
                if size >= TASK_ENTRIES:
                    yield flush()
                    size = 0
        if waiting:
            yield flush()

    def shared(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        entry, sets = joined(rows["entries"], np.uint32), joined(rows["set_keys"], np.int64)
        spare = joined(rows["spares"], np.uint16)
        order = np.lexsort((sets, entry))
        entry, sets, spare = entry[order], sets[order], spare[order]
        new = np.r_[True, (entry[1:] != entry[:-1]) | (sets[1:] != sets[:-1])]
        entry, sets, spare = entry[new], sets[new], spare[new]
        _, first, which, n = np.unique(entry, return_index=True, return_inverse=True, return_counts=True)
        many = n[which] > 1
        # The same set of most entries that share it: the nearest to a constant.
        some = (np.minimum.reduceat(sets.view(U64) ^ U64(BASE), first) ^ U64(BASE)).view(np.int64) if len(first) else first
        return pd.DataFrame({"entry": (int(key[0]) << 32) + entry[many].astype(np.int64), "set_key": sets[many],
                             "spare": spare[many].astype(np.int32), "n": n[which][many], "low": sets[first][which][many],
                             "high": sets[first + n - 1][which][many], "some": some[which][many]})

    return (docs.select(text_col).mapInArrow(packed, "part long, entries binary, set_keys binary, spares binary")
            .groupBy("part").applyInPandas(shared, "entry long, set_key long, spare int, n long, low long, high long, some long"))


def profile(shingles: np.ndarray) -> bytes:
    """How many shingles fall into each of about as many buckets."""
    buckets = 1 << max(len(shingles).bit_length() - 1, 0)
    return np.bincount((shingles & U64(buckets - 1)).astype(np.int64), minlength=buckets).astype(np.uint16).tobytes()


def may_be_similar(x: pa.Scalar, y: pa.Scalar) -> bool:
    """Whether two profiles allow similar sets: their distance is never more than the sets' difference."""
    p, q = sorted((np.frombuffer(v.as_buffer(), np.uint16).astype(np.int64) for v in (x, y)), key=len)
    difference = np.abs(p - q.reshape(-1, len(p)).sum(axis=0)).sum()
    return (100 + PERCENT) * difference <= (100 - PERCENT) * (p.sum() + q.sum())


def is_similar(x: pa.Scalar, y: pa.Scalar) -> bool:
    p, q = (np.frombuffer(v.as_buffer(), U64) for v in (x, y))
    common = len(np.intersect1d(p, q, assume_unique=True))
    return 100 * common >= PERCENT * (len(p) + len(q) - common)


def forms_of(wanted: DataFrame, docs: DataFrame, sets: DataFrame, form: Callable[[np.ndarray], bytes]) -> DataFrame:
    """(set_key, form) of the sets in ``wanted``, and of a few others by chance."""
    # One document for each set; texts of others stay where they are.
    holders = bit_filter(sets.join(wanted, "set_key", "left_semi").groupBy("set_key")
                         .agg(F.min(F.xxhash64("doc_id")).alias("holder")), F.col("holder"))

    def formed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            b = b.filter(pa.array(passes(holders, b.column("holder").to_numpy())))
            found = [(set_key(s), form(s)) for s in text_sets(b.column("text"))]
            yield pa.RecordBatch.from_arrays([pa.array([f[0] for f in found], pa.int64()),
                                              pa.array([f[1] for f in found], pa.binary())], names=["set_key", "form"])

    return written(docs.select(F.xxhash64("doc_id").alias("holder"), "text")
                   .mapInArrow(formed, "set_key long, form binary"), "forms")


def close_pairs(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    """Pairs of sets of one entry, from different components, whose profiles allow similarity.

    Profiles are compared in blocks, so no pair is made that they rule out. A
    group holds one or two blocks of an entry; of two, only sets of different
    ones are paired. A pair that a lesser entry named by both sets gives is left to that one.
    """
    entry, i, j = key
    rows = rows.drop_duplicates("set_key").sort_values("set_key", ignore_index=True)
    profiles = [np.frombuffer(v, np.uint16).astype(np.int32) for v in rows["form"]]
    buckets = min(map(len, profiles))
    table = np.stack([p.reshape(-1, buckets).sum(axis=0) for p in profiles])
    size, sets = table.sum(axis=1), rows["set_key"].to_numpy()
    component, block = rows["component"].to_numpy(), rows["block"].to_numpy()
    named = np.full((len(rows), NAMED), entry)
    for row, entries_ in zip(named, rows["named"], strict=True):
        row[:len(entries_)] = entries_
    found = [np.zeros((0, 2), np.int64)]
    for a in range(len(table) - 1):
        apart = np.abs(table[a + 1:] - table[a]).sum(axis=1)
        near = ((100 + PERCENT) * apart <= (100 - PERCENT) * (size[a + 1:] + size[a])) & (component[a + 1:] != component[a])
        if i != j:
            near &= block[a + 1:] != block[a]
        b = a + 1 + np.flatnonzero(near)
        if not len(b):
            continue
        b = b[~np.isin(named[b], named[a][named[a] < entry]).any(axis=1)]
        found.append(np.stack([np.full(len(b), sets[a]), sets[b]], axis=1))
    return pd.DataFrame(np.concatenate(found), columns=["a", "b"])


def crowded_pairs(many: DataFrame, profiles: DataFrame) -> DataFrame:
    """:func:`close_pairs` of all crowded entries, each pair of an entry's blocks a group of its own."""
    named = many.groupBy("set_key").agg(F.slice(F.sort_array(F.collect_set("entry")), 1, NAMED).alias("named"))
    blocks = F.ceil(F.col("n") / BLOCK)
    other = F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1))
    return (many.withColumn("block", F.pmod("set_key", blocks)).withColumn("other", other)
            .join(profiles.join(named, "set_key"), "set_key")
            .select("entry", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"),
                    "set_key", "component", "block", "named", "form")
            .groupBy("entry", "i", "j").applyInPandas(close_pairs, "a long, b long"))


def compared(pairs: DataFrame, docs: DataFrame, sets: DataFrame, form: Callable[[np.ndarray], bytes],
             test: Callable[[pa.Scalar, pa.Scalar], bool]) -> DataFrame:
    """Those of ``pairs`` (a, b: set keys) whose sets, written by ``form``, pass ``test``."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("set_key")).distinct()
    forms = forms_of(wanted, docs, sets, form)

    def tested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            hit = pa.array([test(x, y) for x, y in zip(b.column("x"), b.column("y"), strict=True)], pa.bool_())
            yield pa.RecordBatch.from_arrays([b.column("a").filter(hit), b.column("b").filter(hit)], names=["a", "b"])

    return (pairs.join(forms.select(F.col("set_key").alias("a"), F.col("form").alias("x")), "a")
            .join(forms.select(F.col("set_key").alias("b"), F.col("form").alias("y")), "b")
            .mapInArrow(tested, "a long, b long").distinct())


def similar(pairs: DataFrame, docs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those of ``pairs`` whose sets are similar: small profiles rule most others out, all shingles decide."""
    close = written(compared(pairs, docs, sets, profile, may_be_similar), "close")
    return compared(close, docs, sets, np.ndarray.tobytes, is_similar)


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's shingle count and group: doc_id, n_shingles, component_id.

    Words are runs without white space, A-Z count as a-z, a text of fewer than
    ``WORDS`` words is one shingle. Documents whose sets have a Jaccard
    similarity of ``PERCENT`` or more are linked, and ``component_id`` is the
    least id that links lead to. Null, empty and wordless texts are linked with
    nothing; a null id is carried along but never names a group with other
    ids; repeated rows are copies of each other.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    sets = written(document_sets(docs, "doc_id", "text"), "sets")
    total = sets.agg(F.sum("n_shingles")).first()[0] or 0
    shared = written(shared_entries(docs, "text", max(1, total // (2 * TASK_ENTRIES) + 1)), "entries")

    # First every set of an entry against three of its sets: most groups are joined by this.
    stars = written(shared.select("set_key", F.explode(F.array("low", "high", "some")).alias("hub"))
                    .where("set_key <> hub").select(F.least("set_key", "hub").alias("a"),
                                                    F.greatest("set_key", "hub").alias("b")).distinct(), "stars")
    links = written(similar(stars, docs, sets), "links")
    groups = written(components(links), "groups")

    # Then, for entries whose sets are still in several groups, all pairs between groups.
    placed = (shared.drop("low", "high", "some").join(groups.withColumnRenamed("id", "set_key"), "set_key", "left")
              .withColumn("component", F.coalesce("component", "set_key")))
    # A set leaves out its dearest entries, as many as it can spare. All sets rank entries alike, so two similar
    # ones both keep the cheapest entry that they share.
    dearest = Window.partitionBy("set_key").orderBy(F.desc("n"), "entry")
    needed = placed.withColumn("place", F.row_number().over(dearest)).where("place > spare") \
        .select("entry", "set_key", "component", "n")
    split = (needed.groupBy("entry").agg(F.min("component").alias("first"), F.max("component").alias("last"))
             .where("first < last").select("entry", "first"))
    open_entries = written(needed.join(split, "entry"), "open")
    few, many = open_entries.where(F.col("n") <= CROWDED), open_entries.where(F.col("n") > CROWDED)
    outside = few.where("component <> first").select(
        "entry", F.col("set_key").alias("x"), F.col("component").alias("group"))
    rest = (outside.join(few.select("entry", F.col("set_key").alias("y"), "component"), "entry")
            .where(F.col("group") != F.col("component"))
            .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")))
    profiles = forms_of(many.select("set_key").distinct(), docs, sets, profile)
    rest = rest.unionByName(crowded_pairs(many, profiles)).distinct().join(stars, ["a", "b"], "left_anti")
    more = written(similar(written(rest, "rest"), docs, sets), "more_links")
    if not more.isEmpty():
        groups = written(components(links.unionByName(more)), "all_groups")

    placed = sets.join(groups.withColumnRenamed("id", "set_key"), "set_key", "left").withColumn(
        "component", F.when(F.col("n_shingles") > 0, F.coalesce("component", "set_key")))
    named = placed.where("n_shingles > 0").groupBy("component").agg(F.min("doc_id").alias("least_id"))
    return placed.join(named, "component", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("least_id")).otherwise(F.col("doc_id"))
        .alias("component_id"))
