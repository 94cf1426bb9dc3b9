"""Toxicity scores from gradient-boosted trees over dense text features.

Labels teach two things on separate halves of a bounded sample: a lexicon of
words and word beginnings that toxic texts favour, and boosted trees over
lexicon densities, hits near second-person words, capitals, punctuation and
obfuscated spelling. Isotonic regression turns the trees' margins into
probabilities. Every document is then scored on its whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payscope.llm.shared import written
from payscope.llm.words import PLAIN_WORDS, U64, SpanHashes, blocks, mix, words

#: Words that are insults in most contexts.
INSULTS = """idiot moron stupid imbecile loser scum trash worthless pathetic disgusting clown
bastard bitch asshole fuck fucking shit retard whore slut
idiota imbécil estúpido estúpida gilipollas cabrón puta mierda basura
arschloch dummkopf schlampe wichser scheisse scheiße hurensohn
connard connasse salope imbécile crétin merde abruti ordure""".split()
SECOND_PERSON = """you your yours yourself ur du dich dir dein deine ihr euch tu te toi ton ta tes vous
votre vos tú ti usted ustedes vosotros""".split()
PREFIXES = (4, 5, 6, 7)
NEAR = 5
FEATURES = ["known_density", "learned_density", "learned_weight", "learned_hits", "learned_kinds",
            "near_second_person", "capitals", "punctuation", "obfuscated", "log_words"]


def word_hashes(texts: list[str]) -> np.ndarray:
    return np.concatenate([words(b, PLAIN_WORDS).hashes for b in blocks(pa.array(texts))])


@dataclass
class Lexicon:
    """Hashes of terms (words and marked word beginnings), sorted, with their log odds."""

    terms: np.ndarray = field(default_factory=lambda: np.zeros(0, U64))
    weights: np.ndarray = field(default_factory=lambda: np.zeros(0))

    def weight(self, hashes: np.ndarray) -> np.ndarray:
        """Each term's log odds, 0 for terms that the lexicon lacks."""
        if not len(self.terms):
            return np.zeros(len(hashes))
        at = np.minimum(np.searchsorted(self.terms, hashes), len(self.terms) - 1)
        return np.where(self.terms[at] == hashes, self.weights[at], 0.0)


def terms(block, hashes: SpanHashes, w) -> list[np.ndarray]:
    """For every word: its hash and those of its beginnings (the whole word again if shorter)."""
    return [w.hashes] + [np.where(w.ends - w.starts > n, mix(hashes(w.starts, np.minimum(w.starts + n, w.ends))
                                                             ^ U64(n)), w.hashes) for n in PREFIXES]


def features(texts: pa.Array, lexicon: Lexicon) -> np.ndarray:
    """One row of ``FEATURES`` for each text; all 0 for texts without words."""
    insults, person = np.sort(word_hashes(INSULTS)), np.sort(word_hashes(SECOND_PERSON))
    rows = [np.zeros((0, len(FEATURES)))]
    for block in blocks(texts):
        hashes = SpanHashes(block, PLAIN_WORDS)
        w = words(block, PLAIN_WORDS, hashes)
        data, bounds = block.data, block.bounds
        weight = np.max([lexicon.weight(t) for t in terms(block, hashes, w)], axis=0)
        known = np.isin(w.hashes, insults)
        hit = known | (weight > 0)
        near = np.zeros(len(w.hashes) + 1)
        you = np.flatnonzero(np.isin(w.hashes, person))
        np.add.at(near, np.maximum(you - NEAR, 0), 1)
        np.add.at(near, np.minimum(you + NEAR + 1, len(w.hashes)), -1)

        def total(values, at=w.bounds):
            sums = np.concatenate([[0], np.cumsum(values, dtype=np.float64)])
            return sums[at[1:]] - sums[at[:-1]]

        letter = (data | 32) - 97 < 26
        odd = ((data >= 48) & (data < 58)) | np.isin(data, np.frombuffer(b"*@$!|", np.uint8))
        inside = np.zeros(len(data), bool)
        inside[1:-1] = odd[1:-1] & letter[:-2] & letter[2:]
        text = np.repeat(np.arange(len(block)), w.counts)
        kinds = np.unique(np.stack([text[weight > 0].astype(U64), w.hashes[weight > 0]]), axis=1)[0]
        many, size = np.maximum(w.counts, 1), np.maximum(np.diff(bounds), 1)
        rows.append(np.stack([
            total(known) / many, total(weight > 0) / many, total(weight) / many, total(weight > 0),
            np.bincount(kinds.astype(np.int64), minlength=len(block)),
            total(hit & (np.cumsum(near)[:-1] > 0)) / many,
            total((data >= 65) & (data < 91), bounds) / size,
            total(np.isin(data, np.frombuffer(b"!?", np.uint8)), bounds) / size,
            total(inside, bounds) / many, np.log1p(w.counts)], axis=1))
    return np.concatenate(rows)


def learn_lexicon(sample: DataFrame, least_share: float = 0.005, least_docs: int = 3,
                  least_odds: float = 10.0) -> Lexicon:
    """Terms at least ``least_odds`` times as common in toxic texts as in others.

    A term must be in ``least_share`` of the toxic texts, which bounds the
    lexicon by a few hundred times the length of a text, whatever the corpus.
    """
    def counted(df: DataFrame, among: np.ndarray | None) -> DataFrame:
        def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for b in batches:
                every = [np.zeros(0, U64)]
                for block in blocks(b.column("text")):
                    hashes = SpanHashes(block, PLAIN_WORDS)
                    w = words(block, PLAIN_WORDS, hashes)
                    own = np.stack(terms(block, hashes, w), axis=1)
                    for i in range(len(block)):
                        each = np.unique(own[w.bounds[i]:w.bounds[i + 1]])
                        every.append(each if among is None else each[np.isin(each, among)])
                term, n = np.unique(np.concatenate(every), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(term.view(np.int64)), pa.array(n)],
                                                 names=["term", "n"])
        return df.select("text").mapInArrow(found, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))

    totals = {r.toxic: r.n for r in sample.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    toxic, clean = totals.get(1, 0), totals.get(0, 0)
    often = counted(sample.where("toxic = 1"), None).where(
        F.col("n") >= max(least_docs, least_share * toxic)).toPandas()
    order = np.argsort(often["term"].to_numpy(np.int64).view(U64))
    term, n = often["term"].to_numpy(np.int64).view(U64)[order], often["n"].to_numpy(float)[order]
    if not len(term):
        return Lexicon()
    other = counted(sample.where("toxic = 0"), term).toPandas()
    beside = np.zeros(len(term))
    beside[np.searchsorted(term, other["term"].to_numpy(np.int64).view(U64))] = other["n"]
    odds = (n + 0.5) / (toxic + 1) * (clean + 1) / (beside + 0.5)
    return Lexicon(term[odds >= least_odds], np.log(odds[odds >= least_odds]))


def with_features(docs: DataFrame, lexicon: Lexicon, keep_text: bool = False) -> DataFrame:
    """Replace the column ``text`` by ``features`` (array<double>), or add them after it."""
    source = docs.select(*(c for c in docs.columns if c != "text"), "text")
    kept = source.schema.fields if keep_text else source.schema.fields[:-1]
    schema = T.StructType([*kept, T.StructField("features", T.ArrayType(T.DoubleType()))])

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows = features(b.column("text"), lexicon)
            bounds = pa.array(np.arange(len(rows) + 1) * len(FEATURES), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [*b.columns[:len(kept)], pa.ListArray.from_arrays(bounds, rows.ravel())], names=schema.names)

    return source.mapInArrow(measured, schema)


@dataclass
class ToxicityModel:
    lexicon: Lexicon
    trees: object
    calibration: object

    def score(self, docs: DataFrame, text_col: str = "text", score_col: str = "score",
              keep_text: bool = False) -> DataFrame:
        """Replace the text column by the probability that the text is toxic.

        With ``keep_text`` the text stays, as ``text`` before the score.
        """
        source = docs.withColumnRenamed(text_col, "text")
        rest = [c for c in source.columns if c != "text"] + ["text"] * keep_text
        margins = self._margin(with_features(source, self.lexicon, keep_text))
        if self.calibration is None:
            return margins.select(*rest, F.lit(0.0).alias(score_col))
        return self.calibration.transform(margins).select(*rest, F.col("calibrated").alias(score_col))

    def _margin(self, measured: DataFrame) -> DataFrame:
        if self.trees is None:
            return measured
        found = self.trees.transform(measured.withColumn("vector", array_to_vector("features")))
        return found.withColumn("margin", vector_to_array("rawPrediction")[1])


def labelled_sample(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str,
                    where: Column, sample_rows: int) -> DataFrame:
    """Texts of at most ``sample_rows`` labelled ids with their label and a random ``fold`` of 0 to 9.

    An id with several labels counts as toxic if one says so.
    """
    chosen = (labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("toxic"))
              .where(F.col("id").isNotNull() & F.col("toxic").isNotNull() & where)
              .groupBy("id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("id"), "id").limit(sample_rows))
    return written(docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
                   .join(F.broadcast(chosen), "id")
                   .withColumn("fold", F.pmod(F.xxhash64("text"), F.lit(10))), "labelled")


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "toxic", where: Column | None = None, sample_rows: int = 30_000,
          trees: int = 20, depth: int = 3) -> ToxicityModel:
    """Fit lexicon, trees and calibration on at most ``sample_rows`` labelled texts.

    ``where`` restricts the labels (over the columns id and toxic), for
    instance to leave a test set out. Equal texts fall into the same part of
    the sample. Without labels of both kinds every score is 0.
    """
    sample = labelled_sample(docs, labels, id_col, text_col, label_col,
                             F.lit(True) if where is None else where, sample_rows)
    lexicon = learn_lexicon(sample.where("fold < 4"))
    rest = written(with_features(sample.where("fold >= 4").select("fold", "toxic", "text"), lexicon), "features")
    if rest.select("toxic").distinct().count() < 2:
        return ToxicityModel(lexicon, None, None)
    rest = rest.withColumn("vector", array_to_vector("features")).coalesce(
        rest.sparkSession.sparkContext.defaultParallelism)
    fitted = GBTClassifier(featuresCol="vector", labelCol="toxic", maxIter=trees,
                           maxDepth=depth, maxBins=64, minInstancesPerNode=5, seed=7).fit(rest)
    model = ToxicityModel(lexicon, fitted, None)
    model.calibration = IsotonicRegression(featuresCol="margin", labelCol="toxic",
                                           predictionCol="calibrated").fit(model._margin(rest.drop("vector")))
    return model
