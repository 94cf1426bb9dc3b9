"""Stages of the corpus pipeline on repeated rows, null ids and ids with two texts."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline
from payscope.llm.toxicity import Lexicon, ToxicityModel
from tests.test_large_tables import broadcast_limit

SCHEMA = "doc_id long, text string"
#: Made up for these tests.
FIRST, SECOND, THIRD = (" ".join(f"{word}{i}" for i in range(40)) for word in ("red", "green", "blue"))


def test_toxicity_scoring_carries_each_text_once(spark, monkeypatch):
    seen = []

    class Model:
        def score(self, docs, **options):
            seen.append(docs.schema.simpleString())
            return ToxicityModel(Lexicon(), None, None).score(docs, **options)

    monkeypatch.setattr(corpus_pipeline.toxicity, "train", lambda *_, **__: Model())
    monkeypatch.setattr(type(spark.read), "parquet", lambda *_: None)
    rows = [("kept", FIRST, 1), (None, None, 2)]
    docs = spark.createDataFrame(rows, "score string, text string, doc_id long")
    found = corpus_pipeline.drop_toxic(spark, docs, "")
    assert found.columns == docs.columns and set(map(tuple, found.collect())) == set(rows)
    assert seen == ["struct<doc:struct<score:string,doc_id:bigint>,text:string>"]


def test_one_row_of_each_group_of_near_copies_stays(spark):
    docs = [(1, FIRST), (1, FIRST), (None, FIRST), (None, SECOND), (None, SECOND), (2, FIRST + " end"), (2, THIRD),
            (3, None), (3, None)]
    found = corpus_pipeline.drop_near_copies(spark, spark.createDataFrame(docs, SCHEMA), "")
    assert Counter(map(tuple, found.collect())) == Counter([(1, FIRST), (None, SECOND), (2, THIRD), (3, None), (3, None)])


def test_contaminated_rows_go_whatever_their_id(spark, tmp_path):
    spark.createDataFrame([("a", FIRST)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = [(1, FIRST), (1, SECOND), (None, FIRST), (None, THIRD), (2, THIRD), (2, THIRD)]
    found = corpus_pipeline.drop_contaminated(spark, spark.createDataFrame(docs, SCHEMA), str(tmp_path))
    assert Counter(map(tuple, found.collect())) == Counter([(1, SECOND), (None, THIRD), (2, THIRD), (2, THIRD)])


def test_texts_are_not_shuffled_to_leave_out_a_few(spark, tmp_path):
    """The stored keys are small enough to broadcast, whatever was estimated before."""
    spark.createDataFrame([("a", FIRST)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame([(1, FIRST), (2, FIRST), (3, SECOND)], SCHEMA)
    for stage, kept in ((corpus_pipeline.drop_near_copies, {1, 3}), (corpus_pipeline.drop_contaminated, {3})):
        with broadcast_limit(spark, "1000b"):
            found = stage(spark, docs, str(tmp_path))
            assert "SortMergeJoin" not in found._jdf.queryExecution().executedPlan().toString()
            assert {r.doc_id for r in found.collect()} == kept


def test_whole_run_keeps_one_of_each_copy_and_any_column(spark, tmp_path):
    own = [" ".join(f"{word}{i}" for i in range(30)) for word in ("one", "two", "three")]
    texts = [(i, FIRST) for i in range(1, 6)] + [(None, own[0]), (7, f"{own[1]}\n{SECOND}"), (8, f"{own[2]}\n{SECOND}"),
                                                 (9, THIRD)]
    columns = "doc_id long, text string, score string, features int, whole int, key long"
    spark.createDataFrame([(*t, "kept", 1, 2, 3) for t in texts], columns).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, 0), (9, 0)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([("a", THIRD)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {(r.doc_id, r.text) for r in found} == {(1, FIRST), (None, own[0]), (7, texts[6][1]), (8, own[2])}
    assert len(found) == 4 and all((r.score, r.features, r.whole, r.key) == ("kept", 1, 2, 3) and r.piece_ids for r in found)
