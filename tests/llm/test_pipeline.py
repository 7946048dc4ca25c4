"""The corpus pipeline and each of its stages on small made-up documents with odd rows and clashing columns."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.test_filters import _prose

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, kept int, n_lines int, `n.words` int"


def _documents(spark):
    rng = random.Random(11)
    prose = [_prose(rng, 120) for _ in range(60)]
    texts = {i: f"shared line here\n{t}" for i, t in enumerate(prose)}
    texts |= {100 + i: " ".join(w + "$$$" for w in _prose(rng, 120).upper().split()) for i in range(6)}
    texts |= {200: texts[3], 201: texts[3], 300: None, 301: "", 302: _prose(rng, 20_000)}
    return spark.createDataFrame([(i, t, "en", "web", len(t or ""), "own", 4, 5, 6) for i, t in texts.items()], SCHEMA)


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    docs = _documents(spark)
    docs.write.parquet(f"{folder}/documents.parquet")
    docs.where("doc_id < 200").select("doc_id", (F.col("doc_id") < 100).cast("int").alias("quality")).write.parquet(f"{folder}/labels.parquet")
    return folder


def _kept(rows):
    """Ids that are left; what a stage does not work on must not change."""
    assert all((r["source"], r["score"], r["kept"], r["n_lines"], r["n.words"]) == ("web", "own", 4, 5, 6) for r in rows)
    return {r["doc_id"] for r in rows}


CLEAN = {*range(60), 200, 201, 302}


def test_rules_drop_unusual_and_empty_texts(spark, root):
    assert _kept(corpus_pipeline.reject_unusual_text(spark, _documents(spark), root).collect()) == CLEAN


def test_classifier_drops_poor_texts(spark, root):
    assert _kept(corpus_pipeline.reject_poor_quality(spark, _documents(spark), root).collect()) - {300, 301} == CLEAN


def test_shared_lines_go_and_documents_stay(spark, root):
    rows = corpus_pipeline.drop_shared_lines(spark, _documents(spark), root).collect()
    assert _kept(rows) == {r["doc_id"] for r in _documents(spark).collect()}
    assert all("shared line" not in r["text"] and r["n_chars"] == len(r["text"]) for r in rows)


def test_one_of_each_copy_stays(spark, root):
    assert _kept(corpus_pipeline.keep_one_of_each(spark, _documents(spark), root).collect()) == {*range(60), *range(100, 106), 300, 302}


def test_stages_pass_empty_tables(spark, root):
    empty = _documents(spark).limit(0)
    assert [stage(spark, empty, root).count() for _, stage in corpus_pipeline.STAGES] == [0] * 5


def test_whole_pipeline_packs_one_of_each_clean_document(spark, root):
    pieces = corpus_pipeline.run(spark, root)
    assert {r["doc_id"] for r in pieces.select("doc_id").distinct().collect()} == {*range(60), 302}
    fill = pieces.groupBy("sequence_id").agg(F.sum("length").alias("n"), F.max(F.col("offset") + F.col("length")).alias("end")).collect()
    assert all(r["n"] == r["end"] <= 1024 for r in fill)
