"""Every stage of the corpus pipeline on odd rows: no id, repeated ids and rows, no text, and columns named like the stages' own.

All texts are made up for the tests.
"""

import os
from collections import Counter

import pytest

import corpus_pipeline
from feedrank.llm import jobs, mixing

SCHEMA = "doc_id long, text string, lang string, source string, row long, times string, copies long, id long, kept boolean"
LONG = " ".join(f"word{i}" for i in range(50))
ROWS = [(i, text, "en", source, 70 + i if i else None, "t", 5, 9, False) for i, text, source in [
    (1, LONG, "a"), (1, LONG, "a"), (None, LONG, "b"), (2, LONG + " more", "a"), (5, "another text under an old id", "a"), (5, LONG, None),
    (None, None, None), (3, "", "b"), (3, " ", "b"), (4, "Short.", "a"), (None, "a quite different text of seven words", "a"), (6, "word " * 30_000, "b")]]


@pytest.fixture()
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.mark.parametrize("stage", [corpus_pipeline.good_documents, corpus_pipeline.civil_documents])
def test_classifier_stages_judge_each_row_by_its_text(spark, docs, folder, stage):
    got = stage(spark, docs, folder)
    assert got.schema == docs.schema
    left, every = Counter(map(tuple, got.collect())), Counter(ROWS)
    assert left <= every
    fate = {}
    for row, n in every.items():
        assert left[row] in (0, n) and fate.setdefault(row[1] or "", left[row] > 0) == (left[row] > 0)
    if stage is corpus_pipeline.civil_documents:
        assert left == every


def test_one_row_of_each_group_of_copies_stays(spark, docs, folder):
    got = corpus_pipeline.distinct_documents(spark, docs, folder)
    assert got.schema == docs.schema
    left = Counter(map(tuple, got.collect()))
    copies = [r for r in ROWS if (r[1] or "").startswith("word0")]
    assert sum(left[r] for r in set(copies)) == 1
    assert all(left[r] == 1 for r in ROWS if r not in copies)


def test_mixing_counts_rows_not_ids(spark, folder):
    rows = [(None if i % 3 == 0 else i % 7, f"text{i}" + " word" * i, "ab"[i % 2], i, i, "x") for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, row long, copies long, times string")
    wanted = {r["id"]: r["copies"] for r in mixing.mix_sources(docs, id_col="text").collect() if r["copies"]}
    got = corpus_pipeline.mixed_documents(spark, docs, folder)
    assert got.schema == docs.schema
    got = got.collect()
    assert Counter(r["text"] for r in got) == wanted and {tuple(r) for r in got} <= set(rows)


def test_encoding_has_a_row_for_each_document(spark, docs, folder):
    got = corpus_pipeline.encoded_documents(spark, docs, folder).collect()
    assert Counter(r["doc_id"] for r in got) == Counter(r[0] for r in ROWS)
    assert all(len(r["ids"]) == 4 * r["n_tokens"] for r in got) and sum(r["n_tokens"] == 0 for r in got) == 3


def test_stages_pass_no_rows_through(spark, folder):
    docs = spark.createDataFrame([], SCHEMA)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).collect() == []


def test_the_whole_pipeline_keeps_known_documents(spark, folder):
    got = corpus_pipeline.run(spark, folder)
    known = {r["doc_id"] for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id").collect()}
    rejected = {r["doc_id"] for r in jobs.quality_scores(spark, folder).where("predicted = 0").collect()}
    found = {r["doc_id"] for r in got.collect()}
    assert found and found <= known - rejected
