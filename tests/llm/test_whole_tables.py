"""The operators over the small tables: which documents are held out, what each result holds, and the corpus from end to end."""

import os
import zlib

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from cartflow.llm import queries


@pytest.fixture(scope="module")
def small():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="module")
def texts(small):
    table = pq.read_table(f"{small}/documents.parquet", columns=["doc_id", "text", "lang"])
    return {r["doc_id"]: r for r in table.to_pylist()}


def part(doc_id, parts):
    return zlib.crc32(str(doc_id).encode()) % parts


def test_quality_of_all_documents(spark, small, texts):
    found = queries.document_quality(spark, small)
    assert found.dtypes == [("doc_id", "bigint"), ("held_out", "boolean"), ("score", "double"), ("predicted", "int")]
    rows = found.collect()
    assert {r.doc_id: r.held_out for r in rows} == {i: part(i, 3) == 1 for i in texts}
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in rows)


def test_languages_of_held_out_documents(spark, small, texts):
    rows = queries.document_languages(spark, small).collect()
    assert {r.doc_id: r.held_out for r in rows} == {i: part(i, 5) == 0 for i in texts}
    unseen = [r.lang_pred == texts[r.doc_id]["lang"] for r in rows if r.held_out and texts[r.doc_id]["lang"]]
    assert sum(unseen) >= 0.9 * len(unseen)


def test_words_taken_by_the_mix(spark, small, texts):
    rows = queries.source_mix(spark, small).collect()
    assert {r.doc_id for r in rows} == set(texts)
    assert all(r.taken == r.size * r.copies and r.taken <= 3 * r.size for r in rows)
    assert sum({r.source: r.target for r in rows}.values()) == pytest.approx(sum(r.size for r in rows))


def test_corpus_from_end_to_end(spark, small, texts):
    found = corpus_pipeline.run(spark, small)
    assert "ids" in found.columns
    rows = found.select("doc_id", "text", "ids").collect()
    assert rows and {r.doc_id for r in rows} <= set(texts)
    assert all(len(r.ids) > 0 for r in rows if r.text)
