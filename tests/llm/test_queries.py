"""The jobs over the corpus tables and the whole pipeline, on tables with nulls and repeated rows."""

from __future__ import annotations

import pytest

import corpus_pipeline
from tripstack.llm import queries


@pytest.mark.parametrize(
    "job", [queries.find_personal_data, queries.document_tokens, queries.document_languages, queries.toxic_documents, queries.document_quality]
)
def test_every_document_gets_one_row(spark, data_root, job):
    data = str(data_root / "odd")
    ids = [r.doc_id for r in queries.table(spark, data, "documents").select("doc_id").collect()]
    assert sorted(r.doc_id for r in job(spark, data).collect()) == sorted(ids)


def test_pages_keep_their_rows(spark, data_root):
    data = str(data_root / "odd")
    rows = queries.page_texts(spark, data).collect()
    assert len(rows) == queries.table(spark, data, "pages").count()
    assert all(r.n_chars == len(r.text) for r in rows)


def test_pipeline_keeps_columns_and_packs_what_is_left(spark, data_root):
    data = str(data_root / "odd")
    docs = queries.table(spark, data, "documents")
    left = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, left, data)
        assert left.columns == docs.columns
        left = left.checkpoint()
    packed = {r.doc_id for r in corpus_pipeline.run(spark, data).select("doc_id").distinct().collect()}
    assert packed == {r.doc_id for r in left.select("doc_id").collect()}
    assert 0 < len(packed) < docs.count()
