"""The stages over planted documents, and over odd rows one by one."""

import pytest

import corpus_pipeline
from tests.conftest import data_root

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def tables():
    return f"{data_root()}/sf0.001"


def test_each_stage_takes_odd_rows(spark, odd_documents, no_documents, tables, vocabulary):
    for docs in (odd_documents, no_documents):
        for name, stage in corpus_pipeline.STAGES:
            out = stage(spark, docs, tables)
            if name != corpus_pipeline.STAGES[-1][0]:
                assert out.columns == docs.columns, name
            out.write.format("noop").mode("overwrite").save()


def test_columns_named_like_added_ones_keep_their_values(spark, odd_documents, tables):
    docs = odd_documents.selectExpr("*", "cast(doc_id as string) N_lines", "-1 n_dropped")
    for stage in (corpus_pipeline.keep_good_text, corpus_pipeline.drop_shared_lines):
        rows = stage(spark, docs, tables).collect()
        assert rows and all((r.score, r.N_lines, r.n_dropped) == (0.25, None if r.doc_id is None else str(r.doc_id), -1) for r in rows)


def test_run_packs_what_the_filters_keep(spark, tables, vocabulary):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    ids = {r.doc_id for r in corpus_pipeline.run(spark, tables).select("doc_id").distinct().collect()}
    assert 0 < len(ids) < docs.count()
