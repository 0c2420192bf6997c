"""The quality classifier: held-out accuracy and odd rows."""

import os

from pyspark.sql import functions as F

from pricelens.llm.quality import fit_quality_model, score_quality
from pricelens.llm.queries import document_quality
from tests.conftest import data_root


def test_held_out_documents_are_ranked_well(spark):
    tables = os.path.join(data_root(), "sf0.01")
    labels = spark.read.parquet(f"{tables}/labels.parquet").where("quality in (0, 1)")
    rows = document_quality(spark, tables).where("held_out").join(labels, "doc_id").select("score", "quality").collect()
    good, bad = ([r.score for r in rows if r.quality == q] for q in (1, 0))
    above = sum((g > b) + (g == b) / 2 for g in good for b in bad)
    assert above / (len(good) * len(bad)) > 0.9


def test_odd_rows(spark, odd_documents, odd_rows, no_documents):
    labels = spark.createDataFrame([(4, 1), (5, 1), (6, 0), (7, 0), (8, 0), (9, None), (10, 7), (None, 1), (99, 1)], "doc_id long, quality int")
    for given in (labels, labels.limit(0)):
        model = fit_quality_model(odd_documents, given)
        scored = score_quality(odd_documents, model)
        assert set(scored.columns) == set(odd_documents.columns)
        assert scored.where(F.col("score").between(0, 1)).count() == len(odd_rows)
        assert score_quality(no_documents, model).count() == 0
    assert {r.score for r in scored.select("score").collect()} == {0.5}
