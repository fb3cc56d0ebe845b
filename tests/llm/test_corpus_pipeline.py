"""The pipeline on stored tables: columns, order and effect of its stages."""

from __future__ import annotations

import os
import sys

import pytest

sys.path.insert(0, os.path.join(os.path.dirname(__file__), "..", ".."))

import corpus_pipeline


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_each_stage_keeps_rows_of_the_one_before(spark, root, name):
    tables = os.path.join(root, name)
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for k, (_, stage) in enumerate(corpus_pipeline.STAGES):
        kept = corpus_pipeline.saved(stage(spark, docs, tables), "stage")
        assert 0 < kept.count() <= docs.count()
        assert kept.select("doc_id").subtract(docs.select("doc_id")).isEmpty()
        assert k == 4 or kept.columns == docs.columns
        docs = kept
    assert docs.where("n_tokens = 0").isEmpty()
    assert corpus_pipeline.saved(corpus_pipeline.keep_one_of_each(spark, spark.read.parquet(f"{tables}/documents.parquet").limit(0), tables), "none").isEmpty()
