"""The whole corpus pipeline over small tables."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline
from tests.conftest import data_dir


@pytest.mark.parametrize("folder", ["odd"])
def test_pipeline_keeps_columns_and_packs_what_is_left(spark, folder):
    path = os.path.join(data_dir(), folder)
    docs = spark.read.parquet(f"{path}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[1:4]:
        assert stage(spark, docs.limit(0), path).columns == docs.columns
    pieces = corpus_pipeline.run(spark, path)
    kept = pieces.select("doc_id").distinct().count()
    assert 0.5 * docs.count() < kept < docs.count()
    assert pieces.groupBy("doc_id").agg({"length": "sum", "doc_tokens": "max"}).filter("`sum(length)` != `max(doc_tokens)`").isEmpty()
