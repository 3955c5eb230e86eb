"""The stages of the corpus pipeline on the smallest tables."""

from __future__ import annotations

import corpus_pipeline
from tests.conftest import data_dir


def test_stages_keep_the_columns_and_encode_what_is_left(spark):
    folder = data_dir("sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, left = docs.columns, docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).cache()
        assert docs.columns == columns
        assert 0 < docs.count() <= left
        left = docs.count()
    encoded = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert {(r.doc_id, bytes(r.decoded).decode()) for r in encoded.collect()} == \
        {(r.doc_id, r.text) for r in docs.collect()}
