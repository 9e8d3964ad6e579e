"""The corpus pipeline from documents to packed sequences."""

import os

import corpus_pipeline
from tillwise.llm.queries import read_table


def test_stages_filter_and_pack(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = read_table(spark, folder, "documents")
    packed = corpus_pipeline.run(spark, folder)
    kept = packed.select("doc_id").distinct().count()
    assert 0.5 * docs.count() < kept < docs.count()
    assert packed.join(docs, "doc_id", "left_anti").count() == 0
