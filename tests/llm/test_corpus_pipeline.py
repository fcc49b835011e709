"""The whole pipeline over the smallest tables."""

import os
import sys

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))

from corpus_pipeline import STAGES, run


def test_stages_take_effect(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    out = run(spark, folder)
    assert out.columns == [*docs.columns, "shard"] and 0 < out.select("doc_id").distinct().count() < docs.count()
    for _, stage in STAGES:
        empty = stage(spark, docs.limit(0), folder)
        assert empty.count() == 0 and set(docs.columns) <= set(empty.columns)
