"""Held-out accuracy of the quality network, and its odd inputs."""

import numpy as np

from halfstep.llm.quality_model import INPUTS, chunks, document_quality, good_documents, train


def test_chunks_cover_the_text():
    data = np.frombuffer(b"ab" * 200 + b"z" * 5, np.uint8)
    seen, first = chunks(data, np.array([0, 400, 400, 405]))
    assert list(np.diff(first)) == [3, 1, 1] and seen.shape == (5, INPUTS)
    assert np.allclose(seen[0, 97:99], 0.5) and seen[0, 257] > 0.98 and seen[3].sum() == 0 and seen[4, 122] == 1


def test_held_out_accuracy(spark, data_dir):
    rows = document_quality(spark, f"{data_dir}/sf0.01").join(spark.read.parquet(f"{data_dir}/sf0.01/labels.parquet"), "doc_id").where("held_out and quality is not null").collect()
    assert len(rows) > 40 and np.mean([r.predicted == r.quality for r in rows]) > 0.9


def test_odd_rows(spark, documents, prose):
    rows = [(k, prose(k, 40) if k % 2 else "junk!! " * 60) for k in range(200)] + [(300, None), (301, ""), (None, prose(1, 50)), (303, prose(2, 60_000))]
    table = documents(rows).selectExpr("*", "1 as score", "2 as quality")
    labels = spark.createDataFrame([(k, k % 2) for k in range(200)] + [(3, 1), (None, 1), (5, None)], "doc_id long, quality int")
    net = train(table, labels)
    kept = good_documents(table, net)
    assert kept.columns == table.columns and {1, 3, 5, 199} <= {r.doc_id for r in kept.collect()} and not kept.where("doc_id in (2, 4, 198)").count()
    assert good_documents(documents([]), train(documents([]), labels.limit(0))).count() == 0
