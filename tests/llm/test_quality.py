from __future__ import annotations

import os
import tracemalloc

from pyspark.sql import functions as F

from lumahash.llm import jobs, quality


def test_held_out_accuracy(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    labels = jobs.table(spark, folder, "labels").where("quality is not null")
    rows = jobs.score_quality(spark, folder).where("held_out").join(labels, "doc_id").select("predicted", "quality").collect()
    assert len(rows) > 50 and sum(r[0] == r[1] for r in rows) / len(rows) > 0.95


def test_odd_rows_and_clashing_names(spark, odd_docs, no_docs):
    labels = spark.createDataFrame([(1, 1), (1, 1), (9, 0), (None, 1), (5, None), (99, 1)], "doc_id bigint, quality int")
    model = quality.fit(odd_docs, labels)
    scored = quality.score(odd_docs.withColumn("score", F.lit("old")).withColumn("label", F.lit(1)), model)
    assert scored.columns == ["doc_id", "text", "label", "score"]
    scores = [r["score"] for r in scored.collect()]
    assert len(scores) == odd_docs.count() and all(0 <= s <= 1 for s in scores)
    assert quality.score(no_docs, model).count() == 0
    unlearned = quality.fit(odd_docs, labels.limit(0))
    assert {r["score"] for r in quality.score(odd_docs, unlearned).collect()} == {0.5}


def test_only_the_model_reaches_the_calling_process(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    docs, labels = jobs.table(spark, folder, "documents"), jobs.table(spark, folder, "labels")
    tracemalloc.start()
    try:
        model = quality.fit(docs, labels)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert model.vectors.any() and peak < 4 * model.vectors.nbytes
