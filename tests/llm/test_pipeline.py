from __future__ import annotations

import random

import corpus_pipeline
import pytest

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"
QUESTION = "A made up question about a river: how many boats pass the old mill in 7 days if 12 pass each day?"


def sentence(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(n))


@pytest.fixture
def folder(spark, tmp_path):
    def write(documents):
        tables = {"documents": (documents, DOCUMENTS), "benchmark": ([(1, QUESTION), (2, None)], "item_id bigint, text string"),
                  "labels": ([(i, 1, 0) for i in range(0, 40, 2)] + [(i, 0, 0) for i in range(100, 140, 2)] + [(None, 1, 0), (3, None, 0)],
                             "doc_id bigint, quality int, toxic int")}
        for name, (rows, schema) in tables.items():
            spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(str(tmp_path / f"{name}.parquet"))
        return str(tmp_path)
    return write


def test_stages_keep_clean_rows_and_drop_the_rest(spark, folder):
    # Made-up documents: good ones, repetitive junk, copies, a shared passage, a changed benchmark question, nulls and repeated rows.
    rng = random.Random(9)
    good = {i: sentence(rng, 120) for i in range(40)}
    passage = sentence(rng, 60)
    good[10] = good[11] = good[12]
    good[20], good[21] = good[20] + " " + passage, good[21] + " " + passage
    good[30] += " " + QUESTION.replace("7", "9").replace("12", "15")
    rows = [(i, text, "en", "made up", len(text)) for i, text in good.items()]
    rows += [(i, "buy now " * 80, "en", "made up", 640) for i in range(100, 140)]
    rows += [(200, None, None, None, None), (201, "", "en", None, 0), rows[5], (None, sentence(rng, 120), "en", "made up", 1)]
    data_dir = folder(rows)
    kept, docs = {}, spark.read.parquet(data_dir + "/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, docs, data_dir)
        assert found.columns == docs.columns
        docs = spark.createDataFrame(found.collect(), DOCUMENTS)
        kept[name] = {r["doc_id"]: r["text"] for r in docs.collect()}
    clean = set(range(40)) | {None}
    assert clean <= set(kept["quality classifier"]) and not set(range(100, 140)) & set(kept["quality classifier"])
    assert set(kept["near duplicates"]) & set(range(40)) == set(range(40)) - {11, 12}
    assert passage not in kept["repeated passages"][20] and kept["repeated passages"][20]
    assert set(kept["benchmark decontamination"]) == set(kept["repeated passages"]) - {30}
    packed = corpus_pipeline.run(spark, data_dir)
    assert {r["doc_id"] for r in packed.select("doc_id").distinct().collect()} == set(kept["benchmark decontamination"])


def test_empty_table(spark, folder):
    assert corpus_pipeline.run(spark, folder([])).count() == 0
