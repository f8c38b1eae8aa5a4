from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lumahash.llm.suffixes import _shared, remove_repeated_strings
from lumahash.operators import skew


def brute_force(texts, length):
    """Kept bytes, number of bytes and removed runs of every text, from a count of all strings."""
    raw = [(t or "").encode() for t in texts]
    seen = Counter(r[i:i + length] for r in raw for i in range(len(r) - length + 1))
    out = []
    for r in raw:
        gone = bytearray(len(r))
        for i in range(len(r) - length + 1):
            if seen[r[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        edges = [i for i in range(len(r) + 1) if (gone[i - 1] if i else 0) != (gone[i] if i < len(r) else 0)]
        out.append((bytes(b for b, g in zip(r, gone) if not g), len(r), [(a, b - a) for a, b in zip(edges[::2], edges[1::2])]))
    return out


def found(df):
    return [(r["doc_id"], bytes(r["kept"]), r["n_bytes"], [tuple(s) for s in r["removed"]]) for r in df.collect()]


def test_equals_brute_force(odd_docs, odd_rows):
    short = [(i, t[:20000] if t else t) for i, t in odd_rows]
    docs = odd_docs.withColumn("text", F.substring("text", 1, 20000)).withColumn("kept", F.lit("old")).withColumn("first", F.lit(1))
    got = remove_repeated_strings(docs)
    assert got.columns == ["doc_id", "text", "first", "kept", "n_bytes", "removed"]
    assert sorted(map(str, found(got))) == sorted(str((i, *x)) for (i, _), x in zip(short, brute_force([t for _, t in short], 400)))


@pytest.mark.parametrize("length", [12, 25, 60])
def test_edited_copies_periods_and_overlaps(spark, length):
    # Made-up texts: slices of a few lines with small edits, so that repeats begin and end everywhere, and runs of one letter.
    rng = random.Random(length)
    lines = ["".join(rng.choices("abcdé ", k=300)) for _ in range(4)]
    texts = ["x" * 200, "xy" * 90, "", None, lines[0]]
    for _ in range(60):
        text = list("".join(rng.choice(lines)[(a := rng.randrange(250)):a + rng.randrange(150)] for _ in range(3)))
        for _ in range(rng.randrange(4)):
            if text:
                text[rng.randrange(len(text))] = rng.choice("abcdé")
        texts.append("".join(text))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").repartition(5)
    got = sorted(found(remove_repeated_strings(docs, length)))
    assert got == [(i, *x) for i, x in enumerate(brute_force(texts, length))]


def test_only_strings_of_full_length_are_removed(spark):
    # Made-up passages of over 50 words, each shared by two texts: one just too short, one just long enough.
    rng = random.Random(3)
    short, enough = (("".join(rng.choices("abcdefg", k=6)) + " " for _ in range(58)) for _ in range(2))
    short, enough = "".join(short)[:399], "".join(enough)[:400]
    texts = ["1" + short + "2", "3" + short + "4", "5" + enough + "6", "7" + enough + "8"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    assert [(n, removed) for _, _, n, removed in sorted(found(remove_repeated_strings(docs)))] == [
        (401, []), (401, []), (402, [(1, 400)]), (402, [(1, 400)])]


def test_a_large_bucket_is_dealt_to_several_tasks(spark):
    rows = 10 * skew.HOT_ROWS
    suffixes = spark.range(rows).select(F.col("id").alias("text_key"), F.lit(0).alias("at"), F.floor(F.col("id") / rows).alias("key"))
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        got = _shared(suffixes, ["key"], "bucket")
        tasks = [r["count"] for r in got.groupBy(F.input_file_name()).count().collect()]
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert sum(tasks) == rows and got.select("bucket").distinct().count() == 1
    assert max(tasks) <= rows // 2


def test_large_buckets_give_the_same_runs(spark, monkeypatch):
    # Made-up texts that all share one passage, with buckets split from three rows on.
    monkeypatch.setattr(skew.counted_join, "__defaults__", (3,))
    rng = random.Random(8)
    line = "".join(rng.choices("abcdefgh ", k=150))
    texts = ["".join(rng.choices("abcdefgh ", k=rng.randrange(80))) + line[rng.randrange(20):] + str(i) for i in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").repartition(5)
    assert sorted(found(remove_repeated_strings(docs, 40))) == [(i, *x) for i, x in enumerate(brute_force(texts, 40))]


def test_empty_table(no_docs):
    assert remove_repeated_strings(no_docs).count() == 0
