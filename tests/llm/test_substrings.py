from __future__ import annotations

import re
from collections import Counter

from pyspark.sql import functions as F

from lumahash.llm.substrings import remove_repeats


def brute_force(texts, length):
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    seen = Counter(tuple(w[i:i + length]) for w in words for i in range(len(w) - length + 1))
    out = []
    for w in words:
        gone = set()
        for i in range(len(w) - length + 1):
            if seen[tuple(w[i:i + length])] > 1:
                gone.update(range(i, i + length))
        out.append((" ".join(x for i, x in enumerate(w) if i not in gone), len(w), len(gone)))
    return out


def test_equals_brute_force(spark, odd_docs, odd_rows):
    got = remove_repeats(odd_docs.withColumn("n_words", F.lit("old")).withColumn("first", F.lit(1)))
    assert got.columns == ["doc_id", "text", "first", "n_words", "n_removed"]
    got = sorted(map(str, (tuple(r) for r in got.select("doc_id", "text", "n_words", "n_removed").collect())))
    assert got == sorted(str((i, *x)) for (i, _), x in zip(odd_rows, brute_force([t for _, t in odd_rows], 35)))


def test_repeats_within_a_text_and_across_batches(spark):
    # "x x x ..." repeats itself at every word; the rest are overlapping slices of one made-up text.
    line = [f"w{i}" for i in range(400)]
    texts = ["x " * 90] + [" ".join(line[i:i + 60]) for i in range(0, 340, 17)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").repartition(7)
    got = sorted((r["doc_id"], r["text"], r["n_words"], r["n_removed"]) for r in remove_repeats(docs).collect())
    assert got == [(i, *x) for i, x in enumerate(brute_force(texts, 35))]


def test_frequent_phrases_with_other_surroundings_stay(spark):
    # Made-up texts around one phrase of 34 words, which is a word too short; two of them go on alike before or after it.
    phrase = " ".join(f"p{i}" for i in range(34))
    texts = [f"{' '.join(f'a{i}x{j}' for j in range(20))} {phrase} {' '.join(f'b{i}x{j}' for j in range(20))}" for i in range(300)]
    texts += [f"left {phrase} one", f"left {phrase} two", f"three {phrase} right", f"four {phrase} right", phrase, None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").repartition(5)
    got = sorted((r["doc_id"], r["text"], r["n_words"], r["n_removed"]) for r in remove_repeats(docs).collect())
    assert got == [(i, *x) for i, x in enumerate(brute_force(texts, 35))]
    assert sum(x[3] for x in got) == 4 * 35


def test_texts_without_repeats_stay_whole(spark):
    texts = [" ".join(f"t{i}x{j}" for j in range(50)) for i in range(6)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").repartition(3)
    got = sorted((r["doc_id"], r["text"], r["n_words"], r["n_removed"]) for r in remove_repeats(docs).collect())
    assert got == [(i, text, 50, 0) for i, text in enumerate(texts)]


def test_other_lengths(spark):
    texts = ["a b c d e f", "x b c d e y", "c d e f", "a b a b a b", "e f g"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").repartition(2)
    for length, seed in ((2, 2), (3, 2), (4, 1), (4, 3)):
        got = sorted((r["doc_id"], r["text"], r["n_words"], r["n_removed"]) for r in remove_repeats(docs, length, seed).collect())
        assert got == [(i, *x) for i, x in enumerate(brute_force(texts, length))]


def test_empty_table(no_docs):
    assert remove_repeats(no_docs).count() == 0
