from __future__ import annotations

import random

import duckdb
import numpy as np
import pytest
from helpers import duckdb_query, same_rows

from lumahash.llm import divergence, jobs
from lumahash.llm.transducer import Transducer


def expected(docs):
    con = duckdb.connect()
    con.register("documents", docs.toPandas())
    return con.execute(jobs.divergence_sql()).fetchall()


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_equals_sql_on_tables(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    equal, _, _ = same_rows(jobs.audit_sources(spark, data_dir).collect(), duckdb_query(data_dir, jobs.divergence_sql())[1])
    assert equal


def test_odd_rows_and_parts_of_a_vocabulary(spark, monkeypatch):
    # Made-up words in two languages; one source has no words, one language no kept terms, and ties are common.
    monkeypatch.setattr(divergence, "PART_TERMS", 7)
    monkeypatch.setattr(divergence, "BLOCK_TERMS", 5)
    rng = random.Random(2)
    words = ["Ab", "aB", "é", "É", "été", "abc", "b", "日本", "don't", "x-ray", "İ"] + ["w" + c for c in "abcdefghijklmnopqrst"]
    rows = [(" ".join(rng.choices(words, k=12)), rng.choice(["en", "fr", None]), rng.choice(["a", "b", "é", None, "ab"]), i) for i in range(400)]
    rows += [(None, "en", "silent", 1), ("1 2 3", "en", "silent", 1), ("rare words", "xx", "a", 1), ("", "xx", "b", 1), ("long" * 5000, "en", "a", 1)]
    rows += rows[:5]
    docs = spark.createDataFrame(rows, "text string, lang string, source string, term int").repartition(6)
    equal, got, want = same_rows(divergence.source_divergence(docs).collect(), expected(docs))
    assert equal, (got[:3], want[:3])
    assert divergence.source_divergence(docs.limit(0)).count() == 0


def test_shares_are_exact_beyond_64_bits():
    counts, total = [0, 5, 7 * 10**14, 10**15], 10**15
    assert divergence.shares(np.array(counts), np.int64(total)).tolist() == [10**9 * c // total for c in counts]


def test_transducer_shares_endings_and_numbers_terms():
    terms = sorted(w.encode() for w in ("walked", "walking", "talked", "talking", "talk", "é"))
    machine = Transducer(terms)
    words = terms + [b"walk", b"", b"talkings"]
    ends = np.cumsum([len(w) for w in words])
    found = machine.ordinals(np.frombuffer(b"".join(words), np.uint8), ends - [len(w) for w in words], ends)
    assert found.tolist() == [0, 1, 2, 3, 4, 5, -1, -1, -1]
    assert machine.size == 6 and len(machine.final) == 14     # a tree of these terms has 21 states
