"""Small document tables with the odd rows that real ones have."""

from __future__ import annotations

import random

import pytest


def sentence(rng: random.Random, n: int) -> str:
    """Invented words, so that no two texts share a passage by accident."""
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="session")
def odd_rows():
    """Null and empty texts, white space only, a very long text, repeated rows,
    exact and near copies, a shared passage, null ids and accented letters."""
    rng = random.Random(5)
    base, passage = sentence(rng, 200), sentence(rng, 60)
    near = base.split()
    near[100] = "changed"
    return [(1, base), (2, base), (2, base), (3, " ".join(near)), (4, None), (5, ""), (6, " \n\t "), (None, sentence(rng, 50)),
            (7, sentence(rng, 30) + " " + passage), (8, passage + "\n" + sentence(rng, 40)), (9, "one two three"),
            (10, sentence(rng, 60000)), (11, "Été, déjà vu. Don't STOP <|endoftext|>! " * 30), (12, "one two three")]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    return spark.createDataFrame(odd_rows, "doc_id bigint, text string").repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], "doc_id bigint, text string")
