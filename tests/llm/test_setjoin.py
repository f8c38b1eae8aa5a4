from __future__ import annotations

import random

from lumahash.llm import setjoin


def expected(rows):
    """Class and links of every row, by comparing all texts."""
    sets = {}
    for _, text in rows:
        words = (text or "").split()
        sets[text or ""] = {tuple(words[i:i + 5]) for i in range(len(words) - 4)} or {tuple(words)}
    texts = list(sets)
    links = {t: [u for u in texts if u != t and 5 * len(sets[t] & sets[u]) >= 4 * len(sets[t] | sets[u])] for t in texts}
    group = {}
    for t in texts:
        todo = [t]
        while todo:
            u = todo.pop()
            if u not in group:
                group[u] = group[t] if t in group and u != t else t
                todo += links[u]
    least = {}
    for i, text in rows:
        if i is not None:
            least[group[text or ""]] = min(i, least.get(group[text or ""], i))
    return sorted(str((i, least.get(group[text or ""]), len(links[text or ""]))) for i, text in rows)


def classes(docs):
    return sorted(str((r["doc_id"], r["class_id"], r["links"])) for r in setjoin.near_duplicate_classes(docs).collect())


def test_odd_rows(odd_docs, odd_rows, no_docs):
    assert classes(odd_docs) == expected(odd_rows)
    kept = setjoin.one_per_class(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted(r["doc_id"] or 0 for r in kept.collect()) == [0, 1, 4, 7, 8, 9, 10, 11]
    assert setjoin.near_duplicate_classes(no_docs).count() == 0


def test_a_large_group_of_near_copies_loses_no_link(spark):
    # 400 made-up variants of one text, each with one word changed, among unrelated texts.
    rng = random.Random(3)
    base = [f"word{i}" for i in range(120)]
    rows = []
    for i in range(400):
        words = list(base)
        words[rng.randrange(120)] = f"new{i}"
        rows.append((i, " ".join(words)))
    rows += [(1000 + i, " ".join(f"u{i}x{j}" for j in range(50))) for i in range(30)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(5)
    assert classes(docs) == expected(rows)


def test_runs_follow_the_wanted_recall():
    assert setjoin.runs_needed(0.8, 0.9) <= setjoin.runs_needed(0.8, 0.999) <= setjoin.runs_needed(0.7, 0.999)
