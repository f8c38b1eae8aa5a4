"""Label handling and the accuracy table against brute force on built pairs."""

from __future__ import annotations

import datetime

from lumahash.operators import labels as L


def test_latest_label_per_unordered_pair(spark):
    t = datetime.datetime(2024, 1, 1)
    # Made-up labels: a reversed relabel, a tie broken by pair_id, a null and a self pair.
    rows = [(1, 5, 9, 1, "ann", t), (2, 9, 5, 0, "bob", t + datetime.timedelta(days=1)),
            (3, 2, 3, 1, "ann", t), (4, 3, 2, 0, "cy", t),
            (5, 7, 8, None, "ann", t), (6, 4, 4, 1, "ann", t)]
    df = spark.createDataFrame(rows, "pair_id long, left_id long, right_id long, same byte, labeller string, "
                                     "labelled_at timestamp_ntz")
    got = {(r.a_id, r.b_id): r.same for r in L.latest_labels(df).collect()}
    assert got == {(5, 9): 0, (2, 3): 0}
    conflicts = {(r.a_id, r.b_id): (r.n_same, r.n_different, r.n_labellers) for r in L.label_conflicts(df).collect()}
    assert conflicts == {(5, 9): (1, 1, 2), (2, 3): (1, 1, 2)}


def test_accuracy_table_equals_brute_force(spark):
    import random

    rnd = random.Random(3)
    pairs = [(i, i + 1000, rnd.randint(0, 1), rnd.randint(0, 140), rnd.randint(0, 140)) for i in range(300)]
    df = spark.createDataFrame(pairs, "a_id long, b_id long, same int, precise_distance int, fast_distance int")
    table = {(r.profile, r.threshold): r for r in L.accuracy_table(df).collect()}
    assert len(table) == 2 * 129
    for profile, col in (("precise", 3), ("fast", 4)):
        for t in range(129):
            tp = sum(1 for p in pairs if p[2] == 1 and p[col] <= t)
            fp = sum(1 for p in pairs if p[2] == 0 and p[col] <= t)
            fn = sum(1 for p in pairs if p[2] == 1 and p[col] > t)
            tn = sum(1 for p in pairs if p[2] == 0 and p[col] > t)
            r = table[(profile, t)]
            assert (r.tp, r.fp, r.fn, r.tn) == (tp, fp, fn, tn)
            assert r.precision == (tp / (tp + fp) if tp + fp else None)
    best = {r.profile: r for r in L.best_thresholds(L.accuracy_table(df)).collect()}
    for profile in ("precise", "fast"):
        rows = [table[(profile, t)] for t in range(129)]
        f1 = [2 * r.tp / (2 * r.tp + r.fp + r.fn) for r in rows]
        assert best[profile].threshold == max(range(129), key=lambda t: (f1[t], -t))
        assert best[profile].n_pairs == 300


def test_empty_pairs_give_full_grid(spark):
    df = spark.createDataFrame([], "a_id long, b_id long, same int, precise_distance int, fast_distance int")
    rows = L.accuracy_table(df).collect()
    assert len(rows) == 258 and all(r.tp == 0 and r.precision is None for r in rows)


def test_previous_in_group_across_chunks(spark):
    import random

    from pyspark.sql import functions as F

    from lumahash.operators.ordering import previous_in_group

    rnd = random.Random(9)
    # Made-up events: one hot key over many days, a few cold keys.
    rows = [(i, "hot" if i % 3 else "k%d" % (i % 5), rnd.randint(0, 20), i * 7 % 1000) for i in range(600)]
    df = spark.createDataFrame(rows, "event_id long, path string, day int, picture_id long")
    got = {r.event_id: (r.prev, r.has_prev) for r in
           previous_in_group(df, "path", ["day", "event_id"], "picture_id", F.col("day"), out="prev").collect()}
    expected = {}
    by_key = {}
    for r in sorted(rows, key=lambda r: (r[1], r[2], r[0])):
        prev = by_key.get(r[1])
        expected[r[0]] = (prev[3] if prev else None, prev is not None)
        by_key[r[1]] = r
    assert got == expected
