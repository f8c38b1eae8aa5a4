"""Near-duplicate join, band index and connected components against brute force."""

from __future__ import annotations

import numpy as np
import pytest

from lumahash.operators import imaging as im
from lumahash.operators import neardup


def made_up_hashes(seed: int = 7):
    """Random 256-bit hashes with planted neighbours at distances 0..12 and a hot
    group of identical and nearly identical hashes (made up for the test)."""
    rng = np.random.default_rng(seed)
    bits = [rng.integers(0, 2, 256).astype(np.uint8) for _ in range(40)]
    for d in range(13):
        b = bits[d].copy()
        b[rng.choice(256, size=d, replace=False)] ^= 1
        bits.append(b)
    hot = rng.integers(0, 2, 256).astype(np.uint8)
    bits += [hot.copy() for _ in range(25)]
    for d in (1, 2, 3, 8, 9):
        b = hot.copy()
        b[rng.choice(256, size=d, replace=False)] ^= 1
        bits.append(b)
    # Differences spread one per 32-bit band: missed by 8 bands, found by 9.
    spread = bits[5].copy()
    spread[[3, 35, 67, 99, 131, 163, 195, 227]] ^= 1
    bits.append(spread)
    return [(i * 10 + 3, b) for i, b in enumerate(bits)]


def brute_pairs(items, t):
    out = set()
    for i in range(len(items)):
        for j in range(i + 1, len(items)):
            d = int((items[i][1] != items[j][1]).sum())
            if d <= t:
                a, b = sorted((items[i][0], items[j][0]))
                out.add((a, b, d))
    return out


@pytest.fixture(scope="module")
def hashes(spark):
    items = made_up_hashes()
    df = spark.createDataFrame([(pid, im.bits_to_hex(b)) for pid, b in items], "picture_id long, hash_hex string")
    return items, df.repartition(3)


def test_exact_pairs_equal_brute_force(hashes):
    items, df = hashes
    got = [tuple(r) for r in neardup.near_duplicate_pairs(df, 8).collect()]
    assert len(got) == len(set(got))
    assert set(got) == brute_pairs(items, 8)


def test_approximate_pairs_are_exact_subset(hashes):
    items, df = hashes
    exact = brute_pairs(items, 8)
    got = {tuple(r) for r in neardup.near_duplicate_pairs(df, 8, nbands=8).collect()}
    assert got <= exact and len(got) >= 0.9 * len(exact)


def test_band_index_law(hashes):
    items, df = hashes
    index = neardup.band_index(df, 8).collect()
    bands = {}
    for r in index:
        bands.setdefault(r.picture_id, {})[r.band] = r.band_value
    for a, b, d in brute_pairs(items, 7):
        assert any(bands[a][k] == bands[b][k] for k in range(8))
    pid, bits = items[0]
    assert bands[pid][0] == int("".join(map(str, bits[:32])), 2)


def test_components_equal_union_find(spark, hashes):
    items, df = hashes
    edges = neardup.near_duplicate_pairs(df, 8)
    got = {r.picture_id: r.cluster_id for r in neardup.connected_components(df.select("picture_id"), edges).collect()}
    parent = {pid: pid for pid, _ in items}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b, _ in brute_pairs(items, 8):
        ra, rb = find(a), find(b)
        parent[max(ra, rb)] = min(ra, rb)
    expected = {}
    for pid, _ in items:
        expected.setdefault(find(pid), []).append(pid)
    want = {pid: min(members) for members in expected.values() for pid in members}
    assert got == want


def test_chain_is_one_component(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(1, 40)], "a_id long, b_id long")
    nodes = spark.range(1, 41).withColumnRenamed("id", "picture_id")
    got = {r.cluster_id for r in neardup.connected_components(nodes, edges).collect()}
    assert got == {1}


def test_salted_join_keeps_every_pair_once(spark):
    from lumahash.operators.skew import salted_join

    # A made-up hot key (3000 rows) and a cold one, split with a low threshold.
    left = spark.createDataFrame([(i, "hot" if i < 3000 else "cold%d" % (i % 7)) for i in range(3100)], "id1 long, k string")
    right = spark.createDataFrame([(j, "hot" if j < 40 else "cold%d" % (j % 7)) for j in range(60)], "id2 long, k string")
    got = salted_join(left, right, ["k"], salt_by="id1", hot_rows=100)
    plain = left.join(right, "k")
    assert got.count() == plain.count()
    assert sorted(got.select("id1", "id2").collect()) == sorted(plain.select("id1", "id2").collect())


def test_pairs_exact_with_hot_hash_split(spark, hashes, monkeypatch):
    import lumahash.operators.skew as skew

    items, df = hashes
    monkeypatch.setattr(skew, "HOT_ROWS", 5)
    monkeypatch.setattr(skew.salted_join, "__defaults__", (5,))
    got = [tuple(r) for r in neardup.near_duplicate_pairs(df, 8).collect()]
    assert len(got) == len(set(got)) and set(got) == brute_pairs(items, 8)
