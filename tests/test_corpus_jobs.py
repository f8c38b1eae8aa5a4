"""Corpus, reference and label jobs against plain-Python versions over the same tables."""

from __future__ import annotations

import csv
import os
import re
import unicodedata
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from lumahash.operators import imaging as im
from lumahash.plans import corpus, events, fingerprints, labels, neardup, reference

FOLDERS = ["sf0.01", "odd"]


def _rows(data_dir, name):
    return pq.read_table(os.path.join(data_dir, name + ".parquet")).to_pylist()


def _valid(img):
    return (img is not None and (img["height"] or 0) >= 1 and (img["width"] or 0) >= 1
            and img["nChannels"] in (1, 3, 4) and img["data"] is not None
            and len(img["data"]) == img["height"] * img["width"] * img["nChannels"])


def _hash(img, profile="precise", k=16):
    rgb = im.to_rgb(img["data"], img["height"], img["width"], img["nChannels"], "bgr")
    return im.bits_to_hex(im.hash_bits(rgb, profile, k))


_CACHE = {}


def python_hashes(data_dir):
    if data_dir not in _CACHE:
        pics = _rows(data_dir, "pictures")
        _CACHE[data_dir] = (pics, {p["picture_id"]: (_hash(p["image"]), _hash(p["image"], "fast"))
                                   for p in pics if _valid(p["image"])})
    return _CACHE[data_dir]


def dist(a, b):
    return bin(int(a, 16) ^ int(b, 16)).count("1")


@pytest.fixture(params=FOLDERS)
def data_dir(request, data_root):
    return os.path.join(data_root, request.param)


def test_hash_pictures(spark, data_dir):
    pics, hashes = python_hashes(data_dir)
    got = {r.picture_id: r for r in fingerprints.hash_pictures(spark, data_dir).collect()}
    assert set(got) == {p["picture_id"] for p in pics}
    for pid, r in got.items():
        exp = hashes.get(pid)
        assert r.hash_hex == (exp[0] if exp else None)
        assert (r.error is None) == (exp is not None)
        assert r.profile == "precise" and r.hash_size == 16


def test_exact_duplicates_and_balance(spark, data_dir):
    pics, hashes = python_hashes(data_dir)
    origin = {p["picture_id"]: p["image"]["origin"] for p in pics if p["image"] is not None}
    groups = defaultdict(list)
    for pid, (h, _) in hashes.items():
        groups[h].append(pid)
    expected = {h: (len(ids), len({origin[i] for i in ids}), min(ids)) for h, ids in groups.items() if len(ids) > 1}
    got = {r.hash_hex: (r.n_pictures, r.n_origins, r.min_picture_id)
           for r in corpus.exact_duplicate_groups(spark, data_dir).collect()}
    assert got == expected
    balance = {r.position: (r.ones, r.n) for r in corpus.bit_balance(spark, data_dir).collect()}
    bits = [format(int(h, 16), "0256b") for h, _ in hashes.values()]
    assert balance == {p: (sum(b[p] == "1" for b in bits), len(bits)) for p in range(256)}


def test_album_summary(spark, data_dir):
    pics, hashes = python_hashes(data_dir)
    albums = {a["album_id"]: a["name"] for a in _rows(data_dir, "albums")}
    stats = defaultdict(lambda: [0, 0, set()])
    for p in pics:
        key = p["album_id"] if p["album_id"] in albums else None
        s = stats[key]
        s[0] += 1
        if p["picture_id"] in hashes:
            s[1] += 1
            s[2].add(hashes[p["picture_id"]][0])
    expected = {}
    for aid, name in albums.items():
        n, v, d = stats.get(aid, [0, 0, set()])
        expected[aid] = (name.strip() if name is not None else None, n, v, len(d))
    if None in stats:
        n, v, d = stats[None]
        expected[None] = (None, n, v, len(d))
    got = {r.album_id: (r.name, r.n_pictures, r.n_valid, r.n_distinct_hashes)
           for r in corpus.album_duplicate_summary(spark, data_dir).collect()}
    assert got == expected


def test_near_duplicate_pairs_and_clusters(spark, data_dir):
    _, hashes = python_hashes(data_dir)
    ids = sorted(hashes)
    expected = {(a, b, dist(hashes[a][0], hashes[b][0])) for i, a in enumerate(ids) for b in ids[i + 1:]
                if dist(hashes[a][0], hashes[b][0]) <= 8}
    got = [tuple(r) for r in neardup.near_duplicate_pairs(spark, data_dir).collect()]
    assert len(got) == len(set(got)) and set(got) == expected
    parent = {i: i for i in ids}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b, _ in expected:
        ra, rb = find(a), find(b)
        parent[max(ra, rb)] = min(ra, rb)
    comp = defaultdict(list)
    for i in ids:
        comp[find(i)].append(i)
    want = {i: (min(m), len(m)) for m in comp.values() for i in m}
    got_c = {r.picture_id: (r.cluster_id, r.cluster_size) for r in neardup.near_duplicate_clusters(spark, data_dir).collect()}
    assert got_c == want


def _parse(value, k):
    if value is None:
        return None
    t = value.strip()
    if t.startswith("["):
        b = re.sub(r"[\[\]\s]", "", t)
        if not re.fullmatch("[01]+", b) or len(b) != k * k:
            return None
        n = int(b, 2)
    else:
        if not re.fullmatch("[0-9a-fA-F]+", t) or len(t) != (k * k + 3) // 4:
            return None
        n = int(t, 16)
        if n >> (k * k):
            return None
    return format(n, "0%dx" % ((k * k + 3) // 4))


def test_read_reference_hashes(spark, data_dir):
    refs = _rows(data_dir, "reference_hashes")
    got = {r.ref_id: r for r in reference.read_reference_hashes(spark, data_dir).collect()}
    for r in refs:
        g = got[r["ref_id"]]
        key = r["image_key"].strip()
        key = key[len("file://"):] if key.startswith("file://") else key
        assert g.image_path == key
        exp = _parse(r["hash_value"], r["hash_size"])
        assert g.hash_hex == exp
        assert (g.error is None) == (exp is not None)


def test_verify_golden_hashes(spark, data_dir):
    pics, _ = python_hashes(data_dir)
    latest = {}
    for p in pics:
        if p["image"] is None:
            continue
        o = p["image"]["origin"]
        o = o[len("file://"):] if o.startswith("file://") else o
        if o not in latest or (p["ingested_at"], p["picture_id"]) > (latest[o]["ingested_at"], latest[o]["picture_id"]):
            latest[o] = p
    got = {r.ref_id: (r.picture_id, r.status, r.distance) for r in reference.verify_golden_hashes(spark, data_dir).collect()}
    for r in _rows(data_dir, "reference_hashes"):
        key = r["image_key"].strip()
        key = key[len("file://"):] if key.startswith("file://") else key
        p = latest.get(key)
        stored = _parse(r["hash_value"], r["hash_size"])
        profile = r["profile"] or "fast"
        if stored is None or (p is not None and not _valid(p["image"])):
            exp = (p["picture_id"] if p else None, "error", None)
        elif p is None:
            exp = (None, "missing", None)
        else:
            actual = _hash(p["image"], profile, r["hash_size"])
            d = dist(actual, stored)
            exp = (p["picture_id"], "match" if d == 0 else "mismatch", d)
        assert got[r["ref_id"]] == exp


def test_label_jobs(spark, data_dir):
    _, hashes = python_hashes(data_dir)
    raw = _rows(data_dir, "pair_labels")
    dists = {r.pair_id: (r.precise_distance, r.fast_distance) for r in labels.pair_distances(spark, data_dir).collect()}
    for r in raw:
        a, b = hashes.get(r["left_id"]), hashes.get(r["right_id"])
        exp = (dist(a[0], b[0]), dist(a[1], b[1])) if a and b else (None, None)
        assert dists[r["pair_id"]] == exp
    latest = {}
    for r in raw:
        key = (min(r["left_id"], r["right_id"]), max(r["left_id"], r["right_id"]))
        if key not in latest or (r["labelled_at"], r["pair_id"]) > (latest[key]["labelled_at"], latest[key]["pair_id"]):
            latest[key] = r
    pairs = [(k, v["same"]) for k, v in latest.items()
             if v["same"] is not None and k[0] != k[1] and k[0] in hashes and k[1] in hashes]
    hist = Counter()
    for (a, b), same in pairs:
        hist[("precise", same, dist(hashes[a][0], hashes[b][0]))] += 1
        hist[("fast", same, dist(hashes[a][1], hashes[b][1]))] += 1
    got = {(r.profile, r.same, r.distance): r.n_pairs for r in labels.distance_histogram_labelled(spark, data_dir).collect()}
    assert got == dict(hist)
    errors = {(r.a_id, r.b_id): r.kind for r in labels.labelled_errors_at_threshold(spark, data_dir).collect()}
    want = {}
    for (a, b), same in pairs:
        d = dist(hashes[a][0], hashes[b][0])
        if same == 0 and d <= 8:
            want[(a, b)] = "false_match"
        elif same == 1 and d > 8:
            want[(a, b)] = "missed_match"
    assert errors == want


def test_classifier_beats_plain_distance(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.1")
    scored = {(r.a_id, r.b_id): r.p_same for r in labels.pair_match_classifier(spark, data_dir).collect()}
    pairs = {(r.a_id, r.b_id): (r.same, r.precise_distance) for r in labels.labelled_pairs(spark, data_dir).collect()}
    held = [k for k in pairs if (k[0] + k[1]) % 4 == 0]
    assert set(scored) == set(held)

    def auc(score):
        pos = [score[k] for k in held if pairs[k][0] == 1]
        neg = [score[k] for k in held if pairs[k][0] == 0]
        wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
        return wins / (len(pos) * len(neg))

    baseline = {k: 256 - pairs[k][1] for k in held}
    assert all(0.0 <= v <= 1.0 for v in scored.values())
    assert auc(scored) >= auc(baseline) - 0.01


def test_approximate_jobs_within_stated_error(spark, data_dir):
    exact = {tuple(r) for r in neardup.near_duplicate_pairs(spark, data_dir).collect()}
    approx = [tuple(r) for r in neardup.approx_near_duplicate_pairs(spark, data_dir).collect()]
    assert len(set(approx)) == len(approx) and set(approx) <= exact
    assert len(approx) >= 0.95 * len(exact)
    _, hashes = python_hashes(data_dir)
    pics = {p["picture_id"]: p["album_id"] for p in _rows(data_dir, "pictures")}
    per_album = defaultdict(set)
    counts = Counter()
    for pid, (h, _) in hashes.items():
        per_album[pics[pid]].add(h)
        counts[pics[pid]] += 1
    got = {r.album_id: (r.approx_distinct, r.n_valid) for r in corpus.approx_distinct_hashes(spark, data_dir).collect()}
    assert set(got) == set(per_album)
    for album, hs in per_album.items():
        assert abs(got[album][0] - len(hs)) <= 0.05 * len(hs) and got[album][1] == counts[album]


def test_daily_backfill_reruns_replace_only_their_day(spark, data_dir, tmp_path):
    out = str(tmp_path / "daily")
    full = sorted(tuple(r) for r in corpus.daily_fingerprint_backfill(spark, data_dir, out_path=out).collect())
    days = sorted({r[1] for r in full})
    again = sorted(tuple(r) for r in corpus.daily_fingerprint_backfill(spark, data_dir, days=[days[0]],
                                                                        out_path=out).collect())
    assert again == full
    _, hashes = python_hashes(data_dir)
    assert {r[0]: r[2] for r in full} == {p["picture_id"]: (hashes[p["picture_id"]][0] if p["picture_id"] in hashes
                                                           else None) for p in _rows(data_dir, "pictures")}


def test_search_reference_hashes_finds_planted_hashes(spark, data_root, tmp_path):
    import datetime

    import pyarrow as pa

    src = os.path.join(data_root, "sf0.01")
    pics, hashes = python_hashes(src)
    os.symlink(os.path.join(src, "pictures.parquet"), tmp_path / "pictures.parquet")
    rng = np.random.default_rng(4)
    rows = []
    for i, pid in enumerate(sorted(hashes)[:12]):
        for profile, col in (("precise", 0), (None, 1)):
            bits = np.array(list(format(int(hashes[pid][col], 16), "0256b")), dtype=int)
            flips = rng.choice(256, size=i, replace=False)
            bits[flips] ^= 1
            value = format(int("".join(map(str, bits)), 2), "064x")
            # Made-up stored rows: upper-case hex, the printed form, and a size-8 row that is ignored.
            rows.append((len(rows), "/made/up/%d" % i, value.upper() if i % 2 else value, profile, 16))
    rows.append((len(rows), "/made/up/x", "0" * 16, "precise", 8))
    t = datetime.datetime(2024, 1, 1)
    pq.write_table(pa.table({
        "ref_id": pa.array([r[0] for r in rows], pa.int64()), "image_key": [r[1] for r in rows],
        "hash_value": [r[2] for r in rows], "profile": [r[3] for r in rows],
        "hash_size": pa.array([r[4] for r in rows], pa.int32()),
        "recorded_at": pa.array([t] * len(rows), pa.timestamp("us"))}), tmp_path / "reference_hashes.parquet")
    got = {tuple(r) for r in reference.search_reference_hashes(spark, str(tmp_path)).collect()}
    expected = set()
    for ref_id, _, value, profile, k in rows:
        if k != 16:
            continue
        col = 0 if profile == "precise" else 1
        for pid, hs in hashes.items():
            d = dist(hs[col], value.lower())
            if d <= 8:
                expected.add((ref_id, pid, d))
    assert got == expected and len(expected) >= 12


def test_nearest_neighbours_within(spark, data_dir):
    _, hashes = python_hashes(data_dir)
    ids = sorted(hashes)
    expected = {}
    for a in ids:
        near = sorted((dist(hashes[a][0], hashes[b][0]), b) for b in ids if b != a
                      and dist(hashes[a][0], hashes[b][0]) <= 8)[:5]
        for rank, (d, b) in enumerate(near, 1):
            expected[(a, rank)] = (b, d)
    got = {(r.picture_id, r.rank): (r.neighbour_id, r.distance)
           for r in neardup.nearest_neighbours_within(spark, data_dir).collect()}
    assert got == expected


def test_reconcile_fingerprints(spark, data_dir):
    pics, hashes = python_hashes(data_dir)
    latest = {}
    for p in pics:
        if p["image"] is None:
            continue
        o = p["image"]["origin"]
        o = o[len("file://"):] if o.startswith("file://") else o
        if o not in latest or (p["ingested_at"], p["picture_id"]) > (latest[o]["ingested_at"], latest[o]["picture_id"]):
            latest[o] = p
    current = {}
    for r in _rows(data_dir, "reference_hashes"):
        if r["profile"] != "precise" or r["hash_size"] != 16 or _parse(r["hash_value"], 16) is None:
            continue
        key = r["image_key"].strip()
        key = key[len("file://"):] if key.startswith("file://") else key
        if key not in current or (r["recorded_at"], r["ref_id"]) > (current[key]["recorded_at"], current[key]["ref_id"]):
            current[key] = r
    expected = {}
    for path in set(latest) | set(current):
        p, r = latest.get(path), current.get(path)
        actual = hashes[p["picture_id"]][0] if p is not None and p["picture_id"] in hashes else None
        if p is None:
            expected[path] = ("missing", None, r["ref_id"], None)
        elif r is None:
            expected[path] = ("unexpected", None, None, p["picture_id"])
        elif actual is None:
            expected[path] = ("error", None, r["ref_id"], p["picture_id"])
        else:
            d = dist(actual, _parse(r["hash_value"], 16))
            expected[path] = ("match" if d == 0 else "mismatch", d, r["ref_id"], p["picture_id"])
    got = {r.path: (r.status, r.distance, r.ref_id, r.picture_id)
           for r in reference.reconcile_fingerprints(spark, data_dir).collect()}
    assert got == expected


def _norm_entry(entry):
    if entry is None:
        return None
    t = re.sub(r"^\s+|\s+$", "", entry, flags=re.ASCII)
    if not t or t.startswith("#"):
        return None
    t = re.sub(r"^file:(//)?", "", t)
    return unicodedata.normalize("NFC", t)


def test_per_picture_kernel_jobs(spark, data_root):
    from lumahash.operators.hashing import apply_edit

    data_dir = os.path.join(data_root, "sf0.01")
    pics, hashes = python_hashes(data_dir)
    rgb = {p["picture_id"]: im.to_rgb(p["image"]["data"], p["image"]["height"], p["image"]["width"],
                                      p["image"]["nChannels"], "bgr") for p in pics if _valid(p["image"])}
    sweep = {(r.picture_id, r.hash_size): r.hash_hex for r in corpus.hash_size_sweep(spark, data_dir).collect()}
    for pid, img in rgb.items():
        for k in (2, 4, 6, 8, 10, 12, 15, 16):
            assert sweep[(pid, k)] == im.bits_to_hex(im.hash_bits(img, "precise", k))
    assert all(v is None for (pid, _), v in sweep.items() if pid not in rgb)
    res = {(r.picture_id, r.max_side): (r.height, r.width, r.hash_hex) for r in corpus.resolution_sweep(spark, data_dir).collect()}
    for pid, img in rgb.items():
        for s in (10, 50, 200, 512):
            small = im.thumbnail(img, s)
            assert res[(pid, s)] == (small.shape[0], small.shape[1], im.bits_to_hex(im.hash_bits(small, "precise", 16, s)))
    edits = {(r.picture_id, r.transform): r.distance for r in corpus.robustness_by_transform(spark, data_dir).collect()}
    for pid, img in list(rgb.items())[:10]:
        base = im.hash_bits(img)
        for e in ("brighter", "larger", "crop", "mirror", "grey"):
            assert edits[(pid, e)] == int((im.hash_bits(np.ascontiguousarray(apply_edit(img, e))) != base).sum())
    agree = {r.picture_id: (r.distance, r.square, r.over_512) for r in corpus.profile_agreement(spark, data_dir).collect()}
    for pid, img in rgb.items():
        assert agree[pid] == (dist(hashes[pid][0], hashes[pid][1]), img.shape[0] == img.shape[1], img.shape[0] > 512)
    content = defaultdict(list)
    for pid, img in rgb.items():
        content[(img.shape, img.tobytes())].append(pid)
    groups = {min(v): sorted(v) for v in content.values() if len(v) > 1}
    got = {r.group_id: list(r.picture_ids) for r in corpus.byte_identical_pictures(spark, data_dir).collect()}
    assert got == groups
    by_hash = defaultdict(set)
    counts = Counter()
    for pid, img in rgb.items():
        by_hash[hashes[pid][0]].add((img.shape, img.tobytes()))
        counts[hashes[pid][0]] += 1
    collisions = {h: (len(c), counts[h]) for h, c in by_hash.items() if len(c) > 1}
    got = {r.hash_hex: (r.n_contents, r.n_pictures) for r in corpus.hash_collision_report(spark, data_dir).collect()}
    assert got == collisions


def test_dedupe_and_reposts(spark, data_dir):
    pics, hashes = python_hashes(data_dir)
    ids = sorted(hashes)
    pairs = [(a, b, dist(hashes[a][0], hashes[b][0])) for i, a in enumerate(ids) for b in ids[i + 1:]
             if dist(hashes[a][0], hashes[b][0]) <= 8]
    clusters = {r.picture_id: r.cluster_id for r in neardup.near_duplicate_clusters(spark, data_dir).collect()}
    info = {p["picture_id"]: p for p in pics}
    members = defaultdict(list)
    for pid, cid in clusters.items():
        members[cid].append(pid)
    want = {}
    for cid, ms in members.items():
        keep = min(ms, key=lambda i: (info[i]["ingested_at"], i))
        want[cid] = (keep, len(ms), len(ms) - 1, info[keep]["ingested_at"])
    got = {r.cluster_id: (r.keep_id, r.n_members, r.n_dropped, r.first_ingested_at)
           for r in neardup.dedupe_corpus(spark, data_dir).collect()}
    assert got == want
    albums = {a["album_id"] for a in _rows(data_dir, "albums")}
    rep = defaultdict(list)
    for a, b, d in pairs:
        x, y = info[a]["album_id"], info[b]["album_id"]
        if x in albums and y in albums and x != y:
            rep[(min(x, y), max(x, y))].append(d)
    got = {(r.album_a, r.album_b): (r.n_pairs, r.min_distance) for r in neardup.cross_album_reposts(spark, data_dir).collect()}
    assert got == {k: (len(v), min(v)) for k, v in rep.items()}


def test_feature_jobs_on_real_pictures(spark, data_root):
    from lumahash.plans import features

    data_dir = os.path.join(data_root, "sf0.01")
    pics, _ = python_hashes(data_dir)
    rgb = {p["picture_id"]: im.to_rgb(p["image"]["data"], p["image"]["height"], p["image"]["width"],
                                      p["image"]["nChannels"], "bgr") for p in pics if _valid(p["image"])}

    def rows(job):
        return {r.picture_id: r for r in job(spark, data_dir).collect()}

    thumbs, tall = rows(features.thumbnail), rows(features.resize_if_tall)
    lum, lum8 = rows(features.luma_plane), rows(features.luma_u8_plane)
    blur, raster = rows(features.box_blur), rows(features.raster_blur)
    grid, dct, bits = rows(features.decimate_grid), rows(features.dct_features), rows(features.median_bits)
    assert set(thumbs) == set(rgb) == set(bits)
    for pid, img in rgb.items():
        t = im.thumbnail(img)
        assert bytes(thumbs[pid].pixels) == t.tobytes() and (thumbs[pid].height, thumbs[pid].width) == t.shape[:2]
        assert bytes(tall[pid].pixels) == im.resize_if_tall(img).tobytes()
        assert np.array_equal(np.asarray(lum[pid].plane), im.luma(img).ravel())
        assert np.array_equal(np.asarray(lum8[pid].plane), im.luma_u8(img).ravel())
        assert np.allclose(np.asarray(blur[pid].plane), im.box_blur(im.luma_thousandths(img)).ravel(), rtol=1e-12)
        assert np.allclose(np.asarray(raster[pid].plane), im.raster_blur(im.luma_u8(im.resize_if_tall(img))))
        g = im.precise_grid(img)
        assert np.allclose(np.asarray(grid[pid].grid), g.ravel(), rtol=1e-12)
        assert np.allclose(np.asarray(dct[pid].coeffs), im.dct(g).ravel(), rtol=1e-9, atol=1e-6)
        assert list(bits[pid].bits) == list(im.median_bits(im.dct(g))) and bits[pid].n_ones <= 128


def test_hash_pictures_fast(spark, data_dir):
    pics, hashes = python_hashes(data_dir)
    got = {r.picture_id: r for r in fingerprints.hash_pictures_fast(spark, data_dir).collect()}
    assert set(got) == {p["picture_id"] for p in pics}
    for pid, r in got.items():
        assert r.hash_hex == hashes.get(pid, (None, None))[1]
        assert (r.error is None) == (pid in hashes) and (r.profile, r.hash_size) == ("fast", 16)


def test_repartition_by_path(spark, data_dir):
    pics = _rows(data_dir, "pictures")
    got = corpus.repartition_by_path(spark, data_dir).collect()
    origin = lambda p: p["image"] and p["image"]["origin"]
    assert Counter((r.picture_id, r.origin) for r in got) == Counter((p["picture_id"], origin(p)) for p in pics)
    homes = defaultdict(set)
    for r in got:
        homes[r.origin].add(r.partition_id)
    assert all(len(h) == 1 for h in homes.values())
    assert set().union(*homes.values()) <= set(range(8))
    assert len(set().union(*homes.values())) > 1


def test_export_hashes_csv(spark, data_dir, tmp_path):
    pics, hashes = python_hashes(data_dir)
    out = str(tmp_path / "hashes")
    got = Counter(tuple(r) for r in corpus.export_hashes_csv(spark, data_dir, out_path=out).collect())
    assert got == Counter((p["picture_id"], p["image"]["origin"], hashes[p["picture_id"]][0])
                          for p in pics if p["picture_id"] in hashes)
    files = [f for f in os.listdir(out) if f.endswith(".csv")]
    lines = [row for f in files for row in csv.reader(open(os.path.join(out, f), newline="", encoding="utf-8"))]
    assert lines.count(["picture_id", "origin", "hash_hex"]) == len(files)
    assert len(lines) == len(files) + sum(got.values())


def test_hash_band_index(spark, data_dir):
    _, hashes = python_hashes(data_dir)
    got = Counter(tuple(r) for r in neardup.hash_band_index(spark, data_dir).select("picture_id", "band", "band_value").collect())
    assert got == Counter((pid, b, int(h[8 * b:8 * b + 8], 16)) for pid, (h, _) in hashes.items() for b in range(8))


def judged_pairs(data_dir):
    """Latest label and both distances of every labelled pair of valid pictures."""
    _, hashes = python_hashes(data_dir)
    latest = {}
    for r in _rows(data_dir, "pair_labels"):
        pair = tuple(sorted((r["left_id"], r["right_id"])))
        latest[pair] = max(latest.get(pair, (r["labelled_at"], r["pair_id"], r["same"])),
                           (r["labelled_at"], r["pair_id"], r["same"]), key=lambda x: x[:2])
    return [(same, dist(hashes[a][0], hashes[b][0]), dist(hashes[a][1], hashes[b][1]))
            for (a, b), (_, _, same) in latest.items() if same is not None and a != b and a in hashes and b in hashes]


def test_thresholds(spark, data_dir):
    pairs = judged_pairs(data_dir)
    table, best = {}, {}
    for i, profile in enumerate(("precise", "fast"), 1):
        for t in range(129):
            tp, fp = (sum(1 for p in pairs if p[0] == s and p[i] <= t) for s in (1, 0))
            fn, tn = (sum(1 for p in pairs if p[0] == s and p[i] > t) for s in (1, 0))
            table[profile, t] = (tp, fp, fn, tn, tp / (tp + fp) if tp + fp else None, tp / (tp + fn) if tp + fn else None)
        f1 = lambda t: 2 * table[profile, t][0] / (2 * table[profile, t][0] + table[profile, t][1] + table[profile, t][2])
        t = max(range(129), key=lambda t: (f1(t), -t))
        best[profile] = (t, pytest.approx(f1(t)), *map(pytest.approx, table[profile, t][4:]), len(pairs))
    got = {(r.profile, r.threshold): tuple(r)[2:] for r in labels.accuracy_by_threshold(spark, data_dir).select(
        "profile", "threshold", "tp", "fp", "fn", "tn", "precision", "recall").collect()}
    assert set(got) == set(table)
    for key, expected in table.items():
        assert got[key][:4] == expected[:4]
        assert got[key][4:] == tuple(None if x is None else pytest.approx(x) for x in expected[4:])
    assert {r.profile: tuple(r)[1:] for r in labels.best_threshold(spark, data_dir).select(
        "profile", "threshold", "f1", "precision", "recall", "n_pairs").collect()} == best


def test_compare_hash_algorithms(spark, data_dir):
    pairs = judged_pairs(data_dir)
    got = {r.algorithm: r for r in labels.compare_hash_algorithms(spark, data_dir).collect()}
    assert set(got) == {"precise", "fast", "average", "difference", "precise_mirror_aware"}
    assert {r.n_pairs for r in got.values()} == {len(pairs)}
    for i, name in enumerate(("precise", "fast"), 1):
        same, other = ([p[i] for p in pairs if p[0] == s] for s in (1, 0))
        wins = sum((a < b) + 0.5 * (a == b) for a in same for b in other)
        assert got[name].auc == pytest.approx(wins / (len(same) * len(other)))
        f1 = {t: 2 * sum(d <= t for d in same) / (len(same) + sum(d <= t for d in same + other)) for t in range(257)}
        assert got[name].best_f1 == pytest.approx(max(f1.values()))
        assert f1[got[name].best_threshold] == pytest.approx(max(f1.values()))


def test_fingerprint_changes(spark, data_dir):
    _, hashes = python_hashes(data_dir)
    paths = defaultdict(set)
    for e in _rows(data_dir, "file_events"):
        if e["picture_id"] is not None:
            paths[e["path"]].add((e["event_time"], e["event_id"], e["picture_id"]))
    expected = Counter()
    for path, found in paths.items():
        steps = sorted(found)
        for (_, _, old), (_, event, new) in zip(steps, steps[1:]):
            both = old in hashes and new in hashes
            expected[event, path, new, old, dist(hashes[old][0], hashes[new][0]) if both else None] += 1
    got = events.fingerprint_changes(spark, data_dir).select("event_id", "path", "picture_id", "prev_picture_id", "distance")
    assert Counter(tuple(r) for r in got.collect()) == expected
