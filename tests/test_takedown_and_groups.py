"""Takedowns, turned copies and ground truth against plain-Python versions."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
import pytest
from helpers import rows_of
from test_corpus_jobs import _rows, dist, python_hashes

from lumahash.operators import imaging as im
from lumahash.plans import labels, neardup, reference, takedown


@pytest.fixture(params=["sf0.01", "odd"])
def data_dir(request, data_root):
    return os.path.join(data_root, request.param)


def last_by_path(data_dir):
    events = _rows(data_dir, "file_events")
    last, named = {}, defaultdict(set)
    for e in sorted(events, key=lambda e: (e["event_time"], e["event_id"])):
        last[e["path"]] = e
        if e["picture_id"] is not None:
            named[e["path"]].add(e["picture_id"])
    return last, named


def bare(origin):
    return None if origin is None else origin.removeprefix("file://")


def test_purge_removes_everything_of_deleted_files(spark, data_dir, tmp_path):
    last, named = last_by_path(data_dir)
    gone = {p for p, e in last.items() if e["action"] == "deleted"}
    ids = set().union(*(named[p] for p in gone)) if gone else set()
    pictures = {p["picture_id"] for p in _rows(data_dir, "pictures")
                if p["picture_id"] in ids or bare((p["image"] or {}).get("origin")) in gone}
    want = {("pictures", i) for i in pictures}
    want |= {("pair_labels", r["pair_id"]) for r in _rows(data_dir, "pair_labels") if {r["left_id"], r["right_id"]} & pictures}
    want |= {("reference_hashes", r["ref_id"]) for r in reference.read_reference_hashes(spark, data_dir).collect() if r["image_path"] in gone}
    got = takedown.purge_deleted_files(spark, data_dir, out_path=str(tmp_path)).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want) and pictures
    for name in ("pictures", "pair_labels", "reference_hashes"):
        before, after = (spark.read.parquet(os.path.join(d, name + ".parquet")) for d in (data_dir, str(tmp_path)))
        assert after.columns == before.columns and after.count() == before.count() - sum(s == name for s, _ in want)
    os.symlink(os.path.join(data_dir, "file_events.parquet"), tmp_path / "file_events.parquet")
    assert takedown.purge_deleted_files(spark, str(tmp_path)).count() == 0


def test_surviving_copies(spark, data_dir):
    last, named = last_by_path(data_dir)
    _, hashes = python_hashes(data_dir)
    live = {p: e["picture_id"] for p, e in last.items() if e["action"] != "deleted" and e["picture_id"] in hashes}
    want = []
    for path, event in last.items():
        if event["action"] == "deleted":
            old = [hashes[i][0] for i in named[path] if i in hashes]
            for other, i in live.items():
                near = min((dist(h, hashes[i][0]) for h in old), default=99)
                if near <= 8:
                    want.append((path, other, i, near, event["event_time"]))
    assert rows_of(takedown.find_surviving_copies(spark, data_dir)) == sorted(want, key=repr)


def test_turned_copies(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    pics, hashes = python_hashes(folder)
    forms = {}
    for p in pics:
        if p["picture_id"] in hashes:
            image = p["image"]
            rgb = im.to_rgb(image["data"], image["height"], image["width"], image["nChannels"])
            for mirrored in (False, True):
                for turns in range(4):
                    if mirrored or turns:
                        form = rgb[:, ::-1] if mirrored else rgb
                        for _ in range(turns):      # a quarter turn clockwise: the last row becomes the first column
                            form = form[::-1].swapaxes(0, 1)
                        forms.setdefault(p["picture_id"], []).append(
                            (mirrored, 90 * turns, int(im.bits_to_hex(im.hash_bits(np.ascontiguousarray(form))), 16)))
    own = {i: int(h, 16) for i, (h, _) in hashes.items()}
    want = []
    for b, turned in forms.items():
        for a in own:
            if a < b and (own[a] ^ own[b]).bit_count() > 8:
                near = min(((own[a] ^ h).bit_count(), mirrored, degrees) for mirrored, degrees, h in turned)
                if near[0] <= 8:
                    want.append((a, b, near[1], near[2], near[0]))
    assert rows_of(neardup.find_turned_copies(spark, folder)) == sorted(want, key=repr) and want


def test_ground_truth(spark, data_dir, tmp_path):
    latest = {}
    for r in sorted(_rows(data_dir, "pair_labels"), key=lambda r: (r["labelled_at"], r["pair_id"])):
        latest[min(r["left_id"], r["right_id"]), max(r["left_id"], r["right_id"])] = r["same"]
    pairs = {p: s for p, s in latest.items() if s is not None and p[0] != p[1]}
    group = {i: i for p in pairs for i in p}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for (a, b), same in pairs.items():
        if same == 1:
            a, b = sorted((root(a), root(b)))
            group[b] = a
    members, against = defaultdict(int), defaultdict(int)
    for i in group:
        members[root(i)] += 1
    wrong = {(a, b, root(a)) for (a, b), same in pairs.items() if same == 0 and root(a) == root(b)}
    for _, _, g in wrong:
        against[g] += 1
    got = labels.build_ground_truth(spark, data_dir, out_path=str(tmp_path / "wrong"))
    assert rows_of(got) == sorted(((i, root(i), members[root(i)], against[root(i)]) for i in group), key=repr)
    assert {tuple(r) for r in spark.read.parquet(str(tmp_path / "wrong")).collect()} == wrong
