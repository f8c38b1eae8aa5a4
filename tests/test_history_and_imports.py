"""History, imports, golden sets and path tables against plain-Python versions."""

from __future__ import annotations

import datetime
import os
import random
import unicodedata
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from helpers import rows_of
from pyspark.sql import functions as F
from test_corpus_jobs import _hash, _rows, _valid, dist, python_hashes

from lumahash.operators import hashing, imaging, jpegloss
from lumahash.plans import corpus, fingerprints, history, imports, reference
from lumahash.streaming import feeds


@pytest.fixture(params=["sf0.01", "odd"])
def data_dir(request, data_root):
    return os.path.join(data_root, request.param)


def expected_periods(events, near):
    """``near(a, b)``: whether two picture ids have close hashes."""
    by_path, out = defaultdict(dict), []
    for e in events:
        by_path[e["path"]][e["event_id"]] = e
    for path, found in by_path.items():
        period = last = None
        for e in sorted(found.values(), key=lambda e: (e["event_time"], e["event_id"])):
            if period and (e["action"] == "deleted" or not near(last, e["picture_id"])):
                out.append((path, *period[:3], e["event_time"], period[3]))
                period = None
            if e["action"] != "deleted":
                period = [*period[:3], period[3] + 1] if period else [e["event_id"], e["picture_id"], e["event_time"], 1]
                last = e["picture_id"]
        if period:
            out.append((path, *period[:3], None, period[3]))
    return sorted(out, key=repr)


def test_picture_history(spark, data_dir, tmp_path):
    _, hashes = python_hashes(data_dir)
    near = lambda a, b: a in hashes and b in hashes and dist(hashes[a][0], hashes[b][0]) <= 8
    got = history.picture_history(spark, data_dir, out_path=str(tmp_path / "h"))
    assert rows_of(got) == expected_periods(_rows(data_dir, "file_events"), near)


def test_history_of_a_path_rewritten_all_the_time(spark):
    # One made-up path with several versions a day for a month, deletions in between, and ties in time.
    rng = random.Random(4)
    start = datetime.datetime(2024, 3, 1)
    events = [{"event_id": i, "path": "cam" if i % 5 else "other", "action": rng.choice(["modified"] * 9 + ["deleted"]),
               "event_time": start + datetime.timedelta(hours=rng.randrange(700))} for i in range(600)]
    for e in events:
        e["picture_id"] = None if e["action"] == "deleted" or rng.random() < 0.05 else rng.randrange(6)
    words = {0: [0, 0], 1: [255, 0], 2: [511, 0], 3: [-1, 7], 4: [-1, 0]}      # 1 is 8 bits from 0, 2 is 9
    near = lambda a, b: a in words and b in words and sum(
        ((x ^ y) & (2**64 - 1)).bit_count() for x, y in zip(words[a], words[b])) <= 8
    hashes = spark.createDataFrame(list(words.items()), "picture_id bigint, hash array<bigint>")
    table = spark.createDataFrame([tuple(e[c] for c in ("event_id", "path", "action", "event_time", "picture_id")) for e in events],
                                  "event_id bigint, path string, action string, event_time timestamp_ntz, picture_id bigint")
    assert rows_of(history.periods(table, hashes)) == expected_periods(events, near)


def test_a_file_of_the_corpus_is_known_and_the_index_is_enough(spark, sf001, tmp_path):
    hashes = fingerprints.precise_hashes(spark, sf001, words=True)
    imports.write_hash_index(hashes, str(tmp_path / "index"))
    found = imports.nearest_in_index(hashes, spark.read.parquet(str(tmp_path / "index"))).collect()
    first = {tuple(r["hash"]): r["id"] for r in hashes.groupBy("hash").agg(F.min("picture_id").alias("id")).collect()}
    assert {tuple(r["hash"]): (r["match_id"], r["distance"]) for r in found} == {h: (i, 0) for h, i in first.items()}
    os.symlink(os.path.join(sf001, "image_files.parquet"), tmp_path / "image_files.parquet")     # there is no pictures table here
    assert imports.import_new_files(spark, str(tmp_path), index_path=str(tmp_path / "index")).count() > 0


def test_refreshed_golden_set_is_kept_next_time(spark, data_dir, tmp_path):
    pics, _ = python_hashes(data_dir)
    latest = {}
    for p in sorted(pics, key=lambda p: (p["ingested_at"], p["picture_id"])):
        if p["image"] is not None and p["image"]["origin"] is not None:
            latest[p["image"]["origin"].removeprefix("file://")] = p
    parsed = {r["ref_id"]: r for r in reference.read_reference_hashes(spark, data_dir).collect()}
    old, keys = {}, set()
    for r in sorted(_rows(data_dir, "reference_hashes"), key=lambda r: (r["recorded_at"], r["ref_id"])):
        key = (parsed[r["ref_id"]]["image_path"], r["profile"] or "fast", r["hash_size"])
        keys.add(key)
        if parsed[r["ref_id"]]["error"] is None:
            old[key] = parsed[r["ref_id"]]["hash_hex"]
    want = []
    for path, profile, k in keys:
        p = latest.get(path)
        new = _hash(p["image"], profile, k) if p and _valid(p["image"]) and profile in ("fast", "precise") else None
        before = old.get((path, profile, k))
        status = "lost" if new is None else "kept" if new == before else "renewed"
        want.append((path, profile, k, p and p["picture_id"], new, before, status))
    got = reference.refresh_golden_set(spark, data_dir, out_path=str(tmp_path / "golden"))
    assert rows_of(got) == sorted(want, key=repr)
    again = reference.refreshed(spark.read.parquet(str(tmp_path / "golden")),
                                spark.read.parquet(os.path.join(data_dir, "pictures.parquet")))
    assert {r["status"] for r in again.collect()} <= {"kept"}
    assert again.count() == sum(w[-1] != "lost" for w in want)


def test_hashes_asked_for_by_each_row(spark, sf001):
    asked = [("precise", 8), ("fast", 15), ("unknown", 16), ("fast", 64), (None, None)]
    pics = spark.read.parquet(os.path.join(sf001, "pictures.parquet")).limit(30)
    pics = pics.withColumn("asked", F.array(
        *[F.struct(F.lit(p).cast("string").alias("profile"), F.lit(k).cast("int").alias("hash_size")) for p, k in asked]))
    images = {r["picture_id"]: r["image"] and r["image"].asDict() for r in pics.collect()}
    found = hashing.hash_as_asked(pics, "asked").collect()
    assert len(found) == len(asked) * len(images)
    for r in found:
        known = _valid(images[r["picture_id"]]) and (r["profile"], r["hash_size"]) in asked[:2]
        assert r["hash_hex"] == (_hash(images[r["picture_id"]], r["profile"], r["hash_size"]) if known else None)
        assert (r["error"] is None) == known


def test_jpeg_loss(spark, sf001):
    rng = np.random.default_rng(0)
    smooth = np.linspace(0, 255, 37)[:, None, None] * np.ones((1, 50, 3)) * [1, 0.5, 0.8]
    picture = smooth.astype(np.uint8)
    error = [np.abs(jpegloss.Blocks(picture).decoded(q).astype(int) - picture).mean() for q in (100, 75, 10)]
    assert error[0] < 1 and error[0] < error[1] < error[2] < 12
    grey = np.full((9, 17, 3), 128, np.uint8)      # a flat picture has nothing to lose
    assert (jpegloss.Blocks(grey).decoded(1) == grey).all()
    noise = rng.integers(0, 256, (1, 1, 3), dtype=np.uint8)
    assert jpegloss.Blocks(noise).decoded(50).shape == (1, 1, 3)
    assert jpegloss.steps_at(50, jpegloss.LUMINANCE_STEPS).tolist() == jpegloss.LUMINANCE_STEPS.tolist()
    report = corpus.jpeg_recompression_robustness(spark, sf001)
    mean = {r["quality"]: r["d"] for r in report.groupBy("quality").agg(F.avg("distance").alias("d")).collect()}
    assert set(mean) == set(hashing.QUALITIES) and mean[95] < mean[50] < mean[10]
    valid = sum(_valid(p["image"]) for p in _rows(sf001, "pictures"))
    assert report.count() == valid * len(hashing.QUALITIES)
    assert imaging.hash_bits(jpegloss.Blocks(picture).decoded(95)).shape == (256,)


def test_events_count_however_late(spark, sf001, tmp_path):
    # The newest events come first, one file at a time, so that most arrive weeks late; the last file repeats some.
    events = pq.read_table(os.path.join(sf001, "file_events.parquet")).sort_by([("event_time", "descending")])
    step = events.num_rows // 4 + 1
    for i, part in enumerate([*(events.slice(at, step) for at in range(0, events.num_rows, step)), events.slice(0, 7)]):
        pq.write_table(part, tmp_path / f"part-{i}.parquet")
        os.utime(tmp_path / f"part-{i}.parquet", (1_700_000_000 + i, 1_700_000_000 + i))
    got = feeds.dedupe_file_events(spark, sf001, root=str(tmp_path / "d"), source=str(tmp_path / "part-*"), max_files=1).collect()
    ids = events["event_id"].to_pylist() + events["event_id"][:7].to_pylist()
    assert {r["event_id"]: r["copies"] for r in got} == Counter(ids) and len(got) == len(set(ids))
