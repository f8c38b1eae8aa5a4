"""Streaming jobs fed one file per micro-batch, against batch answers."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from helpers import duckdb_query, same_rows
from lumahash.plans import events as ev
from lumahash.plans import sql
from lumahash.plans.fingerprints import hash_pictures, precise_hashes
from lumahash.streaming import feeds


@pytest.fixture(scope="module")
def feed_dir(sf001, tmp_path_factory):
    """The change feed split in arrival order into four files, so late and
    redelivered events reach later micro-batches."""
    table = pq.read_table(os.path.join(sf001, "file_events.parquet")).sort_by("arrival_time")
    out = tmp_path_factory.mktemp("feed")
    step = (table.num_rows + 3) // 4
    for i in range(4):
        part = os.path.join(out, "part-%d.parquet" % i)
        pq.write_table(table.slice(i * step, step), part)
        os.utime(part, (1_700_000_000 + i, 1_700_000_000 + i))     # files are read in the order of their times
    return str(out)


def test_deduplicated_feed(spark, sf001, feed_dir, tmp_path):
    got = feeds.dedupe_file_events(spark, sf001, root=str(tmp_path / "d"), source=feed_dir, max_files=1)
    cols, expected = duckdb_query(sf001, sql.load("distinct_file_events"))
    assert got.columns == cols
    ok, a, b = same_rows([tuple(r) for r in got.collect()], expected)
    assert ok


def test_hourly_counts(spark, sf001, feed_dir, tmp_path):
    got = feeds.events_per_hour(spark, sf001, root=str(tmp_path / "h"), source=feed_dir, max_files=1)
    _, expected = duckdb_query(sf001, """
        WITH e AS (SELECT DISTINCT ON (event_id) * FROM file_events)
        SELECT date_trunc('hour', event_time) AS window_start, action,
               count(*) AS n_events, count(DISTINCT path) AS n_paths
        FROM e GROUP BY 1, 2""")
    ok, a, b = same_rows([tuple(r) for r in got.collect()], expected)
    assert ok, (a[:3], b[:3])


def test_incremental_fingerprints_equal_batch_merge(spark, sf001, feed_dir, tmp_path):
    got = feeds.incremental_fingerprints(spark, sf001, root=str(tmp_path / "i"), source=feed_dir, max_files=1)
    state = ev.current_file_state(spark, sf001, table_path=str(tmp_path / "state"))
    hashes = precise_hashes(spark, sf001)
    expected = (state.where("exists").join(hashes, "picture_id", "left")
                .select("path", "picture_id", "hash_hex", "event_time"))
    ok, a, b = same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in expected.collect()])
    assert ok, (len(a), len(b))


def test_near_duplicate_alerts_equal_brute_force(spark, sf001, feed_dir, tmp_path):
    got = {r.event_id: (r.n_prior_matches, r.first_match_event_id) for r in
           feeds.stream_near_duplicate_alerts(spark, sf001, root=str(tmp_path / "a"), source=feed_dir,
                                              max_files=1).collect()}
    hashes = {r.picture_id: r.hash_hex for r in precise_hashes(spark, sf001).collect()}
    evs = {}
    for r in ev.distinct_events(spark.read.parquet(os.path.join(sf001, "file_events.parquet"))).collect():
        if r.action in ("created", "modified") and r.picture_id in hashes:
            evs[r.event_id] = r
    order = sorted(evs.values(), key=lambda r: (r.event_time, r.event_id))

    def dist(a, b):
        return bin(int(a, 16) ^ int(b, 16)).count("1")

    expected = {}
    for i, e in enumerate(order):
        prior = [p for p in order[:i] if p.path != e.path and dist(hashes[p.picture_id], hashes[e.picture_id]) <= 8]
        expected[e.event_id] = (len(prior), prior[0].event_id if prior else None)
    assert got == expected


def test_append_stream_resumes_without_duplicates(spark, sf001, tmp_path):
    table = pq.read_table(os.path.join(sf001, "pictures.parquet"))
    src = tmp_path / "pictures"
    src.mkdir()
    third = (table.num_rows + 2) // 3
    for i in range(2):
        pq.write_table(table.slice(i * third, third), str(src / ("part-%d.parquet" % i)))
    root = str(tmp_path / "s")
    first = feeds.stream_hash_pictures(spark, sf001, root=root, source=str(src), max_files=1).count()
    assert first == min(table.num_rows, 2 * third)
    pq.write_table(table.slice(2 * third), str(src / "part-2.parquet"))
    out = feeds.stream_hash_pictures(spark, sf001, root=root, source=str(src), max_files=1)
    rows = out.collect()
    assert len(rows) == table.num_rows == len({r.picture_id for r in rows})
    batch = {r.picture_id: (r.hash_hex, r.error is None) for r in hash_pictures(spark, sf001).collect()}
    assert {r.picture_id: (r.hash_hex, r.error is None) for r in rows} == batch


def test_state_merges_are_idempotent_and_incremental(spark, sf001, feed_dir, tmp_path):
    from lumahash.plans import reference

    one_shot = sorted(tuple(r) for r in ev.current_file_state(spark, sf001, table_path=str(tmp_path / "a")).collect())
    again = sorted(tuple(r) for r in ev.current_file_state(spark, sf001, table_path=str(tmp_path / "a")).collect())
    assert again == one_shot
    # The same feed merged in two parts, the second part twice.
    parts = sorted(os.listdir(feed_dir))
    for i, chunk in enumerate([parts[:2], parts[2:], parts[2:]]):
        folder = tmp_path / ("in%d" % i)
        folder.mkdir()
        for name in chunk:
            os.symlink(os.path.join(feed_dir, name), folder / name)
        (folder / "file_events.parquet").mkdir()
        for name in chunk:
            os.rename(folder / name, folder / "file_events.parquet" / name)
        got = ev.current_file_state(spark, str(folder), table_path=str(tmp_path / "b"))
    assert sorted(tuple(r) for r in got.collect()) == one_shot
    refs = sorted(tuple(r) for r in reference.current_reference_hashes(spark, sf001, table_path=str(tmp_path / "r")).collect())
    refs2 = sorted(tuple(r) for r in reference.current_reference_hashes(spark, sf001, table_path=str(tmp_path / "r")).collect())
    assert refs == refs2


def test_streams_over_an_empty_feed(spark, sf001, tmp_path):
    empty = tmp_path / "feed"
    empty.mkdir()
    for job in (feeds.dedupe_file_events, feeds.events_per_hour, feeds.incremental_fingerprints,
                feeds.stream_near_duplicate_alerts):
        out = job(spark, sf001, root=str(tmp_path / job.__name__), source=str(empty))
        assert out.count() == 0
    pics = tmp_path / "pictures"
    pics.mkdir()
    assert feeds.stream_hash_pictures(spark, sf001, root=str(tmp_path / "s"), source=str(pics)).count() == 0


def test_merge_with_no_updates_keeps_table(spark, tmp_path):
    from lumahash.sources import sinks

    path = str(tmp_path / "t")
    rows = spark.createDataFrame([("a", 1, "x"), ("b", 2, "y")], "k string, v int, w string")
    first = sorted(tuple(r) for r in sinks.merge_by_key(spark, path, rows, ["k"], ["v"]).select("k", "v", "w").collect())
    none = rows.where("false")
    assert sorted(tuple(r) for r in sinks.merge_by_key(spark, path, none, ["k"], ["v"]).select("k", "v", "w").collect()) == first
    assert sinks.merge_by_key(spark, str(tmp_path / "fresh"), none, ["k"], ["v"]).count() == 0
    older = spark.createDataFrame([("a", 0, "old"), ("c", 5, "z")], "k string, v int, w string")
    merged = sorted(tuple(r) for r in sinks.merge_by_key(spark, path, older, ["k"], ["v"]).select("k", "v", "w").collect())
    assert merged == [("a", 1, "x"), ("b", 2, "y"), ("c", 5, "z")]
