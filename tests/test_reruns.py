"""Jobs that are run again, and values that are awkward to store."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq

from lumahash.plans import corpus, events, neardup
from lumahash.sources import sinks


def _with_pictures(sf001, folder, keep):
    table = pq.read_table(os.path.join(sf001, "pictures.parquet"))
    pq.write_table(table.filter(pa.array([keep(t) for t in table["ingested_at"].to_pylist()])), folder / "pictures.parquet")


def test_validation_again_replaces_its_tables(spark, sf001, tmp_path):
    for job in (events.validate_file_events, corpus.validate_pictures):
        out = str(tmp_path / job.__name__)
        first = job(spark, sf001, out_path=out).count()
        assert job(spark, sf001, out_path=out).count() == first


def test_csv_keeps_blanks_and_line_breaks(spark, tmp_path):
    # Made-up paths with a trailing blank, a line break and quotes.
    rows = [(1, "file:///a ", "ff"), (2, "file:///b\nc", "00"), (3, ' "d", e', "aa")]
    sinks.write_csv(spark.createDataFrame(rows, corpus.EXPORT_SCHEMA), str(tmp_path / "csv"))
    read = sinks.read_csv(spark, str(tmp_path / "csv"), corpus.EXPORT_SCHEMA)
    assert sorted(tuple(r) for r in read.collect()) == rows


def test_a_day_without_rows_is_emptied(spark, sf001, tmp_path):
    out = str(tmp_path / "daily")
    full = corpus.daily_fingerprint_backfill(spark, sf001, out_path=out).collect()
    day = min(r["ingest_day"] for r in full)
    _with_pictures(sf001, tmp_path, lambda t: t.date() != day)
    again = corpus.daily_fingerprint_backfill(spark, str(tmp_path), days=[day], out_path=out).collect()
    assert sorted(map(tuple, again), key=str) == sorted((tuple(r) for r in full if r["ingest_day"] != day), key=str)


def test_copies_of_one_hash_do_not_multiply(spark, monkeypatch):
    # 3000 made-up pictures with one hash and one picture nearby.
    hashes = spark.range(3000).select("id", "id").toDF("picture_id", "album_id").selectExpr(
        "picture_id", "album_id % 3 as album_id", "repeat('0', 64) as hash_hex", "array(0L, 0L, 0L, 0L) as hash")
    near = spark.range(3000, 3001).selectExpr("id as picture_id", "7L as album_id", "concat(repeat('0', 63), '1') as hash_hex",
                                              "array(0L, 0L, 0L, 1L) as hash")
    rows = hashes.unionByName(near)
    monkeypatch.setattr(neardup, "_hashes", lambda *a, **k: rows)
    clusters = neardup.near_duplicate_clusters(spark, "")
    assert [tuple(r) for r in clusters.select("cluster_id", "cluster_size").distinct().collect()] == [(0, 3001)]
    found = neardup.nearest_neighbours_within(spark, "").where("picture_id in (0, 3000)").collect()
    assert sorted((r[0], r[1], r[2], r[3]) for r in found) == (
        [(0, i, i, 0) for i in range(1, 6)] + [(3000, i + 1, i, 1) for i in range(5)])
