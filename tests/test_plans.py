"""Plan shape: pixels are hashed where they are read, and scans read only what a job uses."""

from __future__ import annotations


from lumahash.operators import hashing
from lumahash.plans import corpus
from lumahash.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_hash_stage_has_no_exchange_below_it(spark, sf001):
    pics = read_table(spark, sf001, "pictures").select("picture_id", "image")
    plan = _plan(hashing.hash_images(pics))
    assert "MapInArrow" in plan or "PythonMapInArrow" in plan
    assert "Exchange" not in plan


def test_metadata_jobs_do_not_read_pixels(spark, sf001):
    plan = _plan(corpus.sample_pictures(spark, sf001))
    assert "data:binary" not in plan
    assert "origin:string" in plan


def test_stored_hash_scan_prunes_columns(spark, sf001):
    from lumahash.plans import reference

    plan = _plan(reference.hash_grid(spark, sf001))
    assert "recorded_at" not in plan and "image_key" not in plan


def _subtree_below(plan: str, marker: str) -> list[str]:
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if marker in line:
            depth = len(line) - len(line.lstrip(" :+-"))
            below = []
            for nxt in lines[i + 1:]:
                if len(nxt) - len(nxt.lstrip(" :+-")) <= depth:
                    break
                below.append(nxt)
            return below
    raise AssertionError("no %s in plan" % marker)


def test_fingerprint_table_shuffles_only_after_hashing(spark, sf001):
    from lumahash.plans import fingerprints

    table = fingerprints.fingerprint_pictures(read_table(spark, sf001, "pictures")).hint("rebalance", "album_id")
    plan = table._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" in plan
    assert not any("Exchange" in line for line in _subtree_below(plan, "MapInArrow"))
