"""Removing what the corpus holds of deleted files, and finding copies that live on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumahash.functions.paths import strip_file_uri
from lumahash.operators import neardup
from lumahash.operators.skew import salted_join
from lumahash.plans.fingerprints import precise_hashes
from lumahash.plans.reference import parse_reference_hashes
from lumahash.runtime import materialize, prepare, scratch_path
from lumahash.sources import sinks
from lumahash.sources.tables import read_table

NEAR_T = 8


def last_events(events: DataFrame) -> DataFrame:
    """``path, action, picture_id, event_time`` of each path's last event, whatever the order of arrival."""
    last = F.max(F.struct("event_time", "event_id", "action", "picture_id"))
    return events.groupBy("path").agg(last.alias("last")).select("path", "last.action", "last.picture_id", "last.event_time")


def purge_deleted_files(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """List the rows that go with deleted files: their pictures, labels on those,
    and stored hashes.  The three tables are written under ``out_path`` without
    these rows, as ``<name>.parquet``, so that they can take the tables' place."""
    prepare(spark)
    events = read_table(spark, data_dir, "file_events")
    pics, labels, refs = (read_table(spark, data_dir, name) for name in ("pictures", "pair_labels", "reference_hashes"))
    gone = materialize(last_events(events).where("action = 'deleted'").select("path"), "deleted_paths")

    shown = pics.select("picture_id", strip_file_uri(F.col("image.origin")).alias("path"))
    named = events.where("picture_id is not null").join(gone, "path", "left_semi").select("picture_id")
    picture_ids = materialize(
        shown.join(gone, "path", "left_semi").select("picture_id")
        .unionByName(shown.select("picture_id").join(named, "picture_id", "left_semi")).distinct(), "deleted_pictures")
    sides = labels.select("pair_id", F.explode(F.array("left_id", "right_id")).alias("picture_id"))
    pair_ids = materialize(sides.join(picture_ids, "picture_id", "left_semi").select("pair_id").distinct(), "deleted_labels")
    stored = parse_reference_hashes(refs).select("ref_id", F.col("image_path").alias("path"))
    ref_ids = materialize(stored.join(gone, "path", "left_semi").select("ref_id").distinct(), "deleted_hashes")

    root = out_path or scratch_path(spark, "purged")
    removed = None
    for name, table, ids in (("pictures", pics, picture_ids), ("pair_labels", labels, pair_ids), ("reference_hashes", refs, ref_ids)):
        key = ids.columns[0]
        kept = sinks.semi_join_keys(table, ids, key, present=False)
        kept.select(*table.columns).write.mode("overwrite").parquet(f"{root}/{name}.parquet")
        rows = ids.select(F.lit(name).alias("source"), F.col(key).alias("row_id"))
        removed = rows if removed is None else removed.unionByName(rows)
    return removed


def find_surviving_copies(spark: SparkSession, data_dir: str, t: int = NEAR_T) -> DataFrame:
    """Live paths whose current picture is within t bits of any picture that a
    deleted path ever showed, with the smallest distance."""
    prepare(spark)
    events = read_table(spark, data_dir, "file_events")
    last = materialize(last_events(events), "last_events")
    hashes = materialize(precise_hashes(spark, data_dir), "precise_hashes")
    gone = last.where("action = 'deleted'").select("path", F.col("event_time").alias("deleted_at"))
    ever = (events.where("picture_id is not null").select("path", "picture_id").distinct().join(gone, "path").join(hashes, "picture_id")
            .select(F.col("path").alias("deleted_path"), "deleted_at", F.col("hash_hex").alias("old_hash")).distinct())
    live = (last.where("action != 'deleted'").join(hashes, "picture_id")
            .select(F.col("path").alias("live_path"), "picture_id", F.col("hash_hex").alias("live_hash")))
    ever, live = materialize(ever, "deleted_hashes"), materialize(live, "live_hashes")
    # Hashes meet as hashes, however many paths share them.
    as_query = lambda table, name: table.select(F.col(name), F.col(name).alias("hash_hex"), F.lit(0).alias("all")).distinct()
    close = neardup.search_within(as_query(ever, "old_hash"), as_query(live, "live_hash"), t, ["all"], "old_hash", "live_hash")
    near = salted_join(ever, materialize(close, "close_hashes"), ["old_hash"], salt_by="deleted_path")
    near = near.groupBy("deleted_path", "deleted_at", "live_hash").agg(F.min("distance").alias("distance"))
    return (salted_join(live, near, ["live_hash"], salt_by="live_path")
            .select("deleted_path", "live_path", "picture_id", "distance", "deleted_at"))
