"""Batch jobs over the folder's change feed (``file_events``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumahash.functions import hashes as H
from lumahash.operators.ordering import previous_in_group
from lumahash.plans.fingerprints import precise_hashes
from lumahash.runtime import materialize, prepare, scratch_path
from lumahash.sources import sinks
from lumahash.sources.tables import read_table

ACTIONS = ("created", "modified", "deleted")
LATE_SECONDS = 3600


def distinct_events(events: DataFrame) -> DataFrame:
    """One row per event_id: a redelivered event repeats its whole row."""
    return events.dropDuplicates(["event_id"])


def event_reason(action="action", picture_id="picture_id", event_time="event_time",
                 arrival_time="arrival_time"):
    """First failed consistency check of an event, or null."""
    a, p = F.col(action), F.col(picture_id)
    return (F.when(~a.isin(*ACTIONS) | a.isNull(), F.lit("unknown_action"))
            .when(a.isin("created", "modified") & p.isNull(), F.lit("missing_picture"))
            .when((a == "deleted") & p.isNotNull(), F.lit("unexpected_picture"))
            .when(F.col(arrival_time) < F.col(event_time), F.lit("arrived_early")))


def validate_file_events(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Consistency check per distinct event; invalid events go to a quarantine
    table with their reason and valid ones to a clean table, in one pass."""
    prepare(spark)
    events = distinct_events(read_table(spark, data_dir, "file_events")).withColumn("reason", event_reason())
    root = out_path or scratch_path(spark, "event_checks")
    out = sinks.split_write(events, "reason", root)
    return out.select("event_id", F.col("reason").isNull().alias("valid"), "reason")


def file_state_updates(events: DataFrame) -> DataFrame:
    """Last event per path (greatest event_time, ties by larger event_id) and
    the number of distinct events seen for it."""
    last = F.max(F.struct("event_time", "event_id", "action", "picture_id"))
    return (distinct_events(events).groupBy("path")
            .agg(last.alias("last"), F.count(F.lit(1)).alias("n_events"))
            .select("path", F.col("last.action").alias("action"), F.col("last.picture_id").alias("picture_id"),
                    F.col("last.event_time").alias("event_time"), F.col("last.event_id").alias("event_id"),
                    "n_events"))


def current_file_state(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Merge the feed into the per-path state table: changed paths are
    updated, new ones inserted, the rest kept.

    Events are upserted by event_id into an event table bucketed by path, and
    the state of every touched bucket is recomputed from it, so a redelivered
    event, a re-run or a late event never counts twice or rolls a path back."""
    prepare(spark)
    events = distinct_events(read_table(spark, data_dir, "file_events")).select(
        "event_id", "path", "picture_id", "action", "event_time")
    root = table_path or scratch_path(spark, "file_state")
    state = sinks.upsert_and_summarise(spark, root + "/events", root + "/state", events,
                                       ["event_id"], ["path"], file_state_updates)
    return state.select("path", "action", "picture_id", "event_time", "n_events",
                        (F.col("action") != "deleted").alias("exists"))


def late_event_report(spark: SparkSession, data_dir: str, late_seconds: int = LATE_SECONDS) -> DataFrame:
    """Per event day: events, events later than an hour, and the largest delay."""
    events = distinct_events(read_table(spark, data_dir, "file_events"))
    delay = F.timestamp_diff("MICROSECOND", F.col("event_time"), F.col("arrival_time")) / 1e6
    return (events.select(F.to_date("event_time").alias("day"), delay.alias("delay"))
            .groupBy("day").agg(F.count(F.lit(1)).alias("n_events"),
                                F.count(F.when(F.col("delay") > late_seconds, 1)).alias("n_late"),
                                F.max("delay").alias("max_delay_seconds")))


def fingerprint_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each rewrite of a path, the bit distance between the new version's
    precise hash and the previous version's.  Events are ordered per path in
    day-sized pieces, so a path rewritten constantly (a webcam) is not
    ordered by one task."""
    prepare(spark)
    events = distinct_events(read_table(spark, data_dir, "file_events")).where(F.col("picture_id").isNotNull())
    steps = previous_in_group(events.select("event_id", "path", "picture_id", "event_time"), "path",
                              ["event_time", "event_id"], "picture_id", F.to_date("event_time"),
                              out="prev_picture_id").where(F.col("has_prev"))
    hashes = materialize(precise_hashes(spark, data_dir), "change_hashes")
    cur = hashes.select(F.col("picture_id"), F.col("hash_hex").alias("h_new"))
    prev = hashes.select(F.col("picture_id").alias("prev_picture_id"), F.col("hash_hex").alias("h_old"))
    return (steps.join(cur, "picture_id", "left").join(prev, "prev_picture_id", "left")
            .select("event_id", "path", "picture_id", "prev_picture_id",
                    H.hex_distance("h_new", "h_old").alias("distance")))
