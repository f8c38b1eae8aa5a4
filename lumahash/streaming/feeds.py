"""Structured Streaming jobs over the ingest log and the change feed.

Every job reads its source as a stream with an explicit schema, keeps its
progress in a checkpoint folder and writes results so that a replayed
micro-batch (after a stop or a lost executor) has no double effect:

* append-only results use the file sink, whose commit log makes them
  exactly-once;
* upserts go through ``foreachBatch`` into tables written per batch id
  (overwriting that batch's folder on replay) or merged by key, where the
  newer row always wins.

``trigger='available'`` processes what is there and stops; ``'continuous'``
keeps running with a processing-time trigger and returns the running query.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lumahash.operators import hashing, neardup
from lumahash.runtime import materialize, prepare, scratch_path, temporary_tables
from lumahash.sources import sinks
from lumahash.sources.tables import SCHEMAS, table_path

LATENESS = "4 days"       # the feed delivers events up to four days late
NEAR_T = 8


def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def utc_instant(ntz: str | Column) -> Column:
    """A zone-less timestamp as the UTC instant with the same wall clock,
    exact and independent of the session time zone (watermarks need one)."""
    c = F.col(ntz) if isinstance(ntz, str) else ntz
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", _epoch(), c))


def wall_clock(instant: str | Column) -> Column:
    """Back from a UTC instant to the zone-less wall clock."""
    c = F.col(instant) if isinstance(instant, str) else instant
    return F.timestamp_add("MICROSECOND", F.unix_micros(c), _epoch())


def read_stream(spark: SparkSession, data_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """A table as a file stream with its explicit schema."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    # A one-character class turns the table's path into a glob matching only
    # itself, which the file stream source accepts for a file or a folder.
    return reader.parquet("%s/[%s]%s.parquet" % (data_dir.rstrip("/"), name[0], name[1:]))


def _run(writer, trigger: str, interval: str = "1 minute"):
    if trigger == "available":
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return None
    if trigger == "continuous":
        return writer.trigger(processingTime=interval).start()
    raise ValueError("trigger must be 'available' or 'continuous'")


def _paths(spark: SparkSession, name: str, root: str | None) -> str:
    return root or scratch_path(spark, name)


def _batch_dir(root: str, batch_id: int) -> str:
    return "%s/batch=%d" % (root, batch_id)


def _events(spark: SparkSession, data_dir: str, source: str | None, max_files: int | None = None) -> DataFrame:
    """The change feed as a stream: the table in ``data_dir``, or a folder of
    feed files given as ``source`` (read ``max_files`` files per micro-batch)."""
    if source is not None:
        reader = spark.readStream.schema(SCHEMAS["file_events"])
        if max_files:
            reader = reader.option("maxFilesPerTrigger", max_files)
        return reader.parquet(source)
    return read_stream(spark, data_dir, "file_events", max_files)


# --------------------------------------------------------------------------- deduplicated feed


def dedupe_file_events(spark: SparkSession, data_dir: str, root: str | None = None,
                       trigger: str = "available", source: str | None = None,
                       max_files: int | None = None) -> DataFrame:
    """Each event once, with the number of delivered copies.

    Each micro-batch appends its events, already counted, to a table, and the
    copies of an event are added up when the table is read.  Nothing expires, so
    an event or a copy counts however late it arrives."""
    prepare(spark)
    root = _paths(spark, "dedupe_events", root)
    cols = ["path", "picture_id", "action", "event_time", "arrival_time", "size_bytes"]

    def write(batch: DataFrame, batch_id: int) -> None:
        counted = batch.groupBy("event_id").agg(F.count(F.lit(1)).alias("copies"), F.max(F.struct(*cols)).alias("row"))
        counted.write.mode("overwrite").parquet(_batch_dir(root + "/counted", batch_id))

    writer = (_events(spark, data_dir, source, max_files).writeStream.foreachBatch(write)
              .option("checkpointLocation", root + "/checkpoint"))
    running = _run(writer, trigger)
    if running is not None:
        return running
    counted = sinks.read_parquet_or_empty(
        spark, root + "/counted",
        "event_id bigint, copies bigint, row struct<path: string, picture_id: bigint, "
        "action: string, event_time: timestamp_ntz, arrival_time: timestamp_ntz, size_bytes: bigint>, batch int")
    events = counted.groupBy("event_id").agg(F.max("row").alias("row"), F.sum("copies").alias("copies"))
    return events.select("event_id", *[F.col("row." + c).alias(c) for c in cols], "copies")


# --------------------------------------------------------------------------- hourly counts


def events_per_hour(spark: SparkSession, data_dir: str, root: str | None = None,
                    trigger: str = "available", source: str | None = None,
                    max_files: int | None = None) -> DataFrame:
    """Distinct events and paths per hour of event time and action.

    Duplicates are dropped in state bounded by a four-day watermark.  Each
    micro-batch appends its events (partitioned by day) and recomputes only
    the hour windows it touched, so late events update their window's row."""
    prepare(spark)
    root = _paths(spark, "events_per_hour", root)
    events = (_events(spark, data_dir, source, max_files).withColumn("event_ts", utc_instant("event_time"))
              .withWatermark("event_ts", LATENESS).dropDuplicatesWithinWatermark(["event_id"]))
    hour = F.window("event_ts", "1 hour")

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("event_id", "path", "action",
                            wall_clock(hour.start).alias("window_start"))
        rows = rows.withColumn("day", F.to_date("window_start"))
        rows.write.mode("overwrite").partitionBy("day").parquet(_batch_dir(root + "/events", batch_id))
        rows = spark.read.schema(rows.schema).parquet(_batch_dir(root + "/events", batch_id))
        days = [r[0] for r in rows.select("day").distinct().collect()]  # days touched by this batch
        if not days:
            return
        stored = spark.read.parquet(root + "/events").where(F.col("day").isin(days))
        touched = rows.select("window_start", "action").distinct()
        counts = (stored.join(touched, ["window_start", "action"], "left_semi")
                  .groupBy("window_start", "action")
                  .agg(F.countDistinct("event_id").alias("n_events"), F.countDistinct("path").alias("n_paths")))
        counts.withColumn("batch", F.lit(batch_id)).write.mode("overwrite").parquet(
            _batch_dir(root + "/windows", batch_id))

    writer = (events.writeStream.foreachBatch(write).option("checkpointLocation", root + "/checkpoint"))
    running = _run(writer, trigger)
    if running is not None:
        return running
    windows = sinks.read_parquet_or_empty(
        spark, root + "/windows", "window_start timestamp_ntz, action string, n_events bigint, n_paths bigint, batch int")
    last = windows.groupBy("window_start", "action").agg(F.max(F.struct("batch", "n_events", "n_paths")).alias("l"))
    return last.select("window_start", "action", F.col("l.n_events").alias("n_events"),
                       F.col("l.n_paths").alias("n_paths"))


# --------------------------------------------------------------------------- fingerprints by path


def _hash_ids(spark: SparkSession, data_dir: str, ids: DataFrame) -> DataFrame:
    """Precise hashes (hex, null when invalid) of the pictures named in ``ids``."""
    pics = spark.read.parquet(table_path(data_dir, "pictures")).select("picture_id", "image")
    chosen = sinks.semi_join_keys(pics, ids, "picture_id")
    return hashing.hash_images(chosen, with_words=False).select("picture_id", "hash_hex")


def incremental_fingerprints(spark: SparkSession, data_dir: str, root: str | None = None,
                             trigger: str = "available", source: str | None = None,
                             max_files: int | None = None) -> DataFrame:
    """Keep a fingerprint table keyed by path in step with the change feed.

    Each micro-batch takes the last event per path, hashes the pictures it
    names and merges by path: inserts, updates and deletions (kept as
    tombstones so a late, older event cannot bring a deleted path back)."""
    prepare(spark)
    root = _paths(spark, "incremental_fingerprints", root)
    table = root + "/table"
    events = (_events(spark, data_dir, source, max_files).withColumn("event_ts", utc_instant("event_time"))
              .withWatermark("event_ts", LATENESS).dropDuplicatesWithinWatermark(["event_id"]))

    def write(batch: DataFrame, batch_id: int) -> None:
        last = F.max(F.struct("event_time", "event_id", "action", "picture_id"))
        updates = (batch.groupBy("path").agg(last.alias("l"))
                   .select("path", F.col("l.event_time").alias("event_time"), F.col("l.event_id").alias("event_id"),
                           F.col("l.action").alias("action"), F.col("l.picture_id").alias("picture_id")))
        updates = materialize(updates, "fingerprint_updates")
        ids = updates.where(F.col("picture_id").isNotNull() & (F.col("action") != "deleted")).select("picture_id")
        hashed = _hash_ids(spark, data_dir, ids)
        rows = updates.join(hashed, "picture_id", "left").withColumn(
            "hash_hex", F.when(F.col("action") != "deleted", F.col("hash_hex")))
        sinks.merge_by_key(spark, table, rows, ["path"], ["event_time", "event_id"])

    def write_and_clean(batch: DataFrame, batch_id: int) -> None:
        with temporary_tables(spark):
            write(batch, batch_id)

    writer = events.writeStream.foreachBatch(write_and_clean).option("checkpointLocation", root + "/checkpoint")
    running = _run(writer, trigger)
    if running is not None:
        return running
    state = sinks.read_parquet_or_empty(
        spark, table, "path string, event_time timestamp_ntz, event_id bigint, action string, picture_id bigint, "
        "hash_hex string, bucket int")
    return (state.where(F.col("action") != "deleted")
            .select("path", "picture_id", "hash_hex", F.col("event_time").alias("last_event_time")))


# --------------------------------------------------------------------------- append-only fingerprints


STREAM_FINGERPRINT_COLUMNS = ("picture_id", "origin", "hash_hex", "profile", "hash_size", "error")


def stream_hash_pictures(spark: SparkSession, data_dir: str, root: str | None = None,
                         trigger: str = "available", max_files: int | None = None,
                         source: str | None = None) -> DataFrame:
    """Fingerprint new rows of the ingest log as they arrive and append them
    to a fingerprint table through the file sink (exactly once per row, also
    across stops and restarts)."""
    prepare(spark)
    root = _paths(spark, "stream_fingerprints", root)
    if source is not None:
        reader = spark.readStream.schema(SCHEMAS["pictures"])
        stream = (reader.option("maxFilesPerTrigger", max_files) if max_files else reader).parquet(source)
    else:
        stream = read_stream(spark, data_dir, "pictures", max_files)
    pics = stream.select(
        "picture_id", F.col("image.origin").alias("origin"), "image")
    hashed = hashing.with_profile(hashing.hash_images(pics, keys=("picture_id", "origin"), with_words=False),
                                  "precise", 16).select(*STREAM_FINGERPRINT_COLUMNS)
    writer = (hashed.writeStream.format("parquet").option("path", root + "/table")
              .option("checkpointLocation", root + "/checkpoint").outputMode("append"))
    running = _run(writer, trigger)
    if running is not None:
        return running
    return sinks.read_parquet_or_empty(
        spark, root + "/table", "picture_id bigint, origin string, hash_hex string, profile string, "
        "hash_size int, error string").select(*STREAM_FINGERPRINT_COLUMNS)


# --------------------------------------------------------------------------- near-duplicate alerts


def stream_near_duplicate_alerts(spark: SparkSession, data_dir: str, root: str | None = None,
                                 trigger: str = "available", t: int = NEAR_T,
                                 source: str | None = None, max_files: int | None = None) -> DataFrame:
    """For each created or modified file version, count earlier versions (by
    event time) at other paths whose precise hash is within t bits.

    Each micro-batch hashes its new events, appends them to a table of seen
    fingerprints and looks them up against that table with the exact band
    join; every close pair is stored once, oriented earlier -> later, so
    late arrivals still count where they belong in event time."""
    prepare(spark)
    root = _paths(spark, "near_duplicate_alerts", root)
    events = (_events(spark, data_dir, source, max_files).withColumn("event_ts", utc_instant("event_time"))
              .withWatermark("event_ts", LATENESS).dropDuplicatesWithinWatermark(["event_id"]))

    def write(batch: DataFrame, batch_id: int) -> None:
        cand = batch.where(F.col("action").isin("created", "modified") & F.col("picture_id").isNotNull()) \
            .select("event_id", "path", "event_time", "picture_id")
        cand = materialize(cand, "alert_candidates")
        hashed = _hash_ids(spark, data_dir, cand.select("picture_id")).where(F.col("hash_hex").isNotNull())
        new = neardup.with_bands(cand.join(hashed, "picture_id"), t + 1).withColumn("batch", F.lit(batch_id))
        new.write.mode("overwrite").parquet(_batch_dir(root + "/seen", batch_id))
        seen = spark.read.parquet(root + "/seen")
        fresh = seen.where(F.col("batch") == batch_id)
        if fresh.limit(1).count() == 0:
            return
        q = fresh.select(F.col("event_id").alias("q_id"), "words", "vals")
        c = seen.select(F.col("event_id").alias("c_id"), "words", "vals")
        pairs = neardup.search_within(q.withColumn("k", F.lit(0)), c.withColumn("k", F.lit(0)), t, ["k"],
                                      "q_id", "c_id", banded=True)
        meta = seen.select("event_id", "path", "event_time", "batch")
        mq = meta.select(F.col("event_id").alias("q_id"), F.col("path").alias("q_path"),
                         F.col("event_time").alias("q_time"))
        mc = meta.select(F.col("event_id").alias("c_id"), F.col("path").alias("c_path"),
                         F.col("event_time").alias("c_time"), F.col("batch").alias("c_batch"))
        oriented = (pairs.join(mq, "q_id").join(mc, "c_id")
                    .where((F.col("q_id") != F.col("c_id")) & (F.col("q_path") != F.col("c_path")))
                    .where((F.col("c_batch") != batch_id) | (F.col("q_id") < F.col("c_id")))
                    .select(F.when(F.struct("q_time", "q_id") < F.struct("c_time", "c_id"), F.col("q_id"))
                            .otherwise(F.col("c_id")).alias("earlier_id"),
                            F.when(F.struct("q_time", "q_id") < F.struct("c_time", "c_id"), F.col("c_id"))
                            .otherwise(F.col("q_id")).alias("later_id")))
        oriented.write.mode("overwrite").parquet(_batch_dir(root + "/pairs", batch_id))

    def write_and_clean(batch: DataFrame, batch_id: int) -> None:
        with temporary_tables(spark):
            write(batch, batch_id)

    writer = events.writeStream.foreachBatch(write_and_clean).option("checkpointLocation", root + "/checkpoint")
    running = _run(writer, trigger)
    if running is not None:
        return running
    seen = sinks.read_parquet_or_empty(spark, root + "/seen", "event_id bigint, event_time timestamp_ntz") \
        .select("event_id", "event_time").dropDuplicates(["event_id"])
    pairs = sinks.read_parquet_or_empty(spark, root + "/pairs", "earlier_id bigint, later_id bigint") \
        .select("earlier_id", "later_id").distinct()
    first = F.min(F.struct(F.col("e_time"), F.col("earlier_id")))
    earlier = seen.select(F.col("event_id").alias("earlier_id"), F.col("event_time").alias("e_time"))
    counts = (pairs.join(earlier, "earlier_id").groupBy("later_id")
              .agg(F.count(F.lit(1)).alias("n_prior_matches"), first.alias("f")))
    return (seen.join(counts, seen["event_id"] == counts["later_id"], "left")
            .select("event_id", F.coalesce("n_prior_matches", F.lit(0)).cast("long").alias("n_prior_matches"),
                    F.col("f.earlier_id").alias("first_match_event_id")))
