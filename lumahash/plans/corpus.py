"""Corpus jobs: validation, profiles, sampling, duplicate reports, hash formats,
sweeps and exports over the decoded ``pictures`` table."""

from __future__ import annotations

import datetime

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lumahash.functions import hashes as H
from lumahash.functions.sql import register_functions
from lumahash.functions.validity import image_is_valid, image_reason
from lumahash.operators import hashing
from lumahash.operators.sampling import partition_counts, repartition_by_key, seeded_sample
from lumahash.plans.fingerprints import precise_hashes
from lumahash.runtime import prepare, scratch_path
from lumahash.sources import sinks
from lumahash.sources.tables import read_table


def _trim(c):
    return F.regexp_replace(c, r"^\s+|\s+$", "")


# --------------------------------------------------------------------------- validation and profiles


def validate_pictures(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Check every decoded row: 'null_image', 'undecodable', 'bad_channels' or
    'bad_length'.  Usable rows go to a clean table with all columns; the rest
    go to a quarantine table with their reason, in one pass."""
    prepare(spark)
    pics = read_table(spark, data_dir, "pictures")
    checked = pics.withColumn("reason", image_reason("image"))
    root = out_path or scratch_path(spark, "validated")
    out = sinks.split_write(checked, "reason", root)
    return out.select("picture_id", F.col("reason").isNull().alias("valid"), "reason")


def image_dimension_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sizes and channel layouts per album, over valid rows, for planning memory."""
    pics = read_table(spark, data_dir, "pictures")
    img = F.col("image")
    valid = image_is_valid(img)
    h, w, c = img["height"], img["width"], img["nChannels"]
    return (pics.groupBy("album_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(valid, 1)).alias("n_valid"),
        F.count(F.when(valid & (c == 1), 1)).alias("n_grey"),
        F.count(F.when(valid & (c == 4), 1)).alias("n_alpha"),
        F.min(F.when(valid, F.least(h, w))).alias("min_side"),
        F.max(F.when(valid, F.greatest(h, w))).alias("max_side"),
        F.count(F.when(valid & ((h > 512) | (w > 512)), 1)).alias("n_over_512"),
        F.coalesce(F.sum(F.when(valid, h.cast("long") * w.cast("long"))), F.lit(0).cast("long")).alias("pixels"),
    ))


def latest_picture_versions(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Current version per file origin: the latest ingest (ties by larger id),
    with counts of versions and of distinct contents.  Contents are compared by
    a SHA-256 of the pixel bytes, so pixels are never shuffled."""
    prepare(spark)
    pics = read_table(spark, data_dir, "pictures").where(F.col("image").isNotNull())
    img = F.col("image")
    content = F.concat_ws(":", img["height"].cast("string"), img["width"].cast("string"),
                          img["nChannels"].cast("string"), F.coalesce(F.sha2(img["data"], 256), F.lit("null")))
    latest = F.max(F.struct("ingested_at", "picture_id"))
    result = (pics.select(img["origin"].alias("origin"), "ingested_at", "picture_id", content.alias("content"))
              .groupBy("origin").agg(latest.alias("last"), F.count(F.lit(1)).alias("n_versions"),
                                     F.countDistinct("content").alias("n_distinct_contents"))
              .select("origin", F.col("last.picture_id").alias("picture_id"),
                      F.col("last.ingested_at").alias("ingested_at"), "n_versions", "n_distinct_contents"))
    path = out_path or scratch_path(spark, "current_versions")
    result.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def sample_pictures(spark: SparkSession, data_dir: str, n: int = 500, seed: int = 7) -> DataFrame:
    """Exactly n pictures by a seeded digest order, chosen before any decoding;
    only ids and origins are read."""
    pics = read_table(spark, data_dir, "pictures").select("picture_id", F.col("image.origin").alias("origin"))
    return seeded_sample(pics, n, F.col("picture_id").cast("string"), seed, tie=F.col("picture_id"))


def repartition_by_path(spark: SparkSession, data_dir: str, n: int = 8, out_path: str | None = None) -> DataFrame:
    """Pictures spread over n partitions by origin, with the partition each row
    landed in; the per-partition row counts are written beside it."""
    prepare(spark)
    pics = read_table(spark, data_dir, "pictures").select("picture_id", F.col("image.origin").alias("origin"))
    spread = repartition_by_key(pics, n, "origin")
    path = out_path or scratch_path(spark, "by_path")
    spread.write.mode("overwrite").parquet(path + "/rows")
    result = spark.read.parquet(path + "/rows")
    partition_counts(result).write.mode("overwrite").parquet(path + "/report")
    return result


# --------------------------------------------------------------------------- duplicate reports


def _hashes_with_content(spark: SparkSession, data_dir: str) -> DataFrame:
    pics = read_table(spark, data_dir, "pictures").select(
        "picture_id", F.col("image.origin").alias("origin"), "image")
    out = hashing.hash_with_content(pics, keys=("picture_id", "origin"))
    return out.where(F.col("error").isNull()).drop("error")


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashes shared by two or more picture rows, with origin counts."""
    prepare(spark)
    hashes = precise_hashes(spark, data_dir, keys=("picture_id", "origin"))
    return (hashes.groupBy("hash_hex").agg(
        F.count(F.lit(1)).alias("n_pictures"),
        F.countDistinct("origin").alias("n_origins"),
        F.min("picture_id").alias("min_picture_id"))
        .where(F.col("n_pictures") >= 2))


def byte_identical_pictures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sets of pictures with the same RGB content (grey equals its R = G = B twin)."""
    prepare(spark)
    digests = hashing.content_digests(read_table(spark, data_dir, "pictures").select("picture_id", "image"))
    return (digests.groupBy("content").agg(
        F.min("picture_id").alias("group_id"),
        F.array_sort(F.collect_list("picture_id")).alias("picture_ids"),
        F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= 2)
        .select("group_id", "picture_ids", "n"))


def hash_collision_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashes shared by pictures whose contents differ.  Contents are counted
    per (hash, content) first, so a hash held by many copies is pre-aggregated
    before the per-hash shuffle."""
    prepare(spark)
    hashed = _hashes_with_content(spark, data_dir)
    per_content = hashed.groupBy("hash_hex", "content").agg(F.count(F.lit(1)).alias("n"))
    return (per_content.groupBy("hash_hex").agg(
        F.count(F.lit(1)).alias("n_contents"), F.sum("n").alias("n_pictures"))
        .where(F.col("n_contents") >= 2))


def bit_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of ones at each of the 256 positions over all valid hashes."""
    prepare(spark)

    def count(batches):     # one row per position and batch, not per position and picture
        for batch in batches:
            packed = np.frombuffer(bytes.fromhex("".join(batch.column(0).to_pylist())), np.uint8)
            bits = np.unpackbits(packed.reshape(-1, 32), axis=1)
            yield pa.RecordBatch.from_pydict({
                "position": np.arange(256, dtype=np.int32), "ones": bits.sum(0, dtype=np.int64),
                "n": np.full(256, len(bits), np.int64)})

    partial = precise_hashes(spark, data_dir).select("hash_hex").mapInArrow(count, "position int, ones long, n long")
    counts = partial.groupBy("position").agg(F.sum("ones").alias("ones"), F.sum("n").alias("n"))
    positions = spark.range(256).select(F.col("id").cast("int").alias("position"))
    return (positions.join(F.broadcast(counts), "position", "left")
            .select("position", F.coalesce("ones", F.lit(0)).cast("long").alias("ones"),
                    F.coalesce("n", F.lit(0)).cast("long").alias("n"))
            .withColumn("share", F.when(F.col("n") > 0, F.col("ones") / F.col("n"))))


def album_duplicate_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per album: pictures, usable pictures and distinct fingerprints; pictures
    without a known album are summarised in one extra row with a null id."""
    prepare(spark)
    pics = read_table(spark, data_dir, "pictures").select("picture_id", "album_id", "image")
    hashed = hashing.hash_images(pics, keys=("picture_id", "album_id"), with_words=False)
    albums = read_table(spark, data_dir, "albums").select("album_id", "name")
    known = albums.select(F.col("album_id").alias("known_id"))
    resolved = (hashed.join(known, hashed["album_id"] == known["known_id"], "left")
                .select(F.col("known_id").alias("album_key"), "hash_hex"))
    agg = resolved.groupBy("album_key").agg(
        F.count(F.lit(1)).alias("n_pictures"),
        F.count("hash_hex").alias("n_valid"),
        F.countDistinct("hash_hex").alias("n_distinct_hashes"))
    listed = (albums.join(agg, albums["album_id"] == agg["album_key"], "left")
              .select("album_id", _trim(F.col("name")).alias("name"),
                      F.coalesce("n_pictures", F.lit(0)).alias("n_pictures"),
                      F.coalesce("n_valid", F.lit(0)).alias("n_valid"),
                      F.coalesce("n_distinct_hashes", F.lit(0)).alias("n_distinct_hashes")))
    unknown = agg.where(F.col("album_key").isNull()).select(
        F.lit(None).cast("bigint").alias("album_id"), F.lit(None).cast("string").alias("name"),
        "n_pictures", "n_valid", "n_distinct_hashes")
    return listed.unionByName(unknown).withColumn(
        "dup_share", F.when(F.col("n_valid") > 0, 1 - F.col("n_distinct_hashes") / F.col("n_valid")))


def approx_distinct_hashes(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct fingerprints per album (relative
    standard deviation ``rsd``); a fixed-size sketch per album, merged across tasks."""
    prepare(spark)
    hashes = precise_hashes(spark, data_dir, keys=("picture_id", "album_id"))
    return hashes.groupBy("album_id").agg(
        F.approx_count_distinct("hash_hex", rsd).alias("approx_distinct"),
        F.count(F.lit(1)).alias("n_valid"))


# --------------------------------------------------------------------------- formats and the SQL function


def format_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid picture's hash as bits, printed bit list, hex and 64-bit words."""
    prepare(spark)
    hashes = precise_hashes(spark, data_dir)
    bits = H.hex_to_bits("hash_hex", 256)
    return hashes.select("picture_id", bits.alias("bits"), H.bits_to_text(bits).alias("text"),
                         "hash_hex", H.hex_to_words("hash_hex").alias("words"))


def hash_sql_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hash called from SQL: ``image_hash(height, width, rgb_pixels, profile)``
    over every picture row, after ``rgb_pixels`` turns the decoder's layout into RGB."""
    prepare(spark)
    register_functions(spark)
    view = "lumahash_pictures_%d" % abs(hash(data_dir))
    read_table(spark, data_dir, "pictures").select("picture_id", "image").createOrReplaceTempView(view)
    return spark.sql(
        "SELECT picture_id, image_hash(image.height, image.width, "
        "rgb_pixels(image.height, image.width, image.nChannels, image.data), 'precise') AS hash_hex "
        "FROM %s" % view)


def profile_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bit distance between the precise and the fast hash of each valid picture."""
    prepare(spark)
    pics = read_table(spark, data_dir, "pictures").select(
        "picture_id", F.col("image.height").alias("height"), F.col("image.width").alias("width"), "image")
    both = hashing.hash_images_multi(pics, ("picture_id", "height", "width"),
                                     [("precise", "precise", 16), ("fast", "fast", 16)])
    return (both.where(F.col("error").isNull())
            .select("picture_id", H.hex_distance("precise", "fast").alias("distance"),
                    (F.col("height") == F.col("width")).alias("square"),
                    (F.col("height") > 512).alias("over_512")))


def hash_size_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every picture hashed at k = 2, 4, 6, 8, 10, 12, 15 and 16 from one DCT."""
    prepare(spark)
    pics = read_table(spark, data_dir, "pictures").select("picture_id", "image")
    return hashing.hash_by_size(pics)


def resolution_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid picture hashed after shrinking to each measured max side."""
    prepare(spark)
    pics = read_table(spark, data_dir, "pictures").select("picture_id", "image").where(image_is_valid("image"))
    return hashing.hash_by_resolution(pics)


def robustness_by_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bits the precise hash moves under brightening, enlarging, cropping,
    mirroring and greying each picture."""
    prepare(spark)
    pics = read_table(spark, data_dir, "pictures").select("picture_id", "image").where(image_is_valid("image"))
    return hashing.edit_distances(pics)


def jpeg_recompression_robustness(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the precise hash moves when pictures are saved as JPEG again:
    per picture and quality, the bit distance and the mean change of a colour value."""
    prepare(spark)
    pics = read_table(spark, data_dir, "pictures").select("picture_id", "image").where(image_is_valid("image"))
    return hashing.recompression_distances(pics)


EXPORT_SCHEMA = T.StructType([
    T.StructField("picture_id", T.LongType()),
    T.StructField("origin", T.StringType()),
    T.StructField("hash_hex", T.StringType()),
])


def export_hashes_csv(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Precise fingerprints of the valid pictures as CSV files with a header
    ``picture_id,origin,hash_hex``; each picture is hashed once, by the write.
    Returns the files read back."""
    prepare(spark)
    hashes = precise_hashes(spark, data_dir, keys=("picture_id", "origin"))
    path = out_path or scratch_path(spark, "export_csv")
    sinks.write_csv(hashes.select("picture_id", "origin", "hash_hex"), path)
    return sinks.read_csv(spark, path, EXPORT_SCHEMA)


def daily_fingerprint_backfill(spark: SparkSession, data_dir: str, days=None,
                               out_path: str | None = None) -> DataFrame:
    """Fingerprint the ingest log one day per partition.

    ``days`` (dates or ISO strings) defaults to every ingest day present.
    Only the chosen days' partitions are replaced, atomically at commit, so
    re-running a day, or running after a failed run, gives the same table.
    """
    prepare(spark)
    pics = read_table(spark, data_dir, "pictures")
    if days is not None:
        starts = [datetime.date.fromisoformat(str(d)[:10]) for d in days]
        within = F.lit(False)
        for day in starts:      # ranges of the stored column reach the file scan
            first, after = (F.lit(d.isoformat()).cast("timestamp_ntz") for d in (day, day + datetime.timedelta(1)))
            within = within | ((F.col("ingested_at") >= first) & (F.col("ingested_at") < after))
        pics = pics.where(within)
    pics = pics.select("picture_id", F.to_date("ingested_at").alias("ingest_day"), "image")
    hashed = (hashing.hash_images(pics, keys=("picture_id", "ingest_day"), with_words=False)
              .select("picture_id", "hash_hex", "error", "ingest_day"))
    path = out_path or scratch_path(spark, "daily_fingerprints")
    sinks.write_overwrite_partitions(hashed.hint("rebalance", "ingest_day"), path, "ingest_day")
    if days is not None:    # a chosen day that has no rows any more keeps a partition without rows
        present = {r[0] for r in pics.select("ingest_day").distinct().collect()}     # at most the chosen days
        for day in set(starts) - present:
            partition = f"{path}/ingest_day={day.isoformat()}"
            if sinks.path_exists(spark, partition):
                hashed.drop("ingest_day").limit(0).write.mode("overwrite").parquet(partition)
    return (spark.read.schema(hashed.schema).parquet(path)
            .select("picture_id", "ingest_day", "hash_hex", "error"))


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """References to ids that name no row: pictures.album_id, pair_labels.left_id,
    pair_labels.right_id and file_events.picture_id.  Referring rows are counted
    per value first, so only distinct values reach the anti-join."""
    pics = read_table(spark, data_dir, "pictures")
    albums = read_table(spark, data_dir, "albums").select(F.col("album_id").alias("target"))
    labels = read_table(spark, data_dir, "pair_labels")
    events = read_table(spark, data_dir, "file_events")
    picture_ids = pics.select(F.col("picture_id").alias("target"))

    def check(df, column, source, targets):
        counted = (df.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("ref_value"))
                   .agg(F.count(F.lit(1)).alias("n_rows")))
        return (counted.join(targets, counted["ref_value"] == targets["target"], "left_anti")
                .select(F.lit(source).alias("source"), "ref_value", "n_rows"))

    return (check(pics, "album_id", "pictures.album_id", albums)
            .unionByName(check(labels, "left_id", "pair_labels.left_id", picture_ids))
            .unionByName(check(labels, "right_id", "pair_labels.right_id", picture_ids))
            .unionByName(check(events, "picture_id", "file_events.picture_id", picture_ids)))
