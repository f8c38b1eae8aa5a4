"""Jobs over the stored golden set of hashes: parsing, upserts, verification,
reconciliation and lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumahash.functions import hashes as H
from lumahash.functions.paths import strip_file_uri, trim_space
from lumahash.operators import hashing, neardup
from lumahash.operators.verify import status_counts, verify_hashes
from lumahash.runtime import materialize, prepare, scratch_path
from lumahash.sources import sinks
from lumahash.sources.tables import read_table

NEAR_T = 8


def parse_reference_hashes(refs: DataFrame) -> DataFrame:
    """``ref_id, image_path, hash_hex, profile, hash_size, error`` from raw stored rows."""
    hex_out, error = H.parse_stored_hash("hash_value", "hash_size")
    return refs.select("ref_id", strip_file_uri(trim_space("image_key")).alias("image_path"),
                       hex_out.alias("hash_hex"), "profile", "hash_size", error.alias("error"),
                       "recorded_at")


def read_reference_hashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The golden set in clean form: trimmed keys without 'file://', hashes as
    lowercase hex, and an error for values that do not parse."""
    refs = read_table(spark, data_dir, "reference_hashes")
    return parse_reference_hashes(refs).drop("recorded_at")


def latest_reference_rows(parsed: DataFrame) -> DataFrame:
    """Latest parsed row per (image_path, profile, hash_size), ties by larger ref_id."""
    last = F.max(F.struct("recorded_at", "ref_id", "hash_hex"))
    return (parsed.where(F.col("error").isNull())
            .groupBy("image_path", "profile", "hash_size")
            .agg(last.alias("last"), F.count(F.lit(1)).alias("n_versions"))
            .select("image_path", "profile", "hash_size", F.col("last.ref_id").alias("ref_id"),
                    F.col("last.hash_hex").alias("hash_hex"), F.col("last.recorded_at").alias("recorded_at"),
                    "n_versions"))


def current_reference_hashes(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Upsert the stored set into a current-hash table: a group's row is
    replaced only by a later one (by recorded_at, then ref_id).  Stored rows are
    kept by ref_id, bucketed by group, and touched groups are recomputed, so
    merging the same rows again changes nothing."""
    prepare(spark)
    parsed = parse_reference_hashes(read_table(spark, data_dir, "reference_hashes")).where(F.col("error").isNull())
    root = table_path or scratch_path(spark, "current_reference")
    current = sinks.upsert_and_summarise(spark, root + "/rows", root + "/current", parsed,
                                         ["ref_id"], ["image_path", "profile", "hash_size"], latest_reference_rows)
    return current.select("image_path", "profile", "hash_size", "ref_id", "hash_hex", "recorded_at", "n_versions")


def hash_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored hash as a k by k grid of bits; null when it does not fit k."""
    refs = read_table(spark, data_dir, "reference_hashes")
    bits = H.stored_hash_bitstring("hash_value", "hash_size")
    return refs.select("ref_id", "hash_size",
                       F.when(bits.isNotNull(), H.bits_to_grid(bits, F.col("hash_size"))).alias("grid"))


def _latest_by_origin(pics: DataFrame) -> DataFrame:
    """Latest picture row per bare origin path (ties by larger id)."""
    last = F.max(F.struct("ingested_at", "picture_id"))
    return (pics.where(F.col("image").isNotNull())
            .select(strip_file_uri(F.col("image.origin")).alias("path"), "ingested_at", "picture_id")
            .groupBy("path").agg(last.alias("last"))
            .select("path", F.col("last.picture_id").alias("picture_id")))


def _rehashed(pics: DataFrame, asked: DataFrame) -> DataFrame:
    """Today's hashes, ``picture_id, profile, hash_size, actual, picture_error``,
    of exactly the (picture, profile, size) combinations in ``asked``."""
    wanted = (asked.where("picture_id is not null").groupBy("picture_id")
              .agg(F.collect_set(F.struct("profile", "hash_size")).alias("asked")))      # a few kinds of hash per picture
    needed = sinks.join_keyed(pics.select("picture_id", "image"), materialize(wanted, "asked_hashes"), "picture_id")
    return materialize(hashing.hash_as_asked(needed, "asked").select(
        "picture_id", "profile", "hash_size", F.col("hash_hex").alias("actual"), F.col("error").alias("picture_error")), "rehashed")


def verify_golden_hashes(spark: SparkSession, data_dir: str, report_path: str | None = None) -> DataFrame:
    """Rehash the pictures a stored golden set names, with each stored row's
    own profile (null means 'fast') and size, and report match, mismatch,
    missing or error with the bit distance.  Hashes are only ever compared
    within one profile and size.  The per-status counts are written beside."""
    prepare(spark)
    refs = parse_reference_hashes(read_table(spark, data_dir, "reference_hashes")) \
        .withColumn("profile", F.coalesce("profile", F.lit("fast")))
    pics = read_table(spark, data_dir, "pictures")
    latest = _latest_by_origin(pics.select("picture_id", "ingested_at", "image"))
    matched = materialize(refs.join(latest, refs["image_path"] == latest["path"], "left").drop("path"), "golden_pictures")
    joined = matched.join(_rehashed(pics, matched), ["picture_id", "profile", "hash_size"], "left")
    actual = F.col("actual")
    same_kind = F.length(actual) == F.length(F.col("hash_hex"))
    distance = F.when(same_kind, H.hex_distance(actual, F.col("hash_hex")))
    status = (F.when(F.col("error").isNotNull() | F.col("picture_error").isNotNull(), F.lit("error"))
              .when(F.col("picture_id").isNull(), F.lit("missing"))
              .when(actual.isNull() | ~same_kind, F.lit("error"))
              .when(distance == 0, F.lit("match"))
              .otherwise(F.lit("mismatch")))
    result = materialize(joined.select("ref_id", "picture_id", status.alias("status"),
                                       F.when(status.isin("match", "mismatch"), distance).alias("distance")),
                         "golden_verified")
    path = report_path or scratch_path(spark, "golden_status")
    result.groupBy("status").agg(F.count(F.lit(1)).alias("n_rows")).write.mode("overwrite").parquet(path)
    return result


def refreshed(refs: DataFrame, pics: DataFrame) -> DataFrame:
    """Each key of a stored golden set (path, profile and size; a null profile
    means 'fast') with its picture, today's hash, the stored hash and a status:
    'kept', 'renewed', or 'lost' where today's hash cannot be made."""
    parsed = parse_reference_hashes(refs).withColumn("profile", F.coalesce("profile", F.lit("fast")))
    key = ["image_path", "profile", "hash_size"]
    newest = F.max(F.when(F.col("error").isNull(), F.struct("recorded_at", "ref_id", "hash_hex")))
    stored = parsed.groupBy(*key).agg(newest.alias("newest")).select(*key, F.col("newest.hash_hex").alias("old_hash_hex"))
    latest = _latest_by_origin(pics).withColumnRenamed("path", "image_path")
    named = materialize(stored.join(latest, "image_path", "left"), "golden_keys")
    status = (F.when(F.col("hash_hex").isNull(), "lost").when(F.col("hash_hex") == F.col("old_hash_hex"), "kept").otherwise("renewed"))
    return (named.join(_rehashed(pics, named), ["picture_id", "profile", "hash_size"], "left").withColumnRenamed("actual", "hash_hex")
            .select(*key, "picture_id", "hash_hex", "old_hash_hex", status.alias("status")))


def refresh_golden_set(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Renew the stored golden set with today's hasher.  The renewed set, every
    key that is not lost, is written with the columns of ``reference_hashes``,
    so it can take that table's place."""
    prepare(spark)
    result = materialize(refreshed(read_table(spark, data_dir, "reference_hashes"),
                                   read_table(spark, data_dir, "pictures").select("picture_id", "ingested_at", "image")), "refreshed")
    renewed = result.where("status != 'lost'").select(
        F.xxhash64("image_path", "profile", "hash_size").alias("ref_id"), F.col("image_path").alias("image_key"),
        F.col("hash_hex").alias("hash_value"), "profile", "hash_size", F.localtimestamp().alias("recorded_at"))
    renewed.write.mode("overwrite").parquet(out_path or scratch_path(spark, "golden_set"))
    return result


def reconcile_fingerprints(spark: SparkSession, data_dir: str, report_path: str | None = None) -> DataFrame:
    """Today's precise fingerprints (latest version per path) against the
    stored current precise k = 16 set, both ways round, by path."""
    prepare(spark)
    pics = read_table(spark, data_dir, "pictures").select("picture_id", "ingested_at", "image")
    latest = _latest_by_origin(pics)
    hashed = hashing.hash_images(sinks.semi_join_keys(pics.select("picture_id", "image"), latest, "picture_id"),
                                 with_words=False)
    actual = latest.join(hashed.select("picture_id", F.col("hash_hex").alias("actual")), "picture_id", "left")
    expected = (latest_reference_rows(parse_reference_hashes(read_table(spark, data_dir, "reference_hashes")))
                .where((F.col("profile") == "precise") & (F.col("hash_size") == 16))
                .select(F.col("image_path").alias("path"), "ref_id", F.col("hash_hex").alias("expected")))
    verified = verify_hashes(actual, expected, "path")
    result = materialize(verified.select("path", "status", "distance", "ref_id", "picture_id"), "reconciled")
    path = report_path or scratch_path(spark, "reconcile_status")
    status_counts(result).write.mode("overwrite").parquet(path)
    return result


def search_reference_hashes(spark: SparkSession, data_dir: str, t: int = NEAR_T) -> DataFrame:
    """Pictures within t bits of each stored k = 16 hash of the same profile
    (a null profile means 'fast'), by an exact band join."""
    prepare(spark)
    stored = (parse_reference_hashes(read_table(spark, data_dir, "reference_hashes"))
              .where((F.col("hash_size") == 16) & F.col("error").isNull())
              .select("ref_id", F.coalesce("profile", F.lit("fast")).alias("profile"), "hash_hex"))
    pics = read_table(spark, data_dir, "pictures").select("picture_id", "image")
    both = hashing.hash_images_multi(pics, ("picture_id",), [("precise", "precise", 16), ("fast", "fast", 16)])
    corpus = materialize(
        both.where(F.col("error").isNull()).select(
            "picture_id", F.explode(F.array(
                F.struct(F.lit("precise").alias("profile"), F.col("precise").alias("hash_hex")),
                F.struct(F.lit("fast").alias("profile"), F.col("fast").alias("hash_hex")))).alias("h"))
        .select("picture_id", "h.profile", "h.hash_hex"), "search_corpus")
    return neardup.search_within(stored, corpus, t, ["profile"], "ref_id", "picture_id")
