"""Fingerprint jobs over the decoded corpus (the ``pictures`` table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumahash.operators import hashing
from lumahash.runtime import prepare, scratch_path
from lumahash.sources.tables import read_table

FINGERPRINT_COLUMNS = ("picture_id", "origin", "hash_hex", "hash", "profile", "hash_size", "error")


def fingerprint_pictures(pictures: DataFrame, profile: str = "precise", hash_size: int = 16,
                         max_side: int = 512, keys=("picture_id", "album_id", "origin")) -> DataFrame:
    """Hash every picture row; keys pass through, ``origin`` from the image struct."""
    src = pictures.select("picture_id", "album_id", F.col("image.origin").alias("origin"), "image", "ingested_at")
    out = hashing.hash_images(src, keys=keys, profile=profile, hash_size=hash_size, max_side=max_side)
    return hashing.with_profile(out, profile, hash_size)


def precise_hashes(spark: SparkSession, data_dir: str, keys=("picture_id",), words: bool = False) -> DataFrame:
    """Precise k = 16 hash of every valid picture: ``keys..., hash_hex`` (and
    ``hash``, the 64-bit words, with ``words=True``).

    The hash stage sees only the columns it needs; invalid rows are dropped
    after hashing (their reason is decided in the JVM, so they carry no pixels).
    """
    pics = read_table(spark, data_dir, "pictures")
    cols = [c for c in keys if c != "origin"]
    src = pics.select(*cols, F.col("image.origin").alias("origin"), "image") if "origin" in keys \
        else pics.select(*cols, "image")
    out = hashing.hash_images(src, keys=list(keys), with_words=words)
    return out.where(F.col("error").isNull()).select(*keys, "hash_hex", *(["hash"] if words else []))


def hash_pictures(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Precise 256-bit fingerprints of the whole decoded corpus.

    Writes the fingerprint table partitioned by album, with profile and size
    on every row, and returns it as read back.  Pixels never reach a shuffle:
    the hash stage runs right after the scan, and only keys and hashes are
    rebalanced by album before the write, so each album is written by few
    tasks (few files) while adaptive execution splits an oversized album.
    """
    prepare(spark)
    pics = read_table(spark, data_dir, "pictures")
    table = fingerprint_pictures(pics)
    out_path = out_path or scratch_path(spark, "fingerprints")
    (table.select(*FINGERPRINT_COLUMNS, "album_id").hint("rebalance", "album_id")
     .write.mode("overwrite").partitionBy("album_id").parquet(out_path))
    return spark.read.parquet(out_path).select(*FINGERPRINT_COLUMNS)


def hash_pictures_fast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fast-profile fingerprints: the quirky variant stored hashes were made with."""
    prepare(spark)
    pics = read_table(spark, data_dir, "pictures").select("picture_id", "image")
    out = hashing.hash_images(pics, profile="fast", with_words=False)
    return hashing.with_profile(out, "fast", 16).select("picture_id", "hash_hex", "profile", "hash_size", "error")
