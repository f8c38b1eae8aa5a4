"""Taking new picture files into the corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumahash.functions import hashes as H
from lumahash.operators import hashing, neardup
from lumahash.operators.skew import salted_join
from lumahash.plans.fingerprints import precise_hashes
from lumahash.runtime import materialize, prepare, scratch_path
from lumahash.sources import files as fsrc
from lumahash.sources import sinks
from lumahash.sources.tables import read_table

NEAR_T = 8


def write_hash_index(hashes: DataFrame, path: str, t: int = NEAR_T) -> None:
    """Write an index that finds the nearest picture within t bits of a hash.

    ``hashes`` has ``picture_id, hash`` (64-bit words).  Equal hashes are one
    entry, named by their smallest picture id.  Each entry is stored once per
    band, by band, since hashes within t bits agree on one of t + 1 bands.
    """
    entries = hashes.groupBy("hash").agg(F.min("picture_id").alias("picture_id"))
    bands = entries.select("picture_id", "hash", F.posexplode(neardup.band_values_of_words("hash", t + 1)).alias("band", "band_value"))
    bands.write.mode("overwrite").partitionBy("band").parquet(path)


def nearest_in_index(queries: DataFrame, index: DataFrame, t: int = NEAR_T) -> DataFrame:
    """``hash, match_id, distance``: for each different hash in ``queries`` with a
    picture within t bits, the nearest one, ties by smaller id."""
    asked = queries.select(F.col("hash").alias("asked")).where("asked is not null").distinct()
    asked = asked.select("asked", F.posexplode(neardup.band_values_of_words("asked", t + 1)).alias("band", "band_value"))
    near = (salted_join(index, asked, ["band", "band_value"], salt_by="picture_id")
            .select("asked", "picture_id", H.words_distance("asked", "hash").alias("distance")).where(F.col("distance") <= t))
    return (near.groupBy(F.col("asked").alias("hash")).agg(F.min(F.struct("distance", "picture_id")).alias("best"))
            .select("hash", F.col("best.picture_id").alias("match_id"), F.col("best.distance").alias("distance")))


def import_new_files(spark: SparkSession, data_dir: str, t: int = NEAR_T, index_path: str | None = None,
                     out_path: str | None = None) -> DataFrame:
    """Sort incoming files into new, known and unreadable ones.

    A file is known if the corpus has a picture whose precise hash is within t
    bits; ``match_id`` is the nearest.  The corpus is looked up in the index at
    ``index_path`` (see :func:`write_hash_index`); only where there is none is it
    hashed, and the index written for next time.  Under ``out_path``, ``new`` gets
    the new files, decoded and with their hashes, and ``unreadable`` the others'
    bytes.  Hidden names and empty files play no part.
    """
    prepare(spark)
    index_path = index_path or scratch_path(spark, "hash_index")
    if not sinks.path_exists(spark, index_path):
        write_hash_index(precise_hashes(spark, data_dir, words=True), index_path, t)
    files = read_table(spark, data_dir, "image_files")
    listed = files.where(fsrc.scanned(files)).select("path", "content")
    hashed = materialize(hashing.hash_images(fsrc.decode_contents(spark, listed), keys=("path",)), "incoming_hashes")
    status = (F.when(F.col("hash_hex").isNull(), "unreadable").when(F.col("match_id").isNotNull(), "known").otherwise("new"))
    sorted_ = materialize(
        hashed.join(nearest_in_index(hashed, spark.read.parquet(index_path), t), "hash", "left")
        .select("path", status.alias("status"), "hash_hex", "match_id", "distance"), "incoming")

    root = out_path or scratch_path(spark, "imported")
    new = sorted_.where("status = 'new'").select("path", "hash_hex")
    decoded = fsrc.decode_contents(spark, sinks.semi_join_keys(listed, new, "path"))
    sinks.join_keyed(decoded, new, "path").write.mode("overwrite").parquet(root + "/new")
    bad = sorted_.where("status = 'unreadable'").select("path")
    sinks.semi_join_keys(files, bad, "path").write.mode("overwrite").parquet(root + "/unreadable")
    return sorted_
