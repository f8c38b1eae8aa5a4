"""Reading the corpus tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TABLES = ("pictures", "image_files", "manifests", "reference_hashes", "pair_labels", "file_events", "albums")

IMAGE_STRUCT = T.StructType([
    T.StructField("origin", T.StringType()),
    T.StructField("height", T.IntegerType()),
    T.StructField("width", T.IntegerType()),
    T.StructField("nChannels", T.IntegerType()),
    T.StructField("mode", T.IntegerType()),
    T.StructField("data", T.BinaryType()),
])

SCHEMAS = {
    "pictures": T.StructType([
        T.StructField("picture_id", T.LongType()),
        T.StructField("album_id", T.LongType()),
        T.StructField("image", IMAGE_STRUCT),
        T.StructField("ingested_at", T.TimestampNTZType()),
        T.StructField("source", T.StringType()),
    ]),
    "image_files": T.StructType([
        T.StructField("path", T.StringType()),
        T.StructField("modificationTime", T.TimestampNTZType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]),
    "manifests": T.StructType([
        T.StructField("manifest_id", T.LongType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("entry", T.StringType()),
        T.StructField("submitted_by", T.StringType()),
        T.StructField("submitted_at", T.TimestampNTZType()),
    ]),
    "reference_hashes": T.StructType([
        T.StructField("ref_id", T.LongType()),
        T.StructField("image_key", T.StringType()),
        T.StructField("hash_value", T.StringType()),
        T.StructField("profile", T.StringType()),
        T.StructField("hash_size", T.IntegerType()),
        T.StructField("recorded_at", T.TimestampNTZType()),
    ]),
    "pair_labels": T.StructType([
        T.StructField("pair_id", T.LongType()),
        T.StructField("left_id", T.LongType()),
        T.StructField("right_id", T.LongType()),
        T.StructField("same", T.ByteType()),
        T.StructField("labeller", T.StringType()),
        T.StructField("labelled_at", T.TimestampNTZType()),
    ]),
    "file_events": T.StructType([
        T.StructField("event_id", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("picture_id", T.LongType()),
        T.StructField("action", T.StringType()),
        T.StructField("event_time", T.TimestampNTZType()),
        T.StructField("arrival_time", T.TimestampNTZType()),
        T.StructField("size_bytes", T.LongType()),
    ]),
    "albums": T.StructType([
        T.StructField("album_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("owner", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("is_public", T.BooleanType()),
        T.StructField("description", T.StringType()),
    ]),
}


def table_path(data_dir: str, name: str) -> str:
    return "%s/%s.parquet" % (data_dir.rstrip("/"), name)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One corpus table from ``data_dir``; columns are pruned by the callers'
    selects, so the Parquet scan reads only what a job uses."""
    return spark.read.parquet(table_path(data_dir, name))
