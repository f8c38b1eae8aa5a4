"""Reading and writing stored hash sets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumahash.functions.hashes import parse_stored_hash
from lumahash.sources.sinks import CSV_OPTIONS


def read_hashes(spark: SparkSession, path: str, fmt: str = "parquet", key: str = "image_key",
                value: str = "hash_value", hash_size: int | str = 16) -> DataFrame:
    """A stored hash set as ``key, hash_hex, error``.

    ``fmt`` is 'parquet' or 'csv' (with a header; values may hold the printed
    bit list wrapped over several lines, so records may span lines).  Values
    in either text form are parsed to lowercase hex; ``hash_size`` is a number
    or the name of a column holding it.
    """
    if fmt == "csv":
        df = spark.read.options(**CSV_OPTIONS).option("multiLine", "true").csv(path)
    elif fmt == "parquet":
        df = spark.read.parquet(path)
    else:
        raise ValueError("fmt must be 'parquet' or 'csv'")
    size = F.col(hash_size) if isinstance(hash_size, str) else F.lit(hash_size)
    hex_out, error = parse_stored_hash(F.col(value), size)
    return df.select(F.col(key).alias("key"), hex_out.alias("hash_hex"), error.alias("error"))


def write_hashes(df: DataFrame, path: str, fmt: str = "csv", columns=("path", "hash_hex")) -> None:
    """Write a hash table: CSV with a header and no index column, or Parquet."""
    out = df.select(*columns)
    if fmt == "csv":
        out.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)
    elif fmt == "parquet":
        out.write.mode("overwrite").parquet(path)
    else:
        raise ValueError("fmt must be 'parquet' or 'csv'")
