"""Writers and join helpers shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lumahash.runtime import delete_folder

# Largest key set broadcast to a join without a shuffle.  Above it the join
# shuffles normally; the count that decides is computed first, so the bound
# is checked, not guessed.
MAX_BROADCAST_KEYS = 2_000_000

CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "nullValue": "", "emptyValue": "",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def semi_join_keys(big: DataFrame, keys: DataFrame, on: str | list[str],
                   max_broadcast: int = MAX_BROADCAST_KEYS, present: bool = True) -> DataFrame:
    """Rows of ``big`` whose key appears in ``keys`` or, without ``present``, does not.

    When the distinct key set is small enough it is broadcast, so ``big``
    (which may carry pixels or file bytes) is filtered where it is read and
    never shuffled.  Otherwise both sides shuffle on the key.
    """
    cols = [on] if isinstance(on, str) else list(on)
    distinct = keys.select(*cols).distinct()
    n = distinct.count()
    how = "left_semi" if present else "left_anti"
    return big.join(F.broadcast(distinct) if n <= max_broadcast else distinct, cols, how)


def join_keyed(big: DataFrame, keyed: DataFrame, on: str | list[str],
               max_broadcast: int = MAX_BROADCAST_KEYS) -> DataFrame:
    """Inner join of ``big`` with a keyed table (one row per key), broadcasting
    the keyed side when its checked row count allows, so ``big`` stays put."""
    n = keyed.count()
    return big.join(F.broadcast(keyed) if n <= max_broadcast else keyed, on)


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """CSV with a header, RFC 4180 quoting (quotes doubled), no index column."""
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.options(**CSV_OPTIONS).option("multiLine", "true").schema(schema).csv(path)


def write_overwrite_partitions(df: DataFrame, path: str, partition_by: str | list[str]) -> None:
    """Replace only the partitions present in ``df``; others stay.  The commit
    protocol moves each partition into place only when the job succeeds, so a
    failed run leaves the previous partitions as they were."""
    cols = [partition_by] if isinstance(partition_by, str) else list(partition_by)
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*cols).parquet(path))


def split_write(df: DataFrame, reason: str, path: str) -> DataFrame:
    """Write rows with a null ``reason`` to the partition ``split_status=clean``
    of the table at ``path`` and the others to ``split_status=quarantine``, in one
    pass, in place of what an earlier run left there.  Returns the table."""
    staged = df.withColumn("split_status", F.when(F.col(reason).isNull(), "clean").otherwise("quarantine"))
    staged.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("split_status").parquet(path)
    return df.sparkSession.read.schema(staged.schema).parquet(path)


def merge_by_key(spark: SparkSession, path: str, updates: DataFrame, keys: list[str],
                 order: list[str], buckets: int = 16, bucket_by: list[str] | None = None) -> DataFrame:
    """Upsert ``updates`` into the table at ``path`` by ``keys``.

    The table is stored in ``buckets`` hash partitions of ``bucket_by``
    (default: the keys).  Only the buckets that the updates touch are read,
    merged and rewritten (dynamic partition overwrite, committed atomically),
    so untouched rows are kept as they are.  For each key the row with the
    greatest ``order`` columns wins, so merging the same updates again, or an
    older update late, changes nothing.  Returns the table read back.
    """
    merged, _ = _merge(spark, path, updates, keys, order, buckets, bucket_by)
    return merged


def _merge(spark, path, updates, keys, order, buckets, bucket_by):
    by = bucket_by or keys
    staged = updates.withColumn("bucket", F.pmod(F.xxhash64(*by), F.lit(buckets)).cast("int"))
    touched = [r[0] for r in staged.select("bucket").distinct().collect()]  # at most `buckets` values
    if not touched:
        return read_parquet_or_empty(spark, path, staged.schema), touched
    if path_exists(spark, path) and touched:
        current = spark.read.parquet(path).where(F.col("bucket").isin(touched))
        merged_in = current.unionByName(staged.select(*current.columns))
    else:
        merged_in = staged
    value_cols = [c for c in merged_in.columns if c not in keys and c != "bucket"]
    best = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c).alias("_v_" + c) for c in value_cols]))
    result = (merged_in.groupBy(*keys, "bucket").agg(best.alias("_best"))
              .select(*keys, *[F.col("_best._v_" + c).alias(c) for c in value_cols], "bucket"))
    tmp = scratch_for(spark, path)
    result.write.mode("overwrite").parquet(tmp)
    write_overwrite_partitions(spark.read.parquet(tmp), path, "bucket")
    delete_folder(spark, tmp)
    return spark.read.parquet(path), touched


def upsert_and_summarise(spark: SparkSession, rows_path: str, summary_path: str, rows: DataFrame,
                         row_keys: list[str], group_keys: list[str], summarise, buckets: int = 16) -> DataFrame:
    """Keep a table of source rows and a summary table derived from them.

    ``rows`` are upserted into ``rows_path`` by ``row_keys`` (a row seen again
    is the same row), bucketed by ``group_keys``; then the summary of every
    touched bucket is recomputed from all its stored rows by ``summarise``
    (a function of a DataFrame of rows returning one row per group) and those
    buckets of ``summary_path`` are replaced.  Merging the same rows twice,
    or after a failed run, gives the same summary.  Returns the summary table.
    """
    stored, touched = _merge(spark, rows_path, rows, row_keys, row_keys, buckets, group_keys)
    if not touched and not path_exists(spark, summary_path):
        return summarise(stored).withColumn("bucket", F.lit(0))
    if touched:
        summary = summarise(stored.where(F.col("bucket").isin(touched))).withColumn(
            "bucket", F.pmod(F.xxhash64(*group_keys), F.lit(buckets)).cast("int"))
        tmp = scratch_for(spark, summary_path)
        summary.write.mode("overwrite").parquet(tmp)
        write_overwrite_partitions(spark.read.parquet(tmp), summary_path, "bucket")
        delete_folder(spark, tmp)
    return spark.read.parquet(summary_path)


def scratch_for(spark: SparkSession, path: str) -> str:
    import uuid

    return path.rstrip("/") + "__merge_" + uuid.uuid4().hex[:12]


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return bool(jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(jvm_path))


def read_parquet_or_empty(spark: SparkSession, path: str, schema: str | T.StructType) -> DataFrame:
    """The Parquet table at ``path`` read with ``schema``, or an empty table
    with that schema when nothing has been written there yet."""
    if path_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)
