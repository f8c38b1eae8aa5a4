"""Seeded sampling and key partitioning."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def seeded_sample(df: DataFrame, n: int, text: Column, seed: int, tie: Column) -> DataFrame:
    """Exactly ``n`` rows (all rows when there are fewer): those with the
    smallest md5 hex digest of ``'<seed>:' + text``, ties by ``tie``.

    The order depends only on the row's own values, so the sample is the same
    on any partitioning.  Spark plans ``orderBy(...).limit(n)`` as a top-k:
    each task keeps its n best rows and one final merge picks n of them.
    """
    digest = F.md5(F.concat(F.lit("%d:" % seed), text))
    return df.withColumn("_sample_key", digest).orderBy("_sample_key", tie).limit(n).drop("_sample_key")


def repartition_by_key(df: DataFrame, n: int, key: str) -> DataFrame:
    """Hash-partition on ``key`` into n partitions (equal keys, nulls included,
    share one) and tag each row with its partition id."""
    return df.repartition(n, key).withColumn("partition_id", F.spark_partition_id())


def partition_counts(df: DataFrame, column: str = "partition_id") -> DataFrame:
    """Row count per partition id: the spread report."""
    return df.groupBy(column).agg(F.count(F.lit(1)).alias("n_rows")).orderBy(column)
