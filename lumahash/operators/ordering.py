"""Ordered operations per key that stay spread out when one key is hot."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def previous_in_group(df: DataFrame, key: str, order: Sequence[str], value: str, chunk: Column,
                      out: str = "prev") -> DataFrame:
    """Add ``out``: ``value`` of the row just before each row within its key,
    by ``order`` (null for a key's first row), and ``has_prev``.

    Rows are ordered inside (key, chunk) windows, so a key holding a large
    share of the rows is spread over as many tasks as it has chunks.  The
    first row of each chunk takes its predecessor from the last row of the
    nearest earlier chunk of the same key, found on a per-(key, chunk)
    summary of one row per chunk.  ``chunk`` must not decrease along ``order``
    (for example the day of an event time ordered by event time).
    """
    order = list(order)
    staged = df.withColumn("_chunk", chunk)
    w = Window.partitionBy(key, "_chunk").orderBy(*order)
    within = (staged.withColumn(out, F.lag(value).over(w))
              .withColumn("_first", F.row_number().over(w) == 1))
    last = staged.groupBy(key, "_chunk").agg(F.max(F.struct(*order, value)).alias("_last"))
    carry = (last.withColumn("_carry", F.lag(F.col("_last")[value]).over(Window.partitionBy(key).orderBy("_chunk")))
             .withColumn("_has_carry", F.lag(F.lit(True)).over(Window.partitionBy(key).orderBy("_chunk")))
             .select(key, "_chunk", "_carry", "_has_carry"))
    joined = within.join(carry, [key, "_chunk"], "left")
    return (joined
            .withColumn("has_prev", F.when(F.col("_first"), F.coalesce("_has_carry", F.lit(False)))
                        .otherwise(F.lit(True)))
            .withColumn(out, F.when(F.col("_first"), F.col("_carry")).otherwise(F.col(out)))
            .drop("_chunk", "_first", "_carry", "_has_carry"))


def earlier_in_group(df: DataFrame, key: str, order: Sequence[str], condition: Column, chunk: Column, out: str) -> DataFrame:
    """Add ``out``: how many rows before each row within its key, by ``order``,
    fulfil ``condition``.  Rows are counted inside (key, chunk) windows and the
    sums of earlier chunks added, as in :func:`previous_in_group`."""
    staged = df.withColumn("_chunk", chunk).withColumn("_one", condition.cast("long"))
    earlier = lambda window: window.rowsBetween(Window.unboundedPreceding, -1)
    within = F.sum("_one").over(earlier(Window.partitionBy(key, "_chunk").orderBy(*order)))
    sums = staged.groupBy(key, "_chunk").agg(F.sum("_one").alias("_sum"))
    sums = sums.select(key, "_chunk", F.sum("_sum").over(earlier(Window.partitionBy(key).orderBy("_chunk"))).alias("_before"))
    return (staged.withColumn(out, within).join(sums, [key, "_chunk"])
            .withColumn(out, F.coalesce(out, F.lit(0)) + F.coalesce("_before", F.lit(0)))
            .drop("_chunk", "_one", "_before"))
