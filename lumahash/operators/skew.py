"""Splitting hot join keys.

A key held by a large share of the rows (a placeholder image, a webcam's
frames) would put its whole join product in one task.  Keys with more than
``hot_rows`` rows on the split side are salted: each of their rows there gets
one of ``s`` salts (deterministically, from the row's own id, so a retried task
reproduces it), and the matching rows on the other side are copied once per
salt.  Every pair still meets exactly once, and the hot key's work is spread
over ``s`` tasks.  Cold keys keep salt 0 and are joined as before.

The hot-key table has at most ``rows / hot_rows`` entries, a bound that holds
by construction, so it is broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HOT_ROWS = 20_000   # rows per key and task before a key is split


def hot_keys(split: DataFrame, keys: Sequence[str], hot_rows: int = HOT_ROWS) -> DataFrame:
    """``keys..., _salts`` for every key with more than hot_rows rows."""
    counts = split.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    return counts.where(F.col("_n") > hot_rows).select(
        *keys, F.ceil(F.col("_n") / hot_rows).cast("int").alias("_salts"))


def salted_join(split: DataFrame, other: DataFrame, keys: Sequence[str], salt_by: str,
                hot_rows: int = HOT_ROWS) -> DataFrame:
    """Inner join of ``split`` and ``other`` on ``keys`` with hot keys spread
    over several tasks.  ``salt_by`` is a column of ``split`` that varies within
    a key (an id); the result has the columns of both sides."""
    keys = list(keys)
    hot = F.broadcast(hot_keys(split, keys, hot_rows))
    right = (other.join(hot, keys, "left")
             .withColumn("_salt", F.explode(F.when(F.col("_salts").isNull(), F.array(F.lit(0)))
                                            .otherwise(F.sequence(F.lit(0), F.col("_salts") - 1))))
             .drop("_salts"))
    return _salted(split, hot, keys, F.col(salt_by)).join(right, keys + ["_salt"]).drop("_salt")


def counted_join(split: DataFrame, counted: DataFrame, keys: Sequence[str], salt_by: Sequence[str],
                 hot_rows: int = HOT_ROWS) -> DataFrame:
    """:func:`salted_join` with a table that has one row per key and already
    tells, in its column ``n``, how many rows of ``split`` hold it.  ``n`` only
    sets the number of salts and is not in the result."""
    keys = list(keys)
    salts = F.ceil(F.col("n") / hot_rows).cast("int")
    hot = F.broadcast(counted.where(F.col("n") > hot_rows).select(*keys, salts.alias("_salts")))
    right = counted.withColumn("_salt", F.explode(F.sequence(F.lit(0), salts - 1))).drop("n")
    return _salted(split, hot, keys, *[F.col(c) for c in salt_by]).join(right, keys + ["_salt"]).drop("_salt")


def _salted(split: DataFrame, hot: DataFrame, keys: list[str], *salt_by: Column) -> DataFrame:
    """``split`` with each row's ``_salt``; 0 unless its key is hot."""
    return (split.join(hot, keys, "left")
            .withColumn("_salt", F.when(F.col("_salts").isNull(), F.lit(0))
                        .otherwise(F.pmod(F.xxhash64(*salt_by), F.col("_salts")).cast("int")))
            .drop("_salts"))
