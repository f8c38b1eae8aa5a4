"""Comparing computed hashes with a stored set, by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumahash.functions import hashes as H

STATUSES = ("match", "mismatch", "missing", "unexpected", "error")


def verify_hashes(actual: DataFrame, expected: DataFrame, key: str | Sequence[str],
                  actual_hash: str = "actual", expected_hash: str = "expected") -> DataFrame:
    """Full outer join of computed and stored hashes on ``key``.

    ``status`` is 'missing' (stored only), 'unexpected' (computed only),
    'error' (both, but no computed hash), 'match' or 'mismatch'; ``distance``
    is the differing bit count for match and mismatch.  Both sides must hold
    hashes of one profile and size (equal hex lengths); a pair of different
    lengths is an 'error', never compared.
    """
    keys = [key] if isinstance(key, str) else list(key)
    a = actual.withColumn("_in_actual", F.lit(True))
    e = expected.withColumn("_in_expected", F.lit(True))
    both = a.join(e, keys, "full_outer")
    comparable = F.length(F.col(actual_hash)) == F.length(F.col(expected_hash))
    distance = F.when(comparable, H.hex_distance(actual_hash, expected_hash))
    status = (F.when(F.col("_in_actual").isNull(), F.lit("missing"))
              .when(F.col("_in_expected").isNull(), F.lit("unexpected"))
              .when(F.col(actual_hash).isNull() | F.col(expected_hash).isNull() | ~comparable, F.lit("error"))
              .when(distance == 0, F.lit("match"))
              .otherwise(F.lit("mismatch")))
    return (both.withColumn("status", status)
            .withColumn("distance", F.when(F.col("status").isin("match", "mismatch"), distance))
            .drop("_in_actual", "_in_expected"))


def status_counts(verified: DataFrame) -> DataFrame:
    """Rows per status."""
    return verified.groupBy("status").agg(F.count(F.lit(1)).alias("n_rows"))
