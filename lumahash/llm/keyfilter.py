"""A fixed-size filter of 64-bit keys, so that tasks can drop most rows before a shuffle.

The filter takes 16 MB whatever the number of keys.  It never misses a key; the
more keys it holds, the more other rows pass too, and the join that follows
drops those.
"""

from __future__ import annotations

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FILTER_BITS = 1 << 27


def key_filter(keys: DataFrame, column: str) -> Broadcast:
    """The filter of a bigint column, ready for :func:`may_hold` in tasks."""
    bit = F.pmod(column, F.lit(FILTER_BITS)) + 1    # Spark numbers the positions of its bitmaps from 1
    parts = keys.select(bit.alias("bit")).groupBy(F.expr("bitmap_bucket_number(bit)").alias("part")).agg(
        F.expr("bitmap_construct_agg(bitmap_bit_position(bit))").alias("bits"))
    held = np.zeros(FILTER_BITS // 8, dtype=np.uint8)
    for row in parts.collect():     # at most FILTER_BITS bits in all
        start = (row["part"] - 1) * 4096
        held[start:start + len(row["bits"])] = np.frombuffer(row["bits"], dtype=np.uint8)
    return keys.sparkSession.sparkContext.broadcast(held)


def may_hold(held: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which keys may be in the filter."""
    place = keys.view(np.int64) & (FILTER_BITS - 1)
    return (held[place >> 3] >> (place & 7).astype(np.uint8)) & 1 > 0
