"""One Arrow-batched stage that maps each picture to zero or more output rows.

The caller's key columns pass through unchanged; pixels cross from the JVM to
the Python worker once per stage and only the requested outputs come back.
Validity is decided by JVM expressions before the stage (see
:mod:`lumahash.functions.validity`), so invalid rows carry no pixel bytes.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from lumahash.functions.validity import image_reason, rgb_reason
from lumahash.operators.imaging import ImageError, to_rgb

# Internal column names of the standard pixel input.
_H, _W, _C, _DATA, _ERR = "_px_h", "_px_w", "_px_c", "_px_data", "_px_err"


def _cols(names: Sequence[str | Column]) -> list[Column]:
    return [F.col(n) if isinstance(n, str) else n for n in names]


def image_input(df: DataFrame, keys: Sequence[str | Column], image: str = "image") -> DataFrame:
    """Standard pixel input from an image-source struct (BGR, BGRA or grey)."""
    img = F.col(image)
    reason = image_reason(img)
    return df.select(
        *_cols(keys),
        img["height"].alias(_H),
        img["width"].alias(_W),
        img["nChannels"].alias(_C),
        F.when(reason.isNull(), img["data"]).alias(_DATA),
        reason.alias(_ERR),
    )


def rgb_input(df: DataFrame, keys: Sequence[str | Column], height: str = "height",
              width: str = "width", pixels: str = "pixels") -> DataFrame:
    """Standard pixel input from interleaved RGB bytes (3 per pixel)."""
    reason = rgb_reason(height, width, pixels)
    return df.select(
        *_cols(keys),
        F.col(height).cast("int").alias(_H),
        F.col(width).cast("int").alias(_W),
        F.lit(3).alias(_C),
        F.when(reason.isNull(), F.col(pixels)).alias(_DATA),
        reason.alias(_ERR),
    )


# Output batches are cut at about this many bytes of values (planes and pixels
# are several times larger than the hashes the stage usually returns).
MAX_OUTPUT_BYTES = 32 << 20


def _size(v) -> int:
    if v is None:
        return 0
    if isinstance(v, np.ndarray):
        return int(v.nbytes)
    if isinstance(v, (bytes, bytearray, str)):
        return len(v)
    if isinstance(v, (list, tuple)):
        return 8 * len(v)
    return 8


PerImage = Callable[..., list[tuple]]
PerError = Callable[..., list[tuple]]


def _column(values: list, field: pa.Field) -> pa.Array:
    """Build one output column; list-typed values may be NumPy arrays."""
    t = field.type
    if pa.types.is_list(t) or pa.types.is_large_list(t):
        inner = t.value_type
        if pa.types.is_list(inner):
            return pa.array([None if v is None else [list(map(int, r)) for r in v] for v in values], type=t)
        lengths = np.fromiter((0 if v is None else len(v) for v in values), dtype=np.int64, count=len(values))
        offsets = np.zeros(len(values) + 1, dtype=np.int32 if pa.types.is_list(t) else np.int64)
        np.cumsum(lengths, out=offsets[1:])
        parts = [np.asarray(v) for v in values if v is not None]
        np_type = inner.to_pandas_dtype()
        flat = np.concatenate(parts).astype(np_type, copy=False) if parts else np.zeros(0, dtype=np_type)
        mask = pa.array([v is None for v in values]) if any(v is None for v in values) else None
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat, type=inner), type=t, mask=mask) \
            if pa.types.is_list(t) else pa.LargeListArray.from_arrays(pa.array(offsets), pa.array(flat, type=inner))
    return pa.array(values, type=t)


def map_pixels(
    std: DataFrame,
    keys: Sequence[str],
    out_fields: T.StructType,
    per_image: PerImage,
    per_error: PerError | None = None,
    order: str = "bgr",
    argument: str | None = None,
) -> DataFrame:
    """Run ``per_image`` on the RGB array of every valid row of a standard input.

    ``per_image(rgb)`` returns a list of tuples, one per output row, matching
    ``out_fields``.  ``per_error(reason)`` does the same for invalid rows;
    without it invalid rows produce nothing.  A pixel buffer that fails inside
    the stage is treated like an invalid row, never as a task failure.  With
    ``argument``, both get the row's value of that key column as well.
    """
    key_fields = [std.schema[k] for k in keys]
    out_schema = T.StructType(key_fields + list(out_fields.fields))
    arrow_schema = to_arrow_schema(out_schema)
    value_fields = [arrow_schema.field(i) for i in range(len(key_fields), len(arrow_schema))]
    n_values = len(value_fields)

    def flush(batch, take, values):
        idx = pa.array(take, type=pa.int64())
        arrays = [batch.column(k).take(idx) for k in keys]
        arrays += [_column(values[j], value_fields[j]) for j in range(n_values)]
        return pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)

    def run(batches):
        for batch in batches:
            hs = batch.column(_H).to_pylist()
            ws = batch.column(_W).to_pylist()
            cs = batch.column(_C).to_pylist()
            errs = batch.column(_ERR).to_pylist()
            data = batch.column(_DATA)
            given = [()] * batch.num_rows if argument is None else [(v,) for v in batch.column(argument).to_pylist()]
            take: list[int] = []
            values: list[list] = [[] for _ in range(n_values)]
            pending = 0
            for i in range(batch.num_rows):
                err = errs[i]
                rows: list[tuple] = []
                if err is None:
                    try:
                        rgb = to_rgb(data[i].as_py(), hs[i], ws[i], cs[i], order)
                        rows = per_image(rgb, *given[i])
                    except ImageError as exc:
                        err = str(exc)
                if err is not None:
                    rows = per_error(err, *given[i]) if per_error is not None else []
                for row in rows:
                    take.append(i)
                    for j in range(n_values):
                        values[j].append(row[j])
                        pending += _size(row[j])
                if pending >= MAX_OUTPUT_BYTES:
                    yield flush(batch, take, values)
                    take, values, pending = [], [[] for _ in range(n_values)], 0
            if take or batch.num_rows == 0:
                yield flush(batch, take, values)

    return std.mapInArrow(run, out_schema)
