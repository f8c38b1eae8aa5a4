"""SQL functions: ``image_hash`` and ``rgb_pixels``.

``image_hash(height, width, pixels, profile)`` hashes interleaved 8-bit RGB
(3 bytes per pixel, row-major) with the 'precise' or 'fast' profile and k = 16,
returning 64 lowercase hex digits; null for a null argument, a side below 1,
a pixel length other than height x width x 3, or an unknown profile.

``rgb_pixels(height, width, nChannels, data)`` turns the image source's BGR,
BGRA or grey bytes into RGB; null when the length does not fit.

Both are Arrow UDFs: rows arrive in columnar batches and leave as one array.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lumahash.operators import imaging as im


def _image_hash(height: pa.Array, width: pa.Array, pixels: pa.Array, profile: pa.Array) -> pa.Array:
    hs, ws, ps, prof = height.to_pylist(), width.to_pylist(), pixels.to_pylist(), profile.to_pylist()
    out = []
    for h, w, p, pr in zip(hs, ws, ps, prof):
        if h is None or w is None or p is None or pr not in im.PROFILES or h < 1 or w < 1 \
                or len(p) != h * w * 3:
            out.append(None)
            continue
        rgb = im.to_rgb(p, h, w, 3, "rgb")
        out.append(im.bits_to_hex(im.hash_bits(rgb, pr)))
    return pa.array(out, type=pa.string())


def _rgb_pixels(height: pa.Array, width: pa.Array, channels: pa.Array, data: pa.Array) -> pa.Array:
    out = []
    for h, w, c, d in zip(height.to_pylist(), width.to_pylist(), channels.to_pylist(), data.to_pylist()):
        try:
            if h is None or w is None or c is None or d is None:
                raise im.ImageError("null_input")
            out.append(im.to_rgb(d, h, w, c, "bgr").tobytes())
        except im.ImageError:
            out.append(None)
    return pa.array(out, type=pa.binary())


image_hash = F.arrow_udf(_image_hash, T.StringType())
rgb_pixels = F.arrow_udf(_rgb_pixels, T.BinaryType())


def register_functions(spark: SparkSession) -> None:
    """Register ``image_hash`` and ``rgb_pixels`` for SQL in this session."""
    spark.udf.register("image_hash", image_hash)
    spark.udf.register("rgb_pixels", rgb_pixels)
