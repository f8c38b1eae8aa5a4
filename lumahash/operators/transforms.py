"""Image transforms as table operators.

Each takes a DataFrame with key columns and an image-source struct and returns
one row per valid picture (``to_rgb`` returns every row).  They expose the
steps of the hashes as reusable feature columns: RGB pixels, thumbnails,
luminance planes, blurs, the 64 x 64 grid, DCT coefficients and median bits.
Pixel work runs in a single Arrow-batched stage per operator.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from lumahash.operators import imaging as im
from lumahash.operators.pixelmap import image_input, map_pixels

_PIXELS = T.StructType([
    T.StructField("height", T.IntegerType()),
    T.StructField("width", T.IntegerType()),
    T.StructField("pixels", T.BinaryType()),
])
_PLANE = T.StructType([
    T.StructField("height", T.IntegerType()),
    T.StructField("width", T.IntegerType()),
    T.StructField("plane", T.ArrayType(T.DoubleType())),
])


def _image_rows(rgb: np.ndarray):
    return [(int(rgb.shape[0]), int(rgb.shape[1]), np.ascontiguousarray(rgb).tobytes())]


def _plane_rows(plane: np.ndarray):
    return [(int(plane.shape[0]), int(plane.shape[1]), plane.astype(np.float64).ravel())]


def to_rgb(df: DataFrame, keys: Sequence[str] = ("picture_id",), image: str = "image") -> DataFrame:
    """Interleaved 8-bit RGB for every row; invalid rows get nulls and an ``error``."""
    out = T.StructType(list(_PIXELS.fields) + [T.StructField("error", T.StringType())])
    return map_pixels(image_input(df, keys, image), keys, out,
                      lambda rgb: [_image_rows(rgb)[0] + (None,)],
                      lambda reason: [(None, None, None, reason)])


def thumbnail(df: DataFrame, max_side: int = im.DEFAULT_MAX_SIDE, keys: Sequence[str] = ("picture_id",),
              image: str = "image") -> DataFrame:
    """Shrink to fit a max_side square by rounded block means; never enlarges."""
    return map_pixels(image_input(df, keys, image), keys, _PIXELS,
                      lambda rgb: _image_rows(im.thumbnail(rgb, max_side)))


def resize_if_tall(df: DataFrame, side: int = im.FAST_SIDE, keys: Sequence[str] = ("picture_id",),
                   image: str = "image") -> DataFrame:
    """Bilinear resize to side x side when the height exceeds side."""
    return map_pixels(image_input(df, keys, image), keys, _PIXELS,
                      lambda rgb: _image_rows(im.resize_if_tall(rgb, side)))


def luma_plane(df: DataFrame, keys: Sequence[str] = ("picture_id",), image: str = "image") -> DataFrame:
    """Unrounded luminance (299 R + 587 G + 114 B) / 1000 at stored size."""
    return map_pixels(image_input(df, keys, image), keys, _PLANE, lambda rgb: _plane_rows(im.luma(rgb)))


def luma_u8_plane(df: DataFrame, keys: Sequence[str] = ("picture_id",), image: str = "image") -> DataFrame:
    """Luminance rounded half up to 0..255, stored as doubles."""
    return map_pixels(image_input(df, keys, image), keys, _PLANE, lambda rgb: _plane_rows(im.luma_u8(rgb)))


def box_blur(df: DataFrame, keys: Sequence[str] = ("picture_id",), image: str = "image") -> DataFrame:
    """The precise blur of the luminance at stored size: an off-centre mean
    whose half-window grows with the side, clipped at the edges."""
    return map_pixels(image_input(df, keys, image), keys, _PLANE,
                      lambda rgb: _plane_rows(im.box_blur(im.luma_thousandths(rgb))))


def raster_blur(df: DataFrame, keys: Sequence[str] = ("picture_id",), image: str = "image") -> DataFrame:
    """The fast blur: a 36-divisor mean of f[p-3..p+2] over the 8-bit luminance
    flattened by rows, after the fast resize."""
    def rows(rgb):
        img = im.resize_if_tall(rgb)
        return [(int(img.shape[0]), int(img.shape[1]), im.raster_blur(im.luma_u8(img)))]
    return map_pixels(image_input(df, keys, image), keys, _PLANE, rows)


def decimate_grid(df: DataFrame, max_side: int = im.DEFAULT_MAX_SIDE, keys: Sequence[str] = ("picture_id",),
                  image: str = "image", swap_axes: bool = False) -> DataFrame:
    """The 64 x 64 grid fed to the DCT.  By default the precise profile's
    (thumbnail, luminance, blur, sample at cell centres); with ``swap_axes``
    the fast profile's, which samples its flattened blur with the height as
    the row stride."""
    out = T.StructType([T.StructField("grid", T.ArrayType(T.DoubleType()))])
    grid = im.fast_grid if swap_axes else (lambda rgb: im.precise_grid(rgb, max_side))
    return map_pixels(image_input(df, keys, image), keys, out, lambda rgb: [(grid(rgb).ravel(),)])


def dct_features(df: DataFrame, hash_size: int = im.DEFAULT_HASH_SIZE, max_side: int = im.DEFAULT_MAX_SIDE,
                 keys: Sequence[str] = ("picture_id",), image: str = "image") -> DataFrame:
    """Unscaled DCT-II coefficients of frequencies 1..k on each axis, index u*k + v."""
    out = T.StructType([T.StructField("coeffs", T.ArrayType(T.DoubleType()))])
    return map_pixels(image_input(df, keys, image), keys, out,
                      lambda rgb: [(im.dct(im.precise_grid(rgb, max_side), hash_size).ravel(),)])


def median_bits(df: DataFrame, hash_size: int = im.DEFAULT_HASH_SIZE, max_side: int = im.DEFAULT_MAX_SIDE,
                keys: Sequence[str] = ("picture_id",), image: str = "image") -> DataFrame:
    """Bits by position (1 above the lower median + 1e-6, lowest frequency last) and their count."""
    out = T.StructType([T.StructField("bits", T.ArrayType(T.IntegerType())),
                        T.StructField("n_ones", T.IntegerType())])

    def rows(rgb):
        bits = im.hash_bits(rgb, "precise", hash_size, max_side)
        return [(bits.astype(np.int32), int(bits.sum()))]
    return map_pixels(image_input(df, keys, image), keys, out, rows)
