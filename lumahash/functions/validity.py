"""Column expressions that decide whether a decoded picture can be hashed.

A picture is valid when its image struct is non-null, both sides are at least
one pixel, it has 1, 3 or 4 channels and its data holds exactly
height x width x channels bytes.  The checks run in the JVM, before any
pixels reach Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

REASONS = ("null_image", "undecodable", "bad_channels", "bad_length")


def image_reason(image: str | Column = "image") -> Column:
    """First failed check for an image-source struct, or null when valid.

    'null_image', 'undecodable' (a side below 1), 'bad_channels' (not 1, 3 or 4)
    or 'bad_length' (data null or not height x width x channels bytes).
    """
    img = F.col(image) if isinstance(image, str) else image
    h = F.coalesce(img["height"], F.lit(0))
    w = F.coalesce(img["width"], F.lit(0))
    c = F.coalesce(img["nChannels"], F.lit(0))
    expected = h.cast("long") * w.cast("long") * c.cast("long")
    return (
        F.when(img.isNull(), F.lit("null_image"))
        .when((h < 1) | (w < 1), F.lit("undecodable"))
        .when(~c.isin(1, 3, 4), F.lit("bad_channels"))
        .when(img["data"].isNull() | (F.length(img["data"]).cast("long") != expected), F.lit("bad_length"))
    )


def image_is_valid(image: str | Column = "image") -> Column:
    return image_reason(image).isNull()


def rgb_reason(height: str | Column, width: str | Column, pixels: str | Column) -> Column:
    """First failed check for interleaved RGB bytes (3 per pixel), or null."""
    h = F.col(height) if isinstance(height, str) else height
    w = F.col(width) if isinstance(width, str) else width
    p = F.col(pixels) if isinstance(pixels, str) else pixels
    return (
        F.when(h.isNull() | w.isNull() | p.isNull(), F.lit("null_input"))
        .when((h < 1) | (w < 1), F.lit("undecodable"))
        .when(F.length(p).cast("long") != h.cast("long") * w.cast("long") * 3, F.lit("bad_length"))
    )
