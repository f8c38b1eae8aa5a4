"""Feature jobs: each step of the hashes as a column over the valid pictures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lumahash.functions.validity import image_is_valid
from lumahash.operators import transforms
from lumahash.runtime import prepare
from lumahash.sources.tables import read_table


def _pictures(spark: SparkSession, data_dir: str, valid_only: bool = True) -> DataFrame:
    prepare(spark)
    pics = read_table(spark, data_dir, "pictures").select("picture_id", "image")
    return pics.where(image_is_valid("image")) if valid_only else pics


def to_rgb(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every picture as 8-bit interleaved RGB; invalid rows carry an error."""
    return transforms.to_rgb(_pictures(spark, data_dir, valid_only=False))


def thumbnail(spark: SparkSession, data_dir: str, max_side: int = 512) -> DataFrame:
    """Pictures shrunk to fit a max_side square, aspect kept, never enlarged."""
    return transforms.thumbnail(_pictures(spark, data_dir), max_side)


def resize_if_tall(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fast profile's resize: 512 x 512 when the height exceeds 512."""
    return transforms.resize_if_tall(_pictures(spark, data_dir))


def luma_plane(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unrounded luminance planes at stored size."""
    return transforms.luma_plane(_pictures(spark, data_dir))


def luma_u8_plane(spark: SparkSession, data_dir: str) -> DataFrame:
    """8-bit luminance planes at stored size."""
    return transforms.luma_u8_plane(_pictures(spark, data_dir))


def box_blur(spark: SparkSession, data_dir: str) -> DataFrame:
    """The precise blur of each luminance plane at stored size."""
    return transforms.box_blur(_pictures(spark, data_dir))


def raster_blur(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fast blur of each 8-bit luminance plane, after the fast resize."""
    return transforms.raster_blur(_pictures(spark, data_dir))


def decimate_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """The precise 64 x 64 grid of each picture."""
    return transforms.decimate_grid(_pictures(spark, data_dir))


def dct_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """16 x 16 DCT coefficients of each picture's grid."""
    return transforms.dct_features(_pictures(spark, data_dir))


def median_bits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median-threshold bits of each picture's DCT coefficients."""
    return transforms.median_bits(_pictures(spark, data_dir))
