"""Perceptual hash jobs over picture tables.

Each job is a single Arrow-batched stage: decode-free (the image source has
already decoded), normalise to RGB, hash, and return only keys and hashes.
There is no shuffle inside; callers join or aggregate on the small outputs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lumahash.operators import imaging as im
from lumahash.operators import jpegloss
from lumahash.operators.pixelmap import image_input, map_pixels, rgb_input

HASH_SIZES = (2, 4, 6, 8, 10, 12, 15, 16)       # output sizes k offered by the size sweep
RESOLUTIONS = (10, 20, 30, 40, 50, 60, 70, 80, 90, 100, 120, 140, 160, 180, 200, 512)  # sweep max sides

QUALITIES = (95, 85, 75, 50, 25, 10)   # JPEG qualities of the recompression report


def _check_profile(profile: str) -> None:
    if profile not in im.PROFILES:
        raise ValueError("profile must be one of %s, got %r" % (im.PROFILES, profile))


def _std(df: DataFrame, keys: Sequence[str], source: str, image: str,
         height: str, width: str, pixels: str):
    if source == "image":
        return image_input(df, keys, image), "bgr"
    if source == "rgb":
        return rgb_input(df, keys, height, width, pixels), "rgb"
    raise ValueError("source must be 'image' or 'rgb'")


def hash_images(
    df: DataFrame,
    keys: Sequence[str] = ("picture_id",),
    profile: str = "precise",
    hash_size: int = im.DEFAULT_HASH_SIZE,
    max_side: int = im.DEFAULT_MAX_SIDE,
    source: str = "image",
    image: str = "image",
    height: str = "height",
    width: str = "width",
    pixels: str = "pixels",
    with_words: bool = True,
) -> DataFrame:
    """Hash every row: ``keys..., hash_hex, hash, error``.

    ``source='image'`` reads an image-source struct column; ``'rgb'`` reads
    height, width and interleaved RGB bytes.  ``hash_hex`` has bit position 0
    as its most significant bit; ``hash`` holds the same bits as signed 64-bit
    words.  Rows that cannot be hashed get null hashes and an ``error``.
    """
    _check_profile(profile)
    if not 2 <= hash_size <= 63:
        raise ValueError("hash_size must be between 2 and 63")
    std, order = _std(df, keys, source, image, height, width, pixels)
    fields = [T.StructField("hash_hex", T.StringType())]
    if with_words:
        fields.append(T.StructField("hash", T.ArrayType(T.LongType())))
    fields.append(T.StructField("error", T.StringType()))
    out = T.StructType(fields)

    def per_image(rgb):
        bits = im.hash_bits(rgb, profile, hash_size, max_side)
        if with_words:
            return [(im.bits_to_hex(bits), im.bits_to_words(bits), None)]
        return [(im.bits_to_hex(bits), None)]

    def per_error(reason):
        return [(None, None, reason)] if with_words else [(None, reason)]

    return map_pixels(std, keys, out, per_image, per_error, order)


def hash_images_multi(
    df: DataFrame,
    keys: Sequence[str],
    specs: Sequence[tuple[str, str, int]],
    source: str = "image",
    image: str = "image",
    max_side: int = im.DEFAULT_MAX_SIDE,
) -> DataFrame:
    """Several hashes of each picture from one pass over its pixels.

    ``specs`` lists ``(column, profile, hash_size)``; the result has the keys,
    one hex column per spec and ``error``.
    """
    for _, profile, _k in specs:
        _check_profile(profile)
    std, order = _std(df, keys, source, image, "height", "width", "pixels")
    out = T.StructType([T.StructField(c, T.StringType()) for c, _, _ in specs]
                       + [T.StructField("error", T.StringType())])
    by_profile: dict[str, list[int]] = {}
    for _, profile, k in specs:
        by_profile.setdefault(profile, []).append(k)

    def per_image(rgb):
        bits = {p: im.hash_bits_by_size(rgb, ks, p, max_side) for p, ks in by_profile.items()}
        return [tuple(im.bits_to_hex(bits[p][k]) for _, p, k in specs) + (None,)]

    def per_error(reason):
        return [tuple(None for _ in specs) + (reason,)]

    return map_pixels(std, keys, out, per_image, per_error, order)


def hash_as_asked(df: DataFrame, asked: str, keys: Sequence[str] = ("picture_id",), image: str = "image",
                  max_side: int = im.DEFAULT_MAX_SIDE) -> DataFrame:
    """Of each picture only the hashes that its row asks for: ``keys..., profile, hash_size, hash_hex, error``.

    ``asked`` is a column of ``array<struct<profile string, hash_size int>>``.
    There is one row per entry; an unknown profile, or a size outside 2 to 63,
    gives an error, as an invalid picture does.  Each profile's grid and DCT are
    computed once, at the largest size asked for.
    """
    out = T.StructType([T.StructField("profile", T.StringType()), T.StructField("hash_size", T.IntegerType()),
                        T.StructField("hash_hex", T.StringType()), T.StructField("error", T.StringType())])

    def per_image(rgb, wanted):
        sizes: dict[str, set[int]] = {}
        for w in wanted or []:
            if w["profile"] in im.PROFILES and 2 <= (w["hash_size"] or 0) <= 63:
                sizes.setdefault(w["profile"], set()).add(w["hash_size"])
        bits = {p: im.hash_bits_by_size(rgb, ks, p, max_side) for p, ks in sizes.items()}
        found = [(w["profile"], w["hash_size"], bits.get(w["profile"], {}).get(w["hash_size"])) for w in wanted or []]
        return [(p, k, None, "unknown_hash") if b is None else (p, k, im.bits_to_hex(b), None) for p, k, b in found]

    def per_error(reason, wanted):
        return [(w["profile"], w["hash_size"], None, reason) for w in wanted or []]

    found = map_pixels(image_input(df, [*keys, asked], image), [*keys, asked], out, per_image, per_error, argument=asked)
    return found.drop(asked)


def hash_by_size(
    df: DataFrame,
    keys: Sequence[str] = ("picture_id",),
    sizes: Sequence[int] = HASH_SIZES,
    profile: str = "precise",
    max_side: int = im.DEFAULT_MAX_SIDE,
    image: str = "image",
) -> DataFrame:
    """One row per picture and size k: ``keys..., hash_size, hash_hex``.

    The DCT runs once at the largest k; smaller hashes threshold its
    top-left k x k block.  Invalid pictures give null hashes.
    """
    _check_profile(profile)
    sizes = sorted(set(int(k) for k in sizes))
    std = image_input(df, keys, image)
    out = T.StructType([T.StructField("hash_size", T.IntegerType()), T.StructField("hash_hex", T.StringType())])

    def per_image(rgb):
        bits = im.hash_bits_by_size(rgb, sizes, profile, max_side)
        return [(k, im.bits_to_hex(bits[k])) for k in sizes]

    def per_error(_reason):
        return [(k, None) for k in sizes]

    return map_pixels(std, keys, out, per_image, per_error)


def hash_by_resolution(
    df: DataFrame,
    keys: Sequence[str] = ("picture_id",),
    max_sides: Sequence[int] = RESOLUTIONS,
    hash_size: int = im.DEFAULT_HASH_SIZE,
    image: str = "image",
) -> DataFrame:
    """Precise hash after shrinking each valid picture to every max side:
    ``keys..., max_side, height, width, hash_hex`` (thumbnail size)."""
    sides = sorted(set(int(s) for s in max_sides))
    std = image_input(df, keys, image)
    out = T.StructType([
        T.StructField("max_side", T.IntegerType()),
        T.StructField("height", T.IntegerType()),
        T.StructField("width", T.IntegerType()),
        T.StructField("hash_hex", T.StringType()),
    ])

    def per_image(rgb):
        rows = []
        for s in sides:
            small = im.thumbnail(rgb, s)
            bits = im.median_bits(im.dct(im.precise_grid(small, s), hash_size))
            rows.append((s, small.shape[0], small.shape[1], im.bits_to_hex(bits)))
        return rows

    return map_pixels(std, keys, out, per_image)


# Edits applied by the robustness report, in report order.
EDITS = ("brighter", "larger", "crop", "mirror", "grey")


def apply_edit(rgb: np.ndarray, edit: str) -> np.ndarray:
    """One common edit of an RGB picture."""
    h, w = rgb.shape[:2]
    if edit == "brighter":
        return np.minimum(rgb.astype(np.int64) + 20, 255).astype(np.uint8)
    if edit == "larger":
        return im.resize_nearest(rgb, h * 3 // 2, w * 3 // 2)
    if edit == "crop":
        dy, dx = h // 20, w // 20
        return rgb[dy:h - dy, dx:w - dx]
    if edit == "mirror":
        return rgb[:, ::-1]
    if edit == "grey":
        y = im.luma_u8(rgb).astype(np.uint8)
        return np.repeat(y[:, :, None], 3, axis=2)
    raise ValueError("unknown edit %r" % (edit,))


def edit_distances(
    df: DataFrame,
    keys: Sequence[str] = ("picture_id",),
    edits: Sequence[str] = EDITS,
    profile: str = "precise",
    hash_size: int = im.DEFAULT_HASH_SIZE,
    max_side: int = im.DEFAULT_MAX_SIDE,
    image: str = "image",
) -> DataFrame:
    """Bits moved by each edit: ``keys..., transform, distance`` per valid picture."""
    _check_profile(profile)
    std = image_input(df, keys, image)
    out = T.StructType([T.StructField("transform", T.StringType()), T.StructField("distance", T.IntegerType())])

    def per_image(rgb):
        base = im.hash_bits(rgb, profile, hash_size, max_side)
        rows = []
        for e in edits:
            edited = apply_edit(rgb, e)
            if edited.shape[0] < 1 or edited.shape[1] < 1:
                rows.append((e, None))
                continue
            bits = im.hash_bits(np.ascontiguousarray(edited), profile, hash_size, max_side)
            rows.append((e, int(np.count_nonzero(bits != base))))
        return rows

    return map_pixels(std, keys, out, per_image)


def turned_hashes(df: DataFrame, keys: Sequence[str] = ("picture_id",), image: str = "image") -> DataFrame:
    """Precise hashes of each valid picture as it is, mirrored left to right, and
    both turned clockwise: ``keys..., mirrored, degrees, hash_hex``."""
    out = T.StructType([T.StructField("mirrored", T.BooleanType()), T.StructField("degrees", T.IntegerType()),
                        T.StructField("hash_hex", T.StringType())])

    def per_image(rgb):
        return [(mirrored, 90 * turns, im.bits_to_hex(im.hash_bits(np.ascontiguousarray(np.rot90(form, -turns)))))
                for mirrored, form in ((False, rgb), (True, rgb[:, ::-1])) for turns in range(4)]

    return map_pixels(image_input(df, keys, image), keys, out, per_image)


def recompression_distances(df: DataFrame, keys: Sequence[str] = ("picture_id",), qualities: Sequence[int] = QUALITIES,
                            profile: str = "precise", image: str = "image") -> DataFrame:
    """Bits that each JPEG quality moves the hash by, per valid picture:
    ``keys..., quality, distance, mean_error`` (the latter is the mean change of
    a colour value)."""
    _check_profile(profile)
    out = T.StructType([T.StructField("quality", T.IntegerType()), T.StructField("distance", T.IntegerType()),
                        T.StructField("mean_error", T.DoubleType())])

    def per_image(rgb):
        base, blocks, rows = im.hash_bits(rgb, profile), jpegloss.Blocks(rgb), []
        for quality in qualities:
            lossy = blocks.decoded(quality)
            moved = int(np.count_nonzero(im.hash_bits(lossy, profile) != base))
            rows.append((quality, moved, float(np.abs(lossy.astype(np.int16) - rgb).mean())))
        return rows

    return map_pixels(image_input(df, keys, image), keys, out, per_image)


def with_profile(df: DataFrame, profile: str, hash_size: int) -> DataFrame:
    """Stamp a hash table with its profile and size, so tables of different
    kinds are never compared by mistake."""
    return df.withColumn("profile", F.lit(profile)).withColumn("hash_size", F.lit(hash_size).cast("int"))


def hash_with_content(
    df: DataFrame,
    keys: Sequence[str] = ("picture_id",),
    profile: str = "precise",
    hash_size: int = im.DEFAULT_HASH_SIZE,
    max_side: int = im.DEFAULT_MAX_SIDE,
    image: str = "image",
) -> DataFrame:
    """Hash plus a SHA-256 digest of the RGB content (height, width and pixels),
    so byte-identical pictures can be grouped without shuffling pixels.

    Returns ``keys..., hash_hex, content, error``; ``content`` is the 32-byte digest.
    """
    _check_profile(profile)
    std = image_input(df, keys, image)
    out = T.StructType([
        T.StructField("hash_hex", T.StringType()),
        T.StructField("content", T.BinaryType()),
        T.StructField("error", T.StringType()),
    ])

    def per_image(rgb):
        bits = im.hash_bits(rgb, profile, hash_size, max_side)
        return [(im.bits_to_hex(bits), _content_digest(rgb), None)]

    return map_pixels(std, keys, out, per_image, lambda reason: [(None, None, reason)])


def _content_digest(rgb: np.ndarray) -> bytes:
    digest = hashlib.sha256(b"%d:%d:" % rgb.shape[:2])
    digest.update(np.ascontiguousarray(rgb))
    return digest.digest()


def content_digests(df: DataFrame, keys: Sequence[str] = ("picture_id",), image: str = "image") -> DataFrame:
    """``keys..., content``: the digest of :func:`hash_with_content` alone, of
    every valid picture, without any perceptual hashing."""
    out = T.StructType([T.StructField("content", T.BinaryType())])
    return map_pixels(image_input(df, keys, image), keys, out, lambda rgb: [(_content_digest(rgb),)])


def hash_algorithms(df: DataFrame, keys: Sequence[str] = ("picture_id",), image: str = "image") -> DataFrame:
    """256-bit hashes from one pass over the pixels: ``precise``, ``fast``,
    ``average`` and ``difference``, plus ``precise_mirror`` (the precise hash
    of the picture mirrored left to right), all hex, and ``error``."""
    names = ("precise", "fast") + tuple(im.COMPARISON_HASHES) + ("precise_mirror",)
    std = image_input(df, keys, image)
    out = T.StructType([T.StructField(n, T.StringType()) for n in names] + [T.StructField("error", T.StringType())])

    def per_image(rgb):
        values = [im.bits_to_hex(im.hash_bits(rgb, "precise")), im.bits_to_hex(im.hash_bits(rgb, "fast"))]
        values += [im.bits_to_hex(fn(rgb)) for fn in im.COMPARISON_HASHES.values()]
        values.append(im.bits_to_hex(im.hash_bits(np.ascontiguousarray(rgb[:, ::-1]), "precise")))
        return [tuple(values) + (None,)]

    return map_pixels(std, keys, out, per_image, lambda reason: [tuple(None for _ in names) + (reason,)])
