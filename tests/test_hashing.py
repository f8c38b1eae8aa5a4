"""The Arrow hash stage, the SQL function and the hash formats on small built tables."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lumahash.functions import hashes as H
from lumahash.functions.sql import register_functions
from lumahash.operators import hashing, imaging as im, transforms
from lumahash.sources.tables import IMAGE_STRUCT
from test_imaging import mosaic

SCHEMA = T.StructType([T.StructField("picture_id", T.LongType()), T.StructField("image", IMAGE_STRUCT)])


def _struct(rgb: np.ndarray, layout: str):
    h, w = rgb.shape[:2]
    if layout == "bgr":
        data, c, mode = np.ascontiguousarray(rgb[:, :, ::-1]).tobytes(), 3, 16
    elif layout == "bgra":
        bgr = rgb[:, :, ::-1]
        data = np.concatenate([bgr, np.full((h, w, 1), 200, np.uint8)], axis=2).tobytes()
        c, mode = 4, 24
    else:
        data, c, mode = np.ascontiguousarray(rgb[:, :, 0]).tobytes(), 1, 0
    return ("file:///made/up/%d.png" % rgb.size, h, w, c, mode, bytearray(data))


@pytest.fixture(scope="module")
def pictures(spark):
    """Built picture rows: mosaics in every channel layout plus broken rows
    (all made up for the test)."""
    rows = []
    for i in range(8):
        layout = ("bgr", "bgra", "grey")[i % 3]
        rgb = mosaic(i * 3)
        if layout == "grey":
            rgb = np.repeat(rgb[:, :, :1], 3, axis=2)
        rows.append((i, _struct(rgb, layout)))
    rows.append((100, None))                                                   # null image
    rows.append((101, ("file:///bad", -1, -1, -1, -1, bytearray())))          # failed decode
    good = _struct(mosaic(1), "bgr")
    rows.append((102, good[:5] + (bytearray(good[5][:-7]),)))                 # truncated data
    rows.append((103, ("file:///two", 2, 2, 2, 0, bytearray(8))))             # two channels
    return spark.createDataFrame(rows, SCHEMA)


def _expected(row, profile="precise", k=16):
    img = row["image"]
    try:
        rgb = im.to_rgb(bytes(img["data"]), img["height"], img["width"], img["nChannels"], "bgr")
    except (im.ImageError, TypeError):
        return None
    return im.bits_to_hex(im.hash_bits(rgb, profile, k))


@pytest.mark.parametrize("profile", ["precise", "fast"])
def test_stage_equals_kernel_and_flags_bad_rows(pictures, profile):
    got = {r.picture_id: r for r in hashing.hash_images(pictures, profile=profile).collect()}
    for row in pictures.collect():
        exp = _expected(row, profile)
        assert got[row.picture_id].hash_hex == exp
        assert (got[row.picture_id].error is None) == (exp is not None)
    assert got[100].error == "null_image" and got[101].error == "undecodable"
    assert got[102].error == "bad_length" and got[103].error == "bad_channels"


def test_partitioning_changes_nothing(pictures):
    one = sorted(hashing.hash_images(pictures.coalesce(1)).collect())
    many = sorted(hashing.hash_images(pictures.repartition(5)).collect())
    assert one == many


def test_words_match_hex(pictures):
    out = hashing.hash_images(pictures).where("error is null")
    back = out.select(F.col("hash_hex"), H.words_to_hex("hash").alias("h2"), H.hex_to_words("hash_hex").alias("w2"),
                      "hash").collect()
    for r in back:
        assert r.hash_hex == r.h2 and list(r.w2) == list(r.hash)


def test_sql_function_equals_stage(spark, pictures):
    register_functions(spark)
    pictures.createOrReplaceTempView("made_up_pictures")
    via_sql = dict(spark.sql(
        "SELECT picture_id, image_hash(image.height, image.width, "
        "rgb_pixels(image.height, image.width, image.nChannels, image.data), 'precise') AS h "
        "FROM made_up_pictures").collect())
    staged = dict((r.picture_id, r.hash_hex) for r in hashing.hash_images(pictures).collect())
    assert via_sql == staged
    assert spark.sql("SELECT image_hash(1, 1, X'000000', 'other')").first()[0] is None


def test_size_sweep_at_16_equals_hash(pictures):
    sweep = hashing.hash_by_size(pictures)
    plain = hashing.hash_images(pictures).select("picture_id", F.col("hash_hex").alias("h16"))
    joined = sweep.where("hash_size = 16").join(plain, "picture_id").collect()
    assert all(r.hash_hex == r.h16 for r in joined) and len(joined) == pictures.count()
    lengths = {r.hash_size: len(r.hash_hex) for r in sweep.where("hash_hex is not null").collect()}
    assert lengths == {2: 1, 4: 4, 6: 9, 8: 16, 10: 25, 12: 36, 15: 57, 16: 64}


def test_grey_equals_its_colour_twin(spark):
    rgb = np.repeat(mosaic(4)[:, :, 1:2], 3, axis=2)
    df = spark.createDataFrame([(1, _struct(rgb, "bgr")), (2, _struct(rgb, "grey"))], SCHEMA)
    hashes = {r.picture_id: r.hash_hex for r in hashing.hash_images(df).collect()}
    assert hashes[1] == hashes[2]


def test_transforms_laws(pictures):
    rgb_rows = {r.picture_id: r for r in transforms.to_rgb(pictures).collect()}
    src = {r.picture_id: r.image for r in pictures.collect()}
    for pid, r in rgb_rows.items():
        img = src[pid]
        if r.error is None and img["nChannels"] == 3:
            raw = np.frombuffer(bytes(img["data"]), np.uint8).reshape(-1, 3)
            assert np.array_equal(np.frombuffer(bytes(r.pixels), np.uint8).reshape(-1, 3), raw[:, ::-1])
    planes = {r.picture_id: r for r in transforms.luma_plane(pictures).collect()}
    for pid, img in src.items():
        if pid in planes and img["nChannels"] == 1:
            assert np.array_equal(np.asarray(planes[pid].plane), np.frombuffer(bytes(img["data"]), np.uint8))
    bits = transforms.median_bits(pictures).collect()
    assert all(r.n_ones <= 128 and r.n_ones == sum(r.bits) for r in bits)


def test_format_round_trips(spark):
    rng = np.random.default_rng(5)
    hexes = [im.bits_to_hex(rng.integers(0, 2, 256).astype(np.uint8)) for _ in range(20)]
    hexes.append("f" * 64)
    df = spark.createDataFrame([(h,) for h in hexes], "h string")
    bits = H.hex_to_bits("h", 256)
    out = df.select("h", H.bits_to_text(bits).alias("text"), H.hex_to_words("h").alias("w")).select(
        "h", "text", H.words_to_hex("w").alias("h_from_words"),
        H.parse_stored_hash(F.col("text"), F.lit(16))[0].alias("h_from_text"),
        # The printed form wrapped over lines with a leading blank, as older exports wrote it.
        H.parse_stored_hash(F.concat(F.lit(" "), F.regexp_replace("text", "(([01] ){40})", "$1\n ")),
                            F.lit(16))[0].alias("h_from_wrapped")).collect()
    for r in out:
        assert r.h == r.h_from_words == r.h_from_text == r.h_from_wrapped
        assert len(r.text) == 513


def test_stored_hash_parsing(spark):
    rows = [("[0 1 1 0]", 2), ("  A ", 2), ("1f", 3), ("[0 2 1 0]", 2), ("abc", 2), (None, 2),
            ("0" * 57, 15), ("8" + "0" * 56, 15)]
    df = spark.createDataFrame(rows, "v string, k int")
    hx, err = H.parse_stored_hash("v", "k")
    got = [(r[0], r[1]) for r in df.select(hx, err).collect()]
    assert got[0] == ("6", None)
    assert got[1] == ("a", None)
    assert got[2] == (None, "wrong_length")        # 9 bits need three hex digits
    assert got[3] == (None, "bad_bits")
    assert got[4][1] == "wrong_length"
    assert got[5] == (None, "null_value")
    assert got[6] == ("0" * 57, None)
    assert got[7][1] == "bad_padding"


def test_format_dispatch_and_grid(spark):
    rng = np.random.default_rng(8)
    bits = rng.integers(0, 2, 256).astype(np.uint8)
    hx = im.bits_to_hex(bits)
    df = spark.createDataFrame([(hx,), ("zz",)], "h string")
    row = df.select(*[H.format_hash("h", s).alias(s) for s in H.FORMATS], H.hash_grid("h").alias("grid")).first()
    assert list(row.bits) == list(bits) and row.hex == hx and len(row.words) == 4
    assert row.text == "[" + " ".join(map(str, bits)) + "]"
    assert [list(r) for r in row.grid] == bits.reshape(16, 16).tolist()
    assert df.select(H.hash_grid("h")).collect()[1][0] is None


def test_fast_grid_option_matches_fast_hash(pictures):
    grids = {r.picture_id: np.asarray(r.grid).reshape(64, 64)
             for r in transforms.decimate_grid(pictures, swap_axes=True).collect()}
    fast = {r.picture_id: r.hash_hex for r in hashing.hash_images(pictures, profile="fast").collect()}
    for pid, g in grids.items():
        assert im.bits_to_hex(im.median_bits(im.dct(g))) == fast[pid]
