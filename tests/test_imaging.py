"""Per-image arithmetic against a naive, loop-by-loop reading of the hash definition."""

from __future__ import annotations

import math

import numpy as np
import pytest

from lumahash.operators import imaging as im


def mosaic(image_id: int) -> np.ndarray:
    """A synthetic 12 x 12 colour mosaic (made up for the test): four variants per
    group - original, exact copy, brighter with fine texture, 1.5x larger."""
    g, v = image_id // 4, image_id % 4
    h, w = [(64, 64), (96, 96), (80, 128), (250, 250)][g % 4]
    if v == 3:
        h, w = h * 3 // 2, w * 3 // 2
    y = np.arange(h)[:, None, None]
    x = np.arange(w)[None, :, None]
    c = np.arange(3)[None, None, :]
    k = g * 433 + (y * 12 // h) * 36 + (x * 12 // w) * 3 + c
    base = ((k * k * 31 + k * 7919 + 13) % 1000003) % 200
    px = base + 20 + ((y * 7 + x * 13 + c * 5) % 16) if v == 2 else base + 0 * x
    return px.astype(np.uint8)


# Hashes of the mosaics above under the precise profile, k = 16, computed
# independently of this package.
PINNED = {
    0: "1bb94a61b95e42e04664b91fce030bbaf5562689e6367ae2a49da593e549956e",
    2: "1bb94a61b95e42e04664b91fce030bbaf5562689e6367ae2a49da593e549956e",
    3: "1ba9e445b95c46e0c664b91fc6031bbae55624a9c6367aa225bda553e549b56e",
    4: "c67df848b93991fb997bec2c464407b7398264baa59278de46cdce0207e007de",
    8: "1bc2c76ec659ec4bce6f07901bae39867495e42c9b3b11daf51e9b038720c754",
    12: "78e8930246f907b387a37858990464fc8717da3678b5f455f84c9b1f876703cb",
}


@pytest.mark.parametrize("image_id,expected", sorted(PINNED.items()))
def test_pinned_precise_hashes(image_id, expected):
    assert im.bits_to_hex(im.hash_bits(mosaic(image_id))) == expected


# ----------------------------------------------------------------- naive reference


def naive_precise_bits(rgb: np.ndarray, k: int = 16, s: int = 512) -> list[int]:
    h, w = rgb.shape[:2]
    if max(h, w) > s:
        if h >= w:
            h2, w2 = s, max(1, math.floor(w * s / h + 0.5))
        else:
            h2, w2 = max(1, math.floor(h * s / w + 0.5)), s
        small = np.zeros((h2, w2, 3), dtype=np.int64)
        for y in range(h2):
            for x in range(w2):
                block = rgb[y * h // h2:(y + 1) * h // h2, x * w // w2:(x + 1) * w // w2].astype(np.int64)
                cnt = block.shape[0] * block.shape[1]
                for c in range(3):
                    small[y, x, c] = math.floor(block[:, :, c].sum() / cnt + 0.5)
        rgb, h, w = small, h2, w2
    px = rgb.astype(np.int64)
    lum = (299 * px[:, :, 0] + 587 * px[:, :, 1] + 114 * px[:, :, 2]) / 1000.0
    rh = ((h + 63) // 64) // 2 + 1
    rw = ((w + 63) // 64) // 2 + 1
    grid = np.zeros((64, 64))
    for i in range(64):
        for j in range(64):
            y, x = (2 * i + 1) * h // 128, (2 * j + 1) * w // 128
            win = lum[max(0, y - rh):min(h, y + rh), max(0, x - rw):min(w, x + rw)]
            grid[i, j] = win.mean()
    coeffs = []
    for u in range(k):
        for v in range(k):
            total = 0.0
            for a in range(64):
                for b in range(64):
                    total += (math.cos(math.pi * (u + 1) * (2 * a + 1) / 128) * grid[a, b]
                              * math.cos(math.pi * (v + 1) * (2 * b + 1) / 128))
            coeffs.append(total)
    m = sorted(coeffs)[(k * k + 1) // 2 - 1]
    by_index = [1 if c > m + 1e-6 else 0 for c in coeffs]
    return by_index[::-1]


def naive_fast_grid(rgb: np.ndarray) -> np.ndarray:
    h, w = rgb.shape[:2]
    if h > 512:
        out = np.zeros((512, 512, 3), dtype=np.int64)
        for y in range(512):
            sy = min(max((y + 0.5) * h / 512 - 0.5, 0.0), h - 1)
            y0 = int(math.floor(sy)); y1 = min(y0 + 1, h - 1); fy = sy - y0
            for x in range(512):
                sx = min(max((x + 0.5) * w / 512 - 0.5, 0.0), w - 1)
                x0 = int(math.floor(sx)); x1 = min(x0 + 1, w - 1); fx = sx - x0
                for c in range(3):
                    v = ((1 - fy) * ((1 - fx) * rgb[y0, x0, c] + fx * rgb[y0, x1, c])
                         + fy * ((1 - fx) * rgb[y1, x0, c] + fx * rgb[y1, x1, c]))
                    out[y, x, c] = math.floor(v + 0.5)
        rgb, h, w = out, 512, 512
    px = rgb.astype(np.int64)
    f = ((299 * px[:, :, 0] + 587 * px[:, :, 1] + 114 * px[:, :, 2] + 500) // 1000).ravel()
    n = f.size
    grid = np.zeros((64, 64))
    for i in range(64):
        for j in range(64):
            p = ((2 * i + 1) * w // 128) * h + (2 * j + 1) * h // 128
            grid[i, j] = sum(int(f[q]) for q in range(p - 3, p + 3) if 0 <= q < n) / 36.0
    return grid


@pytest.mark.parametrize("shape,max_side", [((37, 53), 512), ((70, 130), 64), ((130, 70), 64), ((9, 5), 512)])
def test_precise_matches_naive_definition(shape, max_side):
    rng = np.random.default_rng(sum(shape) + max_side)
    rgb = rng.integers(0, 256, size=shape + (3,), dtype=np.uint8)
    got = im.hash_bits(rgb, "precise", 16, max_side)
    assert list(got) == naive_precise_bits(rgb, 16, max_side)


@pytest.mark.parametrize("shape", [(40, 90), (90, 40), (600, 70)])
def test_fast_grid_matches_naive_definition(shape):
    rng = np.random.default_rng(shape[0] * 7 + shape[1])
    rgb = rng.integers(0, 256, size=shape + (3,), dtype=np.uint8)
    assert np.allclose(im.fast_grid(rgb), naive_fast_grid(rgb), rtol=0, atol=1e-12)


def test_fast_square_grid_equals_precise_sampling_of_raster_blur():
    rng = np.random.default_rng(3)
    rgb = rng.integers(0, 256, size=(100, 100, 3), dtype=np.uint8)
    g = im.raster_blur(im.luma_u8(rgb)).reshape(100, 100)
    assert np.allclose(im.fast_grid(rgb), im.decimate(g))


# ----------------------------------------------------------------- edge cases


def test_flat_and_tiny_images_hash_to_zeros():
    assert im.hash_bits(np.full((30, 40, 3), 77, np.uint8)).sum() == 0
    assert im.hash_bits(np.zeros((1, 1, 3), np.uint8)).sum() == 0
    assert im.hash_bits(np.arange(300, dtype=np.uint8).reshape(10, 10, 3)).size == 256


@pytest.mark.parametrize("n,r", [(64, 1), (65, 2), (192, 2), (193, 3), (320, 3), (321, 4), (448, 4), (449, 5)])
def test_half_window(n, r):
    assert im.half_window(n) == r


def test_thumbnail_and_fast_resize_sizes():
    tall = np.zeros((600, 100, 3), np.uint8)
    wide = np.zeros((100, 600, 3), np.uint8)
    assert im.thumbnail(tall).shape[:2] == (512, 85)
    assert im.thumbnail(wide).shape[:2] == (85, 512)
    assert im.resize_if_tall(tall).shape[:2] == (512, 512)
    assert im.resize_if_tall(wide).shape[:2] == (100, 600)


def test_brightness_shift_without_clipping_keeps_precise_hash():
    rgb = mosaic(4).astype(np.int64)
    assert rgb.max() + 30 <= 255
    shifted = (rgb + 30).astype(np.uint8)
    assert np.array_equal(im.hash_bits(rgb.astype(np.uint8)), im.hash_bits(shifted))


def test_channel_layouts_read_as_rgb():
    rgb = mosaic(8)
    bgr = np.ascontiguousarray(rgb[:, :, ::-1])
    bgra = np.concatenate([bgr, np.full(bgr.shape[:2] + (1,), 9, np.uint8)], axis=2)
    h, w = rgb.shape[:2]
    assert np.array_equal(im.to_rgb(bgr.tobytes(), h, w, 3, "bgr"), rgb)
    assert np.array_equal(im.to_rgb(bgra.tobytes(), h, w, 4, "bgr"), rgb)
    grey = rgb[:, :, 0].copy()
    assert np.array_equal(im.to_rgb(grey.tobytes(), h, w, 1, "bgr"), np.repeat(grey[:, :, None], 3, axis=2))
    with pytest.raises(im.ImageError):
        im.to_rgb(bgr.tobytes()[:-1], h, w, 3, "bgr")


def test_hex_and_words_of_odd_sizes():
    bits = np.zeros(225, np.uint8)
    bits[0] = 1
    assert len(im.bits_to_hex(bits)) == 57
    assert im.bits_to_hex(bits)[0] == "1"
    assert len(im.bits_to_words(bits)) == 4
    top = np.zeros(256, np.uint8)
    top[0] = 1
    words = im.bits_to_words(top)
    assert words[0] == -(1 << 63)
    assert im.bits_to_hex(top) == "8" + "0" * 63


def test_at_most_half_the_bits_set():
    rng = np.random.default_rng(11)
    for _ in range(5):
        rgb = rng.integers(0, 256, size=(50, 70, 3), dtype=np.uint8)
        assert im.hash_bits(rgb).sum() <= 128


def test_thumbnail_rounding_equals_integer_rounding():
    rng = np.random.default_rng(0)
    for _ in range(60):
        h, w = (int(v) for v in rng.integers(1, 900, 2))
        s = int(rng.choice([10, 20, 50, 64, 100, 200, 512]))
        img = rng.integers(0, 256, (h, w, 3), dtype=np.uint8)
        h2, w2 = im.thumbnail_size(h, w, s)
        rs = (np.arange(h2 + 1) * h) // h2
        cs = (np.arange(w2 + 1) * w) // w2
        sums = np.add.reduceat(np.add.reduceat(img.astype(np.int64), rs[:-1], axis=0), cs[:-1], axis=1)
        cnt = np.outer(np.diff(rs), np.diff(cs))[:, :, None]
        assert np.array_equal(((2 * sums + cnt) // (2 * cnt)).astype(np.uint8), im.thumbnail(img, s))
