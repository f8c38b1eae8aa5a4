"""Per-image pixel arithmetic behind the transforms and the hash jobs.

Everything here works on one image held as NumPy arrays and is called from
inside Arrow batches (``mapInArrow``), so Spark decides where and how many
images each task handles.  Arithmetic is exact in integers up to the blur's
single division and float64 after it.

Two hash profiles are offered:

``precise``
    thumbnail to a maximum side, luminance, an adaptive box blur clipped at
    the edges, a 64 x 64 point sample, a 2-D DCT of frequencies 1..k, and a
    threshold at the lower median.
``fast``
    the variant that a plain NumPy/OpenCV implementation computes: resize to
    512 x 512 only when the height exceeds 512, 8-bit luminance, a fixed
    36-wide mean over the flattened plane (which runs across row ends) and a
    sample whose stride is the height rather than the width.  Its quirks are
    kept on purpose so stored fast hashes stay comparable.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

# ITU-R BT.601 luma weights, in thousandths: Y = (299 R + 587 G + 114 B) / 1000.
LUMA_WEIGHTS = (299, 587, 114)
LUMA_SCALE = 1000

GRID = 64                 # side of the sampled grid fed to the DCT
DEFAULT_HASH_SIZE = 16    # k: a k x k block of DCT coefficients, k*k bits
DEFAULT_MAX_SIDE = 512    # precise profile: thumbnail limit
FAST_SIDE = 512           # fast profile: resize target when the height exceeds it
RASTER_OFFSETS = (-3, 2)  # fast blur window: f[p-3] .. f[p+2]
RASTER_DIVISOR = 36       # fast blur divisor, always 36 (a 6 x 6 kernel applied to a flat buffer)
MEDIAN_TOLERANCE = 1e-6   # a bit is set when the coefficient exceeds median + tolerance

PROFILES = ("precise", "fast")


class ImageError(ValueError):
    """Raised for pixel buffers that cannot be hashed."""


# --------------------------------------------------------------------------- input


def to_rgb(data, height: int, width: int, channels: int, order: str = "bgr") -> np.ndarray:
    """Return an (H, W, 3) uint8 RGB array.

    ``order='bgr'`` reads what Spark's image source produces: BGR for three
    channels, BGRA for four (alpha dropped, never blended) and one grey channel
    copied to R, G and B.  ``order='rgb'`` reads interleaved RGB(A).
    """
    if height < 1 or width < 1:
        raise ImageError("undecodable")
    if channels not in (1, 3, 4):
        raise ImageError("bad_channels")
    buf = np.frombuffer(data, dtype=np.uint8) if not isinstance(data, np.ndarray) else data
    if buf.size != height * width * channels:
        raise ImageError("bad_length")
    px = buf.reshape(height, width, channels)
    if channels == 1:
        return np.repeat(px, 3, axis=2)
    if order == "bgr":
        return px[:, :, 2::-1]
    return px[:, :, :3]


# --------------------------------------------------------------------------- resizing


def thumbnail_size(height: int, width: int, max_side: int) -> tuple[int, int]:
    """Size after shrinking to fit ``max_side``; never enlarges, keeps aspect."""
    if max(height, width) <= max_side:
        return height, width
    if height >= width:
        return max_side, max(1, (2 * width * max_side + height) // (2 * height))
    return max(1, (2 * height * max_side + width) // (2 * width)), max_side


def _block_starts(n: int, m: int) -> np.ndarray:
    return (np.arange(m + 1, dtype=np.int64) * n) // m


def thumbnail(rgb: np.ndarray, max_side: int = DEFAULT_MAX_SIDE) -> np.ndarray:
    """Shrink by block means: output row y covers source rows [y*H div H', (y+1)*H div H'),
    columns likewise, each channel rounded half up."""
    h, w = rgb.shape[:2]
    h2, w2 = thumbnail_size(h, w, max_side)
    if (h2, w2) == (h, w):
        return rgb
    rs, cs = _block_starts(h, h2), _block_starts(w, w2)
    # Block sums stay below 2**31 (255 x the largest block), so int32 is exact.
    sums = np.add.reduceat(np.add.reduceat(rgb.astype(np.int32), rs[:-1], axis=0), cs[:-1], axis=1)
    counts = np.outer(np.diff(rs), np.diff(cs))[:, :, None].astype(np.float64)
    # Round half up.  A mean that is not exactly k + 1/2 lies at least
    # 1 / (2 * count) from it, far beyond float64 error, so this is exact.
    return np.floor(sums / counts + 0.5).astype(np.uint8)


def resize_if_tall(rgb: np.ndarray, side: int = FAST_SIDE) -> np.ndarray:
    """Fast profile's first step: bilinear resize to side x side when the height
    exceeds ``side``, whatever the width; half-pixel centres, clamped edges,
    rounded half up."""
    h, w = rgb.shape[:2]
    if h <= side:
        return rgb

    def axis(n: int):
        pos = (np.arange(side, dtype=np.float64) + 0.5) * n / side - 0.5
        pos = np.clip(pos, 0.0, n - 1)
        lo = np.floor(pos).astype(np.int64)
        hi = np.minimum(lo + 1, n - 1)
        return lo, hi, pos - lo

    y0, y1, fy = axis(h)
    x0, x1, fx = axis(w)
    row0, row1 = rgb[y0], rgb[y1]          # gather in 8 bits, convert after
    wx0, wx1 = (1 - fx)[None, :, None], fx[None, :, None]
    top = row0[:, x0].astype(np.float64) * wx0 + row0[:, x1].astype(np.float64) * wx1
    bot = row1[:, x0].astype(np.float64) * wx0 + row1[:, x1].astype(np.float64) * wx1
    out = top * (1 - fy)[:, None, None] + bot * fy[:, None, None]
    return np.floor(out + 0.5).astype(np.uint8)


def resize_nearest(rgb: np.ndarray, height: int, width: int) -> np.ndarray:
    """Nearest-neighbour resize: output (y, x) = source (y*H div H', x*W div W')."""
    h, w = rgb.shape[:2]
    ys = (np.arange(height, dtype=np.int64) * h) // height
    xs = (np.arange(width, dtype=np.int64) * w) // width
    return rgb[ys][:, xs]


# --------------------------------------------------------------------------- luminance


def luma_thousandths(rgb: np.ndarray) -> np.ndarray:
    """299 R + 587 G + 114 B as int64: the luminance times 1000, exact."""
    px = rgb.astype(np.int64)
    r, g, b = LUMA_WEIGHTS
    return px[:, :, 0] * r + px[:, :, 1] * g + px[:, :, 2] * b


def luma(rgb: np.ndarray) -> np.ndarray:
    """Unrounded luminance (precise profile), float64."""
    return luma_thousandths(rgb) / float(LUMA_SCALE)


def luma_u8(rgb: np.ndarray) -> np.ndarray:
    """Luminance rounded half up to an integer 0..255 (fast profile), int64."""
    return (luma_thousandths(rgb) + LUMA_SCALE // 2) // LUMA_SCALE


# --------------------------------------------------------------------------- blur


def half_window(n: int) -> int:
    """Blur half-window for an axis of n pixels: ((n + 63) div 64) div 2 + 1."""
    return ((n + 63) // 64) // 2 + 1


def _summed_area(plane: np.ndarray) -> np.ndarray:
    h, w = plane.shape
    sat = np.zeros((h + 1, w + 1), dtype=plane.dtype)
    np.cumsum(np.cumsum(plane, axis=0), axis=1, out=sat[1:, 1:])
    return sat


def _window_bounds(centres: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    r = half_window(n)
    return np.maximum(centres - r, 0), np.minimum(centres + r, n)


def box_blur_at(lum1000: np.ndarray, rows: np.ndarray, cols: np.ndarray) -> np.ndarray:
    """Blurred luminance G at the grid rows x cols only.

    G[y][x] is the mean of Y over rows [y - r(H), y + r(H)) and columns
    [x - r(W), x + r(W)) intersected with the image; the divisor is the
    intersected area.  ``lum1000`` is the luminance times 1000 (exact ints).
    """
    h, w = lum1000.shape
    sat = _summed_area(lum1000)
    y0, y1 = _window_bounds(rows, h)
    x0, x1 = _window_bounds(cols, w)
    s = (sat[np.ix_(y1, x1)] - sat[np.ix_(y0, x1)] - sat[np.ix_(y1, x0)] + sat[np.ix_(y0, x0)])
    area = np.outer(y1 - y0, x1 - x0)
    return s / (float(LUMA_SCALE) * area)


def box_blur(lum1000: np.ndarray) -> np.ndarray:
    """The full blurred plane G (see :func:`box_blur_at`)."""
    h, w = lum1000.shape
    return box_blur_at(lum1000, np.arange(h), np.arange(w))


def raster_blur(y8: np.ndarray) -> np.ndarray:
    """Fast profile blur over the plane flattened by rows:
    g[p] = (f[p-3] + ... + f[p+2]) / 36 with f = 0 outside the buffer."""
    f = y8.ravel().astype(np.int64)
    n = f.size
    prefix = np.zeros(n + 1, dtype=np.int64)
    np.cumsum(f, out=prefix[1:])
    p = np.arange(n)
    lo = np.maximum(p + RASTER_OFFSETS[0], 0)
    hi = np.minimum(p + RASTER_OFFSETS[1] + 1, n)
    return (prefix[hi] - prefix[lo]) / float(RASTER_DIVISOR)


# --------------------------------------------------------------------------- sampling


def grid_positions(n: int) -> np.ndarray:
    """Sample index along an axis of n pixels: (2i + 1) * n div 128 for i < 64."""
    return ((2 * np.arange(GRID, dtype=np.int64) + 1) * n) // (2 * GRID)


def decimate(plane: np.ndarray) -> np.ndarray:
    """A[i][j] = G[(2i+1) H div 128][(2j+1) W div 128]."""
    h, w = plane.shape
    return plane[np.ix_(grid_positions(h), grid_positions(w))]


def raster_grid_indices(height: int, width: int) -> np.ndarray:
    """Flat indices the fast profile samples: ((2i+1) W div 128) * H + (2j+1) H div 128."""
    return grid_positions(width)[:, None] * height + grid_positions(height)[None, :]


# --------------------------------------------------------------------------- DCT and bits


@lru_cache(maxsize=None)
def dct_basis(k: int) -> np.ndarray:
    """D[u][n] = cos(pi (u+1) (2n+1) / 128), u < k, n < 64: DCT-II rows 1..k, unscaled."""
    u = np.arange(1, k + 1, dtype=np.float64)[:, None]
    n = np.arange(GRID, dtype=np.float64)[None, :]
    basis = np.cos(np.pi * u * (2 * n + 1) / (2 * GRID))
    basis.setflags(write=False)
    return basis


def dct(grid: np.ndarray, k: int = DEFAULT_HASH_SIZE) -> np.ndarray:
    """B = D A D^T, a k x k block with no DC term and no scale factor."""
    d = dct_basis(k)
    return d @ grid @ d.T


def median_bits(coeffs: np.ndarray) -> np.ndarray:
    """Bits by position (uint8, length k*k).

    m is the lower median, the ((k*k + 1) div 2)-th smallest coefficient; the
    bit of B[u][v] is 1 when B[u][v] > m + 1e-6 and sits at position
    k*k - 1 - (k*u + v), so the lowest frequency comes last.
    """
    flat = np.asarray(coeffs, dtype=np.float64).ravel()
    rank = (flat.size + 1) // 2 - 1
    m = np.partition(flat, rank)[rank]
    return (flat > m + MEDIAN_TOLERANCE).astype(np.uint8)[::-1]


def bits_to_hex(bits: np.ndarray) -> str:
    """Bit position 0 most significant, left-padded with zeros to whole hex digits."""
    n = int(bits.size)
    digits = (n + 3) // 4
    if n == 0:
        return ""
    value = int(np.asarray(bits, dtype=np.uint8).__add__(48).tobytes().decode("ascii"), 2)
    return format(value, "0%dx" % digits)


def bits_to_words(bits: np.ndarray) -> list[int]:
    """Bits as signed 64-bit words, most significant first, left-padded to whole words."""
    n = int(bits.size)
    nwords = (n + 63) // 64
    value = int(np.asarray(bits, dtype=np.uint8).__add__(48).tobytes().decode("ascii"), 2) if n else 0
    words = []
    for i in range(nwords):
        w = (value >> (64 * (nwords - 1 - i))) & 0xFFFFFFFFFFFFFFFF
        words.append(w - (1 << 64) if w >> 63 else w)
    return words


# --------------------------------------------------------------------------- profiles


def precise_grid(rgb: np.ndarray, max_side: int = DEFAULT_MAX_SIDE) -> np.ndarray:
    """The 64 x 64 grid of the precise profile: thumbnail, luma, blur, sample.

    Only the 4,096 sampled points of the blur are evaluated."""
    small = thumbnail(rgb, max_side)
    h, w = small.shape[:2]
    return box_blur_at(luma_thousandths(small), grid_positions(h), grid_positions(w))


def fast_grid(rgb: np.ndarray) -> np.ndarray:
    """The 64 x 64 grid of the fast profile (height stride kept)."""
    img = resize_if_tall(rgb)
    h, w = img.shape[:2]
    f = luma_u8(img).ravel()
    n = f.size
    prefix = np.zeros(n + 1, dtype=np.int64)
    np.cumsum(f, out=prefix[1:])
    p = raster_grid_indices(h, w)
    lo = np.maximum(p + RASTER_OFFSETS[0], 0)
    hi = np.minimum(p + RASTER_OFFSETS[1] + 1, n)
    return (prefix[hi] - prefix[lo]) / float(RASTER_DIVISOR)


def profile_grid(rgb: np.ndarray, profile: str, max_side: int = DEFAULT_MAX_SIDE) -> np.ndarray:
    if profile == "precise":
        return precise_grid(rgb, max_side)
    if profile == "fast":
        return fast_grid(rgb)
    raise ImageError("unknown profile %r" % (profile,))


def hash_bits(rgb: np.ndarray, profile: str = "precise", hash_size: int = DEFAULT_HASH_SIZE,
              max_side: int = DEFAULT_MAX_SIDE) -> np.ndarray:
    """The k*k hash bits of one RGB image, by position."""
    return median_bits(dct(profile_grid(rgb, profile, max_side), hash_size))


def hash_bits_by_size(rgb: np.ndarray, sizes, profile: str = "precise",
                      max_side: int = DEFAULT_MAX_SIDE) -> dict[int, np.ndarray]:
    """Hash bits for several k from one DCT: B_k is the top-left k x k block of B_max."""
    kmax = max(sizes)
    coeffs = dct(profile_grid(rgb, profile, max_side), kmax)
    return {k: median_bits(coeffs[:k, :k]) for k in sizes}


# --------------------------------------------------------------------------- comparison hashes


def block_means(plane: np.ndarray, rows: int, cols: int) -> np.ndarray:
    """Means of a rows x cols grid of blocks: block (i, j) covers source rows
    [i*H div rows, (i+1)*H div rows) and columns likewise, at least one each."""
    h, w = plane.shape
    r0 = (np.arange(rows, dtype=np.int64) * h) // rows
    r1 = np.maximum(((np.arange(rows, dtype=np.int64) + 1) * h) // rows, r0 + 1)
    c0 = (np.arange(cols, dtype=np.int64) * w) // cols
    c1 = np.maximum(((np.arange(cols, dtype=np.int64) + 1) * w) // cols, c0 + 1)
    sat = _summed_area(plane.astype(np.float64))
    s = sat[np.ix_(r1, c1)] - sat[np.ix_(r0, c1)] - sat[np.ix_(r1, c0)] + sat[np.ix_(r0, c0)]
    return s / np.outer(r1 - r0, c1 - c0)


def average_hash_bits(rgb: np.ndarray, n: int = 16) -> np.ndarray:
    """Average hash: n x n block means of the luminance, 1 where above their mean."""
    m = block_means(luma(rgb), n, n)
    return (m > m.mean()).astype(np.uint8).ravel()


def difference_hash_bits(rgb: np.ndarray, n: int = 16) -> np.ndarray:
    """Difference hash: n x (n+1) block means, 1 where a block is brighter than its right neighbour."""
    m = block_means(luma(rgb), n, n + 1)
    return (m[:, :-1] > m[:, 1:]).astype(np.uint8).ravel()


COMPARISON_HASHES = {"average": average_hash_bits, "difference": difference_hash_bits}
