"""Words, n-grams and their hashes for whole columns of text, with NumPy.

Texts arrive in Spark tasks as Arrow string arrays.  Here their UTF-8 bytes are
handled as one flat array per block of rows: words are found by comparing
neighbouring bytes, and the hash of any run of bytes or words comes from one
running sum, so nothing loops over words in Python.

Hashes are 64-bit polynomials modulo 2**64 with an odd base, followed by a
mixing step.  They depend on content only and are equal in every task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20   # texts are handled in blocks of about this size; a longer text is its own block

_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xD1342543DE82EF95
_ASCII_SPACE = np.zeros(256, dtype=bool)
_ASCII_SPACE[[9, 10, 11, 12, 13, 32]] = True

_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that order and remainders are as good as random."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def _powers_of(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """base**0 .. base**n and their inverses modulo 2**64."""
    have = _powers.get(base)
    if have is None or len(have[0]) <= n:
        size = max(n + 1, BLOCK_BYTES + 1)
        ups = np.full(size, base, dtype=np.uint64)
        downs = np.full(size, pow(base, -1, 1 << 64), dtype=np.uint64)
        ups[0] = downs[0] = 1
        have = (np.cumprod(ups), np.cumprod(downs))
        if size <= 4 * BLOCK_BYTES:
            _powers[base] = have
    return have


def blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``first_row, bytes, offsets`` for blocks of rows; row i of a block is
    ``bytes[offsets[i]:offsets[i + 1]]``.  Null texts are empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if not len(texts):
        return
    texts = pc.fill_null(texts, "")
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    offsets = np.frombuffer(texts.buffers()[1], dtype=kind)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, dtype=np.uint8) if buffer is not None and buffer.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1)
        end = min(end, len(texts))
        yield row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def runs(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``begin, stop, bounds`` of the runs of True bytes; a run ends where its
    row ends, and row i owns runs ``bounds[i]:bounds[i + 1]``."""
    n = len(inside)
    cut = np.zeros(n + 1, dtype=bool)
    cut[offsets] = True
    starts = inside.copy()
    starts[1:] &= ~inside[:-1] | cut[1:n]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | cut[1:n]
    begin, stop = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return begin, stop, np.searchsorted(begin, offsets)


def run_hashes(data: np.ndarray, begin: np.ndarray, stop: np.ndarray, codes: np.ndarray = BYTE_CODES) -> np.ndarray:
    """Hash of each run of bytes ``data[begin:stop]``."""
    ups, downs = _powers_of(_BASE, len(data))
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(codes[data] * ups[:len(data)], out=total[1:])
    length = (stop - begin).astype(np.uint64)
    return mix((total[stop] - total[begin]) * downs[begin] + length * np.uint64(_WORD_BASE))


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words between ASCII white space: see :func:`runs`."""
    return runs(~_ASCII_SPACE[data], offsets)


def gram_hashes(tokens: np.ndarray, k: int) -> np.ndarray:
    """Hash of every k consecutive token hashes, by start; the caller leaves
    out those that cross from one row into the next."""
    n = len(tokens)
    if n < k:
        return np.zeros(0, dtype=np.uint64)
    ups, downs = _powers_of(_WORD_BASE, n)
    total = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(tokens * ups[:n], out=total[1:])
    return mix((total[k:] - total[:-k]) * downs[:n - k + 1])


def starts_within(bounds: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """``start, row`` of every k-token window that lies within one row."""
    count = np.maximum(np.diff(bounds) - k + 1, 0)
    row = np.repeat(np.arange(len(count)), count)
    first = np.cumsum(count) - count
    return np.arange(len(row)) - first[row] + bounds[:-1][row], row


def sequence_hashes(tokens: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Hash of each row's whole token sequence."""
    ups, downs = _powers_of(_WORD_BASE, len(tokens))
    total = np.zeros(len(tokens) + 1, dtype=np.uint64)
    np.cumsum(tokens * ups[:len(tokens)], out=total[1:])
    length = np.diff(bounds).astype(np.uint64)
    return mix((total[bounds[1:]] - total[bounds[:-1]]) * downs[bounds[:-1]] + length * np.uint64(_BASE))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The concatenation of ``arange(start, start + length)``."""
    total = int(lengths.sum())
    if not total:
        return np.zeros(0, dtype=np.int64)
    ends = np.cumsum(lengths)
    out = np.repeat(starts - (ends - lengths), lengths)
    out += np.arange(total)
    return out
