"""Packing token sequences into fixed-length training windows.

Documents are cut into whole windows plus a remainder.  Remainders are cut into
a few pieces and shared out by multiway number differencing (Karmarkar and Karp):
every piece starts as a partition of its own with one filled window, and the two most
uneven partitions are merged again and again, the fullest window of one with
the emptiest of the other, until one near-equal partition is left.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from lumahash.llm import textbytes as tb
from lumahash.llm.encoding import WordEncoder
from lumahash.runtime import prepare

WINDOW = 2048
GROUP_WINDOWS = 64      # windows that are balanced together
HALVED = 4              # one remainder in so many is cut by halves, down to
SMALLEST = 8            # pieces of so many tokens, which even the windows out
SLACK = 512             # one token in so many stays free, since windows are only nearly equal
END_OF_TEXT = 1
PIECES = ("doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
          "sequence_id bigint, offset bigint")


def difference(sizes: list[int], k: int) -> np.ndarray:
    """Share items out over k windows with near-equal sums; returns each item's window."""
    heap = []
    for item, size in enumerate(sizes):
        sums, held = np.zeros(k, dtype=np.int64), np.full(k, -1)
        sums[0], held[0] = size, item
        heap.append((-size, item, sums, held))
    heapq.heapify(heap)
    merges, groups = [], len(sizes)      # items and merged windows are numbered in a row; -1 is nothing
    while len(heap) > 1:
        _, _, sums, held = heapq.heappop(heap)
        _, _, other, more = heapq.heappop(heap)
        sums = sums + other[::-1]
        order = np.argsort(-sums, kind="stable")
        merges.append((held[order], more[::-1][order]))
        sums = sums[order]
        heapq.heappush(heap, (int(sums[-1] - sums[0]), groups, sums, np.arange(groups, groups + k)))
        groups += k
    window = np.zeros(groups + 1, dtype=np.int64)
    if heap:
        window[heap[0][3]] = np.arange(k)
    for held, more in reversed(merges):
        groups -= k
        window[held] = window[more] = window[groups:groups + k]
    return window[:len(sizes)]


def share_out(sizes: list[int], capacity: int = WINDOW) -> list[list[tuple[int, int, int]]]:
    """Windows of ``(item, start, length)`` that hold every item once.

    Items are cut first: all into pieces of half a window at most, and some by
    halves down to a few tokens.  Differencing places the large pieces first, and
    the small ones make up for what these leave uneven.  There are as many
    windows as the total needs, and one more whenever one would exceed its capacity.
    """
    pieces = []
    for item, size in enumerate(sizes):
        start = 0
        while start < size:
            length = min(size - start, max(1, capacity // 2))
            if item % HALVED == 0:
                length = min(length, max(SMALLEST, (size - start) // 2))
            pieces.append((item, start, length))
            start += length
    lengths = [length for _, _, length in pieces]
    k = -(-sum(lengths) // capacity)
    while True:
        window = difference(lengths, k)
        if not pieces or np.bincount(window, lengths).max() <= capacity:
            break
        k += 1
    windows: list[list[tuple[int, int, int]]] = [[] for _ in range(k)]
    for (item, start, length), place in zip(pieces, window.tolist()):
        held = windows[place]
        if held and held[-1][0] == item and held[-1][1] + held[-1][2] == start:    # neighbours stay one piece
            held[-1] = (item, held[-1][1], held[-1][2] + length)
        else:
            held.append((item, start, length))
    return [held for held in windows if held]


class _Packer:
    """Packs one task's documents; holds less than one group of remainders."""

    def __init__(self, first_sequence: int, capacity: int):
        self.sequence, self.capacity = first_sequence, capacity
        self.waiting: list[tuple] = []   # doc_id, start, ids, tokens of the document
        self.tokens = 0
        self.rows: list[tuple] = []

    def _place(self, doc_id, start, ids, total, offset):
        self.rows.append((doc_id, start, len(ids), zlib.crc32(ids), total, self.sequence, offset))

    def _close(self):
        for window in share_out([len(w[2]) for w in self.waiting], self.capacity):
            offset = 0
            for item, start, length in window:
                doc_id, first, ids, total = self.waiting[item]
                self._place(doc_id, first + start, ids[start:start + length], total, offset)
                offset += length
            self.sequence += 1
        self.waiting, self.tokens = [], 0

    def add(self, doc_id, ids: np.ndarray):
        whole = len(ids) // self.capacity * self.capacity
        for start in range(0, whole, self.capacity):
            self._place(doc_id, start, ids[start:start + self.capacity], len(ids), 0)
            self.sequence += 1
        start, full = whole, GROUP_WINDOWS * (self.capacity - self.capacity // SLACK)
        while start < len(ids):
            piece = ids[start:start + full - self.tokens]
            self.waiting.append((doc_id, start, piece, len(ids)))
            self.tokens += len(piece)
            start += len(piece)
            if self.tokens == full:
                self._close()

    def take(self, end: bool = False) -> pa.RecordBatch:
        if end and self.waiting:
            self._close()
        columns = list(zip(*self.rows)) or [[]] * 7
        self.rows = []
        names = [field.split()[0] for field in PIECES.split(", ")]
        return pa.record_batch([pa.array(c, type=pa.int64()) for c in columns], names=names)


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = WINDOW,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pack every document into sequences of at most ``capacity`` tokens.

    A document's tokens are its ids without special tokens, then the id 1.
    Returns one row per piece: the document, where the piece starts in it and
    how long it is, a checksum of its ids (CRC-32 of unsigned little-endian
    32-bit values), the document's token count, and the sequence and offset
    where the piece lies.  Windows are nearly full, but for
    the last few of each task.

    Each task packs the documents it reads, so nothing is shuffled.  Null and
    empty texts are documents of one token; null and repeated ids are returned
    as they are; other columns are not read.  An empty table gives no rows.
    """
    prepare(docs.sparkSession)

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder.shared(tokenizer_path)
        packer = _Packer(TaskContext.get().partitionId() << 36, capacity)
        for batch in batches:
            doc_ids = batch.column(0).to_pylist()
            for first, data, offsets in tb.blocks(batch.column(1)):
                ids, bounds = encoder.encode(data, offsets)
                # one closing id after each document's own
                closed = np.full(len(ids) + len(offsets) - 1, END_OF_TEXT, dtype="<u4")
                closed[np.arange(len(ids)) + np.repeat(np.arange(len(offsets) - 1), np.diff(bounds))] = ids
                bounds = bounds + np.arange(len(bounds))
                for row in range(len(offsets) - 1):
                    packer.add(doc_ids[first + row], closed[bounds[row]:bounds[row + 1]])
                yield packer.take()
        yield packer.take(end=True)

    return docs.select(id_col, text_col).mapInArrow(pack, PIECES)
