from __future__ import annotations

import os
import zlib

import numpy as np
from tokenizers import Tokenizer

from lumahash.llm import packing

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_differencing_balances_and_keeps_every_item():
    sizes = [8, 7, 6, 5, 4]
    windows = packing.difference(sizes, 2)
    assert len(windows) == 5 and sorted(np.bincount(windows, sizes)) == [14, 16]    # what the method gives for these sizes


def test_windows_come_out_nearly_full():
    rng = np.random.default_rng(0)
    for _ in range(5):
        sizes = []
        while sum(sizes) < 64 * 2044:
            sizes.append(min(int(rng.lognormal(6, 1)) % 2048 + 1, 64 * 2044 - sum(sizes)))
        assert len(packing.share_out(sizes)) == 64


def test_a_window_more_when_capacity_is_exceeded():
    for sizes in ([10] * 3, [9, 9, 9, 9], [1], [10, 1]):
        windows = packing.share_out(sizes, 10)
        assert len(windows) == -(-sum(sizes) // 10) and all(sum(n for _, _, n in w) <= 10 for w in windows)
        for item, size in enumerate(sizes):
            pieces = sorted((s, n) for w in windows for i, s, n in w if i == item)
            assert [s for s, _ in pieces] == list(np.cumsum([0] + [n for _, n in pieces])[:-1]) and sum(n for _, n in pieces) == size


def test_pieces_are_the_tokenizers_ids(odd_docs, odd_rows, no_docs):
    tokenizer = Tokenizer.from_file(PATH)
    rows = packing.pack_documents(odd_docs, PATH, capacity=256).collect()
    want = sorted(str((i, list(tokenizer.encode(t or "", add_special_tokens=False).ids) + [1])) for i, t in odd_rows)
    ids = {}
    for i, t in odd_rows:
        ids[i] = np.array(tokenizer.encode(t or "", add_special_tokens=False).ids + [1], dtype="<u4")
    assert sum(r["start"] == 0 for r in rows) == len(want)
    for r in rows:
        part = ids[r["doc_id"]][r["start"]:r["start"] + r["length"]]
        assert len(part) == r["length"] and zlib.crc32(part.tobytes()) == r["ids_crc32"] and r["doc_tokens"] == len(ids[r["doc_id"]])
    held = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == held.get(r["sequence_id"], 0)
        held[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(held.values()) <= 256 and sum(held.values()) == sum(len(ids[i]) for i, _ in odd_rows)
    assert packing.pack_documents(no_docs, PATH).count() == 0
