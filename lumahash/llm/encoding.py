"""Token ids of whole text columns, with a bounded cache of encoded words."""

from __future__ import annotations

from itertools import chain

import numpy as np

from lumahash.llm import textbytes as tb

_LOWER = np.arange(256)
_LOWER[65:91] += 32
_CASELESS = tb.BYTE_CODES[_LOWER]
_LETTER = np.zeros(256, dtype=bool)
_LETTER[65:91] = _LETTER[97:123] = True
_MARKS = b".,;:!?"
_SHARED: dict[str, "WordEncoder"] = {}


class WordEncoder:
    """Encodes texts with a tokenizer that lower-cases and never joins text
    across white space, so that a text's ids are its words' ids in a row.

    Every distinct word is encoded once and kept in a table with one place per
    slot: a later word with the same slot replaces it and the earlier one is
    simply encoded again when needed.  Memory is therefore bounded whatever the
    vocabulary.  A mark such as a full stop after a letter is a token of its
    own, so ``word`` and ``word.`` share an entry.
    """

    def __init__(self, path: str, slots: int = 1 << 21, pool: int = 1 << 23):
        from tokenizers import Tokenizer, pre_tokenizers
        self.tokenizer = Tokenizer.from_file(path)
        # For plain Latin letters, normalising and splitting leave only lower-casing to do.
        # Many such words go through one call; the last id of each is known by its ending.
        self.plain = Tokenizer.from_file(path)
        self.plain.normalizer = None
        self.plain.pre_tokenizer = pre_tokenizers.Sequence([
            pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        ending = self.tokenizer.model.end_of_word_suffix
        vocabulary = self.tokenizer.get_vocab()
        self.closes = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.closes[[i for token, i in vocabulary.items() if ending and token.endswith(ending)]] = True
        self.keys = np.zeros(slots, dtype=np.uint64)
        self.places = np.zeros(slots, dtype=np.int32)
        self.counts = np.zeros(slots, dtype=np.int32)
        self.pool = np.zeros(pool, dtype=np.uint32)
        self.marks = np.zeros(256, dtype=np.int64)   # where the pool has the id of a mark: at its start
        for place, mark in enumerate(_MARKS):
            self.pool[place], self.marks[mark] = self._ids([chr(mark)])[0][0], place
        self.used = len(_MARKS)
        self.is_mark = np.zeros(256, dtype=bool)
        self.is_mark[list(_MARKS)] = True

    @classmethod
    def shared(cls, path: str) -> "WordEncoder":
        """One encoder per worker process, kept between tasks."""
        if path not in _SHARED:
            _SHARED[path] = cls(path)
        return _SHARED[path]

    def _ids(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The words' ids in a row, and how many each word has."""
        plain = np.fromiter((w.isalpha() and (w.isascii() or max(w) < "Ā") for w in words), bool, len(words))
        sizes = np.zeros(len(words), dtype=np.int64)
        easy = [w.lower() for w, p in zip(words, plain) if p]
        parts = [x.ids for x in self.plain.encode_batch_fast(
            [" ".join(easy[i:i + 256]) for i in range(0, len(easy), 256)], add_special_tokens=False)]
        quick = np.fromiter(chain.from_iterable(parts), dtype=np.uint32)
        last = np.flatnonzero(self.closes[quick]) if len(quick) else np.zeros(0, dtype=np.int64)
        if len(last) == len(easy):
            sizes[plain] = np.diff(last, prepend=-1)
        else:   # a vocabulary without word endings
            plain[:] = False
            quick = quick[:0]
        parts = [x.ids for x in self.tokenizer.encode_batch_fast([w for w, p in zip(words, plain) if not p],
                                                                 add_special_tokens=False)]
        sizes[~plain] = [len(x) for x in parts]
        out = np.zeros(int(sizes.sum()), dtype=np.uint32)
        own = np.repeat(plain, sizes)
        out[own] = quick
        out[~own] = np.fromiter(chain.from_iterable(parts), dtype=np.uint32)
        return out, sizes

    def _store(self, ids: np.ndarray) -> int:
        if self.used + len(ids) > len(self.pool):
            self.keys[:] = 0
            self.used = len(_MARKS)
            if self.used + len(ids) > len(self.pool):
                self.pool = np.concatenate([self.pool[:self.used], np.zeros(len(ids), dtype=np.uint32)])
        place = self.used
        self.pool[place:place + len(ids)] = ids
        self.used += len(ids)
        return place

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of a block of texts (see :func:`textbytes.blocks`) and their
        bounds: row i has ``ids[bounds[i]:bounds[i + 1]]``."""
        begin, stop, rows = tb.words(data, offsets)
        if not len(begin):
            return np.zeros(0, dtype=np.uint32), np.zeros(len(offsets), dtype=np.int64)
        last, before = data[stop - 1], data[np.maximum(stop - 2, 0)]
        lead = data[np.maximum(stop - 3, 0)]
        latin = (lead == 0xC3) & (before >= 0x80) & (before != 0x97) & (before != 0xB7) & (stop - begin >= 3)
        marked = self.is_mark[last] & (stop - begin >= 2) & (_LETTER[before] | latin)
        core = stop - marked
        hashes = tb.run_hashes(data, begin, core, _CASELESS)
        bars = np.flatnonzero((data[:-1] == ord("<")) & (data[1:] == ord("|")))
        if len(bars):   # names of special tokens are matched as written, so their case counts
            cased = np.unique(np.searchsorted(begin, bars, side="right") - 1)
            hashes[cased] = tb.run_hashes(data, begin[cased], core[cased]) ^ np.uint64(1)
        hashes |= np.uint64(1 << 63)

        slots = (hashes & np.uint64(len(self.keys) - 1)).astype(np.int64)
        missing = np.flatnonzero(self.keys[slots] != hashes)
        places, counts = self.places[slots], self.counts[slots]
        pool = self.pool
        if len(missing):
            _, first, back = np.unique(hashes[missing], return_index=True, return_inverse=True)
            new = missing[first]
            raw = data.tobytes()
            flat, sizes = self._ids([raw[b:c].decode("utf-8", "replace")
                                     for b, c in zip(begin[new].tolist(), core[new].tolist())])
            if self.used + len(flat) > len(self.pool):
                pool = np.concatenate([self.pool, flat])   # this block still reads what the reset drops
                at = len(self.pool)
                place = self._store(flat)
            else:
                at = place = self._store(flat)
            within = np.cumsum(sizes) - sizes
            places[missing], counts[missing] = at + within[back], sizes[back]
            self.keys[slots[new]], self.places[slots[new]], self.counts[slots[new]] = hashes[new], place + within, sizes
        # Each mark follows its word as a piece of one id, taken from the start of the pool.
        pieces = np.arange(len(begin)) + np.cumsum(marked) - marked
        first, size = np.empty(len(begin) + int(marked.sum()), np.int64), np.ones(len(begin) + int(marked.sum()), np.int64)
        first[pieces], size[pieces] = places, counts
        first[pieces[marked] + 1] = self.marks[last[marked]]
        ends = np.concatenate([[0], np.cumsum(size)])
        bounds = np.concatenate([pieces, [len(first)]])[rows]
        return pool[tb.ranges(first, size)], ends[bounds]
