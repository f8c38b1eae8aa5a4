"""A minimal acyclic transducer: a sorted vocabulary that maps each term to its place in it."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np


class Transducer:
    """Built from terms (bytes) in ascending order.

    States that accept the same endings are one state, so common endings are
    stored once as common beginnings are.  Each edge carries how many terms come
    before those behind it, and the sum along a term's path is its ordinal.
    """

    def __init__(self, terms: Iterable[bytes]):
        known: dict[tuple, int] = {}
        edges: list[tuple[tuple[int, int], ...]] = []
        final: list[bool] = []
        below: list[int] = []   # terms that a state accepts

        def settle(state: list) -> int:
            """The number of a state that no later term can change."""
            key = (state[0], tuple(state[1]))
            found = known.get(key)
            if found is None:
                found = known[key] = len(edges)
                edges.append(key[1])
                final.append(key[0])
                below.append(key[0] + sum(below[target] for _, target in key[1]))
            return found

        path: list[list] = [[False, []]]     # the states along the last term: whether one ends there, settled edges
        last = b""
        for term in terms:
            shared = 0
            while shared < len(last) and shared < len(term) and last[shared] == term[shared]:
                shared += 1
            while len(path) > shared + 1:
                state = path.pop()
                path[-1][1].append((last[len(path) - 1], settle(state)))
            path.extend([False, []] for _ in range(len(term) - shared))
            path[-1][0] = True
            last = term
        while len(path) > 1:
            state = path.pop()
            path[-1][1].append((last[len(path) - 1], settle(state)))
        self.start = settle(path[0])
        self.size = below[self.start]
        self.final = np.array(final)
        flat = [(state << 8 | byte, target) for state, out in enumerate(edges) for byte, target in out]
        self.keys = np.array([k for k, _ in flat], dtype=np.int64)      # ascending: states in order, bytes in order
        self.targets = np.array([t for _, t in flat], dtype=np.int64)
        counts = np.array(below, dtype=np.int64)[self.targets] if flat else np.zeros(0, np.int64)
        before = np.cumsum(counts) - counts
        states = self.keys >> 8
        first = np.searchsorted(states, states)
        self.skipped = before - before[first] + self.final[states] if flat else counts

    def ordinals(self, data: np.ndarray, begin: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """The ordinal of each word ``data[begin:stop]``, or -1; all words advance byte by byte together."""
        out = np.full(len(begin), -1, dtype=np.int64)
        if not len(self.keys):
            return out
        word, at, state, total = np.arange(len(begin)), begin.copy(), np.full(len(begin), self.start), np.zeros(len(begin), np.int64)
        while len(word):
            ended = at == stop[word]
            done = ended & self.final[state]
            out[word[done]] = total[done]
            word, at, state, total = (x[~ended] for x in (word, at, state, total))
            key = state << 8 | data[at]
            edge = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            hit = self.keys[edge] == key
            edge = edge[hit]
            word, at, state, total = word[hit], at[hit] + 1, self.targets[edge], total[hit] + self.skipped[edge]
        return out
