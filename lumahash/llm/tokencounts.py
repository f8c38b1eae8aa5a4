"""Token counts that follow edits without encoding whole documents again.

A text is cut into segments at places where the tokenizer always starts anew.
A tree over the segments keeps token sums: leaf i is node ``size + i`` and node
n is the sum of nodes 2n and 2n + 1, so node 1 is the document's count.  An edit
encodes the segments it touches, with a neighbour where the edit changes the
text at their border, and updates the sums above them.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from lumahash.runtime import prepare

SEGMENT = 256   # characters in a segment, about

# How the vocabulary's texts are split before encoding.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A space before a letter and after visible ASCII always begins a piece of that split.
_BORDER = re.compile(r"(?<=[!-~]) (?=[A-Za-z])")

_ENCODERS: dict = {}


def encoder(ranks_path: str):
    """The byte-pair encoder of a rank file, once per process."""
    if ranks_path not in _ENCODERS:
        import tiktoken
        with open(ranks_path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        _ENCODERS[ranks_path] = tiktoken.Encoding("text", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    return _ENCODERS[ranks_path]


class TokenTree:
    """Segment lengths (in characters) and token sums of one text."""

    def __init__(self, lengths: list[int], sums: list[int]):
        self.lengths, self.sums = lengths, sums
        self.encoded = 0    # characters encoded by edits

    @classmethod
    def build(cls, text: str, count) -> "TokenTree":
        cuts, place = [0], SEGMENT
        while place < len(text):
            border = _BORDER.search(text, place)
            if border is None:
                break
            cuts.append(border.start())
            place = border.start() + SEGMENT
        cuts.append(len(text))
        lengths = [b - a for a, b in zip(cuts, cuts[1:])]
        size = 1 << (len(lengths) - 1).bit_length()
        sums = [0] * size + [count(text[a:b]) for a, b in zip(cuts, cuts[1:])] + [0] * (size - len(lengths))
        for node in range(size - 1, 0, -1):
            sums[node] = sums[2 * node] + sums[2 * node + 1]
        return cls(lengths, sums)

    @property
    def total(self) -> int:
        return self.sums[1]

    def _set(self, leaf: int, tokens: int) -> None:
        node = len(self.sums) // 2 + leaf
        change = tokens - self.sums[node]
        while node and change:
            self.sums[node] += change
            node //= 2

    def edit(self, text: str, start: int, end: int, new: str, count) -> str:
        """Replace ``text[start:end]`` by ``new``; returns the text after it."""
        first, at = 0, 0
        while first < len(self.lengths) - 1 and at + self.lengths[first] < start:
            at += self.lengths[first]
            first += 1
        last, stop = first, at + self.lengths[first]
        while stop < end:
            last += 1
            stop += self.lengths[last]
        text = text[:start] + new + text[end:]
        stop += len(new) - (end - start)
        # A border stays where the tokenizer still starts anew; else the neighbour is encoded too.
        while first and not _BORDER.match(text, at):
            first -= 1
            at -= self.lengths[first]
        while last < len(self.lengths) - 1 and not _BORDER.match(text, stop):
            last += 1
            stop += self.lengths[last]
        self._set(first, count(text[at:stop]))
        self.lengths[first] = stop - at
        for leaf in range(first + 1, last + 1):
            self._set(leaf, 0)
            self.lengths[leaf] = 0
        self.encoded += stop - at
        return text


_TREE = T.StructType([T.StructField("lengths", T.ArrayType(T.IntegerType())), T.StructField("sums", T.ArrayType(T.IntegerType()))])
_TREE_ARROW = pa.struct([("lengths", pa.list_(pa.int32())), ("sums", pa.list_(pa.int32()))])


def count_tokens(docs: DataFrame, ranks_path: str, text_col: str = "text", edits_col: str | None = None) -> DataFrame:
    """Count every text's tokens and keep its tree; with ``edits_col``, apply edits.

    Returns the columns of ``docs`` with ``tokens`` and ``tree`` (both in place
    of columns of those names).  ``edits_col`` names a column of
    ``array<struct<start int, end int, replacement string>>`` whose positions
    are characters of the text as given.  Then the text is the edited one,
    ``tokens`` and ``tree`` belong to it, and ``tokens_before`` and ``encoded``
    (characters encoded because of the edits) are added.  If the input has a
    ``tree``, it is taken as that of the given text, which is then not encoded
    as a whole.

    A null or empty text has no tokens.  Positions outside the text are moved
    to its ends, nulls there are 0, and an edit that runs into the next one
    ends where that begins.
    """
    prepare(docs.sparkSession)
    known = "tree" in docs.columns
    added = ["tokens", "tree"] + (["tokens_before", "encoded"] if edits_col else [])
    kept = [f for f in docs.schema.fields if f.name not in added and f.name != edits_col]
    schema = T.StructType([*kept, T.StructField("tokens", T.LongType()), T.StructField("tree", _TREE)]
                          + [T.StructField(n, T.LongType()) for n in added[2:]])
    names = [f.name for f in kept]
    extra = ([edits_col] if edits_col else []) + (["tree"] if known else [])

    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(ranks_path).encode_ordinary
        count = lambda part: len(encode(part))
        for batch in batches:
            texts = [x or "" for x in batch.column(names.index(text_col)).to_pylist()]
            edits = batch.column(len(names)).to_pylist() if edits_col else [None] * len(texts)
            trees = batch.column(len(names) + len(extra) - 1).to_pylist() if known else [None] * len(texts)
            out: list[list] = [[], [], [], []]
            for i, text in enumerate(texts):
                tree = TokenTree(trees[i]["lengths"], trees[i]["sums"]) if trees[i] else TokenTree.build(text, count)
                out[2].append(tree.total)
                limit = len(text)
                for edit in sorted((e for e in edits[i] or [] if e), key=lambda e: e["start"] or 0, reverse=True):
                    start = min(max(edit["start"] or 0, 0), limit)
                    end = min(max(edit["end"] or 0, start), limit)
                    text = tree.edit(text, start, end, edit["replacement"] or "", count)
                    limit = start
                texts[i] = text
                out[0].append(tree.total)
                out[1].append({"lengths": tree.lengths, "sums": tree.sums})
                out[3].append(tree.encoded)
            columns = [batch.column(i) for i in range(len(names))]
            if edits_col:
                columns[names.index(text_col)] = pa.array(texts, pa.string())
            columns += [pa.array(out[0], pa.int64()), pa.array(out[1], _TREE_ARROW)]
            columns += [pa.array(x, pa.int64()) for x in out[2:]] if edits_col else []
            yield pa.record_batch(columns, names=schema.names)

    return docs.select(*[f"`{n}`" for n in names + extra]).mapInArrow(apply, schema)
