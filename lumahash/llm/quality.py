"""A text quality classifier over learned subword vectors.

Words, pairs of neighbouring words and runs of characters are hashed into a
fixed table of vectors.  A document is the mean of its features' vectors, and a
softmax layer turns that mean into label probabilities.  Table and layer are
learned together by stochastic gradient descent in NumPy.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lumahash.llm import textbytes as tb
from lumahash.runtime import prepare

BUCKETS = 1 << 17
CHAR_GRAMS = (2, 4)
TRAINING_DOCUMENTS = 4000   # at most so many labelled documents are learned from
TRAINING_BYTES = 1 << 15    # longest text that is learned from; texts of any length are scored


def features(data: np.ndarray, offsets: np.ndarray, buckets: int = BUCKETS) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and row of every feature in a block of texts.

    A word that repeats the one before it counts as the same feature whatever
    the word is, so repetition is learned even where the words are new.
    """
    begin, stop, bounds = tb.words(data, offsets)
    tokens = tb.run_hashes(data, begin, stop)
    pair, pair_row = tb.starts_within(bounds, 2)
    pairs = tb.gram_hashes(tokens, 2)[pair] if len(pair) else np.zeros(0, np.uint64)
    pairs[tokens[pair] == tokens[pair + 1]] = 1
    found = [tokens, pairs]
    rows = [np.repeat(np.arange(len(bounds) - 1), np.diff(bounds)), pair_row]
    codes = tb.BYTE_CODES[data]
    for n in CHAR_GRAMS:
        start, row = tb.starts_within(offsets, n)
        if len(start):
            found.append(tb.gram_hashes(codes, n)[start])
            rows.append(row)
    kinds = np.repeat(np.arange(len(found), dtype=np.uint64), [len(f) for f in found])
    mixed = np.concatenate(found) * np.uint64(0x9E3779B97F4A7C15) + kinds * np.uint64(0xC2B2AE3D27D4EB4F)
    return (mixed >> np.uint64(64 - int(buckets).bit_length() + 1)).astype(np.int64), np.concatenate(rows)


@dataclass
class SubwordModel:
    """Vectors of the buckets and the softmax layer over their mean."""

    vectors: np.ndarray     # buckets x width
    layer: np.ndarray       # width x 2
    bias: np.ndarray        # 2

    def bucket_scores(self) -> np.ndarray:
        """What one feature adds to a document's log-odds, before dividing by
        the number of features: the mean and the layer are both linear."""
        return (self.vectors @ (self.layer[:, 1] - self.layer[:, 0])).astype(np.float32)


def train(rows: list[tuple[np.ndarray, np.ndarray, int]], buckets: int = BUCKETS, width: int = 8, epochs: int = 4,
          batch: int = 32, rate: float = 0.5, seed: int = 7) -> SubwordModel:
    """Learn from ``(bucket, count, label)`` rows.  Adaptive step sizes per
    bucket keep rare features learning as fast as common ones."""
    rng = np.random.default_rng(seed)
    vectors = rng.normal(0, 0.1, (buckets, width)).astype(np.float32)
    layer = rng.normal(0, 0.5, (width, 2)).astype(np.float32)
    bias = np.zeros(2, np.float32)
    seen, layer_seen, bias_seen = np.full(buckets, 1e-6, np.float32), np.full_like(layer, 1e-6), np.full(2, 1e-6, np.float32)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        order = rng.permutation(len(rows))
        for at in range(0, len(order), batch):
            part = [rows[i] for i in order[at:at + batch] if len(rows[i][0])]
            if not part:
                continue
            ids = np.concatenate([r[0] for r in part])
            share = np.concatenate([r[1] / r[1].sum() for r in part]).astype(np.float32)
            starts = np.cumsum([0] + [len(r[0]) for r in part[:-1]])
            mean = np.add.reduceat(vectors[ids] * share[:, None], starts)
            logits = mean @ layer + bias
            odds = np.exp(logits - logits.max(1, keepdims=True))
            error = odds / odds.sum(1, keepdims=True)
            error[np.arange(len(part)), [r[2] for r in part]] -= 1
            error /= len(part)
            back = error @ layer.T
            slope = np.repeat(back, [len(r[0]) for r in part], axis=0) * share[:, None]
            used, place = np.unique(ids, return_inverse=True)
            total = np.stack([np.bincount(place, slope[:, j], len(used)) for j in range(width)], 1).astype(np.float32)
            seen[used] += (total ** 2).mean(1)
            vectors[used] -= step * total / np.sqrt(seen[used])[:, None]
            change = mean.T @ error
            layer_seen += change ** 2
            layer -= step * change / np.sqrt(layer_seen)
            bias_seen += error.sum(0) ** 2
            bias -= step * error.sum(0) / np.sqrt(bias_seen)
    return SubwordModel(vectors, layer, bias)


def _counted(texts: pa.Array, labels: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """``bucket, count, label`` of each text's different features."""
    for first, data, offsets in tb.blocks(texts):
        ids, rows = features(data, offsets)
        pairs, counts = np.unique(rows * BUCKETS + ids, return_counts=True)
        ids, counts = (pairs % BUCKETS).astype(np.int32), counts.astype(np.int32)
        bounds = np.searchsorted(pairs // BUCKETS, np.arange(len(offsets)))
        for row, (start, end) in enumerate(zip(bounds[:-1], bounds[1:])):
            yield ids[start:end], counts[start:end], int(labels[first + row])


def _learn(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The model of all ``text, label`` rows, as one row of bytes; nothing without rows."""
    found = []
    for batch in batches:
        found.extend(_counted(batch.column(0), batch.column(1).to_numpy()))
    if found:
        model = train(found)
        parts = [model.vectors, model.layer, model.bias]
        yield pa.record_batch([pa.array([part.tobytes()], pa.binary()) for part in parts], names=["vectors", "layer", "bias"])


def fit(docs: DataFrame, labels: DataFrame, label: str = "quality", id_col: str = "doc_id", text_col: str = "text",
        most: int = TRAINING_DOCUMENTS, longest: int = TRAINING_BYTES) -> SubwordModel:
    """Learn ``label`` (1 or 0) from labelled documents.

    At most ``most`` labels are used, chosen by a hash of the id, and of their
    texts those of at most ``longest`` bytes, so the data learned from is bounded
    and the same on every run.  One task learns from it, and only the model
    comes back.  Rows without an id or a label of 0 or 1 are left out.  Without
    any labelled document, every text scores one half.
    """
    prepare(docs.sparkSession)
    chosen = (labels.where(F.col(label).isin(0, 1) & F.col(id_col).isNotNull())
              .groupBy(F.col(id_col).alias("id")).agg(F.max(label).cast("int").alias("label"))
              .orderBy(F.xxhash64("id"), "id").limit(most))
    texts = (docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
             .where(F.octet_length("text") <= longest).join(F.broadcast(chosen), "id"))   # at most `most` rows are broadcast
    ordered = (texts.select("text", "label", F.xxhash64("id", "text").alias("order"))
               .repartition(1).sortWithinPartitions("order"))    # not the order of arrival
    learned = ordered.mapInArrow(_learn, "vectors binary, layer binary, bias binary").toArrow()
    if not learned.num_rows:
        return SubwordModel(np.zeros((BUCKETS, 1), np.float32), np.zeros((1, 2), np.float32), np.zeros(2, np.float32))
    vectors, layer, bias = (np.frombuffer(column[0].as_buffer(), np.float32) for column in learned.columns)
    return SubwordModel(vectors.reshape(BUCKETS, -1), layer.reshape(-1, 2), bias)


def score(docs: DataFrame, model: SubwordModel, text_col: str = "text", name: str = "score") -> DataFrame:
    """Add the probability of label 1 of every whole text as ``name``, in place
    of a column already called so.  Null and empty texts get the probability
    that the model gives without any feature."""
    spark = prepare(docs.sparkSession)
    docs = docs.drop(name)
    table = spark.sparkContext.broadcast((model.bucket_scores(), float(model.bias[1] - model.bias[0])))   # 0.5 MB
    place = docs.columns.index(text_col)
    schema = T.StructType([*docs.schema.fields, T.StructField(name, T.DoubleType())])

    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, bias = table.value
        for batch in batches:
            parts = [np.zeros(0)]
            for _, data, offsets in tb.blocks(batch.column(place)):
                ids, rows = features(data, offsets)
                n = len(offsets) - 1
                total = np.bincount(rows, weights[ids], n) / np.maximum(np.bincount(rows, minlength=n), 1)
                parts.append(1 / (1 + np.exp(-(total + bias))))
            yield pa.record_batch([*batch.columns, pa.array(np.concatenate(parts))], names=schema.names)

    return docs.mapInArrow(apply, schema)


def held_out(id_column: str | Column) -> Column:
    """Whether a document is kept out of training: one in four, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % 4 == 2, F.lit(False))
