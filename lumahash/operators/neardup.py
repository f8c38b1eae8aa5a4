"""Near-duplicate search over hash tables.

Pairs within t bits are found by multi-index hashing: cut each hash into
t + 1 bands; by the pigeonhole principle two hashes within t bits agree
exactly on at least one band, so an equi-join on (band, band value) yields
every candidate and the exact bit distance filters them.  A pair found in
several bands is kept only from the first band on which it agrees, so no
distinct-shuffle is needed.

Hashes are deduplicated before the band join: identical hashes (copies,
re-reads, a camera's repeated frames) meet once as a hash, and only the
final expansion back to picture ids produces the per-picture pairs, which
are the result itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lumahash.functions import hashes as H
from lumahash.operators.skew import salted_join
from lumahash.runtime import materialize

HASH_BITS = 256


def band_layout(nbands: int, nbits: int = HASH_BITS) -> list[tuple[int, int]]:
    """(start, width) of each band; widths differ by at most one bit."""
    base, extra = divmod(nbits, nbands)
    layout, start = [], 0
    for b in range(nbands):
        width = base + (1 if b < extra else 0)
        layout.append((start, width))
        start += width
    return layout


def _word_bits(words: Column, start: int, width: int) -> Column:
    """Unsigned value of positions start .. start+width-1 of a hash held as
    big-endian 64-bit words (width <= 63; may span two words)."""
    i, off = divmod(start, 64)
    if off + width <= 64:
        shifted = F.shiftrightunsigned(words[i], 64 - off - width)
        return shifted.bitwiseAND(F.lit((1 << width) - 1).cast("bigint"))
    head = 64 - off
    tail = width - head
    high = F.shiftleft(words[i].bitwiseAND(F.lit((1 << head) - 1).cast("bigint")), tail)
    return high.bitwiseOR(F.shiftrightunsigned(words[i + 1], 64 - tail))


def band_values_of_words(words: str | Column, nbands: int, nbits: int = HASH_BITS) -> Column:
    """array<bigint> of band values from the hash's 64-bit words (whole-word
    hashes, nbits a multiple of 64), band b at index b."""
    w = F.col(words) if isinstance(words, str) else words
    return F.array(*[_word_bits(w, s, width) for s, width in band_layout(nbands, nbits)])


def band_values(hex_col: str | Column, nbands: int, nbits: int = HASH_BITS) -> Column:
    """array<bigint> of the band values of a hex hash, band b at index b."""
    h = F.col(hex_col) if isinstance(hex_col, str) else hex_col
    return band_values_of_words(H.hex_to_words(h), nbands, nbits)


def _first_common_band(left: Column, right: Column) -> Column:
    return F.array_position(F.zip_with(left, right, lambda x, y: x == y), F.lit(True)).cast("int") - 1


def banded_hashes(distinct_hashes: DataFrame, nbands: int, hex_col: str = "hash_hex",
                  words_col: str | None = None) -> DataFrame:
    """``h, words, vals``: each distinct hash with its 64-bit words and band
    values, computed once and written, so the join and the distance test read
    them instead of re-deriving them per band or per candidate.  Words already
    computed by the hash stage (``words_col``) are used as they are."""
    words = H.hex_to_words(hex_col) if words_col is None else F.col(words_col)
    prepared = distinct_hashes.select(F.col(hex_col).alias("h"), words.alias("words"))
    return materialize(prepared.select("h", "words", band_values_of_words("words", nbands).alias("vals")),
                       "banded_hashes")


def hash_pairs_within(distinct_hashes: DataFrame, t: int, nbands: int | None = None,
                      hex_col: str = "hash_hex", words_col: str | None = None) -> DataFrame:
    """Pairs of different hashes within t bits: ``h1 < h2, distance``.

    With ``nbands = t + 1`` (the default) the search is exact.  Fewer bands
    make a faster search that can miss pairs but never returns a false one.
    """
    nbands = nbands or t + 1
    banded = banded_hashes(distinct_hashes, nbands, hex_col, words_col).select(
        "h", "words", "vals", F.posexplode("vals").alias("band", "band_value"))
    left = banded.select(F.col("h").alias("h1"), F.col("words").alias("w1"), F.col("vals").alias("v1"),
                         "band", "band_value")
    right = banded.select(F.col("h").alias("h2"), F.col("words").alias("w2"), F.col("vals").alias("v2"),
                          "band", "band_value")
    cand = salted_join(left, right, ["band", "band_value"], salt_by="h1").where(F.col("h1") < F.col("h2"))
    cand = cand.where(_first_common_band(F.col("v1"), F.col("v2")) == F.col("band"))
    return (cand.select("h1", "h2", H.words_distance("w1", "w2").alias("distance"))
            .where(F.col("distance") <= t))


def near_duplicate_pairs(hashes: DataFrame, t: int = 8, nbands: int | None = None,
                         id_col: str = "picture_id", hex_col: str = "hash_hex",
                         words_col: str | None = None) -> DataFrame:
    """Every unordered pair of rows whose hashes differ in at most t bits:
    ``a_id < b_id, distance``.  Rows with identical hashes pair up too.
    ``words_col`` names the hashes' 64-bit words when the input has them."""
    if words_col is not None:
        distinct = hashes.select(F.col(hex_col).alias("hash_hex"), F.col(words_col).alias("words")).distinct()
        close = hash_pairs_within(distinct, t, nbands, words_col="words")
    else:
        distinct = hashes.select(F.col(hex_col).alias("hash_hex")).distinct()
        close = hash_pairs_within(distinct, t, nbands)
    hashes = hashes.select(F.col(id_col).alias("id"), F.col(hex_col).alias("h"))
    a = hashes.select(F.col("id").alias("id1"), F.col("h").alias("h1"))
    b = hashes.select(F.col("id").alias("id2"), F.col("h").alias("h2"))
    # Hashes shared by many rows are split across tasks on the id side.
    half = salted_join(a, close, ["h1"], salt_by="id1")
    across = (salted_join(b, half, ["h2"], salt_by="id2")
              .select(F.least("id1", "id2").alias("a_id"), F.greatest("id1", "id2").alias("b_id"), "distance"))
    same = (salted_join(a.withColumnRenamed("h1", "h"), b.withColumnRenamed("h2", "h"), ["h"], salt_by="id1")
            .where(F.col("id1") < F.col("id2"))
            .select(F.col("id1").alias("a_id"), F.col("id2").alias("b_id"), F.lit(0).alias("distance")))
    return across.unionByName(same).where(F.col("a_id") != F.col("b_id"))


def search_within(queries: DataFrame, corpus: DataFrame, t: int, keys: list[str],
                  query_id: str, corpus_id: str, hex_col: str = "hash_hex",
                  banded: bool = False) -> DataFrame:
    """Rows of ``corpus`` within t bits of each query hash, matched on ``keys``
    (for example the profile) as well: ``query_id, corpus_id, distance``.
    Exact, by the same t + 1 band join.  With ``banded=True`` both sides
    already carry ``words`` and ``vals`` (see :func:`with_bands`)."""
    nbands = t + 1

    def side(df, idc, tag):
        if not banded:
            df = materialize(with_bands(df.select(*keys, idc, hex_col), nbands, hex_col), "search_bands")
        return df.select(*keys, idc, F.col("words").alias("w" + tag), F.col("vals").alias("v" + tag),
                         F.posexplode("vals").alias("band", "band_value"))

    q = side(queries, query_id, "q")
    c = side(corpus, corpus_id, "c")
    cand = salted_join(c, q, keys + ["band", "band_value"], salt_by=corpus_id)
    cand = cand.where(_first_common_band(F.col("vq"), F.col("vc")) == F.col("band"))
    return (cand.select(query_id, corpus_id, H.words_distance("wq", "wc").alias("distance"))
            .where(F.col("distance") <= t))


def with_bands(df: DataFrame, nbands: int, hex_col: str = "hash_hex") -> DataFrame:
    """Add ``words`` (64-bit words) and ``vals`` (band values) of a hex hash column."""
    words = df.withColumn("words", H.hex_to_words(hex_col))
    return words.withColumn("vals", band_values_of_words("words", nbands))


def band_index(hashes: DataFrame, nbands: int = 8, id_col: str = "picture_id",
               hex_col: str = "hash_hex") -> DataFrame:
    """One row per hash and band: ``id, band, band_value`` (unsigned, big-endian)."""
    return hashes.select(F.col(id_col), F.posexplode(band_values(hex_col, nbands)).alias("band", "band_value")) \
        .select(id_col, F.col("band").cast("int").alias("band"), "band_value")


def connected_components(nodes: DataFrame, edges: DataFrame, node: str = "picture_id",
                         src: str = "a_id", dst: str = "b_id") -> DataFrame:
    """Label every node with the smallest node id of its connected component.

    Min-label propagation over the edges, each round followed by pointer
    jumping (a node adopts its label's label), which shortens long chains
    quickly.  Every round's labels are written to the checkpoint folder, so
    lineage stays short and a lost executor costs one round at most.
    Returns ``node, cluster_id``.
    """
    und = edges.select(F.col(src).alias("u"), F.col(dst).alias("v"))
    und = materialize(und.unionByName(und.select(F.col("v").alias("u"), F.col("u").alias("v"))), "cc_edges")
    labels = materialize(nodes.select(F.col(node).alias("id")).distinct()
                         .withColumn("label", F.col("id")), "cc_labels")
    while True:     # labels only get smaller, so this ends
        pushed = und.join(labels, und["u"] == labels["id"]).select(F.col("v").alias("id"), "label")
        merged = labels.select("id", "label").unionByName(pushed).groupBy("id").agg(F.min("label").alias("label"))
        hop = merged.select(F.col("id").alias("lid"), F.col("label").alias("label2"))
        old = labels.select(F.col("id").alias("oid"), F.col("label").alias("old"))
        jumped = (merged.join(hop, merged["label"] == hop["lid"], "left")
                  .select("id", F.least("label", F.coalesce("label2", "label")).alias("label"))
                  .join(old, F.col("id") == F.col("oid"))
                  .select("id", "label", (F.col("label") != F.col("old")).alias("changed")))
        labels = materialize(jumped, "cc_labels")
        if labels.where("changed").limit(1).count() == 0:
            break
    return labels.select(F.col("id").alias(node), F.col("label").alias("cluster_id"))
