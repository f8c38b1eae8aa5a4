"""Near-duplicate jobs: pairs, clusters, deduplication, album reposts and the band index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumahash.functions import hashes as H
from lumahash.operators import hashing, neardup
from lumahash.operators.skew import salted_join
from lumahash.plans.fingerprints import precise_hashes
from lumahash.runtime import materialize, prepare, scratch_path
from lumahash.sources import sinks
from lumahash.sources.tables import read_table

NEAR_T = 8          # near-duplicate threshold in bits
APPROX_BANDS = 6    # bands of the faster search: exact up to 5 bits; see approx_near_duplicate_pairs


def _hashes(spark: SparkSession, data_dir: str, keys=("picture_id",)) -> DataFrame:
    """Precise hashes of the valid pictures, written once because the band
    join and the id expansion read them several times."""
    return materialize(precise_hashes(spark, data_dir, keys=keys, words=True), "precise_hashes")


def near_duplicate_pairs(spark: SparkSession, data_dir: str, t: int = NEAR_T) -> DataFrame:
    """Every pair of valid pictures whose precise hashes differ in at most t bits."""
    prepare(spark)
    return neardup.near_duplicate_pairs(_hashes(spark, data_dir), t, words_col="hash")


def approx_near_duplicate_pairs(spark: SparkSession, data_dir: str, t: int = NEAR_T,
                                nbands: int = APPROX_BANDS) -> DataFrame:
    """Near-duplicate pairs from a cheaper band join: 6 bands of 42 or 43 bits
    instead of the exact join's 9 of 28 or 29, so a third fewer rows meet and
    chance meetings are thousands of times rarer.  Every pair returned is exact;
    pairs with a differing bit in every band are missed.  Measured on 496 pairs
    within 8 bits, 99.4 % were found, and 98.5 % of those with different hashes."""
    prepare(spark)
    return neardup.near_duplicate_pairs(_hashes(spark, data_dir), t, nbands=nbands, words_col="hash")


def _distinct(hashes: DataFrame) -> DataFrame:
    """One row per different hash, named by its smallest picture id."""
    return materialize(hashes.groupBy("hash_hex").agg(F.min("picture_id").alias("first_id"), F.first("hash").alias("hash")),
                       "distinct_hashes")


def _clusters(spark: SparkSession, data_dir: str, t: int, keys=("picture_id",)):
    """Clusters are found among distinct hashes; copies join their hash afterwards."""
    hashes = _hashes(spark, data_dir, keys)
    distinct = _distinct(hashes)
    close = neardup.hash_pairs_within(distinct, t, words_col="hash")
    ids = distinct.select("hash_hex", "first_id")
    edges = (close.join(ids.toDF("h1", "a_id"), "h1").join(ids.toDF("h2", "b_id"), "h2").select("a_id", "b_id"))
    labels = neardup.connected_components(ids.select(F.col("first_id").alias("picture_id")), edges)
    named = materialize(ids.join(labels.withColumnRenamed("picture_id", "first_id"), "first_id")
                        .select("hash_hex", "cluster_id"), "hash_clusters")
    members = hashes.select("picture_id", "hash_hex").join(named, "hash_hex").select("picture_id", "cluster_id")
    sizes = members.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return hashes, members.join(sizes, "cluster_id").select("picture_id", "cluster_id", "cluster_size")


def near_duplicate_clusters(spark: SparkSession, data_dir: str, t: int = NEAR_T) -> DataFrame:
    """Connected groups of near-duplicates; cluster_id is the smallest member id."""
    prepare(spark)
    return _clusters(spark, data_dir, t)[1]


def dedupe_corpus(spark: SparkSession, data_dir: str, t: int = NEAR_T, out_path: str | None = None) -> DataFrame:
    """One kept picture per cluster (earliest ingest, ties by smaller id), and
    the deduplicated picture table holding only the kept rows."""
    prepare(spark)
    pics = read_table(spark, data_dir, "pictures")
    _, clusters = _clusters(spark, data_dir, t)
    ingested = pics.select("picture_id", "ingested_at")
    first = F.min(F.struct("ingested_at", "picture_id"))
    summary = materialize(
        clusters.join(ingested, "picture_id").groupBy("cluster_id")
        .agg(first.alias("keep"), F.count(F.lit(1)).alias("n_members"))
        .select("cluster_id", F.col("keep.picture_id").alias("keep_id"), "n_members",
                (F.col("n_members") - 1).alias("n_dropped"),
                F.col("keep.ingested_at").alias("first_ingested_at")),
        "dedupe_summary")
    path = out_path or scratch_path(spark, "deduplicated")
    kept = sinks.semi_join_keys(pics, summary.select(F.col("keep_id").alias("picture_id")), "picture_id")
    kept.write.mode("overwrite").parquet(path)
    return summary


def cross_album_reposts(spark: SparkSession, data_dir: str, t: int = NEAR_T) -> DataFrame:
    """Near-duplicate pairs across two different known albums, per album pair."""
    prepare(spark)
    hashes = _hashes(spark, data_dir, keys=("picture_id", "album_id"))
    albums = read_table(spark, data_dir, "albums").select("album_id")
    # Pictures are counted per hash and album, and the counts multiplied.
    placed = materialize(hashes.join(albums, "album_id", "left_semi").groupBy("hash_hex", "album_id")
                         .agg(F.count(F.lit(1)).alias("n")), "placed")
    a, b = placed.toDF("h1", "album_1", "n1"), placed.toDF("h2", "album_2", "n2")
    close = neardup.hash_pairs_within(_distinct(hashes), t, words_col="hash")
    across = close.join(a, "h1").join(b, "h2").where(F.col("album_1") != F.col("album_2"))
    same = a.join(b, (F.col("h1") == F.col("h2")) & (F.col("album_1") < F.col("album_2"))).withColumn("distance", F.lit(0))
    columns = [F.least("album_1", "album_2").alias("album_a"), F.greatest("album_1", "album_2").alias("album_b"),
               (F.col("n1") * F.col("n2")).alias("n"), "distance"]
    return (across.select(*columns).unionByName(same.select(*columns)).groupBy("album_a", "album_b")
            .agg(F.sum("n").alias("n_pairs"), F.min("distance").alias("min_distance")))


def hash_band_index(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Lookup index of 8 bands of 32 bits per valid picture, written
    partitioned by band; hashes within 7 bits share a band value."""
    prepare(spark)
    index = neardup.band_index(precise_hashes(spark, data_dir), nbands=8)
    path = out_path or scratch_path(spark, "band_index")
    index.write.mode("overwrite").partitionBy("band").parquet(path)
    return spark.read.parquet(path).select("picture_id", F.col("band").cast("int"), "band_value")


def nearest_neighbours_within(spark: SparkSession, data_dir: str, k: int = 5, t: int = NEAR_T) -> DataFrame:
    """For every valid picture, its k most similar other pictures among those
    within t bits (ties by smaller id): ``picture_id, rank, neighbour_id,
    distance``.  Exact, and ranked per distinct hash before pictures join;
    pictures with no neighbour within t have no rows."""
    from pyspark.sql import Window

    prepare(spark)
    hashes = _hashes(spark, data_dir)
    ranked = lambda by, *order: F.row_number().over(Window.partitionBy(by).orderBy(*order))
    # The k + 1 smallest ids of a hash stand for all its pictures: no picture needs more of them.
    few = (hashes.select("hash_hex", F.col("picture_id").alias("neighbour_id"))
           .withColumn("n", ranked("hash_hex", "neighbour_id")).where(F.col("n") <= k + 1).drop("n"))
    few = materialize(few, "few_per_hash")
    close = materialize(neardup.hash_pairs_within(_distinct(hashes), t, words_col="hash"), "close_hashes")
    both = close.select("h1", "h2", "distance").unionByName(close.select(F.col("h2").alias("h1"), F.col("h1").alias("h2"), "distance"))
    near = (both.join(few.withColumnRenamed("hash_hex", "h2"), "h2").select(F.col("h1").alias("hash_hex"), "neighbour_id", "distance")
            .unionByName(few.withColumn("distance", F.lit(0))))
    near = near.withColumn("n", ranked("hash_hex", "distance", "neighbour_id")).where(F.col("n") <= k + 1).drop("n")
    return (hashes.select("picture_id", "hash_hex").join(materialize(near, "near_hashes"), "hash_hex")
            .where("picture_id != neighbour_id").withColumn("rank", ranked("picture_id", "distance", "neighbour_id"))
            .where(F.col("rank") <= k).select("picture_id", "rank", "neighbour_id", "distance"))


def find_turned_copies(spark: SparkSession, data_dir: str, t: int = NEAR_T) -> DataFrame:
    """Pairs of pictures of which one is close to the other only after mirroring
    or turning it: ``a_id < b_id``, and the form of b that comes closest to a."""
    prepare(spark)
    pics = read_table(spark, data_dir, "pictures").select("picture_id", "image")
    forms = materialize(hashing.turned_hashes(pics), "turned_hashes")
    plain = (F.col("degrees") == 0) & ~F.col("mirrored")
    own = forms.where(plain).select(F.col("picture_id").alias("a_id"), F.col("hash_hex").alias("a_hash"))
    turned = forms.where(~plain).select(F.col("picture_id").alias("b_id"), "mirrored", "degrees", F.col("hash_hex").alias("form_hash"))
    turned = materialize(turned.join(own.toDF("b_id", "b_hash"), "b_id"), "turned_forms")
    # Hashes meet as hashes, however many pictures share them.
    as_query = lambda hashes, name: hashes.select(F.col(name), F.col(name).alias("hash_hex"), F.lit(0).alias("all")).distinct()
    close = neardup.search_within(as_query(turned, "form_hash"), as_query(own, "a_hash"), t, ["all"], "form_hash", "a_hash")
    best = F.min(F.struct("distance", "mirrored", "degrees")).alias("best")
    found = (salted_join(turned, materialize(close, "close_forms"), ["form_hash"], salt_by="b_id")
             .where(H.hex_distance("a_hash", "b_hash") > t).groupBy("a_hash", "b_id").agg(best))
    return (salted_join(found, own, ["a_hash"], salt_by="b_id").where("a_id < b_id")
            .select("a_id", "b_id", "best.mirrored", "best.degrees", "best.distance"))
