"""Human-labelled picture pairs and the accuracy of hash-distance decisions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumahash.functions import hashes as H

PROFILES = ("precise", "fast")
MAX_THRESHOLD = 128


def unordered(labels: DataFrame) -> DataFrame:
    """Add ``a_id`` (smaller id) and ``b_id`` (larger) so reversed rows group together."""
    return (labels.withColumn("a_id", F.least("left_id", "right_id"))
            .withColumn("b_id", F.greatest("left_id", "right_id")))


def latest_labels(labels: DataFrame) -> DataFrame:
    """One row per unordered pair: the latest label (ties by larger pair_id),
    then pairs with a null label or naming one picture twice are dropped."""
    last = F.max(F.struct("labelled_at", "pair_id", "same"))
    return (unordered(labels).groupBy("a_id", "b_id").agg(last.alias("last"))
            .select("a_id", "b_id", F.col("last.same").cast("int").alias("same"))
            .where(F.col("same").isNotNull() & (F.col("a_id") != F.col("b_id"))))


def attach_distances(pairs: DataFrame, hashes: DataFrame, left: str, right: str, how: str = "inner") -> DataFrame:
    """Join both pictures' hashes (``picture_id, precise, fast``) and add
    ``precise_distance`` and ``fast_distance``."""
    hl = hashes.select(F.col("picture_id").alias(left), F.col("precise").alias("p1"), F.col("fast").alias("f1"))
    hr = hashes.select(F.col("picture_id").alias(right), F.col("precise").alias("p2"), F.col("fast").alias("f2"))
    return (pairs.join(hl, left, how).join(hr, right, how)
            .withColumn("precise_distance", H.hex_distance("p1", "p2"))
            .withColumn("fast_distance", H.hex_distance("f1", "f2"))
            .drop("p1", "p2", "f1", "f2"))


def long_distances(pairs: DataFrame) -> DataFrame:
    """One row per pair and profile: ``profile, same, distance``."""
    return pairs.select(
        "same",
        F.explode(F.array(
            F.struct(F.lit("precise").alias("profile"), F.col("precise_distance").alias("distance")),
            F.struct(F.lit("fast").alias("profile"), F.col("fast_distance").alias("distance")),
        )).alias("d")).select("d.profile", "same", "d.distance")


def distance_histogram(pairs: DataFrame) -> DataFrame:
    """Pairs per profile, label and distance."""
    return (long_distances(pairs).groupBy("profile", "same", "distance")
            .agg(F.count(F.lit(1)).alias("n_pairs")))


def accuracy_table(pairs: DataFrame, max_threshold: int = MAX_THRESHOLD) -> DataFrame:
    """tp, fp, fn, tn, precision and recall per profile and threshold 0..max.

    Works from the distance histogram (at most 2 x 2 x 257 rows), so the cost
    does not depend on the number of pairs beyond one aggregation."""
    return accuracy_from_histogram(distance_histogram(pairs), PROFILES, max_threshold)


def accuracy_from_histogram(hist: DataFrame, profiles=PROFILES, max_threshold: int = MAX_THRESHOLD) -> DataFrame:
    """The accuracy table from ``profile, same, distance, n_pairs`` counts."""
    spark = hist.sparkSession
    # A pair at distance d is predicted 'same' for every threshold t >= d.
    cum = (hist.where(F.col("distance") <= max_threshold)
           .select("profile", "same", "n_pairs",
                   F.explode(F.sequence(F.col("distance"), F.lit(max_threshold))).alias("threshold"))
           .groupBy("profile", "threshold")
           .agg(F.sum(F.when(F.col("same") == 1, F.col("n_pairs"))).alias("tp"),
                F.sum(F.when(F.col("same") == 0, F.col("n_pairs"))).alias("fp")))
    totals = hist.groupBy("profile").agg(
        F.sum(F.when(F.col("same") == 1, F.col("n_pairs"))).alias("n_same"),
        F.sum(F.when(F.col("same") == 0, F.col("n_pairs"))).alias("n_diff"))
    grid = (spark.range(1)
            .select(F.explode(F.array(*[F.lit(p) for p in profiles])).alias("profile"))
            .select("profile", F.explode(F.sequence(F.lit(0), F.lit(max_threshold))).alias("threshold")))
    zero = F.lit(0).cast("long")
    return (grid.join(F.broadcast(totals), "profile", "left").join(F.broadcast(cum), ["profile", "threshold"], "left")
            .select("profile", F.col("threshold").cast("int").alias("threshold"),
                    F.coalesce("tp", zero).alias("tp"), F.coalesce("fp", zero).alias("fp"),
                    (F.coalesce("n_same", zero) - F.coalesce("tp", zero)).alias("fn"),
                    (F.coalesce("n_diff", zero) - F.coalesce("fp", zero)).alias("tn"))
            .withColumn("precision", F.when(F.col("tp") + F.col("fp") > 0,
                                            F.col("tp") / (F.col("tp") + F.col("fp"))))
            .withColumn("recall", F.when(F.col("tp") + F.col("fn") > 0,
                                         F.col("tp") / (F.col("tp") + F.col("fn")))))


def best_thresholds(accuracy: DataFrame) -> DataFrame:
    """Per profile, the threshold with the greatest F1 (ties by smaller threshold)."""
    from pyspark.sql import Window

    denom = 2 * F.col("tp") + F.col("fp") + F.col("fn")
    scored = accuracy.withColumn("f1", F.when(denom > 0, 2 * F.col("tp") / denom))
    rank = Window.partitionBy("profile").orderBy(F.col("f1").desc_nulls_last(), F.col("threshold").asc())
    return (scored.withColumn("_r", F.row_number().over(rank)).where(F.col("_r") == 1)
            .select("profile", "threshold", "f1", "precision", "recall",
                    (F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn")).alias("n_pairs")))


def label_conflicts(labels: DataFrame) -> DataFrame:
    """Pairs labelled both 1 and 0 (null labels ignored), with label and labeller counts."""
    return (unordered(labels).where(F.col("same").isNotNull())
            .groupBy("a_id", "b_id")
            .agg(F.count(F.when(F.col("same") == 1, 1)).alias("n_same"),
                 F.count(F.when(F.col("same") == 0, 1)).alias("n_different"),
                 F.countDistinct("labeller").alias("n_labellers"))
            .where((F.col("n_same") > 0) & (F.col("n_different") > 0)))


def roc_auc_from_histogram(hist: DataFrame) -> DataFrame:
    """ROC AUC of the score -distance per profile: the chance that a same pair
    is closer than a different pair, ties counting one half."""
    from pyspark.sql import Window

    pos = F.when(F.col("same") == 1, F.col("n_pairs")).otherwise(0)
    neg = F.when(F.col("same") == 0, F.col("n_pairs")).otherwise(0)
    by_d = hist.groupBy("profile", "distance").agg(F.sum(pos).alias("p"), F.sum(neg).alias("n"))
    farther = Window.partitionBy("profile").orderBy(F.col("distance").desc()) \
        .rowsBetween(Window.unboundedPreceding, -1)
    scored = by_d.withColumn("n_farther", F.coalesce(F.sum("n").over(farther), F.lit(0)))
    return (scored.groupBy("profile")
            .agg(F.sum(F.col("p") * (F.col("n_farther") + 0.5 * F.col("n"))).alias("wins"),
                 F.sum("p").alias("P"), F.sum("n").alias("N"))
            .select("profile", F.when((F.col("P") > 0) & (F.col("N") > 0),
                                      F.col("wins") / (F.col("P") * F.col("N"))).alias("auc")))
