"""Accuracy jobs over the human-labelled picture pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumahash.functions import hashes as H
from lumahash.operators import hashing, labels as L, neardup
from lumahash.runtime import materialize, prepare, scratch_path
from lumahash.sources.tables import read_table

NEAR_T = 8


def both_profile_hashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """``picture_id, precise, fast`` for every valid picture, from one pass over
    the pixels, written once because pair jobs join it on both sides."""
    pics = read_table(spark, data_dir, "pictures").select("picture_id", "image")
    both = hashing.hash_images_multi(pics, ("picture_id",), [("precise", "precise", 16), ("fast", "fast", 16)])
    return materialize(both.where(F.col("error").isNull()).drop("error"), "pair_hashes")


def labelled_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest label per unordered pair, both pictures valid, with both distances."""
    prepare(spark)
    latest = L.latest_labels(read_table(spark, data_dir, "pair_labels"))
    return L.attach_distances(latest, both_profile_hashes(spark, data_dir), "a_id", "b_id")


def pair_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precise and fast bit distance for every labelled pair row (null when a
    picture is missing or invalid)."""
    prepare(spark)
    pl = read_table(spark, data_dir, "pair_labels").select("pair_id", "left_id", "right_id")
    out = L.attach_distances(pl, both_profile_hashes(spark, data_dir), "left_id", "right_id", how="left")
    return out.select("pair_id", "precise_distance", "fast_distance")


def accuracy_by_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision and recall of 'same when distance <= t' for t = 0..128, per profile."""
    return L.accuracy_table(labelled_pairs(spark, data_dir))


def best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """The F1-best threshold per profile."""
    return L.best_thresholds(accuracy_by_threshold(spark, data_dir))


def distance_histogram_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance distribution of same and different pairs, per profile."""
    return L.distance_histogram(labelled_pairs(spark, data_dir)).select(
        "profile", F.col("same").cast("int").alias("same"), F.col("distance").cast("int").alias("distance"),
        "n_pairs")


def build_ground_truth(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Groups of pictures that show the same image, from chains of pairs that the
    raters' latest labels call the same.  Pairs labelled different within a group
    are counted, and written apart for review."""
    prepare(spark)
    pairs = materialize(L.latest_labels(read_table(spark, data_dir, "pair_labels")), "judged_pairs")
    members = pairs.select(F.explode(F.array("a_id", "b_id")).alias("picture_id")).distinct()
    groups = neardup.connected_components(members, pairs.where("same = 1")).withColumnRenamed("cluster_id", "group_id")
    side = lambda name: groups.select(F.col("picture_id").alias(name + "_id"), F.col("group_id").alias(name + "_group"))
    path = out_path or scratch_path(spark, "contradictions")
    (pairs.where("same = 0").join(side("a"), "a_id").join(side("b"), "b_id").where("a_group = b_group")
     .select("a_id", "b_id", F.col("a_group").alias("group_id")).write.mode("overwrite").parquet(path))
    found = spark.read.parquet(path).groupBy("group_id").agg(F.count(F.lit(1)).alias("n_contradictions"))
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("n_members")).join(found, "group_id", "left")
    return groups.join(sizes, "group_id").select(
        "picture_id", "group_id", "n_members", F.coalesce("n_contradictions", F.lit(0)).alias("n_contradictions"))


def label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs whose raters disagree, for relabelling."""
    return L.label_conflicts(read_table(spark, data_dir, "pair_labels"))


def labelled_errors_at_threshold(spark: SparkSession, data_dir: str, t: int = NEAR_T) -> DataFrame:
    """Labelled pairs misjudged by 'same when precise distance <= t'."""
    pairs = labelled_pairs(spark, data_dir)
    kind = (F.when((F.col("same") == 0) & (F.col("precise_distance") <= t), F.lit("false_match"))
            .when((F.col("same") == 1) & (F.col("precise_distance") > t), F.lit("missed_match")))
    return (pairs.withColumn("kind", kind).where(F.col("kind").isNotNull())
            .select("a_id", "b_id", "same", F.col("precise_distance").alias("distance"), "kind"))


FEATURES = ("x_precise", "x_fast", "x_average", "x_difference", "x_mirror", "x_best")


def _pair_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled pairs with distances of several hashes of the two pictures:
    precise, fast, average, difference, and a mirror-aware precise distance
    (the closer of the two pictures' precise hashes against the other's
    mirrored one), since mirrored copies count as the same picture."""
    from pyspark.ml.feature import VectorAssembler

    pics = read_table(spark, data_dir, "pictures").select("picture_id", "image")
    names = ("precise", "fast", "average", "difference", "precise_mirror")
    hashed = materialize(hashing.hash_algorithms(pics).where(F.col("error").isNull()).drop("error"),
                         "classifier_hashes")
    latest = L.latest_labels(read_table(spark, data_dir, "pair_labels"))
    left = hashed.select(F.col("picture_id").alias("a_id"), *[F.col(n).alias("l_" + n) for n in names])
    right = hashed.select(F.col("picture_id").alias("b_id"), *[F.col(n).alias("r_" + n) for n in names])
    pairs = latest.join(left, "a_id").join(right, "b_id")
    d = {n: H.hex_distance("l_" + n, "r_" + n).cast("double") for n in ("precise", "fast", "average", "difference")}
    mirror = F.least(H.hex_distance("l_precise", "r_precise_mirror"),
                     H.hex_distance("l_precise_mirror", "r_precise")).cast("double")
    df = pairs.select("a_id", "b_id", "same",
                      d["precise"].alias("x_precise"), d["fast"].alias("x_fast"),
                      d["average"].alias("x_average"), d["difference"].alias("x_difference"),
                      mirror.alias("x_mirror"), F.least(d["precise"], mirror).alias("x_best"))
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(df)


def pair_match_classifier(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Logistic regression on hash distances of the two pictures (see
    :func:`_pair_features`), trained on the pairs with (a_id + b_id) mod 4 != 0
    and scored on the held-out rest.  The fitted model is saved for reuse."""
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.functions import vector_to_array

    prepare(spark)
    pairs = materialize(_pair_features(spark, data_dir)
                        .withColumn("held_out", ((F.col("a_id") + F.col("b_id")) % 4) == 0)
                        .withColumn("label", F.col("same").cast("double")), "classifier_pairs")
    train = pairs.where(~F.col("held_out"))
    model = LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01,
                               standardization=True, maxIter=100).fit(train)
    path = model_path or scratch_path(spark, "pair_model")
    model.write().overwrite().save(path)
    scored = model.transform(pairs.where(F.col("held_out")))
    return scored.select("a_id", "b_id", vector_to_array("probability")[1].alias("p_same"))


ALGORITHMS = ("precise", "fast", "average", "difference")


def compare_hash_algorithms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of 256-bit image hashes on the labelled pairs: the precise
    and fast perceptual hashes against an average hash and a difference hash
    computed from the same pixels, plus the precise hash compared mirror-aware
    (the smaller distance to the other picture or to its mirror image).  Per
    algorithm: pairs used, ROC AUC of -distance, and the F1-best threshold
    with its precision and recall."""
    prepare(spark)
    pics = read_table(spark, data_dir, "pictures").select("picture_id", "image")
    hashed = materialize(hashing.hash_algorithms(pics).where(F.col("error").isNull()).drop("error"),
                         "algorithm_hashes")
    latest = L.latest_labels(read_table(spark, data_dir, "pair_labels"))
    names = ALGORITHMS + ("precise_mirror",)
    left = hashed.select(F.col("picture_id").alias("a_id"), *[F.col(a).alias("l_" + a) for a in names])
    right = hashed.select(F.col("picture_id").alias("b_id"), *[F.col(a).alias("r_" + a) for a in names])
    pairs = latest.join(left, "a_id").join(right, "b_id")
    mirror_aware = F.least(H.hex_distance("l_precise", "r_precise"), H.hex_distance("l_precise", "r_precise_mirror"),
                           H.hex_distance("l_precise_mirror", "r_precise"))
    long = pairs.select("same", F.explode(F.array(*[
        F.struct(F.lit(a).alias("profile"), H.hex_distance("l_" + a, "r_" + a).alias("distance"))
        for a in ALGORITHMS], F.struct(F.lit("precise_mirror_aware").alias("profile"),
                                       mirror_aware.alias("distance")))).alias("d")).select("d.profile", "same", "d.distance")
    hist = materialize(long.groupBy("profile", "same", "distance").agg(F.count(F.lit(1)).alias("n_pairs")),
                       "algorithm_histogram")
    best = L.best_thresholds(L.accuracy_from_histogram(hist, ALGORITHMS + ("precise_mirror_aware",), 256))
    auc = L.roc_auc_from_histogram(hist)
    return (best.join(auc, "profile", "left")
            .select(F.col("profile").alias("algorithm"), "n_pairs", "auc",
                    F.col("threshold").alias("best_threshold"), F.col("f1").alias("best_f1"),
                    "precision", "recall"))
