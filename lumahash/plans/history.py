"""What each path of the corpus showed, and when."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumahash.functions import hashes as H
from lumahash.operators.ordering import earlier_in_group, previous_in_group
from lumahash.plans.events import distinct_events
from lumahash.plans.fingerprints import precise_hashes
from lumahash.runtime import materialize, prepare, scratch_path
from lumahash.sources.tables import read_table

NEAR_T = 8
ORDER = ["event_time", "event_id"]


def periods(events: DataFrame, hashes: DataFrame, t: int = NEAR_T) -> DataFrame:
    """Periods in which a path showed the same picture.

    ``events`` has one row per event; ``hashes`` has ``picture_id, hash`` (64-bit
    words) of the valid pictures.  A version whose hash is within t bits of the
    version just before belongs to the same period; a deletion ends a period.

    Only events at which a period starts or ends matter for its bounds, so those
    are found first, each from the event before it.  Then each one meets the one
    before it, and the versions between the two are the difference of their
    running counts.  All of this works on (path, day) pieces, so a path that is
    rewritten all the time is spread over many tasks.
    """
    day = F.to_date("event_time")
    deleted = F.col("action") == "deleted"
    seen = (events.select("path", *ORDER, "picture_id", deleted.alias("deleted")).join(hashes, "picture_id", "left")
            .withColumn("state", F.struct("deleted", "hash")))
    steps = previous_in_group(seen, "path", ORDER, "state", day, out="last")
    same = ~F.col("last.deleted") & (H.words_distance("hash", "last.hash") <= t)
    steps = steps.select("path", *ORDER, "picture_id", "deleted", (F.col("deleted") | ~F.coalesce(same, F.lit(False))).alias("bound"))
    steps = earlier_in_group(steps, "path", ORDER, ~F.col("deleted"), day, out="versions")
    mark = F.struct("deleted", "event_id", "picture_id", "event_time", "versions")
    steps = materialize(steps.withColumn("mark", F.when(F.col("bound"), mark)), "history_steps")

    columns = lambda start, end, versions: [
        "path", start["event_id"].alias("first_event_id"), start["picture_id"].alias("picture_id"),
        start["event_time"].alias("valid_from"), end.alias("valid_to"), (versions - start["versions"]).alias("n_versions")]
    bounds = previous_in_group(steps.where("bound").select("path", *ORDER, "versions", "mark"), "path", ORDER, "mark", day, out="start")
    ended = bounds.where(F.col("has_prev") & ~F.col("start.deleted")).select(
        *columns(F.col("start"), F.col("event_time"), F.col("versions")))
    last = steps.groupBy("path").agg(
        F.max(F.when(F.col("bound"), F.struct(*ORDER, "mark"))).alias("last"), F.sum((~F.col("deleted")).cast("long")).alias("versions"))
    open_ = last.where("not last.mark.deleted").select(
        *columns(F.col("last.mark"), F.lit(None).cast("timestamp_ntz"), F.col("versions")))
    return ended.unionByName(open_)


def picture_history(spark: SparkSession, data_dir: str, t: int = NEAR_T, out_path: str | None = None) -> DataFrame:
    """Write and return the history table: one row per path and period, open
    periods with a null ``valid_to``.  What a path showed at a moment is the row
    with ``valid_from <= moment < valid_to``."""
    prepare(spark)
    hashes = precise_hashes(spark, data_dir, words=True).select("picture_id", "hash")
    events = distinct_events(read_table(spark, data_dir, "file_events"))
    path = out_path or scratch_path(spark, "picture_history")
    periods(events, hashes, t).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
