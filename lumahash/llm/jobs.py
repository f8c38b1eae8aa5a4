"""The operators of this package applied to whole tables, one function per job."""

from __future__ import annotations

import os
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumahash.llm import quality
from lumahash.llm.decontaminate import contaminated
from lumahash.llm.divergence import source_divergence
from lumahash.llm.neighbours import nearest
from lumahash.llm.packing import pack_documents
from lumahash.llm.setjoin import near_duplicate_classes
from lumahash.llm.substrings import remove_repeats
from lumahash.llm.suffixes import remove_repeated_strings
from lumahash.llm.warc import SMALLEST_SHARED, read_records, write_archives
from lumahash.llm.whitening import whiten
from lumahash.runtime import materialize, scratch_path


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pack_training_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's tokens in sequences of at most 2048."""
    return pack_documents(table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"))


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages of 35 or more words that
    occur elsewhere, as word counts and a digest of the text."""
    kept = remove_repeats(table(spark, data_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


GOOD = 0.7   # a document with at least this score counts as good


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that each document is of good quality, learned from the
    labelled documents that are not held out."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    labels = table(spark, data_dir, "labels").where(~quality.held_out("doc_id"))
    scored = quality.score(docs, quality.fit(docs, labels))
    return scored.select("doc_id", quality.held_out("doc_id").alias("held_out"), "score",
                         (F.col("score") >= GOOD).cast("int").alias("predicted"))


def link_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class of near-duplicates and number of links of every document."""
    return near_duplicate_classes(table(spark, data_dir, "documents"))


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, and how much of it."""
    return contaminated(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page to WARC archives, read them back, and report each page's record."""
    index = write_archives(table(spark, data_dir, "pages"), scratch_path(spark, "archives"))
    records = read_records(index).select(
        "page_id", "record_type", "refers_to", "payload_digest", F.octet_length("payload").cast("bigint").alias("size"),
        F.sha2("payload", 256).alias("read_digest"))
    records = materialize(records, "records")
    # A revisit's payload is that of the response with its digest, as read.
    full = (records.where(f"record_type = 'response' and size >= {SMALLEST_SHARED}")
            .groupBy(F.col("read_digest").alias("full_digest")).agg(F.max("size").alias("full_size")))
    revisits = records.where("record_type = 'revisit'").join(
        materialize(full, "payloads"), F.col("payload_digest") == F.col("full_digest"), "left")
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return (records.where("record_type = 'response'")
            .select("page_id", F.col("size").alias("payload_bytes"), F.col("read_digest").alias("payload_digest"), "record_type", "refers_to")
            .unionByName(revisits.select("page_id", F.col("full_size").alias("payload_bytes"),
                                         F.col("full_digest").alias("payload_digest"), "record_type", "refers_to")).select(columns))


def find_nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth one."""
    vectors = table(spark, data_dir, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 50 = 0"))


def remove_repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without strings of 400 bytes that occur
    elsewhere, as byte counts and a digest."""
    docs = remove_repeated_strings(table(spark, data_dir, "documents").select("doc_id", "text"))
    lost = F.aggregate("removed.length", F.lit(0).cast("bigint"), lambda total, length: total + length)
    return docs.select("doc_id", "n_bytes", lost.alias("n_removed"), F.size("removed").cast("bigint").alias("n_spans"),
                       F.sha2("kept", 256).alias("kept_sha256"))


def audit_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the sources of each language differ in the words they use."""
    return source_divergence(table(spark, data_dir, "documents"))


def whiten_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding along the table's leading components, scaled to unit variance."""
    found = whiten(table(spark, data_dir, "embeddings"))
    return found.withColumn("deviation", F.col("deviation").cast("bigint"))


def divergence_sql() -> str:
    """DuckDB SQL that states the result of :func:`audit_sources`."""
    return resources.files(__package__).joinpath("source_divergence.sql").read_text()
