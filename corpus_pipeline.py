"""From raw documents to token files: quality, near-duplicates, benchmark copies, source mix, tokens.

Every stage takes (spark, docs, data folder) and returns a DataFrame. All but
the last return the columns of ``documents``, with the rows that the next stage
works on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costlayer.llm import decontamination, mixing, quality_rules, simhash, token_files
from costlayer.llm.queries import tokenizer_file
from costlayer.llm.tables import read, saved
from costlayer.session import new_run_dir


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    packed = docs.select("text", F.struct("*").alias("row"))
    judged = quality_rules.judged(saved(quality_rules.with_counts(packed).drop("text"), "pipeline"))
    return judged.where("kept").select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near copies."""
    marked = simhash.with_fingerprints(docs.select("text", F.struct("*").alias("row"))).select("row", "fingerprint")
    # numbered once and stored, so that one of several rows with the same doc_id can be told from the others
    marked = saved(marked.withColumn("number", F.monotonically_increasing_id()), "pipeline")
    groups = simhash.near_duplicates(marked.select(F.col("number").alias("doc_id"), "fingerprint"))
    of = groups.select(F.col("doc_id").alias("number"), F.col("component_id").alias("of"))
    first = marked.select("number", "row.doc_id").join(of, "number")
    order = F.struct(F.col("doc_id").isNull(), F.col("doc_id"), F.col("number"))
    first = first.groupBy("of").agg(F.min_by("number", order).alias("number"))
    return marked.join(first, "number", "left_semi").select("row.*")


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that contain a benchmark item."""
    digest = F.xxhash64("text").alias("digest")  # tells rows without a doc_id, or with the same one, apart
    found = decontamination.contaminated(docs.select("doc_id", digest, "text"), read(spark, data_dir, "benchmark"), ("doc_id", "digest"))
    found = found.select(F.col("doc_id").alias("found_id"), F.col("digest").alias("found_digest")).distinct()
    same = F.col("doc_id").eqNullSafe(F.col("found_id")) & (F.xxhash64("text") == F.col("found_digest"))
    return docs.join(found, same, "left_anti")


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat documents so that large sources weigh less, and put them in random order."""
    return mixing.mixed(docs).select(*docs.columns)


def write_token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write the token ids of every document in random order and return where each lies, read from the files.

    Every row is placed on its own, so the copies of a document lie far apart.
    """
    path = new_run_dir(spark, "token-ids")
    token_files.write_tokens(docs, path, tokenizer_file(), order=[F.xxhash64(F.monotonically_increasing_id())])
    return token_files.with_checksums(token_files.read_tokens(spark, path))


STAGES = [
    ("quality rules", keep_good),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_copies),
    ("source mix", mix_sources),
    ("token files", write_token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take ``documents`` through all stages, each written as Parquet and read back by the next."""
    docs = read(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), "pipeline")
    return docs
