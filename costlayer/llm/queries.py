"""Named corpus jobs over a data folder; each takes (spark, data folder) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costlayer.llm import decontamination, divergence, html_text, language, mixing, quality_model, quality_rules, sharding, simhash, token_files, warc, whitening
from costlayer.llm.splits import held_out
from costlayer.llm.tables import read, saved
from costlayer.session import new_run_dir


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document its fingerprint in hexadecimal and the group of near copies it belongs to."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    prints = saved(simhash.with_fingerprints(docs).select("doc_id", "fingerprint"), "simhash")
    found = simhash.near_duplicates(prints)
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def tokenizer_file() -> str:
    """The tokenizer that the jobs encode with, in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents' token ids to ORC files; per document its place, length and checksum, read from them."""
    path = new_run_dir(spark, "token-ids")
    token_files.write_tokens(read(spark, data_dir, "documents"), path, tokenizer_file())
    return token_files.with_checksums(token_files.read_tokens(spark, path))


def benchmark_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, with the item and the words that match."""
    return decontamination.contaminated(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents repeated so that large sources weigh less and small ones more, in random order."""
    return mixing.mixed(read(spark, data_dir, "documents"))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text", "lang")
    found = language.identified(docs, language.learned_texts(docs))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every document, fitted to labels of three quarters of them."""
    docs, known = read(spark, data_dir, "documents"), ("n_chars",)
    machine = quality_model.fitted(docs, read(spark, data_dir, "labels"), metadata=known)
    found = quality_model.scored(docs, machine, metadata=known)
    return found.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document the counts that the quality rules look at and whether it is kept."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    counted = saved(quality_rules.with_counts(docs).drop("text"), "quality")
    first = ["doc_id", *quality_rules.COUNTS, "base_failed", "kept", "p_good"]
    return quality_rules.judged(counted).select(*first)


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document the shard that it was written to and the bytes of its text, read from the shards."""
    written = sharding.write_shards(read(spark, data_dir, "documents"), new_run_dir(spark, "shards"))
    return written.select("doc_id", "shard", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return html_text.extracted(read(spark, data_dir, "pages"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the web pages to WARC archives; per page its payload and the page it repeats, read from them."""
    path = new_run_dir(spark, "warc")
    warc.write_archives(read(spark, data_dir, "pages"), path)
    return warc.page_records(warc.captures(warc.read_records(spark, path)))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four leading whitened components of every embedding."""
    return whitening.whitened(read(spark, data_dir, "embeddings"))


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the word use of each source lies from that of the others in its language, and by which words."""
    return divergence.audited(read(spark, data_dir, "documents"))
