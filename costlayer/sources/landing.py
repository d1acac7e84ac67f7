"""The landing folder's file list: which files a dataset selects, and readiness."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costlayer.sources.delimited import dataset_of
from costlayer.specs import DATASETS

def name_matches(file_name: Column, pattern: str) -> Column:
    """Whether a file name fits ``pattern``, in which one ``*`` may stand for any text.

    Case counts, and ``/`` is an ordinary character. A pattern with more than
    one ``*`` raises a ValueError before any job runs.
    """
    if pattern.count("*") > 1:
        raise ValueError(f"{pattern!r} has more than one '*'; a file pattern may have one")
    like = re.sub(r"([\\%_])", r"\\\1", pattern).replace("*", "%")
    return file_name.like(like)


def select_files(files: DataFrame, pattern: str) -> DataFrame:
    """Names of the landed files that ``pattern`` selects."""
    return files.where(name_matches(F.col("file_name"), pattern)).select("file_name")


def readiness(files: DataFrame) -> DataFrame:
    """Per dataset: files landed for it, first and last arrival, and whether it is ready.

    A dataset appears even when none of its files has landed. Partial
    uploads, manifests and archived copies never count.
    """
    spark = files.sparkSession
    names = spark.createDataFrame([(d.name,) for d in DATASETS], "dataset STRING")
    per_dataset = (
        files.select(dataset_of(F.col("file_name")).alias("dataset"), "arrived_at")
        .where(F.col("dataset").isNotNull())
        .groupBy("dataset")
        .agg(
            F.count(F.lit(1)).alias("files"),
            F.min("arrived_at").alias("first_arrived_at"),
            F.max("arrived_at").alias("last_arrived_at"),
        )
    )
    joined = names.join(F.broadcast(per_dataset), "dataset", "left")
    files_count = F.coalesce(F.col("files"), F.lit(0)).cast("bigint")
    return joined.select(
        "dataset",
        files_count.alias("files"),
        "first_arrived_at",
        "last_arrived_at",
        (files_count > 0).alias("ready"),
    )
