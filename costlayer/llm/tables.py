"""Tables that the corpus jobs read, and those they keep between steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from costlayer.session import new_run_dir


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new folder under the cluster's shared folder and read it back.

    The table cuts the lineage: a lost executor costs the tasks it ran, not the
    steps before them. The owner of the shared folder decides how long it stays.
    """
    path = new_run_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
