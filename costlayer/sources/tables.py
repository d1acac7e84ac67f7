"""Landing tables: deliveries already split into string fields by their header."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str, partitions: int | None = None) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``.

    A file with few row groups is read by few tasks. ``partitions`` deals its
    rows over that many instead, at the price of a shuffle; by default the scan
    is left as it is.
    """
    rows = spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
    return rows.repartition(partitions) if partitions else rows
