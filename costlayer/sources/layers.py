"""Layer tables that are replaced as a whole and never half-written.

Each write of a table goes to a new version folder ``<root>/<table>/v<run>``;
Spark's output committer marks a finished write with ``_SUCCESS``. Readers
take the newest committed version, so a rerun replaces the table for every
reader, and a write that fails (for instance on a strict cast) leaves the
previous version in place. Older versions stay where they are; pruning them
is a storage-maintenance decision left to the table's owner.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from costlayer.session import run_id, warehouse_dir

SUCCESS_MARKER = "_SUCCESS"
VERSION_PREFIX = "v"


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs, jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs_and_path(spark, path)
    return bool(fs.exists(jpath))


def committed(spark: SparkSession, path: str) -> bool:
    """True when a finished Spark write left its success marker in ``path``."""
    return path_exists(spark, f"{path}/{SUCCESS_MARKER}")


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, jpath = _fs_and_path(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(jpath) if s.isDirectory())


class LayerStore:
    """The ten layer tables of a run, kept under one root folder."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or warehouse_dir(spark)).rstrip("/")

    def table_dir(self, table: str) -> str:
        return f"{self.root}/{table}"

    def write(self, df: DataFrame, table: str, fmt: str = "parquet", **options: str) -> str:
        """Write ``df`` as the new version of ``table``; return the version path.

        The previous version stays readable until this write has committed.
        """
        path = f"{self.table_dir(table)}/{VERSION_PREFIX}{run_id()}"
        df.write.format(fmt).options(**options).save(path)
        return path

    def latest(self, table: str) -> str | None:
        """Path of the newest committed version of ``table``, if any."""
        base = self.table_dir(table)
        for name in reversed(list_dirs(self.spark, base)):
            if name.startswith(VERSION_PREFIX) and committed(self.spark, f"{base}/{name}"):
                return f"{base}/{name}"
        return None

    def read(self, table: str) -> DataFrame:
        path = self.latest(table)
        if path is None:
            raise FileNotFoundError(f"table {table} has no committed version under {self.root}")
        return self.spark.read.parquet(path)


def write_layer(df: DataFrame, root: str, dataset: str, layer: str) -> str:
    """Replace the ``<dataset>_<layer>`` table under ``root`` with ``df``; returns the version path."""
    return LayerStore(df.sparkSession, root).write(df, f"{dataset}_{layer}")


def read_layer(spark: SparkSession, root: str, dataset: str, layer: str) -> DataFrame:
    """The newest committed version of the ``<dataset>_<layer>`` table under ``root``."""
    return LayerStore(spark, root).read(f"{dataset}_{layer}")
