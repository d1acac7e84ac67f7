"""Jobs over a landing folder of delimited files.

A landing folder holds deliveries named ``<dataset>_<yyyymmdd>_<n>.csv``,
each in its own dialect, next to partial uploads, manifests and archives that
are never read. These jobs turn the selected files into the same raw,
structured and error tables as the split landing tables do, with the file
and record number of every envelope kept beside it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costlayer.operators.structure import structure
from costlayer.operators.validation import route_errors, run_timestamp
from costlayer.plans.ingest import _RUN_LOCK, LAYERS, RunTables, layer_counts, write_profit
from costlayer.sources import delimited
from costlayer.sources.envelope import require_content
from costlayer.sources.layers import LayerStore
from costlayer.specs import DATASETS, DatasetSpec

PROVENANCE = ("file_name", "record_no")


def landed_envelopes(spark: SparkSession, folder: str, specs: Sequence[DatasetSpec] = DATASETS) -> DataFrame:
    """Every record of the files that ``specs`` select as ``dataset, file_name, record_no, content``."""
    return delimited.landing_envelopes(delimited.read_landing(spark, folder, specs))


def write_landed_raw(store: LayerStore, envelopes: DataFrame, specs: Sequence[DatasetSpec] = DATASETS) -> dict[str, str]:
    """One raw table per dataset of ``specs`` from landed envelopes; returns the version paths.

    Each raw row keeps its file name and record number beside ``content``.
    """
    checked = require_content(envelopes)
    return {
        spec.name: store.write(
            checked.where(F.col("dataset") == spec.name).select(*PROVENANCE, "content"), spec.raw_table
        )
        for spec in specs
    }


def landed_layers(store: LayerStore, raw_paths: dict[str, str], load_ts=None) -> RunTables:
    """Structured, then error tables of every dataset, from the stored raw tables."""
    run = RunTables()
    ts = load_ts if load_ts is not None else run_timestamp()
    for spec in DATASETS:
        raw = store.spark.read.parquet(raw_paths[spec.name])
        structured = store.write(structure(raw, spec), spec.structured_table)
        errors = store.write(route_errors(raw, spec, ts, keep=("file_name",)), spec.error_table)
        run.paths[spec.name] = {"raw": raw_paths[spec.name], "structured": structured, "error": errors}
    return run


def ingest_landing(store: LayerStore, folder: str) -> RunTables:
    """Detect each file's dialect, write the three raw tables, then the structured and error tables."""
    raw_paths = write_landed_raw(store, landed_envelopes(store.spark, folder))
    return landed_layers(store, raw_paths)


def files_to_profit(store: LayerStore, folder: str) -> RunTables:
    """The whole run from a landing folder: nine layer tables, then the profit table.

    Costing starts only after both structured inputs have committed, and one
    run at a time holds the run lock of this driver.
    """
    with _RUN_LOCK:
        run = ingest_landing(store, folder)
        write_profit(store, run)
        return run


def structure_landed(store: LayerStore, folder: str, spec: DatasetSpec) -> str:
    """Write ``spec``'s raw table from its files in the folder, then its structured table."""
    raw_paths = write_landed_raw(store, landed_envelopes(store.spark, folder, (spec,)), (spec,))
    raw = store.spark.read.parquet(raw_paths[spec.name])
    return store.write(structure(raw, spec), spec.structured_table)


def landed_errors(store: LayerStore, folder: str) -> DataFrame:
    """Error tables of all three datasets from the folder, tagged with dataset and file."""
    raw_paths = write_landed_raw(store, landed_envelopes(store.spark, folder))
    ts = run_timestamp()
    parts = []
    for spec in DATASETS:
        raw = store.spark.read.parquet(raw_paths[spec.name])
        path = store.write(route_errors(raw, spec, ts, keep=("file_name",)), spec.error_table)
        parts.append(store.spark.read.parquet(path).select(F.lit(spec.name).alias("dataset"), "*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("dataset", "file_name", "error_record_with_reason", "load_ts")


def raw_rows(spark: SparkSession, raw_paths: dict[str, str]) -> DataFrame:
    """The stored raw tables as one frame: ``dataset, file_name, record_no, content``."""
    parts = [
        spark.read.parquet(path).select(F.lit(name).alias("dataset"), *PROVENANCE, "content")
        for name, path in raw_paths.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


__all__ = [
    "LAYERS",
    "files_to_profit",
    "ingest_landing",
    "landed_envelopes",
    "landed_errors",
    "landed_layers",
    "layer_counts",
    "raw_rows",
    "structure_landed",
    "write_landed_raw",
]
