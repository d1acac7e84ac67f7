"""Layered ingest jobs: landing rows to raw, structured and error tables, then costing.

The steps follow the data, not a scheduler: raw is written first; structured
and error tables are built from the *stored* raw table; the structured table
is written before the error table, so bad rows never hold back good ones;
costing starts only after both structured inputs have committed. Each table
write is a new committed version (see :mod:`costlayer.sources.layers`), so
every table is replaced as a whole and a failed step can simply be rerun.
"""

from __future__ import annotations

import threading
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from costlayer.operators.costing import production_cost_and_profit
from costlayer.operators.structure import structure
from costlayer.operators.validation import route_errors, run_timestamp
from costlayer.sources.envelope import require_content, to_envelope
from costlayer.sources.layers import LayerStore
from costlayer.specs import BASE_DATA, DATASETS, OPTIONS_DATA, DatasetSpec

PROFIT_TABLE = "production_cost_and_profit_calc"
LAYERS = ("raw", "structured", "error")

# One full run at a time per driver process.
_RUN_LOCK = threading.Lock()


@dataclass
class RunTables:
    """Version paths written by one run, per dataset and layer."""

    paths: dict[str, dict[str, str]] = field(default_factory=dict)
    profit: str | None = None

    def path(self, dataset: str, layer: str) -> str:
        return self.paths[dataset][layer]


def land_raw(store: LayerStore, delivered: DataFrame, spec: DatasetSpec, extra: Mapping[str, Column] | None = None) -> str:
    """Envelope each delivered row and write the dataset's raw table."""
    raw = require_content(to_envelope(delivered, spec.header, extra))
    return store.write(raw, spec.raw_table)


def structure_raw(store: LayerStore, raw_path: str, spec: DatasetSpec) -> str:
    """Build and write the structured table from the stored raw table.

    A strict-cast failure fails this write; the previous version stays.
    """
    raw = store.spark.read.parquet(raw_path)
    return store.write(structure(raw, spec), spec.structured_table)


def route_raw(store: LayerStore, raw_path: str, spec: DatasetSpec, load_ts: Column | None = None) -> str:
    """Build and write the error table from the stored raw table."""
    raw = store.spark.read.parquet(raw_path)
    return store.write(route_errors(raw, spec, load_ts), spec.error_table)


def ingest_dataset(store: LayerStore, raw_path: str, spec: DatasetSpec, load_ts: Column | None = None) -> dict[str, str]:
    """Structured, then error table of one dataset from its stored raw table."""
    return {
        "raw": raw_path,
        "structured": structure_raw(store, raw_path, spec),
        "error": route_raw(store, raw_path, spec, load_ts),
    }


def ingest_all(
    store: LayerStore, delivered: Mapping[str, DataFrame], specs: tuple[DatasetSpec, ...] = DATASETS
) -> RunTables:
    """Take every dataset through raw, structured and error tables."""
    run = RunTables()
    load_ts = run_timestamp()
    raw_paths = {spec.name: land_raw(store, delivered[spec.name], spec) for spec in specs}
    for spec in specs:
        run.paths[spec.name] = ingest_dataset(store, raw_paths[spec.name], spec, load_ts)
    return run


def write_profit(store: LayerStore, run: RunTables) -> str:
    """The profit table from the run's structured sales and catalog; readers sort it by vin where they need to."""
    spark = store.spark
    sales = spark.read.parquet(run.path(BASE_DATA.name, "structured"))
    catalog = spark.read.parquet(run.path(OPTIONS_DATA.name, "structured"))
    run.profit = store.write(production_cost_and_profit(sales, catalog, ordered=False), PROFIT_TABLE)
    return run.profit


def full_run(store: LayerStore, delivered: Mapping[str, DataFrame]) -> RunTables:
    """All ten tables: nine layers, then the profit table. One run at a time."""
    with _RUN_LOCK:
        run = ingest_all(store, delivered)
        write_profit(store, run)
        return run


def layer_counts(spark: SparkSession, run: RunTables, with_profit: bool = False) -> DataFrame:
    """Row counts of the stored tables of a run: ``dataset``, ``layer``, ``row_count``."""
    parts = []
    for dataset, layers in run.paths.items():
        for layer in LAYERS:
            counted = spark.read.parquet(layers[layer]).agg(F.count(F.lit(1)).alias("row_count"))
            parts.append(counted.select(F.lit(dataset).alias("dataset"), F.lit(layer).alias("layer"), "row_count"))
    if with_profit and run.profit:
        counted = spark.read.parquet(run.profit).agg(F.count(F.lit(1)).alias("row_count"))
        parts.append(counted.select(F.lit(BASE_DATA.name).alias("dataset"), F.lit("profit").alias("layer"), "row_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def reconcile(counts: DataFrame, specs: tuple[DatasetSpec, ...] = DATASETS) -> DataFrame:
    """Per dataset: raw, structured and error rows, and whether they balance.

    Where a dataset only warns, its structured rows must equal its raw rows;
    otherwise structured plus error rows must equal raw rows.
    """
    warn_only = [s.name for s in specs if all(r.action == "warn" for r in s.rules)]
    wide = counts.groupBy("dataset").agg(
        *[F.sum(F.when(F.col("layer") == layer, F.col("row_count"))).alias(f"{layer}_rows") for layer in LAYERS]
    )
    balanced = F.when(
        F.col("dataset").isin(warn_only), F.col("structured_rows") == F.col("raw_rows")
    ).otherwise(F.col("structured_rows") + F.col("error_rows") == F.col("raw_rows"))
    return wide.select("dataset", "raw_rows", "structured_rows", "error_rows", balanced.alias("balanced"))
