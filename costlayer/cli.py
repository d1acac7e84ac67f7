"""Command line for the scheduled runs: ``python -m costlayer <command> ...``.

Commands:

``tables LANDING_TABLES WAREHOUSE``
    Landing tables (``base_data``, ``options_data`` and
    ``vehicle_line_mapping`` as Parquet) to all ten tables under WAREHOUSE.
``files LANDING_FOLDER WAREHOUSE``
    Delimited landing files, in any dialect, to all ten tables.
``stream LANDING_FOLDER TABLES CHECKPOINT``
    Take files into raw, structured and error tables as they arrive, until stopped.

Each run prints the row count of every table it wrote.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from costlayer.plans import ingest, landed
from costlayer.plans.queries import delivered
from costlayer.sources.layers import LayerStore
from costlayer.specs import DATASETS
from costlayer.streaming.arrivals import start_arrival_ingest


def _report(spark: SparkSession, run: ingest.RunTables) -> None:
    for row in ingest.layer_counts(spark, run, with_profit=True).collect():
        print(f"{row.dataset}\t{row.layer}\t{row.row_count}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="costlayer", description=__doc__.split("\n\n")[0])
    commands = parser.add_subparsers(dest="command", required=True)
    tables = commands.add_parser("tables", help="landing tables to all ten tables")
    tables.add_argument("landing_tables")
    tables.add_argument("warehouse")
    files = commands.add_parser("files", help="landing files to all ten tables")
    files.add_argument("landing_folder")
    files.add_argument("warehouse")
    stream = commands.add_parser("stream", help="ingest landing files as they arrive")
    stream.add_argument("landing_folder")
    stream.add_argument("tables")
    stream.add_argument("checkpoint")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"costlayer-{args.command}").getOrCreate()
    if args.command == "tables":
        store = LayerStore(spark, args.warehouse)
        run = ingest.full_run(store, {spec.name: delivered(spark, args.landing_tables, spec) for spec in DATASETS})
        _report(spark, run)
    elif args.command == "files":
        run = landed.files_to_profit(LayerStore(spark, args.warehouse), args.landing_folder)
        _report(spark, run)
    else:
        start_arrival_ingest(spark, args.landing_folder, args.tables, args.checkpoint).awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
