"""Named jobs over a folder of landing tables.

Each function takes a Spark session and the folder holding the landing
tables (``base_data``, ``options_data``, ``vehicle_line_mapping`` and
``landed_files`` as Parquet) and returns a DataFrame. Jobs whose purpose is
to maintain a table write it to the session's layer store first and return
what was stored; report jobs are lazy plans over the same rules.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costlayer.operators import companions, costing, estimates, periods, quality, reports, spelling
from costlayer.operators.periods import utc_date
from costlayer.operators.structure import classify_rows, structure_rows
from costlayer.operators.validation import route_rows, split_error_records
from costlayer.plans import ingest, landed, market
from costlayer.sources.envelope import load_envelopes, require_content, to_envelope
from costlayer.sources.layers import LayerStore
from costlayer.sources import deliveries, delimited, landing
from costlayer.sources.tables import read_table
from costlayer.session import new_run_dir
from costlayer.specs import BASE_DATA, DATASETS, OPTIONS_DATA, VEHICLE_LINE_MAPPING, DatasetSpec
from costlayer.functions.text import clean_text, flatten_newlines


# ---------------------------------------------------------------- inputs


def delivered(spark: SparkSession, data_dir: str, spec: DatasetSpec) -> DataFrame:
    """The landing table of a dataset, every field as delivered."""
    return read_table(spark, data_dir, spec.name)


def raw_envelopes(spark: SparkSession, data_dir: str, spec: DatasetSpec, keep: tuple[str, ...] = ()) -> DataFrame:
    """The dataset's rows as envelopes, with ``keep`` columns beside them."""
    rows = delivered(spark, data_dir, spec)
    return to_envelope(rows, spec.header, {c: F.col(c) for c in keep})


def sales_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Structured sales lines (not stored)."""
    return structure_rows(delivered(spark, data_dir, BASE_DATA), BASE_DATA)


def catalog_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Structured catalog rows (not stored)."""
    return structure_rows(delivered(spark, data_dir, OPTIONS_DATA), OPTIONS_DATA)


def profit_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profit-table rows, unordered (not stored)."""
    return costing.production_cost_and_profit(sales_rows(spark, data_dir), catalog_rows(spark, data_dir), ordered=False)


def tier_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return costing.cost_tiers(sales_rows(spark, data_dir), catalog_rows(spark, data_dir))


def _store(spark: SparkSession) -> LayerStore:
    return LayerStore(spark)


# ---------------------------------------------------------------- landing


def _land(spark: SparkSession, data_dir: str, spec: DatasetSpec) -> DataFrame:
    store = _store(spark)
    path = ingest.land_raw(store, delivered(spark, data_dir, spec), spec)
    return spark.read.parquet(path)


def land_sales_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each delivered sales line as one JSON envelope to the raw sales table."""
    return _land(spark, data_dir, BASE_DATA)


def land_catalog_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each delivered catalog row as one JSON envelope to the raw catalog table."""
    return _land(spark, data_dir, OPTIONS_DATA)


def land_mapping_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each delivered nameplate row as one JSON envelope to the raw mapping table."""
    return _land(spark, data_dir, VEHICLE_LINE_MAPPING)


def envelope_with_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw sales envelopes with the delivery file and arrival time stored beside them."""
    store = _store(spark)
    extra = {"source_file": F.col("source_file"), "landed_at": F.col("landed_at")}
    path = ingest.land_raw(store, delivered(spark, data_dir, BASE_DATA), BASE_DATA, extra)
    return spark.read.parquet(path).select("source_file", "landed_at", "content")


def envelope_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export sales envelopes as newline-delimited JSON, load them back, store them as raw.

    The export is a new version of the ``base_data_envelopes`` folder, so a
    rerun replaces the files a loader sees. Its files are compressed, since envelopes repeat their field names.
    """
    store = _store(spark)
    envelopes = require_content(raw_envelopes(spark, data_dir, BASE_DATA)).select("content")
    export = store.write(envelopes, f"{BASE_DATA.name}_envelopes", fmt="json", compression="gzip")
    loaded = load_envelopes(spark, export)
    path = store.write(loaded, BASE_DATA.raw_table)
    return spark.read.parquet(path)


# ---------------------------------------------------------------- structured and error layers


def _structure(spark: SparkSession, data_dir: str, spec: DatasetSpec) -> DataFrame:
    store = _store(spark)
    raw_path = ingest.land_raw(store, delivered(spark, data_dir, spec), spec)
    return spark.read.parquet(ingest.structure_raw(store, raw_path, spec))


def structure_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, cleaned sales lines that have a VIN and a price, stored as the structured table."""
    return _structure(spark, data_dir, BASE_DATA)


def structure_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed catalog rows with repaired descriptions, stored as the structured table."""
    return _structure(spark, data_dir, OPTIONS_DATA)


def structure_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned nameplate rows with all four fields, stored as the structured table."""
    return _structure(spark, data_dir, VEHICLE_LINE_MAPPING)


def _route(spark: SparkSession, data_dir: str, spec: DatasetSpec) -> DataFrame:
    store = _store(spark)
    raw_path = ingest.land_raw(store, delivered(spark, data_dir, spec), spec)
    return spark.read.parquet(ingest.route_raw(store, raw_path, spec))


def route_sales_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales lines lacking a VIN or a price, stored in the sales error table."""
    return _route(spark, data_dir, BASE_DATA)


def route_catalog_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog rows whose description holds a line break, stored in the catalog error table."""
    return _route(spark, data_dir, OPTIONS_DATA)


def route_mapping_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nameplate rows with a missing field, stored in the mapping error table."""
    return _route(spark, data_dir, VEHICLE_LINE_MAPPING)


def _all_delivered(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {spec.name: delivered(spark, data_dir, spec) for spec in DATASETS}


def ingest_all_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all three datasets through raw, structured and error tables; report the rows written."""
    run = ingest.ingest_all(_store(spark), _all_delivered(spark, data_dir))
    return ingest.layer_counts(spark, run)


def production_cost_and_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land and structure sales and catalog, then write and return the profit table (by vin)."""
    store = _store(spark)
    run = ingest.RunTables()
    for spec in (BASE_DATA, OPTIONS_DATA):
        raw_path = ingest.land_raw(store, delivered(spark, data_dir, spec), spec)
        run.paths[spec.name] = {"raw": raw_path, "structured": ingest.structure_raw(store, raw_path, spec)}
    path = ingest.write_profit(store, run)
    return costing.order_by_vin(spark.read.parquet(path))


# ---------------------------------------------------------------- layer accounting


def _classified(spark: SparkSession, data_dir: str, spec: DatasetSpec, keep: tuple[str, ...]) -> DataFrame:
    return classify_rows(delivered(spark, data_dir, spec), spec, keep)


def _per_dataset(spark: SparkSession, data_dir: str, keys, keep: tuple[str, ...]) -> DataFrame:
    parts = []
    for spec in DATASETS:
        flagged = _classified(spark, data_dir, spec, keep)
        parts.append(flagged.withColumn("dataset", F.lit(spec.name)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.groupBy("dataset", *keys).agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count(F.when(F.col("structured"), F.lit(1))).alias("structured_rows"),
        F.count(F.when(F.col("reported"), F.lit(1))).alias("error_rows"),
    )


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store all layers, then compare per dataset the rows of its raw, structured and error tables."""
    run = ingest.ingest_all(_store(spark), _all_delivered(spark, data_dir))
    return ingest.reconcile(ingest.layer_counts(spark, run))


def error_counts_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dataset and delivery file: rows landed, structured and reported."""
    out = _per_dataset(spark, data_dir, ["source_file"], ("source_file",))
    return out.select("dataset", "source_file", "raw_rows", "structured_rows", "error_rows")


def landing_volume_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dataset and landing day (UTC): rows landed and rows reported."""
    parts = []
    for spec in DATASETS:
        flagged = _classified(spark, data_dir, spec, ("landed_at",))
        parts.append(
            flagged.select(
                F.lit(spec.name).alias("dataset"),
                utc_date(F.col("landed_at")).alias("landing_date"),
                "reported",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.groupBy("dataset", "landing_date").agg(
        F.count(F.lit(1)).alias("raw_rows"), F.count(F.when(F.col("reported"), F.lit(1))).alias("error_rows")
    )


def _errors(spark: SparkSession, data_dir: str) -> DataFrame:
    parts = [
        route_rows(delivered(spark, data_dir, spec), spec).select(
            F.lit(spec.name).alias("dataset"), "error_record_with_reason"
        )
        for spec in DATASETS
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def error_counts_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error rows per dataset and reason."""
    split = split_error_records(_errors(spark, data_dir), keep=("dataset",))
    return split.groupBy("dataset", "reason").agg(F.count(F.lit(1)).alias("error_rows"))


def parse_error_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error records split back into envelope and reason at their last pipe."""
    return split_error_records(_errors(spark, data_dir), keep=("dataset",))


# ---------------------------------------------------------------- catalog


def known_option_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct option codes of the structured catalog, NULL included."""
    return costing.known_codes(catalog_rows(spark, data_dir))


def distinct_catalog_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The structured catalog without whole-row duplicates."""
    return costing.distinct_rows(catalog_rows(spark, data_dir))


def average_cost_per_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean material cost per code over the distinct catalog rows."""
    return costing.average_cost(catalog_rows(spark, data_dir))


def catalog_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model and code pairs delivered more than once."""
    return quality.catalog_duplicate_keys(catalog_rows(spark, data_dir))


def catalog_conflicting_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model and code pairs delivered with different material costs."""
    return quality.catalog_conflicting_costs(catalog_rows(spark, data_dir))


def catalog_newline_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog descriptions with line breaks next to their repaired form."""
    rows = delivered(spark, data_dir, OPTIONS_DATA)
    return rows.where(F.col("Option_Desc").contains("\n")).select(
        clean_text(F.col("Model")).alias("model"),
        clean_text(F.col("Option_Code")).alias("option_code"),
        F.col("Option_Desc").alias("original_desc"),
        flatten_newlines(F.col("Option_Desc")).alias("option_desc"),
    )


# ---------------------------------------------------------------- costing


def exact_catalog_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sales line paired with the catalog rows of its code and model."""
    out = costing.match_exact(sales_rows(spark, data_dir), catalog_rows(spark, data_dir))
    return out.select("vin", "options_code", "model_text", "sales_price", "matched", "material_cost")


def code_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-valued catalog membership of each sales line's code."""
    out = costing.membership(sales_rows(spark, data_dir), catalog_rows(spark, data_dir))
    return out.select("vin", "options_code", "model_text", "in_catalog", "not_in_catalog")


def attach_average_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales lines whose code the catalog knows, with that code's mean cost."""
    out = costing.attach_average(sales_rows(spark, data_dir), catalog_rows(spark, data_dir), how="inner")
    return out.select("vin", "options_code", "model_text", "sales_price", "avg_cost")


def cost_tier_per_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which cost rule priced each line of the profit table."""
    return tier_rows(spark, data_dir).select(
        "vin", "options_code", "model_text", "sales_price", "production_costs", "tier"
    )


def tier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, cost and profit per cost rule."""
    return reports.tier_counts(tier_rows(spark, data_dir))


def unpriced_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profit-table lines without a production cost, and why."""
    tiers = tier_rows(spark, data_dir).where(F.col("production_costs").isNull())
    return tiers.select("vin", "options_code", "model_text", "sales_price", costing.unpriced_reason().alias("reason"))


def loss_making_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profit-table lines whose cost exceeds the price."""
    return reports.loss_making_lines(profit_rows(spark, data_dir))


def catalog_coverage_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model, lines priced by each cost rule and lines left unpriced."""
    return reports.coverage_by_model(tier_rows(spark, data_dir))


# ---------------------------------------------------------------- profit reports


def profit_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales, cost and profit totals per model."""
    return reports.profit_by_model(profit_rows(spark, data_dir))


def profit_by_option_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales, cost and profit totals per option code."""
    return reports.profit_by_option_code(profit_rows(spark, data_dir))


def top_profit_option_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty option codes with the most total profit."""
    return reports.top_profit_option_codes(reports.profit_by_option_code(profit_rows(spark, data_dir)))


def profit_per_vehicle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Option lines, sales and profit per vehicle."""
    return reports.profit_per_vehicle(profit_rows(spark, data_dir))


def approx_distinct_vehicles_per_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct vehicles per model among structured sales lines."""
    return reports.approx_distinct_vehicles(sales_rows(spark, data_dir))


def approx_profit_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated median and 90th-percentile line profit per model."""
    return reports.approx_profit_quantiles(profit_rows(spark, data_dir))


def vehicle_option_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Option lines, distinct and repeated codes and total quantity per vehicle."""
    return reports.vehicle_option_counts(sales_rows(spark, data_dir))


def fallback_rate_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model, the catalog's costs against those that the fallback rule would have assumed."""
    return reports.fallback_rate_check(tier_rows(spark, data_dir))


def learned_option_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """What options cost to make, learned from lines of other codes, where the catalog has no cost and, to compare, where it has one."""
    lines = _store(spark).write(estimates.lines_to_estimate(tier_rows(spark, data_dir)), "lines_to_estimate")
    return estimates.learned_costs(spark.read.parquet(lines))


def profit_by_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales, cost and profit totals per brand and platform, by each model's newest nameplates."""
    nameplates = _with_updates(spark, data_dir, VEHICLE_LINE_MAPPING, "nameplate_updates", ("landed_at",))
    return reports.profit_by_brand(profit_rows(spark, data_dir), nameplates)


def options_sold_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per option code, the five other codes most often sold on the same vehicles."""
    return companions.sold_together(sales_rows(spark, data_dir))


# ---------------------------------------------------------------- delivery quality


def _with_updates(spark: SparkSession, data_dir: str, spec: DatasetSpec, updates: str, keep: tuple[str, ...]) -> DataFrame:
    """Structured rows of a dataset's first deliveries and of its later ones, with ``keep`` columns."""
    first, later = delivered(spark, data_dir, spec), read_table(spark, data_dir, updates)
    return structure_rows(first, spec, keep).unionByName(structure_rows(later, spec, keep))


def catalog_cost_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered material cost per model and code, and whether it brought a conflict."""
    return quality.cost_history(_with_updates(spark, data_dir, OPTIONS_DATA, "catalog_updates", ("source_file", "landed_at")))


def nameplate_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brand and platform of each nameplate as periods of validity."""
    return periods.nameplate_history(_with_updates(spark, data_dir, VEHICLE_LINE_MAPPING, "nameplate_updates", ("landed_at",)))


def delivery_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every run of days on which a dataset received no delivery."""
    tables = {"base_data": BASE_DATA, "options_data": OPTIONS_DATA, "catalog_updates": OPTIONS_DATA, "vehicle_line_mapping": VEHICLE_LINE_MAPPING, "nameplate_updates": VEHICLE_LINE_MAPPING}
    rows = [read_table(spark, data_dir, table).select(F.lit(spec.name).alias("dataset"), "landed_at") for table, spec in tables.items()]
    return periods.delivery_gaps(reduce(DataFrame.union, rows))


def nearest_catalog_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sold codes that the catalog lacks, with the catalog codes they may be typing errors for."""
    return spelling.nearest_catalog_codes(sales_rows(spark, data_dir), catalog_rows(spark, data_dir))


def sales_line_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales lines delivered more than once, identical in all eight fields."""
    return quality.delivered_duplicates(delivered(spark, data_dir, BASE_DATA))


def unparseable_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number text in sales and catalog rows that is not a valid number."""
    sales = quality.unparseable_numbers(delivered(spark, data_dir, BASE_DATA), BASE_DATA)
    catalog = quality.unparseable_numbers(delivered(spark, data_dir, OPTIONS_DATA), OPTIONS_DATA)
    return sales.unionByName(catalog)


# ---------------------------------------------------------------- landed files (table of file bodies)


def landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landing folder's files as a table: ``file_id, file_name, arrived_at, body``."""
    return read_table(spark, data_dir, "landed_files")


def select_landing_files(spark: SparkSession, data_dir: str, pattern: str = "base_data*.csv") -> DataFrame:
    """Landed files that a name pattern with at most one wildcard selects."""
    return landing.select_files(landed_files(spark, data_dir), pattern)


def dataset_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dataset, whether files have landed and when."""
    return landing.readiness(landed_files(spark, data_dir))


def landed_file_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each landed file's byte-order mark, line ending, delimiter and header names."""
    return delimited.file_profile(landed_files(spark, data_dir))


def detect_dialects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each landed file's guessed dialect from its first 16,384 characters."""
    return delimited.dialects(landed_files(spark, data_dir))


def ingest_market_files(spark: SparkSession, data_dir: str, pattern: str = "base_data*.csv") -> DataFrame:
    """Write the newest delivery of each market file that ``pattern`` selects to the raw market table; return its rows."""
    rows = deliveries.selected_envelopes(read_table(spark, data_dir, "market_files"), pattern)
    return spark.read.parquet(_store(spark).write(require_content(rows), "market_files_raw"))


def daily_market_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all tables from the newest market files; report what each day's deliveries added, replaced and did to profit."""
    store, files = _store(spark), read_table(spark, data_dir, "market_files")
    records = market.write_records(store, files)
    market.write_day(store, records)
    return market.daily_report(files, records)


# ---------------------------------------------------------------- landing folders


def landed_to_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Write one raw table per dataset from every selected file of ``folder``; return their rows."""
    raw_paths = landed.write_landed_raw(_store(spark), landed.landed_envelopes(spark, folder))
    return landed.raw_rows(spark, raw_paths)


def landed_ingest_layers(spark: SparkSession, folder: str) -> DataFrame:
    """Take every selected file through raw, structured and error tables; report the rows of each."""
    run = landed.ingest_landing(_store(spark), folder)
    return ingest.layer_counts(spark, run)


def landed_structure_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Structured sales lines from the landed sales files."""
    return spark.read.parquet(landed.structure_landed(_store(spark), folder, BASE_DATA))


def landed_structure_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Structured catalog rows from the landed catalog files."""
    return spark.read.parquet(landed.structure_landed(_store(spark), folder, OPTIONS_DATA))


def landed_structure_mapping(spark: SparkSession, folder: str) -> DataFrame:
    """Structured nameplate rows from the landed mapping files."""
    return spark.read.parquet(landed.structure_landed(_store(spark), folder, VEHICLE_LINE_MAPPING))


def landed_route_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Error rows of all three datasets from the landed files, with dataset and file."""
    return landed.landed_errors(_store(spark), folder)


def files_to_profit(spark: SparkSession, folder: str) -> DataFrame:
    """The whole run from a landing folder; returns the profit table by vin."""
    run = landed.files_to_profit(_store(spark), folder)
    return costing.order_by_vin(spark.read.parquet(run.profit))


def landed_file_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per selected file: records, short records, records with surplus fields, blank lines."""
    return delimited.landing_quality(delimited.read_landing(spark, folder))


def landed_header_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Per selected file: header names missing, extra, repeated or out of declared order."""
    return delimited.landing_drift(delimited.read_landing(spark, folder))


def raw_field_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Every field found in the raw records of the landed files, declared or not, with what its values look like."""
    return quality.field_profile(landed_to_raw(spark, folder))


# ---------------------------------------------------------------- delivery monitoring


def delivery_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivery file of the three datasets: date in its name, landing date, days late."""
    parts = [quality.delivery_lateness(delivered(spark, data_dir, spec), spec.name) for spec in DATASETS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def unknown_option_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sold option codes absent from the catalog, with a case-insensitive catalog match if any."""
    return quality.unknown_option_codes(sales_rows(spark, data_dir), catalog_rows(spark, data_dir))
