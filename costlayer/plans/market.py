"""Daily runs over the files that markets send, and what each day's deliveries changed.

A delivery counts from the day it arrives (UTC) until the day its file name is
delivered again; of several on one day only the newest counts. Every record is kept
once with those two dates, so the tables can be written as they stood at the end of any
day, and a day that failed can be run again with the same result. Later
deliveries never change an earlier day.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costlayer.functions.numbers import MONEY, TOTAL
from costlayer.operators.costing import FALLBACK_RATIO, mean_money, with_costs
from costlayer.operators.history import change
from costlayer.operators.periods import utc_date
from costlayer.operators.structure import structure
from costlayer.operators.validation import route_errors
from costlayer.plans.ingest import RunTables, write_profit
from costlayer.plans.landed import landed_layers, write_landed_raw
from costlayer.sources.deliveries import ORDER, envelopes
from costlayer.sources.landing import name_matches
from costlayer.sources.layers import LayerStore
from costlayer.specs import BASE_DATA, DATASETS, OPTIONS_DATA, VEHICLE_LINE_MAPPING

VALID = ("valid_from", "valid_to")
RECORDS_TABLE = "market_records"
COUNTED = {BASE_DATA.name: "sales_lines", OPTIONS_DATA.name: "catalog_rows", VEHICLE_LINE_MAPPING.name: "mapping_rows"}


def counting_days(files: DataFrame) -> DataFrame:
    """The deliveries that count at the end of some day, and the days they do: ``dataset, file_name, arrived_at, file_id, valid_from, valid_to``.

    ``valid_to`` is the first day without the delivery, null if it still counts.
    Files that no dataset selects are left out.
    """
    dataset = F.coalesce(*(F.when(name_matches(F.col("file_name"), s.file_glob), F.lit(s.name)) for s in DATASETS))
    chosen = files.select(dataset.alias("dataset"), "file_name", *ORDER, utc_date(F.col("arrived_at")).alias("valid_from")).where("dataset is not null")
    of_day = chosen.groupBy("dataset", "file_name", "valid_from").agg(F.max(F.struct(*ORDER)).alias("latest"))
    following = F.lead("valid_from").over(Window.partitionBy("file_name").orderBy("valid_from"))
    return of_day.select("dataset", "file_name", "latest.*", "valid_from", following.alias("valid_to"))


def write_records(store: LayerStore, files: DataFrame) -> DataFrame:
    """Read every delivery that counts on some day and store its envelopes with the days they count."""
    keep = ("dataset", "file_name", *VALID)
    rows = envelopes(files.join(counting_days(files), ["file_name", *ORDER]), keep)
    return store.spark.read.parquet(store.write(rows, RECORDS_TABLE))


def holds(day: Column) -> Column:
    """Whether a row with ``valid_from`` and ``valid_to`` counts at the end of ``day``."""
    return (F.col("valid_from") <= day) & (F.col("valid_to").isNull() | (day < F.col("valid_to")))


def write_day(store: LayerStore, records: DataFrame, day: str | None = None) -> RunTables:
    """Write all ten tables as they are at the end of ``day`` (yyyy-mm-dd), by default the last."""
    current = records.where(F.col("valid_to").isNull() if day is None else holds(F.lit(day).cast("date")))
    run = landed_layers(store, write_landed_raw(store, current))
    write_profit(store, run)
    return run


def _on_days(rows: DataFrame, days: DataFrame) -> DataFrame:
    """One row for each of the ``days`` on which a row counts, in ``run_date`` instead of its two dates."""
    every = days.agg(F.collect_set("run_date")).scalar()
    rows = rows.withColumn("__days", every)
    return rows.withColumn("run_date", F.explode(F.filter("__days", holds))).drop("__days", *VALID)


def _by_change(catalog: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The days on which the catalog rows of each code change, as ``changes``, and the rows as they are from each such day (``as_of``)."""
    rows = catalog.select(F.col("option_code").alias("options_code"), F.col("model").alias("model_text"), "option_desc", "material_cost", *VALID)
    dates = rows.select("options_code", F.explode(F.array(*VALID)).alias("day")).where("options_code is not null and day is not null")
    changes = dates.groupBy("options_code").agg(F.collect_set("day").alias("changes"))
    rows = rows.join(changes, "options_code")
    return changes, rows.withColumn("as_of", F.explode(F.filter("changes", holds))).drop("changes", *VALID)


def _cut(groups: DataFrame, changes: DataFrame) -> DataFrame:
    """``groups`` with their days cut where the catalog rows of their code change; ``as_of`` is the latest change, null before the first."""
    later = F.filter("changes", lambda day: holds(day) & (day > F.col("valid_from")))
    starts = F.array_sort(F.concat(F.array("valid_from"), F.coalesce(later, F.array().cast("array<date>"))))
    cut = groups.join(changes, "options_code", "left").withColumn("__starts", starts)
    cut = cut.select("*", F.posexplode("__starts").alias("__at", "__from"))
    return cut.withColumns({
        "as_of": F.array_max(F.filter("changes", lambda day: day <= F.col("__from"))),
        "valid_to": F.coalesce(F.get("__starts", F.col("__at") + 1), "valid_to"),
        "valid_from": F.col("__from"),
    }).drop("changes", "__starts", "__at", "__from")


def _sums_on_days(sums: DataFrame, days: DataFrame, keys: tuple[str, ...], values: tuple[str, ...]) -> DataFrame:
    """The sum of each of the ``values`` per day and ``keys``, from what begins and what ends on a day."""
    begun = F.struct("valid_from", *values)
    ended = F.struct(F.col("valid_to").alias("valid_from"), *((-F.col(v)).alias(v) for v in values))
    steps = sums.select(*keys, F.inline(F.array(begun, ended))).where("valid_from is not null")
    steps = steps.groupBy(*keys, "valid_from").agg(*(F.sum(v).alias(v) for v in values)).withColumn("valid_to", F.lit(None).cast("date"))
    return _on_days(steps, days).groupBy("run_date", *keys).agg(*(F.sum(v).alias(v) for v in values))


def profit_by_day(sales: DataFrame, catalog: DataFrame, days: DataFrame) -> DataFrame:
    """Profit rows, those without a cost and total profit at the end of each day.

    Lines of the same code, model and days, with prices on the same side of zero, meet the
    same cost rule. They are summed up before they are set against the catalog, once for each time
    that the rows of their code change; only the sums of all codes are set out by day.
    """
    price = F.col("sales_price")
    groups = sales.groupBy("options_code", "model_text", (price > 0).alias("above_zero"), *VALID).agg(
        F.count(F.lit(1)).alias("lines"), F.sum(price).cast(MONEY).alias("sales_price"), F.sum((price * F.lit(FALLBACK_RATIO)).cast(MONEY)).alias("fallback")
    )
    changes, rows = _by_change(catalog)
    pairs = rows.select("as_of", "options_code", "model_text", "material_cost", F.lit(True).alias("matched"))
    means = rows.distinct().groupBy("as_of", "options_code").agg(mean_money(F.col("material_cost")).alias("avg_cost"), F.lit(True).alias("known"))
    paired = _cut(groups, changes).join(pairs, ["as_of", "options_code", "model_text"], "left").join(means, ["as_of", "options_code"], "left")
    paired = paired.withColumns({c: F.coalesce(c, F.lit(False)) for c in ("matched", "known")})
    # as if the catalog always had rows, all with a code; the days on which it hasn't are told apart below
    tiers = with_costs(paired, F.lit(False), F.lit(False)).withColumn("tier", F.coalesce("tier", F.lit(0)))
    # 27 and 10 digits leave room for all nine decimals of the product
    cost = F.when(F.col("tier").isin(0, 4), F.col("fallback")).otherwise(F.col("production_costs").cast("decimal(27,9)") * F.col("lines").cast("decimal(10,0)"))
    tiers = tiers.withColumn("cost", cost.cast(TOTAL)).withColumn("priced", F.col("cost").isNotNull())
    sums = tiers.groupBy("tier", "priced", *VALID).agg(F.sum("lines").alias("lines"), F.sum(price).cast(TOTAL).alias("sales"), F.sum("cost").cast(TOTAL).alias("costs"))
    totals = _sums_on_days(sums, days, ("tier", "priced"), ("lines", "sales", "costs")).where("lines > 0")

    facts = _on_days(catalog.select(F.col("option_code").isNull().alias("null_code"), *VALID).distinct(), days).groupBy("run_date").agg(F.bool_or("null_code").alias("null_code"))
    # lines without a code (0) have a cost only while the catalog is empty, those with an unknown one (4) unless it has a row without a code
    priced = F.when(F.col("tier") == 0, F.col("null_code").isNull()).when(F.col("tier") == 4, ~F.coalesce("null_code", F.lit(False))).otherwise(F.col("priced"))
    totals = totals.join(facts, "run_date", "left").withColumn("priced", priced).groupBy("run_date").agg(
        F.sum("lines").alias("profit_lines"),
        F.sum(F.when(F.col("priced"), 0).otherwise(F.col("lines"))).alias("unpriced_lines"),
        F.sum(F.when(F.col("priced"), F.col("sales"))).cast(TOTAL).alias("sales"),
        F.sum(F.when(F.col("priced"), F.col("costs"))).cast(TOTAL).alias("costs"),
    )
    return totals.select("run_date", "profit_lines", "unpriced_lines", change("sales", "costs").alias("total_profit"))


def daily_report(files: DataFrame, records: DataFrame) -> DataFrame:
    """What each day's deliveries added and replaced, and the tables and profit at its end."""
    of_name = Window.partitionBy("file_name")
    delivered = counting_days(files).select(F.col("valid_from").alias("run_date"), (F.col("valid_from") == F.min("valid_from").over(of_name)).alias("new"))
    days = delivered.groupBy("run_date").agg(F.count_if("new").alias("new_files"), F.count_if(~F.col("new")).alias("replaced_files"))
    structured, counts = {}, []

    def count(rows: DataFrame, name: str) -> None:
        counts.append(rows.groupBy(*VALID).agg(F.count(F.lit(1)).alias("n")).withColumn("of", F.lit(name)))

    for spec in DATASETS:
        raw = records.where(F.col("dataset") == spec.name)
        structured[spec.name] = structure(raw, spec, VALID)
        count(structured[spec.name], COUNTED[spec.name])
        count(route_errors(raw, spec, keep=VALID), "error_rows")
    names = [*COUNTED.values(), "error_rows"]
    counted = _on_days(reduce(DataFrame.unionByName, counts), days).groupBy("run_date").agg(*(F.sum(F.when(F.col("of") == name, F.col("n"))).alias(name) for name in names))
    profit = profit_by_day(structured[BASE_DATA.name], structured[OPTIONS_DATA.name], days)
    names += ["profit_lines", "unpriced_lines"]
    out = days.join(counted, "run_date", "left").join(profit, "run_date", "left")
    return out.select("run_date", "new_files", "replaced_files", *(F.coalesce(name, F.lit(0)).cast("bigint").alias(name) for name in names), "total_profit")
