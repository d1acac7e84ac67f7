"""Data-quality checks on the deliveries and the catalog."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costlayer.functions.numbers import is_valid_decimal, is_valid_integer
from costlayer.functions.text import first_line, has_newline
from costlayer.specs import DatasetSpec

#: So many hashes of eight bytes are sent to every task; with more, all rows are compared in full.
FEW_HASHES = 4_000_000


def delivered_duplicates(delivered: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Combinations of the delivered values that occur twice or more, with ``copies``.

    Strings compare exactly and NULL equals NULL. Hashes are counted first. Unless
    very many repeat, every task then gets those that do, so that only rows whose hash
    repeats are shuffled and compared in full.
    """
    cols = columns or delivered.columns
    hashed = delivered.select(*cols, F.xxhash64(*cols).alias("__hash"))
    repeated = hashed.groupBy("__hash").count().where("count > 1").select("__hash").persist(StorageLevel.DISK_ONLY)
    if repeated.count() <= FEW_HASHES:
        delivered = hashed.join(F.broadcast(repeated), "__hash", "left_semi")
    else:
        repeated.unpersist()
    return delivered.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)


def _keyed_catalog(catalog: DataFrame) -> DataFrame:
    return catalog.where(F.col("model").isNotNull() & F.col("option_code").isNotNull())


def catalog_duplicate_keys(catalog: DataFrame) -> DataFrame:
    """Model and code pairs with two or more catalog rows."""
    return (
        _keyed_catalog(catalog)
        .groupBy("model", "option_code")
        .agg(F.count(F.lit(1)).alias("catalog_rows"), F.countDistinct("material_cost").alias("distinct_costs"))
        .where(F.col("catalog_rows") >= 2)
    )


def catalog_conflicting_costs(catalog: DataFrame) -> DataFrame:
    """Model and code pairs delivered with two or more different costs."""
    return (
        _keyed_catalog(catalog)
        .groupBy("model", "option_code")
        .agg(
            F.countDistinct("material_cost").alias("distinct_costs"),
            F.min("material_cost").alias("min_cost"),
            F.max("material_cost").alias("max_cost"),
        )
        .where(F.col("distinct_costs") >= 2)
    )


def cost_history(catalog: DataFrame) -> DataFrame:
    """Each delivered cost of a model and code, with its delivery, its rows and ``introduced_conflict``.

    A delivery introduces a conflict with a cost that is new for the pair while
    another cost came before it or with it. Rows without a model, code or cost
    are left out. ``catalog`` has ``source_file`` and ``landed_at`` beside its columns.
    """
    pair = ["model", "option_code"]
    keyed = _keyed_catalog(catalog).where(F.col("material_cost").isNotNull())
    delivered = keyed.groupBy(*pair, "landed_at", "source_file", "material_cost").agg(F.count(F.lit(1)).alias("catalog_rows"))
    costs = delivered.groupBy(*pair, "material_cost").agg(F.min("landed_at").alias("cost_since"))
    # the smallest and the largest of the costs that came first differ if there are several
    least = F.min(F.struct("cost_since", "material_cost"))
    most = F.min(F.struct("cost_since", (-F.col("material_cost")).alias("negated")))
    pairs = costs.groupBy(*pair).agg(least["cost_since"].alias("pair_since"), (least["material_cost"] != -most["negated"]).alias("several"))
    conflict = (F.col("landed_at") == F.col("cost_since")) & (F.col("several") | (F.col("cost_since") > F.col("pair_since")))
    return (
        delivered.join(costs, [*pair, "material_cost"])
        .join(pairs, pair)
        .select(*pair, "landed_at", "source_file", "material_cost", "catalog_rows", conflict.alias("introduced_conflict"))
    )


def unparseable_numbers(delivered: DataFrame, spec: DatasetSpec) -> DataFrame:
    """Number text that is not a valid number, one row per record and field.

    Columns: ``dataset``, ``field``, ``value`` (the field's first line) and
    ``kept`` - whether the record passes the reject rules, in which case the
    structured job of that dataset would fail on it.
    """
    numeric = [f for f in spec.fields if f.kind in ("bigint", "money")]
    values = {k: F.col(f"`{k}`") for k in spec.header}
    checks = []
    for f in numeric:
        text = first_line(values[f.source])
        valid = is_valid_integer(text) if f.kind == "bigint" else is_valid_decimal(text)
        checks.append(
            F.struct(F.lit(f.source).alias("field"), text.alias("value"), (text.isNotNull() & ~valid).alias("bad"))
        )
    flagged = delivered.select((~spec.rejects(values)).alias("kept"), F.inline(F.array(*checks)))
    return flagged.where("bad").select(F.lit(spec.name).alias("dataset"), "field", "value", "kept")


# Date in a delivery file's name, as in base_data_20261108_005001.csv.
NAME_DATE_PATTERN = r"_(\d{8})(?:_|\.)"


def delivery_lateness(delivered: DataFrame, dataset: str) -> DataFrame:
    """Per delivery file: the date in its name, when it landed, and how many days late.

    ``days_late`` is the UTC landing date minus the date in the name (NULL
    when the name carries no date); ``late`` marks files landed after it.
    """
    name_date = F.to_date(
        F.try_to_timestamp(F.regexp_extract(F.col("source_file"), NAME_DATE_PATTERN, 1), F.lit("yyyyMMdd"))
    )
    landed_day = F.date_from_unix_date(F.floor(F.unix_micros(F.col("landed_at")) / F.lit(86_400_000_000)).cast("int"))
    per_file = delivered.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("landed_at").alias("first_landed_at"),
        F.min(landed_day).alias("landing_date"),
    )
    days = F.datediff(F.col("landing_date"), name_date)
    return per_file.select(
        F.lit(dataset).alias("dataset"),
        "source_file",
        name_date.alias("name_date"),
        "landing_date",
        "first_landed_at",
        days.cast("int").alias("days_late"),
        (days > 0).alias("late"),
        "rows",
    )


def unknown_option_codes(sales: DataFrame, catalog: DataFrame) -> DataFrame:
    """Sold option codes that the catalog lacks, with lines, vehicles and sales.

    ``case_variant`` is a catalog code equal to the sold code when case is
    ignored (the smallest, if several), a hint that the code was delivered in
    the wrong case; NULL otherwise. NULL codes are not listed.
    """
    codes = catalog.where(F.col("option_code").isNotNull()).select("option_code").distinct()
    unknown = sales.where(F.col("options_code").isNotNull()).join(
        codes, sales["options_code"] == codes["option_code"], "left_anti"
    )
    per_code = unknown.groupBy("options_code").agg(
        F.count(F.lit(1)).alias("lines"),
        F.countDistinct("vin").alias("vehicles"),
        F.sum("sales_price").cast("decimal(38,9)").alias("total_sales"),
    )
    variants = codes.groupBy(F.lower("option_code").alias("__folded")).agg(F.min("option_code").alias("case_variant"))
    out = per_code.join(variants, F.lower(per_code["options_code"]) == variants["__folded"], "left")
    return out.select("options_code", "lines", "vehicles", "total_sales", "case_variant")


def field_profile(raw: DataFrame) -> DataFrame:
    """Every field found in raw records, declared or not: where it occurs and what its values look like.

    ``raw`` has ``dataset``, ``file_name`` and the envelope ``content``. A value counts by its first
    line, as the structured layer reads it: ``missing`` without one, ``integers`` and
    ``decimals`` by valid number text. ``longest`` is the length of whole values. Surplus
    fields, which have no name of their own, are left out.
    """
    fields = raw.select("dataset", "file_name", F.explode(F.from_json("content", "map<string,string>")).alias("field", "whole"))
    fields = fields.where("field <> 'null'").withColumn("value", first_line(F.col("whole")))
    return fields.groupBy("dataset", "field").agg(
        F.countDistinct("file_name").alias("files"),
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("value").isNull()).alias("missing"),
        F.countDistinct("value").alias("distinct_values"),
        F.count_if(is_valid_integer(F.col("value"))).alias("integers"),
        F.count_if(is_valid_decimal(F.col("value"))).alias("decimals"),
        F.count_if(has_newline(F.col("whole"))).alias("multi_line"),
        F.max(F.length("whole")).cast("bigint").alias("longest"),
    )
