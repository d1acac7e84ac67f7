"""Production cost and profit per sold option line.

Each structured sales line is left-joined to the catalog rows of the same
option code and model (case-sensitive; NULL never matches), so a line paired
with two catalog rows appears twice. Its production cost is decided by the
first rule that holds:

1. the price is zero or below: cost 0;
2. it is paired with a catalog row: that row's material cost, even NULL;
3. its code is in the catalog under another model: the mean material cost
   over that code's distinct catalog rows (NULLs skipped; NULL if all NULL);
4. its code is certainly absent from the catalog: 45% of the price;
5. otherwise NULL.

"Certainly absent" follows SQL ``NOT IN``: it is true for any code when the
catalog is empty, and never true once any catalog row has a NULL code (then
every would-be rule-4 line gets a NULL cost). A line with a NULL code is
never rule 3 and is rule 4 only for an empty catalog. Profit is price minus
cost, NULL with the cost; quantities never scale either.

Plan shape: two equi-joins (exact pair, then per-code mean) whose strategy
Catalyst and adaptive execution choose by measured size - broadcast below
the threshold, otherwise a sort-merge join with skew splitting for hot codes.
The catalog-wide facts (is it empty, does it hold a NULL code) are one
uncorrelated scalar subquery computed once; no cross join is needed.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from costlayer.functions.numbers import MONEY

# Share of the sales price used as cost when the catalog lacks the code.
FALLBACK_RATIO = Decimal("0.45")

CATALOG_COLUMNS = ("model", "option_code", "option_desc", "material_cost")
SALES_COLUMNS = ("vin", "option_quantities", "options_code", "option_desc", "model_text", "sales_price")
PROFIT_COLUMNS = (*SALES_COLUMNS, "production_costs", "profit")


def known_codes(catalog: DataFrame) -> DataFrame:
    """The distinct option codes of the catalog, a NULL code included."""
    return catalog.select("option_code").distinct()


def distinct_rows(catalog: DataFrame) -> DataFrame:
    """Whole-row deduplication of the catalog over its four columns."""
    return catalog.select(*CATALOG_COLUMNS).distinct()


def mean_money(value: Column) -> Column:
    """Exact mean of a money column: sum over count, rounded once at nine decimals."""
    return F.when(F.count(value) > 0, (F.sum(value) / F.count(value)).cast(MONEY))


def average_cost(catalog: DataFrame) -> DataFrame:
    """Mean material cost per option code over the distinct catalog rows.

    Rows with a NULL model count; a NULL code forms its own group.
    """
    return distinct_rows(catalog).groupBy("option_code").agg(mean_money(F.col("material_cost")).alias("avg_cost"))


FACTS = "__catalog_facts"


def with_catalog_facts(df: DataFrame, catalog: DataFrame) -> tuple[DataFrame, Column, Column]:
    """Attach the catalog-wide facts as one scalar subquery, computed once per query.

    Returns the frame and two columns: whether the catalog is empty and
    whether it holds a NULL code.
    """
    facts = catalog.agg(
        F.struct(
            (F.count(F.lit(1)) == 0).alias("empty"),
            (F.count(F.lit(1)) > F.count("option_code")).alias("null_code"),
        )
    ).scalar()
    return df.withColumn(FACTS, facts), F.col(f"{FACTS}.empty"), F.col(f"{FACTS}.null_code")


def match_exact(sales: DataFrame, catalog: DataFrame) -> DataFrame:
    """Left join of sales to the catalog on code and model.

    Adds ``matched`` (true for a pair, even with a NULL cost) and the
    catalog's ``material_cost``; duplicate catalog rows give duplicate pairs.
    """
    cat = catalog.select(
        F.col("option_code").alias("__pair_code"),
        F.col("model").alias("__pair_model"),
        F.col("material_cost"),
        F.lit(True).alias("__paired"),
    )
    joined = sales.join(
        cat,
        (sales["options_code"] == cat["__pair_code"]) & (sales["model_text"] == cat["__pair_model"]),
        "left",
    )
    return joined.withColumn("matched", F.coalesce(F.col("__paired"), F.lit(False))).drop(
        "__pair_code", "__pair_model", "__paired"
    )


def attach_average(sales: DataFrame, catalog: DataFrame, how: str = "left") -> DataFrame:
    """Join each sales line to its code's catalog mean.

    Adds ``known`` (the code is a catalog code) and ``avg_cost``. With
    ``how="inner"`` only lines whose code the catalog knows remain.
    """
    means = (
        average_cost(catalog)
        .where(F.col("option_code").isNotNull())
        .select(F.col("option_code").alias("__mean_code"), "avg_cost", F.lit(True).alias("__known"))
    )
    joined = sales.join(means, sales["options_code"] == means["__mean_code"], how)
    return joined.withColumn("known", F.coalesce(F.col("__known"), F.lit(False))).drop("__mean_code", "__known")


def membership(sales: DataFrame, catalog: DataFrame) -> DataFrame:
    """Three-valued ``in_catalog`` and ``not_in_catalog`` per sales line (SQL ``IN`` / ``NOT IN``)."""
    flagged, empty, null_code = with_catalog_facts(attach_average(sales, catalog), catalog)
    code = F.col("options_code")
    in_catalog = (
        F.when(empty, F.lit(False))
        .when(F.col("known"), F.lit(True))
        .when(code.isNull() | null_code, F.lit(None).cast("boolean"))
        .otherwise(F.lit(False))
    )
    return (
        flagged.withColumn("in_catalog", in_catalog)
        .withColumn("not_in_catalog", ~F.col("in_catalog"))
        .drop(FACTS)
    )


def cost_tiers(sales: DataFrame, catalog: DataFrame, fallback_ratio: Decimal = FALLBACK_RATIO) -> DataFrame:
    """Sales lines with ``tier`` (1-4 or NULL), ``production_costs`` and ``profit``.

    Also keeps ``matched``, ``material_cost``, ``known`` and ``avg_cost`` so
    reports can explain an unpriced line.
    """
    paired, empty, null_code = with_catalog_facts(attach_average(match_exact(sales, catalog), catalog), catalog)
    return with_costs(paired, empty, null_code, fallback_ratio).drop(FACTS)


def with_costs(paired: DataFrame, empty: Column, null_code: Column, fallback_ratio: Decimal = FALLBACK_RATIO) -> DataFrame:
    """Apply the cost rules to sales lines that have ``matched``, ``material_cost``, ``known`` and ``avg_cost``.

    ``empty`` and ``null_code`` say whether the catalog is empty and whether it holds a NULL code.
    """
    price = F.col("sales_price")
    tier = (
        F.when(price <= 0, F.lit(1))
        .when(F.col("matched"), F.lit(2))
        .when(F.col("known"), F.lit(3))
        .when(empty | (F.col("options_code").isNotNull() & ~null_code), F.lit(4))
        .cast(IntegerType())
    )
    cost = (
        F.when(F.col("tier") == 1, F.lit(0).cast(MONEY))
        .when(F.col("tier") == 2, F.col("material_cost"))
        .when(F.col("tier") == 3, F.col("avg_cost"))
        .when(F.col("tier") == 4, (price * F.lit(fallback_ratio)).cast(MONEY))
        .cast(MONEY)
    )
    return (
        paired.withColumn("tier", tier)
        .withColumn("production_costs", cost)
        .withColumn("profit", (price - F.col("production_costs")).cast(MONEY))
    )


def order_by_vin(df: DataFrame) -> DataFrame:
    """Sort by ``vin`` in code-point order; equal vins come in any order.

    The range shuffle of a global sort sends equal keys to one task, so a
    hash of the whole row breaks ties: the lines of one hot vin spread over
    neighbouring partitions while the vin order is kept. The hash is
    deterministic, so a retried task rebuilds the same partitions.
    """
    return df.orderBy(F.col("vin"), F.xxhash64(*[F.col(c) for c in df.columns]))


def production_cost_and_profit(
    sales: DataFrame, catalog: DataFrame, ordered: bool = True, fallback_ratio: Decimal = FALLBACK_RATIO
) -> DataFrame:
    """The profit table: the six sales columns, ``production_costs`` and ``profit``.

    With ``ordered`` the rows are sorted by ``vin`` (code-point order).
    ``fallback_ratio`` is the share of the price used when the catalog lacks
    the code.
    """
    out = cost_tiers(sales, catalog, fallback_ratio).select(*PROFIT_COLUMNS)
    return order_by_vin(out) if ordered else out


def unpriced_reason() -> Column:
    """Why a line of :func:`cost_tiers` has no production cost (NULL when it has one)."""
    return (
        F.when(F.col("production_costs").isNotNull(), F.lit(None).cast("string"))
        .when(F.col("tier") == 2, F.lit("matched row has no cost"))
        .when(F.col("tier") == 3, F.lit("code has no cost"))
        .when(F.col("options_code").isNull(), F.lit("no code"))
        .otherwise(F.lit("catalog has a null code"))
    )
