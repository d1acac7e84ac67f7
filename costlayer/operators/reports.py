"""Aggregate reports over the profit table.

Every report is one grouped aggregation: Spark aggregates partially on the
map side, so a hot key (one option code is on a tenth of all lines) is
reduced to one partial row per task before the shuffle. Sums of money are
exact ``decimal(38, 9)``.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType

from costlayer.functions.numbers import MONEY, TOTAL
from costlayer.operators.costing import FALLBACK_RATIO
from costlayer.operators.periods import agreed

# Percentile accuracy: relative rank error 1/10000, well inside 1% of a group.
PERCENTILE_ACCURACY = 10000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def _totals(profit: DataFrame, key: str) -> DataFrame:
    return profit.groupBy(key).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count("production_costs").alias("priced_lines"),
        F.sum("sales_price").cast(TOTAL).alias("total_sales"),
        F.sum("production_costs").cast(TOTAL).alias("total_cost"),
        F.sum("profit").cast(TOTAL).alias("total_profit"),
    )


def profit_by_model(profit: DataFrame) -> DataFrame:
    """Sales, cost and profit totals per model (NULL model is one group)."""
    return _totals(profit, "model_text")


def profit_by_option_code(profit: DataFrame) -> DataFrame:
    """Sales, cost and profit totals per option code (NULL code is one group)."""
    return _totals(profit, "options_code")


def top_profit_option_codes(by_code: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` codes with the largest total profit, ranked 1..k.

    Ties on profit are broken by code in code-point order. The top-k runs as
    a distributed partial top-k; only ``k`` rows reach the final ranking.
    """
    order = [F.col("total_profit").desc(), F.col("options_code").asc()]
    top = (
        by_code.where(F.col("options_code").isNotNull() & F.col("total_profit").isNotNull())
        .select("options_code", "total_profit")
        .orderBy(*order)
        .limit(k)
    )
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast(IntegerType()))
    return ranked.select("rank", "options_code", "total_profit")


def profit_per_vehicle(profit: DataFrame) -> DataFrame:
    """Option lines, unpriced lines, sales and profit per vehicle."""
    return profit.groupBy("vin").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("production_costs").isNull(), F.lit(1))).alias("unpriced_lines"),
        F.sum("sales_price").cast(TOTAL).alias("total_sales"),
        F.sum("profit").cast(TOTAL).alias("total_profit"),
    )


def coverage_by_model(tiers: DataFrame) -> DataFrame:
    """Per model, lines priced by each cost rule and lines left unpriced."""
    tier = F.col("tier")

    def lines_where(cond):
        return F.count(F.when(cond, F.lit(1)))

    return tiers.groupBy("model_text").agg(
        F.count(F.lit(1)).alias("lines"),
        *[lines_where(tier == t).alias(f"tier{t}_lines") for t in (1, 2, 3, 4)],
        lines_where(tier.isNull()).alias("no_tier_lines"),
        lines_where(F.col("production_costs").isNull()).alias("unpriced_lines"),
    )


def tier_counts(tiers: DataFrame) -> DataFrame:
    """Lines, cost and profit per cost rule (NULL tier for none)."""
    return tiers.groupBy("tier").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum("production_costs").cast(TOTAL).alias("total_cost"),
        F.sum("profit").cast(TOTAL).alias("total_profit"),
    )


def loss_making_lines(profit: DataFrame) -> DataFrame:
    """Lines whose cost exceeds the price (NULL profit is not a loss)."""
    return profit.where(F.col("profit") < 0)


def approx_distinct_vehicles(sales: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct vehicles per model, from mergeable HyperLogLog++ sketches."""
    return sales.groupBy("model_text").agg(
        F.approx_count_distinct("vin", rsd).cast(DoubleType()).alias("estimated_vehicles")
    )


def approx_profit_quantiles(profit: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Median and 90th-percentile line profit per model from mergeable quantile sketches."""
    q = F.percentile_approx("profit", [0.5, 0.9], accuracy)
    return (
        profit.groupBy("model_text")
        .agg(F.count("profit").alias("profit_lines"), q.alias("__q"))
        .select(
            "model_text",
            "profit_lines",
            F.col("__q").getItem(0).alias("p50"),
            F.col("__q").getItem(1).alias("p90"),
        )
    )


def vehicle_option_counts(sales: DataFrame) -> DataFrame:
    """Per vehicle: lines, distinct codes, codes on two or more lines, lines without a code, total quantity.

    NULL and empty codes are no codes, and a missing quantity adds nothing. The
    lines of each code are summed first, so one vehicle with very many lines
    reaches the second step as one row per code.
    """
    per_code = sales.groupBy("vin", "options_code").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("option_quantities").cast("decimal(19,0)")).alias("quantity")
    )
    has_code = F.coalesce(F.col("options_code") != "", F.lit(False))
    return per_code.groupBy("vin").agg(
        F.sum("n").alias("lines"),
        F.count_if(has_code).alias("distinct_codes"),
        F.count_if(has_code & (F.col("n") > 1)).alias("repeated_codes"),
        F.sum(F.when(has_code, 0).otherwise(F.col("n"))).alias("lines_without_code"),
        F.sum("quantity").cast("decimal(38,0)").alias("total_quantity"),
    )


def fallback_rate_check(tiers: DataFrame, fallback_ratio: Decimal = FALLBACK_RATIO) -> DataFrame:
    """Per model, what its lines with a catalog cost really cost against ``fallback_ratio`` of their price.

    ``actual_rate`` is the ratio that would have been right for the model as a
    whole; ``mean_error`` is how far off the assumed cost is per line.
    """
    known = tiers.where((F.col("tier") == 2) & F.col("production_costs").isNotNull())
    known = known.withColumn("assumed", (F.col("sales_price") * F.lit(fallback_ratio)).cast(MONEY))
    error = F.sum(F.abs(F.col("production_costs") - F.col("assumed"))).cast(DoubleType()) / F.count(F.lit(1))
    sums = known.groupBy("model_text").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("sales_price").cast(TOTAL).alias("total_sales"),
        F.sum("production_costs").cast(TOTAL).alias("actual_cost"),
        F.sum("assumed").cast(TOTAL).alias("assumed_cost"),
        error.alias("mean_error"),
    )
    rate = F.col("actual_cost").cast(DoubleType()) / F.col("total_sales").cast(DoubleType())
    return sums.select(
        "model_text", "lines", "total_sales", "actual_cost", "assumed_cost", rate.alias("actual_rate"), "mean_error"
    )


def current_nameplates(nameplates: DataFrame) -> DataFrame:
    """Brand and platform of each nameplate code, from the rows of its newest ``landed_at``.

    Each is NULL where those rows disagree on it.
    """
    per_delivery = nameplates.groupBy("nameplate_code", "landed_at").agg(agreed("brand"), agreed("platform"))
    newest = F.max_by(F.struct("brand", "platform"), "landed_at").alias("newest")
    return per_delivery.groupBy("nameplate_code").agg(newest).select("nameplate_code", "newest.*")


def profit_by_brand(profit: DataFrame, nameplates: DataFrame) -> DataFrame:
    """Totals of the profit table per brand and platform; each line counts once.

    Lines are summed per model before the models meet their nameplates. Models
    without a nameplate, or with contradicting ones, fall under NULL.
    """
    per_model = _totals(profit, "model_text")
    current = current_nameplates(nameplates)
    joined = per_model.join(current, per_model["model_text"] == current["nameplate_code"], "left")
    return joined.groupBy("brand", "platform").agg(
        F.sum("lines").alias("lines"),
        F.sum(F.when(F.col("nameplate_code").isNull(), F.col("lines")).otherwise(0)).alias("unmapped_lines"),
        *[F.sum(c).cast(TOTAL).alias(c) for c in ("total_sales", "total_cost", "total_profit")],
    )
