"""What an option costs to make, learned from options whose cost is known.

The catalog lacks some codes, and some of its rows have no cost. Their cost is
estimated as a share of the sales price: the share that fits the known lines best,
which is the median of their shares weighted by price. To show how well this serves codes that are new to
the catalog, lines with a known cost get an estimate too, learned without any line of
their own code.

On sales of a hundred codes, shares by price range, model or description did not estimate the cost
of a new code clearly better than one share for all.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costlayer.functions.numbers import MONEY
from costlayer.operators.costing import FALLBACK_RATIO

#: Shares are told apart in steps of one percent of themselves, between a billionth and a billion.
STEPS, SMALLEST, LARGEST = 100, 1e-9, 1e9
SHARE = "decimal(19,9)"


def lines_to_estimate(tiers: DataFrame) -> DataFrame:
    """Lines of :func:`costlayer.operators.costing.cost_tiers` with a cost from their own catalog row (``known_cost``), by the fallback rule, or with none."""
    known = (F.col("tier") == 2) & F.col("production_costs").isNotNull()
    chosen = known | (F.col("tier") == 4) | F.col("production_costs").isNull()
    return tiers.where(chosen).select(
        "vin", "options_code", "option_desc", "model_text", "sales_price", "tier", F.when(known, F.col("production_costs")).alias("known_cost")
    )


def _shares_of_others(steps: np.ndarray, weights: np.ndarray):
    """A function of a code's own ``steps`` and ``weights`` that gives the weighted median share of all other lines.

    The arguments hold all known lines, by ascending step. The median is null if no other line has a weight.
    """

    @F.pandas_udf("double")
    def median_share(own_steps: pd.Series, own_weights: pd.Series) -> pd.Series:
        found = np.full(len(own_steps), np.nan)
        for i, (own, weight) in enumerate(zip(own_steps, own_weights)):
            others = weights.copy()
            others[np.searchsorted(steps, own)] -= weight
            sums = np.cumsum(others)
            if sums[-1] > 0:
                found[i] = np.exp(steps[np.searchsorted(sums, sums[-1] / 2)] / STEPS)
        return pd.Series(found)

    return median_share


def learned_costs(lines: DataFrame) -> DataFrame:
    """``lines`` with ``estimated_cost``, learned from the known lines of other option codes.

    Without such lines it is 45% of the price. ``lines`` come from
    :func:`lines_to_estimate` and are read three times, so store them first. Known lines are summed up by
    share, of which there are at most some 4,000; every task gets these sums and takes out a code's own.
    """
    share = F.least(F.greatest(F.col("known_cost").cast("double") / F.col("sales_price").cast("double"), F.lit(SMALLEST)), F.lit(LARGEST))
    # whole weights add up exactly, so a code's own lines leave no trace when they are taken out
    known = lines.where("known_cost is not null").select("options_code", F.round(F.log(share) * STEPS).cast("bigint").alias("step"), F.ceil("sales_price").cast("double").alias("weight"))
    every = known.groupBy("step").agg(F.sum("weight").alias("weight")).orderBy("step").collect()
    if not every:
        return lines.withColumn("estimated_cost", (F.col("sales_price") * F.lit(FALLBACK_RATIO).cast(SHARE)).cast(MONEY))
    steps, weights = np.array([r.step for r in every]), np.array([r.weight for r in every])
    by_code = known.groupBy("options_code", "step").agg(F.sum("weight").alias("weight"))
    own = by_code.groupBy("options_code").agg(F.collect_list(F.struct("step", "weight")).alias("own"))
    of_others = F.nanvl(_shares_of_others(steps, weights)("own.step", "own.weight"), F.lit(None).cast("double"))
    of_code = own.select("options_code", F.struct(of_others.cast(SHARE).alias("share")).alias("learned"))
    overall = F.lit(float(np.exp(steps[np.searchsorted(np.cumsum(weights), weights.sum() / 2)] / STEPS))).cast(SHARE)
    share = F.when(F.col("learned").isNotNull(), F.col("learned.share")).otherwise(overall)
    cost = F.col("sales_price") * F.coalesce(share, F.lit(FALLBACK_RATIO).cast(SHARE))
    return lines.join(of_code, "options_code", "left").select(*lines.columns, cost.cast(MONEY).alias("estimated_cost"))
