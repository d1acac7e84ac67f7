"""Catalog codes that an unknown option code may be a typing error for.

Two codes within ``distance`` edits of each other have a common remainder after at
most ``distance`` characters are deleted from each. So codes meet in an equi-join
on what such deletions leave, and only those that meet are compared in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costlayer.functions.numbers import TOTAL

DISTANCE = 1
LOWER, UPPER = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _shorter(text: Column) -> Column:
    """``text`` and everything that deleting one of its characters leaves."""
    one = F.transform(F.sequence(F.lit(1), F.length(text)), lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text))))
    return F.when(F.length(text) > 0, F.concat(F.array(text), one)).otherwise(F.array(text))


def _remainders(codes: DataFrame, distance: int) -> DataFrame:
    """``codes`` with each ``remainder`` of ``folded`` after up to ``distance`` deletions, once each."""
    out = codes.withColumn("remainder", F.col("folded"))
    for _ in range(distance):
        out = out.withColumn("remainder", F.explode(F.array_distinct(_shorter(F.col("remainder"))))).distinct()
    return out


def nearest_codes(unknown: DataFrame, known: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """The ``catalog_code`` values of ``known`` nearest to each ``options_code`` of ``unknown``, with their ``distance``.

    Distances count inserted, deleted and replaced characters, a-z read as A-Z.
    All codes at the smallest distance are returned, if it is at most ``distance``.
    Both frames hold distinct codes.
    """
    def folded(name: str) -> Column:
        return F.translate(name, LOWER, UPPER).alias("folded")

    left = _remainders(unknown.select("options_code", folded("options_code")), distance)
    right = _remainders(known.select("catalog_code", folded("catalog_code")), distance)
    pairs = left.alias("a").join(right.alias("b"), "remainder").select("options_code", "catalog_code", F.levenshtein("a.folded", "b.folded").alias("distance"))
    pairs = pairs.where(F.col("distance") <= distance).distinct()
    nearest = pairs.groupBy("options_code").agg(F.min("distance").alias("distance"))
    return pairs.join(nearest, ["options_code", "distance"]).select("options_code", "catalog_code", "distance")


def nearest_catalog_codes(sales: DataFrame, catalog: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """Sold codes that the catalog lacks, with their lines and sales and the nearest catalog codes.

    A code without a near one has a single row with NULL instead. ``model_lines``
    counts the lines whose model the catalog lists with that code. Lines are summed
    per code and model first, so a code with very many lines costs no more than others.
    """
    rows = catalog.where("option_code <> ''").select(F.col("option_code").alias("catalog_code"), "model").distinct()
    known = rows.select("catalog_code").distinct()
    lines = sales.where("options_code <> ''").groupBy("options_code", "model_text").agg(F.count(F.lit(1)).alias("n"), F.sum("sales_price").alias("sales"))
    lines = lines.join(known, F.col("options_code") == F.col("catalog_code"), "left_anti")
    totals = lines.groupBy("options_code").agg(F.sum("n").alias("lines"), F.sum("sales").cast(TOTAL).alias("total_sales"))
    near = nearest_codes(totals.select("options_code"), known, distance)
    of_model = near.join(lines, "options_code").join(rows.withColumnRenamed("model", "model_text"), ["catalog_code", "model_text"])
    of_model = of_model.groupBy("options_code", "catalog_code").agg(F.sum("n").alias("model_lines"))
    out = totals.join(near, "options_code", "left").join(of_model, ["options_code", "catalog_code"], "left")
    model_lines = F.when(F.col("catalog_code").isNotNull(), F.coalesce("model_lines", F.lit(0)))
    return out.select("options_code", "catalog_code", "distance", "lines", "total_sales", model_lines.cast("bigint").alias("model_lines"))
