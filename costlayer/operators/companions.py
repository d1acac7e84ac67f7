"""Which options are sold together on the same vehicles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Companions kept per option code.
COMPANIONS = 5
#: Codes of one vehicle that are paired in one piece; a vehicle with more is dealt out in pieces of so many.
CODES_AT_ONCE = 64


def shared_vehicles(codes: DataFrame, codes_at_once: int = CODES_AT_ONCE) -> DataFrame:
    """Vehicles per pair of codes, ``code`` before ``other``: ``shared``.

    ``codes`` has each vehicle's codes once, as the sorted array ``codes``. Every
    pair of a vehicle is counted, partly before the shuffle, so common codes are no
    burden to one task, and neither is a vehicle with thousands of codes.
    """
    small = codes.where(F.size("codes") <= codes_at_once).select("codes", F.lit(0).alias("start"), F.size("codes").alias("n"))
    large = codes.where(F.size("codes") > codes_at_once)
    pieces = large.select("vin", "codes", F.explode(F.expr(f"sequence(0, size(codes) - 1, {codes_at_once})")).alias("start"))
    pieces = pieces.repartition("vin", "start").select("codes", "start", F.lit(codes_at_once).alias("n"))
    firsts = small.union(pieces).select("codes", "start", F.posexplode(F.slice("codes", F.col("start") + 1, F.col("n"))).alias("at", "code"))
    rest = F.slice("codes", F.col("start") + F.col("at") + 2, F.size("codes"))
    return firsts.select("code", F.explode(rest).alias("other")).groupBy("code", "other").agg(F.count(F.lit(1)).alias("shared"))


def sold_together(sales: DataFrame, companions: int = COMPANIONS, codes_at_once: int = CODES_AT_ONCE) -> DataFrame:
    """Per option code the codes most often found on the same vehicles, ranked from 1; of equal ones the first by name.

    Lines without a vehicle or a code don't count, and repeated lines count once.
    """
    rows = sales.where("vin <> '' and options_code <> ''").select("vin", "options_code")
    codes = rows.groupBy("vin").agg(F.array_sort(F.collect_set("options_code")).alias("codes"))
    pairs = shared_vehicles(codes, codes_at_once)
    both = pairs.select(F.explode(F.array(F.struct("code", "other", "shared"), F.struct(F.col("other").alias("code"), F.col("code").alias("other"), "shared"))).alias("p")).select("p.*")
    # Spark keeps only the first ranks of each task before it shuffles
    best = Window.partitionBy("code").orderBy(F.desc("shared"), "other")
    ranked = both.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= companions)
    vehicles = codes.select(F.explode("codes").alias("code")).groupBy("code").agg(F.count(F.lit(1)).alias("vehicles"))
    return ranked.join(vehicles, "code").select(
        F.col("code").alias("options_code"), "rank", F.col("other").alias("companion_code"), F.col("shared").alias("shared_vehicles"), "vehicles"
    )
