"""Runs of days and periods of validity over deliveries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def delivery_gaps(deliveries: DataFrame) -> DataFrame:
    """Runs of days without a delivery, of rows with ``dataset`` and ``landed_at``.

    A dataset's days run from its first delivery to the last one of any dataset.
    The run that reaches that day is ``still_open``. Days are reduced to one row
    each before they are put in order.
    """
    days = deliveries.select("dataset", utc_date(F.col("landed_at")).alias("day")).distinct()
    last = days.agg(F.max("day")).scalar()
    following = F.lead("day").over(Window.partitionBy("dataset").orderBy("day"))
    runs = days.withColumn("next", following).withColumn("last", last)
    runs = runs.select("dataset", F.date_add("day", 1).alias("first_day"), F.coalesce(F.date_sub("next", 1), "last").alias("last_day"), F.col("next").isNull().alias("still_open"))
    gaps = runs.where("first_day <= last_day")
    return gaps.select("dataset", "first_day", "last_day", (F.date_diff("last_day", "first_day") + 1).alias("days"), "still_open")


def agreed(name: str) -> Column:
    """The value that all rows of a group share, NULL if they differ."""
    return F.when((F.min(name) == F.max(name)) & (F.count(name) == F.count(F.lit(1))), F.min(name)).alias(name)


def nameplate_history(nameplates: DataFrame) -> DataFrame:
    """Brand and platform of each ``nameplate_code`` by periods, from structured rows with ``landed_at``.

    A delivery whose rows contradict each other leaves a value NULL. Deliveries that
    change neither value lengthen the period; a return to an earlier value starts a new one.
    """
    told = nameplates.groupBy("nameplate_code", "landed_at").agg(agreed("brand"), agreed("platform"))
    of_code = Window.partitionBy("nameplate_code").orderBy("landed_at")
    before = F.lag(F.struct("brand", "platform")).over(of_code)
    told = told.withColumn("starts", (before.isNull() | ~before.eqNullSafe(F.struct("brand", "platform"))).cast("int"))
    told = told.withColumn("period", F.sum("starts").over(of_code))
    periods = told.groupBy("nameplate_code", "period").agg(
        F.min("landed_at").alias("valid_from"), F.first("brand").alias("brand"), F.first("platform").alias("platform"), F.count(F.lit(1)).alias("deliveries")
    )
    valid_to = F.lead("valid_from").over(Window.partitionBy("nameplate_code").orderBy("valid_from"))
    return periods.select("nameplate_code", "valid_from", valid_to.alias("valid_to"), "brand", "platform", "deliveries")
