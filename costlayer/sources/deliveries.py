"""Deliveries of small files, kept as rows of a table: ``file_id, file_name, arrived_at, body``.

Markets send many small files, and send some again: a later delivery of a file
name replaces what the earlier ones brought.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costlayer.functions.json import json_field
from costlayer.sources import delimited
from costlayer.sources.landing import name_matches

#: A delivery among those of its file name: the latest arrival, of equal ones the greatest file_id.
ORDER = ("arrived_at", "file_id")


def newest(rows: DataFrame, of: DataFrame | None = None) -> DataFrame:
    """``rows`` that belong to the newest delivery of their ``file_name``.

    ``rows`` has ``file_name``, ``arrived_at`` and ``file_id``. ``of`` lists the
    deliveries to choose from, also those without rows; by default ``rows`` itself.
    Only names and times are shuffled to find the newest, not file bodies.
    """
    latest = (rows if of is None else of).groupBy("file_name").agg(F.max(F.struct(*ORDER)).alias("__latest"))
    latest = latest.select("file_name", *(F.col(f"__latest.{c}").alias(c) for c in ORDER))
    return rows.join(latest, ["file_name", *ORDER], "left_semi")


def envelopes(deliveries: DataFrame, keep: Sequence[str] = ("file_name",)) -> DataFrame:
    """One envelope per record of each delivery, read in its file's dialect: ``keep``, ``record_no``, ``content``."""
    return delimited.landed_records(deliveries.select(*keep, "body"), keep=keep)


def selected_envelopes(deliveries: DataFrame, pattern: str, extra: dict[str, Column] | None = None) -> DataFrame:
    """Envelopes of the newest delivery of every file that ``pattern`` selects.

    ``extra`` columns stand between ``record_no`` and ``content`` and may read
    ``content`` and the delivery's ``arrived_at``; by default ``arrived_at`` and the ``vin``.
    """
    chosen = deliveries.where(name_matches(F.col("file_name"), pattern))
    extra = extra if extra is not None else {"arrived_at": F.col("arrived_at"), "vin": json_field(F.col("content"), "VIN")}
    rows = envelopes(newest(chosen), ("file_name", "arrived_at"))
    return rows.select("file_name", "record_no", *(c.alias(name) for name, c in extra.items()), "content")
