"""Which documents models may learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the quarter of documents that no model learns from; false without a doc_id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def sample(rows: DataFrame, key: str, size: int, total: int) -> DataFrame:
    """About ``size`` of ``total`` rows, chosen by a hash of ``key``."""
    return rows.where(F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(1 << 30)) < int(min(1.0, size / max(1, total)) * (1 << 30)))
