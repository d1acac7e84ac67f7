"""Error routing: one error row per offending record, with a fixed reason.

An error row holds the record's envelope, a pipe and the reason of the
first rule it breaks, plus the load time of the run. Nothing downstream
waits for the error tables.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costlayer.functions.text import envelope_of, reason_of
from costlayer.operators.structure import delivered_fields, parse_fields
from costlayer.sources.envelope import envelope_column
from costlayer.specs import DatasetSpec


def load_timestamp() -> Column:
    """The load time of one query: one value for every row it writes."""
    return F.current_timestamp()


def run_timestamp() -> Column:
    """The load time of a run of several queries, fixed once on the driver."""
    return F.lit(datetime.now(timezone.utc)).cast("timestamp")


def route_errors(
    raw: DataFrame, spec: DatasetSpec, load_ts: Column | None = None, keep: Sequence[str] = ()
) -> DataFrame:
    """Error rows of ``raw`` under the rules of ``spec``.

    Columns: ``keep``, then ``error_record_with_reason`` and ``load_ts``.
    """
    parsed, values = parse_fields(raw, spec.header, [*keep, "content"])
    reason = spec.reason(values)
    record = F.concat(F.col("content"), F.lit("|"), reason)
    return parsed.where(reason.isNotNull()).select(
        *[F.col(c) for c in keep],
        record.alias("error_record_with_reason"),
        (load_ts if load_ts is not None else load_timestamp()).alias("load_ts"),
    )


def route_rows(rows: DataFrame, spec: DatasetSpec, load_ts: Column | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """:func:`route_errors` for delivered rows that have not been enveloped.

    The rules read the columns directly; only offending rows are enveloped.
    """
    values = delivered_fields(rows, spec)
    reason = spec.reason(values)
    record = F.concat(envelope_column(spec.header), F.lit("|"), reason)
    return rows.where(reason.isNotNull()).select(
        *[F.col(c) for c in keep],
        record.alias("error_record_with_reason"),
        (load_ts if load_ts is not None else load_timestamp()).alias("load_ts"),
    )


def split_error_records(errors: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Stored error records back into ``content`` and ``reason`` (split at the last pipe)."""
    record = F.col("error_record_with_reason")
    return errors.select(*[F.col(c) for c in keep], envelope_of(record).alias("content"), reason_of(record).alias("reason"))
