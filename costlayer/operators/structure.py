"""Raw envelopes to typed, cleaned rows (schema on write).

The envelope is parsed once per row with ``json_tuple``; the rule filter and
the cleaning expressions then read the extracted strings. Rejected rows are
filtered out before any number is checked, so junk in a rejected row never
fails the job, while junk in a kept row always does, even when a later step
reads no number column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costlayer.specs import DatasetSpec


def parse_fields(raw: DataFrame, keys: Sequence[str], keep: Sequence[str] = ()) -> tuple[DataFrame, dict[str, Column]]:
    """Extract top-level keys of ``content`` in one parse.

    Returns the parsed frame and a mapping from key to its column. An absent
    key or a JSON null gives NULL; undeclared keys are ignored.
    """
    names = [f"__field{i}" for i in range(len(keys))]
    parsed = raw.select(*[F.col(c) for c in keep], F.json_tuple(F.col("content"), *keys).alias(*names))
    return parsed, {k: F.col(n) for k, n in zip(keys, names)}


def project_fields(parsed: DataFrame, values: dict[str, Column], spec: DatasetSpec, keep: Sequence[str] = ()) -> DataFrame:
    """Clean, cast and rename each declared field."""
    return parsed.select(*[F.col(c) for c in keep], *[f.expression(values[f.source]).alias(f.name) for f in spec.fields])


def structure(raw: DataFrame, spec: DatasetSpec, keep: Sequence[str] = ()) -> DataFrame:
    """Rows of ``raw`` that no reject rule removes, typed as ``spec`` declares.

    ``keep`` names columns of ``raw`` (such as the delivery file) to carry
    along in front of the structured columns.
    """
    parsed, values = parse_fields(raw, spec.header, keep)
    kept = parsed.where(spec.keeps(values))
    return project_fields(kept, values, spec, keep)


def delivered_fields(rows: DataFrame, spec: DatasetSpec) -> dict[str, Column]:
    """The declared fields of a frame that still has them as columns."""
    return {k: F.col(f"`{k}`") for k in spec.header}


def structure_rows(rows: DataFrame, spec: DatasetSpec, keep: Sequence[str] = ()) -> DataFrame:
    """:func:`structure` for delivered rows that have not been enveloped.

    An envelope holds the delivered strings unchanged, so applying the rules
    to the columns directly gives the same rows without encoding and
    parsing JSON; report jobs use this shortcut, layer jobs do not.
    """
    values = delivered_fields(rows, spec)
    return project_fields(rows.where(spec.keeps(values)), values, spec, keep)


def classify_rows(rows: DataFrame, spec: DatasetSpec, keep: Sequence[str] = ()) -> DataFrame:
    """Each delivered row with two flags: ``structured`` (kept) and ``reported`` (gives an error row)."""
    values = delivered_fields(rows, spec)
    return rows.select(
        *[F.col(c) for c in keep],
        (~spec.rejects(values)).alias("structured"),
        spec.reason(values).isNotNull().alias("reported"),
    )
