"""JSON envelopes: each delivered record kept whole as one JSON object.

The raw layer stores one required string column, ``content``, so a new field
in a delivery never breaks the landing step (schema on read). Extra columns
computed from the record, such as its delivery file, sit beside ``content``,
never inside it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ENVELOPE_SCHEMA = "content STRING"


def envelope_column(fields: Sequence[str]) -> Column:
    """A JSON object of the named string columns; NULL becomes JSON null."""
    return F.to_json(F.struct(*[F.col(f"`{f}`") for f in fields]), {"ignoreNullFields": "false"})


def to_envelope(
    df: DataFrame, fields: Sequence[str], extra: Mapping[str, Column] | None = None
) -> DataFrame:
    """One ``content`` envelope per row, after any extra columns.

    An extra column named ``content`` is ignored: the envelope always wins.
    """
    extras = [expr.alias(name) for name, expr in (extra or {}).items() if name != "content"]
    return df.select(*extras, envelope_column(fields).alias("content"))


def require_content(df: DataFrame) -> DataFrame:
    """Fail the job on an envelope that is NULL; other columns pass through."""
    checked = F.coalesce(F.col("content"), F.raise_error(F.lit("raw envelope without content")))
    return df.select(*[c for c in df.columns if c != "content"], checked.alias("content"))


def write_envelopes(df: DataFrame, path: str) -> None:
    """Write newline-delimited JSON, one ``{"content": "<envelope>"}`` line per row.

    The envelope is itself JSON text, so each record is encoded twice.
    """
    df.select("content").write.option("encoding", "UTF-8").json(path)


def load_envelopes(spark: SparkSession, path: str) -> DataFrame:
    """Load envelopes under a schema in which ``content`` is required.

    A line that is not JSON, lacks ``content`` or holds a null fails the load.
    """
    loaded = spark.read.schema(ENVELOPE_SCHEMA).option("mode", "FAILFAST").json(path)
    return require_content(loaded)
