"""Reading fields out of JSON envelopes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def json_field(content: Column, key: str) -> Column:
    """A top-level field of a JSON object held as text, matched case-sensitively.

    NULL when the key is absent or holds JSON null. To read several keys of
    the same envelope, parse once with ``json_tuple`` instead (see
    :func:`costlayer.operators.structure.parse_fields`).
    """
    escaped = key.replace("\\", "\\\\").replace("'", "\\'")
    return F.get_json_object(content, f"$['{escaped}']")
