"""Declarative description of each landed dataset.

A :class:`DatasetSpec` names the delivered header fields, how each is cleaned
and typed in the structured layer, and the validation rules. One rule object
drives both the structured filter and the error row, so the two can never
drift apart: a ``reject`` rule removes the record from the structured table
and reports it; a ``warn`` rule only reports it.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

from costlayer.functions.numbers import MONEY, is_valid_decimal, is_valid_integer
from costlayer.functions.text import clean_text, first_line, flatten_newlines, has_newline, lacks_text

# How a delivered field becomes a structured column.
CLEANERS: Mapping[str, Callable[[Column], Column]] = {
    "text": clean_text,
    "first": first_line,
    "flatten": flatten_newlines,
}


@dataclass(frozen=True)
class Field:
    """One structured column: the delivered key, its cleaning and its type."""

    source: str
    name: str
    clean: str = "text"
    kind: str = "string"  # string, bigint or money

    @property
    def numeric(self) -> bool:
        return self.kind in ("bigint", "money")

    def cleaned(self, raw: Column) -> Column:
        return CLEANERS[self.clean](raw)

    def invalid(self, raw: Column) -> Column:
        """True when the cleaned text is present but not valid number text."""
        text = self.cleaned(raw)
        valid = is_valid_integer(text) if self.kind == "bigint" else is_valid_decimal(text)
        return text.isNotNull() & ~valid

    def failure(self, raw: Column) -> Column:
        what = "integer" if self.kind == "bigint" else "decimal"
        message = F.concat(F.lit(f"invalid {what} text in {self.source}: '"), self.cleaned(raw), F.lit("'"))
        return F.raise_error(message)

    def expression(self, raw: Column) -> Column:
        """The typed column; number text is known to be valid once :meth:`DatasetSpec.keeps` held."""
        cleaned = self.cleaned(raw)
        if self.kind == "bigint":
            return cleaned.cast("bigint")
        if self.kind == "money":
            return cleaned.cast(MONEY)
        return cleaned


@dataclass(frozen=True)
class Rule:
    """A validation rule over the delivered fields.

    ``test`` receives a mapping from delivered key to its raw value column
    and returns a boolean column that is true for an offending record.
    """

    reason: str
    test: Callable[[Mapping[str, Column]], Column]
    action: str = "reject"  # reject or warn


def missing_any(*keys: str) -> Callable[[Mapping[str, Column]], Column]:
    """Offends when any listed field has no non-empty first line."""

    def test(values: Mapping[str, Column]) -> Column:
        out = None
        for key in keys:
            term = lacks_text(values[key])
            out = term if out is None else (out | term)
        return out

    return test


def newline_in(key: str) -> Callable[[Mapping[str, Column]], Column]:
    """Offends when the field holds a line feed; NULL never offends."""

    def test(values: Mapping[str, Column]) -> Column:
        return F.coalesce(has_newline(values[key]), F.lit(False))

    return test


@dataclass(frozen=True)
class DatasetSpec:
    """A landed dataset: its name, delivered header and layer rules."""

    name: str
    header: tuple[str, ...]
    fields: tuple[Field, ...]
    rules: tuple[Rule, ...] = field(default_factory=tuple)

    @property
    def raw_table(self) -> str:
        return f"{self.name}_raw"

    @property
    def structured_table(self) -> str:
        return f"{self.name}_structured"

    @property
    def error_table(self) -> str:
        return f"{self.name}_error"

    @property
    def file_glob(self) -> str:
        """Landing-file pattern: the dataset name, anything, then ``.csv``."""
        return f"{self.name}*.csv"

    def rejects(self, values: Mapping[str, Column]) -> Column:
        """True when a reject rule fires, i.e. the record is not structured."""
        terms = [r.test(values) for r in self.rules if r.action == "reject"]
        out = F.lit(False)
        for t in terms:
            out = out | t
        return out

    def keeps(self, values: Mapping[str, Column]) -> Column:
        """True for a record of the structured table; fails the job on a kept record with junk numbers.

        One ``CASE`` decides, so rejected records are never checked and the
        check cannot be pruned away when a report reads no number column:
        a dataset with junk in a kept record gives no structured rows at all.
        """
        out = F.when(self.rejects(values), F.lit(False))
        for f in self.fields:
            if f.numeric:
                out = out.when(f.invalid(values[f.source]), f.failure(values[f.source]).cast("boolean"))
        return out.otherwise(F.lit(True))

    def reason(self, values: Mapping[str, Column]) -> Column:
        """Reason of the first rule that fires, NULL when none does."""
        out = None
        for rule in self.rules:
            cond = rule.test(values)
            out = F.when(cond, F.lit(rule.reason)) if out is None else out.when(cond, F.lit(rule.reason))
        return out if out is not None else F.lit(None).cast("string")


SALES_REASON = "single col or multiple cols having null"
CATALOG_REASON = "column contains newline char"
MAPPING_REASON = "masterdata row contains null column"

# Sales lines: VIN and Sales_Price are required.
BASE_DATA = DatasetSpec(
    name="base_data",
    header=("VIN", "Option_Quantities", "Options_Code", "Option_Desc", "Model_Text", "Sales_Price"),
    fields=(
        Field("VIN", "vin"),
        Field("Option_Quantities", "option_quantities", "first", "bigint"),
        Field("Options_Code", "options_code"),
        Field("Option_Desc", "option_desc"),
        Field("Model_Text", "model_text"),
        Field("Sales_Price", "sales_price", "first", "money"),
    ),
    rules=(Rule(SALES_REASON, missing_any("VIN", "Sales_Price")),),
)

# Option catalog: every row is kept; descriptions with line breaks are repaired and reported.
OPTIONS_DATA = DatasetSpec(
    name="options_data",
    header=("Model", "Option_Code", "Option_Desc", "Material_Cost"),
    fields=(
        Field("Model", "model"),
        Field("Option_Code", "option_code"),
        Field("Option_Desc", "option_desc", "flatten"),
        Field("Material_Cost", "material_cost", "first", "money"),
    ),
    rules=(Rule(CATALOG_REASON, newline_in("Option_Desc"), action="warn"),),
)

# Nameplate master data: all four fields are required.
VEHICLE_LINE_MAPPING = DatasetSpec(
    name="vehicle_line_mapping",
    header=("nameplate_code", "brand", "platform", "nameplate_display"),
    fields=(
        Field("nameplate_code", "nameplate_code"),
        Field("brand", "brand"),
        Field("platform", "platform"),
        Field("nameplate_display", "nameplate_display"),
    ),
    rules=(Rule(MAPPING_REASON, missing_any("nameplate_code", "brand", "platform", "nameplate_display")),),
)

DATASETS: tuple[DatasetSpec, ...] = (BASE_DATA, OPTIONS_DATA, VEHICLE_LINE_MAPPING)
BY_NAME: Mapping[str, DatasetSpec] = {d.name: d for d in DATASETS}

__all__ = [
    "BASE_DATA",
    "BY_NAME",
    "CATALOG_REASON",
    "DATASETS",
    "MAPPING_REASON",
    "MONEY",
    "OPTIONS_DATA",
    "SALES_REASON",
    "VEHICLE_LINE_MAPPING",
    "DatasetSpec",
    "Field",
    "Rule",
]
