"""Cleaning and validation of single records, each case changing one valid row."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from costlayer.functions.numbers import to_int, to_money
from costlayer.functions.text import clean_text, first_line, flatten_newlines, lacks_text, trim_text
from costlayer.operators.structure import structure, structure_rows
from costlayer.operators.validation import route_errors, split_error_records
from costlayer.sources.envelope import to_envelope
from costlayer.specs import BASE_DATA, OPTIONS_DATA, VEHICLE_LINE_MAPPING

# A made-up valid sales line; each case changes one field of it.
VALID_SALE = {
    "VIN": "V1",
    "Option_Quantities": "1",
    "Options_Code": "A",
    "Option_Desc": "alloy",
    "Model_Text": "M1",
    "Sales_Price": "10.5",
}


def _sales(spark, **changes):
    row = {**VALID_SALE, **changes}
    return spark.createDataFrame([tuple(row[k] for k in BASE_DATA.header)], ", ".join(f"{k} STRING" for k in BASE_DATA.header))


def _structured(spark, df, spec=BASE_DATA):
    return structure(to_envelope(df, spec.header), spec).collect()


def _errors(spark, df, spec=BASE_DATA):
    return route_errors(to_envelope(df, spec.header), spec).collect()


def test_text_functions(spark):
    # Made-up values with the white space a delivery may carry.
    rows = [(" a\u3000b\u00a0\t",), ("\n\nx\ny",), ("",), (None,), ("  ",), ("a\n\nb",)]
    df = spark.createDataFrame(rows, "s STRING")
    got = df.select(first_line("s").alias("f"), clean_text(F.col("s")).alias("t"), flatten_newlines(F.col("s")).alias("n")).collect()
    assert [tuple(r) for r in got] == [
        (" a\u3000b\u00a0\t", "a\u3000b", "a\u3000b"),
        ("x", "x", "x y"),
        (None, None, ""),
        (None, None, None),
        ("  ", "", ""),
        ("a", "a", "a  b"),
    ]


def test_shortcuts_for_plain_text_change_nothing(spark):
    ends = ["", "a", "!", "~", " ", "\n", "\t", "\u0085", "\u00a0", "\u3000", "\x7f", "\x00", "\u00e9", "\U0001f600"]
    texts = [None, *(a + middle + b for a in ends for middle in ("", "b c", "b\nc", "\n\n") for b in ends)]
    s = F.col("s")
    row = spark.createDataFrame([(t,) for t in texts], "s string").select(
        F.count(F.when(~clean_text(s).eqNullSafe(trim_text(first_line(s))), 1)), F.count(F.when(lacks_text(s) != first_line(s).isNull(), 1)), F.count(lacks_text(s))
    ).first()
    assert tuple(row) == (0, 0, len(texts))


@pytest.mark.parametrize(
    "text, value",
    [("12", 12), ("+3", 3), ("-7", -7), (None, None)],
)
def test_strict_integer(spark, text, value):
    assert spark.createDataFrame([(text,)], "s STRING").select(to_int(F.col("s"))).first()[0] == value


@pytest.mark.parametrize("text", ["1.0", "one", " 1", "1e3", "0x1A"])
def test_strict_integer_rejects(spark, text):
    with pytest.raises(Exception, match="invalid integer text"):
        spark.createDataFrame([(text,)], "s STRING").select(to_int(F.col("s"))).collect()


@pytest.mark.parametrize("text", ["abc", "1,5", " ", "1.250,00", "1e3", "n/a"])
def test_strict_decimal_rejects(spark, text):
    with pytest.raises(Exception, match="invalid decimal text"):
        spark.createDataFrame([(text,)], "s STRING").select(to_money(F.col("s"))).collect()


def test_decimal_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([("0.0000000005",), ("-0.0000000005",), (".5",), ("5.",)], "s STRING")
    got = [r[0] for r in df.select(to_money(F.col("s"))).collect()]
    assert [str(x) for x in got] == ["1E-9", "-1E-9", "0.500000000", "5.000000000"]


@pytest.mark.parametrize(
    "changes, vin, kept",
    [
        ({"VIN": " V1\t"}, "V1", True),
        ({"VIN": ""}, None, False),
        ({"VIN": "\n"}, None, False),
        ({"VIN": None}, None, False),
        ({"VIN": "  "}, "", True),
        ({"Sales_Price": ""}, None, False),
        ({"VIN": "", "Sales_Price": ""}, None, False),
        ({"VIN": "", "Sales_Price": "abc"}, None, False),
    ],
)
def test_sales_required_fields(spark, changes, vin, kept):
    df = _sales(spark, **changes)
    rows = _structured(spark, df)
    errors = _errors(spark, df)
    assert len(rows) == (1 if kept else 0)
    assert len(errors) == (0 if kept else 1)
    if kept:
        assert rows[0].vin == vin
    else:
        assert errors[0].error_record_with_reason.endswith("|single col or multiple cols having null")


def test_sales_first_line_and_empty_quantity(spark):
    row = _structured(spark, _sales(spark, Option_Desc="\ntwo\nthree", Option_Quantities=""))[0]
    assert (row.option_desc, row.option_quantities) == ("two", None)
    row = _structured(spark, _sales(spark, Option_Desc="one\ntwo"))[0]
    assert row.option_desc == "one"


@pytest.mark.parametrize("changes", [{"Option_Quantities": "1.0"}, {"Sales_Price": "abc"}, {"Sales_Price": "1,5"}, {"Sales_Price": " "}])
def test_junk_number_in_kept_row_fails(spark, changes):
    with pytest.raises(Exception, match="invalid (integer|decimal) text"):
        _structured(spark, _sales(spark, **changes))


def test_junk_number_fails_even_when_no_number_is_read(spark):
    df = _sales(spark, Option_Quantities="x2")
    with pytest.raises(Exception, match="invalid integer text"):
        structure_rows(df, BASE_DATA).select("vin").collect()


def test_catalog_rows_are_kept_repaired_and_reported(spark):
    schema = ", ".join(f"{k} STRING" for k in OPTIONS_DATA.header)
    df = spark.createDataFrame(
        [("M1", "A", "a\n\nb", "1.5"), ("M1", "A", "", ""), ("", "", None, None)], schema
    )
    rows = [tuple(r) for r in _structured(spark, df, OPTIONS_DATA)]
    assert rows[0][:3] == ("M1", "A", "a  b")
    assert rows[1][2] == "" and rows[1][3] is None
    assert rows[2] == (None, None, None, None)
    errors = _errors(spark, df, OPTIONS_DATA)
    assert len(errors) == 1
    assert errors[0].error_record_with_reason.endswith("|column contains newline char")


def test_mapping_requires_all_four_fields(spark):
    schema = ", ".join(f"{k} STRING" for k in VEHICLE_LINE_MAPPING.header)
    df = spark.createDataFrame([("N1", "B", "  ", "D"), ("N2", "", "P", "D"), ("N3", "B", "P", None)], schema)
    rows = _structured(spark, df, VEHICLE_LINE_MAPPING)
    assert [tuple(r) for r in rows] == [("N1", "B", "", "D")]
    assert len(_errors(spark, df, VEHICLE_LINE_MAPPING)) == 2


def test_error_record_splits_at_last_pipe(spark):
    # A made-up description holding pipes of its own.
    df = _sales(spark, VIN="", Option_Desc="a|b|c")
    errors = route_errors(to_envelope(df, BASE_DATA.header), BASE_DATA)
    split = split_error_records(errors).first()
    assert split.reason == "single col or multiple cols having null"
    assert json.loads(split.content)["Option_Desc"] == "a|b|c"
