"""Landing files in any dialect, checked against a brute-force reading with Python's csv module."""

from __future__ import annotations

import csv
import io
import json
import os
import tempfile
from contextlib import contextmanager

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from costlayer.functions.json import json_field
from costlayer.sources import delimited
from costlayer.sources.landing import name_matches, readiness, select_files

HEADER = ["VIN", "Option_Quantities", "Options_Code", "Option_Desc", "Model_Text", "Sales_Price"]


def brute_force(body: str, delimiter: str) -> list[dict]:
    """Records as Python's csv reader sees the same normalised text."""
    text = body.removeprefix("\ufeff").replace("\r\n", "\n").replace("\r", "\n")
    reader = csv.DictReader(io.StringIO(text, newline=""), delimiter=delimiter, quotechar='"', doublequote=True)
    return [json.loads(json.dumps(row)) for row in reader]


def write_folder(files: dict[str, str]) -> str:
    folder = tempfile.mkdtemp(prefix="landing-")
    for name, body in files.items():
        path = os.path.join(folder, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as out:
            out.write(body)
    return folder


@contextmanager
def tiny_splits(spark):
    """Read files in splits of a few bytes, so records cross split boundaries."""
    saved = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "7")
    try:
        yield
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", saved)


def read(spark, folder: str, mode: str) -> delimited.Landing:
    """The folder as whole files, or as lines of files split into tiny pieces."""
    if mode == "whole":
        return delimited.read_landing(spark, folder, large_file_bytes=1 << 40)
    return delimited.read_landing(spark, folder, large_file_bytes=0)


def landed(spark, files: dict[str, str], mode: str = "whole", delimiter=None) -> dict[tuple[str, int], dict]:
    folder = write_folder(files)
    if mode == "whole":
        rows = delimited.landing_envelopes(read(spark, folder, mode), delimiter).collect()
    else:
        with tiny_splits(spark):
            rows = delimited.landing_envelopes(read(spark, folder, mode), delimiter).collect()
    return {(r.file_name, r.record_no): json.loads(r.content) for r in rows}


MODES = ["whole", "lines"]


def csv_text(rows, delimiter=",", line_end="\n", quoting=csv.QUOTE_MINIMAL, bom=False) -> str:
    out = io.StringIO()
    writer = csv.writer(out, delimiter=delimiter, lineterminator=line_end, quoting=quoting)
    writer.writerows(rows)
    return ("\ufeff" if bom else "") + out.getvalue()


# Made-up sales lines with awkward values: delimiters, quotes, line breaks, non-ASCII letters.
ROWS = [
    HEADER,
    ["V1", "1", "A", 'Tow bar, "detachable"', "M1", "10.5"],
    ["V2", "", "B", "line one\nline two", "M2", "0"],
    ["V3", "2", "C", "Sitzheizung vorn; Rosé | Ärger: ja", "M3", "-1"],
    ["V4", "1", "", "", "", ""],
]


@pytest.mark.parametrize("mode", MODES)
@pytest.mark.parametrize("delimiter", [",", "\t", ";", " ", ":", "|"])
def test_every_delimiter_gives_the_same_records(spark, delimiter, mode):
    body = csv_text(ROWS, delimiter=delimiter, quoting=csv.QUOTE_ALL if delimiter == " " else csv.QUOTE_MINIMAL)
    got = landed(spark, {"base_data_20261101_1.csv": body}, mode)
    want = brute_force(body, delimiter)
    assert [got[("base_data_20261101_1.csv", i + 1)] for i in range(len(want))] == want
    assert got[("base_data_20261101_1.csv", 1)]["Option_Desc"] == 'Tow bar, "detachable"'


@pytest.mark.parametrize("mode", MODES)
@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_byte_order_mark_and_crlf(spark, quoting, mode):
    body = csv_text(ROWS, line_end="\r\n", quoting=quoting, bom=True)
    got = landed(spark, {"base_data_x.csv": body}, mode)
    assert list(got[("base_data_x.csv", 1)]) == HEADER
    assert got[("base_data_x.csv", 2)]["Option_Desc"] == "line one\nline two"


@pytest.mark.parametrize("mode", MODES)
def test_blank_lines_short_long_and_repeated_names(spark, mode):
    body = "a,b,a\n\n1,2,3\n4\n\n5,6,7,8,9\n"
    got = landed(spark, {"options_data_1.csv": body}, mode)
    assert got == {
        ("options_data_1.csv", 1): {"a": "3", "b": "2"},
        ("options_data_1.csv", 2): {"a": None, "b": None},
        ("options_data_1.csv", 3): {"a": "7", "b": "6", "null": ["8", "9"]},
    }
    assert [got[k] for k in sorted(got)] == brute_force(body, ",")


@pytest.mark.parametrize("mode", MODES)
def test_only_dataset_files_are_read(spark, mode):
    files = {
        "base_data_1.csv": "VIN\nV1\n",
        "base_data_2.csv.part": "VIN\nV2\n",
        "base_data_manifest.txt": "2 files\n",
        "archive/base_data_0.csv": "VIN\nV0\n",
        "other_1.csv": "VIN\nV9\n",
    }
    assert set(landed(spark, files, mode)) == {("base_data_1.csv", 1)}


@pytest.mark.parametrize("mode", MODES)
def test_quality_and_drift(spark, mode):
    body = '\n\nVIN;Sales_Price;Sales_Price;Dealer_Ref\n\nV1;1;2;D\nV2\nV3;1;"2\n\n";D;x\n\n'
    with tiny_splits(spark):
        landing = read(spark, write_folder({"base_data_1.csv": body}), mode)
        q = delimited.landing_quality(landing).first()
        d = delimited.landing_drift(landing).first()
        other = delimited.landing_drift(read(spark, write_folder({"base_data_2.csv": "Sales_Price,VIN\n1,V1\n"}), mode)).first()
    assert (q.records, q.short_records, q.surplus_records, q.blank_lines) == (3, 1, 1, 4)
    assert d.missing == ["Option_Quantities", "Options_Code", "Option_Desc", "Model_Text"]
    assert d.extra == ["Dealer_Ref"] and d.repeated == ["Sales_Price"] and d.reordered is False
    assert other.reordered is True and other.extra == [] and other.repeated == []


def test_profile_of_file_text(spark):
    files = spark.createDataFrame(
        [
            ("a.csv", '\ufeff"x;y";b;c\r\n1;2;3\r\n'),
            ("b.csv", "one|two\n"),
            ("c.csv", "single"),
        ],
        "file_name STRING, body STRING",
    )
    got = {r.file_name: (r.has_bom, r.line_end, r.delimiter, r.header) for r in delimited.file_profile(files).collect()}
    assert got == {
        "a.csv": (True, "CRLF", ";", ["x;y", "b", "c"]),
        "b.csv": (False, "LF", "|", ["one", "two"]),
        "c.csv": (False, None, None, ["single"]),
    }


def test_guessed_dialect(spark):
    files = spark.createDataFrame(
        [("a.csv", 'a, b, c\n1, "x ""y""", 3\n4, 5, 6\n'), ("b.csv", "a:b\n1:2\n3:4\n")],
        "file_name STRING, body STRING",
    )
    got = {r.file_name: (r.delimiter, r.quotechar, r.doublequote, r.skipinitialspace) for r in delimited.dialects(files).collect()}
    assert got["a.csv"] == (",", '"', True, True)
    assert got["b.csv"] == (":", '"', False, False)


def test_name_patterns(spark):
    files = spark.createDataFrame(
        [("base_data_1.csv",), ("archive/base_data_0.csv",), ("base_data_1.csv.part",), ("base_data.csv",)],
        "file_name STRING",
    )
    assert {r.file_name for r in select_files(files, "base_data*.csv").collect()} == {"base_data_1.csv", "base_data.csv"}
    assert {r.file_name for r in select_files(files, "base_data.csv").collect()} == {"base_data.csv"}
    with pytest.raises(ValueError, match="more than one"):
        name_matches(files["file_name"], "base*data*.csv")


def test_readiness_lists_every_dataset(spark):
    files = spark.createDataFrame(
        [("base_data_1.csv", "2026-11-02 00:00:00"), ("base_data_2.csv", "2026-11-03 00:00:00"), ("options_data_1.csv.part", "2026-11-04 00:00:00")],
        "file_name STRING, arrived_at STRING",
    ).selectExpr("file_name", "CAST(arrived_at AS TIMESTAMP) AS arrived_at")
    got = {r.dataset: (r.files, r.ready) for r in readiness(files).collect()}
    assert got == {"base_data": (2, True), "options_data": (0, False), "vehicle_line_mapping": (0, False)}


field_text = st.text(alphabet=st.sampled_from(list('ab ,;|"\n\r\tÄé1')), max_size=8)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    rows=st.lists(st.lists(field_text, min_size=1, max_size=5), min_size=1, max_size=6),
    delimiter=st.sampled_from([",", "\t", ";", "|"]),
    line_end=st.sampled_from(["\n", "\r\n"]),
    mode=st.sampled_from(MODES),
)
def test_random_files_match_brute_force(spark, rows, delimiter, line_end, mode):
    header = ["h1", "h2", "h3"]
    body = csv_text([header, *rows], delimiter=delimiter, line_end=line_end)
    got = landed(spark, {"base_data_r.csv": body}, mode)
    want = brute_force(body, delimiter)
    assert [got.get(("base_data_r.csv", i + 1)) for i in range(len(want))] == want
    assert len(got) == len(want)


@pytest.mark.parametrize("mode", MODES)
def test_quotes_open_a_value_only_at_the_start_of_a_field(spark, mode):
    # made-up lines with bare inch marks, text after a closing quote and a value that is never closed
    tails = ['V1,19" wheel,10\nV2,x,1\nV3,20" wheel,2\n', 'V1,"abc"def,1\nV2,"a\n19"" b",2\n', 'V1,5" by 7",1\n"V2\n,""x""\n",b"c,3\n', 'V1,"open,1\nV2,b,2\n"']
    for tail in tails:
        body = "VIN,text,n\n" + tail
        got = landed(spark, {"base_data_[1].csv": body}, mode)
        assert [got[k] for k in sorted(got)] == brute_force(body, ",")


@pytest.mark.parametrize("mode", MODES)
def test_quote_character_and_skipped_spaces(spark, mode):
    # made-up lines: bare and doubled quotes, text after a closing quote, line breaks, short and empty fields; Q is the quote character
    rows = [["QVINQ", "Qtext, moreQ", "QnQ"], ["V1", "QitQQs 19 wide\nand longQ", ""], ["  V2", "QaQbQ", "7"], ["V3"], ["QV4Q", "x QyQ", "", "5"], ["", "Qopen", "1"]]
    files = {}
    for i, delimiter in enumerate([",", "\t", ";", ":", "|"]):
        for name, quote in (("single", "'"), ("double", '"')):
            files[f"base_data_{name}_{i}.csv"] = delimiter, quote, "\n".join(f"{delimiter} ".join(row) for row in rows).replace("Q", quote)
    got = landed(spark, {name: body for name, (_, _, body) in files.items()}, mode)
    for name, (delimiter, quote, body) in files.items():
        want = list(csv.DictReader(io.StringIO(body, newline=""), delimiter=delimiter, quotechar=quote, skipinitialspace=True))
        assert [got[k] for k in sorted(got) if k[0] == name] == [json.loads(json.dumps(row)) for row in want]


@pytest.mark.parametrize("mode", MODES)
def test_explicit_delimiter(spark, mode):
    # Made-up file whose header has more commas than semicolons, delimited by semicolons.
    files = {"base_data_e.csv": "a,x;b\n1;2\n"}
    assert landed(spark, files, mode)[("base_data_e.csv", 1)] == {"a": "1;2", "x;b": None}
    assert landed(spark, files, mode, delimiter=";")[("base_data_e.csv", 1)] == {"a,x": "1", "b": "2"}
    with pytest.raises(ValueError):
        delimited.landed_records(read(spark, write_folder(files), "whole").files, delimiter="#")


def test_json_field(spark):
    df = spark.createDataFrame([('{"VIN": "V1", "vin": "x", "it\'s": null}',)], "content STRING")
    got = df.select(json_field(df["content"], "VIN"), json_field(df["content"], "Vin"), json_field(df["content"], "it's")).first()
    assert tuple(got) == ("V1", None, None)


def test_both_paths_agree_on_landed_files(spark, small_dir):
    bodies = {r.file_name: r.body for r in spark.read.parquet(f"{small_dir}/landed_files.parquet").collect()}
    folder = write_folder(bodies)

    def outputs(mode):
        landing = read(spark, folder, mode)
        envelopes = {(r.file_name, r.record_no): json.loads(r.content) for r in delimited.landing_envelopes(landing).collect()}
        quality = sorted(tuple(r) for r in delimited.landing_quality(landing).collect())
        drift = sorted((r.file_name, r.missing, r.extra, r.repeated, r.reordered) for r in delimited.landing_drift(landing).collect())
        return envelopes, quality, drift

    whole = outputs("whole")
    with tiny_splits(spark):
        lines = outputs("lines")
    assert whole == lines
    assert len(whole[0]) > 0


def test_sniffed_dialect_matches_text_mode_sniffer(spark, small_dir):
    rows = spark.read.parquet(f"{small_dir}/landed_files.parquet").collect()
    guessed = {r.file_name: tuple(r)[1:] for r in delimited.dialects(spark.createDataFrame(rows)).collect()}
    for row in rows:
        sample = io.StringIO(row.body.removeprefix("\ufeff"), newline=None).read(16384)
        try:
            d = csv.Sniffer().sniff(sample, ",\t; :|")
        except csv.Error:
            continue  # no table, such as a list of file names
        delimiter, quote, doubled, skip = guessed[row.file_name]
        assert (delimiter, quote, skip) == (d.delimiter, d.quotechar, bool(d.skipinitialspace))
        # the sniffer sees some doubled quotes only; a value read with the dialect shows them all
        values = [v for r in csv.reader(io.StringIO(sample), delimiter=delimiter, quotechar=quote, skipinitialspace=skip) for v in r]
        assert doubled == (quote * 2 in sample and any(quote in v for v in values)) and doubled >= d.doublequote
