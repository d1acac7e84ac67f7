"""Layer tables are replaced as a whole, never half-written; envelopes round-trip exactly."""

from __future__ import annotations

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from costlayer.plans import ingest, queries
from costlayer.sources.envelope import load_envelopes, require_content, to_envelope, write_envelopes
from costlayer.sources.layers import LayerStore, read_layer, write_layer
from costlayer.specs import BASE_DATA, DATASETS

SCHEMA = ", ".join(f"{k} STRING" for k in BASE_DATA.header)
# Made-up sales lines, one with non-ASCII text and line breaks, one with NULL fields.
LINES = [
    ("V1", "1", "A", "Sitzheizung \"vorn\"\nRosé", "M1", "10"),
    ("V1", "1", "A", "Sitzheizung \"vorn\"\nRosé", "M1", "10"),
    (None, None, None, None, None, None),
]


def test_envelope_keeps_values_and_extra_columns(spark):
    df = spark.createDataFrame(LINES, SCHEMA).withColumn("source_file", F.lit("f.csv"))
    out = to_envelope(df, BASE_DATA.header, {"source_file": F.col("source_file"), "content": F.lit("x")})
    assert out.columns == ["source_file", "content"]
    parsed = [json.loads(r.content) for r in out.collect()]
    assert parsed[0] == dict(zip(BASE_DATA.header, LINES[0]))
    assert parsed[2] == dict.fromkeys(BASE_DATA.header)
    assert "é" in out.first().content


def test_round_trip_through_newline_delimited_json(spark):
    df = require_content(to_envelope(spark.createDataFrame(LINES, SCHEMA), BASE_DATA.header))
    path = os.path.join(tempfile.mkdtemp(prefix="envelopes-"), "sales")
    write_envelopes(df, path)
    lines = [line for name in sorted(os.listdir(path)) if name.endswith(".json") for line in open(os.path.join(path, name), encoding="utf-8")]
    assert len(lines) == 3 and all(list(json.loads(line)) == ["content"] for line in lines)
    back = load_envelopes(spark, path).collect()
    assert sorted(r.content for r in back) == sorted(r.content for r in df.collect())


@pytest.mark.parametrize("line", ['{"other": "x"}', '{"content": null}'])
def test_load_fails_without_content(spark, line):
    folder = tempfile.mkdtemp(prefix="envelopes-")
    with open(os.path.join(folder, "part.json"), "w", encoding="utf-8") as out:
        out.write('{"content": "{}"}\n' + line + "\n")
    with pytest.raises(Exception, match="raw envelope without content"):
        load_envelopes(spark, folder).collect()


def test_failed_write_leaves_previous_version(spark):
    store = LayerStore(spark, tempfile.mkdtemp(prefix="layers-"))
    good = spark.createDataFrame([("V1", "1", "A", "d", "M1", "10")], SCHEMA)
    raw = ingest.land_raw(store, good, BASE_DATA)
    first = ingest.structure_raw(store, raw, BASE_DATA)
    bad = good.union(spark.createDataFrame([("V2", "", "", "", "", "abc")], SCHEMA))
    raw2 = ingest.land_raw(store, bad, BASE_DATA)
    with pytest.raises(Exception, match="invalid decimal text"):
        ingest.structure_raw(store, raw2, BASE_DATA)
    assert store.latest(BASE_DATA.structured_table) == first
    assert store.read(BASE_DATA.structured_table).count() == 1


def test_rerun_replaces_every_table(spark):
    store = LayerStore(spark, tempfile.mkdtemp(prefix="layers-"))
    frames = {
        "base_data": spark.createDataFrame(LINES, SCHEMA),
        "options_data": spark.createDataFrame([("M1", "A", "d\nx", "5")], "Model STRING, Option_Code STRING, Option_Desc STRING, Material_Cost STRING"),
        "vehicle_line_mapping": spark.createDataFrame(
            [("M1", "B", "P", "D"), ("M2", "", "P", "D")],
            "nameplate_code STRING, brand STRING, platform STRING, nameplate_display STRING",
        ),
    }
    ingest.full_run(store, frames)
    smaller = {name: df.limit(1) if name == "base_data" else df for name, df in frames.items()}
    run = ingest.full_run(store, smaller)
    for spec in DATASETS:
        for layer in ingest.LAYERS:
            assert store.latest(f"{spec.name}_{layer}") == run.path(spec.name, layer)
    assert store.read("base_data_raw").count() == 1
    assert store.read(ingest.PROFIT_TABLE).count() == 1
    counts = {(r.dataset, r.layer): r.row_count for r in ingest.layer_counts(spark, run).collect()}
    assert counts[("options_data", "error")] == 1 and counts[("vehicle_line_mapping", "error")] == 1
    assert counts[("vehicle_line_mapping", "structured")] == 1
    loads = {r.load_ts for spec in DATASETS for r in store.read(spec.error_table).select("load_ts").collect()}
    assert len(loads) == 1


def test_read_and_write_layer_by_name(spark):
    root = tempfile.mkdtemp(prefix="layers-")
    write_layer(spark.createDataFrame([("a",)], "content STRING"), root, "base_data", "raw")
    write_layer(spark.createDataFrame([("b",), ("c",)], "content STRING"), root, "base_data", "raw")
    assert sorted(r.content for r in read_layer(spark, root, "base_data", "raw").collect()) == ["b", "c"]


def test_exported_envelopes_are_compressed(spark, small_dir):
    assert queries.envelope_round_trip(spark, small_dir).count() == queries.delivered(spark, small_dir, BASE_DATA).count()
    exports = LayerStore(spark).latest("base_data_envelopes").removeprefix("file:")
    assert all(name.endswith(".json.gz") for name in os.listdir(exports) if name.startswith("part-"))
