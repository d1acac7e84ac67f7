"""Files delivered again, the catalog of a given day, and codes of the same vehicles, against plain versions."""

from __future__ import annotations

import csv
import io
import itertools
import json
import random
from collections import Counter

import pytest

from costlayer.operators.companions import sold_together
from costlayer.operators.spelling import nearest_codes
from costlayer.plans import queries as q
from costlayer.specs import BASE_DATA
from costlayer.streaming import redelivered

FILES = "file_id bigint, file_name string, arrived_at timestamp, body string"


def plain_records(body: str) -> list[dict]:
    """The records of a market file, read with Python's csv module in the dialect of its header."""
    text = body.removeprefix("﻿").replace("\r\n", "\n")
    header = text.lstrip("\n").split("\n", 1)[0]
    delimiter = next((d for d in ",\t;:|" if d in header), " ")
    quote, skip = "'" if header.startswith("'") else '"', delimiter != " " and f"{delimiter} " in header
    reader = csv.DictReader(io.StringIO(text, newline=""), delimiter=delimiter, quotechar=quote, skipinitialspace=skip)
    return [json.loads(json.dumps(row)) for row in reader]


def newest(files: list, pattern=("base_data", ".csv")) -> list:
    chosen = [f for f in files if f.file_name.startswith(pattern[0]) and f.file_name.endswith(pattern[1])]
    return list({f.file_name: f for f in sorted(chosen, key=lambda f: (f.arrived_at, f.file_id))}.values())


def test_market_files_match_a_plain_reading(spark, small_dir):
    files = newest(spark.read.parquet(f"{small_dir}/market_files.parquet").collect())
    want = {(f.file_name, i): (f.arrived_at, r.get("VIN"), r) for f in files for i, r in enumerate(plain_records(f.body), 1)}
    got = {(r.file_name, r.record_no): (r.arrived_at, r.vin, json.loads(r.content)) for r in q.ingest_market_files(spark, small_dir).collect()}
    assert got == want
    with pytest.raises(ValueError, match="more than one"):
        q.ingest_market_files(spark, small_dir, "*base*")


@pytest.mark.parametrize("batches", [[6], [1, 1, 1, 1, 1, 1], [2, 3, 1]])
def test_only_the_newest_delivery_of_a_file_remains(spark, tmp_path, batches):
    # made-up sales files: b shrinks, c is emptied, a's older delivery comes last, and one file is no sales file
    def body(*vins):
        return "\n".join(["VIN,Sales_Price", *(f"{v},1" for v in vins)]) + "\n"

    rows = [
        (1, "base_data_a.csv", "2026-11-05", body("a2", "a2", "")),
        (2, "base_data_b.csv", "2026-11-01", body("b1", "b2", "b3")),
        (3, "base_data_c.csv", "2026-11-01", body("c1")),
        (4, "base_data_b.csv", "2026-11-02", body("b3", "")),
        (5, "base_data_c.csv", "2026-11-03", body()),
        (6, "base_data_a.csv", "2026-11-04", body("a1")),
    ]
    rows += [(7, "options_data_a.csv", "2026-11-09", "Model\nM\n")]
    files = spark.createDataFrame(rows, "file_id bigint, file_name string, day string, body string").selectExpr("file_id", "file_name", "timestamp(day) arrived_at", "body")
    edges, root = list(itertools.accumulate(batches, initial=0)), str(tmp_path)
    for batch, (start, end) in enumerate(itertools.pairwise(edges)):
        part = files.where(f"(file_id > {start} and file_id <= {end}) or file_id = 7")
        redelivered.write_deliveries(part, batch, root, BASE_DATA, snapshot_every=2)
        redelivered.write_deliveries(part, batch, root, BASE_DATA, snapshot_every=2)

    def names(table, column):
        return Counter((r.file_name, r[column]) for r in redelivered.current(spark, root, table).collect())

    assert names(BASE_DATA.structured_table, "vin") == {("base_data_a.csv", "a2"): 2, ("base_data_b.csv", "b3"): 1}
    assert names(BASE_DATA.raw_table, "record_no") == Counter([("base_data_a.csv", i) for i in (1, 2, 3)] + [("base_data_b.csv", i) for i in (1, 2)])
    assert {r.file_name for r in redelivered.current(spark, root, BASE_DATA.error_table).collect()} == {"base_data_a.csv", "base_data_b.csv"}


def test_companions_of_vehicles_with_many_codes(spark):
    rng = random.Random(5)
    # made-up codes: one vehicle has nearly all, one code is on every vehicle
    sold = {(f"v{v}", f"c{c}") for v in range(40) for c in [0, *rng.sample(range(60), rng.randint(0, 6))]} | {("big", f"c{c}") for c in range(1, 60)}
    rows = [*sold, *list(sold)[:50], ("", "c1"), (None, "c2"), ("v1", ""), ("v2", None)]
    got = {tuple(r) for r in sold_together(spark.createDataFrame(rows, "vin string, options_code string"), codes_at_once=7).collect()}
    of_code, want = {}, set()
    for vin, code in sold:
        of_code.setdefault(code, set()).add(vin)
    for code, vins in of_code.items():
        shared = sorted((-len(vins & others), other) for other, others in of_code.items() if other != code and vins & others)
        want |= {(code, rank, other, -n, len(vins)) for rank, (n, other) in enumerate(shared[:5], 1)}
    assert got == want


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(before + (x != y), row[j] + 1, row[j - 1] + 1)
    return row[-1]


@pytest.mark.parametrize("distance", [1, 2])
def test_nearest_codes_match_all_pairs(spark, distance):
    rng = random.Random(distance)
    words = {"".join(rng.choices("aAbBé1", k=rng.randint(1, 5))) for _ in range(160)}
    unknown, known = sorted(words)[::2], sorted(words)[1::2]
    found = nearest_codes(spark.createDataFrame([(w,) for w in unknown], "options_code string"), spark.createDataFrame([(w,) for w in known], "catalog_code string"), distance)

    def folded(word):
        return "".join(c.upper() if "a" <= c <= "z" else c for c in word)

    want = set()
    for word in unknown:
        near = {other: edits(folded(word), folded(other)) for other in known}
        want |= {(word, other, n) for other, n in near.items() if n == min(near.values()) <= distance}
    assert {tuple(r) for r in found.collect()} == want
