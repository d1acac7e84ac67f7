"""Daily market runs, learned option costs and field profiles, against plain versions."""

from __future__ import annotations

import json
import math
from collections import defaultdict
from decimal import Decimal

from pyspark.sql import functions as F

from costlayer.operators.estimates import learned_costs, lines_to_estimate
from costlayer.operators.quality import field_profile
from costlayer.plans import market
from costlayer.plans import queries as q
from costlayer.sources.layers import LayerStore
from costlayer.specs import BASE_DATA, DATASETS, OPTIONS_DATA, VEHICLE_LINE_MAPPING

FILES = "file_id bigint, file_name string, time string, body string"
SALES, CATALOG = "VIN,Options_Code,Model_Text,Sales_Price", "Model,Option_Code,Option_Desc,Material_Cost"


def made_up_files(spark):
    """Made-up deliveries: prices at every cost rule, a catalog that comes late, changes, and loses and gains a row without a code."""
    sales = ["v1,A,M,100", "v1,A,N,10.5", "v2,B,M,0.000000003", "v2,B,M,0.000000001", "v3,,M,7", "v4,A,M,0", "v4,A,M,-2", ",A,M,1"]
    rows = [
        (1, "base_data_a.csv", "2026-11-01 10:00:00", [SALES, *sales]),
        (2, "options_data_a.csv", "2026-11-03 23:59:59", [CATALOG, "M,A,x,40", "M,A,x,40", "M,A,y,41", "O,C,z,"]),
        (3, "base_data_2026/b.csv", "2026-11-04 00:00:00", [SALES, "v5,C,M,9", "v5,C,O,9"]),
        (4, "options_data_a.csv", "2026-11-05 10:00:00", [CATALOG, "M,,x,1", "M,A,x,1"]),
        (5, "options_data_a.csv", "2026-11-05 10:00:00", [CATALOG, "M,,x,1", "M,B,x,3"]),
        (6, "vehicle_line_mapping_a.csv", "2026-11-06 10:00:00", ["nameplate_code,brand,platform,nameplate_display", "M,b,p,d", "N,b,,d"]),
        (7, "base_data_a.csv", "2026-11-07 10:00:00", [SALES]),
        (8, "options_data_a.csv", "2026-11-08 10:00:00", [CATALOG]),
        (9, "base_data_a.csv.part", "2026-11-09 10:00:00", [SALES, "v9,A,M,1"]),
    ]
    files = spark.createDataFrame([(*r[:3], "\n".join(r[3]) + "\n") for r in rows], FILES)
    return files.select("file_id", "file_name", F.to_timestamp("time").alias("arrived_at"), "body")


def test_each_day_equals_a_run_over_what_had_arrived(spark, tmp_path):
    files, store = made_up_files(spark), LayerStore(spark, str(tmp_path))
    report = {str(r.run_date): r for r in market.daily_report(files, market.write_records(store, files)).collect()}
    assert [(d, r.new_files, r.replaced_files) for d, r in sorted(report.items())] == [
        ("2026-11-01", 1, 0), ("2026-11-03", 1, 0), ("2026-11-04", 1, 0), ("2026-11-05", 0, 1), ("2026-11-06", 1, 0), ("2026-11-07", 0, 1), ("2026-11-08", 0, 1)
    ]
    every = market.write_records(store, files)
    for day, row in report.items():
        arrived = files.where(F.col("arrived_at") < F.date_add(F.lit(day).cast("date"), 1))
        for records, of_day in ((market.write_records(store, arrived), None), (every, day)):
            run = market.write_day(store, records, of_day)
            n = {(s.name, layer): spark.read.parquet(run.path(s.name, layer)).count() for s in DATASETS for layer in ("structured", "error")}
            profit = spark.read.parquet(run.profit).collect()
            known = [r.profit for r in profit if r.production_costs is not None]
            assert tuple(row)[3:] == (
                *(n[s.name, "structured"] for s in (BASE_DATA, OPTIONS_DATA, VEHICLE_LINE_MAPPING)),
                sum(n[s.name, "error"] for s in DATASETS),
                len(profit),
                len(profit) - len(known),
                sum(known) if known else None,
            )


def test_last_day_of_market_files_equals_its_tables(spark, small_dir):
    last = max(q.daily_market_runs(spark, small_dir).collect(), key=lambda r: r.run_date)
    profit = LayerStore(spark).read("production_cost_and_profit_calc")
    assert (last.profit_lines, last.total_profit) == tuple(profit.agg(F.count(F.lit(1)), F.sum("profit").cast("decimal(38,9)")).first())


def generated_rows(node):
    """The most rows that an explode of an executed plan made."""
    children = node.children()
    here = node.metrics().apply("numOutputRows").value() if node.nodeName() == "Generate" else 0
    return max([here, *(generated_rows(children.apply(i)) for i in range(children.size()))])


def test_sales_are_not_repeated_for_each_day(spark):
    first, third, open_end = "date'2026-11-01' as valid_from", "date'2026-11-03' as valid_from", "cast(null as date) as valid_to"
    sales = spark.range(200).selectExpr("concat('c', id) as options_code", "'m' as model_text", "cast(10 as decimal(28,9)) as sales_price", first, open_end)
    catalog = spark.range(1).selectExpr("'m' as model", "'c7' as option_code", "'d' as option_desc", "cast(4 as decimal(28,9)) as material_cost", third, open_end)
    days = spark.range(30).selectExpr("date_add(date'2026-11-01', cast(id as int)) as run_date")
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        report = market.profit_by_day(sales, catalog, days)
        profit = {r.run_date.day: r.total_profit for r in report.collect()}
        assert generated_rows(report._jdf.queryExecution().executedPlan()) < 1000
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert profit == {day: Decimal("1100") if day < 3 else Decimal("1100.5") for day in range(1, 31)}


LINES = "vin string, options_code string, option_desc string, model_text string, sales_price decimal(28,9), tier int, known_cost decimal(28,9)"


def estimates(spark, rows):
    lines = [("v", code, None, None, Decimal(price), 2 if cost is not None else 4, None if cost is None else Decimal(cost)) for code, price, cost in rows]
    return [(r.options_code, r.sales_price, r.estimated_cost) for r in learned_costs(spark.createDataFrame(lines, LINES)).collect()]


def test_costs_are_learned_from_other_codes_only(spark):
    rows = [("a", 100, 30), ("a", 50, 45), ("b", 200, 80), ("b", 10, 0), ("c", 90, 50), ("c", 90, 50), ("new", 100, None), (None, 7, None)]

    def plain(code):
        known = sorted((c / p, p) for k, p, c in rows if c is not None and k != code)
        half = sum(p for _, p in known) / 2
        return next(s for i, (s, _) in enumerate(known) if sum(p for _, p in known[: i + 1]) >= half)

    got = estimates(spark, rows)
    assert len(got) == len(rows)
    for code, price, cost in got:
        assert math.isclose(float(cost), plain(code) * float(price), rel_tol=0.006)
    changed = estimates(spark, [(k, p, 99 if k == "a" else c) for k, p, c in rows])
    assert sorted(g for g in got if g[0] == "a") == sorted(g for g in changed if g[0] == "a")
    assert sorted(map(str, got)) != sorted(map(str, changed))


def test_without_other_known_codes_the_fallback_rule_holds(spark):
    assert estimates(spark, [("a", 100, 30)]) == [("a", 100, 45)]
    assert estimates(spark, [("a", 100, None), (None, 10, None)]) in ([("a", 100, 45), (None, 10, Decimal("4.5"))], [(None, 10, Decimal("4.5")), ("a", 100, 45)])
    assert estimates(spark, [("a", Decimal("0.000000001"), Decimal("1e18")), ("b", 1, 0)]) is not None


def test_learned_costs_beat_the_fallback_rate(spark, small_dir):
    rows = q.learned_option_costs(spark, small_dir).collect()
    assert len(rows) == lines_to_estimate(q.tier_rows(spark, small_dir)).count()
    assert all(r.estimated_cost is not None and r.estimated_cost >= 0 for r in rows)
    known = [r for r in rows if r.known_cost is not None]
    learned, flat = (sum(abs(r.known_cost - e(r)) for r in known) for e in (lambda r: r.estimated_cost, lambda r: r.sales_price * Decimal("0.45")))
    assert learned < flat * Decimal("0.95")


def test_field_profile_matches_a_plain_count(spark):
    # made-up envelopes: undeclared, repeated and surplus fields, numbers of every kind, names that differ in case
    records = [
        ("d", "f1", {"a": "1", "A": "x\ny", "é b": "", "null": ["s"]}),
        ("d", "f1", {"a": "\n-2.5\n", "A": None}),
        ("d", "f2", {"a": " 3", "A": "x", "'q'": "Ö😀"}),
        ("e", "f2", {"a": "1"}),
        ("e", "f3", {}),
    ]
    found = defaultdict(list)
    for dataset, file, record in records:
        for field, value in record.items():
            found[dataset, field].append((file, value))
    want = set()
    for (dataset, field), values in found.items():
        if field != "null":
            first = [next((line for line in (v or "").split("\n") if line), None) for _, v in values]
            numbers = {"1": (1, 1), "-2.5": (0, 1)}
            ints, decimals = (sum(numbers.get(v, (0, 0))[i] for v in first) for i in (0, 1))
            lengths = [len(v) for _, v in values if v is not None]
            want.add((dataset, field, len({f for f, _ in values}), len(values), first.count(None), len(set(first) - {None}), ints, decimals, sum("\n" in (v or "") for _, v in values), max(lengths, default=None)))
    raw = spark.createDataFrame([(d, f, json.dumps(r)) for d, f, r in records], "dataset string, file_name string, content string")
    assert {tuple(r) for r in field_profile(raw).collect()} == want


def test_learned_costs_dont_carry_all_shares_with_every_code(spark):
    lines = [("v", code, "d", "m", Decimal(100), 2, Decimal(cost)) for code, cost in (("A", 20), ("B", 40), ("C", 60))]
    learned = learned_costs(spark.createDataFrame(lines, LINES))
    plan = learned._jdf.queryExecution().optimizedPlan().toString()
    assert "scalar-subquery" not in plan
    # the median of two equal weights is the smaller one
    assert [round(r.estimated_cost) for r in learned.orderBy("options_code").collect()] == [40, 20, 20]
