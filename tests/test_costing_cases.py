"""Cost rules on a small hand-built catalog and sales table, worked out by hand."""

from __future__ import annotations

from decimal import Decimal

import pytest

from costlayer.operators import costing, reports

CATALOG_SCHEMA = "model STRING, option_code STRING, option_desc STRING, material_cost DECIMAL(28,9)"
SALES_SCHEMA = (
    "vin STRING, option_quantities BIGINT, options_code STRING, option_desc STRING, "
    "model_text STRING, sales_price DECIMAL(28,9)"
)

# A made-up catalog and sales lines, one per cost rule and edge case.
CATALOG = [
    ("M1", "A", "alloy", Decimal(100)),
    ("M2", "A", "alloy", Decimal(200)),
    ("M2", "A", "alloy", Decimal(200)),
    ("M3", "A", "alloy v2", Decimal(200)),
    ("M1", "B", "tow bar", None),
    (None, "C", "mats", Decimal(30)),
]

SALES = [
    ("V01", "A", "M1", "500"),
    ("V02", "A", "M2", "500"),
    ("V03", "A", "M9", "500"),
    ("V04", "Z", "M1", "500"),
    ("V05", "A", "M2", "0"),
    ("V06", "Z", "M1", "-50"),
    ("V07", "B", "M1", "500"),
    ("V08", "B", "M9", "500"),
    ("V09", "C", None, "500"),
    ("V10", None, "M1", "500"),
    ("V11", "Z", "M1", "0.00000001"),
    ("V12", "A", "M1", "80"),
    ("V13", "a", "M1", "500"),
]

# (vin, production_costs, profit) per output row; V02 and V05 appear twice.
EXPECTED = [
    ("V01", "100", "400"),
    ("V02", "200", "300"),
    ("V02", "200", "300"),
    ("V03", "166.666666667", "333.333333333"),
    ("V04", "225", "275"),
    ("V05", "0", "0"),
    ("V05", "0", "0"),
    ("V06", "0", "-50"),
    ("V07", None, None),
    ("V08", None, None),
    ("V09", "30", "470"),
    ("V10", None, None),
    ("V11", "0.000000005", "0.000000005"),
    ("V12", "100", "-20"),
    ("V13", "225", "275"),
]


def _dec(x):
    return None if x is None else Decimal(x)


def _frames(spark, catalog=CATALOG):
    sales = spark.createDataFrame(
        [(v, 3, c, "desc", m, Decimal(p)) for v, c, m, p in SALES], SALES_SCHEMA
    )
    return sales, spark.createDataFrame(catalog, CATALOG_SCHEMA)


def _result(df):
    return sorted(
        ((r.vin, r.production_costs, r.profit) for r in df.collect()),
        key=lambda t: (t[0], str(t[1])),
    )


def _expected(rows):
    return sorted(((v, _dec(c), _dec(p)) for v, c, p in rows), key=lambda t: (t[0], str(t[1])))


def test_every_rule_and_edge(spark):
    sales, catalog = _frames(spark)
    assert _result(costing.production_cost_and_profit(sales, catalog)) == _expected(EXPECTED)


def test_output_is_ordered_by_vin(spark):
    sales, catalog = _frames(spark)
    vins = [r.vin for r in costing.production_cost_and_profit(sales, catalog).collect()]
    assert vins == sorted(vins)


def test_a_null_catalog_code_switches_off_the_share_of_price(spark):
    sales, catalog = _frames(spark, CATALOG + [("M1", None, "orphan", Decimal(5))])
    changed = {"V04", "V11", "V13"}
    expected = [(v, None, None) if v in changed else (v, c, p) for v, c, p in EXPECTED]
    assert _result(costing.production_cost_and_profit(sales, catalog)) == _expected(expected)


def test_empty_catalog_prices_everything_at_the_share(spark):
    sales, catalog = _frames(spark, [])
    out = _result(costing.production_cost_and_profit(sales, catalog))
    assert len(out) == len(SALES)
    by_vin = {v: (c, p) for v, c, p in out}
    assert by_vin["V05"] == (Decimal(0), Decimal(0))
    assert by_vin["V06"] == (Decimal(0), Decimal(-50))
    assert by_vin["V10"] == (Decimal("225"), Decimal("275"))
    assert by_vin["V11"] == (Decimal("0.000000005"), Decimal("0.000000005"))


def test_mean_is_over_distinct_rows(spark):
    _, catalog = _frames(spark)
    means = {r.option_code: r.avg_cost for r in costing.average_cost(catalog).collect()}
    assert means == {"A": Decimal("166.666666667"), "B": None, "C": Decimal(30)}


def test_membership_is_three_valued(spark):
    sales, catalog = _frames(spark, CATALOG + [("M1", None, "orphan", Decimal(5))])
    got = {r.vin: (r.in_catalog, r.not_in_catalog) for r in costing.membership(sales, catalog).collect()}
    assert got["V01"] == (True, False)
    assert got["V04"] == (None, None)
    assert got["V10"] == (None, None)
    sales, catalog = _frames(spark)
    got = {r.vin: (r.in_catalog, r.not_in_catalog) for r in costing.membership(sales, catalog).collect()}
    assert got["V04"] == (False, True)
    assert got["V10"] == (None, None)
    sales, catalog = _frames(spark, [])
    got = {r.vin: (r.in_catalog, r.not_in_catalog) for r in costing.membership(sales, catalog).collect()}
    assert got["V10"] == (False, True)


def test_tiers_and_unpriced_reasons(spark):
    sales, catalog = _frames(spark, CATALOG + [("M1", None, "orphan", Decimal(5))])
    tiers = costing.cost_tiers(sales, catalog).withColumn("reason", costing.unpriced_reason())
    got = {(r.vin, r.tier, r.reason) for r in tiers.collect()}
    assert ("V07", 2, "matched row has no cost") in got
    assert ("V08", 3, "code has no cost") in got
    assert ("V10", None, "no code") in got
    assert ("V04", None, "catalog has a null code") in got
    assert ("V01", 2, None) in got


@pytest.mark.parametrize("k", [1, 3, 20])
def test_top_codes_rank_ties_by_code(spark, k):
    by_code = spark.createDataFrame(
        [("B", Decimal(10)), ("A", Decimal(10)), ("C", Decimal(5)), (None, Decimal(99)), ("D", None)],
        "options_code STRING, total_profit DECIMAL(38,9)",
    )
    got = [(r.rank, r.options_code) for r in reports.top_profit_option_codes(by_code, k).collect()]
    assert got == [(1, "A"), (2, "B"), (3, "C")][:k]


def test_fallback_ratio_is_a_parameter(spark):
    sales, catalog = _frames(spark)
    out = {r.vin: r.production_costs for r in costing.production_cost_and_profit(sales, catalog, fallback_ratio=Decimal("0.5")).collect()}
    assert out["V04"] == Decimal(250)
