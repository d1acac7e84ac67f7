"""The command line writes all ten tables and reports their rows."""

from __future__ import annotations

import tempfile

from costlayer.cli import main
from costlayer.sources.layers import LayerStore


def test_tables_command(spark, small_dir, capsys):
    warehouse = tempfile.mkdtemp(prefix="cli-")
    assert main(["tables", small_dir, warehouse]) == 0
    lines = [line.split("\t") for line in capsys.readouterr().out.strip().splitlines()]
    counts = {(d, layer): int(n) for d, layer, n in lines}
    assert len(counts) == 10
    assert counts[("base_data", "structured")] + counts[("base_data", "error")] == counts[("base_data", "raw")]
    store = LayerStore(spark, warehouse)
    assert store.read("production_cost_and_profit_calc").count() == counts[("base_data", "profit")]
