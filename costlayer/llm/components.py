"""Connected components of a distributed graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costlayer.llm.tables import saved


def _least_neighbour(edges: DataFrame) -> DataFrame:
    """Per node ``u`` the least of itself and its neighbours ``v``."""
    return edges.groupBy("u").agg(F.least("u", F.min("v")).alias("least"))


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked node with the least node of its component.

    ``links`` has two long columns, ``a`` and ``b``; the result has one row
    (``node``, ``root``) per node other than the roots. Rows with a null or
    with ``a = b`` link nothing.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to its least neighbour, then does the same with its smaller
    ones. The number of links never grows, and a long chain halves with every
    round. Minima combine before the shuffle, so a node with very many links
    is no burden to one task.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    edges, before = saved(edges, "components"), None
    while True:
        now = edges.agg(F.count("u"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
        before = now
        both = edges.union(edges.select("v", "u"))
        larger = both.join(_least_neighbour(both), "u").where("v > u").select(F.col("v").alias("u"), F.col("least").alias("v")).distinct()
        smaller = larger.join(_least_neighbour(larger), "u")
        pairs = F.array(F.struct(F.col("u"), F.col("least").alias("v")), F.struct(F.col("v").alias("u"), F.col("least").alias("v")))
        edges = saved(smaller.select(F.explode(pairs).alias("e")).select("e.u", "e.v").where("u <> v").distinct(), "components")
