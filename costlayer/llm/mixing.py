"""Mix sources to target weights by Poisson replication.

Every document is repeated a number of times drawn from a Poisson distribution
whose mean brings its source to the wanted share. The draw comes from a hash of
the document, so a rerun or a lost task draws the same again, and no step has
to know how often other documents were taken.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costlayer.llm.tables import saved

#: 1 keeps the sources' own shares, 0 makes all sources equal.
BALANCE = 0.5
SEED = 17
#: Up to this many sources (some 200 bytes each) are sent to every executor; the documents of more are joined by a shuffle.
BROADCAST_SOURCES = 100_000


def _uniform(seed: int, *columns: str) -> Column:
    """A number in [0, 1) from a hash of the columns."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / F.lit(float(1 << 53))


def _poisson_steps(mean: Column) -> Column:
    """P(count <= k) for k = 0, 1, ... as far as a double tells it from 1."""
    ks = F.sequence(F.lit(1), F.ceil(mean + 12 * F.sqrt(mean) + 20).cast("int"))
    start = F.struct((-mean).alias("log_p"), F.array(F.exp(-mean)).alias("steps"))

    def add(state: Column, k: Column) -> Column:
        log_p = state["log_p"] + F.log(mean) - F.log(k)
        return F.struct(log_p.alias("log_p"), F.array_append(state["steps"], F.element_at(state["steps"], -1) + F.exp(log_p)).alias("steps"))

    return F.aggregate(ks, start, add, lambda state: state["steps"])


def source_rates(docs: DataFrame, weights: dict[str | None, float] | None = None, balance: float = BALANCE) -> DataFrame:
    """Per ``source`` the mean number of copies, ``rate``, that keeps the total number of documents.

    ``weights`` gives the wanted share of each source in any unit; one that it
    does not name gets none. Without it, a source's weight is its number of
    documents to the power ``balance``. Documents without a source are a source
    of their own.
    """
    sizes = docs.groupBy("source").agg(F.count(F.lit(1)).alias("n"))
    if weights is None:
        weight = F.pow("n", F.lit(balance))
    else:
        weight = F.lit(0.0)
        for source, w in weights.items():
            weight = F.when(F.col("source").eqNullSafe(F.lit(source)), F.lit(float(w))).otherwise(weight)
    sizes = sizes.withColumn("weight", weight)
    totals = sizes.agg(F.sum("n").alias("n"), F.sum("weight").alias("weight")).first()
    share = F.col("weight") / F.lit(float(totals.weight or 1))
    return sizes.select("source", (share * F.lit(float(totals.n or 0)) / F.col("n")).alias("rate"))


def place(seed: int = SEED, *copy: str) -> Column:
    """Where a document stands in the random order, by a hash of its ``doc_id``, ``text`` and the columns ``copy``."""
    return F.xxhash64(F.lit(seed + 1), "doc_id", "text", *copy)


def mixed(docs: DataFrame, weights: dict[str | None, float] | None = None, balance: float = BALANCE, seed: int = SEED) -> DataFrame:
    """Repeat documents to the target weights and put all copies in random order.

    Returns the columns of ``docs`` and ``copy``, 1 for the first copy of a
    document; a column of that name is replaced. Repeated rows draw alike. Copies
    are dealt over partitions and ordered within them by a hash, so any stretch
    of the output holds all sources.
    """
    rates = source_rates(docs, weights, balance).select(F.col("source").alias("of"), F.when(F.col("rate") > 0, _poisson_steps(F.col("rate"))).alias("steps"))
    rows = docs.select(F.struct(*(c for c in docs.columns if c.lower() != "copy")).alias("row"), "source", _uniform(seed, "doc_id", "text").alias("u"))
    rates = saved(rates, "mixing")
    # so that the documents of a large source stay spread over the tasks
    rates = F.broadcast(rates) if rates.count() <= BROADCAST_SOURCES else rates
    drawn = rows.join(rates, F.col("source").eqNullSafe(F.col("of")))
    times = F.coalesce(F.size(F.filter("steps", lambda p: p <= F.col("u"))), F.lit(0))
    copies = drawn.withColumn("times", times).where("times > 0").select("row", F.explode(F.sequence(F.lit(1), F.col("times"))).alias("copy"))
    placed = copies.select("row.*", "copy").withColumn("__place", place(seed, "copy"))
    return placed.repartition("__place").sortWithinPartitions("__place").drop("__place")
