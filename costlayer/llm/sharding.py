"""Cut a corpus into shards of bounded size by extendible hashing.

Documents belong to the shard whose bits their hash starts with. The directory
starts as one shard; a shard over the limit splits on the next bit of the hash,
the others stay. Small and large documents mix, and adding documents later
splits only the shards that they overfill.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costlayer.llm.tables import saved

SHARD_BYTES = 64 << 20
HASH_BITS = 60
#: Bits that one pass over the hashes settles. Its table of sizes has at most 2 ** BITS_AT_ONCE rows per open shard.
BITS_AT_ONCE = 12
#: Up to this many shards (some 80 bytes each) are sent to every executor; the documents of more are joined by a shuffle.
BROADCAST_SHARDS = 1_000_000
#: Shards that one task writes, on average.
SHARDS_PER_TASK = 2


def _first_bits(column: str, bits: int, of: int = HASH_BITS) -> Column:
    return F.shiftrightunsigned(column, of - bits)


def _placed(docs: DataFrame) -> DataFrame:
    """Each document's hash and the bytes of its text (null: 0), beside its columns in ``row``."""
    key = F.xxhash64("doc_id", "text").bitwiseAND((1 << HASH_BITS) - 1)
    return docs.select(key.alias("hash"), F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("bytes"), F.struct("*").alias("row"))


def shards_of(docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """The shards that ``docs`` need: ``depth`` in bits, ``prefix`` of that many bits, and ``bytes``.

    Together they cover every hash once. A shard is over the limit only if its
    documents share one hash: a single document larger than a shard, or
    repeated rows, which no hash can part.
    """
    hashes = saved(_placed(docs).groupBy("hash").agg(F.sum("bytes").alias("bytes")), "sharding")
    found, start = [], 0
    while True:
        end = min(start + BITS_AT_ONCE, HASH_BITS)
        cells = hashes.groupBy(_first_bits("hash", end).alias("cell")).agg(F.sum("bytes").alias("bytes"), F.count("hash").alias("n"))
        levels = cells.select("*", F.explode(F.sequence(F.lit(start), F.lit(end))).alias("depth"))
        prefix = F.expr(f"shiftrightunsigned(cell, {end} - depth)").alias("prefix")
        sizes = saved(levels.groupBy("depth", prefix).agg(F.sum("bytes").alias("bytes"), F.sum("n").alias("n")), "sharding")
        over = sizes.where((F.col("bytes") > shard_bytes) & (F.col("n") > 1))
        if start == 0 and over.isEmpty():
            return sizes.sparkSession.range(1).select(F.lit(0).alias("depth"), F.lit(0).cast("long").alias("prefix"))
        # a split makes both halves, also one that holds nothing yet
        halves = over.select((F.col("depth") + 1).alias("depth"), F.explode(F.array(F.expr("2 * prefix"), F.expr("2 * prefix + 1"))).alias("prefix"))
        found.append(halves.where(f"depth <= {end}").join(over, ["depth", "prefix"], "left_anti"))
        still = over.where(f"depth = {end}").select(F.col("prefix").alias("open"))
        if end == HASH_BITS or still.isEmpty():
            break
        hashes, start = hashes.join(still, _first_bits("hash", end) == F.col("open"), "left_semi"), end
    shards = found[0]
    for more in found[1:]:
        shards = shards.union(more)
    return saved(shards, "sharding")


def sharded(docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """``docs`` with ``shard``, the bits that the hashes of its documents start with, after a ``b``.

    The directory has one entry per shard, under the bits of that shard alone. A
    document is looked up under as many of its first bits as any shard has. A column
    named ``shard`` is replaced.
    """
    return _in_shards(docs, shards_of(docs, shard_bytes))


def _in_shards(docs: DataFrame, shards: DataFrame) -> DataFrame:
    found = shards.groupBy("depth").count().orderBy("depth").collect()  # at most one row per bit of a hash
    name = F.when(F.col("depth") == 0, "b").otherwise(F.expr("concat('b', lpad(bin(prefix), depth, '0'))"))
    directory = shards.select("depth", "prefix", name.alias("shard"))
    directory = F.broadcast(directory) if sum(r["count"] for r in found) <= BROADCAST_SHARDS else directory
    looked_up = _placed(docs).select("row", "hash", F.explode(F.array(*(F.lit(r.depth) for r in found))).alias("depth"))
    looked_up = looked_up.withColumn("prefix", F.expr(f"shiftrightunsigned(hash, {HASH_BITS} - depth)"))
    own = [F.col("row").getField(c).alias(c) for c in docs.columns if c.lower() != "shard"]
    return looked_up.join(directory, ["depth", "prefix"]).select(*own, "shard")


def write_shards(docs: DataFrame, path: str, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Write one folder ``shard=...`` per shard under the new folder ``path``, and read them back."""
    shards = shards_of(docs, shard_bytes)
    placed = _in_shards(docs, shards)
    tasks = -(-shards.count() // SHARDS_PER_TASK)
    placed.repartition(max(tasks, docs.sparkSession.sparkContext.defaultParallelism), "shard").write.partitionBy("shard").parquet(path)
    return docs.sparkSession.read.schema(placed.schema).parquet(path)
