"""Keep layer tables current while files are delivered again.

A delivery replaces everything that earlier deliveries of its file name brought,
also when it holds fewer records or none. A micro-batch only adds: its rows go to
the raw, structured and error tables, and last its file names and times to a log.
A reader takes the rows of each name's newest logged delivery, so the three tables
change over together, a batch that fails changes nothing, and the cost of a batch
doesn't grow with the tables. From time to time the current rows are written out
as a snapshot, which readers start from instead of the batches before it.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from costlayer.operators.structure import structure
from costlayer.operators.validation import route_errors
from costlayer.sources.deliveries import ORDER, envelopes, newest
from costlayer.sources.landing import name_matches
from costlayer.sources.layers import committed, list_dirs
from costlayer.specs import DatasetSpec
from costlayer.streaming.batches import append_batch, committed_batches

LOG = "deliveries"
SNAPSHOT_PREFIX = "snapshot="
#: Batches between two snapshots.
SNAPSHOT_EVERY = 50
DELIVERY = ("file_name", *ORDER)


def _last_snapshot(spark: SparkSession, root: str) -> int:
    """The last batch in the newest snapshot of which every table is written, or -1."""
    names = [n.removeprefix(SNAPSHOT_PREFIX) for n in list_dirs(spark, f"{root}/{LOG}") if n.startswith(SNAPSHOT_PREFIX)]
    return max((int(n) for n in names if committed(spark, f"{root}/{LOG}/{SNAPSHOT_PREFIX}{n}")), default=-1)


def _read(spark: SparkSession, root: str, table: str) -> DataFrame | None:
    """What was written to a table: its newest snapshot and the batches after it; none if there is neither."""
    start = _last_snapshot(spark, root)
    paths = [p for p in committed_batches(spark, f"{root}/{table}") if int(p.rsplit("=", 1)[1]) > start]
    paths += [f"{root}/{table}/{SNAPSHOT_PREFIX}{start}"] if start >= 0 else []
    return spark.read.parquet(*paths) if paths else None


def current(spark: SparkSession, root: str, table: str) -> DataFrame:
    """The rows of ``table`` that the newest delivery of each file brought, after ``file_name``, ``arrived_at`` and ``file_id``."""
    rows, log = _read(spark, root, table), _read(spark, root, LOG)
    if rows is None or log is None:
        raise FileNotFoundError(f"no delivery has been taken into {root}/{table}")
    return newest(rows, log)


def write_deliveries(deliveries: DataFrame, batch_id: int, root: str, spec: DatasetSpec, snapshot_every: int = SNAPSHOT_EVERY) -> None:
    """Take one micro-batch of deliveries into the tables of ``spec``.

    Of several deliveries of one name only the newest is read. Deliveries that the
    dataset's file pattern doesn't select are passed over. A batch that is run
    again leaves the tables as they are.
    """
    spark = deliveries.sparkSession
    chosen = newest(deliveries.where(name_matches(F.col("file_name"), spec.file_glob)))
    raw = spark.read.parquet(append_batch(envelopes(chosen, DELIVERY), f"{root}/{spec.raw_table}", batch_id))
    append_batch(structure(raw, spec, DELIVERY), f"{root}/{spec.structured_table}", batch_id)
    append_batch(route_errors(raw, spec, keep=DELIVERY), f"{root}/{spec.error_table}", batch_id)
    append_batch(chosen.select(*DELIVERY), f"{root}/{LOG}", batch_id)
    if (batch_id + 1) % snapshot_every == 0:
        write_snapshot(spark, root, spec, batch_id)


def write_snapshot(spark: SparkSession, root: str, spec: DatasetSpec, batch_id: int) -> None:
    """Write the current rows of every table as they are after ``batch_id``, the log last."""
    for table in (spec.raw_table, spec.structured_table, spec.error_table, LOG):
        path = f"{root}/{table}/{SNAPSHOT_PREFIX}{batch_id}"
        if not committed(spark, path):
            current(spark, root, table).write.mode("overwrite").parquet(path)


def start_replacing(deliveries: DataFrame, root: str, checkpoint: str, spec: DatasetSpec, snapshot_every: int = SNAPSHOT_EVERY) -> StreamingQuery:
    """Take a stream of deliveries (``file_id, file_name, arrived_at, body``) into the tables under ``root``."""
    write = partial(write_deliveries, root=root, spec=spec, snapshot_every=snapshot_every)
    return deliveries.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).start()
