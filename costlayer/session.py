"""Where jobs keep their tables: the cluster's shared checkpoint folder.

Layer tables, exported envelopes and stream checkpoints live under the folder
named by ``spark.checkpoint.dir``, which every executor can reach. Only a
local session without that setting gets a folder of its own, as in tests.
"""

from __future__ import annotations

import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession

_LOCAL_FALLBACK: dict[int, str] = {}


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for this session's tables and checkpoints."""
    conf = spark.sparkContext.getConf()
    configured = conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    master = conf.get("spark.master", "")
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    key = id(spark.sparkContext)
    if key not in _LOCAL_FALLBACK:
        folder = tempfile.mkdtemp(prefix="costlayer-")
        spark.sparkContext.setCheckpointDir(folder)
        _LOCAL_FALLBACK[key] = spark.sparkContext.getCheckpointDir() or folder
    return _LOCAL_FALLBACK[key].rstrip("/")


def run_id() -> str:
    """A sortable, unique name for one run."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared folder for one run's files."""
    return f"{shared_dir(spark)}/costlayer/{purpose}/{run_id()}"


def warehouse_dir(spark: SparkSession) -> str:
    """The default root of the layer tables."""
    return f"{shared_dir(spark)}/costlayer/warehouse"
