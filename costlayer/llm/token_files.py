"""Token ids of a corpus as ORC files, in doc_id order or in the order of another column.

Ids are stored as integer lists, which ORC run-length encodes. Every file has a
row index and a Bloom filter on ``doc_id``, so a reader that wants some
documents skips the stripes without them, and files and stripes can be read in
parallel.
"""

from __future__ import annotations

import functools
import re
import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

END_ID = 2
#: Words whose ids a Python worker remembers; past this number it starts anew.
REMEMBERED_WORDS = 1_000_000
STRIPE_BYTES, INDEX_ROWS = 64 << 20, 10_000
#: Where a byte-level BPE tokenizer always parts a text: a space goes with the word after it, other white space
#: stands alone. Python counts four control characters as white space, which the tokenizer doesn't.
PIECES = re.compile(r" ?[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+(?![\S\x1c-\x1f])|[^\S\x1c-\x1f]+")
SCHEMA = "part int, doc_id bigint, before bigint, ids array<int>"


class Encoder:
    """Ids of whole texts with a byte-level BPE tokenizer, which never merges across the bounds of ``PIECES``.

    Most words of a corpus are repeats, so each is encoded once and then looked up.
    """

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit integers."""
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        parts = [PIECES.findall(text) for text in texts]
        new = list({p for part in parts for p in part} - self.known.keys())
        for start in range(0, len(new), 10_000):
            some = new[start : start + 10_000]
            encoded = self.tokenizer.encode_batch_fast(some, add_special_tokens=False)
            self.known.update((p, np.array(e.ids, "<i4").tobytes()) for p, e in zip(some, encoded, strict=True))
        found = [b"".join(map(self.known.__getitem__, part)) for part in parts]
        for piece in new:
            if len(piece) > 100:
                del self.known[piece]
        return found


@functools.cache
def encoder_of(tokenizer_file: str) -> Encoder:
    """One encoder per Python worker, so that each task finds the words of the tasks before it."""
    return Encoder(tokenizer_file)


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = END_ID, order: Sequence[str | Column] | None = None) -> None:
    """Encode the whole ``text`` (null: empty) of every document and write the ids to ORC files in the new folder ``path``.

    Each document ends with ``end_id``. Files and the rows in them ascend by
    ``order``, null first; by default by ``doc_id``, and a hash of the text for rows that share
    one. Give short columns, since a sample of them goes to the driver. ``part`` numbers the files and
    ``before`` counts the ids in a file before a document. Other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import os

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        encoder, part, before = encoder_of(tokenizer_file), TaskContext.get().partitionId(), 0
        end = np.array([end_id], "<i4").tobytes()
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                some = batch.slice(at, 1000)
                ids = [x + end for x in encoder.encode([t or "" for t in some.column(1).to_pylist()])]
                offsets = np.cumsum([0, *(len(x) // 4 for x in ids)])
                values = pa.Array.from_buffers(pa.int32(), int(offsets[-1]), [None, pa.py_buffer(b"".join(ids))])
                lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
                yield pa.RecordBatch.from_arrays([pa.array([part] * len(ids), pa.int32()), some.column(0), pa.array(offsets[:-1] + before), lists], ["part", "doc_id", "before", "ids"])
                before += int(offsets[-1])

    order = order or ["doc_id", F.xxhash64("text")]
    keys = [f"key{i}" for i in range(len(order))]
    ordered = docs.select(F.col("doc_id").cast("long"), "text", *(docs[c].alias(k) if isinstance(c, str) else c.alias(k) for c, k in zip(order, keys, strict=True)))
    ordered = ordered.repartitionByRange(*keys).sortWithinPartitions(*keys).select("doc_id", "text")
    options = {"orc.bloom.filter.columns": "doc_id", "orc.stripe.size": STRIPE_BYTES, "orc.row.index.stride": INDEX_ROWS}
    ordered.mapInArrow(run, SCHEMA).write.options(**options).orc(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it) and ``ids`` of every document.

    A filter on ``doc_id`` reaches the files' indexes.
    """
    rows = spark.read.schema(SCHEMA).orc(path)
    # one row per file, summed without reading the ids themselves
    last = rows.groupBy("part").agg(F.max(F.struct("before", F.size("ids").alias("n"))).alias("last"))
    sizes = sorted((r.part, r.last.before + r.last.n) for r in last.collect())
    starts = np.cumsum([0, *(n for _, n in sizes)])
    files = spark.createDataFrame([(p, int(s)) for (p, _), s in zip(sizes, starts, strict=False)], "part int, file_start bigint")
    return rows.join(F.broadcast(files), "part").select("doc_id", (F.col("file_start") + F.col("before")).alias("start"), "ids")


def with_checksums(tokens: DataFrame) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and the CRC-32 of each document's ids as little-endian 32-bit integers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(2)
            offsets = lists.offsets.to_numpy()
            data = memoryview(lists.values.to_numpy().astype("<u4", copy=False)).cast("B")
            sums = [zlib.crc32(data[4 * a : 4 * b]) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(np.diff(offsets).astype(np.int64)), pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return tokens.select("doc_id", "start", "ids").mapInArrow(run, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")
