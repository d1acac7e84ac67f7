"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A fingerprint has one bit per position that most shingle hashes of a text set.
Texts that differ in a few words get fingerprints that differ in a few bits.
To find all fingerprints within ``max_bits`` of each other, the 64 bits are cut
into ``max_bits // 2 + 1`` segments: two such fingerprints differ by at most one
bit in at least one segment. Every fingerprint is therefore entered under the
value of each segment and under the values one bit away, and only fingerprints
that meet there are compared in full.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costlayer.llm.components import connected_components
from costlayer.llm.tables import saved

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
#: Shingles whose bits are counted at once, which bounds the memory a long text takes.
SHINGLES_AT_ONCE = 1 << 16
#: Fingerprints under one key that are compared in one piece; larger groups get longer keys first.
GROUP_LIMIT = 1 << 14


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The unsigned 64-bit fingerprint of a UTF-8 text; zero for one without words.

    A-Z count as a-z, words end at ASCII white space, and a text shorter than a
    shingle is one shingle.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    counts = np.zeros(64, np.int64)
    for start in range(0, n, SHINGLES_AT_ONCE):
        part = words[start : start + SHINGLES_AT_ONCE + shingle_words - 1]
        shingles = map(b" ".join, zip(*(part[i:] for i in range(shingle_words)), strict=False)) if n > 1 else [b" ".join(words)]
        hashes = np.array([xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles], np.uint64)
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > n, bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with the fingerprint of ``text`` as the signed long ``fingerprint``, which replaces a column of that name."""
    docs = docs.drop("fingerprint")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index("text")).cast(pa.large_binary())
            prints = np.array([fingerprint(t.as_py(), shingle_words) for t in texts], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(prints)], [*batch.schema.names, "fingerprint"])

    fields = ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(run, f"{fields}, fingerprint bigint")


def _segments(bits: int, parts: int, first: int = 0) -> list[tuple[int, int]]:
    """(shift, width) of ``parts`` segments that cover ``bits`` bits from ``first`` on."""
    cuts = [first + bits * i // parts for i in range(parts + 1)]
    return [(a, b - a) for a, b in zip(cuts, cuts[1:], strict=False)]


def _ball_keys(prints: np.ndarray, shift: int, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Segment values to meet at, and the row each belongs to.

    Of two values one bit apart, the one with the clear bit goes to the other,
    so only clear bits are set and each pair meets once.
    """
    value = (prints >> np.uint64(shift)) & np.uint64((1 << width) - 1)
    ones = np.uint64(1) << np.arange(width, dtype=np.uint64)
    row, bit = np.nonzero((value[:, None] & ones) == 0)
    return np.concatenate([value, value[row] | ones[bit]]), np.concatenate([np.arange(len(prints)), row])


#: The last bits of a key name the segment it was made from.
SEGMENT_BITS = np.uint64(63)


def _mixed(bucket: np.ndarray | int, segment: int, value: np.ndarray) -> np.ndarray:
    """One key for a bucket, segment and value. Should two ever get the same, their members are compared too, no more."""
    x = (value + np.uint64((segment + 1) * 0x9E3779B97F4A7C15 % 2**64)) ^ (np.atleast_1d(np.asarray(bucket, np.uint64)) * np.uint64(0xC2B2AE3D27D4EB4F))
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return (x ^ (x >> np.uint64(32))) & ~SEGMENT_BITS | np.uint64(segment)


def _keyed(max_bits: int) -> Callable:
    """Enter each fingerprint under its keys. Rows of an oversized bucket (``bucket`` not null) get keys within it.

    The members of such a bucket hardly differ in the segment that it was made from, so
    only the other bits are cut anew, each of their segments in two.
    """
    whole = _segments(64, max_bits // 2 + 1)

    def keys(prints: np.ndarray, bucket: np.ndarray | None, cuts: list[tuple[int, int]]) -> Iterator[pa.RecordBatch]:
        for segment, (shift, width) in enumerate(cuts):
            value, row = _ball_keys(prints, shift, width)
            key = _mixed(0 if bucket is None else bucket[row], segment, value)
            yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(prints[row].view(np.int64))], ["key", "fp"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            if batch.num_columns == 1:
                yield from keys(prints, None, whole)
                continue
            bucket = batch.column(1).to_numpy(zero_copy_only=False).view(np.uint64)
            for shared in range(len(whole)):
                mine = bucket & SEGMENT_BITS == shared
                yield from keys(prints[mine], bucket[mine], [cut for i, (shift, width) in enumerate(whole) if i != shared or len(whole) == 1 for cut in _segments(width, 2, shift)])

    return run


def _spanning(members: np.ndarray, max_bits: int) -> Iterator[tuple[int, int]]:
    """Links that connect what lies within ``max_bits``, one fewer than each component has members."""
    left = np.unique(members)
    while len(left) > 1:
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            at = reached.pop()
            near = np.bitwise_count(left ^ at) <= max_bits
            for other in left[near]:
                yield at, other
            reached += list(left[near])
            left = left[~near]


def _linked(max_bits: int, limit: int | None) -> Callable:
    """Compare the fingerprints under each key, of rows sorted by key.

    Returns links (a, b), or for a group over ``limit`` its members (a, null, bucket).
    """

    def table(a, b=None, bucket=None) -> pa.RecordBatch:
        columns = [pa.nulls(len(a), pa.int64()) if x is None else pa.array(np.asarray(x).view(np.int64)) for x in (a, b, bucket)]
        return pa.RecordBatch.from_arrays(columns, ["a", "b", "bucket"])

    def links(keys: np.ndarray, prints: np.ndarray) -> Iterator[pa.RecordBatch]:
        starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.array([], int)
        sizes = np.diff(np.r_[starts, len(keys)])
        two = starts[sizes == 2]
        two = two[np.bitwise_count(prints[two] ^ prints[two + 1]) <= max_bits]
        if len(two):
            yield table(prints[two], prints[two + 1])
        for start, size in zip(starts[sizes > 2], sizes[sizes > 2], strict=True):
            group = prints[start : start + size]
            if limit is not None and size > limit:
                yield table(group, None, np.repeat(keys[start], size))
            elif found := list(_spanning(group, max_bits)):
                yield table(*np.array(found, np.uint64).T.copy())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, prints, large = np.array([], np.uint64), np.array([], np.uint64), None
        for batch in batches:
            keys, prints = (np.concatenate([old, new.to_numpy(zero_copy_only=False).view(np.uint64)]) for old, new in zip((keys, prints), batch.columns, strict=True))
            if large is not None:  # more of a group that has already proved too large
                more = np.searchsorted(keys != large, True)
                if more:
                    yield table(prints[:more], None, keys[:more])
                keys, prints, large = keys[more:], prints[more:], large if more == len(keys) else None
            if not len(keys):
                continue
            last = len(keys) - np.searchsorted(keys[::-1] != keys[-1], True)
            yield from links(keys[:last], prints[:last])
            keys, prints = keys[last:], prints[last:]
            if limit is not None and len(keys) > limit:
                large = keys[0]
                yield table(prints, None, keys)
                keys, prints = keys[:0], prints[:0]
        yield from links(keys, prints)

    return run


def near_links(prints: DataFrame, max_bits: int = MAX_BITS, group_limit: int = GROUP_LIMIT) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct fingerprints ``fp`` within ``max_bits`` of each other.

    Two linked fingerprints are truly that close. Of a group of close ones only
    the links that hold it together are returned, not all pairs. A key with more
    than ``group_limit`` fingerprints is not compared as it stands: its members
    are entered again under half as long segments of their other bits, within that key.
    """

    def meet(rows: DataFrame, limit: int | None) -> DataFrame:
        keyed = rows.mapInArrow(_keyed(max_bits), "key bigint, fp bigint").repartition("key").sortWithinPartitions("key")
        return saved(keyed.mapInArrow(_linked(max_bits, limit), "a bigint, b bigint, bucket bigint"), "simhash")

    found = meet(prints.select("fp"), group_limit)
    large = found.where("bucket is not null")
    links = found.where("bucket is null").select("a", "b")
    if large.isEmpty():
        return links
    return links.union(meet(large.select("a", "bucket"), None).select("a", "b"))


def near_duplicates(docs: DataFrame, max_bits: int = MAX_BITS, group_limit: int = GROUP_LIMIT) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    ``docs`` has ``doc_id`` and ``fingerprint``; the result is one row per input
    row with ``doc_id``, ``fingerprint`` and ``component_id``, the smallest
    doc_id of the group. Rows without a doc_id are grouped like others but never
    name a group, unless all are without. Other columns are ignored.
    """
    rows = docs.select("doc_id", F.col("fingerprint").alias("fp"))
    prints = saved(rows.groupBy("fp").agg(F.min("doc_id").alias("first")), "simhash")
    roots = connected_components(near_links(prints, max_bits, group_limit))
    named = prints.join(roots, prints.fp == roots.node, "left").select("fp", "first", F.coalesce("root", "fp").alias("root"))
    least = named.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = named.join(least, "root").select("fp", "component_id")
    return rows.join(groups, "fp").select("doc_id", F.col("fp").alias("fingerprint"), "component_id")
