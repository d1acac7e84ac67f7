"""Format conversations for training, with a mask over what the model should learn.

A turn becomes ``<|role|>``, a line end, its text and ``<|end|>``. Inside texts and
roles a backslash is doubled, and one parts ``<|`` and ``|>``, so no text can open
or close a turn, and reading back gives the texts as they were.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

HEAD, HEADED, END = "<|", "|>\n", "<|end|>\n"
LEARNED_ROLE = "assistant"
COPIED_AT_ONCE = 4 << 20
TURN = re.compile(r"<\|(.*?)\|>\n(.*?)<\|end\|>\n", re.DOTALL)
SCHEMA = "conv_id bigint, formatted string, learned array<struct<start:bigint,end:bigint>>"


def escaped(texts: pa.Array) -> pa.Array:
    doubled = pc.replace_substring(pc.fill_null(texts.cast(pa.string()), ""), "\\", "\\\\")
    return pc.replace_substring(pc.replace_substring(doubled, "<|", "<\\|"), "|>", "|\\>")


def unescaped(text: str) -> str:
    return re.sub(r"\\([\\|>])", r"\1", text)


def _bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The data of a text column with the start and length of each value."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data or b"", np.uint8), ends[:-1], np.diff(ends)


def _scatter(out: np.ndarray, to: np.ndarray, data: np.ndarray, start: np.ndarray, length: np.ndarray) -> None:
    """Copy the pieces of ``data`` to their places in ``out``, many at once; the index arrays take some 24 bytes for each copied."""
    ends, at = np.cumsum(length), 0
    while at < len(length):
        end = int(np.searchsorted(ends, (ends[at - 1] if at else 0) + COPIED_AT_ONCE, "right"))
        if end <= at:  # one long piece needs no index
            out[to[at] : to[at] + length[at]] = data[start[at] : start[at] + length[at]]
            at += 1
            continue
        size = length[at:end]
        within = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
        out[np.repeat(to[at:end], size) + within] = data[np.repeat(start[at:end], size) + within]
        at = end


def format_rows(rows: pa.RecordBatch | pa.Table) -> pa.RecordBatch:
    """Format whole conversations, of rows (conv_id, turn, role, text) in order."""
    conv, role, text = (pa.concat_arrays(c.chunks) if isinstance(c, pa.ChunkedArray) else c for c in (rows["conv_id"], rows["role"], rows["text"]))
    ids, missing = pc.fill_null(conv, 0).to_numpy(zero_copy_only=False), conv.is_null().to_numpy(zero_copy_only=False)
    first = np.flatnonzero(np.r_[True, (ids[1:] != ids[:-1]) | (missing[1:] != missing[:-1])])
    parts = [_bytes(pa.array([HEAD]).take(pa.array(np.zeros(len(ids), np.int64)))), _bytes(escaped(role)), _bytes(pa.array([HEADED] * len(ids))), _bytes(escaped(text)), _bytes(pa.array([END] * len(ids)))]
    lengths = np.stack([length for _, _, length in parts])
    # where each part of each turn starts: parts follow each other in a turn, turns in the buffer
    places = (np.cumsum(lengths.T.ravel()) - lengths.T.ravel()).reshape(-1, len(parts)).T
    out = np.empty(lengths.sum(), np.uint8)
    for place, (data, start, length) in zip(places, parts, strict=True):
        _scatter(out, place, data, start, length)
    starts = places[0][first]
    formatted = pa.Array.from_buffers(pa.large_binary(), len(first), [None, pa.py_buffer(np.r_[starts, len(out)].astype(np.int64)), pa.py_buffer(out)])
    learned = np.flatnonzero(pc.fill_null(pc.equal(role, LEARNED_ROLE), False).to_numpy(zero_copy_only=False))
    of = np.searchsorted(first, learned, "right") - 1
    begin = places[3][learned] - starts[of]
    spans = pa.StructArray.from_arrays([pa.array(begin), pa.array(begin + lengths[3][learned])], ["start", "end"])
    lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(of, np.arange(len(first) + 1)), pa.int32()), spans)
    return pa.RecordBatch.from_arrays([conv.take(pa.array(first)), formatted.cast(pa.large_string()).cast(pa.string()), lists], ["conv_id", "formatted", "learned"])


def formatted(conversations: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted``, and ``learned``, the spans of its UTF-8 bytes to learn from.

    Turns stand in order of ``turn``, then role and text, so that rows with the
    same turn have a fixed order; repeated rows are repeated turns. A null role
    or text is an empty one, and rows without conv_id are one conversation.
    Other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = []  # rows of a conversation that may go on in the next batch
        for batch in batches:
            if not batch.num_rows:
                continue
            last, ids = batch.column(0)[-1], batch.column(0)
            same = ids.is_null() if not last.is_valid else pc.fill_null(pc.equal(ids, last), False)
            start = int(batch.num_rows - pc.sum(same).as_py())
            goes_on = rest and rest[-1].column(0)[-1] == last
            if start == 0 and (goes_on or not rest):
                rest.append(batch)
                continue
            yield format_rows(pa.Table.from_batches([*rest, batch.slice(0, start)]))
            rest = [batch.slice(start)]
        if rest:
            yield format_rows(pa.Table.from_batches(rest))

    rows = conversations.selectExpr("cast(conv_id as bigint) conv_id", "turn", "role", "text")
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(run, SCHEMA)


def turns(text: str) -> list[tuple[str, str]]:
    """The roles and texts of a formatted conversation."""
    return [(unescaped(role), unescaped(said)) for role, said in TURN.findall(text)]


def digests(output: DataFrame) -> DataFrame:
    """Per formatted conversation what its turns and its learned spans hold, read from the output alone."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                said, raw = turns(row["formatted"]), row["formatted"].encode()
                learned = "".join(unescaped(raw[s["start"] : s["end"]].decode()) for s in row["learned"])
                whole = "".join(f"{role}\n{text}\n" for role, text in said)
                rows.append((row["conv_id"], len(said), hashlib.sha256(whole.encode()).hexdigest(), len(learned), hashlib.sha256(learned.encode()).hexdigest(), len(row["formatted"])))
            names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True) if rows else [[]] * 6, kinds, strict=True)], names)

    return output.mapInArrow(run, "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint")
