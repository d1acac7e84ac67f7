"""A quality score from a factorisation machine.

The features of a document are its hashed words, some statistics of its structure
and, if wanted, numbers that are known about it. Besides a weight per feature the model has a short vector per
feature, and the product of two vectors weighs the pair. The sum over all pairs
is half of (the square of the summed vectors less the sum of their squares), so
scoring takes time linear in the number of features.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costlayer.llm.splits import held_out, sample

#: Labelled documents that the model is fitted to, about; words are hashed to so many features.
FITTED_DOCS, WORD_FEATURES = 4000, 2048
FACTORS, STEPS, RATE, DECAY = 6, 300, 0.02, 1e-3
THRESHOLD = 0.7
CAPITALS, DIGITS, SYMBOLS, STOPS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"#*$%&|<>{}[]=_~^", b"!?"
STATISTICS = 10


def features(text: bytes | None) -> tuple[np.ndarray, list[float]]:
    """Counts of the hashed words, as a unit vector, and the statistics of a UTF-8 text."""
    text = text or b""
    words, lines = text.split(), [line for line in text.split(b"\n") if line.strip()]
    n, size = max(1, len(words)), max(1, len(text))
    counts = np.bincount(np.fromiter(map(zlib.crc32, words), np.int64, len(words)) % WORD_FEATURES, minlength=WORD_FEATURES).astype(np.float32)

    def share(marks: bytes, of: int) -> float:
        return (len(text) - len(text.translate(None, marks))) / of

    statistics = [
        share(CAPITALS, size), share(DIGITS, size), math.sqrt(share(SYMBOLS, n)), math.sqrt(share(STOPS, n)), share(b".,;:", n),
        len(set(words)) / n, len(set(lines)) / max(1, len(lines)), math.log1p(len(words)), min(20.0, size / n), math.log1p(n / max(1, len(lines))),
    ]
    return counts / max(1.0, float(np.linalg.norm(counts))), statistics


def matrix(batch: pa.RecordBatch) -> np.ndarray:
    """A row of features per document, of its ``text`` and the metadata columns that start with ``meta``."""
    texts = batch.column("text").cast(pa.large_binary()).to_pylist()
    rows = np.zeros((len(texts), WORD_FEATURES + STATISTICS), np.float32)
    for row, text in zip(rows, texts, strict=True):
        row[:WORD_FEATURES], row[WORD_FEATURES:] = features(text)
    known = [np.nan_to_num(batch.column(name).to_numpy(zero_copy_only=False)) for name in batch.schema.names if name.startswith("meta")]
    return np.column_stack([rows, *(np.sign(k) * np.log1p(np.abs(k)) for k in known)]).astype(np.float32)


def _inputs(metadata: Sequence[str]) -> list[Column]:
    """The columns that :func:`matrix` reads. A null is a text without words, or the number 0."""
    return [F.col("text"), *(F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(f"meta{i}") for i, c in enumerate(metadata))]


@dataclass(frozen=True)
class Machine:
    """``mean`` and ``scale`` put the features on one scale; the rest are the weights."""

    mean: np.ndarray
    scale: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def odds(self, x: np.ndarray) -> np.ndarray:
        pairs = ((x @ self.factors) ** 2 - (x**2) @ (self.factors**2)).sum(axis=1) / 2
        return self.bias + x @ self.weights + pairs

    def score(self, rows: np.ndarray) -> np.ndarray:
        """The chance of label 1 for each row of features."""
        x = np.clip((rows - self.mean) / self.scale, -8, 8)
        return 1 / (1 + np.exp(-np.clip(self.odds(x), -30, 30)))


def fit(rows: np.ndarray, labels: np.ndarray) -> Machine:
    """Fit to labels 0 and 1 by Adam over all rows. Without both labels every score is their share, or a half without any."""
    width, share = rows.shape[1], (labels.sum() + 0.5) / (len(labels) + 1)
    mean, scale = np.zeros(width, np.float32), np.ones(width, np.float32)
    params = [np.array([math.log(share / (1 - share))], np.float32), np.zeros(width, np.float32), np.random.default_rng(0).normal(0, 0.01, (width, FACTORS)).astype(np.float32)]
    if len(set(labels.tolist())) < 2:
        return Machine(mean, scale, float(params[0][0]), params[1], np.zeros_like(params[2]))
    mean[WORD_FEATURES:], scale[WORD_FEATURES:] = rows[:, WORD_FEATURES:].mean(axis=0), rows[:, WORD_FEATURES:].std(axis=0) + 1e-3
    x = np.clip((rows - mean) / scale, -8, 8)
    squares, moments = x**2, [(np.zeros_like(p), np.zeros_like(p)) for p in params]
    for step in range(1, STEPS + 1):
        bias, weights, factors = params
        odds = Machine(mean, scale, float(bias[0]), weights, factors).odds(x)
        error = (1 / (1 + np.exp(-np.clip(odds, -30, 30))) - labels).astype(np.float32) / len(labels)
        slopes = [error.sum(keepdims=True), x.T @ error + DECAY * weights, x.T @ (error[:, None] * (x @ factors)) - factors * (squares.T @ error)[:, None] + DECAY * factors]
        for k, (slope, (first, second)) in enumerate(zip(slopes, moments, strict=True)):
            first += 0.1 * (slope - first)
            second += 0.01 * (slope**2 - second)
            params[k] = params[k] - RATE * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return Machine(mean, scale, float(params[0][0]), params[1], params[2])


def fitted(docs: DataFrame, labels: DataFrame, size: int = FITTED_DOCS, metadata: Sequence[str] = ()) -> Machine:
    """Fit to a sample of about ``size`` labelled documents that are not held out.

    ``metadata`` names columns of numbers in ``docs`` that count as features too.
    """
    usable = labels.where(~held_out() & F.col("quality").isin(0, 1)).select("doc_id", "quality")
    chosen = sample(usable, "doc_id", size, usable.count())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                some = batch.slice(at, 500)
                rows = matrix(some)
                packed = [zlib.compress(row.tobytes(), 1) for row in rows]
                yield pa.RecordBatch.from_arrays([some.column(0), some.column(1), pa.array(packed, pa.binary())], ["doc_id", "quality", "features"])

    inputs = docs.select("doc_id", *_inputs(metadata))
    joined = inputs.join(chosen, "doc_id").select(F.col("doc_id").cast("long"), F.col("quality").cast("int"), *inputs.columns[1:])
    found = sorted(joined.mapInArrow(run, "doc_id bigint, quality int, features binary").collect(), key=lambda r: (r.doc_id, bytes(r.features)))
    rows = np.frombuffer(b"".join(zlib.decompress(r.features) for r in found), np.float32).reshape(-1, WORD_FEATURES + STATISTICS + len(metadata))
    return fit(rows, np.array([r.quality for r in found], np.float32))


def scored(docs: DataFrame, machine: Machine, threshold: float = THRESHOLD, metadata: Sequence[str] = ()) -> DataFrame:
    """``doc_id``, ``score`` and ``predicted`` of every document, from its whole text and the ``metadata`` that the machine was fitted to.

    Null and empty texts are scored alike, as texts without words. Other columns
    are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                some = batch.slice(at, 500)
                score = machine.score(matrix(some)).astype(np.float64)
                yield pa.RecordBatch.from_arrays([some.column(0), pa.array(score), pa.array((score >= threshold).astype(np.int32))], ["doc_id", "score", "predicted"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), *_inputs(metadata)).mapInArrow(run, "doc_id bigint, score double, predicted int")
