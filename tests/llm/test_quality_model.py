"""The factorisation machine against a sum over all pairs, and what it learns from small made-up texts."""

from __future__ import annotations

import random

import numpy as np
import pytest

from costlayer.llm import quality_model

SCHEMA = "doc_id bigint, text string, score string, size double"


def test_pairs_are_summed_in_linear_time():
    rng = np.random.default_rng(4)
    x, weights, factors = rng.normal(size=(5, 12)), rng.normal(size=12), rng.normal(size=(12, 3))
    machine = quality_model.Machine(np.zeros(12), np.ones(12), 0.3, weights, factors)
    want = [0.3 + sum(row * weights) + sum(factors[i] @ factors[j] * row[i] * row[j] for i in range(12) for j in range(i)) for row in x]
    assert machine.odds(x) == pytest.approx(want)


def test_learns_from_words_and_metadata(spark):
    rng = random.Random(1)

    def words(vocabulary):
        return " ".join(rng.choices(vocabulary.split(), k=30))

    # made-up texts: good ones have other words; of the second half only the size tells them apart
    texts = [(i, words("river stone garden" if i % 2 else "click buy now") if i < 400 else words("one two"), "x", float(1000 if i % 2 else 10)) for i in range(800)]
    docs = spark.createDataFrame(texts, SCHEMA)
    labels = spark.createDataFrame([(i, i % 2) for i in range(0, 800, 1)], "doc_id bigint, quality int")
    plain = {r.doc_id: r.predicted for r in quality_model.scored(docs, quality_model.fitted(docs, labels)).collect()}
    assert np.mean([plain[i] == i % 2 for i in range(400)]) > 0.98
    known = {r.doc_id: r.predicted for r in quality_model.scored(docs, quality_model.fitted(docs, labels, metadata=["size"]), metadata=["size"]).collect()}
    assert np.mean([known[i] == i % 2 for i in range(800)]) > 0.98


def test_odd_rows_and_missing_labels(spark):
    docs = spark.createDataFrame([(1, None, "x", None), (2, "", "x", 0.0), (3, "word " * 50_000, "x", -5.0), (None, "a", "x", float("nan")), (3, "a", "x", 1.0)], SCHEMA)
    labels = spark.createDataFrame([(1, 1), (2, 1), (3, 1), (9, 0), (3, None)], "doc_id bigint, quality int")
    for some in (labels, labels.limit(0)):
        found = quality_model.scored(docs, quality_model.fitted(docs, some, metadata=["size"]), metadata=["size"]).collect()
        assert len(found) == 5 and len({r.score for r in found}) == 1 and 0 < found[0].score < 1
    assert quality_model.scored(docs.limit(0), quality_model.fitted(docs, labels)).count() == 0
