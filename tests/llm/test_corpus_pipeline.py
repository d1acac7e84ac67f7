"""All stages over small made-up documents, one stage at a time and together."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

import corpus_pipeline

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, copy int, hash string"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = random.Random(6)

    def prose(n):
        return " ".join("".join(rng.choices("aeioulnrst", k=rng.randint(3, 9))) for _ in range(n)) + "."

    item = "The old lighthouse keeper climbs every evening the narrow stairs to light the lamp for the ships at sea"
    texts = [prose(90) for _ in range(300)]
    texts += [texts[0]] * 5 + [f"{texts[1]} {item} {texts[2]}", None, "", "short", "same words here " * 60]
    rows = [(i, t, "en", "small" if i % 30 == 0 else "big", 5, 1, "x") for i, t in enumerate(texts)] + [(None, prose(90), None, None, None, None, None)]
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_each_stage_decides_and_keeps_the_columns(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    ids = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.saved(stage(spark, docs, folder), "pipeline-test")
        assert docs.columns == [c.split()[0] for c in SCHEMA.split(", ")]
        ids[name] = {r.doc_id for r in docs.collect()}
    good = set(range(306)) | {None}
    assert ids["quality rules"] == good
    assert ids["near-duplicates"] == good - set(range(300, 305))
    assert ids["benchmark decontamination"] == good - set(range(300, 306))
    assert ids["source mix"] < ids["benchmark decontamination"]


def test_copies_of_a_document_lie_apart(spark, folder):
    rows = sorted(corpus_pipeline.run(spark, folder).collect(), key=lambda r: r.start)
    assert [r.start for r in rows[1:]] == [r.start + r.n_tokens for r in rows[:-1]]
    assert max(Counter(r.doc_id for r in rows).values()) > 1
    places = defaultdict(list)
    for place, r in enumerate(rows):
        places[r.doc_id].append(place)
    apart = [b - a for found in places.values() for a, b in zip(found, found[1:])]
    assert sum(gap == 1 for gap in apart) < 0.2 * len(apart)


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES])
def test_stages_take_an_empty_table(spark, folder, name):
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    assert dict(corpus_pipeline.STAGES)[name](spark, docs, folder).count() == 0
