"""Quality rules, source mixing and sharding against plain versions over small made-up rows."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from costlayer.llm import mixing, quality_rules, sharding

SCHEMA = "doc_id bigint, text string, source string, n_words string, copy int, shard int"
WORDS = "river stone paper window garden letter music travel forest market simple yellow".split()


def plain_counts(text: str | None) -> tuple[int, ...]:
    word = re.compile(r"[^\x20\x09-\x0D]+")
    words = word.findall(text or "")
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    twice = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if word.search(line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(twice)


def frame(spark, texts, source="a"):
    return spark.createDataFrame([(i, t, source, "x", 7, 7) for i, t in enumerate(texts)], SCHEMA)


def test_counts_match_a_plain_reading(spark):
    rng = random.Random(3)
    texts = [None, "", " \n ", "one", "a b", "a b c a b c", "x " * 40, "é|é\n\né|é\n é|é", "\x1fa\xa0b c", *(" ".join(rng.choices("ab\n", k=30)) for _ in range(30))]
    rows = quality_rules.with_counts(frame(spark, texts)).orderBy("doc_id").collect()
    assert [tuple(r[c] for c in quality_rules.COUNTS) for r in rows] == [plain_counts(t) for t in texts]


def test_poor_texts_go_and_good_ones_stay(spark):
    rng = random.Random(5)
    good = [" ".join(rng.choices(WORDS, k=80)) + "." for _ in range(300)]
    marked = [re.sub(r"(\w)\b", r"\1$$", t) for t in good[:20]]
    tables = [t.replace(" ", " | ") for t in good[20:40]]
    docs = quality_rules.with_counts(frame(spark, [*good, *marked, *tables, None, "short", "same words here " * 60]))
    kept = [r.kept for r in quality_rules.judged(docs).orderBy("doc_id").collect()]
    assert kept == [True] * 300 + [False] * 43
    assert quality_rules.judged(docs.limit(0)).count() == 0


def test_mixing_meets_the_target_shares(spark):
    sources = ["big"] * 6000 + ["small"] * 1500 + [None] * 500
    docs = spark.createDataFrame([(i, f"text {i}", s, "x", 7, 7) for i, s in enumerate(sources)], SCHEMA)
    mixed = mixing.mixed(docs, {"big": 1, "small": 2, None: 1}).select("doc_id", "source", "copy").collect()
    shares = Counter(r.source for r in mixed)
    assert shares["small"] == pytest.approx(4000, rel=0.08)
    assert shares["big"] == pytest.approx(2000, rel=0.08)
    assert shares[None] == pytest.approx(2000, rel=0.1)
    copies = Counter(r.doc_id for r in mixed if r.source is None)
    assert sum(n * n for n in copies.values()) / 500 == pytest.approx(4 + 4 * 4, rel=0.15)  # a Poisson count's second moment
    assert all({r.copy for r in mixed if r.doc_id == d} == set(range(1, n + 1)) for d, n in list(copies.items())[:5])
    assert [r.doc_id for r in mixed] != sorted(r.doc_id for r in mixed)
    again = mixing.mixed(docs.repartition(7), {"big": 1, "small": 2, None: 1}).select("doc_id", "source", "copy").collect()
    assert Counter(again) == Counter(mixed)


def test_mixing_without_weights_text_or_rows(spark):
    docs = frame(spark, [None, "", "a", "a"], None)
    assert mixing.mixed(docs).columns == ["doc_id", "text", "source", "n_words", "shard", "copy"]
    assert mixing.mixed(docs, {"other": 1}).count() == 0
    assert mixing.mixed(docs.limit(0)).count() == 0


def plain_shards(hashes: list[tuple[int, int]], limit: int, depth: int = 0) -> int:
    if sum(b for _, b in hashes) <= limit or len({h for h, _ in hashes}) == 1:
        return 1
    bit = sharding.HASH_BITS - depth - 1
    return sum(plain_shards([x for x in hashes if x[0] >> bit & 1 == side], limit, depth + 1) for side in (0, 1))


@pytest.mark.parametrize("bits", [2, 12])
def test_only_oversized_shards_split(spark, tmp_path, monkeypatch, bits):
    monkeypatch.setattr(sharding, "BITS_AT_ONCE", bits)
    rng = random.Random(7)
    texts = ["w" * rng.randint(0, 300) for _ in range(400)] + ["é" * 3000, None]
    docs = frame(spark, texts).union(frame(spark, ["same"]).crossJoin(spark.range(900)).drop("id"))
    written = sharding.write_shards(docs, f"{tmp_path}/shards", 2000)
    assert sorted(map(str, written.drop("shard").collect())) == sorted(map(str, docs.drop("shard").collect()))
    hashes = [(r.hash, r.bytes) for r in sharding._placed(docs).collect()]
    shards = sharding.shards_of(docs, 2000).collect()
    assert len(shards) == plain_shards(hashes, 2000)
    assert sum(2 ** -r.depth for r in shards) == 1
    sizes, members = Counter(), {}
    for r in written.collect():
        sizes[r.shard] += len((r.text or "").encode())
        members.setdefault(r.shard, set()).add((r.doc_id, r.text))
    assert all(size <= 2000 or len(members[s]) == 1 for s, size in sizes.items())


def test_one_large_document_adds_few_entries(spark):
    docs = spark.range(100_000).selectExpr("id doc_id", "if(id = 5, repeat('x', 3000000), repeat('y', 20)) text", "'a' source")
    shards = sharding.shards_of(docs, 200_000)
    assert shards.count() < 60
    placed = sharding.sharded(docs, 200_000)
    assert placed.count() == 100_000
    assert placed.where("doc_id = 5").join(placed.where("doc_id <> 5").select("shard").distinct(), "shard").count() == 0


def test_small_and_empty_tables_are_one_shard(spark, tmp_path):
    assert {r.shard for r in sharding.sharded(frame(spark, ["a", None])).collect()} == {"b"}
    assert sharding.write_shards(frame(spark, ["a"]).limit(0), f"{tmp_path}/none").count() == 0
