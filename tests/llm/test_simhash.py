"""Fingerprints and near-duplicate groups against plain versions over small rows."""

from __future__ import annotations

import random

import pytest
import xxhash

from costlayer.llm import simhash

SCHEMA = "doc_id bigint, text string, fingerprint string, u string"


def plain_fingerprint(text: str | None) -> int:
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in "".join(" " if c in "\t\n\v\f\r " else c for c in lowered).split(" ") if w]
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints: list[int], bits: int) -> list[int]:
    """The index of the first member of each one's group."""
    group = list(range(len(prints)))
    for i, a in enumerate(prints):
        for j in range(i):
            if (a ^ prints[j]).bit_count() <= bits and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return group


def test_fingerprints_of_odd_texts():
    texts = [None, "", " \n\t", "One", "one two", "a b c", "A  B c\nd É é", "x " * 500, "ß" * 5000, "a b c d e f g " * 3]
    for text in texts:
        assert simhash.fingerprint(text and text.encode()) == plain_fingerprint(text)


def test_long_texts_are_counted_in_pieces(monkeypatch):
    text = " ".join(random.Random(1).choices("abcdefgh", k=1000))
    monkeypatch.setattr(simhash, "SHINGLES_AT_ONCE", 7)
    assert simhash.fingerprint(text.encode()) == plain_fingerprint(text)


@pytest.mark.parametrize(("bits", "limit"), [(3, 1 << 14), (3, 4), (0, 100), (5, 100)])
def test_groups_match_all_pairs(spark, bits, limit):
    rng = random.Random(bits)
    seeds = [rng.getrandbits(64) for _ in range(12)]
    prints = [s ^ sum(1 << b for b in {*rng.sample(range(64), rng.randint(0, 4))}) for s in seeds for _ in range(12)] + seeds[:3] + [0, 0, 1 << 63]
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    rows = spark.createDataFrame(list(enumerate(signed)), "doc_id bigint, fingerprint bigint").repartition(5)
    found = {r.doc_id: r.component_id for r in simhash.near_duplicates(rows, bits, limit).collect()}
    assert [found[i] for i in range(len(prints))] == plain_groups(prints, bits)


def test_nulls_repeated_rows_and_clashing_names(spark):
    text = "the same words in each of these rows"
    rows = [(3, text, "x", "y"), (3, text, "x", "y"), (None, text.upper(), None, None), (8, None, None, None), (9, " ", None, None), (None, "alone", None, None)]
    prints = simhash.with_fingerprints(spark.createDataFrame(rows, SCHEMA))
    found = sorted((r.doc_id or -1, r.component_id or -1) for r in simhash.near_duplicates(prints).collect())
    assert found == [(-1, -1), (-1, 3), (3, 3), (3, 3), (8, 8), (9, 8)]


def test_empty_table(spark):
    prints = simhash.with_fingerprints(spark.createDataFrame([], SCHEMA))
    assert simhash.near_duplicates(prints).count() == 0
