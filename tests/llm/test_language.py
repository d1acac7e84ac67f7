"""Languages learned from small made-up texts."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from costlayer.llm import language


def test_a_language_of_mostly_copies_is_learned(spark):
    docs = spark.range(300_000).select(
        F.col("id").alias("doc_id"),
        F.when(F.col("id") < 40, F.concat(F.lit("the river and the hill "), "id")).otherwise("the same words again").alias("text"),
        F.lit("en").alias("lang"),
    )
    [(lang, text)] = language.learned_texts(docs)
    assert lang == "en"
    assert "the same words again" in text
    assert text.count("river") > 20


def plain_phrases(text: bytes, known: bytes) -> int:
    """Cut ``text`` into the longest phrases that occur in ``known``; a byte that doesn't occur is a phrase."""
    at = n = 0
    while at < len(text):
        end = at + 1
        while end < len(text) and text[at : end + 1] in known:
            end += 1
        at, n = end, n + 1
    return n


def test_phrases_match_a_plain_search():
    rng = random.Random(2)
    many = "".join(map(chr, range(0x4E00, 0x4E00 + 1500)))  # a script with 1500 letters
    known = ["the cat sat on the mat", "der Hund läuft über die Straße", "".join(rng.choices(many, k=4000)), "ж"]
    parser = language.Parser(tuple(zip("abcd", known)))
    texts = ["", "the the cat", "Straße 12 über den Hund!", known[2][50:200], "xyzж ж", *("".join(rng.choices("the catдü ", k=200)) for _ in range(20))]
    read = [language.letters_of(t) for t in texts]
    want = [[plain_phrases(bytes(r), bytes(language.letters_of(k))) for k in known] for r in read]
    assert parser.phrases(read).tolist() == want
    # long texts are cut into pieces
    assert parser.phrases([language.letters_of("the cat sat " * 1000)])[0, 0] == pytest.approx(1000, rel=0.1)
    assert parser.predict([known[2][1000:1100]])[0] == ["c"]


def test_nulls_ties_and_texts_without_letters(spark):
    rows = [(i, t, lang, "x") for i, (t, lang) in enumerate([("one two three", "b"), ("one two three", "a"), ("eins zwei drei", "de"), (None, "a"), ("", "zz"), ("12 ½", None)] * 4)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, score string")
    learned = language.learned_texts(docs)
    assert [lang for lang, _ in learned] == ["a", "b", "de"]
    found = {r.doc_id: (r.lang_pred, r.score) for r in language.identified(docs, learned).collect()}
    assert found[0] == found[1] == ("a", 0.5)
    assert found[2][0] == "de" and found[2][1] > 0.5
    assert found[3] == found[4] == found[5] == ("und", 0.0)
    assert language.learned_texts(docs.limit(0)) == ()
    assert {r.lang_pred for r in language.identified(docs, ()).collect()} == {"und"}
