"""Word use of sources against a plain count with exact fractions."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np

from costlayer.llm import divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def plain(rows, least, top):
    langs, docs = defaultdict(lambda: defaultdict(Counter)), defaultdict(Counter)
    for text, lang, source in rows:
        terms = ["".join(c.lower() if "A" <= c <= "Z" else c for c in t) for t in TERM.findall(text or "")]
        langs[lang or ""][source or ""].update(terms)
        docs[lang or ""].update(set(terms))
    out = set()
    for lang, sources in langs.items():
        kept = sorted((t for t, n in docs[lang].items() if n >= least), key=str.encode)
        sources = {s: {t: c[t] for t in kept} for s, c in sources.items()}
        whole = {t: sum(c[t] for c in sources.values()) for t in kept}

        def share(counts, t):
            return 1 + 10**9 * (counts[t] + 1) // (sum(counts.values()) + len(kept))

        for source, counts in sources.items():
            pair = [(sum((share(counts, t) - share(other, t)) ** 2 // share(other, t) for t in kept), name) for name, other in sources.items() if name != source]
            over = [((share(counts, t) - share(whole, t)) ** 2 // share(whole, t), t) for t in kept if counts[t] and share(counts, t) > share(whole, t)]
            for part, found in (("pair", pair), ("term", over)):
                ranked = sorted(found, key=lambda x: (-x[0], x[1].encode()))
                out |= {(lang, source, part, item, value, i) for i, (value, item) in enumerate(ranked, 1) if part == "pair" or i <= top}
    return out


def test_matches_a_plain_count(spark):
    rng = random.Random(3)
    words = ["a", "The", "the", "exactly8", "eightbyt", "ninebytes", "sixteenbyteslong", "seventeenbyteslon", "seventeenbyteslom", "é" * 4, "é" * 8, "é" * 9, "naïve", "東京", "x" * 300, "[b]", "it's"]
    rows = [("".join(rng.choice(words) + rng.choice([" ", "\n", "1", "-", "@"]) for _ in range(rng.choice([0, 3, 30]))), rng.choice(["en", "de", None]), rng.choice(["s1", "s2", "S3", None])) for _ in range(150)]
    rows += [(None, "en", "silent"), ("end", "en", "s1"), ("to end", "en", "s1"), ("", "xx", "only"), ("one two", "yy", "a"), ("three", "yy", "b"), ("ab " * 3000, "en", "s2")]
    docs = spark.createDataFrame([(*r, "n", 1) for r in rows], "text string, lang string, source string, term string, n int").repartition(3)
    found = divergence.audited(docs, top_terms=5, bytes_at_once=500)
    assert {tuple(r) for r in found.select("lang", "source", "part", "item", "value", "rank").collect()} == plain(rows, 3, 5)
    assert divergence.audited(docs.limit(0)).count() == 0


def test_shares_of_large_counts_are_exact():
    counts, total = [0, 5, 10**12, 3 * 10**13], 4 * 10**13 + 7
    assert divergence.billionths(np.array(counts), total).tolist() == [1 + 10**9 * (c + 1) // total for c in counts]


def test_radix_order_is_stable():
    rng = np.random.default_rng(1)
    first, second = rng.integers(0, 3, 500).astype("<u4"), (rng.integers(0, 9, 500) << 60).astype("<u8")
    assert divergence.radix_order([first, second]).tolist() == np.lexsort([second, first]).tolist()
