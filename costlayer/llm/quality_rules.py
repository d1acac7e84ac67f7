"""Keep or reject documents by rules that vote, weighed by weak supervision.

No rule decides alone. Each votes for or against a document or abstains, and
expectation-maximisation over all documents estimates how often each rule is
right about good and about poor ones. A document is kept if the probability
that it is good, given all votes, is at least a half.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\f\r"
#: Texts with fewer words, or with more than this percentage of their words in repeated windows, are rejected outright.
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
ROUNDS = 50
#: What the estimates start from: most documents are good, a rule seldom votes against a good one, and it
#: catches some kinds of poor ones only. The start keeps the weight of this share of all documents.
START_GOOD, START_RIGHT, START_WEIGHT = 0.8, (0.98, 0.3), 0.01

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class Rule:
    """``share`` up to ``good`` is a vote for a document, from ``poor`` on one against it, and between them an abstention."""

    name: str
    share: str
    good: float
    poor: float

    def vote(self) -> Column:
        """1 for, 0 against, null if the rule abstains or has nothing to divide by."""
        share = F.expr(self.share)
        return F.when(share <= self.good, 1).when(share >= self.poor, 0)


RULES = (
    Rule("symbols", "n_symbols / nullif(n_words, 0)", 0.02, 0.2),
    Rule("non_letters", "1 - n_letters / nullif(word_chars, 0)", 0.1, 0.2),
    Rule("bare_marks", "n_bare_marks / nullif(n_words, 0)", 0.05, 0.2),
    Rule("capitals", "n_capitals / nullif(n_letters, 0)", 0.1, 0.3),
    Rule("shouting", "n_shouts / nullif(n_words, 0)", 0.02, 0.1),
    Rule("repeated_words", "n_repeat_words / nullif(n_words, 0)", 0.1, 0.3),
    Rule("repeated_lines", "n_dup_lines / nullif(n_lines, 0)", 0.1, 0.3),
    Rule("word_length", "abs(word_chars / nullif(n_words, 0) - 6)", 3, 5),
)


def with_counts(docs: DataFrame) -> DataFrame:
    """``docs`` with what the rules look at, all counted over the whole ``text`` (null: no words).

    Words end at ASCII white space. ``n_repeat_words`` counts the words that lie
    in a window of three words found twice or more in the text. New columns
    replace those of the same name.
    """
    row = docs.select(F.struct("*").alias("row"), F.coalesce("text", F.lit("")).alias("t"))
    row = row.withColumn("bare", F.btrim("t", F.lit(SPACES)))
    row = row.withColumn("w", F.when(F.col("bare") == "", F.array().cast("array<string>")).otherwise(F.split("bare", r"[\x20\x09-\x0D]+")))
    row = row.withColumn("lines", F.filter(F.split("t", "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != ""))
    row = row.withColumn("joined", F.array_join("w", ""))
    window = F.transform("w", lambda x, i: F.xxhash64(x, F.get("w", i + 1), F.get("w", i + 2)))
    row = row.withColumn("h", F.slice(window, F.lit(1), F.greatest(F.size("w") - 2, F.lit(0))))
    placed = F.array_sort(F.transform("h", lambda x, i: F.struct(x.alias("x"), i.alias("i"))))
    row = row.withColumn("s", F.when(F.size(F.array_distinct("h")) < F.size("h"), placed))
    twice = F.filter("s", lambda e, i: (e["x"] == F.get("s", i - 1)["x"]) | (e["x"] == F.get("s", i + 1)["x"]))
    row = row.withColumn("p", F.sort_array(F.transform(twice, lambda e: e["i"])))
    covered = F.transform("p", lambda at, i: F.least(F.lit(3), F.coalesce(F.get("p", i + 1), at + 3) - at))
    counts = {
        "n_words": F.size("w"),
        "word_chars": F.length("joined"),
        "n_symbols": F.regexp_count("joined", F.lit(r"[#*$%&|<>]")),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": F.coalesce(F.aggregate(covered, F.lit(0), lambda a, b: a + b), F.lit(0)),
        "n_lines": F.size("lines"),
        "n_letters": F.length(F.regexp_replace("joined", r"[^\p{L}\p{M}]+", "")),
        "n_capitals": F.regexp_count("joined", F.lit(r"\p{Lu}")),
        "n_bare_marks": F.regexp_count("bare", F.lit(r"(?<!\S)[^\p{L}\p{N}\s]++(?!\S)")),
        "n_shouts": F.regexp_count("joined", F.lit(r"[!?]{2,}")),
    }
    own = [F.col("row").getField(c).alias(c) for c in docs.columns if c.lower() not in counts]
    return row.select(*own, *(c.cast("long").alias(name) for name, c in counts.items()))


@dataclass(frozen=True)
class Model:
    """The share of good documents and, per rule, how often its votes are right about good and about poor ones."""

    good: float
    right: tuple[tuple[float, float], ...]

    def chance(self, votes: list[int | None]) -> float:
        """The probability that a document with these votes is good."""
        odds = math.log(self.good / (1 - self.good))
        for vote, (for_good, for_poor) in zip(votes, self.right, strict=True):
            if vote is not None:
                odds += math.log(for_good / (1 - for_poor)) if vote else math.log((1 - for_good) / for_poor)
        return 1 / (1 + math.exp(-max(-500.0, min(500.0, odds))))

    def column(self) -> Column:
        """The same as a column over the counts."""
        odds = F.lit(math.log(self.good / (1 - self.good)))
        for rule, (for_good, for_poor) in zip(RULES, self.right, strict=True):
            weight = F.when(rule.vote() == 1, math.log(for_good / (1 - for_poor))).when(rule.vote() == 0, math.log((1 - for_good) / for_poor))
            odds = odds + F.coalesce(weight, F.lit(0.0))
        return 1 / (1 + F.exp(-odds))


def fit(counted: DataFrame) -> Model:
    """Estimate the model from the votes on all documents, without labels.

    Spark counts how many documents got each combination of votes. There are at
    most 3 to the power of the number of rules, whatever the size of the corpus,
    and the estimates are worked out from those counts.
    """
    names = [rule.name for rule in RULES]
    seen = counted.where(f"n_words >= {MIN_WORDS}").select(*(rule.vote().alias(rule.name) for rule in RULES)).groupBy(*names).count().collect()
    votes = sorted((([row[n] for n in names], row["count"]) for row in seen), key=str)
    total = sum(n for _, n in votes)
    weight = START_WEIGHT * total + 1
    model = Model(START_GOOD, (START_RIGHT,) * len(RULES))
    for _ in range(ROUNDS):
        chances = [(vote, n, model.chance(vote)) for vote, n in votes]
        right = []
        for k in range(len(RULES)):
            cast = [(vote[k], n * p, n * (1 - p)) for vote, n, p in chances if vote[k] is not None]
            good, poor = sum(g for _, g, _ in cast), sum(b for _, _, b in cast)
            right.append((
                (sum(g for v, g, _ in cast if v) + weight * START_RIGHT[0]) / (good + weight),
                (sum(b for v, _, b in cast if not v) + weight * START_RIGHT[1]) / (poor + weight),
            ))
        model = Model((sum(n * p for _, n, p in chances) + weight * START_GOOD) / (total + weight), tuple(right))
    return model


def judged(counted: DataFrame) -> DataFrame:
    """Add ``base_failed``, ``p_good`` and ``kept`` to documents with their counts.

    ``counted`` is read twice, so it is best a stored table. An empty table gives
    an empty result. Equal texts always get equal verdicts.
    """
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    added = {"base_failed": failed, "p_good": fit(counted).column()}
    out = counted.drop(*added, "kept").withColumns(added)
    return out.withColumn("kept", ~F.col("base_failed") & (F.col("p_good") >= 0.5))
