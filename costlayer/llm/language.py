"""Language identification by cross-parsing.

For each language a suffix automaton holds every substring of some labelled text.
A new text is cut from left to right into the longest phrases that occur there.
Text in the same language needs fewer and longer phrases, so the language with
the fewest phrases, each weighed by what it costs to point into its text, wins.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from costlayer.llm.splits import held_out

#: Labelled text per language: whole documents, taken in the order of a hash, up to this many characters.
LEARNED_CHARS = 25_000
#: Documents of a language that the text is chosen from.
LEARNED_DOCS = 60
#: Texts are parsed side by side in pieces of this many bytes. A phrase ends at the end of a piece.
PIECE, PIECES_AT_ONCE = 512, 8192
#: A gap between words. Letters are read as their UTF-8 bytes, so no script has letters too rare to tell apart.
GAP = 32
UNDETERMINED = "und"
#: What isn't a letter, in runs.
BETWEEN = re.compile(r"[\W\d_]+")


def suffix_automaton(symbols: list[int]) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that reads exactly the substrings of ``symbols`` from state 0."""
    steps, link, length, last = [{}], [-1], [0], 0
    for c in symbols:
        new, at = len(steps), last
        steps.append({})
        length.append(length[last] + 1)
        link.append(0)
        while at >= 0 and c not in steps[at]:
            steps[at][c] = new
            at = link[at]
        if at >= 0:
            to = steps[at][c]
            if length[to] != length[at] + 1:
                copy = len(steps)
                steps.append(dict(steps[to]))
                length.append(length[at] + 1)
                link.append(link[to])
                link[to] = copy
                while at >= 0 and steps[at].get(c) == to:
                    steps[at][c] = copy
                    at = link[at]
                to = copy
            link[new] = to
        last = new
    return steps


def packed(steps: list[dict[int, int]]) -> tuple[np.ndarray, np.ndarray, int]:
    """The transitions in one sparse table: byte ``c`` leads on from the place ``at`` if ``owner[at + c] == at``, to ``to[at + c]``.

    Also returns the place of state 0. The transitions of all states interleave, so
    the table grows with their number, not with states times letters.
    """
    places, taken, place = [0] * len(steps), set(), 0
    for state in sorted(range(len(steps)), key=lambda s: (-len(steps[s]), s)):
        while any(place + c in taken for c in steps[state]):
            place += 1
        taken.update(place + c for c in steps[state])
        places[state], place = place, place + 1
    owner, to = np.full(place + 256, -1, np.int32), np.zeros(place + 256, np.int32)
    for state, out in enumerate(steps):
        for c, after in out.items():
            owner[places[state] + c], to[places[state] + c] = places[state], places[after]
    return owner, to, places[0]


def letters_of(text: str) -> np.ndarray:
    """The UTF-8 bytes of a text's letters in lower case, with one ``GAP`` for whatever stands between words."""
    return np.frombuffer(BETWEEN.sub(" ", text.lower()).encode("utf-8", "replace"), np.uint8)


class Parser:
    """Counts the phrases of texts in every learned language."""

    def __init__(self, learned: tuple[tuple[str, str], ...]):
        self.languages = [language for language, _ in learned]
        self.tables = [packed(suffix_automaton(letters_of(text).tolist())) for _, text in learned]
        self.weights = np.array([math.log2(len(text) + 2) for _, text in learned])

    def phrases(self, texts: list[np.ndarray]) -> np.ndarray:
        """Phrases of every text (rows) in every language (columns)."""
        counts = np.zeros((len(texts), len(self.languages)), np.int64)
        pieces = [(i, text[at : at + PIECE]) for i, text in enumerate(texts) for at in range(0, len(text), PIECE)]
        pieces.sort(key=lambda piece: -len(piece[1]))  # so that those still to be read come first
        for start in range(0, len(pieces), PIECES_AT_ONCE):
            some = pieces[start : start + PIECES_AT_ONCE]
            lengths = np.array([len(piece) for _, piece in some])
            block = np.zeros((len(some), lengths[0]), np.uint8)
            for row, (_, piece) in zip(block, some, strict=True):
                row[: len(piece)] = piece
            columns, left = np.ascontiguousarray(block.T, np.int32), len(some) - np.searchsorted(lengths[::-1], np.arange(lengths[0]), "right")
            for language, (owner, to, root) in enumerate(self.tables):
                state, found = np.full(len(some), root, np.int32), np.zeros(len(some), np.int64)
                for column, n in zip(columns, left, strict=True):
                    now = state[:n]
                    at = now + column[:n]
                    stuck = owner.take(at) != now
                    found[:n] += stuck | (now == root)
                    now[:] = to.take(at)
                    # where a phrase can't go on, the next one starts with this letter; one that was never learned is a phrase
                    again = np.flatnonzero(stuck)
                    at = root + column[again]
                    now[again] = np.where(owner[at] == root, to[at], root)
                np.add.at(counts[:, language], [i for i, _ in some], found)
        return counts

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """The language of each text and how clearly it won, from a half (a tie) to 1."""
        read = [letters_of(t or "") for t in texts]
        costs = self.phrases(read) * self.weights
        languages, scores = [], []
        for text, cost in zip(texts, costs, strict=True):
            if not len(cost) or not any(map(str.isalpha, text or "")):
                languages.append(UNDETERMINED)
                scores.append(0.0)
                continue
            order = np.argsort(cost, kind="stable")
            languages.append(self.languages[order[0]])
            scores.append(float(cost[order[1]] / (cost[order[0]] + cost[order[1]])) if len(cost) > 1 else 1.0)
        return languages, scores


@lru_cache(maxsize=2)
def parser(learned: tuple[tuple[str, str], ...]) -> Parser:
    """The parser of these texts, built once per Python process."""
    return Parser(learned)


def learned_texts(docs: DataFrame) -> tuple[tuple[str, str], ...]:
    """Labelled text per language in alphabetical order, from documents that are not held out.

    Bounded by ``LEARNED_CHARS`` per language. A language whose every sampled
    document is longer than that gives the start of one.
    """
    rows = docs.where(~held_out() & F.col("lang").isNotNull() & (F.length("text") > 0))
    # copies are drawn together, so they count once; hashes are enough to draw by
    hashed, drawn = rows.withColumn("h", F.xxhash64("text")), Window.partitionBy("lang").orderBy("h")
    chosen = hashed.select("lang", "h").distinct().withColumn("rank", F.row_number().over(drawn)).where(F.col("rank") <= LEARNED_DOCS)
    texts = hashed.join(F.broadcast(chosen), ["lang", "h"]).groupBy("lang", "h").agg(F.min(F.substring("text", 1, LEARNED_CHARS)).alias("text"))
    # the shortest first, as many as fit
    place = Window.partitionBy("lang").orderBy(F.length("text"), "text")
    texts = texts.withColumn("total", F.sum(F.length("text")).over(place)).withColumn("place", F.row_number().over(place))
    learned: dict[str, list[str]] = {}
    for r in texts.where((F.col("total") <= LEARNED_CHARS) | (F.col("place") == 1)).orderBy("lang", "place").collect():
        learned.setdefault(r.lang, []).append(r.text)
    return tuple((lang, "\n".join(taken)) for lang, taken in learned.items())


def identified(docs: DataFrame, learned: tuple[tuple[str, str], ...]) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` of every document, from its whole text alone.

    A text that is null or has no letter is ``und`` with score 0, and so is
    every text if no language was learned. Equal texts get equal answers; of
    languages that tie, the alphabetically first wins. Other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 2000):
                some = batch.slice(at, 2000)
                languages, scores = parser(learned).predict(some.column(1).to_pylist())
                yield pa.RecordBatch.from_arrays([some.column(0), pa.array(languages, pa.string()), pa.array(scores, pa.float64())], ["doc_id", "lang_pred", "score"])

    return docs.selectExpr("cast(doc_id as bigint) doc_id", "text").mapInArrow(run, "doc_id bigint, lang_pred string, score double")
