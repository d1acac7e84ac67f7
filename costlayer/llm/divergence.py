"""How the word use of each source differs from that of the other sources in its language.

Terms are counted in numpy. A term of up to 16 bytes is packed into one or two
unsigned 64-bit words, which are radix-sorted so that equal terms lie together and
are counted as runs. Longer terms are rare; they are sorted as bytes, apart from
the others. Spark adds up the counts of all tasks. Frequencies are compared as
whole billionths, so results don't depend on the order of the sums.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from costlayer.llm.tables import saved

#: Documents of a language that must hold a term for it to count.
LEAST_DOCS = 3
#: Terms listed per source, and what a frequency of 1 is in the whole numbers compared.
TOP_TERMS, UNIT = 200, 1_000_000_000
#: Text that is cut into terms at once, which bounds the memory of a task; one longer document is taken whole.
BYTES_AT_ONCE = 4 << 20
COUNTS = "lang string, source string, term string, n bigint, docs bigint"

#: Per byte what it is in a term: A-Z as a-z, a-z and all bytes of non-ASCII characters as they are, others 0.
IN_TERM = np.zeros(256, np.uint8)
IN_TERM[128:] = np.arange(128, 256)
IN_TERM[ord("a") : ord("z") + 1] = IN_TERM[ord("A") : ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)
#: The first 0 to 8 bytes of a big-endian word.
FIRST_BYTES = np.array([0] + [(1 << 64) - (1 << (64 - 8 * k)) for k in range(1, 9)], np.uint64)


def radix_order(columns: list[np.ndarray]) -> np.ndarray:
    """The stable order of rows by unsigned ``columns``, the first one counting most; sorted by 16 bits at a time."""
    order = np.arange(len(columns[0]))
    for column in reversed(columns):
        digits = np.ascontiguousarray(column).view("<u2").reshape(len(column), -1)
        for digit in digits.T:
            if len(digit) and (digit != digit[0]).any():
                order = order[np.argsort(digit[order], kind="stable")]
    return order


def terms_of(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The folded bytes of texts laid end to end, and the start, length and text of every term in them."""
    folded = np.concatenate([IN_TERM[data], np.zeros(16, np.uint8)])
    inside = folded[: len(data) + 1] != 0
    first = np.zeros(len(data) + 1, bool)
    first[np.concatenate([[0], ends])] = True  # no term goes on into the next text
    before = np.concatenate([[False], inside[:-1]])
    starts = np.flatnonzero(inside & (first | ~before))
    stops = np.flatnonzero(before & (first | ~inside))
    return folded, starts, stops - starts, np.searchsorted(ends, starts, "right")


def runs(folded: np.ndarray, starts: np.ndarray, lengths: np.ndarray, docs: np.ndarray, groups: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Where each different term of each group first stands, its group, occurrences and documents. ``docs`` ascend."""
    at = np.ndarray(len(folded) - 7, ">u8", folded, strides=(1,))  # the eight bytes from each position on
    group = groups[docs].astype("<u4")
    for low, high in ((1, 8), (9, 16), (17, None)):
        chosen = np.flatnonzero((lengths >= low) & (lengths <= (high or lengths)))
        if not len(chosen):
            continue
        begin, size = starts[chosen], lengths[chosen]
        if high:
            keys = [at[begin + skip].astype("<u8") & FIRST_BYTES[np.clip(size - skip, 0, 8)] for skip in range(0, high, 8)]
        else:
            texts = [folded[b : b + n].tobytes() for b, n in zip(begin, size, strict=True)]
            numbers = {text: i for i, text in enumerate(sorted(set(texts)))}
            keys = [np.array([numbers[text] for text in texts], "<u8")]
        order = radix_order([group[chosen], *keys])
        changes = np.zeros(len(order), bool)
        changes[0] = True
        for key in (group[chosen], *keys):
            changes[1:] |= key[order[1:]] != key[order[:-1]]
        doc = docs[chosen][order]
        new_doc = changes.copy()
        new_doc[1:] |= doc[1:] != doc[:-1]
        edges = np.flatnonzero(changes)
        yield chosen[order[edges]], group[chosen][order[edges]], np.diff(np.r_[edges, len(order)]), np.add.reduceat(new_doc.astype(np.int64), edges)


def counted(docs: DataFrame, bytes_at_once: int = BYTES_AT_ONCE) -> DataFrame:
    """Occurrences ``n`` and documents ``docs`` per ``lang``, ``source`` and ``term``, and an empty term per group.

    Counts are partial: a term may have several rows.
    """

    def table(names: list[tuple[str, str]], group: np.ndarray, terms: pa.Array, n: np.ndarray, found: np.ndarray) -> pa.RecordBatch:
        langs, sources = (pa.array(part, pa.string()).take(pa.array(group.astype(np.int64))) for part in zip(*names, strict=True))
        return pa.RecordBatch.from_arrays([langs, sources, terms, pa.array(n.astype(np.int64)), pa.array(found)], ["lang", "source", "term", "n", "docs"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = list(zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True))
            numbers = {key: i for i, key in enumerate(dict.fromkeys(keys))}
            names, groups = list(numbers), np.array([numbers[key] for key in keys], np.int64)
            if names:
                yield table(names, np.arange(len(names)), pa.array([""] * len(names)), np.zeros(len(names)), np.zeros(len(names), np.int64))
            texts = batch.column(0).cast(pa.large_binary())
            offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
            data, at = np.frombuffer(texts.buffers()[2] or b"", np.uint8), 0
            while at < len(texts):
                end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + bytes_at_once, "right")) - 1)
                folded, starts, lengths, rows = terms_of(data[offsets[at] : offsets[end]], offsets[at + 1 : end + 1] - offsets[at])
                for first, group, n, found in runs(folded, starts, lengths, rows, groups[at:end]):
                    size = lengths[first]
                    ends = np.cumsum(size)
                    places = np.arange(ends[-1]) + np.repeat(starts[first] - ends + size, size)
                    values = pa.Array.from_buffers(pa.string(), len(first), [None, pa.py_buffer(np.r_[0, ends].astype(np.int32)), pa.py_buffer(folded[places])])
                    yield table(names, group, values, n, found)
                at = end

    empty = F.lit("")
    return docs.select(*(F.coalesce(c, empty).alias(c) for c in ("text", "lang", "source"))).mapInArrow(run, COUNTS)


def billionths(count: np.ndarray, total: np.ndarray | int) -> np.ndarray:
    """1 + floor(UNIT * (count + 1) / total), by long division, since the product may not fit into 64 bits."""
    whole, rest = np.divmod(count + 1, total)
    for _ in range(3):
        digit, rest = np.divmod(rest * 1000, total)
        whole = whole * 1000 + digit
    return whole + 1


def gap(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) * (p - q) // q


def audited(docs: DataFrame, least_docs: int = LEAST_DOCS, top_terms: int = TOP_TERMS, bytes_at_once: int = BYTES_AT_ONCE) -> DataFrame:
    """Per ``lang`` and ``source`` its distance from each other source and the terms it overuses.

    Rows with ``part`` 'pair' name another source as ``item``; those with 'term' a
    term that is more frequent in the source than in the language, of which the
    ``top_terms`` first are kept. ``rank`` starts at 1 for the greatest ``value``;
    equal ones stand by name. Only terms in at least ``least_docs`` documents of the
    language count. A null text, lang or source is an empty one, repeated rows count
    each, and other columns are ignored. A language has a row for every two of its
    sources, and each task holds one number for each, so sources should be sites or
    collections, not single pages.
    """
    counts = saved(counted(docs, bytes_at_once).groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")), "divergence")
    groups = counts.where("term = ''").select("lang", "source")
    terms = counts.where("term <> ''").groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("of"))
    terms = saved(terms.where(F.col("docs") >= least_docs).select("lang", "term", "of"), "divergence")
    sizes = terms.select("lang", "term", F.explode("of").alias("o")).groupBy("lang", "o.source").agg(F.sum("o.n").alias("n"))
    kept = {r.lang: r["count"] for r in terms.groupBy("lang").count().collect()}
    totals: dict[str, dict[str, int]] = {}
    for r in groups.join(sizes, ["lang", "source"], "left").orderBy("lang", "source").collect():
        totals.setdefault(r.lang, {})[r.source] = r.n or 0

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            lists, langs = batch.column(2), np.array(batch.column(0).to_pylist(), object)
            row = np.repeat(np.arange(batch.num_rows), np.diff(lists.offsets.to_numpy()))
            entries = lists.flatten()
            named, number = np.array(entries.field("source").to_pylist(), object), entries.field("n").to_numpy()
            for lang in set(langs.tolist()):
                sources = list(totals[lang])
                column = {s: i for i, s in enumerate(sources)}
                mine = np.flatnonzero(langs == lang)
                total = np.array([totals[lang][s] for s in sources], np.int64) + kept[lang]
                for start in range(0, len(mine), 2000):
                    some = mine[start : start + 2000]
                    place = np.full(batch.num_rows, -1)
                    place[some] = np.arange(len(some))
                    used = np.flatnonzero(place[row] >= 0)
                    n = np.zeros((len(some), len(sources)), np.int64)
                    n[place[row[used]], [column[s] for s in named[used]]] = number[used]
                    p = billionths(n, total)
                    found = sums.setdefault(lang, np.zeros((len(sources), len(sources)), np.int64))
                    for a in range(len(sources)):
                        found[a] += gap(p[:, a, None], p).sum(axis=0)
                    q = billionths(n.sum(axis=1), int(total.sum()) - kept[lang] * (len(sources) - 1))[:, None]
                    term, source = np.nonzero((n > 0) & (p > q))
                    yield answer(lang, [sources[s] for s in source], "term", batch.column(1).take(pa.array(some[term])), gap(p, q)[term, source])
        for lang, found in sums.items():
            sources = list(totals[lang])
            for a, source in enumerate(sources):
                yield answer(lang, [source] * len(sources), "pair", pa.array(sources, pa.string()), found[a])

    def answer(lang: str, source: list[str], part: str, item: pa.Array, value: np.ndarray) -> pa.RecordBatch:
        n = len(source)
        return pa.RecordBatch.from_arrays([pa.array([lang] * n, pa.string()), pa.array(source, pa.string()), pa.array([part] * n, pa.string()), item, pa.array(value)], ["lang", "source", "part", "item", "value"])

    found = saved(terms.mapInArrow(run, "lang string, source string, part string, item string, value bigint"), "divergence")
    # also for sources without terms
    pairs = groups.join(groups.withColumnRenamed("source", "item"), "lang").where("source <> item").select("lang", "source", F.lit("pair").alias("part"), "item", F.lit(0).cast("long").alias("value"))
    pairs = pairs.union(found.where("part = 'pair' and source <> item")).groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    ranked = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")).alias("rank")
    of_terms = found.where("part = 'term'").select("*", ranked).where(F.col("rank") <= top_terms)
    return pairs.select("*", ranked).union(of_terms)
