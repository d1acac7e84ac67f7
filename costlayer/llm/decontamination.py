"""Find documents that contain benchmark passages, also with other numbers, names or units.

A text is read in three ways: as its plain words, and as two templates in which
numbers, units and names give way to typed placeholders. Any capitalised word
may be a name in one template, only those within a sentence in the other. Windows
of words are joined by hash, and a match counts only if its slots are filled
consistently: where a benchmark item has the same value twice, the document must
have one value there too.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costlayer.llm.tables import saved

WINDOW_WORDS = 8
#: Words in aligned matching windows that prove a copy; for a shorter item, all its words.
MATCH_WORDS = 13
#: Up to this many benchmark windows (some 40 bytes each) are sent to every executor; more are joined by a shuffle.
BROADCAST_WINDOWS = 1_000_000

SPACES = " \t\n\x0b\f\r"
#: Placeholders, from Unicode's private use area.
NUMBER, NAME, UNIT, START = "\ue000", "\ue001", "\ue002", "\ue003"
#: Units of measure, time and money that may follow a number.
UNITS = "mm|cm|m|km|inch|inches|ft|feet|yards?|miles?|mg|g|kg|oz|lbs?|pounds?|tons?|ml|l|litres?|liters?|seconds?|minutes?|hours?|days?|weeks?|months?|years?|mph|percent|dollars?|euros?|cents?"
#: In this order: a capitalised word after a lower-case one or a comma, a number with sign and separators, a unit after a number, any other capitalised word.
SLOTS = (
    (r"(?<=[\p{Ll},;]\s)\p{Lu}[\p{L}\p{M}'’-]*+", NAME),
    (r"(?<![\p{L}\p{N}])[-+$€£]?\p{N}++(?:[.,:/]\p{N}++)*+%?(?!\p{L})", NUMBER),
    (rf"(?<={NUMBER}\s)(?i:{UNITS})(?![\p{{L}}\p{{N}}])", UNIT),
    (r"(?=\p{Lu})(?<![\p{L}\p{M}\p{N}'’-])\p{Lu}[\p{L}\p{M}'’-]*+", START),
)
#: Marks before the first and after the last letter or digit of a word.
ENDS = r"(?=[^\p{L}\p{N}\s\ue000-\ue003])(?:(?<=[\p{L}\p{N}\ue000-\ue003])[^\p{L}\p{N}\s\ue000-\ue003]++(?!\S)|(?<!\S)[^\p{L}\p{N}\s\ue000-\ue003]++(?=[\p{L}\p{N}\ue000-\ue003]))"
#: The last bits of a template word's hash: set for a slot, and for one that only any capitalised word fills.
SLOT, LOOSE = 1, 2


def _words(text: Column) -> Column:
    return F.split(F.btrim(text, F.lit(SPACES)), r"[\x20\x09-\x0D]+")


def _plain(text: Column) -> Column:
    """The words in lower case, without the marks around them."""
    return _words(F.regexp_replace(F.lower(text), ENDS, ""))


def _templates(texts: DataFrame, keys: list[str]) -> DataFrame:
    """``keys``, the words ``raw`` as they stand, the hash of each in ``plain`` and of its template word in ``open``.

    Case and the marks around a word don't matter. The last two bits of a hash are
    clear, but for ``SLOT`` and ``LOOSE`` in ``open``.
    """
    template = F.col("text")
    for pattern, placeholder in SLOTS:
        template = F.regexp_replace(template, pattern, placeholder)
    rows = texts.select(*keys, _plain(F.col("text")).alias("raw"), _plain(template).alias("words"))
    rows = rows.select(*keys, "raw", "words", F.transform("raw", lambda w: _clear(F.xxhash64(w))).alias("plain"))

    def word(w: Column, i: Column) -> Column:
        loose = F.when(F.contains(w, F.lit(START)), SLOT | LOOSE).otherwise(SLOT)
        slot = _clear(F.xxhash64(F.translate(w, START, NAME))).bitwiseOR(loose.cast("long"))
        return F.when(w == F.get("raw", i), F.get("plain", i)).otherwise(slot)

    return rows.select(*keys, "raw", "plain", F.transform("words", word).alias("open"))


def _clear(h: Column) -> Column:
    return h.bitwiseAND(F.lit(~(SLOT | LOOSE)).cast("long"))


def _merged(items: DataFrame) -> DataFrame:
    """``items`` with ``of``, the smallest item_id among those that differ only in what fills their slots.

    They have the same template, the same slots filled alike, and equal words where a
    slot may be no name. A document that holds one of them matches them all.
    """
    placed = F.transform("open", lambda o, i: F.struct(o.alias("o"), F.get("raw", i).alias("w")))
    slots = F.filter(placed, lambda x: x["o"].bitwiseAND(F.lit(SLOT).cast("long")) != 0)
    keyed = items.withColumn("slots", slots).withColumn("fills", F.transform("slots", lambda x: x["w"]))
    alike = F.transform("fills", lambda w: F.array_position("fills", w))
    maybe = F.transform("slots", lambda x: F.when(x["o"].bitwiseAND(F.lit(LOOSE).cast("long")) != 0, x["w"]))
    kind = F.sha2(F.to_json(F.struct("open", alike.alias("alike"), maybe.alias("maybe"))), 256)
    keyed = saved(keyed.select(*items.columns, kind.alias("kind")), "decontamination")
    return keyed.join(keyed.groupBy("kind").agg(F.min("item_id").alias("of")), "kind").drop("kind")


def _windows(templates: DataFrame, keys: list[str], size: int) -> DataFrame:
    """``keys``, ``size``, ``hash`` and ``at`` of every window of ``size`` words, once for each way to read it.

    A template with more slots than other words is left out, since it would
    match nearly anything.
    """
    flag = F.lit(SLOT).cast("long")
    strict = F.transform("open", lambda o, i: F.when(o.bitwiseAND(F.lit(LOOSE).cast("long")) != 0, F.get("plain", i)).otherwise(o))
    loose = F.transform("open", lambda o: o.bitwiseAND(F.lit(~LOOSE).cast("long")))
    # one reading a row keeps the code for a window small enough to be compiled
    rows = templates.select(*keys, F.posexplode_outer(F.array("plain", strict, loose)).alias("reading", "h"))
    # the outer form keeps Spark from testing the array for emptiness first, which would build it once more
    rows = rows.select(*keys, "reading", "h", F.posexplode_outer("h").alias("at", "first")).where(F.col("at") <= F.size("h") - size)
    words = [f"w{k}" for k in range(size)]
    rows = rows.select(*keys, "reading", "at", *(F.get("h", F.col("at") + k).alias(w) for k, w in enumerate(words)))
    filled = sum((F.col(w).bitwiseAND(flag) for w in words), F.lit(0))
    rows = rows.where((F.col("reading") == 0) | ((filled > 0) & (filled * 2 <= size)))
    return rows.select(*keys, F.lit(size).alias("size"), "at", F.xxhash64(*words).alias("hash"))


def _covered(starts: str) -> Column:
    """How many words the windows at ``starts`` cover."""
    lengths = F.transform(starts, lambda at, i: F.least("size", F.coalesce(F.get(starts, i + 1) - at, "size")))
    return F.aggregate(lengths, F.lit(0), lambda a, b: a + b)


def _pairs() -> Column:
    """What fills each slot in the windows at ``starts``: the ``item``'s word, the ``doc``'s, where, and if it is ``loose``."""
    inside = F.filter(
        F.sequence(F.lit(0), F.col("item_words") - 1),
        lambda p: (F.get("item_open", p).bitwiseAND(F.lit(SLOT).cast("long")) != 0) & F.exists("starts", lambda at: (at <= p) & (p < at + F.col("size"))),
    )
    loose = F.lit(LOOSE).cast("long")
    return F.transform(
        inside,
        lambda p: F.struct(F.get("item_raw", p).alias("item"), F.get("raw", p + F.col("shift")).alias("doc"), p.alias("p"), (F.get("item_open", p).bitwiseAND(loose) != 0).alias("loose")),
    )


def contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    keys: tuple[str, ...] = ("doc_id",),
    window_words: int = WINDOW_WORDS,
    match_words: int = MATCH_WORDS,
    broadcast_windows: int = BROADCAST_WINDOWS,
) -> DataFrame:
    """One row per document and benchmark item in it: ``keys``, ``item_id``, ``matched_words``, ``item_words``.

    Items that differ only in case, or only in their numbers, names or units, count
    as one, under their smallest item_id. An item shorter than a window is searched for as a whole. Null and empty
    texts contain nothing and are found nowhere. Rows with equal ``keys`` (null
    included) count as one document. Other columns are ignored.
    """
    keys = list(keys)
    has_text = F.btrim("text", F.lit(SPACES)) != ""
    items = benchmark.where(has_text).groupBy(F.array_join(_words(F.lower("text")), " ").alias("same"))
    items = items.agg(F.min("item_id").alias("item_id"), F.min("text").alias("text")).withColumn("item_words", F.size(_words(F.col("text"))))
    size = F.least("item_words", F.lit(window_words))
    sizes = sorted(r.size for r in items.select(size.alias("size")).distinct().collect()) or [window_words]
    items = saved(_merged(_templates(items, ["item_id", "item_words"])), "decontamination")
    # the windows of all merged items, as those of one: each has its own plain words
    named = items.select(F.col("of").alias("item_id"), "item_words", "raw", "plain", "open")
    wanted = reduce(DataFrame.union, (_windows(named.where(size == n), ["item_id", "item_words"], n) for n in sizes)).withColumnRenamed("at", "item_at").distinct()
    items = items.where("item_id = of").dropDuplicates(["item_id"])
    if wanted.count() <= broadcast_windows:
        wanted = F.broadcast(wanted)
    docs = docs.where(has_text).select(F.struct(*keys).alias("doc"), "text")
    found = reduce(DataFrame.union, (_windows(_templates(docs, ["doc"]), ["doc"], n) for n in sizes)).join(wanted, ["hash", "size"])

    # windows that match at the same distance from each other belong to one copy; the item's length bounds their number
    copies = found.groupBy("doc", "item_id", "item_words", "size", (F.col("at") - F.col("item_at")).alias("shift"))
    copies = copies.agg(F.sort_array(F.collect_set("item_at")).alias("starts"))
    copies = copies.withColumn("matched_words", _covered("starts"))
    enough = F.col("matched_words") >= F.least("item_words", F.lit(match_words))
    copies = saved(copies.where(enough), "decontamination")

    # only now look up what fills the slots, in the few documents that have a copy
    copied = docs.join(copies.select("doc").distinct(), "doc", "left_semi")
    filled = copies.join(items.select("item_id", F.col("raw").alias("item_raw"), F.col("open").alias("item_open")), "item_id")
    filled = filled.join(_templates(copied, ["doc"]).select("doc", "raw"), "doc").withColumn("pairs", _pairs())
    # the first word of a sentence may be no name: where it was changed in one place only, the windows there don't match
    changed = F.filter("pairs", lambda x: x["loose"] & (x["item"] != x["doc"]) & F.exists("pairs", lambda y: (y["item"] == x["item"]) & (y["doc"] != x["doc"])))
    # stored, so that the pairs aren't worked out anew for each use in the filters below
    filled = saved(filled.withColumn("changed", F.transform(changed, lambda x: x["p"])), "decontamination")
    filled = filled.withColumn("starts", F.filter("starts", lambda at: ~F.exists("changed", lambda p: (at <= p) & (p < at + F.col("size")))))
    filled = filled.withColumn("matched_words", _covered("starts")).where(enough).withColumn("pairs", _pairs())
    values = F.array_distinct(F.transform("pairs", lambda x: F.struct(x["item"], x["doc"])))
    proved = filled.where(F.size(F.array_distinct(F.transform("pairs", lambda x: x["item"]))) == F.size(values))
    return proved.groupBy("doc", "item_id").agg(F.max("matched_words").alias("matched_words"), F.max("item_words").alias("item_words")).select("doc.*", "item_id", "matched_words", "item_words")
