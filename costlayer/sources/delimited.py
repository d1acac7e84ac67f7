"""Delimited landing files, each in its own dialect, read with Spark expressions.

Every landed file is one row ``(dataset, file_name, body)``. The file text is
normalised (a leading byte-order mark dropped, CR LF and lone CR turned into
LF, also inside quotes). The first line that isn't blank shows the dialect:

- the delimiter, whichever of comma, tab, semicolon, colon and pipe occurs most
  often outside quotes (ties in that order), or a space if none does;
- the quote character, a single quote if one encloses the first name, else a
  double quote;
- whether spaces before a field are skipped, if every delimiter has one after it.

With it the text is cut into records and fields. A quote opens a value only at
the start of a field, where the value may span lines; elsewhere, as in
``19" wheel``, it is text like any other, and so is what follows a closing quote.
Blank lines outside quotes fall away.

For a file up to one split this is JVM-side expression work on one row per
file, with no Python parser and no shuffle. A larger file is read as lines
in ordinary splits, and its records are rebuilt from how each line leaves a
quoted value open, carried across splits (:func:`records_of_lines`), so no task holds a whole large
file. Both paths give the same envelopes, record numbers and counts.
"""

from __future__ import annotations

import csv
import io
import itertools
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from costlayer.specs import DATASETS, DatasetSpec

# Candidate delimiters in order of preference: comma, tab, semicolon, space, colon, pipe.
DELIMITERS = (",", "\t", ";", " ", ":", "|")
# The same delimiters as regular-expression text, usable inside and outside a character class.
_DELIMITER_REGEX = {",": ",", "\t": "\\t", ";": ";", " ": " ", ":": ":", "|": "\\|"}

BOM = "\ufeff"
# A double-quoted span: a quote, then runs of non-quotes or doubled quotes, then a quote.
QUOTED = '"(?:[^"]++|"")*+"'
# The same without its closing quote: what an open value holds.
OPEN = '"(?:[^"]++|"")*+'

FILE_SCHEMA = StructType(
    [
        StructField("dataset", StringType()),
        StructField("file_name", StringType()),
        StructField("body", StringType()),
    ]
)


# ---------------------------------------------------------------- file selection


def dataset_of(file_name: Column, specs: Sequence[DatasetSpec] = DATASETS) -> Column:
    """The dataset a file name selects (it starts with the name, ends with ``.csv``), else NULL."""
    out = None
    for spec in specs:
        cond = file_name.startswith(spec.name) & file_name.endswith(".csv")
        out = F.when(cond, F.lit(spec.name)) if out is None else out.when(cond, F.lit(spec.name))
    return out


@dataclass(frozen=True)
class Landing:
    """The selected files of a landing folder, split by size.

    ``files``: small files, one row each (``dataset, file_name, body``).
    ``lines``: large files, one row per line (see :func:`read_landing_lines`).
    """

    files: DataFrame
    lines: DataFrame
    has_files: bool = True
    has_lines: bool = True


def split_bytes(spark: SparkSession) -> int:
    """The session's file split size, ``spark.sql.files.maxPartitionBytes``, in bytes."""
    text = spark.conf.get("spark.sql.files.maxPartitionBytes")
    return int(spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(text))


def list_landing(spark: SparkSession, folder: str, specs: Sequence[DatasetSpec] = DATASETS) -> dict[str, list[tuple[str, int]]]:
    """Paths and sizes of the files each dataset's pattern selects in ``folder``."""
    jvm = spark._jvm
    conf = spark._jsc.hadoopConfiguration()
    out = {}
    for spec in specs:
        pattern = jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{spec.file_glob}")
        matches = pattern.getFileSystem(conf).globStatus(pattern) or []
        out[spec.name] = [(m.getPath().toString(), int(m.getLen())) for m in matches if m.isFile()]
    return out


def _literal(paths: list[str]) -> list[str]:
    """Paths for a reader that takes them for patterns."""
    return [re.sub(r"([\[\]{}*?\\])", r"\\\1", p) for p in paths]


def read_landing_files(spark: SparkSession, paths_by_dataset: dict[str, list[str]]) -> DataFrame:
    """Whole files, one row each: ``dataset, file_name, body``."""
    parts = []
    for dataset, paths in paths_by_dataset.items():
        if not paths:
            continue
        files = spark.read.text(_literal(paths), wholetext=True)
        parts.append(
            files.select(
                F.lit(dataset).alias("dataset"),
                F.col("_metadata.file_name").alias("file_name"),
                F.col("value").alias("body"),
            )
        )
    if not parts:
        return spark.createDataFrame([], FILE_SCHEMA)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def read_landing(
    spark: SparkSession,
    folder: str,
    specs: Sequence[DatasetSpec] = DATASETS,
    large_file_bytes: int | None = None,
) -> Landing:
    """Every file of ``folder`` that a dataset's pattern selects.

    Only files matching ``<dataset>*.csv`` are listed and read; partial
    uploads, manifests and sub-folders (such as archives) are never opened.
    Files up to ``large_file_bytes`` (default: the session's
    ``spark.sql.files.maxPartitionBytes``) are read whole, one row per file,
    with no shuffle; larger files are read as lines in splits, so no single
    task ever holds a whole large file.
    """
    limit = large_file_bytes if large_file_bytes is not None else split_bytes(spark)
    listed = list_landing(spark, folder, specs)
    small = {d: [p for p, size in files if size <= limit] for d, files in listed.items()}
    large = {d: [p for p, size in files if size > limit] for d, files in listed.items()}
    return Landing(
        read_landing_files(spark, small),
        read_landing_lines(spark, large),
        has_files=any(small.values()),
        has_lines=any(large.values()),
    )


# ---------------------------------------------------------------- text and records


def normalized(body: Column) -> Column:
    """File text without a leading byte-order mark, with every CR LF or lone CR as LF."""
    return F.regexp_replace(F.regexp_replace(body, f"^{BOM}", ""), "\r\n?", "\n")


def _pattern(dialect: Column, template: str) -> Column:
    """``template`` for a dialect: ``~`` stands for the delimiter, ``"`` for the quote character, ``_`` for spaces to skip."""
    quoted = F.replace(F.lit(template), F.lit('"'), dialect["quote"])
    skipping = F.replace(quoted, F.lit("_"), F.when(dialect["skip"], " *+").otherwise(""))
    return F.replace(skipping, F.lit("~"), F.coalesce(delimiter_regex(dialect["delimiter"]), F.lit("\\x00")))


def first_line_with_text(text: Column) -> Column:
    return F.regexp_extract(text, "[^\n]+", 0)


# A field and a record in the templates of :func:`_pattern`.
FIELD = f'_(?:{OPEN}"?+)?+[^~\n]*+'
RECORD = f"(?=[^\n]){FIELD}(?:~{FIELD})*+"


def records(text: Column, dialect: Column) -> Column:
    """The records of normalised text, header first; blank lines outside quotes are skipped."""
    return F.regexp_extract_all(text, _pattern(dialect, RECORD), 0)


def outside_quotes(text: Column) -> Column:
    """``text`` with every quoted span removed."""
    return F.regexp_replace(text, QUOTED, "")


def count_of(text: Column, char: str) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(char), F.lit("")))


def header_delimiter(header: Column) -> Column:
    """The delimiter occurring most often outside quotes in ``header``; ties go to the earlier candidate.

    NULL when none of the candidates occurs.
    """
    bare = outside_quotes(header)
    scored = F.array(
        *[
            F.struct(count_of(bare, d).alias("n"), F.lit(-i).alias("rank"), F.lit(d).alias("delimiter"))
            for i, d in enumerate(DELIMITERS)
        ]
    )
    best = F.array_max(scored)
    return F.when(best.getField("n") > 0, best.getField("delimiter"))


def delimiter_regex(delimiter: Column) -> Column:
    out = None
    for d, rx in _DELIMITER_REGEX.items():
        out = F.when(delimiter == d, F.lit(rx)) if out is None else out.when(delimiter == d, F.lit(rx))
    return out


def header_dialect(header: Column, delimiter: str | None = None) -> Column:
    """The dialect that a header line shows: a struct of ``delimiter``, ``quote`` and ``skip``.

    ``delimiter`` is null when none of the candidates occurs, and fixed if given.
    """
    single = F.regexp_like(header, F.lit("^'(?:[^']++|'')*+'(?:[,\\t;: |]|\\z)"))
    bare = F.when(single, F.regexp_replace(header, QUOTED.replace('"', "'"), "")).otherwise(outside_quotes(header))
    quote = F.when(single, "'").otherwise('"')
    if delimiter is None:
        # a space counts only where nothing else parts the names, so it comes last
        apart = [F.struct(count_of(bare, d).alias("n"), F.lit(-i).alias("rank"), F.lit(d).alias("d")) for i, d in enumerate(DELIMITERS) if d != " "]
        best = F.array_max(F.array(*apart))
        chosen = F.when(best["n"] > 0, best["d"]).when(F.contains(bare, F.lit(" ")), " ")
    else:
        chosen = F.lit(delimiter)
    followed = F.length(F.replace(bare, F.concat(chosen, F.lit(" ")), F.lit("")))
    skip = (chosen != " ") & F.contains(bare, chosen) & (F.length(bare) - followed == 2 * (F.length(bare) - F.length(F.replace(bare, chosen, F.lit("")))))
    return F.struct(chosen.alias("delimiter"), quote.alias("quote"), F.coalesce(skip, F.lit(False)).alias("skip"))


def plain_dialect(delimiter: Column) -> Column:
    """Double quotes and no skipped spaces."""
    return F.struct(delimiter.alias("delimiter"), F.lit('"').alias("quote"), F.lit(False).alias("skip"))


def unquote(value: Column, quote: Column) -> Column:
    """Drop the quotes around a value, read a doubled quote in it as one, and keep what follows it."""
    end = F.length(value)
    plain = F.position(quote, value, F.lit(2)) == end  # no quote but the two around it
    inner = F.regexp_substr(value, F.replace(F.lit(OPEN), F.lit('"'), quote))
    rest = F.substring(value, F.length(inner) + 2, end)
    doubled = F.concat(F.replace(F.substring(inner, F.lit(2), F.length(inner)), F.concat(quote, quote), quote), rest)
    return F.when(~F.startswith(value, quote), value).when(plain, F.substring(value, F.lit(2), end - 2)).otherwise(doubled)


def fields(record: Column, dialect: Column) -> Column:
    """The unquoted fields of one record."""
    values = F.regexp_extract_all(record, _pattern(dialect, f'(?<![^~])_({OPEN}"?+[^~]*+|[^~]*+)'), 1)
    return F.transform(values, lambda value: unquote(value, dialect["quote"]))


# ---------------------------------------------------------------- parsed files


def parse_files(files: DataFrame, delimiter: str | None = None) -> DataFrame:
    """Per file: its header names, delimiter, data records and blank-line count.

    Input columns ``dataset``, ``file_name``, ``body``; output adds
    ``dialect``, ``header`` (array), ``rows`` (array of records after the
    header) and ``blank_lines``. The dialect comes from each file's header,
    but ``delimiter`` may name one of the candidates for all files.
    """
    if delimiter is not None and delimiter not in DELIMITERS:
        raise ValueError(f"delimiter must be one of {DELIMITERS!r}, not {delimiter!r}")
    text, dialect = F.col("__text"), F.col("dialect")
    return (
        files.withColumn("__text", normalized(F.col("body")))
        .withColumn("dialect", header_dialect(first_line_with_text(text), delimiter))
        .withColumn("__records", records(text, dialect))
        .withColumn("__head", F.try_element_at(F.col("__records"), F.lit(1)))
        .withColumn("header", F.when(F.col("__head").isNotNull(), fields(F.col("__head"), dialect)))
        .withColumn("rows", F.slice(F.col("__records"), 2, F.greatest(F.size("__records") - 1, F.lit(0))))
        .withColumn("blank_lines", F.length(F.regexp_replace(text, _pattern(dialect, f"{RECORD}\n?+"), F.lit(""))).cast(LongType()))
        .drop("__text", "__records", "__head", "body")
    )


def with_envelopes(records: DataFrame) -> DataFrame:
    """Add ``content``, the JSON envelope of each ``record``: one key per name of its ``header``, in header order.

    A repeated name keeps its last value; names beyond a short record's
    fields are JSON null; surplus fields go under the key ``"null"`` as an
    array of strings.
    """
    # a column of its own, so that a record is cut into fields once
    records = records.withColumn("__values", fields(F.col("record"), F.col("dialect")))
    names, values = F.array_distinct("header"), F.col("__values")
    n, k = F.size("header"), F.size(values)
    last = F.transform(names, lambda name: F.try_element_at(values, (n - F.array_position(F.reverse("header"), name) + 1).cast("int")))
    picked = F.when((k == n) & (F.size(names) == n), values).otherwise(last)
    body = F.to_json(F.map_from_arrays(names, picked))
    surplus = F.to_json(F.slice(values, n + 1, F.greatest(k - n, F.lit(1))))
    comma = F.when(n > 0, F.lit(",")).otherwise(F.lit(""))
    records = records.withColumn("__body", body)
    with_surplus = F.concat(F.substring("__body", F.lit(1), F.length("__body") - 1), comma, F.lit('"null":'), surplus, F.lit("}"))
    return records.withColumn("content", F.when(k > n, with_surplus).otherwise(F.col("__body"))).drop("__values", "__body")


def landed_records(files: DataFrame, delimiter: str | None = None, keep: Sequence[str] = ("dataset", "file_name")) -> DataFrame:
    """One envelope per record of each file: the columns ``keep`` of its file, ``record_no``, ``content``.

    ``record_no`` counts a file's records from 1 (the header is not a record).
    Works on batch and streaming frames alike. ``delimiter`` fixes the
    delimiter instead of detecting it per file.
    """
    parsed = parse_files(files, delimiter)
    # the outer form keeps Spark from testing the array first, which would parse every file once more
    rows = parsed.select(*keep, "dialect", "header", F.posexplode_outer("rows").alias("__pos", "record")).where("__pos is not null")
    return with_envelopes(rows).select(*keep, (F.col("__pos") + 1).cast(LongType()).alias("record_no"), "content")


def file_quality(files: DataFrame) -> DataFrame:
    """Per file: records, short records, records with surplus fields, skipped blank lines."""
    parsed = parse_files(files)
    n = F.size("header")
    widths = F.transform("rows", lambda r: F.size(fields(r, F.col("dialect"))))
    return parsed.select(
        "dataset",
        "file_name",
        F.size("rows").cast(LongType()).alias("records"),
        F.size(F.filter(widths, lambda w: w < n)).cast(LongType()).alias("short_records"),
        F.size(F.filter(widths, lambda w: w > n)).cast(LongType()).alias("surplus_records"),
        "blank_lines",
    )


def drift_of_headers(headers: DataFrame, specs: Sequence[DatasetSpec] = DATASETS) -> DataFrame:
    """Each file's header (``dataset, file_name, header``) against its dataset's declared fields.

    ``missing``: declared names absent, in declared order; ``extra``: names
    not declared, in header order, once each; ``repeated``: names given more
    than once, in order of first appearance; ``reordered``: the declared
    names present do not appear in declared relative order.
    """
    declared = None
    for spec in specs:
        arr = F.array(*[F.lit(h) for h in spec.header])
        cond = F.col("dataset") == spec.name
        declared = F.when(cond, arr) if declared is None else declared.when(cond, arr)
    framed = headers.withColumn("__declared", declared).withColumn(
        "__header", F.coalesce(F.col("header"), F.array().cast("array<string>"))
    )
    header = F.col("__header")
    decl = F.col("__declared")
    present = F.filter(decl, lambda d: F.array_contains(header, d))
    positions = F.transform(present, lambda d: F.array_position(header, d))
    return framed.select(
        "dataset",
        "file_name",
        F.filter(decl, lambda d: ~F.array_contains(header, d)).alias("missing"),
        F.array_distinct(F.filter(header, lambda h: ~F.array_contains(decl, h))).alias("extra"),
        F.filter(F.array_distinct(header), lambda h: F.size(F.filter(header, lambda x: x == h)) > 1).alias("repeated"),
        (positions != F.array_sort(positions)).alias("reordered"),
    )


def header_drift(files: DataFrame, specs: Sequence[DatasetSpec] = DATASETS) -> DataFrame:
    """:func:`drift_of_headers` for whole files (``dataset, file_name, body``)."""
    return drift_of_headers(parse_files(files).select("dataset", "file_name", "header"), specs)


# ---------------------------------------------------------------- profile of raw file text


def first_line_of(body: Column) -> Column:
    """Text after any byte-order mark up to the first line feed outside quotes."""
    return F.regexp_extract(F.regexp_replace(body, f"^{BOM}", ""), f'^(?:{QUOTED}|[^"\n]++|")*+', 0)


def file_profile(files: DataFrame) -> DataFrame:
    """Per file: byte-order mark, line ending, delimiter and header names.

    Input columns ``file_name`` and ``body``.
    """
    body = F.col("body")
    without_mark = F.regexp_replace(body, f"^{BOM}", "")
    line = first_line_of(body)
    ends = F.substring(without_mark, F.length(line) + 1, 1) == "\n"
    line_end = F.when(ends & line.endswith("\r"), F.lit("CRLF")).when(ends, F.lit("LF"))
    clean_line = F.regexp_replace(line, "\r$", "")
    delimiter = header_delimiter(clean_line)
    return files.select(
        "file_name",
        body.startswith(BOM).alias("has_bom"),
        line_end.alias("line_end"),
        delimiter.alias("delimiter"),
        fields(clean_line, plain_dialect(delimiter)).alias("header"),
    )


# ---------------------------------------------------------------- dialect guess

# Characters read from the start of each file when guessing its dialect.
DIALECT_SAMPLE = 16384
DIALECT_SCHEMA = "file_name string, delimiter string, quotechar string, doublequote boolean, skipinitialspace boolean"


def guess_dialect(text: str) -> tuple[str | None, str, bool, bool]:
    """The delimiter, quote character, doubled quotes and skipped initial spaces of a text.

    The text is read in every candidate dialect. The best one gives the most
    records as wide as the header, then the most header names, then names free
    of quotes, spaces and delimiters at their ends. There is no delimiter if none parts the header.
    """
    best = None
    for delimiter, quote, skip in itertools.product(DELIMITERS, "\"'", (False, True)):
        if delimiter == " " and skip:
            continue
        rows = [r for r in csv.reader(io.StringIO(text), delimiter=delimiter, quotechar=quote, skipinitialspace=skip) if r]
        if not rows or len(rows[0]) < 2:
            continue
        whole = rows[:-1] if len(text) >= DIALECT_SAMPLE and len(rows) > 2 else rows
        alike = sum(len(r) == len(rows[0]) for r in whole) / len(whole)
        clean = sum(name == name.strip(" \"'" + "".join(DELIMITERS)) for name in rows[0])
        rank = (round(alike, 1), len(rows[0]), clean, not skip)
        if best is None or rank > best[0]:
            best = rank, delimiter, quote, any(quote in value for r in rows for value in r if f"{quote}{quote}" in text), skip
    return best[1:] if best else (None, '"', False, False)


def dialects(files: DataFrame) -> DataFrame:
    """Each file's dialect, guessed from its start (``file_name``, ``body``) with line ends normalised."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        csv.field_size_limit(max(csv.field_size_limit(), DIALECT_SAMPLE))
        for batch in batches:
            found = [guess_dialect(start.as_py() or "") for start in batch.column(1)]
            columns = [pa.array([f[i] for f in found], kind) for i, kind in enumerate((pa.string(), pa.string(), pa.bool_(), pa.bool_()))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["file_name", "delimiter", "quotechar", "doublequote", "skipinitialspace"])

    starts = files.select("file_name", F.substring(normalized(F.col("body")), 1, DIALECT_SAMPLE).alias("start"))
    return starts.mapInArrow(run, DIALECT_SCHEMA)


# ---------------------------------------------------------------- large files, read as lines


def read_landing_lines(spark: SparkSession, paths_by_dataset: dict[str, list[str]]) -> DataFrame:
    """Physical lines of large landing files, one row per line, in splittable reads.

    Columns ``dataset, file_name, block, pos, value``: ``block`` is the start
    of the file split that read the line and ``pos`` its position in the
    read, so ``(block, pos)`` orders a file's lines. CR, LF and CR LF all end
    a line, so rejoining lines with LF normalises line ends, inside quotes too.
    """
    parts = []
    for dataset, paths in paths_by_dataset.items():
        if not paths:
            continue
        lines = spark.read.text(_literal(paths))
        parts.append(
            lines.select(
                F.lit(dataset).alias("dataset"),
                F.col("_metadata.file_name").alias("file_name"),
                F.col("_metadata.file_block_start").alias("block"),
                F.monotonically_increasing_id().alias("pos"),
                F.col("value"),
            )
        )
    if not parts:
        return spark.createDataFrame([], "dataset STRING, file_name STRING, block BIGINT, pos BIGINT, value STRING")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _chained(window, ends_outside: Column, ends_inside: Column) -> tuple[Column, Column]:
    """Whether a quoted value is open before each row of ordered rows, from how the rows before it end.

    The first column is null where that depends on the state before the first
    row; the second then says whether it is the opposite of that state.
    """
    before, upto = window.rowsBetween(Window.unboundedPreceding, -1), window.rowsBetween(Window.unboundedPreceding, 0)
    turn = (ends_outside & ~ends_inside).cast("int")
    settled = F.when(ends_outside == ends_inside, F.struct(ends_outside.cast("int").alias("open"), F.sum(turn).over(upto).alias("turns")))
    return settled, F.coalesce(F.sum(turn).over(before), F.lit(0))


def _state(last: str, turns: str, start: Column | int) -> Column:
    """1 if a quoted value is open, given the last settled row, the turns so far and the state at the start."""
    start = F.lit(start) if isinstance(start, int) else start
    return F.coalesce(F.col(f"{last}.open") + F.col(turns) - F.col(f"{last}.turns"), start + F.col(turns)) % 2


def records_of_lines(lines: DataFrame, delimiter: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Records of large files rebuilt from their lines, without one task per file.

    A line starts a record unless a quoted value is open before it; a blank
    line there is skipped. Each line is looked at twice: does it end within a
    quoted value if it starts outside one, and if it starts inside? These
    answers are chained within a file split, then across splits through a
    small summary of each, so only lines that continue a record from an
    earlier split leave their split's partition.

    Returns ``records`` (``dataset, file_name, record_no, record``; record 0
    is the header) and ``skipped`` (``dataset, file_name, blank_lines``).
    """
    keys = ["dataset", "file_name", "block"]
    in_split = Window.partitionBy(*keys).orderBy("pos")
    before = in_split.rowsBetween(Window.unboundedPreceding, -1)
    upto = in_split.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    value = F.when(
        (F.col("block") == 0) & (F.row_number().over(in_split) == 1), F.regexp_replace("value", f"^{BOM}", "")
    ).otherwise(F.col("value"))
    lines = lines.withColumn("value", value)
    heads = lines.where("value <> ''").groupBy("dataset", "file_name").agg(F.min_by("value", F.struct("block", "pos")).alias("__head"))
    heads = heads.withColumn("__dialect", header_dialect(F.col("__head"), delimiter))
    whole = f'(?:_(?:{QUOTED}[^~]*+|(?!")[^~]*+)~)*+_{OPEN}'  # complete fields, then one that stays open
    patterns = (f"^{whole}\\z", f'^(?:[^"]++|"")*+(?:"[^~]*+~{whole})?+\\z')
    heads = heads.select("dataset", "file_name", *(_pattern(F.col("__dialect"), p).alias(f"__open{i}") for i, p in enumerate(patterns)))
    lines = lines.join(heads, ["dataset", "file_name"], "left").withColumn("__out0", F.coalesce(F.regexp_like("value", F.col("__open0")), F.lit(False)))
    lines = lines.withColumn("__out1", F.coalesce(F.regexp_like("value", F.col("__open1")), F.lit(True))).withColumn("__blank", F.col("value") == "").drop("__open0", "__open1")
    settled, turns = _chained(in_split, F.col("__out0"), F.col("__out1"))
    lines = lines.withColumn("__settled", settled).withColumn("__turns", turns)
    lines = lines.withColumn("__last", F.last("__settled", ignorenulls=True).over(before))

    def lines_where(cond):
        return F.count(F.when(cond, F.lit(1)))

    blank = F.col("__blank")
    open0, open1 = _state("__last", "__turns", 0), _state("__last", "__turns", 1)

    def at_end(state: Column) -> Column:
        """How the split ends if it is entered in the state that gives ``state`` before its last line."""
        return F.max_by(F.when(state == 0, F.col("__out0")).otherwise(F.col("__out1")), "pos")

    splits = lines.groupBy(*keys).agg(
        at_end(open0).alias("__end0"),
        at_end(open1).alias("__end1"),
        lines_where((open0 == 0) & ~blank).alias("__starts0"),
        lines_where((open1 == 0) & ~blank).alias("__starts1"),
        lines_where((open0 == 0) & blank).alias("__blanks0"),
        lines_where((open1 == 0) & blank).alias("__blanks1"),
    )
    of_file = Window.partitionBy("dataset", "file_name").orderBy("block")
    earlier = of_file.rowsBetween(Window.unboundedPreceding, -1)
    settled, turns = _chained(of_file, F.col("__end0"), F.col("__end1"))
    splits = splits.withColumn("__s", settled).withColumn("__t", turns).withColumn("__l", F.last("__s", ignorenulls=True).over(earlier))
    splits = splits.withColumn("__enter", _state("__l", "__t", 0))
    splits = splits.withColumn(
        "__starts", F.when(F.col("__enter") == 0, F.col("__starts0")).otherwise(F.col("__starts1"))
    ).withColumn("__blanks", F.when(F.col("__enter") == 0, F.col("__blanks0")).otherwise(F.col("__blanks1")))
    splits = splits.withColumn("__before", F.coalesce(F.sum("__starts").over(earlier), F.lit(0)))

    placed = lines.join(splits.select(*keys, "__enter", "__before"), keys)
    opens = _state("__last", "__turns", F.col("__enter")) == 0
    placed = (
        placed.withColumn("__start", opens & ~blank)
        .where(~(opens & blank))
        .withColumn("__in_split", F.count(F.when(F.col("__start"), F.lit(1))).over(upto))
        .withColumn("record_no", (F.col("__before") + F.col("__in_split") - 1).cast(LongType()))
    )
    piece = F.struct("pos", "value")
    local = (
        placed.where(F.col("__in_split") >= 1)
        .groupBy(*keys, "record_no")
        .agg(F.sort_array(F.collect_list(piece)).alias("__head_lines"))
    )
    carried = (
        placed.where(F.col("__in_split") == 0)
        .groupBy("dataset", "file_name", "record_no")
        .agg(F.sort_array(F.collect_list(F.struct("block", "pos", "value"))).alias("__tail_lines"))
    )
    joined = local.join(carried, ["dataset", "file_name", "record_no"], "left")
    text = F.array_join(
        F.concat(
            F.transform("__head_lines", lambda x: x.getField("value")),
            F.coalesce(F.transform("__tail_lines", lambda x: x.getField("value")), F.array().cast("array<string>")),
        ),
        "\n",
    )
    records = joined.select("dataset", "file_name", "record_no", text.alias("record"))
    skipped = splits.groupBy("dataset", "file_name").agg(F.sum("__blanks").cast(LongType()).alias("blank_lines"))
    return records, skipped


def headers_of(records: DataFrame, delimiter: str | None = None) -> DataFrame:
    """Per file, from its record 0: ``dataset, file_name, dialect, header``."""
    head = records.where(F.col("record_no") == 0)
    head = head.withColumn("dialect", header_dialect(first_line_with_text(F.col("record")), delimiter))
    return head.select("dataset", "file_name", "dialect", fields(F.col("record"), F.col("dialect")).alias("header"))


def envelopes_of_lines(lines: DataFrame, delimiter: str | None = None) -> DataFrame:
    """:func:`landed_records` for large files read as lines."""
    records, _ = records_of_lines(lines, delimiter)
    headers = headers_of(records, delimiter)
    data = records.where(F.col("record_no") >= 1).join(headers, ["dataset", "file_name"])
    return with_envelopes(data).select("dataset", "file_name", "record_no", "content")


def drift_of_lines(lines: DataFrame) -> DataFrame:
    """:func:`header_drift` for large files read as lines."""
    records, _ = records_of_lines(lines)
    return drift_of_headers(headers_of(records).select("dataset", "file_name", "header"))


def _both(landing: Landing, of_files, of_lines) -> DataFrame:
    if landing.has_lines and not landing.has_files:
        return of_lines(landing.lines)
    if not landing.has_lines:
        return of_files(landing.files)
    return of_files(landing.files).unionByName(of_lines(landing.lines))


def landing_envelopes(landing: Landing, delimiter: str | None = None) -> DataFrame:
    """Envelopes of every record of a landing folder, small and large files alike."""
    return _both(landing, lambda f: landed_records(f, delimiter), lambda x: envelopes_of_lines(x, delimiter))


def landing_quality(landing: Landing) -> DataFrame:
    """Record, short, surplus and blank-line counts of every selected file."""
    return _both(landing, file_quality, quality_of_lines)


def landing_drift(landing: Landing) -> DataFrame:
    """Header drift of every selected file."""
    return _both(landing, header_drift, drift_of_lines)


def quality_of_lines(lines: DataFrame) -> DataFrame:
    """:func:`file_quality` for large files read as lines."""
    records, skipped = records_of_lines(lines)
    headers = headers_of(records)
    data = records.where(F.col("record_no") >= 1).join(headers, ["dataset", "file_name"])
    width = F.size(fields(F.col("record"), F.col("dialect")))
    n = F.size("header")
    counts = data.groupBy("dataset", "file_name").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(width < n, F.lit(1))).alias("short_records"),
        F.count(F.when(width > n, F.lit(1))).alias("surplus_records"),
    )
    per_file = headers.select("dataset", "file_name").join(counts, ["dataset", "file_name"], "left").join(
        skipped, ["dataset", "file_name"], "left"
    )
    zero = F.lit(0).cast(LongType())
    return per_file.select(
        "dataset",
        "file_name",
        F.coalesce("records", zero).alias("records"),
        F.coalesce("short_records", zero).alias("short_records"),
        F.coalesce("surplus_records", zero).alias("surplus_records"),
        F.coalesce("blank_lines", zero).alias("blank_lines"),
    )
