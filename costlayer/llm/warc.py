"""Web captures as WARC archives, and back.

A capture is written as three records: the request, the response and a metadata
record, of which the first and the last name the response as concurrent to them. A page whose
payload equals that of another is written as a revisit of that one, without the
payload. Readers put the records of a capture together again by those
identifiers, wherever they stand, into one nested row.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from base64 import b32encode
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from costlayer.llm.tables import saved

#: Payload that an archive holds, about; archives are read as a whole.
ARCHIVE_BYTES = 64 << 20
#: Repeated payloads (some 60 bytes each) that are sent to every executor; more are joined by a shuffle.
BROADCAST_PAYLOADS = 500_000
#: Records that readers return at once hold about so many bytes.
BYTES_AT_ONCE = 8 << 20
#: The date of captures of which none is known.
NO_DATE = "1970-01-01T00:00:00Z"
LINE_END = "\r\n"
#: Records that hold what was captured; others tell more about it.
MAIN = ("response", "revisit", "resource", "conversion")
BESIDE = ("request", "metadata")
RECORDS = "record_id string, record_type string, concurrent_to string, refers_to string, uri string, http string, payload binary, payload_bytes bigint, payload_digest string"
HEX_DIGITS, BASE32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def base32_sha1(payload: Column) -> Column:
    """The SHA-1 digest of binary data in upper-case base 32: eight digits for every ten hexadecimal ones."""
    hashed = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(hashed, 1 + 10 * i, 10), 16, 32), 8, "0") for i in range(4)]
    return F.translate(F.concat(*parts), HEX_DIGITS, BASE32)


def _record(kind: Column | str, record_id: Column, fields: list[Column], content_type: str, block: Column) -> Column:
    """A record without the two line ends after it. A null field is left out."""
    kind = F.lit(kind) if isinstance(kind, str) else kind
    head = [F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), kind), F.concat(F.lit("WARC-Record-ID: "), record_id), F.lit(f"WARC-Date: {NO_DATE}")]
    head += [*fields, F.lit(f"Content-Type: {content_type}"), F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string"))]
    return F.concat(F.concat_ws(LINE_END, *head), F.lit(2 * LINE_END), block)


def _record_id(page_id: Column, digest: Column, kind: str) -> Column:
    """An identifier that names its page, so that a revisit tells which page it refers to."""
    return F.concat(F.lit("<urn:capture:"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(":"), digest, F.lit(f":{kind}>"))


def write_archives(pages: DataFrame, path: str, least_bytes: int = 0) -> None:
    """Write ``page_id``, ``url`` and ``html`` (null: empty) of every page to compressed archives in the new folder ``path``.

    Of pages with equal payloads of at least ``least_bytes`` the one with the greatest
    page_id is written as a response, and the others as revisits; pages without an id
    come last. Rows with the same page_id and payload are written alike. Other columns
    are ignored.
    """
    html = F.coalesce("html", F.lit(""))
    rows = pages.select(F.col("page_id").cast("long"), "url", html.alias("html"), base32_sha1(html.cast("binary")).alias("digest"))
    size = F.octet_length("html").cast("long")
    seen = rows.groupBy("digest").agg(F.max("page_id").alias("original"), F.count(F.lit(1)).alias("n"), F.max(size).alias("bytes"))
    seen = saved(seen, "warc")
    all_of = seen.agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("bytes")).alias("bytes"), F.count(F.when(F.col("n") > 1, 1)).alias("repeated")).first()
    repeated = seen.where((F.col("n") > 1) & (F.col("bytes") >= least_bytes)).select("digest", "original")
    rows = rows.join(F.broadcast(repeated) if all_of.repeated <= BROADCAST_PAYLOADS else repeated, "digest", "left")

    page, digest = F.col("page_id"), F.col("digest")
    revisit = F.coalesce(page != F.col("original"), F.col("original").isNotNull())
    uri = F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("url", r"[\x00-\x20]+", "%20"))
    main = _record_id(page, digest, "response")
    about = F.concat(F.lit("WARC-Concurrent-To: "), main)
    request = F.concat(F.lit("GET "), F.coalesce(F.regexp_replace("url", r"[\x00-\x20]+", "%20"), F.lit("/")), F.lit(f" HTTP/1.1{2 * LINE_END}"))
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{LINE_END}Content-Type: text/html; charset=utf-8{LINE_END}Content-Length: "), size.cast("string"), F.lit(2 * LINE_END))
    fields = [uri, F.concat(F.lit("WARC-Payload-Digest: sha1:"), digest), F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), _record_id(F.col("original"), digest, "response")))]
    fields += [F.when(revisit, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))]
    texts = [
        _record("request", _record_id(page, digest, "request"), [uri, about], "application/http; msgtype=request", request),
        _record(F.when(revisit, "revisit").otherwise("response"), main, fields, "application/http; msgtype=response", F.when(revisit, http).otherwise(F.concat(http, F.col("html")))),
        _record("metadata", _record_id(page, digest, "metadata"), [uri, about], "application/warc-fields", F.concat(F.lit("pageId: "), F.coalesce(page.cast("string"), F.lit("")), F.lit(LINE_END))),
    ]
    in_archive = max(1, int(ARCHIVE_BYTES * all_of.n / max(1, all_of.bytes))) if all_of.n else 1
    # a record ends with two line ends, which is how Spark ends the rows of this text
    written = rows.select(F.concat_ws(2 * LINE_END, *texts).alias("value")).write
    written.options(lineSep=2 * LINE_END, compression="gzip", maxRecordsPerFile=in_archive).text(path)


def parsed(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """The fields (names in lower case) and block of every record of an archive, compressed or not.

    Blocks are cut by their length, so they may hold anything. A record that the
    archive's end cuts off is left out.
    """
    file = io.BytesIO(archive)
    data = io.BufferedReader(gzip.GzipFile(fileobj=file), 1 << 20) if archive[:2] == b"\x1f\x8b" else file
    while line := data.readline():
        if not line.startswith(b"WARC/"):
            continue
        fields = {}
        while (line := data.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.strip().lower()] = value.strip()
        size = int(fields.get("content-length", 0))
        block = data.read(size)
        if len(block) == size:
            yield fields, block


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the archives in ``path``; see ``RECORDS``.

    ``http`` is the head of an HTTP message, or the whole block of another record. The
    digest of a payload is worked out from it; a revisit has the one that it names, and
    the length that its HTTP head gives.
    """

    def row(fields: dict[str, str], block: bytes) -> tuple:
        kind, http, payload = fields.get("warc-type", ""), block, None
        if fields.get("content-type", "").startswith("application/http"):
            http, end, rest = block.partition(b"\r\n\r\n")
            payload = rest if kind not in ("revisit", "request") else None
        elif kind in MAIN:
            http, payload = b"", block
        size, digest = len(payload) if payload is not None else None, None
        if payload is not None:
            digest = b32encode(hashlib.sha1(payload).digest()).decode()
        elif kind == "revisit":
            digest = fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
            lengths = [line.split(b":")[1] for line in http.split(b"\r\n") if line.lower().startswith(b"content-length:")]
            size = int(lengths[0]) if lengths else None
        head = http.decode("utf-8", "replace")
        return fields.get("warc-record-id"), kind, fields.get("warc-concurrent-to"), fields.get("warc-refers-to"), fields.get("warc-target-uri"), head, payload, size, digest

    schema = pa.schema([(name, {"string": pa.string(), "binary": pa.binary(), "bigint": pa.int64()}[kind]) for name, kind in (c.split() for c in RECORDS.split(", "))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column(0):
                rows, size = [], 0
                for fields, block in parsed(archive.as_py()):
                    rows.append(row(fields, block))
                    size += len(block)
                    if size > BYTES_AT_ONCE:
                        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(run, RECORDS)


def captures(records: DataFrame) -> DataFrame:
    """One row per capture: ``uri`` and the structs ``response``, ``request`` and ``metadata``.

    A request or metadata record belongs to the record that it names as concurrent to
    it, or that names it. ``response`` is what was captured, also a revisit. Of several
    requests or metadata records of one capture the first by content counts; what
    belongs to no captured record gives a row of its own. Other kinds of records are left out.
    """
    main = records.where(F.col("record_type").isin(*MAIN))
    # the few captures that name their request, instead of the other way round
    named = main.where("concurrent_to is not null").groupBy(F.col("concurrent_to").alias("record_id")).agg(F.min("record_id").alias("named_by"))
    others = records.where(F.col("record_type").isin(*BESIDE)).select("record_id", "record_type", "concurrent_to", "uri", "http").join(named, "record_id", "left")
    others = others.withColumn("of", F.coalesce("concurrent_to", "named_by", "record_id"))

    def only(kind: str) -> Column:
        return F.min(F.when(F.col("record_type") == kind, F.struct("record_id", "uri", "http"))).alias(kind)

    others = others.groupBy("of").agg(*map(only, BESIDE))
    response = F.struct("record_id", "record_type", "refers_to", "uri", "http", "payload", "payload_bytes", "payload_digest").alias("response")
    both = main.select(F.col("record_id").alias("of"), response).join(others, "of", "full")
    return both.select(F.coalesce("response.uri", "request.uri", "metadata.uri").alias("uri"), "response", "request", "metadata")


def page_records(found: DataFrame) -> DataFrame:
    """Per capture written by :func:`write_archives` its page and how its payload is kept."""
    page = F.regexp_extract("metadata.http", r"pageId: (-?\d+)", 1).try_cast("long")
    refers_to = F.regexp_extract("response.refers_to", r"<urn:capture:(-?\d+):", 1).try_cast("long")
    return found.select(page.alias("page_id"), "response.payload_bytes", "response.payload_digest", "response.record_type", refers_to.alias("refers_to"))
