"""Web archives: an exact round trip, and captures put together from foreign records."""

from __future__ import annotations

import base64
import gzip
import hashlib
from collections import Counter

from costlayer.llm import warc

SCHEMA = "page_id bigint, url string, html string, digest string, n int"


def digest(html: str | None) -> str:
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def test_round_trip(spark, tmp_path):
    # made-up pages, some with text that looks like the end of a record or the start of another
    texts = ["<p>one</p>", "<p>two ä 東</p>\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\n", "", None, "\r\n\r\n", "x" * 200_000]
    rows = [(i, f"http://a.example/{i} b\r\nX: y", texts[i % 6] if i % 4 else f"{i}", "d", 1) for i in range(60)] + [(-3, None, "<p>one</p>", "d", 1), (None, "u", "alone", "d", 1), (7, "v", texts[1], "d", 1)]
    warc.write_archives(spark.createDataFrame(rows, SCHEMA).repartition(3), f"{tmp_path}/a")
    found = warc.captures(warc.read_records(spark, f"{tmp_path}/a"))
    last = {}
    for page, _, html, *_ in rows:
        last[html or ""] = max(last.get(html or "", page), page) if page is not None else None
    want = Counter()
    for page, _, html, *_ in rows:
        of = last[html or ""]
        want[page, len((html or "").encode()), digest(html), "response" if page == of else "revisit", None if page == of else of] += 1
    assert Counter(map(tuple, warc.page_records(found).collect())) == want
    kept = Counter(bytes(r.response.payload).decode() for r in found.where("response.record_type = 'response'").collect())
    assert set(kept) == {html or "" for _, _, html, *_ in rows}
    assert all(r.request.http.startswith("GET ") for r in found.collect())
    warc.write_archives(spark.createDataFrame([], SCHEMA), f"{tmp_path}/none")
    assert warc.captures(warc.read_records(spark, f"{tmp_path}/none")).count() == 0


def test_small_payloads_are_kept(spark, tmp_path):
    warc.write_archives(spark.createDataFrame([(i, "u", text, "d", 1) for i, text in enumerate(["ab", "ab", "abc", "abc"])], SCHEMA), f"{tmp_path}/a", least_bytes=3)
    found = warc.page_records(warc.captures(warc.read_records(spark, f"{tmp_path}/a"))).collect()
    assert {(r.page_id, r.record_type, r.refers_to) for r in found} == {(0, "response", None), (1, "response", None), (2, "revisit", 3), (3, "response", None)}


def record(kind: str, name: str, block: bytes, **fields: str) -> bytes:
    head = {"WARC-Type": kind, "WARC-Record-ID": name, **{k.replace("_", "-"): v for k, v in fields.items()}, "Content-Length": str(len(block))}
    return b"WARC/1.0\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head.items()).encode() + b"\r\n" + block + b"\r\n\r\n"


def test_records_of_other_writers(spark, tmp_path):
    http = {"Content_Type": "application/http"}
    one = [record("warcinfo", "<i>", b"software: x"), record("response", "<a>", b"HTTP/1.1 200 OK\r\nA: b\r\n\r\nhello", WARC_Concurrent_To="<b>", **http), record("request", "<b>", b"GET / HTTP/1.1\r\n\r\n", **http)]
    two = [record("metadata", "<c>", b"k: v", WARC_Concurrent_To="<a>"), record("resource", "<d>", b"plain"), record("request", "<e>", b"GET /lost\r\n\r\n", WARC_Concurrent_To="<gone>", **http)]
    (tmp_path / "1.warc.gz").write_bytes(b"".join(map(gzip.compress, one)))
    (tmp_path / "2.warc").write_bytes(b"".join(two) + record("response", "<cut>", b"x" * 100)[:-50])
    found = warc.captures(warc.read_records(spark, str(tmp_path))).collect()
    rows = {tuple(part and part.record_id for part in (r.response, r.request, r.metadata)) for r in found}
    assert rows == {("<a>", "<b>", "<c>"), ("<d>", None, None), (None, "<e>", None)}
    assert {bytes(r.response.payload) for r in found if r.response} == {b"hello", b"plain"}
