"""Web pages as WARC archives: one gzip member per record, read back in sequence."""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablevet.llm.raw_files import read_raw, write_raw
from tablevet.session import ship_package

RECORDS_PER_FILE = 4000
CHUNK = 1 << 16
PROFILE = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"
_CONTROL = re.compile(r"[\x00-\x20\x7f]")


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def record_bytes(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One record as a gzip member that ends in a zero byte.

    The last byte of a member is zero unless the record has 16 MB or more; an empty member
    after such a record, which readers skip, restores the rule.
    """
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = refers_to is not None
    block = http if revisit else http + payload
    name = "" if page_id is None else page_id
    head = ["WARC/1.0", f"WARC-Type: {'revisit' if revisit else 'response'}",
            f"WARC-Record-ID: <urn:x-page:{name}>", f"WARC-Date: {date}"]
    if url is not None:
        head.append("WARC-Target-URI: " + _CONTROL.sub(lambda m: f"%{ord(m[0]):02X}", url))
    if revisit:
        head += [f"WARC-Refers-To: <urn:x-page:{refers_to}>", f"WARC-Profile: {PROFILE}"]
    head += [f"WARC-Payload-Digest: {digest(payload)}", f"WARC-Block-Digest: {digest(block)}",
             "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}", "", ""]
    member = gzip.compress("\r\n".join(head).encode() + block + b"\r\n\r\n", 6, mtime=0)
    return member if member[-1] == 0 else member + gzip.compress(b"", mtime=0)


class _Members:
    """Bytes of a gzip file, decompressed in small steps, one member at a time."""

    def __init__(self, content: bytes):
        self.content, self.at = memoryview(content), 0
        self.inflate = None

    def next_member(self) -> bool:
        self.ready = b""
        self.inflate = zlib.decompressobj(31)
        return self.at < len(self.content)

    def more(self) -> bool:
        """Decompress the next step; False at the end of the member."""
        if self.inflate.eof:
            return False
        if self.at >= len(self.content):
            raise ValueError("the archive ends within a record")
        part = self.content[self.at:self.at + CHUNK]
        self.ready += self.inflate.decompress(part)
        self.at += len(part) - len(self.inflate.unused_data)
        return True

    def until(self, mark: bytes) -> bytes:
        while mark not in self.ready:
            if not self.more():
                raise ValueError("a record has no end of header")
        found, _, self.ready = self.ready.partition(mark)
        return found

    def exactly(self, n: int) -> bytes:
        parts, held = [], 0
        while held + len(self.ready) < n:
            parts.append(self.ready)
            held += len(self.ready)
            self.ready = b""
            if not self.more():
                raise ValueError("a record is shorter than its Content-Length")
        parts.append(self.ready[:n - held])
        self.ready = self.ready[n - held:]
        return b"".join(parts)


def read_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """(header fields in lower case, payload) of each record; wrong digests raise an error."""
    members = _Members(content)
    while members.next_member():
        while not members.ready and members.more():
            pass
        if not members.ready:
            continue
        lines = members.until(b"\r\n\r\n").decode().split("\r\n")
        fields = {k.lower(): v.strip() for k, _, v in (x.partition(":") for x in lines[1:])}
        block = members.exactly(int(fields["content-length"]))
        if members.exactly(4) != b"\r\n\r\n" or members.more() and members.ready:
            raise ValueError("a record does not end where its Content-Length says")
        if digest(block) != fields["warc-block-digest"]:
            raise ValueError(f"wrong block digest in {fields['warc-record-id']}")
        payload = block.partition(b"\r\n\r\n")[2]
        if fields["warc-type"] == "response" and digest(payload) != fields["warc-payload-digest"]:
            raise ValueError(f"wrong payload digest in {fields['warc-record-id']}")
        fields["http-content-length"] = re.search(rb"Content-Length: (\d+)", block)[1].decode()
        yield fields, payload


def write_archives(pages: DataFrame, path: str, date: str = "2024-01-01T00:00:00Z", min_bytes: int = 0) -> None:
    """Write one record per page (page_id, url, html).

    Of pages with equal html of at least `min_bytes` bytes, the one with the smallest page_id
    is a response and the others revisit it.  A null html counts as empty; a null url leaves
    its field out; a page without page_id is always a response.  Rows that repeat the smallest
    page_id are responses too.  Further columns are ignored.
    """
    ship_package(pages.sparkSession)
    rows = pages.select("page_id", "url", F.encode(F.coalesce("html", F.lit("")), "utf-8").alias("payload"))
    rows = rows.withColumn("same", F.sha1("payload"))
    shared = (rows.where(F.octet_length("payload") >= min_bytes).groupBy("same")
              .agg(F.min("page_id").alias("first_id"), F.count("*").alias("n")).where("n > 1").drop("n"))
    rows = rows.join(shared, "same", "left").select(
        "page_id", "url", "payload", F.expr("if(page_id > first_id, first_id, null)").alias("refers_to"))

    def records(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            ids, refers = (part[c].astype(object).where(part[c].notna(), None) for c in ("page_id", "refers_to"))
            for i in range(0, len(part), 500):
                yield pd.DataFrame({"data": [
                    record_bytes(None if p is None else int(p), u, bytes(x), None if r is None else int(r), date)
                    for p, u, x, r in zip(ids[i:i + 500], part["url"][i:i + 500], part["payload"][i:i + 500], refers[i:i + 500])]})

    write_raw(rows.mapInPandas(records, "data binary"), path, RECORDS_PER_FILE)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every record of written archives, checked against its digests.

    (page_id, url, record_type, refers_to, payload_bytes, payload_digest, payload); a revisit
    carries no payload of its own.
    """
    ship_package(spark)
    number = re.compile(r"<urn:x-page:(-?\d+)>")

    def page(value: str | None) -> int | None:
        found = number.fullmatch(value or "")
        return int(found[1]) if found else None

    def records(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def frame(rows: list) -> pd.DataFrame:
            out = pd.DataFrame(rows, columns=names)
            return out.astype({"page_id": "Int64", "refers_to": "Int64"})

        for part in parts:
            for content in part["content"]:
                rows = []
                for f, payload in read_records(content):
                    rows.append((page(f["warc-record-id"]), f.get("warc-target-uri"), f["warc-type"],
                                 page(f.get("warc-refers-to")), int(f["http-content-length"]),
                                 f["warc-payload-digest"].removeprefix("sha1:"), payload))
                    if len(rows) == 500:
                        yield frame(rows)
                        rows = []
                yield frame(rows)

    names = ["page_id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload"]
    return read_raw(spark, path).mapInPandas(
        records, "page_id long, url string, record_type string, refers_to long, payload_bytes long, "
                 "payload_digest string, payload binary")
