"""Web archives: pages written as WARC records and read back from them.

A payload longer than a segment is spread over several records: the first
carries segment number 1, ``continuation`` records name it as their origin. The
reader groups them by that origin, orders them by segment number, checks the
total length and removes the chunked transfer framing.

Pages with equal payloads are stored once. The page with the smallest id is a
``response``; the others are ``revisit`` records that refer to it by URL, date
and page id. Every record has an id of its own, also where a page id repeats.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator
from typing import BinaryIO

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlake.llm.files import attempt_name, locate, make_folder
from revlake.session import sized_broadcast, stored

SEGMENT_BYTES = 65_536
CHUNK_BYTES = 16_384
FILE_BYTES = 256 << 20
# Shorter payloads are always stored in full: a revisit record would not be smaller.
LEAST_SHARED_BYTES = 100
PAGE_URN = "urn:page:"

RECORDS = ("page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, "
           "origin string, segment int, total_length long, block binary, payload binary")


def chunked(payload: bytes) -> bytes:
    """A payload in chunked transfer framing."""
    parts = (payload[at:at + CHUNK_BYTES] for at in range(0, len(payload), CHUNK_BYTES))
    return b"".join(b"%x\r\n%s\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


def unchunked(body: bytes) -> bytes:
    """The payload of a body in chunked transfer framing; extensions and trailers are ignored."""
    parts, at = [], 0
    while True:
        end = body.index(b"\r\n", at)
        size = int(body[at:end].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        if body[end + 2 + size:end + 4 + size] != b"\r\n":
            raise ValueError("a chunk is cut short")
        parts.append(body[end + 2:end + 2 + size])
        at = end + 4 + size


def http_payload(block: bytes) -> bytes:
    """The payload of an HTTP response."""
    head, _, body = block.partition(b"\r\n\r\n")
    return unchunked(body) if re.search(rb"(?im)^transfer-encoding:\s*chunked", head) else body


def _record(kind: str, record_id: str, date: str, block: bytes, **fields: str | int | None) -> bytes:
    lines = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <{record_id}>", f"WARC-Date: {date}"]
    lines += [f"{k.replace('_', '-')}: {v}" for k, v in fields.items() if v is not None]
    return gzip.compress("\r\n".join([*lines, f"Content-Length: {len(block)}", "", ""]).encode("utf-8", "replace") + block + b"\r\n\r\n", 4, mtime=0)


def _uri(url: str | None) -> str | None:
    return re.sub(r"\s", "%20", url) if url else None


def page_records(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, first_url: str | None, date: str) -> Iterator[bytes]:
    """The records of one page: one revisit, or one response with as many continuations as it needs."""
    own = f"{PAGE_URN}{page_id}:{uuid.uuid4()}" if page_id is not None else f"urn:uuid:{uuid.uuid4()}"
    common = {"WARC_Target_URI": _uri(url), "WARC_Payload_Digest": f"sha256:{digest}",
              "Content_Type": "application/http;msgtype=response"}
    status = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    if refers_to is not None:
        yield _record("revisit", own, date, status + b"Content-Length: %d\r\n\r\n" % len(payload), **common,
                      WARC_Profile="http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                      WARC_Refers_To_Target_URI=_uri(first_url), WARC_Refers_To_Date=date, Refers_To_Page=refers_to)
        return
    block = status + b"Transfer-Encoding: chunked\r\n\r\n" + chunked(payload)
    parts = [block[at:at + SEGMENT_BYTES] for at in range(0, len(block), SEGMENT_BYTES)]
    yield _record("response", own, date, parts[0], **common, WARC_Segment_Number=1 if len(parts) > 1 else None)
    for n, part in enumerate(parts[1:], 2):
        yield _record("continuation", f"urn:uuid:{uuid.uuid4()}", date, part, WARC_Segment_Origin_ID=f"<{own}>", WARC_Segment_Number=n,
                      WARC_Segment_Total_Length=len(block) if n == len(parts) else None)


def read_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """The header fields, with lower-case names, and the block of each record."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError("not a WARC record")
        fields = {}
        while (line := stream.readline().rstrip(b"\r\n")):
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.strip().lower()] = value.strip()
        length = int(fields["content-length"])
        block = stream.read(length)
        if len(block) != length:
            raise ValueError("a record is cut short")
        yield fields, block


def _page(urn: str | None) -> int | None:
    urn = (urn or "").strip("<>")
    return int(urn[len(PAGE_URN):].split(":")[0]) if urn.startswith(PAGE_URN) else None


def write_archives(pages: DataFrame, folder: str, date: str = "2026-01-01T00:00:00Z") -> DataFrame:
    """Write each page as WARC records to ``folder``; return the files of successful tasks as ``(part, file)``.

    ``pages`` has ``page_id``, ``url`` and ``html``; null html is an empty
    payload. A page without an id is always a response. Repeated rows are
    written again. Other columns are ignored.
    """
    make_folder(folder)
    html = F.coalesce("html", F.lit(""))
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", html.alias("html"), F.sha2(html, 256).alias("digest"))
    first = stored(rows.where((F.octet_length("html") >= LEAST_SHARED_BYTES) & F.col("page_id").isNotNull()).groupBy("digest")
                   .agg(F.min(F.struct("page_id", "url")).alias("first"), F.max("page_id").alias("last")).where("first.page_id < last")
                   .select("digest", F.col("first.page_id").alias("first"), F.col("first.url").alias("first_url")), "warc-shared")
    placed = rows.join(sized_broadcast(first), "digest", "left").withColumn(
        "refers_to", F.when(F.col("page_id") != F.col("first"), F.col("first"))).drop("first")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, path = locate(folder)
        part, out, names = TaskContext.get().partitionId(), None, []
        for batch in batches:
            for row in batch.astype({"page_id": "Int64", "refers_to": "Int64"}).itertuples():
                if out is None:
                    names.append(attempt_name("pages", part, ".warc.gz"))
                    out = store.open_output_stream(f"{path}/{names[-1]}", compression=None)
                page_id, refers_to = (None if v is pd.NA else int(v) for v in (row.page_id, row.refers_to))
                for record in page_records(page_id, row.url, row.html.encode("utf-8", "replace"), row.digest, refers_to, row.first_url, date):
                    out.write(record)
                if out.tell() > FILE_BYTES:
                    out.close()
                    out = None
        if out is not None:
            out.close()
        # Named as objects, since an empty list would become a column of floats.
        yield pd.DataFrame({"part": part, "file": pd.Series([f"{folder}/{n}" for n in names], dtype=object)})

    return stored(placed.mapInPandas(write, "part long, file string"), "warc-files")


def read_archives(files: DataFrame, with_payload: bool = False) -> DataFrame:
    """One row per page of the listed archives, with its payload's length and digest, its record type and what it refers to.

    Each payload is checked against its recorded digest. ``with_payload`` adds
    the payload itself, null for revisits.
    """
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = [c.split()[0] for c in RECORDS.split(", ")]
        table = lambda rows: pd.DataFrame(rows, columns=columns).astype(
            {c: "Int64" for c in ("page_id", "payload_bytes", "refers_to", "segment", "total_length")})
        for batch in batches:
            for uri in batch["file"]:
                store, path = locate(uri)
                rows, held = [], 0
                with gzip.open(store.open_input_stream(path, compression=None)) as stream:
                    for fields, block in read_records(stream):
                        kind, page = fields["warc-type"], _page(fields["warc-record-id"])
                        digest = fields.get("warc-payload-digest", "").removeprefix("sha256:") or None
                        if "warc-segment-number" in fields:
                            total = fields.get("warc-segment-total-length")
                            rows.append((page, None, digest, kind, None, fields.get("warc-segment-origin-id", fields["warc-record-id"]),
                                         int(fields["warc-segment-number"]), int(total) if total else None, block, None))
                        elif kind == "revisit":
                            length = int(re.search(rb"(?im)^content-length:\s*(\d+)", block)[1])
                            rows.append((page, length, digest, kind, int(fields["refers-to-page"]), None, None, None, None, None))
                        elif kind == "response":
                            payload = checked(http_payload(block), digest)
                            rows.append((page, len(payload), digest, kind, None, None, None, None, None, payload if with_payload else None))
                        held += len(block)
                        if held > 16 << 20:
                            yield table(rows)
                            rows, held = [], 0
                yield table(rows)

    def join_segments(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("segment", ignore_index=True)
        block = b"".join(group["block"])
        if group["segment"].tolist() != list(range(1, len(group) + 1)) or len(block) != group["total_length"].max():
            raise ValueError(f"record {group['origin'][0]} lacks a segment")
        payload = checked(http_payload(block), group["payload_digest"][0])
        return group.head(1).assign(payload_bytes=len(payload), payload=payload if with_payload else None, block=None)

    records = stored(files.repartition(max(1, files.count()), "file").mapInPandas(read, RECORDS), "warc-records")
    whole = records.where("segment is null").unionByName(
        records.where("segment is not null").groupBy("origin").applyInPandas(join_segments, RECORDS))
    return whole.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", *["payload"] * with_payload)


def checked(payload: bytes, digest: str | None) -> bytes:
    """The payload, if it has the recorded digest."""
    if digest and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError("a payload doesn't match its digest")
    return payload
