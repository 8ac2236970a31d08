r"""WARC archives: write web records, and read archives back even when damaged.

Layout of the files written: one gzip member per record, as crawlers write
them. Spark's text writer stores the members; it ends every row with a line
separator, for which the zero byte serves, because a gzip member of under
16 MiB always ends with one (the top byte of its length field), so the writer
supplies the member's own last byte. Longer records continue in further members.

Reading salvages: each member is decompressed and checksummed, each record's
length, end mark and payload digest are checked. After a failed check the
reader looks for the next gzip member or ``WARC/`` version line that passes,
goes on from there, and reports the bytes between as a gap. It does the same inside
a member that holds several records. Of a member that is damaged or cut short, it
keeps the records whose payload digests are right.

Defined results: null payloads are empty; an empty table gives an empty
archive; records with equal payloads of at least ``MIN_REVISIT_BYTES`` are
stored once, the others refer to the one with the smallest id.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marigold.llm.frames import to_frame
from marigold.llm.tables import broadcast_if_small, stored
from marigold.session import new_workspace
from marigold.sources.raw import read_records

#: Payloads below this size are always stored: a reference would save nothing.
MIN_REVISIT_BYTES = 100
#: Aimed payload bytes per archive file. One task reads one file at a time as a whole.
FILE_BYTES = 64 << 20
#: Uncompressed bytes per gzip member; keeps the last byte of a member zero.
MEMBER_BYTES = (1 << 24) - 1

GZIP_START = b"\x1f\x8b\x08"
VERSION = b"WARC/1.1\r\n"
RECORD_START = re.compile(rb"WARC/\d\.\d\r\n")
RESTART = re.compile(rb"\x1f\x8b\x08|WARC/\d\.\d\r\n")
END = b"\r\n\r\n"
FOUND = (
    "path string, start long, end long, problem string, record_type string, record_id string, uri string, "
    "refers_to string, payload_bytes long, payload_digest string, payload binary"
)


def record_bytes(record_type: str, record_id: str, uri: str, digest: str, size: int, refers_to: str, body: bytes) -> bytes:
    """One WARC record holding an HTTP response; a revisit has only its headers."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % size
    block = http + (body if record_type == "response" else b"")
    lines = [
        ("WARC-Type", record_type),
        ("WARC-Record-ID", f"<{record_id}>"),
        ("WARC-Date", "1970-01-01T00:00:00Z"),
        ("WARC-Target-URI", re.sub(r"[\r\n]", "", uri)),
        ("WARC-Payload-Digest", f"sha256:{digest}"),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", str(len(block))),
    ]
    if record_type == "revisit":
        lines.insert(5, ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))
        lines.insert(6, ("WARC-Refers-To", f"<{refers_to}>"))
    head = "".join(f"{name}: {value}\r\n" for name, value in lines).encode()
    return VERSION + head + b"\r\n" + block + END


def gzip_members(record: bytes) -> bytes:
    """The record as gzip members, without the zero byte that ends the last."""
    members = b""
    for at in range(0, len(record), MEMBER_BYTES):
        pack = zlib.compressobj(6, zlib.DEFLATED, 31)
        members += pack.compress(record[at : at + MEMBER_BYTES]) + pack.flush()
    return members[:-1]


def with_digests(records: DataFrame) -> DataFrame:
    """``records`` with payload_bytes and payload_digest; null payloads become empty."""
    filled = records.withColumn("payload", F.coalesce("payload", F.lit(b"")))
    return filled.select("*", F.octet_length("payload").cast("long").alias("payload_bytes"), F.sha2("payload", 256).alias("payload_digest"))


def plan_revisits(records: DataFrame, digests: DataFrame) -> DataFrame:
    """Add record_type and refers_to to ``records``, which have their digests.

    ``digests`` holds record_id (unique, comparable), payload_bytes and
    payload_digest of the same records. Only digests that occur twice are joined
    back; payloads are shuffled only where these are too many to send to every
    executor, and then adaptive execution splits a digest that many records share."""
    firsts = (
        digests.where(F.col("payload_bytes") >= MIN_REVISIT_BYTES)
        .groupBy("payload_digest")
        .agg(F.min("record_id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
        .where("copies > 1")
        .drop("copies")
    )
    known = records.join(broadcast_if_small(firsts, "payload_digest"), "payload_digest", "left")
    again = F.col("record_id") != F.col("first_id")
    return known.select(
        *records.columns,
        F.when(again, "revisit").otherwise("response").alias("record_type"),
        F.when(again, F.col("first_id")).alias("refers_to"),
    )


def write_warc(records: DataFrame, path: str, id_prefix: str = "urn:record:") -> None:
    """Write ``records`` (record_id, uri, payload) as archives in a new folder."""

    @F.pandas_udf("binary")
    def member(kind: pd.Series, key: pd.Series, uri: pd.Series, digest: pd.Series, size: pd.Series, first: pd.Series, body: pd.Series) -> pd.Series:
        rows = zip(kind, key, uri, digest, size, first, body)
        return pd.Series(
            [gzip_members(record_bytes(k, id_prefix + i, u, d, n, f"{id_prefix}{r}", b or b"")) for k, i, u, d, n, r, b in rows],
            dtype=object,
        )

    records = with_digests(records)
    digests = records.select("record_id", "payload_bytes", "payload_digest")
    digests = stored(digests, f"{new_workspace(records.sparkSession, 'digests')}/all")
    total, rows = digests.select(F.sum("payload_bytes"), F.count(F.lit(1))).first()
    per_file = max(1, int(FILE_BYTES / max(1.0, (total or 0) / max(1, rows))))
    planned = plan_revisits(records, digests)
    members = planned.select(
        member(
            "record_type",
            F.col("record_id").cast("string"),
            F.coalesce("uri", F.lit("")),
            "payload_digest",
            "payload_bytes",
            F.coalesce(F.col("refers_to").cast("string"), F.lit("")),
            F.when(F.col("record_type") == "response", F.col("payload")),
        ).cast("string")
    )
    members.write.option("lineSep", "\0").option("maxRecordsPerFile", per_file).text(path)


def inflate(data: bytes, start: int, step: int = 65536) -> tuple[bytes, int, str]:
    """Content of the gzip member at ``start``, where it ends and what is wrong with
    it ('' if nothing). A damaged member gives what comes before the damage."""
    unpack = zlib.decompressobj(31)
    parts, at = [], start
    while not unpack.eof:
        piece = data[at : at + step]
        if not piece:
            return b"".join(parts), at, "member cut short"
        try:
            parts.append(unpack.decompress(piece))
        except zlib.error as error:
            # Once more in small steps, to get as close to the damage as possible.
            return inflate(data, start, 64) if step > 64 else (b"".join(parts), at, str(error))
        at += len(piece)
    return b"".join(parts), at - len(unpack.unused_data), ""


def parse_record(data: bytes, start: int) -> tuple[dict[str, str], bytes, int]:
    """Headers, payload and end of the record at ``start``; raises ValueError."""
    if not RECORD_START.match(data, start):
        raise ValueError("no version line")
    head_end = data.find(END, start)
    if head_end < 0:
        raise EOFError("headers cut short")
    lines = data[start:head_end].decode("utf-8", "replace").split("\r\n")[1:]
    headers = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
    if not headers.get("content-length", "").isdecimal():
        raise ValueError("no content length")
    body = head_end + 4
    end = body + int(headers["content-length"])
    if end + 4 > len(data):
        raise EOFError("record cut short")
    if data[end : end + 4] != END:
        raise ValueError("no end mark")
    block = data[body:end]
    if headers.get("content-type", "").startswith("application/http"):
        http, _, payload = block.partition(END)
        size = re.search(rb"(?i)\ncontent-length:\s*(\d+)", http)
        headers["payload-bytes"] = size[1].decode() if size else str(len(payload))
    else:
        payload = block
        headers["payload-bytes"] = str(len(payload))
    digest = headers.get("warc-payload-digest", "")
    if headers.get("warc-type") != "revisit":
        actual = hashlib.sha256(payload).hexdigest()
        if digest.startswith("sha256:"):
            if digest != f"sha256:{actual}":
                raise ValueError("payload digest differs")
            headers["checked"] = "yes"
        headers["warc-payload-digest"] = digest or f"sha256:{actual}"
    return headers, payload, end + 4


class Piece(NamedTuple):
    """A record, or what is wrong where one was expected."""

    problem: str | None
    headers: dict[str, str]
    payload: bytes


def records_in(content: bytes, complete: bool) -> tuple[list[Piece], int | None]:
    """Records and gaps of a decompressed member. Unless it is ``complete``, a record
    that goes on after its end is left out; its start is returned."""
    found: list[Piece] = []
    at, lost = 0, False
    while at < len(content):
        try:
            headers, payload, at = parse_record(content, at)
            found.append(Piece(None, headers, payload))
            lost = False
        except (ValueError, EOFError) as error:
            if isinstance(error, EOFError) and not complete and not lost:
                return found, at
            if not lost:
                found.append(Piece(str(error), {}, b""))
            lost = True
            restart = RECORD_START.search(content, at + 1)
            at = restart.start() if restart else len(content)
    return found, None


def read_member(data: bytes, start: int) -> tuple[list[Piece], int]:
    """Records and gaps of the gzip member at ``start``, and of further members if
    its last record goes on there; then where to go on."""
    content, end, problem = inflate(data, start)
    found, rest = records_in(content, complete=bool(problem))
    while rest is not None:
        content = content[rest:]
        more, after, problem = inflate(data, end) if data.startswith(GZIP_START, end) else (b"", end, "")
        if not more or RECORD_START.match(more):  # nothing of this record
            further, rest = records_in(content, complete=True)
            problem = ""
        else:
            content, end = content + more, after
            further, rest = records_in(content, complete=bool(problem))
        found += further
    if problem:
        # Before the damage, a version line would be this member's own, not compressed.
        member, record = data.find(GZIP_START, start + 1), RECORD_START.search(data, end)
        end = min([x for x in (member, record and record.start()) if x is not None and x >= 0], default=len(data))
        found = [p for p in found if p.headers.get("warc-type") != "revisit" and p.headers.get("checked")]
        found.append(Piece(problem, {}, b""))
    return found, end


def salvage(data: bytes) -> Iterator[tuple[int, int, str | None, dict[str, str], bytes]]:
    """(start, end, problem, headers, payload) of each record, in file order;
    gaps of unreadable bytes come with their problem and no headers. Records and gaps
    inside a gzip member have the place of that member."""
    at, lost_from, problem = 0, None, ""
    while at < len(data):
        try:
            if data.startswith(GZIP_START, at):
                found, end = read_member(data, at)
                if all(piece.problem for piece in found) and found:
                    raise ValueError(found[-1].problem)
            else:
                headers, payload, end = parse_record(data, at)
                found = [Piece(None, headers, payload)]
        except (ValueError, EOFError) as error:
            if lost_from is None:
                lost_from, problem = at, str(error)
            restart = RESTART.search(data, at + 1)
            at = restart.start() if restart else len(data)
            continue
        if lost_from is not None:
            yield lost_from, at, problem, {}, b""
            lost_from = None
        for piece in found:
            yield at, end, *piece
        at = end
    if lost_from is not None:
        yield lost_from, len(data), problem, {}, b""


def read_warc(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Records and gaps of all archives in a folder, gzip or plain.

    ``problem`` is null for records; for a gap it says which check failed, and
    ``start`` and ``end`` are the quarantined bytes. Without ``payloads`` the
    payload column is null (sizes and digests are still checked)."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, data in zip(batch["path"], batch["content"]):
                rows = []
                for start, end, problem, headers, payload in salvage(data):
                    size = headers.get("payload-bytes")
                    text = [headers.get(k) for k in ("warc-type", "warc-record-id", "warc-target-uri", "warc-refers-to")]
                    text = [x.strip("<>") if x else x for x in text]
                    digest = headers.get("warc-payload-digest", "").removeprefix("sha256:") or None
                    kept = payload if payloads and not problem else None
                    rows.append((name, start, end, problem, *text, int(size) if size else None, digest, kept))
                    if len(rows) == 1000:
                        yield to_frame(rows, FOUND)
                        rows = []
                yield to_frame(rows, FOUND)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("path", "content")
    return files.mapInPandas(read, FOUND)


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every web page, read the archives back and list what they hold.

    Returns page_id, payload_bytes, payload_digest, record_type and refers_to
    (the page whose stored payload a revisit repeats). Archives are written to
    a new folder under the shared checkpoint folder."""
    pages = read_records(spark, data_dir, "pages")
    path = f"{new_workspace(spark, 'warc')}/pages"
    records = pages.select(F.col("page_id").alias("record_id"), F.col("url").alias("uri"), F.col("html").cast("binary").alias("payload"))
    write_warc(records, path, "urn:page:")
    found = read_warc(spark, path, payloads=False).where("problem is null")
    return found.select(
        F.substring_index("record_id", ":", -1).cast("long").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.substring_index("refers_to", ":", -1).cast("long").alias("refers_to"),
    )
