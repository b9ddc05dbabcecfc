"""Web archives (WARC): pages written as records, and read back even from damaged files.

Every record is a gzip member of its own.  Spark's text writer puts them into files, so
archives are as safe against lost executors as any table.  A payload that is already
stored is written as a revisit: its headers only, and where to find it.

Reading checks every record: version line, headers, length, closing line breaks and
payload digest.  Where a check fails, the reader searches for the next place that
passes them all, goes on from there, and reports the bytes between as a gap.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareplane.llm.components import stored
from fareplane.llm.words import steps
from fareplane.session import new_run_dir

LINE, CLOSE = "\r\n", "\r\n\r\n"
VERSION_LINE = re.compile(rb"WARC/\d\.\d+\r\n")
#: Where a record can begin: at its version line, or as a gzip member.
BEGINNING = re.compile(VERSION_LINE.pattern + rb"|\x1f\x8b\x08")
HEADERS_END = re.compile(CLOSE.encode())
#: Most bytes that a gzip member holds: a member's last byte is then zero, which serves as Spark's line ending.
MEMBER_BYTES = (1 << 24) - 1
#: Longest headers, and bytes that are unpacked or passed on at once.
HEADER_BYTES, STEP_BYTES = 1 << 16, 1 << 20
#: Smaller payloads are always stored; payload aimed at for one archive file.
LEAST_SHARED, ARCHIVE_BYTES = 100, 32 << 20
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

SCHEMA = pa.schema([
    ("file", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("record_type", pa.string()), ("record_id", pa.string()),
    ("refers_to", pa.string()), ("uri", pa.string()), ("payload_digest", pa.string()), ("payload_bytes", pa.int64()),
    ("payload", pa.binary()), ("fault", pa.string()),
])


class Fault(Exception):
    """The check that a record fails."""


class Record(NamedTuple):
    """A sound record: where it ends, its named fields (lower case), its HTTP headers and its payload."""

    end: int
    fields: dict[str, str]
    http: dict[str, str]
    payload: memoryview


def _named_fields(head: bytes) -> dict[str, str]:
    """Header values by lower-case name; lines without a name, such as an HTTP status line, are under the empty name."""
    lines = re.sub(r"\r\n[ \t]+", " ", head.decode("utf-8", "replace")).split(LINE)
    return {name.strip().lower() if colon else "": value.strip() for name, colon, value in (x.partition(":") for x in lines)}


def _headers(data: memoryview, at: int) -> tuple[dict[str, str], int]:
    end = HEADERS_END.search(data, at, at + HEADER_BYTES)
    if not end:
        raise Fault("headers don't end")
    return _named_fields(bytes(data[at : end.start()])), end.end()


def _same(declared: str, payload: memoryview) -> bool:
    """Whether a payload has its declared digest; one by an unknown method can't be checked."""
    method, _, value = declared.lower().partition(":")
    if method not in ("sha1", "sha256"):
        return True
    made = hashlib.new(method, payload)
    return value.rstrip("=") in (made.hexdigest(), base64.b32encode(made.digest()).decode().lower().rstrip("="))


def read_record(data: memoryview, at: int) -> Record:
    """The record whose version line begins at ``at``; raises Fault at the first check that fails."""
    version = VERSION_LINE.match(data, at)
    if not version:
        raise Fault("no version line")
    fields, start = _headers(data, version.end())
    if "" in fields:
        raise Fault("malformed header")
    if not re.fullmatch("[0-9]{1,18}", fields.get("content-length", "")):
        raise Fault("no length")
    end = start + int(fields["content-length"])
    if bytes(data[end : end + 4]) != CLOSE.encode():
        raise Fault("not closed where its length says")
    http, payload = {}, data[start:end]
    if fields.get("content-type", "").startswith("application/http"):
        http, after = _headers(payload, 0)
        payload = payload[after:]
    if fields.get("warc-type") != "revisit" and not _same(fields.get("warc-payload-digest", ""), payload):
        raise Fault("payload differs from its digest")
    return Record(end + 4, fields, http, payload)


def _unpacked(data: memoryview, at: int) -> tuple[bytes, int]:
    """What the gzip member that begins at ``at`` holds, and where it ends."""
    unpacker, parts, upto = zlib.decompressobj(31), [], at
    try:
        while not unpacker.eof and upto < len(data):
            parts.append(unpacker.decompress(data[upto : upto + STEP_BYTES]))
            upto = min(upto + STEP_BYTES, len(data))
    except zlib.error as wrong:
        raise Fault("broken gzip member") from wrong
    if not unpacker.eof:
        raise Fault("gzip member is cut off")
    return b"".join(parts), upto - len(unpacker.unused_data)


def read_member(data: memoryview, at: int) -> Record:
    """The record in the gzip member that begins at ``at``, and in those after it while they are full."""
    inside, end = _unpacked(data, at)
    parts = [inside]
    while len(parts[-1]) == MEMBER_BYTES:
        more, end = _unpacked(data, end)
        parts.append(more)
    inside = b"".join(parts)
    record = read_record(memoryview(inside), 0)
    if record.end != len(inside):
        raise Fault("gzip member doesn't end with its record")
    return record._replace(end=end)


def packed(record: bytes) -> bytes:
    """A record as a gzip member, or several if it is very long."""
    parts = [record[i : i + MEMBER_BYTES] for i in range(0, len(record) + 1, MEMBER_BYTES)]
    return b"".join(gzip.compress(part, 6, mtime=0) for part in parts)


def salvage(data: memoryview) -> Iterator[tuple[int, int, Record | str]]:
    """Everything in an archive, in order: (start, end, record), or (start, end, fault) for a gap."""
    at, gap, fault = 0, None, ""
    while at < len(data):
        try:
            record = (read_member if data[at] == 0x1F else read_record)(data, at)
        except Fault as wrong:
            if gap is None:
                gap, fault = at, str(wrong)
            found = BEGINNING.search(data, at + 1)
            at = found.start() if found else len(data)
            continue
        if gap is not None:
            yield gap, at, fault
            gap = None
        yield at, record.end, record
        at = record.end
    if gap is not None:
        yield gap, len(data), fault


def _row(file: str, start: int, end: int, found: Record | str, payloads: bool) -> dict:
    row = {"file": file, "start": start, "end": end}
    if isinstance(found, str):
        return row | {"fault": found}
    named, revisit = found.fields, found.fields.get("warc-type") == "revisit"
    row |= {"record_type": named.get("warc-type"), "record_id": named.get("warc-record-id"), "uri": named.get("warc-target-uri")}
    if revisit:
        length = found.http.get("content-length", "")
        row |= {"refers_to": named.get("warc-refers-to"), "payload_digest": named.get("warc-payload-digest")}
        return row | {"payload_bytes": int(length) if re.fullmatch("[0-9]{1,18}", length) else None}
    row |= {"payload_digest": f"sha256:{hashlib.sha256(found.payload).hexdigest()}", "payload_bytes": len(found.payload)}
    return row | {"payload": bytes(found.payload)} if payloads else row


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """All records of the archive files in ``folder``, plain or of gzip members, and the gaps between them.

    Per record: ``file``, ``start`` and ``end`` (bytes), ``record_type``, ``record_id``, ``refers_to``, ``uri``,
    ``payload_digest`` and ``payload_bytes`` (of the full payload, also for a revisit, which has only
    headers), and ``payload`` unless ``payloads`` is false.  A gap has ``fault``, the first check that
    failed, and nothing else.  One task reads one file whole, so a file must be below Spark's limit of 2 GB.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch.column("path").to_pylist(), batch.column("content"), strict=True):
                rows, size = [], 0
                for start, end, found in salvage(memoryview(content.as_buffer())):
                    rows.append(_row(file, start, end, found, payloads))
                    size += 500 + len(rows[-1].get("payload") or b"")
                    if size >= STEP_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, SCHEMA)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, SCHEMA)

    files = spark.read.format("binaryFile").load(folder).select("path", "content")
    kinds = {pa.string(): "string", pa.int64(): "long", pa.binary(): "binary"}
    return files.mapInArrow(read, ", ".join(f"{x.name} {kinds[x.type]}" for x in SCHEMA))


def _page_urn(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), page_id.cast("string"), F.lit(">"))


def _record(first: Column) -> Column:
    """A page's record; a revisit if ``first`` names the page that stores its payload."""
    size = F.octet_length("html")
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{LINE}Content-Type: text/html; charset=utf-8{LINE}Content-Length: "), size.cast("string"), F.lit(CLOSE))
    length = F.octet_length(http) + F.when(first.isNull(), size).otherwise(0)
    now = F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    fields = {
        "WARC-Type": F.when(first.isNull(), "response").otherwise("revisit"),
        "WARC-Record-ID": _page_urn(F.col("page_id")),
        "WARC-Target-URI": F.regexp_replace("url", r"[\x00-\x20\x7F]", "%20"),
        "WARC-Date": now,
        "WARC-Payload-Digest": F.concat(F.lit("sha256:"), "digest"),
        "WARC-Profile": F.when(first.isNotNull(), SAME_PAYLOAD),
        "WARC-Refers-To": _page_urn(first),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": length.cast("string"),
    }
    # concat leaves a line null whose value is null, and concat_ws leaves out null lines.
    head = F.concat_ws(LINE, F.lit("WARC/1.1"), *[F.concat(F.lit(f"{name}: "), value) for name, value in fields.items()])
    return F.concat(head, F.lit(CLOSE), http, F.when(first.isNull(), F.col("html")).otherwise(""), F.lit(CLOSE))


def write_archives(pages: DataFrame, folder: str) -> None:
    """Write a record per row of ``pages`` (``page_id``, ``url``, ``html``) to new archive files in ``folder``.

    Of pages with the same payload of at least 100 bytes, the one with the smallest page_id is stored; the others
    are revisits of it.  A null html is an empty payload; a null url or page_id leaves out its header, and
    a page without page_id is always stored.  Rows that repeat the smallest page_id are stored each.
    """
    html = F.coalesce("html", F.lit(""))
    pages = pages.select(F.col("page_id").cast("long"), "url", html.alias("html"), F.sha2(html, 256).alias("digest"))
    run = new_run_dir(pages.sparkSession, "archives")
    keys = stored(pages.select("page_id", "digest", F.octet_length("html").alias("size")), run, "keys")
    shared = keys.where(F.col("size") >= LEAST_SHARED).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    again = keys.join(shared, "digest").where("page_id > first").select("page_id", "digest", "first").distinct()
    # Written first, its size is known: while revisits are few, Spark then joins them without a shuffle of the pages.
    again = stored(again, run, "revisits")
    files = 1 + int(keys.agg(F.sum("size")).first()[0] or 0) // ARCHIVE_BYTES

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches, "record"):
            members = [packed(x.as_buffer())[:-1] for x in batch.column("record")]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), pa.array(members, pa.binary())], names=["page_id", "member"])

    records = pages.join(again, ["page_id", "digest"], "left").select("page_id", _record(F.col("first")).alias("record"))
    members = records.mapInArrow(pack, "page_id long, member binary").repartition(files, "page_id")
    members.select(F.col("member").cast("string")).write.option("lineSep", "\0").text(folder)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page, read the archives back, and tell how each page is stored."""
    folder = f"{new_run_dir(spark, 'archives')}/pages"
    write_archives(spark.read.parquet(f"{tables_dir}/pages.parquet"), folder)
    page = lambda urn: F.regexp_extract(urn, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")
    return read_archives(spark, folder, payloads=False).where("fault IS NULL").select(
        page("record_id").alias("page_id"), "payload_bytes", F.substring_index("payload_digest", ":", -1).alias("payload_digest"),
        "record_type", page("refers_to").alias("refers_to"),
    )
