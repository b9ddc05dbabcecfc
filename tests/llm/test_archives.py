"""Archives: whole round trips, and what is left of files that were damaged on purpose."""

import gzip
import hashlib
from collections import Counter, defaultdict

import pytest

from fareplane.llm import archives

SCHEMA = "page_id long, url string, html string, digest string, first string"


def made_up_pages() -> list[tuple]:
    """Invented pages: equal payloads on both sides of the size limit, nulls, and text that looks like a record."""
    long, short = "<p>é " * 40, "<p>short"
    inside = "x" * 90 + "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 0\r\n\r\n\r\n\r\n"
    rows = [(7, "http://a/7", long), (3, "http://a/3", long), (9, "http://a/9\r\nX: y", long), (4, None, short), (5, "http://a/5", short)]
    rows += [(6, "http://a/6", None), (8, "http://a/8", ""), (1, "http://a/1", inside), (2, "http://a/2", "\x1f\x8b\x08\0" * 50), (3, "http://a/3", "other" * 30)]
    rows += [(None, "http://a/0", long), (10, "http://a/10", "z" * 3_000_000), (11, "u", "y" * 100), (12, "u", "y" * 100), (13, "u", "y" * 99), (14, "u", "y" * 99)]
    return [(*r, "clash", None) for r in rows]


def test_pages_come_back_with_their_payloads(spark, tmp_path):
    rows, folder = made_up_pages(), str(tmp_path / "plain")
    archives.write_archives(spark.createDataFrame(rows, SCHEMA).repartition(3), folder)
    first = defaultdict(list)
    for page_id, _, html, *_ in rows:
        if page_id is not None and len((html or "").encode()) >= 100:
            first[html].append(page_id)
    want = Counter()
    for page_id, _, html, *_ in rows:
        payload, stored = (html or "").encode(), min(first.get(html) or [page_id], key=lambda x: (x is None, x))
        again = page_id is not None and page_id != stored
        urn = lambda x: None if x is None else f"<urn:page:{x}>"
        want[(urn(page_id), "revisit" if again else "response", urn(stored) if again else None, len(payload), f"sha256:{hashlib.sha256(payload).hexdigest()}", None if again else payload)] += 1
    got = archives.read_archives(spark, folder).where("fault is null").collect()
    assert Counter((r.record_id, r.record_type, r.refers_to, r.payload_bytes, r.payload_digest, None if r.payload is None else bytes(r.payload)) for r in got) == want
    assert archives.read_archives(spark, folder).where("fault is not null").count() == 0


def test_no_pages_give_no_records(spark, tmp_path):
    archives.write_archives(spark.createDataFrame([], SCHEMA), str(tmp_path / "none"))
    assert archives.read_archives(spark, str(tmp_path / "none")).collect() == []


def record(number: int, payload: bytes) -> bytes:
    digest = hashlib.sha256(payload).hexdigest()
    return f"WARC/1.0\r\nWARC-Record-ID: <r{number}>\r\nWARC-Payload-Digest: sha256:{digest}\r\nContent-Length: {len(payload)}\r\n\r\n".encode() + payload + b"\r\n\r\n"


@pytest.mark.parametrize("packed", [False, True])
@pytest.mark.parametrize("damage", ["flipped byte", "cut out", "junk between", "wrong length", "cut off end", "lost start"])
def test_damage_costs_only_the_records_that_it_touches(packed, damage):
    # Corrupted on purpose: each case breaks record 2 of five, the last one or the first one.
    records = [record(i, bytes([65 + i]) * 5000 + bytes(range(256))) for i in range(5)]
    if damage == "wrong length":
        records[2] = records[2].replace(b"Length: 5256", b"Length: 9999")
    parts = [gzip.compress(x) if packed else x for x in records]
    starts = [sum(map(len, parts[:i])) for i in range(6)]
    data, lost = bytearray(b"".join(parts)), {2}
    if damage == "flipped byte":
        data[starts[2] + len(parts[2]) // 2] ^= 255
    elif damage == "cut out":
        middle = starts[2] + len(parts[2]) // 2
        del data[middle : middle + 30]
    elif damage == "junk between":
        data[starts[2] : starts[2]], lost = b"WARC/1.0\r\njunk\x1f\x8b\x08", set()
    elif damage == "cut off end":
        del data[-10:]
        lost = {4}
    elif damage == "lost start":
        del data[:10]
        lost = {0}
    found = list(archives.salvage(memoryview(bytes(data))))
    assert [x.fields["warc-record-id"] for *_, x in found if not isinstance(x, str)] == [f"<r{i}>" for i in range(5) if i not in lost]
    assert sum(isinstance(x, str) for *_, x in found) == 1
    assert [start for start, *_ in found] == [0, *[end for _, end, _ in found[:-1]]] and found[-1][1] == len(data)


def test_a_very_long_record_spans_members():
    long, short = record(1, bytes(2 * archives.MEMBER_BYTES)), record(2, b"short")
    data = archives.packed(long) + archives.packed(short)
    assert data[-1] == 0
    assert [x.fields["warc-record-id"] for *_, x in archives.salvage(memoryview(data))] == ["<r1>", "<r2>"]
    exact = record(3, bytes(archives.MEMBER_BYTES - len(record(3, b"")) - 7))
    assert len(exact) == archives.MEMBER_BYTES
    assert [end for _, end, _ in archives.salvage(memoryview(archives.packed(exact)))] == [len(archives.packed(exact))]
