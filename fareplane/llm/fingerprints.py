"""Document fingerprints from closed syncmers.

A 16-byte piece of text is an anchor when the smallest of its 8-byte inner pieces
(by hash) is its first or its last.  That depends on the piece alone, so equal
passages hold the same anchors at the same distances wherever they stand.  A
fingerprint keeps the anchors with the smallest hashes of the whole text and where they
stand.  Two texts are alike as far as their fingerprints hold the same anchors in the same order.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareplane.llm.words import mix, steps, utf8

INNER, OUTER = 8, 16
#: Anchors in a fingerprint.
KEPT = 64
#: An anchor in a fingerprint is 64 bits: its hash, then the position where it first stands.
POSITION_BITS = np.uint64(32)


def anchors(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte positions and hashes of all anchors, and where each text's anchors begin.

    Positions count from the text's first byte.  A text without an anchor has its
    whole text as one at position 0; an empty text has none.
    """
    data, bounds = utf8(column)
    n = len(data) - OUTER + 1
    at, found = np.empty(0, np.int64), np.empty(0, np.uint64)
    if n > 0:
        inner = mix(np.ndarray((len(data) - INNER + 1,), "<u8", np.ascontiguousarray(data), strides=(1,)).astype(np.uint64))
        span = OUTER - INNER + 1
        low = np.minimum(inner[:-1], inner[1:])
        low = np.minimum(low[:-2], low[2:])
        low = np.minimum(low[:-4], low[4:])
        low = np.minimum(low[:-1], inner[span - 1 :])
        at = np.flatnonzero((inner[:n] == low) | (inner[span - 1 :] == low))
        row = np.searchsorted(bounds, at, "right") - 1
        at = at[at + OUTER <= bounds[row + 1]]
        found = mix(inner[at] * np.uint64(3) + inner[at + OUTER - INNER])
    first = np.searchsorted(at, bounds)
    bare = np.flatnonzero((np.diff(first) == 0) & (np.diff(bounds) > 0))
    if len(bare):
        whole = [int.from_bytes(hashlib.blake2b(data[bounds[i] : bounds[i + 1]].tobytes(), digest_size=8).digest()) for i in bare.tolist()]
        at = np.insert(at, first[bare], bounds[bare])
        found = np.insert(found, first[bare], np.array(whole, np.uint64))
        first = np.searchsorted(at, bounds)
    return at - np.repeat(bounds[:-1], np.diff(first)), found, first


def fingerprints(column: pa.Array) -> list[np.ndarray]:
    """Each text's anchors with the smallest hashes, in order of hash: 32 bits of hash, 32 of first byte position."""
    at, found, first = anchors(column)
    short, prints = found >> POSITION_BITS, []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        hashes, own = np.unique(short[a:b], return_index=True)
        prints.append(hashes[:KEPT] << POSITION_BITS | at[a + own[:KEPT]].astype(np.uint64))
    return prints


def _in_order(places: list[int]) -> int:
    """Length of the longest rising subsequence."""
    ends: list[int] = []
    for place in places:
        at = bisect_left(ends, place)
        ends[at : at + 1] = [place]
    return len(ends)


def likeness(one: np.ndarray, other: np.ndarray) -> float:
    """Share of content that two texts have in common and in the same order, 0 to 1, from their fingerprints.

    Estimates twice the common anchors over the anchors of both.  Inserted or removed text shifts positions
    but keeps their order; an anchor that stands elsewhere in the other text doesn't count.  Two
    empty texts are alike.
    """
    if not len(one) or not len(other):
        return float(len(one) == len(other))
    a, b = one >> POSITION_BITS, other >> POSITION_BITS
    either = np.union1d(a, b)
    # Beyond the smallest hashes, a full fingerprint can't tell whether its text holds an anchor.
    if max(len(a), len(b)) >= KEPT:
        either = either[:KEPT]
    both, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    seen = np.searchsorted(both, either[-1], "right")
    place = np.uint64((1 << 32) - 1)
    order = np.argsort(one[i[:seen]] & place)
    common = _in_order((other[j[:seen]] & place)[order].tolist())
    return 2 * common / (len(either) + int(seen))


def anchor_rows(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: doc_id with the byte positions and hashes of its anchors, in order."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches):
            at, found, first = anchors(batch.column("text"))
            lists = [pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(x)) for x in (at, found.view(np.int64))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *lists], names=["doc_id", "positions", "hashes"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, positions array<long>, hashes array<long>")


def with_next(docs: DataFrame) -> DataFrame:
    """Deal doc_id and text into ranges of ids, each ending with the row that follows it.

    Range bounds are found by sampling and need not be ids of ``docs``.  The first row of
    each range is copied into the range before (``guest``), the very first row into the last.
    Partitions are sorted by range, guest, doc_id (null first) and text.
    """
    spark = docs.sparkSession
    parts = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    edges = rows.select("doc_id").where("doc_id is not null").approxQuantile("doc_id", [i / parts for i in range(parts)], 0.1 / parts)
    head = rows.where("doc_id is null").select(F.min("text").alias("text")).where("text is not null")
    bounds = np.unique(np.array([min(int(e), (1 << 63) - 1) for e in edges], np.int64))
    nulls = not head.isEmpty()
    ranges = F.pandas_udf(lambda ids: pd.Series(np.searchsorted(bounds, ids, "right")), "long")
    main = rows.withColumn("part", F.when(F.col("doc_id").isNull(), 0).otherwise(ranges(F.coalesce("doc_id", F.lit(0))))).withColumn("guest", F.lit(False))
    lowest = {r.part: r.doc_id for r in main.groupBy("part").agg(F.min("doc_id").alias("doc_id")).collect()}
    order = sorted(lowest)
    ends = [(lowest[part], order[i - 1]) for i, part in enumerate(order) if i or not nulls]
    edge = F.broadcast(spark.createDataFrame(ends, "doc_id long, part long"))
    guests = rows.join(edge, "doc_id").groupBy("doc_id", "part").agg(F.min("text").alias("text"))
    if nulls:
        guests = guests.unionByName(head.select(F.lit(None).cast("long").alias("doc_id"), "text", F.lit(order[-1]).cast("long").alias("part")))
    return main.unionByName(guests.withColumn("guest", F.lit(True))).repartition("part").sortWithinPartitions("part", "guest", "doc_id", "text")


def compare_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every text and its edited text, and compare it with that and with the next text.

    The edit replaces the last quarter (floor) of a text's characters by the first as
    many of the next row's, in order of doc_id, null first, then text; the first row
    follows the last.  A null text is empty.  Repeated rows follow each other; a lone
    row follows itself.  Other columns are ignored; no rows give no rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = None
        for batch in steps(batches):
            if waiting is not None:
                batch = pa.Table.from_batches([waiting, batch]).combine_chunks().to_batches()[0]
            waiting = batch.slice(batch.num_rows - 1)
            texts = batch.column("text").to_pylist()
            guest, part = batch.column("guest").to_pylist(), batch.column("part").to_pylist()
            own = [i for i in range(len(texts) - 1) if not guest[i] and part[i] == part[i + 1]]
            if not own:
                continue
            edited = []
            for i in own:
                cut = len(texts[i]) // 4
                edited.append(texts[i][: len(texts[i]) - cut] + texts[i + 1][:cut])
            prints, others = fingerprints(batch.column("text")), fingerprints(pa.array(edited, pa.large_string()))
            text_of = lambda p: p.astype(">u8").tobytes().hex()
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(pa.array(own)),
                    pa.array([len(texts[i]) for i in own], pa.int64()),
                    pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited]),
                    pa.array([text_of(prints[i]) for i in own]),
                    pa.array([text_of(p) for p in others]),
                    pa.array([likeness(prints[i], p) for i, p in zip(own, others, strict=True)]),
                    pa.array([likeness(prints[i], prints[i + 1]) for i in own]),
                ],
                names=["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"],
            )

    schema = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    if docs.isEmpty():
        return docs.sparkSession.createDataFrame([], schema)
    return with_next(docs).mapInArrow(run, schema)


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint every document, its edited text and its neighbour."""
    return compare_edits(spark.read.parquet(f"{tables_dir}/documents.parquet"))
