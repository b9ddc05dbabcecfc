"""Link documents whose sets of word shingles overlap by three quarters or more, exactly.

Two sets of r and s shingles with a Jaccard similarity of 0.75 differ in at most
(r + s) / 7 shingles.  Shingles are dealt to numbered segments by their hash, as many
as suit a band of set sizes.  Each differing shingle spoils one segment at most, so
similar sets agree on all but that many segments.

* A set signs only its cheapest segments, one more than may be spoiled: those whose
  content is rarest in the corpus.  Every set ranks segments alike, so two similar
  sets sign at least one in common, and passages that many documents share are hardly
  ever signed.
* Sets of 3 to 6 shingles may differ in one.  They have a single segment, and sign it
  and each of its one-deletion neighbours.

Equal sets form one class.  Classes with a common signature are compared: first by the
parity of their shingles in numbered slots, which never shows more differences than there
are, and then by the shingles themselves.  The classes
of a large group are first compared with a few of them; only those that are still apart
then meet each other.  That settles the components.  Every link lies within one, so links
are counted by comparing all classes of each component, block by block.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareplane.llm.components import components, stored
from fareplane.llm.words import mix, shingle_sets, steps, word_hashes
from fareplane.session import new_run_dir

#: Bits of a signature that name its corpus counter, and counters that travel together.
COUNTER_BITS, SLICE_BITS = 19, 15
#: Signatures a task holds before it passes them on, and those merged in one task.
HELD, MERGED = 2_000_000, 8_000_000
SLOTS = 1024
#: Times that each bucket is compared with one of its classes, before all that are still apart are.
TURNS = 3
#: Largest buckets that each class names, so that pairs with many in common meet once.
NAMED = 4
#: Ids (8 bytes each) that may be sent to every executor; more are joined by a shuffle.
SENT_IDS = 4_000_000
#: Classes, and shingles, of one component that stand in a block on average at most.
BLOCK_CLASSES, BLOCK_SHINGLES = 256, 2_000_000
#: Shingles whose holders are multiplied at once.
_WIDTH = 8192

_SEGMENT = np.uint64(0xE7037ED1A0B428DB)


def _band_seed(band: int) -> np.uint64:
    return np.uint64((band + 1) * 0xA0761D6478BD642F % (1 << 64))


def _class(shingles: np.ndarray) -> int:
    """One number for equal sets."""
    return int(mix(np.array([mix(shingles).sum() + np.uint64(len(shingles))], np.uint64)).view(np.int64)[0])


def _bands(n: int) -> Iterator[tuple[int, int]]:
    """The size bands where a set of n shingles meets others, with the largest partner in each."""
    most = 4 * n // 3
    band = max(0, ((n // 7).bit_length() - 1) // 2) if n >= 7 else -1
    top = 7 * 4 ** (band + 1)
    if n >= 7:
        yield band, min(most, top - 1)
    if most >= top:
        yield band + 1, most


def _segments(shingles: np.ndarray, spread: np.ndarray, band: int) -> tuple[np.ndarray, np.ndarray]:
    """Signature and number of each segment of a sorted set that is not empty."""
    number = shingles >> np.uint64(60 - 2 * band)
    first = np.flatnonzero(np.concatenate([[True], number[1:] != number[:-1]]))
    return mix(np.add.reduceat(spread, first) + number[first] * _SEGMENT + _band_seed(band)), number[first]


def signatures(shingles: np.ndarray, counters: np.ndarray) -> np.ndarray:
    """What a set signs, given how often each counter's signatures occur in the corpus."""
    n, spread, out = len(shingles), mix(shingles + _SEGMENT), []
    if 3 <= n <= 6:
        out.append(mix(np.append(spread.sum() - spread, spread.sum())))
    for band, partner in _bands(n) if n >= 6 else ():
        own, number = _segments(shingles, spread, band)
        spoiled = (n + partner) // 7
        cost = counters[own >> np.uint64(64 - COUNTER_BITS)].astype(np.uint64) << np.uint64(32) | own >> np.uint64(32)
        out.append(own[np.argsort(cost, kind="stable")[: spoiled + 1]])
        if len(own) <= spoiled:
            empty = np.setdiff1d(np.arange(len(own) + spoiled + 1, dtype=np.uint64), number)[: spoiled + 1 - len(own)]
            out.append(mix(empty * _SEGMENT + _band_seed(band)))
    return np.concatenate(out) if out else np.empty(0, np.uint64)


def _parity(sets: list[np.ndarray]) -> pa.Array:
    """Per set, SLOTS bits: whether an odd number of its shingles fall on each slot."""
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    slot = (np.concatenate(sets) & np.uint64(SLOTS - 1)).astype(np.int64)
    odd = np.bincount(row * SLOTS + slot, minlength=len(sets) * SLOTS).astype(np.uint8) & 1
    longs = np.packbits(odd).view(np.int64)
    return pa.ListArray.from_arrays(pa.array(np.arange(len(sets) + 1, dtype=np.int32) * (SLOTS // 64)), pa.array(longs))


def _wide_parity(shingles: np.ndarray) -> list[int] | None:
    """The same in at least twice as many slots as shingles, where SLOTS are too few to tell."""
    if 2 * len(shingles) <= SLOTS:
        return None
    slots = 1 << (2 * len(shingles) - 1).bit_length()
    odd = np.bincount((shingles & np.uint64(slots - 1)).astype(np.int64), minlength=slots).astype(np.uint8) & 1
    return np.packbits(odd).view(np.int64).tolist()


def _sets(batch: pa.RecordBatch) -> list[np.ndarray]:
    return shingle_sets(word_hashes(batch.column("text")))


def _survey(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Class, size and parity of every row's set; then this task's corpus counters, in slices."""
    counters = np.zeros(1 << COUNTER_BITS, np.int64)
    names = ["doc_id", "n", "class", "parity", "wide", "slice", "counts"]
    for batch in steps(batches):
        sets = _sets(batch)
        for s in sets:
            spread = mix(s + _SEGMENT)
            for band, _ in _bands(len(s)) if len(s) >= 6 else ():
                np.add.at(counters, _segments(s, spread, band)[0] >> np.uint64(64 - COUNTER_BITS), 1)
        none = pa.nulls(len(sets))
        columns = [batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), pa.array([_class(s) for s in sets], pa.int64()), _parity(sets), pa.array(map(_wide_parity, sets), pa.list_(pa.int64())), none.cast(pa.int64()), none.cast(pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, names=names)
    parts = counters.reshape(-1, 1 << SLICE_BITS)
    none, lists = pa.nulls(len(parts), pa.int64()), pa.nulls(len(parts), pa.list_(pa.int64()))
    blobs = pa.array([pa.compress(p.tobytes(), "zstd", asbytes=True) for p in parts], pa.binary())
    yield pa.RecordBatch.from_arrays([none, none, none, lists, lists, pa.array(range(len(parts)), pa.int64()), blobs], names=names)


def _slice_sum(table: pa.Table) -> pa.Table:
    size = 8 << SLICE_BITS
    total = sum(np.frombuffer(pa.decompress(b.as_py(), size, "zstd", asbytes=True), np.int64) for b in table.column("counts"))
    return pa.table({"slice": [table.column("slice")[0].as_py()], "counts": [total.tobytes()]})


def _signed(parts: int, counters: np.ndarray):
    """An Arrow function that signs every row and passes signatures on by part, compressed."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, int]] = []
        size = 0

        def flush() -> pa.RecordBatch:
            sign = np.concatenate([s for s, _ in held])
            group = np.repeat(np.array([c for _, c in held], np.int64), [len(s) for s, _ in held])
            part = (sign % np.uint64(parts)).astype(np.int64)
            order = np.lexsort((group, sign, part))
            cuts = np.searchsorted(part[order], np.arange(parts + 1))
            rows = []
            for p in np.flatnonzero(np.diff(cuts)).tolist():
                at = order[cuts[p] : cuts[p + 1]]
                classes, index = np.unique(group[at], return_inverse=True)
                blobs = (np.diff(sign[at], prepend=np.uint64(0)), index.astype(np.uint32), classes)
                rows.append((p, len(at), len(classes), *(pa.compress(x.tobytes(), "zstd", asbytes=True) for x in blobs)))
            held.clear()
            kinds = [pa.int64()] * 3 + [pa.binary()] * 3
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names=["part", "n", "m", "signs", "at", "classes"])

        for batch in steps(batches):
            for s in _sets(batch):
                sign = signatures(s, counters)
                if len(sign):
                    held.append((sign, _class(s)))
                    size += len(sign)
            if size >= HELD:
                yield flush()
                size = 0
        if held:
            yield flush()

    return run


def _meetings(table: pa.Table) -> pa.Table:
    """Classes that share a signature: the bucket and each class in it.

    A bucket is numbered by its classes, so buckets with the very same ones are one.
    """
    signs, groups = [], []
    for r in table.to_pylist():
        get = lambda name, n, kind: np.frombuffer(pa.decompress(r[name], n * np.dtype(kind).itemsize, "zstd", asbytes=True), kind)
        signs.append(np.cumsum(get("signs", r["n"], np.uint64), dtype=np.uint64))
        groups.append(get("classes", r["m"], np.int64)[get("at", r["n"], np.uint32)])
    sign, group = np.concatenate(signs), np.concatenate(groups)
    order = np.lexsort((group, sign))
    sign, group = sign[order], group[order]
    new = np.concatenate([[True], (sign[1:] != sign[:-1]) | (group[1:] != group[:-1])])
    sign, group = sign[new], group[new]
    first = np.flatnonzero(np.concatenate([[True], sign[1:] != sign[:-1]]))
    size = np.diff(np.append(first, len(sign)))
    content = np.add.reduceat(mix(group.view(np.uint64)), first)
    shared = np.flatnonzero(size > 1)
    shared = shared[np.unique(content[shared], return_index=True)[1]]
    at = np.repeat(first[shared], size[shared]) + np.arange(size[shared].sum()) - np.repeat(np.cumsum(size[shared]) - size[shared], size[shared])
    return pa.table({"bucket": np.repeat(content[shared], size[shared]).view(np.int64), "class": group[at]})


def _differ(a: str, b: str) -> Column:
    """Slots of different parity, which are never more than the shingles that differ."""
    return reduce(Column.__add__, (F.bit_count(F.col(f"{a}.parity")[i].bitwiseXOR(F.col(f"{b}.parity")[i])) for i in range(SLOTS // 64)))


def _may_link(a: str, b: str) -> Column:
    """Whether sizes and parities leave room for a similarity of 0.75."""
    n, m = F.col(f"{a}.n"), F.col(f"{b}.n")
    return (4 * n >= 3 * m) & (4 * m >= 3 * n) & (7 * _differ(a, b) <= n + m)


def _still_may(pairs: DataFrame, known: DataFrame) -> DataFrame:
    """Those pairs of classes (one, other, ...) whose wide parities leave room too; only long texts have them."""
    long = known.where("wide is not null").select("class", "n", "wide")
    left, right = (long.select(F.col("class").alias(end), F.struct("n", "wide").alias(f"{end}_long")) for end in ("one", "other"))
    n, m, wide, other = (F.col(c) for c in ("one_long.n", "other_long.n", "one_long.wide", "other_long.wide"))
    slots = F.least(F.size(wide), F.size(other))
    xor = lambda x, y: x.bitwiseXOR(y)
    folded = lambda x: F.when(F.size(x) > slots, F.zip_with(F.slice(x, 1, slots), F.slice(x, slots + 1, slots), xor)).otherwise(x)
    widely = F.aggregate(F.zip_with(folded(wide), folded(other), xor), F.lit(0), lambda total, x: total + F.bit_count(x))
    told = wide.isNull() | other.isNull() | (7 * widely <= n + m)
    return pairs.join(left, "one", "left").join(right, "other", "left").where(told).select(*pairs.columns)


def _closest(apart: DataFrame, known: DataFrame, turn: int) -> DataFrame:
    """Pairs that are likely to join components: one for each class that meets another component.

    Each bucket compares its classes with one of them, another each turn; of all that a
    class is compared with, the closest by parity is kept.
    """
    chosen = F.min_by(F.struct("class", "root"), F.xxhash64("class", "bucket", F.lit(turn)))
    hubs = apart.groupBy("bucket").agg(chosen.alias("hub"), F.min("root").alias("low"), F.max("root").alias("high")).where("low != high")
    met = apart.join(hubs, "bucket").where("root != hub.root").select("class", F.col("hub.class").alias("hub")).distinct()
    short = known.select("class", "n", "parity")
    near = met.join(short.alias("x"), "class").join(short.withColumnRenamed("class", "hub").alias("y"), "hub").where(_may_link("x", "y"))
    near = _still_may(near.select(F.col("hub").alias("one"), F.col("class").alias("other"), _differ("x", "y").alias("apart")), known)
    return near.groupBy("other").agg(F.min_by("one", "apart").alias("one")).select("one", "other")


def _meeting_pairs(apart: DataFrame, known: DataFrame) -> DataFrame:
    """Pairs of classes (one, other) that share a bucket, are in different components and may link.

    Two classes may share many buckets.  Each names its largest ones; a pair that has
    some of these in common meets in one of them only.
    """
    sizes = apart.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.count("*").alias("size")).where("low != high").select("bucket", "size")
    left = apart.join(sizes, "bucket")
    place = F.row_number().over(Window.partitionBy("class").orderBy(F.desc("size"), "bucket"))
    named = left.withColumn("place", place).where(F.col("place") <= NAMED).groupBy("class").agg(F.collect_list("bucket").alias("named"))
    left = left.select("bucket", "class", "root").join(known.select("class", "n", "parity").join(named, "class"), "class")
    x, y = left.alias("x"), left.alias("y")
    apart_still = (F.col("x.bucket") == F.col("y.bucket")) & (F.col("x.class") < F.col("y.class")) & (F.col("x.root") != F.col("y.root"))
    here = F.coalesce(F.array_min(F.array_intersect("x.named", "y.named")), F.col("x.bucket")) == F.col("x.bucket")
    return x.join(y, apart_still & _may_link("x", "y") & here).select(F.col("x.class").alias("one"), F.col("y.class").alias("other"))


def _shingles(docs: DataFrame, classes: DataFrame, folder: str, name: str) -> DataFrame:
    """Class and shingles of the rows that hold a first_id of ``classes``: each class once a task, and perhaps others."""
    ids = stored(classes.select(F.col("first_id").alias("wanted_id")).distinct(), folder, f"{name}-ids")
    ids = F.broadcast(ids) if ids.count() <= SENT_IDS else ids

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in steps(batches):
            new = {c: s for s in _sets(batch) if (c := _class(s)) not in seen}
            seen.update(new)
            yield pa.RecordBatch.from_arrays([pa.array(new, pa.int64()), pa.array([s.tobytes() for s in new.values()], pa.binary())], names=["class", "shingles"])

    texts = docs.join(ids, docs["doc_id"].eqNullSafe(F.col("wanted_id")), "left_semi").select("text")
    return texts.mapInArrow(pack, "class long, shingles binary")


def _verified(pairs: DataFrame, docs: DataFrame, classes: DataFrame, folder: str, name: str) -> DataFrame:
    """Those pairs of classes (one, other) whose sets are really similar."""
    pairs = stored(pairs, folder, f"{name}-pairs")
    wanted = pairs.select(F.col("one").alias("class")).union(pairs.select("other")).distinct()
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = []
            for a, b in zip(batch.column("a"), batch.column("b"), strict=True):
                a, b = (np.frombuffer(x.as_buffer(), np.uint64) for x in (a, b))
                both = len(np.intersect1d(a, b, assume_unique=True))
                good.append(100 * both >= 75 * (len(a) + len(b) - both))
            yield batch.select(["one", "other"]).filter(pa.array(good, pa.bool_()))
            a = b = batch = None
            pa.default_memory_pool().release_unused()  # the sets of a batch may take much of a worker's memory

    sets = stored(_shingles(docs, classes.join(wanted, "class", "left_semi"), folder, name), folder, f"{name}-sets")
    joined = pairs.join(sets.toDF("one", "a"), "one").join(sets.toDF("other", "b"), "other")
    return stored(joined.select("one", "other", "a", "b").mapInArrow(compare, "one long, other long"), folder, f"{name}-links")


def _similar(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Which of the sets numbered ``left`` have a similarity of 0.75 or more with which of ``right``."""
    size = np.array([len(s) for s in sets])
    _, place, holders = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = holders[place] > 1
    owner, column = np.repeat(np.arange(len(sets)), size)[shared], (np.cumsum(holders > 1) - 1)[place[shared]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    both = np.zeros((len(left), len(right)))
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, _WIDTH):
        a, b = np.searchsorted(column, (start, start + _WIDTH))
        holds = np.zeros((len(sets), min(_WIDTH, int(column[-1]) + 1 - start)), np.float32)
        holds[owner[a:b], column[a:b] - start] = 1
        both += holds[left] @ holds[right].T
    return 100 * both >= 75 * (size[left][:, None] + size[right] - both)


def _count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Classes with the number of rows of other classes that are similar, for each pair of blocks (x, y) of a component.

    Rows of one pair of blocks follow each other.
    """
    pair, held = None, {}
    found: list[tuple[np.ndarray, np.ndarray]] = []

    def count() -> None:
        names, (blocks, rows, sets) = np.array(list(held), np.int64), zip(*held.values(), strict=True)
        blocks, rows = np.array(blocks), np.array(rows, np.int64)
        left, right = (np.flatnonzero(blocks == b) for b in pair[1:])
        like = _similar(sets, left, right)
        if pair[1] == pair[2]:
            np.fill_diagonal(like, False)
        else:
            found.append((names[right], rows[left] @ like))
        found.append((names[left], like @ rows[right]))

    def counted() -> pa.RecordBatch:
        columns = [pa.array(np.concatenate([np.empty(0, np.int64), *x])) for x in (zip(*found, strict=True) if found else ((), ()))]
        found.clear()
        return pa.RecordBatch.from_arrays(columns, names=["class", "links"])

    for batch in batches:
        columns = [batch.column(c).to_pylist() for c in ("root", "x", "y", "class", "block", "rows")]
        for root, x, y, name, block, rows, shingles in zip(*columns, batch.column("shingles"), strict=True):
            if (root, x, y) != pair:
                if len(held) > 1:
                    count()
                pair, held = (root, x, y), {}
            if name not in held:
                held[name] = block, rows, np.frombuffer(shingles.as_py(), np.uint64)
        yield counted()
    if len(held) > 1:
        count()
        yield counted()


def _links(docs: DataFrame, member: DataFrame, folder: str) -> DataFrame:
    """For each class with links: how many rows of other classes are similar to it.

    All classes of a component meet.  Those of a large one are dealt to blocks, and
    every two blocks are compared in a task of their own.
    """
    groups = member.groupBy("root").agg(F.count("*").alias("m"), F.sum("n").alias("total")).where("m > 1")
    blocks = F.ceil(F.greatest(F.col("m") / BLOCK_CLASSES, F.col("total") / BLOCK_SHINGLES))
    placed = member.join(groups, "root").select("class", "first_id", "root", "rows", blocks.alias("blocks"))
    placed = stored(placed.withColumn("block", F.pmod(F.xxhash64("class"), "blocks")), folder, "placed")
    met = _shingles(docs, placed, folder, "placed").join(placed, "class").withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    met = met.select("root", F.least("block", "other").alias("x"), F.greatest("block", "other").alias("y"), "class", "block", "rows", "shingles")
    found = met.repartition("root", "x", "y").sortWithinPartitions("root", "x", "y").mapInArrow(_count_links, "class long, links long")
    return found.groupBy("class").agg(F.sum("links").alias("links"))


def near_duplicates(docs: DataFrame, count_links: bool = True) -> DataFrame:
    """Per row: doc_id, n_shingles, component_id and, with ``count_links``, n_links.

    Shingles are 5 words, or all words of a shorter text; case (A-Z) is ignored.  Rows
    whose sets have a Jaccard similarity of 0.75 or more are linked, and component_id is
    the smallest doc_id that links lead to; n_links counts the other rows that a row is
    linked with, equal texts included.  A null or wordless text has no shingles and
    no links.  Repeated rows are equal texts like any other.  A null doc_id stays null and
    never is a component's smallest, but its text links as others do; where a component
    has no doc_id at all, component_id is null.  Other columns are ignored.
    """
    return _grouped(docs, count_links).drop("class", "root")


def _grouped(docs: DataFrame, count_links: bool) -> DataFrame:
    """The columns of ``near_duplicates``, then each row's class and its component's root (null without shingles)."""
    spark = docs.sparkSession
    folder = new_run_dir(spark, "near-duplicates")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    survey = stored(docs.mapInArrow(_survey, "doc_id long, n long, class long, parity array<long>, wide array<long>, slice long, counts binary"), folder, "survey")
    rows = survey.where("slice is null").select("doc_id", "n", "class")
    slices = survey.where("slice is not null").select("slice", "counts").groupBy("slice").applyInArrow(_slice_sum, "slice long, counts binary").orderBy("slice").collect()
    if not slices:
        none = rows.select("doc_id", F.col("n").alias("n_shingles"), F.col("doc_id").alias("component_id"), "class", F.lit(None).cast("long").alias("root"))
        return none.withColumn("n_links", F.lit(0).cast("long")) if count_links else none
    counters = np.concatenate([np.frombuffer(r.counts, np.int64) for r in slices])
    counters = np.minimum(counters, (1 << 32) - 1).astype(np.uint32)
    classes = survey.where("n > 0").groupBy("class").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("rows"), F.first("n").alias("n"), F.first("parity").alias("parity"), F.first("wide").alias("wide"))
    classes = stored(classes, folder, "classes")

    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), int(counters.sum(dtype=np.int64)) // MERGED)
    signed = docs.mapInArrow(_signed(parts, counters), "part long, n long, m long, signs binary, at binary, classes binary")
    meetings = stored(signed.groupBy("part").applyInArrow(_meetings, "bucket long, class long").distinct(), folder, "meetings")

    known = classes.select("class", "n", "parity", "wide")
    apart = meetings.withColumn("root", F.col("class"))
    links = spark.range(0).select(F.col("id").alias("one"), F.col("id").alias("other"))
    for turn in range(TURNS):
        found = _verified(_closest(apart, known, turn), docs, classes, folder, f"turn-{turn}")
        if found.isEmpty():
            break
        roots = components(links.union(found))
        links = roots.select("node", "root")
        apart = meetings.join(roots, F.col("class") == F.col("node"), "left").select("bucket", "class", F.coalesce("root", "class").alias("root"))
        apart = stored(apart, folder, f"apart-{turn}")
    more = _verified(_still_may(_meeting_pairs(apart, known).distinct(), known), docs, classes, folder, "rest")

    roots = components(links.union(more))
    member = classes.join(roots, F.col("class") == F.col("node"), "left").select("class", "first_id", "n", "rows", F.coalesce("root", "class").alias("root"))
    lowest = member.groupBy("root").agg(F.min("first_id").alias("component_id"))
    found = member.join(lowest, "root").select("class", "component_id", "rows", "root")
    columns = ["doc_id", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")]
    if count_links:
        found = found.join(_links(docs, member, folder), "class", "left")
        columns.append(F.when(F.col("n") > 0, F.col("rows") - 1 + F.coalesce("links", F.lit(0))).otherwise(0).alias("n_links"))
    return rows.join(found, "class", "left").select(*columns, "class", "root")


def one_of_each(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` without near copies: of each component, the row of its smallest doc_id.

    Rows of different texts may share a doc_id; each stays or goes with its own text, and
    of equal ones one stays.  Rows without a doc_id can't be told apart and all stay.
    """
    docs = docs.select(F.struct("*").alias("row"), "doc_id", "text")
    found = stored(_grouped(docs, count_links=False), new_run_dir(docs.sparkSession, "near-duplicates"), "found")
    gone = found.where("doc_id != component_id").select(F.col("doc_id").alias("gone_id")).distinct()
    gone = F.broadcast(gone) if gone.count() <= SENT_IDS else gone
    kept = docs.join(gone, docs["doc_id"] == F.col("gone_id"), "left_anti")
    again = found.where("doc_id is not null").groupBy(F.col("doc_id").alias("again_id")).count().where("count > 1").select("again_id")
    if again.isEmpty():
        return kept.select("row.*")
    again = stored(again, new_run_dir(docs.sparkSession, "near-duplicates"), "again")

    def classes(texts: pd.Series) -> pd.Series:
        batch = pa.RecordBatch.from_arrays([pa.array(texts, pa.large_string())], names=["text"])
        return pd.Series([_class(s) for part in steps([batch]) for s in _sets(part)], dtype="int64")

    first = found.join(again, found["doc_id"] == F.col("again_id"), "left_semi").where("doc_id = component_id")
    first = first.groupBy(F.col("doc_id").alias("first_id"), "root").agg(F.min("class").alias("first_class")).drop("root")
    same = docs["doc_id"] == F.col("again_id")
    own = docs.join(again, same, "left_semi").withColumn("own_class", F.pandas_udf(classes, "long")("text"))
    own = own.join(first, (F.col("doc_id") == F.col("first_id")) & (F.col("own_class") == F.col("first_class")), "left_semi")
    return kept.join(again, same, "left_anti").union(own.dropDuplicates(["doc_id", "own_class"]).drop("own_class")).select("row.*")


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find near copies among all documents."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))
