"""Score texts with an interpolated modified Kneser-Ney bigram model.

Counts travel between tasks as compressed runs of sorted keys.  Each part of the
key space is merged once and written as a sorted array to the run's shared folder,
where scoring tasks map it into memory; no process ever loads the whole model.  Words
are known by 64-bit hashes, and by their place in the sorted array from then on, so a
pair of words is one exact 64-bit key.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareplane.llm.language import remainder
from fareplane.llm.words import mix, steps, word_hashes
from fareplane.session import new_run_dir

#: The end of a text, as a word's hash; it also stands before a text's first word.
END = np.uint64(1)
#: Tokens that a task counts before it passes them on.
COUNTED = 4_000_000
#: Tokens per part of the key space; each part is merged in one task's memory.
PART_TOKENS = 8_000_000
#: Words whose statistics share a file.
BLOCK = 1 << 20

_RUNS = "part long, keys binary, counts binary, n long"


def _tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes with an end after each text, and where each text begins."""
    words = word_hashes(column)
    bounds = words.bounds + np.arange(len(words.bounds))
    out = np.full(bounds[-1], END, np.uint64)
    inside = np.ones(len(out), bool)
    inside[bounds[1:] - 1] = False
    out[inside] = words.hashes
    return out, bounds


def _squeeze(x: np.ndarray) -> bytes:
    return pa.compress(x.tobytes(), "zstd", asbytes=True)


def _expand(data: bytes, n: int, kind: str) -> np.ndarray:
    return np.frombuffer(pa.decompress(data, n * np.dtype(kind).itemsize, "zstd", asbytes=True), kind)


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.empty(0, np.int64)
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts


def _runs(chunks: Iterable[np.ndarray], parts: int) -> Iterator[pa.RecordBatch]:
    """Count keys and pass them on by part, as sorted runs of differences."""
    held: list[np.ndarray] = []

    def flush() -> pa.RecordBatch:
        keys, counts = np.unique(np.concatenate(held), return_counts=True)
        part = (mix(keys) % np.uint64(parts)).astype(np.int64)
        order = np.argsort(part, kind="stable")
        cuts = np.searchsorted(part[order], np.arange(parts + 1))
        rows = [(p, order[a:b]) for p, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)) if b > a]
        held.clear()
        return pa.RecordBatch.from_arrays(
            [
                pa.array([p for p, _ in rows], pa.int64()),
                pa.array([_squeeze(np.diff(keys[at], prepend=np.uint64(0))) for _, at in rows], pa.binary()),
                pa.array([_squeeze(counts[at].astype(np.int64)) for _, at in rows], pa.binary()),
                pa.array([len(at) for _, at in rows], pa.int64()),
            ],
            names=["part", "keys", "counts", "n"],
        )

    for chunk in chunks:
        held.append(chunk)
        if sum(map(len, held)) >= COUNTED:
            yield flush()
    if held:
        yield flush()


def _merged(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    rows = table.to_pylist()
    keys = [np.cumsum(_expand(r["keys"], r["n"], "<u8"), dtype=np.uint64) for r in rows]
    return _summed(np.concatenate(keys), np.concatenate([_expand(r["counts"], r["n"], "<i8") for r in rows]))


def _save(folder: str, name: str, arrays: list[np.ndarray]) -> str:
    """Write arrays one after another to a shared file that appears complete or not at all."""
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)
    draft = f"{path}/.{name}-{uuid.uuid4().hex}"
    with store.open_output_stream(draft) as out:
        for x in arrays:
            out.write(x.tobytes())
    store.move(draft, f"{path}/{name}")
    return f"{folder}/{name}"


def _mapped(file: str) -> np.ndarray:
    """A shared file's bytes, mapped; a file of a remote store is first copied beside the task."""
    store, path = fs.FileSystem.from_uri(file)
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(path, np.uint8, "r")
    with tempfile.NamedTemporaryFile() as own, store.open_input_stream(path) as source:
        while block := source.read(1 << 24):
            own.write(block)
        own.flush()
        return np.memmap(own.name, np.uint8, "r")


class SortedArrays:
    """Sorted keys with one value each, in parts by key hash."""

    def __init__(self, files: list[tuple[str | None, int]], kind: str):
        self.files, self.kind, self.open = files, kind, {}
        self.offsets = np.concatenate([[0], np.cumsum([n for _, n in files])])

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each key's place among all keys (-1: absent) and its value (absent: 0)."""
        keys, back = np.unique(keys, return_inverse=True)
        place, value = np.full(len(keys), -1, np.int64), np.zeros(len(keys))
        part = (mix(keys) % np.uint64(len(self.files))).astype(np.int64)
        order = np.argsort(part, kind="stable")
        cuts = np.searchsorted(part[order], np.arange(len(self.files) + 1))
        for p in np.flatnonzero(np.diff(cuts)).tolist():
            file, n = self.files[p]
            if not n:
                continue
            if p not in self.open:
                data = _mapped(file)
                self.open[p] = data[: 8 * n].view("<u8"), data[8 * n :].view(self.kind)
            known, values = self.open[p]
            mine = order[cuts[p] : cuts[p + 1]]
            at = np.minimum(np.searchsorted(known, keys[mine]), n - 1)
            hit = known[at] == keys[mine]
            place[mine[hit]] = at[hit] + self.offsets[p]
            value[mine[hit]] = values[at[hit]]
        return place[back], value[back]


class Discounts(NamedTuple):
    """What is taken off counts of 1, of 2, and of 3 or more."""

    one: float
    two: float
    more: float

    @staticmethod
    def of(n1: int, n2: int, n3: int, n4: int) -> Discounts:
        """From how many keys have each count; halves where a count is missing."""
        if not min(n1, n2, n3, n4):
            return Discounts(0.5, 1.0, 1.5)
        y = n1 / (n1 + 2 * n2)
        bounded = lambda d, most: float(min(max(d, 0.1), most - 0.05))
        return Discounts(bounded(1 - 2 * y * n2 / n1, 1), bounded(2 - 3 * y * n3 / n2, 2), bounded(3 - 4 * y * n4 / n3, 3))

    def off(self, counts: np.ndarray) -> np.ndarray:
        return np.where(counts <= 0, 0, np.where(counts == 1, self.one, np.where(counts == 2, self.two, self.more)))


class Model(NamedTuple):
    """Where the model's arrays lie, and its totals."""

    words: list[tuple[str | None, int]]
    pairs: list[tuple[str | None, int]]
    blocks: list[str]
    tokens: int
    pair_discounts: Discounts
    word_discounts: Discounts
    spread: float


def _files(rows: list, parts: int) -> list[tuple[str | None, int]]:
    by_part = {r.part: (r.file, r.n) for r in rows}
    return [by_part.get(p, (None, 0)) for p in range(parts)]


def _key(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    return before.astype(np.uint64) << np.uint64(32) | word.astype(np.uint64)


def _before(ids: np.ndarray, bounds: np.ndarray, end: int) -> np.ndarray:
    """The word before each token; the end stands before a text's first."""
    out = np.concatenate([[end], ids[:-1]])
    out[bounds[:-1]] = end
    return out


def train(docs: DataFrame, folder: str) -> Model | None:
    """Count the words and word pairs of every text and write the model's arrays below ``folder``.

    Up to 2^32 different words are told apart.  Without rows there is no model.
    """
    texts = docs.select("text")
    shuffled = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def merge_words(table: pa.Table) -> pa.Table:
        keys, counts = _merged(table)
        part = table.column("part")[0].as_py()
        file = _save(f"{folder}/words", str(part), [keys, counts.astype("<i8")])
        return pa.Table.from_pylist([{"part": part, "file": file, "n": len(keys), "tokens": int(counts.sum())}])

    count_words = lambda batches: _runs((_tokens(b.column("text"))[0] for b in steps(batches)), shuffled)
    found = texts.mapInArrow(count_words, _RUNS).groupBy("part").applyInArrow(merge_words, "part long, file string, n long, tokens long").collect()
    if not found:
        return None
    words, tokens = _files(found, shuffled), sum(r.tokens for r in found)
    if sum(n for _, n in words) >= 1 << 32:
        raise ValueError("more than 2^32 different words")
    parts = max(shuffled, tokens // PART_TOKENS)

    def pair_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        known = SortedArrays(words, "<i8")
        end = int(known.find(np.array([END]))[0][0])
        for batch in steps(batches):
            hashes, bounds = _tokens(batch.column("text"))
            ids = known.find(hashes)[0]
            yield _key(_before(ids, bounds, end), ids)

    def merge_pairs(table: pa.Table) -> pa.Table:
        """Save a part's pairs; pass on its counts of counts, and statistics of its words by block."""
        keys, counts = _merged(table)
        part = table.column("part")[0].as_py()
        file = _save(f"{folder}/pairs", str(part), [keys, counts.astype("<f4")])
        rows = [{"part": part, "file": file, "n": len(keys), "tallies": np.bincount(np.minimum(counts, 5), minlength=6).tolist()}]
        before, word = (keys >> np.uint64(32)).astype(np.int64), (keys & np.uint64(0xFFFFFFFF)).astype(np.int64)
        ones = np.ones(len(keys), np.int64)
        kinds = [(word, ones), (before, counts), *((before[m], ones[m]) for m in (counts == 1, counts == 2, counts > 2))]
        for kind, (ids, values) in enumerate(kinds):
            ids, sums = _summed(ids, values)
            for block in np.unique(ids // BLOCK).tolist():
                a, b = np.searchsorted(ids, [block * BLOCK, (block + 1) * BLOCK])
                rows.append({"block": block, "kind": kind, "n": int(b - a), "keys": _squeeze(ids[a:b] - block * BLOCK), "counts": _squeeze(sums[a:b])})
        return pa.Table.from_pylist(rows, schema)

    schema = pa.schema([("part", pa.int64()), ("file", pa.string()), ("n", pa.int64()), ("tallies", pa.list_(pa.int64())), ("block", pa.int64()), ("kind", pa.int64()), ("keys", pa.binary()), ("counts", pa.binary())])
    counted = texts.mapInArrow(lambda b: _runs(pair_keys(b), parts), _RUNS).groupBy("part")
    counted.applyInArrow(merge_pairs, "part long, file string, n long, tallies array<long>, block long, kind long, keys binary, counts binary").write.parquet(f"{folder}/merged")
    merged = docs.sparkSession.read.parquet(f"{folder}/merged")
    found = merged.where("part is not null").select("part", "file", "n", "tallies").collect()
    pairs, tallies = _files(found, parts), np.sum([r.tallies for r in found], axis=0)
    discounts = Discounts.of(*tallies[1:5].tolist())

    def merge_block(table: pa.Table) -> pa.Table:
        """Per word of a block: words seen before it, its count as a context, and the mass its discounts free."""
        stats = np.zeros((5, BLOCK), np.int64)
        for r in table.to_pylist():
            stats[r["kind"], _expand(r["keys"], r["n"], "<i8")] += _expand(r["counts"], r["n"], "<i8")
        freed = discounts.one * stats[2] + discounts.two * stats[3] + discounts.more * stats[4]
        block = table.column("block")[0].as_py()
        file = _save(f"{folder}/blocks", str(block), [stats[0].astype("<f4"), stats[1].astype("<f4"), freed.astype("<f4")])
        return pa.Table.from_pylist([{"block": block, "file": file, "tallies": np.bincount(np.minimum(stats[0], 5), minlength=6).tolist()}])

    blocks = merged.where("block is not null").groupBy("block").applyInArrow(merge_block, "block long, file string, tallies array<long>").orderBy("block").collect()
    tallies = np.sum([r.tallies for r in blocks], axis=0)
    lower = Discounts.of(*tallies[1:5].tolist())
    spread = lower.one * tallies[1] + lower.two * tallies[2] + lower.more * tallies[3:].sum()
    return Model(words, pairs, [r.file for r in blocks], tokens, discounts, lower, float(spread))


def scorer(model: Model) -> Callable[[pa.Array], tuple[np.ndarray, ...]]:
    """A function that scores texts with a written model."""
    words, pairs = SortedArrays(model.words, "<i8"), SortedArrays(model.pairs, "<f4")
    blocks = [_mapped(f).view("<f4").reshape(3, BLOCK) for f in model.blocks]
    end = int(words.find(np.array([END]))[0][0])
    types, distinct_pairs = int(words.offsets[-1]), int(pairs.offsets[-1])

    def stat(kind: int, ids: np.ndarray) -> np.ndarray:
        out = np.zeros(len(ids))
        for b, block in enumerate(blocks):
            mine = np.flatnonzero((ids >= b * BLOCK) & (ids < (b + 1) * BLOCK))
            out[mine] = block[kind][ids[mine] - b * BLOCK]
        return out

    def score(column: pa.Array) -> tuple[np.ndarray, ...]:
        """Per text: tokens, known tokens, unigram score and model score (log10)."""
        hashes, bounds = _tokens(column)
        ids, counts = words.find(hashes)
        before = _before(ids, bounds, end)
        follows = stat(0, ids)
        alone = (follows - model.word_discounts.off(follows) + model.spread / (types + 1)) / distinct_pairs
        both = (ids >= 0) & (before >= 0)
        seen = np.zeros(len(ids))
        seen[both] = pairs.find(_key(before[both], ids[both]))[1]
        context = stat(1, before)
        joint = (seen - model.pair_discounts.off(seen) + stat(2, before) * alone) / np.maximum(context, 1)
        base = np.log10((counts + 0.1) / (model.tokens + 0.1 * (types + 1)))
        sums = lambda x: np.add.reduceat(x, bounds[:-1])
        return np.diff(bounds), sums((counts > 0).astype(np.int64)), sums(base), sums(np.log10(np.where(context > 0, joint, alone)))

    return score


def score_texts(docs: DataFrame, learned: DataFrame) -> DataFrame:
    """Per row of ``docs``: doc_id, n_tokens, n_known, train_tokens, base_score and score.

    The model learns from every text of ``learned``.  Words are lower-cased (A-Z); each
    text ends with one more token.  A null text is empty: only that end.  ``base_score``
    is the text's log10 probability by word counts with 0.1 added, ``score`` the model's.
    Repeated rows count and score each; with nothing learned the end is all there is, and both scores are 0.
    Other columns are ignored.
    """
    model = train(learned, new_run_dir(docs.sparkSession, "ngrams"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = scorer(model) if model else None
        for batch in steps(batches):
            if score:
                n, known, base, own = score(batch.column("text"))
            else:
                n = np.diff(_tokens(batch.column("text"))[1])
                known, base, own = np.zeros(len(n), np.int64), np.zeros(len(n)), np.zeros(len(n))
            total = np.full(len(n), model.tokens if model else 0)
            columns = [batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(known), pa.array(total), pa.array(base, pa.float64()), pa.array(own, pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    schema = "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all documents with a model that learns from nine tenths of them."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    held_out = F.coalesce(remainder(10) == 0, F.lit(False))
    columns = ["doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"]
    return score_texts(docs, docs.where(~held_out)).select(columns)
