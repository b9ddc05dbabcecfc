"""Pack tokenized examples into training sequences with almost no padding.

Each task packs the rows of its own partition, so nothing is shuffled and no
key can be hot.  Examples wait in a small pool; a sequence takes the example
whose needs (tokens, one segment, loss-bearing tokens) have the largest dot
product with the room it has left.  When nothing fits, an example is cut to fill
the gap.  A sequence that must end early is cut into sequences whose lengths are
powers of two, which need no padding.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareplane.llm.tokens import WordIds
from fareplane.llm.words import steps

#: Examples that wait for a place at once, and pieces that leave a task at once.
POOL, PASSED_ON = 1024, 1024
#: Bytes of text that are encoded at once: the more, the more often a word is looked up only once.
STEP_BYTES = 4 << 20

SCHEMA = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long,"
    " sequence_length long, loss_tokens long"
)


class Packer:
    """Fills sequences from a pool of examples; pieces collect in ``rows``."""

    def __init__(self, limits: tuple[int, int, int], first_id: int):
        self.limits = np.array(limits, float)
        self.next_id = first_id
        self.examples: list[tuple] = []  # (doc_id, ids as bytes, start, bears loss)
        self.rows: list[tuple] = []

    def add(self, doc_id: int | None, ids: bytes, loss: bool) -> None:
        """Cut off the sequences that the example fills alone; the rest waits."""
        size, start, n = int(self.limits[0] if not loss else min(self.limits[0], self.limits[2])), 0, len(ids) // 4
        while n - start >= size:
            self._close([(doc_id, ids, start, size, loss)])
            start += size
        if start < n:
            self.examples.append((doc_id, ids, start, loss))

    def _close(self, parts: list[tuple]) -> None:
        """Number a finished sequence; one short of the limit becomes powers of two."""
        total = sum(p[3] for p in parts)
        sizes = [total] if total == self.limits[0] else [1 << b for b in range(total.bit_length() - 1, -1, -1) if total >> b & 1]
        parts = parts[::-1]
        for size in sizes:
            offset = 0
            while offset < size:
                doc_id, ids, start, n, loss = parts.pop()
                take = min(n, size - offset)
                if take < n:
                    parts.append((doc_id, ids, start + take, n - take, loss))
                own = ids[4 * start : 4 * (start + take)]
                self.rows.append((doc_id, start, take, own, len(ids) // 4, self.next_id, offset, size, take * loss))
                offset += take
            self.next_id += 1

    def fill(self, keep: int) -> None:
        """Make sequences until at most ``keep`` examples wait."""
        if len(self.examples) <= keep:
            return
        need = np.array([(len(ids) // 4 - start, 1, (len(ids) // 4 - start) * loss) for _, ids, start, loss in self.examples], float)
        waits = np.ones(len(need), bool)
        while waits.sum() > keep:
            free, parts = self.limits.copy(), []
            while free[0] > 0 and free[1] > 0 and waits.any():
                fits = waits & (need <= free).all(axis=1)
                if fits.any():
                    score = (need / self.limits) @ (free / self.limits)
                    best = int(np.argmax(np.where(fits, score, -1)))
                    take = int(need[best, 0])
                else:
                    room = np.where(need[:, 2] > 0, min(free[0], free[2]), free[0]) * waits
                    best = int(np.argmax(room))
                    take = int(min(room[best], need[best, 0]))
                    if take < 1:
                        break
                doc_id, ids, start, loss = self.examples[best]
                parts.append((doc_id, ids, start, take, loss))
                free -= (take, 1, take * loss)
                if take == need[best, 0]:
                    waits[best] = False
                else:
                    self.examples[best] = (doc_id, ids, start + take, loss)
                    need[best] -= (take, 0, take * loss)
            self._close(parts)
        self.examples = [x for x, w in zip(self.examples, waits.tolist(), strict=True) if w]


def pack(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int = 2,
    max_tokens: int = 4096,
    max_segments: int = 512,
    max_loss_tokens: int | None = None,
    loss: str | None = None,
) -> DataFrame:
    """Pack every row's text into sequences; return one row per piece.

    A row's ids are the tokenizer's, without added special tokens, then
    ``end_id``; a null text is only that id.  No sequence has more than
    ``max_tokens`` tokens, ``max_segments`` pieces or ``max_loss_tokens`` tokens
    that bear loss (the tokens of rows where the boolean column ``loss`` is true;
    without it, or where it is null, all do).  Each id lies in exactly one piece.
    ``ids`` holds the piece's ids as little-endian 32-bit numbers; a sequence is the
    ids of its pieces in order of ``offset``.  ``start`` counts the ids of the document
    before the piece, ``offset`` those of the sequence.  Repeated rows are packed each, a null doc_id stays null, and no
    rows give no pieces.  ``tokenizer_file`` must exist on every executor; its
    tokens must not cross white space.
    """
    limits = (max_tokens, max_segments, max_loss_tokens or max_tokens)
    if min(limits) < 1:
        raise ValueError("every limit must be at least 1")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordIds(tokenizer_file)
        end = np.array([end_id], "<u4").tobytes()
        packer = Packer(limits, TaskContext.get().partitionId() << 40)

        fields = [f.split() for f in SCHEMA.split(", ")]

        def made() -> Iterator[pa.RecordBatch]:
            rows, packer.rows = packer.rows, []
            for i in range(0, len(rows), PASSED_ON):
                columns = zip(*rows[i : i + PASSED_ON], strict=True)
                arrays = [pa.array(c, pa.binary() if kind == "binary" else pa.int64()) for c, (_, kind) in zip(columns, fields, strict=True)]
                yield pa.RecordBatch.from_arrays(arrays, names=[name for name, _ in fields])

        for batch in steps(batches, limit=STEP_BYTES):
            ids = words.texts(batch.column("text"))
            for doc_id, own, bears in zip(batch.column("doc_id").to_pylist(), ids, batch.column("loss").to_pylist(), strict=True):
                packer.add(doc_id, own + end, bears)
                if len(packer.examples) >= POOL:
                    packer.fill(POOL // 2)
            yield from made()
            pa.default_memory_pool().release_unused()  # what a step leaves unused is more than all held words take
        packer.fill(0)
        yield from made()

    bears = F.coalesce(F.col(loss), F.lit(True)) if loss else F.lit(True)
    return docs.select(F.col("doc_id").cast("long"), "text", bears.alias("loss")).mapInArrow(run, SCHEMA)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into sequences of 4,096 tokens of the 49k word vocabulary; pieces show a checksum of their ids."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    pieces = pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return pieces.select([F.crc32("ids").alias("ids_crc32") if c == "ids" else c for c in pieces.columns])
