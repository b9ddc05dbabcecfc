"""How the tokens of two tokenizers lie over the same texts.

A byte-level and a sentencepiece vocabulary cut the same text in different places.
Where tokens of both end at one byte, the text falls into groups that can be mapped
onto each other; tokens whose bytes overlap are linked.  Counted over the corpus, the
links say which token of one vocabulary best stands for one of the other.

Texts are handled in blocks.  Neither tokenizer joins a word with the space after it, so
each distinct word of a block is encoded once and a document is a row of word numbers.
Only a block's distinct pairs of ids meet the corpus-wide counts.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareplane.llm.components import stored
from fareplane.llm.tokens import WHITE
from fareplane.llm.words import steps
from fareplane.session import new_run_dir

#: A space and what follows, up to the next space that comes after a non-white character and before another one.
SPACED_WORDS = re.compile(f" [{WHITE}]*[^ ]*(?:(?<=[{WHITE}]) +[^ ]*)*(?: [{WHITE}]*\\Z)?")
#: Text that one block gathers, blocks in one file, and words that go to a tokenizer as one string.
BLOCK_BYTES, FILE_BLOCKS, JOINED_WORDS = 4 << 20, 4, 256
#: Sentencepiece writes a space as this character, so a text that holds it can't be read back.
SPACE_MARK = "▁"

BLOCK_SCHEMA = (
    "block long, doc_id array<long>, n_a array<long>, n_b array<long>, n_groups array<long>, groups array<string>,"
    " doc_end array<int>, word array<int>, word_end array<int>, link array<int>, pair array<long>, n array<long>"
)
SCHEMA = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"


class Side(NamedTuple):
    """One tokenizer's tokens of a string: ids, and the byte where each ends."""

    ids: np.ndarray
    ends: np.ndarray


def byte_level_bytes(token: str) -> bytes:
    """The bytes that a token of a byte-level vocabulary stands for.

    Printable Latin-1 characters stand for their own byte, the others in order for those from U+0100 on.
    """
    return bytes(map(_BYTE_OF.__getitem__, token))


_PRINTED = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 255 and b != 173]
_BYTE_OF = {chr(b): b for b in _PRINTED} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)).difference(_PRINTED)))}


class Aligner:
    """Both tokenizers with the bytes of all their tokens."""

    def __init__(self, byte_file: str, piece_file: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_file(byte_file)
        self.a.no_truncation()
        self.a.no_padding()
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_file=piece_file)
        special = self.a.get_added_tokens_decoder()
        self.bytes_a = [b"" if i in special else byte_level_bytes(self.a.id_to_token(i)) for i in range(self.a.get_vocab_size())]
        names = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.bytes_b = [bytes([int(x[3:5], 16)]) if self.b.is_byte(i) else x.replace(SPACE_MARK, " ").encode() for i, x in enumerate(names)]
        #: Every id with each mark that can follow it: another id of its side, the other side, the next group, the next word.
        self.written = [f"{i}{mark}" for i in range(max(len(self.bytes_a), len(self.bytes_b))) for mark in ",|;\n"]
        self.sizes_a, self.sizes_b = (np.fromiter(map(len, x), np.int64, len(x)) for x in (self.bytes_a, self.bytes_b))

    def sides(self, texts: list[str]) -> Iterator[tuple[Side, Side] | None]:
        """For each text (it begins with a space) both sides' tokens; none if their bytes are not the text's."""
        made_b = self.b.encode([x[1:] for x in texts], num_threads=1)
        for text, a, ids_b in zip(texts, self.a.encode_batch_fast(texts, add_special_tokens=False), made_b, strict=True):
            raw, ids_a = text.encode(), a.ids
            if b"".join(map(self.bytes_a.__getitem__, ids_a)) != raw or b"".join(map(self.bytes_b.__getitem__, ids_b)) != raw:
                yield None
                continue
            yield _side(ids_a, self.sizes_a), _side(ids_b, self.sizes_b)


@lru_cache(maxsize=1)
def shared_aligner(byte_file: str, piece_file: str) -> Aligner:
    """The tokenizers that all tasks of one worker process share."""
    return Aligner(byte_file, piece_file)


def _side(ids: list[int], sizes: np.ndarray) -> Side:
    """Tokens whose joined bytes are the text's, so that each ends where the sizes add up to."""
    ids = np.array(ids, np.int64)
    return Side(ids, np.cumsum(sizes[ids]))


def _by_group(a: Side, b: Side, common: np.ndarray, last_b: np.ndarray) -> np.ndarray:
    """Numbers of the written tokens (see Aligner), in groups that end where both sides' tokens do: A's tokens, then B's.

    ``last_b`` are the places of each word's last B token.
    """
    upto_a, upto_b = np.searchsorted(a.ends, common, "right"), np.searchsorted(b.ends, common, "right")
    codes_a, codes_b = 4 * a.ids, 4 * b.ids
    codes_a[upto_a - 1] += 1
    codes_b[upto_b - 1] += 2
    codes_b[last_b] += 1
    out = np.empty(len(codes_a) + len(codes_b), np.int64)
    out[np.arange(len(codes_a)) + np.concatenate([[0], upto_b])[np.searchsorted(common, a.ends)]] = codes_a
    out[np.arange(len(codes_b)) + upto_a[np.searchsorted(common, b.ends)]] = codes_b
    return out


class Words(NamedTuple):
    """Alignments of distinct words: sizes and groups of each, and its links in ``pairs[ends[i - 1]:ends[i]]``."""

    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    groups: list[str | None]
    ends: np.ndarray
    pairs: np.ndarray


def align_words(aligner: Aligner, words: list[str]) -> Words:
    """Align each word by itself; a word that the tokenizers don't give back has no tokens and no groups."""
    n_a, n_b, n_groups, n_links = (np.zeros(len(words), np.int64) for _ in range(4))
    n_bytes = np.fromiter(map(len, map(str.encode, words)), np.int64, len(words))
    groups, pairs = [None] * len(words), []
    sound = [i for i, word in enumerate(words) if SPACE_MARK not in word]
    # White space at a text's end would join the next word's space, so it is encoded alone.
    alone = [[i] for i in sound if words[i][-1].isspace()]
    sound = [i for i in sound if not words[i][-1].isspace()]
    batches = alone + [sound[i : i + JOINED_WORDS] for i in range(0, len(sound), JOINED_WORDS)]
    while batches:
        now, batches = batches[:16], batches[16:]
        for own, sides in zip(now, aligner.sides(["".join(map(words.__getitem__, x)) for x in now]), strict=True):
            if sides is None:
                batches += [[i] for i in own] if len(own) > 1 else []
                continue
            (ids_a, ends_a), (ids_b, ends_b) = sides
            cuts = np.cumsum(n_bytes[own])
            edges = np.union1d(ends_a, ends_b)
            common = np.intersect1d(ends_a, ends_b, assume_unique=True)
            upto_a, upto_b = np.searchsorted(ends_a, cuts, "right"), np.searchsorted(ends_b, cuts, "right")
            written = "".join(map(aligner.written.__getitem__, _by_group(*sides, common, upto_b - 1).tolist()))
            for i, made in zip(own, written.splitlines(), strict=True):
                groups[i] = made
            n_a[own], n_b[own] = np.diff(upto_a, prepend=0), np.diff(upto_b, prepend=0)
            n_groups[own] = np.diff(np.searchsorted(common, cuts, "right"), prepend=0)
            n_links[own] = np.diff(np.searchsorted(edges, cuts, "right"), prepend=0)
            # Between two neighbouring edges lie the bytes that exactly one token of each side share.
            pairs.append((own, ids_a[np.searchsorted(ends_a, edges)] << 32 | ids_b[np.searchsorted(ends_b, edges)]))
    ends = np.cumsum(n_links)
    placed = np.zeros(int(ends[-1]) if len(words) else 0, np.int64)
    for own, found in pairs:
        lengths = n_links[own]
        placed[np.repeat((ends - n_links)[own] - np.cumsum(lengths) + lengths, lengths) + np.arange(len(found))] = found
    return Words(n_a, n_b, n_groups, groups, ends, placed)


class Block:
    """Documents of one block: their word numbers until all distinct words are aligned at once."""

    def __init__(self):
        self.numbers: dict[str, int] = defaultdict(count().__next__)
        self.doc_ids: list[int | None] = []
        self.docs: list[np.ndarray] = []
        self.size = 0

    def add(self, doc_ids: list[int | None], texts: list[str | None], n_bytes: int) -> None:
        for text in texts:
            words = SPACED_WORDS.findall(" " + text) if text else []
            self.docs.append(np.fromiter(map(self.numbers.__getitem__, words), np.int32, len(words)))
        self.doc_ids += doc_ids
        self.size += n_bytes

    def row(self, number: int, aligner: Aligner, keep: Callable[[str], str]) -> pa.RecordBatch:
        made = align_words(aligner, list(self.numbers))
        broken = np.array([x is None for x in made.groups], bool)
        docs = [x[:0] if broken[x].any() else x for x in self.docs]
        groups = [keep(";".join(map(made.groups.__getitem__, x.tolist()))) if len(x) else "" for x in docs]
        words = np.concatenate(docs)
        times = np.bincount(words, minlength=len(self.numbers))
        pairs, link = np.unique(made.pairs, return_inverse=True)
        n = np.bincount(link, np.repeat(times, np.diff(made.ends, prepend=0)), len(pairs)).astype(np.int64)
        per_doc = [[int(x[own].sum()) for own in docs] for x in (made.n_a, made.n_b, made.n_groups)]
        values = [number, self.doc_ids, *per_doc, groups, np.cumsum([len(x) for x in docs]), words, made.ends, link, pairs, n]
        types = [pa.int64(), *[pa.list_(pa.int64())] * 4, pa.list_(pa.string()), *[pa.list_(pa.int32())] * 4, *[pa.list_(pa.int64())] * 2]
        return pa.RecordBatch.from_arrays([_one(x, t) for x, t in zip(values, types, strict=True)], names=[x.split()[0] for x in BLOCK_SCHEMA.split(", ")])


def _one(value: object, kind: pa.DataType) -> pa.Array:
    """A column with a single value."""
    if not pa.types.is_list(kind):
        return pa.array([value], kind)
    return pa.ListArray.from_arrays(pa.array([0, len(value)], pa.int32()), pa.array(value, kind.value_type))


def _rate(block: pa.Table, counts: pa.Table) -> pa.Table:
    """Per document of a block, its links by the corpus-wide counts of their pairs."""
    column = {name: block[name].combine_chunks().flatten().to_numpy(zero_copy_only=False) for name in ("doc_end", "word", "word_end", "link", "pair")}
    at = counts["at"].to_numpy()
    sums = []
    for values in (np.ones(len(at), np.int64), counts["best"].to_numpy().astype(np.int64), counts["total"].to_numpy()):
        of_pair = np.zeros(len(column["pair"]), np.int64)
        of_pair[at] = values
        upto = np.concatenate([[0], np.cumsum(of_pair[column["link"]])])
        of_word = np.diff(upto[column["word_end"]], prepend=0)
        upto = np.concatenate([[0], np.cumsum(of_word[column["word"]])])
        sums.append(pa.array(np.diff(upto[column["doc_end"]], prepend=0)))
    doc_id, n_a, n_b, n_groups, groups = (block[x].combine_chunks().flatten() for x in ("doc_id", "n_a", "n_b", "n_groups", "groups"))
    return pa.table([doc_id, n_a, n_b, n_groups, *sums, groups], names=[x.split()[0] for x in SCHEMA.split(", ")])


def align(docs: DataFrame, byte_file: str, piece_file: str, keep: Callable[[str], str] = str, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Align the tokens of a byte-level (A) and a sentencepiece vocabulary (B) over every whole text.

    Both encode a space and the text, without special tokens.  Per row: ``doc_id``; ``n_a``, ``n_b`` tokens;
    ``n_groups`` between places where both sides' tokens end; ``n_links`` pairs of overlapping tokens;
    ``n_best`` links whose pair of ids is the most frequent one of its B id in all texts (ties included);
    ``count_sum`` of those frequencies over all links; ``groups``: ids as ``a1,a2|b1;a3|b2,b3``, or what
    ``keep`` makes of that text.  A task encodes about ``block_bytes`` of text at once.

    A null or empty text, and one whose bytes a side doesn't give back, has no tokens: zeros and an empty
    ``groups``.  Repeated rows count each; a null doc_id stays null; other columns are ignored; an empty
    table gives no rows.  Both files must exist on every executor.
    """

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, number, block = shared_aligner(byte_file, piece_file), TaskContext.get().partitionId() << 32, Block()
        for batch in steps(batches):
            block.add(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), batch.column("text").nbytes)
            if block.size >= block_bytes:
                yield block.row(number, aligner, keep)
                number, block = number + 1, Block()
        if block.docs:
            yield block.row(number, aligner, keep)

    made = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(blocks, BLOCK_SCHEMA)
    made = stored(made, new_run_dir(docs.sparkSession, "token-alignment"), "blocks", FILE_BLOCKS)
    pairs = made.select("block", F.posexplode(F.arrays_zip("pair", "n")).alias("at", "own")).select("block", "at", "own.pair", "own.n")
    totals = pairs.groupBy("pair").agg(F.sum("n").alias("total")).where("total > 0").withColumn("b", F.col("pair").bitwiseAND(0xFFFFFFFF))
    highest = totals.groupBy("b").agg(F.max("total").alias("highest"))
    rated = totals.join(highest, "b").select("pair", "total", (F.col("total") == F.col("highest")).alias("best"))
    counts = pairs.select(F.col("block").alias("of"), "at", "pair").join(rated, "pair").select("of", "at", "total", "best")
    return made.groupBy("block").cogroup(counts.groupBy("of")).applyInArrow(_rate, SCHEMA)


def _digest(groups: str) -> str:
    return hashlib.sha256(groups.encode()).hexdigest()


def document_token_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Align the 50k byte-level and the 32k sentencepiece vocabulary over every document; groups as SHA-256."""
    docs, folder = spark.read.parquet(f"{tables_dir}/documents.parquet"), os.environ["TOKENIZER_DIR"]
    made = align(docs, os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"), _digest)
    return made.withColumnRenamed("groups", "groups_sha256")
