"""Token counts of whole texts, as a public tokenizer file gives them.

Byte-pair tokenizers cut a text into pieces before they merge, and never merge
across the end of a run of non-white characters.  Texts are therefore split at
these safe places, each distinct piece is encoded once by the library in a
batch, and a text's count is the sum over its pieces.  Only lengths leave the
Arrow function.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareplane.llm.words import steps

#: Unicode white space, as tokenizers understand it.
WHITE = "\t-\r \x85\xa0  -     　"
#: A word with the white space before it, or the white space at the end.
SPACED_PIECES = re.compile(f"[{WHITE}]*[^{WHITE}]+|[{WHITE}]+")
#: Distinct pieces that one worker keeps; beyond it the store starts anew.
STORE_PIECES = 1_000_000
#: Distinct words that one task keeps with their ids, new ones that are encoded at once, and those in one text.
WORDS, LEARNED, JOINED = 600_000, 3200, 50
#: A word after each joined word, rare in texts.  Words encoded at once with others of its id are encoded one by one.
MARK = "\x7f"


@lru_cache(maxsize=2)
def whole_text_tokenizer(tokenizer_file: str):
    """The tokenizer of the file, without truncation or padding; all tasks of one worker process share it."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class PieceStore(dict):
    """Each distinct piece of text with what ``keep`` makes of its token ids."""

    def __init__(self, tokenizer_file: str, pieces: re.Pattern, keep: Callable[[list[int]], object]):
        super().__init__()
        self.tokenizer = whole_text_tokenizer(tokenizer_file)
        self.pieces, self.keep = pieces, keep

    def lookup(self, texts: Iterable[str | None]) -> list[list]:
        """For each text, the kept values of its pieces in order; null is empty."""
        split = [self.pieces.findall(text or "") for text in texts]
        distinct = set().union(*split)
        if len(self) + len(distinct) > STORE_PIECES:
            self.clear()
        new = list(distinct.difference(self))
        for piece, made in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False), strict=True):
            self[piece] = self.keep(made.ids)
        return [list(map(self.__getitem__, one)) for one in split]


class WordIds:
    """Token ids of whole texts, for tokenizers that drop white space: those of their words, one after the other.

    Each distinct word is encoded once, until ``WORDS`` are held.  They are held in one Arrow
    array, which takes a small part of the memory of as many Python strings.
    """

    def __init__(self, tokenizer_file: str):
        self.tokenizer = whole_text_tokenizer(tokenizer_file)
        self.mark = self._encoded([MARK])[0]
        self._clear()

    def _clear(self) -> None:
        self.words = pa.array([], pa.large_string())
        self.ids, self.bounds = np.empty(0, "<u4"), np.zeros(1, np.int64)

    def _encoded(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, "<u4") for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: list[str]) -> None:
        """Encode new words, many in one text with a mark after each, which costs less than one by one."""
        ids, sizes = [self.ids], [np.diff(self.bounds)]
        for start in range(0, len(words), LEARNED):
            some = words[start : start + LEARNED]
            after = f" {MARK} "
            found = np.concatenate(self._encoded([after.join([*some[i : i + JOINED], ""]) for i in range(0, len(some), JOINED)]))
            marks = np.flatnonzero(found == self.mark[0]) if len(self.mark) == 1 else self.mark
            if len(self.mark) == 1 and len(marks) == len(some):
                ids.append(np.delete(found, marks))
                sizes.append(np.diff(marks, prepend=-1) - 1)
            else:
                alone = self._encoded(some)
                ids.extend(alone)
                sizes.append(np.array([len(x) for x in alone]))
        self.ids, self.bounds = np.concatenate(ids), np.concatenate([[0], np.cumsum(np.concatenate(sizes))])

    def texts(self, column: pa.Array) -> list[bytes]:
        """The ids of each text, as little-endian 32-bit numbers; a null text has none."""
        split = pc.ascii_split_whitespace(column.fill_null(""))
        words = split.flatten().dictionary_encode()
        names = words.dictionary.cast(pa.large_string())
        place = pc.index_in(names, value_set=self.words)
        if len(self.words) + place.null_count > WORDS:
            self._clear()
            place = pa.nulls(len(names), pa.int32())
        if place.null_count:
            new = names.filter(place.is_null())
            self._learn(new.to_pylist())
            self.words = pa.concat_arrays([self.words, new])
            place = pc.index_in(names, value_set=self.words)
        known = pa.Array.from_buffers(pa.large_binary(), len(self.words), [None, pa.py_buffer(4 * self.bounds), pa.py_buffer(self.ids)])
        _, ends, ids = known.take(place.take(words.indices)).buffers()
        ends = np.frombuffer(ends, np.int64)
        cuts = ends[np.concatenate([[0], np.cumsum(pc.list_value_length(split).to_numpy())])].tolist()
        return [ids[a:b].to_pybytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)]


@lru_cache(maxsize=2)
def piece_store(tokenizer_file: str, pieces: re.Pattern, keep: Callable[[list[int]], object]) -> PieceStore:
    """The store that all tasks of one worker process share."""
    return PieceStore(tokenizer_file, pieces, keep)


def token_counts(docs: DataFrame, tokenizer_file: str, limit: int = 1024) -> DataFrame:
    """Per row: ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens).

    Every whole text counts, without added begin or end tokens.  A null text
    is empty and has 0 tokens; repeated rows are counted each; a null doc_id
    stays null; other columns are ignored.  ``tokenizer_file`` must exist on
    every executor.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store = piece_store(tokenizer_file, SPACED_PIECES, len)
        for batch in steps(batches):
            sums = [sum(x) for x in store.lookup(batch.column("text").to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("n_bytes"), pa.array(sums, pa.int64())], names=["doc_id", "n_bytes", "n_tokens"])

    sized = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "text")
    counted = sized.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the tokens of every document with the 50k byte-level vocabulary."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return token_counts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
