"""Find licence statements in text, exactly, by an ordered set-similarity join.

A template is the word set of a standard statement or of a whole licence; a block is a
run of words that may be somewhat longer than the template.  A block is reported when it
contains at least the threshold's share of the template's words.  Template words are
ordered by their frequency in the whole corpus, rarest first: a block that meets the
threshold must hold one of the first few (prefix filter), so only words that stand within
a block's length of one of those are compared.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareplane.llm.words import ALNUM, hash_word, steps, word_hashes

#: Phrases whose every place is counted, with their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Customary statements of public licences, with the labels they earn.
TEMPLATES = {
    "licensed under the apache license version 2 0": "apache-2.0",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "licensed under cc by nc 4 0": "cc-by-nc",
    "licensed under the gnu general public license": "gpl",
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "subject to the terms of the mozilla public license": "mpl",
}

TEMPLATES |= {
    " ".join(re.findall("[a-z0-9]+", file.read_text("utf-8").lower())): re.sub(r"(?<=[a-z])[.]\d$", "", file.stem)
    for file in sorted((Path(__file__).parent / "license_texts").glob("*.txt"))
}

#: Names that a statement must hold in full; one of its other words may be missing.
NAMES = {
    "licensed under the apache license version 2 0": ("apache license", "2"),
    "licensed under cc by nc 4 0": ("cc by nc 4 0",),
    "licensed under the gnu general public license": ("gnu general public license",),
    "released under the mit license": ("mit license",),
    "subject to the terms of the mozilla public license": ("mozilla public license",),
}


BLOCKS = pa.list_(pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("last_word", pa.int64()), ("share", pa.float64())]))


class Scanner:
    """Compares texts with templates; ``counts`` holds corpus frequencies of template words."""

    def __init__(self, templates: dict[str, str], threshold: float, counts: dict[int, int] | None = None):
        texts = [*PHRASES, *templates]
        hashes = {w: hash_word(w) for w in {w for t in texts for w in t.split()}}
        self.vocabulary = np.unique(np.array(list(hashes.values()), np.uint64))
        ids = lambda t: np.searchsorted(self.vocabulary, np.array([hashes[w] for w in t.split()], np.uint64))
        self.phrases = [(ids(p), label) for p, label in PHRASES.items()]
        counts = counts or {}
        self.templates = []
        for text, label in templates.items():
            rare_first = sorted(set(ids(text).tolist()), key=lambda i: (counts.get(i, 0), i))
            least = math.ceil(threshold * len(rare_first) - 1e-9)
            names = [ids(name).tolist() for name in NAMES.get(text, ())]
            if names and threshold < 1:
                least = min(least, len(rare_first) - 1)
            known, prefix = np.zeros((2, len(self.vocabulary) + 1), bool)
            known[rare_first] = prefix[rare_first[: len(rare_first) - least + 1]] = True
            length = len(text.split())
            self.templates.append((known, prefix, least, len(rare_first), length + 3 + length // 10, names, label))

    def places(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Template word ids of all words (-1: none), and where each text begins."""
        words = word_hashes(column, ALNUM)
        at = np.minimum(np.searchsorted(self.vocabulary, words.hashes), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == words.hashes, at, -1), words.bounds

    def phrase_starts(self, ids: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, str]]:
        """Every start of every phrase that lies within one text, with the text's row."""
        for phrase, label in self.phrases:
            at = np.flatnonzero(ids[: max(0, len(ids) - len(phrase) + 1)] == phrase[0])
            for i, word in enumerate(phrase[1:], 1):
                at = at[ids[at + i] == word]
            row = np.searchsorted(bounds, at, "right") - 1
            whole = at + len(phrase) <= bounds[row + 1]
            yield at[whole], row[whole], label

    def blocks(self, ids: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int, int, float, str]]:
        """Blocks that meet a template's threshold: row, first and last word in the row, share and label.

        Blocks of one template don't overlap; of those that do, the one with the largest share counts.
        """
        for known, prefix, least, size, width, names, label in self.templates:
            near = np.flatnonzero(prefix[ids])
            if not len(near):
                continue
            at = np.flatnonzero(known[ids])
            after = np.searchsorted(near, at)
            at = at[(at - near[after - 1] < width) & (after > 0) | (near[np.minimum(after, len(near) - 1)] - at < width) & (after < len(near))]
            row = np.searchsorted(bounds, at, "right") - 1
            order = np.argsort(ids[at], kind="stable")
            before = np.full(len(at), -1)
            same = ids[at[order[1:]]] == ids[at[order[:-1]]]
            before[order[1:][same]] = at[order[:-1][same]]
            # A word counts for the starts after its last occurrence, at most a block's width before it.
            since = np.sort(np.maximum(np.maximum(before + 1, at - width + 1), bounds[row]))
            held = np.searchsorted(since, at, "right") - np.arange(len(at))
            good, past = np.flatnonzero(held >= least), -1
            for i in good.tolist():
                if at[i] <= past:
                    continue
                rivals = good[np.searchsorted(good, i) : np.searchsorted(good, np.searchsorted(at, self._end(ids, at, i, width, bounds[row[i] + 1]), "right"))]
                best = int(rivals[::-1][np.argmax(held[rivals[::-1]])])
                end = self._end(ids, at, best, width, bounds[row[best] + 1])
                block = ids[at[best] : end + 1].tolist()
                if all(any(block[j : j + len(n)] == n for j in range(len(block))) for n in names):
                    past = end
                    yield int(row[best]), int(at[best] - bounds[row[best]]), int(end - bounds[row[best]]), held[best] / size, label

    @staticmethod
    def _end(ids: np.ndarray, at: np.ndarray, i: int, width: int, stop: int) -> int:
        """Where the block that starts at ``at[i]`` has all template words that it holds."""
        own = at[i : np.searchsorted(at, min(at[i] + width, stop))]
        return int(own[np.unique(ids[own], return_index=True)[1].max()])


def word_frequencies(docs: DataFrame, templates: dict[str, str]) -> dict[int, int]:
    """How often each template word stands in all texts, by its place in the vocabulary."""
    scanner = Scanner(templates, 1.0)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(scanner.vocabulary) + 1, np.int64)
        for batch in steps(batches):
            total += np.bincount(scanner.places(batch.column("text"))[0] + 1, minlength=len(total))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total) - 1)), pa.array(total[1:])], names=["word", "n"])

    found = docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return {r.word: r.n for r in found.collect()}


def license_scan(docs: DataFrame, templates: dict[str, str] = TEMPLATES, threshold: float = 0.9) -> DataFrame:
    """Per row: word count, places of the phrases, and the labels of phrases and templates.

    ``score`` is the largest share of a template's words that a reported block
    holds, 0 without one; ``blocks`` has each block's label, first and last word and share.  A null text is empty: no words, no places (first_word and
    last_word null) and empty label lists.  Repeated rows are scanned each; a null
    doc_id stays null; other columns are ignored.
    """
    counts = word_frequencies(docs, templates)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(templates, threshold, counts)
        for batch in steps(batches):
            ids, bounds = scanner.places(batch.column("text"))
            n = batch.num_rows
            places, score = np.zeros(n, np.int64), np.zeros(n)
            first, last = np.full(n, np.iinfo(np.int64).max), np.full(n, -1, np.int64)
            base: list[set] = [set() for _ in range(n)]
            for at, row, label in scanner.phrase_starts(ids, bounds):
                np.add.at(places, row, 1)
                np.minimum.at(first, row, at - bounds[row])
                np.maximum.at(last, row, at - bounds[row])
                for r in np.unique(row).tolist():
                    base[r].add(label)
            every = [set(x) for x in base]
            blocks: list[list] = [[] for _ in range(n)]
            for row, start, end, share, label in scanner.blocks(ids, bounds):
                score[row] = max(score[row], share)
                every[row].add(label)
                blocks[row].append({"label": label, "first_word": start, "last_word": end, "share": float(share)})
            none = places == 0
            columns = [
                batch.column("doc_id"), pa.array(np.diff(bounds).astype(np.int64)), pa.array(places),
                pa.array(first, mask=none), pa.array(last, mask=none),
                pa.array([",".join(sorted(x)) for x in base]), pa.array([",".join(sorted(x)) for x in every]), pa.array(score), pa.array(blocks, BLOCKS),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "blocks"])

    schema = "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double, blocks array<struct<label: string, first_word: bigint, last_word: bigint, share: double>>"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scan, schema)


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label every document with the licence statements it holds."""
    return license_scan(spark.read.parquet(f"{tables_dir}/documents.parquet"))
