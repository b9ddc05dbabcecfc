"""A quality classifier that can be read: a generalised additive model with pairs.

Each feature of a text has a lookup table over its bins, and a few pairs of features
have one over their joint bins.  A text's score is the sum of its table entries,
through the logistic function.  The tables are boosted in turn, feature after
feature, by shallow trees on what is still unexplained.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from fareplane.llm.language import remainder
from fareplane.llm.words import mix, steps, utf8, word_hashes

BINS = 32
#: Labelled documents that the model learns from.
LEARNED = 20_000

FEATURES = ["words", "word_length", "symbols", "capitals", "digits", "distinct_words", "repeated_pairs", "repeated_lines", "long_words", "line_words"]


def _share(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Share of true flags between neighbouring bounds; 0 where there are none."""
    total = np.concatenate([[0], np.cumsum(flags)])
    return (total[bounds[1:]] - total[bounds[:-1]]) / np.maximum(np.diff(bounds), 1)


def _distinct(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Share of distinct values between neighbouring bounds; 1 where there are none."""
    return np.array([len(np.unique(hashes[a:b])) / (b - a) if b > a else 1.0 for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)])


def features(column: pa.Array) -> np.ndarray:
    """One row of FEATURES for each whole text."""
    data, bytes_at = utf8(column)
    words = word_hashes(column)
    n = np.diff(words.bounds)
    pairs = mix(words.hashes[:-1] * np.uint64(3) + words.hashes[1:]) if len(words.hashes) else words.hashes
    pair_at = np.minimum(words.bounds, len(pairs))
    lines = word_hashes(column, np.arange(256) != 10)
    symbol = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>!@^~_=+{}[]\\/", np.uint8))
    byte = np.arange(256)
    return np.column_stack(
        [
            np.log1p(n),
            np.diff(np.concatenate([[0], np.cumsum(words.lengths)])[words.bounds]) / np.maximum(n, 1),
            _share(symbol[data], bytes_at),
            _share(((byte > 64) & (byte < 91))[data], bytes_at),
            _share(((byte > 47) & (byte < 58))[data], bytes_at),
            _distinct(words.hashes, words.bounds),
            1 - _distinct(pairs, pair_at),
            1 - _distinct(lines.hashes, lines.bounds),
            _share(words.lengths > 20, words.bounds),
            np.log1p(n / np.maximum(np.diff(lines.bounds), 1)),
        ]
    )


class Model(NamedTuple):
    """Bin edges per feature, the tables of features and pairs, and the mean log odds."""

    edges: list[np.ndarray]
    single: np.ndarray
    pairs: dict[tuple[int, int], np.ndarray]
    mean: float

    def score(self, x: np.ndarray) -> np.ndarray:
        bins = _binned(x, self.edges)
        total = self.mean + sum(self.single[j][bins[:, j]] for j in range(len(self.edges)))
        for (i, j), table in self.pairs.items():
            total = total + table[bins[:, i], bins[:, j]]
        return 1 / (1 + np.exp(-total))


def _binned(x: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
    return np.column_stack([np.searchsorted(e, x[:, j], "right") for j, e in enumerate(edges)])


def _best_cut(grad: np.ndarray, weight: np.ndarray) -> tuple[float, int]:
    """The gain and place of the cut that explains most, for sums along bins."""
    g, w = np.cumsum(grad)[:-1], np.cumsum(weight)[:-1]
    gain = g**2 / (w + 1) + (grad.sum() - g) ** 2 / (weight.sum() - w + 1)
    k = int(np.argmax(gain))
    return float(gain[k]), k + 1


def _tree(grad: np.ndarray, weight: np.ndarray, depth: int = 2) -> np.ndarray:
    """A shallow tree's value in every bin."""
    if depth == 0 or len(grad) < 2:
        return np.full(len(grad), grad.sum() / (weight.sum() + 1))
    _, k = _best_cut(grad, weight)
    return np.concatenate([_tree(grad[:k], weight[:k], depth - 1), _tree(grad[k:], weight[k:], depth - 1)])


def _corners(grad: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """One cut along each axis of a pair: its gain and its value in every joint bin."""
    _, i = _best_cut(grad.sum(1), weight.sum(1))
    _, j = _best_cut(grad.sum(0), weight.sum(0))
    out, gain = np.empty_like(grad), 0.0
    for a in (slice(0, i), slice(i, None)):
        for b in (slice(0, j), slice(j, None)):
            g, w = grad[a, b].sum(), weight[a, b].sum()
            out[a, b] = g / (w + 1)
            gain += g**2 / (w + 1)
    return gain, out


def fit(x: np.ndarray, y: np.ndarray, rounds: int = 150, pair_rounds: int = 60, most_pairs: int = 4, rate: float = 0.15) -> Model:
    """Boost the feature tables in turn, then those of the pairs that still explain most."""
    edges = [np.unique(np.quantile(x[:, j], np.linspace(0, 1, BINS + 1)[1:-1])) for j in range(x.shape[1])]
    bins, p = _binned(x, edges), (y.sum() + 1) / (len(y) + 2)
    mean = float(np.log(p / (1 - p)))
    total, single = np.full(len(y), mean), np.zeros((x.shape[1], BINS))

    def slopes(key: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        odds = 1 / (1 + np.exp(-total))
        return np.bincount(key, y - odds, size), np.bincount(key, odds * (1 - odds), size)

    for _ in range(rounds):
        for j in range(x.shape[1]):
            step = rate * _tree(*slopes(bins[:, j], BINS))
            single[j] += step
            total += step[bins[:, j]]
    joint = {(i, j): bins[:, i] * BINS + bins[:, j] for i, j in combinations(range(x.shape[1]), 2)}
    square = lambda key: [s.reshape(BINS, BINS) for s in slopes(key, BINS * BINS)]
    best = sorted(joint, key=lambda k: -_corners(*square(joint[k]))[0])[:most_pairs]
    pairs = {k: np.zeros((BINS, BINS)) for k in best}
    for _ in range(pair_rounds):
        for k in best:
            step = rate * _corners(*square(joint[k]))[1]
            pairs[k] += step
            total += step.ravel()[joint[k]]
    return Model(edges, single, pairs, mean)


def learn(docs: DataFrame, labels: DataFrame, most: int = LEARNED) -> Model | None:
    """Fit the model to at most ``most`` labelled documents, chosen by a hash of their ids.

    ``labels`` has doc_id and quality (0 or 1); a document labelled more than once
    counts as good only if every label says so.  Without labels there is no model.
    """
    known = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    chosen = known.orderBy(F.xxhash64(F.lit(11), "doc_id"), "doc_id").limit(most).withColumnRenamed("doc_id", "known_id")
    docs = docs.select("doc_id", "text")
    rows = docs.join(F.broadcast(chosen), F.col("doc_id") == F.col("known_id")).select("doc_id", "text", F.col("quality").cast("double"))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches):
            x = features(batch.column("text"))
            lists = pa.FixedSizeListArray.from_arrays(pa.array(x.ravel()), x.shape[1]).cast(pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists, batch.column("quality")], names=["doc_id", "x", "y"])

    found = rows.mapInArrow(measure, "doc_id long, x array<double>, y double").limit(2 * most).toPandas().sort_values("doc_id", kind="stable")
    return fit(np.array(found.x.tolist()), found.y.to_numpy()) if len(found) else None


def classify(docs: DataFrame, model: Model | None, least: float = 0.3) -> DataFrame:
    """Add ``score`` (0 to 1, higher: better) and ``predicted`` (1 from ``least`` on) to every row.

    Only the text counts; null is empty, and an empty text gets the score of its
    features like any other.  Without a model every score is 0.5.  Repeated rows
    score alike.  Columns of ``docs`` of these two names give way to the new ones.
    """
    kept = [c for c in docs.columns if c not in ("score", "predicted")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches):
            score = model.score(features(batch.column("text"))) if model else np.full(batch.num_rows, 0.5)
            columns = [*batch.columns, pa.array(score), pa.array((score >= least).astype(np.int32))]
            yield pa.RecordBatch.from_arrays(columns, names=[*kept, "score", "predicted"])

    rows = docs.select(*kept)
    return rows.mapInArrow(run, StructType([*rows.schema, StructField("score", DoubleType()), StructField("predicted", IntegerType())]))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document's quality; a fifth of the documents is never learned from."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    held_out = F.coalesce(remainder(5) == 0, F.lit(False))
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(~held_out)
    return classify(docs, learn(docs, labels)).select("doc_id", held_out.alias("held_out"), "score", "predicted")
