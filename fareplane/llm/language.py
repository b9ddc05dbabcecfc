"""Language identification by a small convolutional network over bytes.

Filters of several widths slide over the bytes of a window, each keeps its largest
response, and a softmax layer turns these into languages.  A filter's response is
a sum of table entries, one per byte, so no byte needs an embedding first.  The
network learns in NumPy on a bounded sample of labelled windows; every window of
every text is then scored.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareplane.llm.words import steps, utf8

WINDOW = 256
WIDTHS = (2, 3, 4)
#: Filters of each width.
FILTERS = 8
#: Labelled documents per language that the network learns from, one window of each.
LEARNED = 1500
#: Groups of tasks whose chosen documents are cut down before those of one language meet.
TASK_GROUPS = 256
#: Bytes of windows scored at once.
_SCORED = 512 << 10


class Network(NamedTuple):
    """``tables[j][b]`` is what byte b adds to each filter at its j-th place."""

    tables: np.ndarray
    bias: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray
    languages: list[str]


def _responses(tables: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Filter responses at each place of each window (zeros follow the window)."""
    n = windows.shape[1]
    padded = np.pad(windows, ((0, 0), (0, max(WIDTHS) - 1)))
    total = tables[0][padded[:, :n]]
    for j in range(1, max(WIDTHS)):
        total += tables[j][padded[:, j : j + n]]
    return total


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def train(windows: np.ndarray, labels: list[str], epochs: int = 12, batch: int = 64, rate: float = 0.01, seed: int = 3) -> Network:
    """Fit the network to byte windows (uint8, one row each) by Adam."""
    languages = sorted(set(labels))
    target = np.array([languages.index(x) for x in labels])
    rng, width, f = np.random.default_rng(seed), max(WIDTHS), FILTERS * len(WIDTHS)
    used = np.repeat(np.array(WIDTHS), FILTERS)[None, None, :] > np.arange(width)[:, None, None]
    tables = (rng.normal(0, 0.3, (width, 256, f)) * used).astype(np.float32)
    weights = [tables, np.zeros(f, np.float32), rng.normal(0, 0.3, (f, len(languages))).astype(np.float32), np.zeros(len(languages), np.float32)]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(windows))
        for at in range(0, len(order), batch):
            x, y = windows[order[at : at + batch]], target[order[at : at + batch]]
            responses = _responses(weights[0], x)
            place = responses.argmax(axis=1)
            peak = np.take_along_axis(responses, place[:, None, :], 1)[:, 0] + weights[1]
            pooled = np.maximum(peak, 0)
            error = _softmax(pooled @ weights[2] + weights[3])
            error[np.arange(len(y)), y] -= 1
            error /= len(y)
            back = (error @ weights[2].T) * (peak > 0)
            table_grad = np.zeros_like(weights[0])
            padded = np.pad(x, ((0, 0), (0, width - 1)))
            for j in range(width):
                byte = np.take_along_axis(padded, place + j, 1)
                np.add.at(table_grad[j], (byte, np.arange(f)[None, :]), back)
            grads = [table_grad * used, back.sum(0), pooled.T @ error, error.sum(0)]
            step += 1
            for w, g, m, v in zip(weights, grads, first, second, strict=True):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return Network(*weights, languages)


def predict(network: Network, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Language index and probability of each text: the mean of its windows' log odds."""
    data, bounds = utf8(column)
    count = np.maximum(1, -(-np.diff(bounds) // WINDOW))
    row = np.repeat(np.arange(len(count)), count)
    start = bounds[row] + (np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)) * WINDOW
    logs = np.empty((len(row), len(network.languages)))
    source = np.concatenate([data, np.zeros(1, np.uint8)])
    for i in range(0, len(row), _SCORED // WINDOW):
        at = start[i : i + _SCORED // WINDOW, None] + np.arange(WINDOW)
        windows = source[np.where(at < bounds[row[i : i + _SCORED // WINDOW] + 1][:, None], at, len(data))]
        pooled = np.maximum(_responses(network.tables, windows).max(axis=1) + network.bias, 0)
        logs[i : i + len(windows)] = np.log(_softmax(pooled @ network.out + network.out_bias) + 1e-9)
    mean = np.add.reduceat(logs, np.cumsum(count) - count) / count[:, None]
    odds = _softmax(mean)
    return odds.argmax(axis=1), odds.max(axis=1)


def learn(docs: DataFrame, learnable: Column, per_language: int = LEARNED) -> Network | None:
    """Fit a network to at most ``per_language`` labelled rows of each language, chosen by hash.

    Each row gives one window from a place that its hash names.  Without a labelled
    row there is nothing to learn, and no network.  The choice is made by task, by group of tasks
    and then by language, so no task gets more than a few rows of each other one.
    """
    pick = F.xxhash64(F.lit(5), "doc_id", "text")
    chosen = docs.where(learnable & F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    chosen = chosen.select("lang", pick.alias("pick"), F.substring(F.col("text"), (F.pmod(pick, F.greatest(F.length("text") - WINDOW, F.lit(1))) + 1).cast("int"), F.lit(WINDOW)).alias("text"))
    chosen = chosen.withColumn("tasks", F.spark_partition_id() % TASK_GROUPS)
    for group in (["lang", "tasks"], ["lang"]):
        rank = F.row_number().over(Window.partitionBy(*group).orderBy("pick", "text"))
        chosen = chosen.withColumn("rank", rank).where(F.col("rank") <= per_language)
    rows = chosen.orderBy("lang", "rank").collect()
    if not rows:
        return None
    windows = np.zeros((len(rows), WINDOW), np.uint8)
    for i, r in enumerate(rows):
        own = np.frombuffer(r.text.encode()[:WINDOW], np.uint8)
        windows[i, : len(own)] = own
    return train(windows, [r.lang for r in rows])


def identify(docs: DataFrame, learnable: Column) -> DataFrame:
    """Per row: doc_id, lang_pred and score, by a network that learns from the ``learnable`` rows.

    ``und`` (score 0) stands for a text that is null or has no letter, and for every
    text when nothing can be learned.  Repeated rows are scored alike; rows without a
    language are scored but not learned from; other columns are ignored.
    """
    network = learn(docs, learnable)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches):
            lettered = np.array(batch.column("lettered").to_pylist(), bool)
            names, score = np.full(batch.num_rows, "und", object), np.zeros(batch.num_rows)
            if network is not None and lettered.any():
                best, odds = predict(network, batch.column("text"))
                names = np.where(lettered, np.array(network.languages, object)[best], "und")
                score = np.where(lettered, odds, 0.0)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(names.tolist(), pa.string()), pa.array(score)], names=["doc_id", "lang_pred", "score"])

    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("lettered")
    return docs.select(F.col("doc_id").cast("long"), "text", lettered).mapInArrow(run, "doc_id long, lang_pred string, score double")


def remainder(parts: int) -> Column:
    """A document's fixed part of ``parts``, from its id."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict every document's language; a quarter of the documents is never learned from."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    held_out = F.coalesce(remainder(4) == 2, F.lit(False))
    return identify(docs, ~held_out).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
