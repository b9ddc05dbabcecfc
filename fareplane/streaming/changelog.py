"""Idempotent changelog sinks for streams, and the current table they add up to.

Every micro-batch writes its changes to a folder of its own, so a batch replayed after
a failure rewrites the same folder.  Each ``FOLDED`` finished folders are folded into one of
the next level, which keeps only the newest row per key, and so on upwards.  The
current table is read from the fewest folders that cover all batches: their number grows with
the logarithm of the history, and no batch rewrites the whole table.

Folded folders stay where they are, since a reader may still be using them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareplane.sources.files import exists

BATCH = "batch_id"
#: Folders that are folded into one of the next level.
FOLDED = 8


def file_stream(spark: SparkSession, path: str, schema: T.StructType, files_per_batch: int | None = None) -> DataFrame:
    """A stream of the Parquet files landing at ``path``.

    A file stream watches a folder; a table stored as one file is watched
    through a glob that matches just that file.
    """
    if exists(spark, path) and not _is_dir(spark, path):
        path = path[:-1] + f"[{path[-1]}]"
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.getFileStatus(p).isDirectory())


def _folder(root: str, level: int, last: int) -> str:
    """The folder of the ``FOLDED ** level`` batches that end with batch ``last``."""
    return f"{root}/level={level}/{BATCH}={last}"


def _newest_rows(spark: SparkSession, root: str, folders: list[str], key: list[str], newest: Column | None) -> DataFrame:
    changes = spark.read.option("basePath", root).parquet(*folders).drop("level")
    others = F.struct(*[c for c in changes.columns if c not in (*key, BATCH)])
    row = F.max_by(others, F.col(BATCH) if newest is None else newest)
    return changes.groupBy(*key).agg(row.alias("row")).select(*key, "row.*")


def write_changes(changes: DataFrame, batch_id: int, root: str, key: list[str], newest: Column | None = None) -> None:
    """Write a micro-batch's changes below ``root``, and fold the stretches of batches that it completes.

    Of rows with equal ``key`` the one with the greatest ``newest`` counts, by default that of the last batch.
    """
    changes.write.mode("overwrite").parquet(_folder(root, 0, batch_id))
    level, width = 0, 1
    while (batch_id + 1) % (width * FOLDED) == 0:
        parts = [_folder(root, level, batch_id - i * width) for i in range(FOLDED)]
        level, width = level + 1, width * FOLDED
        _newest_rows(changes.sparkSession, root, parts, key, newest).write.mode("overwrite").parquet(_folder(root, level, batch_id))


def changelog_writer(root: str, key: list[str], newest: Column | None = None, transform: Callable[[DataFrame], DataFrame] | None = None):
    """``foreachBatch`` function that writes each micro-batch, transformed if asked, as changes below ``root``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        write_changes(transform(batch) if transform else batch, batch_id, root, key, newest)

    return write


def run_until_caught_up(stream: DataFrame, checkpoint: str, sink, output_mode: str = "update") -> None:
    """Process everything available now, then stop; a restart resumes from ``checkpoint``."""
    query = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def covering_folders(spark: SparkSession, root: str) -> list[str]:
    """The fewest finished folders that hold all batches written so far."""
    folders, first = [], 0
    while True:
        found, width, level = None, 1, 0
        while first % width == 0 and exists(spark, f"{_folder(root, level, first + width - 1)}/_SUCCESS"):
            found, after = _folder(root, level, first + width - 1), first + width
            level, width = level + 1, width * FOLDED
        if found is None:
            return folders
        folders.append(found)
        first = after


def current_rows(spark: SparkSession, root: str, key: list[str], newest: Column | None = None) -> DataFrame:
    """The row that counts for every key, as in ``write_changes`` (null key values are values)."""
    folders = covering_folders(spark, root)
    if not folders:
        raise FileNotFoundError(f"no finished batch below {root}")
    return _newest_rows(spark, root, folders, key, newest)
