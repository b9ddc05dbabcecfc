"""Streaming keep-last upserts of landed bronze lines into silver.

Each micro-batch cleans its lines and writes the last line per fare key to the
changelog, where the greatest ``row_id`` wins.  No state is kept between batches, so the
stream's memory doesn't grow with the number of fares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareplane.operators import clean
from fareplane.session import new_run_dir
from fareplane.sources.tables import BRONZE_QUOTES, table_path
from fareplane.streaming.changelog import changelog_writer, current_rows, file_stream, run_until_caught_up

KEY = list(clean.KEY)
BRONZE_SCHEMA = T.StructType(
    [T.StructField("row_id", T.LongType()), T.StructField("src_file", T.StringType()),
     T.StructField("line_no", T.IntegerType())]
    + [T.StructField(c, T.StringType()) for c in (
        "snapshot_date", "origin", "dest", "depart_date", "price_usd", "scrape_ts", "gate",
        "trip_class", "number_of_changes", "airline", "cabin")]
)


def silver_upserts(lines: DataFrame) -> DataFrame:
    """Per fare key, the surviving line with the greatest ``row_id`` (late lines included)."""
    kept = clean.clean_lines(lines).where(F.col("reject_reason").isNull())
    return kept.groupBy(*KEY).agg(F.max(F.struct("row_id", "gate")).alias("last")).select(*KEY, "last.*")


def run(spark: SparkSession, source: str, out: str, files_per_batch: int | None = None) -> DataFrame:
    stream = file_stream(spark, source, BRONZE_SCHEMA, files_per_batch)
    changes, last = f"{out}/changes", F.col("row_id")
    run_until_caught_up(stream, f"{out}/_checkpoint", changelog_writer(changes, KEY, last, silver_upserts), "append")
    return current_rows(spark, changes, KEY, last).select("row_id", *KEY, "gate")


def stream_silver_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream bronze_quotes and return the upserted silver rows."""
    return run(spark, table_path(tables_dir, BRONZE_QUOTES), new_run_dir(spark, "stream_silver_upsert"))
