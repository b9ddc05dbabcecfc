"""Streaming flattening of route replies into bronze quote rows.

Each micro-batch picks the latest good reply per route and day among its own, writes
their quotes under ``rows/dt=<day>/batch_id=<n>``, and notes the picks in a changelog.
The latest pick of a route-day over all batches tells which of its rows are current, so a
retry replaces an earlier reply's rows however late it comes.  No state is kept
between batches, and reply texts are neither shuffled to choose among them nor stored again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareplane.contract import DEFAULT_DAYS_AHEAD
from fareplane.operators import ingest
from fareplane.plans.landing import BRONZE_QUOTE_SCHEMA
from fareplane.session import new_run_dir
from fareplane.sources.sinks import DAY_COLUMN, with_day
from fareplane.sources.tables import API_RESPONSES, table_path
from fareplane.streaming.changelog import BATCH, current_rows, file_stream, run_until_caught_up, write_changes

ROUTE_DAY = list(ingest.ROUTE_DAY)
API_SCHEMA = T.StructType(
    [
        T.StructField("response_id", T.LongType()), T.StructField("origin", T.StringType()),
        T.StructField("dest", T.StringType()), T.StructField("snapshot_date", T.DateType()),
        T.StructField("scrape_ts", T.TimestampType()), T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)


def latest_reply() -> Column:
    """Orders the replies of a route-day: the greatest counts."""
    return F.struct("scrape_ts", "response_id")


def picked_replies(replies: DataFrame) -> DataFrame:
    """Per route and day, time and id of the latest reply with status 200: one without quotes counts too."""
    return replies.where("status = 200").groupBy(*ROUTE_DAY).agg(F.max(latest_reply()).alias("reply")).select(*ROUTE_DAY, "reply.*")


def landing_writer(out: str, days_ahead: int):
    def write(replies: DataFrame, batch_id: int) -> None:
        picks = picked_replies(replies).withColumn("rows_batch", F.lit(batch_id))
        write_changes(picks, batch_id, f"{out}/picks", ROUTE_DAY, latest_reply())
        chosen = replies.join(picks.select("response_id"), "response_id", "left_semi")
        (
            with_day(ingest.quotes_of_replies(chosen, days_ahead), "snapshot_date")
            .withColumn(BATCH, F.lit(batch_id))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(DAY_COLUMN, BATCH)
            .parquet(f"{out}/rows")
        )

    return write


def current_quotes(spark: SparkSession, out: str) -> DataFrame:
    picks = current_rows(spark, f"{out}/picks", ROUTE_DAY, latest_reply()).select(*ROUTE_DAY, F.col("rows_batch").alias(BATCH))
    rows = spark.read.schema(T.StructType([*BRONZE_QUOTE_SCHEMA, T.StructField(BATCH, T.IntegerType())])).parquet(f"{out}/rows")
    return rows.join(picks, [*ROUTE_DAY, BATCH], "left_semi").select(*BRONZE_QUOTE_SCHEMA.names)


def run(spark: SparkSession, source: str, out: str, files_per_batch: int | None = None,
        days_ahead: int = DEFAULT_DAYS_AHEAD) -> DataFrame:
    stream = file_stream(spark, source, API_SCHEMA, files_per_batch)
    run_until_caught_up(stream, f"{out}/_checkpoint", landing_writer(out, days_ahead), "append")
    return current_quotes(spark, out)


def stream_bronze_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream api_responses and return the current bronze quote rows."""
    return run(spark, table_path(tables_dir, API_RESPONSES), new_run_dir(spark, "stream_bronze_landing"))
