"""Streaming per-day, per-route mean fare over warehouse rows as they land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareplane.contract import RAW_FARES_SCHEMA
from fareplane.functions.money import mean_parts, rounded_mean
from fareplane.operators import marts
from fareplane.session import new_run_dir
from fareplane.sources.tables import RAW_FARES, table_path
from fareplane.streaming.changelog import changelog_writer, current_rows, file_stream, run_until_caught_up

KEY = ["snapshot_date", "origin", "dest"]


def daily_route_sums(raw_stream: DataFrame) -> DataFrame:
    """Running sum of cents and count per day and route; late rows update their own day."""
    fact = marts.fact_from_raw(raw_stream)
    return fact.groupBy(*KEY).agg(*mean_parts(F.col("price_usd"), "avg_price_usd"), F.count(F.lit(1)).alias("samples"))


def current_daily_avg(spark: SparkSession, changes: str) -> DataFrame:
    return current_rows(spark, changes, KEY).select(*KEY, rounded_mean("avg_price_usd"), "samples")


def run(spark: SparkSession, source: str, out: str, files_per_batch: int | None = None) -> DataFrame:
    stream = file_stream(spark, source, RAW_FARES_SCHEMA, files_per_batch)
    run_until_caught_up(daily_route_sums(stream), f"{out}/_checkpoint", changelog_writer(f"{out}/changes", KEY))
    return current_daily_avg(spark, f"{out}/changes")


def stream_route_daily_avg(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream raw_fares and return the maintained per-day route means."""
    return run(spark, table_path(tables_dir, RAW_FARES), new_run_dir(spark, "stream_route_daily_avg"))
