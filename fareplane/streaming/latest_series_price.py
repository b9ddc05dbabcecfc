"""Streaming latest observed price of every flight series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareplane.contract import RAW_FARES_SCHEMA
from fareplane.operators import marts
from fareplane.session import new_run_dir
from fareplane.sources.tables import RAW_FARES, table_path
from fareplane.streaming.changelog import changelog_writer, current_rows, file_stream, run_until_caught_up

KEY = ["origin", "dest", "depart_date"]


def latest_prices(raw_stream: DataFrame) -> DataFrame:
    """Per series, the row with the greatest snapshot day, then latest scrape, then lowest price.

    The choice is the maximum of an ordering struct, so it does not depend
    on arrival order and the state holds one struct per series.
    """
    stg = marts.stg_fares(raw_stream).where(F.col("snapshot_date").isNotNull())
    best = F.max(F.struct("snapshot_date", "scrape_ts", (-F.col("price_usd")).alias("neg_price"), "price_usd"))
    return stg.groupBy(*KEY).agg(best.alias("b")).select(
        *KEY, F.col("b.snapshot_date").alias("snapshot_date"), F.col("b.scrape_ts").alias("scrape_ts"),
        F.col("b.price_usd").alias("price_usd"),
    )


def run(spark: SparkSession, source: str, out: str, files_per_batch: int | None = None) -> DataFrame:
    stream = file_stream(spark, source, RAW_FARES_SCHEMA, files_per_batch)
    run_until_caught_up(latest_prices(stream), f"{out}/_checkpoint", changelog_writer(f"{out}/changes", KEY))
    return current_rows(spark, f"{out}/changes", KEY)


def stream_latest_series_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream raw_fares and return the latest price of every series."""
    return run(spark, table_path(tables_dir, RAW_FARES), new_run_dir(spark, "stream_latest_series_price"))
