"""Reading the fare tables from a folder of Parquet files.

Each table is stored as ``<folder>/<name>.parquet``.  Reads are lazy, so
Catalyst prunes columns and pushes filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_FARES = "raw_fares"
BRONZE_QUOTES = "bronze_quotes"
API_RESPONSES = "api_responses"
SNAPSHOT_BODIES = "snapshot_bodies"
COLLECT_CONFIG = "collect_config"
INGEST_RUNS = "ingest_runs"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


# Tables of landed text and JSON: parsing them is CPU-heavy per row.
TEXT_TABLES = (BRONZE_QUOTES, API_RESPONSES, SNAPSHOT_BODIES)


def read_table(spark: SparkSession, tables_dir: str, name: str, spread: bool | None = None) -> DataFrame:
    """The table ``name``.

    A text table whose scan is planned in fewer splits than the cluster has
    cores is spread round-robin, so the parsing that follows uses every
    core; large tables plan many splits and are read as they are.  Typed
    tables are never spread: their aggregations combine map-side anyway.
    """
    df = spark.read.parquet(table_path(tables_dir, name))
    if spread is None:
        spread = name in TEXT_TABLES
    if spread:
        try:
            cores = spark.sparkContext.defaultParallelism
            splits = df.rdd.getNumPartitions()
        except Exception:  # sessions without RDD access read the table as it is
            return df
        if splits < cores:
            df = df.repartition(cores)
    return df
