"""Incremental maintenance of silver and of the fare fact.

Silver and the fact are Parquet tables partitioned by snapshot day.  A batch
rewrites only the days it touches, with dynamic partition overwrite:

* silver merge: each batch of whole landing days is cleaned, then merged
  with the stored rows of the snapshot days it touches; per fare key the
  line with the greatest ``row_id`` wins.  The merged days are written to a
  staging folder before they replace their partitions, so the write never
  reads the files it replaces.  A ledger of merged files makes a
  re-run a no-op.
* fact refresh: each batch of snapshot days is rebuilt from raw.fares and
  replaces exactly those days.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareplane.operators import clean, marts
from fareplane.plans.silver import SILVER_ROWS_SQL
from fareplane.plans.sql_parts import FACT_FARES_SQL
from fareplane.plans.warehouse import landed_between, landing_day
from fareplane.session import new_run_dir
from fareplane.sources.files import exists
from fareplane.sources.tables import BRONZE_QUOTES, RAW_FARES, read_table

PART = "snapshot_day"
SILVER_MERGE_COLUMNS = (
    "row_id", "snapshot_date", "origin", "dest", "depart_date", "price_usd", "scrape_ts", "gate", "cabin",
)

SILVER_INCREMENTAL_MERGE_SQL = f"SELECT {', '.join(SILVER_MERGE_COLUMNS)} FROM ({SILVER_ROWS_SQL}) s"
FACT_FARES_INCREMENTAL_SQL = FACT_FARES_SQL


def _day_text(c: str):
    return F.date_format(F.col(c), "yyyy-MM-dd")


def merge_silver_batch(lines: DataFrame, silver_path: str, ledger: str,
                       load_ts: dt.datetime | None = None) -> None:
    """Clean one batch of landing days and upsert it into silver by fare key.

    The batch's cleaned rows are staged once in the shared folder; the
    stored rows of the snapshot days they touch are merged with them, and
    the merged days are staged again before they replace their partitions,
    so the rewrite never reads the files it replaces.
    """
    spark = lines.sparkSession
    staging = f"{silver_path}_staging/{uuid.uuid4().hex}"
    incoming = clean.bronze_to_silver(lines, load_ts).withColumn(PART, _day_text("snapshot_date"))
    incoming.write.parquet(f"{staging}/incoming")
    incoming = spark.read.parquet(f"{staging}/incoming")
    touched = [r[PART] for r in incoming.select(PART).distinct().collect()]
    if touched:
        merged = incoming
        if exists(spark, silver_path):
            stored = spark.read.parquet(silver_path).where(F.col(PART).isin(touched)).select(*incoming.columns)
            winners = clean.keep_last(stored.unionByName(incoming), clean.KEY, "row_id").drop("copies")
            winners.select(*incoming.columns).write.parquet(f"{staging}/merged")
            merged = spark.read.parquet(f"{staging}/merged")
        merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(PART).parquet(
            silver_path
        )
    lines.select("src_file").distinct().write.mode("append").parquet(ledger)


def merge_landing_days(bronze: DataFrame, silver_path: str, days_per_batch: int = 30) -> int:
    """Merge every file that is not yet merged into silver, by landing day, in batches.

    A file that arrives late in a merged day is merged by the next call.  Returns the
    number of batches merged.  Lines without a landing day are a batch of their own.
    The range of days reaches the scan, which skips the rest of the table.
    """
    spark = bronze.sparkSession
    ledger = f"{silver_path}_merged_files"
    if exists(spark, ledger):
        bronze = bronze.join(spark.read.parquet(ledger).distinct(), "src_file", "left_anti").select(bronze.columns)
    found = [r.day for r in bronze.select(landing_day().alias("day")).distinct().collect()]
    days = sorted(d for d in found if d)
    batches = [landed_between(days[i], days[i:i + days_per_batch][-1]) for i in range(0, len(days), days_per_batch)]
    if None in found:
        batches.append(landing_day().isNull())
    for batch in batches:
        merge_silver_batch(bronze.where(batch), silver_path, ledger)
    return len(batches)


def silver_incremental_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build silver by merging landing-day batches in order; return its current rows."""
    silver_path = new_run_dir(spark, "silver") + "/silver"
    merge_landing_days(read_table(spark, tables_dir, BRONZE_QUOTES), silver_path)
    return spark.read.parquet(silver_path).select(*SILVER_MERGE_COLUMNS)


def replace_fact_days(fact_rows: DataFrame, fact_path: str, days: set[str | None] = frozenset()) -> None:
    """Replace the fact rows of the snapshot days in ``fact_rows``, and empty the other ``days``."""
    rows = fact_rows.withColumn(PART, _day_text("snapshot_date"))
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(PART).parquet(fact_path)
    gone = {d for d in days if d} - {r[PART] for r in rows.select(PART).distinct().collect()} if days else ()
    for day in sorted(gone):
        fact_rows.limit(0).write.mode("overwrite").parquet(f"{fact_path}/{PART}={day}")


def refresh_fact_by_month(raw: DataFrame, fact_path: str) -> int:
    """Rebuild the fact one calendar month of snapshot days at a time (null days alone)."""
    days = [r.snapshot_date for r in raw.select("snapshot_date").distinct().collect()]
    months = sorted({d and d.replace(day=1) for d in days}, key=lambda m: (m is None, m))
    for m in months:
        day = F.col("snapshot_date")
        within = day.isNull() if m is None else (day >= F.lit(m)) & (day < F.add_months(F.lit(m), 1))
        own = {str(d) for d in days if d and d.replace(day=1) == m}
        replace_fact_days(marts.fact_from_raw(raw.where(within)), fact_path, own)
    return len(months)


def fact_fares_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maintain the fact by replacing snapshot days batch by batch; return its rows."""
    fact_path = new_run_dir(spark, "marts") + "/fact_fares"
    refresh_fact_by_month(read_table(spark, tables_dir, RAW_FARES), fact_path)
    return spark.read.parquet(fact_path).select(*marts.FACT_COLUMNS)
