"""Jobs that reconcile the fare feeds and report on ingest runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fareplane.operators import feeds as ops
from fareplane.operators import ingest
from fareplane.plans.ingest import BACKFILL_DATES_SQL
from fareplane.sources.tables import API_RESPONSES, INGEST_RUNS, SNAPSHOT_BODIES, read_table

INGEST_RUN_REPORT_SQL = f"""
WITH dates AS ({BACKFILL_DATES_SQL}), latest AS (
  SELECT run_date, body FROM snapshot_bodies
  QUALIFY row_number() OVER (PARTITION BY run_date ORDER BY fetched_at DESC, body_id DESC) = 1
), replies AS (
  SELECT run_date, true AS replied,
         CASE WHEN coalesce(json_valid(body), false) THEN
           CASE WHEN json_type(body) = 'ARRAY' THEN json_array_length(body)
                WHEN json_type(body, '$.results') = 'ARRAY' THEN json_array_length(body, '$.results') END END AS n
  FROM latest
), plan AS (
  SELECT run_id, seq, run_date, coalesce(replied, false) AND n IS NULL AS bad, coalesce(n, 0) AS n
  FROM dates LEFT JOIN replies USING (run_date)
), stopped AS (
  SELECT *, min(CASE WHEN bad THEN run_date END) OVER (PARTITION BY run_id) AS failed_date FROM plan
)
SELECT r.run_id, count(s.run_date) AS days,
       CAST(coalesce(sum(n) FILTER (failed_date IS NULL OR run_date < failed_date), 0) AS BIGINT) AS total_records,
       CASE WHEN max(failed_date) IS NULL THEN 'ok' ELSE 'failed' END AS status, max(failed_date) AS failed_date
FROM ingest_runs r LEFT JOIN stopped s USING (run_id) GROUP BY r.run_id
"""


def compare_fare_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which flights each feed quotes on a day, and how far their lowest prices differ."""
    collector = ingest.collect_quotes(read_table(spark, tables_dir, API_RESPONSES))
    return ops.compare_feeds(collector, ops.snapshot_feed_quotes(read_table(spark, tables_dir, SNAPSHOT_BODIES)))


def ingest_run_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days and records that each requested ingest run landed, and where it failed."""
    return ops.ingest_run_report(read_table(spark, tables_dir, INGEST_RUNS), read_table(spark, tables_dir, SNAPSHOT_BODIES))
