"""The route price index over the fare fact of raw_fares."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fareplane.operators import marts
from fareplane.operators import price_index as ops
from fareplane.plans.sql_parts import FACT_FARES_SQL
from fareplane.sources.tables import RAW_FARES, read_table

ROUTE_PRICE_INDEX_SQL = f"""
WITH fares AS (
  SELECT snapshot_date, origin, dest, CAST(price_usd * 100 AS DOUBLE) AS cents,
         min(snapshot_date) OVER (PARTITION BY origin, dest) AS first_day
  FROM ({FACT_FARES_SQL}) f WHERE price_usd > 0 AND snapshot_date IS NOT NULL
), base AS (
  SELECT origin, dest, median(cents) / 100 AS base_price_usd
  FROM fares WHERE snapshot_date <= first_day + 6 GROUP BY origin, dest
), daily AS (
  SELECT snapshot_date, origin, dest, median(cents) / 100 AS median_price_usd, count(*) AS samples
  FROM fares GROUP BY snapshot_date, origin, dest
)
SELECT snapshot_date, d.origin, d.dest, median_price_usd, base_price_usd,
       100 * median_price_usd / base_price_usd AS price_index, samples
FROM daily d JOIN base b ON d.origin IS NOT DISTINCT FROM b.origin AND d.dest IS NOT DISTINCT FROM b.dest
"""


def route_price_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily median fare per route, relative to the route's own first week."""
    return ops.route_price_index(marts.fact_from_raw(read_table(spark, tables_dir, RAW_FARES)))
