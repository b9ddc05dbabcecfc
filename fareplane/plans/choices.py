"""Jobs that compare what a traveller could pay: nearby departure days and similar flights."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fareplane.operators import choices as ops
from fareplane.operators import marts
from fareplane.plans.forecast import NEXT_PRICE_TRAINING_SET_SQL, written_rows
from fareplane.sources.tables import RAW_FARES, read_table

FLEXIBLE_DATE_SAVINGS_SQL = f"""
WITH offers AS (
  SELECT *, CAST(round(price_usd * 100) AS BIGINT) AS cents FROM ({NEXT_PRICE_TRAINING_SET_SQL}) t
), savings AS (
  SELECT a.origin, a.dest, a.cents - min(b.cents) AS saving
  FROM offers a JOIN offers b
    ON a.origin IS NOT DISTINCT FROM b.origin AND a.dest IS NOT DISTINCT FROM b.dest
   AND a.snapshot_date = b.snapshot_date AND abs(a.depart_date - b.depart_date) <= 3
  GROUP BY a.origin, a.dest, a.snapshot_date, a.depart_date, a.cents
)
SELECT origin, dest, count(*) AS travellers, count(*) FILTER (saving > 0) AS could_save,
       CAST((2 * sum(saving) + count(*)) // (2 * count(*)) AS DOUBLE) / 100 AS mean_saving_usd
FROM savings GROUP BY origin, dest
"""

RATE_CURRENT_FARES_SQL = f"""
WITH offers AS (
  SELECT *, CASE WHEN lead_time_days < 7 THEN '0-6' WHEN lead_time_days < 14 THEN '7-13'
                 WHEN lead_time_days < 30 THEN '14-29' ELSE '30+' END AS lead_time_bucket
  FROM ({NEXT_PRICE_TRAINING_SET_SQL}) t
), flights AS (
  SELECT * FROM offers WHERE depart_date > (SELECT max(snapshot_date) FROM offers)
  QUALIFY row_number() OVER (PARTITION BY origin, dest, depart_date ORDER BY snapshot_date DESC) = 1
)
SELECT a.origin, a.dest, a.depart_date, a.snapshot_date, a.price_usd, a.lead_time_bucket,
       count(b.price_usd) AS comparable_prices,
       CASE WHEN count(b.price_usd) > 0
            THEN CAST(count(*) FILTER (b.price_usd < a.price_usd) AS DOUBLE) / count(b.price_usd) END AS cheaper_share
FROM flights a LEFT JOIN offers b
  ON a.origin IS NOT DISTINCT FROM b.origin AND a.dest IS NOT DISTINCT FROM b.dest
 AND a.lead_time_bucket = b.lead_time_bucket AND a.depart_date <> b.depart_date
GROUP BY ALL
"""


def flexible_date_savings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per route, what travellers save by departing up to three days earlier or later."""
    return ops.flexible_date_savings(marts.fact_from_raw(read_table(spark, tables_dir, RAW_FARES)))


def rate_current_fares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every flight still to depart: is its price low or high for the route at that lead time?"""
    return ops.rate_current_fares(written_rows(spark, tables_dir))
