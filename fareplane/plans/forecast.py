"""Jobs that forecast a flight's next price from the whole fare history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareplane.operators import forecast as ops
from fareplane.operators import marts, model
from fareplane.plans.sql_parts import FACT_FARES_SQL
from fareplane.session import new_run_dir
from fareplane.sources.tables import RAW_FARES, read_table

NEXT_PRICE_TRAINING_SET_SQL = f"""
WITH days AS (
  SELECT origin, dest, depart_date, snapshot_date, lead_time_days, min(price_usd) AS price
  FROM ({FACT_FARES_SQL}) f WHERE price_usd > 0 AND lead_time_days >= 0
  GROUP BY origin, dest, depart_date, snapshot_date, lead_time_days
)
SELECT origin, dest, depart_date, snapshot_date, lead_time_days, CAST(price AS DOUBLE) AS price_usd,
       CAST(price - min(price) OVER (seen ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS DOUBLE) AS delta_from_3d_min,
       CASE WHEN lead(price) OVER seen < price THEN 1 WHEN lead(price) OVER seen >= price THEN 0 END AS drops_next
FROM days WINDOW seen AS (PARTITION BY origin, dest, depart_date ORDER BY snapshot_date)
"""

BUY_WAIT_BACKTEST_SQL = f"""
WITH offers AS (
  SELECT *, CAST(round(price_usd * 100) AS BIGINT) AS cents FROM ({NEXT_PRICE_TRAINING_SET_SQL}) t
), days AS (
  SELECT *, max(snapshot_date) OVER (PARTITION BY origin, dest, depart_date) AS last_day,
         min(CASE WHEN delta_from_3d_min = 0 THEN snapshot_date END) OVER (
           PARTITION BY origin, dest, depart_date ORDER BY snapshot_date
           ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS low_day
  FROM offers
), trips AS (
  SELECT a.origin, a.dest, a.snapshot_date AS arrived, b.snapshot_date AS paid, a.cents - b.cents AS saving
  FROM days a JOIN offers b
    ON a.origin IS NOT DISTINCT FROM b.origin AND a.dest IS NOT DISTINCT FROM b.dest
   AND a.depart_date = b.depart_date AND b.snapshot_date = coalesce(a.low_day, a.last_day)
)
SELECT origin, dest, count(*) AS travellers, count(*) FILTER (paid > arrived) AS waited,
       count(*) FILTER (saving < 0) AS paid_more,
       CAST(sign(sum(saving)) * ((2 * abs(sum(saving)) + count(*)) // (2 * count(*))) AS DOUBLE) / 100 AS mean_saving_usd
FROM trips GROUP BY origin, dest
"""


def _fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.fact_from_raw(read_table(spark, tables_dir, RAW_FARES))


def written_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training rows, written once for the many passes of a model fit."""
    path = new_run_dir(spark, "forecast")
    ops.next_price_rows(_fact(spark, tables_dir)).write.parquet(path)
    return spark.read.parquet(path)


def next_price_training_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per flight and day, labelled by whether the next price seen is lower."""
    return ops.next_price_rows(_fact(spark, tables_dir))


def buy_wait_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per route, what waiting for a recent low saves or costs against buying at once."""
    return ops.backtest(_fact(spark, tables_dir))


def train_next_price_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit on the earlier departures and report on the later ones, which no training row shares."""
    labelled = written_rows(spark, tables_dir).where(F.col(ops.LABEL).isNotNull())
    training = F.col("depart_date") <= F.lit(ops.last_training_departure(labelled))
    scored = model.predict(ops.fit(labelled.where(training)), labelled.where(~training))
    return spark.createDataFrame(model.classification_report(scored, label=ops.LABEL), model.REPORT_SCHEMA)


def buy_or_wait_advice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every flight still to depart: the odds that its price drops next, and what to do."""
    rows = written_rows(spark, tables_dir)
    return ops.advice(ops.fit(rows.where(F.col(ops.LABEL).isNotNull())), rows)


def model_advice_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month by month, what following a model trained only on earlier prices would have saved."""
    path = new_run_dir(spark, "forecast")
    ops.offers_with_outcome(_fact(spark, tables_dir)).write.parquet(path)
    offers = spark.read.parquet(path)
    return ops.advice_by_month(offers, ops.monthly_fits(offers))
