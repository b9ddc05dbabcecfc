"""Price-series jobs: rolling minimum, buy-wait features, changes, drop alerts, summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fareplane.operators import marts
from fareplane.operators import series as ops
from fareplane.plans.sql_parts import FACT_FARES_SQL
from fareplane.sources.tables import RAW_FARES, read_table

_SERIES_WINDOW = (
    "PARTITION BY origin, dest, depart_date "
    "ORDER BY snapshot_date NULLS LAST, scrape_ts NULLS LAST, price_usd NULLS LAST"
)

ROLLING_3OBS_MIN_SQL = f"""
SELECT snapshot_date, origin, dest, depart_date, scrape_ts, price_usd,
       min(price_usd) OVER ({_SERIES_WINDOW} ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS rolling_3d_min
FROM ({FACT_FARES_SQL}) f
"""

BUY_WAIT_FEATURES_SQL = f"""
SELECT snapshot_date, origin, dest, depart_date,
       CAST(depart_date - snapshot_date AS INTEGER) AS lead_time_days,
       CAST(price_usd AS DOUBLE) AS price_usd,
       CAST(price_usd - rolling_3d_min AS DOUBLE) AS delta_from_3d_min,
       CASE WHEN price_usd <= rolling_3d_min THEN 1 ELSE 0 END AS label_buy
FROM ({ROLLING_3OBS_MIN_SQL}) r
ORDER BY snapshot_date NULLS LAST, origin NULLS LAST, dest NULLS LAST, depart_date NULLS LAST
"""

SERIES_PRICE_CHANGES_SQL = f"""
SELECT origin, dest, depart_date, snapshot_date, CAST(price_usd AS DOUBLE) AS price_usd,
       CAST(lag(price_usd) OVER ({_SERIES_WINDOW}) AS DOUBLE) AS previous_price,
       CAST(price_usd - lag(price_usd) OVER ({_SERIES_WINDOW}) AS DOUBLE) AS change_usd,
       CAST(snapshot_date - lag(snapshot_date) OVER ({_SERIES_WINDOW}) AS INTEGER) AS days_since
FROM ({FACT_FARES_SQL}) f
"""

PRICE_DROP_ALERTS_SQL = f"""
SELECT origin, dest, depart_date, snapshot_date, scrape_ts, CAST(price_usd AS DOUBLE) AS price_usd,
       CAST(previous_min AS DOUBLE) AS previous_min,
       CAST(previous_min - price_usd AS DOUBLE) AS drop_usd,
       CAST(previous_min - price_usd AS DOUBLE) / CAST(previous_min AS DOUBLE) AS drop_pct
FROM (SELECT *, min(price_usd) OVER ({_SERIES_WINDOW}
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP) AS previous_min
      FROM ({FACT_FARES_SQL}) f WHERE price_usd > 0) t
WHERE price_usd < previous_min
"""

SERIES_PRICE_SUMMARY_SQL = f"""
SELECT origin, dest, depart_date, count(*) AS observations,
       min(snapshot_date) AS first_snapshot, max(snapshot_date) AS last_snapshot,
       CAST(first(price_usd ORDER BY snapshot_date NULLS LAST, scrape_ts NULLS LAST, price_usd NULLS LAST) AS DOUBLE) AS first_price,
       CAST(last(price_usd ORDER BY snapshot_date NULLS LAST, scrape_ts NULLS LAST, price_usd NULLS LAST) AS DOUBLE) AS last_price,
       CAST(min(price_usd) AS DOUBLE) AS min_price, CAST(max(price_usd) AS DOUBLE) AS max_price
FROM ({FACT_FARES_SQL}) f
GROUP BY origin, dest, depart_date
"""


def _fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.fact_from_raw(read_table(spark, tables_dir, RAW_FARES))


def rolling_3obs_min(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lowest price over each observation and the two before it in its flight's series."""
    return ops.rolling_3obs_min(_fact(spark, tables_dir))


def buy_wait_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lead time, gap above the rolling minimum and buy label per observation, ordered."""
    return ops.order_features(ops.buy_wait_features(_fact(spark, tables_dir)))


def series_price_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change of each price from the previous observation of the same flight."""
    return ops.series_price_changes(_fact(spark, tables_dir))


def price_drop_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observations priced below every earlier price of their flight."""
    return ops.price_drop_alerts(_fact(spark, tables_dir))


def series_price_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per flight: observations, first and last seen, opening and latest price, range."""
    return ops.series_price_summary(_fact(spark, tables_dir))
