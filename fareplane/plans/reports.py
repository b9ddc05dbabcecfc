"""Report jobs over the fare fact, and the report export run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fareplane.contract import REPORT_LIMIT
from fareplane.operators import marts
from fareplane.operators import reports as ops
from fareplane.plans.sql_parts import FACT_FARES_SQL, MEAN, STG_FARES_SQL, rounded_mean_sql
from fareplane.session import new_run_dir
from fareplane.sources.tables import RAW_FARES, read_table

ROUTE_PRICE_TRENDS_SQL = f"""
SELECT snapshot_date, origin, dest, {MEAN} AS avg_price_usd, count(*) AS samples
FROM ({FACT_FARES_SQL}) f
GROUP BY snapshot_date, origin, dest
ORDER BY snapshot_date NULLS LAST, origin NULLS LAST, dest NULLS LAST
"""

LEAD_TIME_BUCKETS_SQL = f"""
SELECT lead_time_bucket, origin, dest, {MEAN} AS avg_price_usd, count(*) AS samples
FROM (SELECT *, CASE WHEN lead_time_days < 7 THEN '0-6' WHEN lead_time_days < 14 THEN '7-13'
                     WHEN lead_time_days < 30 THEN '14-29' ELSE '30+' END AS lead_time_bucket
      FROM ({FACT_FARES_SQL}) f) b
GROUP BY lead_time_bucket, origin, dest
ORDER BY lead_time_bucket NULLS LAST, origin NULLS LAST, dest NULLS LAST
"""

LATE_FARE_RESTATEMENTS_SQL = f"""
WITH days AS (
  SELECT f.*, coalesce(CAST(scrape_ts AS DATE) > snapshot_date, false) AS late
  FROM ({FACT_FARES_SQL}) f WHERE snapshot_date IS NOT NULL
), means AS (
  SELECT snapshot_date, origin, dest, count(*) FILTER (late) AS late_rows, {MEAN} AS final_avg_usd,
         CASE WHEN count(*) FILTER (NOT late) > 0 THEN {rounded_mean_sql("CASE WHEN NOT late THEN price_usd END")} END AS published_avg_usd
  FROM days GROUP BY snapshot_date, origin, dest
)
SELECT snapshot_date, origin, dest, published_avg_usd, final_avg_usd,
       round(final_avg_usd - published_avg_usd, 2) AS change_usd, late_rows
FROM means WHERE late_rows > 0
"""

MIN_AVG_BY_ROUTE_SQL = f"""
SELECT origin, dest, CAST(min(price_usd) AS DOUBLE) AS min_price_usd, {MEAN} AS avg_price_usd,
       CAST(max(price_usd) AS DOUBLE) AS max_price_usd, count(*) AS n
FROM ({FACT_FARES_SQL}) f
GROUP BY origin, dest
ORDER BY avg_price_usd DESC NULLS LAST, origin NULLS LAST, dest NULLS LAST
LIMIT 50
"""

VOLATILITY_PROXY_SQL = f"""
SELECT origin, dest, round(stddev_samp(CAST(price_usd AS DOUBLE)), 2) AS price_stddev_usd,
       {MEAN} AS avg_price_usd, count(*) AS n
FROM ({FACT_FARES_SQL}) f
GROUP BY origin, dest
ORDER BY price_stddev_usd DESC NULLS LAST, origin NULLS LAST, dest NULLS LAST
LIMIT 50
"""

WEEKDAY_VS_WEEKEND_SQL = f"""
SELECT origin, dest, day_type, {MEAN} AS avg_price_usd, count(*) AS n
FROM (SELECT *, CASE WHEN dayofweek(depart_date) IN (0, 6) THEN 'weekend' ELSE 'weekday' END AS day_type
      FROM ({FACT_FARES_SQL}) f) t
GROUP BY origin, dest, day_type
ORDER BY origin NULLS LAST, dest NULLS LAST, day_type NULLS LAST
"""

CHEAPEST_BOOKING_WINDOW_SQL = f"""
SELECT origin, dest, lead_time_bucket AS best_bucket, avg_price_usd AS best_avg_price_usd, samples
FROM ({LEAD_TIME_BUCKETS_SQL}) b
QUALIFY row_number() OVER (PARTITION BY origin, dest ORDER BY avg_price_usd, lead_time_bucket) = 1
"""

PROVIDER_COVERAGE_SQL = f"""
SELECT snapshot_date, origin, dest, provider, quotes,
       CAST(sum(quotes) OVER (PARTITION BY snapshot_date, origin, dest) AS BIGINT) AS route_quotes,
       CAST(quotes AS DOUBLE) / CAST(sum(quotes) OVER (PARTITION BY snapshot_date, origin, dest) AS DOUBLE) AS share
FROM (SELECT snapshot_date, origin, dest, provider, count(*) AS quotes
      FROM ({FACT_FARES_SQL}) f GROUP BY snapshot_date, origin, dest, provider) p
"""

DAILY_ROUTE_MIN_FARE_SQL = f"""
SELECT snapshot_date, origin, dest, CAST(min(price_usd) AS DOUBLE) AS min_price_usd,
       min(depart_date) FILTER (WHERE price_usd = mp) AS depart_date, count(*) AS offers
FROM (SELECT *, min(price_usd) OVER (PARTITION BY snapshot_date, origin, dest) AS mp
      FROM ({FACT_FARES_SQL}) f WHERE price_usd > 0 AND snapshot_date IS NOT NULL) t
GROUP BY snapshot_date, origin, dest
"""

PROVIDER_PRICE_COMPARISON_SQL = f"""
SELECT *, CAST(dense_rank() OVER (PARTITION BY origin, dest ORDER BY avg_price_usd) AS INTEGER) AS price_rank
FROM (SELECT origin, dest, provider, {MEAN} AS avg_price_usd, count(*) AS n
      FROM ({FACT_FARES_SQL}) f GROUP BY origin, dest, provider) p
"""

LEAD_TIME_PRICE_CURVE_SQL = f"""
SELECT origin, dest, lead_time_days, {MEAN} AS avg_price_usd, count(*) AS n
FROM ({FACT_FARES_SQL}) f
WHERE lead_time_days IS NOT NULL
GROUP BY origin, dest, lead_time_days
"""

ROUTE_MONTH_TRENDS_SQL = f"""
SELECT CAST(year(f.date_day) AS INTEGER) AS year, CAST(month(f.date_day) AS INTEGER) AS month,
       origin, dest, {MEAN} AS avg_price_usd, CAST(min(price_usd) AS DOUBLE) AS min_price_usd,
       CAST(max(price_usd) AS DOUBLE) AS max_price_usd, count(*) AS n
FROM ({FACT_FARES_SQL}) f
JOIN (SELECT DISTINCT snapshot_date AS date_day FROM ({STG_FARES_SQL}) s) d ON f.date_day = d.date_day
GROUP BY 1, 2, origin, dest
"""

ROUTE_COVERAGE_GAPS_SQL = f"""
SELECT origin, dest, min(snapshot_date) AS first_day, max(snapshot_date) AS last_day,
       count(DISTINCT snapshot_date) AS days_seen,
       CAST(max(snapshot_date) - min(snapshot_date) + 1 AS BIGINT) - count(DISTINCT snapshot_date) AS missing_days
FROM ({FACT_FARES_SQL}) f
WHERE snapshot_date IS NOT NULL
GROUP BY origin, dest
"""

DUPLICATE_FARE_ROWS_SQL = """
SELECT snapshot_date, origin, dest, depart_date, price_usd, scrape_ts, gate, trip_class,
       number_of_changes, count(*) AS copies
FROM raw_fares
GROUP BY ALL
HAVING count(*) > 1
"""

TABLE_PROOF_SQL = """
SELECT *, (SELECT count(*) FROM raw_fares) AS total_rows
FROM raw_fares
ORDER BY snapshot_date NULLS LAST, origin NULLS LAST, dest NULLS LAST, depart_date NULLS LAST,
         price_usd NULLS LAST, scrape_ts NULLS LAST, gate NULLS LAST, trip_class NULLS LAST,
         number_of_changes NULLS LAST
LIMIT 10
"""


def _fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.fact_from_raw(read_table(spark, tables_dir, RAW_FARES))


def route_price_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean fare per route per snapshot day (whole result, ordered)."""
    return ops.route_price_trends(_fact(spark, tables_dir))


def lead_time_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean fare per route by booking lead-time bucket (whole result, ordered)."""
    return ops.lead_time_buckets(_fact(spark, tables_dir))


def min_avg_by_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 routes with the highest mean fare."""
    return ops.min_avg_by_route(_fact(spark, tables_dir), REPORT_LIMIT)


def volatility_proxy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 routes whose fares vary most."""
    return ops.volatility_proxy(_fact(spark, tables_dir), REPORT_LIMIT)


def weekday_vs_weekend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean fare per route for weekend and weekday departures (whole result, ordered)."""
    return ops.weekday_vs_weekend(_fact(spark, tables_dir))


def late_fare_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published daily route means that changed because fares arrived late, and by how much."""
    return ops.late_fare_restatements(_fact(spark, tables_dir))


def cheapest_booking_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per route, the booking lead-time bucket with the lowest mean fare."""
    return ops.cheapest_booking_window(_fact(spark, tables_dir))


def provider_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each route-day's quotes per provider."""
    return ops.provider_coverage(_fact(spark, tables_dir))


def daily_route_min_fare(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cheapest positive fare per route per snapshot day."""
    return ops.daily_route_min_fare(_fact(spark, tables_dir))


def provider_price_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Providers ranked by mean fare on each route."""
    return ops.provider_price_comparison(_fact(spark, tables_dir))


def lead_time_price_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean fare per route for each exact lead time in days."""
    return ops.lead_time_price_curve(_fact(spark, tables_dir))


def route_month_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly fare level per route through the date dimension."""
    stg = marts.stg_fares(read_table(spark, tables_dir, RAW_FARES))
    return ops.route_month_trends(marts.fact_fares(stg), marts.dim_date(stg))


def route_price_percentiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th-percentile fare per route."""
    return ops.route_price_percentiles_approx(_fact(spark, tables_dir))


def distinct_series_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate count of distinct flight series per origin."""
    return ops.distinct_series_approx(_fact(spark, tables_dir))


def route_coverage_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot days without fares inside each route's observed span."""
    return ops.route_coverage_gaps(_fact(spark, tables_dir))


def duplicate_fare_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing rows that occur more than once."""
    return ops.duplicate_fare_rows(read_table(spark, tables_dir, RAW_FARES))


def table_proof(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count and the first ten rows of raw_fares in a total order."""
    return ops.table_proof(read_table(spark, tables_dir, RAW_FARES), 10)


def export_reports(fact: DataFrame, out_dir: str, limit: int | None = REPORT_LIMIT) -> DataFrame:
    """Write each report as ``<out_dir>/<report>.csv`` with a header, in report order.

    Every report is tried; the failures are raised together at the end.
    Returns ``(report, rows_written)`` for the reports written.
    """
    spark = fact.sparkSession
    written: list[tuple[str, int]] = []
    failures: list[str] = []
    for name, report in ops.REPORTS.items():
        try:
            df = report(fact, limit).cache()
            # A limited report is at most ``limit`` sorted rows: one writer
            # keeps the order in one file.  Unlimited reports keep the
            # range-partitioned sort and write ordered part files.
            out = df.coalesce(1) if limit is not None else df
            (
                out.write.mode("overwrite").option("header", True).option("escape", '"')
                .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
                .csv(f"{out_dir}/{name}.csv")
            )
            written.append((name, df.count()))
            df.unpersist()
        except Exception as exc:  # every report is tried before failing
            failures.append(f"{name}: {exc}")
    if failures:
        raise RuntimeError("reports failed: " + "; ".join(failures))
    return spark.createDataFrame(written, "report string, rows_written bigint")


def run_analysis_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the fact mart from raw_fares once, then export the five reports as CSV."""
    run = new_run_dir(spark, "reports")
    _fact(spark, tables_dir).write.parquet(f"{run}/fact_fares")
    return export_reports(spark.read.parquet(f"{run}/fact_fares"), f"{run}/out")


