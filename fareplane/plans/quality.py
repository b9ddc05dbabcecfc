"""Data-quality jobs: contract checks, warehouse data tests and source freshness."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from fareplane.contract import REQUIRED_COLUMNS
from fareplane.functions.text import null_if_token
from fareplane.operators import marts
from fareplane.operators import quality as ops
from fareplane.sources.tables import BRONZE_QUOTES, RAW_FARES, read_table

# The instant source freshness is judged against in the reproducible job.
FRESHNESS_NOW = dt.datetime(2026, 7, 10, tzinfo=dt.timezone.utc)

NULL_RATE_CHECK_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, null_rate,
       CASE WHEN null_rate > 0.0 THEN 'null_rate_too_high: {c}=' || printf('%.3f', null_rate) || ' > 0.000' END AS issue
FROM (SELECT CASE WHEN count(*) > 0 THEN count_if({c} IS NULL) / count(*) END AS null_rate FROM raw_fares) t"""
    for c in REQUIRED_COLUMNS
)

NON_POSITIVE_PRICE_CHECK_SQL = """
SELECT bad, CASE WHEN bad > 0 THEN 'price_usd_non_positive_rows: ' || bad END AS issue
FROM (SELECT CAST(count_if(price_usd <= 0) AS BIGINT) AS bad FROM raw_fares) t
"""

CABIN_ACCEPTED_VALUES_SQL = """
WITH bad AS (
  SELECT DISTINCT cabin FROM bronze_quotes
  WHERE cabin IS NOT NULL AND cabin NOT IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', 'None')
    AND cabin NOT IN ('economy', 'premium_economy', 'business', 'first')
), firsts AS (SELECT cabin FROM bad ORDER BY cabin LIMIT 10)
SELECT (SELECT count(*) FROM bad) AS invalid_count,
       CASE WHEN (SELECT count(*) FROM bad) > 0 THEN
         'invalid_cabin_values: [' || (SELECT string_agg('''' || cabin || '''', ', ' ORDER BY cabin) FROM firsts) || ']'
       END AS issue
"""

SOURCE_FRESHNESS_SQL = """
SELECT max(scrape_ts) AS max_loaded_at,
       CAST(epoch(TIMESTAMPTZ '2026-07-10 00:00:00+00') - epoch(max(scrape_ts)) AS BIGINT) AS age_seconds,
       CASE WHEN max(scrape_ts) IS NULL
                 OR epoch(TIMESTAMPTZ '2026-07-10 00:00:00+00') - epoch(max(scrape_ts)) > 7 * 86400 THEN 'error'
            WHEN epoch(TIMESTAMPTZ '2026-07-10 00:00:00+00') - epoch(max(scrape_ts)) > 2 * 86400 THEN 'warn'
            ELSE 'pass' END AS status
FROM raw_fares
"""

_NOT_NULL = [
    
    
    
    
    
]
NOT_NULL_TESTS_SQL = " UNION ALL ".join(
    f"""SELECT '{m}' AS model, '{c}' AS column_name, failures,
       CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status
FROM (SELECT CAST(count_if({c} IS NULL) AS BIGINT) AS failures FROM ({sql}) x) t"""
    for m, c, sql in _NOT_NULL
)

UNIQUE_TESTS_SQL = " UNION ALL ".join(
    f"""SELECT '{m}' AS model, '{c}' AS column_name, failures,
       CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status
FROM (SELECT count(*) AS failures FROM (SELECT {c} FROM ({sql}) x WHERE {c} IS NOT NULL
                                        GROUP BY {c} HAVING count(*) > 1) d) t"""
    for m, c, sql in ()
)


def null_rate_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null share of each required column of raw_fares, with issues over the limit."""
    return ops.null_rate_check(read_table(spark, tables_dir, RAW_FARES))


def non_positive_price_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count of raw_fares rows priced at zero or below."""
    return ops.non_positive_price_check(read_table(spark, tables_dir, RAW_FARES))


def cabin_accepted_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cabin values of landed quote lines outside the accepted set."""
    bronze = read_table(spark, tables_dir, BRONZE_QUOTES)
    return ops.cabin_accepted_values(bronze.select(null_if_token("cabin").alias("cabin")))


def source_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staleness verdict of raw_fares judged at a fixed instant."""
    return ops.source_freshness(read_table(spark, tables_dir, RAW_FARES), FRESHNESS_NOW)


def _models(spark: SparkSession, tables_dir: str):
    stg = marts.stg_fares(read_table(spark, tables_dir, RAW_FARES))
    return stg, marts.dim_route(stg), marts.dim_date(stg), marts.fact_fares(stg)


def not_null_tests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten declared not-null tests on staging and marts."""
    return ops.not_null_tests(*_models(spark, tables_dir))


def unique_tests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The two declared uniqueness tests on the dimensions."""
    _, routes, dates, _ = _models(spark, tables_dir)
    return ops.unique_tests(routes, dates)


