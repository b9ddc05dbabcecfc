"""Plan shape: no Python in the hot path, filters and projections reach the Parquet scan."""

import pytest

from fareplane.plans import  quality, reports, series, silver


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    reports.route_price_trends, reports.daily_route_min_fare, series.buy_wait_features,
    series.price_drop_alerts, silver.keep_last_dedupe, silver.conform_to_raw,
    quality.not_null_tests,
])
def test_no_python_udfs(spark, tables_dir, job):
    text = plan_text(job(spark, tables_dir))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text and "PythonUDF" not in text


def test_scan_reads_only_needed_columns(spark, tables_dir):
    text = plan_text(reports.weekday_vs_weekend(spark, tables_dir))
    assert "ReadSchema: struct<origin:string,dest:string,depart_date:date,price_usd:decimal(10,2)>" in text


def test_price_filter_pushed_to_scan(spark, tables_dir):
    text = plan_text(reports.daily_route_min_fare(spark, tables_dir))
    assert "PushedFilters: [IsNotNull(price_usd), GreaterThan(price_usd,0" in text


def test_cleaning_filter_stays_above_the_parse(spark, tables_dir):
    text = plan_text(silver.keep_last_dedupe(spark, tables_dir))
    scan_side = text.split("Exchange RoundRobinPartitioning")[-1] if "RoundRobin" in text else ""
    assert "regexp" not in scan_side.lower() and "rlike" not in scan_side.lower()


def test_only_text_tables_are_spread(spark, tables_dir):
    from fareplane.sources.tables import read_table

    assert "RoundRobinPartitioning" not in plan_text(read_table(spark, tables_dir, "raw_fares"))
    assert "RoundRobinPartitioning" in plan_text(read_table(spark, tables_dir, "bronze_quotes"))
