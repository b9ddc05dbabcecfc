"""Incremental silver merge and fact day replacement equal full rebuilds and are idempotent."""

import tempfile

from fareplane.operators import clean, marts
from fareplane.plans import incremental
from fareplane.sources.tables import read_table


def test_silver_merge_equals_rebuild_and_rerun_is_a_noop(spark, tables_dir):
    bronze = read_table(spark, tables_dir, "bronze_quotes").where("src_file < 'dt=2026-02-15'")
    path = tempfile.mkdtemp(prefix="silver-") + "/silver"
    incremental.merge_landing_days(bronze, path, days_per_batch=10)
    cols = list(incremental.SILVER_MERGE_COLUMNS)
    merged = sorted(spark.read.parquet(path).select(*cols).collect(), key=str)
    rebuilt = sorted(clean.bronze_to_silver(bronze).select(*cols).collect(), key=str)
    assert merged == rebuilt
    assert incremental.merge_landing_days(bronze, path, days_per_batch=10) == 0
    assert sorted(spark.read.parquet(path).select(*cols).collect(), key=str) == merged


def test_fact_day_replacement_is_idempotent(spark, tables_dir):
    raw = read_table(spark, tables_dir, "raw_fares")
    path = tempfile.mkdtemp(prefix="fact-") + "/fact"
    incremental.refresh_fact_by_month(raw, path)
    incremental.refresh_fact_by_month(raw.where("month(snapshot_date) = 3"), path)
    got = spark.read.parquet(path).select(*marts.FACT_COLUMNS)
    assert got.count() == raw.where("price_usd IS NOT NULL").count()
    assert got.exceptAll(marts.fact_from_raw(raw)).count() == 0


def test_late_file_of_a_merged_day_reaches_silver(spark, tables_dir):
    day = read_table(spark, tables_dir, "bronze_quotes").where("src_file like 'dt=2026-02-03/%'")
    last = day.selectExpr("max(src_file)").first()[0]
    path = tempfile.mkdtemp(prefix="silver-") + "/silver"
    incremental.merge_landing_days(day.where(f"src_file != '{last}'"), path)
    assert incremental.merge_landing_days(day, path) == 1
    cols = list(incremental.SILVER_MERGE_COLUMNS)
    assert sorted(spark.read.parquet(path).select(*cols).collect(), key=str) == sorted(clean.bronze_to_silver(day).select(*cols).collect(), key=str)


def test_day_without_priced_rows_leaves_the_fact(spark, tables_dir):
    raw = read_table(spark, tables_dir, "raw_fares").where("snapshot_date between '2026-03-01' and '2026-03-04'")
    path = tempfile.mkdtemp(prefix="fact-") + "/fact"
    incremental.refresh_fact_by_month(raw, path)
    incremental.refresh_fact_by_month(raw.where("snapshot_date = '2026-03-02'").selectExpr("* except (price_usd)", "cast(null as decimal(10,2)) price_usd"), path)
    assert {str(r[0]) for r in spark.read.parquet(path).select("snapshot_date").distinct().collect()} == {"2026-03-01", "2026-03-03", "2026-03-04"}
