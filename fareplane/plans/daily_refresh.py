"""The daily chain: bronze to silver, gate, load, marts and tests, reports.

Each step runs only when the previous gate passed; the first failure stops
the chain.  The returned log names every step with its status, so a
scheduler sees where and why a day stopped.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareplane.operators import clean
from fareplane.plans import marts, reports, silver, warehouse
from fareplane.session import new_run_dir
from fareplane.plans.warehouse import LoadRejected
from fareplane.sources.tables import BRONZE_QUOTES, read_table

STEPS = ("bronze_to_silver", "silver_gate", "load_raw", "build_marts", "data_tests", "reports")
LOG_SCHEMA = "step_no int, step string, status string, detail string"


class RefreshStopped(RuntimeError):
    def __init__(self, log: list[tuple]):
        failed = [r for r in log if r[2] == "failed"]
        super().__init__(f"daily refresh stopped at {failed[0][1]}: {failed[0][3]}" if failed else "stopped")
        self.log = log


def run_daily_refresh(spark: SparkSession, bronze: DataFrame, root: str,
                      load_ts: dt.datetime | None = None, raise_on_failure: bool = True) -> list[tuple]:
    """Run the chain over landed lines ``bronze``, writing everything below ``root``."""
    log: list[tuple] = []

    def record(step: str, status: str, detail: str = "") -> None:
        log.append((STEPS.index(step) + 1, step, status, detail))

    def finish() -> list[tuple]:
        done = {r[1] for r in log}
        for step in STEPS:
            if step not in done:
                record(step, "skipped")
        if raise_on_failure and any(r[2] == "failed" for r in log):
            raise RefreshStopped(log)
        return log

    try:
        built = silver.write_silver(clean.bronze_to_silver(bronze, load_ts), f"{root}/silver")
        record("bronze_to_silver", "ok", f"{built.count()} rows")
    except Exception as exc:
        record("bronze_to_silver", "failed", str(exc))
        return finish()
    try:
        silver.gate_silver(built, f"{root}/validation_report")
        record("silver_gate", "ok")
    except silver.GateFailed as exc:
        record("silver_gate", "failed", "; ".join(exc.report["issues"]))
        return finish()
    try:
        raw = warehouse.replace_raw(warehouse.conform_for_load(bronze), f"{root}/warehouse")
        record("load_raw", "ok", f"{raw.count()} rows")
    except LoadRejected as exc:
        record("load_raw", "failed", str(exc))
        return finish()
    built_marts = marts.build_marts(spark, f"{root}/warehouse")
    record("build_marts", "ok", ", ".join(f"{r.table_name}={r.row_count}" for r in built_marts["counts"].collect()))
    failures = built_marts["tests"].where(F.col("status") == "fail").collect()
    record("data_tests", "ok" if not failures else "warn",
           "; ".join(f"{r.model}.{r.column_name}: {r.failures}" for r in failures))
    try:
        written = reports.export_reports(spark.table("marts.fact_fares"), f"{root}/reports")
        record("reports", "ok", ", ".join(f"{r.report}={r.rows_written}" for r in written.collect()))
    except RuntimeError as exc:
        record("reports", "failed", str(exc))
    return finish()


def daily_fare_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the daily chain on the landed lines and return its step log."""
    log = run_daily_refresh(
        spark, read_table(spark, tables_dir, BRONZE_QUOTES), new_run_dir(spark, "daily"), raise_on_failure=False
    )
    return spark.createDataFrame(log, LOG_SCHEMA)
