"""Silver jobs: cleaning steps, keep-last, rejects, the silver build and its gate."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareplane.contract import NULL_TOKENS
from fareplane.operators import clean as ops
from fareplane.operators import quality
from fareplane.session import new_run_dir
from fareplane.sources.bronze import read_bronze
from fareplane.sources.tables import BRONZE_QUOTES, read_table

_TOKENS = ", ".join("'" + t + "'" for t in NULL_TOKENS)
# Leading or trailing whitespace of any Unicode kind, in RE2 syntax.
_EDGE = r"'^[\pZ\t\n\x0b\f\r\x{85}\x{1c}-\x{1f}]+|[\pZ\t\n\x0b\f\r\x{85}\x{1c}-\x{1f}]+$'"


def _tok(c: str) -> str:
    return f"CASE WHEN {c} IN ({_TOKENS}) THEN NULL ELSE {c} END"


def _strip(x: str) -> str:
    return f"regexp_replace({x}, {_EDGE}, '', 'g')"


def _code(c: str) -> str:
    return f"NULLIF(upper({_strip(_tok(c))}), '')"


def _date(c: str) -> str:
    s = _strip(_tok(c))
    return f"""(CASE
  WHEN regexp_matches({s}, '^\\d{{4}}-\\d{{2}}-\\d{{2}}$')
    OR regexp_matches({s}, '^\\d{{4}}-\\d{{2}}-\\d{{2}}[T ]\\d{{2}}:\\d{{2}}(:\\d{{2}}(\\.\\d{{1,9}})?)?(Z|[+-]\\d{{2}}(:?\\d{{2}})?)?$')
    THEN CAST(try_strptime(substr({s}, 1, 10), '%Y-%m-%d') AS DATE)
  WHEN regexp_matches({s}, '^\\d{{8}}$') THEN CAST(try_strptime({s}, '%Y%m%d') AS DATE)
  WHEN regexp_matches({s}, '^\\d{{1,2}}/\\d{{1,2}}/\\d{{4}}$') THEN CAST(try_strptime({s}, '%m/%d/%Y') AS DATE)
END)"""


def _price(c: str) -> str:
    s = _strip(_tok(c))
    return f"""(CASE WHEN regexp_matches({s}, '^[+-]?(\\d+(\\.\\d*)?|\\.\\d+)([eE][+-]?\\d+)?$')
       AND isfinite(TRY_CAST({s} AS DOUBLE)) THEN TRY_CAST({s} AS DOUBLE) END)"""


def _whole(c: str) -> str:
    p = _price(c)
    return f"(CASE WHEN {p} = floor({p}) AND abs({p}) <= 2147483647 THEN CAST({p} AS INTEGER) END)"


NORMALIZE_CODES_SQL = f"SELECT row_id, {_code('origin')} AS origin, {_code('dest')} AS dest FROM bronze_quotes"

LENIENT_CASTS_SQL = f"""
SELECT row_id, {_date('snapshot_date')} AS snapshot_date, {_date('depart_date')} AS depart_date,
       {_price('price_usd')} AS price_usd
FROM bronze_quotes
"""

# Cleaned lines with the first reason each is left out of silver (null if kept).
CLEAN_LINES_SQL = f"""
SELECT row_id, src_file, line_no,
       {_date('snapshot_date')} AS snapshot_date, {_code('origin')} AS origin, {_code('dest')} AS dest,
       {_date('depart_date')} AS depart_date, {_price('price_usd')} AS price_usd,
       {_tok('scrape_ts')} AS scrape_ts, {_tok('gate')} AS gate, {_tok('trip_class')} AS trip_class,
       {_tok('number_of_changes')} AS number_of_changes, {_tok('airline')} AS airline, {_tok('cabin')} AS cabin
FROM bronze_quotes
"""

_REASON = """CASE WHEN snapshot_date IS NULL THEN 'missing_snapshot_date' WHEN origin IS NULL THEN 'missing_origin'
  WHEN dest IS NULL THEN 'missing_dest' WHEN depart_date IS NULL THEN 'missing_depart_date'
  WHEN price_usd IS NULL THEN 'missing_price_usd' WHEN price_usd <= 0 THEN 'non_positive_price' END"""

# Silver rows without the run's load instant.
SILVER_ROWS_SQL = f"""
SELECT * FROM ({CLEAN_LINES_SQL}) c
WHERE {_REASON} IS NULL
QUALIFY row_number() OVER (PARTITION BY snapshot_date, origin, dest, depart_date, price_usd ORDER BY row_id DESC) = 1
"""

KEEP_LAST_DEDUPE_SQL = f"""
SELECT snapshot_date, origin, dest, depart_date, price_usd, max(row_id) AS row_id, count(*) AS copies
FROM ({CLEAN_LINES_SQL}) c
WHERE {_REASON} IS NULL
GROUP BY snapshot_date, origin, dest, depart_date, price_usd
"""

SILVER_REJECTS_SQL = f"""
SELECT row_id, coalesce({_REASON}, 'superseded') AS reason
FROM ({CLEAN_LINES_SQL}) c
WHERE row_id NOT IN (SELECT row_id FROM ({SILVER_ROWS_SQL}) s)
"""

CONFORM_TO_RAW_SQL = f"""
SELECT row_id, {_date('snapshot_date')} AS snapshot_date, {_tok('origin')} AS origin, {_tok('dest')} AS dest,
       {_date('depart_date')} AS depart_date, {_price('price_usd')} AS price_usd,
       CAST(try_strptime({_tok('scrape_ts')}, '%Y-%m-%dT%H:%M:%SZ') AS TIMESTAMP) AS scrape_ts,
       CASE WHEN src_file LIKE '%.jsonl' THEN {_tok('airline')} ELSE {_tok('gate')} END AS gate,
       {_whole('trip_class')} AS trip_class, {_whole('number_of_changes')} AS number_of_changes
FROM bronze_quotes
"""


def _bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, BRONZE_QUOTES)


def normalize_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Airport codes of landed lines, stripped and upper-cased."""
    b = _bronze(spark, tables_dir).select("row_id", "origin", "dest")
    return ops.normalize_codes(ops.nulls_for_tokens(b))


def lenient_casts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dates and price of landed lines parsed leniently."""
    b = _bronze(spark, tables_dir).select("row_id", "snapshot_date", "depart_date", "price_usd")
    return ops.lenient_casts(ops.nulls_for_tokens(b))


def keep_last_dedupe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One landed line per fare key: the last landed, with the number of copies."""
    return ops.keep_last_dedupe(_bronze(spark, tables_dir))


def conform_to_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed lines in the nine landing columns with lenient types, no row dropped."""
    return ops.conform_to_raw(_bronze(spark, tables_dir))


def write_silver(silver: DataFrame, path: str) -> DataFrame:
    """Overwrite the silver Parquet output and return it read back."""
    silver.write.mode("overwrite").parquet(path)
    return silver.sparkSession.read.parquet(path)


def bronze_to_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean, type and deduplicate every landed line into silver; write it and read it back."""
    silver = ops.bronze_to_silver(_bronze(spark, tables_dir))
    return write_silver(silver, new_run_dir(spark, "silver") + "/silver")


def run_bronze_to_silver(
    spark: SparkSession, bronze_root: str, silver_path: str, load_ts: dt.datetime | None = None
) -> DataFrame:
    """Read every landed file below ``bronze_root`` and overwrite silver at ``silver_path``.

    Landed files carry no line id, so the last line of the last file (by
    path, then position) wins.  A missing key column fails before writing.
    """
    lines = read_bronze(spark, bronze_root)
    ops.require_columns(lines)
    order = "row_id" if "row_id" in lines.columns else "_landing_order"
    if order == "row_id":
        lines = lines.withColumn("row_id", F.col("row_id").cast("bigint"))
    cols = [c for c in lines.columns if c not in ("_source_file", "_landing_order") or c == order]
    silver = ops.bronze_to_silver(lines.select(*cols), load_ts, order=order)
    if order == "_landing_order":
        silver = silver.drop("_landing_order")
    return write_silver(silver, silver_path)


def silver_with_rejects(bronze: DataFrame, out_dir: str, load_ts: dt.datetime | None = None) -> tuple[DataFrame, DataFrame]:
    """Write silver and, beside it, every left-out line with its reason."""
    spark = bronze.sparkSession
    silver = write_silver(ops.bronze_to_silver(bronze, load_ts), f"{out_dir}/silver")
    ops.silver_rejects(bronze, silver).write.mode("overwrite").parquet(f"{out_dir}/rejects")
    return silver, spark.read.parquet(f"{out_dir}/rejects")


def silver_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed lines left out of silver, with the first reason, written beside silver."""
    _, rejects = silver_with_rejects(_bronze(spark, tables_dir), new_run_dir(spark, "silver"))
    return rejects


class GateFailed(RuntimeError):
    """The silver contract gate found issues; the report was written first."""

    def __init__(self, report: dict):
        super().__init__("silver gate failed: " + "; ".join(report["issues"]))
        self.report = report


def gate_silver(silver: DataFrame, report_path: str) -> dict:
    """Validate silver, write the report as JSON, then raise ``GateFailed`` on any issue."""
    report = quality.validate(silver)
    spark = silver.sparkSession
    spark.createDataFrame([(json.dumps(report),)], "value string").coalesce(1).write.mode("overwrite").text(
        report_path
    )
    if not report["ok"]:
        raise GateFailed(report)
    return report


def validate_silver_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build silver, check it against the contract and write the JSON report.

    Returns the report row; the gate's failure is what stops a chained run
    (see ``daily_refresh``), here the report itself is the result.
    """
    run = new_run_dir(spark, "silver")
    silver = write_silver(ops.bronze_to_silver(_bronze(spark, tables_dir)), f"{run}/silver")
    try:
        report = gate_silver(silver, f"{run}/validation_report")
    except GateFailed as failed:
        report = failed.report
    return quality.report_frame(spark, report)
