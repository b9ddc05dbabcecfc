"""Data-quality checks: the silver contract gate and the warehouse data tests.

The contract checks (row count, required columns, null rates, non-positive
prices, accepted cabins) run as one aggregation over the table plus one
bounded query for the first ten unaccepted cabins, so only the report
reaches the driver.  Messages keep fixed prefixes so callers can match them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareplane.contract import ACCEPTED_CABIN, NULL_THRESHOLDS, REQUIRED_COLUMNS


def _missing(c: str, dtype: str):
    col = F.col(c)
    if dtype in ("double", "float"):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def null_rate_check(df: DataFrame, thresholds: dict = NULL_THRESHOLDS) -> DataFrame:
    """Null share of each required column, with an issue when it exceeds its limit.

    NaN counts as missing.  The rate is null on an empty table, which raises
    no issue.
    """
    types = dict(df.dtypes)
    cols = [c for c in thresholds if c in types]
    aggs = [F.count(F.lit(1)).alias("__rows")] + [
        F.count_if(_missing(c, types[c])).alias(c) for c in cols
    ]
    row = df.agg(*aggs)
    stacked = F.inline(
        F.array(
            *[
                F.struct(F.lit(c).alias("column_name"), F.col(c).alias("nulls"), F.lit(float(thresholds[c])).alias("limit"))
                for c in cols
            ]
        )
    )
    rate = F.when(F.col("__rows") > 0, F.col("nulls") / F.col("__rows"))
    return (
        row.select("__rows", stacked)
        .withColumn("null_rate", rate)
        .withColumn(
            "issue",
            F.when(
                F.col("null_rate") > F.col("limit"),
                F.format_string(
                    "null_rate_too_high: %s=%.3f > %.3f",
                    F.col("column_name"), F.bround("null_rate", 3), F.col("limit"),
                ),
            ),
        )
        .select("column_name", "null_rate", "issue")
    )


def non_positive_price_check(df: DataFrame, price: str = "price_usd") -> DataFrame:
    """Rows with a price of zero or below (nulls ignored, repeats counted)."""
    return df.agg(F.count_if(F.col(price) <= 0).alias("bad")).select(
        "bad",
        F.when(F.col("bad") > 0, F.format_string("price_usd_non_positive_rows: %d", F.col("bad"))).alias("issue"),
    )


def py_list_repr(values: list[str]) -> str:
    """Python's list display of strings, e.g. ``[' economy', 'ECON']``."""
    return repr([str(v) for v in values])


def invalid_cabins(df: DataFrame, cabin: str = "cabin", accepted=ACCEPTED_CABIN) -> DataFrame:
    """Distinct non-null cabin values outside the accepted set."""
    c = F.col(cabin)
    return df.select(c.alias("cabin")).where(c.isNotNull() & ~c.isin(*accepted)).distinct()


def cabin_accepted_values(df: DataFrame, cabin: str = "cabin", accepted=ACCEPTED_CABIN, shown: int = 10) -> DataFrame:
    """Count of unaccepted cabin values and the issue listing the first ten in code-point order.

    Spark orders strings by their UTF-8 bytes, which is code-point order.
    Only the ten listed values reach the driver.
    """
    bad = invalid_cabins(df, cabin, accepted)
    count = bad.count()
    first = [r.cabin for r in bad.orderBy("cabin").limit(shown).collect()]
    issue = f"invalid_cabin_values: {py_list_repr(first)}" if count else None
    spark = df.sparkSession
    return spark.createDataFrame([(count, issue)], "invalid_count bigint, issue string")


def validate(df: DataFrame, required=REQUIRED_COLUMNS, thresholds: dict = NULL_THRESHOLDS,
             accepted=ACCEPTED_CABIN) -> dict:
    """The silver contract report ``{rows, cols, issues, ok}``.

    Checks, in order: empty table, missing required columns, null rates,
    non-positive prices, unaccepted cabins.  Null-rate, price and cabin
    checks skip absent columns.
    """
    types = dict(df.dtypes)
    cols = list(df.columns)
    null_cols = [c for c in thresholds if c in types]
    aggs = [F.count(F.lit(1)).alias("__rows")]
    aggs += [F.count_if(_missing(c, types[c])).alias(f"__null_{i}") for i, c in enumerate(null_cols)]
    if "price_usd" in types:
        aggs.append(F.count_if(F.col("price_usd") <= 0).alias("__non_positive"))
    stats = df.agg(*aggs).collect()[0].asDict()
    rows = stats["__rows"]
    issues: list[str] = []
    if rows == 0:
        issues.append("row_count is 0")
    missing = [c for c in required if c not in types]
    if missing:
        issues.append(f"missing_required_columns: {py_list_repr(missing)}")
    if rows:
        for i, c in enumerate(null_cols):
            rate = stats[f"__null_{i}"] / rows
            if rate > thresholds[c]:
                issues.append(f"null_rate_too_high: {c}={rate:.3f} > {thresholds[c]:.3f}")
    bad = stats.get("__non_positive") or 0
    if bad > 0:
        issues.append(f"price_usd_non_positive_rows: {bad}")
    if "cabin" in types:
        first = [r.cabin for r in invalid_cabins(df, "cabin", accepted).orderBy("cabin").limit(10).collect()]
        if first:
            issues.append(f"invalid_cabin_values: {py_list_repr(first)}")
    return {"rows": rows, "cols": len(cols), "issues": issues, "ok": not issues}


def report_frame(spark, report: dict) -> DataFrame:
    return spark.createDataFrame(
        [(report["rows"], report["cols"], report["issues"], report["ok"])],
        "rows bigint, cols int, issues array<string>, ok boolean",
    )


def _test_rows(model: str, checks: list[tuple[str, object]]):
    return F.inline(
        F.array(
            *[
                F.struct(F.lit(model).alias("model"), F.lit(c).alias("column_name"), expr.alias("failures"))
                for c, expr in checks
            ]
        )
    )


def _with_status(df: DataFrame) -> DataFrame:
    return df.select(
        "model", "column_name", F.col("failures").cast("bigint").alias("failures"),
        F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.lit("fail")).alias("status"),
    )


def not_null_tests(stg: DataFrame, routes: DataFrame, dates: DataFrame, fact: DataFrame) -> DataFrame:
    """The ten declared not-null tests: one aggregation per model."""
    def nulls(c):
        return F.count_if(F.col(c).isNull())

    stg_t = stg.agg(*[nulls(c).alias(c) for c in ("snapshot_date", "origin", "dest", "price_usd")]).select(
        _test_rows("stg_fares", [(c, F.col(c)) for c in ("snapshot_date", "origin", "dest", "price_usd")])
    )
    route_t = routes.agg(nulls("route_key").alias("route_key")).select(
        _test_rows("dim_route", [("route_key", F.col("route_key"))])
    )
    date_t = dates.agg(nulls("date_day").alias("date_day")).select(
        _test_rows("dim_date", [("date_day", F.col("date_day"))])
    )
    fact_t = fact.agg(*[nulls(c).alias(c) for c in ("date_day", "origin", "dest", "price_usd")]).select(
        _test_rows("fact_fares", [(c, F.col(c)) for c in ("date_day", "origin", "dest", "price_usd")])
    )
    return _with_status(stg_t.unionByName(route_t).unionByName(date_t).unionByName(fact_t))


def _repeated_values(df: DataFrame, c: str):
    return (
        df.where(F.col(c).isNotNull()).groupBy(c).count().where(F.col("count") > 1)
        .agg(F.count(F.lit(1)).alias("failures"))
    )


def unique_tests(routes: DataFrame, dates: DataFrame) -> DataFrame:
    """The two declared uniqueness tests; nulls are ignored."""
    r = _repeated_values(routes, "route_key").select(
        F.lit("dim_route").alias("model"), F.lit("route_key").alias("column_name"), "failures"
    )
    d = _repeated_values(dates, "date_day").select(
        F.lit("dim_date").alias("model"), F.lit("date_day").alias("column_name"), "failures"
    )
    return _with_status(r.unionByName(d))


def source_freshness(
    raw: DataFrame,
    now: dt.datetime,
    loaded_at: str = "scrape_ts",
    warn_after: dt.timedelta = dt.timedelta(days=2),
    error_after: dt.timedelta = dt.timedelta(days=7),
) -> DataFrame:
    """Age of the newest landing row: 'pass', 'warn' past two days, 'error' past seven.

    ``now`` is an explicit instant so the verdict is reproducible; an empty
    table (or one without any load time) is an error.
    """
    if now.tzinfo is None:
        now = now.replace(tzinfo=dt.timezone.utc)
    now_s = int(now.timestamp())
    age = F.lit(now_s) - F.unix_seconds("max_loaded_at")
    return raw.agg(F.max(loaded_at).alias("max_loaded_at")).select(
        "max_loaded_at",
        age.cast("bigint").alias("age_seconds"),
        F.when(F.col("max_loaded_at").isNull() | (age > int(error_after.total_seconds())), F.lit("error"))
        .when(age > int(warn_after.total_seconds()), F.lit("warn"))
        .otherwise(F.lit("pass"))
        .alias("status"),
    )
