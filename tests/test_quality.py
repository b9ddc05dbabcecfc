"""Contract gate messages, data tests and freshness."""

import datetime as dt

from fareplane.operators import quality


def test_issues_come_in_a_fixed_order(spark):
    # A table without prices, with a half-empty key column and a cabin that is not accepted.
    rows = [("2026-05-02", "KVO", None, "2026-08-01", "suite"), ("2026-05-03", "KVO", "XAR", "2026-08-01", "first")]
    df = spark.createDataFrame(rows, "snapshot_date string, origin string, dest string, depart_date string, cabin string")
    issues = quality.validate(df)["issues"]
    assert issues == ["missing_required_columns: ['price_usd']", "null_rate_too_high: dest=0.500 > 0.000", "invalid_cabin_values: ['suite']"]


def test_refunds_and_free_fares_are_counted_together(spark):
    df = spark.createDataFrame([(float(p),) for p in (-5, 0, 0, 0.01, 80)], "price_usd double").selectExpr(
        "date'2026-05-02' snapshot_date", "'KVO' origin", "'XAR' dest", "date'2026-08-01' depart_date", "price_usd")
    assert quality.validate(df)["issues"] == ["price_usd_non_positive_rows: 3"]


def test_empty_table_reports_only_row_count(spark):
    df = spark.createDataFrame([], "snapshot_date date, origin string, dest string, depart_date date, price_usd double")
    assert quality.validate(df)["issues"] == ["row_count is 0"]
    rates = quality.null_rate_check(df).collect()
    assert all(r.null_rate is None and r.issue is None for r in rates)


def test_null_rate_and_cabin_messages(spark):
    rows = [("2026-01-01", None, "LAX", "2026-02-01", 10.0, c) for c in ("ECON", " economy", "economy", "Business")]
    rows[1] = ("2026-01-01", "JFK", "LAX", "2026-02-01", 10.0, " economy")
    rows[2] = ("2026-01-01", "JFK", "LAX", "2026-02-01", float("nan"), "economy")
    df = spark.createDataFrame(rows, "snapshot_date string, origin string, dest string, depart_date string, "
                                     "price_usd double, cabin string")
    issues = quality.validate(df)["issues"]
    assert issues == ["null_rate_too_high: origin=0.500 > 0.000", "null_rate_too_high: price_usd=0.250 > 0.000",
                      "invalid_cabin_values: [' economy', 'Business', 'ECON']"]
    cab = quality.cabin_accepted_values(df).collect()[0]
    assert cab.invalid_count == 3


def test_freshness_pass_warn_error(spark):
    now = dt.datetime(2026, 7, 10, tzinfo=dt.timezone.utc)
    for days, status in ((1, "pass"), (3, "warn"), (8, "error")):
        ts = now - dt.timedelta(days=days)
        df = spark.createDataFrame([(ts.replace(tzinfo=None),)], "scrape_ts timestamp")
        r = quality.source_freshness(df, now).collect()[0]
        assert r.status == status and r.age_seconds == days * 86400
    empty = spark.createDataFrame([], "scrape_ts timestamp")
    assert quality.source_freshness(empty, now).collect()[0].status == "error"
