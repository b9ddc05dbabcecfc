"""Fare reports and route analytics over the fare fact.

All means are exact means rounded to cents half away from zero
(``fareplane.functions.money``).  Every grouping treats a null key as its own
group.  Sort orders always state where nulls go, and every limited report
has a total order so its rows are fixed.  Aggregations are sums, counts,
minima and maxima, which Spark combines map-side before the shuffle, so a
hot route costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareplane.functions.dates import utc_date
from fareplane.functions.money import mean_parts, rounded_mean

PRICE = "price_usd"


def _asc(*cols: str):
    return [F.col(c).asc_nulls_last() for c in cols]


def _limit(df: DataFrame, limit: int | None) -> DataFrame:
    return df if limit is None else df.limit(limit)


def route_price_trends(fact: DataFrame, limit: int | None = None) -> DataFrame:
    """Mean fare per snapshot day and route, ordered by day, origin, dest."""
    keys = ("snapshot_date", "origin", "dest")
    out = (
        fact.groupBy(*keys)
        .agg(*mean_parts(F.col(PRICE), "avg_price_usd"), F.count(F.lit(1)).alias("samples"))
        .select(*keys, rounded_mean("avg_price_usd"), "samples")
        .orderBy(*_asc(*keys))
    )
    return _limit(out, limit)


def lead_time_bucket(lead: str = "lead_time_days"):
    """'0-6' (negatives too), '7-13', '14-29' or '30+' (nulls too)."""
    d = F.col(lead)
    return (
        F.when(d < 7, F.lit("0-6"))
        .when(d < 14, F.lit("7-13"))
        .when(d < 30, F.lit("14-29"))
        .otherwise(F.lit("30+"))
    )


def lead_time_buckets(fact: DataFrame, limit: int | None = None) -> DataFrame:
    """Mean fare per lead-time bucket and route, ordered by the keys as text."""
    keys = ("lead_time_bucket", "origin", "dest")
    out = (
        fact.withColumn("lead_time_bucket", lead_time_bucket())
        .groupBy(*keys)
        .agg(*mean_parts(F.col(PRICE), "avg_price_usd"), F.count(F.lit(1)).alias("samples"))
        .select(*keys, rounded_mean("avg_price_usd"), "samples")
        .orderBy(*_asc(*keys))
    )
    return _limit(out, limit)


def min_avg_by_route(fact: DataFrame, limit: int | None = 50) -> DataFrame:
    """Routes by rounded mean fare, highest first, with their cheapest and dearest fare."""
    out = (
        fact.groupBy("origin", "dest")
        .agg(
            F.min(F.col(PRICE)).cast("double").alias("min_price_usd"),
            *mean_parts(F.col(PRICE), "avg_price_usd"),
            F.max(F.col(PRICE)).cast("double").alias("max_price_usd"),
            F.count(F.lit(1)).alias("n"),
        )
        .select("origin", "dest", "min_price_usd", rounded_mean("avg_price_usd"), "max_price_usd", "n")
        .orderBy(F.col("avg_price_usd").desc_nulls_last(), *_asc("origin", "dest"))
    )
    return _limit(out, limit)


def volatility_proxy(fact: DataFrame, limit: int | None = 50) -> DataFrame:
    """Routes by sample standard deviation of fare, highest first; one-row routes last."""
    out = (
        fact.groupBy("origin", "dest")
        .agg(
            F.round(F.stddev_samp(F.col(PRICE).cast("double")), 2).alias("price_stddev_usd"),
            *mean_parts(F.col(PRICE), "avg_price_usd"),
            F.count(F.lit(1)).alias("n"),
        )
        .select("origin", "dest", "price_stddev_usd", rounded_mean("avg_price_usd"), "n")
        .orderBy(F.col("price_stddev_usd").desc_nulls_last(), *_asc("origin", "dest"))
    )
    return _limit(out, limit)


def day_type(depart: str = "depart_date"):
    """'weekend' for a Saturday or Sunday departure, else 'weekday' (null too)."""
    return F.when(F.dayofweek(depart).isin(1, 7), F.lit("weekend")).otherwise(F.lit("weekday"))


def weekday_vs_weekend(fact: DataFrame, limit: int | None = None) -> DataFrame:
    """Mean fare per route for weekend versus weekday departures."""
    keys = ("origin", "dest", "day_type")
    out = (
        fact.withColumn("day_type", day_type())
        .groupBy(*keys)
        .agg(*mean_parts(F.col(PRICE), "avg_price_usd"), F.count(F.lit(1)).alias("n"))
        .select(*keys, rounded_mean("avg_price_usd"), "n")
        .orderBy(*_asc(*keys))
    )
    return _limit(out, limit)


REPORTS = {
    "route_price_trends": route_price_trends,
    "lead_time_buckets": lead_time_buckets,
    "min_avg_by_route": min_avg_by_route,
    "volatility_proxy": volatility_proxy,
    "weekday_vs_weekend": weekday_vs_weekend,
}


def late_fare_restatements(fact: DataFrame) -> DataFrame:
    """Daily route means that were published without fares collected on a later UTC day.

    A fare without a collection time counts as in time.
    """
    keys = ("snapshot_date", "origin", "dest")
    late = F.coalesce(utc_date("scrape_ts") > F.col("snapshot_date"), F.lit(False))
    change = F.round(F.col("final_avg_usd") - F.col("published_avg_usd"), 2)
    return (
        fact.where(F.col("snapshot_date").isNotNull())
        .groupBy(*keys)
        .agg(*mean_parts(F.when(~late, F.col(PRICE)), "published_avg_usd"), *mean_parts(F.col(PRICE), "final_avg_usd"),
             F.count_if(late).alias("late_rows"))
        .where("late_rows > 0")
        .select(*keys, rounded_mean("published_avg_usd"), rounded_mean("final_avg_usd"), "late_rows")
        .select(*keys, "published_avg_usd", "final_avg_usd", change.alias("change_usd"), "late_rows")
    )


def cheapest_booking_window(fact: DataFrame) -> DataFrame:
    """Per route, the lead-time bucket with the lowest mean fare: when to book.

    Buckets are those of ``lead_time_buckets``; a tie on the rounded mean
    goes to the bucket first in text order.  The window runs over at most
    four rows per route, after the aggregation.
    """
    per_bucket = lead_time_buckets(fact)
    w = Window.partitionBy("origin", "dest").orderBy(
        F.col("avg_price_usd").asc_nulls_last(), F.col("lead_time_bucket").asc()
    )
    return (
        per_bucket.withColumn("__rank", F.row_number().over(w))
        .where(F.col("__rank") == 1)
        .select("origin", "dest", F.col("lead_time_bucket").alias("best_bucket"),
                F.col("avg_price_usd").alias("best_avg_price_usd"), F.col("samples"))
    )


def provider_coverage(fact: DataFrame) -> DataFrame:
    """Share of each route's quotes on each snapshot day offered by each provider.

    The counts combine map-side; the route-day total is a window over the
    aggregated rows, one per provider.
    """
    keys = ("snapshot_date", "origin", "dest")
    per = fact.groupBy(*keys, "provider").agg(F.count(F.lit(1)).alias("quotes"))
    total = F.sum("quotes").over(Window.partitionBy(*keys))
    return per.withColumn("route_quotes", total).withColumn(
        "share", F.col("quotes").cast("double") / F.col("route_quotes").cast("double")
    )


def daily_route_min_fare(fact: DataFrame) -> DataFrame:
    """Cheapest positive fare per snapshot day and route, with the earliest departure at that price."""
    best = F.min(
        F.struct(
            F.col(PRICE).alias("p"),
            F.col("depart_date").isNull().alias("no_depart"),
            F.col("depart_date").alias("d"),
        )
    )
    return (
        fact.where((F.col(PRICE) > 0) & F.col("snapshot_date").isNotNull())
        .groupBy("snapshot_date", "origin", "dest")
        .agg(best.alias("best"), F.count(F.lit(1)).alias("offers"))
        .select(
            "snapshot_date", "origin", "dest",
            F.col("best.p").cast("double").alias("min_price_usd"),
            F.col("best.d").alias("depart_date"),
            "offers",
        )
    )


def provider_price_comparison(fact: DataFrame) -> DataFrame:
    """Mean fare per provider on each route, ranked cheapest first (dense rank)."""
    per_provider = (
        fact.groupBy("origin", "dest", "provider")
        .agg(*mean_parts(F.col(PRICE), "avg_price_usd"), F.count(F.lit(1)).alias("n"))
        .select("origin", "dest", "provider", rounded_mean("avg_price_usd"), "n")
    )
    # The window runs after aggregation: one row per provider, so even the
    # busiest route is a handful of rows.
    w = Window.partitionBy("origin", "dest").orderBy(F.col("avg_price_usd").asc_nulls_last())
    return per_provider.withColumn("price_rank", F.dense_rank().over(w).cast("int"))


def lead_time_price_curve(fact: DataFrame) -> DataFrame:
    """Mean fare per route for each exact number of days before departure."""
    keys = ("origin", "dest", "lead_time_days")
    return (
        fact.where(F.col("lead_time_days").isNotNull())
        .groupBy(*keys)
        .agg(*mean_parts(F.col(PRICE), "avg_price_usd"), F.count(F.lit(1)).alias("n"))
        .select(*keys, rounded_mean("avg_price_usd"), "n")
    )


def route_month_trends(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """Monthly fare level per route, through the date dimension.

    Fares are first summed by day and route, so that the join meets one row for each.
    """
    low, high = F.min(F.col(PRICE)).cast("double"), F.max(F.col(PRICE)).cast("double")
    daily = fact.groupBy("date_day", "origin", "dest").agg(
        *mean_parts(F.col(PRICE), "avg_price_usd"), low.alias("low"), high.alias("high"), F.count(F.lit(1)).alias("fares")
    )
    keys = ("year", "month", "origin", "dest")
    return (
        daily.join(dates.select("date_day", "year", "month"), "date_day")
        .groupBy(*keys)
        .agg(
            *[F.sum(c).alias(c) for c in ("avg_price_usd__c", "avg_price_usd__n")],
            F.min("low").alias("min_price_usd"), F.max("high").alias("max_price_usd"), F.sum("fares").alias("n"),
        )
        .select(*keys, rounded_mean("avg_price_usd"), "min_price_usd", "max_price_usd", "n")
    )


def route_price_percentiles_approx(fact: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th-percentile fare per route.

    ``percentile_approx`` keeps a mergeable quantile summary per route, so
    the cost is one map-side-combined aggregation; the rank error is at most
    ``n / accuracy`` and each answer is a price present in the route.
    """
    q = F.percentile_approx(F.col(PRICE), [0.5, 0.9], accuracy)
    return (
        fact.groupBy("origin", "dest")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select(
            "origin", "dest", "n",
            F.col("q")[0].cast("double").alias("p50_price"),
            F.col("q")[1].cast("double").alias("p90_price"),
        )
    )


def distinct_series_approx(fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate count of distinct (dest, depart_date) series per origin (HyperLogLog++)."""
    series = F.when(
        F.col("dest").isNotNull() & F.col("depart_date").isNotNull(),
        F.struct("dest", "depart_date"),
    )
    return fact.groupBy("origin").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct(series, rsd).alias("series_estimate"),
    )


def route_coverage_gaps(fact: DataFrame) -> DataFrame:
    """Per route, the snapshot days in its observed span that have no fares."""
    return (
        fact.where(F.col("snapshot_date").isNotNull())
        .groupBy("origin", "dest")
        .agg(
            F.min("snapshot_date").alias("first_day"),
            F.max("snapshot_date").alias("last_day"),
            F.countDistinct("snapshot_date").alias("days_seen"),
        )
        .withColumn(
            "missing_days",
            (F.datediff("last_day", "first_day") + 1).cast("bigint") - F.col("days_seen"),
        )
    )


def duplicate_fare_rows(raw: DataFrame) -> DataFrame:
    """Whole landing rows that occur more than once, with their number of copies."""
    cols = raw.columns
    return raw.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)


def layer_row_counts(raw: DataFrame, stg: DataFrame, dates: DataFrame, routes: DataFrame, fact: DataFrame) -> DataFrame:
    """Row count of each warehouse layer in one result."""
    parts = [
        ("raw.fares", raw), ("staging.stg_fares", stg), ("marts.dim_date", dates),
        ("marts.dim_route", routes), ("marts.fact_fares", fact),
    ]
    out = None
    for name, df in parts:
        one = df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        out = one if out is None else out.unionByName(one)
    return out


def table_proof(table: DataFrame, n: int = 10) -> DataFrame:
    """Row count of a table plus its first ``n`` rows in a total order of all columns."""
    total = table.count()
    return (
        table.orderBy(*_asc(*table.columns))
        .limit(n)
        .withColumn("total_rows", F.lit(total).cast("bigint"))
    )
