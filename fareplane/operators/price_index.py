"""Daily fare index of each route against its own first week."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BASE_DAYS = 7


def _median_usd() -> Column:
    """Exact median of whole cents that occur ``n`` times each, in dollars."""
    return F.expr("percentile(cents, 0.5, n)") / 100


def route_price_index(fact: DataFrame) -> DataFrame:
    """Median fare per route and day, as a percentage of the route's first-week median.

    Equal prices of a route and day are counted first, map-side, so the medians of a
    hot route read one row per distinct price.  Days without fares are not filled in.
    """
    prices = (
        fact.where((F.col("price_usd") > 0) & F.col("snapshot_date").isNotNull())
        .groupBy("snapshot_date", "origin", "dest", (F.col("price_usd") * 100).cast("bigint").alias("cents"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    route = (F.col("origin").eqNullSafe(F.col("route_origin"))) & (F.col("dest").eqNullSafe(F.col("route_dest")))
    named = (F.col("origin").alias("route_origin"), F.col("dest").alias("route_dest"))
    first = prices.groupBy(*named).agg(F.min("snapshot_date").alias("first_day"))
    first_week = prices.join(first, route).where(F.col("snapshot_date") < F.date_add("first_day", BASE_DAYS))
    base = first_week.groupBy("route_origin", "route_dest").agg(_median_usd().alias("base_price_usd"))
    daily = prices.groupBy("snapshot_date", "origin", "dest").agg(_median_usd().alias("median_price_usd"), F.sum("n").alias("samples"))
    return daily.join(base, route).select(
        "snapshot_date", "origin", "dest", "median_price_usd", "base_price_usd",
        (100 * F.col("median_price_usd") / F.col("base_price_usd")).alias("price_index"), "samples",
    )
