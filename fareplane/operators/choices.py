"""What a traveller can choose from: other departure days, and prices of comparable flights.

Both work on one row per flight and day, at that day's lowest price, so repeated quotes
change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareplane.functions.money import mean_parts, rounded_mean
from fareplane.operators.forecast import FLIGHT, flight_days
from fareplane.operators.reports import lead_time_bucket


def flexible_date_savings(fact: DataFrame, days: int = 3) -> DataFrame:
    """Per route, what departing up to ``days`` earlier or later saves on the day of looking.

    A window holds one route on one snapshot day: a row for each departure date on sale.
    """
    on_sale = Window.partitionBy("origin", "dest", "snapshot_date").orderBy("lead_time_days").rangeBetween(-days, days)
    saving = F.col("price_usd") - F.col("lowest")
    return (
        flight_days(fact).withColumn("lowest", F.min("price_usd").over(on_sale))
        .groupBy("origin", "dest")
        .agg(F.count(F.lit(1)).alias("travellers"), F.count_if(saving > 0).alias("could_save"), *mean_parts(saving, "mean_saving_usd"))
        .select("origin", "dest", "travellers", "could_save", rounded_mean("mean_saving_usd"))
    )


def rate_current_fares(rows: DataFrame) -> DataFrame:
    """For each flight that departs after the newest day in ``rows``, how its price compares.

    It is held against every price of the route's other flights in the same lead-time
    bucket: ``cheaper_share`` of these were lower.  Prices are counted before they are
    put in order, so a busy route costs one row for each different price.
    """
    today = rows.agg(F.max("snapshot_date")).first()[0]
    prices = rows.select(*FLIGHT, "snapshot_date", "price_usd", lead_time_bucket().alias("lead_time_bucket"))
    place = ("origin", "dest", "lead_time_bucket", "price_usd")

    alike = Window.partitionBy("origin", "dest", "lead_time_bucket")
    counted = prices.groupBy(*place).agg(F.count(F.lit(1)).alias("n")).select(
        F.struct(*place).alias("offer"),
        F.sum("n").over(alike).alias("route_prices"),
        F.coalesce(F.sum("n").over(alike.orderBy("price_usd").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("route_cheaper"),
    )
    # A flight's own history is one short row for each day it was seen.
    flights = (
        prices.where(F.col("depart_date") > F.lit(today)).groupBy(*FLIGHT)
        .agg(F.max(F.struct("snapshot_date", "price_usd", "lead_time_bucket")).alias("now"),
             F.collect_list(F.struct("lead_time_bucket", "price_usd")).alias("seen"))
        .select(*FLIGHT, "now.*", F.expr("filter(seen, x -> x.lead_time_bucket = now.lead_time_bucket)").alias("own"))
        .withColumn("own_cheaper", F.expr("size(filter(own, x -> x.price_usd < price_usd))"))
        .withColumn("offer", F.struct(*place))
    )
    others = F.col("route_prices") - F.size("own")
    return flights.join(counted, "offer").select(
        *FLIGHT, "snapshot_date", "price_usd", "lead_time_bucket", others.alias("comparable_prices"),
        F.when(others > 0, (F.col("route_cheaper") - F.col("own_cheaper")) / others).alias("cheaper_share"),
    )
