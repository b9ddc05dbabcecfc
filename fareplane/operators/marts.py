"""Star-schema models over the warehouse landing table raw.fares.

``stg_fares`` is the staging view; ``dim_route``, ``dim_date`` and
``fact_fares`` are the marts.  Staging keeps its weak rules on purpose: it
only drops unpriced rows and upper-cases codes, so repeats, zero prices and
untrimmed codes reach the marts exactly as they were loaded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STG_COLUMNS = (
    "snapshot_date", "origin", "dest", "depart_date", "price_usd",
    "scrape_ts", "provider", "trip_class", "number_of_changes",
)
FACT_COLUMNS = (
    "snapshot_date", "date_day", "origin", "dest", "depart_date", "lead_time_days",
    "price_usd", "scrape_ts", "provider", "trip_class", "number_of_changes",
)


def stg_fares(raw: DataFrame) -> DataFrame:
    """Priced landing rows with upper-case codes and ``gate`` renamed ``provider``."""
    return raw.where(F.col("price_usd").isNotNull()).select(
        F.col("snapshot_date").cast("date").alias("snapshot_date"),
        F.upper("origin").alias("origin"),
        F.upper("dest").alias("dest"),
        F.col("depart_date").cast("date").alias("depart_date"),
        F.col("price_usd").cast("decimal(10,2)").alias("price_usd"),
        F.col("scrape_ts").cast("timestamp").alias("scrape_ts"),
        F.col("gate").alias("provider"),
        F.col("trip_class").cast("int").alias("trip_class"),
        F.col("number_of_changes").cast("int").alias("number_of_changes"),
    )


def dim_route(stg: DataFrame) -> DataFrame:
    """Distinct directed routes; the key is ``ORIGIN-DEST`` and null if a code is null."""
    return (
        stg.select("origin", "dest")
        .distinct()
        .withColumn("route_key", F.concat("origin", F.lit("-"), "dest"))
    )


def dim_date(stg: DataFrame) -> DataFrame:
    """Distinct snapshot days with day of week (Sunday 0 .. Saturday 6), month, year."""
    return (
        stg.select(F.col("snapshot_date").alias("date_day"))
        .distinct()
        .select(
            "date_day",
            (F.dayofweek("date_day") - 1).alias("day_of_week"),
            F.month("date_day").alias("month"),
            F.year("date_day").alias("year"),
        )
    )


def fact_fares(stg: DataFrame) -> DataFrame:
    """One row per staged fare with ``date_day`` and whole-day booking lead time."""
    return stg.select(
        "snapshot_date",
        F.col("snapshot_date").alias("date_day"),
        "origin",
        "dest",
        "depart_date",
        F.datediff("depart_date", "snapshot_date").alias("lead_time_days"),
        "price_usd",
        "scrape_ts",
        "provider",
        "trip_class",
        "number_of_changes",
    )


def fact_from_raw(raw: DataFrame) -> DataFrame:
    return fact_fares(stg_fares(raw))
