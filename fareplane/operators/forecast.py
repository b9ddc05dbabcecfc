"""Forecasting the next price of a flight: training rows, backtest, model and advice.

A flight is (origin, dest, depart_date), null codes being values of their own.  It has
one row for each day it was quoted, at that day's lowest price.  These rows are made
by an aggregation that combines map-side, so however many quotes a route has, a
flight's history is one short row per day when the windows see it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareplane.functions.money import mean_parts, rounded_mean
from fareplane.operators import model

FLIGHT = ("origin", "dest", "depart_date")
LABEL = "drops_next"


def flight_days(fact: DataFrame) -> DataFrame:
    """One row per flight and day seen, with decimal prices.

    ``above_low`` is the price minus the lowest of this and the two days seen before.
    """
    days = (
        fact.where((F.col("price_usd") > 0) & (F.col("lead_time_days") >= 0))
        .groupBy(*FLIGHT, "snapshot_date", "lead_time_days")
        .agg(F.min("price_usd").alias("price_usd"))
    )
    seen = Window.partitionBy(*FLIGHT).orderBy("snapshot_date")
    return days.withColumns({
        "above_low": F.col("price_usd") - F.min("price_usd").over(seen.rowsBetween(-2, 0)),
        "next_price": F.lead("price_usd").over(seen),
        "next_day": F.lead("snapshot_date").over(seen),
    })


def next_price_rows(fact: DataFrame) -> DataFrame:
    """Features known on each day, and whether the flight's next price is lower.

    The label is null on a flight's last row, whose next price nobody has seen.
    """
    drops = F.when(F.col("next_price").isNotNull(), (F.col("next_price") < F.col("price_usd")).cast("int"))
    return flight_days(fact).select(
        *FLIGHT, "snapshot_date", "lead_time_days",
        F.col("price_usd").cast("double").alias("price_usd"),
        F.col("above_low").cast("double").alias("delta_from_3d_min"),
        drops.alias(LABEL),
    )


def backtest(fact: DataFrame) -> DataFrame:
    """What travellers save per route by waiting until a price is at its recent low.

    One traveller arrives at every flight day.  Who finds a price above the recent low
    pays on the next day at the low, or on the flight's last day if none comes.
    """
    offer = F.struct("snapshot_date", "price_usd")
    ahead = Window.partitionBy(*FLIGHT).orderBy(F.desc("snapshot_date")).rowsBetween(Window.unboundedPreceding, 0)
    at_low = F.last(F.when(F.col("above_low") == 0, offer), ignorenulls=True).over(ahead)
    paid = flight_days(fact).withColumn("paid", F.coalesce(at_low, F.first(offer).over(ahead)))
    saving = F.col("price_usd") - F.col("paid.price_usd")
    return (
        paid.groupBy("origin", "dest")
        .agg(
            F.count(F.lit(1)).alias("travellers"),
            F.count_if(F.col("paid.snapshot_date") > F.col("snapshot_date")).alias("waited"),
            F.count_if(saving < 0).alias("paid_more"),
            *mean_parts(saving, "mean_saving_usd"),
        )
        .select("origin", "dest", "travellers", "waited", "paid_more", rounded_mean("mean_saving_usd"))
    )


def last_training_departure(labelled: DataFrame, share: tuple[int, int] = (7, 10)):
    """The earliest departure date up to which at least ``share`` of the rows depart.

    One count per calendar day reaches the driver.
    """
    counts = sorted((r.depart_date, r["count"]) for r in labelled.groupBy("depart_date").count().collect())
    total, so_far = sum(n for _, n in counts), 0
    for day, n in counts:
        so_far += n
        if so_far * share[1] >= total * share[0]:
            return day
    raise model.EmptyInputError("no flight has a next price to learn from")


def fit(labelled: DataFrame, start: model.LogRegFit | None = None) -> model.LogRegFit:
    """Logistic regression of ``drops_next``; rows of both labels are needed.

    ``start`` is an earlier fit to begin from; it doesn't change the result.
    """
    labels = [r[0] for r in labelled.select(LABEL).distinct().collect()]
    if len(labels) < 2:
        raise model.EmptyInputError(f"training needs prices that drop and prices that don't, found labels {labels}")
    return model.fit_logreg(labelled.withColumn("lead_time_days", F.col("lead_time_days").cast("double")), label=LABEL, start=start)


def advice(fitted: model.LogRegFit, rows: DataFrame) -> DataFrame:
    """Buy or wait, for each flight that departs after the newest day in ``rows``."""
    today = rows.agg(F.max("snapshot_date")).first()[0]
    values = F.struct("snapshot_date", "lead_time_days", "price_usd", "delta_from_3d_min")
    newest = (
        rows.where(F.col("depart_date") > F.lit(today))
        .groupBy(*FLIGHT)
        .agg(F.max(values).alias("now"))
        .select(*FLIGHT, "now.*")
    )
    return model.predict(fitted, newest).select(
        *FLIGHT, "snapshot_date", "price_usd", F.col("probability").alias("drop_probability"),
        F.when(F.col("prediction") == 1, "wait").otherwise("buy").alias("advice"),
    )


def offers_with_outcome(fact: DataFrame) -> DataFrame:
    """Flight days whose next price is known: features, label, ``next_price`` and ``next_day``."""
    return flight_days(fact).where(F.col("next_price").isNotNull()).select(
        "snapshot_date", "next_day", "lead_time_days",
        *[F.col(c).cast("double").alias(name) for c, name in
          (("price_usd", "price_usd"), ("above_low", "delta_from_3d_min"), ("next_price", "next_price"))],
        (F.col("next_price") < F.col("price_usd")).cast("int").alias(LABEL),
    )


def monthly_fits(offers: DataFrame) -> dict[dt.date, model.LogRegFit]:
    """For each month of ``offers``, a model of what was known before its first day.

    Months before which prices had not both dropped and not dropped have no model.  One
    count per month and label reaches the driver; each fit begins from the month before's.
    """
    known = {(r.month, r[LABEL]) for r in offers.select(F.trunc("next_day", "month").alias("month"), LABEL).distinct().collect()}
    months = sorted(r.month for r in offers.select(F.trunc("snapshot_date", "month").alias("month")).distinct().collect())
    fits, last = {}, None
    for month in months:
        if len({label for day, label in known if day < month}) == 2:
            fits[month] = last = fit(offers.where(F.col("next_day") < F.lit(month)), last)
    return fits


def advice_by_month(offers: DataFrame, fits: dict[dt.date, model.LogRegFit]) -> DataFrame:
    """What travellers save in each month by waiting one price when its model says so."""
    weights = offers.sparkSession.createDataFrame(
        [(month, *f.weights, f.intercept) for month, f in fits.items()],
        ", ".join(["month date", *[f"w{i} double" for i in range(len(model.FEATURES))], "intercept double"]),
    )
    margin = F.col("intercept")
    for i, c in enumerate(model.FEATURES):
        margin = margin + F.col(f"w{i}") * F.col(c)
    scored = (
        offers.withColumn("month", F.trunc("snapshot_date", "month")).join(weights, "month")
        .withColumn("probability", F.lit(1.0) / (F.lit(1.0) + F.exp(-margin)))
    )
    waits = F.col("probability") > 0.5
    saving = F.when(waits, F.col("price_usd") - F.col("next_price")).otherwise(0.0)
    return scored.groupBy("month").agg(
        F.count(F.lit(1)).alias("travellers"),
        F.avg(LABEL).alias("drop_share"),
        F.avg("probability").alias("mean_drop_probability"),
        F.count_if(waits).alias("waited"),
        F.avg(saving).alias("mean_saving_usd"),
    )
