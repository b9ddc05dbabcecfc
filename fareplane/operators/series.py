"""Price-series operators: one flight's quotes in snapshot order.

A price series is every fact row of one (origin, dest, depart_date), null
codes and dates forming their own series.  Within a series rows are ordered
by snapshot_date, scrape_ts and price_usd, ascending with nulls last; rows
tied on all three have equal prices, so they are interchangeable.

Ordered functions (previous rows, rolling minimum, minimum of all earlier rows)
work in two steps: a window inside each snapshot day of a series, and one over
its days, which hold a few values each.  So a series that grows with the table, such
as the rows without a departure date, is never sorted in one task.  Whole-series
summaries are plain aggregations that combine map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SERIES_KEY = ("origin", "dest", "depart_date")
SERIES_ORDER = ("snapshot_date", "scrape_ts", "price_usd")


def _order_struct(*cols: str):
    """A struct whose natural ordering is the series order with nulls last."""
    fields = []
    for c in cols:
        fields += [F.col(c).isNull().alias(f"{c}_missing"), F.col(c).alias(c)]
    return F.struct(*fields)


def with_previous(fact: DataFrame) -> DataFrame:
    """Adds ``prev1_price``, ``prev2_price``, ``prev1_day`` and ``prev_min`` in series order.

    ``prev_min`` is the minimum price of all earlier rows.  The last two prices and
    the minimum of earlier days are carried into each day's first rows.

    The key columns travel inside two structs.  These are never null, and compare null
    fields as equal, so window and join share one shuffle of the rows.
    """
    rows = fact.select(
        F.struct(*SERIES_KEY).alias("__series"), F.struct("snapshot_date").alias("__day"),
        *[c for c in fact.columns if c not in (*SERIES_KEY, "snapshot_date")],
    )
    in_day = Window.partitionBy("__series", "__day").orderBy(*[F.col(c).asc_nulls_last() for c in ("scrape_ts", "price_usd")])
    rows = rows.withColumns({
        "__place": F.row_number().over(in_day),
        "__lag1": F.lag("price_usd", 1).over(in_day),
        "__lag2": F.lag("price_usd", 2).over(in_day),
        "__low": F.min("price_usd").over(in_day.rowsBetween(Window.unboundedPreceding, -1)),
    })
    last = F.max_by(F.struct(F.col("price_usd").alias("one"), F.col("__lag1").alias("two"), F.col("__place").alias("n")), "__place")
    by_day = Window.partitionBy("__series").orderBy(F.col("__day.snapshot_date").asc_nulls_last())
    days = rows.groupBy("__series", "__day").agg(last.alias("last"), F.min("price_usd").alias("low"))
    earlier = days.select(
        "__series", "__day",
        F.lag("last.one").over(by_day).alias("__one"),
        F.when(F.lag("last.n").over(by_day) > 1, F.lag("last.two").over(by_day)).otherwise(F.lag("last.one", 2).over(by_day)).alias("__two"),
        F.lag("__day.snapshot_date").over(by_day).alias("__before_day"),
        F.min("low").over(by_day.rowsBetween(Window.unboundedPreceding, -1)).alias("__before"),
    )
    place, day = F.col("__place"), F.col("__day.snapshot_date")
    keys = {c: F.col(f"__series.{c}") for c in SERIES_KEY} | {"snapshot_date": day}
    return rows.join(earlier, ["__series", "__day"]).select(
        *[keys[c].alias(c) if c in keys else c for c in fact.columns],
        F.when(place == 1, F.col("__one")).otherwise(F.col("__lag1")).alias("prev1_price"),
        F.when(place == 1, F.col("__two")).when(place == 2, F.col("__one")).otherwise(F.col("__lag2")).alias("prev2_price"),
        F.when(place == 1, F.col("__before_day")).otherwise(day).alias("prev1_day"),
        F.least("__low", "__before").alias("prev_min"),
    )


def rolling_3obs_min(fact: DataFrame) -> DataFrame:
    """Lowest price over each row and the two rows before it in its series.

    The frame is three observations, not three days.
    """
    cols = ("snapshot_date", "origin", "dest", "depart_date", "scrape_ts", "price_usd")
    prev = with_previous(fact.select(*cols))
    return prev.select(*cols, F.least("price_usd", "prev1_price", "prev2_price").alias("rolling_3d_min"))


def buy_wait_features(fact: DataFrame) -> DataFrame:
    """Lead time, gap above the rolling three-observation minimum, and the buy label.

    The label is 1 when the price is at or below that minimum, so the first
    row of every series is a buy.
    """
    rolled = rolling_3obs_min(fact)
    return rolled.select(
        "snapshot_date", "origin", "dest", "depart_date",
        F.datediff("depart_date", "snapshot_date").alias("lead_time_days"),
        F.col("price_usd").cast("double").alias("price_usd"),
        (F.col("price_usd") - F.col("rolling_3d_min")).cast("double").alias("delta_from_3d_min"),
        F.when(F.col("price_usd") <= F.col("rolling_3d_min"), 1).otherwise(0).alias("label_buy"),
    )


def order_features(features: DataFrame) -> DataFrame:
    return features.orderBy(
        *[F.col(c).asc_nulls_last() for c in ("snapshot_date", "origin", "dest", "depart_date")]
    )


def series_price_changes(fact: DataFrame) -> DataFrame:
    """Change of each price from the previous observation of the same flight."""
    cols = ("origin", "dest", "depart_date", "snapshot_date", "scrape_ts", "price_usd")
    prev = with_previous(fact.select(*cols))
    return prev.select(
        "origin", "dest", "depart_date", "snapshot_date",
        F.col("price_usd").cast("double").alias("price_usd"),
        F.col("prev1_price").cast("double").alias("previous_price"),
        (F.col("price_usd") - F.col("prev1_price")).cast("double").alias("change_usd"),
        F.datediff("snapshot_date", "prev1_day").alias("days_since"),
    )


def price_drop_alerts(fact: DataFrame) -> DataFrame:
    """Rows whose positive price is strictly below every earlier price of their flight.

    "Earlier" means strictly earlier in the series order, so copies of one
    observation share the same earlier minimum and each raises the alert.
    Copies are first folded into one row with a count, the window runs over
    the distinct observations, and alerting rows are expanded back.
    """
    keys = (*SERIES_KEY, *SERIES_ORDER)
    distinct_obs = (
        fact.where(F.col("price_usd") > 0)
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("copies"))
    )
    alerts = (
        with_previous(distinct_obs)
        .withColumnRenamed("prev_min", "previous_min")
        .where(F.col("price_usd") < F.col("previous_min"))
    )
    drop = F.col("previous_min") - F.col("price_usd")
    return alerts.select(
        "origin", "dest", "depart_date", "snapshot_date", "scrape_ts",
        F.col("price_usd").cast("double").alias("price_usd"),
        F.col("previous_min").cast("double").alias("previous_min"),
        drop.cast("double").alias("drop_usd"),
        (drop.cast("double") / F.col("previous_min").cast("double")).alias("drop_pct"),
        F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int"))).alias("_copy"),
    ).drop("_copy")


def series_price_summary(fact: DataFrame) -> DataFrame:
    """Per flight: observations, first and last snapshot, opening and latest price, range.

    First and last rows are the minimum and maximum of the series-order
    struct, so the summary is one aggregation with map-side combining and no
    sort of the series.
    """
    order = _order_struct(*SERIES_ORDER)
    return (
        fact.groupBy(*SERIES_KEY)
        .agg(
            F.count(F.lit(1)).alias("observations"),
            F.min("snapshot_date").alias("first_snapshot"),
            F.max("snapshot_date").alias("last_snapshot"),
            F.min(order).alias("first_row"),
            F.max(order).alias("last_row"),
            F.min("price_usd").alias("min_price"),
            F.max("price_usd").alias("max_price"),
        )
        .select(
            *SERIES_KEY, "observations", "first_snapshot", "last_snapshot",
            F.col("first_row.price_usd").cast("double").alias("first_price"),
            F.col("last_row.price_usd").cast("double").alias("last_price"),
            F.col("min_price").cast("double").alias("min_price"),
            F.col("max_price").cast("double").alias("max_price"),
        )
    )
