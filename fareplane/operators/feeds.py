"""Reports over the two fare feeds: how they agree, and how each ingest run went."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareplane.functions import json as J
from fareplane.functions.dates import iso_instant
from fareplane.operators import clean, ingest

FLIGHT_DAY = ("snapshot_date", "origin", "dest", "depart_date")


def _known_replies(bodies: DataFrame) -> DataFrame:
    """Replies with their records, null where the shape is not a list of records."""
    shaped = ingest.snapshot_shape(bodies)
    return shaped.withColumn("records", F.when(F.col("shape_error").isNull(), F.col("records")))


def snapshot_feed_quotes(bodies: DataFrame) -> DataFrame:
    """Records of the last well-shaped reply of each run date, under their own snapshot date."""
    last = (
        _known_replies(bodies).where(F.col("records").isNotNull())
        .groupBy("run_date")
        .agg(F.max(F.struct("fetched_at", "body_id", "records")).alias("reply"))
    )
    record = F.try_parse_json("record")
    return last.select(F.explode("reply.records").alias("record")).select(
        *ingest.record_fields(F.col("record")),
        J.get_string(record, "$.airline").alias("airline"),
        iso_instant(J.get_string(record, "$.scrape_ts")).alias("scrape_ts"),
    )


def compare_feeds(collector: DataFrame, feed: DataFrame) -> DataFrame:
    """Per flight and day: quotes and lowest price in each feed, and the gap between them.

    Both feeds go through one aggregation that combines map-side, so no join is needed
    to find flights that only one of them quotes.
    """
    def quotes(rows: DataFrame, ours: bool) -> DataFrame:
        complete = F.lit(True)
        for c in FLIGHT_DAY:
            complete &= F.col(c).isNotNull()
        cleaned = clean.normalize_codes(rows.select(*FLIGHT_DAY, "price_usd"))
        return cleaned.where(complete & (F.col("price_usd") > 0)).withColumn("ours", F.lit(ours))

    both = quotes(collector, True).unionByName(quotes(feed, False))
    ours, price = F.col("ours"), F.col("price_usd")
    return both.groupBy(*FLIGHT_DAY).agg(
        F.count_if(ours).alias("collector_quotes"),
        F.count_if(~ours).alias("feed_quotes"),
        F.min(F.when(ours, price)).alias("collector_min_usd"),
        F.min(F.when(~ours, price)).alias("feed_min_usd"),
    ).withColumn("gap_usd", F.col("collector_min_usd") - F.col("feed_min_usd"))


def ingest_run_report(runs: DataFrame, bodies: DataFrame) -> DataFrame:
    """Per requested run: days asked for, records landed, and the date that stopped it.

    A run lands its dates in order until a reply is no list of records.  A date nobody
    replied for lands nothing.  A start or date that can't be read fails the whole run.
    """
    used = F.coalesce("start_arg", "date_arg")
    unreadable = used.isNotNull() & (~used.rlike(r"^\d{4}-\d{2}-\d{2}$") | F.try_to_date(used, "yyyy-MM-dd").isNull())
    readable = runs.where(~unreadable)
    replies = _known_replies(ingest.latest_bodies(bodies)).select(
        "run_date", F.col("records").isNull().alias("bad"), F.coalesce(F.size("records"), F.lit(0)).alias("n")
    )
    so_far = Window.partitionBy("run_id").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    plan = ingest.backfill_dates(readable).join(replies, "run_date", "left")
    plan = plan.withColumn("stopped", F.max(F.coalesce("bad", F.lit(False))).over(so_far))
    landed = plan.groupBy(F.col("run_id").alias("planned_id")).agg(
        F.count(F.lit(1)).alias("planned_days"),
        F.sum(F.when(~F.col("stopped"), F.coalesce("n", F.lit(0)))).alias("total_records"),
        F.min(F.when(F.col("stopped"), F.col("run_date"))).alias("failed_date"),
    )
    failed = unreadable | F.col("failed_date").isNotNull()
    return runs.join(landed, F.col("run_id") == F.col("planned_id"), "left").select(
        "run_id",
        F.coalesce("planned_days", F.lit(0)).cast("bigint").alias("days"),
        F.coalesce("total_records", F.lit(0)).cast("bigint").alias("total_records"),
        F.when(failed, "failed").otherwise("ok").alias("status"),
        "failed_date",
    )
