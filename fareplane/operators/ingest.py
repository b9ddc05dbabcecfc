"""Ingestion over landed replies: route API replies, snapshot-feed bodies, settings.

The collector's work is restated as table operators over a table of landed
replies ``(response_id, origin, dest, snapshot_date, scrape_ts, status,
body)``: parse each body once, choose one reply per route and day, explode
its quotes, and coerce their fields.  Every step is a native expression or an
aggregation; a hot route's large replies stay one row each until exploded
inside the task that read them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareplane.contract import DEFAULT_DAYS_AHEAD
from fareplane.functions import json as J
from fareplane.functions.dates import iso_date, utc_date, whole_seconds, written_date
from fareplane.functions.plan import filter_computed
from fareplane.functions.text import strip_space

ROUTE_DAY = ("origin", "dest", "snapshot_date")


def with_parsed_body(api: DataFrame) -> DataFrame:
    """Adds ``v`` (the body as a variant, null when not JSON) and ``data`` (its array)."""
    v = J.parse("body")
    return api.withColumn("v", v).withColumn("data", F.when(J.is_object("v"), J.as_array("v", "$.data")))


def flatten_quotes(api: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per element of the ``data`` array of every status-200 object reply.

    Field kinds are kept raw: the departure only when it is a JSON string,
    the value only when it is a JSON number, plus the kind of value and of
    trip class.  ``keep`` names reply columns to carry onto every quote.
    """
    parsed = with_parsed_body(api.where(F.col("status") == 200))
    el = F.col("q")
    return (
        filter_computed(parsed, F.col("data").isNotNull())
        .select("response_id", *keep, F.posexplode("data").alias("pos", "q"))
        .select(
            "response_id", *keep,
            F.col("pos").cast("int").alias("pos"),
            J.get_string(el, "$.depart_date").alias("depart_text"),
            J.get_number(el, "$.value").alias("value_num"),
            J.kind(el, "$.value").alias("value_kind"),
            J.get_string(el, "$.gate").alias("gate"),
            J.kind(el, "$.trip_class").alias("trip_class_kind"),
        )
    )


def parse_depart_date(quotes: DataFrame) -> DataFrame:
    """The departure text read as the calendar date written (offsets ignored)."""
    return quotes.where(F.col("depart_text").isNotNull()).select(
        "response_id", "pos", "depart_text", written_date("depart_text").alias("depart_date")
    )


def horizon_filter(quotes: DataFrame, days_ahead: int = DEFAULT_DAYS_AHEAD) -> DataFrame:
    """Quotes with a numeric price departing on or before snapshot + ``days_ahead`` days.

    ``quotes`` carries ``snapshot_date``, ``depart_date``, ``value_kind`` and
    ``value_num``.  Past departures and prices of zero or below are kept.
    """
    keep = (
        F.col("depart_date").isNotNull()
        & (F.col("depart_date") <= F.date_add("snapshot_date", days_ahead))
        & (F.col("value_kind") == "number")
    )
    return filter_computed(quotes, keep)


def optional_fields(el: Column) -> list[Column]:
    """Trip class and changes as truncated integers (true 1, false 0, text null); gate text."""
    gate = J.get_string(el, "$.gate")
    return [
        J.get_truncated_int(el, "$.trip_class").alias("trip_class"),
        J.get_truncated_int(el, "$.number_of_changes").alias("number_of_changes"),
        F.when(gate != "", gate).alias("gate"),
    ]


def coerce_optional_fields(api: DataFrame) -> DataFrame:
    """Clean typed trip class, number of changes and gate for every quote element."""
    parsed = with_parsed_body(api.where(F.col("status") == 200))
    return (
        filter_computed(parsed, F.col("data").isNotNull())
        .select("response_id", F.posexplode("data").alias("pos", "q"))
        .select("response_id", F.col("pos").cast("int").alias("pos"), *optional_fields(F.col("q")))
    )


def choose_replies(api: DataFrame) -> DataFrame:
    """One reply per route and day: the latest status-200 reply, else the latest reply.

    Latest means greatest ``scrape_ts``, then ``response_id``.  The choice is
    a max-of-struct aggregation, combined map-side.
    """
    best = F.max(
        F.struct(
            (F.col("status") == 200).alias("is_ok"),
            F.col("scrape_ts").alias("scrape_ts"),
            F.col("response_id").alias("response_id"),
            F.col("status").alias("status"),
            F.col("body").alias("body"),
        )
    )
    return api.groupBy(*ROUTE_DAY).agg(best.alias("r")).select(
        *ROUTE_DAY,
        F.col("r.response_id").alias("response_id"),
        F.col("r.scrape_ts").alias("scrape_ts"),
        F.col("r.status").alias("status"),
        F.col("r.body").alias("body"),
    )


def collect_quotes(api: DataFrame, days_ahead: int = DEFAULT_DAYS_AHEAD) -> DataFrame:
    """Bronze quote rows from the chosen replies, within the booking horizon.

    The scrape time is the reply's, cut to whole seconds; repeated elements
    are kept.
    """
    return quotes_of_replies(choose_replies(api), days_ahead)


def quotes_of_replies(chosen: DataFrame, days_ahead: int = DEFAULT_DAYS_AHEAD, keep=()) -> DataFrame:
    """Bronze quote rows of already chosen replies (only status-200 replies give rows)."""
    chosen = with_parsed_body(chosen.where(F.col("status") == 200))
    el = F.col("q")
    rows = (
        filter_computed(chosen, F.col("data").isNotNull())
        .select(*ROUTE_DAY, *keep, "scrape_ts", F.explode("data").alias("q"))
        .select(
            *keep, "snapshot_date", "origin", "dest",
            written_date(J.get_string(el, "$.depart_date")).alias("depart_date"),
            J.get_number(el, "$.value").alias("value_num"),
            J.kind(el, "$.value").alias("value_kind"),
            whole_seconds("scrape_ts").alias("scrape_ts"),
            *optional_fields(el),
        )
    )
    return horizon_filter(rows, days_ahead).select(
        *keep, "snapshot_date", "origin", "dest", "depart_date",
        F.col("value_num").alias("price_usd"),
        "scrape_ts", "gate", "trip_class", "number_of_changes",
    )


def _classified(api: DataFrame, days_ahead: int) -> DataFrame:
    chosen = with_parsed_body(choose_replies(api))
    success = F.try_variant_get(F.col("v"), "$.success", "boolean")
    data_len = F.coalesce(F.size("data"), F.lit(0))
    ok = (F.col("status") == 200) & F.col("data").isNotNull()
    return chosen.select(
        "snapshot_date",
        F.when(ok, F.aggregate("data", F.lit(0).cast("bigint"), lambda acc, q: acc + F.when(_in_horizon(q, days_ahead), 1).otherwise(0)))
        .otherwise(0).alias("rows"),
        (
            (F.col("status") == 400)
            | (F.col("v").isNotNull() & (success == F.lit(False)) & (data_len == 0))
        ).alias("invalid"),
        (
            F.col("status").isin(429, 500)
            | ((F.col("status") == 200) & F.col("v").isNull())
            | (ok & F.exists("data", lambda q: J.kind(q, "$.value") == "string"))
        ).alias("warn"),
    )


def _in_horizon(q: Column, days_ahead: int) -> Column:
    d = written_date(J.get_string(q, "$.depart_date"))
    return d.isNotNull() & (d <= F.date_add(F.col("snapshot_date"), days_ahead)) & (J.kind(q, "$.value") == "number")


def ingest_summary(api: DataFrame, days_ahead: int = DEFAULT_DAYS_AHEAD) -> DataFrame:
    """Per snapshot day: quotes written, invalid route fetches and warned route fetches."""
    c = _classified(api, days_ahead)
    return c.groupBy("snapshot_date").agg(
        F.sum("rows").cast("bigint").alias("rows_written"),
        F.count_if("invalid").alias("skipped_invalid_pairs"),
        F.count_if("warn").alias("warns"),
    )


def api_route_health(api: DataFrame) -> DataFrame:
    """Per route: fetches, successes, invalid routes, rate limits, failures, retried days, quotes."""
    v = J.parse("body")
    parsed = api.select(
        "origin", "dest", "snapshot_date", "status",
        v.isNotNull().alias("is_json"),
        F.when(J.is_object(v), F.size(J.as_array(v, "$.data"))).alias("n_data"),
    )
    status = F.col("status")
    per_day = parsed.groupBy(*ROUTE_DAY).agg(
        F.count(F.lit(1)).alias("fetches"),
        F.count_if((status == 200) & F.col("is_json")).alias("ok"),
        F.count_if(status == 400).alias("invalid"),
        F.count_if(status == 429).alias("rate_limited"),
        F.count_if((status == 500) | ((status == 200) & ~F.col("is_json"))).alias("failed"),
        F.sum(F.when((status == 200) & F.col("is_json") & (F.col("n_data") > 0), F.col("n_data")).otherwise(0)).alias("quotes"),
    )
    return per_day.groupBy("origin", "dest").agg(
        F.sum("fetches").cast("bigint").alias("fetches"),
        F.sum("ok").cast("bigint").alias("ok"),
        F.sum("invalid").cast("bigint").alias("invalid"),
        F.sum("rate_limited").cast("bigint").alias("rate_limited"),
        F.sum("failed").cast("bigint").alias("failed"),
        F.count_if(F.col("fetches") > 1).alias("retried_days"),
        F.sum("quotes").cast("bigint").alias("quotes"),
    )


def _code_list(c: str) -> Column:
    items = F.transform(F.split(F.coalesce(F.col(c), F.lit("")), ","), lambda x: F.upper(strip_space(x)))
    return F.filter(items, lambda x: x != "")


def route_grid(config: DataFrame) -> DataFrame:
    """Directed routes of each collector setting: every origin item with every other dest item.

    Items are stripped, upper-cased and kept when repeated; blank items are
    dropped.  The pairs are generated inside each setting's row, with no join.
    """
    return (
        config.select("config_id", F.explode(_code_list("origins")).alias("origin"), _code_list("dests").alias("ds"))
        .select("config_id", "origin", F.explode("ds").alias("dest"))
        .where(F.col("origin") != F.col("dest"))
    )


def backfill_dates(runs: DataFrame) -> DataFrame:
    """Run dates of each requested ingest run with their 0-based position.

    A start date wins and covers ``days`` days (null means 1, 0 none); else
    the single date argument; else the UTC date of the request.
    """
    start = F.try_to_date(F.col("start_arg"), "yyyy-MM-dd")
    one = F.try_to_date(F.col("date_arg"), "yyyy-MM-dd")
    n = F.coalesce(F.col("days"), F.lit(1))
    span = F.when(n > 0, F.sequence(start, F.date_add(start, n - 1))).otherwise(F.array().cast("array<date>"))
    dates = (
        F.when(F.col("start_arg").isNotNull(), span)
        .when(F.col("date_arg").isNotNull(), F.array(one))
        .otherwise(F.array(utc_date("requested_at")))
    )
    return runs.select("run_id", F.posexplode(dates).alias("seq", "run_date")).select(
        "run_id", F.col("seq").cast("int").alias("seq"), "run_date"
    )


def snapshot_shape(bodies: DataFrame) -> DataFrame:
    """Adds ``v``, ``records`` (the record array or null) and ``shape_error`` (null when valid).

    Valid shapes are an object holding key ``results`` and a bare array.
    Errors are 'object' (another object), 'invalid' (not JSON) or 'scalar'.
    """
    v = J.parse("body")
    is_obj = J.is_object(v)
    has_results = F.variant_get(v, "$.results", "variant").isNotNull()
    is_arr = J.as_array(v).isNotNull()
    return bodies.withColumn("v", v).select(
        "*",
        F.when(is_obj & has_results, F.from_json("body", "results array<string>")["results"])
        .when(is_arr, F.from_json("body", "array<string>"))
        .alias("records"),
        F.when(F.col("v").isNull(), F.lit("invalid"))
        .when(is_obj & ~has_results, F.lit("object"))
        .when(~is_obj & ~is_arr, F.lit("scalar"))
        .alias("shape_error"),
    )


def snapshot_shape_errors(bodies: DataFrame) -> DataFrame:
    """Replies whose shape the snapshot feed rejects."""
    return snapshot_shape(bodies).where(F.col("shape_error").isNotNull()).select(
        "body_id", "run_date", F.col("shape_error").alias("kind")
    )


def record_fields(rec: Column) -> list[Column]:
    r = F.try_parse_json(rec)
    return [
        iso_date(J.get_string(r, "$.snapshot_date")).alias("snapshot_date"),
        J.get_string(r, "$.origin").alias("origin"),
        J.get_string(r, "$.dest").alias("dest"),
        iso_date(J.get_string(r, "$.depart_date")).alias("depart_date"),
        J.get_number(r, "$.price_usd").alias("price_usd"),
        J.get_string(r, "$.cabin").alias("cabin"),
    ]


def snapshot_records(bodies: DataFrame, keep: tuple[str, ...] = (), with_empty: bool = False) -> DataFrame:
    """``(body_id, run_date, fetched_at, pos, record)``: each record's JSON text as landed.

    ``keep`` names further columns to pass on.  ``with_empty`` gives a reply without records one
    row whose ``pos`` and ``record`` are null.
    """
    explode = F.posexplode_outer if with_empty else F.posexplode
    return (
        snapshot_shape(bodies)
        .where(F.col("shape_error").isNull())
        .select("body_id", "run_date", "fetched_at", *keep, explode("records").alias("pos", "record"))
        .withColumn("pos", F.col("pos").cast("int"))
    )


def snapshot_unwrap(bodies: DataFrame) -> DataFrame:
    """Records of every well-shaped snapshot reply with typed fields."""
    return snapshot_records(bodies).select("body_id", "pos", *record_fields(F.col("record")))


def latest_bodies(bodies: DataFrame) -> DataFrame:
    """The landed reply per run date: greatest ``fetched_at``, then ``body_id``."""
    best = F.max(F.struct("fetched_at", "body_id", "body"))
    return bodies.groupBy("run_date").agg(best.alias("b")).select(
        "run_date", F.col("b.fetched_at").alias("fetched_at"), F.col("b.body_id").alias("body_id"),
        F.col("b.body").alias("body"),
    )
