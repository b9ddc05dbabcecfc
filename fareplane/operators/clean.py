"""Bronze -> silver cleaning and the conform-to-raw shaping of landed lines.

Landed quote lines are text.  Cleaning maps the null spellings to null,
strips and upper-cases airport codes, parses dates and prices leniently,
drops rows missing a key value or priced at zero or below, and keeps the
last landed line of every fare key.

Keep-last is an aggregation, not a window: each key keeps the maximum of a
struct led by the landing order, which Spark combines map-side.  A key whose
copies make up a large share of the input therefore never lands whole in
one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareplane.contract import REQUIRED_COLUMNS
from fareplane.functions.dates import iso_instant, lenient_date
from fareplane.functions.numbers import lenient_double, whole_int
from fareplane.functions.plan import filter_computed
from fareplane.functions.text import clean_code, null_if_token, strip_space

KEY = REQUIRED_COLUMNS
SILVER_TEXT_COLUMNS = ("scrape_ts", "gate", "trip_class", "number_of_changes", "airline", "cabin")


class MissingColumnsError(ValueError):
    """Raised before writing when required columns are absent."""


def standard_name(name: str) -> str:
    """Trim, lower-case, and turn each space or hyphen into an underscore."""
    return name.strip().lower().replace(" ", "_").replace("-", "_")


def header_mapping(columns: list[str]) -> list[tuple[int, str, str]]:
    """``(position, original, standard)`` for each column; colliding names are an error."""
    out = [(i, c, standard_name(c)) for i, c in enumerate(columns)]
    seen: dict[str, str] = {}
    for _, orig, new in out:
        if new in seen:
            raise ValueError(f"columns {seen[new]!r} and {orig!r} both become {new!r}")
        seen[new] = orig
    return out


def standardize_headers(df: DataFrame) -> DataFrame:
    """Rename every column to its standard snake-case name; values are untouched."""
    return df.toDF(*[new for _, _, new in header_mapping(df.columns)])


def require_columns(df: DataFrame, required=REQUIRED_COLUMNS) -> None:
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise MissingColumnsError(f"missing required columns: {missing}")


def nulls_for_tokens(df: DataFrame, skip=()) -> DataFrame:
    """Every string column with its null spellings turned into null."""
    types = dict(df.dtypes)
    return df.select(
        *[
            null_if_token(c).alias(c) if types[c] == "string" and c not in skip else F.col(c)
            for c in df.columns
        ]
    )


def normalize_codes(df: DataFrame, cols=("origin", "dest")) -> DataFrame:
    """Airport codes stripped of any surrounding whitespace and upper-cased."""
    present = [c for c in cols if c in df.columns]
    return df.withColumns({c: clean_code(c) for c in present})


def lenient_casts(df: DataFrame) -> DataFrame:
    """Dates and the price parsed leniently; unreadable values become null.

    The stripped text is computed in its own projection first, so each
    regular-expression pass runs once per value rather than once per parse
    branch.
    """
    present = [c for c in ("snapshot_date", "depart_date", "price_usd") if c in df.columns]
    staged = df.withColumns({f"__{c}": strip_space(null_if_token(c)) for c in present})
    casts = {}
    for c in ("snapshot_date", "depart_date"):
        if c in present:
            casts[c] = lenient_date(f"__{c}", stripped=True)
    if "price_usd" in present:
        casts["price_usd"] = lenient_double("__price_usd", stripped=True)
    return staged.withColumns(casts).drop(*[f"__{c}" for c in present])


def reject_reason(df: DataFrame) -> Column:
    """First reason a cleaned line is left out of silver, or null when it qualifies."""
    reason = None
    for c in KEY:
        cond = F.col(c).isNull()
        reason = F.when(cond, F.lit(f"missing_{c}")) if reason is None else reason.when(cond, F.lit(f"missing_{c}"))
    return reason.when(F.col("price_usd") <= 0, F.lit("non_positive_price"))


def clean_lines(bronze: DataFrame) -> DataFrame:
    """Typed, normalised lines with a ``reject_reason`` column (null for silver candidates)."""
    require_columns(bronze)
    typed = lenient_casts(normalize_codes(nulls_for_tokens(bronze)))
    return typed.withColumn("reject_reason", reject_reason(typed))


def qualifying_lines(bronze: DataFrame) -> DataFrame:
    """Cleaned lines that qualify for silver, parsed once (see ``computed_once``)."""
    return filter_computed(clean_lines(bronze), F.col("reject_reason").isNull()).drop("reject_reason")


def keep_last(df: DataFrame, key=KEY, order: str = "row_id") -> DataFrame:
    """One row per key: the one greatest in ``order``, plus ``copies`` sharing the key."""
    others = [c for c in df.columns if c not in key and c != order]
    latest = F.max(F.struct(F.col(order).alias("__order"), *[F.col(c) for c in others]))
    return (
        df.groupBy(*key)
        .agg(latest.alias("__last"), F.count(F.lit(1)).alias("copies"))
        .select(*key, F.col("__last.__order").alias(order), *[F.col(f"__last.{c}") for c in others], "copies")
    )


def _silver_order(df: DataFrame) -> list[str]:
    lead = [c for c in ("row_id", "src_file", "line_no") if c in df.columns]
    rest = [c for c in df.columns if c not in lead and c not in KEY and c != "load_ts"]
    return [*lead, *KEY, *rest]


def bronze_to_silver(bronze: DataFrame, load_ts: dt.datetime | None = None, order: str = "row_id") -> DataFrame:
    """Clean, type and deduplicate landed lines into silver rows.

    ``order`` names the landing-order column (greatest wins); ``load_ts`` is
    one instant shared by every row of the run (now, in UTC, by default).
    """
    if load_ts is None:
        load_ts = dt.datetime.now(dt.timezone.utc)
    kept = qualifying_lines(bronze)
    last = keep_last(kept, KEY, order).drop("copies")
    cols = _silver_order(last)
    return last.select(*cols, F.lit(load_ts).cast("timestamp").alias("load_ts"))


def keep_last_dedupe(bronze: DataFrame) -> DataFrame:
    """Per fare key, the last landed line's ``row_id`` and the number of lines sharing the key."""
    kept = qualifying_lines(bronze).select(*KEY, "row_id")
    return kept.groupBy(*KEY).agg(F.max("row_id").alias("row_id"), F.count(F.lit(1)).alias("copies"))


def silver_rejects(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Every landed line left out of ``silver``, with the first reason.

    Lines failing a rule carry that rule; the remaining candidates that are
    not the kept line of their key are 'superseded'.  The anti-join is on the
    unique ``row_id``, so it spreads evenly whatever the key skew.
    """
    lines = clean_lines(bronze).select("row_id", "reject_reason")
    failed = filter_computed(lines, F.col("reject_reason").isNotNull()).select(
        "row_id", F.col("reject_reason").alias("reason")
    )
    superseded = (
        filter_computed(lines, F.col("reject_reason").isNull())
        .join(silver.select("row_id"), "row_id", "left_anti")
        .select("row_id", F.lit("superseded").alias("reason"))
    )
    return failed.unionByName(superseded)


def gate_or_airline(df: DataFrame) -> Column:
    """The provider: ``airline`` for lines of files without a gate column, else ``gate``."""
    has_gate, has_airline = "gate" in df.columns, "airline" in df.columns
    if not has_gate:
        return F.col("airline") if has_airline else F.lit(None).cast("string")
    if has_airline and "src_file" in df.columns:
        return F.when(F.col("src_file").endswith(".jsonl"), F.col("airline")).otherwise(F.col("gate"))
    return F.col("gate")


def conform_to_raw(bronze: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Landed lines shaped into the nine landing columns with lenient types; no row dropped.

    Codes are kept as written (only null spellings become null); dates and
    price are parsed as in cleaning; integers accept whole numbers written
    as decimals (``1.0``) and null fractions.  ``keep`` names extra columns
    to pass through unchanged.
    """
    df = nulls_for_tokens(bronze)

    def text(c):
        return F.col(c) if c in df.columns else F.lit(None).cast("string")

    lead = [F.col("row_id")] if "row_id" in df.columns else []
    return df.select(
        *lead,
        lenient_date(text("snapshot_date")).alias("snapshot_date"),
        text("origin").alias("origin"),
        text("dest").alias("dest"),
        lenient_date(text("depart_date")).alias("depart_date"),
        lenient_double(text("price_usd")).alias("price_usd"),
        iso_instant(text("scrape_ts")).alias("scrape_ts"),
        gate_or_airline(df).alias("gate"),
        whole_int(text("trip_class")).alias("trip_class"),
        whole_int(text("number_of_changes")).alias("number_of_changes"),
        *[F.col(c) for c in keep],
    )
