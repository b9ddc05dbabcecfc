"""Typed loads of collector CSV files into the landing schema, file by file.

The nine collector columns are bound by position.  A file loads with all of its lines or,
if any value doesn't fit its column, not at all; the other files still load.  The
verdicts are one aggregation by file, and only the refused files are joined against.

* strict: ISO dates, a number that rounds to below 10^8 as price, an ISO timestamp, whole
  numbers, and codes of at most eight characters.  Empty fields are null.
* tolerant: blank text is null too, dates may also be ISO date-times (the date as written),
  ``YYYYMMDD`` or ``MM/DD/YYYY``, invalid UTF-8 bytes read as ``?``, and a gate has at most
  256 characters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareplane.contract import COLLECTOR_CSV_COLUMNS, MAX_CODE_LENGTH, MAX_GATE_LENGTH, PRICE_LIMIT
from fareplane.functions.dates import iso_date, iso_instant, lenient_date
from fareplane.functions.numbers import PLAIN_NUMBER
from fareplane.functions.text import strip_space

_INT = r"^[+-]?\d+$"
#: Where Spark puts a line with more or fewer than nine fields.
_UNSPLIT = "unsplit_line"


def read_collector_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Lines of collector CSV files as text by position, with their ``file``; headers are skipped."""
    fields = ", ".join(f"{c} string" for c in (*COLLECTOR_CSV_COLUMNS, _UNSPLIT))
    lines = spark.read.schema(fields).option("header", True).option("escape", '"').option("columnNameOfCorruptRecord", _UNSPLIT)
    return lines.option("recursiveFileLookup", True).csv(paths).withColumn("file", F.col("_metadata.file_path"))


def _price(text: Column) -> Column:
    fits = text.rlike(PLAIN_NUMBER) & (F.abs(text.try_cast("double")) < PRICE_LIMIT + 1)
    return F.round(F.when(fits, text.try_cast("decimal(38,18)")), 2).try_cast("decimal(10,2)")


def _whole(text: Column) -> Column:
    return F.when(text.rlike(_INT), text.try_cast("int"))


def typed_lines(lines: DataFrame, tolerant: bool = False) -> DataFrame:
    """The nine typed columns, ``file``, and ``fault``: the first column whose value doesn't fit."""
    if tolerant:
        present = {c: F.translate(c, "�", "?") for c in COLLECTOR_CSV_COLUMNS}
        present = {c: F.when(strip_space(x) != "", x) for c, x in present.items()}
    else:
        present = {c: F.when(F.col(c) != "", F.col(c)) for c in COLLECTOR_CSV_COLUMNS}
    texts = lines.select("file", _UNSPLIT, *[x.alias(c) for c, x in present.items()])
    date = lenient_date if tolerant else iso_date
    typed = {c: date(F.col(c)) for c in ("snapshot_date", "depart_date")}
    typed |= {c: F.when(F.length(c) <= MAX_CODE_LENGTH, F.col(c)) for c in ("origin", "dest")}
    typed |= {c: _whole(strip_space(F.col(c))) for c in ("trip_class", "number_of_changes")}
    typed["price_usd"] = _price(strip_space(F.col("price_usd")) if tolerant else F.col("price_usd"))
    typed["scrape_ts"] = iso_instant(F.col("scrape_ts"))
    typed["gate"] = F.when(F.length("gate") <= MAX_GATE_LENGTH, F.col("gate")) if tolerant else F.col("gate")
    both = texts.select("file", _UNSPLIT, F.struct(*COLLECTOR_CSV_COLUMNS).alias("text"), *[typed[c].alias(c) for c in COLLECTOR_CSV_COLUMNS])
    faults = [F.when(F.col(f"text.{c}").isNotNull() & F.col(c).isNull(), c) for c in COLLECTOR_CSV_COLUMNS]
    fault = F.coalesce(F.when(F.col(_UNSPLIT).isNotNull(), "line"), *faults)
    return both.select("file", *COLLECTOR_CSV_COLUMNS, fault.alias("fault"))


def load_collector_files(
    spark: SparkSession, paths: str | list[str], report_path: str, tolerant: bool = False
) -> DataFrame:
    """Rows of every file whose lines all fit the landing schema.

    Refused files are written to ``report_path``, one JSON line each: ``file``, its ``lines``, how many of
    them are at fault, and the columns at fault.
    """
    lines = typed_lines(read_collector_files(spark, paths), tolerant)
    verdicts = lines.groupBy("file").agg(
        F.count("*").alias("lines"), F.count("fault").alias("lines_at_fault"), F.sort_array(F.collect_set("fault")).alias("columns")
    )
    verdicts.where("lines_at_fault > 0").write.json(report_path)
    refused = spark.read.schema("file string").json(report_path)
    return lines.join(refused, "file", "left_anti").select(*COLLECTOR_CSV_COLUMNS)
