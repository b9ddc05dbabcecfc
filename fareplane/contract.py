"""The fare-observation contract: required columns, limits and accepted values.

A fare observation says that on ``snapshot_date`` a flight ``origin`` ->
``dest`` leaving on ``depart_date`` cost ``price_usd``.  These five columns
are required everywhere and together form the fare key.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Required columns of a fare observation, in contract order; also the fare key.
REQUIRED_COLUMNS = ("snapshot_date", "origin", "dest", "depart_date", "price_usd")

# Largest share of missing values allowed per required column.
NULL_THRESHOLDS = {
    "snapshot_date": 0.0,
    "origin": 0.0,
    "dest": 0.0,
    "depart_date": 0.0,
    "price_usd": 0.0,
}

# Cabin values the silver contract accepts, compared exactly.
ACCEPTED_CABIN = ("economy", "premium_economy", "business", "first")

# Text that the landing readers treat as a missing value (the usual
# spreadsheet and pandas null spellings).
NULL_TOKENS = ("", "NA", "N/A", "NULL", "null", "NaN", "nan", "None")

# Widest airport code the warehouse landing table stores.
MAX_CODE_LENGTH = 8

# Longest provider name that a tolerant load takes.
MAX_GATE_LENGTH = 256

# Prices must stay below this bound to fit decimal(10, 2).
PRICE_LIMIT = 10**8

# Booking horizon of the route collector, in days after the snapshot day.
DEFAULT_DAYS_AHEAD = 150

# Number of rows each exported report keeps.
REPORT_LIMIT = 50

# Typed warehouse landing table raw.fares, in column order.
RAW_FARES_SCHEMA = T.StructType(
    [
        T.StructField("snapshot_date", T.DateType()),
        T.StructField("origin", T.StringType()),
        T.StructField("dest", T.StringType()),
        T.StructField("depart_date", T.DateType()),
        T.StructField("price_usd", T.DecimalType(10, 2)),
        T.StructField("scrape_ts", T.TimestampType()),
        T.StructField("gate", T.StringType()),
        T.StructField("trip_class", T.IntegerType()),
        T.StructField("number_of_changes", T.IntegerType()),
    ]
)
RAW_COLUMNS = tuple(f.name for f in RAW_FARES_SCHEMA.fields)

# Columns the route collector writes into its bronze CSV files, in order.
COLLECTOR_CSV_COLUMNS = RAW_COLUMNS

# Columns of the snapshot feed's records and of legacy JSONL landing files.
SNAPSHOT_RECORD_COLUMNS = (
    "snapshot_date",
    "origin",
    "dest",
    "depart_date",
    "airline",
    "cabin",
    "price_usd",
    "scrape_ts",
)
