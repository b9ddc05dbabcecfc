"""Plain-SQL statements of what the streams converge to once every row has arrived."""

from fareplane.plans.silver import SILVER_ROWS_SQL
from fareplane.plans.sql_parts import STG_FARES_SQL

STREAM_LATEST_SERIES_PRICE_SQL = f"""
SELECT origin, dest, depart_date, snapshot_date, scrape_ts, price_usd
FROM ({STG_FARES_SQL}) s
WHERE snapshot_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY origin, dest, depart_date
                           ORDER BY snapshot_date DESC, scrape_ts DESC NULLS LAST, price_usd ASC) = 1
"""

STREAM_SILVER_UPSERT_SQL = f"""
SELECT row_id, snapshot_date, origin, dest, depart_date, price_usd, gate FROM ({SILVER_ROWS_SQL}) s
"""
