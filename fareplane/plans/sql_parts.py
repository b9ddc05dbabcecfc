"""Shared SQL fragments for the plain-SQL statements of the jobs.

They are plain SQL (DuckDB dialect) over views named after the tables.
"""

# Staged fares: priced landing rows, upper-case codes, gate renamed provider.
STG_FARES_SQL = """
SELECT snapshot_date, upper(origin) AS origin, upper(dest) AS dest, depart_date,
       price_usd, scrape_ts, gate AS provider, trip_class, number_of_changes
FROM raw_fares
WHERE price_usd IS NOT NULL
"""

# Fare fact: one row per staged fare with date_day and lead time in days.
FACT_FARES_SQL = f"""
SELECT snapshot_date, snapshot_date AS date_day, origin, dest, depart_date,
       CAST(depart_date - snapshot_date AS INTEGER) AS lead_time_days,
       price_usd, scrape_ts, provider, trip_class, number_of_changes
FROM ({STG_FARES_SQL}) stg
"""


def rounded_mean_sql(price: str = "price_usd") -> str:
    """Exact mean of a decimal price in cents, rounded half away from zero, as a double."""
    c = f"CAST(sum({price}) * 100 AS HUGEINT)"
    n = f"count({price})"
    return f"CAST(sign({c}) * ((2 * abs({c}) + {n}) // (2 * {n})) AS DOUBLE) / 100"


MEAN = rounded_mean_sql()
