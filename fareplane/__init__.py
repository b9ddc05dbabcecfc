"""fareplane: airfare price-snapshot analytics on Apache Spark.

The package turns landed airfare quotes (route API replies, daily snapshot
feed bodies, CSV and JSONL landing files) into a cleaned silver table, a
typed warehouse landing table, a star schema of fares, routes and dates,
fare reports, data-quality checks and a buy-or-wait classifier.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark's
own expressions so Catalyst can prune, push down and fuse it.  Only the
modules under ``sources`` and the jobs under ``plans`` and ``streaming``
touch storage.
"""

__version__ = "0.1.0"
