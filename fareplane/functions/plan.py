"""Plan-shaping helpers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BARRIER = "__computed_in_partition"


def filter_computed(df: DataFrame, condition: Column) -> DataFrame:
    """Filter on columns that are expensive to compute, computing them once.

    Spark pushes a filter through a projection by substituting the
    projected expressions into the predicate, so a filter on a parsed column
    would parse every value twice (once to filter, once to project) and
    could even run before a repartition meant to spread the parsing.  A
    non-deterministic column (the partition id, which is free) that the
    filter itself references stops that pushdown.
    """
    marked = df.withColumn(BARRIER, F.spark_partition_id())
    return marked.where(condition & (F.col(BARRIER) >= 0)).drop(BARRIER)
