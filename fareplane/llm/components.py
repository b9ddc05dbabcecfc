"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareplane.session import new_run_dir


def stored(rows: DataFrame, folder: str, name: str, file_rows: int = 0) -> DataFrame:
    """Write rows below the run's shared folder and read them back, so that no later step repeats their work.

    Writers and readers hold many rows of one file at once; ``file_rows`` bounds them where rows are large.
    """
    rows.write.option("maxRecordsPerFile", file_rows).parquet(f"{folder}/{name}")
    return rows.sparkSession.read.parquet(f"{folder}/{name}")


def _to_lowest(links: DataFrame, both_ways: bool) -> DataFrame:
    """Link each node's neighbours to the lowest node among them and itself.

    ``links`` point from higher to lower nodes.  With ``both_ways`` only the higher
    neighbours of each node move, else its lower ones.
    """
    around = links.union(links.select("low", "high")) if both_ways else links
    around = around.toDF("node", "other")
    lowest = around.groupBy("node").agg(F.min("other").alias("lowest")).select("node", F.least("node", "lowest").alias("lowest"))
    moved = around.join(lowest, "node")
    if both_ways:
        return moved.where("other > node").select(F.col("other").alias("high"), F.col("lowest").alias("low")).distinct()
    kept = moved.where("other != lowest").select(F.col("other").alias("high"), F.col("lowest").alias("low"))
    return kept.union(lowest.select("node", "lowest")).distinct()


def components(links: DataFrame) -> DataFrame:
    """For each linked node its component's lowest node: columns node and root.

    ``links`` has two columns of node numbers.  Links move towards the lowest node of
    each neighbourhood, by turns from above and from below, until nothing changes.
    """
    folder = new_run_dir(links.sparkSession, "components")
    a, b = (F.col(f"`{c}`") for c in links.columns)
    now = stored(links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).where("high != low").distinct(), folder, "0")
    mark, turn = None, 0
    while True:
        new = now.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if new == mark:
            return now.select(F.col("high").alias("node"), F.col("low").alias("root"))
        mark, turn = new, turn + 1
        now = stored(_to_lowest(_to_lowest(now, True), False), folder, str(turn))
