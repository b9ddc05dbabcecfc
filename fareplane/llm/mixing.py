"""Mix sources to target weights by hash thresholds, without sorting documents.

Every document has a fixed 63-bit hash.  Sizes are summed by source and leading
hash bits; the bucket where a source's budget runs out is found from these sums,
and only that bucket is looked into again with the next bits.  The outcome is one
threshold per source: documents whose hash doesn't exceed it are taken once more.
Targets and thresholds are tables, so there may be as many sources as documents.
"""

from __future__ import annotations

from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareplane.llm.components import stored
from fareplane.session import new_run_dir

WORD = r"[^\x20\x09-\x0D]+"
HASH_BITS = 63
DIGIT_BITS = 12


def word_count(text: str = "text") -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def mix_hash() -> Column:
    """A document's fixed place between 0 and 2^63, from its id and text."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(7), "doc_id", "text"), 1)


def source_targets(sizes: DataFrame, folder: str, weights: tuple[float, ...] = (1, 2, 3), max_repeats: int = 3) -> DataFrame:
    """Add ``target`` to rows (source, source_size): all sizes shared among the sources by weight.

    Weights repeat over the sources in code point order, null last.  No target exceeds
    ``max_repeats`` times its source's size; what a source can't take is shared anew among the
    others by their weights.  Only sums reach the driver, however many sources there are.
    """
    in_order = sizes.orderBy(F.col("source").asc_nulls_last())
    numbered = stored(in_order.withColumns({"part": F.spark_partition_id(), "id": F.monotonically_increasing_id()}), folder, "sources")
    before, starts = 0, []
    for r in numbered.groupBy("part").agg(F.min("id").alias("first"), F.count("*").alias("n")).orderBy("part").collect():
        starts.append({"part": r.part, "shift": before - r.first})
        before += r.n
    place = F.col("id") + F.col("shift")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    # An Arrow table reaches the JVM as it is; from a list of rows Spark would start Python workers, which then stay.
    shifts = sizes.sparkSession.createDataFrame(pa.Table.from_pylist(starts, pa.schema([("part", pa.int32()), ("shift", pa.int64())])))
    weighted = numbered.join(shifts, "part").select(
        "source", "source_size", weight.alias("weight"), (F.col("source_size") * max_repeats).cast("double").alias("most")
    )
    # Raise the share of one unit of weight until no further source is full.
    share, full = 0.0, -1
    while True:
        is_full = F.col("weight") * share > F.col("most")
        r = weighted.agg(
            F.count_if(is_full).alias("full"), F.sum("source_size").alias("all"),
            F.sum(F.when(is_full, F.col("most")).otherwise(0.0)).alias("given"), F.sum(F.when(~is_full, F.col("weight"))).alias("weight"),
        ).first()
        if r.full == full or not r.weight:
            return weighted.select("source", "source_size", F.least("most", F.col("weight") * share).alias("target"))
        share, full = (r["all"] - r.given) / r.weight, r.full


def _cuts(sized: DataFrame, budgets: DataFrame, folder: str) -> DataFrame:
    """Per source, the last hash up to which sizes sum up as near as possible to its budget.

    Each round reads the sums of one more digit of the hash, inside the one
    bucket per source that its budget ends in.  Sources with no budget have no row.
    """
    state = budgets.where("budget > 0").select("source", F.lit(0).cast("long").alias("prefix"), "budget")
    found = []
    for bits in range(0, HASH_BITS, DIGIT_BITS):
        rest = max(HASH_BITS - bits - DIGIT_BITS, 0)
        inside = sized
        if bits:
            here = sized.source.eqNullSafe(state.source) & (F.shiftright(sized.hash, HASH_BITS - bits) == state.prefix)
            inside = sized.join(state, here, "left_semi")
        sums = inside.groupBy("source", F.shiftright("hash", rest).alias("bucket")).agg(
            F.sum("size").alias("size"), F.min("hash").alias("low"), F.max("hash").alias("high")
        ).withColumn("upto", F.sum("size").over(Window.partitionBy("source").orderBy("bucket")))
        budget = state.select(F.col("source").alias("end_source"), "budget")
        end = F.min(F.when(F.col("upto") > F.col("budget"), F.struct("bucket", "size", "upto", "low", "high")))
        ends = (
            sums.join(budget, F.col("source").eqNullSafe(F.col("end_source")))
            .groupBy("source", "budget").agg(end.alias("end"), F.max("high").alias("top"))
            .withColumn("budget", F.col("budget") - (F.col("end.upto") - F.col("end.size")))
        )
        one_hash = F.when(2 * F.col("budget") >= F.col("end.size"), F.col("end.low")).otherwise(F.col("end.low") - 1)
        cut = F.when(F.col("end").isNull(), F.col("top")).when(F.col("end.low") == F.col("end.high"), one_hash)
        ends = stored(ends.select("source", F.col("end.bucket").alias("prefix"), "budget", cut.alias("cut")), folder, f"cuts-{bits}")
        found.append(ends.where("cut is not null").select("source", "cut"))
        state = ends.where("cut is null")
        if state.isEmpty():
            break
    return reduce(DataFrame.union, found)


def plan_mix(sized: DataFrame, weights: tuple[float, ...] = (1, 2, 3), max_repeats: int = 3) -> DataFrame:
    """One row per source of ``sized`` (source, size, hash): its target, whole rounds and last hash of the round begun."""
    folder = new_run_dir(sized.sparkSession, "mixing-plan")
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, folder, weights, max_repeats)
    rounds = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("int")
    plan = stored(targets.withColumn("rounds", rounds), folder, "targets").withColumnRenamed("source", "mix_source")
    budgets = plan.select(F.col("mix_source").alias("source"), (F.col("target") - F.col("rounds") * F.col("source_size")).alias("budget"))
    cuts = _cuts(sized, budgets, folder)
    return stored(plan.join(cuts, F.col("mix_source").eqNullSafe(F.col("source")), "left").drop("source"), folder, "plan")


def with_copies(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Add each row's source_size, target and ``copies`` to rows with source and hash."""
    joined = rows.join(plan, F.col("source").eqNullSafe(F.col("mix_source")), "left")
    copies = F.col("rounds") + F.coalesce(F.col("hash") <= F.col("cut"), F.lit(False)).cast("int")
    return joined.withColumn("copies", copies).drop("mix_source", "rounds", "cut")


def sized_documents(docs: DataFrame) -> DataFrame:
    """Write doc_id, source, size and hash of every row to the shared folder, and read them back.

    The texts are read once; every later sum reads these few bytes per row.
    """
    path = new_run_dir(docs.sparkSession, "mixing")
    docs.select(F.col("doc_id").cast("long"), "source", word_count().alias("size"), mix_hash().alias("hash")).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def mix_report(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), max_repeats: int = 3) -> DataFrame:
    """Per row: doc_id, size in words, source_size, target and the words taken.

    A null text has size 0; a null source is a source, last in order; rows that
    repeat both id and text are taken alike.  No rows give no rows.
    """
    sized = sized_documents(docs)
    mixed = with_copies(sized, plan_mix(sized, weights, max_repeats))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")


def mixed_rows(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), max_repeats: int = 3) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as it is taken, with its own columns."""
    plan = plan_mix(sized_documents(docs), weights, max_repeats)
    kept = docs.select(F.struct("*").alias("row"), "source", mix_hash().alias("hash"))
    return with_copies(kept, plan).where("copies > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def documents_to_target_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mix all documents at source weights 1, 2, 3, repeating no text more than 3 times."""
    return mix_report(spark.read.parquet(f"{tables_dir}/documents.parquet"))
