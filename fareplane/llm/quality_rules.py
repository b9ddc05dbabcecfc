"""Quality rules for documents, in Spark expressions only.

Two rules count words; the verdict for the rest compares hashed word n-grams.
All n-grams of the corpus, and those of its trusted documents, are counted in a
fixed number of hash buckets.  A document's score is the mean log ratio of
trusted to corpus frequency over its n-grams: near 0 for ordinary text, well
below it for text made of what trusted documents hardly hold.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareplane.llm.mixing import WORD

SYMBOL = r"[#*$%&|<>]"
BUCKETS = 1 << 14
#: Trusted ids that may be sent to every executor (8 bytes each); more are joined by a shuffle.
SENT_IDS = 4_000_000


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with ``value`` computed once however often body uses it."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(hashes: Column) -> Column:
    """Words inside any window of 3 words that the text holds twice or more."""

    def covered(windows: Column) -> Column:
        def positions(ordered: Column) -> Column:
            same = lambda x, k: F.coalesce(F.get(ordered, k - 1)["h"] == x["h"], F.lit(False)) | F.coalesce(F.get(ordered, k + 1)["h"] == x["h"], F.lit(False))
            return F.sort_array(F.transform(F.filter(ordered, same), lambda x: x["i"]))

        steps = lambda p: F.aggregate(F.transform(p, lambda x, k: F.least(F.lit(3), F.coalesce(F.get(p, k + 1) - x, F.lit(3)))), F.lit(0), lambda a, b: a + b)
        ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(let(let(ordered, positions), steps))

    window = lambda h, i: F.xxhash64(h, F.get(hashes, i + 1), F.get(hashes, i + 2))
    windows = F.transform(F.slice(hashes, 1, F.greatest(F.size(hashes) - 2, F.lit(0))), window)
    return let(windows, covered).cast("long")


def _grams(hashes: Column) -> Column:
    """Hash buckets of a text's words and pairs of neighbouring words."""
    pairs = F.transform(F.slice(hashes, 1, F.greatest(F.size(hashes) - 1, F.lit(0))), lambda h, i: F.pmod(F.xxhash64(h, F.get(hashes, i + 1)), F.lit(BUCKETS)).cast("int"))
    return F.concat(F.transform(hashes, lambda h: F.pmod(h, F.lit(BUCKETS)).cast("int")), pairs)


def _word_hashes() -> Column:
    return F.transform(F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(WORD), F.lit(0)), lambda w: F.xxhash64(w))


def log_ratios(docs: DataFrame, trusted: DataFrame) -> list[float]:
    """Per bucket, log of trusted over corpus frequency; all 0 when nothing is trusted."""
    docs = docs.select("doc_id", "text")
    ids = trusted.select(F.col("doc_id").alias("trusted_id")).where("trusted_id is not null").distinct()
    if ids.limit(SENT_IDS + 1).count() <= SENT_IDS:
        ids = F.broadcast(ids)
    grams = docs.join(ids, docs["doc_id"] == F.col("trusted_id"), "left").select(F.col("trusted_id").isNotNull().alias("good"), F.explode(let(_word_hashes(), _grams)).alias("bucket"))
    found = grams.groupBy("bucket").agg(F.count("*").alias("n"), F.count_if("good").alias("good")).collect()
    n, good = sum(r.n for r in found), sum(r.good for r in found)
    if not good:
        return [0.0] * BUCKETS
    unseen = math.log(n + BUCKETS) - math.log(good + BUCKETS)
    table = [unseen] * BUCKETS
    for r in found:
        table[r.bucket] += math.log(r.good + 1) - math.log(r.n + 1)
    return table


def judge(docs: DataFrame, trusted: DataFrame, least_words: int = 50, most_repeated: int = 50, least_score: float = -0.06) -> DataFrame:
    """Add the rule columns and ``kept`` to every row of ``docs``.

    ``trusted`` holds the doc_ids of documents known to be good.  A row fails the
    base rules with fewer than ``least_words`` words or more than ``most_repeated``
    percent of its words in repeated 3-word windows; else it is kept when its score
    reaches ``least_score``.  A null text has no words.  Repeated rows are judged
    alike; a null doc_id is never trusted; with no trusted rows every score is 0.
    Columns of ``docs`` named like the new ones give way to them.  Windows and lines
    are compared as 64-bit hashes and as text.
    """
    ratios = F.split(F.lit(",".join(f"{x:.5f}" for x in log_ratios(docs, trusted))), ",").cast("array<double>")
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))

    def measured(words: Column) -> Column:
        def hashed(h: Column) -> Column:
            total = let(_grams(h), lambda g: F.aggregate(g, F.lit(0.0), lambda a, b: a + F.get(ratios, b)) / F.greatest(F.size(g), F.lit(1)))
            return F.struct(
                F.size(h).cast("long").alias("n_words"),
                F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
                _repeated_words(h).alias("n_repeat_words"),
                total.alias("rule_score"),
            )

        return let(F.transform(words, lambda w: F.xxhash64(w)), hashed)

    new = {
        "n_symbols": F.regexp_count(text, F.lit(SYMBOL)).cast("long"),
        "n_dup_lines": let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "measured": let(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), measured),
    }
    rows = docs.withColumns(new)
    rows = rows.withColumns({c: F.col("measured")[c] for c in ("n_words", "word_chars", "n_repeat_words", "rule_score")}).drop("measured")
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    return rows.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & (F.col("rule_score") >= least_score))


def good_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The doc_ids that ``labels`` marks as of good quality."""
    return spark.read.parquet(f"{tables_dir}/labels.parquet").where("quality = 1").select("doc_id")


def document_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge every document by the word rules and its likeness to documents labelled good."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rule_score"]
    return judge(docs, good_documents(spark, tables_dir)).select(columns)
