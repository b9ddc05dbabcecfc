"""Turn raw documents into packed training sequences.

Every stage takes (spark, docs, tables_dir) and returns a DataFrame; ``run`` writes
each stage's rows to the shared folder and hands them to the next, so a lost executor
never repeats more than one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareplane.llm import mixing, near_duplicates, packing, quality_model, quality_rules
from fareplane.llm.components import stored
from fareplane.session import new_run_dir


def _with_row(docs: DataFrame) -> DataFrame:
    """The columns that stages judge, and the whole row, which no new column can touch."""
    return docs.select(F.struct("*").alias("row"), "doc_id", "text")


def keep_by_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    judged = quality_rules.judge(_with_row(docs), quality_rules.good_documents(spark, tables_dir))
    return judged.where("kept").select("row.*")


def keep_by_model(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality classifier finds poor.

    It learns from all raw documents with a label: those that the rules left hold hardly any poor ones.
    """
    raw, labels = (spark.read.parquet(f"{tables_dir}/{name}.parquet") for name in ("documents", "labels"))
    return quality_model.classify(_with_row(docs), quality_model.learn(raw, labels)).where("predicted = 1").select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_duplicates.one_of_each(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat and thin out documents until the sources have their target weights."""
    return mixing.mixed_rows(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the documents' tokens into training sequences."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality rules", keep_by_rules),
    ("quality classifier", keep_by_model),
    ("near duplicates", drop_near_copies),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the packed pieces with their token ids.

    Null and empty texts go at the first stage.  Of repeated rows and near copies one stays, which the mix may
    take up to three times.  Other columns pass through every stage but the last, whatever their names.
    """
    folder = new_run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES, 1):
        docs = stored(stage(spark, docs, tables_dir), folder, f"stage-{number}")
    return docs
