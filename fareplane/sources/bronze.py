"""Reading a folder of landed bronze files into one text table.

Landed CSV files may differ in header, column order and byte-order mark,
and sit flat or under ``dt=YYYY-MM-DD`` folders; JSONL files carry free-form
keys.  One plain Spark read binds CSV columns by position and would silently
swap columns, so files are grouped by header first:

1. one distributed pass reads the first line of every CSV file;
2. each distinct header (a handful, not one per file) gets one CSV scan that
   binds its files' columns by position and names them by the header;
3. names are standardised and all scans are stacked by name, a column
   absent from a file being null for its rows.

Values stay text; the usual null spellings become null.  Every row carries
``_source_file`` and a landing-order struct ``_landing_order`` (file path,
split offset, row position) so keep-last can mean "the last line of the last
file" without a row index.
"""

from __future__ import annotations

import csv
import io

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareplane.operators.clean import nulls_for_tokens, standard_name

BOM = "﻿"


def parse_header(line: str) -> list[str]:
    line = line[1:] if line.startswith(BOM) else line
    return next(csv.reader(io.StringIO(line)))


def csv_headers(spark: SparkSession, root: str) -> dict[str, list[str]]:
    """``{file path: header names}`` for every CSV file below ``root``.

    One text scan keeps only the first split of each file and takes its
    first line (the smallest row position in that split).
    """
    lines = (
        spark.read.option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.csv")
        .text(root)
        .select(
            F.col("_metadata.file_path").alias("path"),
            F.col("_metadata.file_block_start").alias("start"),
            F.monotonically_increasing_id().alias("pos"),
            "value",
        )
        .where(F.col("start") == 0)
        .groupBy("path")
        .agg(F.min_by("value", "pos").alias("header"))
    )
    return {r.path: parse_header(r.header or "") for r in lines.collect()}


def _with_landing_order(df: DataFrame) -> DataFrame:
    return df.withColumn("_source_file", F.col("_metadata.file_path")).withColumn(
        "_landing_order",
        F.struct(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("offset"),
            F.monotonically_increasing_id().alias("pos"),
        ),
    )


def read_csv_group(spark: SparkSession, paths: list[str], header: list[str]) -> DataFrame:
    """Files sharing one header, bound by position and named by standardised header."""
    names = [standard_name(h) for h in header]
    if len(set(names)) != len(names):
        raise ValueError(f"header {header!r} has colliding column names")
    schema = T.StructType([T.StructField(f"_c{i}", T.StringType()) for i in range(len(names))])
    df = (
        spark.read.schema(schema)
        .option("header", "true")
        .option("enforceSchema", "true")
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .csv(paths)
    )
    df = _with_landing_order(df)
    return df.select(*[F.col(f"_c{i}").alias(n) for i, n in enumerate(names)], "_source_file", "_landing_order")


def read_jsonl(spark: SparkSession, root: str) -> DataFrame | None:
    """All ``*.jsonl`` files below ``root`` with every value kept as text.

    A line that is not JSON keeps its text in ``malformed_line``.
    """
    try:
        df = (
            spark.read.option("recursiveFileLookup", "true")
            .option("pathGlobFilter", "*.jsonl")
            .option("primitivesAsString", "true")
            .json(root)
        )
    except Exception as exc:  # no JSONL file under root
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise
    df = df.toDF(*["malformed_line" if c == "_corrupt_record" else standard_name(c) for c in df.columns])
    return _with_landing_order(df)


def read_bronze(spark: SparkSession, root: str, include_jsonl: bool = True) -> DataFrame:
    """Every landed CSV (and JSONL) file below ``root``, aligned by column name.

    Raises ``FileNotFoundError`` when there is no landed file at all.
    """
    headers = csv_headers(spark, root)
    groups: dict[tuple[str, ...], list[str]] = {}
    for path, header in sorted(headers.items()):
        groups.setdefault(tuple(header), []).append(path)
    frames = [read_csv_group(spark, paths, list(h)) for h, paths in groups.items()]
    if include_jsonl:
        js = read_jsonl(spark, root)
        if js is not None:
            frames.append(js)
    if not frames:
        raise FileNotFoundError(f"no landed files under {root}")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return nulls_for_tokens(out, skip=("_source_file",))


__all__ = ["read_bronze", "csv_headers", "read_jsonl"]
