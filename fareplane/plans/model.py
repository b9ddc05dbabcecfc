"""Buy-or-wait model jobs over the fare features built from raw_fares."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareplane.operators import marts
from fareplane.operators import model as ops
from fareplane.operators import series
from fareplane.plans.series import BUY_WAIT_FEATURES_SQL
from fareplane.session import new_run_dir
from fareplane.sources.tables import RAW_FARES, read_table

BUY_WAIT_FEATURE_MATRIX_SQL = f"""
SELECT CAST(coalesce(lead_time_days, 0) AS DOUBLE) AS lead_time_days,
       coalesce(delta_from_3d_min, 0.0) AS delta_from_3d_min,
       coalesce(price_usd, 0.0) AS price_usd, CAST(label_buy AS INTEGER) AS label
FROM ({BUY_WAIT_FEATURES_SQL}) f
"""


def _matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    fact = marts.fact_from_raw(read_table(spark, tables_dir, RAW_FARES))
    return ops.feature_matrix(series.buy_wait_features(fact), source=fact)


def buy_wait_feature_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numeric training matrix and target from the buy-wait features."""
    return _matrix(spark, tables_dir)


def stratified_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact seeded 70/30 class-preserving split of the feature rows; counts per class."""
    return ops.split_summary(ops.stratified_split(_matrix(spark, tables_dir)))


def buy_wait_logreg_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coefficients of the buy-wait logistic regression fitted on all feature rows."""
    rows = _matrix(spark, tables_dir).cache()
    try:
        model = ops.fit_logreg(rows)
    finally:
        rows.unpersist()
    return spark.createDataFrame(ops.coefficients(model), "term string, coefficient double")


def buy_wait_predict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Buy (1) or wait (0) for every feature row, with the fitted model."""
    staged = f"{new_run_dir(spark, 'buy_wait')}/matrix"
    _matrix(spark, tables_dir).write.parquet(staged)
    rows = spark.read.parquet(staged)
    model = ops.fit_logreg(rows)
    scored = ops.predict(model, rows).select(*ops.FEATURES, "label", "probability", "prediction")
    return scored


def train_buy_wait_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split, fit on the training rows and report on the held-out rows."""
    split = ops.stratified_split(_matrix(spark, tables_dir)).cache()
    model = ops.fit_logreg(split.where(~F.col("is_test")))
    scored = ops.predict(model, split.where(F.col("is_test")))
    report = ops.classification_report(scored)
    split.unpersist()
    return spark.createDataFrame(report, ops.REPORT_SCHEMA)
