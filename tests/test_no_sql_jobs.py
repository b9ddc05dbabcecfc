"""Jobs without a single SQL statement, checked by round trips, held-out accuracy or rules."""

import tempfile

from fareplane.operators import marts, model
from fareplane.operators import reports as report_ops
from fareplane.plans import model as model_jobs
from fareplane.plans import reports, silver
from fareplane.sources.tables import read_table

from .conftest import assert_same_rows


def test_silver_rows_match_sql_apart_from_the_load_instant(spark, tables_dir):
    built = silver.bronze_to_silver(spark, tables_dir)
    assert built.select("load_ts").distinct().count() == 1
    assert_same_rows(built.drop("load_ts"), silver.SILVER_ROWS_SQL, tables_dir)


def test_report_export_round_trip(spark, tables_dir):
    fact = marts.fact_from_raw(read_table(spark, tables_dir, "raw_fares"))
    out = tempfile.mkdtemp(prefix="reports-")
    written = {r.report: r.rows_written for r in reports.export_reports(fact, out).collect()}
    assert set(written) == set(report_ops.REPORTS) and all(n <= 50 for n in written.values())
    back = spark.read.option("header", True).option("inferSchema", True).csv(f"{out}/min_avg_by_route.csv")
    want = report_ops.min_avg_by_route(fact).collect()
    got = back.collect()
    assert [(r.origin, r.dest, float(r.avg_price_usd), int(r.n)) for r in got] == [
        (r.origin, r.dest, r.avg_price_usd, r.n) for r in want
    ]


def test_trained_model_separates_held_out_rows(spark, tables_dir):
    rows = {r.class_label: r for r in model_jobs.train_buy_wait_model(spark, tables_dir).collect()}
    matrix = model_jobs.buy_wait_feature_matrix(spark, tables_dir)
    counts = {r.label: r["count"] for r in matrix.groupBy("label").count().collect()}
    quotas = model.test_quotas(counts)
    assert rows["0"].support == quotas[0] and rows["1"].support == quotas[1]
    assert rows["accuracy"].f1_score >= 0.90
    assert rows["accuracy"].support == sum(quotas.values())
