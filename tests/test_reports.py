"""Marts, reports and series windows on small hand-built fares, including odd rows."""

import datetime as dt
import tempfile
from decimal import Decimal

import pytest


from fareplane.contract import RAW_FARES_SCHEMA
from fareplane.operators import marts, reports, series

D = dt.date
TS = dt.datetime


def raw(spark, rows):
    """Landing rows (snapshot, origin, dest, depart, price, scrape_ts, gate, trip_class, changes)."""
    return spark.createDataFrame(rows, RAW_FARES_SCHEMA)


@pytest.fixture
def sample(spark):
    # The nine-row sample: three flights seen on three days.
    prices = {("ATL", "JFK", D(2026, 2, 14)): (215, 210, 220),
              ("ATL", "LAX", D(2026, 2, 20)): (328, 335, 322),
              ("SFO", "JFK", D(2026, 3, 5)): (299, 305, 289)}
    rows = []
    for (o, d, dep), ps in prices.items():
        for i, p in enumerate(ps):
            day = D(2026, 1, 1 + i)
            rows.append((day, o, d, dep, Decimal(p), TS(2026, 1, 1 + i, 2, 10), "DL" if o == "ATL" else "UA", None, None))
    return raw(spark, rows)


def test_sample_marts(sample):
    stg = marts.stg_fares(sample)
    assert stg.count() == 9
    dates = {r.date_day: r.day_of_week for r in marts.dim_date(stg).collect()}
    assert dates == {D(2026, 1, 1): 4, D(2026, 1, 2): 5, D(2026, 1, 3): 6}
    assert sorted(r.route_key for r in marts.dim_route(stg).collect()) == ["ATL-JFK", "ATL-LAX", "SFO-JFK"]
    leads = sorted(r.lead_time_days for r in marts.fact_fares(stg).where("origin = 'ATL' AND dest = 'JFK'").collect())
    assert leads == [42, 43, 44]


def test_sample_reports(sample):
    fact = marts.fact_from_raw(sample)
    top = [(r.origin, r.dest, r.min_price_usd, r.avg_price_usd, r.max_price_usd, r.n)
           for r in reports.min_avg_by_route(fact).collect()]
    assert top == [("ATL", "LAX", 322.0, 328.33, 335.0, 3), ("SFO", "JFK", 289.0, 297.67, 305.0, 3),
                   ("ATL", "JFK", 210.0, 215.0, 220.0, 3)]
    vol = [(r.origin, r.dest, r.price_stddev_usd) for r in reports.volatility_proxy(fact).collect()]
    assert vol == [("SFO", "JFK", 8.08), ("ATL", "LAX", 6.51), ("ATL", "JFK", 5.0)]
    types = {(r.origin, r.dest): r.day_type for r in reports.weekday_vs_weekend(fact).collect()}
    assert types == {("ATL", "JFK"): "weekend", ("ATL", "LAX"): "weekday", ("SFO", "JFK"): "weekday"}
    assert {r.lead_time_bucket for r in reports.lead_time_buckets(fact).collect()} == {"30+"}
    assert reports.route_price_trends(fact).count() == 9


def test_sample_features(sample):
    feats = series.buy_wait_features(marts.fact_from_raw(sample))
    got = {(r.origin, r.dest, r.snapshot_date.day): (r.delta_from_3d_min, r.label_buy) for r in feats.collect()}
    assert [got[("ATL", "JFK", d)] for d in (1, 2, 3)] == [(0.0, 1), (0.0, 1), (10.0, 0)]
    assert [got[("ATL", "LAX", d)] for d in (1, 2, 3)] == [(0.0, 1), (7.0, 0), (0.0, 1)]
    assert [got[("SFO", "JFK", d)] for d in (1, 2, 3)] == [(0.0, 1), (6.0, 0), (0.0, 1)]


def test_exact_mean_rounds_from_the_exact_value(spark):
    rows = [(D(2026, 1, 1), "A", "B", D(2026, 2, 1), Decimal("1.01"), None, None, None, None)] * 10000
    rows += [(D(2026, 1, 1), "A", "B", D(2026, 2, 1), Decimal("1.00"), None, None, None, None)] * 10001
    out = reports.route_price_trends(marts.fact_from_raw(raw(spark, rows))).collect()
    assert out[0].avg_price_usd == 1.00 and out[0].samples == 20001


def test_lead_time_buckets_edges(spark):
    leads = [-1, 6, 7, 13, 14, 29, 30, None]
    rows = [(D(2026, 1, 10), "A", "B", None if x is None else D(2026, 1, 10) + dt.timedelta(days=x),
             Decimal("100"), None, None, None, None) for x in leads]
    fact = marts.fact_from_raw(raw(spark, rows))
    got = {r.lead_time_bucket: r.samples for r in reports.lead_time_buckets(fact).collect()}
    assert got == {"0-6": 2, "7-13": 2, "14-29": 2, "30+": 2}
    assert [r.lead_time_bucket for r in reports.lead_time_buckets(fact).collect()] == ["0-6", "14-29", "30+", "7-13"]


def test_one_row_route_has_null_deviation_sorted_last(spark):
    rows = [(D(2026, 1, 1), "A", "B", D(2026, 2, 1), Decimal("100"), None, None, None, None),
            (D(2026, 1, 1), "A", "B", D(2026, 2, 1), Decimal("120"), None, None, None, None),
            (D(2026, 1, 1), "C", "D", D(2026, 2, 1), Decimal("999"), None, None, None, None)]
    out = reports.volatility_proxy(marts.fact_from_raw(raw(spark, rows))).collect()
    assert [(r.origin, r.price_stddev_usd) for r in out] == [("A", 14.14), ("C", None)]


def test_weekend_and_null_departures(spark):
    departs = [D(2026, 2, 13), D(2026, 2, 14), D(2026, 2, 15), None]  # Fri, Sat, Sun, null
    rows = [(D(2026, 1, 1), f"X{i}", "Y", d, Decimal("10"), None, None, None, None) for i, d in enumerate(departs)]
    out = {r.origin: r.day_type for r in reports.weekday_vs_weekend(marts.fact_from_raw(raw(spark, rows))).collect()}
    assert out == {"X0": "weekday", "X1": "weekend", "X2": "weekend", "X3": "weekday"}


def test_rolling_minimum_counts_observations_not_days(spark):
    days_prices = [(1, 100), (2, 120), (10, 130), (20, 125)]
    rows = [(D(2026, 1, d), "A", "B", D(2026, 3, 1), Decimal(p), None, None, None, None) for d, p in days_prices]
    out = series.rolling_3obs_min(marts.fact_from_raw(raw(spark, rows))).orderBy("snapshot_date").collect()
    assert [int(r.rolling_3d_min) for r in out] == [100, 100, 100, 120]


def test_price_drop_alerts_copies_each_alert(spark):
    base = (D(2026, 3, 1),)
    rows = [(D(2026, 1, 1), "A", "B", *base, Decimal("100"), None, None, None, None),
            (D(2026, 1, 2), "A", "B", *base, Decimal("90"), None, None, None, None),
            (D(2026, 1, 2), "A", "B", *base, Decimal("90"), None, None, None, None),
            (D(2026, 1, 3), "A", "B", *base, Decimal("95"), None, None, None, None),
            (D(2026, 1, 4), "A", "B", *base, Decimal("0"), None, None, None, None)]
    out = series.price_drop_alerts(marts.fact_from_raw(raw(spark, rows))).collect()
    assert [(r.snapshot_date.day, r.previous_min, r.drop_usd) for r in out] == [(2, 100.0, 10.0), (2, 100.0, 10.0)]


def test_series_summary_orders_nulls_last(spark):
    rows = [(D(2026, 1, 2), "A", "B", D(2026, 3, 1), Decimal("50"), None, None, None, None),
            (None, "A", "B", D(2026, 3, 1), Decimal("70"), None, None, None, None),
            (D(2026, 1, 1), "A", "B", D(2026, 3, 1), Decimal("60"), None, None, None, None)]
    r = series.series_price_summary(marts.fact_from_raw(raw(spark, rows))).collect()[0]
    assert (r.observations, r.first_snapshot, r.last_snapshot) == (3, D(2026, 1, 1), D(2026, 1, 2))
    assert (r.first_price, r.last_price, r.min_price, r.max_price) == (60.0, 70.0, 50.0, 70.0)


def test_staging_keeps_weak_rules(spark):
    rows = [(D(2026, 1, 1), "atl ", "jfk", D(2026, 2, 1), None, None, "G", 1, 0),
            (D(2026, 1, 1), "atl ", "jfk", D(2026, 2, 1), Decimal("0"), None, "G", 1, 0),
            (D(2026, 1, 1), "atl ", "jfk", D(2026, 2, 1), Decimal("0"), None, "G", 1, 0)]
    stg = marts.stg_fares(raw(spark, rows)).collect()
    assert len(stg) == 2 and stg[0].origin == "ATL " and stg[0].provider == "G"


def test_results_do_not_depend_on_partitioning(spark, tables_dir):
    from fareplane.sources.tables import read_table

    base = read_table(spark, tables_dir, "raw_fares", spread=False)
    one = reports.route_price_trends(marts.fact_from_raw(base.coalesce(1))).collect()
    many = reports.route_price_trends(marts.fact_from_raw(base.repartition(13, "gate"))).collect()
    assert one == many


def test_previous_rows_of_a_series_that_holds_most_rows(spark):
    # Most rows have no departure date and so form one series; some days hold one row, some many.
    days = [D(2026, 1, 1) + dt.timedelta(days=i * i // 400) for i in range(600)]
    rows = [(day, "H", "X", None, Decimal(100 + (i * 37) % 90), TS(2026, 1, 1) + dt.timedelta(minutes=i), None, None, None) for i, day in enumerate(days)]
    rows += [(D(2026, 1, 2 + i), "A", "B", D(2026, 3, 1), Decimal(50 - i), None, None, None, None) for i in range(5)]
    fact = marts.fact_from_raw(raw(spark, rows))
    found = {(r.origin, r.snapshot_date, r.scrape_ts): r for r in series.with_previous(fact).collect()}
    assert len(found) == 605
    for own in (rows[:600], rows[600:]):
        for i, r in enumerate(own):
            got, before = found[r[1], r[0], r[5]], [x[4] for x in own[:i]]
            assert (got.prev1_price, got.prev2_price) == (before[-1] if i else None, before[-2] if i > 1 else None)
            assert (got.prev1_day, got.prev_min) == (own[i - 1][0] if i else None, min(before, default=None))
