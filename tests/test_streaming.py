"""Streams stopped and restarted from their checkpoint end at the batch answer."""

import datetime as dt
import tempfile
from decimal import Decimal

from fareplane.contract import RAW_FARES_SCHEMA
from fareplane.operators import clean, marts, reports
from fareplane.streaming import changelog, latest_series_price, route_daily_avg, silver_upsert


def fares(spark, rows):
    return spark.createDataFrame(rows, RAW_FARES_SCHEMA)


def row(day, price, scrape_day=None, origin="A"):
    snap = dt.date(2026, 1, day)
    return (snap, origin, "B", dt.date(2026, 3, 1), Decimal(price),
            dt.datetime(2026, 1, scrape_day or day, 3), "G", 1, 0)


def test_route_daily_avg_restart_and_late_rows(spark):
    src = tempfile.mkdtemp(prefix="stream-src-")
    out = tempfile.mkdtemp(prefix="stream-out-")
    batches = [[row(1, "10"), row(1, "11")], [row(2, "20")], [row(1, "12", scrape_day=5), row(2, "21", origin=None)]]
    for i, b in enumerate(batches[:2]):
        fares(spark, b).coalesce(1).write.mode("append").parquet(src)
    route_daily_avg.run(spark, src, out, files_per_batch=1)
    fares(spark, batches[2]).coalesce(1).write.mode("append").parquet(src)
    got = route_daily_avg.run(spark, src, out, files_per_batch=1)
    everything = fares(spark, [r for b in batches for r in b])
    want = reports.route_price_trends(marts.fact_from_raw(everything))
    assert sorted(got.collect(), key=str) == sorted(want.collect(), key=str)


def test_latest_series_price_is_order_independent(spark):
    src = tempfile.mkdtemp(prefix="stream-src-")
    out = tempfile.mkdtemp(prefix="stream-out-")
    rows = [row(3, "30"), row(1, "10"), row(3, "25"), row(2, "20")]
    for r in rows:
        fares(spark, [r]).coalesce(1).write.mode("append").parquet(src)
    got = latest_series_price.run(spark, src, out, files_per_batch=1).collect()
    assert [(r.snapshot_date.day, r.price_usd) for r in got] == [(3, Decimal("25.00"))]


def test_bronze_landing_replaces_rows_of_a_later_reply(spark):
    import json

    from fareplane.streaming import bronze_landing

    # Replies made up for the test: two route-days, each fetched again later.
    def reply(i, origin, hour, status, quotes):
        body = json.dumps({"success": True, "data": quotes}) if quotes is not None else "<html>busy</html>"
        return (i, origin, "XAR", dt.date(2026, 3, 1), dt.datetime(2026, 3, 1, hour), status, body)

    q = [{"depart_date": "2026-03-10", "value": 100}, {"depart_date": "2026-03-11", "value": 120}]
    batches = [
        [reply(1, "AAA", 1, 200, q), reply(2, "BBB", 1, 200, q[:1])],
        [reply(3, "AAA", 2, 429, None), reply(4, "BBB", 2, 200, [])],
        [reply(5, "AAA", 3, 200, [{"depart_date": "2026-03-12", "value": 90}])],
    ]
    src = tempfile.mkdtemp(prefix="stream-src-")
    out = tempfile.mkdtemp(prefix="stream-out-")
    for b in batches:
        spark.createDataFrame(b, bronze_landing.API_SCHEMA).coalesce(1).write.mode("append").parquet(src)
        got = bronze_landing.run(spark, src, out, files_per_batch=1)
    rows = sorted((r.origin, r.depart_date.day, r.price_usd) for r in got.collect())
    assert rows == [("AAA", 12, 90.0)]


def test_silver_upsert_restarts_after_every_batch(spark):
    # Landed lines made up for the test: the last line of a fare key wins, in whatever order they arrive.
    def line(row_id, price, gate, origin="YAN"):
        return (row_id, "dt=2026-01-05/a.csv", row_id, "2026-01-05", origin, "KVO", "2026-02-01", price, "2026-01-05T03:00:00Z", gate, "1", "0", None, None)

    batches = [[line(5, "10", "late")], [line(2, "10.0", "early"), line(3, "20", "only")], [line(9, "0", "free"), line(8, "10", "last")], []]
    src, out = tempfile.mkdtemp(prefix="stream-src-"), tempfile.mkdtemp(prefix="stream-out-")
    for b in batches:
        spark.createDataFrame(b, silver_upsert.BRONZE_SCHEMA).coalesce(1).write.mode("append").parquet(src)
        got = silver_upsert.run(spark, src, out, files_per_batch=1)
    assert sorted((r.row_id, r.price_usd, r.gate) for r in got.collect()) == [(3, 20.0, "only"), (8, 10.0, "last")]
    assert set(got.columns) == {"row_id", "gate", *clean.KEY}


def test_folded_changes_hold_the_newest_rows_in_few_folders(spark, monkeypatch):
    monkeypatch.setattr(changelog, "FOLDED", 2)
    root, now = tempfile.mkdtemp(prefix="changes-"), {}
    for batch in range(7):
        changed = {k: f"{k}-{batch}" for k in (None, 1, 2, 3, batch + 10) if k is None or (k + batch) % 3 == 0}
        for _ in range(1 + batch % 2):  # every other batch is replayed
            changelog.write_changes(spark.createDataFrame(list(changed.items()), "k int, v string"), batch, root, ["k"])
        now |= changed
        assert {r.k: r.v for r in changelog.current_rows(spark, root, ["k"]).collect()} == now
    assert [f.removeprefix(root) for f in changelog.covering_folders(spark, root)] == ["/level=2/batch_id=3", "/level=1/batch_id=5", "/level=0/batch_id=6"]
