"""Route replies, snapshot-feed bodies, settings and run dates on hand-built replies.

The reply bodies below are made up for the test.
"""

import datetime as dt
import json

from fareplane.operators import ingest

API = "response_id bigint, origin string, dest string, snapshot_date date, scrape_ts timestamp, status int, body string"
DAY = dt.date(2026, 3, 1)


def reply(i, status, body, origin="AAA", dest="BBB", ts=None, day=DAY):
    return (i, origin, dest, day, ts or dt.datetime(2026, 3, 1, 2, 0, i), status,
            body if body is None or isinstance(body, str) else json.dumps(body))


def quote(days, value, **kw):
    q = {"depart_date": (DAY + dt.timedelta(days=days)).isoformat(), "value": value}
    q.update(kw)
    return q


def test_collector_cases(spark):
    ok = {"success": True, "data": [
        quote(-1, 100), quote(150, 101), quote(151, 102), quote(3, None), quote(4, 0), quote(5, "x"),
        quote(6, 120, trip_class=1.9), quote(7, 121, trip_class="1.9"), quote(8, 122, trip_class=True, gate=""),
        {"depart_date": "2026-03-02T23:30:00-05:00", "value": 130.5, "gate": "G"}, {"depart_date": "soon", "value": 1},
    ]}
    rows = [
        reply(1, 200, ok, "R1"),
        reply(2, 400, {"success": False, "data": []}, "R2"),
        reply(3, 200, {"success": False, "data": None}, "R3"),
        reply(4, 200, {"success": True, "data": []}, "R4"),
        reply(5, 429, "Too Many Requests", "R5"),
        reply(6, 500, "<html>oops</html>", "R6"),
        reply(7, 200, '{"success": true, "data": [{"depart', "R7"),
    ]
    api = spark.createDataFrame(rows, API)
    got = ingest.collect_quotes(api).collect()
    prices = sorted(r.price_usd for r in got)
    assert prices == [0.0, 100.0, 101.0, 120.0, 121.0, 122.0, 130.5]
    by_price = {r.price_usd: r for r in got}
    assert by_price[120.0].trip_class == 1 and by_price[121.0].trip_class is None
    assert by_price[122.0].trip_class == 1 and by_price[122.0].gate is None
    assert by_price[130.5].depart_date == dt.date(2026, 3, 2)
    s = ingest.ingest_summary(api).collect()[0]
    assert (s.rows_written, s.skipped_invalid_pairs, s.warns) == (7, 2, 4)


def test_latest_200_reply_wins(spark):
    first = reply(1, 200, {"success": True, "data": [quote(1, 10)]}, ts=dt.datetime(2026, 3, 1, 1))
    retry = reply(2, 200, {"success": True, "data": [quote(1, 11), quote(2, 12)]}, ts=dt.datetime(2026, 3, 1, 2))
    later_error = reply(3, 500, "err", ts=dt.datetime(2026, 3, 1, 3))
    api = spark.createDataFrame([first, retry, later_error], API)
    assert sorted(r.price_usd for r in ingest.collect_quotes(api).collect()) == [11.0, 12.0]
    health = ingest.api_route_health(api).collect()[0]
    assert (health.fetches, health.ok, health.failed, health.retried_days, health.quotes) == (3, 2, 1, 1, 3)


def test_flatten_keeps_raw_kinds(spark):
    body = {"success": True, "data": [{"value": None}, 5, {"value": "7", "trip_class": False}]}
    out = ingest.flatten_quotes(spark.createDataFrame([reply(1, 200, body)], API)).orderBy("pos").collect()
    assert [(r.value_kind, r.trip_class_kind) for r in out] == [("null", "absent"), ("absent", "absent"),
                                                                ("string", "boolean")]


def test_snapshot_shapes(spark):
    rec = {"snapshot_date": "2026-01-10", "origin": "mel", "dest": "EPO", "depart_date": "2026-05-10",
           "price_usd": 10.5, "extra": 1}
    bodies = [(1, json.dumps({"results": [rec, rec]})), (2, json.dumps([rec])), (3, "[]"), (4, '{"x": 1}'),
              (5, "not json"), (6, '"text"'), (7, json.dumps({"error": "upstream timeout"}))]
    df = spark.createDataFrame(
        [(i, dt.date(2026, 1, 10), dt.datetime(2026, 1, 10, 5, i), b) for i, b in bodies],
        "body_id bigint, run_date date, fetched_at timestamp, body string",
    )
    recs = ingest.snapshot_unwrap(df).collect()
    assert sorted((r.body_id, r.pos) for r in recs) == [(1, 0), (1, 1), (2, 0)]
    assert recs[0].origin == "mel" and recs[0].cabin is None and recs[0].price_usd == 10.5
    errors = {r.body_id: r.kind for r in ingest.snapshot_shape_errors(df).collect()}
    assert errors == {4: "object", 5: "invalid", 6: "scalar", 7: "object"}


def test_route_grid_and_backfill(spark):
    cfg = spark.createDataFrame(
        [(1, " kvo ,sav,,KVO", "XAR , kvo"), (2, "", "XAR"), (3, "a", None)],
        "config_id bigint, origins string, dests string",
    )
    pairs = sorted((r.config_id, r.origin, r.dest) for r in ingest.route_grid(cfg).collect())
    assert pairs == [(1, "KVO", "XAR"), (1, "KVO", "XAR"), (1, "SAV", "KVO"), (1, "SAV", "XAR")]
    runs = spark.createDataFrame(
        [(1, dt.datetime(2026, 3, 16, 23, 30), "2026-03-07", None, None),
         (2, dt.datetime(2026, 3, 16), None, "2026-02-27", 3),
         (3, dt.datetime(2026, 3, 16), None, "2026-02-27", 0),
         (4, dt.datetime(2026, 3, 16, 23, 59), None, None, None),
         (5, dt.datetime(2026, 3, 16), "2026-01-01", "2026-01-09", None)],
        "run_id bigint, requested_at timestamp, date_arg string, start_arg string, days int",
    )
    got = sorted((r.run_id, r.seq, r.run_date.isoformat()) for r in ingest.backfill_dates(runs).collect())
    assert got == [(1, 0, "2026-03-07"), (2, 0, "2026-02-27"), (2, 1, "2026-02-28"), (2, 2, "2026-03-01"),
                   (4, 0, "2026-03-16"), (5, 0, "2026-01-09")]
