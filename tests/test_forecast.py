"""Next-price forecasts, feed comparison and run reports, on small rows made up for these tests."""

import datetime as dt
from decimal import Decimal

import pytest

from fareplane.operators import feeds, forecast, model

DAY = dt.date(2026, 3, 1)
FACT = "origin string, dest string, depart_date date, snapshot_date date, lead_time_days int, price_usd decimal(10,2)"


def fares(spark, prices, origin="AAA", depart=DAY + dt.timedelta(30)):
    rows = [(origin, None, depart, DAY + dt.timedelta(i), (depart - DAY).days - i, Decimal(p)) for i, p in enumerate(prices)]
    return spark.createDataFrame(rows, FACT)


def test_waiting_pays_the_next_recent_low_or_the_last_price(spark):
    fact = fares(spark, [100, 120, 90, 95, 97])
    row = forecast.backtest(fact.union(fact)).first()
    # Paid: 100, 90 (waited for), 90, 97 (the last day), 97.
    assert tuple(row) == ("AAA", None, 5, 2, 1, pytest.approx(round((0 + 30 + 0 - 2 + 0) / 5, 2)))


def test_label_looks_one_day_ahead_and_features_never_do(spark):
    rows = forecast.next_price_rows(fares(spark, [100, 120, 90, 90])).orderBy("snapshot_date").collect()
    assert [r.drops_next for r in rows] == [0, 1, 0, None]
    assert [r.delta_from_3d_min for r in rows] == [0, 20, 0, 0]


def test_advice_covers_each_flight_that_still_departs(spark):
    fact = fares(spark, [100, 130, 100, 130, 100, 130]).union(fares(spark, [50, 70, 60], "BBB", DAY + dt.timedelta(3)))
    rows = forecast.next_price_rows(fact).cache()
    advice = forecast.advice(forecast.fit(rows.where("drops_next is not null")), rows).collect()
    assert [(r.origin, r.snapshot_date, r.advice) for r in advice] == [("AAA", DAY + dt.timedelta(5), "wait")]
    with pytest.raises(model.EmptyInputError):
        forecast.fit(rows.where("drops_next = 1"))


def test_each_month_is_advised_by_a_model_of_earlier_months_only(spark):
    # Prices move in a fixed pattern, and the other way round from May on.
    ups = [100 + (i % 2) * 30 + i % 3 for i in range(61)]
    downs = [100 + (i % 3) * 20 for i in range(31)]
    offers = forecast.offers_with_outcome(fares(spark, ups + downs, depart=DAY + dt.timedelta(200))).cache()
    fits = forecast.monthly_fits(offers)
    assert sorted(fits) == [dt.date(2026, 4, 1), dt.date(2026, 5, 1)]
    got = {r.month: r for r in forecast.advice_by_month(offers, fits).collect()}
    assert sorted(got) == sorted(fits)
    for month, row in got.items():
        alone = forecast.fit(offers.where(offers.next_day < month))
        assert alone.weights == pytest.approx(fits[month].weights, rel=1e-6, abs=1e-9)
        rows = [r for r in model.predict(alone, offers).collect() if r.snapshot_date.replace(day=1) == month]
        waits = [r for r in rows if r.probability > 0.5]
        assert (row.travellers, row.waited) == (len(rows), len(waits))
        assert row.mean_saving_usd == pytest.approx(sum(r.price_usd - r.next_price for r in waits) / len(rows))
        assert row.drop_share == pytest.approx(sum(r.drops_next for r in rows) / len(rows))


def test_later_departures_are_held_out(spark):
    rows = spark.createDataFrame([(DAY + dt.timedelta(i),) for i in (0, 1, 1, 2, 3, 4, 5, 5, 6, 7)], "depart_date date")
    assert forecast.last_training_departure(rows) == DAY + dt.timedelta(5)


def reply(spark, *rows):
    return spark.createDataFrame(rows, "body_id long, run_date date, fetched_at timestamp, body string")


def test_feeds_meet_on_clean_codes_and_the_last_known_reply(spark):
    noon = dt.datetime(2026, 3, 1, 12)
    quote = '{"snapshot_date": "2026-03-01", "origin": " aaa", "dest": "BBB", "depart_date": "2026-04-01", "price_usd": %s}'
    bodies = reply(
        spark, (1, DAY, noon, "[%s]" % (quote % 10)), (2, DAY, noon, '{"results": [%s, %s, %s]}' % (quote % 80, quote % 75, quote % 0)),
        (3, DAY, noon + dt.timedelta(hours=1), "no reply"),
    )
    april = dt.date(2026, 4, 1)
    collector = spark.createDataFrame(
        [(DAY, "AAA", "BBB", april, 100.0), (DAY, "AAA", "CCC", april, 5.0), (DAY, None, "CCC", april, 5.0)],
        "snapshot_date date, origin string, dest string, depart_date date, price_usd double",
    )
    rows = feeds.compare_feeds(collector, feeds.snapshot_feed_quotes(bodies)).orderBy("dest").collect()
    assert [tuple(r)[2:] for r in rows] == [("BBB", april, 1, 2, 100, 75, 25), ("CCC", april, 1, 0, 5, None, None)]


def test_a_run_stops_at_its_first_bad_reply_or_unreadable_date(spark):
    noon = dt.datetime(2026, 3, 1, 12)
    bodies = reply(
        spark, (1, DAY, noon, "[1, null]"), (2, DAY + dt.timedelta(2), noon, '{"results": "none"}'), (3, DAY + dt.timedelta(3), noon, "[3]")
    )
    runs = spark.createDataFrame(
        [(1, "2026-03-01", 4, None, noon), (2, None, None, "2026-03-04", noon), (3, "March", 2, None, noon), (4, "2026-03-01", 0, None, noon)],
        "run_id long, start_arg string, days int, date_arg string, requested_at timestamp",
    )
    rows = feeds.ingest_run_report(runs, bodies).orderBy("run_id").collect()
    assert [tuple(r) for r in rows] == [
        (1, 4, 2, "failed", DAY + dt.timedelta(2)), (2, 1, 1, "ok", None), (3, 0, 0, "failed", None), (4, 0, 0, "ok", None)
    ]
