"""Bronze cleaning, keep-last, rejects and conform-to-raw on hand-built landed lines."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fareplane.operators import clean

COLS = ["row_id", "src_file", "snapshot_date", "origin", "dest", "depart_date", "price_usd",
        "scrape_ts", "gate", "trip_class", "number_of_changes", "airline", "cabin"]


def lines(spark, rows):
    full = [tuple(r.get(c) for c in COLS) for r in rows]
    return spark.createDataFrame(full, ", ".join(f"{c} {'bigint' if c == 'row_id' else 'string'}" for c in COLS))


def line(i, **kw):
    base = {"row_id": i, "src_file": "dt=2026-03-09/quotes.csv", "price_usd": "84.5", "origin": "KVO", "dest": "XAR",
            "snapshot_date": "2026-03-08", "depart_date": "2026-07-21"}
    base.update(kw)
    return base


def test_messy_headers_and_codes(spark):
    rows = [("1e2", "kvo\u00a0", "20260704", "xar", "07/01/2026"), ("12d", "KVO", "20260704", "XAR", "07/01/2026")]
    std = clean.standardize_headers(spark.createDataFrame(rows, ["PRICE-usd", "ORIGIN", "Depart-Date", "Dest", "SNAPSHOT date"]))
    assert sorted(std.columns) == ["depart_date", "dest", "origin", "price_usd", "snapshot_date"]
    (kept,) = clean.bronze_to_silver(std.withColumn("row_id", F.monotonically_increasing_id())).collect()
    assert (kept.origin, kept.dest, kept.price_usd) == ("KVO", "XAR", 100.0)
    assert (str(kept.snapshot_date), str(kept.depart_date)) == ("2026-07-01", "2026-07-04")


def test_colliding_headers_are_an_error():
    with pytest.raises(ValueError):
        clean.header_mapping(["Price USD", "price-usd"])


def test_codes_strip_any_whitespace_and_keep_nan(spark):
    codes = ["\tjfk", None, "   ", "NAN", "NA", " sfo　", "a b"]
    df = lines(spark, [line(i, origin=c) for i, c in enumerate(codes)])
    got = [r.origin for r in clean.normalize_codes(clean.nulls_for_tokens(df)).orderBy("row_id").collect()]
    assert got == ["JFK", None, None, "NAN", None, "SFO", "A B"]


def test_prices_parse_only_plain_finite_numbers(spark):
    prices = ["abc", "NaN", "inf", "12d", "0", "-5", "1e2", " 42.50 ", "1e400", ".5"]
    df = lines(spark, [line(i, price_usd=p) for i, p in enumerate(prices)])
    got = [r.price_usd for r in clean.lenient_casts(df).orderBy("row_id").collect()]
    assert got == [None, None, None, None, 0.0, -5.0, 100.0, 42.5, None, 0.5]
    kept = [r.price_usd for r in clean.bronze_to_silver(df).collect()]
    assert sorted(kept) == [0.5, 42.5, 100.0]


def test_dates_take_the_written_date(spark):
    texts = ["2026-02-30", "2026", "03/01/2026", "2026-03-01T23:30:00-05:00", "20260301", "not-a-date", " 2026-03-01 "]
    df = lines(spark, [line(i, depart_date=t) for i, t in enumerate(texts)])
    got = [r.depart_date for r in clean.lenient_casts(df).orderBy("row_id").collect()]
    march1 = dt.date(2026, 3, 1)
    assert got == [None, None, march1, march1, march1, None, march1]


def test_keep_last_takes_greatest_row_id_and_compares_prices_by_value(spark):
    df = lines(spark, [line(1, gate="a"), line(2, gate="b"), line(3, price_usd="200"),
                       line(4, price_usd="2e2", gate="later"), line(5, origin=" kvo", gate="last")])
    out = {(r.price_usd, r.row_id, r.gate) for r in clean.bronze_to_silver(df).collect()}
    assert out == {(84.5, 5, "last"), (200.0, 4, "later")}
    dedupe = {(r.price_usd, r.row_id, r.copies) for r in clean.keep_last_dedupe(df).collect()}
    assert dedupe == {(84.5, 5, 3), (200.0, 4, 2)}


def test_rejects_and_silver_partition_the_lines(spark):
    df = lines(spark, [line(1), line(2), line(3, origin=None), line(4, price_usd="0"), line(5, depart_date="x"),
                       line(6, snapshot_date="NULL")])
    silver = clean.bronze_to_silver(df)
    rejects = {r.row_id: r.reason for r in clean.silver_rejects(df, silver).collect()}
    assert rejects == {1: "superseded", 3: "missing_origin", 4: "non_positive_price",
                       5: "missing_depart_date", 6: "missing_snapshot_date"}
    assert [r.row_id for r in silver.collect()] == [2]


def test_missing_key_column_fails_before_writing(spark):
    df = spark.createDataFrame([("JFK", "LAX")], ["origin", "dest"])
    with pytest.raises(clean.MissingColumnsError, match="snapshot_date"):
        clean.bronze_to_silver(df)


def test_conform_to_raw_types_integers_and_gate(spark):
    df = lines(spark, [line(1, trip_class="1.0", number_of_changes="2", gate="G1", scrape_ts="2026-01-01T02:03:04Z"),
                       line(2, trip_class="1.9", number_of_changes="x"),
                       line(3, src_file="dt=2026-01-01/fares.jsonl", airline="DL", trip_class="NA")])
    out = {r.row_id: (r.trip_class, r.number_of_changes, r.gate, r.scrape_ts) for r in clean.conform_to_raw(df).collect()}
    assert out[1][:3] == (1, 2, "G1") and out[1][3] == dt.datetime(2026, 1, 1, 2, 3, 4)
    assert out[2][:3] == (None, None, None)
    assert out[3][:3] == (None, None, "DL")
