"""The nine-row sample through silver, the gate, conform-to-raw and the split quotas."""

import os
import tempfile

from fareplane.operators import clean, model, quality
from fareplane.plans import silver

SAMPLE = [
    # snapshot_date, origin, dest, depart_date, airline, cabin, price_usd, scrape_ts
    (f"2026-01-0{d}", o, t, dep, al, "ECON", str(p), f"2026-01-0{d}T02:10:00Z")
    for (o, t, dep, al, prices) in (
        ("ATL", "JFK", "2026-02-14", "DL", (215, 210, 220)),
        ("ATL", "LAX", "2026-02-20", "DL", (328, 335, 322)),
        ("SFO", "JFK", "2026-03-05", "UA", (299, 305, 289)),
    )
    for d, p in zip((1, 2, 3), prices)
]
COLS = ["snapshot_date", "origin", "dest", "depart_date", "airline", "cabin", "price_usd", "scrape_ts"]


def test_sample_silver_and_gate(spark):
    lines = spark.createDataFrame([(i, *r) for i, r in enumerate(SAMPLE)], ["row_id", *COLS])
    built = clean.bronze_to_silver(lines).drop("row_id")
    report = quality.validate(built)
    assert report["rows"] == 9 and report["cols"] == 9
    assert report["issues"] == ["invalid_cabin_values: ['ECON']"]


def test_sample_conforms_with_airline_as_provider(spark):
    lines = spark.createDataFrame([(i, *r) for i, r in enumerate(SAMPLE)], ["row_id", *COLS])
    rows = clean.conform_to_raw(lines).collect()
    assert {r.gate for r in rows} == {"DL", "UA"}
    assert all(r.trip_class is None and r.number_of_changes is None for r in rows)


def test_sample_split_quotas():
    assert model.test_quotas({1: 6, 0: 3}) == {1: 2, 0: 1}


def test_last_line_of_last_file_wins(spark):
    root = tempfile.mkdtemp(prefix="landed-")
    header = "snapshot_date,origin,dest,depart_date,price_usd,gate\n"
    for name, body in (("a.csv", "2026-01-01,JFK,LAX,2026-02-01,100,first\n"),
                       ("b.csv", "2026-01-01,JFK,LAX,2026-02-01,100,second\n2026-01-01,JFK,LAX,2026-02-01,100.0,third\n"
                                 "2026-01-01,JFK,LAX,2026-02-01,101,other\n")):
        with open(os.path.join(root, name), "w") as fh:
            fh.write(header + body)
    out = silver.run_bronze_to_silver(spark, root, root + "_silver")
    assert sorted((r.price_usd, r.gate) for r in out.collect()) == [(100.0, "third"), (101.0, "other")]
