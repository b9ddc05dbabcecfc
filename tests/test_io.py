"""Readers and writers: mixed-header landing folders, day folders, typed loads, atomic swaps, JDBC."""

import datetime as dt
import os
import tempfile
from decimal import Decimal
from types import SimpleNamespace

import pytest

from fareplane import session
from fareplane.plans import silver
from fareplane.sources import bronze
from fareplane.sources import collector_files as collector


def write(path, text, bom=False):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(("﻿" if bom else "") + text)


def test_mixed_headers_align_by_name(spark):
    root = tempfile.mkdtemp(prefix="landed-")
    write(f"{root}/dt=2026-01-01/a.csv",
          "snapshot_date,origin,dest,depart_date,price_usd\n2026-01-01,JFK,LAX,2026-02-01,100\n")
    write(f"{root}/b.csv",
          " Price USD,DEST,Origin,Depart-Date,Snapshot Date,extra\n200,SFO,BOS,2026-02-02,2026-01-02,x\n"
          "NA,SFO,BOS,2026-02-03,2026-01-02,\n", bom=True)
    write(f"{root}/dt=2026-01-03/c.jsonl",
          '{"snapshot_date": "2026-01-03", "origin": "ATL", "dest": "MIA", "depart_date": "2026-02-04", '
          '"price_usd": 300.5, "airline": "DL"}\n')
    df = bronze.read_bronze(spark, root)
    got = sorted(((r.origin, r.dest, r.price_usd, r.extra, r.airline) for r in df.collect()), key=str)
    assert got == sorted([("ATL", "MIA", "300.5", None, "DL"), ("BOS", "SFO", "200", "x", None),
                          ("BOS", "SFO", None, None, None), ("JFK", "LAX", "100", None, None)], key=str)
    out = silver.run_bronze_to_silver(spark, root, f"{root}_silver")
    assert out.count() == 3


def collector_files(files):
    """A folder with one CSV file per name, its lines made up for the test."""
    root = tempfile.mkdtemp(prefix="csv-")
    header = "snapshot_date,origin,dest,depart_date,price_usd,scrape_ts,gate,trip_class,number_of_changes\n"
    for name, lines in files.items():
        write(f"{root}/{name}.csv", header + "".join(f"{line}\n" for line in lines))
    return root


def load(spark, root, tolerant=False):
    """Loaded rows, and per refused file its number of lines at fault and the columns."""
    rows = sorted(collector.load_collector_files(spark, root, f"{root}-refused", tolerant).collect(), key=str)
    return rows, {r.file.rsplit("/", 1)[1]: (r.lines_at_fault, r.columns) for r in spark.read.json(f"{root}-refused").collect()}


def test_strict_load_takes_good_files_whole_and_reports_the_others(spark):
    good = "2026-01-01,JFK ,NA,2026-02-01,1.005e2,2026-01-01T02:00:00Z,,1,0"
    rows, refused = load(spark, collector_files({
        "good": [good, good, ",,,,,,,,"], "empty": [], "code": [good, "2026-01-01,JFKXXXXXX,LAX,2026-02-01,1,,,,"],
        "price": [good, "2026-01-01,JFK,LAX,2026-02-01,99999999.995,,,,"], "whole": ["2026-01-01,JFK,LAX,2026-02-01,1,,,1.0,", "x,JFK,LAX,,1,,,,"],
        "fields": ["2026-01-01,JFK,LAX"],
    }))
    want = (dt.date(2026, 1, 1), "JFK ", "NA", dt.date(2026, 2, 1), Decimal("100.50"), dt.datetime(2026, 1, 1, 2), None, 1, 0)
    assert [tuple(r) for r in rows] == [(None,) * 9, want, want] or [tuple(r) for r in rows] == [want, want, (None,) * 9]
    assert refused == {
        "code.csv": (1, ["origin"]), "price.csv": (1, ["price_usd"]), "whole.csv": (2, ["snapshot_date", "trip_class"]), "fields.csv": (1, ["line"])
    }


def test_tolerant_load_reads_more_forms_but_refuses_what_is_left(spark):
    rows, refused = load(spark, collector_files({
        "forms": ["03/01/2026,JFK,LAX,2026-04-01T23:30:00-05:00, 5 ,2026-01-01T02:00:00Z, ,1, "], "compact": ["20260301,,,,,,,,"],
        "junk": ["2026-02-30,,,,,,,,"], "gate": [f",,,,,,{'g' * 257},,"], "long gate": [f",,,,,,{'g' * 256},,"],
    }), tolerant=True)
    assert len(rows) == 3 and refused == {"junk.csv": (1, ["snapshot_date"]), "gate.csv": (1, ["gate"])}
    r = next(r for r in rows if r.price_usd is not None)
    assert (r.snapshot_date, r.depart_date, r.price_usd, r.gate, r.number_of_changes) == (dt.date(2026, 3, 1), dt.date(2026, 4, 1), Decimal("5.00"), None, None)


def bronze_lines(spark, rows):
    cols = ["row_id", "src_file", "snapshot_date", "origin", "dest", "depart_date", "price_usd", "scrape_ts",
            "gate", "trip_class", "number_of_changes", "airline", "cabin"]
    return spark.createDataFrame(rows, ", ".join(f"{c} {'bigint' if c == 'row_id' else 'string'}" for c in cols))


def test_malformed_json_line_keeps_its_text(spark):
    root = tempfile.mkdtemp(prefix="landed-")
    write(f"{root}/a.jsonl", '{"origin": "ATL"}\n{"origin": \n')  # the second line is cut off on purpose
    assert {(r.origin, r.malformed_line) for r in bronze.read_bronze(spark, root).collect()} == {("ATL", None), (None, '{"origin": ')}


def test_cluster_without_shared_folder_is_refused():
    context = SimpleNamespace(getCheckpointDir=lambda: None, master="yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.shared_dir(SimpleNamespace(conf={}, sparkContext=context))
