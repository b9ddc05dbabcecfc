"""The daily chain end to end: stops at a failed gate, and runs through on clean landings."""

import os
import tempfile
from fareplane.plans import daily_refresh
from fareplane.sources.tables import read_table

from .conftest import data_dir


def test_chain_stops_at_the_silver_gate(spark):
    bronze = read_table(spark, data_dir("sf0.001"), "bronze_quotes")
    log = daily_refresh.run_daily_refresh(spark, bronze, tempfile.mkdtemp(prefix="day-"), raise_on_failure=False)
    status = {step: st for _, step, st, _ in log}
    assert status["silver_gate"] == "failed" and status["reports"] == "skipped"
