"""JSON expectation documents in, CSV result files out (round trips in new
temporary folders)."""

from __future__ import annotations

import json
import os
import tempfile
from cellpulse.sources import files


def test_csv_sink_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    df = spark.createDataFrame(
        [("S1", 3, ["a", "b"], 0.5), ("S2", None, [], None)],
        "scenario_id string, n int, labels array<string>, ratio double",
    )
    files.write_csv(df, f"{folder}/result")
    back = spark.read.option("header", True).schema("scenario_id string, n int, labels string, ratio double").csv(
        f"{folder}/result"
    )
    got = {r["scenario_id"]: r for r in back.collect()}
    assert json.loads(got["S1"]["labels"]) == ["a", "b"] and got["S1"]["n"] == 3 and got["S1"]["ratio"] == 0.5
    assert got["S2"]["n"] is None and json.loads(got["S2"]["labels"]) == []
