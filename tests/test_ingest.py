"""Collector CSV lines to typed rows, with odd lines made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest

from cellpulse.config import MEASUREMENT_COLUMNS
from cellpulse.plans import jobs
from cellpulse.sources.csv_lines import parse_lines, read_export_folder

HEADER = ",".join(MEASUREMENT_COLUMNS)
GOOD = '7,2025-01-06 10:15:00,10,REGION_001,"CELL0042",SEC1,DATA,4,NB_0001,S9,12.5,3.25,0.5,21.0,0'


def test_parse_lines(spark):
    lines = [
        ("a.csv", 1, HEADER + "\r"),
        ("a.csv", 2, GOOD + "\r"),
        ("a.csv", 3, ""),
        ("a.csv", 4, "   \r"),
        ("a.csv", 5, " " + HEADER.replace(",", " , ") + "  "),
        ("a.csv", 6, "8,NA,N/A,null,CELL1,SEC2,VOICE,nan,,S9,NaN,abc,1e1,21.5,x"),
        ("a.csv", 7, "9,2025-13-01 00:00:00,3,R,CELL1,SEC2,VOICE,1,,S9,10,3,1,0,1"),
        ("a.csv", 8, "10,2025-01-06 10:30:00,10,R,CELL1,SEC2,VOICE,1,,S9,10,5,3,1,0,1"),
        ("b.csv", 1, "11,2025-01-06 10:30:00,10,R,CELL1,SEC2"),
        ("b.csv", 2, " 12 , 2025-01-06 10:45:00 , 10 , R , CELL1 , SEC2 , IOT , 2 , , S9 , 9.75 , 2 , 0 , 0 , 1   "),
    ]
    df = spark.createDataFrame(lines, "file_name string, line_no long, line string")
    accepted, quarantined = parse_lines(df)
    got = {(r["file_name"], r["line_no"]): r for r in accepted.collect()}
    assert sorted(got) == [("a.csv", 2), ("a.csv", 6), ("a.csv", 7), ("b.csv", 2)]
    assert accepted.columns == ["file_name", "line_no", *MEASUREMENT_COLUMNS]

    g = got[("a.csv", 2)]
    assert g["timestamp"] == 7 and g["measurement_time"] == dt.datetime(2025, 1, 6, 10, 15)
    assert g["cell_id"] == "CELL0042" and g["alarm_code"] == 21 and g["cell_priority"] == 4
    assert g["latency_ms"] == 12.5 and g["interference_flag"] == 0

    odd = got[("a.csv", 6)]
    assert odd["measurement_time"] is None and odd["measurement_hour"] is None and odd["region_id"] is None
    assert odd["cell_priority"] is None and odd["neighbor_cell_id"] is None and odd["latency_ms"] is None
    assert odd["jitter_ms"] is None and odd["packet_loss_pct"] == 10.0
    assert odd["alarm_code"] is None and odd["interference_flag"] is None

    assert got[("a.csv", 7)]["measurement_time"] is None
    spaced = got[("b.csv", 2)]
    assert spaced["timestamp"] == 12 and spaced["measurement_type"] == "IOT" and spaced["interference_flag"] == 1

    bad = {(r["file_name"], r["line_no"]): r for r in quarantined.collect()}
    assert sorted(bad) == [("a.csv", 8), ("b.csv", 1)]
    assert bad[("a.csv", 8)]["reason"] and bad[("b.csv", 1)]["line"].startswith("11,")


def test_values_that_are_no_plain_decimals(spark):
    odd = ["NAN", "Inf", "1.5f", "0x1p3", "7.25", "1e1"]
    lines = [("c.csv", i, GOOD.replace("12.5", value)) for i, value in enumerate(odd, 1)] + [("c.csv", 9, "1,2")]
    accepted, _ = parse_lines(spark.createDataFrame(lines, "file_name string, line_no long, line string"))
    assert [r["latency_ms"] for r in accepted.orderBy("line_no").collect()] == [None] * 4 + [7.25, 10.0]
    assert accepted.where("latency_ms between 5 and 10").count() == 2


def test_times_do_not_depend_on_the_session_time_zone(spark):
    lines = [("d.csv", 1, GOOD.replace("2025-01-06 10:15:00", "2025-03-09 02:30:00"))]
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        accepted, _ = parse_lines(spark.createDataFrame(lines, "file_name string, line_no long, line string"))
        assert accepted.select(accepted.measurement_time.cast("string")).first()[0] == "2025-03-09 02:30:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_files_are_ingested_once_and_exports_are_read_from_a_folder(spark, tmp_path):
    exports, target = tmp_path / "exports", str(tmp_path / "ingest")
    exports.mkdir()
    (exports / "good.csv").write_text(f"{HEADER}\n{GOOD}\n")
    (exports / "bad.csv").write_text("1,2\n")
    lines = read_export_folder(spark, str(exports))
    assert sorted((r["line_no"], r["line"]) for r in lines.collect()) == [(1, "1,2"), (1, HEADER), (2, GOOD)]
    lines.write.parquet(str(tmp_path / "kpi_csv_lines.parquet"))
    for _ in range(3):
        assert jobs.ingest_kpi_csv(spark, str(tmp_path), target).count() == 1
    counts = {table: jobs.ingested(spark, target, table).count() for table in ("measurements", "quarantine", "files")}
    assert counts == {"measurements": 1, "quarantine": 1, "files": 2}


def test_large_exports_are_read_by_several_tasks_and_keep_their_line_numbers(spark, tmp_path):
    texts = {name: ["" if i % 7 == 3 else f"{name} {i}" + "x" * (i % 50) + "\r" * (i % 2) for i in range(n)] for name, n in (("a", 900), ("b", 40))}
    for name, lines in texts.items():
        (tmp_path / f"{name}.csv").write_bytes("\n".join([*lines, ""]).encode())
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        found = read_export_folder(spark, str(tmp_path))
        assert len(found.inputFiles()) > 5  # each task that reads writes its own file
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    got = sorted((r["file_name"][-5], r["line_no"], r["line"]) for r in found.collect())
    assert got == [(name, i, line) for name, lines in texts.items() for i, line in enumerate(lines, 1)]


def test_moved_and_copied_exports_change_no_verdict(spark, tmp_path):
    # Made-up exports: a quiet series, and one with high latency in each row.
    def export(series: str, latency: float) -> str:
        rows = [f"{t},2025-01-06 10:15:00,10,R,CELL1,SEC1,VOICE,1,,{series},{latency},3,0.5,0,0" for t in range(5)]
        return "\n".join([HEADER, *rows, f",2025-01-06 10:15:00,10,R,CELL1,SEC1,VOICE,1,,{series},99,3,0.5,0,0", ""])

    exports, target = tmp_path / "exports", str(tmp_path / "target")
    (exports / "north" / "may").mkdir(parents=True)
    (exports / "quiet one.csv").write_text(export("quiet", 10.0))
    (exports / "north" / "busy.csv").write_text(export("busy", 19.0))
    first = sorted(jobs.monitor_export_folder(spark, str(exports), target).collect())
    assert [(r.scenario_id, r.total_count, r.warning_count, r.final_result) for r in first] == [
        ("busy", 5, 5, "FAIL"),
        ("quiet", 5, 0, "PASS"),
    ]
    (exports / "north" / "busy.csv").rename(exports / "north" / "may" / "busy.csv")
    (exports / "copy.txt").write_text(export("quiet", 10.0))
    assert sorted(jobs.monitor_export_folder(spark, str(exports), target).collect()) == first
    assert sorted(jobs.monitor_export_folder(spark, str(exports), str(tmp_path / "other")).collect()) == first


@pytest.mark.parametrize("name", ["_night.csv", ".cells.csv", "_old/day.csv"])
def test_exports_that_spark_would_skip_are_named(spark, tmp_path, name):
    (tmp_path / "good.csv").write_text("timestamp\n1\n")
    (tmp_path / "_SUCCESS").touch()
    (tmp_path / ".good.csv.crc").write_text("sum")
    assert read_export_folder(spark, str(tmp_path)).count() == 2
    (tmp_path / name).parent.mkdir(exist_ok=True)
    (tmp_path / name).write_text("timestamp\n2\n")
    with pytest.raises(ValueError, match=name):
        read_export_folder(spark, str(tmp_path))
