"""Travel-time reports of a small invented study: from delivered files, with
its own detectors, bus types, intervals and segments."""

from __future__ import annotations

import datetime as dt

import pytest
from corridorlab.plans import  travel_time

RSR = "Time; No.; Veh; VehType; Trav.; Delay.; Dist;"
MER = "Measurem.; t(Entry); t(Exit); VehNo; Vehicle type; Line; v[mph]; b[ft/s2]; Occ; Pers; tQueue; VehLength[ft]"
FILES = [
    # Run 1 of "a/x" in two files; the first is delivered twice.
    ("a/x/north_001.rsr", 1, [RSR, "100; 1; 7; 100; 99; 9; 300;"]),
    ("a/x/north_001.rsr", 2, ["* again", RSR, "100; 1; 7; 100; 10; 1; 300;", "110; 1; 8; 300; 20; 4; 300;", "130; 1; 9; 300; x; 4; 300;"]),
    ("a/x/south_001.rsr", 1, [RSR, "150; 1; 9; 250; 30; 6; 300;", "150; 2; 9; 250; 50; 6; 300;", "; 1; 9; 250; 30; 6; 300;"]),
    ("a/x/south_001.mer", 1, [MER, "3000; 90; 91; 8; 300; 1; 1; 1; 1; 20; 0; 40", "77; 95; 96; 9; 250; 1; 1; 1; 1; 5; 0; 40"]),
    ("lone_002.rsr", 1, [RSR, "100; 1; 8; 300; 12.346; 4; 300;"]),
    ("a/x/no-run.rsr", 1, [RSR, "100; 1; 7; 100; 500; 9; 300;"]),
]


@pytest.fixture
def folder(spark, tmp_path):
    write = lambda name, rows, schema: spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    lines = [(name, at, line, dt.datetime(2026, 3, day)) for name, day, text in FILES for at, line in enumerate(text, 1)]
    write("export_lines", lines[::-1], "file_name string, line_no bigint, line string, arrived_at timestamp_ntz")
    write("segment_lookup", [(1, "First", "NB", 1), (2, "Second", "NB", 2)], "tt_seg_no bigint, tt_seg_name string, direction string, sort_order int")
    write("vehicle_class_lookup", [("all", t, "travel_time") for t in (100, 250, 300)], "veh_cls_res string, veh_type int, purpose string")
    intervals = [("quarter_hour", "0-900", 0, 900, "early", 1), ("minutes", "60-120", 60, 120, "second", 1), ("minutes", "120-180", 120, 180, "third", 2)]
    write("interval_lookup", intervals, "scheme string, timeint string, lo int, hi int, label string, ord int")
    return str(tmp_path)


def rows(report):
    return {(r.scenario, r.timeint, r.tt_seg_no): r for r in report.collect()}


def test_passages_are_read_twice(spark, sf0001):
    plan = travel_time.travel_time_by_run(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString().splitlines()
    assert sum("Relation [" in line and "trav#" in line for line in plan) == 2
