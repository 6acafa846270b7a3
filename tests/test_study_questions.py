"""Person delay, heatmap data, report sheets, trips and the number of runs."""

from __future__ import annotations

import pytest

from corridorlab.functions.student import student_quantile
from corridorlab.operators import travel_time as tt
from corridorlab.operators.intersections import person_delay
from corridorlab.plans import intersections, travel_time
from tests.helpers import assert_same_rows, duckdb_rows, result_sql

STEP = 0.0100001


def test_student_quantiles():
    assert [round(student_quantile(0.95, n), 5) for n in (1, 2, 9)] == [12.7062, 4.30265, 2.26216]


def test_runs_needed(spark):
    rows = [("s", "i", 1, t) for t in (90.0, 100.0, 110.0)] + [("s", "i", 2, 50.0)] + [("s", "i", 3, 0.0)] * 2
    found = travel_time.runs_needed(spark.createDataFrame(rows, "scenario string, timeint string, no int, avg_trav double"), most_runs=4)
    rows = {r.no: r for r in found.collect()}
    assert rows[1].runs_needed == pytest.approx(18.513, abs=1e-3) and rows[1].enough is False
    assert (rows[2].std_trav, rows[2].runs_needed, rows[2].enough) == (None, None, None)
    assert (rows[3].runs, rows[3].runs_needed, rows[3].enough) == (2, None, None)


def test_person_delay(spark):
    key = "scenario string, movementevaluation_simrun string, timeint string, movement string"
    movements = [("s", "AVG", "i", m, "AVG", 1, d) for m, d in (("a", "NB"), ("b", "NB"), ("c", "SB"), ("d", None))]
    classes = [("a", "car", 100.0, 10.0), ("b", "bus", 4.0, 30.0), ("b", "motorcycle", 9.0, 9.0), ("a", "hgv", None, 5.0), ("d", "car", 1.0, 1.0)]
    found = person_delay(
        spark.createDataFrame(movements, f"{key}, simrun string, node_no int, main_dir string"),
        spark.createDataFrame([("s", "AVG", "i", *c) for c in classes], f"{key}, veh_class string, vehs double, vehdelay double"),
        intersections.PERSONS,
    )
    rows = {r.main_dir: (r.tot_pers, r.tot_pers_delay, r.avg_pers_delay) for r in found.collect()}
    assert rows == {"NB": (pytest.approx(236), pytest.approx(4480), pytest.approx(18.983, abs=1e-3)), "SB": (0, 0, None)}


def test_person_delay_of_a_study(spark, sf0001):
    found = intersections.person_delay_by_approach(spark, sf0001).collect()
    approaches = intersections.approach_delay(spark, sf0001).collect()
    assert {(r.timeint, r.node_no, r.main_dir) for r in found} == {(r.timeint, r.node_no, r.main_dir) for r in approaches}
    assert sum(r.tot_pers for r in found) > 0


def test_trips_match_their_sql(spark, sf0001):
    found = travel_time.corridor_trip_table(spark, sf0001)
    columns, expected = duckdb_rows(sf0001, result_sql("corridor_trip_table"))
    assert found.columns == columns
    assert_same_rows([tuple(r) for r in found.collect()], expected)


def test_trips_are_spread_over_more_tasks_when_there_are_more_rows(spark, monkeypatch):
    monkeypatch.setattr(tt, "TRIP_ROWS_PER_TASK", 10)
    rows = [("s", 1, veh, float(time), 1, 100, 1.0) for veh in range(100) for time in (1, 2)]
    found = tt.trips(spark.createDataFrame(rows, "scenario string, run_no int, veh long, time double, no int, veh_type int, trav double"))
    assert found.rdd.getNumPartitions() == 20
    assert sorted((r.veh, r.trav) for r in found.collect()) == [(veh, 2.0) for veh in range(100)]


def test_long_and_vehicle_reports_equal_the_report(spark, sf0001):
    long = travel_time.travel_time_report_long(spark, sf0001)
    report = [r for r in travel_time.build_travel_time_report(spark, sf0001).select(*long.columns).collect()]
    assert_same_rows([tuple(r) for r in long.collect()], [tuple(r) for r in report], abs_tol=STEP)
    segment = report[0].tt_seg_no
    vehicles = travel_time.vehicle_travel_time_report(spark, sf0001, scheme="quarter_hour", segments=[segment])
    expected = [tuple(r[c] for c in vehicles.columns) for r in report if r.tt_seg_no == segment]
    assert_same_rows([tuple(r) for r in vehicles.collect()], expected, abs_tol=STEP)


def test_sheet_is_in_reading_order(spark, sf0001):
    rows = sorted(intersections.intersection_report_sheet(spark, sf0001).collect(), key=lambda r: (r.scenario, r.simrun, r.row_no))
    wide = intersections.intersection_report_wide(spark, sf0001)
    assert_same_rows([tuple(r[c] for c in wide.columns) for r in rows], [tuple(r) for r in wide.collect()])
    assert "h1_vehs_all" in rows[0]
    node = [r for r in rows if r.node_no == rows[0].node_no]
    assert [r.row_no for r in node] == list(range(1, len(node) + 1))
    assert node[-1].level == "intersection"
    for before, after in zip(node, node[1:]):
        if before.main_dir and before.main_dir == after.main_dir:
            assert after.level == "approach" or "RTL".index(before.direction_results[2]) <= "RTL".index(after.direction_results[2])
