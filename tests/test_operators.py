"""Hand-computed cases for the operators, including boundaries and nulls."""

from __future__ import annotations

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from corridorlab.functions.grades import los_signalized, los_stop_controlled, round_half_even_2
from corridorlab.functions.text import (
    approach_of,
    normalize_column_name,
    run_from_file_name,
    split_link_segment,
)
from corridorlab.operators import checks
from corridorlab.operators import intersections as ix
from corridorlab.operators import travel_time as tt
from corridorlab.operators.detections import first_detections, valid_bus_detections
from corridorlab.operators.dimensions import IntervalBin, bin_time, class_members, expand_classes


def test_parse_movements(spark):
    df = spark.createDataFrame(
        [("1-10: Oak St@10.5-21: Elm St@3.0",), ("1",), ("1-10@10.5-21: Elm St@3.0",), ("x: Østre Allé@1",)],
        "movement string",
    )
    got = {r["movement"]: (r["node_no"], r["from_link"], r["to_link"]) for r in ix.parse_movements(df).collect()}
    assert got["1-10: Oak St@10.5-21: Elm St@3.0"] == (1, "Oak St", "Elm St")
    assert got["1"] == (1, "", "")
    assert got["1-10@10.5-21: Elm St@3.0"] == (1, "Elm St", "Elm St")
    assert got["x: Østre Allé@1"] == (None, "Østre Allé", "")


@pytest.mark.parametrize(
    "delay,signal,twsc",
    [(10.0, "A", "A"), (10.01, "B", "B"), (15.0, "B", "B"), (20.0, "B", "C"), (35.0, "C", "D"),
     (50.0, "D", "E"), (55.0, "D", "F"), (80.0, "E", "F"), (80.5, "F", "F"), (None, "", "")],
)
def test_level_of_service_bounds(spark, delay, signal, twsc):
    df = spark.createDataFrame([(delay,)], "d double")
    r = df.select(los_signalized(F.col("d")).alias("s"), los_stop_controlled(F.col("d")).alias("t")).first()
    assert (r["s"], r["t"]) == (signal, twsc)


def test_level_of_service_nan_is_missing(spark):
    r = spark.range(1).select(los_signalized(F.lit(float("nan"))).alias("s")).first()
    assert r["s"] == ""


def test_round_half_even_on_the_double(spark):
    r = spark.range(1).select(
        round_half_even_2(F.lit(1.015)).alias("a"), round_half_even_2(F.lit(2.5e-3)).alias("b")
    ).first()
    assert r["a"] == 1.01 and r["b"] == 0.0


@pytest.mark.parametrize(
    "raw,norm",
    [
        ("$MOVEMENTEVALUATION:SIMRUN", "movementevaluation_simrun"),
        ("VEHS(ALL)", "vehs_all"),
        ("MOVEMENT\\FROMLINK\\LEVEL", "movement_fromlink_level"),
        ("t(Entry)", "t_entry"),
        ("VehNo", "veh_no"),
        ("Vehicle type", "vehicle type"),
        ("VehLength[ft]", "veh_length[ft]"),
        ("Measurem.", "measurem"),
        ("DENSITY(1020)", "density_1020"),
        ("tQueue", "t_queue"),
    ],
)
def test_normalize_column_name(spark, raw, norm):
    assert spark.createDataFrame([(raw,)], "r string").select(normalize_column_name("r")).first()[0] == norm


def test_small_parsers(spark):
    df = spark.createDataFrame(
        [("1-0-1000", "NET (Route 9)", "dir/a_b_001.rsr"), ("1-0", "  ", "x/Harbor_Empty_012.mer"),
         ("a-0-1", None, "noext")],
        "seg string, dir string, f string",
    )
    link, st, end = split_link_segment(F.col("seg"))
    rows = df.select(link, st, end, approach_of("dir"), run_from_file_name("f")).collect()
    assert tuple(rows[0]) == (1, 0, 1000, "NE", 1)
    assert tuple(rows[1]) == (None, None, None, None, 12)
    assert tuple(rows[2]) == (None, None, None, None, None)


def _md(spark, rows):
    return spark.createDataFrame(
        [Row(scenario="s", simrun="AVG", timeint="0-1", node_no=n, main_dir=a, vehs_all=v, vehdelay_all=d,
             direction_results=a, movement="m")
         for n, a, v, d in rows],
        "scenario string, simrun string, timeint string, node_no int, main_dir string, vehs_all double, "
        "vehdelay_all double, direction_results string, movement string",
    )


def _types(spark, scale="signalized"):
    return spark.createDataFrame([(1, scale, scale, 1), (2, scale, scale, 1)], "node_no int, node_type string, scale string, distinct_types bigint")


def test_volume_weighted_delay(spark):
    md = _md(spark, [(1, "NB", 100.0, 10.0), (1, "NB", 300.0, 30.0), (1, "EB", 100.0, None), (1, None, 500.0, 4.0),
                     (2, "NB", 0.0, None)])
    nodes = {r["node_no"]: r for r in ix.intersection_delay(md, _types(spark)).collect()}
    assert nodes[1]["vehdelay_all"] == pytest.approx(12.0) and nodes[1]["vehs_all"] == 1000.0
    assert nodes[2]["vehdelay_all"] == 0.0 and nodes[2]["los"] == "A"
    appr = {(r["node_no"], r["main_dir"]): r["vehdelay_all"] for r in ix.approach_delay(md, _types(spark)).collect()}
    assert appr == {(1, "NB"): pytest.approx(25.0), (1, "EB"): 0.0, (2, "NB"): 0.0}


def test_unknown_node_type_gets_no_grade(spark):
    types = spark.createDataFrame([(1, "awsc", None, 1)], "node_no int, node_type string, scale string, distinct_types bigint")
    r = ix.intersection_delay(_md(spark, [(1, "NB", 10.0, 90.0)]), types).first()
    assert r["los"] is None


def test_delay_shares_sum_to_node_delay(spark):
    md = _md(spark, [(1, "NB", 100.0, 10.0), (1, "NB", 300.0, 30.0), (1, "EB", 100.0, None), (1, None, 500.0, 4.0)])
    shares = ix.movement_delay_share(md).collect()
    assert sum(r["node_share"] for r in shares) == pytest.approx(12.0)
    assert [r["approach_vehs"] for r in shares if r["main_dir"] is None] == [None]


def test_node_control_types_first_row_and_conflicts(spark):
    lookup = spark.createDataFrame(
        [(1, "S-N", "NBT", " Signalized\t", 2), (1, "N-S", "SBT", "TWSC", 5), (2, "S-N", "NBT", "AWSC", 1)],
        "node_no int, movement_direction_unique string, direction_results string, node_type string, row_order int",
    )
    got = {r["node_no"]: tuple(r)[1:] for r in ix.node_control_types(lookup).collect()}
    assert got == {1: ("signalized", "signalized", 2), 2: ("awsc", None, 1)}


def test_interval_binning_edges(spark):
    bins = [IntervalBin("2700-6300", 2700, 6300, "6:00-7:00 am", 1), IntervalBin("6300-9900", 6300, 9900, "7-8", 2),
            IntervalBin("9900-13500", 9900, 13500, "8-9", 3), IntervalBin("13500-14400", 13500, 14400, "9:00-9:15", 4)]
    df = spark.createDataFrame([(t,) for t in (2699.9, 2700.0, 6300.0, 14399.9, 14400.0, None)], "time double")
    got = [r["interval_ord"] for r in bin_time(df, "time", bins).collect()]
    assert got == [None, 1, 2, 4, None, None]


def test_many_and_overlapping_intervals(spark):
    seconds = [IntervalBin(f"{i}-{i + 1}", i, i + 1, str(i), i) for i in range(20_000)]
    df = spark.createDataFrame([(t,) for t in (0.0, 0.5, 12_345.25, 19_999.9, 20_000.0, -1.0)], "time double")
    binned = bin_time(df, "time", seconds)
    assert [r["interval_ord"] for r in binned.collect()] == [0, 0, 12_345, 19_999, None, None]
    assert "BroadcastHashJoin" in binned._jdf.queryExecution().toString()
    overlapping = [IntervalBin("10-20", 10, 20, "b", 1), IntervalBin("0-100", 0, 100, "a", 2), IntervalBin("15-30", 15, 30, "c", 3),
                   IntervalBin("90-120", 90, 120, "d", 4), IntervalBin("5-5", 5, 5, "never", 0)]
    times = (9.9, 10.0, 19.0, 20.0, 99.0, 100.0, 119.0, 120.0, 5.0)
    got = bin_time(spark.createDataFrame([(t,) for t in times], "time double"), "time", overlapping).collect()
    assert [r["interval_label"] for r in got] == ["a", "b", "b", "a", "a", "d", "d", None, "a"]


def test_first_bus_detection(spark):
    det = spark.createDataFrame(
        [("s", 1, 3000, -1.0, 7, 300, 5.0), ("s", 1, 3000, 0.0, 7, 300, 6.0), ("s", 1, 3001, 900.0, 7, 300, 20.0),
         ("s", 1, 3000, 900.0, 7, 300, None), ("s", 1, 3000, 1200.0, 7, 300, 35.0), ("s", 1, 3009, 100.0, 7, 300, 1.0),
         ("s", 1, 3002, 100.0, 8, 100, 1.0)],
        "scenario string, run_no int, measurem int, t_entry double, veh_no bigint, vehicle_type int, pers double",
    )
    rows = first_detections(valid_bus_detections(det)).collect()
    assert [(r["veh_no"], r["measurem"], r["t_entry"], r["pers"]) for r in rows] == [(7, 3000, 900.0, None)]


def test_run_statistics_with_occupancy(spark):
    trav = spark.createDataFrame(
        [("s", 1, 3000.0, 1, 1, 100, 60.0, 10.0, 1000.0, "t"), ("s", 1, 3100.0, 1, 2, 300, 100.0, 50.0, 1000.0, "t")],
        "scenario string, run_no int, time double, no int, veh bigint, veh_type int, trav double, delay double, "
        "dist double, timeint string",
    )
    first = spark.createDataFrame([("s", 1, 2, 20.0)], "scenario string, run_no int, veh_no bigint, pers double")
    members = spark.createDataFrame([("car_hgv_bus", 100), ("car_hgv_bus", 300)], "veh_cls_res string, veh_type int")
    r = tt.run_statistics(tt.occupied_sums(trav, first, 1.3), members).first()
    assert r["avg_trav"] == 80.0 and r["avg_dist_ft"] == pytest.approx(3280.84)
    assert r["tot_pers"] == pytest.approx(21.3) and r["tot_pers_delay"] == pytest.approx(1013.0)
    assert round(r["avg_pers_delay"], 2) == 47.56
    with pytest.raises(ValueError):
        tt.attach_occupancy(trav, first, None)
    with pytest.raises(ValueError):
        tt.occupied_sums(trav, first, None)


def test_average_over_runs(spark):
    rows = spark.createDataFrame(
        [("s", r, "t", 1, 100, x, 0.0, 1000.0, 1.0) for r, x in ((1, 10.0), (1, 20.0), (1, 30.0), (2, 100.0))],
        "scenario string, run_no int, timeint string, no int, veh_type int, trav double, delay double, "
        "dist double, pers double",
    )
    members = spark.createDataFrame([("c", 100)], "veh_cls_res string, veh_type int")
    r = tt.average_runs(tt.run_statistics(tt.passage_sums(rows, "pers"), members)).first()
    assert (r["avg_trav"], r["q95_trav"], r["tot_veh"]) == (60.0, 64.5, 2.0)


def test_off_grid_pieces(spark):
    prof = spark.createDataFrame([(1, 0, 1000), (1, 1000, 1500), (1, 1500, 2500), (1, 1500, 2500)],
                                 "link int, st_pt int, end_pt int")
    assert [tuple(r) for r in checks.off_grid_pieces(prof, 1000).collect()] == [(1, 1500, 2500, 2)]


def test_results_do_not_depend_on_partitioning(spark, sf0001):
    from corridorlab.plans import travel_time

    a = travel_time.travel_time_by_run(spark, sf0001)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = travel_time.travel_time_by_run(spark, sf0001)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_approximate_quantiles_stay_within_one_percent_of_rank(spark, sf001):
    """Each returned value is one of the sorted values whose rank lies within
    1% of n of the requested quantile's rank."""
    import math

    from corridorlab.plans import travel_time

    approx = {
        (r["scenario"], r["timeint"], r["no"], r["veh_cls_res"]): r
        for r in travel_time.travel_time_quantiles_approx(spark, sf001).collect()
    }
    tables = travel_time.study(spark, sf001)
    members = class_members(tables.class_lookup, "travel_time")
    rows = expand_classes(travel_time._pooled_passages(tables), members).where(F.col("trav").isNotNull())
    exact = rows.groupBy("scenario", "timeint", "no", "veh_cls_res").agg(F.sort_array(F.collect_list("trav")).alias("v"))
    checked = 0
    for r in exact.collect():
        values = r["v"]
        n = len(values)
        got = approx[(r["scenario"], r["timeint"], r["no"], r["veh_cls_res"])]
        assert got["n"] == n
        for q, col in ((0.5, "q50_trav"), (0.95, "q95_trav")):
            lo = min(max(math.ceil((q - 0.01) * n), 1), n)
            hi = min(max(math.ceil((q + 0.01) * n), 1), n)
            assert got[col] in values[lo - 1 : hi], (q, n, got[col])
        checked += 1
    assert checked == len(approx) > 0


def test_repeated_rows_are_exact_despite_hash_collisions(spark):
    # (1, null) and (null, 1) hash alike; only true repeats may be reported.
    df = spark.createDataFrame(
        [(1, None), (None, 1), (None, 1), (2, 3), (2, 3), (2, 3), (None, None), (None, None), (4, 5)],
        "a int, b int",
    )
    got = sorted((tuple(r) for r in checks.repeated_rows(df, ["a", "b"]).collect()), key=str)
    assert got == sorted([(None, 1, 2), (2, 3, 3), (None, None, 2)], key=str)
