"""Export files and lookups read straight from storage.  File contents are
made up for the test."""

from __future__ import annotations

from pyspark.sql import functions as F

from corridorlab.operators.travel_time import class_cells, unpivot_classes
from corridorlab.sources.files import class_dimension, normalize_columns, read_export_files, read_lookup


def test_lookups_and_class_dimension(spark, tmp_path):
    path = tmp_path / "segments.csv"
    path.write_text("tt_seg_no,tt_seg_name,direction,sort_order\n 1 , NB A to B ,NB,1\n2,NB B to C,NB,2\n")
    seg = read_lookup(spark, str(path), "csv", "tt_seg_no bigint, tt_seg_name string, direction string, sort_order int")
    assert [tuple(r) for r in seg.orderBy("tt_seg_no").collect()][0] == (1, "NB A to B", "NB", 1)
    classes = class_dimension(spark, {"car_hgv": [100, 200], "car_hgv_bus": [100, 200, 300]}, "travel_time")
    assert classes.where(F.col("veh_type") == 100).count() == 2


def test_normalize_columns(spark):
    df = spark.createDataFrame([(1, 2.0)], "`VEHS(ALL)` int, `t(Entry)` double")
    assert normalize_columns(df).columns == ["vehs_all", "t_entry"]


def test_unpivot_reverses_pivot(spark):
    long = spark.createDataFrame(
        [("t", 1, "car_hgv", 10.0, None), ("t", 1, "bus", 20.0, 5.0), ("t", 2, "bus", None, 1.0)],
        "timeint string, tt_seg_no int, veh_cls_res string, avg_trav double, tot_veh double",
    )
    metrics = ("avg_trav", "tot_veh")
    classes = ["car_hgv_bus", "car_hgv", "bus"]
    wide = long.groupBy("timeint", "tt_seg_no").agg(*class_cells(classes, metrics))
    back = unpivot_classes(wide, ["timeint", "tt_seg_no"], classes, metrics)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, long.collect()), key=str)


def test_line_numbers_survive_file_splits(spark, tmp_path):
    """A file read in many splits keeps exact, gap-free line numbers."""
    text = "".join(f"{i};{'x' * (i % 37)};\r\n" if i % 5 else "\n" for i in range(1, 2001))
    (tmp_path / "big_001.rsr").write_text(text)
    expected = text.split("\n")[:-1]
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    try:
        lines = read_export_files(spark, str(tmp_path / "big_001.rsr"))
        assert lines.rdd.getNumPartitions() > 5
        got = {r["line_no"]: r["line"] for r in lines.collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    assert got == {i + 1: line for i, line in enumerate(expected)}
