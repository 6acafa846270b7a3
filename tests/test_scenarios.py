"""Scenario jobs on a two-scenario study built from the sample tables.  The
second scenario is a made-up copy of the first (renamed, and later with
doubled volumes) so that comparisons and refreshes have two alternatives."""

from __future__ import annotations

from pyspark.sql import functions as F
from corridorlab.plans import intersections
from corridorlab.sources.tables import FACT_TABLES, LOOKUP_TABLES

ALT = "P000-01 Build Alt A 2030 AM"


def _two_scenario_study(spark, source, target, scale_alt_volumes=1.0):
    for name in FACT_TABLES + LOOKUP_TABLES:
        df = spark.read.parquet(f"{source}/{name}.parquet")
        if "scenario" in df.columns:
            alt = df.withColumn("scenario", F.lit(ALT))
            if name == "movement_results":
                alt = alt.withColumn("vehs_all", F.col("vehs_all") * F.lit(scale_alt_volumes))
            df = df.unionByName(alt)
        df.write.mode("overwrite").parquet(f"{target}/{name}.parquet")


def test_report_fails_for_a_scenario_without_requested_runs(spark, sf0001, tmp_path):
    import pytest

    from corridorlab.operators.checks import DataCheckError

    folder = str(tmp_path / "study")
    _two_scenario_study(spark, sf0001, folder)
    movements = spark.read.parquet(f"{folder}/movement_results.parquet")
    without_avg = movements.where(~((F.col("scenario") == ALT) & (F.trim("movementevaluation_simrun") == "AVG")))
    without_avg.write.mode("overwrite").parquet(str(tmp_path / "movements_only"))
    spark.read.parquet(str(tmp_path / "movements_only")).write.mode("overwrite").parquet(
        f"{folder}/movement_results.parquet"
    )
    missing = intersections.check_runs_present(spark, folder).collect()
    assert [(r["scenario"], r["simrun"], r["scenario_has_any"]) for r in missing] == [(ALT, "AVG", False)]
    with pytest.raises(DataCheckError, match="requested runs"):
        intersections.intersection_report(spark, folder, out=str(tmp_path / "report"))


def test_strict_mapping_fails_on_unmapped_movements(spark, sf0001, tmp_path):
    import pytest

    from corridorlab.operators.checks import DataCheckError

    assert intersections.check_directions_mapped(spark, sf0001).count() > 0
    with pytest.raises(DataCheckError, match="report direction"):
        intersections.intersection_report(spark, sf0001, strict_mapping=True, out=str(tmp_path / "r"))


def test_wide_report_rejects_repeated_keys(spark):
    import pytest

    rows = [("s", "AVG", 1, "signalized", "movement", "NB", "NBT", "a", "b", "6-7", 1.0, 2.0, 3.0, "A")] * 2
    report = spark.createDataFrame(
        rows,
        "scenario string, simrun string, node_no int, node_type string, level string, main_dir string, "
        "direction_results string, from_link string, to_link string, interval_label string, qlen double, "
        "qlenmax double, vehdelay_all double, los string",
    )
    with pytest.raises(Exception, match="repeated report key"):
        intersections.pivot_intersection_report(report, [(1, "6-7")]).collect()


def test_two_reports_of_one_session_stay_readable(spark, sf0001):
    first = intersections.intersection_report(spark, sf0001)
    second = intersections.intersection_report(spark, sf0001, runs=["1"])
    assert first.count() > 0 and second.count() > 0
