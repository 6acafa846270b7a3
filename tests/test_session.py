"""Session helpers: sizing for a cluster and writing without a shared folder."""

from __future__ import annotations

from corridorlab.plans import common
from corridorlab.session import sizing_conf


def test_sizing_scales_with_input_and_is_capped():
    small = sizing_conf(10 * 1024**3, total_cores=8)
    assert int(small["spark.sql.shuffle.partitions"]) == 16
    large = sizing_conf(100 * 1024**4, total_cores=8000)
    assert int(large["spark.sql.shuffle.partitions"]) >= 65_536
    assert int(large["spark.sql.files.maxPartitionBytes"]) == 256 * 1024**2


def test_report_is_returned_unwritten_without_a_shared_folder(spark, monkeypatch):
    monkeypatch.setattr(common, "checkpoint_folder", lambda _spark: None)
    df = spark.range(3)
    assert common.write_report(spark, df, "numbers", None) is df


def test_report_is_written_to_the_given_folder(spark, tmp_path):
    out = str(tmp_path / "numbers")
    written = common.write_report(spark, spark.range(3).withColumnRenamed("id", "n"), "numbers", out)
    assert sorted(r["n"] for r in written.collect()) == [0, 1, 2]
    assert spark.read.parquet(out).count() == 3
