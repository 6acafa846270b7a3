"""The command line runs a job and writes its result."""

from __future__ import annotations

from corridorlab import cli


def test_cli_writes_a_job_result(spark, sf0001, tmp_path):
    out = str(tmp_path / "worst")
    assert cli.main(["worst_intersections", sf0001, "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0
