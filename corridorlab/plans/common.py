"""Helpers shared by the plans."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corridorlab.operators.dimensions import IntervalBin, interval_bins
from corridorlab.session import checkpoint_folder, work_folder
from corridorlab.sources.sinks import write_table
from corridorlab.sources.tables import StudyTables

log = logging.getLogger("corridorlab.plans")


def study(spark: SparkSession, folder: str | StudyTables) -> StudyTables:
    """Tables of a study folder; an existing ``StudyTables`` (for example a
    scenario subset) is used as it is."""
    if isinstance(folder, StudyTables):
        return folder
    return StudyTables(spark, folder)


def bins(t: StudyTables, scheme: str) -> list[IntervalBin]:
    """Interval bins of ``scheme``, read once per table set (per job)."""
    cache = t.__dict__.setdefault("_interval_bins", {})
    if scheme not in cache:
        cache[scheme] = interval_bins(t.interval_lookup, scheme)
    return cache[scheme]


def output_path(spark: SparkSession, name: str, out: str | None) -> str:
    """Where a job writes its table: ``out`` if given, else a new folder under
    the session's shared checkpoint folder (raises when there is none), so
    that tables returned earlier stay readable."""
    return out if out else work_folder(spark, "reports", name, uuid4().hex)


def write_report(
    spark: SparkSession, df: DataFrame, name: str, out: str | None, partition_by: Sequence[str] = (), cluster: bool = True
) -> DataFrame:
    """Write a report table to ``out`` or under the session's shared
    checkpoint folder and return the written table.  With neither, the
    report is returned unwritten and a warning says so."""
    if not out and not checkpoint_folder(spark):
        log.warning("%s: no output folder and no spark.checkpoint.dir; the table is not written", name)
        return df
    return write_table(df, output_path(spark, name, out), partition_by=partition_by, cluster=cluster)


def any_not_null(names: list[str]) -> Column:
    """True when at least one of the columns holds a value."""
    cond = F.lit(False)
    for n in names:
        cond = cond | F.col(n).isNotNull()
    return cond


def scenario_pair(df: DataFrame) -> tuple[str, str]:
    """Default comparison pair: the alphabetically first and last scenario
    (two scalars reach the driver)."""
    row = df.agg(F.min("scenario").alias("a"), F.max("scenario").alias("b")).first()
    return row["a"], row["b"]
