"""Writing report tables.

Reports are written as Parquet partitioned by their grouping keys
(``scenario`` for every report), so one output exists per group.  Every writer returns
the written table read back, which cuts the lineage of the job that made it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def write_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    mode: str = "overwrite",
    fmt: str = "parquet",
    cluster: bool = True,
) -> DataFrame:
    """Write ``df`` to ``path`` (replacing the whole table) and return the
    written table.  With few groups to partition by, ``cluster=False`` saves the
    shuffle that brings each group's rows together."""
    if partition_by and cluster:
        df = _clustered(df, partition_by)
    writer = df.write.mode(mode).option("partitionOverwriteMode", "static").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return df.sparkSession.read.schema(df.schema).format(fmt).load(path).select(*df.columns)


def _clustered(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Group rows by their output partition before writing, so each partition
    gets a few large files instead of one small file per task.  The rebalance
    hint lets adaptive execution split a partition value that holds a large
    share of the rows across several tasks."""
    return df.hint("rebalance", *partition_by)


def replace_partitions(
    df: DataFrame, path: str, partition_by: Sequence[str], fmt: str = "parquet"
) -> None:
    """Overwrite only the partitions present in ``df``; keep all others.

    Uses dynamic partition overwrite, which is idempotent: re-running the
    same write after a failure gives the same table.
    """
    (
        _clustered(df, partition_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .format(fmt)
        .partitionBy(*partition_by)
        .save(path)
    )
