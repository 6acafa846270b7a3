"""Session settings the jobs are tuned for, and the shared work folder.

Jobs never hard-code a folder for their written tables: they use the
session's checkpoint folder (``spark.checkpoint.dir``), which on a cluster
is shared storage every executor can reach.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings the plans assume.  Adaptive execution re-plans joins at run time:
# a side that turns out small is broadcast, skewed shuffle partitions are
# split, and small ones coalesced.  Lookup tables are tiny files, so the
# size-checked automatic broadcast (autoBroadcastJoinThreshold) picks them up
# without hints; a fact-sized side keeps the shuffle join.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": str(10 * 1024 * 1024),
    "spark.sql.session.timeZone": "UTC",
    # Exact percentiles are object aggregates; a task holding more groups
    # than this sorts its rows instead of hashing them.  The default (128)
    # sorts almost every task of the travel-time statistics; 4096 groups of
    # per-value counters stay well within executor memory.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
}


# Target bytes per task for file splits and after shuffles; input bytes per
# initial shuffle partition (filters and partial aggregation shrink what is
# shuffled well below the input).
SPLIT_BYTES = 256 * 1024 * 1024
SHUFFLE_PARTITION_BYTES = 128 * 1024 * 1024
INPUT_BYTES_PER_SHUFFLE_PARTITION = 1024 * 1024 * 1024


def sizing_conf(input_bytes: int, total_cores: int) -> dict[str, str]:
    """Settings sized for an input of ``input_bytes`` on ``total_cores``.

    File splits of 256 MB keep scan tasks few but bounded; the shuffle starts
    with one partition per GB of input (at least two waves of the cluster's
    cores), and adaptive execution coalesces partitions to
    about 128 MB and splits skewed ones."""
    wanted = -(-int(input_bytes) // INPUT_BYTES_PER_SHUFFLE_PARTITION)
    partitions = max(2 * total_cores, wanted)
    return {
        "spark.sql.files.maxPartitionBytes": str(SPLIT_BYTES),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(SHUFFLE_PARTITION_BYTES),
        "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    }


def apply_recommended(builder: SparkSession.Builder) -> SparkSession.Builder:
    """Add the recommended settings to a session builder."""
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    return builder


def checkpoint_folder(spark: SparkSession) -> str | None:
    """The shared checkpoint folder named by the session, if any."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    return spark.sparkContext.getCheckpointDir()


def work_folder(spark: SparkSession, *parts: str) -> str:
    """A path under the session's checkpoint folder for written tables.

    Raises when the session names no checkpoint folder: a job must not fall
    back to a machine-local temporary folder that other executors cannot see.
    """
    root = checkpoint_folder(spark)
    if not root:
        raise RuntimeError(
            "no spark.checkpoint.dir is set; configure shared storage for written tables"
        )
    return "/".join([root.rstrip("/"), "corridorlab", *parts])
