"""Intermediate tables of the text operators.

They are written with ``DataFrame.checkpoint()`` to the session's shared
checkpoint folder, so a lost executor costs no more than its own tasks.
"""

from __future__ import annotations

import gc

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Most rows that a table may have to be sent whole to every executor.
BROADCAST_ROWS = 200_000
#: The same for a table of one column of 64-bit numbers.
BROADCAST_IDS = 2_000_000


def stored(table: DataFrame) -> DataFrame:
    """The table, computed once and read from shared storage from here on.

    Spark deletes shuffle files once the JVM has collected the plans they belong
    to, which a driver with memory to spare may not do for half an hour.  The
    plans of earlier steps are collected here, so a job of many steps holds the
    files of one step on disk, not of all."""
    gc.collect()
    table.sparkSession.sparkContext._jvm.System.gc()
    return table.checkpoint()


def broadcast_if_small(table: DataFrame, most: int = BROADCAST_ROWS) -> DataFrame:
    """A stored table, marked for broadcast when it has at most ``most`` rows;
    a larger one is left to a shuffle join."""
    return F.broadcast(table) if table.limit(most + 1).count() <= most else table
