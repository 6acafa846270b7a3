"""Detector operators: valid bus detections and each bus's first one.

Detector files log every vehicle crossing every detector; the reports only
use bus detections at listed stop detectors.  The first detection of a bus
is an aggregation (``min`` over an ordering struct), not a ranked window, so
it combines partially before the shuffle and needs no sort.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Stop detectors of the corridor study, 3000 through 3008.
DEFAULT_STOP_DETECTORS = tuple(range(3000, 3009))
# Vehicle types from 300 on are buses.
BUS_TYPE_MIN = 300


def valid_bus_detections(
    detections: DataFrame,
    detectors: Iterable[int] = DEFAULT_STOP_DETECTORS,
    bus_type_min: int = BUS_TYPE_MIN,
) -> DataFrame:
    """Detections at a listed detector with a real entry time (``-1`` marks a
    vehicle already on the detector) of a bus type."""
    return detections.where(
        F.col("measurem").isin(list(detectors))
        & (F.col("t_entry") > 0)
        & (F.col("vehicle_type") >= bus_type_min)
    )


def first_detections(valid: DataFrame) -> DataFrame:
    """Earliest valid detection per (scenario, run, bus): smallest entry time,
    then smaller detector, then smaller person count with missing counts last."""
    order = F.struct(
        F.col("t_entry").alias("t"),
        F.col("measurem").alias("m"),
        F.col("pers").isNull().alias("pn"),
        F.col("pers").alias("p"),
    )
    return (
        valid.groupBy("scenario", "run_no", "veh_no")
        .agg(F.min(order).alias("_first"))
        .select(
            "scenario",
            "run_no",
            "veh_no",
            F.col("_first.m").cast("int").alias("measurem"),
            F.col("_first.t").cast("double").alias("t_entry"),
            F.col("_first.p").cast("double").alias("pers"),
        )
    )
