"""Level of service (LOS) grades and traffic measures as Column functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Upper delay bounds in seconds for grades A to E; above the last bound is F.
SIGNALIZED_BOUNDS = (10.0, 20.0, 35.0, 55.0, 80.0)
STOP_CONTROLLED_BOUNDS = (10.0, 15.0, 25.0, 35.0, 50.0)

# Delay scale of each normalized control type; other types get no grade.
SCALE_OF_NODE_TYPE = {"signalized": "signalized", "twsc": "twsc"}
BOUNDS_OF_SCALE = {"signalized": SIGNALIZED_BOUNDS, "twsc": STOP_CONTROLLED_BOUNDS}

FEET_PER_METER = 3.28084
FEET_PER_MILE = 5280.0
# Feet per second in one mile per hour, as used by the speed reports.
FPS_PER_MPH = 1.47


def _missing(delay: Column) -> Column:
    return delay.isNull() | F.isnan(delay)


def los_on_bounds(delay: Column, bounds: tuple[float, ...]) -> Column:
    """Grade a delay: ``<= bounds[0]`` is A ... above the last bound is F.
    A missing delay (null or NaN) grades ``''``."""
    grade = F.when(_missing(delay), F.lit(""))
    for letter, bound in zip("ABCDE", bounds):
        grade = grade.when(delay <= bound, F.lit(letter))
    return grade.otherwise(F.lit("F"))


def los_signalized(delay: Column) -> Column:
    """Grade on the signalized scale: <=10 A, <=20 B, <=35 C, <=55 D, <=80 E, above F."""
    return los_on_bounds(delay, SIGNALIZED_BOUNDS)


def los_stop_controlled(delay: Column) -> Column:
    """Grade on the two-way-stop scale: <=10 A, <=15 B, <=25 C, <=35 D, <=50 E, above F."""
    return los_on_bounds(delay, STOP_CONTROLLED_BOUNDS)


def los_by_scale(delay: Column, scale: Column) -> Column:
    """Grade on the node's scale; a null or unknown scale gives null."""
    out = None
    for name, bounds in BOUNDS_OF_SCALE.items():
        branch = los_on_bounds(delay, bounds)
        out = F.when(scale == name, branch) if out is None else out.when(scale == name, branch)
    return out


def scale_of_type(node_type: Column) -> Column:
    """Delay scale of a normalized control type; other types give null."""
    out = None
    for t, s in SCALE_OF_NODE_TYPE.items():
        out = F.when(node_type == t, F.lit(s)) if out is None else out.when(node_type == t, F.lit(s))
    return out


def round_half_even_2(x: Column) -> Column:
    """Round to 2 places, ties to even on the scaled double (1.015 -> 1.01)."""
    return F.rint(x * 100.0) / 100.0


def space_mean_speed(dist_ft: Column, trav_s: Column) -> Column:
    """Speed in mph from mean distance (ft) and mean travel time (s); null when
    the time is 0 or missing."""
    return F.try_divide(F.try_divide(dist_ft, trav_s), F.lit(FPS_PER_MPH))
