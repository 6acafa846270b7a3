"""Exact order statistics that stay cheap when one group is very large.

``percentile`` keeps, per group, a counter for every distinct value; its
partial buffers from every map task meet in one reducer per group.  Here the
rows are first counted per (group, value) -- a hash aggregation that spreads
a large group over reducers by value and combines partially on the map side
-- and the percentile then runs over distinct values with their counts, so
a group's final merge sees at most its number of distinct values (for travel
times or headways at 0.1 s, a few tens of thousands), whatever its row count.
Means are recombined from the per-value counts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def count_of(value: str) -> Column:
    """Number of non-null values."""
    return F.sum(F.when(F.col(value).isNotNull(), F.col("_rows")))


def mean_of(value: str) -> Column:
    """Mean of the non-null values, weighted by their counts."""
    return F.try_divide(F.sum(F.col(value) * F.col("_rows")), count_of(value))


def percentile_of(value: str, q: float) -> Column:
    """Exact percentile, linear interpolation at q*(n-1) of sorted values."""
    return F.percentile(F.col(value), q, F.col("_rows"))
