"""Report dimensions: time intervals, vehicle classes, run selection.

Times find their interval by a range join on cells: intervals are cut at the
borders of cells of equal width, and a time looks only at the pieces in its own
cell.  That makes it an equi-join, as for classes, and Spark broadcasts the small
side after checking its size.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from heapq import heappop, heappush
from math import floor

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corridorlab.functions.text import numbered_run, strip_ws

NUMBERED_RUNS = "numbered"
_LABELS = ("timeint", "interval_label", "interval_ord")


@dataclass(frozen=True)
class IntervalBin:
    """One report interval: label, ordinal and bounds ``[lo, hi)`` in seconds."""

    timeint: str
    lo: float
    hi: float
    label: str
    ord: int


def interval_bins(intervals: DataFrame, scheme: str) -> list[IntervalBin]:
    """The bins of one scheme in ``ord`` order."""
    rows = intervals.where(F.col("scheme") == scheme).select("timeint", "lo", "hi", "label", "ord").orderBy("ord", "lo").collect()
    return [IntervalBin(r["timeint"], float(r["lo"]), float(r["hi"]), r["label"], int(r["ord"])) for r in rows]


def _disjoint(bins: Sequence[IntervalBin]) -> Iterator[tuple[float, float, IntervalBin]]:
    """``(lo, hi, bin)`` pieces that do not overlap: where bins do, the first of
    them has the piece."""
    begins: dict[float, list[int]] = {}
    for at, b in enumerate(bins):
        begins.setdefault(b.lo, []).append(at)
    borders = sorted({x for b in bins for x in (b.lo, b.hi)})
    open_bins: list[int] = []
    for lo, hi in zip(borders, borders[1:]):
        for at in begins.get(lo, ()):
            heappush(open_bins, at)
        while open_bins and bins[open_bins[0]].hi <= lo:
            heappop(open_bins)
        if open_bins:
            yield lo, hi, bins[open_bins[0]]


def _cells(bins: Sequence[IntervalBin], width: float) -> pa.Table:
    """A row for every cell of ``width`` that a piece of a bin reaches into."""
    rows = [
        (cell, lo, hi, b.timeint, b.label, b.ord)
        for lo, hi, b in _disjoint(bins)
        for cell in range(floor(lo / width), floor(hi / width) + 1)
    ]
    kinds = [pa.int64(), pa.float64(), pa.float64(), pa.string(), pa.string(), pa.int32()]
    columns = zip(*rows) if rows else [()] * len(kinds)
    return pa.table([pa.array(c, k) for c, k in zip(columns, kinds)], names=["_cell", "_lo", "_hi", *_LABELS])


def bin_time(df: DataFrame, time_col: str, bins: Sequence[IntervalBin]) -> DataFrame:
    """Add ``timeint``, ``interval_label``, ``interval_ord`` for ``lo <= t < hi``.

    A time in no bin (or a null time) gets nulls and the row stays.  Bins may
    have different widths; the first matching bin in ``ord`` order wins.
    """
    t = F.col(time_col).cast("double")
    # Bins of this width on average reach into three cells each at most.
    width = sum(b.hi - b.lo for b in bins) / len(bins) if bins else 1.0
    cells = df.sparkSession.createDataFrame(_cells(bins, width if width > 0 else 1.0))
    inside = (F.floor(t / F.lit(width)) == F.col("_cell")) & (t >= F.col("_lo")) & (t < F.col("_hi"))
    return df.drop(*_LABELS).join(cells, inside, "left").drop("_cell", "_lo", "_hi")


def label_timeint(df: DataFrame, bins: Sequence[IntervalBin], timeint_col: str = "timeint") -> DataFrame:
    """Add ``interval_label`` and ``interval_ord`` of an exported ``"lo-hi"``
    interval string (trimmed); an unlisted interval gives nulls."""
    firsts = {b.timeint: b for b in reversed(bins)}
    columns = [list(firsts), [b.label for b in firsts.values()], [b.ord for b in firsts.values()]]
    kinds = [pa.string(), pa.string(), pa.int32()]
    names = ["_timeint", *_LABELS[1:]]
    labels = df.sparkSession.createDataFrame(pa.table([pa.array(c, k) for c, k in zip(columns, kinds)], names=names))
    return df.drop(*_LABELS[1:]).join(labels, strip_ws(F.col(timeint_col)) == F.col("_timeint"), "left").drop("_timeint")


def class_members(classes: DataFrame, purpose: str) -> DataFrame:
    """``(veh_cls_res, veh_type)`` pairs of one purpose, each pair once."""
    return (
        classes.where(F.col("purpose") == purpose)
        .select("veh_cls_res", F.col("veh_type").cast("int").alias("veh_type"))
        .distinct()
    )


def expand_classes(df: DataFrame, members: DataFrame, type_col: str = "veh_type") -> DataFrame:
    """Join every row to each class containing its type.  Classes overlap, so
    a row can appear once per class on purpose; a row in no class is dropped."""
    m = members.withColumnRenamed("veh_type", "_cls_type")
    return df.join(m, F.col(type_col) == F.col("_cls_type"), "inner").drop("_cls_type")


def select_runs(df: DataFrame, simrun_col: str, runs: Iterable[str] | str) -> DataFrame:
    """Keep rows whose trimmed run id is listed (compared as text) and expose
    it as ``simrun``.  ``runs='numbered'`` keeps every run made only of digits;
    exported summaries such as ``AVG`` are then ignored, never recomputed."""
    simrun = strip_ws(F.col(simrun_col))
    df = df.withColumn("simrun", simrun)
    if isinstance(runs, str) and runs == NUMBERED_RUNS:
        return df.where(numbered_run(F.col("simrun")).isNotNull())
    if isinstance(runs, str):
        runs = [runs]
    return df.where(F.col("simrun").isin([str(r) for r in runs]))
