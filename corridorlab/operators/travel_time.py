"""Travel-time operators: passages on report segments, occupancy, per-run
statistics and their average over runs.

``traversal_records`` is the largest table (one row per vehicle and segment
passage).  Passages are first summed up per travel time, which spreads a segment
holding a large share of rows over reducers.  Cars and trucks all carry the same
number of persons and need nothing else; buses are summed up per vehicle too, and
these sums are joined with detector data.  Only then are the sums expanded to the
overlapping classes, and one aggregation gives means, totals and the exact 95th
percentile, which keeps a counter per distinct travel time, not per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corridorlab.functions.grades import FEET_PER_METER, round_half_even_2, space_mean_speed
from corridorlab.operators.detections import BUS_TYPE_MIN
from corridorlab.operators.dimensions import expand_classes
from corridorlab.operators.stats import mean_of, percentile_of

TRAVERSAL_COLUMNS = ("scenario", "run_no", "time", "no", "veh", "veh_type", "trav", "delay", "dist")
RUN_KEYS = ("scenario", "run_no", "timeint", "no", "veh_cls_res")
REPORT_KEYS = ("scenario", "timeint", "no", "veh_cls_res")
METRICS = (
    "avg_trav",
    "avg_speed",
    "q95_trav",
    "avg_veh_delay",
    "avg_pers_delay",
    "tot_veh",
    "tot_pers",
    "avg_dist_ft",
)
DEFAULT_OCCUPANCY = 1.3
#: Passages that a task brings together to trips; it holds them in memory.
TRIP_ROWS_PER_TASK = 1_000_000


def on_report_segments(traversals: DataFrame, segment_lookup: DataFrame) -> DataFrame:
    """Passages whose segment is in the lookup (a semi-join to a small table)."""
    seg = segment_lookup.select(F.col("tt_seg_no").cast("int").alias("_seg"))
    return traversals.join(seg, F.col("no") == F.col("_seg"), "left_semi")


def persons_of_buses(rows: DataFrame, first_bus_detections: DataFrame, bus_type_min: int = BUS_TYPE_MIN) -> DataFrame:
    """Add ``pers``, the count of each bus's first valid detection in the same
    scenario and run; null where there is none."""
    counts = first_bus_detections.select(
        F.col("scenario").alias("_s"), F.col("run_no").alias("_r"), F.col("veh_no").alias("_v"), "pers"
    )
    same = (F.col("scenario") == F.col("_s")) & (F.col("run_no") == F.col("_r")) & (F.col("veh") == F.col("_v"))
    return rows.join(counts, same & (F.col("veh_type") >= bus_type_min), "left").drop("_s", "_r", "_v")


def attach_occupancy(
    traversals: DataFrame, first_bus_detections: DataFrame, occupancy: float | None, bus_type_min: int = BUS_TYPE_MIN
) -> DataFrame:
    """Add ``dist_ft`` and persons on board ``pers``.

    Cars and trucks (types below ``bus_type_min``) carry the constant ``occupancy``; a bus
    carries the count of its first valid detection in the same scenario and
    run, else null; a missing type gives null.  The two kinds are handled on
    separate branches so only bus passages are shuffled for the join.
    """
    if occupancy is None:
        raise ValueError("an occupancy for cars and trucks is required")
    base = traversals.withColumn("dist_ft", F.col("dist") * F.lit(FEET_PER_METER))
    vtype = F.col("veh_type")
    others = base.where(~(vtype >= bus_type_min) | vtype.isNull()).withColumn(
        "pers", F.when(vtype < bus_type_min, F.lit(float(occupancy))).cast("double")
    )
    return others.unionByName(persons_of_buses(base.where(vtype >= bus_type_min), first_bus_detections, bus_type_min))


TYPE_KEYS = ("scenario", "run_no", "timeint", "no", "veh_type")


def passage_sums(passages: DataFrame, *more: str) -> DataFrame:
    """Passages summed up per vehicle type, travel time and ``more``."""
    feet = F.col("dist") * F.lit(FEET_PER_METER)
    return passages.groupBy(*TYPE_KEYS, "trav", *more).agg(
        F.count("*").alias("_rows"),
        F.sum("delay").alias("_s_delay"),
        F.count("delay").alias("_n_delay"),
        F.sum(feet).alias("_s_dist"),
        F.count(feet).alias("_n_dist"),
    )


def occupied_sums(
    passages: DataFrame, first_bus_detections: DataFrame, occupancy: float | None, bus_type_min: int = BUS_TYPE_MIN
) -> DataFrame:
    """``passage_sums`` with the persons on board of each passage, ``pers``."""
    if occupancy is None:
        raise ValueError("an occupancy for cars and trucks is required")
    vtype = F.col("veh_type")
    cars = passage_sums(passages.where(vtype < bus_type_min)).withColumn("pers", F.lit(float(occupancy)))
    buses = persons_of_buses(passage_sums(passages.where(vtype >= bus_type_min), "veh"), first_bus_detections, bus_type_min)
    return cars.unionByName(buses.drop("veh"))


def run_statistics(sums: DataFrame, members: DataFrame) -> DataFrame:
    """Per (scenario, run, interval, segment, class) statistics from
    ``passage_sums`` with ``pers``; every statistic skips nulls and ``tot_veh``
    counts rows, repeats included.  Classes overlap (a car is in several), so
    the sums, not the passages, are expanded to them."""
    tot_pers = F.sum(F.col("pers") * F.col("_rows"))
    tot_pers_delay = F.sum(F.col("pers") * F.col("_s_delay"))
    return (
        expand_classes(sums, members)
        .groupBy(*RUN_KEYS)
        .agg(
            mean_of("trav").alias("avg_trav"),
            percentile_of("trav", 0.95).alias("q95_trav"),
            F.try_divide(F.sum("_s_delay"), F.sum("_n_delay")).alias("avg_veh_delay"),
            F.try_divide(F.sum("_s_dist"), F.sum("_n_dist")).alias("avg_dist_ft"),
            F.sum("_rows").alias("tot_veh"),
            tot_pers.alias("tot_pers"),
            tot_pers_delay.alias("tot_pers_delay"),
            F.try_divide(tot_pers_delay, tot_pers).alias("avg_pers_delay"),
        )
    )


def class_value_counts(
    passages: DataFrame, members: DataFrame, type_keys: Sequence[str], value: str
) -> DataFrame:
    """Rows counted per (class group, value): counted per vehicle type first,
    then expanded to the classes containing each type and summed, so the
    class overlap multiplies counts, not passages."""
    class_keys = [k for k in type_keys if k != "veh_type"] + ["veh_cls_res"]
    per_type = passages.groupBy(*type_keys, value).agg(F.count("*").alias("_rows"))
    return (
        expand_classes(per_type, members)
        .groupBy(*class_keys, value)
        .agg(F.sum("_rows").alias("_rows"))
    )


def mean_over_runs(by_run: DataFrame) -> DataFrame:
    """Unweighted mean over runs of each per-run metric (a mean of per-run
    values, percentile included), and speed from these means."""
    means = by_run.groupBy(*REPORT_KEYS).agg(
        F.avg("avg_trav").alias("avg_trav"),
        F.avg("q95_trav").alias("q95_trav"),
        F.avg("avg_veh_delay").alias("avg_veh_delay"),
        F.avg("avg_pers_delay").alias("avg_pers_delay"),
        F.avg(F.col("tot_veh").cast("double")).alias("tot_veh"),
        F.avg("tot_pers").alias("tot_pers"),
        F.avg("avg_dist_ft").alias("avg_dist_ft"),
    )
    return means.withColumn("avg_speed", space_mean_speed(F.col("avg_dist_ft"), F.col("avg_trav")))


def rounded(report: DataFrame) -> DataFrame:
    """The report with every metric rounded to 2 places, ties to even."""
    return report.withColumns({m: round_half_even_2(F.col(m)) for m in METRICS if m in report.columns})


def average_runs(by_run: DataFrame) -> DataFrame:
    """``mean_over_runs``, rounded."""
    return rounded(mean_over_runs(by_run)).select(*REPORT_KEYS, *METRICS)


def segment_attributes(segment_lookup: DataFrame) -> DataFrame:
    """Segment number, name, direction and display order from the lookup."""
    return segment_lookup.select(
        F.col("tt_seg_no").cast("int").alias("tt_seg_no"),
        "tt_seg_name",
        "direction",
        F.col("sort_order").cast("int").alias("sort_order"),
    )


def trips(traversals: DataFrame) -> DataFrame:
    """One row per vehicle and run: first and last segment by time (ties by
    smaller segment number), type and time of the first passage, and total
    travel time.  Repeated rows count once."""
    trip = ["scenario", "run_no", "veh"]
    least, n_rows = int(traversals.sparkSession.conf.get("spark.sql.shuffle.partitions")), traversals.count()
    # A number of its own keeps Spark from joining partitions to larger ones.
    tasks = [max(least, -(-n_rows // TRIP_ROWS_PER_TASK))] if n_rows > TRIP_ROWS_PER_TASK else []
    # Spread by trip first, so that neither step below moves rows again.
    rows = traversals.select(*trip, "time", "no", "veh_type", "trav").repartition(*tasks, *trip).distinct()
    first = F.min(F.struct("time", "no", "veh_type"))
    last = F.max(F.struct(F.col("time"), (-F.col("no")).alias("no")))
    return (
        rows.groupBy(*trip)
        .agg(first.alias("_first"), last.alias("_last"), F.sum("trav").alias("trav"))
        .select(*trip, "_first.time", "_first.veh_type", F.col("_first.no").alias("from_seg"), (-F.col("_last.no")).alias("to_seg"), "trav")
    )


def corridor_totals(report: DataFrame) -> DataFrame:
    """End-to-end sums of rounded segment values per direction and class."""
    trav = F.sum("avg_trav")
    dist = F.sum("avg_dist_ft")
    return report.groupBy("scenario", "timeint", "direction", "veh_cls_res").agg(
        F.count("*").alias("segments"),
        trav.alias("corridor_trav"),
        F.sum("avg_veh_delay").alias("corridor_delay"),
        dist.alias("corridor_dist_ft"),
        round_half_even_2(space_mean_speed(dist, trav)).alias("corridor_speed"),
    )


def class_cells(classes: list[str], metrics=METRICS) -> list[Column]:
    """Conditional aggregates turning one row per class into ``C__M`` columns."""
    return [
        F.max(F.when(F.col("veh_cls_res") == F.lit(c), F.col(m))).cast("double").alias(f"{c}__{m}")
        for c in classes
        for m in metrics
    ]


def unpivot_classes(wide: DataFrame, keys: list[str], classes: list[str], metrics=METRICS) -> DataFrame:
    """Turn ``C__M`` columns back into one row per class; a class whose
    metrics are all null gives no row (the inverse of ``class_cells``)."""
    entries = [
        F.struct(F.lit(c).alias("veh_cls_res"), *[F.col(f"{c}__{m}").alias(m) for m in metrics])
        for c in classes
    ]
    long = wide.select(*keys, F.inline(F.array(*entries)))
    has_value = F.lit(False)
    for m in metrics:
        has_value = has_value | F.col(m).isNotNull()
    return long.where(has_value)
