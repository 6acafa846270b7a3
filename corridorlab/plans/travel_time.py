"""Travel-time report jobs: passages binned to report intervals, person
occupancy, per-run statistics, the cross-run report in long and wide form,
matrices per class and direction, reliability, and data-quality profiles.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corridorlab.functions.student import student_quantile
from corridorlab.operators import checks
from corridorlab.operators import travel_time as tt
from corridorlab.operators.detections import (
    BUS_TYPE_MIN,
    DEFAULT_STOP_DETECTORS,
    first_detections,
    valid_bus_detections,
)
from corridorlab.operators.dimensions import (
    bin_time,
    class_members,
    expand_classes,
    label_timeint,
)
from corridorlab.operators.joins import full_join_on_keys
from corridorlab.operators.joins import null_safe_join
from corridorlab.operators.stats import count_of, mean_of, percentile_of
from corridorlab.plans.common import any_not_null, bins, scenario_pair, study, write_report
from corridorlab.sources.tables import StudyTables

# Report classes of the presentation table, in column order.
REPORT_CLASSES = ("car_hgv_bus", "car_hgv", "bus")
REPORT_SCHEME = "quarter_hour"


@dataclass(frozen=True)
class StudySettings:
    """What the travel-time reports take from the study, not from its tables:
    persons in a car or truck, the detectors at stops and the smallest bus type,
    from which persons in buses are counted, the interval scheme, and the
    segments reported (all of the lookup by default).  With
    ``strict_occupancy``, a vehicle without a person count stops every job that
    reports person delay."""

    occupancy: float | None = tt.DEFAULT_OCCUPANCY
    detectors: Sequence[int] = DEFAULT_STOP_DETECTORS
    bus_type_min: int = BUS_TYPE_MIN
    scheme: str = REPORT_SCHEME
    segments: Sequence[int] | None = None
    strict_occupancy: bool = False


DEFAULTS = StudySettings()


def traversal_intervals(spark: SparkSession, folder: str, scheme: str = REPORT_SCHEME) -> DataFrame:
    """Every passage with its labeled interval (null outside all intervals)."""
    t = study(spark, folder)
    return bin_time(t.traversals.select(*tt.TRAVERSAL_COLUMNS), "time", bins(t, scheme))


def bus_first_detections(
    spark: SparkSession, folder: str, detectors: Iterable[int] = DEFAULT_STOP_DETECTORS
) -> DataFrame:
    """Each bus's earliest valid detection and its passenger count."""
    return first_detections(valid_bus_detections(study(spark, folder).detections, detectors))


def _first_detections(t: StudyTables, settings: StudySettings) -> DataFrame:
    return first_detections(valid_bus_detections(t.detections, settings.detectors, settings.bus_type_min))


def _segments(t: StudyTables, segments: Sequence[int] | None) -> DataFrame:
    """Lookup rows of the segments reported."""
    return t.segment_lookup if segments is None else t.segment_lookup.where(F.col("tt_seg_no").isin([int(s) for s in segments]))


def traversal_occupancy(spark: SparkSession, folder: str, settings: StudySettings = DEFAULTS) -> DataFrame:
    """Every passage with its distance in feet and persons on board."""
    t = study(spark, folder)
    passages = t.traversals.select(*tt.TRAVERSAL_COLUMNS)
    return tt.attach_occupancy(passages, _first_detections(t, settings), settings.occupancy, settings.bus_type_min)


def check_occupancy_complete(spark: SparkSession, folder: str, settings: StudySettings = DEFAULTS) -> DataFrame:
    """Vehicles on report segments whose passages have no person count."""
    t = study(spark, folder)
    passages = tt.on_report_segments(t.traversals, _segments(t, settings.segments))
    return checks.occupancy_missing(passages, _first_detections(t, settings), settings.bus_type_min)


def _check(t: StudyTables, settings: StudySettings, occupancy_check: str = "off") -> None:
    """Stop on repeated segment names and, if the study is strict, on vehicles
    without a person count; ``occupancy_check`` says what else to do then."""
    rules = [(checks.repeated_segment_names(t.segment_lookup), "repeated segment names", "error")]
    occupancy_check = "error" if settings.strict_occupancy else occupancy_check
    if occupancy_check != "off":
        rules.append((check_occupancy_complete(t.spark, t, settings), "vehicles without person count", occupancy_check))
    checks.enforce_all(rules)


def travel_time_by_run(spark: SparkSession, folder: str, settings: StudySettings = DEFAULTS) -> DataFrame:
    """Per run, interval, segment and class: travel time, its 95th
    percentile, delay, distance, vehicle count and person delay."""
    t = study(spark, folder)
    if settings.strict_occupancy:
        _check(t, settings)
    return _by_run(t, settings)


def _report_passages(t: StudyTables, scheme: str, segments: Sequence[int] | None = None) -> DataFrame:
    """Passages on report segments inside a report interval."""
    rows = tt.on_report_segments(t.traversals, _segments(t, segments)).select(*tt.TRAVERSAL_COLUMNS)
    return bin_time(rows, "time", bins(t, scheme)).where(F.col("timeint").isNotNull())


def _by_run(t: StudyTables, settings: StudySettings) -> DataFrame:
    passages = _report_passages(t, settings.scheme, settings.segments)
    sums = tt.occupied_sums(passages, _first_detections(t, settings), settings.occupancy, settings.bus_type_min)
    return tt.run_statistics(sums, class_members(t.class_lookup, "travel_time"))


def _vehicles_by_run(t: StudyTables, scheme: str, segments: Sequence[int] | None = None) -> DataFrame:
    """``_by_run`` without persons, which needs no detector data."""
    sums = tt.passage_sums(_report_passages(t, scheme, segments)).withColumn("pers", F.lit(None).cast("double"))
    return tt.run_statistics(sums, class_members(t.class_lookup, "travel_time"))


def _named(t: StudyTables, means: DataFrame, scheme: str, metrics: Sequence[str]) -> DataFrame:
    """Means over runs with the attributes of their segment and interval."""
    joined = means.join(tt.segment_attributes(t.segment_lookup), F.col("no") == F.col("tt_seg_no"))
    return label_timeint(joined, bins(t, scheme)).select(*WIDE_KEYS, "veh_cls_res", *metrics)


def exact_travel_time_report(t: StudyTables, settings: StudySettings, metrics: Sequence[str] = tt.METRICS) -> DataFrame:
    """The long cross-run report, not rounded."""
    return _named(t, tt.mean_over_runs(_by_run(t, settings)), settings.scheme, metrics)


def _report(t: StudyTables, settings: StudySettings, metrics: Sequence[str] = tt.METRICS) -> DataFrame:
    return tt.rounded(exact_travel_time_report(t, settings, metrics))


def build_travel_time_report(spark: SparkSession, folder: str, settings: StudySettings = DEFAULTS) -> DataFrame:
    """The long cross-run report, checked but not written."""
    t = study(spark, folder)
    _check(t, settings)
    return _report(t, settings)


def travel_time_report(
    spark: SparkSession,
    folder: str,
    settings: StudySettings = DEFAULTS,
    occupancy_check: str = "warn",
    metrics: Sequence[str] = tt.METRICS,
    out: str | None = None,
) -> DataFrame:
    """Check the segment lookup and occupancy, then write and return the
    long report with the chosen ``metrics`` (partitioned by scenario)."""
    if unknown := set(metrics) - set(tt.METRICS):
        raise ValueError(f"unknown travel-time metrics {sorted(unknown)}")
    t = study(spark, folder)
    _check(t, settings, occupancy_check)
    return write_report(spark, _report(t, settings, metrics), "travel_time_report", out, ["scenario"])


def record_report(t: StudyTables, settings: StudySettings, out: str | None = None) -> DataFrame:
    """The travel-time report with exact metrics, for records that come
    straight from a delivery.  Writes it rounded, and beside it the vehicles
    that have no person count."""
    missing = write_report(t.spark, check_occupancy_complete(t.spark, t, settings), "vehicles_without_persons", None)
    rules = [(checks.repeated_segment_names(t.segment_lookup), "repeated segment names", "error")]
    rules.append((missing, "vehicles without person count", "error" if settings.strict_occupancy else "warn"))
    checks.enforce_all(rules)
    report = write_report(t.spark, exact_travel_time_report(t, settings), "travel_time_exact", None)
    # Not in a folder for each scenario, as one may have an empty name.
    write_report(t.spark, tt.rounded(report), "travel_time_report", out)
    return report


WIDE_KEYS = (
    "scenario",
    "timeint",
    "interval_label",
    "interval_ord",
    "direction",
    "sort_order",
    "tt_seg_no",
    "tt_seg_name",
)


def travel_time_report_wide(
    spark: SparkSession,
    folder: str,
    classes: Iterable[str] = REPORT_CLASSES,
    settings: StudySettings = DEFAULTS,
    out: str | None = None,
) -> DataFrame:
    """One row per interval and segment, one column per class and metric."""
    report = build_travel_time_report(spark, folder, settings)
    wide = report.groupBy(*WIDE_KEYS).agg(*tt.class_cells(list(classes)))
    return write_report(spark, wide, "travel_time_report_wide", out, ["scenario"])


def segment_time_matrix(
    spark: SparkSession,
    folder: str,
    metric: str = "avg_trav",
    settings: StudySettings = DEFAULTS,
    out: str | None = None,
) -> DataFrame:
    """Segment x interval matrix of one metric per class and direction,
    written as one output per (class, direction)."""
    t = study(spark, folder)
    if metric not in tt.METRICS:
        raise ValueError(f"unknown travel-time metric {metric!r}")
    report = build_travel_time_report(spark, t, settings)
    scheme_bins = bins(t, settings.scheme)
    cells = [
        F.max(F.when(F.col("interval_ord") == F.lit(b.ord), F.col(metric))).cast("double").alias(f"q{b.ord:02d}")
        for b in scheme_bins
    ]
    names = [f"q{b.ord:02d}" for b in scheme_bins]
    matrix = (
        report.groupBy("scenario", "veh_cls_res", "direction", "tt_seg_no", "tt_seg_name", "sort_order")
        .agg(*cells)
        .where(any_not_null(names))
    )
    written = write_report(spark, matrix, f"segment_time_matrix_{metric}", out, ["veh_cls_res", "direction"])
    return written.orderBy("scenario", "veh_cls_res", "direction", F.col("sort_order").desc())


def travel_time_grid(spark: SparkSession, folder: str) -> DataFrame:
    """The report completed to every scenario x interval x lookup segment x
    class, empty cells null.  Each lookup becomes one array that is unfolded on
    the distinct scenarios, so no join enumerates pairs."""
    t = study(spark, folder)
    cells = lambda lookup: lookup.agg(F.collect_list(F.struct(*lookup.columns))).scalar()
    intervals = t.interval_lookup.where(F.col("scheme") == REPORT_SCHEME).select(
        "timeint", F.col("label").alias("interval_label"), F.col("ord").cast("int").alias("interval_ord")
    )
    segments = tt.segment_attributes(t.segment_lookup).select("direction", "sort_order", "tt_seg_no", "tt_seg_name")
    classes = class_members(t.class_lookup, "travel_time").select("veh_cls_res").distinct()
    grid = (
        t.traversals.select("scenario")
        .distinct()
        .select("scenario", F.inline(cells(intervals)))
        .select("*", F.inline(cells(segments)))
        .select("*", F.inline(cells(classes)))
    )
    report = build_travel_time_report(spark, t).select(
        "scenario", "timeint", "tt_seg_no", "veh_cls_res", *tt.METRICS
    )
    return grid.join(report, ["scenario", "timeint", "tt_seg_no", "veh_cls_res"], "left").select(
        "scenario",
        "timeint",
        "interval_label",
        "interval_ord",
        "direction",
        "sort_order",
        "tt_seg_no",
        "tt_seg_name",
        "veh_cls_res",
        *tt.METRICS,
    )


def unmapped_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Segments in the records that the lookup lacks (their rows are dropped
    from the report)."""
    t = study(spark, folder)
    return checks.unmapped_segments(t.traversals, t.segment_lookup)


POOLED_TYPE_KEYS = ("scenario", "timeint", "no", "veh_type")


def _pooled_passages(t: StudyTables, extra: tuple[str, ...] = ()) -> DataFrame:
    """Passages on report segments inside a report interval, all runs."""
    rows = tt.on_report_segments(t.traversals, t.segment_lookup).select(
        "scenario", "time", "no", "veh_type", "trav", *extra
    )
    return bin_time(rows, "time", bins(t, REPORT_SCHEME)).where(F.col("timeint").isNotNull())


def travel_time_reliability(spark: SparkSession, folder: str) -> DataFrame:
    """Pooled mean, exact 95th percentile and buffer index of travel time
    (counted per travel time first; see ``operators.stats``)."""
    t = study(spark, folder)
    keys = ["scenario", "timeint", "no", "veh_cls_res"]
    per_value = tt.class_value_counts(
        _pooled_passages(t), class_members(t.class_lookup, "travel_time"), POOLED_TYPE_KEYS, "trav"
    )
    return (
        per_value.groupBy(*keys)
        .agg(
            F.coalesce(count_of("trav"), F.lit(0)).cast("bigint").alias("n"),
            mean_of("trav").alias("mean_trav"),
            percentile_of("trav", 0.95).alias("q95_trav"),
        )
        .withColumn(
            "buffer_index",
            F.try_divide(F.col("q95_trav") - F.col("mean_trav"), F.col("mean_trav")),
        )
    )


def travel_time_index(spark: SparkSession, folder: str) -> DataFrame:
    """Travel-time index and planning-time index per scenario, interval,
    segment and class, pooled over runs: mean and 95th-percentile travel
    time divided by mean free-flow time, a passage's free-flow time being
    its travel time minus its delay.  Both are null when the mean free-flow
    time is not positive."""
    t = study(spark, folder)
    keys = ["scenario", "timeint", "no", "veh_cls_res"]
    members = class_members(t.class_lookup, "travel_time")
    passages = _pooled_passages(t, extra=("delay",))
    travel = (
        tt.class_value_counts(passages, members, POOLED_TYPE_KEYS, "trav")
        .groupBy(*keys)
        .agg(mean_of("trav").alias("mean_trav"), percentile_of("trav", 0.95).alias("q95_trav"))
    )
    free_flow = F.col("trav") - F.col("delay")
    per_type = passages.groupBy(*POOLED_TYPE_KEYS).agg(
        F.sum(free_flow).alias("_s_ff"), F.count(free_flow).alias("_n_ff")
    )
    free = (
        expand_classes(per_type, members)
        .groupBy(*keys)
        .agg(F.try_divide(F.sum("_s_ff"), F.sum("_n_ff")).alias("mean_free_flow"))
    )
    stats = null_safe_join(travel, free, keys, "left")
    positive = F.col("mean_free_flow") > 0
    return stats.select(
        *keys,
        "mean_trav",
        "q95_trav",
        "mean_free_flow",
        F.when(positive, F.col("mean_trav") / F.col("mean_free_flow")).alias("travel_time_index"),
        F.when(positive, F.col("q95_trav") / F.col("mean_free_flow")).alias("planning_time_index"),
    )


# KLL sketch size: the rank error is about 1.7/k**0.97 of n (0.1% at 2000),
# far inside the 1% the report promises.
QUANTILE_SKETCH_K = 2000


def travel_time_quantiles_approx(spark: SparkSession, folder: str, k: int = QUANTILE_SKETCH_K) -> DataFrame:
    """Approximate median and 95th percentile for very large groups.

    Travel times are sketched per vehicle type (KLL sketches, combined on
    the map side, fixed size per group whatever its rows); the sketches --
    not the passages -- are expanded to the overlapping classes and merged
    per class, then both quantiles are read from the merged sketch."""
    t = study(spark, folder)
    passages = _pooled_passages(t).where(F.col("trav").isNotNull())
    per_type = passages.groupBy(*POOLED_TYPE_KEYS).agg(
        F.kll_sketch_agg_double(F.col("trav").cast("double"), k).alias("_sketch")
    )
    keys = ["scenario", "timeint", "no", "veh_cls_res"]
    per_class = (
        expand_classes(per_type, class_members(t.class_lookup, "travel_time"))
        .groupBy(*keys)
        .agg(F.kll_merge_agg_double("_sketch", k).alias("_sketch"))
    )
    return per_class.select(
        *keys,
        F.kll_sketch_get_n_double("_sketch").cast("bigint").alias("n"),
        F.kll_sketch_get_quantile_double("_sketch", F.lit(0.5)).alias("q50_trav"),
        F.kll_sketch_get_quantile_double("_sketch", F.lit(0.95)).alias("q95_trav"),
    )


def corridor_travel_time(spark: SparkSession, folder: str) -> DataFrame:
    """End-to-end corridor travel time, delay and speed per direction and class."""
    return tt.corridor_totals(build_travel_time_report(spark, folder))


def vehicle_trip_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One row per vehicle and run over all its passages.

    Distinct counts use sets of segments and types, which are bounded by the
    network and the type list, so they combine partially like sums."""
    t = study(spark, folder).traversals
    return t.groupBy("scenario", "run_no", "veh").agg(
        F.min("veh_type").alias("veh_type"),
        F.size(F.collect_set("veh_type")).cast("bigint").alias("types"),
        F.count("*").alias("passages"),
        F.size(F.collect_set("no")).cast("bigint").alias("segments"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
        F.sum("trav").alias("total_trav"),
        F.sum("delay").alias("total_delay"),
    )


def check_repeated_traversals(spark: SparkSession, folder: str) -> DataFrame:
    """Passage rows that occur more than once (nulls equal)."""
    return checks.repeated_rows(study(spark, folder).traversals, list(tt.TRAVERSAL_COLUMNS))


def traversal_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per scenario and run: passages inside and outside the study
    intervals, on unmapped segments and of unclassified types."""
    t = study(spark, folder)
    rows = bin_time(
        t.traversals.select("scenario", "run_no", "time", "no", "veh_type"),
        "time",
        bins(t, REPORT_SCHEME),
    )
    segs = t.segment_lookup.select(F.col("tt_seg_no").cast("int").alias("_seg")).distinct()
    types = (
        class_members(t.class_lookup, "travel_time")
        .select(F.col("veh_type").alias("_type"))
        .distinct()
    )
    rows = rows.join(segs, F.col("no") == F.col("_seg"), "left").join(
        types, F.col("veh_type") == F.col("_type"), "left"
    )
    inside = F.col("timeint").isNotNull()
    return rows.groupBy("scenario", "run_no").agg(
        F.count("*").alias("rows"),
        F.count(F.when(inside, F.lit(1))).alias("in_intervals"),
        F.count(F.when(~inside, F.lit(1))).alias("outside_intervals"),
        F.count(F.when(F.col("_seg").isNull(), F.lit(1))).alias("unmapped_segment"),
        F.count(F.when(F.col("_type").isNull(), F.lit(1))).alias("unclassified"),
    )


def compare_travel_time(report: DataFrame, base: str, alt: str) -> DataFrame:
    """Two scenarios' segment travel time and speed side by side."""
    keys = ["timeint", "tt_seg_no", "veh_cls_res"]
    b = report.where(F.col("scenario") == base).select(
        *keys,
        F.col("tt_seg_name").alias("_bname"),
        F.col("avg_trav").alias("base_trav"),
        F.col("avg_speed").alias("base_speed"),
    )
    a = report.where(F.col("scenario") == alt).select(
        *keys,
        F.col("tt_seg_name").alias("_aname"),
        F.col("avg_trav").alias("alt_trav"),
        F.col("avg_speed").alias("alt_speed"),
    )
    return full_join_on_keys(b, a, keys).select(
        *keys[:2],
        F.coalesce("_bname", "_aname").alias("tt_seg_name"),
        "veh_cls_res",
        "base_trav",
        "alt_trav",
        (F.col("alt_trav") - F.col("base_trav")).alias("diff_trav"),
        "base_speed",
        "alt_speed",
    )


def travel_time_delta(
    spark: SparkSession, folder: str, base: str | None = None, alt: str | None = None
) -> DataFrame:
    """Segment travel time and speed of two scenarios side by side.  Without
    names, the alphabetically first and last scenarios are compared."""
    if base is None or alt is None:
        first, last = scenario_pair(study(spark, folder).traversals)
        base = first if base is None else base
        alt = last if alt is None else alt
    return compare_travel_time(build_travel_time_report(spark, folder), base, alt)


def travel_time_report_long(spark: SparkSession, folder: str) -> DataFrame:
    """The published wide report turned back into one row per vehicle class."""
    return tt.unpivot_classes(travel_time_report_wide(spark, folder), list(WIDE_KEYS), list(REPORT_CLASSES))


VEHICLE_METRICS = ("avg_trav", "avg_speed", "q95_trav", "avg_veh_delay", "tot_veh", "avg_dist_ft")


def vehicle_travel_time_report(
    spark: SparkSession,
    folder: str,
    scheme: str = "hourly",
    segments: Sequence[int] | None = None,
    out: str | None = None,
) -> DataFrame:
    """Travel-time report without person metrics, for studies that have no
    detector data, by the intervals of ``scheme`` and for ``segments`` (all of
    the lookup by default).  The written report is rounded to 2 places; the
    returned one is not."""
    t = study(spark, folder)
    _check(t, DEFAULTS)
    report = _named(t, tt.mean_over_runs(_vehicles_by_run(t, scheme, segments)), scheme, VEHICLE_METRICS)
    report = write_report(spark, report, "vehicle_travel_time_exact", None, ["scenario"])
    rounded = tt.rounded(report)
    write_report(spark, rounded, "vehicle_travel_time_report", out, ["scenario"])
    return report


def corridor_trip_table(spark: SparkSession, folder: str) -> DataFrame:
    """Trips from first to last segment per scenario, hour and vehicle class,
    pooled over runs."""
    t = study(spark, folder)
    trips = bin_time(tt.trips(tt.on_report_segments(t.traversals, t.segment_lookup)), "time", bins(t, "hourly"))
    keys = ["scenario", "timeint", "veh_cls_res", "from_seg", "to_seg"]
    counted = (
        expand_classes(trips.where(F.col("timeint").isNotNull()), class_members(t.class_lookup, "travel_time"))
        .groupBy(*keys)
        .agg(F.count("*").alias("trips"), F.avg("trav").alias("mean_trav"))
    )
    runs = t.traversals.groupBy("scenario").agg(F.size(F.collect_set("run_no")).alias("_runs"))
    return counted.join(runs, "scenario").select(*keys, "trips", (F.col("trips") / F.col("_runs")).alias("trips_per_run"), "mean_trav")


def _student_quantiles(spark: SparkSession, confidence: float, most_runs: int) -> DataFrame:
    """Student's t quantile ``_t`` for the mean of ``_runs`` values, from two on."""
    counts = list(range(2, most_runs + 1))
    quantiles = [student_quantile(confidence, n - 1) for n in counts]
    return spark.createDataFrame(pa.table({"_runs": pa.array(counts, pa.int64()), "_t": pa.array(quantiles, pa.float64())}))


def runs_needed(by_run: DataFrame, most_runs: int, confidence: float = 0.95, error: float = 0.1) -> DataFrame:
    """Runs needed for a mean travel time within ``error`` (relative) at
    ``confidence``, per scenario, interval and segment, from one ``avg_trav``
    for each of at most ``most_runs`` runs."""
    stats = by_run.groupBy("scenario", "timeint", "no").agg(
        F.count("avg_trav").alias("runs"), F.avg("avg_trav").alias("mean_trav"), F.stddev_samp("avg_trav").alias("std_trav")
    )
    quantiles = _student_quantiles(by_run.sparkSession, confidence, most_runs)
    stats = stats.join(quantiles, F.col("runs") == F.col("_runs"), "left")
    ratio = F.try_divide(F.col("_t") * F.col("std_trav"), F.lit(float(error)) * F.col("mean_trav"))
    stats = stats.withColumn("runs_needed", ratio * ratio).drop("_runs", "_t")
    return stats.withColumn("enough", F.col("runs") >= F.col("runs_needed"))


def simulation_runs_needed(
    spark: SparkSession, folder: str, confidence: float = 0.95, error: float = 0.1
) -> DataFrame:
    """Whether each segment and interval was simulated often enough."""
    t = study(spark, folder)
    rows = _vehicles_by_run(t, REPORT_SCHEME).where((F.col("veh_cls_res") == "car_hgv_bus") & F.col("avg_trav").isNotNull())
    most_runs = t.traversals.agg(F.count_distinct("run_no")).first()[0]
    return runs_needed(rows, most_runs, confidence, error)


def latest_study_passages(t: StudyTables) -> DataFrame:
    """Passages of each study alternative's latest delivery.  An alternative
    that its latest delivery left without passages has none."""
    deliveries = t.study_evaluations.where(F.col("kind") == "delivery")
    latest = deliveries.groupBy("scenario").agg(F.max("delivery").alias("delivery"))
    return t.study_traversals.join(latest, ["scenario", "delivery"], "left_semi")


def paired_effects(by_run: DataFrame, base: str | None, most_runs: int, confidence: float = 0.95) -> DataFrame:
    """Change of mean travel time against the scenario ``base``, per scenario,
    interval and segment, from one ``avg_trav`` per run (at most ``most_runs``).

    Runs with the same number share their random demand, so they are compared in
    pairs: that removes the noise both have in common.  A change is significant
    if it exceeds half the width of its confidence interval, which one pair alone
    doesn't have."""
    runs = by_run.where(F.col("avg_trav").isNotNull())
    keys = ["run_no", "timeint", "no"]
    before = runs.where(F.col("scenario") == F.lit(base)).select(*keys, F.col("avg_trav").alias("_base"))
    change = F.col("avg_trav") - F.col("_base")
    effects = (
        runs.where(F.col("scenario") != F.lit(base))
        .join(before, keys)
        .groupBy("scenario", "timeint", "no")
        .agg(
            F.count("*").alias("pairs"),
            F.avg("_base").alias("base_trav"),
            F.avg("avg_trav").alias("alt_trav"),
            F.avg(change).alias("diff"),
            F.stddev_samp(change).alias("_std"),
        )
    )
    quantiles = _student_quantiles(by_run.sparkSession, confidence, most_runs)
    half_width = F.col("_t") * F.col("_std") / F.sqrt("pairs")
    return (
        effects.join(quantiles, F.col("pairs") == F.col("_runs"), "left")
        .withColumn("half_width", half_width)
        .withColumn("significant", F.abs("diff") > F.col("half_width"))
        .drop("_runs", "_t", "_std")
    )


def alternative_effects(
    spark: SparkSession, folder: str, base: str | None = None, confidence: float = 0.95
) -> DataFrame:
    """Which travel-time changes of a study's alternatives are real and which
    are simulation noise, per segment and hour.  The base is the alphabetically
    first alternative unless named."""
    t = study(spark, folder)
    passages = latest_study_passages(t)
    found = passages.agg(F.min("scenario").alias("first"), F.count_distinct("run_no").alias("runs")).first()
    by_run = _vehicles_by_run(t.with_records(passages, t.detections), "hourly")
    return paired_effects(by_run.where(F.col("veh_cls_res") == "car_hgv_bus"), base or found["first"], found["runs"], confidence)
