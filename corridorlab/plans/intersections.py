"""Intersection report jobs: delay and level of service of every movement,
approach and intersection, its presentation form, and the checks that
guard it.  Each public function takes ``(spark, folder)`` where ``folder``
holds the study's tables, plus keyword parameters with report defaults.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corridorlab.functions.text import strip_ws
from corridorlab.operators import checks
from corridorlab.operators import intersections as ops
from corridorlab.operators.dimensions import NUMBERED_RUNS, label_timeint
from corridorlab.operators.joins import full_join_on_keys
from corridorlab.plans.common import bins, scenario_pair, study, write_report

DEFAULT_RUNS = ("AVG",)
DEFAULT_LEVELS = (1, None)
REPORT_METRICS = ("qlen", "qlenmax", "vehdelay_all", "los")
SHEET_METRICS = ("qlen", "qlenmax", "vehs_all", "vehdelay_all", "los")
#: Persons that a vehicle of each class carries.
PERSONS = {"car": 1.3, "hgv": 1.3, "bus": 26.5}


def _md(spark, folder, runs=DEFAULT_RUNS, levels=DEFAULT_LEVELS) -> DataFrame:
    t = study(spark, folder)
    return ops.movement_directions(t.movements, t.override_lookup, t.direction_lookup, runs, levels)


def _types(spark, folder) -> DataFrame:
    return ops.node_control_types(study(spark, folder).direction_lookup)


def movement_directions(
    spark: SparkSession, folder: str, runs: Iterable[str] | str = DEFAULT_RUNS, levels=DEFAULT_LEVELS
) -> DataFrame:
    """Filtered node results with parsed, disambiguated and mapped directions."""
    return _md(spark, folder, runs, levels)


def parse_movement_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Node number, from-link and to-link of every distinct movement label."""
    labels = study(spark, folder).movements.select("movement").distinct()
    return ops.parse_movements(labels).select("movement", "node_no", "from_link", "to_link")


def node_control_types(spark: SparkSession, folder: str) -> DataFrame:
    """Control type and delay scale of every node of the direction lookup."""
    return _types(spark, folder)


def intersection_delay(
    spark: SparkSession, folder: str, runs: Iterable[str] | str = DEFAULT_RUNS, levels=DEFAULT_LEVELS
) -> DataFrame:
    """Volume-weighted delay and grade per scenario, run, interval and node."""
    return ops.intersection_delay(_md(spark, folder, runs, levels), _types(spark, folder))


def approach_delay(
    spark: SparkSession, folder: str, runs: Iterable[str] | str = DEFAULT_RUNS, levels=DEFAULT_LEVELS
) -> DataFrame:
    """Volume-weighted delay and grade per approach."""
    return ops.approach_delay(_md(spark, folder, runs, levels), _types(spark, folder))


def movement_delay_share(
    spark: SparkSession, folder: str, runs: Iterable[str] | str = DEFAULT_RUNS, levels=DEFAULT_LEVELS
) -> DataFrame:
    """Each movement's share of its node's and approach's delay total."""
    return ops.movement_delay_share(_md(spark, folder, runs, levels))


def build_intersection_report(
    spark: SparkSession, folder: str, runs: Iterable[str] | str = DEFAULT_RUNS, levels=DEFAULT_LEVELS
) -> DataFrame:
    """The long report as a lazy DataFrame (no checks, nothing written)."""
    t = study(spark, folder)
    md = ops.movement_directions(t.movements, t.override_lookup, t.direction_lookup, runs, levels)
    return _report_from(t, md)


def _report_from(t, md: DataFrame) -> DataFrame:
    stacked = ops.report_levels(md, ops.node_control_types(t.direction_lookup))
    labelled = label_timeint(stacked, bins(t, "hourly"))
    return labelled.select(*ops.REPORT_COLUMNS)


def intersection_report(
    spark: SparkSession,
    folder: str,
    runs: Iterable[str] | str = DEFAULT_RUNS,
    levels=DEFAULT_LEVELS,
    strict_mapping: bool = False,
    out: str | None = None,
) -> DataFrame:
    """Run the input checks, then write and return the long report.

    Fails when a scenario has none of the requested runs or when a node
    direction is still repeated after disambiguation; lists unmapped
    movements (fails instead in strict mode) and warns about stale
    disambiguation rules.  The report is written partitioned by scenario.
    """
    with _checked_movements(study(spark, folder), runs, levels, strict_mapping) as (t, md):
        return write_report(spark, _report_from(t, md), "intersection_report", out, ["scenario"])


@contextmanager
def _checked_movements(t, runs=DEFAULT_RUNS, levels=DEFAULT_LEVELS, strict_mapping: bool = False):
    """The tables and their filtered movements, once the report's input checks
    have passed.  The movements feed both the checks and the report and are
    kept meanwhile (a lost block is recomputed from the scan)."""
    md = ops.movement_directions(t.movements, t.override_lookup, t.direction_lookup, runs, levels).persist()
    rules = []
    if not (isinstance(runs, str) and runs == NUMBERED_RUNS):
        run_list = [runs] if isinstance(runs, str) else list(runs)
        missing = checks.runs_present(t.movements, run_list)
        rules.append((missing.where(~F.col("scenario_has_any")), "scenario without requested runs", "error"))
    rules += [
        (
            checks.unmapped_directions(md),
            "movements without report direction",
            "error" if strict_mapping else "warn",
        ),
        (
            checks.overrides_unmatched(t.movements, t.override_lookup, runs, levels),
            "override rows matching no movement",
            "warn",
        ),
        (checks.repeated_directions(md), "repeated node directions", "error"),
    ]
    try:
        checks.enforce_all(rules)
        yield t, md
    finally:
        md.unpersist()


def checked_intersection_report(
    spark: SparkSession, folder: str, runs: Iterable[str] | str = DEFAULT_RUNS, levels=DEFAULT_LEVELS
) -> DataFrame:
    """The long report, not written, after the input checks have passed."""
    with _checked_movements(study(spark, folder), runs, levels) as (t, md):
        return _report_from(t, md)


WIDE_KEYS = (
    "scenario",
    "simrun",
    "node_no",
    "node_type",
    "level",
    "main_dir",
    "direction_results",
    "from_link",
    "to_link",
)


def pivot_intersection_report(
    report: DataFrame, labels: list[tuple[int, str]], metrics: Sequence[str] = REPORT_METRICS
) -> DataFrame:
    """One row per report key, one column per (interval ``hN``, metric).

    A single aggregation does the pivot: each cell takes the value of the
    row with that label, and a key holding two rows for one label raises
    inside the job instead of returning a silently chosen value.
    """
    aggs = []
    for ordinal, label in labels:
        hit = F.col("interval_label") == F.lit(label)
        dup = F.count(F.when(hit, F.lit(1))) > 1
        for m in metrics:
            value = F.max(F.when(hit, F.col(m)))
            cell = F.when(
                dup, F.raise_error(F.lit(f"repeated report key for interval {label}"))
            ).otherwise(value)
            aggs.append(cell.alias(f"h{ordinal}_{m}"))
    grouped = report.groupBy(*[F.col(k) for k in WIDE_KEYS]).agg(*aggs)
    return grouped.select(
        *WIDE_KEYS,
        *[
            F.col(f"h{o}_{m}").cast("string" if m == "los" else "double").alias(f"h{o}_{m}")
            for o, _ in labels
            for m in metrics
        ],
    )


def intersection_report_wide(
    spark: SparkSession,
    folder: str,
    runs: Iterable[str] | str = DEFAULT_RUNS,
    levels=DEFAULT_LEVELS,
    out: str | None = None,
) -> DataFrame:
    """Presentation form: one row per movement, approach or intersection and
    one column per hourly interval and metric; written by scenario."""
    t = study(spark, folder)
    scheme_bins = bins(t, "hourly")
    report = checked_intersection_report(spark, t, runs, levels)
    wide = pivot_intersection_report(report, [(b.ord, b.label) for b in scheme_bins])
    return write_report(spark, wide, "intersection_report_wide", out, ["scenario"])


def intersection_report_sheet(
    spark: SparkSession,
    folder: str,
    runs: Iterable[str] | str = DEFAULT_RUNS,
    levels=DEFAULT_LEVELS,
    metrics: Sequence[str] = SHEET_METRICS,
    out: str | None = None,
) -> DataFrame:
    """The presentation form with chosen measures, its rows numbered in reading
    order: by node and approach, right turns, through movements and left turns
    before the approach itself, and the intersection last."""
    if unknown := set(metrics) - set(SHEET_METRICS):
        raise ValueError(f"unknown intersection measures {sorted(unknown)}")
    t = study(spark, folder)
    report = checked_intersection_report(spark, t, runs, levels)
    wide = pivot_intersection_report(report, [(b.ord, b.label) for b in bins(t, "hourly")], metrics)
    letter = F.substring(strip_ws(F.col("direction_results")), 3, 1)
    turn = (
        F.when(F.col("level") == "approach", 4).when(letter == "R", 1).when(letter == "T", 2).when(letter == "L", 3).otherwise(5)
    )
    last = lambda name: F.col(name).asc_nulls_last()
    order = [last("node_no"), last("main_dir"), turn, *map(last, ("direction_results", "from_link", "to_link"))]
    row_no = F.row_number().over(Window.partitionBy("scenario", "simrun").orderBy(*order))
    cells = [c for c in wide.columns if c not in ("scenario", "simrun")]
    sheet = wide.select("scenario", "simrun", row_no.alias("row_no"), *cells)
    return write_report(spark, sheet, "intersection_report_sheet", out, ["scenario"])


def person_delay_by_approach(
    spark: SparkSession,
    folder: str,
    runs: Iterable[str] | str = DEFAULT_RUNS,
    levels=DEFAULT_LEVELS,
    persons: Mapping[str, float] = PERSONS,
) -> DataFrame:
    """Person delay of each approach.  Classes that have vehicles but no
    number of persons are listed in a warning and left out."""
    t = study(spark, folder)
    classes = t.read("movement_class_results").select(
        "scenario", "movementevaluation_simrun", "timeint", "movement", "veh_class", "vehs", "vehdelay"
    )
    unknown = F.col("veh_class").isNull() | ~F.col("veh_class").isin(*persons)
    without = classes.where((F.col("vehs") > 0) & unknown).groupBy("veh_class").agg(F.sum("vehs").alias("vehs"))
    checks.enforce(without, "vehicle classes without persons per vehicle", "warn")
    md = ops.directed_movements(t.movements, t.override_lookup, t.direction_lookup, runs, levels)
    return ops.person_delay(md, classes, persons)


def failing_movements(
    spark: SparkSession, folder: str, runs: Iterable[str] | str = DEFAULT_RUNS, levels=DEFAULT_LEVELS
) -> DataFrame:
    """Movements graded E or F: the deficiency list of each scenario."""
    report = checked_intersection_report(spark, folder, runs, levels)
    return report.where((F.col("level") == "movement") & F.col("los").isin("E", "F")).select(
        "scenario",
        "simrun",
        "timeint",
        "interval_label",
        "node_no",
        "direction_results",
        "from_link",
        "to_link",
        "vehs_all",
        "vehdelay_all",
        "los",
    )


def worst_intersections(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The ``k`` highest-delay intersections per scenario, run and interval.

    Ranking is a window bounded by ``k``; Spark prunes each partition to its
    top ``k`` rows before the shuffle (window group limit)."""
    delay = intersection_delay(spark, folder)
    w = Window.partitionBy("scenario", "simrun", "timeint").orderBy(
        F.col("vehdelay_all").desc_nulls_last(), F.col("node_no").asc_nulls_last()
    )
    return (
        delay.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("scenario", "simrun", "timeint", F.col("rank").cast("int"), "node_no", "vehdelay_all", "los")
    )


def los_distribution(
    spark: SparkSession, folder: str, runs: Iterable[str] | str = DEFAULT_RUNS, levels=DEFAULT_LEVELS
) -> DataFrame:
    """Report rows per grade by scenario, run, interval and level."""
    report = checked_intersection_report(spark, folder, runs, levels)
    return report.groupBy("scenario", "simrun", "timeint", "level", "los").agg(
        F.count("*").alias("rows")
    )


def intersection_run_spread(spark: SparkSession, folder: str) -> DataFrame:
    """Run-to-run spread of intersection delay over the numbered runs."""
    delay = intersection_delay(spark, folder, runs=NUMBERED_RUNS)
    return delay.groupBy("scenario", "timeint", "node_no").agg(
        F.count("*").alias("runs"),
        F.avg("vehdelay_all").alias("mean_delay"),
        F.min("vehdelay_all").alias("min_delay"),
        F.max("vehdelay_all").alias("max_delay"),
        F.stddev_samp("vehdelay_all").alias("std_delay"),
    )


def compare_intersection_delay(delay: DataFrame, base: str, alt: str) -> DataFrame:
    """Two scenarios' intersection delay and grade side by side."""
    keys = ["simrun", "timeint", "node_no"]
    b = delay.where(F.col("scenario") == base).select(
        *keys, F.col("vehdelay_all").alias("base_delay"), F.col("los").alias("base_los")
    )
    a = delay.where(F.col("scenario") == alt).select(
        *keys, F.col("vehdelay_all").alias("alt_delay"), F.col("los").alias("alt_los")
    )
    return full_join_on_keys(b, a, keys).select(
        *keys,
        "base_delay",
        "alt_delay",
        (F.col("alt_delay") - F.col("base_delay")).alias("diff"),
        "base_los",
        "alt_los",
    )


def intersection_delay_delta(
    spark: SparkSession,
    folder: str,
    base: str | None = None,
    alt: str | None = None,
    runs: Iterable[str] | str = DEFAULT_RUNS,
) -> DataFrame:
    """Delay and grade of a base and an alternative scenario side by side.
    Without names, the alphabetically first and last scenarios are compared."""
    if base is None or alt is None:
        first, last = scenario_pair(study(spark, folder).movements)
        base = first if base is None else base
        alt = last if alt is None else alt
    return compare_intersection_delay(intersection_delay(spark, folder, runs), base, alt)


def approach_max_queue(spark: SparkSession, folder: str) -> DataFrame:
    """Longest queues and total volume of each approach."""
    md = _md(spark, folder).where(F.col("main_dir").isNotNull())
    return md.groupBy("scenario", "simrun", "timeint", "node_no", "main_dir").agg(
        F.max("qlen").alias("max_qlen"),
        F.max("qlenmax").alias("max_qlenmax"),
        F.sum("vehs_all").alias("vehs_all"),
        F.count("*").alias("movements"),
    )


def check_runs_present(
    spark: SparkSession, folder: str, runs: Iterable[str] = DEFAULT_RUNS
) -> DataFrame:
    """Requested runs missing from each scenario's node results."""
    return checks.runs_present(study(spark, folder).movements, runs)


def check_overrides_match(spark: SparkSession, folder: str) -> DataFrame:
    """Override rows that match no filtered movement."""
    t = study(spark, folder)
    return checks.overrides_unmatched(t.movements, t.override_lookup, DEFAULT_RUNS, DEFAULT_LEVELS)


def check_unique_directions(
    spark: SparkSession, folder: str, runs: Iterable[str] | str = DEFAULT_RUNS, levels=DEFAULT_LEVELS
) -> DataFrame:
    """Node directions still repeated after disambiguation."""
    return checks.repeated_directions(_md(spark, folder, runs, levels))


def check_directions_mapped(
    spark: SparkSession, folder: str, runs: Iterable[str] | str = DEFAULT_RUNS, levels=DEFAULT_LEVELS
) -> DataFrame:
    """Movements whose node and direction have no report direction."""
    return checks.unmapped_directions(_md(spark, folder, runs, levels))


def node_total_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """The simulator's node Total volume against the sum of its movements."""
    m = study(spark, folder).movements
    direction = strip_ws(F.col("movement_direction"))
    is_total = direction.eqNullSafe(F.lit("Total"))
    df = ops.parse_movements(m).select(
        "scenario",
        strip_ws(F.col("movementevaluation_simrun")).alias("simrun"),
        "timeint",
        "node_no",
        is_total.alias("_total"),
        F.col("vehs_all").cast("double").alias("vehs_all"),
    )
    return (
        df.groupBy("scenario", "simrun", "timeint", "node_no")
        .agg(
            F.count(F.when(F.col("_total"), F.lit(1))).alias("totals"),
            F.sum(F.when(F.col("_total"), F.col("vehs_all"))).alias("total_vehs"),
            F.sum(F.when(~F.col("_total"), F.col("vehs_all"))).alias("movement_vehs"),
        )
        .withColumn("diff", F.col("total_vehs") - F.col("movement_vehs"))
    )


def lookup_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Conflicts and repeated keys in the analyst lookups."""
    t = study(spark, folder)
    return checks.lookup_conflicts(t.direction_lookup, t.segment_lookup, t.link_lookup)
