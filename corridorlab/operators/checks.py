"""Data-quality checks.  Each returns a DataFrame of violations (empty when
the input is clean); ``enforce`` turns a violation table into an error or a
warning.  Checks aggregate before anything reaches the driver, and
``enforce`` brings back at most a handful of example rows.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corridorlab.functions.text import strip_ws
from corridorlab.operators.detections import BUS_TYPE_MIN
from corridorlab.operators.intersections import parse_movements, filter_movements
from corridorlab.operators.travel_time import persons_of_buses

log = logging.getLogger("corridorlab.checks")

EXAMPLES_SHOWN = 5


class DataCheckError(RuntimeError):
    """Raised when a check that guards a report finds violations."""


def enforce(violations: DataFrame, name: str, mode: str = "error") -> int:
    """Count the violations; raise (``mode='error'``), log (``'warn'``) or
    ignore (``'off'``).  Returns the number of violation rows."""
    if mode == "off":
        return 0
    examples = violations.limit(EXAMPLES_SHOWN + 1).collect()
    if not examples:
        return 0
    n = violations.count() if len(examples) > EXAMPLES_SHOWN else len(examples)
    shown = "; ".join(str(r.asDict()) for r in examples[:EXAMPLES_SHOWN])
    message = f"{name}: {n} violation(s), e.g. {shown}"
    if mode == "error":
        raise DataCheckError(message)
    log.warning(message)
    return n


def enforce_all(rules: list[tuple[DataFrame, str, str]]) -> dict[str, int]:
    """Run several checks in one Spark job: each rule is ``(violations,
    name, mode)``.  A count and one example row per check (as JSON) reach
    the driver; then every ``error`` check with violations raises and
    ``warn`` ones log."""
    active = [(df, name, mode) for df, name, mode in rules if mode != "off"]
    if not active:
        return {}
    examples = None
    for df, name, _ in active:
        tagged = df.select(F.lit(name).alias("check"), F.to_json(F.struct(*df.columns)).alias("row"))
        examples = tagged if examples is None else examples.unionByName(tagged)
    # One aggregation: a count and the smallest example per check, both
    # combined partially, so a check with many violations costs no memory.
    found = examples.groupBy("check").agg(F.count("*").alias("n"), F.min("row").alias("example")).collect()
    counts = {r["check"]: r["n"] for r in found}
    shown = {r["check"]: [r["example"]] for r in found}
    errors = []
    for _, name, mode in active:
        if name not in counts:
            continue
        message = f"{name}: {counts[name]} violation(s), e.g. {'; '.join(shown[name])}"
        if mode == "error":
            errors.append(message)
        else:
            log.warning(message)
    if errors:
        raise DataCheckError(" | ".join(errors))
    return counts


def runs_present(movements: DataFrame, runs: Iterable[str] = ("AVG",)) -> DataFrame:
    """Requested runs missing per scenario, and whether the scenario has any
    of them at all (a scenario with none fails the intersection report)."""
    runs = [str(r) for r in runs]
    present = (
        movements.select("scenario", strip_ws(F.col("movementevaluation_simrun")).alias("simrun"))
        .where(F.col("simrun").isin(runs))
        .groupBy("scenario")
        .agg(F.collect_set("simrun").alias("_have"))
    )
    scenarios = movements.select("scenario").distinct()
    wanted = F.array(*[F.lit(r) for r in runs]) if runs else F.array().cast("array<string>")
    return (
        scenarios.join(present, "scenario", "left")
        .withColumn("_have", F.coalesce(F.col("_have"), F.array().cast("array<string>")))
        .select(
            "scenario",
            F.explode(F.array_except(wanted, F.col("_have"))).alias("simrun"),
            (F.size(F.col("_have")) > 0).alias("scenario_has_any"),
        )
    )


def overrides_unmatched(
    movements: DataFrame,
    overrides: DataFrame,
    runs: Iterable[str] | str = ("AVG",),
    levels: Iterable[int | None] = (1, None),
) -> DataFrame:
    """Override rows matching no filtered movement (trimmed keys, nulls
    matching nulls); repeated override rows are reported each time."""
    keys = (
        parse_movements(filter_movements(movements, runs, levels))
        .select(
            F.col("node_no").alias("k_node"),
            strip_ws(F.col("movement_direction")).alias("k_dir"),
            F.col("from_link").alias("k_from"),
            F.col("to_link").alias("k_to"),
        )
        .distinct()
    )
    rules = overrides.select(
        F.col("node_no").cast("int").alias("node_no"),
        strip_ws(F.col("movement_direction")).alias("movement_direction"),
        strip_ws(F.col("from_link")).alias("from_link"),
        strip_ws(F.col("to_link")).alias("to_link"),
        strip_ws(F.col("movement_direction_unique")).alias("movement_direction_unique"),
    )
    cond = (
        F.col("node_no").eqNullSafe(F.col("k_node"))
        & F.col("movement_direction").eqNullSafe(F.col("k_dir"))
        & F.col("from_link").eqNullSafe(F.col("k_from"))
        & F.col("to_link").eqNullSafe(F.col("k_to"))
    )
    return rules.join(keys, cond, "left_anti")


def repeated_directions(md: DataFrame) -> DataFrame:
    """Unique directions held by more than one row per scenario, run,
    interval and node after disambiguation."""
    keys = ("scenario", "simrun", "timeint", "node_no", "movement_direction_unique")
    return md.groupBy(*keys).agg(F.count("*").alias("rows")).where(F.col("rows") > 1)


def unmapped_directions(md: DataFrame) -> DataFrame:
    """(node, unique direction) pairs with no report direction."""
    return (
        md.where(F.col("direction_results").isNull())
        .groupBy("node_no", "movement_direction_unique")
        .agg(F.count("*").alias("rows"), F.count_distinct("scenario").alias("scenarios"))
    )


def unmapped_segments(traversals: DataFrame, segment_lookup: DataFrame) -> DataFrame:
    """Segments in the records but not in the lookup (null included)."""
    seg = segment_lookup.select(F.col("tt_seg_no").cast("int").alias("_seg")).distinct()
    return (
        traversals.join(seg, F.col("no") == F.col("_seg"), "left_anti")
        .groupBy("scenario", "no")
        .agg(
            F.count("*").alias("rows"),
            F.count_distinct("run_no", "veh").alias("vehicles"),
        )
    )


def occupancy_missing(
    passages: DataFrame, first_bus_detections: DataFrame, bus_type_min: int = BUS_TYPE_MIN
) -> DataFrame:
    """Vehicles whose passages have no person count: buses without a valid
    detection and vehicles without a type.  Passages are counted per vehicle
    before they meet the detections."""
    vtype = F.col("veh_type")
    vehicles = (
        passages.where((vtype >= bus_type_min) | vtype.isNull())
        .groupBy("scenario", "run_no", "veh", "veh_type")
        .agg(F.count("*").alias("rows"))
    )
    return persons_of_buses(vehicles, first_bus_detections, bus_type_min).where(F.col("pers").isNull()).drop("pers")


def off_grid_pieces(profile: DataFrame, eval_len: int = 1000) -> DataFrame:
    """Corridor pieces whose start is not a multiple of ``eval_len`` (or is
    missing)."""
    bad = F.col("st_pt").isNull() | ((F.col("st_pt") % F.lit(eval_len)) != 0)
    return profile.where(bad).groupBy("link", "st_pt", "end_pt").agg(F.count("*").alias("rows"))


def repeated_segment_names(segment_lookup: DataFrame) -> DataFrame:
    """Segment names (trimmed) used by more than one lookup row."""
    name = strip_ws(F.col("tt_seg_name"))
    return (
        segment_lookup.groupBy(name.alias("tt_seg_name"))
        .agg(F.count("*").alias("rows"))
        .where(F.col("rows") > 1)
    )


def lookup_conflicts(
    direction_lookup: DataFrame, segment_lookup: DataFrame, link_lookup: DataFrame
) -> DataFrame:
    """Problems in the analyst lookups, one row each (keys and types compared
    trimmed; node types also case-insensitive)."""
    node = F.col("node_no").cast("string")
    types = (
        direction_lookup.groupBy(node.alias("key"))
        .agg(
            F.count_distinct(F.lower(strip_ws(F.col("node_type")))).alias("_types"),
            F.count("*").alias("rows"),
        )
        .where(F.col("_types") > 1)
        .select(
            F.lit("direction_lookup").alias("lookup"),
            F.lit("conflicting_node_type").alias("problem"),
            "key",
            "rows",
        )
    )
    dup_dir = (
        direction_lookup.groupBy(
            F.concat(node, F.lit("|"), strip_ws(F.col("movement_direction_unique"))).alias("key")
        )
        .agg(F.count("*").alias("rows"))
        .where(F.col("rows") > 1)
        .select(
            F.lit("direction_lookup").alias("lookup"),
            F.lit("duplicate_direction").alias("problem"),
            "key",
            "rows",
        )
    )
    dup_seg = repeated_segment_names(segment_lookup).select(
        F.lit("segment_lookup").alias("lookup"),
        F.lit("duplicate_segment_name").alias("problem"),
        F.col("tt_seg_name").alias("key"),
        "rows",
    )
    dup_link = (
        link_lookup.groupBy(strip_ws(F.col("link").cast("string")).alias("key"))
        .agg(F.count("*").alias("rows"))
        .where(F.col("rows") > 1)
        .select(
            F.lit("link_lookup").alias("lookup"),
            F.lit("duplicate_link").alias("problem"),
            "key",
            "rows",
        )
    )
    return types.unionByName(dup_dir).unionByName(dup_seg).unionByName(dup_link)


def repeated_rows(df: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct rows (over ``columns``, nulls equal) occurring more than once,
    with ``copies``.

    Only a 64-bit hash of each row is shuffled to find hashes seen twice;
    the rows carrying such a hash -- the repeats, plus any hash collisions --
    are then grouped exactly.  Repeats are rare, so the full rows of a large
    table are never shuffled."""
    row_hash = F.xxhash64(*[F.col(c) for c in columns])
    seen_twice = (
        df.select(row_hash.alias("_h"))
        .groupBy("_h")
        .agg(F.count("*").alias("_n"))
        .where(F.col("_n") > 1)
        .select("_h")
    )
    candidates = df.select(*columns).withColumn("_h", row_hash).join(seen_twice, "_h", "left_semi")
    return (
        candidates.groupBy(*columns)
        .agg(F.count("*").alias("copies"))
        .where(F.col("copies") > 1)
    )
