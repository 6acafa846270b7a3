"""Intersection operators: movement directions, delay roll-ups and grades.

Node results arrive one row per (scenario, run, interval, turning movement).
The report rolls them up movement -> approach -> intersection with
volume-weighted delay and grades every level on its node's delay scale.
All lookups joined here are analyst sheets of a few hundred rows; the joins
are equi-joins (null-safe where keys may be missing) that Spark broadcasts
after checking their size.  The only shuffles are the roll-up aggregations,
which combine partially before the exchange, so a node that holds most rows
still leaves every task with one small partial row per group.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corridorlab.functions.grades import los_by_scale, scale_of_type
from corridorlab.functions.text import (
    approach_of,
    movement_links,
    movement_node_no,
    squeeze_ws,
    strip_ws,
)
from corridorlab.operators.dimensions import select_runs
from corridorlab.operators.joins import null_safe_join

MEASURES = ("qlen", "qlenmax", "vehs_all", "vehdelay_all")
GROUP_KEYS = ("scenario", "simrun", "timeint", "node_no")


def parse_movements(df: DataFrame, movement_col: str = "movement") -> DataFrame:
    """Add ``node_no``, ``from_link`` and ``to_link`` parsed from the label."""
    from_link, to_link = movement_links(F.col(movement_col))
    return df.withColumns(
        {"node_no": movement_node_no(F.col(movement_col)), "from_link": from_link, "to_link": to_link}
    )


def filter_movements(
    movements: DataFrame,
    runs: Iterable[str] | str = ("AVG",),
    levels: Iterable[int | None] = (1, None),
) -> DataFrame:
    """Requested runs, arterial link levels (``None`` in ``levels`` keeps
    missing levels) and no simulator ``Total`` rows (a null direction stays)."""
    df = select_runs(movements, "movementevaluation_simrun", runs)
    levels = list(levels)
    wanted = [lv for lv in levels if lv is not None]
    level = F.col("movement_fromlink_level")
    keep = level.isin(wanted) if wanted else F.lit(False)
    if any(lv is None for lv in levels):
        keep = keep | level.isNull()
    direction = strip_ws(F.col("movement_direction"))
    return df.where(keep).where(~direction.eqNullSafe(F.lit("Total")))


def override_rules(overrides: DataFrame) -> DataFrame:
    """Trimmed override keys, one rule per key (the smallest name if a key
    is listed twice), so the disambiguation join never multiplies rows."""
    return (
        overrides.select(
            F.col("node_no").cast("int").alias("o_node_no"),
            strip_ws(F.col("movement_direction")).alias("o_direction"),
            strip_ws(F.col("from_link")).alias("o_from"),
            strip_ws(F.col("to_link")).alias("o_to"),
            strip_ws(F.col("movement_direction_unique")).alias("o_unique"),
        )
        .groupBy("o_node_no", "o_direction", "o_from", "o_to")
        .agg(F.min("o_unique").alias("o_unique"))
    )


def report_directions(direction_lookup: DataFrame) -> DataFrame:
    """One report direction per (node, unique direction): the lookup row with
    the smallest ``row_order``."""
    return direction_lookup.groupBy(
        F.col("node_no").cast("int").alias("d_node_no"),
        strip_ws(F.col("movement_direction_unique")).alias("d_unique"),
    ).agg(
        F.min_by(strip_ws(F.col("direction_results")), F.col("row_order")).alias("direction_results")
    )


def node_control_types(direction_lookup: DataFrame) -> DataFrame:
    """Control type of each node from its first lookup row, its delay scale,
    and how many distinct normalized types its rows carry."""
    node_type = F.lower(squeeze_ws(F.col("node_type")))
    return (
        direction_lookup.withColumn("_type", node_type)
        .groupBy(F.col("node_no").cast("int").alias("node_no"))
        .agg(
            F.min_by(F.col("_type"), F.col("row_order")).alias("node_type"),
            F.count_distinct(F.col("_type")).alias("distinct_types"),
        )
        .withColumn("scale", scale_of_type(F.col("node_type")))
        .select("node_no", "node_type", "scale", "distinct_types")
    )


def directed_movements(
    movements: DataFrame,
    overrides: DataFrame,
    direction_lookup: DataFrame,
    runs: Iterable[str] | str = ("AVG",),
    levels: Iterable[int | None] = (1, None),
) -> DataFrame:
    """Filtered movements, all their columns, with disambiguated directions,
    report directions and approaches; one row per kept input row."""
    df = parse_movements(filter_movements(movements, runs, levels))
    df = df.withColumn("_direction", strip_ws(F.col("movement_direction")))
    rules = override_rules(overrides)
    cond = (
        F.col("node_no").eqNullSafe(F.col("o_node_no"))
        & F.col("_direction").eqNullSafe(F.col("o_direction"))
        & F.col("from_link").eqNullSafe(F.col("o_from"))
        & F.col("to_link").eqNullSafe(F.col("o_to"))
    )
    df = df.join(rules, cond, "left").withColumn(
        "movement_direction_unique", F.coalesce(F.col("o_unique"), F.col("_direction"))
    )
    dirs = report_directions(direction_lookup)
    return df.join(
        dirs,
        (F.col("node_no") == F.col("d_node_no"))
        & (F.col("movement_direction_unique") == F.col("d_unique")),
        "left",
    ).withColumn("main_dir", approach_of(F.col("direction_results")))


def movement_directions(
    movements: DataFrame,
    overrides: DataFrame,
    direction_lookup: DataFrame,
    runs: Iterable[str] | str = ("AVG",),
    levels: Iterable[int | None] = (1, None),
) -> DataFrame:
    """The columns of ``directed_movements`` that the reports use."""
    return directed_movements(movements, overrides, direction_lookup, runs, levels).select(
        "scenario",
        "simrun",
        "timeint",
        "movement",
        "node_no",
        "movement_direction",
        "from_link",
        "to_link",
        "movement_direction_unique",
        "direction_results",
        "main_dir",
        *[F.col(m).cast("double").alias(m) for m in MEASURES],
    )


def person_delay(movements: DataFrame, classes: DataFrame, persons: Mapping[str, float]) -> DataFrame:
    """Persons and person-seconds of delay per approach.  ``classes`` has the
    volume and delay of each movement per vehicle class; classes that
    ``persons`` (per vehicle) lacks do not count."""
    carried = F.create_map(*[F.lit(x) for pair in persons.items() for x in (pair[0], float(pair[1]))])
    riders = F.col("vehs") * carried[F.col("veh_class")]
    rows = movements.where(F.col("main_dir").isNotNull()).join(
        classes, ["scenario", "movementevaluation_simrun", "timeint", "movement"], "left"
    )
    return (
        rows.groupBy(*GROUP_KEYS, "main_dir")
        .agg(
            F.coalesce(F.sum(riders), F.lit(0.0)).alias("tot_pers"),
            F.coalesce(F.sum(riders * F.col("vehdelay")), F.lit(0.0)).alias("tot_pers_delay"),
        )
        .withColumn("avg_pers_delay", F.try_divide("tot_pers_delay", "tot_pers"))
    )


def _weighted_delay_aggs() -> list[Column]:
    vehs = F.col("vehs_all")
    weighted = vehs * F.coalesce(F.col("vehdelay_all"), F.lit(0.0))
    total = F.sum(vehs)
    return [
        total.alias("vehs_all"),
        F.coalesce(F.try_divide(F.sum(weighted), total), F.lit(0.0)).alias("vehdelay_all"),
    ]


def grade(df: DataFrame, node_types: DataFrame, delay_col: str = "vehdelay_all") -> DataFrame:
    """Add ``node_type`` and ``los`` on the node's delay scale (a null scale
    gives null, a missing delay gives ``''``) with one lookup join."""
    types = node_types.select(
        F.col("node_no").alias("_t_node"), F.col("node_type"), F.col("scale").alias("_scale")
    )
    return (
        df.join(types, F.col("node_no") == F.col("_t_node"), "left")
        .withColumn("los", los_by_scale(F.col(delay_col), F.col("_scale")))
        .drop("_t_node", "_scale")
    )


def node_totals(md: DataFrame) -> DataFrame:
    """Ungraded volume-weighted delay per (scenario, run, interval, node)."""
    return md.groupBy(*GROUP_KEYS).agg(*_weighted_delay_aggs())


def approach_totals(md: DataFrame) -> DataFrame:
    """Ungraded volume-weighted delay per approach (rows with a main_dir)."""
    keys = (*GROUP_KEYS, "main_dir")
    return md.where(F.col("main_dir").isNotNull()).groupBy(*keys).agg(*_weighted_delay_aggs())


def intersection_delay(md: DataFrame, node_types: DataFrame) -> DataFrame:
    """Volume-weighted delay per (scenario, run, interval, node).  Vehicles
    with a missing delay stay in the denominator; no volume gives 0."""
    return grade(node_totals(md), node_types).select(*GROUP_KEYS, "vehs_all", "vehdelay_all", "los")


def approach_delay(md: DataFrame, node_types: DataFrame) -> DataFrame:
    """As ``intersection_delay`` per approach; movements without an approach
    count toward no approach."""
    return grade(approach_totals(md), node_types).select(
        *GROUP_KEYS, "main_dir", "vehs_all", "vehdelay_all", "los"
    )


def movement_delay_share(md: DataFrame) -> DataFrame:
    """Each movement's vehicle-delay contribution and its share of the node
    and approach totals.  Group volumes are aggregated (partially combined,
    so a node holding most rows stays cheap) and joined back null-safely."""
    node_vehs = md.groupBy(*GROUP_KEYS).agg(F.sum("vehs_all").alias("node_vehs"))
    appr_vehs = (
        md.where(F.col("main_dir").isNotNull())
        .groupBy(*GROUP_KEYS, "main_dir")
        .agg(F.sum("vehs_all").alias("approach_vehs"))
    )
    contribution = F.coalesce(F.col("vehs_all") * F.col("vehdelay_all"), F.lit(0.0))
    joined = null_safe_join(md, node_vehs, list(GROUP_KEYS), "left")
    joined = null_safe_join(joined, appr_vehs, [*GROUP_KEYS, "main_dir"], "left")
    return (
        joined.withColumn("contribution", contribution)
        .withColumn("node_share", F.try_divide(F.col("contribution"), F.col("node_vehs")))
        .withColumn("approach_share", F.try_divide(F.col("contribution"), F.col("approach_vehs")))
        .select(
            *GROUP_KEYS,
            "movement",
            "main_dir",
            "direction_results",
            "node_vehs",
            "approach_vehs",
            "contribution",
            "node_share",
            "approach_share",
        )
    )


REPORT_COLUMNS = (
    "scenario",
    "simrun",
    "timeint",
    "interval_label",
    "interval_ord",
    "node_no",
    "node_type",
    "level",
    "main_dir",
    "direction_results",
    "from_link",
    "to_link",
    "qlen",
    "qlenmax",
    "vehs_all",
    "vehdelay_all",
    "los",
)


def report_levels(md: DataFrame, node_types: DataFrame) -> DataFrame:
    """Movement, approach and intersection rows stacked by name, each with its
    node type and grade; summary rows carry null queues and links."""
    movements = md.where(F.col("direction_results").isNotNull()).select(
        *GROUP_KEYS,
        F.lit("movement").alias("level"),
        "main_dir",
        "direction_results",
        "from_link",
        "to_link",
        *MEASURES,
    )
    approaches = approach_totals(md).select(
        *GROUP_KEYS,
        F.lit("approach").alias("level"),
        "main_dir",
        F.col("main_dir").alias("direction_results"),
        "vehs_all",
        "vehdelay_all",
    )
    nodes = node_totals(md).select(
        *GROUP_KEYS,
        F.lit("intersection").alias("level"),
        F.lit(None).cast("string").alias("main_dir"),
        F.lit("Intersection").alias("direction_results"),
        "vehs_all",
        "vehdelay_all",
    )
    stacked = movements.unionByName(approaches, allowMissingColumns=True).unionByName(
        nodes, allowMissingColumns=True
    )
    return grade(stacked, node_types)
