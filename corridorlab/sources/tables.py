"""Access to a study folder of Parquet tables.

A study folder holds one Parquet dataset per table; ``StudyTables`` reads
them lazily so every plan starts from a plain scan that Catalyst can prune
(column pruning and pushed filters reach the Parquet reader).
"""

from __future__ import annotations

from copy import copy
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

FACT_TABLES = (
    "traversal_records",
    "detector_records",
    "movement_results",
    "link_segment_results",
    "network_results",
    "export_lines",
)
LOOKUP_TABLES = (
    "direction_lookup",
    "movement_override_lookup",
    "segment_lookup",
    "link_lookup",
    "vehicle_class_lookup",
    "interval_lookup",
)


class StudyTables:
    """Lazy handles on the tables of one study folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet")

    def with_records(self, traversals: DataFrame, detections: DataFrame) -> StudyTables:
        """The same tables with other passages and detections."""
        tables = copy(self)
        tables.traversals, tables.detections = traversals, detections
        return tables

    def with_results(self, movements: DataFrame, link_segments: DataFrame, network: DataFrame) -> StudyTables:
        """The same tables with other evaluation results."""
        tables = copy(self)
        tables.movements, tables.link_segments, tables.network = movements, link_segments, network
        return tables

    @cached_property
    def traversals(self) -> DataFrame:
        return self.read("traversal_records")

    @cached_property
    def detections(self) -> DataFrame:
        return self.read("detector_records")

    @cached_property
    def movements(self) -> DataFrame:
        return self.read("movement_results")

    @cached_property
    def link_segments(self) -> DataFrame:
        return self.read("link_segment_results")

    @cached_property
    def network(self) -> DataFrame:
        return self.read("network_results")

    @cached_property
    def export_lines(self) -> DataFrame:
        return self.read("export_lines")

    @cached_property
    def study_traversals(self) -> DataFrame:
        return self.read("study_traversals")

    @cached_property
    def study_evaluations(self) -> DataFrame:
        return self.read("study_evaluations")

    @cached_property
    def direction_lookup(self) -> DataFrame:
        return self.read("direction_lookup")

    @cached_property
    def override_lookup(self) -> DataFrame:
        return self.read("movement_override_lookup")

    @cached_property
    def segment_lookup(self) -> DataFrame:
        return self.read("segment_lookup")

    @cached_property
    def link_lookup(self) -> DataFrame:
        return self.read("link_lookup")

    @cached_property
    def class_lookup(self) -> DataFrame:
        return self.read("vehicle_class_lookup")

    @cached_property
    def interval_lookup(self) -> DataFrame:
        return self.read("interval_lookup")


class ScenarioSubset(StudyTables):
    """The tables of a study restricted to some scenarios.

    Fact tables are semi-joined with ``scenarios`` (one ``scenario`` column;
    a small table Spark broadcasts after checking its size); lookups are
    shared by all scenarios and stay whole."""

    def __init__(self, spark: SparkSession, folder: str, scenarios: DataFrame):
        super().__init__(spark, folder)
        self.scenarios = scenarios.select("scenario")

    def read(self, name: str) -> DataFrame:
        df = super().read(name)
        if name in FACT_TABLES and "scenario" in df.columns:
            return df.join(self.scenarios, "scenario", "left_semi")
        return df
