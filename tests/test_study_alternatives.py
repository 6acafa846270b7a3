"""Effects of alternatives, bunching of buses, experienced travel time and the overview of a study."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from corridorlab.plans import travel_time
from corridorlab.plans.common import study
from corridorlab.sources.tables import StudyTables

PROFILE = "scenario string, simrun string, direction string, timeint string, interval_label string, link_order int, link int, st_pt int, end_pt int, length_mi double, speed_1020 double"


def test_effects_compare_runs_in_pairs(spark):
    rows = [("a", 1, 100.0), ("a", 2, 90.0), ("a", 3, None), ("b", 1, 90.0), ("b", 2, 78.0), ("b", 3, 5.0), ("c", 2, 91.0), ("d", 4, 9.0)]
    by_run = spark.createDataFrame([(s, r, "i", 7, x) for s, r, x in rows], "scenario string, run_no int, timeint string, no int, avg_trav double")
    found = {r.scenario: r for r in travel_time.paired_effects(by_run, "a", most_runs=4).collect()}
    assert set(found) == {"b", "c"}
    assert (found["b"].pairs, found["b"].base_trav, found["b"].alt_trav, found["b"].diff) == (2, 95, 84, -11)
    assert found["b"].half_width == pytest.approx(12.7062, abs=1e-4) and found["b"].significant is False
    assert (found["c"].pairs, found["c"].diff, found["c"].half_width, found["c"].significant) == (1, 1, None, None)


def test_effects_use_the_latest_delivery(spark, sf0001):
    t = StudyTables(spark, sf0001)
    latest = {r.scenario: r.d for r in t.study_evaluations.where("kind = 'delivery'").groupBy("scenario").agg(F.max("delivery").alias("d")).collect()}
    kept = travel_time.latest_study_passages(t)
    expected = [r for r in t.study_traversals.select("scenario", "delivery").collect() if latest.get(r.scenario) == r.delivery]
    assert kept.count() == len(expected) < t.study_traversals.count()
    effects = travel_time.alternative_effects(spark, t).collect()
    assert min(r.scenario for r in expected) not in {r.scenario for r in effects} and effects


def _drive(pieces, ordered, depart):
    """Seconds to the end, one piece and interval at a time."""
    now = float(depart)
    for miles, speeds in pieces:
        while miles > 0:
            at = next((b for b in ordered if b.lo <= now < b.hi), None)
            speed = speeds.get(at.timeint) if at else None
            if not speed or speed <= 0:
                return None
            reach = (at.hi - now) * speed / 3600
            now, miles = (now + miles * 3600 / speed, 0) if reach >= miles else (at.hi, miles - reach)
    return now - depart
