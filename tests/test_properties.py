"""Property tests: grades never improve as delay grows, interval binning
equals a brute-force lookup, and label parsing round-trips."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from corridorlab.functions.grades import los_signalized, los_stop_controlled
from corridorlab.functions.text import movement_links, movement_node_no, split_link_segment
from corridorlab.operators.dimensions import IntervalBin, bin_time

GRADES = "ABCDEF"
FEW = settings(max_examples=8, deadline=None)


@FEW
@given(st.lists(st.floats(min_value=0, max_value=500, allow_nan=False), min_size=1, max_size=60))
def test_grade_never_improves_as_delay_grows(spark, delays):
    delays = sorted(delays)
    df = spark.createDataFrame([(i, d) for i, d in enumerate(delays)], "i int, d double")
    rows = df.select("i", los_signalized(F.col("d")).alias("s"), los_stop_controlled(F.col("d")).alias("t")).orderBy("i").collect()
    for col in ("s", "t"):
        ranks = [GRADES.index(r[col]) for r in rows]
        assert ranks == sorted(ranks)
    # Stop control is never graded better than a signal for the same delay.
    assert all(GRADES.index(r["t"]) >= GRADES.index(r["s"]) for r in rows)


@FEW
@given(
    st.lists(st.integers(min_value=1, max_value=900), min_size=1, max_size=8),
    st.lists(st.one_of(st.none(), st.floats(min_value=-100, max_value=8000, allow_nan=False)), max_size=40),
)
def test_binning_equals_brute_force(spark, widths, times):
    bins, lo = [], 0
    for k, w in enumerate(widths, start=1):
        bins.append(IntervalBin(f"{lo}-{lo + w}", lo, lo + w, f"b{k}", k))
        lo += w
    df = spark.createDataFrame([(i, t) for i, t in enumerate(times)], "i int, t double")
    got = {r["i"]: r["interval_ord"] for r in bin_time(df, "t", bins).collect()}
    for i, t in enumerate(times):
        want = next((b.ord for b in bins if t is not None and b.lo <= t < b.hi), None)
        assert got[i] == want


names = st.text(alphabet=st.characters(blacklist_characters=":@\r\n", blacklist_categories=("Cs", "Zs", "Cc")), min_size=1, max_size=12)


@FEW
@given(st.lists(st.tuples(st.integers(0, 99999), names, names), min_size=1, max_size=20))
def test_movement_labels_round_trip(spark, cases):
    labels = [(f"{n}-10: {a}@1.5-11: {b}@2.0", n, a, b) for n, a, b in cases]
    df = spark.createDataFrame([(x[0],) for x in labels], "m string")
    from_link, to_link = movement_links(F.col("m"))
    got = {r["m"]: (r["n"], r["f"], r["t"]) for r in df.select("m", movement_node_no("m").alias("n"), from_link.alias("f"), to_link.alias("t")).collect()}
    for label, n, a, b in labels:
        assert got[label] == (n, a.strip(), b.strip())


@FEW
@given(st.lists(st.tuples(st.integers(0, 10**6), st.integers(0, 10**6), st.integers(0, 10**6)), min_size=1, max_size=20))
def test_link_piece_labels_round_trip(spark, cases):
    df = spark.createDataFrame([(f"{a}-{b}-{c}",) for a, b, c in cases], "s string")
    link, st_pt, end_pt = split_link_segment(F.col("s"))
    got = {r["s"]: (r["l"], r["a"], r["b"]) for r in df.select("s", link.alias("l"), st_pt.alias("a"), end_pt.alias("b")).collect()}
    for a, b, c in cases:
        assert got[f"{a}-{b}-{c}"] == (a, b, c)
