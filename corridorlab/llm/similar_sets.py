"""Groups of similar sets, exact and linear in the size of a group.

Two sets link when their Jaccard similarity is ``percent`` hundredths or more.
Similar sets share one of their rarest elements, so only these are on inverted
lists.

Elements that no other set has count only by their number.  So sets of equal size
that are equal in all other elements have the same similarity to any third set:
one of them stands for all.  Among copies with an edit each, there is one for each
place of the edit, however many copies there are.

Listing pairs would take the square of a group's size, and only groups are
wanted: each set is first compared with one *leader* from its lists, the one with
the fewest elements of its own.  Among edited copies that is the original, which is
near to all of them while they may be far from each other.  Jaccard
distance obeys the triangle inequality, so two sets need a comparison of their own
only if their leaders are near enough, given how far each is from its leader,
and not in one group already.

``sets`` has ``id``, ``size`` and ``elements``, the hashes that other sets may
have too; ``lists`` has ``id``, ``size``, ``element`` and ``left``, how many of the
set's elements are no rarer than this one, and ``own``, the share of the set's
elements that no other set has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corridorlab.llm.components import components
from corridorlab.llm.storage import BROADCAST_IDS, broadcast_if_small, stored


def _compared(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs ``(a, b)`` with ``overlap`` and ``union``."""
    side = lambda name: sets.select(F.col("id").alias(name), F.col("size").alias(f"n_{name}"), F.col("elements").alias(f"s_{name}"))
    overlap = F.size(F.array_intersect("s_a", "s_b"))
    both = pairs.join(side("b"), "b").join(side("a"), "a").withColumn("overlap", overlap)
    return both.select(*pairs.columns, "overlap", (F.col("n_a") + F.col("n_b") - F.col("overlap")).alias("union"))


def _linked(percent: int) -> Column:
    return 100 * F.col("overlap") >= percent * F.col("union")


def similar_links(sets: DataFrame, lists: DataFrame, percent: int) -> DataFrame:
    """Links ``(a, b)``, enough to connect every group."""
    content = ["size", F.xxhash64("elements").alias("_c1"), F.xxhash64(F.reverse("elements"), "size").alias("_c2")]
    shared = F.size("elements")
    alike = (100 * shared >= percent * (2 * F.col("size") - shared)).alias("alike")
    keys = sets.select("id", *content, alike)
    first = keys.groupBy("size", "_c1", "_c2").agg(F.min("id").alias("a"), F.count("*").alias("n")).where("n > 1").drop("n")
    others = stored(keys.join(first, ["size", "_c1", "_c2"]).where("id <> a").select("a", F.col("id").alias("b"), "alike"))
    dropped = broadcast_if_small(others.select(F.col("b").alias("id")), BROADCAST_IDS)
    links = stored(_links(sets.join(dropped, "id", "left_anti"), lists.join(dropped, "id", "left_anti"), percent))
    # What links the first of such sets links them all.
    linked = links.select("a").unionByName(links.select(F.col("b").alias("a"))).distinct().withColumn("linked", F.lit(True))
    same = others.join(linked, "a", "left").where(F.col("alike") | F.col("linked")).select("a", "b")
    return links.unionByName(same)


def _links(sets: DataFrame, lists: DataFrame, percent: int) -> DataFrame:
    """Links ``(a, b)``, enough to connect every group."""
    far = 1 - percent / 100 + 1e-9
    distance = 1 - F.col("overlap") / F.col("union")
    # One comparison for each set: with the leader of most of its lists.
    lead = F.min(F.struct("own", "id"))["id"]
    firsts = lists.groupBy("element").agg(lead.alias("b"), F.count("*").alias("n")).where("n > 1")
    votes = lists.join(firsts, "element").where("id <> b").groupBy(F.col("id").alias("a"), "b").agg(F.count("*").alias("votes"))
    choice = votes.groupBy("a").agg(F.max(F.struct("votes", -F.col("b"))).alias("best"))
    first_pairs = choice.select("a", (-F.col("best.col2")).alias("b"))
    stars = stored(_compared(first_pairs, sets).where(_linked(percent)).select("a", "b", distance.alias("radius")))
    groups = components(stars.select("a", "b"))
    leaders = stars.select(F.col("b").alias("a")).distinct()
    led = stars.join(leaders, "a", "left_anti").select(F.col("a").alias("id"), F.col("b").alias("leader"), "radius")
    members = (
        sets.select("id")
        .join(led, "id", "left")
        .join(groups.withColumnRenamed("node", "id"), "id", "left")
        .select("id", F.coalesce("leader", "id").alias("leader"), F.coalesce("radius", F.lit(0.0)).alias("radius"), F.coalesce("component", "id").alias("component"))
    )
    placed = stored(lists.join(members, "id").join(firsts.select("element"), "element", "left_semi"))
    # Leaders that meet on a list, with the largest radius there.
    met = placed.groupBy("element", "component", "leader").agg(
        F.max("radius").alias("radius"), F.max("left").alias("left"), F.min("size").alias("size")
    )
    side = lambda frame, n: frame.select("element", *(F.col(c).alias(f"{c}_{n}") for c in frame.columns if c != "element"))
    # At the rarest element that two sets share, no more than what is left can be shared.
    places_fit = (100 + percent) * F.least("left_1", "left_2") >= percent * (F.col("size_1") + F.col("size_2"))
    meetings = stored(
        side(met, 1)
        .join(side(met, 2), "element")
        .where((F.col("component_1") < F.col("component_2")) & places_fit)
        .select("element", "leader_1", "leader_2", "radius_1", "radius_2", "left_2", "size_2")
    )
    near = meetings.groupBy(F.col("leader_1").alias("a"), F.col("leader_2").alias("b")).agg(F.max(F.col("radius_1") + F.col("radius_2")).alias("reach"))
    near = stored(_compared(near, sets).withColumn("apart", distance).where(F.col("apart") <= F.col("reach") + far))
    direct = near.where(_linked(percent)).select("a", "b")
    rest = near.where(~_linked(percent)).select(F.col("a").alias("leader_1"), F.col("b").alias("leader_2"), "apart")
    # Members of near groups meet on the lists where the groups do.
    sizes_fit = (100 * F.col("size_1") >= percent * F.col("size_2")) & (100 * F.col("size_2") >= percent * F.col("size_1"))
    reaches = lambda radius: F.col("apart") <= F.col("radius_1") + radius + far
    pairs = (
        meetings.drop("radius_1")
        .join(rest, ["leader_1", "leader_2"])
        .withColumnRenamed("radius_2", "most_2")
        .join(side(placed, 1), ["element", "leader_1"])
        .where(places_fit & reaches(F.col("most_2")))
        .drop("left_2", "size_2")
        .join(side(placed, 2), ["element", "leader_2"])
        .where(sizes_fit & places_fit & reaches(F.col("radius_2")))
        .select(F.col("id_1").alias("a"), F.col("id_2").alias("b"))
        .distinct()
    )
    others = _compared(pairs, sets).where(_linked(percent)).select("a", "b")
    return stars.select("a", "b").unionByName(direct).unionByName(others)
