"""Conversations for chat training from trees of replies.

A tree holds messages with a ``parent``; every path from the root to a leaf is
one conversation.  Paths are found by self-joins that double in reach: after
``k`` rounds each leaf knows its nearest ``2**k`` ancestors, so a thread of a
thousand replies takes ten rounds.  Only ids take part in them; the texts are
joined once, at the end.

A conversation is formatted turn by turn as ``<turn ROLE>``, a line break, the
text, ``</turn>`` and a line break.  Inside roles and texts these marks and
the backslash are escaped, so the turns can be read back exactly.  The loss
mask covers the assistants' texts.

Defined results: a null text or role is empty; a null score counts 0; a
message whose parent is null or missing starts a tree; messages with a null
tree form one tree, whose name is null; repeated messages (same
tree and node) count once, the first by role and text; equally scored branches
rank by leaf; replies that form a cycle raise ``ValueError``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corridorlab.llm.storage import stored

TURN_OPEN, TURN_CLOSE = "<turn", "</turn"
TURN_END = f"{TURN_CLOSE}>\n"
#: What stands for each control string inside texts; ``\`` becomes ``\\``.
ESCAPES = {TURN_OPEN: r"\o", TURN_CLOSE: r"\c", "\n": r"\n"}


def escape(text: Column, line_breaks: bool = False) -> Column:
    """The text with control strings replaced; with ``line_breaks`` those too."""
    out = F.replace(F.coalesce(text, F.lit("")), F.lit("\\"), F.lit("\\\\"))
    for plain, code in ESCAPES.items():
        if plain != "\n" or line_breaks:
            out = F.replace(out, F.lit(plain), F.lit(code))
    return out


def unescape(text: Column) -> Column:
    """The inverse of ``escape``."""

    def piece(part: Column) -> Column:
        for plain, code in ESCAPES.items():
            part = F.replace(part, F.lit(code), F.lit(plain))
        return part

    # Every backslash of an escaped text begins a pair, so the pairs of two
    # backslashes are found by splitting from the left.
    return F.array_join(F.transform(F.split(text, r"\\\\", -1), piece), "\\")


def paths(messages: DataFrame) -> DataFrame:
    """``(tree, leaf, node, up)``: each leaf's ancestors and itself, ``up``
    replies above it.  ``messages`` has unique ``(tree, node)`` and ``parent``."""
    ids = stored(messages.select("tree", "node", "parent"))
    parents = ids.select("tree", F.col("parent").alias("node")).distinct()
    up = stored(ids.join(ids.select("tree", F.col("node").alias("parent")), ["tree", "parent"]).select("tree", "node", "parent"))
    found = ids.join(parents, ["tree", "node"], "left_anti").select(
        "tree", F.col("node").alias("leaf"), "node", F.lit(0).alias("up")
    )
    reach, most = 1, ids.count()
    while not up.isEmpty():
        if reach > most:
            raise ValueError("replies form a cycle")
        further = found.join(up, ["tree", "node"]).select(
            "tree", "leaf", F.col("parent").alias("node"), (F.col("up") + reach).alias("up")
        )
        found = stored(found.unionByName(further))
        twice = up.select("tree", F.col("node").alias("parent"), F.col("parent").alias("grandparent"))
        up = stored(up.join(twice, ["tree", "parent"]).select("tree", "node", F.col("grandparent").alias("parent")))
        reach *= 2
    if most and found.isEmpty():
        raise ValueError("replies form a cycle")
    return found


def conversations(messages: DataFrame, branches: int | None = None) -> DataFrame:
    """One row per chosen path: ``tree``, ``leaf``, ``rank``, ``score``,
    ``n_turns``, ``formatted`` and ``loss``, the ``(start, length)`` character
    spans of the assistants' texts in ``formatted``.

    ``messages``: ``tree``, ``node``, ``parent``, ``role``, ``text`` and
    ``score``.  Branches rank by their mean score; ``branches`` keeps the best
    few of each tree, None all."""
    # Inside a struct, a null tree equals itself in joins.
    messages = messages.withColumn("tree", F.struct("tree"))
    first = Window.partitionBy("tree", "node").orderBy("role", "text")
    unique = stored(messages.withColumn("_n", F.row_number().over(first)).where("_n = 1").drop("_n"))
    found = paths(unique)
    scores = found.join(unique.select("tree", "node", "score"), ["tree", "node"])
    ranked = (
        scores.groupBy("tree", "leaf")
        .agg(F.avg(F.coalesce("score", F.lit(0.0))).alias("score"))
        .withColumn("rank", F.row_number().over(Window.partitionBy("tree").orderBy(F.desc("score"), "leaf")))
    )
    if branches is not None:
        ranked = ranked.where(F.col("rank") <= branches)
    head = F.concat(F.lit(f"{TURN_OPEN} "), escape(F.col("role"), line_breaks=True), F.lit(">\n"))
    turns = (
        found.join(ranked, ["tree", "leaf"])
        .join(unique.select("tree", "node", "role", head.alias("head"), escape(F.col("text")).alias("body")), ["tree", "node"])
        .withColumn("turn", F.concat("head", "body", F.lit(TURN_END)))
    )
    before = Window.partitionBy("tree", "leaf").orderBy(F.desc("up")).rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum(F.length("turn").cast("bigint")).over(before), F.lit(0)) + F.length("head")
    span = F.when(F.col("role") == "assistant", F.struct("start", F.length("body").cast("bigint").alias("length")))
    return (
        turns.withColumn("start", start)
        .groupBy("tree", "leaf", "rank", "score")
        .agg(F.array_sort(F.collect_list(F.struct((-F.col("up")).alias("at"), "turn", span.alias("loss")))).alias("turns"))
        .select(
            "tree.tree",
            "leaf",
            "rank",
            "score",
            F.size("turns").cast("bigint").alias("n_turns"),
            F.array_join("turns.turn", "").alias("formatted"),
            F.filter("turns.loss", lambda s: s.isNotNull()).alias("loss"),
        )
    )


def read_turns(formatted: Column) -> Column:
    """The ``(role, text)`` turns of a formatted conversation."""
    turns = F.filter(F.split(formatted, TURN_END, -1), lambda t: t != "")

    def turn(t: Column) -> Column:
        head = F.substring_index(t, "\n", 1)
        role = F.substr(head, F.lit(len(TURN_OPEN) + 2), F.length(head) - (len(TURN_OPEN) + 2))
        text = F.substr(t, F.length(head) + 2)
        return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))

    return F.transform(turns, turn)


def read_loss(formatted: Column, loss: Column) -> Column:
    """All text under the loss mask, in order."""
    span = lambda s: unescape(F.substr(formatted, (s["start"] + 1).cast("int"), s["length"].cast("int")))
    return F.array_join(F.transform(loss, span), "")


def linear_tree(turns: DataFrame) -> DataFrame:
    """Conversations stored as ``(conv_id, turn, role, text)`` as trees in
    which every turn answers the one before; equal turns follow each other by
    role and text."""
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    return turns.withColumn("node", F.row_number().over(order)).select(
        F.col("conv_id").alias("tree"),
        "node",
        F.when(F.col("node") > 1, F.col("node") - 1).alias("parent"),
        "role",
        "text",
        F.lit(0.0).alias("score"),
    )
