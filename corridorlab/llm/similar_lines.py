"""Lines that repeat, exactly or nearly, an earlier line of the corpus.

An exact set-similarity join over lines, each the set of its ``SHINGLE``-word
shingles (a shorter line is one shingle).  In any common order of shingles, two
sets of Jaccard similarity ``PERCENT`` hundredths share one of their first few,
and ``m`` of their first few and ``m - 1`` more.  The join uses this twice.
Ordered by hash, which needs no counting, it drops lines that share fewer than
``AT_LEAST`` of them with different lines: common phrases make many lines share
one, but only similar lines share several.  Ordered by rarity among the rest, it
leads to short inverted lists, on which length and position rule out further
pairs before sets are compared.

Similar lines form groups.  The first line of a group stays, where documents
are ordered by id; the others are removed from their documents.

Defined results: a line without a word is never removed; a null text has no
lines; a null id counts as the smallest; different texts with one id, or
without one, are documents of their own, ordered by hash; rows equal in id and
text are one document, and all copies of it are treated alike; extra columns
pass through.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corridorlab.llm.benchmark_leaks import row_key
from corridorlab.llm.components import components
from corridorlab.llm.similar_sets import similar_links
from corridorlab.llm.storage import BROADCAST_IDS, broadcast_if_small, stored
from corridorlab.llm.text import space_words

SHINGLE = 5
PERCENT = 75
#: How many of its first shingles a line must share to be compared at all.
AT_LEAST = 4


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _line_words(line: Column) -> Column:
    """``space_words`` of a line; where it has no white space but blanks, as
    nearly always, split without a regular expression."""
    other = reduce(or_, [line.contains(c) for c in "\t\n\x0b\f\r"])
    return F.when(other, space_words(line)).otherwise(F.array_remove(F.split(line, " "), ""))


def _with_shingles(lines: DataFrame, n: int) -> DataFrame:
    """``text``, which has a word, replaced by ``elements``: the distinct
    shingles, by hash."""
    others = [c for c in lines.columns if c != "text"]
    lower = lines.select(*others, F.lower("text").alias("text"))
    words = lower.select(*others, F.transform(_line_words(F.col("text")), lambda word: F.xxhash64(word)).alias("words"))
    # A line of fewer words is one shingle: hashes skip the nulls beyond its end.
    begins = F.slice("words", F.lit(1), F.greatest(F.size("words") - (n - 1), F.lit(1)))
    hashes = F.transform(begins, lambda word, i: F.xxhash64(word, *[F.get("words", i + k) for k in range(1, n)]))
    return words.select(*others, F.sort_array(F.array_distinct(hashes)).alias("elements"))


def _prefix(size: Column, percent: int, m: int = 1) -> Column:
    """How many first elements two similar sets must share ``m`` of, or as many
    as they share at all."""
    return (size - F.ceil(size * percent / 100) + m).cast("int")


def line_groups(documents: DataFrame, n: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """``(row, at, first)`` of every line that repeats another one: the
    document's ``row_key()``, the line's place there, and whether it is the
    first of its group."""
    texts = documents.select("doc_id", row_key().alias("row"), F.posexplode(_lines(F.col("text"))).alias("at", "text")).where(F.col("text").rlike(r"[^ \t\n\x0B\f\r]"))
    begin = F.slice("elements", F.lit(1), _prefix(F.size("elements"), percent, AT_LEAST))
    begun = stored(_with_shingles(texts, n).select("doc_id", "row", "at", F.xxhash64("elements").alias("id"), begin.alias("begin")))
    needed = F.least(F.lit(AT_LEAST), F.ceil(F.size("begin") * percent / 100)).cast("int")
    begins = begun.select("id", needed.alias("needed"), F.explode("begin").alias("element"))
    # Lines with one shingle meet in one shuffle, as a sorted stream: its size follows the input's, whatever share of shingles is common.
    holders = Window.partitionBy("element")
    shared = begins.withColumn("shared", F.min("id").over(holders) < F.max("id").over(holders)).where("shared")
    alike = stored(shared.groupBy("id", "needed").agg(F.count("*").alias("n")).where("n >= needed").select("id"))
    alike = broadcast_if_small(alike, BROADCAST_IDS)
    lines = stored(begun.select("doc_id", "row", "at", "id"))
    del begun, begins, shared  # frees their files

    # The whole sets of the lines left, read again from where each stands first.
    places = lines.join(alike, "id", "left_semi").groupBy("id").agg(F.min(F.struct("row", "at")).alias("place"))
    places = broadcast_if_small(stored(places.select("id", "place.row", "place.at")), BROADCAST_IDS // 2)
    chosen = texts.join(places, ["row", "at"])
    sets = stored(_with_shingles(chosen.select("id", "text"), n).select("id", F.size("elements").alias("size"), "elements"))
    # Only now: a condition on the shingles before they are stored would form them anew for each of them.
    sets = sets.where(F.xxhash64("elements") == F.col("id"))
    elements = sets.select("id", "size", F.explode("elements").alias("element"))
    # Elements of one line alone are the rarest; they come first and match nothing.
    ordered = stored(
        elements.withColumn("n", F.count("*").over(holders).cast("int"))
        .where("n > 1")
        .groupBy("id", "size")
        .agg(F.array_sort(F.collect_set(F.struct("n", "element"))).alias("shared"))
        .withColumn("alone", F.col("size") - F.size("shared"))
        .where(100 * F.size("shared") >= percent * F.col("size"))
    )
    first = F.slice("shared", F.lit(1), F.greatest(_prefix(F.col("size"), percent) - F.col("alone"), F.lit(0)))
    lists = ordered.select("id", "size", "alone", F.posexplode(first).alias("at", "e")).select(
        "id", "size", F.col("e.element").alias("element"), (F.col("size") - F.col("alone") - F.col("at")).alias("left"), (F.col("alone") / F.col("size")).alias("own")
    )
    compared = ordered.select("id", "size", F.col("shared.element").alias("elements"))
    groups = components(similar_links(compared, lists, percent))

    # Equal lines have one id; each group's first place decides.
    placed = lines.join(groups.withColumnRenamed("node", "id"), "id", "left").withColumn("group", F.coalesce("component", "id"))
    firsts = placed.groupBy("group").agg(F.min(F.struct("doc_id", "row", "at")).alias("place"), F.count("*").alias("n")).where("n > 1")
    first = (F.col("row") == F.col("place.row")) & (F.col("at") == F.col("place.at"))
    return placed.join(firsts, "group").select("row", "at", first.alias("first"))


def remove_repeated_lines(documents: DataFrame, n: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """The documents with ``n_lines``, ``n_removed`` and ``clean_text``, the
    text without the lines that repeat an earlier one."""
    groups = line_groups(documents, n, percent).where("not first")
    later = groups.groupBy(F.col("row").alias("_row")).agg(F.collect_set("at").alias("_later"))
    rows = documents.withColumn("_row", row_key()).join(broadcast_if_small(stored(later)), "_row", "left")
    kept = F.filter(_lines(F.col("text")), lambda line, i: ~F.array_contains("_later", i))
    return rows.withColumns(
        {
            "n_lines": F.size(_lines(F.col("text"))).cast("bigint"),
            "n_removed": F.coalesce(F.size("_later"), F.lit(0)).cast("bigint"),
            "clean_text": F.when(F.col("_later").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")),
        }
    ).drop("_row", "_later")
