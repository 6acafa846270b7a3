"""Benchmark passages inside training documents.

A benchmark item leaks when ``n`` consecutive words of it stand in a document
(an item shorter than that leaks as a whole).  The item windows are the small
side: they are sent to every executor in blocks of proven size, and documents
are scanned without a shuffle.

To look up few windows per document, only every ``step``-th ``k``-word gram of
a document is probed first.  ``k`` and ``step`` are chosen so that any window
of ``n`` words holds at least one probed gram whole; the windows around a probe
that hits are then compared word for word.

Defined results: a null or empty text has no words and no leak; a null or
empty item never leaks; repeated items count once per id; rows that are equal
in ``doc_id`` and text get equal results; extra columns pass through.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corridorlab.functions.text import let
from corridorlab.llm.storage import BROADCAST_ROWS, stored
from corridorlab.llm.text import ASCII_NON_WORD, gram_hashes, plain_words

WINDOW_WORDS = 10
_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def row_key() -> Column:
    """Tells documents apart also where an id is repeated or null."""
    return F.xxhash64("doc_id", "text")


def item_windows(benchmark: DataFrame, n: int = WINDOW_WORDS) -> DataFrame:
    """``(length, window, items)``: the distinct windows of all items."""
    items = benchmark.select("item_id", plain_words(F.col("text")).alias("w")).where(F.size("w") > 0)
    length = F.least(F.size("w"), F.lit(n))
    starts = F.sequence(F.lit(1), F.size("w") - length + 1)
    return (
        items.select("item_id", length.alias("length"), "w", F.explode(starts).alias("start"))
        .select("item_id", "length", F.array_join(F.slice("w", F.col("start"), F.col("length")), " ").alias("window"))
        .groupBy("length", "window")
        .agg(F.collect_set("item_id").alias("items"))
    )


def _matches(words: DataFrame, windows: DataFrame, n: int) -> DataFrame:
    """Places of the given ``n``-word windows in ``words`` (``_row``, ``w``)."""
    k = (n + 1) // 2
    step = n - k + 1
    grams = windows.select(F.split("window", " ").alias("w")).select(F.explode(gram_hashes(F.col("w"), k)).alias("gram"))
    probes = words.select("_row", "w", F.posexplode(gram_hashes(F.col("w"), k, step)).alias("i", "gram"))
    first = F.greatest(F.col("i") * step - (n - k), F.lit(0))
    last = F.least(F.col("i") * step, F.size("w") - n)
    around = F.when(first <= last, F.sequence(first, last)).otherwise(F.array().cast("array<int>"))
    texts = F.transform(around, lambda s: F.struct(s.alias("start"), F.array_join(F.slice("w", s + 1, n), " ").alias("window")))
    return (
        probes.join(F.broadcast(grams.distinct()), "gram", "left_semi")
        .select("_row", F.explode(texts).alias("found"))
        .select("_row", "found.start", "found.window")
        .join(F.broadcast(windows), "window")
        .select("_row", "start", F.lit(n).alias("length"), "items")
    )


def find_leaks(
    documents: DataFrame, benchmark: DataFrame, n: int = WINDOW_WORDS, block_rows: int = BROADCAST_ROWS
) -> DataFrame:
    """``(_row, leaks, items)`` of each document with a leak: the ascending
    distinct ``(start, length)`` of leaked windows, in words, and the ids of
    the leaked items.  ``_row`` is ``row_key()`` of the document.

    At most ``block_rows`` windows are sent to the executors at a time; a
    larger benchmark is scanned for in several blocks."""
    windows = stored(item_windows(benchmark, n))
    words = documents.select(row_key().alias("_row"), plain_words(F.col("text")).alias("w"))
    found = []
    for length, count in sorted(windows.groupBy("length").count().collect()):
        blocks = -(-count // block_rows)
        for block in range(blocks):
            part = windows.where((F.col("length") == length) & (F.pmod(F.xxhash64("window"), F.lit(blocks)) == block))
            found.append(_matches(words, part, length))
    if not found:
        found = [words.where("false").select("_row", F.lit(0).alias("start"), F.lit(0).alias("length"), F.lit(None).cast(windows.schema["items"].dataType).alias("items"))]
    return (
        reduce(DataFrame.unionByName, found)
        .groupBy("_row")
        .agg(
            F.array_sort(F.collect_set(F.struct("start", "length"))).alias("leaks"),
            F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"),
        )
    )


def leaked_spans(leaks: Column) -> Column:
    """Ascending disjoint ``(start, stop)`` word spans covered by ``leaks``."""
    empty = F.array().cast("array<struct<start:int,stop:int>>")

    def add(spans: Column, leak: Column) -> Column:
        stop = leak["start"] + leak["length"]
        last = F.get(spans, F.size(spans) - 1)
        joined = F.struct(last["start"].alias("start"), F.greatest(last["stop"], stop).alias("stop"))
        return F.when(
            (F.size(spans) > 0) & (last["stop"] >= leak["start"]),
            F.concat(F.slice(spans, 1, F.greatest(F.size(spans) - 1, F.lit(0))), F.array(joined)),
        ).otherwise(F.concat(spans, F.array(F.struct(leak["start"].alias("start"), stop.alias("stop")))))

    return F.aggregate(leaks, empty, add)


def without_spans(text: Column, spans: Column) -> Column:
    """The text without the words of ``spans`` and what follows each of them
    up to the next word."""
    words = F.array_remove(F.split(text, ASCII_NON_WORD), "")
    between = F.split(text, _WORD, -1)
    inside = lambda i: F.exists(spans, lambda s: (i >= s["start"]) & (i < s["stop"]))
    return let(
        between,
        lambda gaps: F.concat(
            F.get(gaps, F.lit(0)),
            F.array_join(
                F.transform(words, lambda w, i: F.when(inside(i), F.lit("")).otherwise(F.concat(w, F.get(gaps, i + 1)))), ""
            ),
        ),
    )


def decontaminate(documents: DataFrame, benchmark: DataFrame, n: int = WINDOW_WORDS) -> DataFrame:
    """The documents with ``n_hit`` (leaked words), ``items`` (leaked item
    ids), and ``clean_text``, the text without the leaked words."""
    leaks = find_leaks(documents, benchmark, n)
    rows = documents.withColumn("_row", row_key()).join(leaks, "_row", "left")
    rows = rows.withColumn("_spans", F.when(F.col("leaks").isNotNull(), leaked_spans(F.col("leaks"))))
    hit = F.aggregate("_spans", F.lit(0).cast("bigint"), lambda total, s: total + s["stop"] - s["start"])
    return rows.withColumns(
        {
            "n_hit": F.coalesce(hit, F.lit(0).cast("bigint")),
            "clean_text": F.when(F.col("_spans").isNull(), F.col("text")).otherwise(without_spans(F.col("text"), F.col("_spans"))),
        }
    ).drop("_row", "_spans", "leaks")
