"""Quality rules that need the whole corpus: lines repeated across a host.

A line that many different documents of one host share is furniture (menus,
notices, footers), not content.  Such lines are removed, and a document left
with next to nothing is rejected.  Plain per-document rules run beside it.

The frequent lines of a host are few by construction: a line is frequent only
above a share of the host's documents, so their number is at most the mean
number of lines per document divided by that share.  They are attached to the
documents by host as one short list, and all verdicts are then row by row.

Defined results: a null or empty text has no lines and fails the base rules;
a null host is a host of its own; repeated rows get equal verdicts and count
once; extra columns pass through.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corridorlab.functions.text import let
from corridorlab.llm.storage import broadcast_if_small, stored
from corridorlab.llm.text import covered, gram_hashes, space_words

MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEAT_PERCENT = 30
SYMBOLS = "#*$%&|<>"
#: A line is frequent in more than this share of a host's documents, and in
#: more than this many.
LINE_SHARE = 0.03
LINE_DOCUMENTS = 10
#: A document is depleted when fewer words, or a smaller share of its words,
#: remain without the frequent lines.
MIN_WORDS_LEFT = 10
MIN_SHARE_LEFT = 0.2

BLANKS = " \t\n\x0b\f\r"


def text_lines(text: Column) -> Column:
    """Lines that hold a word."""
    lines = F.split(F.coalesce(text, F.lit("")), "\n", -1)
    return F.filter(lines, lambda line: F.trim(line, F.lit(BLANKS)) != "")


def line_key(line: Column) -> Column:
    """Hash of a line without regard to case and outer blanks."""
    return F.xxhash64(F.lower(F.trim(line)))


def frequent_lines(
    documents: DataFrame, host: str = "source", share: float = LINE_SHARE, least: int = LINE_DOCUMENTS
) -> DataFrame:
    """``(host, frequent)``: the hashes of each host's frequent lines.

    Copies of a page say nothing about a line, so documents are told apart by
    a hash of their whole text: exact copies count once."""
    keys = F.array_distinct(F.transform(text_lines(F.col("text")), line_key))
    # A text without lines is no page.
    page = F.when(F.size("_keys") > 0, F.xxhash64("text"))
    counts = stored(
        documents.select(F.col(host).alias("_host"), "text", keys.alias("_keys"))
        # The null key stands for the page itself and counts the host's pages.
        .select("_host", page.alias("page"), F.explode(F.array_append("_keys", F.lit(None))).alias("_key"))
        .distinct()
        .groupBy("_host", "_key")
        .agg(F.count("page").alias("_n"))
        .where(F.col("_n") > least)
    )
    totals = counts.where("_key is null").select(F.col("_host").alias("_whole"), F.col("_n").alias("_pages"))
    frequent = stored(
        counts.where("_key is not null")
        .join(totals, F.col("_host").eqNullSafe(F.col("_whole")))
        .where(F.col("_n") > share * F.col("_pages"))
        .groupBy("_host")
        .agg(F.collect_list("_key").alias("_frequent"))
    )
    return broadcast_if_small(frequent)


def repeated_words(words: Column, n: int = REPEAT_WINDOW) -> Column:
    """Number of words inside ``n``-word windows that occur twice or more."""

    def of_repeated(hashes: Column) -> Column:
        order = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        again = lambda o: F.filter(
            o,
            lambda x, i: (F.get(o, i + 1)["h"] == x["h"]) | ((i > 0) & (F.get(o, F.greatest(i - 1, F.lit(0)))["h"] == x["h"])),
        )
        return let(order, lambda o: let(F.sort_array(F.transform(again(o), lambda x: x["i"])), lambda s: covered(s, n)))

    return let(
        gram_hashes(words, n),
        lambda hashes: F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0).cast("bigint")).otherwise(
            of_repeated(hashes)
        ),
    )


def judge(
    documents: DataFrame,
    host: str = "source",
    share: float = LINE_SHARE,
    least: int = LINE_DOCUMENTS,
    clean_text: bool = True,
) -> DataFrame:
    """The documents with their measures and verdicts.

    Adds ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed``, ``words_left`` and ``kept``, and with
    ``clean_text`` also ``clean_text``, the text without its host's frequent
    lines."""
    lists = frequent_lines(documents, host, share, least)
    rows = documents.join(lists, documents[host].eqNullSafe(lists["_host"]), "left").drop("_host")
    text = F.coalesce(F.col("text"), F.lit(""))
    none = F.array().cast("array<bigint>")
    rows = rows.withColumn("_frequent", F.coalesce("_frequent", none))
    is_frequent = lambda line: F.array_contains(F.col("_frequent"), line_key(line))
    measures = let(
        space_words(F.col("text")),
        lambda w: F.struct(
            F.size(w).cast("bigint").alias("n_words"),
            F.length(F.array_join(w, "")).cast("bigint").alias("word_chars"),
            repeated_words(w).alias("n_repeat_words"),
        ),
    )
    lines = let(
        text_lines(F.col("text")),
        lambda found: F.struct(
            (F.size(found) - F.size(F.array_distinct(found))).cast("bigint").alias("n_dup_lines"),
            F.when(F.size("_frequent") == 0, F.lit(0).cast("bigint"))
            .otherwise(
                F.aggregate(
                    F.filter(found, is_frequent),
                    F.lit(0).cast("bigint"),
                    lambda total, line: total + F.size(space_words(line)),
                )
            )
            .alias("n_frequent_words"),
        ),
    )
    rows = rows.withColumn("_measures", measures).withColumn("_lines", lines)
    n_words, repeats = F.col("_measures.n_words"), F.col("_measures.n_repeat_words")
    left = n_words - F.col("_lines.n_frequent_words")
    failed = (n_words < MIN_WORDS) | (100 * repeats > MAX_REPEAT_PERCENT * n_words)
    depleted = (left < MIN_WORDS_LEFT) | (left < MIN_SHARE_LEFT * n_words)
    added = {
        "n_words": n_words,
        "word_chars": F.col("_measures.word_chars"),
        "n_symbols": F.when(
            text.rlike(f"[{SYMBOLS}]"), F.length(text) - F.length(F.translate(text, SYMBOLS, ""))
        ).otherwise(F.lit(0)).cast("bigint"),
        "n_dup_lines": F.col("_lines.n_dup_lines"),
        "n_repeat_words": repeats,
        "base_failed": failed,
        "words_left": left,
        "kept": ~failed & ~depleted,
    }
    if clean_text:
        content = F.filter(F.split(text, "\n", -1), lambda line: ~is_frequent(line))
        added["clean_text"] = F.when(F.size("_frequent") == 0, F.col("text")).otherwise(F.array_join(content, "\n"))
    return rows.withColumns(added).drop("_measures", "_lines", "_frequent")
