"""Each text operator applied to its whole table of a study folder.

Every function takes ``(spark, folder)`` and returns one row per document (or
piece, or conversation) with the operator's measures and digests of its texts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corridorlab.llm import benchmark_leaks as leaks
from corridorlab.llm import copied_passages as copies
from corridorlab.llm import repeated_bytes as repeats
from corridorlab.llm import similar_documents as similar
from corridorlab.llm import similar_lines as lines
from corridorlab.llm import collocations, licences, line_frequency, packing, page_text, preference_quality, reply_trees, whitening
from corridorlab.llm.text import ASCII_NON_WORD

_WHITENED = "component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Text measures of every document and whether the rules keep it."""
    judged = line_frequency.judge(_table(spark, folder, "documents"), clean_text=False)
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "words_left"
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that stand in passages of the benchmark."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    found = leaks.find_leaks(documents, _table(spark, folder, "benchmark"))
    n_words = F.size(F.array_remove(F.split(F.coalesce("text", F.lit("")), ASCII_NON_WORD), ""))
    rows = documents.select("doc_id", leaks.row_key().alias("_row"), n_words.cast("bigint").alias("n_words"))
    hit = F.aggregate(
        leaks.leaked_spans(F.col("leaks")), F.lit(0).cast("bigint"), lambda total, s: total + s["stop"] - s["start"]
    )
    items = F.coalesce("items", F.array().cast("array<bigint>"))
    ids = F.array_join(F.array_sort(F.transform(items, lambda i: i.cast("string"))), ",")
    return (
        rows.join(found, "_row", "left")
        .withColumn("n_hit", F.coalesce(hit, F.lit(0).cast("bigint")))
        .select(
            "doc_id",
            "n_words",
            "n_hit",
            F.size(items).cast("bigint").alias("n_items"),
            F.sha2(ids, 256).alias("items_sha256"),
            (F.col("n_hit") > 0).alias("contaminated"),
        )
    )


def licence_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices of every document."""
    found = licences.scan(_table(spark, folder, "documents").select("doc_id", "text"))
    places = F.col("phrases.place")
    return found.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("bigint").alias("n_base"),
        F.array_min(places).alias("first_word"),
        F.array_max(places).alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct("phrases.label")), ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Conversations formatted for training and read back from the result."""
    made = reply_trees.conversations(reply_trees.linear_tree(turns))
    said = F.transform(reply_trees.read_turns(F.col("formatted")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    rows = made.withColumn("said", said).withColumn("under_loss", reply_trees.read_loss(F.col("formatted"), F.col("loss")))
    return rows.select(
        F.col("tree").alias("conv_id"),
        F.size("said").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join("said", ""), 256).alias("turns_sha256"),
        F.length("under_loss").cast("bigint").alias("loss_chars"),
        F.sha2("under_loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from two thirds of the labels; the
    other third, ``held_out``, is for measuring the accuracy."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = preference_quality.fit(documents, _table(spark, folder, "labels").where(~held_out))
    scored = preference_quality.score(documents, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def packed_documents(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Every document's tokens and their place in training sequences."""
    path = tokenizer or f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    return packing.pack(packing.pieces(_table(spark, folder, "documents"), path))


def copied_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that an earlier document has."""
    found = copies.remove_copies(_table(spark, folder, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("clean_text", 256).alias("kept_sha256"))


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the long byte strings that occur elsewhere."""
    found = repeats.remove_repeats(_table(spark, folder, "documents"))
    return found.select(
        "doc_id", "n_bytes", "n_removed", F.size("spans").cast("bigint").alias("n_spans"), F.sha2("clean_text", 256).alias("kept_sha256")
    )


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the smallest id of its group of similar ones."""
    return similar.group_similar(_table(spark, folder, "documents"))


def similar_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that repeat an earlier line."""
    found = lines.remove_repeated_lines(_table(spark, folder, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_lines", "n_removed", F.sha2("clean_text", 256).alias("kept_sha256"))


def common_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The best collocations of each language."""
    return collocations.collocations(_table(spark, folder, "documents"))


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    pages = _table(spark, folder, "pages").select("page_id", "url", "html")
    found = page_text.extract(pages, page_text.fit(pages))
    return found.select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The first components of every embedding, uncorrelated and of unit
    variance, one row each."""
    vectors = whitening.usable(_table(spark, folder, "embeddings").select("vec_id", "embedding"))
    fitted = whitening.fit(vectors)
    if fitted is None:
        return spark.createDataFrame([], f"vec_id {vectors.schema['vec_id'].dataType.simpleString()}, {_WHITENED}")
    share = F.array(*[F.lit(float(v / fitted.total_variance) if fitted.total_variance else None) for v in fitted.variances[: whitening.COMPONENTS]])
    rows = whitening.whiten(vectors, fitted).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return rows.select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(fitted.count).cast("bigint").alias("n"),
        F.col("deviation").cast("bigint").alias("deviation"),
        "whitened",
        F.get(share, "at").cast("double").alias("explained"),
        F.lit(whitening.identity_error(vectors, fitted)).alias("identity_error"),
    )
