"""From raw documents to packed training sequences.

Each stage takes the documents that the one before kept and applies its own
decisions: it drops documents or cuts text out of them.  ``run`` writes every
stage's result to the session's shared folder and reads it back, so a failure
costs one stage at most.
"""

from __future__ import annotations

import os
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corridorlab.llm import benchmark_leaks, line_frequency, packing, similar_documents, similar_lines
from corridorlab.llm.storage import BROADCAST_IDS, broadcast_if_small, stored
from corridorlab.session import work_folder


def _with_clean_text(found: DataFrame, columns: list[str]) -> DataFrame:
    """The documents with their cleaned text and its length."""
    text = {"text": F.col("clean_text")} | ({"n_chars": F.length("clean_text").cast("bigint")} if "n_chars" in columns else {})
    return found.withColumns(text).select(*columns)


def _has_text() -> Column:
    return F.coalesce(F.col("clean_text").rlike(r"[^\s]"), F.lit(False))


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Rejects poor documents; cuts out the lines that a whole host shares."""
    return _with_clean_text(line_frequency.judge(docs).where("kept"), docs.columns)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts out lines that repeat an earlier one; drops documents left empty.
    Adds ``row_id``, which tells rows apart also where ``doc_id`` does not."""
    found = similar_lines.remove_repeated_lines(docs)
    kept = _with_clean_text(found.where((F.col("n_removed") == 0) | _has_text()), docs.columns)
    return kept.withColumn("row_id", F.monotonically_increasing_id())


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one row of similar ones: that with the smallest id, or without an
    id if none has one, and the smallest ``row_id`` there.  ``row_id`` must be
    stored with ``docs``; it is dropped."""
    groups = similar_documents.group_similar(docs.select(F.col("row_id").alias("doc_id"), "text"))
    groups = groups.select(F.col("doc_id").alias("row_id"), F.col("component_id").alias("group"))
    placed = stored(docs.select("row_id", "doc_id").join(groups, "row_id"))
    least = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_id"))["row_id"]
    firsts = placed.groupBy("group").agg(least.alias("first"), F.count("*").alias("n")).where("n > 1")
    others = placed.join(broadcast_if_small(stored(firsts)), "group").where("row_id <> first").select("row_id")
    return docs.join(broadcast_if_small(stored(others), BROADCAST_IDS), "row_id", "left_anti").drop("row_id")


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts out passages of the benchmark; drops documents left empty."""
    found = benchmark_leaks.decontaminate(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return _with_clean_text(found.where((F.col("n_hit") == 0) | _has_text()), docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places every document's tokens in training sequences."""
    return packing.pack(packing.pieces(docs, f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"))


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a folder; the last one's result."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), work_folder(spark, "pipeline", uuid4().hex)
    for at, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{at}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
