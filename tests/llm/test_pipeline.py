"""Stages of the corpus pipeline on small tables."""

from __future__ import annotations

import random

import corpus_pipeline
from tests.llm.helpers import DOCUMENTS, sentence


def test_one_row_of_similar_ones_stays(spark):
    draw = random.Random(2)
    a, b, c, d, e = (sentence(draw, 40) for _ in range(5))
    rows = [(1, a), (1, a), (2, b), (2, c), (3, f"{b} end"), (None, d), (None, d), (None, e), (9, f"{e} end"), (0, f"{b} stop")]
    table = spark.createDataFrame([(*r, "h", i) for i, r in enumerate(rows)], f"{DOCUMENTS}, row_id bigint")
    found = [(r.doc_id, r.text) for r in corpus_pipeline.near_duplicates(spark, table, "").collect()]
    assert sorted(found, key=str) == sorted([(1, a), (2, c), (0, f"{b} stop"), (None, d), (9, f"{e} end")], key=str)


def test_a_source_delivered_twice_stays_once(spark, tmp_path):
    draw = random.Random(3)
    rows = [(i if i % 3 else None, f"{sentence(draw, 20)}\n{sentence(draw, 20)}", "h") for i in range(9)]
    corpus_pipeline.line_dedup(spark, spark.createDataFrame(rows * 2, DOCUMENTS), "").write.parquet(f"{tmp_path}/lines")
    found = corpus_pipeline.near_duplicates(spark, spark.read.parquet(f"{tmp_path}/lines"), "")
    assert found.columns == ["doc_id", "text", "source"]
    assert sorted(r.text for r in found.collect()) == sorted(text for _, text, _ in rows)
