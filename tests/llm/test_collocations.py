"""Collocations against a plain count of all phrases."""

from __future__ import annotations

import random
import re
from collections import Counter

import pyarrow as pa

from corridorlab.llm import collocations
from tests.llm.helpers import lower, sentence

SCHEMA = "lang string, text string, n bigint, words int"


def plain(rows, min_count, best):
    """The same result from nested loops."""
    counts = {}
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            found = counts.setdefault("und" if lang is None else lang, Counter())
            found.update(tuple(words[i : i + n]) for n in range(1, 5) for i in range(len(words) - n + 1))
            found[()] += len(words)
    out = []
    for lang, f in counts.items():
        known = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        ranked = []
        for p, a in known.items():
            inside = [b for q, b in known.items() if len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q)))]
            if any(100 * b >= 80 * a for b in inside):
                continue
            score, _, left, right = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            ranked.append((-score, -a, " ".join(p).encode(), left, right))
        for i, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:best]):
            out.append((lang, i + 1, phrase.decode(), -a, left, right, f[()], -score))
    return sorted(out)


def invented() -> list[tuple]:
    draw = random.Random(5)
    words = [sentence(draw, 1) for _ in range(12)]
    rows = []
    for i in range(150):
        text = "".join(draw.choice(words) + draw.choice([" ", " ", " ", "\t", ", ", "\n", "  ", ". "]) for _ in range(draw.randint(0, 40)))
        rows.append((draw.choice(["en", "fr", None, "und", ""]), text + " New York City is" * (i % 3)))
    return rows + [("en", None), ("en", ""), ("de", " .,"), (None, "a a a a a a a a"), ("en", " x\x00 É é"), ("fr", "go on " * 3000)]


def same(spark, rows, min_count, best):
    table = spark.createDataFrame([(*row, 1, 2) for row in rows], SCHEMA).repartition(3)
    assert sorted(map(tuple, collocations.collocations(table, min_count, best).collect())) == plain(rows, min_count, best)


def test_collocations_equal_a_plain_count(spark):
    same(spark, invented(), 5, 40)
    assert plain(invented(), 5, 40)


def test_blocks_do_not_change_the_counts(monkeypatch):
    rows = [("en" if lang is None else lang, text) for lang, text in invented() if text]
    batch = pa.record_batch([pa.array(column) for column in zip(*rows)], names=["lang", "text"])
    monkeypatch.setattr(collocations, "_CHUNK", 40)

    def counted(size):
        monkeypatch.setattr(collocations, "_BLOCK_WORDS", size)
        blocks = [block.to_bytes() for block in collocations._blocks([batch])]
        total = collocations._counted(collocations._union(pa.table({"states": blocks})), 2)
        return len(blocks), sorted(map(str, total.to_pylist()))

    (one, whole), (many, cut) = counted(10**6), counted(100)
    assert (one, whole) == (1, cut) and many > 20


def test_ranges_do_not_change_the_result(spark, monkeypatch):
    rows = [row for row in invented() if row[1]]
    table = spark.createDataFrame([(*row, 1, 2) for row in rows], SCHEMA)
    whole = sorted(map(str, collocations.phrase_counts(table, 2).collect()))
    monkeypatch.setattr(collocations, "_RANGE_CHARS", 500)
    monkeypatch.setattr(collocations, "_FAN", 4)  # three rounds
    assert len(collocations._ranges(collocations._texts(table), 40_000)) > 20
    assert sorted(map(str, collocations.phrase_counts(table.repartition(7), 2).collect())) == whole


def test_no_texts_give_no_phrases(spark):
    assert collocations.collocations(spark.createDataFrame([("en", None, 1, 1)], SCHEMA)).collect() == []
    assert collocations.collocations(spark.createDataFrame([], SCHEMA)).collect() == []
