"""Quality, leaks, licences, chat formatting and packing on small tables."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

from corridorlab.llm import benchmark_leaks, licences, line_frequency, packing, preference_quality, reply_trees
from tests.llm.helpers import DOCUMENTS, PLAIN_WORD, lower, sentence, texts


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame(texts(), DOCUMENTS)


def test_leaks_are_found_and_cut_out(spark):
    draw = random.Random(3)
    items = [(1, sentence(draw, 25)), (2, "Short Item here"), (3, None), (4, "")]
    rows = [(i, sentence(draw, 40), "h") for i in range(5)]
    rows += [(10, f"before, {items[0][1]} after!", "h"), (11, "a short ITEM, here b", "h"), (12, " ".join(items[0][1].split()[3:12]), "h"), (13, None, "h")]
    rows += [(14, f"x {' '.join(items[0][1].split()[5:15])} y", "h")]
    windows = {}
    for item, text in items:
        words = PLAIN_WORD.findall(lower(text))
        n = min(10, len(words))
        for i in range(len(words) - n + 1 if n else 0):
            windows.setdefault(tuple(words[i : i + n]), set()).add(item)
    found = benchmark_leaks.decontaminate(spark.createDataFrame(rows, DOCUMENTS), spark.createDataFrame(items, "item_id bigint, text string"))
    for r in found.collect():
        words, hit, seen = PLAIN_WORD.findall(lower(r.text)), set(), set()
        for window, ids in windows.items():
            for i in range(len(words) - len(window) + 1):
                if tuple(words[i : i + len(window)]) == window:
                    hit.update(range(i, i + len(window)))
                    seen |= ids
        assert (r.n_hit, set(r["items"] or [])) == (len(hit), seen)
        assert PLAIN_WORD.findall(lower(r.clean_text)) == [w for i, w in enumerate(words) if i not in hit]
    assert {r.doc_id for r in found.where("n_hit > 0").collect()} == {10, 11, 14}


def test_a_large_benchmark_is_scanned_in_blocks(spark, documents):
    items = documents.selectExpr("doc_id as item_id", "text")
    whole = benchmark_leaks.find_leaks(documents, items)
    blocks = benchmark_leaks.find_leaks(documents, items, block_rows=50)
    rows = lambda found: {r._row: (r.leaks, sorted(r["items"])) for r in found.collect()}
    assert rows(whole) == rows(blocks)


def test_frequent_lines_go_and_depleted_documents_fail(spark):
    draw = random.Random(5)
    notice = "all pages of this host end with the same notice"
    rows = [(i, f"{sentence(draw, 30)}\n{notice}", "a") for i in range(30)]
    rows += [(50 + i, "\n".join([notice] * 5) + f"\n{sentence(draw, 4)}", "a") for i in range(3)]
    rows += [(60 + i, sentence(random.Random(9), 40), "a") for i in range(30)]  # copies of one page
    found = {r.doc_id: r for r in line_frequency.judge(spark.createDataFrame(rows, DOCUMENTS)).collect()}
    assert all(found[i].kept and notice not in found[i].clean_text for i in range(30))
    assert not any(found[50 + i].kept for i in range(3))
    assert all(found[60 + i].kept for i in range(30))


def test_a_notice_longer_than_the_content_is_frequent(spark):
    draw = random.Random(6)
    notice, footer = sentence(draw, 40), "a short footer"
    rows = [(i, f"{notice}\n{sentence(draw, 4)}\n{footer}", "a") for i in range(30)]
    rows += [(50 + i, f"{notice}\n{sentence(draw, 60)}", "a") for i in range(3)]
    found = {r.doc_id: r for r in line_frequency.judge(spark.createDataFrame(rows, DOCUMENTS)).collect()}
    assert all(found[i].words_left == 4 and not found[i].kept for i in range(30))
    assert all(found[50 + i].clean_text == rows[30 + i][1].split("\n")[1] and found[50 + i].kept for i in range(3))


def test_licences(spark):
    rows = [
        (1, "Code. Licensed under the Apache License, Version 2.0 today", "h"),
        (2, "licensed CC-BY by, all rights reserved. CC BY", "h"),
        (3, "the licence is not under any version", "h"),
        (4, None, "h"),
        (5, "Licensed now under the Apache License, Version 2.0", "h"),
    ]
    found = {r.doc_id: r for r in licences.scan(spark.createDataFrame(rows, DOCUMENTS)).collect()}
    assert found[1].labels == ["apache-2.0"] and found[5].labels == ["apache-2.0"]
    assert [(p.place, p.label) for p in found[2].phrases] == [(1, "cc-by"), (4, "reserved"), (7, "cc-by")]
    assert found[3].labels == found[4].labels == [] and found[4].score == 0


def test_reply_trees_rank_and_read_back(spark):
    # Invented messages that hold the template's own marks.
    marked = "\\</turn>\n<turn user> \\o \\\\c"
    rows = [
        (1, 1, None, "user", marked, 0.0),
        (1, 2, 1, "assistant", marked + "\\", 1.0),
        (1, 3, 1, "assistant", None, 3.0),
        (1, 4, 2, "us>er\n", "", None),
        (2, 1, 99, None, "alone", 0.0),
        (3, 1, None, "user", "u", 0.0),
        *[(3, i, i - 1, "assistant" if i % 2 == 0 else "user", f"t{i}", 0.0) for i in range(2, 20)],
    ]
    messages = spark.createDataFrame(rows, "tree int, node int, parent int, role string, text string, score double")
    made = reply_trees.conversations(messages).withColumn("turns", reply_trees.read_turns(reply_trees.F.col("formatted")))
    made = made.withColumn("said", reply_trees.read_loss(reply_trees.F.col("formatted"), reply_trees.F.col("loss")))
    found = {(r.tree, r["rank"]): r for r in made.collect()}
    assert [tuple(t) for t in found[1, 1].turns] == [("user", marked), ("assistant", "")]
    assert [tuple(t) for t in found[1, 2].turns] == [("user", marked), ("assistant", marked + "\\"), ("us>er\n", "")]
    assert found[1, 2].said == marked + "\\"
    assert [tuple(t) for t in found[2, 1].turns] == [("", "alone")]
    assert found[3, 1].said == "".join(f"t{i}" for i in range(2, 20, 2))
    assert reply_trees.conversations(messages, branches=1).count() == 3
    with pytest.raises(ValueError, match="cycle"):
        reply_trees.conversations(messages.where("tree = 1").withColumn("parent", 3 - messages["node"]).where("node < 3"))


def test_messages_without_a_tree_form_one(spark):
    # Invented messages.
    rows = [(None, 1, "user", "q"), (None, 2, "assistant", "a"), (5, 1, "user", "other")]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    found = reply_trees.conversations(reply_trees.linear_tree(turns)).select("tree", "n_turns").collect()
    assert {tuple(r) for r in found} == {(None, 2), (5, 1)}


def test_quality_from_preferences(spark):
    draw = random.Random(4)
    good = [(i, sentence(draw, 40), "h") for i in range(60)]
    bad = [(100 + i, "*** ".join(sentence(draw, 30).upper().split()), "h") for i in range(20)]
    labels = [(i, int(i < 100)) for i, _, _ in good + bad if i % 2] + [(7, None), (None, 1)]
    documents = spark.createDataFrame([*good, *bad, (200, None, "h")], DOCUMENTS)
    model = preference_quality.fit(documents, spark.createDataFrame(labels, "doc_id bigint, quality int"))
    found = {r.doc_id: r for r in preference_quality.score(documents, model).collect()}
    held_out = [i for i, _, _ in good + bad if i % 2 == 0]
    assert np.mean([found[i].predicted == (i < 100) for i in held_out]) > 0.95
    assert 0 <= found[200].score <= 1
    none = preference_quality.fit(documents, spark.createDataFrame([], "doc_id bigint, quality int"))
    assert {r.score for r in preference_quality.score(documents.limit(3), none).collect()} == {0.5}


def test_special_tokens_depend_on_case():
    from tokenizers import Tokenizer

    path = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    with open(path, encoding="utf-8") as file:
        words = packing.WordTokenizer(file.read())
    made_up = ["<|endoftext|>", "<|ENDOFTEXT|>", "One<|endoftext|>two\n<|EndOfText|> three", "<|end of text|>", "Plain"]
    expected = [Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids for text in made_up]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in words.ids(made_up)] == expected


def test_packing_keeps_every_token(spark, documents):
    path = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    cut = packing.pieces(documents, path, size=32, with_ids=True)
    packed = packing.pack(cut, size=32, rank_rows=3)
    rows = packed.collect()
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    for doc, text, _ in texts():
        mine = sorted((r.piece, bytes(r.ids)) for r in rows if r.doc_id == doc)
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, packing.END_TOKEN]
        assert np.frombuffer(b"".join(p for _, p in mine), "<u4").tolist() == ids
    sequences = {r.sequence_id: bytes(r.ids) for r in packing.sequences(packed).collect()}
    for r in rows:
        assert sequences[r.sequence_id][4 * r.offset : 4 * (r.offset + r.length)] == bytes(r.ids)
    assert sum(map(len, sequences.values())) == 4 * sum(r.length for r in rows)
    assert packing.pack(packing.pieces(documents.limit(0), path)).count() == 0


def test_best_two_fit_replaces_the_smallest():
    # 6 leaves a gap of 4; 3 fits greedily, but 2 and 2 fill it.
    assert packing.plan({6: 1, 3: 1, 2: 2}, 10)[0] == ((6, 2, 2), 1)
    draw = np.random.default_rng(1)
    counts = {int(k): int(v) for k, v in zip(range(1, 65), draw.integers(0, 50, 64)) if v}
    made = packing.plan(counts, 64)
    used = dict.fromkeys(counts, 0)
    for chosen, times in made:
        assert sum(chosen) <= 64
        for length in chosen:
            used[length] += times
    assert used == counts


def test_odd_tables(spark):
    rows = [(None, "a b c", None), (None, "a b c", None), (1, None, "x"), (1, "a b c", "x"), (1, "a b c", "x")]
    items = spark.createDataFrame([(1, "a b c")], "item_id bigint, text string")
    for n, table in ((0, spark.createDataFrame([], DOCUMENTS)), (5, spark.createDataFrame(rows, DOCUMENTS))):
        assert line_frequency.judge(table).count() == n
        assert licences.scan(table).count() == n
        assert benchmark_leaks.decontaminate(table, items).count() == n
        assert benchmark_leaks.decontaminate(table, items.limit(0)).count() == n
