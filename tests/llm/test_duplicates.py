"""The operators that find copies, against plain versions of what they compute."""

from __future__ import annotations

import random

import pytest

from corridorlab.llm import copied_passages, repeated_bytes, similar_documents, similar_lines, similar_sets
from tests.llm.helpers import DOCUMENTS, SPACE_WORD, lower, sentence, texts


@pytest.fixture(scope="module")
def rows():
    return texts()


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, DOCUMENTS)


def test_copied_passages_of_earlier_documents_go(documents, rows):
    seen, expected = {}, {}
    for doc, text, _ in rows:
        words, hit = SPACE_WORD.findall(text or ""), set()
        for i in range(len(words) - 12):
            if seen.setdefault(tuple(words[i : i + 13]), doc) < doc:
                hit.update(range(i, i + 13))
        expected[doc] = (len(words), len(hit), " ".join(w for i, w in enumerate(words) if i not in hit))
    found = copied_passages.remove_copies(documents).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.clean_text) for r in found} == expected
    assert sum(r.n_removed for r in found) > 0
    assert all(f.length >= 13 and f.source < r.doc_id for r in found for f in r.factors)


@pytest.mark.parametrize("hot", [50_000, 1])
@pytest.mark.parametrize("window", [40, 7])
def test_repeated_byte_strings_go(documents, rows, window, hot):
    data = {doc: (text or "").encode() for doc, text, _ in rows}
    strings = [b[i : i + window] for b in data.values() for i in range(len(b) - window + 1)]
    twice = {s for s in strings if strings.count(s) > 1}
    for r in repeated_bytes.remove_repeats(documents, window, hot).collect():
        text, hit = data[r.doc_id], set()
        for i in range(len(text) - window + 1):
            if text[i : i + window] in twice:
                hit.update(range(i, i + window))
        assert bytes(r.clean_text) == bytes(b for i, b in enumerate(text) if i not in hit)
        assert (r.n_bytes, r.n_removed) == (len(text), len(hit))
        assert sum(s.length for s in r.spans) == len(hit)
        assert len(r.spans) == sum(i - 1 not in hit for i in hit)


def _groups(sets: dict) -> dict:
    """The least key reachable through similar sets."""
    group = {k: k for k in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                shared = len(sets[a] & sets[b])
                if shared and 100 * shared >= 75 * len(sets[a] | sets[b]) and group[a] < group[b]:
                    group[b], changed = group[a], True
    return group


def _shingles(text: str | None) -> set:
    words = SPACE_WORD.findall(lower(text))
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


@pytest.mark.parametrize("seed", [1, 2])
def test_similar_documents_form_groups(spark, seed):
    rows = texts(seed)
    base = max((t for _, t, _ in rows if t), key=lambda t: len(set(t.split()))).split()
    edited = [" ".join([*base[:i], "edit", *base[i + 1 :]]) for i in range(0, len(base), 3)]
    short = [f"a b c d e f g h {x}" for x in ("i", "i j", "j", "i j k")]
    rows += [(100 + i, t, "host") for i, t in enumerate(edited + short)]
    sets = {doc: _shingles(text) for doc, text, _ in rows}
    found = similar_documents.group_similar(spark.createDataFrame(rows, DOCUMENTS)).collect()
    assert {r.doc_id: r.component_id for r in found} == _groups(sets)
    assert {r.doc_id: r.n_shingles for r in found} == {k: len(s) for k, s in sets.items()}


def test_later_similar_lines_go(documents, rows):
    sets = {(doc, at): _shingles(line) for doc, text, _ in rows for at, line in enumerate((text or "").split("\n"))}
    group = _groups(sets)
    for r in similar_lines.remove_repeated_lines(documents).collect():
        lines = (r.text or "").split("\n")
        kept = [line for at, line in enumerate(lines) if group[r.doc_id, at] == (r.doc_id, at)]
        assert (r.clean_text or "") == "\n".join(kept)
        assert r.n_removed == len(lines) - len(kept)


@pytest.mark.parametrize(
    "operator",
    [copied_passages.remove_copies, repeated_bytes.remove_repeats, similar_documents.group_similar, similar_lines.remove_repeated_lines],
)
def test_odd_tables(spark, operator):
    assert operator(spark.createDataFrame([], DOCUMENTS)).count() == 0
    rows = [(None, "a b c", None), (None, "a b c", None), (1, None, "x"), (1, "a b c", "x"), (1, "a b c", "x")]
    assert operator(spark.createDataFrame(rows, DOCUMENTS)).count() == len(rows)


@pytest.mark.parametrize("doc", [None, 7])
def test_lines_go_from_their_own_document_only(spark, doc):
    draw = random.Random(8)
    shared, *own = [sentence(draw, 12) for _ in range(5)]
    rows = [(doc, f"{shared}\n{own[0]}", "h"), (doc, f"{own[1]}\n{shared}", "h"), (doc, f"{own[2]}\n{own[3]}", "h")]
    found = similar_lines.remove_repeated_lines(spark.createDataFrame(rows, DOCUMENTS)).collect()
    assert sorted(line for r in found for line in r.clean_text.split("\n")) == sorted([shared, *own])


def test_edited_copies_are_compared_by_place_of_edit(spark, monkeypatch):
    """Pairs compared do not grow with the number of copies."""
    draw, compared = random.Random(6), []
    plain = similar_sets._compared
    monkeypatch.setattr(similar_sets, "_compared", lambda pairs, sets: compared.append(pairs.count()) or plain(pairs, sets))
    words, lines = sentence(draw, 30).split(), []
    for i in range(300):
        at = i % len(words)
        lines.append(" ".join([*words[:at], f"edit{i}", *words[at + 1 :]]))
    found = similar_lines.line_groups(spark.createDataFrame([(i, line, "h") for i, line in enumerate(lines)], DOCUMENTS))
    groups = _groups({i: _shingles(line) for i, line in enumerate(lines)})
    assert found.where("not first").count() == sum(first != i for i, first in groups.items())
    assert sum(compared) < 1000


def test_lines_with_a_common_phrase_are_not_compared(spark, monkeypatch):
    """Only lines that share several shingles are read again."""
    kept, plain = [], similar_lines.stored
    monkeypatch.setattr(similar_lines, "stored", lambda table: kept.append(plain(table)) or kept[-1])
    words = [[f"word{i}x{k}" for k in range(16)] for i in range(100)]
    lines = [" ".join([*w[:8], "as well as in the", *w[8:]]) for w in words]
    rows = [(i, line, "h") for i, line in enumerate([*lines, f"{lines[0]} more"])]
    found = similar_lines.line_groups(spark.createDataFrame(rows, DOCUMENTS))
    assert found.count() == 2
    assert [table.count() for table in kept if {"size", "elements"} <= set(table.columns)] == [2]


def test_shingles_meet_in_one_shuffle(spark, monkeypatch):
    """No table of shingles is joined back to the lines, which would shuffle
    them once more as soon as it is too large to broadcast."""
    kept, plain = [], similar_lines.stored
    monkeypatch.setattr(similar_lines, "stored", lambda table: kept.append(plain(table)) or kept[-1])
    draw = random.Random(10)
    line = sentence(draw, 20)
    rows = [(i, text, "h") for i, text in enumerate([line, f"{line} more", sentence(draw, 20)])]
    assert similar_lines.line_groups(spark.createDataFrame(rows, DOCUMENTS)).count() == 2
    assert kept and not [table.columns for table in kept if "element" in table.columns]


def test_short_similar_lines_are_found(spark):
    draw, lines = random.Random(9), []
    for size in range(1, 17):
        words = [f"s{size}{w}" for w in sentence(draw, size).split()]
        lines += [" ".join(w) for w in (words, [*words, "end"], ["begin", *words], [*words, "two", "more"], words[:-1] + ["last"])]
    groups = _groups({i: _shingles(line) for i, line in enumerate(lines)})
    found = similar_lines.remove_repeated_lines(spark.createDataFrame([(i, line, "h") for i, line in enumerate(lines)], DOCUMENTS))
    assert {r.doc_id for r in found.collect() if r.n_removed} == {i for i, first in groups.items() if first != i}


def test_long_words_made_to_collide_are_told_apart(spark):
    # Made up for the test: two words without a common letter at any place, whose
    # sums modulo a power of two are equal for every odd base.
    word = "".join("ab"[n.bit_count() % 2] for n in range(2048))
    texts = [word, word.translate(str.maketrans("ab", "ba"))]
    table = spark.createDataFrame([(i, " ".join([w] * 13)) for i, w in enumerate(texts)], "doc_id long, text string")
    assert [r.n_removed for r in copied_passages.remove_copies(table).collect()] == [0, 0]
    assert {(r.doc_id, r.component_id) for r in similar_documents.group_similar(table).collect()} == {(0, 0), (1, 1)}
