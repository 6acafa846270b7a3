"""Passages copied from earlier documents, by relative Lempel-Ziv parsing.

A document is written as a series of factors, each a copy of a stretch of an
earlier document, and what lies between them.  The reference is the whole
corpus: its windows of ``WINDOW`` words are indexed in blocks, each of which
holds the windows of one range of fingerprints with the earliest document that
has them.  A document is parsed against every block that can hold one of its
windows.  Parsing is greedy: a factor goes on as long as the next window is found
in the same earlier document.  Windows that lie across the boundary of two factors
are looked up as well, so no copy of ``WINDOW`` words is missed wherever the
factors happen to meet.  The words of all factors are removed.

The blocks are asked through ``parts``: only for windows whose anchor occurs
elsewhere, and once per part.  Windows are compared by 64-bit fingerprints.

Defined results: a null or empty text has no words; a null id counts as later
than all others; documents with the same id are not copies of each other;
columns other than ``doc_id`` and ``text`` are not carried along.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from corridorlab.llm import parts

WINDOW = 13
#: Words of the grams that anchor a window.
_ANCHOR_WORDS = 6
_ANCHORS, _WINDOWS, _KEPT = 0, 1, 2
RESULT = (
    "doc_id bigint, n_words bigint, n_removed bigint, "
    "factors array<struct<start:bigint,length:bigint,source:bigint>>, clean_text string"
)


def _candidates(words: parts.Words, window: int, buckets: int, answers: dict[int, bytes] | None) -> tuple:
    """Anchors of the part, and, given the answers about them, the starts,
    fingerprints and documents of the windows that may occur elsewhere."""
    prints = parts.Fingerprints(words.hashes)
    found = parts.stretches(prints, words.offsets, window, min(_ANCHOR_WORDS, window))
    anchors, which, counts = np.unique(found.anchor, return_inverse=True, return_counts=True)
    if answers is None:
        return (anchors,)
    repeated = (counts > 1) | (parts.answered(anchors, buckets, answers) > 0)
    starts = found.take(repeated[which]).windows()
    values, place = np.unique(prints.at(starts, starts + window), return_inverse=True)
    owner = words.texts.ids[np.searchsorted(words.offsets, starts, side="right") - 1]
    earliest = np.full(len(values), np.iinfo(np.int64).max)
    np.minimum.at(earliest, place, owner)
    return anchors, starts, values, place, owner, earliest


def _factors(starts: np.ndarray, source: np.ndarray, document: np.ndarray, window: int) -> tuple:
    """Greedy factors: first window, length in words, source and document of
    runs of windows that have the same source."""
    new = np.ones(len(starts), bool)
    new[1:] = (starts[1:] != starts[:-1] + 1) | (source[1:] != source[:-1]) | (document[1:] != document[:-1])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(starts))[: len(first)] - 1
    return starts[first], starts[last] - starts[first] + window, source[first], document[first]


def _without(words: parts.Words, removed: np.ndarray) -> pa.Array:
    """The texts made of the words that are not removed, joined by one space."""
    data = words.texts.data.copy()
    kept = np.flatnonzero(~removed)
    starts, stops = words.starts[kept], words.stops[kept]
    document = np.searchsorted(words.offsets, kept, side="right") - 1
    joined = np.zeros(len(kept), bool)  # another word of the same document follows
    joined[:-1] = document[1:] == document[:-1]
    data[stops[joined]] = 32
    change = np.zeros(len(data) + 2, np.int8)
    change[starts] += 1
    change[stops + joined] -= 1
    shown = np.cumsum(change[: len(data)], dtype=np.int8).astype(bool)
    lengths = np.concatenate([[0], np.cumsum(shown)])[words.texts.offsets]
    return pa.LargeStringArray.from_buffers(len(words.texts.ids), pa.py_buffer(lengths.astype(np.int64)), pa.py_buffer(data[shown])).cast(pa.string())


def remove_copies(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """``doc_id, n_words, n_removed, factors, clean_text`` of every document.

    ``factors`` are the copied stretches, in words, with the earliest document
    that has them; ``clean_text`` holds the other words, joined by spaces."""
    buckets = parts.bucket_count(documents)
    dealt = parts.in_parts(documents, buckets)

    def ask_anchors(key: tuple, table: pa.Table) -> pa.Table:
        (anchors,) = _candidates(parts.Words(table), window, buckets, None)
        return parts.rows(list(parts.questions(key[0].as_py(), _ANCHORS, anchors, buckets)))

    def tell_anchors(table: pa.Table) -> pa.Table:
        return parts.rows([(p, b, _ANCHORS, bits) for p, b, bits in parts.seen_elsewhere(parts.bodies(table, _ANCHORS))])

    def ask_windows(key: tuple, table: pa.Table, told: pa.Table) -> pa.Table:
        part, answers = key[0].as_py(), {b: body for _, b, body in parts.bodies(told, _ANCHORS)}
        if not table.num_rows:
            return parts.rows([])
        _, _, values, _, _, earliest = _candidates(parts.Words(table), window, buckets, answers)
        # The answers about anchors are needed again: they go along.
        return parts.rows([*parts.questions(part, _WINDOWS, values, buckets, earliest), parts.bundled(part, _KEPT, answers, buckets)])

    def tell_windows(table: pa.Table) -> pa.Table:
        asked = parts.bodies(table, _WINDOWS)
        kept = [(p, b, _KEPT, body) for p, b, body in parts.bodies(table, _KEPT)]
        if not asked:
            return parts.rows(kept)
        sizes = [len(body) // 16 for _, _, body in asked]
        values = np.concatenate([np.frombuffer(body, np.uint64, n) for (_, _, body), n in zip(asked, sizes)])
        owner = np.concatenate([np.frombuffer(body, np.int64, n, 8 * n) for (_, _, body), n in zip(asked, sizes)])
        order = np.argsort(values, kind="stable")
        starts = np.flatnonzero(np.concatenate([[True], values[order][1:] != values[order][:-1]]))
        first = np.empty_like(owner)
        first[order] = np.repeat(np.minimum.reduceat(owner[order], starts), np.diff(np.append(starts, len(order))))
        ends = np.cumsum(sizes)
        answers = [(p, b, _WINDOWS, first[e - n : e].tobytes()) for (p, b, _), n, e in zip(asked, sizes, ends)]
        return parts.rows(answers + kept)

    def parse(key: tuple, table: pa.Table, told: pa.Table) -> pa.Table:
        if not table.num_rows:
            return pa.table({c: [] for c in ("doc_id", "n_words", "n_removed", "factors", "clean_text")})
        words = parts.Words(table)
        _, starts, values, place, owner, _ = _candidates(words, window, buckets, parts.unbundled(told, _KEPT))
        sources = {b: body for _, b, body in parts.bodies(told, _WINDOWS)}
        source = parts.answered(values, buckets, sources, np.int64)[place]
        copied = source < owner
        document = np.searchsorted(words.offsets, starts, side="right") - 1
        begin, length, source, document = _factors(starts[copied], source[copied], document[copied], window)
        change = np.zeros(len(words.starts) + 1, np.int32)
        np.add.at(change, begin, 1)
        np.add.at(change, begin + length, -1)
        removed = np.cumsum(change[:-1]) > 0
        n = len(words.texts.ids)
        fields = [pa.array(x) for x in (begin - words.offsets[document], length, source)]
        factors = pa.ListArray.from_arrays(
            pa.array(np.searchsorted(document, np.arange(n + 1)).astype(np.int32)), pa.StructArray.from_arrays(fields, ["start", "length", "source"])
        )
        totals = np.concatenate([[0], np.cumsum(removed)])[words.offsets]
        return pa.table(
            {
                "doc_id": table.column("doc_id"),
                "n_words": np.diff(words.offsets).astype(np.int64),
                "n_removed": np.diff(totals).astype(np.int64),
                "factors": factors,
                "clean_text": _without(words, removed),
            }
        )

    by_part = dealt.groupBy("part")
    anchors = by_part.applyInArrow(ask_anchors, parts.QUESTION).groupBy("bucket").applyInArrow(tell_anchors, parts.ANSWER)
    windows = by_part.cogroup(anchors.groupBy("part")).applyInArrow(ask_windows, parts.QUESTION)
    answers = windows.groupBy("bucket").applyInArrow(tell_windows, parts.ANSWER)
    return by_part.cogroup(answers.groupBy("part")).applyInArrow(parse, RESULT)
