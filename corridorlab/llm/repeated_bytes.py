"""Byte strings that occur twice or more in the corpus, by suffix sorting.

Every byte inside a string of ``WINDOW`` bytes that also starts somewhere else
is removed, from all places where it stands.

Text that can be repeated is found through ``parts``: stretches whose anchor
occurs more than once.  Each bucket receives the distinct stretches of its
anchors and sorts their suffixes, deep-shallow: a multikey quicksort orders them
by their first bytes, and groups that still agree, which are nearly all long
repeats, are resolved by blind tries.  In a group one suffix is the trie's first
path; each other suffix is compared with it once, and hangs off the path at the
depth and byte where it leaves.  Those that leave at the same place form the
next group.  Suffixes that follow the path for ``WINDOW`` bytes are repeats.

An anchor with very many occurrences, such as the edge of a passage that a third of
all documents share, would fill one bucket with its surroundings.  Its windows are
looked up by their fingerprints instead, which spread over all buckets.

Defined results: a null text is empty; repeated rows repeat each other's text;
columns other than ``doc_id`` and ``text`` are not carried along.  The rest of a
text is binary, as a cut may fall inside a character.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import as_strided
from pyspark.sql import DataFrame

from corridorlab.llm import parts

WINDOW = 400
#: Bytes of the grams that anchor a window.
_ANCHOR_BYTES = 32
#: Occurrences above which an anchor's windows are looked up by fingerprint.
HOT_OCCURRENCES = 50_000
#: Bytes that the shallow sort orders by, and that the tries compare at once.
_SHALLOW, _STEP = 16, 32
_ANCHORS, _TEXTS, _HOT, _KEPT = 0, 1, 2, 3
RESULT = "doc_id bigint, n_bytes bigint, n_removed bigint, spans array<struct<start:bigint,length:bigint>>, clean_text binary"


def _bytes_at(text: np.ndarray, places: np.ndarray, n: int) -> np.ndarray:
    """``n`` bytes from each place on, eight to a number."""
    return as_strided(text, (len(text) - n + 1, n), (1, 1))[places].view(">u8")


def repeated_suffixes(text: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    """Which of the suffixes at ``starts`` agree with another one in their
    first ``depth`` bytes."""
    text = np.concatenate([text, np.zeros(depth + _STEP, np.uint8)])
    repeated = np.zeros(len(starts), bool)
    shallow = min(_SHALLOW, depth // 8 * 8)
    if shallow:
        first = _bytes_at(text, starts, shallow).astype(np.uint64)
        order = np.lexsort(first.T[::-1])
        differs = (first[order][1:] != first[order][:-1]).any(1)
    else:
        order, differs = np.arange(len(starts)), np.zeros(max(len(starts) - 1, 0), bool)
    group = np.concatenate([[0], np.cumsum(differs)])[: len(starts)]
    same = np.full(len(starts), shallow)  # bytes that a suffix shares with its group
    while True:
        crowded = np.bincount(group)[group] > 1 if len(group) else np.zeros(0, bool)
        order, group, same = order[crowded], group[crowded], same[crowded]
        if not len(order):
            return repeated
        begins = np.concatenate([[True], group[1:] != group[:-1]])
        path = order[begins][np.cumsum(begins) - 1]
        follows = np.flatnonzero(~begins)
        at, along = starts[order], starts[path]
        for n in (_STEP, 8, 1):
            todo = follows[same[follows] < depth]
            while len(todo):
                a, b = at[todo] + same[todo], along[todo] + same[todo]
                equal = text[a] == text[b] if n == 1 else (_bytes_at(text, a, n) == _bytes_at(text, b, n)).all(1)
                todo = todo[equal]
                same[todo] += n
                todo = todo[same[todo] < depth]
        whole = follows[same[follows] >= depth]
        repeated[order[whole]] = repeated[path[whole]] = True
        leaves = follows[same[follows] < depth]
        order, group, same = order[leaves], group[leaves], same[leaves]
        branch = (group * (depth + 1) + same) * 256 + text[starts[order] + same]
        ranked = np.argsort(branch, kind="stable")
        order, same, branch = order[ranked], same[ranked], branch[ranked]
        group = np.concatenate([[0], np.cumsum(branch[1:] != branch[:-1])])[: len(order)]


class _Stretches:
    """The stretches of a part that may be repeated, given what the buckets
    say about their anchors."""

    def __init__(self, texts: parts.Texts, window: int, buckets: int, answers: dict[int, bytes] | None):
        self.prints = parts.Fingerprints(parts.byte_values()[texts.data])
        found = parts.stretches(self.prints, texts.offsets, window, min(_ANCHOR_BYTES, window))
        self.anchors, which, counts = np.unique(found.anchor, return_inverse=True, return_counts=True)
        self.counts = counts.astype(np.uint32)
        if answers is None:
            return
        code = parts.answered(self.anchors, buckets, answers)
        self.plain = found.take(((code == 1) | (code == 0) & (counts > 1))[which])
        self.hot = found.take((code == 2)[which]).windows()
        contents = self.prints.at(self.plain.first, self.plain.last + window)
        # Equal stretches have equal anchors: one of each is sent.
        _, self.sample, self.content, self.copies = np.unique(contents, return_index=True, return_inverse=True, return_counts=True)
        self.contents = contents[self.sample]
        self.hot_values, self.hot_place, self.hot_counts = np.unique(
            self.prints.at(self.hot, self.hot + window), return_inverse=True, return_counts=True
        )
        self.order, self.bounds = parts.by_bucket(self.plain.anchor[self.sample], buckets)


def _cut_out(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The stretches of ``data``, one after the other."""
    before = np.cumsum(lengths) - lengths
    return data[np.arange(lengths.sum()) + np.repeat(starts - before, lengths)]


def _sort_bucket(asked: list[tuple[int, int, bytes]], window: int) -> list[tuple[int, int, int, bytes]]:
    """For each part's stretches, which of their windows occur elsewhere."""
    contents, lengths, texts = [], [], []
    for _, _, body in asked:
        n = int(np.frombuffer(body, np.int64, 1)[0])
        contents.append(np.frombuffer(body, np.uint64, n, 8))
        lengths.append(np.frombuffer(body, np.int32, n, 8 + 8 * n).astype(np.int64))
        texts.append(np.frombuffer(body, np.uint8, -1, 8 + 12 * n))
    sizes, length, text = [len(c) for c in contents], np.concatenate(lengths), np.concatenate(texts)
    _, sample, which, copies = np.unique(np.concatenate(contents), return_index=True, return_inverse=True, return_counts=True)
    distinct = _cut_out(text, (np.cumsum(length) - length)[sample], length[sample])
    windows = length[sample] - window + 1
    first = np.cumsum(length[sample]) - length[sample]
    before = np.cumsum(windows) - windows
    starts = np.arange(windows.sum()) + np.repeat(first - before, windows)
    repeated = repeated_suffixes(distinct, starts, window) | np.repeat(copies > 1, windows)
    told = _cut_out(repeated, before[which], windows[which])
    ends = np.cumsum([w.sum() for w in np.split(windows[which], np.cumsum(sizes)[:-1])])
    return [(p, b, _TEXTS, np.packbits(x).tobytes()) for (p, b, _), x in zip(asked, np.split(told, ends[:-1]))]


def remove_repeats(documents: DataFrame, window: int = WINDOW, hot: int = HOT_OCCURRENCES) -> DataFrame:
    """``doc_id, n_bytes, n_removed, spans, clean_text`` of every document;
    ``spans`` are the removed runs of bytes."""
    buckets = parts.bucket_count(documents)
    dealt = parts.in_parts(documents, buckets)

    def ask_anchors(key: tuple, table: pa.Table) -> pa.Table:
        found = _Stretches(parts.Texts.of(table), window, buckets, None)
        return parts.rows(list(parts.questions(key[0].as_py(), _ANCHORS, found.anchors, buckets, found.counts)))

    def tell_anchors(table: pa.Table) -> pa.Table:
        told = parts.seen_elsewhere(parts.bodies(table, _ANCHORS), hot, counts=True)
        return parts.rows([(p, b, _ANCHORS, codes) for p, b, codes in told])

    def ask_texts(key: tuple, table: pa.Table, told: pa.Table) -> pa.Table:
        if not table.num_rows:
            return parts.rows([])
        part, answers = key[0].as_py(), {b: body for _, b, body in parts.bodies(told, _ANCHORS)}
        texts = parts.Texts.of(table)
        found = _Stretches(texts, window, buckets, answers)
        out = [parts.bundled(part, _KEPT, answers, buckets)]
        out += parts.questions(part, _HOT, found.hot_values, buckets)
        for bucket, (a, b) in enumerate(zip(found.bounds, found.bounds[1:])):
            if a < b:
                chosen = found.order[a:b]
                sent = found.plain.take(found.sample[chosen])
                length = sent.last - sent.first + window
                body = [np.int64(b - a), found.contents[chosen], length.astype(np.int32), _cut_out(texts.data, sent.first, length)]
                out.append((part, bucket, _TEXTS, b"".join(x.tobytes() for x in body)))
        return parts.rows(out)

    def tell_texts(table: pa.Table) -> pa.Table:
        out = [(p, b, _KEPT, body) for p, b, body in parts.bodies(table, _KEPT)]
        if asked := parts.bodies(table, _HOT):
            out += [(p, b, _HOT, codes) for p, b, codes in parts.seen_elsewhere(asked)]
        if asked := parts.bodies(table, _TEXTS):
            out += _sort_bucket(asked, window)
        return parts.rows(out)

    def remove(key: tuple, table: pa.Table, told: pa.Table) -> pa.Table:
        if not table.num_rows:
            return pa.table({c: [] for c in ("doc_id", "n_bytes", "n_removed", "spans", "clean_text")})
        texts = parts.Texts.of(table)
        known = {kind: {b: body for _, b, body in parts.bodies(told, kind)} for kind in (_TEXTS, _HOT)}
        found = _Stretches(texts, window, buckets, parts.unbundled(told, _KEPT))
        sent = found.plain.take(found.sample)
        windows = sent.last - sent.first + 1
        before = np.cumsum(windows) - windows
        repeated = np.repeat(found.copies > 1, windows)
        for bucket, body in known[_TEXTS].items():
            chosen = found.order[found.bounds[bucket] : found.bounds[bucket + 1]]
            places = np.arange(windows[chosen].sum()) + np.repeat(before[chosen] - (np.cumsum(windows[chosen]) - windows[chosen]), windows[chosen])
            repeated[places] |= np.unpackbits(np.frombuffer(body, np.uint8), count=len(places)).astype(bool)
        starts = found.plain.windows()[_cut_out(repeated, before[found.content], windows[found.content])]
        hot_repeated = (found.hot_counts > 1) | (parts.answered(found.hot_values, buckets, known[_HOT]) > 0)
        starts = np.concatenate([starts, found.hot[hot_repeated[found.hot_place]]])

        change = np.zeros(len(texts.data) + 1, np.int32)
        change[starts] += 1  # window starts are distinct
        change[starts + window] -= 1
        removed = np.cumsum(change[:-1]) > 0
        begins = removed.copy()
        inner = texts.offsets[1:-1]
        begins[1:] &= ~removed[:-1]
        inner = inner[inner < len(removed)]
        begins[inner] = removed[inner]  # a run ends with its document
        ends = removed.copy()
        ends[:-1] &= ~removed[1:] | begins[1:]
        first, last = np.flatnonzero(begins), np.flatnonzero(ends)
        document = np.searchsorted(texts.offsets, first, side="right") - 1
        spans = pa.StructArray.from_arrays([pa.array(first - texts.offsets[document]), pa.array(last - first + 1)], ["start", "length"])
        bounds = np.searchsorted(document, np.arange(len(texts.ids) + 1)).astype(np.int32)
        totals = np.concatenate([[0], np.cumsum(removed)])[texts.offsets]
        rest = pa.py_buffer((texts.offsets - totals).astype(np.int64)), pa.py_buffer(texts.data[~removed])
        return pa.table(
            {
                "doc_id": table.column("doc_id"),
                "n_bytes": np.diff(texts.offsets),
                "n_removed": np.diff(totals).astype(np.int64),
                "spans": pa.ListArray.from_arrays(pa.array(bounds), spans),
                "clean_text": pa.Array.from_buffers(pa.large_binary(), len(texts.ids), [None, *rest]).cast(pa.binary()),
            }
        )

    by_part = dealt.groupBy("part")
    anchors = by_part.applyInArrow(ask_anchors, parts.QUESTION).groupBy("bucket").applyInArrow(tell_anchors, parts.ANSWER)
    texts = by_part.cogroup(anchors.groupBy("part")).applyInArrow(ask_texts, parts.QUESTION)
    answers = texts.groupBy("bucket").applyInArrow(tell_texts, parts.ANSWER)
    return by_part.cogroup(answers.groupBy("part")).applyInArrow(remove, RESULT)
