"""Finding repeated windows in a corpus that no task can hold.

Documents are dealt to *parts* by a hash of their id, and fingerprints of their
windows to *buckets* by value.  A part asks each bucket about its distinct
fingerprints once, however often they occur in the part, and the bucket answers
with a few bits for each.  So a passage that a third of all documents share
weighs no more than one row per part, and answers are small.  The part works
out the same list of questions again when it reads the answers.

Not every window is asked about.  Each window is represented by its smallest
``k``-gram (by hash): equal windows choose equal grams, and neighbouring windows
mostly share one, so the few chosen grams, the *anchors*, tell which stretches of
text can be repeated at all.

Everything here works on one part or bucket as numpy arrays.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Parts for each bucket: a part holds texts, which take more memory.
_PARTS_PER_BUCKET = 4
QUESTION = "part int, bucket int, kind int, body binary"
ANSWER = QUESTION

#: Bytes from which a word has a hash of its own kind.  Fingerprints are sums
#: modulo a power of two, for which long texts with equal fingerprints are known.
_LONG_WORD = 32

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def bucket_count(documents: DataFrame) -> int:
    """A bucket for each shuffle partition of the session."""
    return int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def in_parts(documents: DataFrame, buckets: int) -> DataFrame:
    """``part, doc_id, text``; equal ids share a part."""
    part = F.pmod(F.xxhash64("doc_id", F.lit("part")), F.lit(_PARTS_PER_BUCKET * buckets)).cast("int")
    return documents.select(part.alias("part"), F.col("doc_id").cast("bigint"), "text")


@lru_cache(maxsize=2)
def _powers(size: int, base: int) -> np.ndarray:
    out = np.full(size, np.uint64(base))
    out[0] = 1
    return np.multiply.accumulate(out)


def _mixed(h: np.ndarray) -> np.ndarray:
    h ^= h >> np.uint64(31)
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(29)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(32)
    return h


class Fingerprints:
    """64-bit hashes of any stretch of a sequence of numbers."""

    def __init__(self, values: np.ndarray):
        room = 1 << (len(values) + 1).bit_length()
        self._back = _powers(room, int(_BASE_INVERSE))
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * _powers(room, int(_BASE))[: len(values)], out=self._sums[1:])

    def at(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        return _mixed((self._sums[stops] - self._sums[starts]) * self._back[starts])

    def all(self, n: int) -> np.ndarray:
        """Hashes of every stretch of ``n``."""
        sums = self._sums
        return _mixed((sums[n:] - sums[:-n]) * self._back[: max(len(sums) - n, 0)])


@lru_cache(maxsize=1)
def byte_values() -> np.ndarray:
    """A random number for each byte value."""
    return _mixed(np.arange(1, 257, dtype=np.uint64) * _BASE)


@dataclass
class Texts:
    """The documents of a part, one after the other."""

    ids: np.ndarray
    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> Texts:
        """A null id counts as the largest, a null text as empty."""
        ids = table.column("doc_id").combine_chunks().fill_null(np.iinfo(np.int64).max).to_numpy(zero_copy_only=False)
        column = table.column("text").cast(pa.large_string()).combine_chunks().fill_null("")
        column = column.chunk(0) if isinstance(column, pa.ChunkedArray) else column
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
        data = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]] if data else np.zeros(0, np.uint8)
        return cls(ids, data, bounds - bounds[0])


class Words:
    """The words of a part, with their places in its bytes."""

    def __init__(self, table: pa.Table, lower: bool = False):
        """``lower`` puts A-Z in lower case."""
        self.texts = texts = Texts.of(table)
        data = texts.data
        if lower:
            data = texts.data = data + np.uint8(32) * ((data >= 65) & (data <= 90))
        inside = np.ones(len(data) + 2, bool)  # with a blank before and after
        inside[0] = inside[-1] = False
        inside[1:-1] = (data != 32) & ((data < 9) | (data > 13))
        begins = inside[1:-1] & ~inside[:-2]
        ends = inside[1:-1] & ~inside[2:]
        edges = texts.offsets[1:-1]
        edges = edges[(edges > 0) & (edges < len(data))]
        begins[edges] = inside[1:-1][edges]
        ends[edges - 1] = inside[1:-1][edges - 1]
        self.starts, self.stops = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        self.offsets = np.searchsorted(self.starts, texts.offsets)
        self.hashes = Fingerprints(byte_values()[data]).at(self.starts, self.stops)
        for at in np.flatnonzero(self.stops - self.starts >= _LONG_WORD).tolist():
            word = data[self.starts[at] : self.stops[at]].tobytes()
            self.hashes[at] = int.from_bytes(blake2b(word, digest_size=8).digest(), "little")


@dataclass
class Stretches:
    """Runs of windows of one document with the same anchor: the first and
    last window start, and the anchor's hash."""

    first: np.ndarray
    last: np.ndarray
    anchor: np.ndarray

    def take(self, chosen: np.ndarray) -> Stretches:
        return Stretches(self.first[chosen], self.last[chosen], self.anchor[chosen])

    def windows(self) -> np.ndarray:
        """All window starts."""
        counts = self.last - self.first + 1
        before = np.cumsum(counts) - counts
        return np.arange(counts.sum()) + np.repeat(self.first - before, counts)


def stretches(prints: Fingerprints, offsets: np.ndarray, window: int, k: int) -> Stretches:
    """All windows inside the documents that ``offsets`` delimit."""
    grams = prints.all(k)
    width = window - k + 1
    if len(grams) < width:
        none = np.zeros(0, np.int64)
        return Stretches(none, none, none.astype(np.uint64))
    low = np.uint64(0xFFFFFFFF)
    least = (grams & ~low) | np.arange(len(grams), dtype=np.uint64)  # the smallest gram, the first of equals
    reach = 1
    while 2 * reach <= width:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    if reach < width:
        least = np.minimum(least[: len(grams) - width + 1], least[width - reach :][: len(grams) - width + 1])
    anchor = (least & low).astype(np.int64)
    # A window is valid if it ends in the document where it starts.
    inner = offsets[1:-1]
    across = np.zeros(len(anchor) + 1, np.int32)
    np.add.at(across, np.clip(inner - window + 1, 0, len(anchor)), 1)
    np.add.at(across, np.clip(inner, 0, len(anchor)), -1)
    valid = np.cumsum(across[:-1]) == 0
    new = np.ones(len(anchor) + 1, bool)
    new[1:-1] = anchor[1:] != anchor[:-1]
    new[1:-1] |= valid[1:] != valid[:-1]
    new[1:-1] |= (across[1:-1] != 0)
    starts = np.flatnonzero(new)
    firsts, lasts = starts[:-1], starts[1:] - 1
    keep = valid[firsts]
    firsts, lasts = firsts[keep], lasts[keep]
    return Stretches(firsts, lasts, grams[anchor[firsts]])


def by_bucket(values: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The order that sorts ``values`` by bucket, and the bounds of the buckets."""
    bucket = (values % np.uint64(buckets)).astype(np.uint16 if buckets < 1 << 16 else np.int64)
    order = np.argsort(bucket, kind="stable")
    return order, np.searchsorted(bucket[order], np.arange(buckets + 1))


def questions(part: int, kind: int, values: np.ndarray, buckets: int, *more: np.ndarray) -> Iterator[tuple[int, int, int, bytes]]:
    """A row for each bucket: its values, then what ``more`` has for them."""
    order, bounds = by_bucket(values, buckets)
    columns = [x[order] for x in (values, *more)]
    for bucket, (a, b) in enumerate(zip(bounds, bounds[1:])):
        if a < b:
            yield part, bucket, kind, b"".join(x[a:b].tobytes() for x in columns)


def answered(values: np.ndarray, buckets: int, answers: dict[int, bytes], kind: type = np.uint8) -> np.ndarray:
    """What the buckets said about ``values``, one number of ``kind`` each."""
    order, bounds = by_bucket(values, buckets)
    out = np.zeros(len(values), kind)
    for bucket, body in answers.items():
        out[order[bounds[bucket] : bounds[bucket + 1]]] = np.frombuffer(body, kind)
    return out


def rows(found: list[tuple[int, int, int, bytes]]) -> pa.Table:
    """Question or answer rows as a table."""
    kinds = [pa.int32(), pa.int32(), pa.int32(), pa.binary()]
    values = zip(*found) if found else [()] * 4
    return pa.table([pa.array(v, k) for v, k in zip(values, kinds)], names=["part", "bucket", "kind", "body"])


def bodies(table: pa.Table, kind: int) -> list[tuple[int, int, bytes]]:
    """``(part, bucket, body)`` of the rows of one kind, in a fixed order."""
    columns = [table.column(c).to_pylist() for c in ("part", "bucket", "kind", "body")]
    return sorted((p, b, body) for p, b, k, body in zip(*columns) if k == kind)


def bundled(part: int, kind: int, answers: dict[int, bytes], buckets: int) -> tuple[int, int, int, bytes]:
    """Answers as one question, which a bucket hands back unread: the way to
    have them again in the step after the next."""
    sizes = np.array([x for b, body in answers.items() for x in (b, len(body))], np.int64)
    return part, part % buckets, kind, np.int64(len(answers)).tobytes() + sizes.tobytes() + b"".join(answers.values())


def unbundled(table: pa.Table, kind: int) -> dict[int, bytes]:
    """The answers in a part's bundle."""
    out = {}
    for _, _, body in bodies(table, kind):
        count = int(np.frombuffer(body, np.int64, 1)[0])
        at = 8 + 16 * count
        for bucket, size in np.frombuffer(body, np.int64, 2 * count, 8).reshape(-1, 2).tolist():
            out[bucket] = body[at : at + size]
            at += size
    return out


def seen_elsewhere(asked: list[tuple[int, int, bytes]], many: int | None = None, counts: bool = False) -> Iterator[tuple[int, int, bytes]]:
    """For each value that parts ask about: 0 if one part has it, 1 if several
    do, and with ``counts`` 2 if it occurs more than ``many`` times in all."""
    width = 12 if counts else 8
    sizes = [len(body) // width for _, _, body in asked]
    values = np.concatenate([np.frombuffer(body, np.uint64, n) for (_, _, body), n in zip(asked, sizes)])
    order = np.argsort(values, kind="stable")
    ordered = values[order]
    starts = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
    lengths = np.diff(np.append(starts, len(ordered)))
    code = (lengths > 1).astype(np.uint8)
    if counts:
        times = np.concatenate([np.frombuffer(body, np.uint32, n, 8 * n) for (_, _, body), n in zip(asked, sizes)])
        code[np.add.reduceat(times[order].astype(np.int64), starts) > many] = 2
    out = np.empty(len(values), np.uint8)
    out[order] = np.repeat(code, lengths)
    at = 0
    for (part, bucket, _), n in zip(asked, sizes):
        yield part, bucket, out[at : at + n].tobytes()
        at += n
