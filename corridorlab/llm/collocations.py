"""Phrases whose words stand together more often than their parts would.

Every block of texts becomes a *count transducer*: a weighted acyclic automaton
that reads a language and up to ``longest`` words and answers how often they
follow each other.  It is built from the block's sorted word sequences, where
each one adds only the states beyond those it shares with the one before.  The
states are cut into ranges of neighbouring prefixes, and the union of a range adds
up their weights.  A union takes the states of a limited number of blocks; larger
corpora go through more rounds, each with finer ranges.  A phrase has one state per
block, so a word pair that a third of all texts hold weighs no more than any other,
and the sequences that go on from it are spread over ranges of their own.

Phrases seen often enough are then looked up part by part: a join composes each
part with the counts.

Defined results: a null text has no words; a null language is ``und``; repeated
rows count as often as they stand there; other columns are not read; an empty
table gives no phrases.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corridorlab.llm.storage import stored

MIN_COUNT = 30
LONGEST = 4
BEST = 2000
NO_LANGUAGE = "und"

#: Most words, and most different ones, of a block.
_BLOCK_WORDS = 500_000
_BLOCK_LABELS = 400_000
#: Bytes that are split into words at a time.
_CHUNK = 1 << 20
#: Texts that are read at a time.
_ROWS = 500
#: Characters of text for each range of prefixes.
_RANGE_CHARS = 4_000_000
#: Most ranges that a transducer is cut into at a time, and about as many are
#: united.
_FAN = 256
#: States looked at for each range when ranges are chosen.
_PROBES = 64

#: Before the label of a language; no word holds such a byte.
_LANGUAGE = b"\n "
_BREAKS = b".,;:!?\x0b\x0c\r\n"
_PLAIN = bytes.maketrans(
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t" + _BREAKS, b"abcdefghijklmnopqrstuvwxyz " + b"\n" * len(_BREAKS)
)
#: The first sequence of every range but the first.
Bounds = list[tuple[bytes, ...]]
_STATES = "range bigint, states binary"
_COUNTS = "lang string, words array<string>, n bigint"


@dataclass
class Transducer:
    """States in depth-first order.  A state of depth 0 has read a language,
    one of depth ``d`` that and ``d`` words; ``label`` is what it read last, and
    ``weight`` how often its sequence occurs.  The parent of a state is the last
    one before it of less depth, or stands in ``head``, which is what the first
    state had read before."""

    labels: pa.Array
    depth: np.ndarray
    label: np.ndarray
    weight: np.ndarray
    head: np.ndarray

    def paths(self) -> np.ndarray:
        """What every state has read: one row each, -1 beyond its depth."""
        out = np.full((len(self.depth), LONGEST + 1), -1, np.int32)
        at = np.arange(len(self.depth))
        for depth in range(LONGEST + 1):
            last = np.maximum.accumulate(np.where(self.depth == depth, at, -1))
            read = np.where(last >= 0, self.label[last], self.head[depth])
            out[:, depth] = np.where(self.depth >= depth, read, -1)
        return out

    def part(self, begin: int, end: int, head: np.ndarray) -> Transducer:
        """The states from ``begin`` to ``end`` with the labels they need."""
        path = np.where(np.arange(LONGEST + 1) < self.depth[begin], head, -1)
        used, places = np.unique(np.concatenate([path, self.label[begin:end]]), return_inverse=True)
        missing = int(used[0] == -1)
        places = places - missing
        width = LONGEST + 1
        return Transducer(
            self.labels.take(pa.array(used[missing:])), self.depth[begin:end], places[width:], self.weight[begin:end], places[:width]
        )

    def to_bytes(self) -> bytes:
        table = pa.table(
            {
                "labels": pa.array([self.labels], pa.list_(pa.binary())),
                "head": pa.array([self.head.astype(np.int32)], pa.list_(pa.int32())),
                "depth": pa.array([self.depth.astype(np.uint8)], pa.list_(pa.uint8())),
                "weight": pa.array([self.weight], pa.list_(pa.int64())),
                # Bytes of equal place side by side compress better.
                "label": pa.array([self.label.astype(np.uint32).view(np.uint8).reshape(-1, 4).T.tobytes()], pa.binary()),
            }
        )
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
            writer.write_table(table)
        return sink.getvalue().to_pybytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> Transducer:
        row = pa.ipc.open_stream(data).read_all()
        values = lambda name: row.column(name)[0].values
        label = np.frombuffer(row.column("label")[0].as_py(), np.uint8).reshape(4, -1).T.copy().view(np.uint32).ravel()
        numbers = [values(name).to_numpy().astype(np.int64) for name in ("depth", "weight", "head")]
        return cls(values("labels"), numbers[0], label.astype(np.int64), numbers[1], numbers[2])


def _words(text: bytes) -> Iterator[list[bytes]]:
    """The words of ``text``, with a line break where a phrase must end, and
    empty ones."""
    text, at = text.translate(_PLAIN), 0
    while at < len(text):
        stop = text.find(b"\n", at + _CHUNK)
        stop = len(text) if stop < 0 else stop
        yield text[at:stop].replace(b"\n", b" \n ").split(b" ")
        at = stop


def _numbered() -> dict[bytes, int]:
    ids: dict[bytes, int] = defaultdict()
    ids.default_factory = ids.__len__
    ids[b""], ids[b"\n"] = 0, 1
    return ids


def _blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[Transducer]:
    """Transducers of the texts, one for every ``_BLOCK_WORDS`` words."""
    ids, words, langs, size = _numbered(), [], [], 0
    for batch in batches:
        # Texts of one language stand together, so few pieces are cut.
        lang = batch.column("lang").dictionary_encode()
        order = pc.sort_indices(lang.indices)
        bounds = np.searchsorted(lang.indices.take(order).to_numpy(), np.arange(len(lang.dictionary) + 1))
        places = [(at, i, min(i + _ROWS, end)) for at, end in enumerate(bounds[1:]) for i in range(bounds[at], end, _ROWS)]
        for at, begin, end in places:
            name = lang.dictionary[at].as_py()
            texts = batch.column("text").take(order[begin:end]).cast(pa.large_binary()).to_pylist()
            for part in _words(b"\n".join(texts)):
                found = np.fromiter(map(ids.__getitem__, part), np.int32, len(part))
                found = found[found > 0]
                words += [found, np.ones(1, np.int32)]
                langs.append((ids[_LANGUAGE + name.encode()], len(found) + 1))
                size += len(found)
                if size >= _BLOCK_WORDS or len(ids) >= _BLOCK_LABELS:
                    yield _transducer(ids, words, langs)
                    ids, words, langs, size = _numbered(), [], [], 0
    if size:
        yield _transducer(ids, words, langs)


def _sorted(path: np.ndarray, largest: int) -> np.ndarray:
    """The order of sequences of labels up to ``largest``."""
    bits, width = largest.bit_length(), path.shape[1]
    together = 63 // bits  # labels that fit in one number
    keys = []
    for begin in range(0, width, together):
        key = np.zeros(len(path), np.int64)
        for at in range(begin, min(begin + together, width)):
            key = (key << bits) | path[:, at]
        keys.append(key)
    return np.lexsort(keys[::-1])


def _transducer(ids: dict[bytes, int], words: list[np.ndarray], langs: list[tuple[int, int]]) -> Transducer:
    """The transducer of a block: its word sequences sorted, then a state for
    whatever each has beyond the one before."""
    labels = pa.array(list(ids), pa.binary())
    order = pc.sort_indices(labels).to_numpy().astype(np.int64)
    rank = np.empty(len(order), np.int32)
    rank[order] = np.arange(len(order))
    rank[1] = 0  # the end of a phrase, with the rank of the empty word
    read = np.concatenate([rank[np.concatenate(words)], np.zeros(LONGEST, np.int32)])
    size = len(read) - LONGEST
    path = np.zeros((size, LONGEST + 1), np.int32)
    path[:, 0] = np.repeat(rank[[lang for lang, _ in langs]], [n for _, n in langs])
    path[:, 1] = read[:size]
    for depth in range(2, LONGEST + 1):
        path[:, depth] = np.where(path[:, depth - 1] > 0, read[depth - 1 : size + depth - 1], 0)
    path = path[path[:, 1] > 0]
    path = path[_sorted(path, len(order))]
    new = np.ones(path.shape, bool)
    new[1:] = np.logical_or.accumulate(path[1:] != path[:-1], axis=1)
    weight = np.zeros(path.shape, np.int32)
    for depth in range(LONGEST + 1):
        begins = np.flatnonzero(new[:, depth])
        weight[begins, depth] = np.diff(begins, append=len(path))
    states = np.flatnonzero((new & (path > 0)).ravel())
    return Transducer(
        labels.take(pa.array(order)), states % (LONGEST + 1), path.ravel()[states], weight.ravel()[states], np.full(LONGEST + 1, -1)
    )


class _Reader:
    """What the states of a transducer have read, one at a time."""

    def __init__(self, states: Transducer):
        self.states, self.paths = states, states.paths()

    def sequence(self, at: int) -> tuple[bytes, ...]:
        return tuple(self.states.labels[int(x)].as_py() for x in self.paths[at, : self.states.depth[at] + 1])


def _probe(batches: Iterable[pa.RecordBatch], step: int) -> Iterator[pa.RecordBatch]:
    """Every ``step``-th sequence of the texts."""
    for states in _blocks(batches):
        reader = _Reader(states)
        found = [list(reader.sequence(at)) for at in range(step // 2, len(states.depth), step)]
        yield pa.record_batch([pa.array(found, pa.list_(pa.binary()))], names=["sequence"])


def _ranges(texts: DataFrame, chars: int) -> Bounds:
    """Sequences that part all states into ranges of about equal size.  They
    decide which task adds up what, not the result."""
    wanted = chars // _RANGE_CHARS
    if not wanted:
        return []
    share = min(1.0, 0.02 + 4 * _RANGE_CHARS / chars)
    step = max(1, int(chars * share / (4 * wanted * _PROBES)))
    probes = texts.sample(share, 7).mapInArrow(lambda batches: _probe(batches, step), "sequence array<binary>")
    found = sorted(tuple(map(bytes, row[0])) for row in probes.collect())
    return sorted({found[len(found) * i // wanted] for i in range(1, wanted)}) if found else []


def _cut(states: Transducer, bounds: Bounds, first: int, last: int, step: int) -> Iterator[pa.RecordBatch]:
    """The parts of a transducer in the ranges ``first``, ``first + step``... up
    to ``last``, named by their number."""
    reader, size = _Reader(states), len(states.depth)
    names = range(first, last, step)
    cuts = [0, *(bisect_left(range(size), bounds[name - 1], key=reader.sequence) for name in names[1:]), size]
    for name, begin, end in zip(names, cuts, cuts[1:]):
        if begin < end:
            part = states.part(begin, end, reader.paths[begin])
            yield pa.record_batch([pa.array([name]), pa.array([part.to_bytes()], pa.binary())], names=["range", "states"])


def _union(table: pa.Table) -> Transducer:
    """One transducer with the weights of all added up."""
    parts = [Transducer.from_bytes(row.as_py()) for row in table.column("states")]
    labels = pa.concat_arrays([part.labels for part in parts]).dictionary_encode()
    order = pc.sort_indices(labels.dictionary)
    rank = np.empty(len(order) + 1, np.int32)
    rank[order.to_numpy()] = np.arange(1, len(order) + 1)
    rank[-1] = 0  # beyond the end of a sequence
    place, first, paths = labels.indices.to_numpy(), 0, []
    for part in parts:
        paths.append(rank[np.append(place[first : first + len(part.labels)], -1)][part.paths()])
        first += len(part.labels)
    path, weight = np.concatenate(paths), np.concatenate([part.weight for part in parts])
    del paths, parts
    order_of = _sorted(path, len(order))
    path, weight = path[order_of], weight[order_of]
    begins = np.flatnonzero(np.append(True, (path[1:] != path[:-1]).any(axis=1)))
    path, weight = path[begins], np.add.reduceat(weight, begins)
    depth = (path > 0).sum(axis=1) - 1
    return Transducer(labels.dictionary.take(order), depth, path[np.arange(len(path)), depth] - 1, weight, path[0] - 1)


def _in_finer_ranges(bounds: Bounds, wide: int, step: int) -> Callable[[tuple, pa.Table], pa.Table]:
    """Unites transducers of a range ``wide`` and cuts it into those of ``step``."""

    def unite(key: tuple, table: pa.Table) -> pa.Table:
        first = key[0].as_py()
        return pa.Table.from_batches(_cut(_union(table), bounds, first, min(first + wide, len(bounds) + 1), step))

    return unite


def _counted(states: Transducer, min_count: int) -> pa.Table:
    """The languages, and the phrases of ``min_count`` occurrences or more."""
    kept = (states.weight >= min_count) | (states.depth == 0)
    path, depth, text = states.paths()[kept], states.depth[kept], states.labels.cast(pa.string())
    ends = pa.array(np.append(0, np.cumsum(depth)).astype(np.int32))
    words = pa.ListArray.from_arrays(ends, text.take(pa.array(path[:, 1:][path[:, 1:] >= 0])))
    lang = pc.utf8_slice_codeunits(text.take(pa.array(path[:, 0])), len(_LANGUAGE))
    return pa.table([lang, words, pa.array(states.weight[kept])], names=["lang", "words", "n"])


def _texts(documents: DataFrame) -> DataFrame:
    return documents.select(F.coalesce(F.col("lang").cast("string"), F.lit(NO_LANGUAGE)).alias("lang"), "text").where("text <> ''")


def phrase_counts(documents: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """``(lang, words, n)``: how often each phrase of up to ``LONGEST`` words
    occurs, for those with ``min_count`` occurrences or more.  The empty phrase
    has the number of all words of its language."""
    texts = _texts(documents)
    chars = texts.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    bounds = _ranges(texts, chars)
    count, step = len(bounds) + 1, 1
    while step * _FAN < count:
        step *= _FAN
    shards = texts.mapInArrow(lambda batches: (row for block in _blocks(batches) for row in _cut(block, bounds, 0, count, step)), _STATES)
    sent = chars // (_BLOCK_WORDS * 4)  # about as many as there are blocks
    while step > 1:
        wide, step = step, step // _FAN
        sent = sent // _FAN + 1
        some = F.pmod(F.xxhash64("states"), F.lit(sent))
        shards = shards.groupBy("range", some.alias("some")).applyInArrow(_in_finer_ranges(bounds, wide, step), _STATES)
    return shards.groupBy("range").applyInArrow(lambda table: _counted(_union(table), min_count), _COUNTS)


def _phrase(words: Column) -> Column:
    return F.array_join(words, " ")


def collocations(documents: DataFrame, min_count: int = MIN_COUNT, best: int = BEST, inside_percent: int = 80) -> DataFrame:
    """The ``best`` phrases of each language: ``(lang, rank, phrase, a, l, r,
    n, score)``.

    ``a`` counts the phrase, ``l`` and ``r`` its two parts at the weakest cut and
    ``n`` all words; ``score`` is ``2,000,000 * a / (l + r)``, rounded down.  A
    phrase goes if a longer one around it has ``inside_percent`` hundredths of
    its occurrences."""
    counts = stored(phrase_counts(documents, min_count))
    phrases = counts.where(F.size("words") > 0).select("lang", _phrase(F.col("words")).alias("phrase"), F.col("n").alias("a"), "words")
    candidates = phrases.where(F.size("words") > 1)
    size = F.size("words")
    cuts = candidates.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), size - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", _phrase(F.slice("words", 1, F.col("k"))).alias("first"), _phrase(F.slice("words", F.col("k") + 1, size)).alias("rest")
    )
    part = lambda name, count: phrases.select("lang", F.col("phrase").alias(name), F.col("a").alias(count))
    # Decimals hold products beyond 64 bits.
    score = F.expr("(cast(2000000 as decimal(38, 0)) * cast(a as decimal(19, 0))) div (cast(l as decimal(19, 0)) + r)")
    weakest = (
        cuts.join(part("first", "l"), ["lang", "first"])
        .join(part("rest", "r"), ["lang", "rest"])
        .groupBy("lang", "phrase", "a")
        .agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    )
    starts = F.flatten(
        F.transform(F.sequence(F.lit(2), size - 1), lambda n: F.transform(F.sequence(F.lit(1), size - n + 1), lambda i: _phrase(F.slice("words", i, n))))
    )
    inner = (
        candidates.where(size > 2)
        .select("lang", F.explode(starts).alias("phrase"), F.col("a").alias("longer"))
        .groupBy("lang", "phrase")
        .agg(F.max("longer").alias("longer"))
    )
    covered = F.col("longer").cast("decimal(38, 0)") * 100 >= F.col("a").cast("decimal(38, 0)") * inside_percent
    kept = weakest.join(inner, ["lang", "phrase"], "left").where(F.col("longer").isNull() | ~covered)
    words = counts.where(F.size("words") == 0).select("lang", "n")
    ranked = kept.select("lang", "phrase", "a", "cut.*").withColumn(
        "rank", F.expr("row_number() over (partition by lang order by score desc, a desc, phrase)")
    )
    return (
        ranked.where(F.col("rank") <= best)
        .join(words, "lang")
        .select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", F.col("score").cast("bigint").alias("score"))
    )
