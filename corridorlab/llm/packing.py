"""Packing of tokenized documents into training sequences of fixed length.

Best-two-fit: a sequence is filled greedily with the longest piece that still
fits; then its smallest piece is replaced by two unpacked ones if these fill
the widened gap more tightly.

What matters about a piece is its length, and there are no more lengths than
tokens in a sequence.  So the packing is planned on the histogram of lengths,
whose size does not depend on the number of documents: the plan says how often
each combination of lengths is used.  Pieces then find their place by their
rank among the pieces of their length, which Spark computes in salted groups.

Defined results: a null or empty text is one piece that holds the end token;
repeated rows are packed as often as they occur; an empty table gives an empty
result.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache
from unicodedata import is_normalized

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corridorlab.llm.storage import stored

SEQUENCE_TOKENS = 2048
END_TOKEN = 0
_ID_BYTES = 4
#: Words whose ids a task remembers, and the longest such word.
_MEMORY_WORDS = 1_000_000
_MEMORY_CHARS = 40
_PUNCTUATION = "!#$%&*+,-./:;<=>?@|"
#: Rows per group when pieces of one length are ranked.
_RANK_ROWS = 5_000


class WordTokenizer:
    """Token ids of texts for lower-casing byte-level vocabularies that drop
    white space: the ids of a text are those of its words, which are
    remembered.  Words of letters, with or without punctuation after them, go
    straight to the vocabulary; all others through the whole tokenizer."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self._tokenizer = Tokenizer.from_str(definition)
        self._model = self._tokenizer.model
        self._special = [token.content.lower() for token in self._tokenizer.get_added_tokens_decoder().values()]
        letters = "".join(map(chr, range(0x80, 0x800)))
        shown = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(letters)[0][0]
        self._bytes = {byte: ord(sign) for byte, sign in zip(letters.encode(), shown)}
        self._marks = {"": b""}
        self._known: dict[str, bytes] = {}

    def _whole(self, words: list[str]) -> list[bytes]:
        found = self._tokenizer.encode_batch_fast(words, add_special_tokens=False) if words else []
        return [np.array(x.ids, "<u4").tobytes() for x in found]

    def _letters(self, word: str) -> bytes:
        """Ids of a lower-case word of letters."""
        signs = word if word.isascii() else word.encode().decode("latin-1").translate(self._bytes)
        ids = [token.id for token in self._model.tokenize(signs)]
        return struct.pack(f"<{len(ids)}I", *ids)

    def _learn(self, words: set[str]) -> dict[str, bytes]:
        found, rest = {"": b""}, []
        for word in words:
            core = word.rstrip(_PUNCTUATION)
            if core.isalpha() and len(word) <= _MEMORY_CHARS and (core.isascii() or is_normalized("NFC", core)) and core == core.lower():
                mark = word[len(core) :]
                if mark not in self._marks:
                    self._marks[mark] = self._whole([mark])[0]
                ids = found.get(core) or self._known.get(core) or self._letters(core)
                found[core] = ids
                found[word] = ids + self._marks[mark]
            elif word:
                rest.append(word)
        found.update(zip(rest, self._whole(rest)))
        return found

    def ids(self, texts: list[str | None]) -> Iterator[bytes]:
        """The ids of each text, as little-endian 32-bit numbers."""
        for text in texts:
            text = text or ""
            folded = text.lower() if self._special else ""
            if any(token in folded for token in self._special):  # whether it is one depends on its case
                yield self._whole([text])[0]
                continue
            text = text.replace("\n", " ")
            if "\u03a3" not in text and "\u0130" not in text:  # lower case depends on the context or takes two characters
                text = text.lower()
            words = text.split(" ")
            new = set(words).difference(self._known)
            if len(self._known) + len(new) > _MEMORY_WORDS:
                self._known, new = {}, set(words)
            extra = self._learn(new) if new else {}
            if any(len(w) > _MEMORY_CHARS for w in extra):
                yield b"".join([extra[w] if w in extra else self._known[w] for w in words])
                extra = {w: ids for w, ids in extra.items() if len(w) <= _MEMORY_CHARS}
                self._known.update(extra)
            else:
                self._known.update(extra)
                yield b"".join(map(self._known.__getitem__, words))


@lru_cache(maxsize=1)
def _word_tokenizer(definition: str) -> WordTokenizer:
    """Kept by the worker process, with the words it has seen."""
    return WordTokenizer(definition)


def pieces(documents: DataFrame, tokenizer: str, size: int = SEQUENCE_TOKENS, with_ids: bool = False) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32`` and, if asked for, ``ids``:
    each document's tokens and an end token, cut only if longer than ``size``.

    ``tokenizer`` is the path of a tokenizer definition that drops white
    space; its content goes to the tasks."""
    with open(tokenizer, encoding="utf-8") as file:
        definition = file.read()
    columns = ["piece", "start", "length", "ids_crc32"] + ["ids"] * with_ids

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _word_tokenizer(definition)
        for batch in batches:
            rows: list[tuple] = []
            owners: list[int] = []
            for at, ids in enumerate(words.ids(batch.column("text").to_pylist())):
                ids += END_TOKEN.to_bytes(_ID_BYTES, "little")
                for piece, begin in enumerate(range(0, len(ids), size * _ID_BYTES)):
                    part = ids[begin : begin + size * _ID_BYTES]
                    owners.append(at)
                    rows.append((piece, begin // _ID_BYTES, len(part) // _ID_BYTES, zlib.crc32(part), part)[: len(columns)])
            kinds = [pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            values = [pa.array(v, k) for v, k in zip(zip(*rows) if rows else [()] * len(columns), kinds)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(owners, pa.int64())), *values], ["doc_id", *columns])

    kind = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, piece int, start bigint, length bigint, ids_crc32 bigint" + ", ids binary" * with_ids
    return documents.select("doc_id", "text").mapInArrow(cut, schema)


def plan(counts: dict[int, int], size: int = SEQUENCE_TOKENS) -> list[tuple[tuple[int, ...], int]]:
    """How often each combination of lengths is used to pack ``counts`` pieces
    of each length into sequences of ``size``."""
    left = np.zeros(size + 1, np.int64)
    for length, count in counts.items():
        left[length] = count
    lengths = np.arange(size + 1)
    made = []
    while left.any():
        # fits[x]: the longest piece left that is no longer than x
        fits = np.maximum.accumulate(np.where(left > 0, lengths, 0))
        chosen: list[int] = []
        gap = size
        while gap and (best := int(fits[gap])):
            if left[best] <= chosen.count(best):  # all of this length are in the sequence already
                free = left.copy()
                np.subtract.at(free, chosen, 1)
                best = int(np.max(np.where(free[: gap + 1] > 0, lengths[: gap + 1], 0)))
                if not best:
                    break
            chosen.append(best)
            gap -= best
        if gap and len(chosen) > 1:
            smallest = chosen[-1]
            free = left.copy()
            np.subtract.at(free, chosen, 1)
            room = gap + smallest
            longer = lengths[1 : room + 1][free[1 : room + 1] > 0]
            if len(longer):
                below = np.maximum.accumulate(np.where(free > 0, lengths, 0))
                partner = below[np.minimum(room - longer, longer)]
                twice = (partner == longer) & (free[longer] < 2)
                partner = np.where(twice, below[np.maximum(np.minimum(room - longer, longer) - 1, 0)], partner)
                total = np.where(partner > 0, longer + partner, 0)
                best_pair = int(np.argmax(total))
                if total[best_pair] > smallest:
                    chosen[-1:] = [int(longer[best_pair]), int(partner[best_pair])]
        times = min(int(left[x]) // chosen.count(x) for x in set(chosen))
        np.subtract.at(left, chosen, times)
        made.append((tuple(chosen), times))
    return made


def _places(made: list[tuple[tuple[int, ...], int]]) -> pd.DataFrame:
    """For each length, which ranks go to which sequences, and where there."""
    used: dict[int, int] = {}
    rows, sequence = [], 0
    for chosen, times in made:
        offset = 0
        for length in chosen:
            first = used.get(length, 0)
            rows.append((length, first, first + times, sequence - first, offset))
            used[length] = first + times
            offset += length
        sequence += times
    return pd.DataFrame(rows, columns=["length", "first", "stop", "shift", "offset"]).astype("int64")


def pack(cut: DataFrame, size: int = SEQUENCE_TOKENS, rank_rows: int = _RANK_ROWS) -> DataFrame:
    """The pieces with ``sequence_id`` and ``offset``, their place there."""
    cut = stored(cut)
    counts = {r["length"]: r["count"] for r in cut.groupBy("length").count().collect()}
    if not counts:
        return cut.withColumns({"sequence_id": F.lit(0).cast("bigint"), "offset": F.lit(0).cast("bigint")})
    places = cut.sparkSession.createDataFrame(_places(plan(counts, size)))
    groups = -(-sum(counts.values()) // rank_rows)
    salted = cut.withColumn("_salt", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    before = Window.partitionBy("length").orderBy("_salt").rowsBetween(Window.unboundedPreceding, -1)
    sizes = salted.groupBy("length", "_salt").count().select("length", "_salt", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy("length", "_salt").orderBy("doc_id", "piece", "ids_crc32")
    ranked = (
        salted.withColumn("_rank", F.row_number().over(within) - 1)
        .join(sizes, ["length", "_salt"])
        .withColumn("_rank", F.col("_rank") + F.col("_before"))
    )
    in_place = (F.col("_rank") >= F.col("first")) & (F.col("_rank") < F.col("stop"))
    placed = ranked.join(F.broadcast(places.withColumnRenamed("length", "_length")), (F.col("length") == F.col("_length")) & in_place)
    return placed.select(*cut.columns, (F.col("_rank") + F.col("shift")).alias("sequence_id"), "offset")


def sequences(packed: DataFrame) -> DataFrame:
    """``sequence_id, ids``: the tokens of each sequence, from pieces packed
    with their ``ids``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(parts.alias("parts")).select("sequence_id", F.aggregate("parts.ids", F.lit(b""), lambda a, b: F.concat(a, b)).alias("ids"))
