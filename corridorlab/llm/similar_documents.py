"""Groups of similar documents: an exact n-gram Jaccard join.

A document is the set of its ``SHINGLE``-word shingles; two link when their
sets have a Jaccard similarity of ``PERCENT`` hundredths or more.  The join is
size-aware:

- *Light* sets, which are small, list all subsets that are as large as the
  overlap needed.  Sets that share one are linked without a look at the rest.
- *Heavy* sets scan inverted lists.  Two similar sets share one of their
  rarest shingles, so only these are indexed.

Where light ends is a question of cost: the sizes at which a set has fewer such
subsets than the inverted lists of its shingles have entries.

Equal sets are one set, and large groups cost no more than their size: see
``similar_sets``.

A shingle that one document alone has never matches; ``parts`` counts the
documents of each.  A set with over a quarter of such shingles links to
nothing and leaves the join at once.

Defined results: a null or empty text has no shingles and links to nothing; a
text of fewer words is one shingle; a null id never names a group; repeated
rows link to each other; columns other than ``doc_id`` and ``text`` are not
carried along.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corridorlab.llm import parts
from corridorlab.llm.components import components
from corridorlab.llm.similar_sets import similar_links
from corridorlab.llm.storage import stored

SHINGLE = 5
PERCENT = 75
#: Light sets are smaller than this whatever the costs.
_MOST_LIGHT = 12
_SETS = "doc_id bigint, n_shingles bigint, content bigint, shingles array<bigint>, rarest array<bigint>"


class _Sets:
    """The shingle sets of a part: distinct hashes by document."""

    def __init__(self, table: pa.Table, n: int):
        words = parts.Words(table, lower=True)
        self.ids = words.texts.ids
        counts = np.diff(words.offsets)
        windows = np.where(counts >= n, counts - n + 1, np.minimum(counts, 1))
        document = np.repeat(np.arange(len(counts)), windows)
        first = np.arange(len(document)) - np.repeat(np.cumsum(windows) - windows, windows) + words.offsets[document]
        hashes = parts.Fingerprints(words.hashes).at(first, first + np.minimum(n, counts[document]))
        order = np.lexsort((hashes, document))
        document, hashes = document[order], hashes[order]
        new = np.ones(len(document), bool)
        new[1:] = (document[1:] != document[:-1]) | (hashes[1:] != hashes[:-1])
        self.document, self.hashes = document[new], hashes[new]
        self.offsets = np.searchsorted(self.document, np.arange(len(counts) + 1))
        self.values, self.place, self.counts = np.unique(self.hashes, return_inverse=True, return_counts=True)


def _needed(a: int, b: int, percent: int) -> int:
    """The overlap that sets of ``a`` and ``b`` shingles need to link."""
    return -(-percent * (a + b) // (100 + percent))


def shingle_sets(documents: DataFrame, n: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """``doc_id, n_shingles, content, shingles, rarest``.  The last three are
    null for documents that can link to nothing: a hash of the whole set, the
    shingles that other documents have too, and those to index."""
    buckets = parts.bucket_count(documents)
    dealt = parts.in_parts(documents, buckets)

    def ask(key: tuple, table: pa.Table) -> pa.Table:
        sets = _Sets(table, n)
        # 32 bits beside the bucket do: a collision only makes a shingle look less rare.
        order, bounds = parts.by_bucket(sets.values, buckets)
        short = (sets.values[order] // np.uint64(buckets)).astype(np.uint32)
        counts = np.minimum(sets.counts[order], 255).astype(np.uint8)
        spans = [(b, x, y) for b, (x, y) in enumerate(zip(bounds, bounds[1:])) if x < y]
        return parts.rows([(key[0].as_py(), b, 0, short[x:y].tobytes() + counts[x:y].tobytes()) for b, x, y in spans])

    def tell(table: pa.Table) -> pa.Table:
        asked = parts.bodies(table, 0)
        sizes = [len(body) // 5 for _, _, body in asked]
        values = np.concatenate([np.frombuffer(body, np.uint32, m) for (_, _, body), m in zip(asked, sizes)])
        counts = np.concatenate([np.frombuffer(body, np.uint8, m, 4 * m) for (_, _, body), m in zip(asked, sizes)])
        order = np.argsort(values, kind="stable")
        starts = np.flatnonzero(np.concatenate([[True], values[order][1:] != values[order][:-1]]))
        total = np.add.reduceat(counts[order].astype(np.int64), starts)
        # 0 for one document, then steps of an eighth of a doubling
        grade = np.where(total > 1, np.minimum(8 * np.log2(total), 255), 0).astype(np.uint8)
        out = np.empty(len(values), np.uint8)
        out[order] = np.repeat(grade, np.diff(np.append(starts, len(order))))
        ends = np.cumsum(sizes)
        return parts.rows([(p, b, 0, out[e - m : e].tobytes()) for (p, b, _), m, e in zip(asked, sizes, ends)])

    def choose(key: tuple, table: pa.Table, told: pa.Table) -> pa.Table:
        if not table.num_rows:
            return pa.table({c: [] for c in ("doc_id", "n_shingles", "content", "shingles", "rarest")})
        sets = _Sets(table, n)
        grade = parts.answered(sets.values, buckets, {b: body for _, b, body in parts.bodies(told, 0)})[sets.place]
        size = np.diff(sets.offsets)
        shared = np.diff(np.concatenate([[0], np.cumsum(grade > 0)])[sets.offsets])
        can_link = (100 * shared >= percent * size) & (size > 0)
        content = np.zeros(len(size), np.uint64)
        content[can_link] = parts.Fingerprints(sets.hashes).at(sets.offsets[:-1][can_link], sets.offsets[1:][can_link])
        order = np.lexsort((sets.hashes, grade, sets.document))
        document = sets.document[order]
        place = np.arange(len(order)) - sets.offsets[document]
        prefix = size - -(-percent * size // 100) + 1
        use = (grade[order] > 0) & can_link[document]
        lists = []
        for chosen in (use, use & (place < prefix[document])):
            bounds = np.concatenate([[0], np.cumsum(chosen)])[sets.offsets].astype(np.int32)
            lists.append(pa.ListArray.from_arrays(pa.array(bounds), pa.array(sets.hashes[order][chosen].view(np.int64))))
        none = pa.array(~can_link)
        empty = pa.nulls(len(size), pa.list_(pa.int64()))
        return pa.table(
            {
                "doc_id": table.column("doc_id"),
                "n_shingles": size.astype(np.int64),
                "content": pa.array(content.view(np.int64), mask=~can_link),
                "shingles": pa.compute.if_else(none, empty, lists[0]),
                "rarest": pa.compute.if_else(none, empty, lists[1]),
            }
        )

    import pyarrow.compute

    by_part = dealt.groupBy("part")
    told = by_part.applyInArrow(ask, parts.QUESTION).groupBy("bucket").applyInArrow(tell, parts.ANSWER)
    return by_part.cogroup(told.groupBy("part")).applyInArrow(choose, _SETS)


def _partners(size: int, percent: int) -> range:
    """Sizes of sets that one of ``size`` can link to."""
    return range(-(-percent * size // 100), 100 * size // percent + 1)


def _subset_count(size: int, percent: int) -> int:
    return sum(comb(size, c) for b in _partners(size, percent) if (c := _needed(size, b, percent)) <= size)


def light_boundary(sets: DataFrame, lists: DataFrame, percent: int = PERCENT) -> int:
    """The largest size up to which listing subsets costs less, over all sets
    of a size, than scanning the inverted lists of their shingles."""
    small = lists.where(F.col("size") <= _MOST_LIGHT)
    lengths = lists.groupBy("element").agg(F.count("*").alias("entries"))
    scans = {r[0]: r[1] for r in small.join(lengths, "element").groupBy("size").agg(F.sum("entries")).collect()}
    sizes = {r[0]: r[1] for r in sets.where(F.col("size") <= _MOST_LIGHT).groupBy("size").count().collect()}
    boundary = 0
    for size in range(1, _MOST_LIGHT + 1):
        if sizes.get(size, 0) * _subset_count(size, percent) > scans.get(size, 0):
            break
        boundary = size
    return boundary


def _light_links(sets: DataFrame, boundary: int, percent: int) -> DataFrame:
    """Links among sets of ``boundary`` shingles at most."""

    def subsets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for owner, size, elements in zip(*(batch.column(c).to_pylist() for c in ("id", "size", "elements"))):
                for other in _partners(size, percent):
                    low, high = sorted((size, other))
                    for chosen in combinations(sorted(elements), _needed(size, other, percent)):
                        found.append((owner, size == low, [low, high, *chosen]))
            kinds = [pa.int64(), pa.bool_(), pa.list_(pa.int64())]
            columns = [pa.array(v, k) for v, k in zip(zip(*found) if found else [()] * 3, kinds)]
            yield pa.RecordBatch.from_arrays(columns, ["id", "low", "subset"])

    light = sets.where(F.col("size") <= boundary).select("id", "size", "elements")
    keys = light.mapInArrow(subsets, "id bigint, low boolean, subset array<bigint>").select("id", "low", F.xxhash64("subset").alias("key"))
    # All sets under a key link to each smaller one there, so one of those stands for them.
    hubs = keys.where("low").groupBy("key").agg(F.min("id").alias("hub"))
    return keys.join(hubs, "key").where("id <> hub").select(F.col("id").alias("a"), F.col("hub").alias("b")).distinct()


def group_similar(documents: DataFrame, n: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """``doc_id, n_shingles, component_id`` of every document; the component
    is named by its smallest id."""
    every = stored(shingle_sets(documents, n, percent))
    whole = F.any_value(F.struct("n_shingles", "shingles", "rarest")).alias("set")
    classes = every.where("content is not null").groupBy(F.col("content").alias("id")).agg(F.min("doc_id").alias("first"), whole)
    # Spread by id once, for all the comparisons.
    spread = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sets = stored(classes.select("id", "first", F.col("set.n_shingles").alias("size"), F.col("set.shingles").alias("elements"), "set.rarest").repartition(spread, "id"))
    lists = sets.select("id", "size", F.size("elements").alias("shared"), F.posexplode("rarest").alias("at", "element")).select(
        "id", "size", "element", (F.col("shared") - F.col("at")).alias("left"), (1 - F.col("shared") / F.col("size")).alias("own")
    )
    boundary = light_boundary(sets, lists, percent)
    light = _light_links(sets, boundary, percent)
    # A light set may still link to a heavy one.
    heavy = similar_links(sets, lists.where(F.col("size") >= percent * boundary / 100), percent)
    groups = components(light.unionByName(heavy)).withColumnRenamed("node", "id")
    placed = sets.select("id", "first").join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
    names = placed.groupBy("component").agg(F.min("first").alias("component_id"))
    named = placed.join(names, "component").select(F.col("id").alias("content"), "component_id")
    return every.join(named, "content", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
