"""Size-aware Jaccard join of documents on word n-grams, exact and without all-pairs output.

Two sets can only link when their sizes are close and few elements differ.

* Light sets, small by cost, enumerate their subsets of every size that an
  overlap with a partner may have. Linked sets share one.
* Heavy sets go through inverted lists. The hash space is cut into more parts
  than elements may differ, so linked sets agree on a whole part; a list
  holds the sets with the same content of one part. Leaving out the most
  frequent shingles makes no two sets differ more, so parts are formed without
  them and a passage that many documents share puts none into one list; a
  set of little else gets lists of whole parts as well.

Equal sets are one set from the start. Lists are then read as sorted streams:
each member is paired with its list's first one, the pairs are verified on
the sets themselves, and only members of one list that these links left in
different groups are compared with each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .components import connected_components
from .storage import shuffle_partitions, stored
from .text import WHITE, mix, return_memory, shingle_hashes, slices, word_hashes

#: What an inverted-list entry costs in subset enumerations: its sets must be fetched and verified.
LIST_COST = 4
#: Frequent shingles that parts are formed without, at most; any choice of them gives the same links.
FREQUENT = 1_000_000
#: Occurrences in one slice of text that make a shingle a candidate for them.
OFTEN = 3
#: Longs of the shortest parity sketch.
SKETCH = 8


class SizeBands:
    """Which keys a set of a given size needs so that every link at ``percent`` shares one."""

    def __init__(self, percent: int):
        self.percent = percent
        self.light = 0
        while self.subsets(self.light + 1) <= LIST_COST * 2 * self.parts(self.light + 1):
            self.light += 1

    def differing(self, smaller: int) -> int:
        """Most elements that a set and a linked one, not smaller, may not share."""
        return smaller * (100 - self.percent) // self.percent

    def overlaps(self, size: int) -> range:
        """Sizes of the overlap of a set with a linked one."""
        return range(-(-size * self.percent // 100), size + 1)

    def subsets(self, size: int) -> int:
        return sum(comb(size, o) for o in self.overlaps(size))

    def parts(self, largest: int) -> int:
        """Parts for sets whose smaller one has up to ``largest`` elements: enough that, some being empty, more are filled than can differ."""
        return self.differing(largest) * 21 // 20 + 3

    @cache
    def bands(self, size: int) -> tuple[tuple[int, int, int], ...]:
        """(band, parts, most elements that differ) of the heavy bands that hold the smaller size of a possible pair."""
        low, found, edge, band = max(-(-size * self.percent // 100), self.light + 1), [], self.light + 1, 0
        while edge <= size:
            after = edge + max(1, edge // 2)
            if after > low:
                found.append((band, self.parts(after - 1), self.differing(after - 1)))
            edge, band = after, band + 1
        return tuple(found)


@cache
def _left_out(size: int, count: int) -> np.ndarray:
    return np.array(list(combinations(range(size), count)), np.int64).reshape(comb(size, count), count)


class HashSet:
    """Membership of 64-bit hashes in a fixed set."""

    def __init__(self, hashes: np.ndarray):
        self.hashes = np.append(np.sort(hashes), np.uint64(0))
        self.maybe = np.zeros(1 << 22, bool)
        self.maybe[hashes >> np.uint64(42)] = True

    def holds(self, values: np.ndarray) -> np.ndarray:
        found = self.maybe[values >> np.uint64(42)]
        likely = values[found]
        found[found] = self.hashes[np.searchsorted(self.hashes[:-1], likely)] == likely
        return found


def frequent_shingles(docs: DataFrame, words: int, separators: bytes = WHITE) -> np.ndarray:
    """The hashes of up to FREQUENT shingles that occur most often in ``docs``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found, times = np.unique(shingle_hashes(*word_hashes(part.column(0), separators), words)[0], return_counts=True)
                often = times >= OFTEN
                yield pa.RecordBatch.from_arrays([pa.array(found[often].view(np.int64)), pa.array(times[often])], ["shingle", "times"])

    counted = docs.where("text is not null").select("text").mapInArrow(count, "shingle long, times long").groupBy("shingle").agg(F.sum("times").alias("times"))
    rows = counted.orderBy(F.desc("times"), "shingle").limit(FREQUENT).select("shingle").toArrow()
    return rows.column(0).to_numpy().view(np.uint64)


def set_keys(elements: np.ndarray, bands: SizeBands, rare: np.ndarray) -> np.ndarray:
    """Keys of a set given as ascending distinct hashes; ``rare`` marks those that are not frequent."""
    size, spread = len(elements), mix(elements + np.uint64(0x5851F42D4C957F2D))
    total = spread.sum(dtype=np.uint64)
    keys = []
    for overlap in bands.overlaps(size):
        if overlap <= bands.light and overlap > 0:
            keys.append(total - spread[_left_out(size, size - overlap)].sum(axis=1, dtype=np.uint64) + np.uint64(overlap))
    for band, parts, differing in bands.bands(size):
        differing = min(differing, bands.differing(size))
        own, filled = _part_keys(elements[rare], spread[rare], parts, 2 * band + 1)
        keys.append(own[filled])
        # With more filled parts than can differ, a linked set agrees on a filled one; else it may do so only with frequent shingles or none.
        if filled.sum() <= differing:
            own, filled = _part_keys(elements, spread, parts, 2 * band + 2)
            keys.append(own[filled] if filled.sum() > differing else own)
    return mix(np.concatenate(keys)) if keys else np.zeros(0, np.uint64)


def _part_keys(elements: np.ndarray, spread: np.ndarray, parts: int, tag: int) -> tuple[np.ndarray, np.ndarray]:
    """A key for the content of each part of the hash space, and which parts hold elements."""
    edges = np.arange(1, parts, dtype=np.uint64) * np.uint64((1 << 64) // parts)
    cuts = np.concatenate([[0], np.searchsorted(elements, edges), [len(elements)]])
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(spread, dtype=np.uint64)])
    tags = mix(np.arange(parts, dtype=np.uint64) + np.uint64(tag << 40))
    return (sums[cuts[1:]] - sums[cuts[:-1]]) ^ tags, cuts[1:] > cuts[:-1]


def parity_sketch(elements: np.ndarray, longs: int = 0) -> np.ndarray:
    """A bit per hash bucket: whether it holds an odd number of elements.

    There are at least as many buckets as elements, or ``longs`` times 64.
    The halves of a sketch, combined by XOR, are the sketch of half the length.
    """
    buckets = 64 * longs or max(64 * SKETCH, 1 << max(0, len(elements) - 1).bit_length())
    odd = np.bincount((elements & np.uint64(buckets - 1)).astype(np.int64), minlength=buckets) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.uint64)


def shingle_sets(docs: DataFrame, words: int, bands: SizeBands | None, separators: bytes = WHITE, frequent: np.ndarray | None = None) -> DataFrame:
    """(doc_id, size, low, high, quick, sketch, keys) of every document's shingle set, or (doc_id, elements) without bands.

    low and high are a 128-bit hash of the set; quick is its shortest sketch.
    """
    schema = ("doc_id long, size long, low long, high long, quick array<long>, sketch array<long>, keys array<long>" if bands else "doc_id long, elements array<long>")

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common = HashSet(np.zeros(0, np.uint64) if frequent is None else frequent)
        for batch in batches:
            for part in slices(batch, "text", 2 << 20):
                shingles, rows = shingle_hashes(*word_hashes(part.column(1), separators), words)
                sets = [np.unique(shingles[a:b]) for a, b in zip(rows[:-1], rows[1:])]
                if not bands:
                    columns = [_lists(sets)]
                else:
                    low = np.array([mix(s).sum(dtype=np.uint64) for s in sets], np.uint64)
                    high = np.array([mix(s ^ np.uint64(0xA0761D6478BD642F)).sum(dtype=np.uint64) for s in sets], np.uint64)
                    columns = [pa.array([len(s) for s in sets], pa.int64()), pa.array(low.view(np.int64)), pa.array(high.view(np.int64)),
                               _lists([parity_sketch(s, SKETCH) for s in sets]), _lists([parity_sketch(s) for s in sets]), _lists([set_keys(s, bands, ~common.holds(s)) for s in sets])]
                yield pa.RecordBatch.from_arrays([part.column(0), *columns], [f.split()[0] for f in schema.split(", ")])
        return_memory()

    return docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).mapInArrow(make, schema)


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(a) for a in arrays])]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(arrays or [np.zeros(0, np.uint64)]).view(np.int64)))


def shared_lists(entries: DataFrame) -> DataFrame:
    """The entries (key, id) of lists with two or more members, each with the list's first id.

    A list is a run of a sorted stream, so its length costs no memory.
    """
    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_key, leader, told = None, 0, False  # the run that the last batch ended in
        for batch in batches:
            key, node = (c.to_numpy() for c in batch.columns)
            if not len(key):
                continue
            starts = np.flatnonzero(np.concatenate([[key[0] != open_key], key[1:] != key[:-1]]))
            lengths = np.diff(np.concatenate([starts, [len(key)]]))
            first = np.repeat(node[starts], lengths)
            several = np.repeat(lengths > 1, lengths)
            head = starts[0] if len(starts) else len(key)
            ahead = []
            if head:
                first = np.concatenate([np.full(head, leader), first])
                several = np.concatenate([np.ones(head, bool), several])
                ahead = [] if told else [leader]
            last = starts[-1] if len(starts) else 0
            told = bool(several[-1])
            yield pa.RecordBatch.from_arrays([
                pa.array(np.concatenate([key[:1][:len(ahead)], key[several]])), pa.array(np.concatenate([np.array(ahead, np.int64), node[several]])),
                pa.array(np.concatenate([np.array(ahead, np.int64), first[several]]))], ["key", "id", "leader"])
            open_key, leader = key[-1], first[last]

    parts = shuffle_partitions(entries.sparkSession)
    return entries.repartition(parts, "key").sortWithinPartitions("key", "id").mapInArrow(runs, "key long, id long, leader long")


def _may_link(percent: int) -> Column:
    """What holds for every linked pair of rows x and y of the sets: close sizes, few elements that differ.

    Bits that differ between two parity sketches are elements that differ.
    """
    smaller, larger = F.least("x.size", "y.size"), F.greatest("x.size", "y.size")
    quick = sum(F.bit_count(F.col("x.quick")[i].bitwiseXOR(F.col("y.quick")[i])) for i in range(SKETCH))
    # Linked sets' sketches are equally long, or one is twice as long and is folded.
    apart = F.expr("""aggregate(sequence(0, least(size(x.sketch), size(y.sketch)) - 1), 0L, (n, i) -> n + bit_count(x.sketch[i] ^ y.sketch[i]
        ^ coalesce(get(x.sketch, i + size(y.sketch)), 0L) ^ coalesce(get(y.sketch, i + size(x.sketch)), 0L)))""")
    close = 100 * smaller >= percent * larger
    return F.when(close & (percent * quick <= (100 - percent) * smaller), percent * apart <= (100 - percent) * smaller).otherwise(False)


def _links(pairs: DataFrame, elements: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets reach the similarity."""
    left, right = (elements.select(F.col("doc_id").alias(n), F.col("elements").alias(f"{n}_set")) for n in "ab")
    common = F.size(F.array_intersect("a_set", "b_set"))
    union = F.size("a_set") + F.size("b_set") - common
    return pairs.join(left, "a").join(right, "b").where(100 * common >= percent * union).select("a", "b")


def jaccard_components(docs: DataFrame, words: int = 3, percent: int = 90, separators: bytes = WHITE) -> DataFrame:
    """doc_id, n_shingles and component_id for every row of ``docs`` (doc_id, text).

    A document's set is its distinct runs of ``words`` words, A-Z
    lower-cased; a shorter text is one run. Two documents link when the
    intersection is at least ``percent`` of the union; a component is named
    by its smallest doc_id. Documents without words have size 0 and stand
    alone. Rows of one doc_id with different texts are joined as one node.
    A null doc_id stands alone.
    """
    bands = SizeBands(percent)
    sets = stored(shingle_sets(docs, words, bands, separators, frequent_shingles(docs, words, separators)), "shingle-sets")
    usable = sets.where("size > 0 and doc_id is not null")
    same = ["low", "high", "size"]
    first = usable.groupBy(*same).agg(F.min("doc_id").alias("first"), F.count("*").alias("copies"))
    # Only the first of equal sets enters the lists; where all sets are distinct there is nothing to join.
    repeated = first.where("copies > 1")
    others = stored(usable.join(repeated, same).where("doc_id <> first").select("doc_id", "first", *same), "equal-sets")
    # A doc_id's other texts stay in the lists.
    entries = (usable.join(others.select("doc_id", *same).distinct(), ["doc_id", *same], "left_anti")
               .select(F.explode("keys").alias("key"), F.col("doc_id").alias("id")))
    lists = stored(shared_lists(entries), "lists")

    sketches = sets.select(F.col("doc_id").alias("id"), "size", "quick", "sketch")
    pairs = lists.where("id <> leader").select(F.col("leader").alias("a"), F.col("id").alias("b")).distinct()
    likely = stored(pairs.join(sketches.alias("x"), F.col("a") == F.col("x.id")).join(sketches.alias("y"), F.col("b") == F.col("y.id"))
                    .where(_may_link(percent)).select("a", "b"), "pairs")

    members = lists.select(F.col("id").alias("doc_id")).distinct()
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(members, "doc_id", "left_semi")
    elements = stored(shingle_sets(texts, words, None, separators), "elements")

    links = stored(_links(likely, elements, percent), "links")
    groups = stored(connected_components(links), "groups")

    placed = (lists.select("key", "id").join(groups.withColumnRenamed("node", "id"), "id", "left").withColumn("group", F.coalesce("component", "id")))
    split = placed.groupBy("key").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high").select("key")
    apart = stored(placed.join(split, "key").select("key", "id", "group").join(sketches, "id"), "apart")
    crossing = (apart.alias("x").join(apart.alias("y"), (F.col("x.key") == F.col("y.key")) & (F.col("x.group") < F.col("y.group")) & _may_link(percent))
                .select(F.col("x.id").alias("a"), F.col("y.id").alias("b")).distinct().join(pairs, ["a", "b"], "left_anti"))
    links = links.union(_links(crossing, elements, percent)).union(others.select(F.col("first").alias("a"), F.col("doc_id").alias("b")))
    components = connected_components(links).withColumnRenamed("node", "doc_id")
    return (sets.select("doc_id", F.col("size").alias("n_shingles")).join(components, "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")))


def one_per_component(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` without near duplicates: the smallest doc_id of each component stays, with all its columns."""
    components = jaccard_components(docs, words, percent)
    dropped = components.where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti")
