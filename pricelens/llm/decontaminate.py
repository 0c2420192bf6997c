"""Benchmark items inside long documents.

An item is found when a document holds most of its word shingles. Comparing
MinHashes of an item and a whole document would fail, since a long document
has few of its shingles in common with a short item. Instead items are
partitioned by size, and each partition keeps as many of an item's smallest
hashes as its largest items may lack shingles, and one more: a document that
holds enough of an item then holds one of them for certain. Documents are read
once against this small index; every hit is verified on the full shingle set.
An item shorter than a shingle is one shingle of its own length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import stored
from .text import WHITE_OR_PUNCTUATION, shingle_hashes, slices, word_hashes

WORDS = 5
PERCENT = 80
#: Shingles of benchmark items that go to the executors at once; more items mean more passes over the documents.
BLOCK_SHINGLES = 2_000_000
HITS = "doc_id long, item_id long, shared long, item_shingles long"


@dataclass
class ItemIndex:
    """The smallest hashes of a block of items, with the items' whole sets to verify hits on."""

    ids: list
    sets: list[np.ndarray]
    widths: list[int]
    percent: int

    def __post_init__(self) -> None:
        hashes, owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for i, elements in enumerate(self.sets):
            kept = elements[:self.signature_length(len(elements))]
            hashes.append(kept)
            owners.append(np.full(len(kept), i))
        order = np.argsort(np.concatenate(hashes), kind="stable")
        self.hashes, self.owners = np.concatenate(hashes)[order], np.concatenate(owners)[order]
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[self.hashes >> np.uint64(44)] = True

    def signature_length(self, size: int) -> int:
        """For items of up to the next power of two: the shingles that a match may lack, and one."""
        largest = 1 << max(0, size - 1).bit_length()
        return largest * (100 - self.percent) // 100 + 1

    def matches(self, shingles: np.ndarray) -> Iterator[tuple[int, int]]:
        """(item, shared shingles) of every item that the document holds."""
        likely = shingles[self.maybe[shingles >> np.uint64(44)]]
        left, right = np.searchsorted(self.hashes, likely, "left"), np.searchsorted(self.hashes, likely, "right")
        hit = left < right
        if not hit.any():
            return
        found = np.unique(np.concatenate([self.owners[a:b] for a, b in set(zip(left[hit].tolist(), right[hit].tolist()))]))
        own = np.unique(shingles)
        for i in found.tolist():
            shared = len(np.intersect1d(own, self.sets[i], assume_unique=True))
            if 100 * shared >= self.percent * len(self.sets[i]):
                yield i, shared


def item_shingles(items: DataFrame, words: int) -> DataFrame:
    """item_id, width and the sorted shingle hashes of every item with words; ``width`` is below ``words`` for shorter items."""
    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 4 << 20):
                found, rows = word_hashes(part.column(1), WHITE_OR_PUNCTUATION)
                widths = np.minimum(np.diff(rows), words)
                of_width = {n: shingle_hashes(found, rows, n) for n in set(widths.tolist()) if n}
                filled = np.flatnonzero(widths)
                sets = []
                for i in filled.tolist():
                    hashed, at = of_width[int(widths[i])]
                    sets.append(np.unique(hashed[at[i]:at[i + 1]]).tobytes())
                yield pa.RecordBatch.from_arrays([part.column(0).take(pa.array(filled)), pa.array(widths[filled], pa.int32()), pa.array(sets, pa.binary())],
                                                 ["item_id", "width", "shingles"])

    return items.select(F.col("item_id").cast("long"), "text").mapInArrow(shingle, "item_id long, width int, shingles binary")


def _blocks(items: DataFrame, words: int, percent: int) -> Iterator[ItemIndex]:
    """Indexes of up to BLOCK_SHINGLES each; the driver holds one block at a time."""
    ids, sets, widths, size = [], [], set(), 0
    for row in item_shingles(items, words).toLocalIterator():
        ids.append(row.item_id)
        sets.append(np.frombuffer(row.shingles, np.uint64))
        widths.add(row.width)
        size += len(sets[-1])
        if size >= BLOCK_SHINGLES:
            yield ItemIndex(ids, sets, sorted(widths), percent)
            ids, sets, widths, size = [], [], set(), 0
    yield ItemIndex(ids, sets, sorted(widths), percent)


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """doc_id, item_id, shared and item_shingles of every document that holds an item.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text. A document
    holds an item when it has at least ``percent`` of the item's distinct
    shingles of ``words`` words; case (A-Z), white space and punctuation
    don't matter. A document holds an item of fewer words when these follow
    each other anywhere in it; leave such items out of ``benchmark`` if they
    are everyday phrases. Null and empty texts hold and match nothing;
    repeated rows give repeated results, null ids stay null.
    """
    texts = docs.where("text is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    def search(index: ItemIndex) -> DataFrame:
        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in slices(batch, "text", 4 << 20):
                    hashed = word_hashes(part.column(1), WHITE_OR_PUNCTUATION)
                    runs = [shingle_hashes(*hashed, n) for n in index.widths]
                    found = [(k, i, n) for k in range(part.num_rows if runs else 0)
                             for i, n in index.matches(np.concatenate([r[at[k]:at[k + 1]] for r, at in runs]))]
                    yield pa.RecordBatch.from_arrays([
                        part.column(0).take(pa.array([k for k, _, _ in found], pa.int64())), pa.array([index.ids[i] for _, i, _ in found], pa.int64()),
                        pa.array([n for _, _, n in found], pa.int64()), pa.array([len(index.sets[i]) for _, i, _ in found], pa.int64())],
                        ["doc_id", "item_id", "shared", "item_shingles"])

        return texts.mapInArrow(find, HITS)

    result = None
    for index in _blocks(benchmark.where("text is not null").select("item_id", "text"), words, percent):
        if result is None:
            result = search(index)
        elif index.ids:
            result = result.union(stored(search(index), "benchmark-hits"))
    return result


def without_benchmark_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item; all columns and other rows stay."""
    held = stored(find_benchmark_items(docs, benchmark).select("doc_id").distinct(), "contaminated")
    return docs.join(held, "doc_id", "left_anti")
