"""Packing documents into training windows of several lengths.

Every token goes to exactly one window and no window is padded as long as
windows may be as long as any power of two. A document first fills whole
windows of the largest size; what is left is routed to the smallest tier that
holds it. Each tier opens a window with its own pieces, and the gap behind a
piece is filled from the tiers below, cutting the last piece to measure.
Windows of one length form steps of an equal number of tokens.
"""

from __future__ import annotations

from collections import Counter, deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .storage import scratch_folder
from .text import return_memory, slices
from .tokens import END_ID, TextEncoder

WINDOWS = (512, 1024, 2048, 4096)
STEP_TOKENS = 1 << 17
#: Text encoded at once; larger slices take more memory and less time.
SLICE_BYTES = 2 << 20
#: Memory of a worker for words that it has encoded before.
KEPT_BYTES = 64 << 20
#: ``nth`` counts a task's sequences of one length.
PIECE_SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, window int, nth long"
#: Sequence ids hold the task's number above these bits.
TASK_BITS = 40


class Packer:
    """Packs pieces (document, start, length); memory holds only what waits for a window."""

    def __init__(self, windows: tuple[int, ...] = WINDOWS):
        self.windows = tuple(sorted(windows))
        self.waiting: dict[int, deque] = {w: deque() for w in self.windows}
        self.tokens = dict.fromkeys(self.windows, 0)

    def add(self, doc: object, length: int) -> Iterator[tuple[int, list]]:
        """Windows (size, pieces) that the document fills by itself; its rest waits in its tier."""
        largest, at = self.windows[-1], 0
        while length - at >= largest:
            yield largest, [(doc, at, largest)]
            at += largest
        if length > at:
            self._wait((doc, at, length - at))

    def _wait(self, piece: tuple, first: bool = False) -> None:
        tier = next(w for w in self.windows if piece[2] <= w)
        (self.waiting[tier].appendleft if first else self.waiting[tier].append)(piece)
        self.tokens[tier] += piece[2]

    def _fill(self, size: int) -> list:
        """Pieces of exactly ``size`` tokens: each time from the largest tier that fits, the last one cut to measure."""
        pieces, room = [], size
        while room:
            open_tiers = [w for w in self.windows if self.waiting[w]]
            tier = max((w for w in open_tiers if w <= room), default=open_tiers[0])
            doc, at, length = self.waiting[tier].popleft()
            self.tokens[tier] -= length
            used = min(length, room)
            pieces.append((doc, at, used))
            if used < length:
                self._wait((doc, at + used, length - used), first=True)
            room -= used
        return pieces

    def full(self, reserve: int = 0) -> Iterator[tuple[int, list]]:
        """Windows that the waiting pieces fill, longest first, keeping ``reserve`` tokens to fill later gaps."""
        for size in reversed(self.windows):
            while self.waiting[size] and sum(self.tokens[w] for w in self.windows if w <= size) >= size + reserve:
                yield size, self._fill(size)

    def rest(self) -> Iterator[tuple[int, list]]:
        """Everything that still waits, in windows of falling powers of two."""
        while left := sum(self.tokens.values()):
            size = min(self.windows[-1], 1 << left.bit_length() - 1)
            yield size, self._fill(size)


def pack_documents(docs: DataFrame, vocabulary: str, windows: tuple[int, ...] = WINDOWS, end_id: int = END_ID,
                   step_tokens: int = STEP_TOKENS) -> DataFrame:
    """One row per piece of a document: where it lies in the document and in its training sequence, and its token ids.

    ``ids`` are little-endian 32-bit numbers; a sequence is its pieces' ids in
    the order of ``offset``. ``ids_crc32`` is their checksum.

    ``docs`` has doc_id and text; a null text is empty and gives one piece,
    the end id. Repeated rows are packed as often as they occur and a null
    doc_id stays null. No rows give no pieces. Packing runs within each input
    partition, so no text is shuffled; a task leaves at most a few short
    sequences, each a power of two long. ``step`` numbers groups of sequences
    of one length with ``step_tokens`` tokens together, over all tasks: only
    the last group of a length may be smaller.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = TextEncoder.shared(vocabulary, end_id, KEPT_BYTES), Packer(windows)
        task = TaskContext.get().partitionId()
        ids_of: dict[int, list] = {}  # row number -> [doc_id, ids, tokens not yet placed]
        made, number, counts = [], 0, Counter()

        def place(filled: Iterator[tuple[int, list]]) -> None:
            nonlocal number
            for size, pieces in filled:
                offset, nth = 0, counts[size]
                counts[size] += 1
                for row, at, length in pieces:
                    entry = ids_of[row]
                    made.append((entry[0], at, length, entry[1][at:at + length].tobytes(), len(entry[1]), (task << TASK_BITS) + number, offset, size, nth))
                    entry[2] -= length
                    if not entry[2]:
                        del ids_of[row]
                    offset += length
                number += 1

        def out() -> pa.RecordBatch:
            columns = [pa.array(c, types.get(n, pa.int64())) for c, n in zip(zip(*made), names)]
            made.clear()
            return pa.RecordBatch.from_arrays(columns, names)

        row = 0
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                ids, rows = encoder.encode(part.column(1))
                ids = ids.astype("<u4")
                for k, doc in enumerate(part.column(0).to_pylist()):
                    ids_of[row] = [doc, ids[rows[k]:rows[k + 1]].copy(), int(rows[k + 1] - rows[k])]
                    place(packer.add(row, ids_of[row][2]))
                    row += 1
                place(packer.full(reserve=4 * max(windows)))
                if made:
                    yield out()
        place(packer.full())
        place(packer.rest())
        if made:
            yield out()
        return_memory()

    names, types = [c.split()[0] for c in PIECE_SCHEMA.split(",")], {"ids": pa.binary(), "window": pa.int32()}
    spark, folder = docs.sparkSession, scratch_folder(docs.sparkSession, "sequences")
    (docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).mapInArrow(pack, PIECE_SCHEMA)
     .write.option("compression", "zstd").parquet(folder))
    pieces = spark.read.schema(PIECE_SCHEMA).parquet(folder).withColumn("task", F.shiftright("sequence_id", TASK_BITS))
    before = Window.partitionBy("window").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    ahead = (pieces.groupBy("task", "window").agg((F.max("nth") + 1).alias("sequences"))  # a few rows per task
             .select("task", "window", F.coalesce(F.sum("sequences").over(before), F.lit(0)).alias("ahead")))
    return (pieces.join(F.broadcast(ahead), ["task", "window"])
            .select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "window",
                    F.expr(f"(ahead + nth) * window div {step_tokens}").alias("step"), "ids"))
