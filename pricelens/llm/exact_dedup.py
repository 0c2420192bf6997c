"""Exact duplicates, found before any text is moved.

Every task sends short fingerprints of its texts, sorted and Golomb-coded, to
the owners of their ranges. An owner sees all fingerprints of its range and
answers each list with a bitmap of those that occur more than once. Only texts
marked there are shuffled and compared byte by byte.

The texts wait in a table bucketed by task, so the bitmaps come to them and
not the other way round.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import golomb
from .storage import scratch_folder, shuffle_partitions

#: Among 2**32 texts, one in 256 is marked although it has no copy; comparing the texts clears it.
FINGERPRINT_BITS = 40
_HELD = "doc_id long, text string, text_sha256 string, task int, piece int, nth int, owner int, code binary"


def _number_and_code(owners: int):
    """For ``mapInArrow``: each row's place in the list sent to its owner, and the coded lists as rows of their own."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, pieces = TaskContext.get().partitionId(), 0
        for batch in batches:
            prints = batch.column("fingerprint").to_numpy()
            order = np.argsort(prints, kind="stable")
            owner = (prints[order] * owners) >> FINGERPRINT_BITS
            starts = np.flatnonzero(np.diff(owner, prepend=-1))
            which = np.searchsorted(starts, np.arange(len(order)), "right") - 1
            piece, nth = np.empty(len(order), np.int32), np.empty(len(order), np.int32)
            piece[order] = pieces + which
            nth[order] = np.arange(len(order)) - starts[which]
            rows, lists = len(order), len(starts)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("doc_id", "text", "text_sha256")), pa.array(np.full(rows, task, np.int32)), pa.array(piece), pa.array(nth),
                 pa.nulls(rows, pa.int32()), pa.nulls(rows, pa.binary())], names)
            codes = [golomb.encode(part) for part in np.split(prints[order], starts[1:])] if rows else []
            yield pa.RecordBatch.from_arrays(
                [pa.nulls(lists, pa.int64()), pa.nulls(lists, pa.string()), pa.nulls(lists, pa.string()), pa.array(np.full(lists, task, np.int32)),
                 pa.array(np.arange(pieces, pieces + lists, dtype=np.int32)), pa.nulls(lists, pa.int32()), pa.array(owner[starts].astype(np.int32)), pa.array(codes, pa.binary())], names)
            pieces += lists

    names = [c.split()[0] for c in _HELD.split(", ")]
    return run


def _mark_repeats(lists: pa.Table) -> pa.Table:
    """One owner's answer: per list, bits of the fingerprints that occur more than once among all lists."""
    prints = [golomb.decode(code) for code in lists["code"].to_pylist()]
    every = np.concatenate(prints)
    order = np.argsort(every, kind="stable")
    same = every[order][1:] == every[order][:-1]
    repeated = np.zeros(len(every), bool)
    repeated[order[1:]] = same
    repeated[order[:-1]] |= same
    marks = []
    for bits in np.split(repeated, np.cumsum([len(p) for p in prints])[:-1]):
        padded = np.zeros(-(-len(bits) // 64) * 64, bool)
        padded[:len(bits)] = bits
        marks.append(np.packbits(padded, bitorder="little").view("<i8"))
    return pa.table({"task": lists["task"], "piece": lists["piece"], "bits": pa.array(marks, pa.list_(pa.int64()))})


def group_exact_copies(docs: DataFrame) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256) for every document.

    Texts are equal when they are after each run of white space (space, tab,
    line feed, vertical tab, form feed, carriage return) became one space; a
    null text is empty. ``keep_id`` is the smallest doc_id of the equal texts
    and ``text_sha256`` the checksum of the changed text. Exactly one row of a
    group is kept, also where a doc_id repeats; a null doc_id is only kept in
    a group without any other. No documents give no rows.
    """
    spark = docs.sparkSession
    owners = shuffle_partitions(spark)
    text = F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " ")
    rows = (docs.select(F.col("doc_id").cast("long"), text.alias("text"))
            .select("doc_id", "text", F.sha2("text", 256).alias("text_sha256"), F.shiftrightunsigned(F.xxhash64("text"), 64 - FINGERPRINT_BITS).alias("fingerprint")))
    folder = scratch_folder(spark, "held-texts")
    table = "held_texts_" + folder.rsplit("-", 1)[1]
    rows.mapInArrow(_number_and_code(owners), _HELD).write.bucketBy(owners, "task").option("path", folder).saveAsTable(table)
    held = spark.table(table)
    answers = held.where("code is not null").select("task", "piece", "owner", "code").groupBy("owner").applyInArrow(_mark_repeats, "task int, piece int, bits array<long>")
    answers = answers.groupBy("task").agg(F.array_sort(F.collect_list(F.struct("piece", "bits"))).alias("answers"))
    word = F.get(F.get("answers", F.col("piece"))["bits"], F.expr("nth div 64"))
    marked = (held.where("code is null").join(answers.hint("shuffle_hash"), "task")
              .withColumn("marked", word.bitwiseAND(F.expr("shiftleft(1L, nth % 64)")) != 0)
              .withColumn("row", F.expr("shiftleft(cast(task as long), 44) + shiftleft(cast(piece as long), 24) + nth")))
    marked, alone = marked.where("marked"), marked.where("not marked")
    texts = marked.groupBy("text_sha256", "text").agg(F.count("*").alias("copies")).groupBy("text_sha256").agg(F.count("*").alias("texts"))
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("first")
    groups = (marked.groupBy("text_sha256").agg(first, F.count("*").alias("rows")).join(texts, "text_sha256")
              .select("text_sha256", "first", F.when(F.col("texts") == 1, F.col("rows")).otherwise(F.raise_error(F.lit("different texts have the same SHA-256"))).alias("group_size")))
    copies = marked.select("doc_id", "row", "text_sha256").join(groups, "text_sha256").select(
        "doc_id", F.col("first.doc_id").alias("keep_id"), "group_size", (F.col("row") == F.col("first.row")).alias("kept"), "text_sha256")
    return copies.union(alone.select("doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "text_sha256"))
