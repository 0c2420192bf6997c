"""Removal of lines that many documents repeat.

Lines travel as hashes only. They are range-partitioned by hash and sorted by
document, largest id first, and position; each run of one hash is read as a
stream whose first document keeps its lines. What comes back per document is
a compressed bitmap of the lines that stay.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .storage import shuffle_partitions, stored
from .text import WHITE

ENTRY = "low long, high long, doc long, copy long, line int"


def _identified(docs: DataFrame) -> DataFrame:
    """With doc (the id, null as the smallest number) and copy (tells texts of one id apart)."""
    return docs.withColumn("doc", F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63)))).withColumn("copy", F.xxhash64("text"))


def line_hashes(docs: DataFrame, min_chars: int) -> DataFrame:
    """An entry for every line whose key has at least ``min_chars`` code points.

    The key is the line without white space at its ends, A-Z lower-cased.
    """
    names = [c.split()[0] for c in ENTRY.split(", ")]

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc, copy, where, line, keys = *(c.to_numpy() for c in batch.columns[:2]), [], [], []
            for i, text in enumerate(batch.column(2).cast(pa.binary()).to_pylist()):
                for k, part in enumerate(text.split(b"\n")):
                    if len(part) >= min_chars:
                        key = part.strip(WHITE).lower()
                        if len(key) >= min_chars and (key.isascii() or len(key.decode()) >= min_chars):
                            where.append(i)
                            line.append(k)
                            keys.append(xxhash.xxh3_128_digest(key))
            halves = np.frombuffer(b"".join(keys), np.int64).reshape(-1, 2)
            rows = np.array(where, np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(halves[:, 0])), pa.array(np.ascontiguousarray(halves[:, 1])), pa.array(doc[rows]), pa.array(copy[rows]), pa.array(line, pa.int32())], names)

    return docs.select("doc", "copy", "text").mapInArrow(split, ENTRY)


def repeated_lines(entries: DataFrame, min_docs: int) -> DataFrame:
    """(doc, copy, line) of every entry to drop: found in ``min_docs`` documents and not in the largest of them."""
    parts = shuffle_partitions(entries.sparkSession)
    # A hash with more entries than a partition should hold is decided by aggregates; there are fewer of them than partitions.
    total = entries.count()
    hot = F.broadcast(entries.groupBy("low", "high").agg(F.count("*").alias("n")).where(F.col("n") > max(total // parts, 1000)).select("low", "high"))
    hot_top = F.broadcast(entries.join(hot, ["low", "high"]).groupBy("low", "high", "doc").agg(F.lit(1).alias("one"))
                          .groupBy("low", "high").agg(F.count("*").alias("docs"), F.max("doc").alias("top")))
    from_hot = entries.join(hot_top, ["low", "high"]).where((F.col("docs") >= min_docs) & (F.col("doc") != F.col("top"))).select("doc", "copy", "line")

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = None  # the last run, which the next batch may continue
        for batch in batches:
            if batch.num_rows:
                rows = np.stack([c.to_numpy().astype(np.int64) for c in batch.columns])
                rows = rows if waiting is None else np.concatenate([waiting, rows], axis=1)
                last = np.flatnonzero((rows[:2] != rows[:2, -1:]).any(axis=0))
                cut = last[-1] + 1 if len(last) else 0
                waiting = rows[:, cut:]
                yield decide(rows[:, :cut])
        if waiting is not None:
            yield decide(waiting)

    def decide(rows: np.ndarray) -> pa.RecordBatch:
        if rows.shape[1]:
            new_key = np.concatenate([[True], (rows[:2, 1:] != rows[:2, :-1]).any(axis=0)])
            new_doc = new_key | np.concatenate([[True], rows[2, 1:] != rows[2, :-1]])
            run, starts = np.cumsum(new_key) - 1, np.flatnonzero(new_key)
            documents = np.add.reduceat(new_doc.astype(np.int64), starts)
            rows = rows[:, (documents[run] >= min_docs) & (rows[2] != rows[2, starts][run])]
        return pa.RecordBatch.from_arrays([pa.array(rows[2]), pa.array(rows[3]), pa.array(rows[4].astype(np.int32))], ["doc", "copy", "line"])

    ordered = (entries.join(hot, ["low", "high"], "left_anti").repartitionByRange(parts, "low", "high")
               .sortWithinPartitions("low", "high", F.desc("doc"), "copy", "line"))
    return ordered.mapInArrow(stream, "doc long, copy long, line int").union(from_hot)


def keep_bitmaps(dropped: DataFrame) -> DataFrame:
    """(doc, copy, keep): a compressed bitmap with a zero for each dropped line, for documents that lose any.

    Lines behind the bitmap's end stay.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bitmaps = []
            for lines in batch.column(2):
                lines = lines.values.to_numpy()
                keep = np.ones(lines.max() + 1, bool)
                keep[lines] = False
                bitmaps.append(zlib.compress(np.packbits(np.concatenate([keep, np.ones(-len(keep) % 8, bool)])).tobytes()))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(bitmaps, pa.binary())], ["doc", "copy", "keep"])

    return dropped.groupBy("doc", "copy").agg(F.collect_list("line").alias("lines")).mapInArrow(pack, "doc long, copy long, keep binary")


def drop_repeated_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """``docs`` (doc_id, text and any others) without repeated lines, and n_lines and n_dropped.

    A line whose key has ``min_chars`` code points and occurs in ``min_docs``
    documents stays only in the largest doc_id that holds it, there as often
    as it occurs. Texts are split at line feeds; a null text is one empty
    line and becomes an empty text. Rows of one doc_id count as one document;
    null ids count as one, the smallest. Columns named n_lines or n_dropped
    are replaced.
    """
    plain = docs.drop("n_lines", "n_dropped").withColumn("text", F.coalesce("text", F.lit("")))
    entries = stored(line_hashes(_identified(plain), min_chars), "lines")
    bitmaps = keep_bitmaps(repeated_lines(entries, min_docs))
    named = [f"c{i}" for i in range(len(plain.columns))]  # any column name may occur in docs
    keys: list[Column] = [F.coalesce(F.col(named[plain.columns.index("doc_id")]).cast("long"), F.lit(-(1 << 63))), F.xxhash64(named[plain.columns.index("text")])]
    joined = plain.toDF(*named).join(bitmaps, (keys[0] == F.col("doc")) & (keys[1] == F.col("copy")), "left").select(*named, "keep")
    at = plain.columns.index("text")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, lines, dropped = [], [], []
            for text, keep in zip(batch.column(at).to_pylist(), batch.column(len(named)).to_pylist()):
                lines.append(text.count("\n") + 1)
                if keep is None:
                    dropped.append(0)
                else:
                    parts = text.split("\n")
                    flags = np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8)).tolist()
                    kept = [part for part, stays in zip(parts, flags) if stays] + parts[len(flags):]
                    dropped.append(len(parts) - len(kept))
                    text = "\n".join(kept)
                texts.append(text)
            columns = list(batch.columns[:-1])
            columns[at] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays([*columns, pa.array(lines, pa.int64()), pa.array(dropped, pa.int64())], [*named, "n_lines", "n_dropped"])

    schema = T.StructType([T.StructField(n, f.dataType) for n, f in zip(named, plain.schema)] + [T.StructField(n, T.LongType()) for n in ("n_lines", "n_dropped")])
    return joined.mapInArrow(cut, schema).toDF(*plain.columns, "n_lines", "n_dropped")
