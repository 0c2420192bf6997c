"""Token-id files: a corpus as packed integers in document order.

The documents are range-partitioned by id, so file k holds smaller ids than
file k + 1. A file is a Parquet table of segments: runs of whole documents
whose ids (each document closed by the end id) are packed with Simple-8b.
Readers decode segments independently and get each document's position in
the whole corpus from the files' token counts.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import simple8b
from .storage import shuffle_partitions
from .text import return_memory, slices
from .tokens import END_ID, TextEncoder

SEGMENT_SCHEMA = """file int, first_token long, n_tokens long, doc_ids array<long>, doc_tokens array<long>,
    words binary, blocks binary, escapes binary"""


def write_token_files(docs: DataFrame, path: str, vocabulary: str, end_id: int = END_ID) -> None:
    """Encode ``docs`` (doc_id, text) and write them to the new folder ``path``.

    A null text is an empty one and holds just the end id. Rows come in
    ascending doc_id order, null ids first, rows of one id by text; repeated
    rows stay. No documents give a table without rows.
    """
    spark = docs.sparkSession
    ordered = (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
               .repartitionByRange(shuffle_partitions(spark), "doc_id").sortWithinPartitions("doc_id", "text"))

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, file, position = TextEncoder.shared(vocabulary, end_id), TaskContext.get().partitionId(), 0
        for batch in batches:
            for part in slices(batch, "text"):
                ids, rows = encoder.encode(part.column(1))
                words, blocks, escapes = simple8b.encode(ids)
                yield pa.RecordBatch.from_pydict({
                    "file": pa.array([file], pa.int32()), "first_token": pa.array([position]), "n_tokens": pa.array([len(ids)]),
                    "doc_ids": pa.array([part.column(0)], pa.list_(pa.int64())), "doc_tokens": pa.array([np.diff(rows)], pa.list_(pa.int64())),
                    "words": [words.tobytes()], "blocks": [blocks.astype("<u4").tobytes()], "escapes": [escapes.tobytes()]})
                position += len(ids)
        return_memory()

    ordered.mapInArrow(segments, SEGMENT_SCHEMA).write.parquet(path)


def read_token_files(spark: SparkSession, path: str, columns: str = "ids array<int>",
                     of: Callable[[np.ndarray], tuple] = lambda ids: (ids.astype(np.int32),)) -> DataFrame:
    """One row per stored document: doc_id, start (tokens of all documents before it), n_tokens, and ``columns``.

    ``of`` makes the values of ``columns`` from a document's ids; by default
    they are the ids themselves.
    """
    files = spark.read.schema(SEGMENT_SCHEMA).parquet(path)
    # One row per file: as many as the write had partitions.
    counts = sorted(files.groupBy("file").agg(F.sum("n_tokens")).collect())
    starts = dict(zip([c[0] for c in counts], np.cumsum([0] + [c[1] for c in counts]).tolist()))
    schema = f"doc_id long, start long, n_tokens long, {columns}"
    types = spark.createDataFrame([], schema).schema
    names = types.names

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema
        fields = to_arrow_schema(types)
        for batch in batches:
            for row in batch.to_pylist():
                ids = simple8b.decode(np.frombuffer(row["words"], np.uint64), np.frombuffer(row["blocks"], "<u4").astype(np.int64),
                                      np.frombuffer(row["escapes"], np.uint64), row["n_tokens"]).astype("<u4")
                ends = np.cumsum(row["doc_tokens"])
                begins = ends - row["doc_tokens"]
                made = zip(*(of(ids[a:b]) for a, b in zip(begins, ends)))
                data = [row["doc_ids"], begins + row["first_token"] + starts[row["file"]], row["doc_tokens"], *made]
                yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(data, fields)], names)

    return files.mapInArrow(documents, schema)


def ids_checksum(ids: np.ndarray) -> tuple[int]:
    """CRC-32 of the ids as little-endian unsigned 32-bit integers."""
    return (zlib.crc32(ids.astype("<u4").tobytes()),)
