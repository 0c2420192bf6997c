"""Shards along a Hilbert curve through the documents' metadata.

Each metadata column is quantised into cells with about as many rows each;
the cells' position on a Hilbert curve orders the documents, so rows that are
close in all columns are close in the order. The order is cut into shards of
equal row counts, which are written as files with the whole rows; a table of
the shards' column ranges lets readers skip most of them.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .storage import scratch_folder, shuffle_partitions, stored

BITS = 5
#: All dimensions together; from four on, each gets fewer bits.
CELL_BITS = 16
#: The low bits of Spark's increasing ids count a partition's rows.
ROW_BITS = 33


def hilbert_index(cells: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Positions on the curve of points (rows) with coordinates below 2**bits.

    Works from the highest bit down: a point's sub-cube decides how the axes
    of the next level are mirrored and swapped; the turned coordinates'
    bits, interleaved and Gray-decoded, are the position.
    """
    axes = cells.astype(np.int64).T.copy()
    for level in range(bits - 1, 0, -1):
        bit, below = 1 << level, (1 << level) - 1
        for axis in axes:
            high = (axis & bit) != 0
            swap = np.where(high, 0, (axes[0] ^ axis) & below)
            axes[0] ^= np.where(high, below, swap)
            axis ^= swap
    index = np.zeros(axes.shape[1], np.int64)
    parity = np.zeros(axes.shape[1], np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            parity ^= axis >> level & 1
            index = index << 1 | parity
    return index


def quantiles(df: DataFrame, column: str, parts: int) -> list:
    """The distinct values that cut all rows, in Spark's order of whole values, into equal parts.

    ``df`` also has the keys copy and doc_id, which part the rows of a frequent value among tasks.
    """
    order = ["value", "copy", "doc_id"]
    ranged = (df.select(F.col(column).alias("value"), "copy", "doc_id").repartitionByRange(shuffle_partitions(df.sparkSession), *order).sortWithinPartitions(*order)
              .select("value", F.monotonically_increasing_id().alias("id")))
    ordered = stored(ranged, "order").select("value", F.shiftright("id", ROW_BITS).alias("part"), F.col("id").bitwiseAND(F.lit((1 << ROW_BITS) - 1)).alias("row"))
    counts = sorted(ordered.groupBy("part").count().collect())  # a row per task
    ends = np.cumsum([0] + [r["count"] for r in counts]).tolist()
    ranks = sorted({ends[-1] * i // parts for i in range(1, parts)}) if counts else []
    wanted: dict[int, list[int]] = defaultdict(list)
    for rank in ranks:
        i = bisect_right(ends, rank) - 1
        wanted[counts[i].part].append(rank - ends[i])
    places = df.sparkSession.createDataFrame([(part, row) for part, rows in wanted.items() for row in rows], "part long, row long")
    return list(dict.fromkeys(r.value for r in ordered.join(F.broadcast(places), ["part", "row"]).orderBy("part", "row").collect()))


def cell(value: Column, cuts: list) -> Column:
    """How many of the cuts lie below the value; null is the smallest value."""
    below = [value.isNotNull() if cut is None else F.coalesce(value > F.lit(cut), F.lit(False)) for cut in cuts]
    return sum((b.cast("int") for b in below), F.lit(0))


def free_name(name: str, taken: Iterable[str]) -> str:
    """``name`` with as many underscores behind it as keep it apart from the ``taken`` ones."""
    lower = {t.lower() for t in taken}
    while name in lower:
        name += "_"
    return name


def shard_documents(docs: DataFrame, dimensions: tuple[str, ...] = ("source", "lang", "doc_id"), shards: int = 40,
                    folder: str | None = None) -> DataFrame:
    """Writes the shards and returns doc_id, size, text_crc32, shard, slot and curve position of every row as read from them.

    ``folder`` must not exist yet; without one, a new folder is taken in the
    shared scratch space. Every row of ``docs`` goes with all its columns to
    ``folder/rows/shard=N``, and ``folder/ranges`` has each shard's row count
    and its smallest and largest value of every dimension. Where ``docs`` has
    a column named shard, slot or curve, the files keep it and the added one
    gets an underscore behind its name.

    A document's size is its text's UTF-8 bytes (null: none) plus 16. Rows
    follow the curve, then the text's hash and doc_id; shards are equal runs
    of that order, their row counts at most one apart, and ``slot`` counts a
    shard's rows from 0. The default dimensions don't depend on the texts'
    lengths, so the shards' bytes are nearly equal as well. Nulls in a
    dimension are its smallest value; fewer rows than shards leave shards
    empty. ``docs`` is read twice and must give the same rows both times.
    """
    spark, tasks = docs.sparkSession, shuffle_partitions(docs.sparkSession)
    folder = (folder or scratch_folder(spark, "shards")).rstrip("/")
    bits = min(BITS, CELL_BITS // len(dimensions))
    columns = [f"d{i}" for i in range(len(dimensions))]
    keys = [F.xxhash64("text").alias("copy"), F.coalesce(F.col("doc_id").cast("long"), F.lit(-1 << 63)).alias("doc_id")]
    metadata = stored(docs.select(*keys, *[F.col(d).alias(c) for c, d in zip(columns, dimensions)]), "metadata")
    total = metadata.count()
    cuts = [quantiles(metadata, c, 1 << bits) for c in columns]

    def cell_number(values: Iterable[str]) -> Column:
        return sum((F.shiftleft(cell(F.col(v), c), bits * i) for i, (v, c) in enumerate(zip(values, cuts))), F.lit(0)).alias("cell")

    numbered = metadata.select("copy", "doc_id", cell_number(columns))
    cells = np.array([r.cell for r in numbered.select("cell").distinct().collect()], np.int64)  # at most 1 << CELL_BITS
    curve = hilbert_index(np.stack([cells >> bits * i & (1 << bits) - 1 for i in range(len(dimensions))], axis=1), bits).tolist()
    positions = F.broadcast(spark.createDataFrame(pa.table({"cell": pa.array(cells, pa.int32()), "curve": pa.array(curve, pa.int64())})))

    # Ranges of the order, one per task. A cell's rows begin in range ``first``; bounds within the cell part them further.
    keyed = numbered.join(positions, "cell").select("copy", "doc_id", F.struct("curve", "copy", "doc_id").alias("key"))
    bounds = [tuple(b) for b in quantiles(keyed, "key", tasks)]
    inner = defaultdict(list)
    for c, copy, doc_id in bounds:
        inner[c].append({"copy": copy, "doc_id": doc_id})
    places = F.broadcast(spark.createDataFrame(pa.table({
        "cell": pa.array(cells, pa.int32()), "curve": pa.array(curve, pa.int64()), "first": pa.array([bisect_left(bounds, (c,)) for c in curve], pa.int32()),
        "bounds": pa.array([inner[c] for c in curve], pa.list_(pa.struct({"copy": pa.int64(), "doc_id": pa.int64()})))})))
    part = (F.col("first") + F.size(F.filter("bounds", lambda b: b <= F.struct("copy", "doc_id")))).alias("part")
    counts = dict(numbered.join(places, "cell").groupBy(part).count().collect())  # a row per task
    ahead = np.cumsum([0] + [counts.get(i, 0) for i in range(tasks)]).tolist()

    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), *keys, cell_number(dimensions))
    ordered = (whole.join(places, "cell").select("doc", "curve", "copy", "doc_id", part).repartitionById(tasks, F.col("part"))
               .sortWithinPartitions("curve", "copy", "doc_id").withColumn("row", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << ROW_BITS) - 1))))
    ranked = ordered.withColumn("rank", F.col("row") + F.get(F.lit(ahead), F.col("part")))
    rows = max(total, 1)
    shard, slot, curve_at = (free_name(n, docs.columns) for n in ("shard", "slot", "curve"))
    cut = (ranked.withColumn("shard", F.expr(f"cast(rank * {shards} div {rows} as int)"))
           .select("doc.*", F.col("shard").alias(shard), F.expr(f"rank - (shard * {rows}L + {shards - 1}) div {shards}").alias(slot), F.col("curve").alias(curve_at)))
    cut.sortWithinPartitions(shard, slot).write.option("compression", "zstd").partitionBy(shard).parquet(f"{folder}/rows")
    written = spark.read.schema(cut.schema).parquet(f"{folder}/rows")
    (written.groupBy(F.col(shard).alias("shard")).agg(F.count("*").alias("rows"), *[f(d).alias(f"{name}_{d}") for d in dimensions for name, f in (("min", F.min), ("max", F.max))])
     .coalesce(1).write.parquet(f"{folder}/ranges"))
    return written.select(F.col("doc_id").cast("long").alias("doc_id"), (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
                          F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"),
                          F.col(shard).alias("shard"), F.col(slot).alias("slot"), F.col(curve_at).alias("curve"))
