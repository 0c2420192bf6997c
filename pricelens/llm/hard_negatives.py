"""Hard negatives for contrastive training, by exact inner-product search.

Candidates are dealt evenly to cells, whatever their labels. A cell holds its
rows in a cover tree and answers every anchor; each anchor's first rows over
all cells are then merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .cover_tree import CoverTree
from .storage import shuffle_partitions, stored

#: Vector components become whole numbers: floor(SCALE * x).
SCALE = 256
#: Candidates of a tree; a cell with more rows holds several.
TREE_ROWS = 1 << 15
#: Candidates that are worth a cell of their own: each answers every query.
CELL_ROWS = 1 << 12
#: Queries that search a tree together.
QUERIES_TOGETHER = 128
_FOUND = "query long, part int, score long, vec_id long"


def usable(vectors: DataFrame) -> DataFrame:
    """(vec_id, label, vector) of the rows that take part: no null and no component that isn't finite."""
    flawed = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("embedding").cast("array<double>").alias("vector"))
    return rows.where("vec_id is not null and label is not null and vector is not null").where(~flawed)


def _matrix(column: pa.Array, width: int = 0) -> np.ndarray:
    """Vectors as whole numbers; shorter ones end in zeros."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    lengths = np.diff(np.asarray(column.offsets))
    out = np.zeros((len(column), max(width, lengths.max(initial=0))))
    out[np.arange(out.shape[1]) < lengths[:, None]] = np.floor(SCALE * np.asarray(column.flatten()))
    return out


def _search_cell(count: int, same_label: bool):
    """For ``mapInArrow``: rows sorted by cell, each cell's candidates before its queries."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, waiting, trees = None, [], []

        def grow() -> None:
            rows = pa.Table.from_batches(waiting)
            trees.append(CoverTree(_matrix(rows["vector"]), rows["vec_id"].to_numpy(), rows["label"].to_numpy()))
            waiting.clear()

        for batch in batches:
            cells, is_query = batch.column("cell").to_numpy(), batch.column("query").is_valid().to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero((cells[1:] != cells[:-1]) | (is_query[1:] != is_query[:-1])) + 1
            for low, high in zip([0, *cuts], [*cuts, len(cells)]):
                if low == high:
                    continue
                part = batch.slice(low, high - low)
                if cells[low] != cell:
                    cell = cells[low]
                    waiting.clear()
                    trees.clear()
                if not is_query[low]:
                    waiting.append(part)
                    if sum(map(len, waiting)) >= TREE_ROWS:
                        grow()
                    continue
                if waiting:
                    grow()
                yield _answers(part, trees, count, same_label)
    return run


def _answers(queries: pa.RecordBatch, trees: list[CoverTree], count: int, same_label: bool) -> pa.RecordBatch:
    number, own_id, own_label = (queries.column(c).to_numpy() for c in ("query", "vec_id", "label"))
    asked = queries.column("windows").to_pylist()
    windows = np.tile([np.inf, -np.inf], (len(asked), max(map(len, asked)), 1))  # where a query has fewer: nothing fits
    for row, own in zip(windows, asked):
        row[:len(own)] = [(w["low"], w["high"]) for w in own]
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int32), np.zeros(0), np.zeros(0, np.int64))]
    for tree in trees:
        width = tree.vectors.shape[1]
        vectors = _matrix(queries.column("vector"), width)[:, :width]
        near = tree.nearest(vectors)
        for start in range(0, len(near), QUERIES_TOGETHER):
            rows = near[start:start + QUERIES_TOGETHER]

            def wanted(ids, labels):
                same = labels == own_label[rows, None]
                return same & (ids != own_id[rows, None]) if same_label else ~same
            query, part, score, vec_id = tree.search_all(vectors[rows], windows[rows], count, wanted)
            found.append((number[rows][query], part, score, vec_id))
    columns = map(np.concatenate, zip(*found))
    return pa.RecordBatch.from_arrays([pa.array(c.astype(t)) for c, t in zip(columns, ("int64", "int32", "int64", "int64"))], ["query", "part", "score", "vec_id"])


def first_by_score(candidates: DataFrame, queries: DataFrame, count: int, same_label: bool) -> DataFrame:
    """(query, part, rank, score, vec_id): the first ``count`` candidates in each of a query's score windows.

    ``queries`` has query, vec_id, label, vector and windows, an array of (low,
    high) with both ends inside; ``part`` is a window's place in it. Every
    query goes to every cell, in rows of one vector each.
    """
    cells = max(1, min(shuffle_partitions(candidates.sparkSession), candidates.count() // CELL_ROWS))
    placed = candidates.select(F.pmod(F.xxhash64("vec_id"), F.lit(cells)).cast("int").alias("cell"), F.lit(None).cast("long").alias("query"),
                               "vec_id", "label", "vector", F.lit(None).cast("array<struct<low:double,high:double>>").alias("windows"))
    asked = queries.select(F.explode(F.sequence(F.lit(0), F.lit(cells - 1))).alias("cell"), "query", "vec_id", "label", "vector", "windows")
    answers = (placed.union(asked).repartitionById(cells, F.col("cell")).sortWithinPartitions("cell", F.col("query").asc_nulls_first())
               .mapInArrow(_search_cell(count, same_label), _FOUND))
    order = Window.partitionBy("query", "part").orderBy(F.desc("score"), "vec_id")
    return answers.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90) -> DataFrame:
    """For each anchor and positive, rows of other labels that score nearly as high as the positive.

    ``vectors`` has vec_id, embedding and label. A score is the inner product
    of two rows' vectors after ``floor(SCALE * x)``; higher scores come first
    and ties go by vec_id. An anchor's positives are its first ``positives``
    other rows of the same label; the negatives of each are the first
    ``negatives`` rows of another label that score from ``low`` to ``high``
    percent of the positive. Fewer are returned where there are fewer.

    Rows with a null id or label, a null vector or a component that is null or
    not finite take no part. Of vectors of different lengths the common part
    counts. A repeated anchor is searched once for each of its rows. No rows
    give no rows.
    """
    rows = stored(usable(vectors), "vectors")
    anchors = stored(rows.where(is_anchor).withColumn("query", F.monotonically_increasing_id()), "anchors")
    everything = F.array(F.struct(F.lit(float("-inf")).alias("low"), F.lit(float("inf")).alias("high")))
    near = stored(first_by_score(rows, anchors.withColumn("windows", everything), positives, True)
                  .select("query", "rank", F.col("score").alias("positive_score"), F.col("vec_id").alias("positive_id")), "positives")
    limits = F.struct((F.ceil(F.expr(f"positive_score * {low} / 100.0bd"))).cast("double").alias("low"), F.floor(F.expr(f"positive_score * {high} / 100.0bd")).cast("double").alias("high"))
    windows = near.groupBy("query").agg(F.transform(F.array_sort(F.collect_list(F.struct("rank", limits.alias("limits")))), lambda w: w["limits"]).alias("windows"))
    hard = first_by_score(rows, anchors.join(windows, "query"), negatives, False)
    return (hard.withColumnsRenamed({"vec_id": "negative_id", "score": "negative_score"})
            .join(near.withColumn("part", F.col("rank") - 1).drop("rank"), ["query", "part"])
            .join(anchors.select("query", F.col("vec_id").alias("anchor_id")), "query")
            .select("anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), "negative_id", "positive_score", "negative_score"))
