"""Rows dealt to partitions by ranges of a numeric key, with the key's bounds known beforehand."""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import shuffle_partitions


def with_range(df: DataFrame, key: str, column: str) -> DataFrame:
    """``column`` numbers ranges of ``key`` with about as many rows each, null keys in range 0.

    There are at most as many ranges as shuffle partitions.
    """
    parts = shuffle_partitions(df.sparkSession)
    number = F.coalesce(F.col(key).cast("double"), F.lit(float("-inf")))
    cuts = df.select(F.col(key).cast("double").alias("k")).approxQuantile("k", [i / parts for i in range(1, parts)], 0.2 / parts)
    splits = [float("-inf"), *sorted(set(cuts) or {0.0}), float("inf")]  # no keys, no cuts: any one will do
    ranged = Bucketizer(splits=splits, inputCol="_number", outputCol="_range").transform(df.withColumn("_number", number))
    return ranged.withColumn(column, F.col("_range").cast("int")).drop("_number", "_range")
