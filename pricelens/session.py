"""Session helpers: a tuned local session and lineage cutting."""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def build_session(master: str | None = "local[8]", shuffle_partitions: int = 8,
                  app_name: str = "pricelens") -> SparkSession:
    """Create (or reuse) a session with the settings the operators assume.

    Without a master, that of spark-submit or Spark's defaults holds, and so
    do their memory and partition counts.

    The session zone is UTC, ANSI mode stays on, AQE re-plans joins and
    coalesces partitions at run time, and Arrow carries data to pandas stages.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = (builder.master(master).config("spark.driver.memory", "16g")
                   .config("spark.sql.shuffle.partitions", str(shuffle_partitions)))
    return (
        builder
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, or None when unset."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        sc = spark.sparkContext
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(value)
    return value or None


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise an expensive intermediate result (model fits) once.

    With a shared checkpoint folder the result is written there, so a lost
    executor does not force the fits to run again; without one the result is
    persisted and lost partitions are recomputed from lineage.
    """
    if checkpoint_dir(df.sparkSession):
        return df.checkpoint(eager=True)
    out = df.persist(StorageLevel.MEMORY_AND_DISK)
    out.count()
    return out


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Deal rows that are few bytes for the work in them: as many tasks as there are cores or, with more, shuffle partitions.

    Spark would merge partitions by bytes if these were the ones that a join
    before left, hence the hash.
    """
    spark = df.sparkSession
    parts = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return df.repartition(parts, F.xxhash64(*keys))


def in_parts(df: DataFrame, parts: int, *keys: str) -> DataFrame:
    """Rows with the same keys together in one of ``parts`` partitions, where a shuffle would make fewer than that."""
    return df.repartition(parts, *keys) if parts > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) else df


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in any store that Spark reads."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(found)


def scratch_path(root: str, prefix: str) -> str:
    """A fresh folder name below ``root`` for staging data of this run."""
    return f"{root.rstrip('/')}/_{prefix}_{uuid.uuid4().hex}"
