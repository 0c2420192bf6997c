"""From raw documents to packed training sequences.

Each stage takes (spark, docs, tables_dir) and works on all that the stage
before it kept. ``docs`` has the columns of the documents table, and so has
every result but the last, which lists the pieces of the packed sequences.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.llm.decontaminate import without_benchmark_items
from pricelens.llm.jaccard_join import one_per_component
from pricelens.llm.line_dedup import drop_repeated_lines
from pricelens.llm.packing import pack_documents
from pricelens.llm.quality import THRESHOLD, fit_quality_model, score_quality
from pricelens.llm.queries import read
from pricelens.llm.storage import stored
from pricelens.llm.tokens import tokenizer_file


def beside_own_columns(docs: DataFrame, stage: Callable[[DataFrame], DataFrame], added: tuple[str, ...]) -> DataFrame:
    """``docs`` after ``stage``; columns of ``docs`` named like the ones that it ``added`` keep their values."""
    aside = {c: f"own {c}" for c in docs.columns if c.lower() in added}
    return stage(docs.withColumnsRenamed(aside)).select([F.col(f"`{aside.get(c, c)}`").alias(c) for c in docs.columns])


def keep_good_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = fit_quality_model(docs, read(spark, tables_dir, "labels"))
    return beside_own_columns(docs, lambda d: score_quality(d, model).where(F.col("score") >= THRESHOLD), ("score",))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without the lines that others repeat; one may be left with an empty text."""
    kept = beside_own_columns(docs, drop_repeated_lines, ("n_lines", "n_dropped"))
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return one_per_component(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return without_benchmark_items(docs, read(spark, tables_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pieces of the training sequences."""
    return pack_documents(docs, tokenizer_file())


STAGES = [
    ("quality", keep_good_text),
    ("repeated lines", drop_shared_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark items", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table, each result written and read again."""
    docs = read(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables_dir), f"after-{name.replace(' ', '-')}")
    return STAGES[-1][1](spark, docs, tables_dir)
