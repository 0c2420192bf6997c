"""Ingestion of delivered bar files into typed, current per-symbol bars.

``price_bars`` holds raw lines of delivered daily-bar files (snapshots), and a
symbol is usually delivered many times. The pipeline here

1. parses every line once (``ingest_bar_snapshots``), collapsing exact
   repeats and quarantining lines whose date does not parse;
2. picks, per symbol, the latest usable snapshot and keeps only its lines
   (``current_bars``);
3. keeps the priced rows in date order (``daily_prices``), the series every
   return, profile and forecast job starts from.

Physical plan: winners are chosen from ids and dates, and only their lines are
hash-partitioned, once, on ``snapshot_id``. A
snapshot is one file of one symbol, so that key is bounded even when one
symbol is delivered thousands of times; the de-duplication, the per-snapshot
``has_adj_close`` fallback, the winner semi-join and the per-date tie-break all
reuse that partitioning without another exchange. The snapshot and winner
tables are small relative to the lines, and AQE turns their joins into
broadcasts only when their measured size is under the broadcast threshold.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.numeric import is_finite, nan_to_null
from ..session import in_parts, path_exists

BAR_COLUMNS = ["snapshot_id", "symbol", "bar_time", "open", "high", "low",
               "close", "adj_close", "volume"]
PRICE_FIELDS = ["open", "high", "low", "close", "adj_close"]

TIE_ORDER = ["close", "adj_close", "open", "high", "low", "volume"]

CURRENT_COLUMNS = ["symbol", "date", "snapshot_id", "fetched_at", "open", "high",
                   "low", "close", "adj_close", "price", "volume", "has_adj_close",
                   "has_volume"]


def trading_date(bar_time):
    """The local trading date: the first ten characters as yyyy-MM-dd."""
    return F.try_to_date(F.substring(bar_time, 1, 10), "yyyy-MM-dd")


def _distinct_lines(price_bars: DataFrame, parts: int = 0) -> DataFrame:
    # Grouping treats NaN as equal to NaN, as the line comparison requires.
    return in_parts(price_bars.select(*BAR_COLUMNS).repartition("snapshot_id"), parts, "snapshot_id").dropDuplicates()


def ingest_bar_snapshots(price_bars: DataFrame, bar_snapshots: DataFrame, parts: int = 0) -> DataFrame:
    """Typed bars: one row per distinct delivered line with a parseable date.

    NaN prices become NULL here, at the boundary; infinite, zero and negative
    values are kept for later jobs to judge. ``has_adj_close`` comes from the
    snapshot row, or for lines without one, from whether any line of that
    snapshot carries a usable adjusted close. ``parts`` is the least number of
    partitions, for feeds with more lines than the session's tasks can hold.
    """
    lines = _distinct_lines(price_bars, parts)
    per_snapshot = Window.partitionBy("snapshot_id")
    lines = lines.withColumn(
        "_any_adj",
        F.max((F.col("adj_close").isNotNull() & ~F.isnan("adj_close")).cast("int"))
        .over(per_snapshot) > 0,
    )
    snaps = bar_snapshots.select(
        "snapshot_id", "fetched_at", F.col("has_adj_close").alias("_snap_adj"))
    out = (
        lines.withColumn("date", trading_date(F.col("bar_time")))
        .filter(F.col("date").isNotNull())
        .join(snaps, "snapshot_id", "left")
        .select(
            "snapshot_id", "symbol", "bar_time", "date",
            *[nan_to_null(F.col(c)).alias(c) for c in PRICE_FIELDS],
            "volume", "fetched_at",
            F.coalesce(F.col("_snap_adj"), F.col("_any_adj")).alias("has_adj_close"),
        )
    )
    return out


def quarantined_lines(price_bars: DataFrame) -> DataFrame:
    """Distinct delivered lines whose date does not parse, kept for review."""
    return (_distinct_lines(price_bars)
            .filter(trading_date(F.col("bar_time")).isNull()))


def winning_snapshots(price_bars: DataFrame, bar_snapshots: DataFrame) -> DataFrame:
    """Per symbol, its latest usable snapshot: status 'ok' and a line with a parseable date.

    The greatest ``fetched_at`` wins and a tie goes to the greater id. One row
    per symbol, so the table stays small next to the bars.
    """
    return latest_usable(price_bars.filter(trading_date(F.col("bar_time")).isNotNull()).select("snapshot_id").distinct(), bar_snapshots)


def latest_usable(parsed: DataFrame, bar_snapshots: DataFrame) -> DataFrame:
    """The winning snapshots, given the ids of those with a line whose date parses."""
    usable = (bar_snapshots.filter(F.col("status") == "ok")
              .join(parsed, "snapshot_id", "left_semi"))
    return usable.groupBy("symbol").agg(
        F.max_by(F.struct("snapshot_id", "fetched_at", "has_volume"),
                 F.struct("fetched_at", "snapshot_id")).alias("w")
    ).select("symbol", "w.snapshot_id", "w.fetched_at", "w.has_volume")


def current_bars(price_bars: DataFrame, bar_snapshots: DataFrame, parts: int = 0) -> DataFrame:
    """The bars of each symbol's winning snapshot, one row per (symbol, date).

    Winners are found from the lines' ids and dates alone, so superseded
    deliveries never reach the shuffle of whole lines.

    Distinct lines of the winner that share a date resolve to the greatest
    ``bar_time`` in string order; lines that still tie go to the one with the
    most non-null values, then to the greatest values in ``TIE_ORDER``. ``price`` is the adjusted close when the
    snapshot has that column, else the close, copied as is.
    """
    winners = winning_snapshots(price_bars, bar_snapshots)
    lines = price_bars.join(winners.select("snapshot_id"), "snapshot_id", "left_semi")
    picked = ingest_bar_snapshots(lines, bar_snapshots, parts).drop("symbol", "fetched_at").join(
        winners.select("snapshot_id", "symbol", "fetched_at", "has_volume"),
        "snapshot_id")
    # (snapshot_id, date) identifies (symbol, date) among winners and keeps
    # the snapshot_id partitioning of the parsed lines.
    fields = ["symbol", "fetched_at", "open", "high", "low", "close", "adj_close",
              "volume", "has_adj_close", "has_volume"]
    filled = sum(F.col(c).isNotNull().cast("int") for c in TIE_ORDER)
    rank = F.struct(F.col("bar_time"), filled, *[F.col(c) for c in TIE_ORDER])
    best = picked.groupBy("snapshot_id", "date").agg(
        F.max_by(F.struct(*fields), rank).alias("b"))
    return best.select(
        "b.symbol", "date", "snapshot_id", "b.fetched_at", "b.open", "b.high", "b.low",
        "b.close", "b.adj_close",
        F.when(F.col("b.has_adj_close"), F.col("b.adj_close"))
        .otherwise(F.col("b.close")).alias("price"),
        "b.volume", "b.has_adj_close", "b.has_volume",
    )


def daily_prices(current: DataFrame) -> DataFrame:
    """Priced rows of the current bars in date order, with a 0-based ``pos``.

    Null prices are dropped, never filled from the close. Infinite, zero and
    negative prices stay; return jobs drop the non-finite returns they cause.
    """
    w = Window.partitionBy("symbol").orderBy("date")
    return (current.filter(F.col("price").isNotNull())
            .select("symbol", "date", "price", "volume")
            .withColumn("pos", (F.row_number().over(w) - 1).cast("int"))
            .select("symbol", "date", "pos", "price", "volume"))


def daily_range(current: DataFrame) -> DataFrame:
    """High minus low per current bar; negative ranges (feed glitches) stay."""
    return current.select("symbol", "date", (F.col("high") - F.col("low")).alias("range"))


def bar_quality_report(current: DataFrame) -> DataFrame:
    """Per-symbol data-quality counts on the current bars.

    Null cells count open, high, low and close, plus the adjusted close and
    volume only where the file had those columns.
    """
    def nulls(c):
        return F.col(c).isNull().cast("long")
    cells = (nulls("open") + nulls("high") + nulls("low") + nulls("close")
             + F.when(F.col("has_adj_close"), nulls("adj_close")).otherwise(0)
             + F.when(F.col("has_volume"), nulls("volume")).otherwise(0))
    bad_price = F.col("price").isNotNull() & (~is_finite(F.col("price")) | (F.col("price") <= 0))
    return current.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.sum(cells).cast("long").alias("null_cells"),
        F.count_if(F.col("volume") == 0).alias("zero_volume_days"),
        F.count_if(bad_price).alias("nonfinite_prices"),
    )


def write_bars(bars: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a bars table partitioned by symbol, sorted by date inside files."""
    (bars.repartition("symbol").sortWithinPartitions("symbol", "date")
     .write.mode(mode).partitionBy("symbol").parquet(path))


def store_ingested_bars(price_bars: DataFrame, bar_snapshots: DataFrame, root: str) -> DataFrame:
    """Write the parsed feed by symbol and, beside it, the lines whose date does not parse, into a new folder.

    ``root``/bars and ``root``/quarantine together hold every distinct line.
    A symbol's deliveries are spread over a few files, as one may have been
    delivered thousands of times. Returns the stored bars.
    """
    bars = ingest_bar_snapshots(price_bars, bar_snapshots)
    spread = F.pmod(F.xxhash64("snapshot_id"), F.lit(8))
    bars.repartition("symbol", spread).sortWithinPartitions("symbol", "date").write.partitionBy("symbol").parquet(f"{root}/bars")
    quarantined_lines(price_bars).write.parquet(f"{root}/quarantine")
    # The stated schema keeps symbols of digits as text.
    return bars.sparkSession.read.schema(bars.schema).parquet(f"{root}/bars").select(bars.columns)


def _newest_winners(spark: SparkSession, root: str) -> DataFrame:
    """(symbol, snapshot_id, fetched_at, run): each symbol's newest stored winner and the merge that stored it."""
    schema = "symbol string, snapshot_id long, fetched_at timestamp_ntz, run string"
    return spark.read.schema(schema).parquet(f"{root}/winners").groupBy("symbol").agg(
        F.max_by(F.struct("snapshot_id", "fetched_at", "run"), F.struct("fetched_at", "snapshot_id", "run")).alias("w")).select("symbol", "w.*")


def merge_current_bars(spark: SparkSession, current: DataFrame, root: str) -> DataFrame:
    """Merge freshly computed current bars into the stored bars table.

    Each merge adds a folder of its own to ``bars`` and then to ``winners``
    (the winning snapshot per symbol) below ``root``, with only those symbols
    whose winner is newer than the stored one. Stored files stay untouched,
    and there are few however many symbols there are; ``stored_bars`` reads
    the table. Returns the updated winners.
    """
    run = uuid.uuid4().hex
    newer = current
    if path_exists(spark, f"{root}/winners"):
        held = _newest_winners(spark, root).alias("h")
        newer = current.alias("n").join(held, F.col("n.symbol").eqNullSafe(F.col("h.symbol")), "left").where(
            F.col("h.snapshot_id").isNull()
            | (F.struct("n.fetched_at", "n.snapshot_id") > F.struct("h.fetched_at", "h.snapshot_id"))).select("n.*")
    newer.repartition("symbol").sortWithinPartitions("symbol", "date").write.parquet(f"{root}/bars/run={run}")
    added = spark.read.schema(current.schema).parquet(f"{root}/bars/run={run}")
    added.select("symbol", "snapshot_id", "fetched_at").distinct().write.parquet(f"{root}/winners/run={run}")
    return _newest_winners(spark, root).select("snapshot_id", "fetched_at", "symbol")


def stored_bars(spark: SparkSession, root: str) -> DataFrame:
    """The bars that ``merge_current_bars`` keeps below ``root``, each symbol's from its newest winner."""
    last = _newest_winners(spark, root).alias("w")
    mine = F.col("b.symbol").eqNullSafe(F.col("w.symbol")) & (F.col("b.run") == F.col("w.run"))
    return spark.read.parquet(f"{root}/bars").alias("b").join(last, mine, "left_semi").select(*CURRENT_COLUMNS)
