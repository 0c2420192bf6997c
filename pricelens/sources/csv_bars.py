"""CSV files of daily bars: one per ticker and delivery, with headers of their own.

A file's first line is its header: Date (``YYYY-MM-DD``, optionally with a
clock time and zone), Open, High, Low, Close, Adj Close and Volume, in any
order; Adj Close and Volume may be missing. Two layouts are read:

* a bar cache holds ``daily_cache_<symbol>.csv`` files;
* a folder of deliveries holds ``bar_file=<delivery>-<symbol>`` folders with
  one file each, so a job adds deliveries without touching those stored.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.numeric import nan_to_null
from ..session import path_exists, scratch_path
from .bars import trading_date

_NAME = r"daily_cache_(.+)\.csv$"
_FIELDS = {"open": "Open", "high": "High", "low": "Low", "close": "Close",
           "adj_close": "Adj Close", "volume": "Volume"}
_CELLS = ", ".join(f"c{i} string" for i in range(32))


def _bars_of_lines(lines: DataFrame, keep: list[str]) -> DataFrame:
    """Typed bars of CSV lines; each file's first line names its columns.

    ``lines`` has value, file, start (of the file block that the line was read
    from) and the columns to ``keep``. The first line of a file is the first
    one read from its block at 0, however large files are split. Lines
    without a valid date are left out, and NaN becomes null.
    """
    # Generated columns: taken from the parsed line itself, each cell would parse it again.
    parsed, cells = F.inline(F.array(F.from_csv("value", F.lit(_CELLS)))), F.array(*[f"c{i}" for i in range(32)])
    lines = lines.where("value <> ''").withColumn("line", F.monotonically_increasing_id())
    headers = lines.where("start = 0").groupBy("file").agg(F.min_by("value", "line").alias("value"))
    names = F.transform(cells, lambda c: F.lower(F.trim(c)))
    headers = headers.select("file", parsed).select("file", names.alias("names"))
    rows = lines.join(headers, "file").select(*keep, "names", parsed).select(*keep, "names", cells.alias("cells"))

    def cell(name: str) -> Column:
        at = F.array_position("names", F.lit(name.lower()))
        return F.when(at > 0, F.get("cells", (at - 1).cast("int")))

    values = [nan_to_null(F.trim(cell(name)).try_cast("double")).alias(field) for field, name in _FIELDS.items() if field != "volume"]
    return (rows.select(*keep, trading_date(cell("Date")).alias("date"), *values, F.trim(cell("Volume")).try_cast("long").alias("volume"))
            .where("date is not null"))


def read_bars_csv(spark: SparkSession, folder: str) -> DataFrame:
    """All files of a bar cache as typed rows (symbol, date, bar values).

    The symbol comes from the file name, the date from the first ten
    characters of the Date column (zones are dropped, never converted).
    """
    lines = (spark.read.option("pathGlobFilter", "daily_cache_*.csv").text(folder)
             .select("value", F.col("_metadata.file_name").alias("file"), F.col("_metadata.file_block_start").alias("start")))
    # File names arrive percent-encoded (^ as %5E).
    return _bars_of_lines(lines.withColumn("symbol", F.url_decode(F.regexp_extract("file", _NAME, 1))), ["symbol"])


def _encoded(symbol: Column) -> Column:
    """A symbol in letters, digits and ._-~ alone, and so a safe part of any path."""
    text = F.url_encode(symbol)
    for plain, code in (("*", "~2A"), ("+", "~20"), ("%", "~")):
        text = F.replace(text, F.lit(plain), F.lit(code))
    return text


def write_bar_files(lines: DataFrame, folder: str) -> None:
    """Add one CSV file per (snapshot_id, symbol) of delivered lines; stored files stay untouched.

    ``lines`` has the columns of the raw feed and has_adj_close and has_volume,
    which decide the file's columns. Repeated lines stay. A file holds one
    ticker's days, so it is put together as one value.
    """
    def text(column: str) -> Column:
        return F.coalesce(F.col(column).cast("string"), F.lit(""))

    row = F.concat_ws(",", F.to_csv(F.struct("bar_time")), *map(text, ("open", "high", "low", "close")),
                      F.when(F.col("has_adj_close"), text("adj_close")), F.when(F.col("has_volume"), text("volume")))
    header = F.concat_ws(",", F.lit("Date,Open,High,Low,Close"), F.when(F.col("has_adj_close"), "Adj Close"), F.when(F.col("has_volume"), "Volume"))
    name = F.concat_ws("-", F.col("snapshot_id").cast("string"), _encoded(F.col("symbol")))
    files = lines.groupBy(name.alias("bar_file"), header.alias("header")).agg(F.array_sort(F.collect_list(row)).alias("rows"))
    (files.select("bar_file", F.concat_ws("\n", F.array("header"), "rows").alias("value"))
     .write.mode("append").partitionBy("bar_file").text(folder))


def read_bar_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of a folder of deliveries as a typed bar, with its snapshot_id and symbol."""
    lines = spark.read.schema("value string, bar_file string").text(folder)
    lines = lines.select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"),
                         F.substring_index("bar_file", "-", 1).cast("long").alias("snapshot_id"),
                         F.url_decode(F.replace(F.regexp_extract("bar_file", "^[0-9]+-(.*)$", 1), F.lit("~"), F.lit("%"))).alias("symbol"))
    return _bars_of_lines(lines, ["snapshot_id", "symbol"])


def write_bars_csv(bars: DataFrame, folder: str) -> None:
    """Write one ``daily_cache_<symbol>.csv`` per symbol, sorted by date.

    Each symbol's rows go to one task (a symbol's daily bars are bounded by
    the calendar); the part file is then renamed to the cache name, and a
    rewrite replaces only the symbols it carries.
    """
    spark = bars.sparkSession
    stage = f"{folder.rstrip('/')}/_staging"
    out = bars.select("symbol", F.date_format("date", "yyyy-MM-dd").alias("Date"),
                      *[F.col(k).alias(v) for k, v in _FIELDS.items()])
    (out.repartition("symbol").sortWithinPartitions("symbol", "Date")
     .write.mode("overwrite").option("header", True).option("maxRecordsPerFile", 0).partitionBy("symbol").csv(stage))
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    root = jvm.org.apache.hadoop.fs.Path(stage)
    fs = root.getFileSystem(conf)
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if not name.startswith("symbol="):
            continue
        symbol = unquote(name[len("symbol="):])  # partition folders escape characters such as ^
        parts = [p.getPath() for p in fs.listStatus(status.getPath()) if p.getPath().getName().startswith("part-")]
        if len(parts) != 1:
            raise RuntimeError(f"{len(parts)} files for {symbol} in {stage}; nothing of it was removed")
        target = jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/daily_cache_{symbol}.csv")
        if fs.exists(target):
            fs.delete(target, False)
        fs.rename(parts[0], target)
    fs.delete(root, True)


def _noted(symbols: DataFrame, folder: str) -> DataFrame:
    """A list of symbols written beside the store: a cached one would be derived anew when the store changes."""
    path = scratch_path(f"{folder.rstrip('/')}.runs", "symbols")
    symbols.write.parquet(path)
    return symbols.sparkSession.read.schema(symbols.schema).parquet(path)


def bars_read_through(spark: SparkSession, requests: DataFrame, folder: str, upstream: DataFrame) -> DataFrame:
    """Serve requests for a ticker's daily bars from stored files, fetching a missing ticker once.

    Requests (request_id, requested_at, ticker, cache_only) are served in order
    of time, then id. A stored ticker comes from its file, even when
    ``upstream`` has a newer one. For a missing ticker, the first request that
    isn't cache-only stores the upstream lines, if there are any, and every
    later one is served from that file. ``upstream`` has at most one delivery
    per symbol, as ``write_bar_files`` takes it. One row per request: symbol,
    origin (cache, download or missing), and the served snapshot's id, number
    of dates and first and last date.
    """
    asked = requests.select("request_id", F.upper(F.regexp_replace("ticker", r"^\s+|\s+$", "")).alias("symbol"), "cache_only",
                            F.struct("requested_at", "request_id").alias("turn"))
    known = read_bar_files(spark, folder).select("symbol").distinct() if path_exists(spark, folder) else spark.createDataFrame([], "symbol string")
    known = _noted(known.withColumn("known", F.lit(True)), folder)
    offered = upstream.select("symbol").distinct()
    fetched = (asked.where("not cache_only").groupBy("symbol").agg(F.min("turn").alias("fetched"))
               .join(offered, "symbol", "left_semi").join(known, "symbol", "left_anti"))
    fetched = _noted(fetched, folder)
    write_bar_files(upstream.join(fetched, "symbol", "left_semi"), folder)
    served = read_bar_files(spark, folder).groupBy("symbol").agg(
        F.max("snapshot_id").alias("snapshot_id"), F.countDistinct("date").alias("bars"), F.min("date").alias("first_date"), F.max("date").alias("last_date"))
    rows = asked.join(known, "symbol", "left").join(fetched, "symbol", "left").join(served, "symbol", "left")
    origin = F.when(F.col("known") | (F.col("turn") > F.col("fetched")), "cache").when(F.col("turn") == F.col("fetched"), "download").otherwise("missing")
    found = F.col("origin") != "missing"
    return rows.withColumn("origin", origin).select("request_id", "symbol", "origin", F.when(found, F.col("snapshot_id")).alias("snapshot_id"),
                                                    F.when(found, F.col("bars")).otherwise(F.lit(0)).cast("long").alias("bars"),
                                                    F.when(found, F.col("first_date")).alias("first_date"), F.when(found, F.col("last_date")).alias("last_date"))
