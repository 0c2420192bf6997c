"""Declared schemas of the input tables and a reader that never infers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PRICE_BARS = T.StructType([
    T.StructField("snapshot_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("bar_time", T.StringType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("adj_close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
])

BAR_SNAPSHOTS = T.StructType([
    T.StructField("snapshot_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("period", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("has_adj_close", T.BooleanType()),
    T.StructField("has_volume", T.BooleanType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("message", T.StringType()),
])

LISTINGS = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("asset_class", T.StringType()),
    T.StructField("exchange", T.StringType()),
    T.StructField("currency", T.StringType()),
    T.StructField("sector", T.StringType()),
    T.StructField("first_trade", T.DateType()),
    T.StructField("last_trade", T.DateType()),
])

HORIZON_REQUESTS = T.StructType([
    T.StructField("horizon_id", T.LongType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("unit", T.StringType()),
    T.StructField("vol_window", T.IntegerType()),
])

FORECAST_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("requested_at", T.TimestampNTZType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("horizon_id", T.LongType()),
    T.StructField("num_sims", T.IntegerType()),
    T.StructField("use_ml", T.BooleanType()),
    T.StructField("cache_only", T.BooleanType()),
    T.StructField("seed", T.LongType()),
])

SCHEMAS = {
    "price_bars": PRICE_BARS,
    "bar_snapshots": BAR_SNAPSHOTS,
    "listings": LISTINGS,
    "horizon_requests": HORIZON_REQUESTS,
    "forecast_requests": FORECAST_REQUESTS,
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema.

    ``wide_bars`` has one column group per ticker, so its layout is taken from
    the Parquet footer; every other table is read with a fixed schema.
    """
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base_dir, name))
