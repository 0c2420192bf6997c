"""Jobs over the bar feed: ingestion, current bars, series and features.

Each job takes (spark, base_dir), where base_dir holds the input tables as
``<name>.parquet``, and returns a DataFrame.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ..operators import horizons as hz
from ..operators import series as se
from ..sources import bars as sb
from ..sources.wide import unpivot_wide_bars
from .context import Tables
from .output import output_root


def run_ingest_bar_snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return sb.store_ingested_bars(t.read("price_bars"), t.snapshots, output_root(spark, f"ingested_{uuid.uuid4().hex}"))


def run_current_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    return Tables(spark, base_dir).current


def run_bar_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return sb.bar_quality_report(Tables(spark, base_dir).current)


def run_daily_range(spark: SparkSession, base_dir: str) -> DataFrame:
    return sb.daily_range(Tables(spark, base_dir).current)


def run_unpivot_wide_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    return unpivot_wide_bars(Tables(spark, base_dir).read("wide_bars"))


def run_daily_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    return Tables(spark, base_dir).daily


def run_resample_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    return Tables(spark, base_dir).monthly


def run_log_returns(spark: SparkSession, base_dir: str) -> DataFrame:
    return Tables(spark, base_dir).log_returns


def run_simple_returns(spark: SparkSession, base_dir: str) -> DataFrame:
    return Tables(spark, base_dir).simple_returns


def run_cumulative_returns(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return se.cumulative_returns(t.daily, t.simple_returns)


def run_moving_averages(spark: SparkSession, base_dir: str) -> DataFrame:
    return se.moving_averages(Tables(spark, base_dir).daily)


def run_rolling_volatility(spark: SparkSession, base_dir: str) -> DataFrame:
    return Tables(spark, base_dir).rolling_vol


def run_momentum_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return se.momentum_features(Tables(spark, base_dir).series)


def run_volume_zscore(spark: SparkSession, base_dir: str) -> DataFrame:
    return se.volume_zscore(Tables(spark, base_dir).series)


def run_feature_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return Tables(spark, base_dir).features


def run_lag_design(spark: SparkSession, base_dir: str) -> DataFrame:
    return Tables(spark, base_dir).design


def run_lagged_return_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    return se.lagged_return_pairs(Tables(spark, base_dir).log_returns)


def run_rolling_return_volume_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return se.rolling_return_volume_correlation(t.simple_returns, t.daily)


def run_detect_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    return se.detect_frequency(Tables(spark, base_dir).series)


def run_even_sample(spark: SparkSession, base_dir: str) -> DataFrame:
    return se.even_sample(Tables(spark, base_dir).daily)


def run_horizon_grid(spark: SparkSession, base_dir: str) -> DataFrame:
    return Tables(spark, base_dir).grid


def run_future_calendar(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return hz.future_calendar(t.daily, t.grid)


def run_trailing_history(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return hz.trailing_history(t.daily, t.grid)


def run_series_eligibility(spark: SparkSession, base_dir: str) -> DataFrame:
    return Tables(spark, base_dir).eligibility


def run_resolve_forecast_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return hz.resolve_forecast_requests(t.read("forecast_requests"), t.grid, t.daily)
