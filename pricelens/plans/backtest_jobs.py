"""Jobs of the return-model backtest: splits, fits, forecasts, errors and
selection. Each takes (spark, base_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import backtest as bt
from ..operators import linear as ln
from ..operators import track_record as tr
from .context import Tables


def run_chronological_split(spark: SparkSession, base_dir: str) -> DataFrame:
    return Tables(spark, base_dir).split


def run_time_series_cv_folds(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return ln.time_series_cv_folds(ln.design_rows(t.features), t.stages)


def run_drift_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    return Tables(spark, base_dir).drift_forecast


def run_future_exog(spark: SparkSession, base_dir: str) -> DataFrame:
    return Tables(spark, base_dir).future_exog


def run_ar1_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    return Tables(spark, base_dir).ar1_fit


def run_ar1_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    return Tables(spark, base_dir).ar1_forecast


def _linear(spark, base_dir, model, cols):
    fits = Tables(spark, base_dir).linear_fits
    return fits.filter(F.col("model") == model).select("symbol", "horizon_id", "stage", *cols)


def run_ridge_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    return _linear(spark, base_dir, "ridge", ["alpha", "intercept", "coef", "cv_mse"])


def run_lasso_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    return _linear(spark, base_dir, "lasso", ["alpha", "intercept", "coef", "cv_mse"])


def run_elasticnet_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    return _linear(spark, base_dir, "elasticnet", ["alpha", "l1_ratio", "intercept", "coef", "cv_mse"])


def run_linear_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    return Tables(spark, base_dir).linear_forecast


def run_auto_arima_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    return Tables(spark, base_dir).arima_fit


def run_arima_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    return Tables(spark, base_dir).arima_forecast


def run_compound_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return bt.compound_prices(t.regression_forecasts, t.starts)


def run_forecast_errors(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return bt.forecast_errors(bt.compound_prices(t.regression_forecasts, t.starts), bt.scored_prices(t.split))


def run_validation_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validation-block errors of every model that fitted."""
    return Tables(spark, base_dir).errors.filter(F.col("split") == "validation")


def run_test_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Test-block errors of every model refitted on train plus validation."""
    return Tables(spark, base_dir).errors.filter(F.col("split") == "test")


def run_rolling_origin_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    return Tables(spark, base_dir).rolling_origin_backtest()


def run_model_league_table(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return tr.model_league_table(bt.model_comparison(t.guarded, t.best), t.vol_errors, t.grid)


def run_drift_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    drift_only = t.drift_forecast
    prices = bt.compound_prices(drift_only, t.starts)
    errors = bt.forecast_errors(prices, bt.scored_prices(t.split))
    return bt.drift_backtest(errors, t.blocks)


def run_mape_guard(spark: SparkSession, base_dir: str) -> DataFrame:
    return Tables(spark, base_dir).guarded


def run_select_best_model(spark: SparkSession, base_dir: str) -> DataFrame:
    return Tables(spark, base_dir).best


def run_signal_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return bt.signal_quality(t.best, t.guarded)


def run_model_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return bt.model_comparison(t.guarded, t.best)


def run_long_horizon_override(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return bt.long_horizon_override(t.best, t.grid)
