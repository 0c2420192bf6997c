"""Shared lazy plan fragments for one set of input tables.

A ``Tables`` object builds each intermediate DataFrame once (lazily) so jobs
compose the same logical fragments; Spark reuses identical exchanges within a
query plan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import arima as ar
from ..operators import backtest as bt
from ..operators import horizons as hz
from ..operators import linear as ln
from ..operators import profile as pf
from ..operators import risk as rk
from ..operators import track_record as tr
from ..operators import volatility as vo
from ..operators import series as se
from ..sources import bars as sb
from ..session import cut_lineage, in_parts
from ..sources.tables import read_table


#: Delivered lines per partition, so that a task's share stays the same however large the feed is.
LINES_TOGETHER = 200_000


class Tables:
    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base_dir, name)

    @cached_property
    def snapshots(self) -> DataFrame:
        return self.read("bar_snapshots")

    @cached_property
    def parts(self) -> int:
        """Partitions that the feed needs; Parquet knows its row count without being read."""
        return -(-self.read("price_bars").count() // LINES_TOGETHER)

    @cached_property
    def bars(self) -> DataFrame:
        return sb.ingest_bar_snapshots(self.read("price_bars"), self.snapshots, self.parts)

    @cached_property
    def current(self) -> DataFrame:
        return sb.current_bars(self.read("price_bars"), self.snapshots, self.parts)

    @cached_property
    def daily(self) -> DataFrame:
        return cut_lineage(sb.daily_prices(in_parts(self.current, self.parts, "symbol")))

    @cached_property
    def monthly(self) -> DataFrame:
        return se.resample_monthly(self.daily)

    @cached_property
    def series(self) -> DataFrame:
        return se.price_series(self.daily, self.monthly)

    @cached_property
    def log_returns(self) -> DataFrame:
        return se.log_returns(self.series)

    @cached_property
    def simple_returns(self) -> DataFrame:
        return se.simple_returns(in_parts(self.daily, self.parts, "symbol"))

    @cached_property
    def features(self) -> DataFrame:
        return cut_lineage(se.feature_table(in_parts(self.series, self.parts, "symbol", "mode"), self.log_returns))

    @cached_property
    def design(self) -> DataFrame:
        return se.lag_design(self.features)

    @cached_property
    def rolling_vol(self) -> DataFrame:
        return se.rolling_volatility(self.log_returns)

    @cached_property
    def grid(self) -> DataFrame:
        return hz.horizon_grid(self.read("horizon_requests"))

    @cached_property
    def eligibility(self) -> DataFrame:
        return cut_lineage(hz.series_eligibility(self.daily, self.log_returns, self.grid))

    @cached_property
    def quality(self) -> DataFrame:
        return sb.bar_quality_report(self.current)

    @cached_property
    def price_summary(self) -> DataFrame:
        return pf.price_summary(self.daily)

    @cached_property
    def return_summary(self) -> DataFrame:
        return pf.return_summary(self.simple_returns)

    @cached_property
    def volatility_summary(self) -> DataFrame:
        return pf.volatility_summary(self.rolling_vol)

    @cached_property
    def volume_summary(self) -> DataFrame:
        return pf.volume_summary(self.daily)

    @cached_property
    def insights(self) -> DataFrame:
        return pf.profile_insights(self.return_summary, self.rolling_vol)

    @cached_property
    def jarque_bera(self) -> DataFrame:
        return pf.jarque_bera(self.simple_returns)

    @cached_property
    def shapiro_wilk(self) -> DataFrame:
        return pf.shapiro_wilk(self.simple_returns)

    @cached_property
    def profile(self) -> DataFrame:
        return pf.symbol_profile(self.daily, self.quality, self.price_summary, self.return_summary,
                                 self.volatility_summary, self.volume_summary, self.jarque_bera,
                                 self.shapiro_wilk, self.insights)

    @cached_property
    def stages(self) -> DataFrame:
        return bt.stages(self.eligibility, self.grid)

    @cached_property
    def blocks(self) -> DataFrame:
        return bt.blocks(self.eligibility, self.grid)

    @cached_property
    def split(self) -> DataFrame:
        return bt.chronological_split(self.features, self.blocks)

    @cached_property
    def drift_forecast(self) -> DataFrame:
        return bt.drift_forecast(bt.drift_fit(self.features, self.stages))

    @cached_property
    def future_exog(self) -> DataFrame:
        return bt.future_exog(self.features, self.stages)

    @cached_property
    def training_sums(self) -> DataFrame:
        return cut_lineage(ln.training_sums(self.features, self.stages))

    @cached_property
    def ar1_fit(self) -> DataFrame:
        return cut_lineage(ln.ar1_fit(self.training_sums, self.stages))

    @cached_property
    def ar1_forecast(self) -> DataFrame:
        return ln.ar1_forecast(self.ar1_fit, self.future_exog, self.stages)

    @cached_property
    def linear_fits(self) -> DataFrame:
        return cut_lineage(ln.linear_fits(self.training_sums, self.stages, self.eligibility))

    @cached_property
    def linear_forecast(self) -> DataFrame:
        return ln.linear_forecast(self.linear_fits, self.features, self.stages)

    @cached_property
    def starts(self) -> DataFrame:
        return bt.start_prices(self.split, self.stages, self.series)

    @cached_property
    def arima_fit(self) -> DataFrame:
        return cut_lineage(ar.auto_arima_fit(self.features, self.stages))

    @cached_property
    def arima_forecast(self) -> DataFrame:
        return ar.arima_forecast(self.arima_fit, self.features, self.stages)

    @cached_property
    def regression_forecasts(self) -> DataFrame:
        """Forecast log returns of drift and the regressions, all stages."""
        return self.drift_forecast.unionByName(self.ar1_forecast).unionByName(self.linear_forecast)

    @cached_property
    def model_forecasts(self) -> DataFrame:
        """Every model's forecast log returns, all stages."""
        return cut_lineage(self.regression_forecasts.unionByName(self.arima_forecast))

    def rolling_origin_backtest(self) -> DataFrame:
        """All return models refitted at every past origin."""
        st = cut_lineage(tr.rolling_origins(self.blocks))
        sums = cut_lineage(ln.training_sums(self.features, st))
        # A pair's linear models need 30 design rows in its validation stage, and so does every older origin.
        fits = cut_lineage(ln.linear_fits(sums, st.where(F.col("train_len") >= 30 + ln.LAGS), self.eligibility))
        ar1 = ln.ar1_forecast(cut_lineage(ln.ar1_fit(sums, st)), bt.future_exog(self.features, st), st)
        forecasts = (bt.drift_forecast(bt.drift_fit(self.features, st)).unionByName(ar1).unionByName(ln.linear_forecast(fits, self.features, st))
                     .unionByName(ar.arima_forecast(cut_lineage(ar.auto_arima_fit(self.features, st)), self.features, st)))
        return tr.rolling_origin_backtest(forecasts, self.features, st)

    @cached_property
    def prices(self) -> DataFrame:
        return bt.compound_prices(self.model_forecasts, self.starts)

    @cached_property
    def errors(self) -> DataFrame:
        return bt.forecast_errors(self.prices, bt.scored_prices(self.split))

    @cached_property
    def guarded(self) -> DataFrame:
        return cut_lineage(bt.mape_guard(self.errors))

    @cached_property
    def best(self) -> DataFrame:
        return cut_lineage(bt.select_best_model(self.guarded, self.daily, self.grid))

    @cached_property
    def pct_returns(self) -> DataFrame:
        return vo.pct_returns(self.log_returns)

    @cached_property
    def ewma(self) -> DataFrame:
        return vo.ewma_variance(self.pct_returns)

    @cached_property
    def realized(self) -> DataFrame:
        return vo.forward_realized_variance(self.pct_returns, vo.backtest_windows(self.grid))

    @cached_property
    def origins(self) -> DataFrame:
        return vo.vol_backtest_origins(self.pct_returns, self.grid)

    @cached_property
    def garch(self) -> DataFrame:
        return cut_lineage(vo.garch_fit(self.pct_returns))

    @cached_property
    def garch_backtest(self) -> DataFrame:
        return cut_lineage(vo.garch_rolling_backtest(self.pct_returns, self.origins))

    @cached_property
    def vol_series(self) -> DataFrame:
        return vo.vol_backtest_series(self.garch_backtest, self.realized, self.ewma)

    @cached_property
    def vol_errors(self) -> DataFrame:
        return vo.vol_forecast_errors(self.vol_series)

    @cached_property
    def variance_path(self) -> DataFrame:
        return vo.garch_variance_path(self.garch, self.pct_returns, self.grid)

    @cached_property
    def override(self) -> DataFrame:
        return bt.long_horizon_override(self.best, self.grid)

    @cached_property
    def quality_by_pair(self) -> DataFrame:
        return bt.signal_quality(self.best, self.guarded)

    @cached_property
    def runs(self) -> DataFrame:
        return rk.default_runs(self.daily, self.grid)

    def forecast_tables(self, runs: DataFrame) -> dict:
        """Every table of the horizon forecast for a batch of runs."""
        out = {}
        paths = cut_lineage(rk.variance_scenarios(runs, self.garch, self.variance_path, self.grid, first_only=True))
        out["var_path0"] = rk.run_variance(paths, runs, self.grid)
        out["steps_vol"] = cut_lineage(rk.step_volatility(out["var_path0"], self.grid))
        out["daily_vol"] = rk.daily_volatility_forecast(out["var_path0"], self.daily)
        out["champion"] = cut_lineage(
            rk.champion_forecast(runs, self.override, self.model_forecasts, self.series, self.grid))
        prices = rk.scenario_prices(out["champion"], out["steps_vol"], runs)
        out["scenarios"] = rk.price_scenarios(prices)
        out["percentiles"] = cut_lineage(rk.scenario_percentiles(prices))
        out["bands"] = rk.confidence_bands(out["champion"], out["steps_vol"], out["percentiles"], self.grid)
        out["dates"] = rk.step_dates(runs, self.daily, self.grid)
        out["asof"] = rk.asof_volatility(out["dates"], out["daily_vol"])
        out["forecast"] = rk.horizon_forecast(runs, out["champion"], out["bands"], out["percentiles"],
                                              out["steps_vol"], out["dates"], out["asof"], self.daily)
        out["anchored"] = rk.anchored_forecast(out["forecast"], self.daily)
        out["risk"] = rk.risk_summary(out["forecast"], self.daily)
        out["summary"] = rk.horizon_summary(out["risk"], self.quality_by_pair, self.override, self.grid)
        return out

    @cached_property
    def forecast(self) -> dict:
        return self.forecast_tables(self.runs)
