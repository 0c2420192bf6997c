"""Jobs of the statistical profile: one table per statistic, and the whole
profile and text report per symbol. Each takes (spark, base_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import profile as pf
from .context import Tables


def run_price_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return Tables(spark, base_dir).price_summary


def run_return_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return Tables(spark, base_dir).return_summary


def run_volatility_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return Tables(spark, base_dir).volatility_summary


def run_volume_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return Tables(spark, base_dir).volume_summary


def run_profile_insights(spark: SparkSession, base_dir: str) -> DataFrame:
    return Tables(spark, base_dir).insights


def run_jarque_bera(spark: SparkSession, base_dir: str) -> DataFrame:
    return Tables(spark, base_dir).jarque_bera


def run_shapiro_wilk(spark: SparkSession, base_dir: str) -> DataFrame:
    return Tables(spark, base_dir).shapiro_wilk


def run_symbol_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return Tables(spark, base_dir).profile


def run_summary_report_text(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return pf.summary_report_text(t.profile, t.price_summary, t.return_summary,
                                  t.volatility_summary, t.jarque_bera, t.shapiro_wilk)


def run_distribution_histograms(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return pf.distribution_histograms(t.simple_returns, t.rolling_vol, t.daily)


def run_qq_normal(spark: SparkSession, base_dir: str) -> DataFrame:
    return pf.qq_normal(Tables(spark, base_dir).simple_returns)


def run_yearly_return_box(spark: SparkSession, base_dir: str) -> DataFrame:
    return pf.yearly_return_box(Tables(spark, base_dir).simple_returns)


def run_yearly_volatility(spark: SparkSession, base_dir: str) -> DataFrame:
    return pf.yearly_volatility(Tables(spark, base_dir).rolling_vol)


def run_yearly_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    return pf.yearly_volume(Tables(spark, base_dir).daily)


def run_correlation_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return pf.correlation_matrix(t.simple_returns, t.daily)


def run_return_autocorrelation(spark: SparkSession, base_dir: str) -> DataFrame:
    return pf.return_autocorrelation(Tables(spark, base_dir).simple_returns)
