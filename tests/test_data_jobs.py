"""Bar-feed jobs against their DuckDB reference SQL, on sf0.01 and the odd tables."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from pricelens.plans import context
from pricelens.plans import data_jobs as dj
from pricelens.plans import data_sql as q
from pricelens.plans.context import Tables
from pricelens.sources import bars as sb
from pricelens.sources.tables import BAR_SNAPSHOTS, PRICE_BARS
from tests.conftest import data_root
from tests.oracle import check

CASES = [
    (dj.run_ingest_bar_snapshots, q.INGEST_BAR_SNAPSHOTS, None),
    (dj.run_current_bars, q.CURRENT_BARS, ["symbol", "date"]),
    (dj.run_daily_prices, q.DAILY_PRICES, ["symbol", "date"]),
    (dj.run_resample_monthly, q.RESAMPLE_MONTHLY, ["symbol", "date"]),
    (dj.run_log_returns, q.LOG_RETURNS, ["symbol", "mode", "date"]),
    (dj.run_simple_returns, q.SIMPLE_RETURNS, ["symbol", "date"]),
    (dj.run_horizon_grid, q.HORIZON_GRID, ["horizon_id"]),
    (dj.run_bar_quality_report, q.BAR_QUALITY_REPORT, ["symbol"]),
    (dj.run_daily_range, q.DAILY_RANGE, ["symbol", "date"]),
    (dj.run_cumulative_returns, q.CUMULATIVE_RETURNS, ["symbol", "date"]),
    (dj.run_moving_averages, q.MOVING_AVERAGES, ["symbol", "date"]),
    (dj.run_rolling_volatility, q.ROLLING_VOLATILITY, ["symbol", "date"]),
    (dj.run_momentum_features, q.MOMENTUM_FEATURES, ["symbol", "mode", "date"]),
    (dj.run_volume_zscore, q.VOLUME_ZSCORE, ["symbol", "mode", "date"]),
    (dj.run_feature_table, q.FEATURE_TABLE, ["symbol", "mode", "date"]),
    (dj.run_lag_design, q.LAG_DESIGN, ["symbol", "mode", "date"]),
    (dj.run_lagged_return_pairs, q.LAGGED_RETURN_PAIRS, ["symbol", "date"]),
    (dj.run_rolling_return_volume_correlation, q.ROLLING_RETURN_VOLUME_CORRELATION, ["symbol", "date"]),
    (dj.run_detect_frequency, q.DETECT_FREQUENCY, ["symbol", "mode"]),
    (dj.run_even_sample, q.EVEN_SAMPLE, ["symbol", "date"]),
    (dj.run_future_calendar, q.FUTURE_CALENDAR, ["symbol", "horizon_id", "step"]),
    (dj.run_trailing_history, q.TRAILING_HISTORY, ["symbol", "horizon_id", "date"]),
    (dj.run_series_eligibility, q.SERIES_ELIGIBILITY, ["symbol", "horizon_id"]),
    (dj.run_resolve_forecast_requests, q.RESOLVE_FORECAST_REQUESTS, ["request_id"]),
    (dj.run_unpivot_wide_bars, q.UNPIVOT_WIDE_BARS, ["ticker", "date"]),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__[4:] for c in CASES])
def test_against_reference_sql(spark, job, sql, keys, scale):
    base = os.path.join(data_root(), scale)
    check(job(spark, base), base, sql, keys)


def test_stored_bars_and_quarantine_hold_every_line(spark):
    t = Tables(spark, os.path.join(data_root(), "odd"))
    # Two made-up lines: a total and a date that doesn't exist.
    odd = t.read("price_bars").limit(2).withColumn("bar_time", F.when(F.monotonically_increasing_id() % 2 == 0, "Total").otherwise("2024-02-31"))
    lines = t.read("price_bars").union(odd)
    root = tempfile.mkdtemp(prefix="ingested-") + "/run"
    bars = sb.store_ingested_bars(lines, t.snapshots, root)
    bad = spark.read.parquet(f"{root}/quarantine")
    assert bars.count() + bad.count() == lines.distinct().count() and bad.count() >= 1
    assert {r.symbol for r in bars.select("symbol").distinct().collect()} == {r.symbol for r in t.bars.select("symbol").distinct().collect()}


def test_large_feeds_are_dealt_over_more_partitions(spark, monkeypatch):
    # Made-up feed: 60 symbols with one delivery of 20 days each.
    folder = tempfile.mkdtemp(prefix="feed-")
    days = [f"2024-01-{d:02d}" for d in range(1, 21)]
    spark.createDataFrame([(i, f"S{i}", d, 1.0, 1.0, 1.0, 2.0 + k, 2.0 + k, k) for i in range(60) for k, d in enumerate(days)], PRICE_BARS).write.parquet(f"{folder}/price_bars.parquet")
    spark.createDataFrame([(i, f"S{i}", dt.datetime(2025, 1, 1), None, None, None, True, True, 20, "ok", None) for i in range(60)], BAR_SNAPSHOTS).write.parquet(f"{folder}/bar_snapshots.parquet")
    few = Tables(spark, folder).features
    monkeypatch.setattr(context, "LINES_TOGETHER", 30)
    t = Tables(spark, folder)
    many = t.features
    assert t.parts == 40 == t.daily.rdd.getNumPartitions() == many.rdd.getNumPartitions()
    assert sorted(map(tuple, many.collect())) == sorted(map(tuple, few.collect())) != []


def test_merges_keep_the_newest_bars_in_few_files(spark):
    # Made-up bars of 200 symbols; the second merge brings a newer delivery of one and an older one of another.
    schema = ("symbol string, date date, snapshot_id long, fetched_at timestamp_ntz, open double, high double, low double, close double, adj_close double, "
              "price double, volume long, has_adj_close boolean, has_volume boolean")

    def bars(symbol, snapshot_id, day):
        return [(symbol, dt.date(2024, 1, d), snapshot_id, dt.datetime(2025, 1, day), *[float(snapshot_id)] * 6, 1, True, True) for d in (1, 2)]

    root = tempfile.mkdtemp(prefix="merged-")
    first = [r for i in range(200) for r in bars(f"{i:03d}", i, 5)]
    sb.merge_current_bars(spark, spark.createDataFrame(first, schema), root)
    newer = bars("007", 900, 6)
    winners = sb.merge_current_bars(spark, spark.createDataFrame(newer + bars("008", 901, 4), schema), root)
    assert {r.symbol: r.snapshot_id for r in winners.collect()} == {f"{i:03d}": i for i in range(200)} | {"007": 900}
    assert sorted(map(tuple, sb.stored_bars(spark, root).collect())) == sorted([r for r in first if r[0] != "007"] + newer)
    assert sum(f.endswith(".parquet") for _, _, files in os.walk(root) for f in files) < 100
