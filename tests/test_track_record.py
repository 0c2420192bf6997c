"""Rolling origins, the league table and band coverage against plain loops."""

import datetime as dt
import math

import numpy as np
import pytest

from pricelens.operators import linear as ln
from pricelens.operators import track_record as tr


def test_rolling_origins_score_early_prices(spark):
    n, h, day = 47, 5, dt.date(2024, 1, 1)
    r = np.random.default_rng(0).normal(0, 0.02, n)
    price = 100 * np.exp(np.cumsum(r))
    price[4 * h + 6] = math.inf  # inside the training part of every origin but the oldest ones' scored prices
    features = spark.createDataFrame([("S", "D", i, day + dt.timedelta(i), float(price[i])) for i in range(n)], "symbol string, mode string, pos int, date date, price double")
    origins = tr.rolling_origins(spark.createDataFrame([("S", 1, "D", h, n)], "symbol string, horizon_id long, mode string, H int, N long"))
    lengths = {o.origin: o.train_len for o in origins.collect()}
    assert lengths == {j: n - (j + 1) * h for j in range(20) if n - (j + 1) * h > h + 20}
    rate = {"random_walk": 0.001, "ridge": -0.002, "ar1": 3.0}
    forecasts = spark.createDataFrame([("S", 1, str(j), m, k, x) for j in lengths for m, x in rate.items() for k in range(1, h + 1)],
                                      "symbol string, horizon_id long, stage string, model string, step int, log_return double")
    got = {(x.origin, x.model): x for x in tr.rolling_origin_backtest(forecasts, features, origins).collect()}
    want = {}
    for j, length in lengths.items():
        actual = [price[length - 1 + k] for k in range(h)]  # one row early
        if all(map(math.isfinite, [price[length - 2], *actual])):
            for m, x in rate.items():
                want[j, m] = math.sqrt(np.mean([(price[length - 2] * math.exp(x * k) - a) ** 2 for k, a in enumerate(actual, 1)]))
    assert got.keys() == want.keys() and len(want) < 3 * len(lengths)
    for (j, m), rmse in want.items():
        row = got[j, m]
        assert row.rmse == pytest.approx(rmse) and row.baseline_rmse == pytest.approx(want[j, "random_walk"])
        assert (row.train_rows, row.train_last_date) == (lengths[j], day + dt.timedelta(lengths[j] - 1))
        older = {x: want[j + 1, x] for x in ("random_walk", "ridge") if (j + 1, x) in want}  # ar1's errors are out of bounds
        assert row.selected == (None if j == max(lengths) else m == min(older, key=older.get, default="random_walk"))


def test_series_without_origins_have_no_sums(spark):
    rows = [(symbol, "D", i, 0.01 * (i % 7), *[0.1 * i] * 4) for symbol, n in (("LONG", 60), ("SHORT", 8)) for i in range(n)]
    features = spark.createDataFrame(rows, "symbol string, mode string, pos int, log_return double, volume_norm double, momentum_5 double, momentum_10 double, hist_vol double")
    origins = tr.rolling_origins(spark.createDataFrame([("LONG", 1, "D", 5, 60), ("SHORT", 1, "D", 5, 8)], "symbol string, horizon_id long, mode string, H int, N long"))
    lengths = [(r.symbol, r.train_len) for r in ln.training_sums(features, origins).collect()]
    assert sorted(lengths) == [("LONG", n) for n in range(30, 60, 5)]


def test_league_table_by_hand(spark):
    rows = [("A", "random_walk", 2.0, "baseline"), ("A", "ridge", 1.0, "selected"), ("A", "lasso", 1.0, "candidate"), ("B", "random_walk", 1.0, "selected"), ("B", "ridge", 1.5, "candidate"),
            ("C", "ridge", 4.0, "selected"), ("D", "random_walk", 0.0, "selected"), ("D", "ridge", 0.0, "candidate"), ("E", "ridge", float("nan"), "selected")]
    comparison = spark.createDataFrame([(s, 1, "test", m, r, st) for s, m, r, st in rows] + [("A", 1, "validation", "ridge", 9.0, "selected")],
                                       "symbol string, horizon_id long, split string, model string, rmse double, status string")
    errors = spark.createDataFrame([("A", 1, "garch", 1.0), ("A", 1, "ewma", 1.0), ("B", 1, "garch", 1.0), ("B", 1, "ewma", 4.0)], "symbol string, horizon_id long, model string, rmse double")
    got = {r.model: tuple(r)[5:] for r in tr.model_league_table(comparison, errors, spark.createDataFrame([(1, "10 days")], "horizon_id long, label string")).collect()}
    assert got == {"random_walk": (3, 3, 2, 2, 0.0, 0.0), "ridge": (4, 3, 2, 2, pytest.approx(100 / 3), 0.0), "lasso": (1, 3, 0, 0, 100.0, 50.0),
                   "ewma": (2, 2, 1, None, 0.0, 0.0), "garch": (2, 2, 1, None, 50.0, 37.5)}


def test_band_coverage_equals_a_loop(spark):
    n, w, day = 300, 10, dt.date(2023, 1, 1)
    r = np.random.default_rng(4).normal(0.05, 1.5, n)
    pct = spark.createDataFrame([("S", day + dt.timedelta(i), i, float(x)) for i, x in enumerate(r)], "symbol string, date date, pos int, r double")
    v = {t: (w * 1.5, w * 0.6) for t in range(40, n - w + 1)}
    series = spark.createDataFrame([("S", 7, w, day + dt.timedelta(t), g, e) for t, (g, e) in v.items()], "symbol string, horizon_id long, window int, date date, g double, e double")
    got = tr.risk_band_coverage(series, pct).collect()
    want = np.zeros(6, int)
    for t, both in v.items():
        x, m = r[t:t + w].sum() / 100, w * r[:t].mean() / 100
        for k, total in enumerate(both):
            s, off = math.sqrt(total) / 100, math.exp(x) - math.exp(m)
            want[3 * k:3 * k + 3] += [abs(off) <= 1.96 * s, abs(x - m) <= 1.281552 * s, off < -1.96 * s]
    assert [tuple(x) for x in got] == [("S", 7, w, len(v), *want)]
