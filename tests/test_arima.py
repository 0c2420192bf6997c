"""ARIMA models of simulated series and their forecasts against plain loops."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricelens.operators import arima as ar


def simulated(phi, theta, mean, n, seed):
    e = np.random.default_rng(seed).normal(size=n + 100)
    x = np.zeros(n + 100)
    for t in range(5, n + 100):
        x[t] = sum(f * x[t - i - 1] for i, f in enumerate(phi)) + e[t] + sum(f * e[t - i - 1] for i, f in enumerate(theta))
    return x[100:] + mean


@pytest.fixture(scope="module")
def fitted(spark):
    series = {"AR": simulated([0.6, -0.3], [], 2.0, 900, 1), "MA": simulated([], [0.7], 0.0, 900, 2), "NOISE": simulated([], [], 1.0, 600, 3),
              "WALK": np.cumsum(simulated([], [], 0.0, 900, 4)), "SHORT": np.array([0.1, -0.2, 0.05, 0.1]), "FLAT": np.full(40, 0.25), "ONE": np.array([0.5])}
    rows = [(s, "M", t, float(x)) for s, xs in series.items() for t, x in enumerate(xs)] + [("AR", "D", 0, 9.0)]
    features = spark.createDataFrame(rows, "symbol string, mode string, pos int, log_return double").cache()
    st = spark.createDataFrame([(s, "M", 1, "final", 6, len(xs)) for s, xs in series.items()] + [("AR", "M", 1, "test", 6, 300), ("AR", "D", 2, "final", 6, 1)],
                               "symbol string, mode string, horizon_id long, stage string, H int, train_len long").cache()
    fits = ar.auto_arima_fit(features, st).cache()
    return series, features, st, fits, {(r.symbol, r.stage): r for r in fits.collect()}


def test_known_models_are_recovered(fitted):
    fits = fitted[4]
    own = fits["AR", "final"]
    assert (own.d, own.mean) == (0, pytest.approx(2.0, abs=0.2)) and own.p >= 1
    assert np.allclose(response(own.ar, own.ma)[:4], response([0.6, -0.3], [])[:4], atol=0.12)
    own = fits["MA", "final"]
    assert own.d == 0 and np.allclose(response(own.ar, own.ma)[:4], response([], [0.7])[:4], atol=0.12)
    assert (fits["WALK", "final"].d, fits["NOISE", "final"].d) == (1, 0)
    assert fits["NOISE", "final"].sigma2 == pytest.approx(1.0, abs=0.12)
    assert len(fits) == 8


def response(phi, theta, n=8):
    """Effect of one shock on the following values."""
    out = [1.0]
    for t in range(1, n):
        out.append((theta[t - 1] if t <= len(theta) else 0) + sum(f * out[t - i - 1] for i, f in enumerate(phi) if t > i))
    return out[1:]


def test_sums_equal_direct_ones(fitted):
    series, features, st, _, _ = fitted
    for r in ar.lag_sums(features, st).collect():
        w = np.diff(series[r.symbol][:r.train_len], n=r.d)
        e, n = w - w.mean(), len(w)
        cov = np.array([e[k:] @ e[:n - k] / n if k < n else 0 for k in range(ar.LAGS + 1)])
        assert np.allclose(r.covariance, cov, atol=1e-8 * max(1, np.abs(w).max() ** 2))
        width = int(3 * np.sqrt(n) / 13)
        spread = cov[0] + 2 * sum((1 - k / (width + 1)) * cov[k] for k in range(1, width + 1))
        if spread > 1e-12:
            assert r.kpss == pytest.approx((np.cumsum(e) ** 2).sum() / n ** 2 / spread, rel=1e-6)


def test_forecasts_equal_a_loop(fitted):
    series, features, st, fits, by_key = fitted
    got = {}
    for r in ar.arima_forecast(fits, features, st).collect():
        got.setdefault((r.symbol, r.stage), {})[r.step] = r.log_return
    assert got.keys() == by_key.keys()
    for key, fit in by_key.items():
        r, e = list(series[key[0]][:fit.train_len]), []

        def expected(t):
            return fit.intercept + sum(a * r[t - i - 1] for i, a in enumerate(fit.ar) if t > i) + sum(m * e[t - i - 1] for i, m in enumerate(fit.ma) if t > i)

        for t in range(len(r)):
            e.append(0.0 if t < len(fit.ar) else r[t] - expected(t))
        for step in range(1, 7):
            r.append(expected(len(r)))
            e.append(0.0)
            assert got[key][step] == pytest.approx(r[-1], rel=1e-9, abs=1e-12)


def test_constant_series_stay_constant(fitted):
    fit = fitted[4]["FLAT", "final"]
    assert (fit.p, fit.d, fit.q, fit.mean) == (0, 0, 0, 0.25)


def test_forecasts_are_dealt_over_tasks(fitted):
    """A join leaves these few rows in one partition, where the walks over all series would run one after another."""
    _, features, st, fits, _ = fitted
    forecasts = ar.arima_forecast(fits.coalesce(1), features, st)
    assert forecasts.select(F.spark_partition_id().alias("part")).distinct().count() > 1
