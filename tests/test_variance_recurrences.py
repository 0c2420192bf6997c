"""Variance recurrences written as window sums against plain loops."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricelens.functions.numeric import keyed_normal
from pricelens.operators import risk as rk
from pricelens.operators import volatility as vo


def test_ewma_equals_a_loop_over_a_long_series(spark):
    r = np.random.default_rng(3).normal(0, 2, 12_000)
    day = dt.date(1980, 1, 1)
    rows = [("A", day + dt.timedelta(days=i), i, float(x)) for i, x in enumerate(r)] + [("B", day, 0, 3.0)]
    got = vo.ewma_variance(spark.createDataFrame(rows, "symbol string, date date, pos int, r double"))
    got = {(x.symbol, x.pos): x.ewma_var for x in got.collect()}
    v = [np.mean(r[:252] ** 2)]
    for x in r[:-1]:
        v.append(0.94 * v[-1] + 0.06 * x * x)
    assert np.allclose([got["A", i] for i in range(len(r))], v, rtol=1e-10)
    assert got["B", 0] == 0.0


@pytest.mark.parametrize("alpha, beta", [(0.05, 0.02), (0.08, 0.9)])
def test_variance_paths_equal_a_loop(spark, alpha, beta):
    runs = spark.createDataFrame([("r", "S", 1, 7, 2)], "run_id string, symbol string, horizon_id long, seed long, num_sims int")
    grid = spark.createDataFrame([(1, 504)], "horizon_id long, invested_days int")
    fit = spark.createDataFrame([("S", "ok", 0.4, alpha, beta, 0.0, 2.5)], "symbol string, status string, omega double, alpha double, beta double, gamma double, last_var double")
    mean = spark.createDataFrame([("S", 2.0)], "symbol string, variance double")
    got = {(x.scenario, x.day): x.variance for x in rk.variance_scenarios(runs, fit, mean, grid).collect()}
    keys = spark.range(2).select(F.col("id").cast("int").alias("s"), F.explode(F.sequence(F.lit(1), F.lit(504))).alias("d"))
    z = {(x.s, x.d): x.z for x in keys.select("s", "d", keyed_normal(F.lit(7).cast("long"), F.lit("S"), F.col("s"), F.col("d")).alias("z")).collect()}
    for s in (0, 1):
        h = 2.5
        for d in range(1, 505):
            h = 0.4 + (alpha * z[s, d] ** 2 + beta) * h
            assert got[s, d] == pytest.approx(h, rel=1e-9)


def test_short_series_have_a_constant_variance(spark):
    day = dt.date(2024, 1, 1)
    returns = {"A": [1.0, -2.0, 4.0], "B": [0.5], "C": [0.0] * 5}
    rows = [(s, day + dt.timedelta(days=i), i, r) for s, rs in returns.items() for i, r in enumerate(rs)]
    pr = spark.createDataFrame(rows, "symbol string, date date, pos int, r double")
    fit = vo.garch_fit(pr)
    got = {r.symbol: r for r in fit.collect()}
    a = got["A"]
    assert (a.label, a.status, a.alpha, a.gamma, a.beta, a.nu) == ("constant variance", "ok", 0, 0, 0, None)
    assert (a.mu, a.omega, a.last_resid, a.last_var) == pytest.approx((1, 6, 3, 6))
    assert got["B"].status == got["C"].status == "failed"
    grid = spark.createDataFrame([(1, 4)], "horizon_id long, invested_days int")
    assert [r.variance for r in vo.garch_variance_path(fit, pr, grid).collect()] == pytest.approx([6] * 4)


def test_window_sums_equal_plain_sums(spark):
    """One huge value early on leaves no trace in the windows after it."""
    values = np.random.default_rng(8).normal(size=300)
    values[5] = 1e12
    rows = spark.createDataFrame([(s, i, float(x)) for s in ("A", "B") for i, x in enumerate(values[:300 if s == "A" else 9])], "symbol string, pos int, r double")
    sizes = [1, 2, 7, 10, 21, 252]
    for row in vo.sums_ahead(rows, {"r": F.col("r")}, sizes).collect():
        own = values[:300 if row.symbol == "A" else 9]
        for size in sizes:
            want = own[row.pos:row.pos + size].sum() if row.pos + size <= len(own) else None
            assert row[f"r_{size}"] == (want if want is None else pytest.approx(want, rel=1e-12, abs=1e-12))
