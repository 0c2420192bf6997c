import numpy as np
import pytest
from pyspark.sql import functions as F

from pricelens.functions import garch as gm
from pricelens.operators import volatility as vo


def _returns(seed, n):
    rng = np.random.default_rng(seed)
    e, h = np.zeros(n), 1.0
    for t in range(n):
        e[t] = np.sqrt(h) * rng.standard_t(6) / np.sqrt(1.5)
        h = 0.05 + (0.05 + 0.08 * (e[t] < 0)) * e[t] ** 2 + 0.86 * h
    return 0.05 + e


def test_stacked_fits_reach_the_likelihood_of_a_simplex_search():
    series = [_returns(1, 300), _returns(2, 700), np.zeros(50), _returns(3, 5)]
    fits = gm.fit_many(series)
    assert fits[2] is None and fits[3] is None
    for r, fit in zip(series[:2], fits):
        slow = gm.fit(r)
        assert fit[-1] <= slow[-1] + 1e-5
        assert gm.negloglik(fit[:6], r) == pytest.approx(fit[-1], abs=1e-5)


def test_refits_of_many_origins_share_passes_over_the_returns(monkeypatch):
    r, passes, one_pass = _returns(4, 800), [], gm._derivatives
    monkeypatch.setattr(gm, "_derivatives", lambda *args: passes.append(1) or one_pass(*args))
    ends = np.arange(600, 728)
    fits = gm.fit_origins_many([(r, ends, gm.fit_many([r[:600]])[0])])[0]
    assert len(passes) < len(ends) and all(fits)
    later = np.concatenate([r[:ends[40]], 9 * r[ends[40]:]])
    assert gm.fit_origins(later, ends[:41], fits[0])[40] == pytest.approx(gm.fit_origins(r, ends[:41], fits[0])[40], abs=1e-9)


def test_total_variance_equals_a_sum_over_days(spark):
    rows = [(2.0, p, 0.3, days) for p in (0.0, 0.4, 0.97, 1 - 1e-7, 1 - 1e-12, 1.0) for days in (1, 2, 252)]
    df = spark.createDataFrame(rows, "v1 double, p double, omega double, days int")
    for row in df.withColumn("total", vo.total_variance(*map(F.col, ("v1", "p", "omega", "days")))).collect():
        v, total = row.v1, 0.0
        for _ in range(row.days):
            total, v = total + v, row.omega + row.p * v
        assert row.total == pytest.approx(total, rel=1e-7)
