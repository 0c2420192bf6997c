"""Model solvers against brute force: normal equations, KKT conditions,
likelihood optima and parameter recovery on simulated series."""

import math

import numpy as np

from pricelens.functions import garch as gm
from pricelens.operators import linear as ln
from pricelens.session import spread


def _gram(X, y):
    z = np.column_stack([np.ones(len(y)), X, y])
    return z.T @ z


def test_ridge_matches_augmented_least_squares():
    rng = np.random.default_rng(0)
    X = rng.normal(size=(80, 4))
    y = X @ [0.5, -0.2, 0.0, 0.1] + 0.3 + rng.normal(scale=0.1, size=80)
    b0, w = ln._ridge(_gram(X, y), 2.0)
    Xc, yc = X - X.mean(0), y - y.mean()
    A = np.vstack([Xc, math.sqrt(2.0) * np.eye(4)])
    ref = np.linalg.lstsq(A, np.concatenate([yc, np.zeros(4)]), rcond=None)[0]
    assert np.allclose(w, ref, atol=1e-10)
    assert abs(b0 - (y.mean() - X.mean(0) @ ref)) < 1e-10


def test_elastic_net_satisfies_kkt():
    rng = np.random.default_rng(1)
    X = rng.normal(size=(120, 6))
    X[:, 5] = X[:, 4] * 0.9 + rng.normal(scale=0.1, size=120)
    y = X @ [1.0, 0, 0, -0.5, 0.3, 0.2] + rng.normal(scale=0.5, size=120)
    for alpha, rho in [(0.01, 0.5), (0.1, 0.9), (0.05, 1.0), (10.0, 1.0)]:
        b0, w = ln._enet(_gram(X, y), alpha, rho)
        n = len(y)
        Xc, yc = X - X.mean(0), y - y.mean()
        grad = Xc.T @ (yc - Xc @ w) / n - alpha * (1 - rho) * w
        l1 = alpha * rho
        act = w != 0
        assert np.allclose(grad[act], l1 * np.sign(w[act]), atol=1e-9)
        assert np.all(np.abs(grad[~act]) <= l1 + 1e-9)
    _, w = ln._enet(_gram(X, y), 10.0, 1.0)
    assert np.all(w == 0)


def _ar1_direct_negll(r, X, phi):
    """Prais-Winsten GLS on the raw rows, concentrated likelihood."""
    n = len(r)
    Z = np.column_stack([np.ones(n), X]) if X is not None else np.ones((n, 1))
    s = math.sqrt(1 - phi * phi)
    Zt = np.vstack([s * Z[0], Z[1:] - phi * Z[:-1]])
    rt = np.concatenate([[s * r[0]], r[1:] - phi * r[:-1]])
    b = np.linalg.lstsq(Zt, rt, rcond=None)[0]
    sse = float(np.sum((rt - Zt @ b) ** 2))
    return 0.5 * n * math.log(sse / n) - 0.5 * math.log(1 - phi * phi), b


def test_ar1_fit_is_the_likelihood_optimum():
    rng = np.random.default_rng(2)
    n = 400
    x = rng.normal(size=(n, 4))
    u = np.zeros(n)
    for t in range(1, n):
        u[t] = 0.6 * u[t - 1] + rng.normal(scale=0.01)
    r = 0.001 + x @ [0.002, -0.001, 0.0, 0.003] + u
    z = np.column_stack([np.ones(n), x, r])
    k = z.shape[1]
    g0 = [float(z[:, a] @ z[:, b]) for a in range(k) for b in range(a, k)]
    g1 = [float(z[1:, a] @ z[:-1, b]) for a in range(k) for b in range(k)]
    c, phi, beta, s2, last = ln._ar1_solve(n, g0, g1, z[0], z[-1], [True] * 4)
    best, b = _ar1_direct_negll(r, x, phi)
    for d in (-1e-3, 1e-3):
        assert _ar1_direct_negll(r, x, phi + d)[0] >= best - 1e-9
    assert abs(c - b[0]) < 1e-8 and np.allclose(beta, b[1:], atol=1e-8)
    assert abs(phi - 0.6) < 0.1
    assert abs(last - (r[-1] - c - x[-1] @ np.array(beta))) < 1e-12


def test_ar1_without_some_features_reports_them_null():
    rng = np.random.default_rng(3)
    n = 60
    r = rng.normal(scale=0.01, size=n)
    z = np.column_stack([np.ones(n), np.zeros((n, 4)), r])
    k = z.shape[1]
    g0 = [float(z[:, a] @ z[:, b]) for a in range(k) for b in range(a, k)]
    g1 = [float(z[1:, a] @ z[:-1, b]) for a in range(k) for b in range(k)]
    c, phi, beta, s2, last = ln._ar1_solve(n, g0, g1, z[0], z[-1], [False] * 4)
    assert beta == [None, None, None, None]
    assert abs(c - _ar1_direct_negll(r, None, phi)[1][0]) < 1e-9


def test_linear_recurrence_matches_loop():
    rng = np.random.default_rng(4)
    c = rng.random(1000)
    h = gm.linear_recurrence(c, 0.93, 2.0)
    ref, prev = [], 2.0
    for v in c:
        prev = v + 0.93 * prev
        ref.append(prev)
    assert np.allclose(h, ref, rtol=1e-12)


def test_garch_recovers_parameters():
    rng = np.random.default_rng(5)
    n, om, al, ga, be, nu = 3000, 0.05, 0.04, 0.08, 0.88, 6.0
    e, h = np.zeros(n), np.zeros(n)
    h[0] = om / (1 - al - be - ga / 2)
    for t in range(n):
        if t:
            h[t] = om + (al + ga * (e[t - 1] < 0)) * e[t - 1] ** 2 + be * h[t - 1]
        e[t] = math.sqrt(h[t]) * rng.standard_t(nu) / math.sqrt(nu / (nu - 2))
    label, res = gm.fit_with_fallback(0.05 + e)
    assert label == "GJR-GARCH(1,1)-t"
    mu, omega, alpha, gamma, beta, nu_hat, _ = res
    assert abs(beta - be) < 0.05 and abs(alpha + gamma / 2 - (al + ga / 2)) < 0.04
    assert 3.5 < nu_hat < 12
    assert alpha >= 0 and alpha + gamma >= 0 and alpha + beta + gamma / 2 <= 1


def test_garch_forecast_sum_closed_form():
    params = (0.0, 0.1, 0.05, 0.1, 0.85, 8.0)
    total = gm.forecast_sum(params, -1.5, 2.0, 10)
    p = 0.05 + 0.85 + 0.05
    v = 0.1 + (0.05 + 0.1) * 2.25 + 0.85 * 2.0
    ref = 0.0
    for _ in range(10):
        ref += v
        v = 0.1 + p * v
    assert abs(total - ref) < 1e-12


def test_origin_refits_match_cold_fits():
    rng = np.random.default_rng(6)
    n, om, al, ga, be, nu = 900, 0.05, 0.05, 0.08, 0.88, 6.0
    e, h = np.zeros(n), np.zeros(n)
    h[0] = om / (1 - al - be - ga / 2)
    for t in range(n):
        if t:
            h[t] = om + (al + ga * (e[t - 1] < 0)) * e[t - 1] ** 2 + be * h[t - 1]
        e[t] = math.sqrt(h[t]) * rng.standard_t(nu) / math.sqrt(nu / (nu - 2))
    r = 0.1 + e
    ends = np.arange(700, 716)
    _, start = gm.fit_with_fallback(r[:699])
    warm = gm.fit_origins(r, ends, start[:6])
    lock = gm.fit_prefixes(r, ends[[0, -1]], start[:6])
    for i in (0, len(ends) - 1):
        _, cold = gm.fit_with_fallback(r[: ends[i]])
        assert abs(warm[i][-1] - cold[-1]) < 1e-5
        assert np.allclose(warm[i][:6], cold[:6], rtol=1e-3, atol=1e-4)
    assert abs(lock[0][-1] - warm[0][-1]) < 1e-5 and abs(lock[1][-1] - warm[-1][-1]) < 1e-5


def test_ar1_search_has_no_bound_short_of_one():
    """A random walk around a steep start: the likelihood peaks beyond 0.9994."""
    r = np.cumsum(np.random.default_rng(9).normal(size=20_000)) * 0.01 + 50
    z = np.column_stack([np.ones(len(r)), np.zeros((len(r), 4)), r])
    upper = (z.T @ z)[np.triu_indices(6)]
    fit = ln._ar1_solve(len(r), upper, (z[1:].T @ z[:-1]).ravel(), z[0], z[-1], [False] * 4)
    phi = fit[1]
    best = _ar1_direct_negll(r, None, phi)[0]
    assert 0.9994 < phi < 1
    assert all(best <= _ar1_direct_negll(r, None, 1 - (1 - phi) * f)[0] + 1e-6 for f in (0.25, 0.8, 1.25, 4))


def test_small_solves_are_spread_over_tasks_after_a_join(spark):
    keys = ["symbol", "mode", "train_len"]
    rows = spark.range(400).selectExpr("concat('S', id) symbol", "'D' mode", "id train_len")
    joined = rows.hint("merge").join(rows.where("train_len % 2 = 0"), keys)
    tasks = spread(joined, *keys).selectExpr("spark_partition_id() part").distinct().count()
    assert tasks > 1


def test_stacked_fits_equal_single_ones():
    rng = np.random.default_rng(7)
    stack = np.array([_gram(rng.normal(size=(60, 5)), rng.normal(size=60)) for _ in range(9)])
    for fit, penalty in ((ln._ridge, (0.5,)), (ln._enet, (0.05, 0.9)), (ln._enet, (0.02, 1.0))):
        b0, w = fit(stack, *penalty)
        for i, gram in enumerate(stack):
            one = fit(gram, *penalty)
            assert np.allclose(b0[i], one[0], atol=1e-12) and np.allclose(w[i], one[1], atol=1e-12)


def test_recursive_forecasts_are_dealt_over_tasks(spark):
    """A join leaves these few rows in one partition, where all recursions would run one after another."""
    features = spark.range(6).selectExpr("'A' symbol", "'D' mode", "int(id) pos", "id / 10D log_return", *[f"0D {c}" for c in ln.FEATURES])
    st = spark.range(40).selectExpr("'A' symbol", "'D' mode", "id horizon_id", "'final' stage", "3 H", "6L train_len")
    fits = spark.range(40).selectExpr("'A' symbol", "id horizon_id", "'final' stage", "'ridge' model", "0.1D intercept",
                                      "array(0.5D, 0D, 0D, 0D, 0D, 0D, 0D, 0D, 0D) coef_full")
    forecasts = ln.linear_forecast(fits.coalesce(1), features, st)
    assert [round(r.log_return, 9) for r in forecasts.where("horizon_id = 7").orderBy("step").collect()] == [0.35, 0.275, 0.2375]
    assert forecasts.selectExpr("spark_partition_id() part").distinct().count() > 1
