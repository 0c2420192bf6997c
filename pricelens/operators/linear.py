"""Regression models of the next log return, fitted from sufficient statistics.

One pass over each series gives the cross-product (Gram) sums of all its
training extents and of their cross-validation blocks, so every fit afterwards
works on a handful of small matrices. The solvers take stacks of them: a
batch of extents is fitted in one go.

* ``ar1``: regression with AR(1) errors, r = c + x.b + u, u[t] = phi u[t-1] + e,
  by exact Gaussian likelihood. For a given phi the Prais-Winsten transformed
  Gram is G0 - phi (G1 + G1') + phi^2 G2, with G0 = sum z z', G1 = sum
  z[t] z[t-1]' and G2 = G0 without the first and last rows, z = (1, x, r).
  The concentrated likelihood -n/2 ln SSE(phi) + 1/2 ln(1 - phi^2) is
  maximised over phi; b uses a pseudo-inverse (minimum norm).
* ``ridge``, ``lasso``, ``elasticnet``: five lags and the features, free
  intercept, penalty chosen by three expanding time-series folds. Block sums
  of the four CV blocks give every fold's training Gram (sum of blocks) and
  its validation error (a quadratic form in the held-out block's sums).

A feature that a series lacks is a column of zeros and gets no weight.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import spread
from .backtest import FEATURES

LAGS = 5
ALPHAS = [0.001, 0.01, 0.1, 1.0, 10.0]
L1_RATIOS = [0.1, 0.5, 0.9]


def _symmetric(upper: np.ndarray, k: int) -> np.ndarray:
    """Symmetric k x k matrices from their upper triangles, row by row."""
    out = np.zeros((*upper.shape[:-1], k, k))
    i, j = np.triu_indices(k)
    out[..., i, j] = out[..., j, i] = upper
    return out


# ---------------------------------------------------------------- AR(1) errors

AR1_Z = ["one", *FEATURES, "log_return"]


SUMS_SCHEMA = ("symbol string, mode string, train_len long, grams array<double>, z_first array<double>, z_last array<double>, "
               "g0 array<double>, g1 array<double>, present array<boolean>")


def _series_sums(rows: pd.DataFrame, extents: pd.DataFrame) -> pd.DataFrame:
    """Sums of one series' training extents, from the sums of the pieces between their ends."""
    if rows.empty or extents.empty:
        return pd.DataFrame(columns=[f.split()[0] for f in SUMS_SCHEMA.split(", ")])  # of objects, which Arrow takes for lists
    rows = rows.sort_values("pos")
    lengths = np.unique(extents["train_len"].to_numpy(int))
    lengths = lengths[(lengths > 0) & (lengths <= len(rows))]
    r, x = rows["log_return"].to_numpy(float), rows[FEATURES].to_numpy(float)
    present = ~np.isnan(x).all(axis=0)
    z = np.column_stack([np.ones(len(r)), np.nan_to_num(x), r])
    before = np.vstack([np.zeros(z.shape[1]), z[:-1]])
    lags = np.column_stack([np.concatenate([np.zeros(min(i, len(r))), r[:-i]]) for i in range(1, LAGS + 1)])
    design = np.column_stack([z[:, :1], lags, z[:, 1:]])
    design[:LAGS] = 0
    # The design rows of an extent make four blocks: the last three have a quarter each and the first has the rest.
    ends = lengths[:, None] - np.maximum(lengths - LAGS, 0)[:, None] // 4 * np.array([3, 2, 1, 0])
    cuts = np.unique(ends)
    starts = np.concatenate([[0], cuts[:-1]])

    def running(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.cumsum([a[i:j].T @ b[i:j] for i, j in zip(starts, cuts)], axis=0)

    at, last = np.searchsorted(cuts, ends), np.searchsorted(cuts, lengths)
    i, j = np.triu_indices(design.shape[1])
    grams = np.diff(running(design, design)[:, i, j][at], axis=1, prepend=0)
    i, j = np.triu_indices(z.shape[1])
    n = len(lengths)
    return pd.DataFrame({"symbol": [rows["symbol"].iloc[0]] * n, "mode": [rows["mode"].iloc[0]] * n, "train_len": lengths, "grams": list(grams.reshape(n, -1)), "z_first": [z[0]] * n,
                         "z_last": list(z[lengths - 1]), "g0": list(running(z, z)[:, i, j][last]), "g1": list(running(z, before).reshape(len(cuts), -1)[last]), "present": [present] * n})


def training_sums(features: DataFrame, st: DataFrame) -> DataFrame:
    """Cross-product sums of every training extent (symbol, mode, train_len) of ``st``.

    Each series is read once, whatever the number of horizons and stages, and
    extents that several of them share are fitted once. A series has one row
    per date, so a group is bounded by the calendar.

    ``grams`` holds the design sums of the four cross-validation blocks, one
    after the other: with n design rows and m = n div 4, block 3, 2 and 1 are
    the last m rows each and block 0 is the rest. Fold k fits on blocks 0..k
    and scores block k + 1.
    """
    keys = ["symbol", "mode"]
    extents = st.select(F.col("symbol").alias("of_symbol"), F.col("mode").alias("of_mode"), "train_len").distinct()
    return (features.select(*keys, "pos", "log_return", *FEATURES).groupBy(*keys)
            .cogroup(extents.groupBy("of_symbol", "of_mode")).applyInPandas(_series_sums, SUMS_SCHEMA))


def by_stage(fits: DataFrame, st: DataFrame) -> DataFrame:
    """Fits of training extents given to every horizon and stage that trains on them."""
    return st.select("symbol", "mode", "horizon_id", "stage", "train_len").join(fits, ["symbol", "mode", "train_len"]).drop("mode", "train_len")


AR1_SCHEMA = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("mode", T.StringType()),
    T.StructField("train_len", T.LongType()),
    T.StructField("c", T.DoubleType()),
    T.StructField("phi", T.DoubleType()),
    T.StructField("beta", T.ArrayType(T.DoubleType())),
    T.StructField("sigma2", T.DoubleType()),
    T.StructField("last_resid", T.DoubleType()),
    T.StructField("status", T.StringType()),
])


def _least_errors(m: np.ndarray) -> np.ndarray:
    """Least squared error of the last variable on the others, by elimination in Gram matrices m[row, column, ...].

    A variable that depends on those before it adds nothing and is left out.
    """
    k = len(m)
    m = [[m[i, j] for j in range(k)] for i in range(k)]
    own = [m[i][i] for i in range(k)]
    for i in range(k - 1):
        used = m[i][i] > 1e-12 * own[i]
        inverse = np.where(used, 1 / np.where(used, m[i][i], 1.0), 0.0)
        for j in range(i + 1, k):
            factor = m[i][j] * inverse
            for c in range(j, k):
                m[j][c] = m[j][c] - factor * m[i][c]
    return m[-1][-1]


def _ar1_fits(n: np.ndarray, g0: np.ndarray, g1: np.ndarray, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, ...]:
    """phi, coefficients, squared error and last residual of each row's fit; phi is NaN where no likelihood is finite."""
    k = first.shape[1]
    g0, g1 = _symmetric(g0, k), g1.reshape(-1, k, k)
    g2 = g0 - first[:, :, None] * first[:, None] - last[:, :, None] * last[:, None]
    both = g1 + g1.transpose(0, 2, 1)
    by_entry = [np.ascontiguousarray(m.transpose(1, 2, 0)) for m in (g0, both, g2)]

    def negll(phi: np.ndarray, rows: np.ndarray | slice) -> np.ndarray:
        """Of the given rows, at one or (in a second dimension) several values of phi."""
        a, b, c = (m[:, :, rows] if phi.ndim == 1 else m[:, :, rows, None] for m in by_entry)
        size = n[rows] if phi.ndim == 1 else n[rows, None]
        with np.errstate(all="ignore"):
            sse = _least_errors(a - phi * b + phi * phi * c)
            value = 0.5 * size * np.log(sse / size) - 0.5 * np.log1p(-phi * phi)
        return np.where(np.isfinite(sse) & (sse > 0), value, np.inf)

    grid = np.linspace(-4.0, 4.0, 161)
    at, lowest = np.zeros(len(n), int), np.zeros(len(n))
    for start in range(0, len(n), 64):
        rows = slice(start, start + 64)
        values = negll(np.tanh(grid)[None, :], rows)
        at[rows] = np.argmin(values, axis=1)
        lowest[rows] = values.min(axis=1)
    lo, hi = grid[np.maximum(at - 1, 0)], grid[np.minimum(at + 1, len(grid) - 1)]
    # A best point on the edge: move outwards while the likelihood grows; tanh reaches 1 in double precision at 19.
    for side in (-1, 1):
        edge = np.flatnonzero((at == (0 if side < 0 else len(grid) - 1)) & np.isfinite(lowest))
        near, rows = np.full(len(edge), 4.0 * side), np.arange(len(edge))
        while len(rows := rows[np.abs(near[rows]) < 18]) and len(
                rows := rows[negll(np.tanh(near[rows] + 0.5 * side), edge[rows]) <= negll(np.tanh(near[rows]), edge[rows])]):
            near[rows] += 0.5 * side
        lo[edge], hi[edge] = near - 0.5, near + 0.5
    # Golden-section refinement in atanh(phi).
    ratio, every = (np.sqrt(5) - 1) / 2, slice(None)
    left, right = hi - ratio * (hi - lo), lo + ratio * (hi - lo)
    f_left, f_right = negll(np.tanh(left), every), negll(np.tanh(right), every)
    while len(n) and (hi - lo).max() >= 1e-12 * np.maximum(np.abs(lo), 1).max():
        down = f_left < f_right
        lo, hi = np.where(down, lo, left), np.where(down, right, hi)
        new = np.where(down, hi - ratio * (hi - lo), lo + ratio * (hi - lo))
        f_new = negll(np.tanh(new), every)
        left, right = np.where(down, new, right), np.where(down, left, new)
        f_left, f_right = np.where(down, f_new, f_right), np.where(down, f_left, f_new)
    phi = np.tanh((lo + hi) / 2)
    phi = np.where(lowest < negll(phi, every), np.tanh(grid)[at], phi)
    m = g0 - phi[:, None, None] * both + (phi * phi)[:, None, None] * g2
    xx, xr = m[:, :-1, :-1], m[:, :-1, -1]
    coef = (np.linalg.pinv(xx, rcond=1e-12) @ xr[:, :, None])[:, :, 0]
    sse = m[:, -1, -1] - 2 * (coef * xr).sum(axis=1) + np.einsum("ri,rij,rj->r", coef, xx, coef)
    return np.where(np.isfinite(lowest), phi, np.nan), coef, sse, last[:, -1] - (last[:, :-1] * coef).sum(axis=1)


def _ar1_solve(n, g0, g1, z0, zl, present):
    """One fit: (c, phi, beta, sigma2, last residual), or None where it fails."""
    rows = pd.DataFrame({"symbol": [""], "mode": [""], "train_len": [n], "g0": [np.asarray(g0, float)], "g1": [np.asarray(g1, float)],
                         "z_first": [np.asarray(z0, float)], "z_last": [np.asarray(zl, float)], "present": [np.asarray(present)]})
    fit = next(_ar1_batches([rows])).iloc[0]
    return (fit["c"], fit["phi"], fit["beta"], fit["sigma2"], fit["last_resid"]) if fit["status"] == "ok" else None


def _ar1_batches(batches: Iterator[pd.DataFrame], min_rows_with_features: int = 10) -> Iterator[pd.DataFrame]:
    columns = [f.name for f in AR1_SCHEMA.fields]
    for batch in batches:
        n, present = batch["train_len"].to_numpy(float), [list(p) for p in batch["present"]]
        fits = [np.full(len(batch), np.nan)] * 4
        if len(batch):
            fits = _ar1_fits(n, *[np.stack(batch[c].to_numpy()) for c in ("g0", "g1", "z_first", "z_last")])
        rows = []
        for symbol, mode, size, p, phi, coef, sse, resid in zip(batch["symbol"], batch["mode"], batch["train_len"], present, *fits):
            if size < (min_rows_with_features if any(p) else 3) or np.isnan(phi):
                rows.append((symbol, mode, size, None, None, None, None, None, "failed"))
            else:
                beta = [float(b) if has else None for b, has in zip(coef[1:], p)]
                rows.append((symbol, mode, size, float(coef[0]), float(phi), beta, float(sse / size), float(resid), "ok"))
        yield pd.DataFrame(rows, columns=columns)


def ar1_fit(sums: DataFrame, st: DataFrame) -> DataFrame:
    """Exact-likelihood AR(1)-error regression per (symbol, horizon, stage), from ``training_sums``."""
    rows = spread(sums.select("symbol", "mode", "train_len", "g0", "g1", "z_first", "z_last", "present"), "symbol", "mode", "train_len")
    return by_stage(rows.mapInPandas(_ar1_batches, AR1_SCHEMA), st)


def ar1_forecast(fit: DataFrame, exog: DataFrame, st: DataFrame) -> DataFrame:
    """c + x.beta + phi^h * last_resid; daily mode repeats the rows as arima."""
    ok = fit.filter(F.col("status") == "ok")
    j = ok.join(exog, ["symbol", "horizon_id", "stage"])
    xb = F.lit(0.0)
    for i, c in enumerate(FEATURES):
        xb = xb + F.coalesce(F.col("beta")[i] * F.col(c), F.lit(0.0))
    lr = F.col("c") + xb + F.pow(F.col("phi"), F.col("step")) * F.col("last_resid")
    base = j.select("symbol", "horizon_id", "stage", "step", lr.alias("log_return"))
    modes = st.select("symbol", "horizon_id", "stage", "mode").distinct()
    base = base.join(modes, ["symbol", "horizon_id", "stage"])
    models = F.when(F.col("mode") == "D", F.array(F.lit("ar1"), F.lit("arima"))).otherwise(F.array(F.lit("ar1")))
    return base.select("symbol", "horizon_id", "stage", F.explode(models).alias("model"), "step", "log_return")


# ------------------------------------------------------------ penalised models

LIN_X = [f"lag_{i}" for i in range(1, LAGS + 1)] + FEATURES
LIN_Z = ["one", *LIN_X, "target"]


def design_rows(features: DataFrame) -> DataFrame:
    """Lag design with the return position kept: target, lag_1..lag_5, features."""
    w = Window.partitionBy("symbol", "mode").orderBy("pos")
    lags = [F.lag("log_return", i).over(w).alias(f"lag_{i}") for i in range(1, LAGS + 1)]
    return (features.select("symbol", "mode", "date", "pos", F.col("log_return").alias("target"),
                            *lags, *FEATURES)
            .filter(F.col("pos") >= LAGS))


def time_series_cv_folds(design: DataFrame, st: DataFrame) -> DataFrame:
    """Fold extents over each validation/test stage's training design rows."""
    s = (st.filter(F.col("stage") != "final")
         .select("symbol", "mode", "horizon_id", "stage", "train_len"))
    j = design.select("symbol", "mode", "date", "pos").join(s, ["symbol", "mode"])
    j = j.filter(F.col("pos") < F.col("train_len"))
    w = Window.partitionBy("symbol", "mode", "horizon_id", "stage")
    j = j.select("symbol", "horizon_id", "stage", "date",
                 (F.row_number().over(w.orderBy("pos")) - 1).alias("idx"),
                 F.count(F.lit(1)).over(w).alias("n"))
    j = j.filter(F.col("n") >= 4)
    folds = F.explode(F.array(F.lit(0), F.lit(1), F.lit(2)))
    j = j.select("*", folds.alias("fold"))
    m = F.floor(F.col("n") / 4)
    fit_end = F.col("n") - (3 - F.col("fold")) * m
    score_end = F.col("n") - (2 - F.col("fold")) * m
    fit = F.col("idx") < fit_end
    score = (F.col("idx") >= fit_end) & (F.col("idx") < score_end)
    return j.groupBy("symbol", "horizon_id", "stage", F.col("fold").cast("int").alias("fold")).agg(
        F.count_if(fit).alias("fit_rows"),
        F.max(F.when(fit, F.col("date"))).alias("fit_last_date"),
        F.count_if(score).alias("score_rows"),
        F.min(F.when(score, F.col("date"))).alias("score_first_date"),
        F.max(F.when(score, F.col("date"))).alias("score_last_date"),
    )


def _moments(G: np.ndarray) -> tuple[np.ndarray, ...]:
    """Number of rows, means of x and y, and centred sums of x x' and x y, from sums of z = (1, x, y)."""
    n, mx, my = G[..., 0, 0], G[..., 0, 1:-1], G[..., 0, -1]
    mx, my = mx / n[..., None], my / n
    return n, mx, my, G[..., 1:-1, 1:-1] - n[..., None, None] * mx[..., :, None] * mx[..., None, :], G[..., 1:-1, -1] - (n * my)[..., None] * mx


def _ridge(G, alpha):
    """Minimise SSE + alpha |w|^2 with a free intercept, from z = (1, x, y) sums; also for stacks of them."""
    _, mx, my, Sxx, Sxy = _moments(G)
    w = np.linalg.solve(Sxx + np.asarray(alpha)[..., None, None] * np.eye(Sxy.shape[-1]), Sxy[..., None])[..., 0]
    return my - (mx * w).sum(axis=-1), w


def _enet(G, alpha, rho, tol=1e-10, max_sweeps=20000):
    """Minimise SSE/(2n) + alpha rho |w|_1 + alpha (1-rho)/2 |w|^2 exactly; also for a stack of sums.

    Coordinate descent finds the sign pattern; the active set's KKT system
    then gives the exact minimiser, accepted once every inactive coordinate
    satisfies its subgradient condition and the signs agree.
    """
    if G.ndim == 2:
        b0, w = _enet(G[None], alpha, rho, tol, max_sweeps)
        return b0[0], w[0]
    n, mx, my, A, c = _moments(G)
    A, c = A / n[:, None, None], c / n[:, None]
    l1, l2 = np.broadcast_to(alpha * rho, n.shape), np.broadcast_to(alpha * (1 - rho), n.shape)
    found, left = np.zeros_like(c), np.arange(len(n))
    w, k = np.zeros_like(c), c.shape[1]
    diag = np.einsum("rii->ri", A) + l2[:, None]
    for sweep in range(max_sweeps):
        delta = np.zeros(len(left))
        for j in range(k):
            rj = c[:, j] - (A[:, j] * w).sum(axis=1) + A[:, j, j] * w[:, j]
            usable = diag[:, j] > 0
            new = np.where(usable, np.sign(rj) * np.maximum(np.abs(rj) - l1, 0.0) / np.where(usable, diag[:, j], 1.0), w[:, j])
            delta = np.maximum(delta, np.abs(new - w[:, j]))
            w[:, j] = new
        found[left] = w
        done = delta <= tol * 1e-3
        if sweep % 5 == 4 or (delta <= tol).any():
            exact, good = _enet_active_set(A, c, l1, l2, w)
            found[left[good]] = exact[good]
            done |= good
        if done.any():
            stay = ~done
            left, A, c, l1, l2, w, diag = left[stay], A[stay], c[stay], l1[stay], l2[stay], w[stay], diag[stay]
            if not len(left):
                break
    return my - (mx * found).sum(axis=1), found


def _enet_active_set(A, c, l1, l2, w):
    """The minimisers with the signs of w, and for which rows they are the minimisers of all."""
    s, active = np.sign(w), w != 0
    eye = np.eye(w.shape[1])
    M = A * active[:, :, None] * active[:, None] + eye * np.where(active, l2[:, None], 1.0)[:, None]
    right = np.where(active, c - l1[:, None] * s, 0.0)
    try:
        out = np.linalg.solve(M, right[:, :, None])[:, :, 0]
    except np.linalg.LinAlgError:  # one of them is singular
        if len(w) == 1:
            return w, np.array([False])
        parts = [_enet_active_set(*[x[i:i + 1] for x in (A, c, l1, l2, w)]) for i in range(len(w))]
        return np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])
    gradient = np.abs(c - (A * out[:, None]).sum(axis=2))
    good = np.where(active, np.sign(out) == s, gradient <= l1[:, None] * (1 + 1e-9) + 1e-15).all(axis=1)
    return out, good


def _sse(G, b0, w):
    theta = np.concatenate([b0[:, None], w, np.full((len(w), 1), -1.0)], axis=1)
    return np.einsum("ri,rij,rj->r", theta, G, theta)


LINEAR_SCHEMA = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("mode", T.StringType()),
    T.StructField("train_len", T.LongType()),
    T.StructField("model", T.StringType()),
    T.StructField("alpha", T.DoubleType()),
    T.StructField("l1_ratio", T.DoubleType()),
    T.StructField("intercept", T.DoubleType()),
    T.StructField("coef", T.ArrayType(T.DoubleType())),
    T.StructField("coef_full", T.ArrayType(T.DoubleType())),
    T.StructField("cv_mse", T.DoubleType()),
])


def _fit_family(grams: np.ndarray, family: str) -> tuple[np.ndarray, ...]:
    """alpha, l1_ratio, intercept, weights and cv_mse per row of ``grams``: CV over the family's grid, then a refit on all blocks."""
    ratios = {"ridge": [np.nan], "lasso": [1.0], "elasticnet": L1_RATIOS}[family]
    grid = np.array([(a, r) for a in ALPHAS for r in ratios])

    def fit(G, alpha, ratio):
        return _ridge(G, alpha) if family == "ridge" else _enet(G, alpha, ratio)

    train = np.cumsum(grams, axis=1)
    mse = np.array([np.mean([_sse(grams[:, k + 1], *fit(train[:, k], a, r)) / grams[:, k + 1, 0, 0] for k in range(3)], axis=0) for a, r in grid])
    best = np.argmin(np.where(np.isnan(mse), np.inf, mse), axis=0)
    alpha, ratio = grid[best].T
    return alpha, ratio, *fit(train[:, 3], alpha, ratio), mse[best, np.arange(len(best))]


def _linear_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns, k = [f.name for f in LINEAR_SCHEMA.fields], len(LIN_Z)
    for batch in batches:
        rows = []
        if len(batch):
            grams = _symmetric(np.stack(batch["grams"].to_numpy()).reshape(len(batch), 4, -1), k)
            whole = (grams[:, :, 0, 0] > 0).all(axis=1)
            batch, grams = batch[whole], grams[whole]
        if len(batch):
            keep = [np.concatenate([np.ones(LAGS, bool), p]) for p in batch["present"]]
            for family in ("ridge", "lasso", "elasticnet"):
                for symbol, mode, size, has, a, ratio, b0, w, mse in zip(batch["symbol"], batch["mode"], batch["train_len"], keep, *_fit_family(grams, family)):
                    rows.append((symbol, mode, size, family, a, None if family == "ridge" else ratio, b0, w[has], w, mse))
        yield pd.DataFrame(rows, columns=columns)


def linear_fits(sums: DataFrame, st: DataFrame, eligibility: DataFrame) -> DataFrame:
    """Ridge, lasso and elastic-net fits for every eligible (symbol, horizon, stage), from ``training_sums``.

    The final stage (all returns) is cross-validated and refitted the same
    way on all design rows.
    """
    eligible = st.join(eligibility.filter(F.col("linear_ok")).select("symbol", "horizon_id"), ["symbol", "horizon_id"], "left_semi")
    rows = sums.select("symbol", "mode", "train_len", "grams", "present").join(eligible.select("symbol", "mode", "train_len").distinct(), ["symbol", "mode", "train_len"])
    return by_stage(spread(rows, "symbol", "mode", "train_len").mapInPandas(_linear_batches, LINEAR_SCHEMA), eligible)


def linear_forecast(fits: DataFrame, features: DataFrame, st: DataFrame) -> DataFrame:
    """Recursive forecasts: each prediction becomes lag_1 of the next step.

    The recursion runs in the JVM as an ``aggregate`` over steps 1..H. It
    starts from the last five training returns and holds the last training
    feature row constant.
    """
    w = Window.partitionBy("symbol", "mode").orderBy("pos")
    f = features.select("symbol", "mode", "pos",
                        F.array(*[F.lag("log_return", i).over(w) for i in range(0, LAGS)]).alias("lags0"),
                        F.array(*[F.coalesce(F.col(c), F.lit(0.0)) for c in FEATURES]).alias("x"))
    last = f.join(st.select("symbol", "mode", "horizon_id", "stage", "H",
                            (F.col("train_len") - 1).alias("pos")), ["symbol", "mode", "pos"])
    # Few bytes, but much work: dealt over all tasks.
    j = spread(fits.join(last.drop("mode", "pos"), ["symbol", "horizon_id", "stage"]), "symbol", "horizon_id", "stage", "model")
    coef = F.col("coef_full")
    feat_part = F.aggregate(F.zip_with(F.slice(coef, LAGS + 1, len(FEATURES)), F.col("x"), lambda a, b: a * b),
                            F.lit(0.0), lambda acc, v: acc + v)
    j = j.withColumn("_fx", F.col("intercept") + feat_part)

    def step(acc, _k):
        pred = acc["fx"] + F.aggregate(
            F.zip_with(F.slice(coef, 1, LAGS), acc["lags"], lambda a, b: a * b), F.lit(0.0), lambda s, v: s + v)
        return F.struct(
            acc["fx"].alias("fx"),
            F.concat(F.array(pred), F.slice(acc["lags"], 1, LAGS - 1)).alias("lags"),
            F.concat(acc["out"], F.array(pred)).alias("out"))

    init = F.struct(F.col("_fx").alias("fx"), F.col("lags0").alias("lags"),
                    F.array().cast("array<double>").alias("out"))
    path = F.aggregate(F.sequence(F.lit(1), F.col("H")), init, step)
    return j.select("symbol", "horizon_id", "stage", "model",
                    F.posexplode(path["out"]).alias("i", "log_return")).select(
        "symbol", "horizon_id", "stage", "model", (F.col("i") + 1).alias("step"), "log_return")
