"""GJR-GARCH(1,1) likelihood and fits of return series, in NumPy.

This is the per-task helper behind the volatility jobs: Spark deals the series
(each bounded by its calendar) over tasks, and a task fits a stack of them at
once. Newton's method with exact derivatives finds the maximum in a few passes
over the returns; one pass also gives the derivatives for every shorter prefix
of a series, which the refits of a backtest use.

Constraints (omega > 0, alpha >= 0, alpha + gamma >= 0, beta >= 0,
alpha + beta + gamma/2 <= 1, 2.05 <= nu <= 500) are built into smooth
reparameterisations. A series where Newton's method does not settle gets a
Nelder-Mead search.
"""

from __future__ import annotations

import math

import numpy as np

BACKCAST_DECAY = 0.94
BACKCAST_ROWS = 75
NU_MIN, NU_MAX = 2.05, 500.0


def backcast(e2: np.ndarray) -> float:
    """0.94-weighted mean of the first 75 squared residuals."""
    k = min(BACKCAST_ROWS, len(e2))
    w = BACKCAST_DECAY ** np.arange(k)
    return float(np.sum(w * e2[:k]) / np.sum(w))


def linear_recurrence(c: np.ndarray, beta: float, h_prev: float) -> np.ndarray:
    """h[t] = c[t] + beta * h[t-1] for all t, with h[-1] = h_prev."""
    b = c.astype(float).copy()
    if len(b) == 0:
        return b
    b[0] += beta * h_prev
    a = np.full(len(b), beta)
    d = 1
    while d < len(b):
        # The right-hand sides are evaluated into temporaries before the
        # in-place update, so every step reads the previous level's values.
        b[d:] += a[d:] * b[:-d]
        a[d:] = a[d:] * a[:-d]
        d *= 2
    return b


def variance_path(e: np.ndarray, omega: float, alpha: float, gamma: float, beta: float) -> np.ndarray:
    """Conditional variances h[0..n-1]; h[0] is the backcast."""
    e2 = e * e
    h0 = backcast(e2)
    if len(e) == 1:
        return np.array([h0])
    c = omega + (alpha + gamma * (e[:-1] < 0)) * e2[:-1]
    return np.concatenate([[h0], linear_recurrence(c, beta, h0)])


def _sigmoid(x):
    return 1.0 / (1.0 + math.exp(-x)) if x > -700 else 0.0


def _logit(p):
    p = min(max(p, 1e-12), 1 - 1e-12)
    return math.log(p / (1 - p))


def unpack(theta, scale: float, student: bool, asym: bool):
    """Map an unconstrained vector to (mu, omega, alpha, gamma, beta, nu)."""
    mu = theta[0]
    omega = scale * math.exp(min(theta[1], 700.0))
    pers = _sigmoid(theta[2])
    q = pers * _sigmoid(theta[3])
    beta = pers - q
    if asym:
        alpha = 2 * q * _sigmoid(theta[4])
        gamma = 2 * (q - alpha)
    else:
        alpha, gamma = q, 0.0
    nu = NU_MIN + (NU_MAX - NU_MIN) * _sigmoid(theta[-1]) if student else None
    return mu, omega, alpha, gamma, beta, nu


def pack(mu, omega, alpha, gamma, beta, nu, scale, student, asym):
    q = alpha + gamma / 2
    pers = min(max(q + beta, 1e-6), 1 - 1e-6)
    th = [mu, math.log(max(omega, 1e-12) / scale), _logit(pers), _logit(q / pers if pers > 0 else 0.5)]
    if asym:
        th.append(_logit(alpha / (2 * q) if q > 0 else 0.5))
    if student:
        th.append(_logit((nu - NU_MIN) / (NU_MAX - NU_MIN)))
    return np.array(th)


def negloglik(params, r: np.ndarray) -> float:
    mu, omega, alpha, gamma, beta, nu = params
    e = r - mu
    h = variance_path(e, omega, alpha, gamma, beta)
    if not np.all(np.isfinite(h)) or np.any(h <= 0):
        return math.inf
    if nu is None:
        ll = -0.5 * (math.log(2 * math.pi) * len(r) + np.sum(np.log(h)) + np.sum(e * e / h))
    else:
        const = math.lgamma((nu + 1) / 2) - math.lgamma(nu / 2) - 0.5 * math.log(math.pi * (nu - 2))
        ll = len(r) * const - 0.5 * np.sum(np.log(h)) - (nu + 1) / 2 * np.sum(np.log1p(e * e / (h * (nu - 2))))
    return -float(ll) if np.isfinite(ll) else math.inf


def nelder_mead(f, x0, step=0.5, max_evals=3000, ftol=1e-9, xtol=1e-7):
    """Plain Nelder-Mead minimiser (reflection 1, expansion 2, contraction 1/2)."""
    k = len(x0)
    pts = [np.asarray(x0, float)]
    for i in range(k):
        p = pts[0].copy()
        p[i] += step
        pts.append(p)
    vals = [f(p) for p in pts]
    evals = k + 1
    while evals < max_evals:
        order = np.argsort(vals)
        pts = [pts[i] for i in order]
        vals = [vals[i] for i in order]
        spread = max(np.max(np.abs(p - pts[0])) for p in pts[1:])
        if np.isfinite(vals[-1]) and abs(vals[-1] - vals[0]) <= ftol * (abs(vals[0]) + 1e-12) and spread <= xtol:
            break
        centroid = np.mean(pts[:-1], axis=0)
        xr = centroid + (centroid - pts[-1])
        fr = f(xr)
        evals += 1
        if fr < vals[0]:
            xe = centroid + 2 * (centroid - pts[-1])
            fe = f(xe)
            evals += 1
            pts[-1], vals[-1] = (xe, fe) if fe < fr else (xr, fr)
        elif fr < vals[-2]:
            pts[-1], vals[-1] = xr, fr
        else:
            if fr < vals[-1]:
                xc = centroid + 0.5 * (xr - centroid)
            else:
                xc = centroid + 0.5 * (pts[-1] - centroid)
            fc = f(xc)
            evals += 1
            if fc < min(fr, vals[-1]):
                pts[-1], vals[-1] = xc, fc
            else:
                for i in range(1, k + 1):
                    pts[i] = pts[0] + 0.5 * (pts[i] - pts[0])
                    vals[i] = f(pts[i])
                evals += k
    i = int(np.argmin(vals))
    return pts[i], vals[i]


def fit(r: np.ndarray, student: bool = True, asym: bool = True, restarts: int = 1):
    """Maximum-likelihood GJR-GARCH(1,1) (or GARCH(1,1) when not ``asym``) by simplex search.

    Returns (mu, omega, alpha, gamma, beta, nu, negloglik) or None.
    """
    r = np.asarray(r, float)
    if len(r) < 10 or not np.all(np.isfinite(r)):
        return None
    var = float(np.var(r))
    if var <= 0:
        return None
    x0 = pack(float(np.mean(r)), 0.05 * var, 0.05 if asym else 0.08, 0.04 if asym else 0.0,
              0.88, 8.0, var, student, asym)

    def f(th):
        return negloglik(unpack(th, var, student, asym), r)

    x, v = nelder_mead(f, x0, step=0.5)
    for _ in range(restarts):
        x, v = nelder_mead(f, x, step=0.05)
    if not np.isfinite(v):
        return None
    return (*unpack(x, var, student, asym), v)


def fit_with_fallback(r: np.ndarray):
    """GJR-GARCH with Student-t errors, else Gaussian GARCH(1,1); with its label.

    Where neither can be fitted, as with fewer than 10 returns, the variance is
    constant: the returns' own, with alpha, gamma and beta 0.
    """
    r = np.asarray(r, float)
    return labelled(r, fit_many([r])[0])


def labelled(r: np.ndarray, found):
    """A result of ``fit_many`` with its label, or the fallback where there is none."""
    for label, student in (("GJR-GARCH(1,1)-t", True), ("GARCH(1,1)", False)):
        try:
            found = found or fit(r, student, student)
        except (FloatingPointError, ValueError, OverflowError):
            found = None
        if found is not None:
            return label, found
    var = float(np.var(r)) if len(r) else 0.0
    if var > 0 and math.isfinite(var):
        return "constant variance", (float(np.mean(r)), var, 0.0, 0.0, 0.0, None, len(r) / 2 * (math.log(2 * math.pi * var) + 1))
    return None, None


def forecast_sum(params, e_last: float, h_last: float, days: int) -> float:
    """Sum of expected variances over days 1..days, each floored at 0."""
    _, omega, alpha, gamma, beta, _ = params
    p = alpha + beta + gamma / 2
    v = omega + (alpha + gamma * (e_last < 0)) * e_last * e_last + beta * h_last
    total = 0.0
    for _ in range(days):
        total += max(v, 0.0)
        v = omega + p * v
    return total


# ---------------------------------------------------------------------------
# Many fits at once: Newton's method with exact derivatives.

#: Fits that one evaluation handles together.
STACK = 128
#: Returns of each fit that are worked on at a time, to stay in the processor's cache.
PIECE = 64
#: Consecutive origins that share the derivatives of one evaluation.
SHARED = 8
#: A Newton step that expects less than half of this gain in log-likelihood ends at the optimum, to some 1e-5.
SHORT_STEP = 3e-3
#: Starts of a first fit: omega as a share of the variance, alpha, gamma, beta and nu.
STARTS = [(0.05, 0.05, 0.04, 0.88, 8.0), (0.3, 0.1, 0.05, 0.5, 8.0)]
#: Position of (i, j) in the upper triangle of a 6 x 6 matrix, row by row.
_PAIRS = [(i, j) for i in range(6) for j in range(i, 6)]


def _natural(theta: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(mu, omega, a, b, beta, nu) per row with first and second derivatives by theta.

    a = alpha weighs squares of positive residuals and b = alpha + gamma those
    of negative ones; a/2, b/2, beta and the rest up to 1 are shares of one.
    """
    k = len(theta)
    first, second = np.zeros((k, 6, 6)), np.zeros((k, 6, 6, 6))
    x = theta[:, 2:5]
    top = np.maximum(x.max(axis=1, keepdims=True), 0.0)
    share = np.exp(x - top)
    share /= share.sum(axis=1, keepdims=True) + np.exp(-top)
    omega, s = np.exp(theta[:, 1]), 1 / (1 + np.exp(-theta[:, 5]))
    size = np.array([2.0, 2.0, 1.0])
    less = np.eye(3)[None] - share[:, None, :]
    first[:, 0, 0], first[:, 1, 1], second[:, 1, 1, 1] = 1.0, omega, omega
    first[:, 2:5, 2:5] = size[:, None] * share[:, :, None] * less
    cross = share[:, :, None] * less
    second[:, 2:5, 2:5, 2:5] = size[:, None, None] * share[:, :, None, None] * (less[:, :, :, None] * less[:, :, None, :] - cross[:, None])
    first[:, 5, 5] = (NU_MAX - NU_MIN) * s * (1 - s)
    second[:, 5, 5, 5] = first[:, 5, 5] * (1 - 2 * s)
    return np.column_stack([theta[:, 0], omega, size * share, NU_MIN + (NU_MAX - NU_MIN) * s]), first, second


def _theta(params, sd: float) -> np.ndarray:
    """The unconstrained vector of (mu, omega, alpha, gamma, beta, nu), for returns divided by ``sd``."""
    mu, omega, alpha, gamma, beta, nu = params
    shares = np.maximum([alpha / 2, (alpha + gamma) / 2, beta, 1 - alpha - gamma / 2 - beta], 1e-8)
    return np.array([mu / sd, math.log(max(omega / sd ** 2, 1e-9)), *np.log(shares[:3] / shares[3]), _logit((nu - NU_MIN) / (NU_MAX - NU_MIN))])


def _density_constant(nu: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Log constant of the standardised Student-t density with two derivatives by nu."""
    step = 1e-4 * nu
    low, at, high = (np.array([math.lgamma((v + 1) / 2) - math.lgamma(v / 2) for v in x]) for x in (nu - step, nu, nu + step))
    return (at - 0.5 * np.log(np.pi * (nu - 2)), (high - low) / (2 * step) - 0.5 / (nu - 2),
            (high - 2 * at + low) / step ** 2 + 0.5 / (nu - 2) ** 2)


def _derivatives(theta: np.ndarray, r: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Negative log-likelihood, gradient and Hessian of r[:ends[i, j], i] at theta[i], for every i and j.

    The variance and all its derivatives follow one recurrence, x[t] = beta
    x[t-1] + source, in which a derivative by beta has the variable itself as
    its source. Running sums over time serve all ends of a column.
    """
    natural, first, second = _natural(theta)
    mu, omega, a, b, beta, nu = natural.T
    rows, k = r.shape
    v, c = nu - 2, nu + 1
    constant = _density_constant(nu)
    bent = {(0, 0): 11, (0, 2): 12, (0, 3): 13, (0, 4): 6, (1, 4): 7, (2, 4): 8, (3, 4): 9, (4, 4): 10}
    # h; by mu, omega, a, b, beta; then by beta and each of these (half of the last), by mu twice, by mu and a, by mu and b.
    x, out, carried = np.zeros((PIECE + 1, 14, k)), np.zeros((PIECE, 28, k)), np.empty((14, k))
    seed = BACKCAST_DECAY ** np.arange(BACKCAST_ROWS)[:, None] * (np.arange(BACKCAST_ROWS)[:, None] < ends.min(axis=1))
    seed = seed[:rows] / seed[:rows].sum(axis=0)
    e = r[:len(seed)] - mu
    x[0, 0], x[0, 1], x[0, 11] = (seed * e * e).sum(axis=0), -2 * (seed * e).sum(axis=0), 2.0
    sums, total = np.zeros((k, ends.shape[1], 28)), np.zeros((28, k))
    for start in range(0, rows, PIECE):
        e = r[start:start + PIECE] - mu
        n, up, e2 = len(e), e >= 0, e * e
        weight = np.where(up, a, b)
        if start:
            x[0] = x[PIECE]
        x[1:, 5:11] = 0
        x[1:n + 1, 0] = omega + weight * e2
        x[1:n + 1, 1] = -2 * weight * e
        x[1:n + 1, 2] = 1.0
        x[1:n + 1, 3] = up * e2
        x[1:n + 1, 4] = e2 - x[1:n + 1, 3]
        x[1:n + 1, 11] = 2 * weight
        x[1:n + 1, 12] = -2 * up * e
        x[1:n + 1, 13] = -2 * e - x[1:n + 1, 12]
        for before, now in zip(x[:n], x[1:n + 1]):
            np.multiply(before, beta, out=carried)
            now += carried
            now[5:11] += before[:6]
        by, piece = x[:n], out[:n]
        h = by[:, 0]
        m = h * v + e2
        w = e2 / m
        cw = c * w
        by_h = (1 - cw) / (2 * h)
        by_hh = (cw * (2 - w) - 1) / (2 * h * h)
        by_e = c * e / m
        by_eh = -by_e * v / m
        by_hn = (cw * (1 - w) / v - w) / (2 * h)
        log_d = -np.log1p(-w)
        piece[:, 0] = 0.5 * np.log(h) + c / 2 * log_d - constant[0]
        np.multiply(by_h[:, None], by[:, 1:6], out=piece[:, 1:6])
        piece[:, 1] -= by_e
        piece[:, 6] = 0.5 * log_d - cw / (2 * v) - constant[1]
        scaled = by_hh[:, None] * by[:, 1:6]
        for at, (i, j) in enumerate(_PAIRS, 7):
            if j < 5:
                np.multiply(scaled[:, i], by[:, 1 + j], out=piece[:, at])
                if (i, j) in bent:
                    piece[:, at] += by_h * by[:, bent[i, j]] * (2 if i == 4 else 1)
                if i == 0:
                    piece[:, at] -= by_eh * by[:, 1 + j] * (2 if j == 0 else 1)
            elif i < 5:
                np.multiply(by_hn, by[:, 1 + i], out=piece[:, at])
        piece[:, 7] += c * (1 - 2 * w) / m
        piece[:, 12] -= e / m - by_e * h / m
        piece[:, 27] = cw * (2 - w) / (2 * v * v) - w / v - constant[2]
        column, which = np.nonzero((ends > start) & (ends <= start + n))
        if len(column):
            np.cumsum(piece, axis=0, out=piece)
            sums[column, which] = total.T[column] + piece[ends[column, which] - start - 1, :, column]
            total += piece[-1]
        else:
            total += piece.sum(axis=0)
    g = sums[..., 1:7]
    hessian = np.zeros((*g.shape, 6))
    i, j = np.array(_PAIRS).T
    hessian[..., i, j] = hessian[..., j, i] = sums[..., 7:]
    hessian = first.transpose(0, 2, 1)[:, None] @ hessian @ first[:, None] + np.einsum("kmp,kpij->kmij", g, second)
    return sums[..., 0], np.einsum("kmp,kpi->kmi", g, first), hessian


def _newton_step(g: np.ndarray, hessian: np.ndarray, damping: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Downhill steps of bounded length, and twice the gain that each expects."""
    values, vectors = np.linalg.eigh(hessian)
    along = (g[..., None, :] @ vectors)[..., 0, :]
    size = np.abs(values) + 1e-9 + damping[..., None]
    step = -(vectors @ (along / size)[..., None])[..., 0]
    return step / np.maximum(np.abs(step).max(axis=-1, keepdims=True) / 2, 1), (along ** 2 / size).sum(axis=-1)


def _bounded(theta: np.ndarray) -> np.ndarray:
    return np.clip(theta, [-np.inf, -25, -20, -20, -20, -20], [np.inf, 25, 20, 20, 20, 20])


def _descend(theta: np.ndarray, r: np.ndarray, ends: np.ndarray, tol: float = 1e-6, max_steps: int = 150) -> tuple[np.ndarray, np.ndarray]:
    """Newton's method for every column r[:ends[i], i] from theta[i]; the value is infinite where it does not settle."""
    theta, value = theta.copy(), np.full(len(theta), np.inf)
    left, damping = np.arange(len(theta)), np.zeros(len(theta))
    f, g, hessian = (x[:, 0] for x in _derivatives(theta, r, ends[:, None]))
    for _ in range(max_steps):
        good = np.isfinite(f) & np.isfinite(g).all(axis=1) & np.isfinite(hessian).all(axis=(1, 2))
        left, f, g, hessian, damping = left[good], f[good], g[good], hessian[good], damping[good]
        step, gain = _newton_step(g, hessian, damping)
        # A step this short ends within rounding of the optimum. Damping that grew this far finds no lower point.
        done = ((gain < tol) & (damping == 0)) | (damping > 1e9)
        value[left[done]] = f[done]
        theta[left[done]] = _bounded(theta[left[done]] + np.where(damping[done] > 0, 0.0, 1.0)[:, None] * step[done])
        left, f, g, hessian, damping, step = (x[~done] for x in (left, f, g, hessian, damping, step))
        if not len(left):
            break
        trial = _bounded(theta[left] + step)
        with np.errstate(all="ignore"):
            new = [x[:, 0] for x in _derivatives(trial, r[:ends[left].max(), left], ends[left, None])]
        lower = new[0] <= f + 1e-11 * np.abs(f)
        theta[left[lower]] = trial[lower]
        f, g, hessian = (np.where(lower.reshape(-1, *[1] * (x.ndim - 1)), x, y) for x, y in zip(new, (f, g, hessian)))
        damping = np.where(lower, np.where(damping > 1e-2, damping / 8, 0.0), np.maximum(damping * 8, 1e-1))
    return theta, value


def _stacks(ends: np.ndarray):
    """Fits in groups of STACK of similar length."""
    order = np.argsort(ends, kind="stable")
    return [order[i:i + STACK] for i in range(0, len(order), STACK)]


def _columns(series: list, ends: np.ndarray, sd: np.ndarray) -> np.ndarray:
    out = np.zeros((int(ends.max()), len(series)))
    for i, (r, end, size) in enumerate(zip(series, ends, sd)):
        out[:end, i] = r[:end] / size
    return out


def _settle(theta: np.ndarray, series: list, ends: np.ndarray, sd: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``_descend`` for any number of fits of series[i][:ends[i]] / sd[i]."""
    theta, value = theta.copy(), np.full(len(theta), np.inf)
    for at in _stacks(ends):
        with np.errstate(all="ignore"):
            theta[at], value[at] = _descend(theta[at], _columns([series[i] for i in at], ends[at], sd[at]), ends[at])
    return theta, value


def _results(theta: np.ndarray, value: np.ndarray, ends: np.ndarray, sd: np.ndarray) -> list:
    """(mu, omega, alpha, gamma, beta, nu, negloglik) of the returns themselves per fit, or None."""
    p = _natural(theta)[0]
    rows = np.column_stack([p[:, 0] * sd, p[:, 1] * sd ** 2, p[:, 2], p[:, 3] - p[:, 2], p[:, 4], p[:, 5], value + ends * np.log(sd)])
    return [tuple(row) if np.isfinite(row).all() else None for row in rows.tolist()]


def fit_many(series: list) -> list:
    """Student-t GJR-GARCH fits of many series, each the better one of two starts; None where a fit fails."""
    out = [None] * len(series)
    usable = [i for i, r in enumerate(series) if len(r) >= 10 and np.all(np.isfinite(r)) and np.var(r) > 0]
    if not usable:
        return out
    chosen = [series[i] for i in usable]
    ends, sd = np.array([len(r) for r in chosen]), np.array([np.std(r) for r in chosen])
    tries = []
    for start in STARTS:
        theta = np.array([_theta((np.mean(r), start[0] * s * s, *start[1:]), s) for r, s in zip(chosen, sd)])
        tries.append(_settle(theta, chosen, ends, sd))
    best = np.argmin([value for _, value in tries], axis=0)
    theta, value = (np.stack(x)[best, np.arange(len(best))] for x in zip(*tries))
    for i, result in zip(usable, _results(theta, value, ends, sd)):
        out[i] = result
    return out


def fit_prefixes(r: np.ndarray, ends: np.ndarray, start) -> list:
    """Student-t GJR-GARCH fits of every prefix r[:ends[i]], each from ``start``."""
    r, ends = np.asarray(r, float), np.asarray(ends, int)
    sd = np.array([np.std(r[:end]) for end in ends])
    theta, value = _settle(np.array([_theta(start[:6], s) for s in sd]), [r] * len(ends), ends, sd)
    return _results(theta, value, ends, sd)


def fit_origins_many(jobs: list) -> list:
    """Per job (r, ends, start), Student-t GJR-GARCH fits of the prefixes r[:ends[i]], with ends ascending.

    Every SHARED-th prefix is fitted from ``start``. The derivatives at its
    optimum, summed up to the ends of the prefixes after it, give a Newton step
    to theirs; where that step is long, the prefix gets a fit of its own from there.
    No fit sees returns after its end, nor starts from a fit that did.
    """
    lead = [(job, at) for job, (_, ends, _) in enumerate(jobs) for at in range(0, len(ends), SHARED)]
    out = [[None] * len(ends) for _, ends, _ in jobs]
    if not lead:
        return out
    series = [np.asarray(jobs[job][0], float) for job, _ in lead]
    ends = np.array([jobs[job][1][at] for job, at in lead])
    sd = np.array([np.std(r[:end]) for r, end in zip(series, ends)])
    theta, value = _settle(np.array([_theta(jobs[job][2][:6], s) for (job, _), s in zip(lead, sd)]), series, ends, sd)
    again = []
    for stack in _stacks(ends):
        stack = stack[np.isfinite(value[stack])]
        if not len(stack):
            continue
        owned = [jobs[lead[i][0]][1][lead[i][1]:lead[i][1] + SHARED] for i in stack]
        many = np.array([np.pad(x, (0, SHARED - len(x)), mode="edge") for x in owned])
        with np.errstate(all="ignore"):
            f, g, hessian = _derivatives(theta[stack], _columns([series[i] for i in stack], many[:, -1], sd[stack]), many)
        f = np.where(np.isfinite(g).all(axis=-1) & np.isfinite(hessian).all(axis=(-1, -2)), f, np.inf)
        step, gain = _newton_step(np.nan_to_num(g), np.nan_to_num(hessian), np.zeros(f.shape))
        moved = _bounded(theta[stack][:, None] + step)
        for row, i in enumerate(stack):
            job, at = lead[i]
            n = len(owned[row])
            found = _results(moved[row, :n], f[row, :n] - gain[row, :n] / 2, owned[row], np.full(n, sd[i]))
            for k, result in enumerate(found):
                if result is not None and gain[row, k] < SHORT_STEP:
                    out[job][at + k] = result
                else:
                    again.append((job, at + k, i, moved[row, k]))
    if again:
        of = np.array([i for _, _, i, _ in again])
        ends = np.array([jobs[job][1][at] for job, at, _, _ in again])
        found = _results(*_settle(np.array([x for *_, x in again]), [series[i] for i in of], ends, sd[of]), ends, sd[of])
        for (job, at, *_), result in zip(again, found):
            out[job][at] = result
    return out


def fit_origins(r: np.ndarray, ends: np.ndarray, start) -> list:
    """``fit_origins_many`` for one series."""
    return fit_origins_many([(r, np.asarray(ends, int), start)])[0]


def last_state(fits: list, series: list, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Residual and variance at the last return of series[i][:ends[i]] under the parameters fits[i]."""
    residual, variance = np.zeros(len(fits)), np.zeros(len(fits))
    for at in _stacks(ends):
        mu, omega, alpha, gamma, beta = np.array([fits[i][:5] for i in at]).T
        e = _columns([series[i] for i in at], ends[at], np.ones(len(at))) - mu
        h = omega + (alpha + gamma * (e < 0)) * e * e
        h = np.vstack([[backcast(e[:end, i] ** 2) for i, end in enumerate(ends[at])], h[:-1]])
        for before, now in zip(h[:-1], h[1:]):
            now += beta * before
        residual[at], variance[at] = e[ends[at] - 1, np.arange(len(at))], h[ends[at] - 1, np.arange(len(at))]
    return residual, variance
