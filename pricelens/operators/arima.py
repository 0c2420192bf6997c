"""Non-seasonal ARIMA models of monthly returns, chosen by AIC.

Running window sums of lagged products along each series hold, at row L - 1,
all that a training extent of L returns needs: its autocovariances and its
KPSS statistic. Every candidate order is one row, fitted from those
autocovariances by two linear regressions: a long autoregression gives the
innovations, and the returns are then regressed on their own lags and on the
innovations' lags. The lowest AIC of an extent wins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import spread

#: Highest number of autoregressive and of moving-average terms, and of both together.
MAX_TERMS = 5
MAX_DIFFERENCES = 2
#: Highest order of the autoregression that gives the innovations.
LONG_ORDER = 12
LAGS = LONG_ORDER + MAX_TERMS
#: KPSS statistic above which a level series counts as not stationary at 5 %.
KPSS_LIMIT = 0.463
#: Models that move through time together.
STACK = 1024

CANDIDATES = [(p, q) for p in range(MAX_TERMS + 1) for q in range(MAX_TERMS + 1 - p)]
FIT_SCHEMA = ("symbol string, train_len long, p int, d int, q int, intercept double, ar array<double>, ma array<double>, "
              "mean double, sigma2 double, aic double")


def lag_sums(features: DataFrame, st: DataFrame) -> DataFrame:
    """Per (symbol, train_len, d): the d-times differenced extent's length, sum, autocovariance sums and KPSS statistic.

    ``covariance`` holds lags 0..LAGS about the mean, ``about_zero`` the same
    about 0, both divided by the length.
    """
    r, order = F.col("log_return"), Window.partitionBy("symbol").orderBy("pos")
    one, two = F.lag(r).over(order), F.lag(r, 2).over(order)
    rows = features.where("mode = 'M'").select("symbol", "pos", F.array(r, r - one, r - 2 * one + two).alias("forms"))
    rows = rows.select("symbol", "pos", F.posexplode("forms").alias("d", "w")).where("w is not null")
    order = Window.partitionBy("symbol", "d").orderBy("pos")
    so_far, whole = order.rowsBetween(Window.unboundedPreceding, 0), order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rows = rows.select("*", F.count("w").over(so_far).alias("n"), F.sum("w").over(so_far).alias("total"),
                       *[F.coalesce(F.lag("w", k).over(order), F.lit(0.0)).alias(f"w{k}") for k in range(LAGS + 1)],
                       F.slice(F.collect_list("w").over(whole), 1, LAGS).alias("head"))
    rows = rows.select("symbol", "d", "pos", "n", "total", "head", F.array(*[f"w{k}" for k in range(LAGS)]).alias("tail"),
                       F.array(*[F.sum(F.col("w") * F.col(f"w{k}")).over(so_far) for k in range(LAGS + 1)]).alias("products"),
                       F.sum(F.col("total") * F.col("total")).over(so_far).alias("squares"), F.sum(F.col("n") * F.col("total")).over(so_far).alias("ramp"))
    extents = st.where("mode = 'M'").select("symbol", "train_len").distinct()
    rows = rows.withColumn("train_len", (F.col("pos") + 1).cast("long")).join(extents, ["symbol", "train_len"])

    n, mean = F.col("n").cast("double"), F.col("total") / F.col("n")

    def edge(values: str, k: Column) -> Column:
        return F.aggregate(F.slice(values, F.lit(1), k), F.lit(0.0), lambda s, x: s + x)

    def about_mean(product: Column, k: Column) -> Column:
        used = F.greatest(n - k, F.lit(0.0))
        return F.when(used > 0, (product - mean * (2 * F.col("total") - edge("head", k) - edge("tail", k)) + used * mean * mean) / n).otherwise(0.0)

    rows = rows.withColumn("covariance", F.transform("products", about_mean)).withColumn("about_zero", F.transform("products", lambda x: x / n))
    width = F.floor(3 * F.sqrt(n) / 13)
    long_run = F.aggregate(F.transform("covariance", lambda x, k: F.when(k == 0, x).when(k <= width, 2 * x * (1 - k / (width + 1))).otherwise(0.0)), F.lit(0.0), lambda s, x: s + x)
    partial = F.col("squares") - 2 * mean * F.col("ramp") + mean * mean * n * (n + 1) * (2 * n + 1) / 6
    return rows.select("symbol", "train_len", "d", "n", mean.alias("mean"), "covariance", "about_zero", F.when(long_run > 0, partial / (n * n * long_run)).otherwise(0.0).alias("kpss"))


def choose_differences(sums: DataFrame) -> DataFrame:
    """The least differenced form of each extent that the KPSS test takes for stationary, else the most differenced."""
    calm = (F.col("kpss") <= KPSS_LIMIT) | (F.col("d") == MAX_DIFFERENCES)
    every = F.struct(*sums.columns)
    picked = sums.groupBy("symbol", "train_len").agg(F.coalesce(F.min_by(every, F.when(calm, F.col("d"))), F.max_by(every, "d")).alias("s"))
    return picked.select("s.*")


def _innovation_weights(cov: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Per row, weights a with e[t] = sum a[j] w[t - j], of the autoregression with the lowest AIC (Levinson's recursion)."""
    rows = len(cov)
    phi, error = np.zeros((rows, LONG_ORDER)), cov[:, 0].copy()
    best, best_aic = np.zeros((rows, LONG_ORDER)), n * np.log(np.maximum(error, 1e-300))
    for k in range(1, LONG_ORDER + 1):
        step = (cov[:, k] - (phi[:, :k - 1] * cov[:, k - 1:0:-1]).sum(axis=1)) / np.maximum(error, 1e-300)
        phi[:, :k - 1] -= step[:, None] * phi[:, :k - 1][:, ::-1]
        phi[:, k - 1] = step
        error = error * (1 - step * step)
        aic = n * np.log(np.maximum(error, 1e-300)) + 2 * k
        better = (aic < best_aic) & (k <= n / 4)
        best[better], best_aic[better] = phi[better], aic[better]
    return np.column_stack([np.ones(rows), -best])


def _largest_root(coefficients: np.ndarray) -> np.ndarray:
    """Size of the largest root of x^k - c1 x^(k-1) - ... - ck, per row."""
    k = coefficients.shape[1]
    if not k:
        return np.zeros(len(coefficients))
    companion = np.zeros((len(coefficients), k, k))
    companion[:, 0] = coefficients
    companion[:, np.arange(1, k), np.arange(k - 1)] = 1
    return np.abs(np.linalg.eigvals(companion)).max(axis=1)


def _score(cov: np.ndarray, n: np.ndarray, p: int, q: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Coefficients (p of returns, q of innovations), error variance and whether the model is stable, per row."""
    a = _innovation_weights(cov, n)
    lag = np.arange(LONG_ORDER + 1)

    def returns_with_innovation(i: int, k: int) -> np.ndarray:
        return (a * cov[:, np.abs(k + lag - i)]).sum(axis=1)

    def innovations(i: int, k: int) -> np.ndarray:
        return np.einsum("rj,rl,rjl->r", a, a, cov[:, np.minimum(np.abs(i - k + lag[:, None] - lag[None, :]), LAGS)])

    terms = [("w", i) for i in range(1, p + 1)] + [("e", i) for i in range(1, q + 1)]
    both = np.zeros((len(cov), p + q, p + q))
    own = np.zeros((len(cov), p + q))
    for x, (kind, i) in enumerate(terms):
        own[:, x] = cov[:, i] if kind == "w" else returns_with_innovation(0, i)
        for y, (other, k) in enumerate(terms):
            both[:, x, y] = (cov[:, abs(i - k)] if kind == other == "w" else innovations(i, k) if kind == other else
                             returns_with_innovation(i, k) if kind == "w" else returns_with_innovation(k, i))
    both += np.eye(p + q) * cov[:, :1, None] * 1e-9
    found = np.linalg.solve(both, own[:, :, None])[:, :, 0] if p + q else own
    stable = (_largest_root(found[:, :p]) < 0.99) & (_largest_root(-found[:, p:]) < 0.99)
    return found, cov[:, 0] - (found * own).sum(axis=1), stable


def _fit_candidates(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for (p, q, d), rows in batch.groupby(["p", "q", "d"]):
            n, cov = rows["n"].to_numpy(float), np.stack(rows["cov"].to_numpy())
            flat = cov[:, 0] <= 1e-300
            found, sigma2, stable = _score(np.where(flat[:, None], np.eye(1, LAGS + 1), cov), n, p, q)
            sigma2 = np.where(flat, 0.0, sigma2)
            keep = (stable & (sigma2 > 0) & (n > 2 * (p + q) + 2)) | (flat & (p + q == 0)) | ((p + q == 0) & (n > 0))
            level = rows["mean"].to_numpy() * (1 - found[:, :p].sum(axis=1))
            # Differencing becomes part of the autoregressive terms: phi(B) (1 - B)^d.
            lags = np.column_stack([np.ones(len(rows)), -found[:, :p]])
            for _ in range(d):
                lags = np.column_stack([lags, np.zeros(len(rows))]) - np.column_stack([np.zeros(len(rows)), lags])
            aic = n * np.log(np.maximum(sigma2, 1e-300)) + 2 * (p + q + 1 + rows["centred"].to_numpy())
            out = pd.DataFrame({"symbol": rows["symbol"], "train_len": rows["train_len"], "p": p, "d": d, "q": q, "intercept": level, "ar": list(-lags[:, 1:]),
                                "ma": list(found[:, p:]), "mean": rows["mean"], "sigma2": sigma2, "aic": aic})
            yield out[keep]


def auto_arima_fit(features: DataFrame, st: DataFrame) -> DataFrame:
    """The ARIMA model of every monthly (symbol, horizon, stage), chosen among all candidate orders.

    ``ar`` are the weights of earlier returns with the differencing worked in
    and ``ma`` those of earlier innovations; ``intercept`` completes the
    one-step forecast. Series that are still differenced twice have no mean.
    A series too short for a candidate does without it; a constant mean
    remains for any length.
    """
    chosen = choose_differences(lag_sums(features, st))
    level = F.explode(F.when(F.col("d") < MAX_DIFFERENCES, F.array(F.lit(True), F.lit(False))).otherwise(F.array(F.lit(False)))).alias("centred")
    orders = F.explode(F.array(*[F.struct(F.lit(p).alias("p"), F.lit(q).alias("q")) for p, q in CANDIDATES])).alias("order")
    rows = chosen.select("*", level).select("*", orders).select(
        "symbol", "train_len", "d", "n", "centred", "order.*", F.when(F.col("centred"), F.col("mean")).otherwise(0.0).alias("mean"),
        F.when(F.col("centred"), F.col("covariance")).otherwise(F.col("about_zero")).alias("cov"))
    fits = rows.repartition("symbol", "p", "q").mapInPandas(_fit_candidates, FIT_SCHEMA)
    best = fits.groupBy("symbol", "train_len").agg(F.min_by(F.struct(*fits.columns), F.struct("aic", F.col("p") + F.col("q"), "p", F.abs("mean"))).alias("b")).select("b.*")
    return st.where("mode = 'M'").select("symbol", "horizon_id", "stage", "train_len").join(best, ["symbol", "train_len"])


def _forecast_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Forecasts of many models at once, returns and innovations of each moving through time together."""
    back = MAX_TERMS + MAX_DIFFERENCES

    def padded(values: pd.Series, width: int) -> np.ndarray:
        return np.array([np.pad(np.asarray(x, float), (0, width - len(x))) for x in values])

    for batch in batches:
        for start in range(0, len(batch), STACK):
            rows = batch.iloc[start:start + STACK]
            seen, ahead = rows["series"].str.len().to_numpy(), rows["H"].to_numpy(int)
            ar, ma, level = padded(rows["ar"], back), padded(rows["ma"], MAX_TERMS), rows["intercept"].to_numpy(float)
            first = rows["ar"].str.len().to_numpy()
            # Series end together, so that all forecasts start at the same time.
            longest = int(seen.max())
            series = np.array([np.pad(np.asarray(x, float), (longest - len(x), 0)) for x in rows["series"]])
            r, e, out = np.zeros((len(rows), back)), np.zeros((len(rows), MAX_TERMS)), np.zeros((len(rows), int(ahead.max())))
            for t in range(longest + out.shape[1]):
                value = level + (ar * r).sum(axis=1) + (ma * e).sum(axis=1)
                shock = np.zeros(len(rows))
                if t < longest:
                    shock = np.where(t - (longest - seen) < first, 0.0, series[:, t] - value)
                    value = series[:, t]
                else:
                    out[:, t - longest] = value
                r, e = np.column_stack([value, r[:, :-1]]), np.column_stack([shock, e[:, :-1]])
            yield pd.DataFrame({"symbol": rows["symbol"], "horizon_id": rows["horizon_id"], "stage": rows["stage"], "path": [x[:h] for x, h in zip(out, ahead)]})


def arima_forecast(fits: DataFrame, features: DataFrame, st: DataFrame) -> DataFrame:
    """Forecast log returns of steps 1..H, from each model's walk over its training returns.

    Innovations are 0 until the model has all the returns that it looks back
    on, and in the future.
    """
    series = features.where("mode = 'M'").groupBy("symbol").agg(F.transform(F.array_sort(F.collect_list(F.struct("pos", "log_return"))), lambda x: x["log_return"]).alias("series"))
    j = fits.join(st.select("symbol", "horizon_id", "stage", "H"), ["symbol", "horizon_id", "stage"])
    # Few bytes, but much work: dealt over all tasks.
    j = spread(j.join(series, "symbol").select("symbol", "horizon_id", "stage", "H", "intercept", "ar", "ma", F.slice("series", F.lit(1), F.col("train_len").cast("int")).alias("series")),
               "symbol", "horizon_id", "stage")
    keys = ", ".join(f"{name} {j.schema[name].dataType.simpleString()}" for name in ("symbol", "horizon_id", "stage"))
    paths = j.mapInPandas(_forecast_batches, f"{keys}, path array<double>")
    return paths.select("symbol", "horizon_id", "stage", F.lit("arima").alias("model"), F.posexplode("path").alias("i", "log_return")).select(
        "symbol", "horizon_id", "stage", "model", (F.col("i") + 1).alias("step"), "log_return")
