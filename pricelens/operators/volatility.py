"""Volatility: EWMA and GJR-GARCH forecasts and their rolling backtest.

Returns here are daily log returns in percent, so variances are in percent
squared. Series-level recursions that have no closed form (the GARCH fit and
its in-sample variance) run in pandas: a symbol's daily series holds one row
per trading date, so it is bounded by the calendar span, and the work spreads
across symbols (and, for the rolling backtest, across fixed blocks of
origins). Everything else is JVM-side: EWMA is a windowed fold, forecasts are
closed forms.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import garch as gm
from ..session import spread
from .horizons import small

LAMBDA = 0.94
#: Rows after which the running sum of the EWMA starts afresh.
EWMA_BLOCK = 2000
DEFAULT_WINDOWS = [10, 21, 63, 126, 252]
ORIGIN_BLOCK = 128


def pct_returns(lr: DataFrame) -> DataFrame:
    """Daily log returns times 100 with their position."""
    return lr.filter(F.col("mode") == "D").select(
        "symbol", "date", "pos", (F.col("log_return") * 100).alias("r"))


def ewma_variance(pr: DataFrame, lam: float = LAMBDA, seed_rows: int = 252) -> DataFrame:
    """v[0] = mean of the first min(252, n) r^2; v[i] = lam v[i-1] + (1-lam) r[i-1]^2.

    The recurrence is evaluated in blocks of EWMA_BLOCK rows. Within a block
    it is a running sum of r^2 lam^-offset, which stays in range because the
    offset restarts; a block's start value folds the totals of all blocks
    before it.
    """
    whole = Window.partitionBy("symbol")
    w = Window.partitionBy("symbol").orderBy("pos")
    r2 = F.col("r") * F.col("r")
    base = pr.select("symbol", "date", "pos", r2.alias("r2"),
                     F.avg(F.when(F.col("pos") < seed_rows, r2)).over(whole).alias("_seed"),
                     F.count(F.lit(1)).over(whole).alias("_n"))
    power = lambda exponent: F.pow(F.lit(lam), exponent)
    offset = F.col("pos") % EWMA_BLOCK
    in_block = Window.partitionBy("symbol", "_block").orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)
    base = base.withColumn("_block", F.expr(f"pos div {EWMA_BLOCK}"))
    base = base.withColumn("_run", F.sum(F.col("r2") * power(-offset)).over(in_block))
    total = F.when(offset == EWMA_BLOCK - 1, (1 - lam) * power(offset) * F.col("_run"))
    base = base.withColumn("_totals", F.collect_list(total).over(w.rowsBetween(Window.unboundedPreceding, -1)))
    v0 = F.when(F.col("_n") == 1, F.lit(0.0)).otherwise(F.col("_seed"))
    start = F.aggregate("_totals", v0, lambda v, t: v * F.lit(lam ** EWMA_BLOCK) + t)
    before = F.col("_run") - F.col("r2") * power(-offset)
    v = power(offset) * start + (1 - lam) * power(offset - 1) * before
    return base.select("symbol", "date", "pos", v.alias("ewma_var"))


def backtest_windows(grid: DataFrame) -> list[int]:
    """The default windows plus every distinct override in the horizon table.

    The horizon table is a small request table; its distinct windows are
    read once because each window is a literal frame bound.
    """
    extra = [r[0] for r in grid.select("vol_window").distinct().collect() if r[0] is not None]
    return sorted(set(DEFAULT_WINDOWS) | set(int(x) for x in extra))


def sums_ahead(rows: DataFrame, values: dict[str, Column], sizes: list[int]) -> DataFrame:
    """``rows`` with, as ``{name}_{size}``, each value's sum over a row and the next size - 1 rows; NULL where there are fewer.

    Sums over 2, 4, 8 and more rows come from those over half as many, and a
    window is put together from them, so a long one costs little more than a
    short one. Nothing is subtracted: a window forgets what lies outside it.
    """
    w = Window.partitionBy("symbol").orderBy("pos")
    columns = rows.columns
    rows = rows.select("*", *[F.coalesce(value, F.lit(0.0)).alias(f"_{name}_0") for name, value in values.items()])
    for k in range(1, max(sizes).bit_length()):
        rows = rows.select("*", *[(F.col(f"_{name}_{k - 1}") + F.lead(f"_{name}_{k - 1}", 1 << k - 1).over(w)).alias(f"_{name}_{k}") for name in values])

    def window_sum(name: str, size: int) -> Column:
        total, start = None, 0
        for k in range(size.bit_length()):
            if size >> k & 1:
                piece = F.lead(f"_{name}_{k}", start).over(w) if start else F.col(f"_{name}_{k}")
                total, start = piece if total is None else total + piece, start + (1 << k)
        return total

    return rows.select(*columns, *[window_sum(name, size).alias(f"{name}_{size}") for name in values for size in sizes])


def forward_realized_variance(pr: DataFrame, windows: list[int]) -> DataFrame:
    """sum of r^2 over positions t..t+W-1, for full windows only."""
    b = sums_ahead(pr.select("symbol", "date", "pos", "r"), {"r2": F.col("r") * F.col("r")}, windows)
    sums = [F.struct(F.lit(W).alias("window"), F.col(f"r2_{W}").alias("v")) for W in windows]
    out = b.select("symbol", "date", "pos", F.inline(F.array(*sums)))
    return (out.filter(F.col("v").isNotNull())
            .select("symbol", F.col("window").cast("int").alias("window"), "date", "pos",
                    F.col("v").alias("realized_var")))


def vol_backtest_origins(pr: DataFrame, grid: DataFrame, max_origins: int = 252) -> DataFrame:
    """Origins per (symbol, horizon): the last valid dates past the warm-up.

    With n returns and window W, positions 0..n-W have a realised target.
    Nothing runs with fewer than 30 of them or n <= max(252, 3W); otherwise
    the last min(252, count) valid positions above max(252, 3W) are kept.
    """
    g = small(grid.select("horizon_id", F.col("vol_window").alias("window")))
    n = pr.groupBy("symbol").agg(F.count(F.lit(1)).alias("n"))
    j = pr.select("symbol", "date", "pos").join(n, "symbol").crossJoin(g)
    W = F.col("window")
    valid = F.col("n") - W + 1
    warm = F.greatest(F.lit(252), 3 * W)
    keep = ((valid >= 30) & (F.col("n") > warm) & (F.col("pos") <= F.col("n") - W)
            & (F.col("pos") >= valid - F.least(F.lit(max_origins), valid)) & (F.col("pos") > warm))
    return j.filter(keep).select("symbol", "horizon_id", F.col("window").cast("int").alias("window"),
                                 "date", "pos")


GARCH_SCHEMA = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("label", T.StringType()),
    T.StructField("mu", T.DoubleType()),
    T.StructField("omega", T.DoubleType()),
    T.StructField("alpha", T.DoubleType()),
    T.StructField("gamma", T.DoubleType()),
    T.StructField("beta", T.DoubleType()),
    T.StructField("nu", T.DoubleType()),
    T.StructField("last_resid", T.DoubleType()),
    T.StructField("last_var", T.DoubleType()),
    T.StructField("status", T.StringType()),
])


#: Rows of series that a task fits together.
FITTED_TOGETHER = 128


def _whole_series(pr: DataFrame) -> DataFrame:
    """One row per symbol with its positions and returns in order; a series is bounded by the calendar."""
    rows = F.array_sort(F.collect_list(F.struct("pos", "r")))
    return pr.groupBy("symbol").agg(rows.alias("s")).select("symbol", F.col("s.pos").alias("pos"), F.col("s.r").alias("r"))


def _fit_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for start in range(0, len(batch), FITTED_TOGETHER):
            part, rows = batch.iloc[start:start + FITTED_TOGETHER], []
            series = [np.asarray(r, float) for r in part["r"]]
            for sym, r, found in zip(part["symbol"], series, gm.fit_many(series)):
                label, res = gm.labelled(r, found)
                if res is None:
                    rows.append((sym, None, None, None, None, None, None, None, None, None, "failed"))
                    continue
                mu, omega, alpha, gamma, beta, nu, _ = res
                h = gm.variance_path(r - mu, omega, alpha, gamma, beta)
                rows.append((sym, label, mu, omega, alpha, gamma, beta, nu, float(r[-1] - mu), float(h[-1]), "ok"))
            yield pd.DataFrame(rows, columns=[f.name for f in GARCH_SCHEMA.fields])


def garch_fit(pr: DataFrame) -> DataFrame:
    """GJR-GARCH(1,1)-t per symbol, falling back to Gaussian GARCH(1,1), then to a constant variance."""
    return spread(_whole_series(pr).select("symbol", "r"), "symbol").mapInPandas(_fit_batches, GARCH_SCHEMA)


FITTED_SCHEMA = "symbol string, date date, sigma_annual_pct double"


def _fitted_symbol(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("pos")
    p = pdf.iloc[0]
    e = pdf["r"].to_numpy(float) - p["mu"]
    h = gm.variance_path(e, p["omega"], p["alpha"], p["gamma"], p["beta"])
    return pd.DataFrame({"symbol": pdf["symbol"].to_numpy(), "date": pdf["date"].to_numpy(),
                         "sigma_annual_pct": np.sqrt(252.0 * h)})


def garch_fitted_volatility(pr: DataFrame, fit: DataFrame) -> DataFrame:
    """In-sample annualised volatility sqrt(252 h[t]) from the fitted parameters."""
    ok = fit.filter(F.col("status") == "ok").select("symbol", "mu", "omega", "alpha", "gamma", "beta")
    j = pr.join(ok, "symbol")
    return j.groupBy("symbol").applyInPandas(_fitted_symbol, FITTED_SCHEMA)


def garch_variance_path(fit: DataFrame, pr: DataFrame, grid: DataFrame) -> DataFrame:
    """Expected daily variance for days 1..D with flat-path repair and gap filling."""
    ok = fit.filter(F.col("status") == "ok")
    whole = Window.partitionBy("symbol")
    full252 = F.greatest(F.col("r2_252") - F.col("r_252") * F.col("r_252") / 252, F.lit(0.0)) / 251
    rv = sums_ahead(pr.select("symbol", "pos", "r"), {"r": F.col("r"), "r2": F.col("r") * F.col("r")}, [252])
    rv = rv.select("symbol", "pos", "r", F.count(F.lit(1)).over(whole).alias("n"), F.when(F.col("r2_252").isNotNull(), full252).alias("rv252"),
                   F.row_number().over(Window.partitionBy("symbol").orderBy(F.col("pos").desc())).alias("back"))
    stats = rv.groupBy("symbol").agg(
        F.first("n").alias("n"),
        F.avg("rv252").alias("mean_rv252"),
        F.var_samp("r").alias("var_all"),
        F.var_pop(F.when(F.col("back") <= 252, F.col("r"))).alias("var_last"))
    roll_mean = F.when(F.col("n") >= 252, F.col("mean_rv252")).otherwise(F.col("var_all"))
    g = small(grid.select("horizon_id", "invested_days"))
    j = ok.join(stats, "symbol").crossJoin(g)
    p = F.col("alpha") + F.col("beta") + F.col("gamma") / 2
    v1 = (F.col("omega") + (F.col("alpha") + F.col("gamma") * (F.col("last_resid") < 0).cast("double"))
          * F.col("last_resid") ** 2 + F.col("beta") * F.col("last_var"))
    j = j.select("symbol", "horizon_id", "omega", "last_var", "var_last", p.alias("p"), v1.alias("v1"),
                 roll_mean.alias("roll_mean"),
                 F.explode(F.sequence(F.lit(1), F.col("invested_days"))).alias("day"))
    km1 = (F.col("day") - 1).cast("double")
    pk = F.pow(F.col("p"), km1)
    raw = F.when(F.col("p") == 1, F.col("v1") + km1 * F.col("omega")).otherwise(
        F.col("omega") * (F.lit(1.0) - pk) / (F.lit(1.0) - F.col("p")) + pk * F.col("v1"))
    j = j.withColumn("raw", F.when((~F.isnan(raw)) & (F.abs(raw) != F.lit(float("inf"))), raw))
    wp = Window.partitionBy("symbol", "horizon_id")
    flat = ((F.stddev_pop("raw").over(wp) < 1e-6)
            | (F.max(F.abs(F.col("raw") - F.col("v1"))).over(wp) <= 1e-5 * F.abs(F.col("v1"))))
    pr_ok = (F.col("p") > 0) & (F.col("p") < 1)
    p_rep = F.when(pr_ok, F.col("p")).otherwise(F.lit(0.95))
    u = F.when(F.col("p") < 1, F.col("omega") / (F.lit(1.0) - F.col("p"))).otherwise(F.col("roll_mean"))
    repaired = u + (F.col("last_var") - u) * F.pow(p_rep, km1)
    j = j.withColumn("v", F.when(flat, repaired).otherwise(F.col("raw")))
    j = j.withColumn("v", F.when((~F.isnan("v")) & (F.abs("v") != F.lit(float("inf"))), F.col("v")))
    wo = wp.orderBy("day")
    ffill = F.last("v", ignorenulls=True).over(wo.rowsBetween(Window.unboundedPreceding, 0))
    # Where no earlier day has a value, the first one of all is the next one.
    bfill = F.first("v", ignorenulls=True).over(wo.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    filled = F.coalesce(ffill, bfill, F.col("var_last"))
    return j.select("symbol", "horizon_id", F.col("day").cast("int").alias("day"),
                    F.greatest(filled, F.lit(0.0)).alias("variance"))


BACKTEST_SCHEMA = "symbol string, pos int, fitted boolean, e_last double, h_last double, " \
                  "omega double, alpha double, gamma double, beta double"


def _backtest_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Refit at each origin of every block.

    Every fit sees only returns before its origin. A block starts from one
    fit on the returns before its first origin; the fits of its origins start
    there. A fit that fails falls back to its own cold fit and then to
    Gaussian GARCH. Blocks are fixed ranges of positions, so results do not
    depend on partitioning.
    """
    for batch in batches:
        for start in range(0, len(batch), FITTED_TOGETHER):
            part = batch.iloc[start:start + FITTED_TOGETHER]
            series = [np.asarray(r, float) for r in part["r"]]
            ends = [np.searchsorted(pos, np.asarray(origins)) for pos, origins in zip(part["pos"], part["origins"])]
            first = gm.fit_many([r[:end[0]] for r, end in zip(series, ends)])
            jobs = [(r, end if found else end[:0], found) for r, end, found in zip(series, ends, first)]
            rows, failed = [], []
            for sym, origins, r, end, fits in zip(part["symbol"], part["origins"], series, ends, gm.fit_origins_many(jobs)):
                for i, origin in enumerate(origins):
                    found = fits[i] if i < len(fits) and fits[i] else gm.fit_with_fallback(r[:end[i]])[1]
                    if found:
                        rows.append((sym, origin, r, end[i], found))
                    else:
                        failed.append((sym, origin, False))
            out = pd.DataFrame(failed, columns=["symbol", "pos", "fitted"])
            if rows:
                syms, origins, of, at, fits = zip(*rows)
                e, h = gm.last_state(fits, of, np.array(at))
                omega, alpha, gamma, beta = np.array([f[1:5] for f in fits]).T
                good = pd.DataFrame({"symbol": syms, "pos": origins, "fitted": True, "e_last": e, "h_last": h,
                                     "omega": omega, "alpha": alpha, "gamma": gamma, "beta": beta})
                out = pd.concat([good, out]) if failed else good
            yield out.reindex(columns=[f.split()[0] for f in BACKTEST_SCHEMA.split(", ")])


def total_variance(v1: Column, p: Column, omega: Column, days: Column) -> Column:
    """Sum of the expected variances of days 1..days, v[1] = v1 and v[k + 1] = omega + p v[k]; none is below 0."""
    left = F.lit(1.0) - p
    powers = F.when(p == 1, days.cast("double")).when(p == 0, 1.0).otherwise(F.expm1(days * F.log(p)) / -left)
    # Near p = 1 the difference below cancels, and the first terms of its series are exact enough.
    ramp = F.when(left * days < 1e-5, days * (days - 1) / 2 * (1 - left * (days - 2) / 3)).otherwise((days - powers) / left)
    return v1 * powers + omega * ramp


def garch_rolling_backtest(pr: DataFrame, origins: DataFrame) -> DataFrame:
    """At every origin, refit on earlier returns and sum W days of forecast variance.

    Each distinct (symbol, origin) is fitted once, whatever the number of
    horizons sharing it. Origins are grouped in fixed blocks of positions;
    each block carries the symbol's returns before its last origin.
    """
    blocks = (origins.groupBy("symbol", F.floor(F.col("pos") / ORIGIN_BLOCK).alias("block"))
              .agg(F.array_sort(F.collect_set("pos")).alias("origins")))
    both = _whole_series(pr.select("symbol", "pos", "r")).join(blocks, "symbol")
    seen = F.expr("size(filter(pos, x -> x < origins[size(origins) - 1]))")
    both = both.select("symbol", "block", "origins", F.slice("pos", F.lit(1), seen).alias("pos"), F.slice("r", F.lit(1), seen).alias("r"))
    fits = spread(both, "symbol", "block").drop("block").mapInPandas(_backtest_batches, BACKTEST_SCHEMA)
    j = origins.join(fits.filter(F.col("fitted")), ["symbol", "pos"])
    p = F.col("alpha") + F.col("beta") + F.col("gamma") / 2
    v1 = (F.col("omega") + (F.col("alpha") + F.col("gamma") * (F.col("e_last") < 0).cast("double"))
          * F.col("e_last") ** 2 + F.col("beta") * F.col("h_last"))
    return j.select("symbol", "horizon_id", "window", "date", total_variance(v1, p, F.col("omega"), F.col("window")).alias("garch_var"))


def vol_backtest_series(bt: DataFrame, realized: DataFrame, ewma: DataFrame, min_points: int = 5) -> DataFrame:
    """Realised, GARCH and EWMA volatility per origin, annualised in percent.

    EWMA is taken at the previous position, so the baseline is lagged twice
    by design. Pairs with fewer than ``min_points`` complete origins drop out.
    """
    w = Window.partitionBy("symbol").orderBy("pos")
    ew = ewma.select("symbol", "date", "pos", F.lag("ewma_var").over(w).alias("prev_ewma"))
    j = (bt.join(realized.select("symbol", "window", "date", "realized_var"), ["symbol", "window", "date"])
         .join(ew, ["symbol", "date"]))
    j = j.select("symbol", "horizon_id", "window", "date", F.col("realized_var").alias("a"),
                 F.col("garch_var").alias("g"), (F.col("window") * F.col("prev_ewma")).alias("e"))

    def fin(c):
        return F.col(c).isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))

    j = j.filter(fin("a") & fin("g") & fin("e"))
    j = j.withColumn("_k", F.count(F.lit(1)).over(Window.partitionBy("symbol", "horizon_id")))
    j = j.filter(F.col("_k") >= min_points)

    def ann(c):
        return F.sqrt(F.col(c) * 252 / F.col("window"))

    return j.select("symbol", "horizon_id", "window", "date", "a", "g", "e",
                    ann("a").alias("realized_vol"), ann("g").alias("garch_vol"), ann("e").alias("ewma_vol"))


def vol_forecast_errors(series: DataFrame) -> DataFrame:
    """RMSE, MAE (of volatilities, annualised), QLIKE and variance MSE per model."""
    m = series.select("symbol", "horizon_id", "window", "a", F.inline(F.array(
        F.struct(F.lit("garch").alias("model"), F.col("g").alias("f")),
        F.struct(F.lit("ewma").alias("model"), F.col("e").alias("f")))))
    m = m.filter((F.col("f") >= 1e-12) & (F.col("a") >= 0))
    d = F.sqrt("a") - F.sqrt("f")
    scale = F.sqrt(F.lit(252.0) / F.col("window"))
    return m.groupBy("symbol", "horizon_id", "window", "model").agg(
        F.count(F.lit(1)).alias("points"),
        (F.sqrt(F.avg(d * d)) * scale).alias("rmse"),
        (F.avg(F.abs(d)) * scale).alias("mae"),
        F.avg(F.log("f") + F.col("a") / F.col("f")).alias("qlike"),
        F.avg((F.col("a") - F.col("f")) ** 2).alias("mse_var"),
    ).select("symbol", "horizon_id", "window", "model", "points", "rmse", "mae", "qlike", "mse_var")


def vol_backtest_summary(errors: DataFrame, grid: DataFrame) -> DataFrame:
    """GARCH against EWMA accuracy per (symbol, horizon)."""
    def pick(model, c):
        return F.max(F.when(F.col("model") == model, F.col(c)))

    a = errors.groupBy("symbol", "horizon_id", "window").agg(
        F.max("points").alias("points"),
        pick("garch", "rmse").alias("garch_rmse"), pick("garch", "mae").alias("garch_mae"),
        pick("garch", "qlike").alias("garch_qlike"),
        pick("ewma", "rmse").alias("ewma_rmse"), pick("ewma", "mae").alias("ewma_mae"),
        pick("ewma", "qlike").alias("ewma_qlike"))
    a = a.join(small(grid.select("horizon_id", "label")), "horizon_id")
    return a.select("symbol", "horizon_id", "label", "window", "points", "garch_rmse", "garch_mae",
                    "garch_qlike", "ewma_rmse", "ewma_mae", "ewma_qlike",
                    (F.col("garch_rmse") - F.col("ewma_rmse")).alias("rmse_diff"),
                    (F.col("garch_qlike") - F.col("ewma_qlike")).alias("qlike_diff"))
