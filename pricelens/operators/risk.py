"""Forecasts and risk: champion forecast, volatility paths, scenarios, bands.

A *run* is one (symbol, horizon) forecast with its scenario count and seed;
``runs`` has columns (run_id, symbol, horizon_id, num_sims, seed). Every
table here is keyed by run_id, so one plan serves a whole batch of
submitted requests as well as the all-symbols, all-horizons report.

Random draws are keyed: a uniform comes from xxhash64 of (seed, symbol,
scenario, day or step), so results never depend on partitioning or task
retries. Variance draws leave the horizon out of the key (one stream per
symbol, shared by its horizons); price shocks include it. A row holds the
values of all scenarios at one day or step, and a task walks its rows in
order, so scenarios are never shuffled, sorted or collected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numeric import keyed_normal, keyed_normal_np, nan_to_null
from ..session import spread
from .horizons import small, step_date, weekday_after

BAND_Z = 1.96
DEFAULT_SIMS = 500
DEFAULT_SEED = 42


def default_runs(daily: DataFrame, grid: DataFrame, num_sims: int = DEFAULT_SIMS,
                 seed: int = DEFAULT_SEED) -> DataFrame:
    """One run per symbol and horizon with the default scenario count and seed."""
    syms = daily.select("symbol").distinct()
    j = syms.crossJoin(small(grid.select("horizon_id")))
    return j.select(F.concat_ws("|", "symbol", F.col("horizon_id").cast("string")).alias("run_id"),
                    "symbol", "horizon_id", F.lit(num_sims).alias("num_sims"),
                    F.lit(seed).cast("long").alias("seed"))


def _repair(alpha: Column, beta: Column, gamma: Column):
    """Stationarity repair of the simulation parameters."""
    p = alpha + beta + gamma / 2
    bad = p.isNull() | F.isnan(p) | (p <= 0)
    a0 = F.when(bad, F.lit(0.1)).otherwise(alpha)
    b0 = F.when(bad, F.lit(0.85)).otherwise(beta)
    g0 = F.when(bad, F.lit(0.0)).otherwise(gamma)
    high = ~bad & (p >= 0.999)
    b1 = F.when(high, F.least(b0, F.lit(0.998))).otherwise(b0)
    a1 = F.when(high, F.least(a0, F.lit(0.998) - b1)).otherwise(a0)
    g1 = F.when(high, F.least(g0, 2 * F.greatest(F.lit(0.0), F.lit(1.0) - a1 - b1))).otherwise(g0)
    return a1, b1, g1


def _variances(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each day's variances of all scenarios from the day before; paths follow one another, each in order of days."""
    h = np.nan
    for batch in batches:
        out = []
        for day, h0, omega, a, b, g, z in batch[["day", "h0", "omega", "a", "b", "g", "z"]].itertuples(index=False):
            h = omega + ((a + g * (z < 0)) * z * z + b) * (h0 if day == 1 else h)
            out.append(h)
        yield batch[["symbol", "seed", "day"]].assign(variances=out)


def variance_scenarios(runs: DataFrame, fit: DataFrame, var_path: DataFrame, grid: DataFrame,
                       first_only: bool = False) -> DataFrame:
    """Simulated daily GJR-GARCH variance per (symbol, seed, scenario, day).

    h[d] = omega + k[d] h[d-1] with k[d] = (alpha + gamma 1{z<0}) z^2 + beta
    and Gaussian z, from the last fitted variance (or, when that is invalid,
    the mean expected variance). Draws are keyed by (seed, symbol, scenario,
    day) without the horizon, so one path per symbol serves all its
    horizons: it runs for the longest horizon and shorter ones read its
    prefix. ``first_only`` keeps scenario 0, the path the reported
    volatility and shock sizes come from.
    """
    g = small(grid.select("horizon_id", "invested_days"))
    need = (runs.join(g, "horizon_id").groupBy("symbol", "seed")
            .agg(F.max("num_sims").alias("num_sims"), F.max("invested_days").alias("days")))
    mean_path = var_path.groupBy("symbol").agg(F.avg("variance").alias("mean_var"))
    ok = fit.filter(F.col("status") == "ok")
    a, b, gm = _repair(F.col("alpha"), F.col("beta"), F.col("gamma"))
    j = (need.join(ok, "symbol").join(mean_path, "symbol", "left")
         .select("symbol", "seed", "num_sims", "days", "omega",
                 a.alias("a"), b.alias("b"), gm.alias("g"),
                 F.when(F.col("last_var") > 0, F.col("last_var")).otherwise(F.col("mean_var")).alias("h0")))
    last = F.lit(0) if first_only else F.col("num_sims") - 1
    j = spread(j, "symbol", "seed").select("*", F.explode(F.sequence(F.lit(1), F.col("days"))).alias("day"))
    j = j.withColumn("z", F.transform(F.sequence(F.lit(0), last), lambda scenario: keyed_normal(F.col("seed"), F.col("symbol"), scenario, F.col("day"))))
    paths = j.mapInPandas(_variances, "symbol string, seed long, day int, variances array<double>")
    return paths.select("symbol", "seed", "day", F.posexplode("variances").alias("scenario", "variance")).select(
        "symbol", "seed", "scenario", "day", nan_to_null(F.col("variance")).alias("variance"))


def run_variance(paths: DataFrame, runs: DataFrame, grid: DataFrame) -> DataFrame:
    """Scenario 0's daily variance for each run's own horizon (a path prefix)."""
    g = small(grid.select("horizon_id", "invested_days"))
    r = runs.join(g, "horizon_id").select("run_id", "symbol", "horizon_id", "seed", "invested_days")
    p = paths.filter(F.col("scenario") == 0)
    j = r.join(p, ["symbol", "seed"]).filter(F.col("day") <= F.col("invested_days"))
    return j.select("run_id", "symbol", "horizon_id", "scenario", "day", "variance")


def step_volatility(var_scen: DataFrame, grid: DataFrame) -> DataFrame:
    """Per step: step_sd = sqrt(sum v)/100 and annual % sqrt(252 mean v).

    Uses scenario 0's daily path. Steps are 1 day (mode D) or 21 days
    (mode M); band and shock deviations are scaled by 1.25 past 20 steps.
    """
    g = small(grid.select("horizon_id", "steps", "mode"))
    v = var_scen.filter(F.col("scenario") == 0).join(g, "horizon_id")
    per = F.when(F.col("mode") == "D", F.lit(1)).otherwise(F.lit(21))
    v = v.withColumn("step", (F.floor((F.col("day") - 1) / per) + 1).cast("int"))
    a = v.filter(F.col("step") <= F.col("steps")).groupBy(
        "run_id", "symbol", "horizon_id", "steps", "step").agg(
        (F.sqrt(F.sum("variance")) / 100).alias("step_sd"),
        F.sqrt(252 * F.avg("variance")).alias("vol_annual_pct"))
    adj = F.when(F.col("steps") > 20, F.col("step_sd") * 1.25).otherwise(F.col("step_sd"))
    return a.select("run_id", "symbol", "horizon_id", "step", "step_sd", adj.alias("shock_sd"), "vol_annual_pct")


def daily_volatility_forecast(var_scen: DataFrame, daily: DataFrame) -> DataFrame:
    """sqrt(252 v) on each weekday after the last daily bar (scenario 0)."""
    last = daily.groupBy("symbol").agg(F.max("date").alias("last_date"))
    v = var_scen.filter(F.col("scenario") == 0).join(last, "symbol")
    return v.select("run_id", "symbol", "horizon_id", "day",
                    weekday_after(F.col("last_date"), F.col("day")).alias("date"),
                    F.sqrt(252 * F.col("variance")).alias("vol_annual_pct"))


def champion_forecast(runs: DataFrame, override: DataFrame, final_forecasts: DataFrame,
                      series: DataFrame, grid: DataFrame) -> DataFrame:
    """The selected model's final-stage forecast, with fallbacks.

    Failed AR(1) or linear fits fall back to drift; boosted trees to ARIMA,
    then drift. Prices compound from the last price of the horizon's series.
    """
    g = small(grid.select("horizon_id", "mode", "steps"))
    fc = final_forecasts.filter(F.col("stage") == "final").drop("stage")
    avail = fc.select("symbol", "horizon_id", F.col("model").alias("m")).distinct()
    r = runs.join(override, ["symbol", "horizon_id"]).join(g, "horizon_id")
    fm = F.col("forecast_model")
    cands = F.when(fm == "xgb", F.array(fm, F.lit("arima"), F.lit("random_walk"))).otherwise(
        F.array(fm, F.lit("random_walk")))
    c = r.select("*", F.posexplode(cands).alias("pref", "m"))
    c = c.join(avail, ["symbol", "horizon_id", "m"])
    pick = c.groupBy("run_id").agg(F.min_by("m", "pref").alias("used_model"))
    r = r.join(pick, "run_id", "left")
    last = series.groupBy("symbol", "mode").agg(F.max_by("price", "date").alias("last_price"),
                                               F.max("date").alias("last_date"))
    j = (r.join(fc.withColumnRenamed("model", "used_model"), ["symbol", "horizon_id", "used_model"])
         .join(last, ["symbol", "mode"]))
    w = (Window.partitionBy("run_id").orderBy("step").rowsBetween(Window.unboundedPreceding, 0))
    return j.select("run_id", "symbol", "horizon_id", "best_model", "forecast_model", "used_model",
                    "drift_override", "step", "log_return", "last_price",
                    (F.col("last_price") * F.exp(F.sum("log_return").over(w))).alias("price"))


#: Steps whose shocks are drawn together, few enough to stay in the processor's cache.
DRAWN_TOGETHER = 32


def _shocks(batch: pd.DataFrame) -> Iterator[np.ndarray]:
    """Each row's normal draws, one per scenario."""
    keys, steps, sims = (batch[c].to_numpy() for c in ("key", "step", "num_sims"))
    cuts = np.flatnonzero(np.diff(sims)) + 1
    for low, high in zip([0, *cuts], [*cuts, len(sims)]):
        for at in range(low, high, DRAWN_TOGETHER):
            rows = slice(at, min(at + DRAWN_TOGETHER, high))
            yield from keyed_normal_np(keys[rows, None], np.arange(sims[low]), steps[rows, None])


def _prices(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each step's prices of all scenarios; runs follow one another, each in order of steps. Unknown moves count as none."""
    run = total = None
    for batch in batches:
        out = []
        moves = batch[["run_id", "last_price", "log_return", "shock_sd", "known"]].itertuples(index=False)
        for (run_id, last_price, log_return, shock_sd, known), z in zip(moves, _shocks(batch)):
            if run_id != run:
                run, total = run_id, None
            if known:
                total = log_return + shock_sd * z + (0.0 if total is None else total)
            out.append([None] * len(z) if total is None else last_price * np.exp(total))
        yield batch[["run_id", "symbol", "horizon_id", "step"]].assign(prices=out)


def scenario_prices(champ: DataFrame, steps_vol: DataFrame, runs: DataFrame) -> DataFrame:
    """Per run and step the array of all scenarios' prices: last price * exp(running sum of (forecast return + shock_sd z)).

    z is ``keyed_normal`` of (seed, symbol, horizon_id, scenario, step).
    """
    j = champ.select("run_id", "symbol", "horizon_id", "step", "log_return", "last_price").join(
        steps_vol.select("run_id", "step", "shock_sd"), ["run_id", "step"])
    j = j.join(runs.select("run_id", F.col("num_sims").cast("int").alias("num_sims"), "seed"), "run_id")
    j = spread(j, "run_id").sortWithinPartitions("run_id", "step")
    j = j.select("*", (F.col("log_return").isNotNull() & F.col("shock_sd").isNotNull()).alias("known"), F.xxhash64("seed", "symbol", "horizon_id").alias("key"))
    return j.mapInPandas(_prices, "run_id string, symbol string, horizon_id long, step int, prices array<double>")


def price_scenarios(prices: DataFrame) -> DataFrame:
    """One row per run, scenario and step from ``scenario_prices``."""
    return prices.select("run_id", "symbol", "horizon_id", "step", F.posexplode("prices").alias("scenario", "price")).select(
        "run_id", "symbol", "horizon_id", "scenario", "step", "price")


def scenario_percentiles(scen: DataFrame) -> DataFrame:
    """Exact interpolated 10th, 50th and 90th percentiles of price per step.

    ``scen`` has a step's prices in one array, as ``scenario_prices`` gives
    them, or a row per scenario.
    """
    keys = ["run_id", "symbol", "horizon_id", "step"]
    if "prices" not in scen.columns:
        scen = scen.groupBy(*keys).agg(F.collect_list("price").alias("prices"))
    a = scen.select(*keys, F.sort_array("prices").alias("sorted"))

    def percentile(share: float) -> Column:
        at = (F.size("sorted") - 1) * F.lit(share)
        low, high = (F.get("sorted", f(at).cast("int")) for f in (F.floor, F.ceil))
        return F.when(F.floor(at) == F.ceil(at), low).otherwise((F.ceil(at) - at) * low + (at - F.floor(at)) * high)

    return a.select(*keys, percentile(0.1).alias("p10"), percentile(0.5).alias("p50"), percentile(0.9).alias("p90"))


def confidence_bands(champ: DataFrame, steps_vol: DataFrame, pct: DataFrame, grid: DataFrame) -> DataFrame:
    """forecast +- 1.96 * last price * step deviation; p10/p90 for long ARIMA runs."""
    g = small(grid.select("horizon_id", "steps"))
    j = (champ.join(steps_vol.select("run_id", "step", "shock_sd"), ["run_id", "step"])
         .join(pct.select("run_id", "step", "p10", "p90"), ["run_id", "step"]).join(g, "horizon_id"))
    use_pct = (F.col("best_model") == "arima") & (F.col("steps") > 20)
    half = F.lit(BAND_Z) * F.col("last_price") * F.col("shock_sd")
    return j.select("run_id", "symbol", "horizon_id", "step", "price",
                    F.when(use_pct, F.col("p10")).otherwise(F.col("price") - half).alias("lower"),
                    F.when(use_pct, F.col("p90")).otherwise(F.col("price") + half).alias("upper"))


def asof_volatility(step_dates: DataFrame, daily_vol: DataFrame) -> DataFrame:
    """For each step date, the latest daily volatility forecast on or before it.

    A backward as-of join written as a union of both sides ordered by date
    (volatility rows first on ties) and a running last-non-null.
    """
    a = step_dates.select("run_id", "step", "date", F.lit(None).cast("double").alias("v"), F.lit(1).alias("tag"))
    b = daily_vol.select("run_id", F.lit(None).cast("int").alias("step"), "date",
                         F.col("vol_annual_pct").alias("v"), F.lit(0).alias("tag"))
    u = a.unionByName(b)
    w = Window.partitionBy("run_id").orderBy("date", "tag").rowsBetween(Window.unboundedPreceding, 0)
    u = u.withColumn("vol_annual_pct", F.last("v", ignorenulls=True).over(w))
    return u.filter(F.col("tag") == 1).select("run_id", "step", "date", "vol_annual_pct")


def step_dates(runs: DataFrame, daily: DataFrame, grid: DataFrame) -> DataFrame:
    """Calendar date of each forecast step after the symbol's last daily bar."""
    last = daily.groupBy("symbol").agg(F.max("date").alias("last_date"))
    g = small(grid.select("horizon_id", "steps", "mode"))
    j = runs.join(g, "horizon_id").join(last, "symbol")
    j = j.select("run_id", "symbol", "horizon_id", "mode", "last_date",
                 F.explode(F.sequence(F.lit(1), F.col("steps"))).alias("step"))
    return j.select("run_id", "symbol", "horizon_id", "step",
                    step_date(F.col("mode"), F.col("last_date"), F.col("step")).alias("date"))


def horizon_forecast(runs: DataFrame, champ: DataFrame, bands: DataFrame, pct: DataFrame,
                     steps_vol: DataFrame, dates: DataFrame, asof: DataFrame, daily: DataFrame) -> DataFrame:
    """Per run and step: date, forecast, bands, percentiles and volatility.

    Step volatility comes from the step table, filled from the as-of daily
    forecast where missing. A run that produced no forecast, or no volatility
    to form its bands from, gets one error row (step 0, status 'error').
    """
    banded = bands.filter(F.col("lower").isNotNull()).select("run_id").distinct()
    champ = champ.join(banded, "run_id", "left_semi")
    j = (champ.select("run_id", "symbol", "horizon_id", "used_model", "step", "price")
         .join(bands.select("run_id", "step", "lower", "upper"), ["run_id", "step"], "left")
         .join(pct.select("run_id", "step", "p10", "p50", "p90"), ["run_id", "step"], "left")
         .join(steps_vol.select("run_id", "step", "vol_annual_pct"), ["run_id", "step"], "left")
         .join(dates.select("run_id", "step", "date"), ["run_id", "step"], "left")
         .join(asof.select("run_id", "step", F.col("vol_annual_pct").alias("_asof")), ["run_id", "step"], "left"))
    ok = j.select("run_id", "symbol", "horizon_id", F.col("used_model").alias("model"), "step", "date",
                  "price", "lower", "upper", "p10", "p50", "p90",
                  F.coalesce("vol_annual_pct", "_asof").alias("vol_annual_pct"),
                  F.lit("ok").alias("status"))
    failed = runs.join(champ.select("run_id").distinct(), "run_id", "left_anti")
    err = failed.select("run_id", "symbol", "horizon_id", F.lit(None).cast("string").alias("model"),
                        F.lit(0).alias("step"), F.lit(None).cast("date").alias("date"),
                        *[F.lit(None).cast("double").alias(c) for c in
                          ["price", "lower", "upper", "p10", "p50", "p90", "vol_annual_pct"]],
                        F.lit("error").alias("status"))
    return ok.unionByName(err)


def anchored_forecast(fc: DataFrame, daily: DataFrame) -> DataFrame:
    """The forecast table with the last observed date and price as step 0."""
    last = daily.groupBy("symbol").agg(F.max_by("price", "date").alias("p"), F.max("date").alias("d"))
    ok = fc.filter(F.col("status") == "ok")
    heads = ok.select("run_id", "symbol", "horizon_id", "model").distinct().join(last, "symbol")
    zero = heads.select("run_id", "symbol", "horizon_id", "model", F.lit(0).alias("step"),
                        F.col("d").alias("date"), *[F.col("p").alias(c) for c in
                                                    ["price", "lower", "upper", "p10", "p50", "p90"]])
    return zero.unionByName(ok.select("run_id", "symbol", "horizon_id", "model", "step", "date",
                                      "price", "lower", "upper", "p10", "p50", "p90"))


def risk_summary(fc: DataFrame, daily: DataFrame) -> DataFrame:
    """At the last step: price change, scenario-median return and risk level.

    A last price of zero has no percentages and no risk level.
    """
    last = daily.groupBy("symbol").agg(F.max_by("price", "date").alias("current_price"))
    ok = fc.filter(F.col("status") == "ok")
    a = ok.groupBy("run_id", "symbol", "horizon_id").agg(
        F.max_by(F.struct("price", "p10", "p50", "p90"), "step").alias("e"),
        F.avg("vol_annual_pct").alias("mean_vol_pct"))
    a = a.join(last, "symbol")
    cur = F.col("current_price")
    spread = F.try_divide(F.col("e.p90") - F.col("e.p10"), cur) * 100
    return a.select("run_id", "symbol", "horizon_id", "current_price",
                    F.col("e.price").alias("final_price"),
                    (F.col("e.price") - cur).alias("price_change"),
                    ((F.try_divide("e.price", cur) - 1) * 100).alias("price_change_pct"),
                    ((F.try_divide("e.p50", cur) - 1) * 100).alias("expected_return_pct"),
                    spread.alias("spread_pct"),
                    F.when(spread > 20, "HIGH").when(spread > 10, "MEDIUM").when(spread.isNotNull(), "LOW").alias("risk_level"),
                    "mean_vol_pct")


def horizon_summary(risk: DataFrame, quality: DataFrame, override: DataFrame, grid: DataFrame) -> DataFrame:
    """Per run: winning model, its MAPE and quality, expected return and risk."""
    g = small(grid.select("horizon_id", "label"))
    return (risk.join(quality.select("symbol", "horizon_id", "best_model", "best_mape", "quality"),
                      ["symbol", "horizon_id"])
            .join(override.select("symbol", "horizon_id", "forecast_model", "drift_override"),
                  ["symbol", "horizon_id"])
            .join(g, "horizon_id")
            .select("run_id", "symbol", "horizon_id", "label", "best_model", "forecast_model",
                    "drift_override", "best_mape", "quality", "expected_return_pct", "risk_level",
                    "mean_vol_pct"))
