"""How forecasts have held up: over past origins, across symbols, and against their own risk bands."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numeric import is_finite
from .backtest import EPS, mape_guard, model_rank
from .horizons import small

#: Half-widths, in deviations, of the 95 % price band and of the band from the 10th to the 90th percentile.
BAND_95, BAND_80 = 1.96, 1.281552


def rolling_origins(blk: DataFrame, margin: int = 20) -> DataFrame:
    """Training extents of successive past origins, as stages named by the origin's number.

    Origin j trains on the first N - (j + 1) H returns, as long as those are
    more than H + ``margin``; origins 0 and 1 are the test and validation
    stages.
    """
    last = F.floor((F.col("N") - F.col("H") - margin - 1) / F.col("H")) - 1
    origin = F.explode(F.sequence(F.lit(0), last.cast("int"))).alias("origin")
    return blk.where(last >= 0).select("symbol", "horizon_id", "mode", "H", "N", origin).select(
        "symbol", "horizon_id", "mode", "H", "origin", F.col("origin").cast("string").alias("stage"),
        (F.col("N") - (F.col("origin") + 1) * F.col("H")).cast("long").alias("train_len"))


def rolling_origin_backtest(forecasts: DataFrame, features: DataFrame, origins: DataFrame) -> DataFrame:
    """Price errors of every model at every origin, and the model that the next older origin's errors select.

    Start and scored prices are one row early, as in the two-stage backtest.
    Origins with a price among them that isn't finite have no rows.
    """
    path = ["symbol", "horizon_id", "stage", "model"]
    so_far = Window.partitionBy(*path).orderBy("step").rowsBetween(Window.unboundedPreceding, 0)
    rows = forecasts.select(*path, "step", F.exp(F.sum("log_return").over(so_far)).alias("growth"))
    series = features.select("symbol", "mode", F.col("pos").cast("long").alias("pos"), "date", F.when(is_finite(F.col("price")), F.col("price")).alias("price"))
    ends = origins.join(series.select("symbol", "mode", (F.col("pos") + 2).alias("train_len"), F.col("price").alias("start")), ["symbol", "mode", "train_len"])
    ends = ends.join(series.select("symbol", "mode", (F.col("pos") + 1).alias("train_len"), F.col("date").alias("train_last_date")), ["symbol", "mode", "train_len"])
    rows = rows.join(ends, ["symbol", "horizon_id", "stage"]).withColumn("pos", F.col("train_len") + F.col("step") - 2)
    rows = rows.join(series.select("symbol", "mode", "pos", F.col("price").alias("actual")), ["symbol", "mode", "pos"])
    e = F.col("start") * F.col("growth") - F.col("actual")
    scores = rows.groupBy("symbol", "horizon_id", "origin", "model", F.col("train_len").alias("train_rows"), "train_last_date").agg(
        F.sqrt(F.avg(e * e)).alias("rmse"), F.avg(F.abs(e)).alias("mae"), (F.avg(F.abs(e) / F.greatest(F.abs("actual"), F.lit(EPS))) * 100).alias("mape"),
        (F.count("start") + F.count("actual") - 2 * F.count("*")).alias("missing")).where("missing = 0").drop("missing")
    older = mape_guard(scores).groupBy("symbol", "horizon_id", (F.col("origin") - 1).alias("origin")).agg(F.min_by("model", F.struct("rmse", model_rank(F.col("model")))).alias("best"))
    last = origins.groupBy("symbol", "horizon_id").agg(F.max("origin").alias("last"))
    at_origin = Window.partitionBy("symbol", "horizon_id", "origin")
    picked = F.when(F.col("origin") < F.col("last"), F.col("model") == F.coalesce("best", F.lit("random_walk")))
    return (scores.withColumn("baseline_rmse", F.max(F.when(F.col("model") == "random_walk", F.col("rmse"))).over(at_origin))
            .join(older, ["symbol", "horizon_id", "origin"], "left").join(last, ["symbol", "horizon_id"])
            .select("symbol", "horizon_id", "origin", "model", "train_rows", "train_last_date", "rmse", "mae", "mape", "baseline_rmse", picked.alias("selected")))


def model_league_table(comparison: DataFrame, vol_errors: DataFrame, grid: DataFrame) -> DataFrame:
    """Per horizon, how every return and volatility model ranks over all symbols and against its baseline.

    A symbol counts for a comparison with the baseline where both have a
    finite error. Ties for the lowest error go to the earlier return model in
    the fixed order, and to the volatility baseline.
    """
    returns = comparison.where("split = 'test'").select("symbol", "horizon_id", F.lit("return").alias("target"), "model", "rmse", F.lit("random_walk").alias("baseline"),
                                                        (F.col("status") == "selected").alias("is_selected"), model_rank(F.col("model")).alias("tie"))
    volatility = vol_errors.select("symbol", "horizon_id", F.lit("volatility").alias("target"), "model", "rmse", F.lit("ewma").alias("baseline"),
                                   F.lit(None).cast("boolean").alias("is_selected"), (F.col("model") != "ewma").cast("int").alias("tie"))
    own = Window.partitionBy("symbol", "horizon_id", "target")
    is_base = F.col("model") == F.col("baseline")
    rows = returns.union(volatility).where(is_finite(F.col("rmse"))).select(
        "*", F.max(F.when(is_base, F.col("rmse"))).over(own).alias("base"), (F.row_number().over(own.orderBy("rmse", "tie")) == 1).alias("won"))
    better = F.avg((F.col("rmse") < F.col("base")).cast("int")) * 100
    gain = F.median(F.when(F.col("base") != 0, (F.col("base") - F.col("rmse")) / F.col("base") * 100))
    table = rows.groupBy("horizon_id", "target", "model", "baseline").agg(
        F.count("*").alias("symbols"), F.count_if("won").alias("wins"), F.when(F.col("target") == "return", F.count_if("is_selected")).alias("selected"), better.alias("better"), gain.alias("gain"))
    everyone = Window.partitionBy("horizon_id", "target")

    def unless_baseline(value: str) -> Column:
        return F.when(is_base, 0.0).otherwise(F.col(value))

    return table.join(small(grid.select("horizon_id", "label")), "horizon_id").select(
        "horizon_id", "label", "target", "model", "baseline", "symbols", F.coalesce(F.max(F.when(is_base, F.col("symbols"))).over(everyone), F.lit(0)).alias("baseline_symbols"),
        "wins", "selected", unless_baseline("better").alias("beats_baseline_pct"), unless_baseline("gain").alias("median_improvement_pct"))


def risk_band_coverage(vol_series: DataFrame, pct_returns: DataFrame) -> DataFrame:
    """How often the price moves after an origin stayed inside the bands that its variance forecasts implied.

    ``vol_series`` has each origin's total variance forecasts g (GARCH) and e
    (EWMA) in squared percent. The move expected over a window of W days is W
    times the mean return before the origin; edges count as inside.
    """
    so_far = Window.partitionBy("symbol").orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)
    total = pct_returns.select("symbol", "date", F.col("pos").cast("long").alias("pos"), (F.sum("r").over(so_far) / 100).alias("total"), (F.col("r") / 100).alias("own"))
    rows = (vol_series.select("symbol", "horizon_id", "window", "date", "g", "e").join(total.select("symbol", "date", "pos", (F.col("total") - F.col("own")).alias("before")), ["symbol", "date"])
            .withColumn("end", F.col("pos") + F.col("window") - 1).join(total.select("symbol", F.col("pos").alias("end"), "total"), ["symbol", "end"]))
    x, m = F.col("total") - F.col("before"), F.when(F.col("pos") > 0, F.col("window") * F.col("before") / F.col("pos")).otherwise(0.0)
    rows = rows.select("symbol", "horizon_id", "window", x.alias("x"), m.alias("m"), (F.sqrt("g") / 100).alias("garch"), (F.sqrt("e") / 100).alias("ewma"))
    counts = []
    for model in ("garch", "ewma"):
        s = F.col(model)
        counts += [F.count_if(F.abs(F.exp("x") - F.exp("m")) <= BAND_95 * s).alias(f"{model}_inside_95"), F.count_if(F.abs(F.col("x") - F.col("m")) <= BAND_80 * s).alias(f"{model}_inside_80"),
                   F.count_if(F.exp("x") < F.exp("m") - BAND_95 * s).alias(f"{model}_below_95")]
    return rows.groupBy("symbol", "horizon_id", "window").agg(F.count("*").alias("points"), *counts)
