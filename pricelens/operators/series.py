"""Price series, returns and rolling features.

Every window here is partitioned by ``symbol`` (and ``mode``) and counts rows,
not time. One symbol's daily series is bounded by the calendar (a few
thousand rows), so a window partition always fits one task; parallelism comes
from the number of symbols. Frames are literal row offsets so Spark evaluates
them as sliding frames inside one sort per partition key.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numeric import guarded_corr, ieee_div, is_finite

SQRT252 = math.sqrt(252.0)
FEATURES = ["volume_norm", "momentum_5", "momentum_10", "hist_vol"]


def _w(*keys: str) -> Window:
    return Window.partitionBy(*keys)


def resample_monthly(daily: DataFrame) -> DataFrame:
    """Month-start series: the last price and last non-null volume of each month.

    Months without rows are absent; a partial last month counts as a month.
    """
    month = F.trunc("date", "month")
    m = daily.groupBy("symbol", month.alias("date")).agg(
        F.max_by("price", "date").alias("price"),
        F.max_by("volume", F.when(F.col("volume").isNotNull(), F.col("date"))).alias("volume"),
    )
    w = _w("symbol").orderBy("date")
    return m.select("symbol", "date", (F.row_number().over(w) - 1).cast("int").alias("pos"),
                    "price", "volume")


def price_series(daily: DataFrame, monthly: DataFrame) -> DataFrame:
    """Daily (mode D) and month-start (mode M) price series in one table."""
    cols = ["symbol", "date", "pos", "price", "volume"]
    return (daily.select(F.lit("D").alias("mode"), *cols)
            .unionByName(monthly.select(F.lit("M").alias("mode"), *cols)))


def log_returns(series: DataFrame) -> DataFrame:
    """ln P[t] - ln P[t-1] per series; non-finite results are dropped.

    ``series`` has (symbol, mode, date, price). The previous price is the
    previous row of the series, whether or not its own return was kept.
    """
    w = _w("symbol", "mode").orderBy("date")
    prev = F.lag("price").over(w)
    ok = (F.col("price") > 0) & (F.col("price") < F.lit(float("inf"))) & (prev > 0) & (prev < F.lit(float("inf")))
    lr = series.select("symbol", "mode", "date",
                       F.when(ok, F.log(F.col("price")) - F.log(prev)).alias("log_return"))
    lr = lr.filter(F.col("log_return").isNotNull())
    return lr.select("symbol", "mode", "date",
                     (F.row_number().over(w) - 1).cast("int").alias("pos"), "log_return")


def simple_returns(daily: DataFrame) -> DataFrame:
    """price / previous price - 1, dropping undefined or non-finite values."""
    w = _w("symbol").orderBy("date")
    ret = ieee_div(F.col("price"), F.lag("price").over(w)) - F.lit(1.0)
    out = daily.select("symbol", "date", F.lag("price").over(w).alias("_prev"), ret.alias("ret"))
    out = out.filter(F.col("_prev").isNotNull() & is_finite(F.col("ret")))
    return out.select("symbol", "date", "ret", (F.col("ret") >= 0).alias("positive"))


def cumulative_returns(daily: DataFrame, rets: DataFrame) -> DataFrame:
    """Running product of (1 + ret) minus 1; 0 before any kept return."""
    joined = daily.select("symbol", "date").join(rets.select("symbol", "date", "ret"),
                                                 ["symbol", "date"], "left")
    w = _w("symbol").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    cum = F.coalesce(F.product(F.lit(1.0) + F.col("ret")).over(w) - F.lit(1.0), F.lit(0.0))
    return joined.select("symbol", "date", cum.alias("cum_return"))


def _full_avg(c: Column, k: int, w: Window) -> Column:
    frame = w.rowsBetween(-(k - 1), 0)
    return F.when(F.count(c).over(frame) == k, F.avg(c).over(frame))


def moving_averages(daily: DataFrame) -> DataFrame:
    """20-, 50- and 200-row price means and the 20-row volume mean (full windows)."""
    w = _w("symbol").orderBy("date")
    return daily.select(
        "symbol", "date",
        _full_avg(F.col("price"), 20, w).alias("ma_20"),
        _full_avg(F.col("price"), 50, w).alias("ma_50"),
        _full_avg(F.col("price"), 200, w).alias("ma_200"),
        _full_avg(F.col("volume").cast("double"), 20, w).alias("volume_ma_20"),
    )


def _rolling_vol(c: Column, k: int, w: Window) -> Column:
    frame = w.rowsBetween(-(k - 1), 0)
    return F.when(F.count(c).over(frame) == k,
                  F.stddev_samp(c).over(frame) * F.lit(SQRT252 * 100.0))


def rolling_volatility(lr: DataFrame) -> DataFrame:
    """Annualised 21- and 252-row volatility of daily log returns, in percent."""
    w = _w("symbol").orderBy("pos")
    d = lr.filter(F.col("mode") == "D")
    return d.select("symbol", "date",
                    _rolling_vol(F.col("log_return"), 21, w).alias("vol_21"),
                    _rolling_vol(F.col("log_return"), 252, w).alias("vol_252"))


def momentum_features(series: DataFrame) -> DataFrame:
    """Mean simple return over the last 5 and 10 rows of each price series.

    momentum_5 counts the missing first return as 0; momentum_10 averages the
    returns it has. A window touching a non-finite return yields 0. A series
    of 5 (10) or fewer prices has no momentum_5 (momentum_10) at all.
    """
    w = _w("symbol", "mode").orderBy("date")
    prev = F.lag("price").over(w)
    r = F.when(prev.isNotNull(), ieee_div(F.col("price"), prev) - F.lit(1.0))
    base = series.select("symbol", "mode", "date", r.alias("r"),
                         F.count(F.lit(1)).over(_w("symbol", "mode")).alias("_n"))
    bad = (F.col("r").isNotNull() & ~is_finite(F.col("r"))).cast("int")
    fin = F.when(is_finite(F.col("r")), F.col("r"))
    f5, f10 = w.rowsBetween(-4, 0), w.rowsBetween(-9, 0)
    m5 = F.when(F.sum(bad).over(f5) > 0, F.lit(0.0)).otherwise(
        F.sum(F.coalesce(fin, F.lit(0.0))).over(f5) / F.count(F.lit(1)).over(f5))
    m10 = F.when(F.sum(bad).over(f10) > 0, F.lit(0.0)).otherwise(
        F.coalesce(F.avg(fin).over(f10), F.lit(0.0)))
    return base.select(
        "symbol", "mode", "date",
        F.when(F.col("_n") > 5, m5).alias("momentum_5"),
        F.when(F.col("_n") > 10, m10).alias("momentum_10"),
    )


def volume_zscore(series: DataFrame) -> DataFrame:
    """Volume standardised over the whole series (intentionally full-sample).

    Missing volume is forward-filled, then 0. A constant (or single-row)
    volume gives 0; a series with no volume at all gives NULL.
    """
    w = _w("symbol", "mode").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    whole = _w("symbol", "mode")
    v = F.coalesce(F.last(F.col("volume").cast("double"), ignorenulls=True).over(w), F.lit(0.0))
    base = series.select("symbol", "mode", "date", v.alias("v"),
                         F.count("volume").over(whole).alias("_nv"))
    sd = F.stddev_samp("v").over(whole)
    z = F.when(sd > 0, (F.col("v") - F.avg("v").over(whole)) / sd).otherwise(F.lit(0.0))
    return base.select("symbol", "mode", "date", F.when(F.col("_nv") > 0, z).alias("volume_norm"))


def feature_table(series: DataFrame, lr: DataFrame | None = None) -> DataFrame:
    """Model input per (symbol, mode, return date): price, return, four features.

    Features are computed on the price series before its first row is
    dropped; hist_vol is the 21-row volatility of the same series' returns.
    A feature absent for a whole series stays NULL, any other gap becomes 0.

    One exchange on (symbol, mode) feeds every window here: momentum, the
    volume z-score, the log return, its position and the rolling volatility
    are successive window passes over the same partitioning, with no joins.
    ``lr`` is accepted for symmetry with the other jobs; the returns are
    derived here exactly as :func:`log_returns` derives them.
    """
    keys = ["symbol", "mode"]
    w = _w(*keys).orderBy("date")
    whole = _w(*keys)
    prev = F.lag("price").over(w)
    r = F.when(prev.isNotNull(), ieee_div(F.col("price"), prev) - F.lit(1.0))
    vfill = F.coalesce(F.last(F.col("volume").cast("double"), ignorenulls=True)
                      .over(w.rowsBetween(Window.unboundedPreceding, 0)), F.lit(0.0))
    ok = (F.col("price") > 0) & (F.col("price") < F.lit(float("inf"))) & (prev > 0) & (prev < F.lit(float("inf")))
    b = series.select(*keys, "date", "price", r.alias("r"), vfill.alias("v"),
                      F.when(ok, F.log(F.col("price")) - F.log(prev)).alias("log_return"),
                      F.count(F.lit(1)).over(whole).alias("_np"),
                      F.count("volume").over(whole).alias("_nv"))
    bad = (F.col("r").isNotNull() & ~is_finite(F.col("r"))).cast("int")
    fin = F.when(is_finite(F.col("r")), F.col("r"))
    f5, f10 = w.rowsBetween(-4, 0), w.rowsBetween(-9, 0)
    m5 = F.when(F.sum(bad).over(f5) > 0, F.lit(0.0)).otherwise(
        F.sum(F.coalesce(fin, F.lit(0.0))).over(f5) / F.count(F.lit(1)).over(f5))
    m10 = F.when(F.sum(bad).over(f10) > 0, F.lit(0.0)).otherwise(
        F.coalesce(F.avg(fin).over(f10), F.lit(0.0)))
    sd = F.stddev_samp("v").over(whole)
    z = F.when(sd > 0, (F.col("v") - F.avg("v").over(whole)) / sd).otherwise(F.lit(0.0))
    b = b.select(*keys, "date", "price", "log_return", "_np",
                 F.when(F.col("_np") > 5, m5).alias("momentum_5"),
                 F.when(F.col("_np") > 10, m10).alias("momentum_10"),
                 F.when(F.col("_nv") > 0, z).alias("volume_norm"))
    b = b.filter(F.col("log_return").isNotNull())
    b = b.withColumn("pos", (F.row_number().over(w) - 1).cast("int"))
    hv = _rolling_vol(F.col("log_return"), 21, _w(*keys).orderBy("pos"))
    b = b.withColumn("hist_vol", F.when(F.col("_np") > 20, F.coalesce(hv, F.lit(0.0))))

    def fill(c):
        # NULL for the whole series stays NULL; other gaps become 0.
        any_val = F.count(F.col(c)).over(whole) > 0
        return F.when(any_val, F.coalesce(F.when(is_finite(F.col(c)), F.col(c)), F.lit(0.0))).alias(c)

    return b.select(*keys, "date", "pos", "price", "log_return", *[fill(c) for c in FEATURES])


def lag_design(features: DataFrame, lags: int = 5) -> DataFrame:
    """Target log return with its previous ``lags`` returns and same-date features."""
    w = _w("symbol", "mode").orderBy("pos")
    lag_cols = [F.lag("log_return", i).over(w).alias(f"lag_{i}") for i in range(1, lags + 1)]
    return (features.select("symbol", "mode", "date", "pos",
                            F.col("log_return").alias("target"), *lag_cols, *FEATURES)
            .filter(F.col("pos") >= lags).drop("pos"))


def lagged_return_pairs(lr: DataFrame) -> DataFrame:
    """Each daily log return in percent beside the previous one."""
    w = _w("symbol").orderBy("pos")
    d = lr.filter(F.col("mode") == "D")
    return (d.select("symbol", "date", "pos", (F.col("log_return") * 100.0).alias("return_pct"),
                     (F.lag("log_return").over(w) * 100.0).alias("prev_return_pct"))
            .filter(F.col("pos") >= 1).drop("pos"))


def rolling_return_volume_correlation(rets: DataFrame, daily: DataFrame, k: int = 60) -> DataFrame:
    """Full-window Pearson correlation of simple return and volume over k rows."""
    j = rets.select("symbol", "date", "ret").join(
        daily.select("symbol", "date", F.col("volume").cast("double").alias("vol")),
        ["symbol", "date"])
    w = _w("symbol").orderBy("date")
    f = w.rowsBetween(-(k - 1), 0)
    j = j.withColumn("_n", F.count(F.lit(1)).over(_w("symbol")))
    corr = F.when(
        (F.count("vol").over(f) == k) & (F.count("ret").over(f) == k),
        F.try_divide(F.covar_samp("ret", "vol").over(f),
                     F.stddev_samp("ret").over(f) * F.stddev_samp("vol").over(f)))
    return j.filter(F.col("_n") > k).select("symbol", "date", corr.alias("corr_60"))


def detect_frequency(series: DataFrame) -> DataFrame:
    """Median gap in days between consecutive dates; daily if at most 3.5."""
    w = _w("symbol", "mode").orderBy("date")
    gaps = series.select("symbol", "mode",
                         F.datediff("date", F.lag("date").over(w)).cast("double").alias("gap"))
    agg = gaps.groupBy("symbol", "mode").agg(F.median("gap").alias("m"))
    med = F.coalesce(F.col("m"), F.lit(999.0))
    return agg.select("symbol", "mode", med.alias("median_gap_days"), (med <= 3.5).alias("is_daily"))


def even_sample(daily: DataFrame, points: int = 1000) -> DataFrame:
    """At most ``points`` evenly spaced (price, volume) rows per symbol.

    Indices are floor(j * ((n - 1) / (points - 1))) in doubles, the last forced
    to n - 1, matching an evenly spaced grid over the row positions.
    """
    rows = daily.filter(F.col("volume").isNotNull())
    w = _w("symbol").orderBy("date")
    rows = rows.select("symbol", "date", "price", "volume",
                       (F.row_number().over(w) - 1).alias("i"),
                       F.count(F.lit(1)).over(_w("symbol")).alias("n"))
    grid = (rows.filter(F.col("i") == 0)
            .select("symbol", "n", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("j"))
            .select("symbol", F.expr(f"j * (n - 1) div {points - 1}").alias("i"))
            .distinct())
    keep = (F.col("n") <= points)
    sampled = rows.join(grid, ["symbol", "i"], "left_semi")
    return (rows.filter(keep).unionByName(sampled.filter(~keep))
            .select("symbol", "date", "price", "volume"))
