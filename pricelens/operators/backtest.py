"""Chronological backtests: splits, drift, compounding, errors and ranking.

A series of N returns is cut into train (first T = N - 2H), validation (next
H) and test (last H) blocks. Each model is fitted per (symbol, horizon,
stage): stage 'validation' trains on the train block, 'test' on train plus
validation, 'final' on all returns. Forecast log returns are compounded from
the block's start price and scored on prices.

Start and scored prices are deliberately one row early, the established
convention of these reports: with
prices P[0..N] (P[j+1] on return j's date) validation starts from P[T-1] and
the return at position j is scored against P[j], so P[N] is never scored.

Joins against the horizon table are broadcast behind a row-count check; every
symbol-side table keeps its (symbol, mode) partitioning, so windows partitioned
by (symbol, mode, horizon) reuse it without another exchange.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .horizons import small

EPS = 2.220446049250313e-16
MODEL_ORDER = ["random_walk", "ar1", "arima", "xgb", "ridge", "lasso", "elasticnet"]
FEATURES = ["volume_norm", "momentum_5", "momentum_10", "hist_vol"]


def model_rank(col: Column) -> Column:
    """Position of a model name in the fixed tie-break order."""
    expr = F.lit(len(MODEL_ORDER))
    for i, m in reversed(list(enumerate(MODEL_ORDER))):
        expr = F.when(col == m, F.lit(i)).otherwise(expr)
    return expr


def blocks(eligibility: DataFrame, grid: DataFrame) -> DataFrame:
    """Backtestable (symbol, horizon) pairs with N, H, T and the mode."""
    g = small(grid.select("horizon_id", "mode", "label", "invested_days"))
    return (eligibility.filter(F.col("backtest_ok"))
            .join(g, "horizon_id")
            .select("symbol", "horizon_id", "mode", "label", "invested_days",
                    F.col("steps").alias("H"), F.col("n_returns").alias("N"),
                    F.col("train_returns").alias("T")))


def stages(eligibility: DataFrame, grid: DataFrame) -> DataFrame:
    """Training extent of every (symbol, horizon, stage).

    ``train_len`` counts the training returns (positions 0..train_len-1).
    Validation and test exist only for backtestable pairs; the final stage
    exists for every symbol with returns in the horizon's mode.
    """
    g = small(grid.select("horizon_id", "mode", "label", "invested_days"))
    e = eligibility.join(g, "horizon_id").filter(F.col("n_returns") > 0)
    n, h, t = F.col("n_returns"), F.col("steps"), F.col("train_returns")
    st = F.explode(F.array(
        F.struct(F.lit("validation").alias("stage"), t.alias("train_len")),
        F.struct(F.lit("test").alias("stage"), (t + h).alias("train_len")),
        F.struct(F.lit("final").alias("stage"), n.alias("train_len")),
    ))
    out = e.select("symbol", "horizon_id", "mode", "label", "invested_days",
                   F.col("steps").alias("H"), "backtest_ok", st.alias("s"))
    out = out.select("symbol", "horizon_id", "mode", "label", "invested_days", "H",
                     "s.stage", F.col("s.train_len").cast("long").alias("train_len"), "backtest_ok")
    return out.filter((F.col("stage") == "final") | F.col("backtest_ok")).drop("backtest_ok")


def with_prev_price(features: DataFrame) -> DataFrame:
    """Add P[pos]: the price on the previous kept return's date."""
    w = Window.partitionBy("symbol", "mode").orderBy("pos")
    return features.withColumn("prev_price", F.lag("price").over(w))


def chronological_split(features: DataFrame, blk: DataFrame) -> DataFrame:
    """Every return of a backtestable pair labelled train, validation or test."""
    f = with_prev_price(features.select("symbol", "mode", "date", "pos", "price", "log_return"))
    pos, T, H = F.col("pos"), F.col("T"), F.col("H")
    # Start prices are looked up by position, so a reader of the short last blocks never sorts the training rows.
    at = F.inline(F.array(F.struct(F.lit("validation").alias("of"), (T - 2).alias("pos")), F.struct(F.lit("test").alias("of"), (T + H - 2).alias("pos"))))
    found = blk.select("symbol", "mode", "horizon_id", at).join(f.select("symbol", "mode", "pos", "price"), ["symbol", "mode", "pos"])
    starts = found.groupBy("symbol", "mode", "horizon_id").agg(*[F.max(F.when(F.col("of") == of, F.col("price"))).alias(of) for of in ("validation", "test")])
    pairs = blk.select("symbol", "mode", "horizon_id", "H", "T").join(starts, ["symbol", "mode", "horizon_id"], "left")
    j = f.join(pairs, ["symbol", "mode"])
    split = F.when(pos < T, "train").when(pos < T + H, "validation").otherwise("test")
    start = F.when(split == "validation", F.col("validation")).when(split == "test", F.col("test"))
    actual = F.when(split != "train", F.col("prev_price"))
    return j.select("symbol", "horizon_id", "date", "pos", split.alias("split"), "log_return",
                    start.alias("start_price"), actual.alias("actual_price"))


def drift_fit(features: DataFrame, st: DataFrame) -> DataFrame:
    """Mean training log return per (symbol, horizon, stage): the running mean at the last training row."""
    so_far = Window.partitionBy("symbol", "mode").orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)
    means = features.select("symbol", "mode", (F.col("pos") + 1).cast("long").alias("train_len"), F.avg("log_return").over(so_far).alias("mu"))
    return st.select("symbol", "mode", "horizon_id", "stage", "H", "train_len").join(means, ["symbol", "mode", "train_len"]).drop("mode", "train_len")


def drift_forecast(fit: DataFrame) -> DataFrame:
    """Random walk with drift: every step forecasts the training mean."""
    return fit.select("symbol", "horizon_id", "stage", F.lit("random_walk").alias("model"),
                      F.explode(F.sequence(F.lit(1), F.col("H"))).alias("step"),
                      F.col("mu").alias("log_return"))


def last_training_row(features: DataFrame, st: DataFrame) -> DataFrame:
    """The feature row at the last training position of each stage."""
    f = features.select("symbol", "mode", "pos", *FEATURES)
    j = f.join(st.select("symbol", "mode", "horizon_id", "stage", "H",
                         (F.col("train_len") - 1).alias("pos")), ["symbol", "mode", "pos"])
    return j


def future_exog(features: DataFrame, st: DataFrame) -> DataFrame:
    """The last training feature row held constant over steps 1..H."""
    last = last_training_row(features, st)
    return last.select("symbol", "horizon_id", "stage",
                       F.explode(F.sequence(F.lit(1), F.col("H"))).alias("step"), *FEATURES)


def start_prices(split: DataFrame, st: DataFrame, series: DataFrame) -> DataFrame:
    """Start price of every (symbol, horizon, stage) block.

    Validation and test take the block's start price from the split; the
    final stage takes the last price of the horizon mode's series.
    """
    blocks_ = (split.filter(F.col("split") != "train")
               .groupBy("symbol", "horizon_id", F.col("split").alias("stage"))
               .agg(F.first("start_price").alias("start")))
    last = series.groupBy("symbol", "mode").agg(F.max_by("price", "date").alias("start"))
    final = (st.filter(F.col("stage") == "final").select("symbol", "mode", "horizon_id", "stage")
             .join(last, ["symbol", "mode"]).drop("mode"))
    return blocks_.unionByName(final)


def compound_prices(forecasts: DataFrame, starts: DataFrame) -> DataFrame:
    """start * exp(running sum of forecast log returns) per model path."""
    w = (Window.partitionBy("symbol", "horizon_id", "stage", "model").orderBy("step")
         .rowsBetween(Window.unboundedPreceding, 0))
    j = forecasts.join(starts, ["symbol", "horizon_id", "stage"])
    return j.select("symbol", "horizon_id", "stage", "model", "step",
                    (F.col("start") * F.exp(F.sum("log_return").over(w))).alias("price"))


def scored_prices(split: DataFrame) -> DataFrame:
    """Actual prices of the validation and test blocks, numbered by step."""
    s = split.filter(F.col("split") != "train")
    w = Window.partitionBy("symbol", "horizon_id", "split").orderBy("pos")
    return s.select("symbol", "horizon_id", "split", F.row_number().over(w).alias("step"),
                    "actual_price")


def forecast_errors(prices: DataFrame, actual: DataFrame) -> DataFrame:
    """Price-level RMSE, MAE and MAPE (%) per model and split."""
    p = prices.filter(F.col("stage") != "final").withColumnRenamed("stage", "split")
    j = p.join(actual, ["symbol", "horizon_id", "split", "step"])
    e = F.col("price") - F.col("actual_price")
    return j.groupBy("symbol", "horizon_id", "split", "model").agg(
        F.sqrt(F.avg(e * e)).alias("rmse"),
        F.avg(F.abs(e)).alias("mae"),
        (F.avg(F.abs(e) / F.greatest(F.abs(F.col("actual_price")), F.lit(EPS))) * 100).alias("mape"),
    )


def quality_label(mape: Column) -> Column:
    return (F.when(mape.isNull(), "unknown").when(mape < 5, "high")
            .when(mape < 15, "medium").otherwise("low"))


def drift_backtest(errors: DataFrame, blk: DataFrame) -> DataFrame:
    """Drift's validation and test errors with the quality of its test MAPE."""
    d = errors.filter(F.col("model") == "random_walk")
    w = Window.partitionBy("symbol", "horizon_id")
    test_mape = F.max(F.when(F.col("split") == "test", F.col("mape"))).over(w)
    j = d.join(blk.select("symbol", "horizon_id", "label"), ["symbol", "horizon_id"])
    return j.select("symbol", "horizon_id", "label", "split", "rmse", "mae", "mape",
                    quality_label(test_mape).alias("quality"))


def mape_guard(metrics: DataFrame, guarded=("ar1", "xgb"), limit: float = 100.0) -> DataFrame:
    """Drop ar1 and xgb rows whose MAPE is not below ``limit``; keep the rest."""
    keep = ~F.col("model").isin(*guarded) | (F.col("mape") < limit)
    return metrics.filter(keep)


def select_best_model(guarded: DataFrame, daily: DataFrame, grid: DataFrame) -> DataFrame:
    """Lowest validation RMSE per (symbol, horizon); random_walk without metrics."""
    v = guarded.filter(F.col("split") == "validation")
    best = v.groupBy("symbol", "horizon_id").agg(
        F.min_by(F.struct("model", "rmse"),
                 F.struct("rmse", model_rank(F.col("model")).alias("r"))).alias("b"))
    pairs = daily.select("symbol").distinct().crossJoin(small(grid.select("horizon_id")))
    j = pairs.join(best, ["symbol", "horizon_id"], "left")
    return j.select("symbol", "horizon_id",
                    F.coalesce(F.col("b.model"), F.lit("random_walk")).alias("best_model"),
                    F.col("b.rmse").alias("val_rmse"))


def signal_quality(best: DataFrame, guarded: DataFrame) -> DataFrame:
    """Winner's test MAPE (else validation MAPE) graded high, medium or low."""
    m = guarded.groupBy("symbol", "horizon_id", "model").agg(
        F.max(F.when(F.col("split") == "test", F.col("mape"))).alias("t"),
        F.max(F.when(F.col("split") == "validation", F.col("mape"))).alias("v"))
    j = best.join(m.withColumnRenamed("model", "best_model"), ["symbol", "horizon_id", "best_model"], "left")
    mape = F.coalesce(F.col("t"), F.col("v"))
    return j.select("symbol", "horizon_id", "best_model", mape.alias("best_mape"),
                    quality_label(mape).alias("quality"))


def model_comparison(guarded: DataFrame, best: DataFrame) -> DataFrame:
    """Models ranked by RMSE per split, against the drift baseline."""
    w = Window.partitionBy("symbol", "horizon_id", "split")
    base = F.max(F.when(F.col("model") == "random_walk", F.col("rmse"))).over(w)
    has_base = F.max((F.col("model") == "random_walk").cast("int")).over(w) > 0
    rank = F.row_number().over(w.orderBy("rmse", model_rank(F.col("model")))).cast("int")
    j = guarded.join(best.select("symbol", "horizon_id", "best_model"), ["symbol", "horizon_id"], "left")
    j = j.select("*", base.alias("_base"), has_base.alias("_has"), rank.alias("rank"))
    beats = (F.when(~F.col("_has"), F.lit(None).cast("string"))
             .when(F.col("model") == "random_walk", "Baseline")
             .when(F.col("rmse") < F.col("_base"), "Yes").otherwise("No"))
    impr = F.when(F.col("_has") & (F.col("_base") != 0),
                  (F.col("_base") - F.col("rmse")) / F.col("_base") * 100)
    status = (F.when(F.col("model") == F.col("best_model"), "selected")
              .when(F.col("model") == "random_walk", "baseline").otherwise("candidate"))
    return j.select("symbol", "horizon_id", "split", "model", "rank", "rmse", "mae", "mape",
                    beats.alias("beats_baseline"), impr.alias("improvement_pct"), status.alias("status"))


def write_model_comparison(comparison: DataFrame, path: str) -> DataFrame:
    """Store a run's comparison rows by symbol, replacing those symbols' older runs.

    Dynamic partition overwrite rewrites only the symbol folders this run
    writes; every other symbol's stored results stay. Returns the written rows.
    """
    out = comparison.select("symbol", "horizon_id", "split", "model", "rank", "rmse", "mae",
                            "mape", "beats_baseline",
                            F.current_timestamp().alias("run_stamp"))
    (out.repartition("symbol").sortWithinPartitions("horizon_id", "split", "rank")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("symbol").parquet(path))
    # The stated schema keeps symbols of digits as text, and an empty table readable.
    return out.sparkSession.read.schema(out.schema).parquet(path).select(out.columns)


def long_horizon_override(best: DataFrame, grid: DataFrame) -> DataFrame:
    """Replace an ar1 or arima winner by drift on long horizons."""
    g = small(grid.select("horizon_id", "steps", "mode", "invested_days"))
    j = best.join(g, "horizon_id")
    long_ = ((F.col("invested_days") >= 180) | (F.col("steps") > 20)
             | ((F.col("mode") == "M") & (F.col("steps") >= 3)))
    ov = F.col("best_model").isin("ar1", "arima") & long_
    return j.select("symbol", "horizon_id", "best_model",
                    F.when(ov, "random_walk").otherwise(F.col("best_model")).alias("forecast_model"),
                    ov.alias("drift_override"))
