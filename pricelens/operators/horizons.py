"""Forecast horizons: resolution, calendars, history windows, eligibility.

The horizon table has one row per requested horizon (tens of rows), so it is
broadcast to every symbol after a size check; each symbol-side table keeps its
own partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HORIZON_BROADCAST_LIMIT = 10_000


def small(df: DataFrame, limit: int = HORIZON_BROADCAST_LIMIT) -> DataFrame:
    """Broadcast a table only when its row count is proven under ``limit``.

    Past the limit the join falls back to a shuffle join that AQE may still
    convert at run time.
    """
    n = df.count()
    return F.broadcast(df) if n <= limit else df


def _label(value, unit):
    as_int = F.col("value") == F.floor(F.col("value"))
    text = F.when(as_int & (F.abs(value) < 1e15), value.cast("long").cast("string")).otherwise(value.cast("string"))
    return F.concat(text, F.lit(" "), unit, F.when(value == 1.0, F.lit("")).otherwise(F.lit("s")))


def horizon_grid(requests: DataFrame) -> DataFrame:
    """Resolve each requested horizon into steps, mode, calendar and windows.

    'day' keeps its value as trading days (mode D); 'month' counts months and
    any other unit counts years (mode M, 21 trading days per step).
    """
    v, unit = F.col("value"), F.col("unit")
    steps = (F.when(unit == "day", F.greatest(F.lit(1), F.ceil(v)))
             .when(unit == "month", F.greatest(F.lit(1), F.ceil(v)))
             .otherwise(F.greatest(F.lit(1), F.ceil(F.lit(12.0) * v)))).cast("int")
    daily = unit == "day"
    g = requests.filter(v.isNotNull()).select(
        "horizon_id", _label(v, unit).alias("label"), steps.alias("steps"),
        F.when(daily, "D").otherwise("M").alias("mode"),
        F.when(daily, "1d").otherwise("1mo").alias("interval"),
        F.when(daily, "B").otherwise("MS").alias("freq"),
        F.col("vol_window").alias("_req"))
    days = F.when(F.col("mode") == "D", F.col("steps")).otherwise(F.col("steps") * 21).cast("int")
    g = g.withColumn("invested_days", days)
    d = F.col("invested_days")
    auto = (F.when(d <= 15, 10).when(d <= 35, 21).when(d <= 80, 63).when(d <= 160, 126).otherwise(252))
    vw = F.when(F.col("_req").isNotNull(), F.greatest(F.col("_req"), F.lit(5))).otherwise(auto).cast("int")
    return g.select("horizon_id", "label", "steps", "mode", "interval", "freq",
                    "invested_days", vw.alias("vol_window"))


def weekday_after(d, k):
    """The k-th weekday strictly after date d (no holidays); weekends roll to Monday."""
    wd = F.weekday(d)
    u = F.least(wd, F.lit(4))
    return F.date_add(d, (u - wd + k + F.lit(2) * F.floor((u + k) / 5)).cast("int"))


def step_date(mode, last_date, k):
    return F.when(mode == "D", weekday_after(last_date, k)).otherwise(
        F.add_months(F.trunc(last_date, "month"), k))


def future_calendar(daily: DataFrame, grid: DataFrame) -> DataFrame:
    """Dates of steps 1..H after each symbol's last daily date, per horizon."""
    last = daily.groupBy("symbol").agg(F.max("date").alias("last_date"))
    j = last.crossJoin(small(grid.select("horizon_id", "steps", "mode")))
    j = j.select("symbol", "horizon_id", "mode", "last_date",
                 F.explode(F.sequence(F.lit(1), F.col("steps"))).alias("step"))
    return j.select("symbol", "horizon_id", "step",
                    step_date(F.col("mode"), F.col("last_date"), F.col("step")).alias("date"))


def trailing_history(daily: DataFrame, grid: DataFrame) -> DataFrame:
    """The last 90 (H <= 10) or 730 calendar days of prices beside each horizon.

    Falls back to the whole series when fewer than three rows remain.
    """
    whole = Window.partitionBy("symbol")
    base = daily.select("symbol", "date", "price", F.max("date").over(whole).alias("_last"),
                        F.count(F.lit(1)).over(whole).alias("_n"))
    lookbacks = small(grid.select("horizon_id",
                                  F.when(F.col("steps") <= 10, 90).otherwise(730).alias("lb")))
    j = base.crossJoin(lookbacks)
    recent = F.col("date") >= F.date_sub(F.col("_last"), F.col("lb"))
    per = Window.partitionBy("symbol", "horizon_id")
    j = j.withColumn("_k", F.sum(recent.cast("int")).over(per))
    return j.filter(recent | (F.col("_k") < 3)).select("symbol", "horizon_id", "date", "price")


def series_eligibility(daily: DataFrame, lr: DataFrame, grid: DataFrame) -> DataFrame:
    """Per symbol and horizon: return count and which model families can run."""
    counts = lr.groupBy("symbol", "mode").agg(F.count(F.lit(1)).alias("n"))
    syms = daily.select("symbol").distinct()
    g = small(grid.select("horizon_id", "steps", "mode"))
    j = syms.crossJoin(g).join(counts, ["symbol", "mode"], "left")
    n = F.coalesce(F.col("n"), F.lit(0)).cast("long")
    h = F.col("steps")
    ok = n > F.lit(3) * h + F.lit(20)
    train = F.when(ok, n - F.lit(2) * h).cast("long")
    design = F.when(train.isNotNull(), F.greatest(train - 5, F.lit(0))).cast("long")
    return j.select(
        "symbol", "horizon_id", n.alias("n_returns"), "steps", ok.alias("backtest_ok"),
        train.alias("train_returns"), design.alias("design_rows"),
        F.coalesce(ok & (design >= 30), F.lit(False)).alias("linear_ok"),
        F.coalesce(ok & (design >= 20), F.lit(False)).alias("trees_ok"),
        F.coalesce(ok & (train >= 10), F.lit(False)).alias("ar1_features_ok"),
    )


def resolve_forecast_requests(requests: DataFrame, grid: DataFrame, daily: DataFrame) -> DataFrame:
    """Validate submitted forecast requests and apply defaults.

    Status is the first failing check: bad_horizon, unknown_symbol,
    bad_num_sims; else ok. Resubmissions stay separate rows.
    """
    known = daily.select("symbol").distinct().withColumn("_known", F.lit(True))
    r = requests.select("request_id", F.upper(F.regexp_replace("ticker", r"^\s+|\s+$", "")).alias("symbol"),
                        "horizon_id",
                        F.coalesce(F.col("num_sims"), F.lit(500)).cast("int").alias("num_sims"),
                        "use_ml")
    g = small(grid.select("horizon_id", "label", "steps", "mode", F.lit(True).alias("_hz")))
    j = r.join(g, "horizon_id", "left").join(known, "symbol", "left")
    status = (F.when(F.col("_hz").isNull(), "bad_horizon")
              .when(F.col("_known").isNull(), "unknown_symbol")
              .when(F.col("num_sims") < 1, "bad_num_sims")
              .otherwise("ok"))
    return j.select("request_id", "symbol", "horizon_id", "label", "steps", "mode",
                    "num_sims", "use_ml", status.alias("status"))
