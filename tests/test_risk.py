"""Scenario and forecast operators against brute force on small rows built here."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricelens.functions.numeric import keyed_normal, keyed_normal_np
from pricelens.operators import backtest as bt
from pricelens.operators import risk as rk


def test_keyed_draws_ignore_partitioning(spark):
    base = spark.range(5000).select(F.col("id").alias("k"))
    a = base.repartition(7).select("k", keyed_normal(F.lit(42), F.lit("AB"), F.col("k")).alias("z"))
    b = base.coalesce(1).select("k", keyed_normal(F.lit(42), F.lit("AB"), F.col("k")).alias("z"))
    left = {r.k: r.z for r in a.collect()}
    right = {r.k: r.z for r in b.collect()}
    assert left == right
    z = np.array(list(left.values()))
    assert abs(z.mean()) < 0.05 and abs(z.std() - 1) < 0.05


def test_draws_in_tasks_equal_those_of_columns(spark):
    rows = spark.range(3000).select((F.col("id") * 7919 - 5).alias("seed"), F.concat(F.lit("Ü^"), "id").alias("symbol"), (F.col("id") % 41 - 1).cast("int").alias("a"), (F.col("id") * 70001).cast("int").alias("b"))
    got = rows.select("a", "b", F.xxhash64("seed", "symbol").alias("key"), keyed_normal(*map(F.col, ("seed", "symbol", "a", "b"))).alias("z")).toPandas()
    assert np.allclose(keyed_normal_np(got["key"].to_numpy(), got["a"].to_numpy(), got["b"].to_numpy()), got["z"], rtol=1e-12, atol=1e-15)


def test_shocks_are_drawn_inside_tasks(spark):
    champ = spark.createDataFrame([("r", "S", 1, 1, 0.01, 50.0)], "run_id string, symbol string, horizon_id long, step int, log_return double, last_price double")
    prices = rk.scenario_prices(champ, spark.createDataFrame([("r", 1, 0.02)], "run_id string, step int, shock_sd double"), spark.createDataFrame([("r", 4, 9)], "run_id string, num_sims int, seed long"))
    assert "transform(" not in prices._jdf.queryExecution().optimizedPlan().toString()


def test_a_last_price_of_zero_has_no_percentages(spark):
    day = dt.date(2024, 1, 1)
    forecast = spark.createDataFrame([(s, s, 1, 1, "ok", p, p, p, 2 * p, 9.0) for s, p in (("Z", 0.0), ("S", 5.0))],
                                     "run_id string, symbol string, horizon_id long, step int, status string, price double, p10 double, p50 double, p90 double, vol_annual_pct double")
    daily = spark.createDataFrame([("Z", day, 0.0), ("S", day, 4.0)], "symbol string, date date, price double")
    got = {r.symbol: (r.price_change, r.price_change_pct, r.expected_return_pct, r.risk_level) for r in rk.risk_summary(forecast, daily).collect()}
    assert got == {"Z": (0.0, None, None, None), "S": (1.0, 25.0, 25.0, "HIGH")}


def test_scenario_percentiles_match_numpy(spark):
    rng = np.random.default_rng(0)
    rows = [("r1", "S", 1, s, k, float(v)) for k in (1, 2) for s, v in enumerate(rng.normal(100, 5, 501))]
    rows += [("r2", "T", 2, 0, 1, 7.0)]
    df = spark.createDataFrame(rows, "run_id string, symbol string, horizon_id long, scenario int, "
                                     "step int, price double")
    out = {(r.run_id, r.step): r for r in rk.scenario_percentiles(df).collect()}
    for k in (1, 2):
        vals = [row[5] for row in rows if row[0] == "r1" and row[4] == k]
        p10, p50, p90 = np.percentile(vals, [10, 50, 90])
        r = out[("r1", k)]
        assert np.allclose([r.p10, r.p50, r.p90], [p10, p50, p90], rtol=1e-12)
    assert out[("r2", 1)].p10 == out[("r2", 1)].p90 == 7.0


def test_compound_prices_is_exact(spark):
    fc = spark.createDataFrame(
        [("S", 1, "final", "m", k, r) for k, r in enumerate([0.01, -0.02, 0.005], start=1)],
        "symbol string, horizon_id long, stage string, model string, step int, log_return double")
    starts = spark.createDataFrame([("S", 1, "final", 50.0)],
                                   "symbol string, horizon_id long, stage string, start double")
    got = [r.price for r in bt.compound_prices(fc, starts).orderBy("step").collect()]
    assert np.allclose(got, 50.0 * np.exp(np.cumsum([0.01, -0.02, 0.005])), rtol=1e-14)


def test_asof_volatility_takes_latest_on_or_before(spark):
    d = dt.date(2024, 1, 1)
    steps = spark.createDataFrame(
        [("r", 1, d + dt.timedelta(days=1)), ("r", 2, d + dt.timedelta(days=5)), ("r", 3, d)],
        "run_id string, step int, date date")
    vol = spark.createDataFrame(
        [("r", d + dt.timedelta(days=1), 10.0), ("r", d + dt.timedelta(days=3), 30.0),
         ("r", d + dt.timedelta(days=9), 90.0)],
        "run_id string, date date, vol_annual_pct double")
    got = {r.step: r.vol_annual_pct for r in rk.asof_volatility(steps, vol).collect()}
    assert got == {1: 10.0, 2: 30.0, 3: None}


def test_scenario_prices_equal_a_loop_and_are_not_shuffled(spark):
    champ = spark.createDataFrame([("r", "S", 1, k, 0.01 * k, 50.0) for k in (1, 2, 3)], "run_id string, symbol string, horizon_id long, step int, log_return double, last_price double")
    shocks = spark.createDataFrame([("r", 1, 0.02), ("r", 2, None), ("r", 3, 0.05)], "run_id string, step int, shock_sd double")
    runs = spark.createDataFrame([("r", 4, 9)], "run_id string, num_sims int, seed long")
    prices = rk.scenario_prices(champ, shocks, runs)
    got = {(x.scenario, x.step): x.price for x in rk.price_scenarios(prices).collect()}
    keys = spark.range(4).select(F.col("id").cast("int").alias("s"), F.explode(F.sequence(F.lit(1), F.lit(3))).alias("k"))
    z = {(x.s, x.k): x.z for x in keys.select("s", "k", keyed_normal(F.lit(9).cast("long"), F.lit("S"), F.lit(1).cast("long"), "s", "k").alias("z")).collect()}
    for s in range(4):
        first, third = 0.01 + 0.02 * z[s, 1], 0.03 + 0.05 * z[s, 3]
        assert [got[s, k] for k in (1, 2, 3)] == pytest.approx([50 * math.exp(x) for x in (first, first, first + third)])
    q = {x.step: x for x in rk.scenario_percentiles(prices).collect()}
    for k in (1, 2, 3):
        want = np.percentile([got[s, k] for s in range(4)], [10, 50, 90])
        assert (q[k].p10, q[k].p50, q[k].p90) == pytest.approx(tuple(want))
    plan = rk.price_scenarios(prices)._jdf.queryExecution().optimizedPlan().toString()
    assert "Window" not in plan
