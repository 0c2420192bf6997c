"""Reference SQL (DuckDB dialect) for the drift backtest path in ``backtest_jobs``."""

from .data_sql import _MOMENTUM, BASE

_BT = BASE + """,
feat AS (
  SELECT l.symbol, l.mode, l.date, l.pos, s.price, l.log_return,
         lag(s.price) OVER (PARTITION BY l.symbol, l.mode ORDER BY l.pos) AS prev_price
  FROM log_returns l JOIN series s ON s.symbol = l.symbol AND s.mode = l.mode AND s.date = l.date),
counts AS (SELECT symbol, mode, count(*) AS n FROM log_returns GROUP BY ALL),
blk AS (
  SELECT c.symbol, g.horizon_id, g.label, g.mode, g.steps AS h, c.n, c.n - 2 * g.steps AS t
  FROM counts c JOIN horizon_grid g ON g.mode = c.mode
  WHERE c.n > 3 * g.steps + 20),
split AS (
  SELECT f.symbol, b.horizon_id, f.date, f.pos,
         CASE WHEN f.pos < b.t THEN 'train' WHEN f.pos < b.t + b.h THEN 'validation' ELSE 'test' END AS split,
         f.log_return,
         CASE WHEN f.pos >= b.t + b.h THEN max(CASE WHEN f.pos = b.t + b.h - 2 THEN f.price END) OVER w
              WHEN f.pos >= b.t THEN max(CASE WHEN f.pos = b.t - 2 THEN f.price END) OVER w END AS start_price,
         CASE WHEN f.pos >= b.t THEN f.prev_price END AS actual_price
  FROM feat f JOIN blk b ON b.symbol = f.symbol AND b.mode = f.mode
  WINDOW w AS (PARTITION BY f.symbol, b.horizon_id)),
stages AS (
  SELECT symbol, horizon_id, mode, h, 'validation' AS stage, t AS train_len FROM blk
  UNION ALL SELECT symbol, horizon_id, mode, h, 'test', t + h FROM blk
  UNION ALL SELECT c.symbol, g.horizon_id, g.mode, g.steps, 'final', c.n
  FROM counts c JOIN horizon_grid g ON g.mode = c.mode),
drift AS (
  SELECT s.symbol, s.horizon_id, s.stage, any_value(s.h) AS h, avg(f.log_return) AS mu
  FROM stages s JOIN feat f ON f.symbol = s.symbol AND f.mode = s.mode AND f.pos < s.train_len
  GROUP BY s.symbol, s.horizon_id, s.stage)
"""

CHRONOLOGICAL_SPLIT = "WITH " + _BT + "SELECT * FROM split"

DRIFT_FORECAST = "WITH " + _BT + """
SELECT symbol, horizon_id, stage, 'random_walk' AS model, k.range::INTEGER AS step, mu AS log_return
FROM drift, range(1, 10000) k WHERE k.range <= h
"""

FUTURE_EXOG = "WITH " + _BT + _MOMENTUM + """, fx AS (SELECT * FROM features)
SELECT s.symbol, s.horizon_id, s.stage, k.range::INTEGER AS step,
       f.volume_norm, f.momentum_5, f.momentum_10, f.hist_vol
FROM stages s JOIN fx f ON f.symbol = s.symbol AND f.mode = s.mode AND f.pos = s.train_len - 1,
     range(1, 10000) k WHERE k.range <= s.h
"""

DRIFT_BACKTEST = "WITH " + _BT + """,
fc AS (
  SELECT d.symbol, d.horizon_id, d.stage AS split, k.range AS step, d.mu
  FROM drift d, range(1, 10000) k WHERE k.range <= d.h AND d.stage <> 'final'),
act AS (
  SELECT symbol, horizon_id, split, start_price, actual_price,
         row_number() OVER (PARTITION BY symbol, horizon_id, split ORDER BY pos) AS step
  FROM split WHERE split <> 'train'),
err AS (
  SELECT a.symbol, a.horizon_id, a.split,
         sqrt(avg(power(a.start_price * exp(f.step * f.mu) - a.actual_price, 2))) AS rmse,
         avg(abs(a.start_price * exp(f.step * f.mu) - a.actual_price)) AS mae,
         avg(abs(a.start_price * exp(f.step * f.mu) - a.actual_price)
             / greatest(abs(a.actual_price), 2.220446049250313e-16)) * 100 AS mape
  FROM act a JOIN fc f ON f.symbol = a.symbol AND f.horizon_id = a.horizon_id AND f.split = a.split
       AND f.step = a.step
  GROUP BY ALL)
SELECT e.symbol, e.horizon_id, b.label, e.split, e.rmse, e.mae, e.mape,
  CASE WHEN t.mape IS NULL THEN 'unknown' WHEN t.mape < 5 THEN 'high' WHEN t.mape < 15 THEN 'medium' ELSE 'low' END AS quality
FROM err e JOIN blk b ON b.symbol = e.symbol AND b.horizon_id = e.horizon_id
LEFT JOIN err t ON t.symbol = e.symbol AND t.horizon_id = e.horizon_id AND t.split = 'test'
"""
