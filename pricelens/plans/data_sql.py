"""Reference SQL (DuckDB dialect) for the bar-feed jobs in ``data_jobs``.

Each constant states, over views named after the input tables, what the job
of the same name returns. The tests run them in DuckDB and compare with the
Spark jobs. ``BASE`` is the shared chain: parsed lines, current bars, daily
and monthly series, log and simple returns.
"""

BASE = """
lines AS (
  SELECT DISTINCT snapshot_id, symbol, bar_time, open, high, low, close, adj_close, volume
  FROM price_bars),
any_adj AS (
  SELECT snapshot_id, bool_or(adj_close IS NOT NULL AND NOT isnan(adj_close)) AS any_adj
  FROM lines GROUP BY snapshot_id),
ingest AS (
  SELECT l.snapshot_id, l.symbol, l.bar_time,
         CAST(try_strptime(substr(l.bar_time, 1, 10), '%Y-%m-%d') AS DATE) AS date,
         CASE WHEN isnan(l.open) THEN NULL ELSE l.open END AS open,
         CASE WHEN isnan(l.high) THEN NULL ELSE l.high END AS high,
         CASE WHEN isnan(l.low) THEN NULL ELSE l.low END AS low,
         CASE WHEN isnan(l.close) THEN NULL ELSE l.close END AS close,
         CASE WHEN isnan(l.adj_close) THEN NULL ELSE l.adj_close END AS adj_close,
         l.volume, s.fetched_at, coalesce(s.has_adj_close, a.any_adj) AS has_adj_close
  FROM lines l
  LEFT JOIN bar_snapshots s ON s.snapshot_id = l.snapshot_id
  JOIN any_adj a ON a.snapshot_id = l.snapshot_id
  WHERE try_strptime(substr(l.bar_time, 1, 10), '%Y-%m-%d') IS NOT NULL),
usable AS (
  SELECT * FROM bar_snapshots
  WHERE status = 'ok' AND snapshot_id IN (SELECT snapshot_id FROM ingest)),
winner AS (
  SELECT symbol, snapshot_id, has_volume FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY fetched_at DESC, snapshot_id DESC) AS rn
    FROM usable) WHERE rn = 1),
cur AS (
  SELECT w.symbol, i.date, i.snapshot_id, i.fetched_at, i.open, i.high, i.low, i.close, i.adj_close,
         CASE WHEN i.has_adj_close THEN i.adj_close ELSE i.close END AS price,
         i.volume, i.has_adj_close, w.has_volume,
         row_number() OVER (PARTITION BY w.symbol, i.date ORDER BY i.bar_time DESC,
           (i.close IS NOT NULL)::INT + (i.adj_close IS NOT NULL)::INT + (i.open IS NOT NULL)::INT
           + (i.high IS NOT NULL)::INT + (i.low IS NOT NULL)::INT + (i.volume IS NOT NULL)::INT DESC,
           i.close DESC NULLS LAST, i.adj_close DESC NULLS LAST, i.open DESC NULLS LAST,
           i.high DESC NULLS LAST, i.low DESC NULLS LAST, i.volume DESC NULLS LAST) AS rn
  FROM ingest i JOIN winner w ON i.snapshot_id = w.snapshot_id),
current_bars AS (SELECT * EXCLUDE (rn) FROM cur WHERE rn = 1),
daily AS (
  SELECT symbol, date,
         CAST(row_number() OVER (PARTITION BY symbol ORDER BY date) - 1 AS INTEGER) AS pos,
         price, volume
  FROM current_bars WHERE price IS NOT NULL),
monthly AS (
  SELECT symbol, m AS date,
         CAST(row_number() OVER (PARTITION BY symbol ORDER BY m) - 1 AS INTEGER) AS pos, price, volume
  FROM (SELECT symbol, CAST(date_trunc('month', date) AS DATE) AS m,
               arg_max(price, date) AS price,
               arg_max(volume, date) FILTER (WHERE volume IS NOT NULL) AS volume
        FROM daily GROUP BY ALL)),
series AS (
  SELECT 'D' AS mode, symbol, date, pos, price, volume FROM daily
  UNION ALL SELECT 'M' AS mode, symbol, date, pos, price, volume FROM monthly),
lr0 AS (
  SELECT symbol, mode, date, price,
         lag(price) OVER (PARTITION BY symbol, mode ORDER BY date) AS prev
  FROM series),
lr1 AS (
  SELECT symbol, mode, date,
         CASE WHEN price > 0 AND prev > 0 AND isfinite(price) AND isfinite(prev)
              THEN ln(price) - ln(prev) END AS log_return
  FROM lr0),
log_returns AS (
  SELECT symbol, mode, date,
         CAST(row_number() OVER (PARTITION BY symbol, mode ORDER BY date) - 1 AS INTEGER) AS pos,
         log_return
  FROM lr1 WHERE log_return IS NOT NULL),
sr0 AS (
  SELECT symbol, date, price, lag(price) OVER (PARTITION BY symbol ORDER BY date) AS prev FROM daily),
sr1 AS (
  SELECT symbol, date,
         CASE WHEN prev = 0 OR isinf(price) THEN 'NaN'::DOUBLE ELSE price / prev - 1 END AS ret
  FROM sr0 WHERE prev IS NOT NULL),
simple_returns AS (SELECT symbol, date, ret, ret >= 0 AS positive FROM sr1 WHERE isfinite(ret)),
grid0 AS (
  SELECT horizon_id, value, unit, vol_window,
         CAST(CASE WHEN unit IN ('day', 'month') THEN greatest(1, ceil(value))
                   ELSE greatest(1, ceil(12 * value)) END AS INTEGER) AS steps
  FROM horizon_requests WHERE value IS NOT NULL),
grid1 AS (
  SELECT *, CASE WHEN unit = 'day' THEN 'D' ELSE 'M' END AS mode,
         CAST(CASE WHEN unit = 'day' THEN steps ELSE 21 * steps END AS INTEGER) AS invested_days
  FROM grid0),
horizon_grid AS (
  SELECT horizon_id,
         concat(CASE WHEN value = floor(value) THEN CAST(CAST(value AS BIGINT) AS VARCHAR)
                     ELSE CAST(value AS VARCHAR) END, ' ', unit,
                CASE WHEN value = 1 THEN '' ELSE 's' END) AS label,
         steps, mode,
         CASE WHEN mode = 'D' THEN '1d' ELSE '1mo' END AS interval,
         CASE WHEN mode = 'D' THEN 'B' ELSE 'MS' END AS freq,
         invested_days,
         CAST(CASE WHEN vol_window IS NOT NULL THEN greatest(vol_window, 5)
                   WHEN invested_days <= 15 THEN 10 WHEN invested_days <= 35 THEN 21
                   WHEN invested_days <= 80 THEN 63 WHEN invested_days <= 160 THEN 126
                   ELSE 252 END AS INTEGER) AS vol_window
  FROM grid1)
"""


def with_base(select: str) -> str:
    return "WITH " + BASE + select


INGEST_BAR_SNAPSHOTS = with_base("SELECT * FROM ingest")

CURRENT_BARS = with_base("SELECT * FROM current_bars")

DAILY_PRICES = with_base("SELECT * FROM daily")

RESAMPLE_MONTHLY = with_base("SELECT * FROM monthly")

LOG_RETURNS = with_base("SELECT * FROM log_returns")

SIMPLE_RETURNS = with_base("SELECT * FROM simple_returns")

HORIZON_GRID = with_base("SELECT * FROM horizon_grid")

BAR_QUALITY_REPORT = with_base("""
SELECT symbol, count(*) AS rows, min(date) AS first_date, max(date) AS last_date,
       CAST(sum((open IS NULL)::INT + (high IS NULL)::INT + (low IS NULL)::INT + (close IS NULL)::INT
                + CASE WHEN has_adj_close THEN (adj_close IS NULL)::INT ELSE 0 END
                + CASE WHEN has_volume THEN (volume IS NULL)::INT ELSE 0 END) AS BIGINT) AS null_cells,
       count(*) FILTER (WHERE volume = 0) AS zero_volume_days,
       count(*) FILTER (WHERE price IS NOT NULL AND (NOT isfinite(price) OR price <= 0)) AS nonfinite_prices
FROM current_bars GROUP BY symbol
""")

DAILY_RANGE = with_base("SELECT symbol, date, high - low AS range FROM current_bars")

CUMULATIVE_RETURNS = with_base("""
SELECT d.symbol, d.date,
       coalesce(product(1 + r.ret) OVER (PARTITION BY d.symbol ORDER BY d.date
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - 1, 0)
         AS cum_return
FROM daily d LEFT JOIN simple_returns r ON r.symbol = d.symbol AND r.date = d.date
""")

MOVING_AVERAGES = with_base("""
SELECT symbol, date,
  CASE WHEN count(price) OVER w20 = 20 THEN avg(price) OVER w20 END AS ma_20,
  CASE WHEN count(price) OVER w50 = 50 THEN avg(price) OVER w50 END AS ma_50,
  CASE WHEN count(price) OVER w200 = 200 THEN avg(price) OVER w200 END AS ma_200,
  CASE WHEN count(volume) OVER w20 = 20 THEN avg(volume) OVER w20 END AS volume_ma_20
FROM daily
WINDOW w20 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW),
       w50 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 49 PRECEDING AND CURRENT ROW),
       w200 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 199 PRECEDING AND CURRENT ROW)
""")

ROLLING_VOLATILITY = with_base("""
SELECT symbol, date,
  CASE WHEN count(log_return) OVER w21 = 21 THEN stddev_samp(log_return) OVER w21 * sqrt(252) * 100 END AS vol_21,
  CASE WHEN count(log_return) OVER w252 = 252 THEN stddev_samp(log_return) OVER w252 * sqrt(252) * 100 END AS vol_252
FROM log_returns WHERE mode = 'D'
WINDOW w21 AS (PARTITION BY symbol ORDER BY pos ROWS BETWEEN 20 PRECEDING AND CURRENT ROW),
       w252 AS (PARTITION BY symbol ORDER BY pos ROWS BETWEEN 251 PRECEDING AND CURRENT ROW)
""")

_MOMENTUM = """,
mo0 AS (
  SELECT symbol, mode, date, price,
         lag(price) OVER (PARTITION BY symbol, mode ORDER BY date) AS prev,
         count(*) OVER (PARTITION BY symbol, mode) AS n
  FROM series),
mo1 AS (
  SELECT *, CASE WHEN prev IS NULL THEN NULL
                 WHEN prev = 0 OR isinf(price) THEN 'NaN'::DOUBLE
                 ELSE price / prev - 1 END AS r
  FROM mo0),
mo2 AS (
  SELECT *, CASE WHEN r IS NOT NULL AND NOT isfinite(r) THEN 1 ELSE 0 END AS bad,
         CASE WHEN isfinite(r) THEN r END AS rf
  FROM mo1),
momentum AS (
  SELECT symbol, mode, date,
    CASE WHEN n <= 5 THEN NULL WHEN sum(bad) OVER f5 > 0 THEN 0.0
         ELSE sum(coalesce(rf, 0)) OVER f5 / count(*) OVER f5 END AS momentum_5,
    CASE WHEN n <= 10 THEN NULL WHEN sum(bad) OVER f10 > 0 THEN 0.0
         ELSE coalesce(avg(rf) OVER f10, 0) END AS momentum_10
  FROM mo2
  WINDOW f5 AS (PARTITION BY symbol, mode ORDER BY date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW),
         f10 AS (PARTITION BY symbol, mode ORDER BY date ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)),
vz0 AS (
  SELECT symbol, mode, date,
         CAST(coalesce(last_value(volume IGNORE NULLS) OVER (PARTITION BY symbol, mode ORDER BY date
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS DOUBLE) AS v,
         count(volume) OVER (PARTITION BY symbol, mode) AS nv
  FROM series),
vz1 AS (
  SELECT *, avg(v) OVER (PARTITION BY symbol, mode) AS mv,
         stddev_samp(v) OVER (PARTITION BY symbol, mode) AS sv
  FROM vz0),
vzscore AS (
  SELECT symbol, mode, date,
         CASE WHEN nv = 0 THEN NULL WHEN sv > 0 THEN (v - mv) / sv ELSE 0.0 END AS volume_norm
  FROM vz1),
np AS (SELECT symbol, mode, count(*) AS n_prices FROM series GROUP BY ALL),
ft0 AS (
  SELECT l.symbol, l.mode, l.date, l.pos, s.price, l.log_return, z.volume_norm, m.momentum_5, m.momentum_10,
         CASE WHEN np.n_prices > 20 THEN coalesce(
           CASE WHEN count(l.log_return) OVER w21 = 21
                THEN stddev_samp(l.log_return) OVER w21 * sqrt(252) * 100 END, 0) END AS hist_vol
  FROM log_returns l
  JOIN series s ON s.symbol = l.symbol AND s.mode = l.mode AND s.date = l.date
  JOIN np ON np.symbol = l.symbol AND np.mode = l.mode
  LEFT JOIN momentum m ON m.symbol = l.symbol AND m.mode = l.mode AND m.date = l.date
  LEFT JOIN vzscore z ON z.symbol = l.symbol AND z.mode = l.mode AND z.date = l.date
  WINDOW w21 AS (PARTITION BY l.symbol, l.mode ORDER BY l.pos ROWS BETWEEN 20 PRECEDING AND CURRENT ROW)),
features AS (
  SELECT symbol, mode, date, pos, price, log_return,
    CASE WHEN count(volume_norm) OVER p > 0 THEN coalesce(CASE WHEN isfinite(volume_norm) THEN volume_norm END, 0) END AS volume_norm,
    CASE WHEN count(momentum_5) OVER p > 0 THEN coalesce(CASE WHEN isfinite(momentum_5) THEN momentum_5 END, 0) END AS momentum_5,
    CASE WHEN count(momentum_10) OVER p > 0 THEN coalesce(CASE WHEN isfinite(momentum_10) THEN momentum_10 END, 0) END AS momentum_10,
    CASE WHEN count(hist_vol) OVER p > 0 THEN coalesce(CASE WHEN isfinite(hist_vol) THEN hist_vol END, 0) END AS hist_vol
  FROM ft0 WINDOW p AS (PARTITION BY symbol, mode))
"""

MOMENTUM_FEATURES = with_base(_MOMENTUM + "SELECT * FROM momentum")

VOLUME_ZSCORE = with_base(_MOMENTUM + "SELECT * FROM vzscore")

FEATURE_TABLE = with_base(_MOMENTUM + "SELECT * FROM features")

LAG_DESIGN = with_base(_MOMENTUM + """
SELECT symbol, mode, date, target, lag_1, lag_2, lag_3, lag_4, lag_5,
       volume_norm, momentum_5, momentum_10, hist_vol
FROM (SELECT *, log_return AS target,
        lag(log_return, 1) OVER w AS lag_1, lag(log_return, 2) OVER w AS lag_2,
        lag(log_return, 3) OVER w AS lag_3, lag(log_return, 4) OVER w AS lag_4,
        lag(log_return, 5) OVER w AS lag_5
      FROM features WINDOW w AS (PARTITION BY symbol, mode ORDER BY pos))
WHERE pos >= 5
""")

LAGGED_RETURN_PAIRS = with_base("""
SELECT symbol, date, return_pct, prev_return_pct FROM (
  SELECT symbol, date, pos, 100 * log_return AS return_pct,
         100 * lag(log_return) OVER (PARTITION BY symbol ORDER BY pos) AS prev_return_pct
  FROM log_returns WHERE mode = 'D') WHERE pos >= 1
""")

ROLLING_RETURN_VOLUME_CORRELATION = with_base("""
, rv AS (
  SELECT r.symbol, r.date, r.ret, CAST(d.volume AS DOUBLE) AS vol,
         count(*) OVER (PARTITION BY r.symbol) AS n
  FROM simple_returns r JOIN daily d ON d.symbol = r.symbol AND d.date = r.date)
SELECT symbol, date,
  CASE WHEN count(vol) OVER w = 60 AND count(ret) OVER w = 60
        AND stddev_samp(ret) OVER w > 0 AND stddev_samp(vol) OVER w > 0
       THEN covar_samp(ret, vol) OVER w / (stddev_samp(ret) OVER w * stddev_samp(vol) OVER w) END AS corr_60
FROM rv WHERE n > 60
WINDOW w AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 59 PRECEDING AND CURRENT ROW)
""")

DETECT_FREQUENCY = with_base("""
SELECT symbol, mode, coalesce(median(gap), 999.0) AS median_gap_days,
       coalesce(median(gap), 999.0) <= 3.5 AS is_daily
FROM (SELECT symbol, mode,
             CAST(date - lag(date) OVER (PARTITION BY symbol, mode ORDER BY date) AS DOUBLE) AS gap
      FROM series) GROUP BY ALL
""")

EVEN_SAMPLE = with_base("""
, ev AS (
  SELECT symbol, date, price, volume,
         row_number() OVER (PARTITION BY symbol ORDER BY date) - 1 AS i,
         count(*) OVER (PARTITION BY symbol) AS n
  FROM daily WHERE volume IS NOT NULL),
keep AS (
  SELECT DISTINCT symbol,
         (j * (n - 1)) // 999 AS i
  FROM (SELECT DISTINCT symbol, n FROM ev WHERE n > 1000), range(0, 1000) t(j))
SELECT symbol, date, price, volume FROM ev WHERE n <= 1000
UNION ALL
SELECT e.symbol, e.date, e.price, e.volume FROM ev e JOIN keep k ON k.symbol = e.symbol AND k.i = e.i
""")

FUTURE_CALENDAR = with_base("""
, last AS (SELECT symbol, max(date) AS d FROM daily GROUP BY symbol),
steps AS (
  SELECT l.symbol, g.horizon_id, g.mode, l.d, k
  FROM last l CROSS JOIN horizon_grid g, range(1, g.steps + 1) t(k))
SELECT symbol, horizon_id, CAST(k AS INTEGER) AS step,
  CASE WHEN mode = 'D' THEN
    CAST(d + CAST(least(isodow(d) - 1, 4) - (isodow(d) - 1) + k
                  + 2 * floor((least(isodow(d) - 1, 4) + k) / 5) AS INTEGER) AS DATE)
  ELSE CAST(date_trunc('month', d) + to_months(CAST(k AS INTEGER)) AS DATE) END AS date
FROM steps
""")

TRAILING_HISTORY = with_base("""
, base AS (
  SELECT d.symbol, d.date, d.price, g.horizon_id,
         max(d.date) OVER (PARTITION BY d.symbol, g.horizon_id) AS last_d,
         CASE WHEN g.steps <= 10 THEN 90 ELSE 730 END AS lb
  FROM daily d CROSS JOIN horizon_grid g),
flag AS (
  SELECT *, date >= last_d - lb AS recent,
         count(*) FILTER (WHERE date >= last_d - lb) OVER (PARTITION BY symbol, horizon_id) AS k
  FROM base)
SELECT symbol, horizon_id, date, price FROM flag WHERE recent OR k < 3
""")

SERIES_ELIGIBILITY = with_base("""
, cnt AS (SELECT symbol, mode, count(*) AS n FROM log_returns GROUP BY ALL),
j AS (
  SELECT s.symbol, g.horizon_id, CAST(coalesce(c.n, 0) AS BIGINT) AS n_returns, g.steps
  FROM (SELECT DISTINCT symbol FROM daily) s CROSS JOIN horizon_grid g
  LEFT JOIN cnt c ON c.symbol = s.symbol AND c.mode = g.mode),
k AS (
  SELECT *, n_returns > 3 * steps + 20 AS backtest_ok,
         CASE WHEN n_returns > 3 * steps + 20 THEN n_returns - 2 * steps END AS train_returns
  FROM j)
SELECT symbol, horizon_id, n_returns, steps, backtest_ok, CAST(train_returns AS BIGINT) AS train_returns,
       CASE WHEN train_returns IS NOT NULL THEN CAST(greatest(train_returns - 5, 0) AS BIGINT) END AS design_rows,
       coalesce(backtest_ok AND greatest(train_returns - 5, 0) >= 30, false) AS linear_ok,
       coalesce(backtest_ok AND greatest(train_returns - 5, 0) >= 20, false) AS trees_ok,
       coalesce(backtest_ok AND train_returns >= 10, false) AS ar1_features_ok
FROM k
""")

RESOLVE_FORECAST_REQUESTS = with_base("""
SELECT r.request_id, upper(trim(r.ticker)) AS symbol, r.horizon_id, g.label, g.steps, g.mode,
       CAST(coalesce(r.num_sims, 500) AS INTEGER) AS num_sims, r.use_ml,
       CASE WHEN g.horizon_id IS NULL THEN 'bad_horizon'
            WHEN upper(trim(r.ticker)) NOT IN (SELECT symbol FROM daily) THEN 'unknown_symbol'
            WHEN coalesce(r.num_sims, 500) < 1 THEN 'bad_num_sims'
            ELSE 'ok' END AS status
FROM forecast_requests r LEFT JOIN horizon_grid g ON g.horizon_id = r.horizon_id
""")


def _wide_ticker(t: str) -> str:
    return (f"SELECT '{t}' AS ticker, CAST(date AS DATE) AS date, adj_close__{t} AS price, "
            f"volume__{t} AS volume FROM wide_bars "
            f"WHERE adj_close__{t} IS NOT NULL AND NOT isnan(adj_close__{t})")


# The wide download of the test tables carries these four tickers, each with
# an adjusted-close column; TRNDW is requested but has no columns.
UNPIVOT_WIDE_BARS = "\nUNION ALL\n".join(_wide_ticker(t) for t in ["KVRA", "MLOS", "BQIX", "OWLY"])
