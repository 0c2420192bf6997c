"""Reference SQL (DuckDB dialect) for the profile jobs in ``profile_jobs``.

Each constant states what the job of the same name returns, over views named
after the input tables; the tests compare them with the Spark jobs.
"""

from .data_sql import BASE

_PROFILE = BASE + """,
rolling_vol AS (
  SELECT symbol, date,
    CASE WHEN count(log_return) OVER w21 = 21 THEN stddev_samp(log_return) OVER w21 * sqrt(252) * 100 END AS vol_21
  FROM log_returns WHERE mode = 'D'
  WINDOW w21 AS (PARTITION BY symbol ORDER BY pos ROWS BETWEEN 20 PRECEDING AND CURRENT ROW)),
ret_moments AS (
  SELECT r.symbol, count(*) AS n, avg(ret) AS mean, stddev_samp(ret) AS sd,
         avg(power(ret - m.mu, 2)) AS m2, avg(power(ret - m.mu, 3)) AS m3, avg(power(ret - m.mu, 4)) AS m4
  FROM simple_returns r JOIN (SELECT symbol, avg(ret) AS mu FROM simple_returns GROUP BY symbol) m
    ON m.symbol = r.symbol
  GROUP BY r.symbol),
return_summary AS (
  SELECT s.symbol, s.n, s.mean * 100 AS mean_pct, quantile_cont(r.ret, 0.5) * 100 AS median_pct,
         s.sd * 100 AS sd_pct, min(r.ret) * 100 AS min_pct, max(r.ret) * 100 AS max_pct,
         s.mean * 252 * 100 AS annual_return_pct, s.sd * sqrt(252) * 100 AS annual_vol_pct,
         CASE WHEN s.n >= 3 AND s.sd > 0 THEN s.m3 / power(s.m2, 1.5) * sqrt(s.n * (s.n - 1)) / (s.n - 2) END AS skewness,
         CASE WHEN s.n >= 4 AND s.sd > 0 THEN ((s.n + 1) * (s.m4 / (s.m2 * s.m2) - 3) + 6) * (s.n - 1)
              / ((s.n - 2) * (s.n - 3)) END AS kurtosis
  FROM ret_moments s JOIN simple_returns r ON r.symbol = s.symbol
  GROUP BY s.symbol, s.n, s.mean, s.sd, s.m2, s.m3, s.m4),
vol_levels AS (
  SELECT symbol, avg(vol_21) FILTER (WHERE fi <= 30) AS first_mean,
         avg(vol_21) FILTER (WHERE li <= 30) AS last_mean, avg(vol_21) AS all_mean
  FROM (SELECT symbol, vol_21, row_number() OVER (PARTITION BY symbol ORDER BY date) AS fi,
               row_number() OVER (PARTITION BY symbol ORDER BY date DESC) AS li
        FROM rolling_vol WHERE vol_21 IS NOT NULL)
  GROUP BY symbol),
insights AS (
  SELECT r.symbol,
    CASE WHEN annual_vol_pct = 0 THEN 0 ELSE annual_return_pct / annual_vol_pct END AS sharpe,
    CASE WHEN skewness > 0 THEN 'right-skewed' WHEN skewness < 0 THEN 'left-skewed' ELSE 'symmetric' END AS skew_label,
    CASE WHEN kurtosis > 3 THEN 'fat tails' WHEN kurtosis < 3 THEN 'normal tails' ELSE 'normal' END AS tail_label,
    CASE WHEN all_mean IS NOT NULL THEN CASE WHEN last_mean > first_mean THEN 'increasing' ELSE 'decreasing' END END AS vol_trend,
    CASE WHEN all_mean IS NOT NULL THEN CASE WHEN all_mean > 30 THEN 'high' WHEN all_mean > 20 THEN 'moderate' ELSE 'lower' END END AS vol_level,
    CASE WHEN annual_vol_pct > 40 THEN 'VERY HIGH' WHEN annual_vol_pct > 30 THEN 'HIGH'
         WHEN annual_vol_pct > 20 THEN 'MODERATE' ELSE 'LOW' END AS risk_level
  FROM return_summary r LEFT JOIN vol_levels v ON v.symbol = r.symbol),
jb AS (
  SELECT symbol, n,
    CASE WHEN n >= 2 AND m2 > 0 THEN n / 6.0 * (power(m3 / power(m2, 1.5), 2) + power(m4 / (m2 * m2) - 3, 2) / 4) END AS jb
  FROM ret_moments)
"""


def _with(select: str) -> str:
    return "WITH " + _PROFILE + select


PRICE_SUMMARY = _with("""
SELECT symbol, arg_max(price, date) AS last_price, arg_min(price, date) AS first_price,
       min(price) AS min_price, max(price) AS max_price, avg(price) AS mean_price,
       quantile_cont(price, 0.5) AS median_price, stddev_samp(price) AS sd_price,
       (arg_max(price, date) / arg_min(price, date) - 1) * 100 AS total_return_pct
FROM daily GROUP BY symbol
""")

RETURN_SUMMARY = _with("SELECT * FROM return_summary")

VOLATILITY_SUMMARY = _with("""
SELECT symbol, avg(vol_21) AS mean_vol, quantile_cont(vol_21, 0.5) AS median_vol, min(vol_21) AS min_vol,
       max(vol_21) AS max_vol, stddev_samp(vol_21) AS sd_vol
FROM rolling_vol WHERE vol_21 IS NOT NULL GROUP BY symbol
""")

VOLUME_SUMMARY = _with("""
SELECT symbol, avg(volume) AS mean_volume, quantile_cont(volume::DOUBLE, 0.5) AS median_volume,
       avg(volume) FILTER (WHERE rn <= 30) AS recent_mean,
       CASE WHEN avg(volume) FILTER (WHERE rn <= 30) > avg(volume) THEN 'increasing' ELSE 'decreasing' END AS trend
FROM (SELECT symbol, volume, row_number() OVER (PARTITION BY symbol ORDER BY date DESC) AS rn
      FROM daily WHERE volume IS NOT NULL)
GROUP BY symbol
""")

PROFILE_INSIGHTS = _with("SELECT * FROM insights")

JARQUE_BERA = _with("SELECT symbol, n, jb, exp(-jb / 2) AS p_value, exp(-jb / 2) > 0.05 AS normal FROM jb")

YEARLY_RETURN_BOX = "WITH " + _PROFILE + """,
q AS (
  SELECT symbol, year(date)::INTEGER AS year, quantile_cont(ret * 100, 0.25) AS q1,
         quantile_cont(ret * 100, 0.5) AS median, quantile_cont(ret * 100, 0.75) AS q3
  FROM simple_returns GROUP BY ALL)
SELECT q.symbol, q.year, count(*) AS n, q1, median, q3,
       min(r.ret * 100) FILTER (WHERE r.ret * 100 >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
       max(r.ret * 100) FILTER (WHERE r.ret * 100 <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
       count(*) FILTER (WHERE r.ret * 100 < q1 - 1.5 * (q3 - q1) OR r.ret * 100 > q3 + 1.5 * (q3 - q1)) AS outliers
FROM simple_returns r JOIN q ON q.symbol = r.symbol AND q.year = year(r.date)
GROUP BY q.symbol, q.year, q1, median, q3
"""

YEARLY_VOLATILITY = _with("""
SELECT symbol, year(date)::INTEGER AS year, avg(vol_21) AS mean_vol,
       any_value(o.overall) AS overall_mean, avg(vol_21) > any_value(o.overall) AS above_mean
FROM rolling_vol JOIN (SELECT symbol AS s, avg(vol_21) AS overall FROM rolling_vol WHERE vol_21 IS NOT NULL GROUP BY 1) o
  ON o.s = symbol
WHERE vol_21 IS NOT NULL GROUP BY symbol, year(date)
""")

YEARLY_VOLUME = _with("""
SELECT symbol, year(date)::INTEGER AS year, avg(volume) / 1e6 AS mean_volume_m, any_value(o.overall) / 1e6 AS overall_mean_m
FROM daily JOIN (SELECT symbol AS s, avg(volume) AS overall FROM daily WHERE volume IS NOT NULL GROUP BY 1) o
  ON o.s = symbol
WHERE volume IS NOT NULL GROUP BY symbol, year(date)
""")

CORRELATION_MATRIX = "WITH " + _PROFILE + """,
j AS (
  SELECT r.symbol, r.ret AS x_return, d.volume::DOUBLE AS x_volume, abs(r.ret) AS x_abs_return
  FROM simple_returns r JOIN daily d ON d.symbol = r.symbol AND d.date = r.date
  WHERE d.volume IS NOT NULL),
long AS (
  SELECT symbol, 'return' AS v, x_return AS x, x_return AS x_return, x_volume, x_abs_return FROM j
  UNION ALL SELECT symbol, 'volume', x_volume, x_return, x_volume, x_abs_return FROM j
  UNION ALL SELECT symbol, 'abs_return', x_abs_return, x_return, x_volume, x_abs_return FROM j),
pairs AS (
  SELECT symbol, v AS var_a, 'return' AS var_b, x AS a, x_return AS b FROM long
  UNION ALL SELECT symbol, v, 'volume', x, x_volume FROM long
  UNION ALL SELECT symbol, v, 'abs_return', x, x_abs_return FROM long)
SELECT symbol, var_a, var_b,
  CASE WHEN count(*) >= 2 AND stddev_samp(a) > 0 AND stddev_samp(b) > 0 THEN
    CASE WHEN var_a = var_b THEN 1.0 ELSE covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END END AS corr
FROM pairs GROUP BY symbol, var_a, var_b
"""

RETURN_AUTOCORRELATION = "WITH " + _PROFILE + """,
last AS (
  SELECT symbol, ret, row_number() OVER (PARTITION BY symbol ORDER BY date) AS i, count(*) OVER (PARTITION BY symbol) AS n
  FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY date DESC) AS back FROM simple_returns)
  WHERE back <= 500),
lags AS (SELECT range AS lag FROM range(1, 21))
SELECT a.symbol, l.lag::INTEGER AS lag, count(*) AS pairs,
  CASE WHEN stddev_samp(a.ret) > 0 AND stddev_samp(b.ret) > 0
       THEN covar_samp(a.ret, b.ret) / (stddev_samp(a.ret) * stddev_samp(b.ret)) END AS acf
FROM last a JOIN lags l ON l.lag <= a.n - 1
JOIN last b ON b.symbol = a.symbol AND b.i = a.i - l.lag
GROUP BY a.symbol, l.lag
"""

DISTRIBUTION_HISTOGRAMS = "WITH " + _PROFILE + """,
vals AS (
  SELECT symbol, 'return' AS series, 50 AS k, ret * 100 AS x FROM simple_returns
  UNION ALL SELECT symbol, 'volatility', 30, vol_21 FROM rolling_vol WHERE vol_21 IS NOT NULL
  UNION ALL SELECT symbol, 'volume', 50, volume::DOUBLE FROM daily WHERE volume IS NOT NULL),
fr AS (
  SELECT symbol, series, any_value(k) AS k, count(*) AS n,
         CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
         CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi
  FROM vals GROUP BY symbol, series),
binned AS (
  SELECT v.symbol, v.series, least(floor((x - lo) / ((hi - lo) / fr.k))::INTEGER + 1, fr.k) AS bin
  FROM vals v JOIN fr ON fr.symbol = v.symbol AND fr.series = v.series),
counts AS (SELECT symbol, series, bin, count(*) AS c FROM binned GROUP BY ALL),
grid AS (SELECT fr.*, b.range::INTEGER AS bin FROM fr, range(1, 51) b WHERE b.range <= fr.k)
SELECT g.symbol, g.series, g.bin, lo + (g.bin - 1) * ((hi - lo) / k) AS lower, lo + g.bin * ((hi - lo) / k) AS upper,
       coalesce(c.c, 0) AS count, coalesce(c.c, 0) / (n * ((hi - lo) / k)) AS density
FROM grid g LEFT JOIN counts c ON c.symbol = g.symbol AND c.series = g.series AND c.bin = g.bin
"""
