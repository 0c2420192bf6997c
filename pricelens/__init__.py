"""pricelens: return, volatility and risk analytics for daily price bars on Spark.

Every operator takes and returns Spark DataFrames keyed by ``symbol``, so the
work spreads across symbols, horizons, models, backtest origins and scenarios.
"""

__version__ = "0.1.0"
