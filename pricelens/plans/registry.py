"""Named jobs of the library, for the command line and for timing runs.

Each job takes (spark, base_dir) and returns a DataFrame; ``base_dir`` holds
the input tables as ``<name>.parquet``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from . import backtest_jobs, data_jobs, profile_jobs

MODULES = [data_jobs, profile_jobs, backtest_jobs]


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    out = {}
    for mod in MODULES:
        for name in dir(mod):
            if name.startswith("run_"):
                out[name[4:]] = getattr(mod, name)
    return out
