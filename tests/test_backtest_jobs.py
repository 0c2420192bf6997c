"""Backtest jobs: the drift path against DuckDB SQL, model fits against brute force."""

import os

import numpy as np
import pytest

from pricelens.plans import backtest_jobs as bj
from pricelens.plans import backtest_sql as q
from tests.conftest import data_root
from tests.oracle import check

CASES = [
    (bj.run_chronological_split, q.CHRONOLOGICAL_SPLIT, ["symbol", "horizon_id", "date"]),
    (bj.run_drift_forecast, q.DRIFT_FORECAST, ["symbol", "horizon_id", "stage", "step"]),
    (bj.run_future_exog, q.FUTURE_EXOG, ["symbol", "horizon_id", "stage", "step"]),
    (bj.run_drift_backtest, q.DRIFT_BACKTEST, ["symbol", "horizon_id", "split"]),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__[4:] for c in CASES])
def test_against_reference_sql(spark, job, sql, keys, scale):
    base = os.path.join(data_root(), scale)
    check(job(spark, base), base, sql, keys, rtol=1e-9)
