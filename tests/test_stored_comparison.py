"""The stored model comparison: write, rewrite and read-back."""

import tempfile

from pricelens.operators import backtest as bt

SCHEMA = ("symbol string, horizon_id long, split string, model string, rank int, rmse double, mae double, mape double, "
          "beats_baseline string, improvement_pct double, status string")


def rows(symbol, rmse):
    return [(symbol, 1, "test", "ridge", 1, rmse, 1.0, 2.0, "Yes", 3.0, "selected")]


def test_a_run_replaces_only_its_own_symbols(spark):
    path = tempfile.mkdtemp(prefix="comparison-") + "/table"

    def store(data):
        return bt.write_model_comparison(spark.createDataFrame(data, SCHEMA), path)

    empty = store([])
    assert empty.count() == 0 and empty.columns[0] == "symbol" and empty.columns[-1] == "run_stamp"
    store(rows("0700", 1.0) + rows("AAA", 2.0))
    again = store(rows("0700", 5.0))
    assert {(r.symbol, r.rmse) for r in again.collect()} == {("0700", 5.0), ("AAA", 2.0)}
    assert store([]).count() == 2
