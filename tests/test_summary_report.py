"""The text report states the profile's figures, and says so where they are missing."""

import os

from pyspark.sql import functions as F

from pricelens.plans.context import Tables
from pricelens.plans.profile_jobs import run_summary_report_text
from tests.conftest import data_root


def test_report_states_figures_or_their_absence(spark):
    tables = os.path.join(data_root(), "odd")
    profile = {r.symbol: r for r in Tables(spark, tables).profile.collect()}
    reports = {r.symbol: r.report.split("\n\n") for r in run_summary_report_text(spark, tables).collect()}
    assert reports.keys() == profile.keys() and reports
    for symbol, (data, prices, returns, *rest) in reports.items():
        row = profile[symbol]
        assert len(rest) == 2
        assert data.startswith(f"{symbol} has {row.rows} daily bars from {row.first_date} to {row.last_date}")
        assert f"stands at {row.last_price:.2f}," in prices or row.total_return_pct is None
        if row.annual_return_pct is None:
            assert returns == "Too little data to describe the returns."


def test_superseded_deliveries_are_dropped_before_lines_are_shuffled(spark):
    t = Tables(spark, os.path.join(data_root(), "sf0.001"))
    assert t.current.where(F.col("snapshot_id").isNull()).count() == 0
    plan = t.current._jdf.queryExecution().optimizedPlan().toString().splitlines()
    depth = {part: min(i for i, line in enumerate(plan) if part in line) for part in ("RepartitionByExpression", "LeftSemi")}
    assert depth["LeftSemi"] > depth["RepartitionByExpression"]
