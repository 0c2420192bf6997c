"""Profile jobs against their DuckDB reference SQL, on sf0.01 and the odd tables."""

import os

import pytest

from pricelens.plans import profile_jobs as pj
from pricelens.plans import profile_sql as q
from tests.conftest import data_root
from tests.oracle import check

CASES = [
    (pj.run_price_summary, q.PRICE_SUMMARY, ["symbol"]),
    (pj.run_return_summary, q.RETURN_SUMMARY, ["symbol"]),
    (pj.run_volatility_summary, q.VOLATILITY_SUMMARY, ["symbol"]),
    (pj.run_volume_summary, q.VOLUME_SUMMARY, ["symbol"]),
    (pj.run_profile_insights, q.PROFILE_INSIGHTS, ["symbol"]),
    (pj.run_jarque_bera, q.JARQUE_BERA, ["symbol"]),
    (pj.run_yearly_return_box, q.YEARLY_RETURN_BOX, ["symbol", "year"]),
    (pj.run_yearly_volatility, q.YEARLY_VOLATILITY, ["symbol", "year"]),
    (pj.run_yearly_volume, q.YEARLY_VOLUME, ["symbol", "year"]),
    (pj.run_correlation_matrix, q.CORRELATION_MATRIX, ["symbol", "var_a", "var_b"]),
    (pj.run_return_autocorrelation, q.RETURN_AUTOCORRELATION, ["symbol", "lag"]),
    (pj.run_distribution_histograms, q.DISTRIBUTION_HISTOGRAMS, ["symbol", "series", "bin"]),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__[4:] for c in CASES])
def test_against_reference_sql(spark, job, sql, keys, scale):
    base = os.path.join(data_root(), scale)
    check(job(spark, base), base, sql, keys, rtol=1e-6)
