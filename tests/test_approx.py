"""The approximate reports stay within their stated error of the exact ones."""

from __future__ import annotations

import math

import pytest

from conftest import table_root
from gridspread.jobs.inputs import MarketInputs
from gridspread.jobs import audits as audit_jobs
from gridspread.operators import reports


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_deciles_within_rank_error(spark, scale):
    m = MarketInputs(spark, table_root(scale))
    exact = [r.price for r in reports.price_duration(m.fact_rows).orderBy("rank_desc").collect()]
    n = len(exact)
    got = {r.decile: r.price for r in reports.approx_price_duration(m.fact_rows).collect()}
    assert sorted(got) == list(range(1, 10))
    for k, price in got.items():
        t = math.ceil(k * n / 10)
        ranks = [i + 1 for i, v in enumerate(exact) if v == price]
        assert ranks and min(abs(r - t) for r in ranks) <= 0.01 * n


def test_approx_deciles_empty(spark):
    f = spark.createDataFrame([], "sbp_gbp_mwh double")
    assert reports.approx_price_duration(f).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_unit_count_within_five_percent(spark, scale):
    root = table_root(scale)
    exact = {(r.date, r.fuel): (r.units, r.readings) for r in audit_jobs.unit_reporting_coverage(spark, root).collect()}
    approx = {(r.date, r.fuel): (r.units_estimate, r.readings) for r in audit_jobs.approx_unit_count(spark, root).collect()}
    assert approx.keys() == exact.keys()
    for k, (units, readings) in exact.items():
        est, n = approx[k]
        assert n == readings
        if units < 20:
            assert est == units
        else:
            assert abs(est - units) <= 0.05 * units
