"""Physical-plan properties that matter at scale, and exactness of the
distributed global rank."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import table_root
from gridspread.jobs.inputs import MarketInputs
from gridspread.operators.rank import global_row_number
from gridspread.operators import reports


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def inputs(spark):
    return MarketInputs(spark, table_root("sf0.001"))


def test_fact_plan_is_jvm_only_and_broadcasts_dimension(inputs):
    text = plan_text(inputs.fact_rows)
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert python_node not in text
    assert "BroadcastHashJoin" in text


def test_fuel_scan_reads_only_needed_columns(inputs):
    text = inputs.wind._jdf.queryExecution().executedPlan().toString()
    assert "bm_unit" not in text and "publish_time" not in text


def test_fuel_is_aggregated_before_the_join(inputs):
    text = plan_text(inputs.fact_rows)
    # partial aggregation of readings happens before any exchange of them
    assert "partial_sum" in text


@pytest.mark.parametrize("partitions", [1, 3, 16])
def test_global_rank_is_exact_under_heavy_ties(spark, partitions):
    # a third of the rows share one value, so ties must spread over partitions
    rows = [(float(i % 7),) for i in range(300)] + [(3.0,)] * 150
    df = spark.createDataFrame(rows, "x double").repartition(partitions)
    ranked = global_row_number(df, [F.col("x").desc()], "rn", total="n").collect()
    assert sorted(r.rn for r in ranked) == list(range(1, len(rows) + 1))
    assert {r.n for r in ranked} == {len(rows)}
    by_rank = [r.x for r in sorted(ranked, key=lambda r: r.rn)]
    assert by_rank == sorted((r[0] for r in rows), reverse=True)


def test_rank_has_no_unpartitioned_window_over_rows(spark, inputs):
    pd_df = reports.price_duration(inputs.fact_rows)
    lines = plan_text(pd_df).splitlines()
    windows = [i for i, line in enumerate(lines) if "Window [" in line or "Window(" in line or "+- Window" in line]
    assert windows, "expected the window over per-partition counts"
    for i in windows:
        below = "\n".join(lines[i + 1:i + 6])
        # the only window runs over per-partition counts, right after their aggregate
        assert "HashAggregate" in below and "_p" in below
    assert "TakeOrderedAndProject" not in plan_text(pd_df)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_fact_keys_equal_the_fact_projection(spark, scale):
    from conftest import spark_rows
    m = MarketInputs(spark, table_root(scale))
    cols = ["date", "settlement_period", "sbp_gbp_mwh", "ssp_gbp_mwh"]
    assert spark_rows(m.fact_keys) == spark_rows(m.fact_rows.select(*cols))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_fact_costs_equal_the_fact_without_wind(spark, scale):
    from conftest import spark_rows
    m = MarketInputs(spark, table_root(scale))
    cols = [c for c in m.fact_rows.columns if c != "wind_pct"]
    assert spark_rows(m.fact_costs.select(*cols)) == spark_rows(m.fact_rows.select(*cols))
    assert "fuel_records" not in plan_text(m.fact_costs)
