"""Physical plan shape: pushdown, pruning, no Python in the hot path."""

from __future__ import annotations

import pytest

from kpistar.operators import bridge, opex, quality, revenue
from kpistar.sources.star import load_star


@pytest.fixture(scope="module")
def star(spark, data_dir):
    return load_star(spark, f"{data_dir}/sf0.001")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("build", [revenue.revenue_by_division, bridge.margin_bridge,
                                   bridge.five_way_bridge, opex.opex_variance,
                                   quality.orphan_counts])
def test_no_python_udf(star, build):
    p = plan(build(star))
    assert "PythonUDF" not in p and "ArrowEvalPython" not in p and "BatchEvalPython" not in p


@pytest.mark.parametrize("build", [revenue.revenue_by_division, bridge.margin_bridge])
def test_one_revenue_scan_with_pushed_flags_and_pruned_columns(star, build):
    p = plan(build(star))
    scans = [line for line in p.splitlines() if "FileScan parquet" in line and "fact_revenue" in line]
    assert len(scans) == 1
    assert "PushedFilters" in scans[0] and "is_intercompany" in scans[0]
    read_schema = scans[0].split("ReadSchema:")[1]
    assert "customer_id" not in read_schema and "transaction_id" not in read_schema


def test_fact_is_aggregated_before_the_dimension_joins(star):
    p = plan(revenue.revenue_monthly(star))
    lines = p.splitlines()
    partial = [i for i, line in enumerate(lines) if "HashAggregate" in line and "partial_sum" in line]
    assert partial, "expected a partial aggregation of the fact"


def final_plan(df) -> str:
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString()
    return text.split("== Initial Plan ==")[0]


@pytest.mark.parametrize("name", ["revenue_by_division", "margin_bridge", "period_bridge_mom",
                                  "five_way_bridge", "orphan_counts", "check_reconciliation",
                                  "revenue_trend_13m", "margin_trend_top5", "executive_cards",
                                  "top_customers", "segment_revenue"])
def test_revenue_fact_is_scanned_once(spark, data_dir, name):
    from kpistar.plans import jobs
    p = final_plan(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
    assert p.count("fact_revenue.parquet") == 1, p


@pytest.mark.parametrize("name", [
    "executive_cards", "revenue_ytd_vs_plan", "revenue_trend_13m", "division_ranking", "product_line_trend",
    "division_quarter_matrix", "margin_summary", "margin_trend_top5", "division_scatter", "revenue_waterfall",
    "bridge_by_division", "revenue_plan_attainment", "sliced_revenue", "sliced_opex", "top_cost_centers_by_pct",
    "top_cost_centers_by_abs", "opex_by_department", "opex_heatmap", "top_opex_overruns", "evaluate_measures"])
def test_reports_of_a_period_skip_other_months_in_the_scan(spark, data_dir, name):
    from kpistar.plans import jobs
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    try:
        p = plan(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    scans = [line for line in p.splitlines() if "FileScan parquet" in line and "/fact_" in line and "fx_rates" not in line]
    assert scans and all("GreaterThanOrEqual(date_key," in scan.split("PushedFilters")[1] for scan in scans)
