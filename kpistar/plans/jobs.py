"""Runnable jobs: each takes a session and the folder holding the star's
tables and returns the job's result as a DataFrame.

The report parameters a scheduled run would receive (report month, check
time) default to the close of FY2024: the June 2024 report, checked at
06:00 UTC on 1 July 2024.  Jobs that store tables write below the shared
folder named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kpistar.functions.money import money
from kpistar.operators import (adjustments, bridge, budgets, context, fx, income, measures, opex, price_mix,
                               quality, restatement, revenue, upsert)
from kpistar.operators.dims import within
from kpistar.plans import checks, datasets, live_views, reporting, revenue_cube
from kpistar.session import output_dir
from kpistar.sources.star import Star, load_star, table_row_counts

REPORT_MONTH = dt.date(2024, 6, 1)
AS_OF = dt.datetime(2024, 7, 1, 6, 0, 0)


def star_of(spark: SparkSession, sf_dir: str) -> Star:
    return load_star(spark, sf_dir)


def source_key(sf_dir: str) -> str:
    """A folder name for outputs that accumulate state per input star."""
    name = "".join(ch if ch.isalnum() else "_" for ch in sf_dir.rstrip("/").split("/")[-1])
    return f"{name}-{hashlib.sha1(sf_dir.encode()).hexdigest()[:8]}"


def load_star_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return table_row_counts(star_of(spark, sf_dir))


def revenue_by_division(spark: SparkSession, sf_dir: str) -> DataFrame:
    return revenue.revenue_by_division(star_of(spark, sf_dir))


def revenue_qtd(spark: SparkSession, sf_dir: str) -> DataFrame:
    return revenue.revenue_qtd(star_of(spark, sf_dir))


def revenue_comparatives_calendar(spark: SparkSession, sf_dir: str) -> DataFrame:
    return revenue.revenue_comparatives_calendar(star_of(spark, sf_dir))


def transaction_margin(spark: SparkSession, sf_dir: str) -> DataFrame:
    return revenue.transaction_margin(star_of(spark, sf_dir))


def opex_variance(spark: SparkSession, sf_dir: str) -> DataFrame:
    return opex.opex_variance(star_of(spark, sf_dir))


def opex_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    return opex.opex_rollup(star_of(spark, sf_dir))


def fx_monthly_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    return fx.fx_monthly_rates(star_of(spark, sf_dir).fact_fx_rates)


def constant_currency_revenue(spark: SparkSession, sf_dir: str) -> DataFrame:
    return fx.constant_currency_revenue(star_of(spark, sf_dir))


def revenue_at_daily_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    return fx.revenue_at_daily_rates(star_of(spark, sf_dir))


def margin_bridge(spark: SparkSession, sf_dir: str) -> DataFrame:
    return bridge.margin_bridge(star_of(spark, sf_dir))


def returns_bridge(spark: SparkSession, sf_dir: str) -> DataFrame:
    return bridge.returns_bridge(star_of(spark, sf_dir))


def period_bridge_mom(spark: SparkSession, sf_dir: str) -> DataFrame:
    return bridge.period_bridge(star_of(spark, sf_dir), "mom")


def period_bridge_yoy(spark: SparkSession, sf_dir: str) -> DataFrame:
    return bridge.period_bridge(star_of(spark, sf_dir), "yoy")


def five_way_bridge(spark: SparkSession, sf_dir: str) -> DataFrame:
    return bridge.five_way_bridge(star_of(spark, sf_dir), "mom")


def product_price_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    return price_mix.product_price_mix(star_of(spark, sf_dir))


def fiscal_income_statement(spark: SparkSession, sf_dir: str) -> DataFrame:
    return income.income_statement(star_of(spark, sf_dir))


# -- Adjusted facts and the views recomputed on them ------------------------------

def restate_late_returns(spark: SparkSession, sf_dir: str) -> DataFrame:
    s = star_of(spark, sf_dir)
    out = output_dir(spark, "restated_revenue", source_key(sf_dir))
    adjustments.restate_late_returns(s.fact_revenue, s.late_returns).write.mode(
        "overwrite").parquet(out)
    adjustments.unmatched_late_returns(s.fact_revenue, s.late_returns).write.mode(
        "overwrite").parquet(output_dir(spark, "unmatched_late_returns", source_key(sf_dir)))
    return spark.read.parquet(out)


def revenue_by_division_restated(spark: SparkSession, sf_dir: str) -> DataFrame:
    restated = restatement.with_late_returns(star_of(spark, sf_dir))
    return revenue.revenue_by_division(restated).select(
        "division", "region", "product_line", "therapeutic_class", "month", "returns",
        "net_revenue", "gross_margin_pct", "net_revenue_py", "net_revenue_r12m",
        "net_revenue_ytd", "division_revenue_rank")


def apply_budget_reforecast(spark: SparkSession, sf_dir: str) -> DataFrame:
    s = star_of(spark, sf_dir)
    out = output_dir(spark, "reforecast_opex", source_key(sf_dir))
    adjustments.apply_budget_reforecast(s.fact_opex, s.budget_reforecast).write.mode(
        "overwrite").parquet(out)
    return spark.read.parquet(out)


def opex_variance_with_reforecast(spark: SparkSession, sf_dir: str) -> DataFrame:
    s = star_of(spark, sf_dir)
    adjusted = s.replace(fact_opex=adjustments.apply_budget_reforecast(s.fact_opex,
                                                                       s.budget_reforecast))
    return opex.opex_variance(adjusted).select(
        "cost_center", "department", "function_area", "expense_category", "month",
        "actual_opex", "budget_opex", "opex_variance", "opex_variance_pct", "budget_opex_ytd")


#: The close of the last quarter, whose months are explained as of now.
LAST_CLOSE = dt.datetime(2024, 4, 1)
NOW = dt.datetime(2024, 7, 1)


def restated_months_explained(spark: SparkSession, sf_dir: str, then: dt.datetime = LAST_CLOSE, now: dt.datetime = NOW) -> DataFrame:
    return restatement.restated_months(star_of(spark, sf_dir), then, now)


def budget_version_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    s = star_of(spark, sf_dir)
    return budgets.budget_versions(s.fact_opex, s.budget_reforecast)


def upsert_revenue_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    s = star_of(spark, sf_dir)
    return upsert.upsert_revenue_lines(spark, s.fact_revenue,
                                       output_dir(spark, "current_revenue_by_month", source_key(sf_dir)))


# -- Measures ----------------------------------------------------------------------------

def revenue_kpis_by_division_month(spark: SparkSession, sf_dir: str) -> DataFrame:
    e = measures.evaluate_measures(star_of(spark, sf_dir), [
        "m_net_revenue", "m_net_revenue_py", "m_revenue_yoy_pct", "m_gross_profit",
        "m_gross_margin_pct", "m_gross_margin_yoy_pp", "m_revenue_trend_status"],
        ["division", "month"])
    return e.toDF("division", "month", "net_revenue", "net_revenue_py", "yoy_pct",
                  "gross_profit", "gross_margin_pct", "gross_margin_yoy_pp",
                  "revenue_trend_status")


def revenue_time_measures(spark: SparkSession, sf_dir: str) -> DataFrame:
    e = measures.evaluate_measures(star_of(spark, sf_dir), [
        "m_net_revenue", "m_net_revenue_ytd", "m_net_revenue_qtd", "m_net_revenue_r12m"],
        ["division", "month"], complete_months=True)
    return e.toDF("division", "month", "net_revenue", "net_revenue_ytd", "net_revenue_qtd",
                  "net_revenue_r12m")


def opex_kpis_by_cost_center_month(spark: SparkSession, sf_dir: str) -> DataFrame:
    e = measures.evaluate_measures(star_of(spark, sf_dir), [
        "m_opex_actual", "m_opex_budget", "m_opex_variance", "m_opex_variance_pct",
        "m_opex_actual_ytd", "m_opex_variance_status"], ["cost_center", "month"])
    return e.toDF("cost_center", "month", "opex_actual", "opex_budget", "opex_variance",
                  "opex_variance_pct", "opex_actual_ytd", "opex_variance_status")


def bridge_effect_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    e = measures.evaluate_measures(star_of(spark, sf_dir), [
        "m_rate_effect", "m_volume_effect", "m_mix_effect", "m_returns_effect", "m_fx_impact",
        "m_constant_currency_revenue"], ["division", "month"])
    return e.toDF("division", "month", "rate_effect", "volume_effect", "mix_effect",
                  "returns_effect", "fx_impact", "constant_currency_revenue")


def evaluate_measures(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A sample evaluation: revenue and margin measures per region and product
    line over the months of FY2024."""
    ctx = context.FilterContext(month_from=dt.date(2023, 7, 1), month_to=REPORT_MONTH)
    return measures.evaluate_measures(star_of(spark, sf_dir), [
        "m_net_revenue", "m_gross_margin_pct", "m_revenue_yoy_pct", "m_net_revenue_ytd",
        "m_net_revenue_r12m"], ["region", "product_line"], ctx)


# -- Filter context ----------------------------------------------------------------------

SECURED_ROLE = "Division Head"
SECURED_USER = "Oncology North America"


def secured_revenue_view(spark: SparkSession, sf_dir: str) -> DataFrame:
    s = star_of(spark, sf_dir)
    base = revenue.revenue_by_division(s).drop("division_revenue_rank")
    visible = context.row_level_security(base, s, SECURED_ROLE, SECURED_USER)
    w = Window.partitionBy("month").orderBy(F.col("net_revenue").desc_nulls_first())
    return visible.select(
        "division", "region", "product_line", "therapeutic_class", "month", "net_revenue",
        "gross_margin_pct", "net_revenue_py", "net_revenue_ytd",
        F.rank().over(w).cast("int").alias("division_revenue_rank"))


SLICE = context.FilterContext(
    divisions=["Oncology North America", "Cardiology EMEA", "Immunology EMEA"],
    channels=["Hospital", "Distributor"],
    departments=None, categories=["Salaries", "IT", "Travel", "travel "],
    month_from=dt.date(2023, 1, 1), month_to=REPORT_MONTH)


def sliced_revenue(spark: SparkSession, sf_dir: str) -> DataFrame:
    s = star_of(spark, sf_dir)
    s = context.slice_by_channel(s.replace(fact_revenue=within(s.fact_revenue, SLICE.month_from, SLICE.month_to)), SLICE.channels)
    cells = bridge.revenue_cells(s, ["division", "product_line", "month"],
                                 {"net_revenue": "net_amount", "units": "quantity"})
    cells = context.month_range(context.slice_dimensions(cells, SLICE), SLICE)
    return cells.select("division", "product_line", "month", money("net_revenue").alias("net_revenue"),
                        F.col("units").cast("bigint").alias("units"))


def sliced_opex(spark: SparkSession, sf_dir: str) -> DataFrame:
    s = star_of(spark, sf_dir)
    s = s.replace(fact_opex=within(s.fact_opex, SLICE.month_from, SLICE.month_to))
    rows = context.month_range(context.slice_dimensions(opex.opex_monthly(s), SLICE), SLICE)
    agg = rows.groupBy("cost_center", "month").agg(money(F.sum("actual_opex")).alias("actual"),
                                                   money(F.sum("budget_opex")).alias("budget"))
    return opex.with_measure_variance(agg, "actual", "budget")


# -- Checks ----------------------------------------------------------------------------------

def check_row_counts(spark: SparkSession, sf_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    return quality.check_row_counts(star_of(spark, sf_dir), as_of)


def check_orphans(spark: SparkSession, sf_dir: str) -> DataFrame:
    return quality.check_orphans(star_of(spark, sf_dir))


def check_required_nulls(spark: SparkSession, sf_dir: str) -> DataFrame:
    return quality.check_required_nulls(star_of(spark, sf_dir))


def check_reconciliation(spark: SparkSession, sf_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    return quality.check_reconciliation(star_of(spark, sf_dir), as_of)


def check_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    return quality.check_duplicates(star_of(spark, sf_dir).fact_revenue)


def check_budget_completeness(spark: SparkSession, sf_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    return quality.check_budget_completeness(star_of(spark, sf_dir), as_of)


def check_budget_completeness_strict(spark: SparkSession, sf_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    return quality.check_budget_completeness_strict(star_of(spark, sf_dir), as_of)


def check_freshness(spark: SparkSession, sf_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    return quality.check_freshness(star_of(spark, sf_dir), as_of)


def check_empty_load(spark: SparkSession, sf_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    return quality.check_empty_load(star_of(spark, sf_dir).fact_revenue, as_of)


def check_null_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    return quality.check_null_rates(star_of(spark, sf_dir))


def check_gl_reconciliation(spark: SparkSession, sf_dir: str) -> DataFrame:
    return quality.check_gl_reconciliation(star_of(spark, sf_dir))


def check_opex_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    return quality.check_opex_duplicates(star_of(spark, sf_dir).fact_opex)


ROW_COUNT_BOUNDS = [("fact_revenue", 1000, None), ("fact_opex", 100, 5000),
                    ("dim_division", 24, 24), ("dim_currency", 5, 10), ("dim_product", 1, 200),
                    ("fact_fx_rates", 1, None)]


def check_row_count_range(spark: SparkSession, sf_dir: str) -> DataFrame:
    return quality.check_row_count_range(star_of(spark, sf_dir), ROW_COUNT_BOUNDS)


def run_validation_checks(spark: SparkSession, sf_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    return checks.run_validation_checks(star_of(spark, sf_dir), as_of,
                                        output_dir(spark, "check_log", source_key(sf_dir)))


def validation_suite(spark: SparkSession, sf_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    return checks.validation_suite(star_of(spark, sf_dir), as_of,
                                   output_dir(spark, "post_refresh_check_log", source_key(sf_dir)))


RUN_ID = 20240701


def refresh_audit(spark: SparkSession, sf_dir: str, as_of: dt.datetime = AS_OF, run_id: int = RUN_ID) -> DataFrame:
    return reporting.refresh_audit(star_of(spark, sf_dir), run_id, as_of - dt.timedelta(minutes=30),
                                   as_of, output_dir(spark, "refresh_log", source_key(sf_dir)))


def nightly_refresh(spark: SparkSession, sf_dir: str, as_of: dt.datetime = AS_OF, run_id: int = RUN_ID) -> DataFrame:
    return reporting.nightly_refresh(star_of(spark, sf_dir), run_id, as_of,
                                     as_of - dt.timedelta(minutes=30), as_of,
                                     output_dir(spark, "nightly", source_key(sf_dir)))


def materialize_reporting(spark: SparkSession, sf_dir: str) -> DataFrame:
    return reporting.materialize_reporting(star_of(spark, sf_dir), output_dir(spark, "reporting", source_key(sf_dir)),
                                           str(RUN_ID))


def monthly_revenue_cube(spark: SparkSession, sf_dir: str) -> DataFrame:
    return revenue_cube.update_cube(star_of(spark, sf_dir), output_dir(spark, "revenue_cube", source_key(sf_dir)))


def live_reporting_views(spark: SparkSession, sf_dir: str) -> DataFrame:
    live_views.publish_live_views(spark, sf_dir)
    return live_views.describe_live_views(spark)


def kpi_snapshot_export(spark: SparkSession, sf_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    return reporting.export_kpi_snapshot(star_of(spark, sf_dir), as_of,
                                         output_dir(spark, "snapshots", source_key(sf_dir)))


# -- Dashboard datasets ----------------------------------------------------------------------

def _monthly_dataset(name: str, months_before: int, months_after: int = 0):
    """The job of one dataset, which reads the months around the report month that it reports on."""
    def job(spark: SparkSession, sf_dir: str, month: dt.date = REPORT_MONTH) -> DataFrame:
        base = datasets.ReportBase.of(star_of(spark, sf_dir), datasets.months_back(month, months_before),
                                      datasets.months_back(month, -months_after))
        return getattr(datasets, name)(base, month)
    job.__name__ = name
    job.__doc__ = f"The {name.replace('_', ' ')} dataset for the report month."
    return job


executive_cards = _monthly_dataset("executive_cards", 12)
revenue_ytd_vs_plan = _monthly_dataset("revenue_ytd_vs_plan", 11)
revenue_trend_13m = _monthly_dataset("revenue_trend_13m", 24)
division_ranking = _monthly_dataset("division_ranking", 12)
top_cost_centers_by_pct = _monthly_dataset("top_cost_centers_by_pct", 0)
product_line_trend = _monthly_dataset("product_line_trend", 12)
division_quarter_matrix = _monthly_dataset("division_quarter_matrix", 11, 11)
segment_revenue = _monthly_dataset("segment_revenue", 12)
top_customers = _monthly_dataset("top_customers", 12)
margin_summary = _monthly_dataset("margin_summary", 0)
margin_trend_top5 = _monthly_dataset("margin_trend_top5", 11)
margin_waterfall = _monthly_dataset("margin_waterfall", 0)
division_scatter = _monthly_dataset("division_scatter", 0)
opex_by_department = _monthly_dataset("opex_by_department", 0)
opex_heatmap = _monthly_dataset("opex_heatmap", 11)
top_opex_overruns = _monthly_dataset("top_opex_overruns", 0)
top_cost_centers_by_abs = _monthly_dataset("top_cost_centers_by_abs", 11)
revenue_waterfall = _monthly_dataset("revenue_waterfall", 0)
bridge_by_division = _monthly_dataset("bridge_by_division", 0)


def opex_trend(spark: SparkSession, sf_dir: str) -> DataFrame:
    return datasets.opex_trend(datasets.ReportBase.of(star_of(spark, sf_dir)))


DRILL_DIVISION = "Oncology North America"


def drill_through(spark: SparkSession, sf_dir: str) -> DataFrame:
    return datasets.drill_through(datasets.ReportBase.of(star_of(spark, sf_dir)), division=DRILL_DIVISION)


def quality_cards(spark: SparkSession, sf_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    return quality.quality_cards(star_of(spark, sf_dir), as_of)


def null_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    return quality.null_rates(star_of(spark, sf_dir))


def daily_row_counts(spark: SparkSession, sf_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    return quality.daily_row_counts(star_of(spark, sf_dir), as_of.date())


def orphan_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return quality.orphan_counts(star_of(spark, sf_dir))


def refresh_dashboard_datasets(spark: SparkSession, sf_dir: str, as_of: dt.datetime = AS_OF, month: dt.date = REPORT_MONTH) -> DataFrame:
    return datasets.refresh_dashboard_datasets(star_of(spark, sf_dir), month, as_of,
                                               output_dir(spark, "dashboard", source_key(sf_dir)))


# -- Further reports -------------------------------------------------------------------------

def unmatched_late_returns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Late return memos whose invoice line does not exist (restatement exceptions)."""
    s = star_of(spark, sf_dir)
    return adjustments.unmatched_late_returns(s.fact_revenue, s.late_returns)


OPERATING_EXCLUSIONS = ("Capitalized Software", "Restructuring")


def opex_variance_operating(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The OPEX view without capitalized software and restructuring costs."""
    return opex.opex_variance(star_of(spark, sf_dir), OPERATING_EXCLUSIONS)


def five_way_bridge_yoy(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The USD five-way bridge against the same month a year earlier."""
    return bridge.five_way_bridge(star_of(spark, sf_dir), "yoy")


def revenue_plan_attainment(spark: SparkSession, sf_dir: str, month: dt.date = REPORT_MONTH) -> DataFrame:
    """Fiscal YTD net revenue against plan per division for the report month."""
    base = datasets.ReportBase.of(star_of(spark, sf_dir), datasets.months_back(month, 11), month)
    return datasets.plan_attainment_by_division(base, month)
