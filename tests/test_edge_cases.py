"""One case per semantic decision: NULLs, zeros, ties, gaps, boundaries."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from helpers import D, make_star, opx, rev, rows_by
from kpistar.functions.calendar import fiscal_calendar
from kpistar.operators import bridge, opex, quality, revenue
from kpistar.plans import datasets


def _month_key(year, month, day=15):
    return year * 10000 + month * 100 + day


def test_missing_month_rows_versus_calendar(spark):
    # 26 monthly rows of one series, with March 2023 missing.
    lines = []
    i = 0
    for k in range(27):
        y, m = 2022 + (k // 12), k % 12 + 1
        if (y, m) == (2023, 3):
            continue
        i += 1
        lines.append(rev(f"T{i}", "DIV01", "PROD01", "CUST001", "USD", _month_key(y, m),
                         100 + k, 0, 0, 50, 10))
    star = make_star(spark, lines)
    rows = rows_by(revenue.revenue_by_division(star), "month")
    cal = rows_by(revenue.revenue_comparatives_calendar(star), "month")
    feb24 = (dt.date(2024, 2, 1),)
    assert rows[feb24]["net_revenue_py"] == D(100 + 12)          # 12 rows back: January 2023
    assert cal[feb24]["net_revenue_py"] == D(100 + 13)           # 12 months back: February 2023
    assert rows[(dt.date(2023, 2, 1),)]["net_revenue_py"] == cal[(dt.date(2023, 2, 1),)]["net_revenue_py"]
    assert cal[(dt.date(2024, 3, 1),)]["net_revenue_py"] is None


def test_rank_ties_and_nulls_first(spark):
    star = make_star(spark, [
        rev("A", "DIV01", "PROD01", "CUST001", "USD", 20250110, 100, 0, 0, 1, 1),
        rev("B", "DIV02", "PROD01", "CUST001", "USD", 20250110, 100, 0, 0, 1, 1),
        rev("C", "DIV03", "PROD01", "CUST001", "USD", 20250110, 100, None, 0, 1, 1),
        rev("D", "DIV03", "PROD02", "CUST001", "USD", 20250110, 50, 0, 0, 1, 1),
    ])
    v = rows_by(revenue.revenue_by_division(star), "division", "product_line")
    assert v[("Division Three", "Line PROD01")]["division_revenue_rank"] == 1
    assert v[("Division One", "Line PROD01")]["division_revenue_rank"] == 2
    assert v[("Division Two", "Line PROD01")]["division_revenue_rank"] == 2
    assert v[("Division Three", "Line PROD02")]["division_revenue_rank"] == 4


def test_discontinued_line(spark):
    star = make_star(spark, [
        rev("A", "DIV01", "PROD01", "CUST001", "USD", 20250110, 50, 0, 0, 1, 10),
        rev("B", "DIV01", "PROD01", "CUST001", "USD", 20250210, 0, 0, 0, 0, 0),
    ])
    b = rows_by(bridge.margin_bridge(star), "month")[(dt.date(2025, 2, 1),)]
    assert (b["rate_effect"], b["volume_effect"], b["mix_effect"]) == (-50.0, -50.0, 50.0)
    p = rows_by(bridge.period_bridge(star, "mom"), "month")[(dt.date(2025, 2, 1),)]
    assert (p["rate_effect"], p["volume_effect"], p["mix_effect"]) == (0.0, -50.0, 0.0)


def test_period_bridge_adds_discontinued_month(spark):
    star = make_star(spark, [
        rev("A", "DIV01", "PROD01", "CUST001", "USD", 20250110, 50, 0, 0, 1, 10),
        rev("B", "DIV01", "PROD02", "CUST001", "USD", 20250210, 70, 0, 0, 1, 7),
    ])
    p = rows_by(bridge.period_bridge(star, "mom"), "product_line", "month")
    assert (("Line PROD01", dt.date(2025, 2, 1))) in p     # discontinued in February
    assert p[("Line PROD01", dt.date(2025, 2, 1))]["volume_effect"] == -50.0
    assert (("Line PROD02", dt.date(2025, 3, 1))) not in p  # after the last month


def test_budget_completeness_default_and_strict(spark):
    rows = [opx("CC001", _month_key(2024, m, 1), "IT", 1, 1) for m in range(1, 7)]
    rows += [opx("CC002", 20240101, "IT", 1, None)]                    # never budgeted
    star = make_star(spark, opex=rows)
    as_of = dt.datetime(2024, 3, 10, 6, 0)
    default = {r["cost_center_name"] for r in quality.check_budget_completeness(star, as_of).collect()}
    strict = rows_by(quality.check_budget_completeness_strict(star, as_of), "cost_center_name")
    assert "Center Two" not in default
    assert strict[("Center Two",)]["months_with_budget"] == 0
    assert strict[("Center Two",)]["months_elapsed"] == 9
    assert strict[("Center One",)]["months_with_budget"] == 3


def test_freshness_counts_hour_boundaries(spark):
    star = make_star(spark, [rev("A", "DIV01", "PROD01", "CUST001", "USD", 20250110, 1, 0, 0, 1, 1,
                                 loaded=dt.datetime(2025, 1, 10, 5, 59))],
                     [opx("CC001", 20250101, "IT", 1, 1, loaded=dt.datetime(2025, 1, 10, 23, 0))])
    stale = rows_by(quality.check_freshness(star, dt.datetime(2025, 1, 11, 0, 1)), "table_name")
    assert stale[("fact_revenue",)]["hours_since_refresh"] == 19
    assert ("fact_opex",) not in stale


def test_fiscal_year_boundary_and_ytd_reset(spark):
    cal = rows_by(fiscal_calendar(spark, dt.date(2024, 6, 30), dt.date(2024, 7, 1)), "calendar_date")
    assert (cal[(dt.date(2024, 6, 30),)]["fiscal_year"], cal[(dt.date(2024, 6, 30),)]["fiscal_quarter"]) == (2024, 4)
    assert (cal[(dt.date(2024, 7, 1),)]["fiscal_year"], cal[(dt.date(2024, 7, 1),)]["fiscal_quarter"]) == (2025, 1)
    star = make_star(spark, [rev("A", "DIV01", "PROD01", "CUST001", "USD", 20240630, 10, 0, 0, 1, 1),
                             rev("B", "DIV01", "PROD01", "CUST001", "USD", 20240701, 20, 0, 0, 1, 1)])
    v = rows_by(revenue.revenue_by_division(star), "month")
    assert v[(dt.date(2024, 7, 1),)]["net_revenue_ytd"] == D("20.00")


def test_business_days_skip_us_holidays(spark):
    cal = rows_by(fiscal_calendar(spark, dt.date(2024, 11, 25), dt.date(2024, 12, 27)), "calendar_date")
    assert cal[(dt.date(2024, 11, 28),)]["is_business_day"] is False   # Thanksgiving
    assert cal[(dt.date(2024, 12, 25),)]["is_business_day"] is False
    assert cal[(dt.date(2024, 11, 30),)]["is_business_day"] is False   # Saturday
    assert cal[(dt.date(2024, 11, 29),)]["is_business_day"] is True


def test_five_way_bridge_adds_up(spark):
    from helpers import fx
    star = make_star(spark, [
        rev("A", "DIV01", "PROD01", "CUST001", "EUR", 20250110, 100, -10, 5, 1, 10),
        rev("B", "DIV01", "PROD01", "CUST001", "EUR", 20250210, 150, -5, 0, 1, 12),
        rev("C", "DIV01", "PROD02", "CUST001", "USD", 20250210, 80, 0, 0, 1, 4),
    ], rates=[fx("EUR/USD", dt.date(2025, 1, 2), "1.10"), fx("EUR/USD", dt.date(2025, 2, 3), "1.20")])
    cells = bridge.five_way_cells(star, "mom").collect()
    for c in cells:
        total = c["rate_effect"] + c["volume_effect"] + c["mix_effect"] + c["fx_effect"] + c["returns_effect"]
        assert total == pytest.approx(c["current_usd"] - c["prior_usd"])
    feb = rows_by(bridge.five_way_bridge(star, "mom"), "month")[(dt.date(2025, 2, 1),)]
    assert feb["total_change"] == pytest.approx(145 * 1.2 + 80 - 95 * 1.1)


def test_results_ignore_input_partitioning(spark):
    from helpers import SAMPLE_OPEX, SAMPLE_RATES, SAMPLE_REVENUE
    a = make_star(spark, SAMPLE_REVENUE, SAMPLE_OPEX, SAMPLE_RATES)
    b = a.replace(fact_revenue=a.fact_revenue.repartition(7, "customer_id"))
    cols = ["division", "product_line", "month", "net_revenue", "net_revenue_r12m"]
    assert sorted(revenue.revenue_by_division(a).select(cols).collect()) == sorted(
        revenue.revenue_by_division(b).select(cols).collect())


def test_dashboard_top_lists_break_ties_by_key(spark):
    star = make_star(spark, opex=[opx("CC003", 20250101, "IT", 110, 100),
                                  opx("CC001", 20250101, "IT", 110, 100),
                                  opx("CC002", 20250101, "IT", 90, 100)])
    base = datasets.ReportBase.of(star)
    top = datasets.top_opex_overruns(base, dt.date(2025, 1, 1)).orderBy("position").collect()
    assert [r["cost_center"] for r in top] == ["Center One", "Center Three"]
    by_abs = datasets.top_cost_centers_by_abs(base, dt.date(2025, 1, 1)).orderBy("position").collect()
    assert [r["cost_center"] for r in by_abs] == ["Center One", "Center Three", "Center Two"]
    assert by_abs[0]["over_5pct"] is True and by_abs[2]["over_5pct"] is False


def test_checks_fire_on_dirty_rows(spark):
    star = make_star(spark, [
        rev("A", "DIV99", "PROD01", "CUST001", "USD", 20250110, 1, 0, None, 1, 1),
        rev("A", None, "PROD09", "CUST001", " usd", 20250110, 1, 0, 0, 1, 1),
    ], [opx("CC009", 20250101, "IT", None, 1), opx("CC009", 20250101, "IT", 1, 1)])
    orphans = rows_by(quality.orphan_counts(star), "join_path")
    assert orphans[("fact_revenue -> dim_division",)]["orphan_count"] == 2
    assert orphans[("fact_revenue -> dim_currency",)]["orphan_count"] == 1
    assert orphans[("fact_revenue -> dim_customer",)]["orphan_count"] == 0
    assert {r["check_name"] for r in quality.check_required_nulls(star).collect()} == {
        "fact_revenue.net_revenue nulls", "fact_revenue.division_id nulls",
        "fact_opex.actual_amount nulls"}
    assert quality.check_duplicates(star.fact_revenue).first()["occurrences"] == 2
    assert quality.check_opex_duplicates(star.fact_opex).first()["occurrences"] == 2
    clean = make_star(spark, [rev("A", "DIV01", "PROD01", "CUST001", "USD", 20250110, 1, 0, 0, 1, 1)],
                      [opx("CC001", 20250101, "IT", 1, 1)])
    assert quality.check_orphans(clean).count() == 0
    assert quality.check_required_nulls(clean).count() == 0
    assert quality.check_duplicates(clean.fact_revenue).count() == 0


def test_row_count_and_empty_load_checks(spark):
    as_of = dt.datetime(2025, 1, 10, 6, 0)
    star = make_star(spark, [rev(f"T{i}", "DIV01", "PROD01", "CUST001", "USD", 20250109, 1, 0, 0, 1, 1,
                                 loaded=dt.datetime(2025, 1, 9, 5, 0)) for i in range(3)])
    assert quality.check_empty_load(star.fact_revenue, as_of).first()["cnt"] == 0
    flagged = rows_by(quality.check_row_counts(star, as_of), "table_name")
    assert flagged[("fact_revenue",)]["current_count"] == 0
    assert flagged[("fact_revenue",)]["prior_count"] == 3
    later = star.fact_revenue.withColumn("_loaded_at", F.lit(dt.datetime(2025, 1, 10, 5, 0)))
    assert quality.check_empty_load(later, as_of).count() == 0
    with pytest.raises(ValueError):
        quality.check_row_count_range(star, [("no_such_table", 1, 2)])
    assert quality.check_row_count_range(star, [("fact_revenue", 5, None)]).first()["row_count"] == 3




def test_calendar_basis_of_the_views(spark):
    lines = [rev(f"T{m}", "DIV01", "PROD01", "CUST001", "USD", _month_key(2024 if m > 2 else 2025, m),
                 m, 0, 0, 1, 1) for m in (1, 2, 4, 5)]
    star = make_star(spark, lines, [opx("CC001", _month_key(2024, m, 1), "IT", m, 1) for m in (1, 3, 4)])
    rows = rows_by(revenue.revenue_by_division(star, basis="calendar"), "month")
    assert rows[(dt.date(2024, 5, 1),)]["net_revenue_prior_month"] == 4
    assert rows[(dt.date(2024, 4, 1),)]["net_revenue_prior_month"] is None
    assert rows[(dt.date(2025, 1, 1),)]["net_revenue_r12m"] == 1 + 4 + 5
    o = rows_by(opex.opex_variance(star, basis="calendar"), "month")
    assert o[(dt.date(2024, 3, 1),)]["actual_opex_3m_avg"] == pytest.approx(2.0)
    assert o[(dt.date(2024, 4, 1),)]["actual_opex_3m_avg"] == pytest.approx(3.5)
    with pytest.raises(ValueError):
        revenue.revenue_by_division(star, basis="weeks")


def test_base_currency_identity_rate(spark):
    from kpistar.operators import fx
    star = make_star(spark, [rev("A", "DIV01", "PROD01", "CUST001", "USD", 20250110, 100, 0, 0, 1, 1)])
    plain = fx.constant_currency_revenue(star).first()
    ident = fx.constant_currency_revenue(star, base_identity=True).first()
    assert plain["net_revenue_usd"] is None
    assert (ident["net_revenue_usd"], ident["net_revenue_constant_currency"], ident["fx_impact"]) == (
        100.0, 100.0, 0.0)


def test_row_count_baseline_previous_load(spark):
    as_of = dt.datetime(2025, 1, 10, 6, 0)
    def load(day, n):
        return [rev(f"{day}-{i}", "DIV01", "PROD01", "CUST001", "USD", 20250101, 1, 0, 0, 1, 1,
                    loaded=dt.datetime(2025, 1, day, 5, 0)) for i in range(n)]
    star = make_star(spark, load(8, 50) + load(9, 10) + load(10, 10))
    assert rows_by(quality.check_row_counts(star, as_of), "table_name")[("fact_revenue",)][
        "prior_count"] == 60
    prev = quality.check_row_counts(star, as_of, baseline="previous_load")
    assert "fact_revenue" not in {r["table_name"] for r in prev.collect()}
    counts = rows_by(quality.load_counts(star, as_of, "previous_load"), "table_name")
    assert (counts[("fact_revenue",)]["current_count"], counts[("fact_revenue",)]["prior_count"]) == (10, 10)


def test_strict_reconciliation_flags_empty_month(spark):
    star = make_star(spark, [rev("A", "DIV01", "PROD01", "CUST001", "USD", 20241110, 1, 0, 0, 1, 1)])
    as_of = dt.datetime(2025, 1, 5, 6, 0)
    assert quality.check_reconciliation(star, as_of).count() == 0
    assert quality.check_reconciliation(star, as_of, strict=True).count() == 1


def test_unit_economics_zero_units(spark):
    df = spark.createDataFrame([(D("100.00"), D("40.00"), 4), (D("0.00"), D("0.00"), 0)],
                               "net_revenue DECIMAL(38,2), cogs DECIMAL(38,2), units BIGINT")
    rows = bridge.unit_economics(df).orderBy("units").collect()
    assert (rows[0]["avg_price"], rows[0]["avg_cost"]) == (0.0, 0.0)
    assert (rows[1]["avg_price"], rows[1]["avg_cost"]) == (25.0, 10.0)


def test_opex_rollup_levels_add_up(spark):
    from helpers import SAMPLE_OPEX
    star = make_star(spark, opex=SAMPLE_OPEX + [opx("CC003", 20250101, "IT", 5, None)])
    r = opex.opex_rollup(star).collect()
    for month in {x["month"] for x in r}:
        level = {k: [x for x in r if x["month"] == month and x["level"] == k] for k in range(4)}
        totals = [sum(x["actual_opex"] for x in level[k]) for k in range(4)]
        assert len(set(totals)) == 1
        assert len(level[3]) == 1 and level[3][0]["function_area"] is None
        for dep in level[1]:
            below = [x for x in level[0] if (x["function_area"], x["department"])
                     == (dep["function_area"], dep["department"])]
            assert dep["actual_opex"] == sum(x["actual_opex"] for x in below)


def test_qtd_in_the_quarters_last_month_is_the_quarter_total(spark):
    lines = [rev(f"T{m}", "DIV01", "PROD01", "CUST001", "USD", _month_key(2024, m), 10 * m, 0, 0, 1, 1)
             for m in (7, 8, 9, 10)]
    star = make_star(spark, lines)
    q = rows_by(revenue.revenue_qtd(star), "month")
    assert q[(dt.date(2024, 9, 1),)]["net_revenue_qtd"] == 70 + 80 + 90
    assert q[(dt.date(2024, 10, 1),)]["net_revenue_qtd"] == 100
    assert q[(dt.date(2024, 10, 1),)]["fiscal_quarter"] == 2
