"""Exact values, worked out by hand, on a small made-up star."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from helpers import rows_by, sample_star
from kpistar.operators import bridge, fx, revenue
from kpistar.plans.checks import evaluate

JAN, FEB, MAR = dt.date(2025, 1, 1), dt.date(2025, 2, 1), dt.date(2025, 3, 1)


@pytest.fixture(scope="module")
def star(spark):
    return sample_star(spark)


@pytest.mark.parametrize("div,line,month,rate,volume,mix", [
    ("Division One", "Line PROD01", FEB, 100, 180, 20),     # price 90 to 100, units 10 to 12
    ("Division Two", "Line PROD02", FEB, -400, 900, -200),  # price 90 to 70, units 20 to 30
])
def test_margin_bridge_rows(star, div, line, month, rate, volume, mix):
    b = rows_by(bridge.margin_bridge(star), "division", "product_line", "month")
    r = b[(div, line, month)]
    assert r["rate_effect"] == pytest.approx(rate, abs=1e-4)
    assert r["volume_effect"] == pytest.approx(volume, abs=1e-4)
    assert r["mix_effect"] == pytest.approx(mix, abs=1e-4)
    assert r["rate_effect"] + r["volume_effect"] + r["mix_effect"] == pytest.approx(
        float(r["net_revenue"] - r["net_revenue_pp"]), abs=1e-6)


def test_first_row_of_a_series_is_all_mix(star):
    b = rows_by(bridge.margin_bridge(star), "division", "product_line", "month")
    r = b[("Division One", "Line PROD01", JAN)]
    assert (r["rate_effect"], r["volume_effect"]) == (0.0, 0.0)
    assert r["mix_effect"] == pytest.approx(float(r["net_revenue"]))
    assert r["net_revenue_pp"] is None and r["gross_profit_pp"] == 0


def test_constant_currency_view(star):
    c = rows_by(fx.constant_currency_revenue(star), "division", "month", "currency_code")
    assert c[("Division Two", JAN, "EUR")]["net_revenue_usd"] == pytest.approx(1800 * 1.1)
    assert c[("Division Two", FEB, "EUR")]["net_revenue_usd"] == pytest.approx(2100 * 1.2)
    assert c[("Division Three", MAR, "GBP")]["net_revenue_usd"] == pytest.approx(500 * 1.25)
    for key in [("Division Two", JAN, "EUR"), ("Division Three", MAR, "GBP")]:
        assert c[key]["net_revenue_constant_currency"] is None
        assert c[key]["fx_impact"] == 0
    usd = c[("Division One", JAN, "USD")]
    assert (usd["net_revenue_usd"], usd["net_revenue_constant_currency"], usd["fx_impact"]) == (
        None, None, None)


def test_check_runner(spark):
    def rows(n):
        return lambda: spark.range(n).select(F.col("id").alias("issue"))

    def broken():
        raise RuntimeError("warehouse unreachable")

    assert evaluate("none", rows(0)) == ("none", True, 0, "clean")
    name, passed, count, detail = evaluate("one", rows(1))
    assert (passed, count) == (False, 1) and detail.startswith("1 issue(s) found: ")
    assert evaluate("three", rows(3))[1:3] == (False, 3)
    assert evaluate("boom", broken) == ("boom", False, -1, "warehouse unreachable")
