"""Restated months, budget versions, price against mix and the income statement on rows
made up for the tests, with results worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from helpers import fx, make_star, opx, rev, rows_by
from kpistar.operators import budgets, income, price_mix, restatement

THEN, NOW = dt.datetime(2025, 3, 1), dt.datetime(2025, 6, 1)
BEFORE, AFTER, LATER = dt.datetime(2025, 2, 3), dt.datetime(2025, 4, 2), dt.datetime(2025, 7, 1)


def _line(tid, date_key, amount, loaded, division="DIV01", test=False):
    return rev(tid, division, "PROD01", "CUST001", "USD", date_key, amount, 0, 0, 0, 1, test=test, loaded=loaded)


def _memo(memo, tid, amount, loaded):
    return (memo, tid, loaded.date(), None if amount is None else D(amount), loaded)


def test_each_kind_of_restatement_is_told_apart(spark):
    lines = [_line("OLD", 20250110, 100, BEFORE), _line("OLD", 20250110, 120, AFTER),      # sent again, both count
             _line("LATE", 20250111, 40, AFTER), _line("TEST", 20250111, 1, BEFORE, test=True), _line("TEST", 20250111, 5, AFTER),
             _line("FUTURE", 20250111, 9, LATER), _line("OPEN", 20250305, 70, AFTER),      # not loaded yet; month not closed
             _line("SAME", 20250110, 30, BEFORE, "DIV02"), _line("GONE", 20250110, 30, AFTER, "DIV99")]
    memos = [_memo("M1", "OLD", -10, BEFORE), _memo("M2", "OLD", -3, AFTER), _memo("M3", "LATE", -4, AFTER),
             _memo("M4", "OLD", None, AFTER), _memo("M5", "SAME", -8, LATER), _memo("M6", "NONE", -8, AFTER)]
    got = restatement.restated_months(make_star(spark, lines, late_returns=memos), THEN, NOW).collect()
    # Known then: 100 - 10.  Since: the second OLD line (120 - 13), TEST sent again as a real line, LATE (40 - 4), 3 more returned of the first.
    assert [tuple(x) for x in got] == [("Division One", dt.date(2025, 1, 1), D(90), D(36), D(112), D(-3), D(235))]


def test_versions_of_a_budget(spark):
    t1, t2, t3 = (dt.datetime(2025, m, 1) for m in (2, 3, 4))
    opex = [opx("CC001", 20250101, "Rent", 1, 50, loaded=t1), opx("CC001", 20250101, "Rent", 1, 80, loaded=t2),
            opx("CC001", 20250101, "Rent", 1, None, loaded=t2), opx("CC001", 20250101, "Rent", 1, 999, test=True, loaded=t3),
            opx("CC002", 20250101, "Rent", 1, None)]
    revisions = [("CC001", 20250101, "Rent", D(90), t2), ("CC001", 20250101, "Rent", D(95), t2), ("CC001", 20250101, "Rent", None, t3),
                 ("CC003", 20250101, "Rent", None, t1), ("CC003", 20250101, "Rent", D(7), t2)]
    star = make_star(spark, opex=opex, reforecast=revisions)
    versions = budgets.budget_versions(star.fact_opex, star.budget_reforecast)
    got = {k: tuple(v)[4:] for k, v in rows_by(versions, "cost_center_id", "version").items()}
    assert got == {("CC001", 0): (D(80), None, t2, None), ("CC001", 1): (D(95), t2, t3, D(15)), ("CC001", 2): (D(80), t3, None, D(-15)),
                   ("CC002", 0): (None, None, None, None), ("CC003", 1): (None, t1, t2, None), ("CC003", 2): (D(7), t2, None, None)}
    at = rows_by(budgets.budgets_at(versions, t2), "cost_center_id")
    assert {k[0]: v.budget_amount for k, v in at.items()} == {"CC001": D(95), "CC002": None, "CC003": D(7)}


def _sale(tid, product, date_key, amount, units, currency="USD"):
    return rev(tid, "DIV01", product, "CUST001", currency, date_key, amount, 0, 0, 0, units)


def test_a_shift_of_mix_is_no_price_change(spark):
    products = [("PROD01", "Cheap", "Line", "A"), ("PROD02", "Dear", "Line", "A"), ("PROD03", "New", "Other", "A")]
    lines = [_sale("A", "PROD01", 20240110, 100, 10), _sale("B", "PROD02", 20240110, 1000, 10),   # prices 10 and 100
             _sale("C", "PROD01", 20250110, 50, 5), _sale("D", "PROD02", 20250110, 1500, 15),      # same prices, dearer mix
             _sale("E", "PROD03", 20250110, 60, 6), _sale("F", "PROD03", 20240210, 20, 2), _sale("G", "PROD03", 20250210, 36, 3)]
    got = rows_by(price_mix.product_price_mix(make_star(spark, lines, products=products)), "product_line", "month")
    effects = {k: tuple(v)[4:] for k, v in got.items()}
    assert effects["Line", dt.date(2025, 1, 1)] == (D(1550), D(1100), 0, 0, 450)
    assert effects["Other", dt.date(2025, 1, 1)] == (D(60), D(0), 0, 0, 60)
    assert effects["Other", dt.date(2025, 2, 1)] == (D(36), D(20), 4, 10, 2)   # price 10 to 12 on 2 units, one unit more
    assert max(month for _, month in got) == dt.date(2025, 2, 1)


def test_income_statement_counts_repeated_loads_once(spark):
    def sale(tid, currency, amount, cogs, loaded=BEFORE):
        return rev(tid, "DIV01", "PROD01", "CUST001", currency, 20250110, amount, 0, 0, cogs, 1, loaded=loaded)

    lines = [sale("A", "USD", 100, 40), sale("A", "USD", 100, 40), sale("A", "USD", 110, 40, AFTER), sale("B", "EUR", 10, None),
             sale("C", "GBP", 10, 1), sale("D", "XXX", 10, 1), sale("E", "USD", None, 7)]
    opex = [opx("CC001", 20250101, "Rent", 20, 0, loaded=BEFORE), opx("CC001", 20250101, "Rent", 25, 0, loaded=AFTER),
            opx("CC001", 20250101, " capitalized SOFTWARE ", 900, 0), opx("CC001", 20250401, "Rent", 5, 0)]
    star = make_star(spark, lines, opex, [fx("EUR/USD", dt.date(2025, 1, 9), "1.5")], late_returns=[_memo("M", "A", -10, AFTER)])
    got = {k: tuple(v)[2:] for k, v in rows_by(income.income_statement(star), "fiscal_year", "fiscal_quarter").items()}
    assert got == {(2025, 3): (115, 47, 68, D(25), 43, 2), (2025, 4): (0, 0, 0, D(5), -5, 0), (2025, 0): (115, 47, 68, D(30), 38, 2)}
    assert income.income_statement(make_star(spark)).collect() == []
