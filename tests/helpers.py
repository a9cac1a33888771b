"""Small stars built inside tests.

All rows here are made up for the tests: three divisions, three products,
a handful of customers and cost centers, and whatever fact rows a test
passes in.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import SparkSession

from kpistar.sources import schemas
from kpistar.sources.star import Star

D = Decimal
LOADED = dt.datetime(2025, 4, 1, 5, 0, 0)

DIVISIONS = [("DIV01", "Division One", "North America", "Generics"),
             ("DIV02", "Division Two", "EMEA", "Oncology"),
             ("DIV03", "Division Three", "APAC", "Primary Care")]
PRODUCTS = [("PROD01", "Product One", "Line PROD01", "Class A"),
            ("PROD02", "Product Two", "Line PROD02", "Class B"),
            ("PROD03", "Product Three", "Line PROD03", "Class A")]
CUSTOMERS = [(f"CUST00{i}", f"Customer {i}", ch, "T1")
             for i, ch in enumerate(["Direct", "Hospital", "Distributor", "Retail", "Hospital"], 1)]
COST_CENTERS = [("CC001", "Center One", "Dept A", "R&D"), ("CC002", "Center Two", "Dept B", "SG&A"),
                ("CC003", "Center Three", "Dept A", "Commercial")]
CURRENCIES = [("USD", "USD", "US Dollar"), ("EUR", "EUR", "Euro"), ("GBP", "GBP", "Pound Sterling")]


def rev(tid, div, prod, cust, cur, date_key, gross, ret, adj, cogs, qty, ic=False, test=False,
        loaded=LOADED):
    m = (lambda v: None if v is None else D(str(v)))
    return (tid, div, prod, cust, cur, date_key, m(gross), m(ret), m(adj), m(cogs), qty, ic, test,
            loaded)


def opx(cc, date_key, cat, actual, budget, test=False, loaded=LOADED):
    m = (lambda v: None if v is None else D(str(v)))
    return (cc, date_key, cat, m(actual), m(budget), test, loaded)


def fx(pair, day, rate):
    return (pair, day, D(str(rate)))


def make_star(spark: SparkSession, revenue=(), opex=(), rates=(), late_returns=(),
              reforecast=(), plan=(), gl=(), divisions=DIVISIONS, products=PRODUCTS,
              customers=CUSTOMERS, cost_centers=COST_CENTERS, currencies=CURRENCIES) -> Star:
    def df(rows, schema):
        return spark.createDataFrame(list(rows), schema)
    return Star(
        fact_revenue=df(revenue, schemas.FACT_REVENUE), fact_opex=df(opex, schemas.FACT_OPEX),
        fact_fx_rates=df(rates, schemas.FACT_FX_RATES), dim_division=df(divisions, schemas.DIM_DIVISION),
        dim_product=df(products, schemas.DIM_PRODUCT), dim_customer=df(customers, schemas.DIM_CUSTOMER),
        dim_cost_center=df(cost_centers, schemas.DIM_COST_CENTER),
        dim_currency=df(currencies, schemas.DIM_CURRENCY),
        late_returns=df(late_returns, schemas.LATE_RETURNS),
        budget_reforecast=df(reforecast, schemas.BUDGET_REFORECAST),
        revenue_plan=df(plan, schemas.REVENUE_PLAN), gl_revenue=df(gl, schemas.GL_REVENUE))


# Three months made up for the tests, with round numbers so that results can be worked out by hand.
SAMPLE_REVENUE = [
    rev("A1", "DIV01", "PROD01", "CUST001", "USD", 20250106, 1000, -100, 0, 500, 10),
    rev("A2", "DIV01", "PROD01", "CUST001", "USD", 20250210, 1200, 0, 0, 600, 12),
    rev("B1", "DIV02", "PROD02", "CUST002", "EUR", 20250120, 2000, 0, -200, 900, 20),
    rev("B2", "DIV02", "PROD02", "CUST002", "EUR", 20250224, 2200, -100, 0, 1000, 30),
    rev("C1", "DIV03", "PROD03", "CUST005", "GBP", 20250303, 500, 0, 0, 100, 5),
]
SAMPLE_OPEX = [
    opx("CC001", 20250101, "Rent", 100, 80), opx("CC001", 20250101, "Training", 10, 20),
    opx("CC002", 20250101, "Rent", 200, 200), opx("CC002", 20250201, "Rent", 202, 200),
    opx("CC003", 20250201, "Rent", 62, 60),
]
SAMPLE_RATES = [fx("EUR/USD", dt.date(2025, 1, 9), "1.10"), fx("EUR/USD", dt.date(2025, 2, 9), "1.20"),
                fx("GBP/USD", dt.date(2025, 3, 9), "1.25")]


def sample_star(spark: SparkSession) -> Star:
    return make_star(spark, SAMPLE_REVENUE, SAMPLE_OPEX, SAMPLE_RATES)


def rows_by(df, *keys):
    return {tuple(r[k] for k in keys): r for r in df.collect()}
