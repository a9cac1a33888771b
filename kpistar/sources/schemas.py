"""Declared schemas of the finance star, its side inputs and the job outputs.

Every field is nullable so that the quality checks can see bad rows.  Money
is DECIMAL(15,2), rates DECIMAL(12,6), load times TIMESTAMP_NTZ (UTC wall
time).
"""

from __future__ import annotations

import re

from pyspark.sql import types as T

MONEY = T.DecimalType(15, 2)
MONEY_SUM = T.DecimalType(38, 2)
RATE = T.DecimalType(12, 6)


_SIMPLE = {
    "STRING": T.StringType(), "INT": T.IntegerType(), "BIGINT": T.LongType(),
    "BOOLEAN": T.BooleanType(), "DATE": T.DateType(), "DOUBLE": T.DoubleType(),
    "TIMESTAMP_NTZ": T.TimestampNTZType(),
}


def _type(name: str) -> T.DataType:
    dec = re.fullmatch(r"DECIMAL\((\d+),(\d+)\)", name)
    if dec:
        return T.DecimalType(int(dec.group(1)), int(dec.group(2)))
    return _SIMPLE[name]


def _schema(columns: str) -> T.StructType:
    """A nullable struct from "name TYPE, name TYPE" (flat scalar columns only)."""
    fields = []
    for part in re.split(r",\s*(?![^()]*\))", columns):
        name, type_name = part.split()
        fields.append(T.StructField(name, _type(type_name), True))
    return T.StructType(fields)


FACT_REVENUE = _schema(
    "transaction_id STRING, division_id STRING, product_id STRING, customer_id STRING, "
    "currency_id STRING, date_key INT, gross_amount DECIMAL(15,2), return_amount DECIMAL(15,2), "
    "adjustment_amount DECIMAL(15,2), cogs DECIMAL(15,2), quantity INT, is_intercompany BOOLEAN, "
    "is_test_data BOOLEAN, _loaded_at TIMESTAMP_NTZ")

FACT_OPEX = _schema(
    "cost_center_id STRING, date_key INT, expense_category STRING, actual_amount DECIMAL(15,2), "
    "budget_amount DECIMAL(15,2), is_test_data BOOLEAN, _loaded_at TIMESTAMP_NTZ")

FACT_FX_RATES = _schema("currency_pair STRING, rate_date DATE, rate DECIMAL(12,6)")

DIM_DIVISION = _schema("division_id STRING, division STRING, region STRING, segment STRING")
DIM_PRODUCT = _schema(
    "product_id STRING, product_name STRING, product_line STRING, therapeutic_class STRING")
DIM_CUSTOMER = _schema("customer_id STRING, customer_name STRING, channel STRING, territory STRING")
DIM_COST_CENTER = _schema(
    "cost_center_id STRING, cost_center_name STRING, department STRING, function_area STRING")
DIM_CURRENCY = _schema("currency_id STRING, currency_code STRING, currency_name STRING")

LATE_RETURNS = _schema(
    "return_id STRING, transaction_id STRING, return_date DATE, return_amount DECIMAL(15,2), "
    "_loaded_at TIMESTAMP_NTZ")
BUDGET_REFORECAST = _schema(
    "cost_center_id STRING, date_key INT, expense_category STRING, budget_amount DECIMAL(15,2), "
    "revised_at TIMESTAMP_NTZ")
REVENUE_PLAN = _schema("division STRING, month DATE, plan_amount DECIMAL(15,2)")
GL_REVENUE = _schema("month DATE, gl_revenue DECIMAL(27,2)")

DIM_DATE = _schema(
    "date_key INT, calendar_date DATE, fiscal_year INT, fiscal_quarter INT, fiscal_month INT, "
    "calendar_month INT, calendar_quarter INT, day_of_week STRING, is_business_day BOOLEAN")

REFRESH_LOG = _schema(
    "run_id BIGINT, run_start TIMESTAMP_NTZ, run_end TIMESTAMP_NTZ, status STRING, "
    "rows_revenue BIGINT, rows_opex BIGINT, error_message STRING, validation_pass BOOLEAN")

CHECK_RESULT = _schema("name STRING, passed BOOLEAN, row_count BIGINT, detail STRING")

# The tables of the star and its side inputs, by their names in storage.
STAR_TABLES: dict[str, T.StructType] = {
    "fact_revenue": FACT_REVENUE,
    "fact_opex": FACT_OPEX,
    "fact_fx_rates": FACT_FX_RATES,
    "dim_division": DIM_DIVISION,
    "dim_product": DIM_PRODUCT,
    "dim_customer": DIM_CUSTOMER,
    "dim_cost_center": DIM_COST_CENTER,
    "dim_currency": DIM_CURRENCY,
    "late_returns": LATE_RETURNS,
    "budget_reforecast": BUDGET_REFORECAST,
    "revenue_plan": REVENUE_PLAN,
    "gl_revenue": GL_REVENUE,
}
