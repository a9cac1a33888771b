"""kpistar: finance KPI reporting on Spark.

From a star schema of invoice lines, monthly operating expenses and daily
exchange rates, kpistar computes the governed reporting views (revenue by
division, OPEX against budget, constant-currency revenue, the variance
bridge), measures that can be evaluated at any grain, dashboard datasets,
data-quality checks and audit logs.  Every operator is a function from
DataFrames to a lazy DataFrame, so a whole report is one Catalyst plan.
"""

__version__ = "0.1.0"
