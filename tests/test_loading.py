"""What a star reports, and what it and its stored results do when things change between runs."""

import datetime as dt

import pytest

from helpers import PRODUCTS, make_star, rev, sample_star
from kpistar.operators import quality, revenue
from kpistar.plans import checks
from kpistar.sources import schemas
from kpistar.sources.sinks import latest_partition_value, write_manifest
from kpistar.sources.star import SchemaMismatch, load_star


def test_a_longer_calendar_reports_later_invoices(spark):
    star = make_star(spark, [rev("N1", "DIV01", "PROD01", "CUST001", "USD", 20250715, 10, 0, 0, 5, 1)])
    assert revenue.revenue_by_division(star).count() == 0
    longer = star.with_calendar(dt.date(2020, 7, 1), dt.date(2026, 6, 30))
    row = revenue.revenue_by_division(longer).first()
    assert (row["month"], row["fiscal_year"], row["fiscal_quarter"]) == (dt.date(2025, 7, 1), 2026, 1)


def test_a_column_lost_between_loads_is_noticed(spark, tmp_path):
    products = spark.createDataFrame(PRODUCTS, schemas.DIM_PRODUCT)
    path = f"{tmp_path}/dim_product.parquet"
    products.write.parquet(path)
    assert load_star(spark, str(tmp_path)).dim_product.count() == 3
    products.drop("product_line").write.mode("overwrite").parquet(path)
    with pytest.raises(SchemaMismatch, match="product_line"):
        load_star(spark, str(tmp_path)).dim_product


def test_a_broken_dimension_fails_only_the_check_that_needs_it(spark):
    star = sample_star(spark)
    broken = star.replace(dim_product=star.dim_product.drop("product_id"))
    rows = checks.validation_suite(broken, dt.datetime(2025, 4, 1, 6)).collect()
    assert [r["seq"] for r in rows if r["row_count"] == -1] == [3]
    assert len(rows) == 6


def test_the_latest_run_is_the_one_stored_last(spark, tmp_path):
    for run in ("r9", "r10"):
        write_manifest(spark, str(tmp_path / "m"), "run", run, [("view", 1)], "name")
    assert latest_partition_value(spark, str(tmp_path / "m"), "run") == "r10"


def test_reconciliation_keeps_to_the_calendar(spark):
    star = make_star(spark, [rev("A", "DIV01", "PROD01", "CUST001", "USD", 20250610, 10, 0, 0, 5, 1),
                             rev("B", "DIV01", "PROD01", "CUST001", "USD", 20250620, 30, 0, 0, 5, 1)])
    shorter = star.with_calendar(dt.date(2020, 7, 1), dt.date(2025, 6, 15))
    assert quality.check_reconciliation(star, dt.datetime(2025, 7, 1, 6)).collect() == []
    row = quality.check_reconciliation(shorter, dt.datetime(2025, 7, 1, 6)).first()
    assert (row["view_revenue"], row["raw_revenue"]) == (10, 40)
    before = star.with_calendar(dt.date(2020, 7, 1), dt.date(2025, 5, 31))
    assert quality.check_reconciliation(before, dt.datetime(2025, 7, 1, 6)).collect() == []  # no view rows, nothing to compare
