"""Stored outputs: written, read back, and safe to rerun."""

from __future__ import annotations

import datetime as dt
import glob
import os
import tempfile

import pytest

from kpistar.sources import sinks
from pyspark.sql import functions as F

from helpers import SAMPLE_OPEX, SAMPLE_RATES, SAMPLE_REVENUE, make_star, rev
from kpistar.operators import adjustments, revenue
from kpistar.operators.upsert import current_revenue, upsert_revenue_lines
from kpistar.plans import checks, datasets
from kpistar.sources import schemas
from kpistar.sources.extracts import ingest_extract
from kpistar.sources.star import SchemaMismatch, load_star, read_table, table_row_counts
from kpistar.streaming.revenue_monthly import batch_revenue_monthly, run_revenue_monthly


@pytest.fixture()
def out_dir():
    return tempfile.mkdtemp(prefix="kpistar-test-")


@pytest.fixture(scope="module")
def star(spark):
    return make_star(spark, SAMPLE_REVENUE, SAMPLE_OPEX, SAMPLE_RATES)


def test_load_star_counts_and_schema_checks(spark, data_dir, out_dir):
    s = load_star(spark, f"{data_dir}/sf0.001")
    counts = {r["table_name"]: r["row_count"] for r in table_row_counts(s).collect()}
    assert len(counts) == 12 and all(v > 0 for v in counts.values())
    # A copy of the product table without product_line, and one with a text date key.
    spark.read.parquet(f"{data_dir}/sf0.001/dim_product.parquet").drop("product_line") \
        .write.parquet(f"{out_dir}/dim_product.parquet")
    with pytest.raises(SchemaMismatch, match="product_line"):
        read_table(spark, out_dir, "dim_product")
    spark.read.parquet(f"{data_dir}/sf0.001/fact_opex.parquet") \
        .withColumn("date_key", F.col("date_key").cast("string")) \
        .write.parquet(f"{out_dir}/fact_opex.parquet")
    with pytest.raises(SchemaMismatch, match="date_key"):
        read_table(spark, out_dir, "fact_opex")


def test_validation_suite_tallies_and_logs(spark, star, out_dir):
    as_of = dt.datetime(2025, 4, 1, 6, 0)
    res = checks.validation_suite(star, as_of, f"{out_dir}/log", run_key="run1").orderBy("seq").collect()
    assert [r["name"] for r in res] == checks.SUITE_NAMES
    assert all(r["passed"] for r in res) and res[0]["passed_total"] == 6
    checks.validation_suite(star, as_of, f"{out_dir}/log", run_key="run1")
    assert spark.read.parquet(f"{out_dir}/log").count() == 6


def test_dashboard_refresh_stores_every_dataset(spark, star, out_dir):
    m, as_of = dt.date(2025, 2, 1), dt.datetime(2025, 3, 1, 6, 0)
    manifest = datasets.refresh_dashboard_datasets(star, m, as_of, out_dir).collect()
    assert len(manifest) == 24
    counts = {r["dataset"]: r["row_count"] for r in manifest}
    assert counts["revenue_waterfall"] == 7 and counts["daily_row_counts"] == 60
    again = datasets.refresh_dashboard_datasets(star, m, as_of, out_dir).collect()
    assert {r["dataset"]: r["row_count"] for r in again} == counts


def test_extract_ingest_quarantines_and_reruns(spark, out_dir):
    folder = f"{out_dir}/extract"
    os.makedirs(folder)
    # A made-up extract: two good lines, then a short line and a bad boolean.
    with open(f"{folder}/part-0.csv", "w") as fh:
        fh.write("cost_center_id,date_key,expense_category,actual_amount,budget_amount,is_test_data\n")
        fh.write("CC001,20250101,travel ,10.00,,False\n")
        fh.write("CC002,20250101,IT,20.50,19.00,True\n")
        fh.write("CC003,20250101,IT,5.00\n")
        fh.write("CC004,20250101,IT,5.00,5.00,Perhaps\n")
    load_time = dt.datetime(2025, 1, 2, 5, 0)
    rows = ingest_extract(spark, folder, "fact_opex", f"{out_dir}/opex", f"{out_dir}/q", "L1", load_time)
    got = sorted(rows.collect())
    assert [r["cost_center_id"] for r in got] == ["CC001", "CC002"]
    assert got[0]["expense_category"] == "travel " and got[0]["budget_amount"] is None
    assert got[0]["_loaded_at"] == load_time
    quarantine = spark.read.parquet(f"{out_dir}/q").collect()
    assert len(quarantine) == 2
    assert any("expected 6 fields" in r["reason"] for r in quarantine)
    ingest_extract(spark, folder, "fact_opex", f"{out_dir}/opex", f"{out_dir}/q", "L1", load_time)
    assert spark.read.parquet(f"{out_dir}/opex").count() == 2


def test_upsert_is_idempotent_and_latest_wins(spark, out_dir):
    t0, t1 = dt.datetime(2025, 1, 1, 5), dt.datetime(2025, 1, 5, 5)
    first = make_star(spark, [rev("A", "DIV01", "PROD01", "CUST001", "USD", 20250101, 10, 0, 0, 1, 1, loaded=t0),
                              rev("B", "DIV01", "PROD01", "CUST001", "USD", 20250101, 20, 0, 0, 1, 1, loaded=t0)])
    resend = make_star(spark, [rev("A", "DIV01", "PROD01", "CUST001", "USD", 20250101, 10, 0, -2, 1, 1, loaded=t1),
                               rev("a", "DIV01", "PROD01", "CUST001", "USD", 20250101, 5, 0, 0, 1, 1, loaded=t1)])
    path = f"{out_dir}/current"
    upsert_revenue_lines(spark, first.fact_revenue, path)
    upsert_revenue_lines(spark, resend.fact_revenue, path)
    upsert_revenue_lines(spark, first.fact_revenue, path)
    cur = {r["transaction_id"]: r for r in current_revenue(spark, path).collect()}
    assert set(cur) == {"A", "B", "a"}
    assert cur["A"]["adjustment_amount"] == -2
    both = first.fact_revenue.unionByName(resend.fact_revenue)
    assert sorted(adjustments.latest_lines(both).collect()) == sorted(
        adjustments.merge_loads(adjustments.latest_lines(first.fact_revenue), resend.fact_revenue).collect())


def test_late_returns_restate_invoice_month(spark):
    s = make_star(spark, [rev("A", "DIV01", "PROD01", "CUST001", "USD", 20250110, 100, -5, 0, 1, 1),
                          rev("A", "DIV01", "PROD01", "CUST001", "USD", 20250110, 100, -5, 0, 1, 1),
                          rev("B", "DIV01", "PROD01", "CUST001", "USD", 20250110, 100, None, 0, 1, 1)],
                  late_returns=[("R1", "A", dt.date(2025, 3, 1), adjustments_money(-10), dt.datetime(2025, 3, 2)),
                                ("R2", "A", dt.date(2025, 3, 5), None, dt.datetime(2025, 3, 6)),
                                ("R3", "B", dt.date(2025, 3, 5), adjustments_money(-1), dt.datetime(2025, 3, 6)),
                                ("R4", "Z", dt.date(2025, 3, 5), adjustments_money(-1), dt.datetime(2025, 3, 6))])
    out = adjustments.restate_late_returns(s.fact_revenue, s.late_returns)
    assert out.count() == 3
    assert sorted((r["transaction_id"], r["return_amount"]) for r in out.collect()) == [
        ("A", adjustments_money(-15)), ("A", adjustments_money(-15)), ("B", None)]
    assert [r["return_id"] for r in adjustments.unmatched_late_returns(s.fact_revenue, s.late_returns).collect()] == ["R4"]


def adjustments_money(v):
    from decimal import Decimal
    return Decimal(str(v)).quantize(Decimal("0.01"))


def test_reforecast_replaces_and_adds(spark):
    from helpers import opx
    s = make_star(spark, opex=[opx("CC001", 20250101, "IT", 10, 8), opx("CC001", 20250101, "IT", 10, 8),
                               opx("CC002", 20250101, "IT", 10, 8)],
                  reforecast=[("CC001", 20250101, "IT", adjustments_money(9), dt.datetime(2024, 12, 1)),
                              ("CC001", 20250101, "IT", adjustments_money(12), dt.datetime(2024, 12, 20)),
                              ("CC002", 20250101, "IT", None, dt.datetime(2024, 12, 20)),
                              ("CC003", 20250101, "Contingency", adjustments_money(5), dt.datetime(2024, 12, 20))])
    out = sorted(adjustments.apply_budget_reforecast(s.fact_opex, s.budget_reforecast).collect())
    assert len(out) == 4
    assert [r["budget_amount"] for r in out] == [adjustments_money(12), adjustments_money(12),
                                                 adjustments_money(8), adjustments_money(5)]
    assert out[3]["actual_amount"] is None and out[3]["is_test_data"] is False


def test_stream_equals_batch_and_restarts_cleanly(spark, out_dir):
    t = [dt.datetime(2025, 1, d, 5) for d in (2, 5, 9)]
    loads = [
        [rev("A", "DIV01", "PROD01", "CUST001", "USD", 20250101, 10, 0, 0, 1, 1, loaded=t[0]),
         rev("B", "DIV02", "PROD01", "CUST001", "USD", 20250101, 20, 0, 0, 1, 1, loaded=t[0]),
         rev("B", "DIV02", "PROD01", "CUST001", "USD", 20250101, 20, 0, 0, 1, 1, loaded=t[0])],
        [rev("A", "DIV01", "PROD01", "CUST001", "USD", 20250101, 10, 0, -3, 1, 1, loaded=t[1]),
         rev("C", "DIV01", "PROD01", "CUST001", "USD", 20241201, 7, 0, None, 1, 1, loaded=t[1])],
        [rev("D", "DIV01", "PROD01", "CUST001", "USD", 20240101, 4, 0, 0, 1, 1, ic=True, loaded=t[2]),
         rev("B", "DIV02", "PROD01", "CUST001", "USD", 20250201, 25, 0, 0, 1, 1, loaded=t[2])],
    ]
    src, state, ckpt = f"{out_dir}/src", f"{out_dir}/state", f"{out_dir}/ckpt"
    everything = None
    for i, load in enumerate(loads):
        df = make_star(spark, load).fact_revenue
        df.coalesce(1).write.mode("append").parquet(src)
        everything = df if everything is None else everything.unionByName(df)
        got = run_revenue_monthly(spark, src, state, ckpt)
    expected = sorted(batch_revenue_monthly(everything).collect())
    assert sorted(got.collect()) == expected
    again = run_revenue_monthly(spark, src, state, ckpt)      # restart with nothing new
    assert sorted(again.collect()) == expected
    months = {(r["division_id"], r["month"]): r for r in expected}
    assert months[("DIV01", dt.date(2025, 1, 1))]["net_revenue"] == 7
    assert months[("DIV01", dt.date(2024, 12, 1))]["net_revenue"] is None
    assert months[("DIV02", dt.date(2025, 2, 1))]["line_count"] == 1
    assert ("DIV02", dt.date(2025, 1, 1)) not in months


def test_schemas_are_nullable():
    assert all(f.nullable for s in schemas.STAR_TABLES.values() for f in s.fields)


def test_upsert_rewrites_only_touched_months(spark, out_dir):
    t0, t1 = dt.datetime(2025, 1, 1, 5), dt.datetime(2025, 3, 5, 5)
    first = make_star(spark, [rev("A", "DIV01", "PROD01", "CUST001", "USD", 20250110, 10, 0, 0, 1, 1, loaded=t0),
                              rev("B", "DIV01", "PROD01", "CUST001", "USD", 20250210, 20, 0, 0, 1, 1, loaded=t0),
                              rev("C", "DIV01", "PROD01", "CUST001", "USD", 20241210, 30, 0, 0, 1, 1, loaded=t0)])
    # "A" is re-sent with a corrected invoice date in March.
    second = make_star(spark, [rev("A", "DIV01", "PROD01", "CUST001", "USD", 20250305, 10, 0, 0, 1, 1, loaded=t1)])
    path = f"{out_dir}/current"
    upsert_revenue_lines(spark, first.fact_revenue, path)
    december = sorted(glob.glob(f"{path}/parts/*/_invoice_month=202412/*"))
    upsert_revenue_lines(spark, second.fact_revenue, path)
    assert december and sorted(glob.glob(f"{path}/parts/*/_invoice_month=202412/*")) == december
    rows = current_revenue(spark, path).collect()
    cur = {r["transaction_id"]: r["date_key"] for r in rows}
    assert len(rows) == 3
    assert cur == {"A": 20250305, "B": 20250210, "C": 20241210}


def test_run_validation_checks_counts_each_check(spark, data_dir, out_dir):
    from kpistar.operators import quality
    s = load_star(spark, f"{data_dir}/odd")
    as_of = dt.datetime(2024, 7, 1, 6, 0)
    res = {r["name"]: r for r in checks.run_validation_checks(s, as_of, f"{out_dir}/log").collect()}
    expected = {
        "check_row_counts": quality.check_row_counts(s, as_of).count(),
        "check_orphans": quality.check_orphans(s).count(),
        "check_required_nulls": quality.check_required_nulls(s).count(),
        "check_reconciliation": quality.check_reconciliation(s, as_of).count(),
        "check_duplicates": quality.check_duplicates(s.fact_revenue).count(),
        "check_budget_completeness": quality.check_budget_completeness(s, as_of).count(),
        "check_freshness": quality.check_freshness(s, as_of).count(),
    }
    assert list(res) == list(expected)
    for name, n in expected.items():
        assert res[name]["row_count"] == n and res[name]["passed"] == (n == 0)
        assert (res[name]["detail"] == "clean") == (n == 0)
    logged = spark.read.parquet(f"{out_dir}/log")
    assert logged.count() == 7 and logged.select("run_time").distinct().count() == 1


def test_load_counts_ignore_file_splitting(spark, data_dir, out_dir):
    src = f"{data_dir}/sf0.001"
    for name in schemas.STAR_TABLES:
        df = spark.read.parquet(f"{src}/{name}.parquet")
        (df.repartition(4) if name == "fact_revenue" else df).write.parquet(f"{out_dir}/{name}.parquet")
    a = sorted(table_row_counts(load_star(spark, src)).collect())
    b = sorted(table_row_counts(load_star(spark, out_dir)).collect())
    assert a == b and len(a) == 12


def test_an_empty_rerun_replaces_old_rows(spark, tmp_path):
    path, rows = str(tmp_path / "t"), spark.createDataFrame([(1,)], "x int")
    sinks.replace_partition(rows.limit(0), path, "run", "r1")
    assert sinks.read_partition(spark, path, "run", "r1").collect() == []
    sinks.replace_partition(rows, path, "run", "r1")
    sinks.replace_partition(rows, path, "run", "r2")
    sinks.replace_partition(rows.limit(0), path, "run", "r1")
    assert sinks.read_partition(spark, path, "run", "r1").columns == ["x"]
    assert [sinks.read_partition(spark, path, "run", r).count() for r in ("r1", "r2")] == [0, 1]
