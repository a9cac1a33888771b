"""The catalog's reporting views against the views built from DataFrames."""

from __future__ import annotations

import pytest

from helpers import rev, sample_star
from kpistar.plans.live_views import VIEWS, describe_live_views, publish_live_views
from kpistar.sources.star import table_path


def _rounded(df):
    return sorted(str([round(v, 6) + 0.0 if isinstance(v, float) else v for v in row]) for row in df.collect())


def test_other_sessions_see_later_loads(spark, tmp_path):
    star, place = sample_star(spark), str(tmp_path / "it`s a star")
    for name, table in star.tables().items():
        table.write.parquet(table_path(place, name))
    publish_live_views(spark, place)
    publish_live_views(spark, place)
    other = spark.newSession()
    before = {x.view_name: x.row_count for x in describe_live_views(other).collect()}
    assert set(before) == set(VIEWS) and before["v_rpt_margin_bridge"] == 5

    load = spark.createDataFrame([rev("D1", "DIV01", "PROD01", "CUST001", "USD", 20250405, 70, 0, 0, 10, 1)], star.fact_revenue.schema)
    load.write.mode("append").parquet(table_path(place, "fact_revenue"))
    after = {x.view_name: (x.row_count, str(x.last_month)) for x in describe_live_views(other).collect()}
    assert after["v_rpt_margin_bridge"] == (6, "2025-04-01") and after["v_rpt_opex_variance"][0] == before["v_rpt_opex_variance"]
    assert other.sql("SELECT net_revenue FROM v_rpt_revenue_by_division WHERE month = '2025-04-01'").first()[0] == 70
