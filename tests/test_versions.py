"""Stored tables change from one whole version to the next, wherever a job stops."""

from __future__ import annotations

import datetime as dt

import pytest

from helpers import make_star, rev
from kpistar.operators import revenue, upsert
from kpistar.plans import revenue_cube
from kpistar.sources import slots
from kpistar.streaming import revenue_monthly

T1, T2, T3 = (dt.datetime(2025, m, 1, 5) for m in (2, 3, 4))


class Stopped(Exception):
    """Stands for a job that is killed."""


def _stop_at(monkeypatch, module, name, times=0):
    """Let a function work ``times`` times, then stop the job."""
    calls, original = [], getattr(module, name)

    def stopping(*args, **kwargs):
        calls.append(1)
        if len(calls) > times:
            raise Stopped
        return original(*args, **kwargs)

    monkeypatch.setattr(module, name, stopping)


def _line(tid, date_key, amount, loaded, division="DIV01", **flags):
    return rev(tid, division, "PROD01", "CUST001", "USD", date_key, amount, 0, 0, 5, 1, loaded=loaded, **flags)


def test_a_stopped_merge_changes_nothing(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "lines")
    first = make_star(spark, [_line("A", 20250110, 10, T1), _line("B", 20250111, 20, T1), _line("C", 20250210, 30, T1)]).fact_revenue
    second = make_star(spark, [_line("A", 20250310, 11, T2), _line("C", 20250310, 31, T2)]).fact_revenue

    def rows():
        return sorted((r.transaction_id, r.date_key, int(r.gross_amount)) for r in upsert.current_revenue(spark, path).collect())

    upsert.upsert_revenue_lines(spark, first, path)
    before = [("A", 20250110, 10), ("B", 20250111, 20), ("C", 20250210, 30)]
    for step in ("write_parts", "move_pointer"):
        with monkeypatch.context() as patch, pytest.raises(Stopped):
            _stop_at(patch, slots, step)
            upsert.upsert_revenue_lines(spark, second, path)
        assert rows() == before
    for _ in range(2):
        upsert.upsert_revenue_lines(spark, second, path)
        assert rows() == [("A", 20250310, 11), ("B", 20250111, 20), ("C", 20250310, 31)]
    assert set(slots.read_pointer(spark, path).slots) == {"202501", "202503"}   # February is empty now


def test_an_empty_table_has_no_sums(spark, tmp_path):
    assert revenue_cube.update_cube(make_star(spark), str(tmp_path / "cube")).collect() == []


@pytest.mark.parametrize("writes", [1, 3])
def test_a_stopped_stream_goes_on_without_loss(spark, tmp_path, monkeypatch, writes):
    source, state, progress = (str(tmp_path / name) for name in ("source", "state", "progress"))
    loads = [[_line("A", 20250110, 10, T1), _line("B", 20250111, 20, T1)],
             [_line("A", 20250210, 11, T2), _line("C", 20250111, 5, T2), _line("B", 20250111, 20, T1)],
             [_line("C", 20230230, 5, T3), _line("D", 20250310, None, T3)]]
    for load in loads:
        make_star(spark, load).fact_revenue.coalesce(1).write.mode("append").parquet(source)
    # Stops while a batch is stored: before its lines are in use, or between the lines and the totals of a later one.
    with monkeypatch.context() as patch, pytest.raises(Exception, match="Stopped"):
        _stop_at(patch, slots, "move_pointer", times=writes)
        revenue_monthly.run_revenue_monthly(spark, source, state, progress)
    got = revenue_monthly.run_revenue_monthly(spark, source, state, progress)
    everything = make_star(spark, [line for load in loads for line in load]).fact_revenue
    assert sorted(map(str, got.collect())) == sorted(map(str, revenue_monthly.batch_revenue_monthly(everything).collect()))
    assert "Python" not in revenue_monthly.current_versions(everything)._jdf.queryExecution().toString()


@pytest.mark.parametrize("small", [0, 10])
def test_later_loads_leave_stored_lines_alone(spark, tmp_path, monkeypatch, small):
    monkeypatch.setattr(revenue_monthly, "SMALL_BATCH", small)
    source, state, progress = (str(tmp_path / name) for name in ("source", "state", "progress"))
    loads = [[_line("A", 20250110, 10, T1), _line("B", 20250111, None, T1), _line("C", 20250111, 3, T2)],
             [_line("A", 20250112, 11, T2), _line("B", 20250211, 5, T2), _line("C", 20250111, 4, T1)]]
    lines, written = [], []
    for load in loads:
        lines += load
        make_star(spark, load).fact_revenue.coalesce(1).write.mode("append").parquet(source)
        got = revenue_monthly.run_revenue_monthly(spark, source, state, progress)
        expected = revenue_monthly.batch_revenue_monthly(make_star(spark, lines).fact_revenue)
        assert sorted(map(str, got.collect())) == sorted(map(str, expected.collect()))
        written.append(spark.read.parquet(f"{state}/log/lines").count())
    assert written == [3, 5]   # the late version of C is not current
    assert not list((tmp_path / "progress").glob("state/*"))   # no lines are held in memory between batches
