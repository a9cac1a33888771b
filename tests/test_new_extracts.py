"""CSV extracts that arrive over several runs.  All lines are made up; some are corrupted on purpose."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from kpistar.streaming import new_extracts

HEADER = "cost_center_id,date_key,expense_category,actual_amount,budget_amount,is_test_data\n"
MAY, JUNE = dt.datetime(2025, 5, 1), dt.datetime(2025, 6, 1)


def _drop(folder, name, *lines):
    folder.mkdir(exist_ok=True)
    (folder / name).write_text(HEADER + "".join(f"{line}\n" for line in lines))


def test_files_load_once_over_runs_and_stops(spark, tmp_path, monkeypatch):
    source, out = tmp_path / "arrived", str(tmp_path / "out")

    def load(time=MAY):
        new_extracts.load_new_extracts(spark, str(source), "fact_opex", out, time)

    def totals():
        return {x.source_file.rsplit("/", 1)[1]: tuple(x)[1:] for x in new_extracts.control_totals(spark, "fact_opex", out).collect()}

    _drop(source, "jan.csv", "CC1,20250101,Rent,10.50,,False", "CC1,20250101,Rent,10.50,,False", "CC1,20250101,Rent,10.50", "CC2,20250101,Rent,ten,,False")
    _drop(source, "feb.csv", "CC1,20250201,travel ,,,False")
    load()
    first = {"jan.csv": (2, 2, D(21)), "feb.csv": (1, 0, None)}
    assert totals() == first

    _drop(source, "mar.csv", "CC1,20250301,Rent,7,8,True", "garbage")
    original = new_extracts.replace_partition
    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped between the rows and the quarantine"):
        def stopping(df, path, *rest):
            if path.endswith("quarantine"):
                raise RuntimeError("stopped between the rows and the quarantine")
            original(df, path, *rest)
        patch.setattr(new_extracts, "replace_partition", stopping)
        load(JUNE)
    for _ in range(2):
        load(JUNE)
        assert totals() == first | {"mar.csv": (1, 1, D(7))}

    rows = new_extracts.loaded_table(spark, "fact_opex", out)
    assert {(x.expense_category, x._loaded_at) for x in rows.collect()} == {("Rent", MAY), ("travel ", MAY), ("Rent", JUNE)}
    bad = {(x.source_file.rsplit("/", 1)[1], x.raw_line) for x in new_extracts.quarantined_lines(spark, "fact_opex", out).collect()}
    assert bad == {("jan.csv", "CC1,20250101,Rent,10.50"), ("jan.csv", "CC2,20250101,Rent,ten,,False"), ("mar.csv", "garbage")}
