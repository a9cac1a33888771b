"""Each query against its SQL statement run by DuckDB over the same tables.

The SQL lives beside the query's code as <name>.sql.  The sweep runs on the
dirty copy of the tables (NULLs, repeated rows and repeated keys).
"""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest

from oracle import diff_rows
from kpistar.plans import jobs

ROOT = Path(__file__).resolve().parents[1] / "kpistar"
SQL_FILES = {p.stem: p for p in ROOT.rglob("*.sql")}


def params() -> dict[str, str]:
    def names(values):
        return ", ".join("'" + v.replace("'", "''") + "'" for v in values)

    return {
        "month": jobs.REPORT_MONTH.isoformat(), "as_of": jobs.AS_OF.isoformat(sep=" "),
        "run_id": str(jobs.RUN_ID),
        "run_start": (jobs.AS_OF - dt.timedelta(minutes=30)).isoformat(sep=" "),
        "secured_user": jobs.SECURED_USER, "divisions": names(jobs.SLICE.divisions),
        "channels": names(jobs.SLICE.channels), "categories": names(jobs.SLICE.categories),
        "month_from": jobs.SLICE.month_from.isoformat(), "month_to": jobs.SLICE.month_to.isoformat(),
        "drill_division": jobs.DRILL_DIVISION,
        "then": jobs.LAST_CLOSE.isoformat(sep=" "), "now": jobs.NOW.isoformat(sep=" "),
        "bounds": ", ".join(f"('{t}', {'NULL' if lo is None else lo}, {'NULL' if hi is None else hi})"
                            for t, lo, hi in jobs.ROW_COUNT_BOUNDS),
    }


JOB_NAMES = {"load_star": "load_star_counts"}
# The stream's SQL is checked against the stream in the streaming tests.
QUERIES = sorted(n for n in SQL_FILES if hasattr(jobs, JOB_NAMES.get(n, n)))


@pytest.mark.parametrize("scale", ["odd"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_sql(spark, data_dir, name, scale):
    sf_dir = f"{data_dir}/{scale}"
    job = getattr(jobs, JOB_NAMES.get(name, name))
    problems = diff_rows(job(spark, sf_dir), sf_dir, SQL_FILES[name].read_text(), **params())
    assert not problems, "\n".join(problems)
