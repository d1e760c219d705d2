"""Every job with a SQL statement of its result matches DuckDB on the same tables.

Runs on the sf0.01 tables and on the odd tables (nulls, repeated rows and
repeated keys).
"""

from __future__ import annotations

import pytest

from mercato import jobs
from mercato.plans.warehouse_sql import QUERIES
from tests.conftest import data_dir, duck, same_rows

FOLDERS = ["sf0.01", "odd"]

# Jobs whose SQL states the whole result.
JOBS = {name: getattr(jobs, name) for name in QUERIES if hasattr(jobs, name)}


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_sql(spark, folder, name):
    path = data_dir(folder)
    got = JOBS[name](spark, path)
    expected = duck(path).sql(QUERIES[name]).fetchall()
    ok, why = same_rows(got.collect(), expected)
    assert ok, f"{name} on {folder}: {why}"


def test_sql_covers_jobs():
    missing = [n for n in QUERIES if n not in JOBS and n != "rewrite_order_year"]
    assert not missing
