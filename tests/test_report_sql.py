"""Every report with a SQL statement returns the same rows as DuckDB does.

The SQL files are written independently of the Spark code, from the reports'
definitions, and run over the same raw tables: the regular sample and the
sample with NULLs, repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest

from ledgerlens.jobs import league, live, profile, retail, shop, staff
from ledgerlens.plans.sql import report_sql, report_sql_files
from tests.helpers import assert_same_rows, duckdb_rows

JOB_MODULES = [retail, shop, staff, league, profile, live]


def job(name):
    for module in JOB_MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


NAMES = sorted(report_sql_files())


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_its_sql_statement(spark, request, name, folder):
    data_dir = request.getfixturevalue(folder)
    result = job(name)(spark, data_dir)
    rows = result.collect()
    sql_cols, sql_rows = duckdb_rows(data_dir, report_sql(name))
    assert_same_rows(result.columns, rows, sql_cols, sql_rows, label=f"{name}@{folder}")
