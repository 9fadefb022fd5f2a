"""Plan shape checks over every report.

No report evaluates Python per row (no Python UDF nodes), and none joins
without an equality key (no Cartesian product or nested-loop join).
"""

from __future__ import annotations

import os

import pytest

from ledgerlens.__main__ import reports

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct",
             "BroadcastNestedLoopJoin")


def executed_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(reports()))
def test_plan_has_no_python_rows_or_cross_joins(spark, name):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    plan = executed_plan(reports()[name](spark, data))
    found = [node for node in FORBIDDEN if node in plan]
    assert not found, f"{name}: {found}"
