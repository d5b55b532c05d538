"""No job plans a Cartesian product or a nested-loop join."""

import pytest

from tests import sqlcheck
from txnspark.__main__ import jobs

JOBS = sorted(jobs().items())


@pytest.mark.parametrize("name,job", JOBS, ids=[n for n, _ in JOBS])
def test_plan_has_no_pair_join(spark, name, job):
    df = job(spark, sqlcheck.data_dir("sf0.001"))
    df.write.format("noop").mode("overwrite").save()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan, name
