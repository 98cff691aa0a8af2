"""Every batch job plans as native Spark operators that spread over the cluster.

No Python UDF runs per row, no join pairs every row with every other, and no
data is funnelled into a single partition except the tiny output of an
aggregation that was already combined on every executor.
"""

from __future__ import annotations

import inspect
import os

import pytest

from statpanel import jobs

JOBS = sorted(
    name
    for name, fn in vars(jobs).items()
    if inspect.isfunction(fn)
    and fn.__module__ == jobs.__name__
    and not name.startswith("_")
    and list(inspect.signature(fn).parameters) == ["spark", "folder"]
)
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_every_job_is_checked():
    assert len(JOBS) >= 70


@pytest.mark.parametrize("name", JOBS)
def test_plan_is_distributed(spark, data_root, name):
    df = getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001"))
    lines = physical_plan(df).splitlines()
    for node in FORBIDDEN:
        assert not any(node in line for line in lines), f"{name} plans {node}"
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            below = lines[i + 1] if i + 1 < len(lines) else ""
            assert "Aggregate" in below and "partial_" in below, f"{name} gathers rows into one partition"
