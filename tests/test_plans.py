"""Physical plans of every ready-made job: no Cartesian product or nested-loop
join, no Python evaluation except file readers working straight off a file
listing, and no exchange into a single partition except where one row or a
top-n is the point."""

from __future__ import annotations

import pytest

from table_dirs import data_dir
from specimenry.cli import jobs

# One-row totals and the capped export gather into one partition by design.
SINGLE_PARTITION_OK = {"publications_total", "cap_export"}
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython",
             "ArrowEvalPython", "FlatMapGroupsInPandas")

JOBS = jobs()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_plan_is_distributed_and_jvm_side(spark, name):
    df = JOBS[name](spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    for word in FORBIDDEN:
        assert word not in plan, word
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if "MapInPandas" in line:
            # Python only opens files Spark cannot parse, straight off a file listing.
            assert "FileScan binaryFile" in lines[i + 1], line
    if name not in SINGLE_PARTITION_OK:
        assert "SinglePartition" not in plan
