"""Physical plans of the reports: no Python evaluation, no window without a partition key,
no cartesian product of data tables."""

import importlib
import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

MODULES = ["fleetscope.reports.assets", "fleetscope.reports.access", "fleetscope.reports.domains",
           "fleetscope.reports.dataflows", "fleetscope.reports.runs", "fleetscope.plans.users",
           "fleetscope.plans.subscriptions", "fleetscope.plans.templates"]
# The policy matrix writes its input table while it is being built, so it is left out.
WRITING = {"run_policy_matrix"}
JOBS = [(m, name) for m in MODULES for name in dir(importlib.import_module(m))
        if name.startswith("run_") and name not in WRITING]


def _plan(df, capsys) -> str:
    df.explain(mode="formatted")
    return capsys.readouterr().out


def _unpartitioned_windows(plan: str) -> list[str]:
    """Window specs whose first argument is a sort key, i.e. that have no partition key."""
    firsts = re.findall(r"windowspecdefinition\(([^,]*)", plan)
    return [f for f in firsts if f.endswith(("NULLS FIRST", "NULLS LAST"))]


def test_detects_unpartitioned_window(spark, capsys):
    df = spark.range(5).withColumn("r", F.row_number().over(Window.orderBy("id")))
    assert _unpartitioned_windows(_plan(df, capsys))
    keyed = spark.range(5).withColumn("r", F.row_number().over(Window.partitionBy("id").orderBy("id")))
    assert not _unpartitioned_windows(_plan(keyed, capsys))


@pytest.mark.parametrize("module,job", JOBS, ids=[j for _, j in JOBS])
def test_plan_shape(spark, small, capsys, module, job):
    plan = _plan(getattr(importlib.import_module(module), job)(spark, small), capsys)
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert "CartesianProduct" not in plan
    assert not _unpartitioned_windows(plan)
