"""Report writers, split outputs, upserts and the as-of history."""

import os
import tempfile
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from fleetscope.reports import runs
from fleetscope.schemas import EXECUTIONS
from fleetscope.plans.templates import run_plan_dataflow_copies


def _folder():
    return tempfile.mkdtemp(prefix="sink-")


def test_slice_rows_pages_in_order(spark):
    from fleetscope.operators.relational import slice_rows

    df = spark.createDataFrame([(i, f"n{i % 3}") for i in range(10)], "id long, name string")
    page = slice_rows(df, [F.col("name"), F.col("id")], offset=2, limit=3)
    assert [r.id for r in page.collect()] == [6, 9, 1]
