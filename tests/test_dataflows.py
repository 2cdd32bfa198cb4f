import json

import pytest
from pyspark.sql import functions as F

from fleetscope.functions import columns as C
from fleetscope.schemas import DATAFLOW_DETAILS
from fleetscope.reports import dataflows as D
from fleetscope.reports import runs as R
from fleetscope.streaming import alerts as AL
from tests.oracle import assert_same

QUERIES = [
    (D, "run_dataflow_latest_state", D.DATAFLOW_LATEST_STATE_SQL),
    (D, "run_stale_dataflows", D.STALE_DATAFLOWS_SQL),
    (D, "run_manual_dataflows", D.MANUAL_DATAFLOWS_SQL),
    (D, "run_custom_dataflows", D.CUSTOM_DATAFLOWS_SQL),
    (D, "run_dataflow_output_datasets", D.DATAFLOW_OUTPUT_DATASETS_SQL),
    (D, "run_dataflow_run_details", D.DATAFLOW_RUN_DETAILS_SQL),
    (D, "run_dataset_producers", D.DATASET_PRODUCERS_SQL),
    (R, "run_deduplicated_executions", R.DEDUPLICATED_EXECUTIONS_SQL),
    (R, "run_dataflow_failure_rates", R.DATAFLOW_FAILURE_RATES_SQL),
    (R, "run_dataflow_last_runs", R.DATAFLOW_LAST_RUNS_SQL),
    (R, "run_failure_alerts", R.FAILURE_ALERTS_SQL),
    (R, "run_failure_streaks", R.FAILURE_STREAKS_SQL),
    (AL, "run_failure_alerts_stream", R.FAILURE_ALERTS_SQL),
    (AL, "run_failure_counts_stream", R.FAILURE_COUNTS_SQL),
]


@pytest.mark.parametrize("mod,job,sql", QUERIES, ids=[q[1][4:] for q in QUERIES])
def test_matches_sql(spark, medium, mod, job, sql):
    assert assert_same(getattr(mod, job)(spark, medium), medium, sql) > 0


def test_flow_name_normalisation(spark):
    names = ["12_Glue_Load", "12__Glue Load", "Glue_GlueX", "_12_X", "Glue__X", "glue_X", "123"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = [r[0] for r in df.select(C.normalized_flow_name("n")).collect()]
    assert got == ["Load", "Load", "X", "12_X", "_X", "glue_X", ""]


def test_manual_flag(spark):
    rows = [(None, None), ([], None), ([(False,)], None), ([(False,), (True,)], None),
            (None, "{}"), ([(None,)], None)]
    df = spark.createDataFrame(rows, "inputs array<struct<executeFlowWhenUpdated:boolean>>, "
                                     "scheduleInfo string")
    assert [r[0] for r in df.select(C.manual_flow()).collect()] == [
        True, True, True, False, False, True]


def test_stale_cutoff_is_strict(spark):
    as_of_ms = 1706659200000
    cutoff = as_of_ms - 3 * 86400000
    flows = spark.createDataFrame(
        [(1, "i", "SQL", cutoff, 0), (2, "i", "SQL", cutoff - 1, 0), (3, "i", None, None, 0),
         (4, "i", "ADR", cutoff - 1, 0), (5, "i", None, cutoff - 10, 0)],
        "databaseId long, instance_id string, dataFlowType string, last_run_date long, f int"
    ).withColumn("fetched_at", F.current_timestamp())
    for c in ("ownedById", "ownedByName"):
        flows = flows.withColumn(c, F.lit(None).cast("string"))
    details = spark.createDataFrame([], DATAFLOW_DETAILS)
    usable = spark.createDataFrame([("i", "c")], "instance_id string, client string")
    got = D.stale_dataflows(flows, details, usable).select("databaseId", "failed", "isManual")
    assert sorted(tuple(r) for r in got.collect()) == [(2, False, False), (5, False, False)]
