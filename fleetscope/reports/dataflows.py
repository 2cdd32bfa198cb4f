"""Dataflow audits: current state, staleness, manual and custom flows, lineage."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.functions.columns import (
    from_epoch_millis, is_true, keyword_match, manual_flow, normalized_flow_name)
from fleetscope.functions.timefmt import DAY_MS, as_millis
from fleetscope.operators.relational import latest_per_key, with_instance
from fleetscope.sources.snapshot import Snapshot

# Warehouse connector flows are managed by the service, not by tenants.
CONNECTOR_TYPES = ("REDSHIFT", "ADR")

# Names of the flows every tenant gets from the standard template set.
STANDARD_FLOW_NAMES = ("Load Orders", "Load Finance", "Load Members", "Member Sync",
                       "Daily Rollup", "Load Tickets")

MEMBER_OUTPUT_KEYWORDS = ("Members", "[M][1]")


def latest_dataflows(dataflows: DataFrame) -> DataFrame:
    """Current record of each flow: listings repeat flows and the latest fetch wins."""
    return latest_per_key(dataflows, ["instance_id", "databaseId"], ["fetched_at"])


def not_of_types(column: str, types: Sequence[str]):
    """Type is none of ``types``; a NULL type is kept."""
    return ~F.coalesce(F.col(column).isin(list(types)), F.lit(False))


def stale_dataflows(dataflows: DataFrame, details: DataFrame, usable: DataFrame,
                    as_of: datetime | str | None = None, days: int = 3) -> DataFrame:
    """Non-connector flows whose last run is more than ``days`` before as_of."""
    cutoff = as_millis(as_of) - days * DAY_MS
    current = with_instance(latest_dataflows(dataflows), usable)
    stale = current.where(not_of_types("dataFlowType", CONNECTOR_TYPES)
                          & (F.col("last_run_date") < F.lit(cutoff)))
    d = details.select(F.col("instance_id").alias("_i"), F.col("id"), F.col("name").alias("_dname"),
                       "inputs", "scheduleInfo", "lastExecution")
    joined = stale.join(d, (stale.instance_id == d._i) & (stale.databaseId == d.id), "left")
    has_detail = F.col("_i").isNotNull()
    return joined.select(
        "instance_id", F.col("_dname").alias("name"),
        from_epoch_millis("lastExecution.lastUpdated").alias("lastUpdated"),
        F.col("lastExecution.state").alias("state"),
        is_true("lastExecution.failed").alias("failed"),
        (has_detail & manual_flow()).alias("isManual"),
        F.col("ownedById").alias("owner_id"), F.col("ownedByName").alias("owner_name"),
        "id", "databaseId")


def manual_dataflows(details: DataFrame) -> DataFrame:
    return details.select("instance_id", "id", manual_flow().alias("isManual"))


CUSTOM_FLOW_COLUMNS = ["abandoned", "customer", "dataFlowType", "databaseId", "inputCount", "name",
                       "outputCount", "ownedById", "ownedByName", "ownedByType", "paused",
                       "runCount", "status", "winnerText", "lastModified", "client",
                       "instance_id", "filter_text"]


def custom_dataflows(dataflows: DataFrame, usable: DataFrame,
                     standard_names: Sequence[str] = STANDARD_FLOW_NAMES) -> DataFrame:
    """Non-REDSHIFT flows whose normalised name is not a standard flow name."""
    current = with_instance(latest_dataflows(dataflows), usable, "client")
    named = (current.where(not_of_types("dataFlowType", ("REDSHIFT",)))
             .withColumn("filter_text", normalized_flow_name("name")))
    custom = named.where(~F.coalesce(F.col("filter_text").isin(list(standard_names)), F.lit(False)))
    return (custom.withColumn("lastModified", from_epoch_millis("lastModified"))
            .select(*CUSTOM_FLOW_COLUMNS))


def standard_flow_coverage(dataflows: DataFrame, usable: DataFrame,
                           standard_names: Sequence[str] = STANDARD_FLOW_NAMES) -> DataFrame:
    """Copies of each standard flow in each instance and their last run, also where there is none."""
    current = latest_dataflows(dataflows.select("instance_id", "databaseId", "fetched_at", "name", "dataFlowType", "last_run_date"))
    copies = (current.where(not_of_types("dataFlowType", ("REDSHIFT",)))
              .groupBy("instance_id", normalized_flow_name("name").alias("standard_name"))
              .agg(F.count(F.lit(1)).alias("flows"), F.max("last_run_date").alias("last_run")))
    names = F.explode(F.array(*map(F.lit, standard_names))).alias("standard_name")
    return usable.select("instance_id", names).join(copies, ["instance_id", "standard_name"], "left").select(
        "instance_id", "standard_name", F.coalesce("flows", F.lit(0)).alias("flows"), from_epoch_millis("last_run").alias("last_run"))


def dataflow_outputs(details: DataFrame) -> DataFrame:
    """Every output of every flow with its 0-based position."""
    return details.select("instance_id", "id", F.posexplode("outputs").alias("position", "o")).select(
        "instance_id", "id", F.col("position").cast("int").alias("position"),
        F.col("o.dataSourceId").alias("dataSourceId"),
        F.col("o.dataSourceName").alias("dataSourceName"))


def dataflow_output_datasets(details: DataFrame,
                             include: Sequence[str] = MEMBER_OUTPUT_KEYWORDS,
                             exclude: Sequence[str] = ()) -> DataFrame:
    """Outputs whose names contain every include text and no exclude text, in order."""
    return dataflow_outputs(details).where(keyword_match("dataSourceName", include, exclude))


def dataflow_run_details(dataflows: DataFrame, details: DataFrame) -> DataFrame:
    """Current flows with listing owner and the run and schedule facts of their detail."""
    current = latest_dataflows(dataflows)
    d = details.select(F.col("instance_id").alias("_i"), F.col("id").alias("_id"),
                       "scheduleInfo", "lastExecution", "outputs")
    joined = current.join(d, (current.instance_id == d._i) & (current.databaseId == d._id), "left")
    has_detail = F.col("_i").isNotNull()
    return joined.select(
        "instance_id", "databaseId", "name", F.col("ownedById").alias("owner_id"),
        F.col("ownedByName").alias("owner_name"), has_detail.alias("has_detail"),
        from_epoch_millis("lastExecution.lastUpdated").alias("last_execution"),
        F.col("lastExecution.state").alias("state"), F.col("lastExecution.failed").alias("failed"),
        (has_detail & F.col("scheduleInfo").isNotNull()).alias("scheduled"),
        F.when(has_detail, F.size("outputs")).otherwise(0).cast("int").alias("outputs"))


def dataset_producers(details: DataFrame, datasets: DataFrame) -> DataFrame:
    """Lineage edges flow -> output dataset, flagging outputs missing from the listing."""
    edges = (dataflow_outputs(details).where(F.col("dataSourceId").isNotNull())
             .select("instance_id", F.col("dataSourceId").alias("dataset_id"),
                     F.col("id").alias("dataflow_id")).distinct())
    names = datasets.select("instance_id", F.col("id").alias("dataset_id"),
                            F.col("name").alias("dataset_name"), F.lit(True).alias("_listed"))
    return edges.join(names, ["instance_id", "dataset_id"], "left").select(
        "instance_id", "dataset_id", "dataflow_id",
        F.coalesce("_listed", F.lit(False)).alias("listed"), "dataset_name")


# --- jobs over a snapshot folder -------------------------------------------------------

def run_dataflow_latest_state(spark: SparkSession, root: str) -> DataFrame:
    return latest_dataflows(Snapshot(spark, root).dataflows)


def run_stale_dataflows(spark: SparkSession, root: str) -> DataFrame:
    s = Snapshot(spark, root)
    return stale_dataflows(s.dataflows, s.dataflow_details, s.usable_instances)


def run_manual_dataflows(spark: SparkSession, root: str) -> DataFrame:
    return manual_dataflows(Snapshot(spark, root).dataflow_details)


def run_standard_flow_coverage(spark: SparkSession, root: str) -> DataFrame:
    s = Snapshot(spark, root)
    return standard_flow_coverage(s.dataflows, s.usable_instances)


def run_custom_dataflows(spark: SparkSession, root: str) -> DataFrame:
    s = Snapshot(spark, root)
    return custom_dataflows(s.dataflows, s.usable_instances)


def run_dataflow_output_datasets(spark: SparkSession, root: str) -> DataFrame:
    return dataflow_output_datasets(Snapshot(spark, root).dataflow_details)


def run_dataflow_run_details(spark: SparkSession, root: str) -> DataFrame:
    s = Snapshot(spark, root)
    return dataflow_run_details(s.dataflows, s.dataflow_details)


def run_dataset_producers(spark: SparkSession, root: str) -> DataFrame:
    s = Snapshot(spark, root)
    return dataset_producers(s.dataflow_details, s.datasets)


# --- the same results in SQL, used to test the jobs above --------------------------------

LATEST_DATAFLOWS_SQL = """
SELECT * FROM dataflows
QUALIFY row_number() OVER (PARTITION BY instance_id, databaseId ORDER BY fetched_at DESC) = 1
"""

DATAFLOW_LATEST_STATE_SQL = LATEST_DATAFLOWS_SQL

_MANUAL = ("(NOT coalesce(list_bool_or([coalesce(x.executeFlowWhenUpdated, false) "
           "FOR x IN {d}.inputs]), false) AND {d}.scheduleInfo IS NULL)")

STALE_DATAFLOWS_SQL = f"""
WITH latest AS ({LATEST_DATAFLOWS_SQL})
SELECT f.instance_id, dd.name, epoch_ms(dd.lastExecution.lastUpdated) AS lastUpdated,
       dd.lastExecution.state AS state, coalesce(dd.lastExecution.failed, false) AS failed,
       coalesce(dd.id IS NOT NULL AND {_MANUAL.format(d='dd')}, false) AS isManual,
       f.ownedById AS owner_id, f.ownedByName AS owner_name, dd.id, f.databaseId
FROM latest f
JOIN instances i ON i.instance_id = f.instance_id AND i.fetch_ok
LEFT JOIN dataflow_details dd ON dd.instance_id = f.instance_id AND dd.id = f.databaseId
WHERE coalesce(f.dataFlowType NOT IN ('REDSHIFT', 'ADR'), true)
  AND f.last_run_date < 1706659200000 - 3 * 86400000
"""

MANUAL_DATAFLOWS_SQL = f"""
SELECT instance_id, id, {_MANUAL.format(d='dataflow_details')} AS isManual FROM dataflow_details
"""

CUSTOM_DATAFLOWS_SQL = f"""
WITH latest AS ({LATEST_DATAFLOWS_SQL}),
named AS (
  SELECT f.*, i.client, regexp_replace(f.name, '^[0-9]*_*(Glue_)?(Glue)? *', '') AS filter_text
  FROM latest f JOIN instances i ON i.instance_id = f.instance_id AND i.fetch_ok
  WHERE f.dataFlowType IS NULL OR f.dataFlowType <> 'REDSHIFT')
SELECT abandoned, customer, dataFlowType, databaseId, inputCount, name, outputCount, ownedById,
       ownedByName, ownedByType, paused, runCount, status, winnerText,
       epoch_ms(lastModified) AS lastModified, client, instance_id, filter_text
FROM named
WHERE filter_text IS NULL OR filter_text NOT IN
      ('Load Orders', 'Load Finance', 'Load Members', 'Member Sync', 'Daily Rollup', 'Load Tickets')
"""

_OUTPUTS = """
SELECT d.instance_id, d.id, CAST(o.pos - 1 AS INTEGER) AS position,
       o.item.dataSourceId AS dataSourceId, o.item.dataSourceName AS dataSourceName
FROM dataflow_details d,
     unnest(list_transform(d.outputs, lambda x, i: {'item': x, 'pos': i})) AS t(o)
"""

DATAFLOW_OUTPUT_DATASETS_SQL = f"""
SELECT * FROM ({_OUTPUTS})
WHERE contains(lower(dataSourceName), 'members') AND contains(lower(dataSourceName), '[m][1]')
"""

DATAFLOW_RUN_DETAILS_SQL = f"""
WITH latest AS ({LATEST_DATAFLOWS_SQL})
SELECT f.instance_id, f.databaseId, f.name, f.ownedById AS owner_id, f.ownedByName AS owner_name,
       dd.id IS NOT NULL AS has_detail, epoch_ms(dd.lastExecution.lastUpdated) AS last_execution,
       dd.lastExecution.state AS state, dd.lastExecution.failed AS failed,
       dd.id IS NOT NULL AND dd.scheduleInfo IS NOT NULL AS scheduled,
       CAST(CASE WHEN dd.id IS NULL THEN 0 ELSE len(dd.outputs) END AS INTEGER) AS outputs
FROM latest f
LEFT JOIN dataflow_details dd ON dd.instance_id = f.instance_id AND dd.id = f.databaseId
"""

DATASET_PRODUCERS_SQL = f"""
WITH edges AS (
  SELECT DISTINCT instance_id, dataSourceId AS dataset_id, id AS dataflow_id
  FROM ({_OUTPUTS}) WHERE dataSourceId IS NOT NULL)
SELECT e.instance_id, e.dataset_id, e.dataflow_id, d.id IS NOT NULL AS listed,
       d.name AS dataset_name
FROM edges e LEFT JOIN datasets d ON d.instance_id = e.instance_id AND d.id = e.dataset_id
"""


def update_dataflow_state(spark: SparkSession, path: str, listing: DataFrame) -> DataFrame:
    """Merge a listing into the current-state table at ``path`` (later fetch wins)."""
    from fleetscope.sources.tables import merge_into

    return merge_into(spark, path, listing, ["instance_id", "databaseId"], ["fetched_at"])

STANDARD_FLOW_COVERAGE_SQL = r"""
WITH latest AS (
  SELECT *, regexp_replace(name, '^[0-9]*_*(Glue_)?(Glue)? *', '') AS short FROM dataflows
  QUALIFY row_number() OVER (PARTITION BY instance_id, databaseId ORDER BY fetched_at DESC) = 1)
SELECT i.instance_id, n.name AS standard_name, count(f.databaseId) AS flows, make_timestamp(max(f.last_run_date) * 1000) AS last_run
FROM instances i
CROSS JOIN (SELECT unnest(['Load Orders', 'Load Finance', 'Load Members', 'Member Sync', 'Daily Rollup', 'Load Tickets']) AS name) n
LEFT JOIN latest f ON f.instance_id = i.instance_id AND f.short = n.name AND f.dataFlowType IS DISTINCT FROM 'REDSHIFT'
WHERE i.fetch_ok GROUP BY ALL
"""
