"""The dataflow run feed: clean history, failure rates, last runs and failure alerts.

The feed is delivered at least once, so a run can arrive twice.  Every report first
reduces it to one record per (instance, execution) with a partially aggregated
min/max, which stays cheap even when one flow produces a large share of all runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetscope.functions.columns import from_epoch_millis, is_true
from fleetscope.operators.relational import earliest_per_key
from fleetscope.plans.subscriptions import plan_failure_subscriptions
from fleetscope.reports.dataflows import latest_dataflows
from fleetscope.sources.snapshot import Snapshot

RUN_KEY = ["instance_id", "execution_id"]
ALERT_COLUMNS = ["instance_id", "dataflow_id", "execution_id", "name", "state", "lastUpdated"]


def deduplicated_executions(executions: DataFrame) -> DataFrame:
    """One record per run, the first arrival."""
    return earliest_per_key(executions, RUN_KEY, ["received_at"])


def merge_run_history(history: DataFrame | None, executions: DataFrame) -> DataFrame:
    """Add new runs to a clean history; runs already there keep their first arrival."""
    incoming = executions if history is None else history.unionByName(executions)
    return deduplicated_executions(incoming)


def distinct_runs(executions: DataFrame, *columns: str) -> DataFrame:
    """One record per run (its first arrival), keeping only the columns a report needs."""
    return deduplicated_executions(executions.select(*RUN_KEY, *columns, "received_at"))


def dataflow_failure_rates(executions: DataFrame, dataflows: DataFrame) -> DataFrame:
    runs = distinct_runs(executions, "dataflow_id", "failed", "lastUpdated")
    stats = runs.groupBy("instance_id", "dataflow_id").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count(F.when(F.col("failed"), 1)).alias("failed_runs"),
        F.count(F.when(F.col("failed").isNull(), 1)).alias("unknown_runs"),
        F.max("lastUpdated").alias("_last"))
    flows = latest_dataflows(dataflows).select(
        "instance_id", F.col("databaseId").alias("dataflow_id"), "name", "dataFlowType")
    return stats.join(flows, ["instance_id", "dataflow_id"], "left").select(
        "instance_id", "dataflow_id", "name", "dataFlowType", "runs", "failed_runs",
        "unknown_runs", (F.col("failed_runs") / F.col("runs")).cast("double").alias("failure_share"),
        from_epoch_millis("_last").alias("last_run"))


def dataflow_last_runs(executions: DataFrame, dataflows: DataFrame) -> DataFrame:
    """Latest run per flow (greatest end time, then execution id) next to the listing's date."""
    runs = distinct_runs(executions, "dataflow_id", "state", "failed", "lastUpdated")
    latest = runs.groupBy("instance_id", "dataflow_id").agg(
        F.max(F.struct("lastUpdated", "execution_id", "state", "failed")).alias("r"))
    flows = latest_dataflows(dataflows).select(
        "instance_id", F.col("databaseId").alias("dataflow_id"), "last_run_date")
    return latest.join(flows, ["instance_id", "dataflow_id"], "left").select(
        "instance_id", "dataflow_id", F.col("r.execution_id").alias("execution_id"),
        F.col("r.state").alias("state"), F.col("r.failed").alias("failed"),
        from_epoch_millis("r.lastUpdated").alias("last_run"),
        from_epoch_millis("last_run_date").alias("listed_last_run"))


def subscribed_failures(executions: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Failed runs of subscribed flows (stateless: works on a batch or a stream).

    ``subscriptions`` is the subscription plan; only its flow keys and names are used.
    """
    subs = subscriptions.select("instance_id", F.col("databaseId").alias("dataflow_id"), "name")
    failed = executions.where(is_true("failed"))
    return failed.join(subs, ["instance_id", "dataflow_id"]).select(
        "instance_id", "dataflow_id", "execution_id", "name", "state",
        from_epoch_millis("lastUpdated").alias("lastUpdated"), "received_at")


def failure_alerts(executions: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """One alert per failed run of a subscribed flow; a run delivered twice alerts once
    (the first arriving failed copy)."""
    failures = subscribed_failures(executions, subscriptions)
    return earliest_per_key(failures, RUN_KEY, ["received_at"]).select(*ALERT_COLUMNS)


def failure_counts(alerts: DataFrame) -> DataFrame:
    return alerts.groupBy("instance_id", "dataflow_id").agg(
        F.count(F.lit(1)).alias("failures"), F.max("lastUpdated").alias("last_failure"))


def failure_streaks(executions: DataFrame, chunk_ms: int = 86_400_000) -> DataFrame:
    """Longest and current run of consecutive failed runs per flow.

    Runs (first arrivals) are ordered by end time, then execution id; a run whose
    ``failed`` is not true ends a streak.  A window over all runs of one flow would put a
    flow with a large share of the feed into one task, so runs are cut into time chunks
    of ``chunk_ms`` per flow: streaks are found inside each chunk, and only per-chunk
    summaries (leading and trailing failed runs, longest inner streak, whether every run
    failed) are folded along the flow's chunks.
    """
    flow = ["instance_id", "dataflow_id"]
    runs = (distinct_runs(executions, "dataflow_id", "failed", "lastUpdated")
            .withColumn("_chunk", F.floor(F.col("lastUpdated") / F.lit(chunk_ms)))
            .withColumn("_ok", ~is_true("failed")))
    in_chunk = (Window.partitionBy(*flow, "_chunk").orderBy("lastUpdated", "execution_id")
                .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    runs = runs.withColumn("_breaks", F.sum(F.col("_ok").cast("int")).over(in_chunk))
    islands = (runs.where(~F.col("_ok")).groupBy(*flow, "_chunk", "_breaks")
               .agg(F.count(F.lit(1)).alias("_len")))
    chunks = runs.groupBy(*flow, "_chunk").agg(
        F.count(F.lit(1)).alias("n"), F.max("_breaks").alias("_last_break"),
        F.max("lastUpdated").alias("_last_run"))
    streaks = chunks.join(islands, [*flow, "_chunk"], "left").groupBy(*flow, "_chunk").agg(
        F.first("n").alias("n"), F.first("_last_break").alias("_last_break"),
        F.first("_last_run").alias("_last_run"),
        F.coalesce(F.max("_len"), F.lit(0)).alias("inner"),
        F.coalesce(F.max(F.when(F.col("_breaks") == 0, F.col("_len"))), F.lit(0)).alias("prefix"),
        F.coalesce(F.max(F.when(F.col("_breaks") == F.col("_last_break"), F.col("_len"))),
                   F.lit(0)).alias("suffix"))
    # Along the flow's chunks: a chunk with a successful run opens a new group; a streak
    # crossing chunks is the opening chunk's suffix, the whole all-failed chunks after it,
    # and the prefix of the chunk that opens the next group.
    along = Window.partitionBy(*flow).orderBy("_chunk").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    broken = F.col("_last_break") > 0
    streaks = streaks.withColumn("_group", F.sum(broken.cast("int")).over(along))
    groups = streaks.groupBy(*flow, "_group").agg(
        F.sum(F.when(broken, F.col("suffix")).otherwise(F.col("n"))).alias("_run"),
        F.max(F.when(broken, F.col("prefix"))).alias("_opening_prefix"))
    next_prefix = F.lead("_opening_prefix").over(Window.partitionBy(*flow).orderBy("_group"))
    groups = groups.withColumn("_span", F.col("_run") + F.coalesce(next_prefix, F.lit(0)))
    per_flow = groups.groupBy(*flow).agg(
        F.max("_span").alias("_span_max"),
        F.max(F.struct("_group", "_run"))["_run"].alias("current_streak"))
    totals = streaks.groupBy(*flow).agg(
        F.sum("n").alias("runs"), F.max("inner").alias("_inner_max"),
        F.max("_last_run").alias("_last_run"))
    return totals.join(per_flow, flow).select(
        *flow, "runs", F.greatest("_inner_max", "_span_max").cast("bigint").alias("longest_streak"),
        F.col("current_streak").cast("bigint").alias("current_streak"),
        from_epoch_millis("_last_run").alias("last_run"))


# --- jobs over a snapshot folder -------------------------------------------------------

def subscriptions_of(snap: Snapshot) -> DataFrame:
    return plan_failure_subscriptions(snap.dataflows, snap.usable_instances)


def run_deduplicated_executions(spark: SparkSession, root: str) -> DataFrame:
    return deduplicated_executions(Snapshot(spark, root).executions)


def run_dataflow_failure_rates(spark: SparkSession, root: str) -> DataFrame:
    s = Snapshot(spark, root)
    return dataflow_failure_rates(s.executions, s.dataflows)


def run_dataflow_last_runs(spark: SparkSession, root: str) -> DataFrame:
    s = Snapshot(spark, root)
    return dataflow_last_runs(s.executions, s.dataflows)


def run_failure_streaks(spark: SparkSession, root: str) -> DataFrame:
    return failure_streaks(Snapshot(spark, root).executions)


def run_failure_alerts(spark: SparkSession, root: str) -> DataFrame:
    s = Snapshot(spark, root)
    return failure_alerts(s.executions, subscriptions_of(s))


# --- the same results in SQL, used to test the jobs above --------------------------------

DEDUPLICATED_EXECUTIONS_SQL = """
SELECT * FROM executions
QUALIFY row_number() OVER (PARTITION BY instance_id, execution_id ORDER BY received_at) = 1
"""

_LATEST_FLOWS = """
SELECT * FROM dataflows
QUALIFY row_number() OVER (PARTITION BY instance_id, databaseId ORDER BY fetched_at DESC) = 1
"""

DATAFLOW_FAILURE_RATES_SQL = f"""
WITH runs AS ({DEDUPLICATED_EXECUTIONS_SQL}),
stats AS (
  SELECT instance_id, dataflow_id, count(*) AS runs,
         count(*) FILTER (WHERE failed) AS failed_runs,
         count(*) FILTER (WHERE failed IS NULL) AS unknown_runs, max(lastUpdated) AS last
  FROM runs GROUP BY ALL)
SELECT s.instance_id, s.dataflow_id, f.name, f.dataFlowType, s.runs, s.failed_runs, s.unknown_runs,
       s.failed_runs / s.runs AS failure_share, epoch_ms(s.last) AS last_run
FROM stats s LEFT JOIN ({_LATEST_FLOWS}) f
  ON f.instance_id = s.instance_id AND f.databaseId = s.dataflow_id
"""

DATAFLOW_LAST_RUNS_SQL = f"""
WITH runs AS ({DEDUPLICATED_EXECUTIONS_SQL}),
last AS (SELECT * FROM runs QUALIFY row_number() OVER (
           PARTITION BY instance_id, dataflow_id ORDER BY lastUpdated DESC, execution_id DESC) = 1)
SELECT l.instance_id, l.dataflow_id, l.execution_id, l.state, l.failed,
       epoch_ms(l.lastUpdated) AS last_run, epoch_ms(f.last_run_date) AS listed_last_run
FROM last l LEFT JOIN ({_LATEST_FLOWS}) f
  ON f.instance_id = l.instance_id AND f.databaseId = l.dataflow_id
"""

SUBSCRIBED_FLOWS_SQL = f"""
SELECT f.instance_id, f.databaseId, f.name FROM ({_LATEST_FLOWS}) f
JOIN instances i ON i.instance_id = f.instance_id AND i.fetch_ok
WHERE f.dataFlowType IS NULL OR f.dataFlowType NOT IN ('REDSHIFT', 'ADR')
"""

FAILURE_ALERTS_SQL = f"""
SELECT e.instance_id, e.dataflow_id, e.execution_id, s.name, e.state,
       epoch_ms(e.lastUpdated) AS lastUpdated
FROM executions e
JOIN ({SUBSCRIBED_FLOWS_SQL}) s ON s.instance_id = e.instance_id AND s.databaseId = e.dataflow_id
WHERE e.failed
QUALIFY row_number() OVER (PARTITION BY e.instance_id, e.execution_id
                           ORDER BY e.received_at, e.state, e.lastUpdated) = 1
"""

FAILURE_COUNTS_SQL = f"""
SELECT instance_id, dataflow_id, count(*) AS failures, max(lastUpdated) AS last_failure
FROM ({FAILURE_ALERTS_SQL}) GROUP BY instance_id, dataflow_id
"""


def update_run_history(spark: SparkSession, path: str, executions: DataFrame) -> DataFrame:
    """Merge feed rows into the run history at ``path``; a rerun adds nothing."""
    from fleetscope.sources.tables import merge_into

    return merge_into(spark, path, executions, RUN_KEY, ["received_at"], keep="earliest")

FAILURE_STREAKS_SQL = f"""
WITH runs AS ({DEDUPLICATED_EXECUTIONS_SQL}),
o AS (
  SELECT *, coalesce(failed, false) AS f,
         sum(CASE WHEN coalesce(failed, false) THEN 0 ELSE 1 END) OVER (
           PARTITION BY instance_id, dataflow_id ORDER BY lastUpdated, execution_id
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS g
  FROM runs),
islands AS (SELECT instance_id, dataflow_id, g, count(*) FILTER (WHERE f) AS len FROM o GROUP BY ALL),
flows AS (SELECT instance_id, dataflow_id, max(g) AS gmax, count(*) AS runs, max(lastUpdated) AS lu
          FROM o GROUP BY ALL)
SELECT l.instance_id, l.dataflow_id, l.runs, max(i.len) AS longest_streak,
       max(i.len) FILTER (WHERE i.g = l.gmax) AS current_streak, epoch_ms(l.lu) AS last_run
FROM flows l JOIN islands i ON i.instance_id = l.instance_id AND i.dataflow_id = l.dataflow_id
GROUP BY l.instance_id, l.dataflow_id, l.runs, l.lu
"""
