"""Failure alerts and running failure counts over the run feed, as restartable streams.

The feed is read as a file stream with its declared schema, in arrival order.  The
subscription plan is written once next to the checkpoint when the job first starts,
so every micro-batch and every restart joins against the same subscriptions.

A run can be delivered twice, and files can arrive in any order, at any time.  Each run
still counts once: the state holds the key of every failed run of a subscribed flow and
nothing else, which the RocksDB store keeps on disk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope import schemas
from fleetscope.reports.runs import ALERT_COLUMNS, subscribed_failures, subscriptions_of
from fleetscope.session import scratch_folder
from fleetscope.sources.snapshot import Snapshot
from fleetscope.sources.tables import current_table, path_status, publish_table, read_existing, remove_folder

COUNT_COLUMNS = ["instance_id", "dataflow_id", "failures", "last_failure"]
ALERT_SCHEMA = ("instance_id string, dataflow_id bigint, execution_id bigint, name string, "
                "state string, lastUpdated timestamp")
COUNT_SCHEMA = "instance_id string, dataflow_id bigint, failures bigint, last_failure timestamp"
SUBSCRIPTION_SCHEMA = "instance_id string, databaseId bigint, name string"
KEPT_VERSIONS = 10   # of the counts table, for readers that began some batches ago


def fixed_subscriptions(spark: SparkSession, checkpoint: str, subscriptions: DataFrame) -> DataFrame:
    """The subscriptions saved at first start; a restart reads the saved copy."""
    path = f"{checkpoint}/subscriptions"
    saved = read_existing(spark, path, _subs_schema(spark))
    if saved is None:
        subscriptions.select("instance_id", "databaseId", "name").write.parquet(path)
        saved = spark.read.schema(_subs_schema(spark)).parquet(path)
    return saved


def _subs_schema(spark: SparkSession):
    return spark.createDataFrame([], SUBSCRIPTION_SCHEMA).schema


def feed_stream(spark: SparkSession, feed_path: str, files_per_batch: int | None = None,
                file_name: str | None = None) -> DataFrame:
    """The run feed folder as a stream; ``file_name`` picks one file name inside it."""
    reader = spark.readStream.schema(schemas.EXECUTIONS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if file_name:
        reader = reader.option("pathGlobFilter", file_name)
    return reader.parquet(feed_path)


def snapshot_feed(spark: SparkSession, root: str) -> tuple[str, str | None]:
    """Folder and file filter of a snapshot's run feed (a single file or a folder of files)."""
    path = f"{root}/executions.parquet"
    status = path_status(spark, path)
    if status is not None and status.isFile():
        return root, "executions.parquet"
    return path, None


def alert_stream(feed: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Failed runs of subscribed flows, each run once (same rules as the batch job)."""
    return subscribed_failures(feed, subscriptions).dropDuplicates(["instance_id", "execution_id"])


def start_failure_alerts(spark: SparkSession, feed_path: str, subscriptions: DataFrame,
                         sink_path: str, checkpoint: str, files_per_batch: int | None = None,
                         available_now: bool = True, file_name: str | None = None):
    """Append alerts to a Parquet sink; the checkpoint makes a restart resume exactly."""
    subs = fixed_subscriptions(spark, checkpoint, subscriptions)
    alerts = alert_stream(feed_stream(spark, feed_path, files_per_batch, file_name), subs)
    writer = (alerts.select(*ALERT_COLUMNS).writeStream.format("parquet")
              .option("path", sink_path).option("checkpointLocation", f"{checkpoint}/alerts")
              .outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    return writer.start()


def _upsert_counts(spark: SparkSession, table_path: str):
    """foreachBatch sink: replace the rows of the flows this batch updated.

    Each batch writes the table, one row for each subscribed flow that failed, as a new version.  Update
    mode emits the full current count of every changed flow, so applying a batch twice (a
    retry after a failure) leaves the same table.  The stream removes its own older versions, so
    however long it runs, the number of folders stays bounded.
    """
    written: list[str] = []

    def apply(batch: DataFrame, batch_id: int) -> None:
        # The batch is written once, so the stateful plan behind it runs once however
        # often the merge below refers to it.
        changes = scratch_folder(spark, f"counts-changes-{batch_id}")
        batch.select(*COUNT_COLUMNS).write.parquet(changes)
        changed = spark.read.schema(COUNT_SCHEMA).parquet(changes)
        existing = current_table(spark, table_path, COUNT_SCHEMA)
        flow = ["instance_id", "dataflow_id"]
        merged = changed if existing is None else existing.join(
            changed.select(*flow), flow, "left_anti").unionByName(changed)
        written.append(publish_table(merged, table_path))
        remove_folder(spark, changes)
        if len(written) > KEPT_VERSIONS:
            remove_folder(spark, written.pop(0))
    return apply


def start_failure_counts(spark: SparkSession, feed_path: str, subscriptions: DataFrame,
                         table_path: str, checkpoint: str, files_per_batch: int | None = None,
                         available_now: bool = True, file_name: str | None = None):
    """Keep failed-run counts per subscribed flow in a table updated in place."""
    subs = fixed_subscriptions(spark, checkpoint, subscriptions)
    alerts = alert_stream(feed_stream(spark, feed_path, files_per_batch, file_name), subs)
    counts = alerts.groupBy("instance_id", "dataflow_id").agg(
        F.count(F.lit(1)).alias("failures"), F.max("lastUpdated").alias("last_failure"))
    writer = (counts.writeStream.outputMode("update")
              .option("checkpointLocation", f"{checkpoint}/counts")
              .foreachBatch(_upsert_counts(spark, table_path)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    return writer.start()


# --- jobs over a snapshot folder -------------------------------------------------------

def run_failure_alerts_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream the whole run feed of a snapshot through the alert job and read the sink."""
    work = scratch_folder(spark, "failure-alerts")
    feed, file_name = snapshot_feed(spark, root)
    query = start_failure_alerts(spark, feed, subscriptions_of(Snapshot(spark, root)),
                                 f"{work}/alerts", f"{work}/checkpoint", file_name=file_name)
    query.awaitTermination()
    return spark.read.schema(ALERT_SCHEMA).parquet(f"{work}/alerts")


def run_failure_counts_stream(spark: SparkSession, root: str) -> DataFrame:
    work = scratch_folder(spark, "failure-counts")
    feed, file_name = snapshot_feed(spark, root)
    query = start_failure_counts(spark, feed, subscriptions_of(Snapshot(spark, root)),
                                 f"{work}/counts", f"{work}/checkpoint", file_name=file_name)
    query.awaitTermination()
    return read_counts(spark, f"{work}/counts")


def read_counts(spark: SparkSession, table_path: str) -> DataFrame:
    """The counts table; empty until a failure of a subscribed flow has streamed in."""
    existing = current_table(spark, table_path, COUNT_SCHEMA)
    return spark.createDataFrame([], COUNT_SCHEMA) if existing is None else existing
