"""The streaming alert jobs equal the batch job, also across a stop and restart."""

import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from fleetscope.reports import runs as R
from fleetscope.sources.snapshot import Snapshot
from fleetscope.streaming import alerts as AL
from tests.oracle import rows_of_spark

FILES = 6


@pytest.fixture(scope="module")
def feed_files(spark, medium):
    """The run feed cut into files in arrival order, as a delivery folder would fill."""
    out = tempfile.mkdtemp(prefix="feed-src-")
    (Snapshot(spark, medium).executions.repartitionByRange(FILES, "received_at")
     .sortWithinPartitions("received_at").write.mode("overwrite").parquet(f"{out}/all"))
    files = sorted(f for f in os.listdir(f"{out}/all") if f.endswith(".parquet"))
    assert len(files) == FILES
    return [f"{out}/all/{f}" for f in files]


def _deliver(files, folder):
    for i, path in enumerate(files):
        target = f"{folder}/{os.path.basename(path)}"
        shutil.copy(path, target)
        os.utime(target, (1_700_000_000 + i, 1_700_000_000 + i))


def _stream_in_two_runs(spark, medium, feed_files, start, read):
    work = tempfile.mkdtemp(prefix="stream-")
    feed = f"{work}/feed"
    os.makedirs(feed)
    subs = R.subscriptions_of(Snapshot(spark, medium))
    out, ckpt = f"{work}/out", f"{work}/ckpt"
    _deliver(feed_files[:3], feed)
    start(spark, feed, subs, out, ckpt, files_per_batch=1).awaitTermination()
    first = read(spark, out).count()
    _deliver(feed_files[3:], feed)
    start(spark, feed, subs, out, ckpt, files_per_batch=1).awaitTermination()
    return first, read(spark, out)


def test_alert_stream_equals_batch_after_restart(spark, medium, feed_files):
    first, final = _stream_in_two_runs(
        spark, medium, feed_files, AL.start_failure_alerts,
        lambda s, p: s.read.schema(AL.ALERT_SCHEMA).parquet(p))
    batch = R.run_failure_alerts(spark, medium)
    assert 0 < first < batch.count()
    assert rows_of_spark(final) == rows_of_spark(batch)
    assert final.groupBy("instance_id", "execution_id").count().where("count > 1").count() == 0


def test_count_stream_equals_batch_after_restart(spark, medium, feed_files):
    _, final = _stream_in_two_runs(spark, medium, feed_files, AL.start_failure_counts,
                                   AL.read_counts)
    batch = R.failure_counts(R.run_failure_alerts(spark, medium))
    assert rows_of_spark(final) == rows_of_spark(batch)


def test_rerun_on_the_same_feed_adds_nothing(spark, medium, feed_files):
    work = tempfile.mkdtemp(prefix="stream-")
    feed = f"{work}/feed"
    os.makedirs(feed)
    _deliver(feed_files, feed)
    subs = R.subscriptions_of(Snapshot(spark, medium))
    for _ in range(2):
        AL.start_failure_alerts(spark, feed, subs, f"{work}/out", f"{work}/ckpt").awaitTermination()
    alerts = spark.read.schema(AL.ALERT_SCHEMA).parquet(f"{work}/out")
    assert alerts.count() == R.run_failure_alerts(spark, medium).count()


def test_late_and_repeated_runs(spark):
    # Runs made up for the test, one file each: run 1 comes again three days later, run 4 comes
    # from four days before the file read ahead of it, and run 2 comes again after a restart.
    schema = "execution_id long, instance_id string, dataflow_id long, state string, " \
             "failed boolean, lastUpdated long, received_at timestamp"
    arrivals = [(1, 1), (2, 2), (1, 4), (3, 9), (4, 5), (2, 9)]
    work = tempfile.mkdtemp(prefix="stream-")
    feed = f"{work}/feed"
    os.makedirs(feed)
    files = []
    for i, (run, day) in enumerate(arrivals):
        row = spark.createDataFrame([(run, "i", 5, "FAILED", True, 1_000 * run)],
                                    schema.rsplit(",", 1)[0])
        row.withColumn("received_at", F.make_timestamp(*map(F.lit, (2024, 1, day, 0, 0, 0)))
                       ).coalesce(1).write.parquet(f"{work}/part-{i}")
        files += [f"{work}/part-{i}/{f}" for f in os.listdir(f"{work}/part-{i}")
                  if f.endswith(".parquet")]
    subs = spark.createDataFrame([("i", 5, "flow")], AL.SUBSCRIPTION_SCHEMA)
    for known in (files[:5], files):
        _deliver(known, feed)
        for start, name in ((AL.start_failure_alerts, "alerts"), (AL.start_failure_counts, "counts")):
            start(spark, feed, subs, f"{work}/{name}", f"{work}/{name}-ckpt",
                  files_per_batch=1).awaitTermination()
    streamed = spark.read.schema(AL.ALERT_SCHEMA).parquet(f"{work}/alerts")
    batch = R.failure_alerts(spark.read.schema(schema).parquet(feed), subs)
    assert sorted(r.execution_id for r in streamed.collect()) == [1, 2, 3, 4]
    assert rows_of_spark(streamed) == rows_of_spark(batch)
    assert rows_of_spark(AL.read_counts(spark, f"{work}/counts")) == rows_of_spark(R.failure_counts(batch))


def test_counts_table_keeps_a_bounded_number_of_versions(spark, monkeypatch):
    monkeypatch.setattr(AL, "KEPT_VERSIONS", 2)
    table = f"{tempfile.mkdtemp(prefix='counts-')}/table"
    apply = AL._upsert_counts(spark, table)
    for batch in range(4):
        apply(spark.createDataFrame([("i", batch % 3, batch, None)], AL.COUNT_SCHEMA), batch)
    assert len(os.listdir(table)) == 2
    assert sorted(tuple(r)[1:3] for r in AL.read_counts(spark, table).collect()) == [(0, 3), (1, 1), (2, 2)]
