"""Compute every change plan over one snapshot and write the tables and documents for review.

    python -m fleetscope.jobs.change_plans SNAPSHOT_FOLDER OUTPUT_FOLDER

Each run writes a new version below the output folder: one table per plan, the rendered card
and dataflow definitions with one folder per instance, and last the numbers of changes.  Nothing is
changed in a remote system.
"""

from __future__ import annotations

import argparse
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.plans import subscriptions, templates, users
from fleetscope.session import scratch_folder
from fleetscope.sources.files import write_documents
from fleetscope.sources.snapshot import Snapshot
from fleetscope.sources.versions import latest_version, next_version

COUNTS = "change_counts"
COUNTS_SCHEMA = "plan string, instance_id string, status string, changes bigint"
RENDERED = ("plan_card_publication", "plan_dataflow_copies")


def change_plans(snap: Snapshot, dataset_ids: Mapping[str, str] | None = None) -> dict[str, DataFrame]:
    """The eight plans by name, all lazy; `dataset_ids` is passed on to the card publication."""
    people, usable = snap.users, snap.usable_instances
    requests = snap.user_requests
    return {
        "plan_user_additions": users.plan_user_additions(requests, people, usable),
        "plan_group_additions": users.plan_group_additions(requests, people, snap.group_members, usable),
        "plan_user_removals": users.plan_user_removals(requests, people, usable),
        "plan_user_purge": users.plan_user_purge(people, requests, usable),
        "plan_role_changes": users.plan_role_changes(requests, people, usable),
        "plan_failure_subscriptions": subscriptions.plan_failure_subscriptions(snap.dataflows, usable),
        "plan_card_publication": templates.plan_card_publication(snap.templates, usable, snap.dataflow_details, dataset_ids),
        "plan_dataflow_copies": templates.plan_dataflow_copies(snap.templates, snap.instances, usable),
    }


def write_change_plans(spark: SparkSession, snapshot: str, output: str, dataset_ids: Mapping[str, str] | None = None,
                       concurrent_jobs: int = 4) -> DataFrame:
    """Write all plans as a new version and return the number of changes by plan, instance and status.

    Documents and numbers come from the written tables, so each plan is computed once.
    """
    plans = change_plans(Snapshot(spark, snapshot), dataset_ids)
    version = next_version(spark, output)

    def write(name: str) -> DataFrame:
        plans[name].write.parquet(f"{version}/{name}")
        written = spark.read.schema(plans[name].schema).parquet(f"{version}/{name}")
        if name in RENDERED:
            write_documents(written, f"{version}/documents/{name}")
        return (written.groupBy("instance_id", "status").agg(F.count(F.lit(1)).alias("changes"))
                .select(F.lit(name).alias("plan"), "instance_id", "status", "changes"))

    with ThreadPoolExecutor(max_workers=max(1, concurrent_jobs)) as pool:
        counts = reduce(DataFrame.unionByName, pool.map(write, plans))
    counts.write.parquet(f"{version}/{COUNTS}")
    return read_change_counts(spark, output)


def read_change_counts(spark: SparkSession, output: str) -> DataFrame:
    """The numbers of changes of the newest complete run."""
    version = latest_version(spark, output, COUNTS)
    if version is None:
        raise FileNotFoundError(f"no complete change plans below {output}")
    return spark.read.schema(COUNTS_SCHEMA).parquet(f"{version}/{COUNTS}")


def run_change_plans(spark: SparkSession, root: str) -> DataFrame:
    """The plans of a snapshot, written below the session's checkpoint folder."""
    return write_change_plans(spark, root, scratch_folder(spark, "change-plans"))


def main(argv: list[str] | None = None) -> None:
    from fleetscope.session import build_session

    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("snapshot")
    parser.add_argument("output")
    args = parser.parse_args(argv)
    counts = write_change_plans(build_session(), args.snapshot, args.output)
    counts.groupBy("plan", "status").agg(F.sum("changes").alias("changes")).orderBy("plan", "status").show(100, truncate=False)


if __name__ == "__main__":
    main()
