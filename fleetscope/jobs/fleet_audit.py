"""Run every audit report for one as-of time over a snapshot and write each table.

    python -m fleetscope.jobs.fleet_audit SNAPSHOT_FOLDER OUTPUT_FOLDER --as-of ISO-TIME

Reports are CSV with a header (the policy audit's files compressed), replacing earlier output; the warehouse totals are also
merged into an accumulated history, and rows of unusable instances are copied to a
quarantine folder per table.  The job returns one row per written report.
"""

from __future__ import annotations

import argparse
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from fleetscope.functions.timefmt import as_datetime
from fleetscope.operators.relational import observed
from fleetscope.plans.subscriptions import plan_failure_subscriptions
from fleetscope.reports import access, assets, dataflows, domains
from fleetscope.session import scratch_folder
from fleetscope.sources.files import write_report, write_split
from fleetscope.sources.snapshot import Snapshot
from fleetscope.sources.tables import materialize


def audit_reports(snap: Snapshot, as_of: datetime | str | None = None,
                  member_domains: DataFrame | None = None) -> dict[str, DataFrame]:
    """The report tables of one audit run, by report name (all lazy).

    ``member_domains`` is the member email domain report when it is already computed;
    both that report and the regional ranking are derived from it.
    """
    u = snap.usable_instances
    if member_domains is None:
        member_domains = domains.member_email_domains(snap.datasets, snap.member_rows, u,
                                                      as_of=as_of)
    regional = domains.domains_by_region(member_domains)
    return {
        "empty_datasets": assets.empty_datasets(snap.datasets, u),
        "external_datasets": assets.external_datasets(snap.datasets, u),
        "buffered_dataset_sizes": assets.buffered_dataset_sizes(snap.datasets, u),
        "warehouse_totals": assets.warehouse_totals(snap.datasets, u),
        "unowned_datasets": assets.unowned_datasets(snap.datasets, snap.users, u),
        "card_usage": assets.card_usage(snap.cards, snap.datasets, snap.users, u),
        "cards_never_viewed": assets.cards_never_viewed(snap.cards, snap.users, u),
        "stale_dataflows": dataflows.stale_dataflows(snap.dataflows, snap.dataflow_details, u,
                                                     as_of=as_of),
        "custom_dataflows": dataflows.custom_dataflows(snap.dataflows, u),
        "user_roster": access.user_roster(snap.users, u),
        "role_distribution": access.role_distribution(snap.users, u),
        "policy_audit": access.policy_audit(snap.policies, snap.group_members, snap.users,
                                            snap.datasets, u),
        "member_email_domains": member_domains,
        "top_domains_by_region": domains.top_domains_by_region(regional),
        "unmigrated_hosts": assets.unmigrated_hosts(snap.instances),
        "failure_subscriptions": plan_failure_subscriptions(snap.dataflows, u),
        "instance_asset_summary": assets.instance_asset_summary(snap, as_of),
    }


def run_audit(spark: SparkSession, snapshot: str, output: str,
              as_of: datetime | str | None = None, concurrent_jobs: int = 4) -> DataFrame:
    """Write every report; ``concurrent_jobs`` reports are written at the same time, so
    that many small reports keep the cluster busy instead of running one after another.

    The member export is the largest table and two reports start from its email
    domains, so those are written once to the checkpoint folder and read by both.  Rows are
    counted while they are written.
    """
    snap = Snapshot(spark, snapshot)
    member_domains = materialize(
        domains.member_email_domains(snap.datasets, snap.member_rows, snap.usable_instances,
                                     as_of=as_of), "fleet-audit-domains")
    plain = audit_reports(snap, as_of, member_domains)
    written = {name: Observation() for name in plain}
    reports = {name: report.observe(written[name], F.count(F.lit(1)).alias("rows")) for name, report in plain.items()}

    def write(name: str) -> None:
        if name == "policy_audit":
            write_split(reports[name], f"{output}/{name}", ["customer", "instance_id", "dataset_id"], gathered=True)
        elif name == "warehouse_totals_history":
            assets.update_totals_history(f"{output}/{name}", snap.datasets, snap.usable_instances,
                                         as_of)
        elif name == "quarantine":
            assets.write_quarantine({t: snap.table(t) for t in assets.QUARANTINED_TABLES},
                                    snap.instances, f"{output}/{name}")
        else:
            write_report(reports[name], f"{output}/{name}")

    tasks = ["policy_audit", *[n for n in reports if n != "policy_audit"],
             "warehouse_totals_history", "quarantine"]
    with ThreadPoolExecutor(max_workers=max(1, concurrent_jobs)) as pool:
        for done in [pool.submit(write, name) for name in tasks]:
            done.result()
    return spark.createDataFrame(
        [(as_datetime(as_of), name, observed(seen, "rows"), f"{output}/{name}") for name, seen in written.items()],
        "as_of timestamp, report string, rows bigint, path string")


def run_fleet_audit(spark: SparkSession, root: str) -> DataFrame:
    """The audit of a snapshot, written below the session's checkpoint folder."""
    return run_audit(spark, root, scratch_folder(spark, "fleet-audit"))


def main(argv: list[str] | None = None) -> None:
    from fleetscope.session import build_session

    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("snapshot")
    parser.add_argument("output")
    parser.add_argument("--as-of", required=True)
    args = parser.parse_args(argv)
    spark = build_session()
    run_audit(spark, args.snapshot, args.output, args.as_of).show(truncate=False)


if __name__ == "__main__":
    main()
