"""Jobs that publish a whole version at once: snapshot ingest and the change plans."""

import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from fleetscope.jobs import change_plans, ingest
from fleetscope.plans.templates import plan_card_publication
from fleetscope.sources.snapshot import Snapshot, read_table
from fleetscope.sources.versions import latest_version, next_version
from tests.oracle import rows_of_spark


def test_only_complete_versions_are_read(spark, tmp_path):
    root = str(tmp_path / "version-9" / "out")
    assert latest_version(spark, root, "last") is None
    first = next_version(spark, root)
    spark.range(1).write.parquet(f"{first}/last")
    second = next_version(spark, root)
    spark.range(1).write.parquet(f"{second}/other")     # stopped before its last table
    assert first != second and latest_version(spark, root, "last") == first
    assert next_version(spark, root) not in (first, second)


# Saved pages made up for the test, some damaged on purpose.
USERS = [{"id": 1, "displayName": "", "created": "2024-01-30T10:00:00.123456Z"}, {"id": 2, "displayName": " Zoë } \\n { ", "deleted": False},
         {"id": 2, "displayName": " Zoë } \\n { ", "deleted": False}]
CARDS = [{"id": 2 ** 62 + 1, "owners": "[ ]", "adminAllPages": [], "viewInfo": {}}, {"id": 6, "resourceAccess": {"userIds": [1, None]}}]


def save(folder: Path, table: str, instance: str, name: str, text: str) -> None:
    target = folder / table / f"instance_id={instance}"
    target.mkdir(parents=True, exist_ok=True)
    (target / name).write_text(text, encoding="utf-8")


@pytest.fixture
def saved(tmp_path):
    folder = tmp_path / "saved"
    for table, envelope in ingest.SNAPSHOT_ENVELOPES.items():
        save(folder, table, "007", "a.json", json.dumps({envelope: []}) if envelope else '{"id": 5, "outputs": [], "scheduleInfo": "{}"}\n{"id": 6}\n')
    save(folder, "users", "007", "b.json", json.dumps({"users": USERS[:1]}) + "\n" + json.dumps({"users": USERS[1:]}))
    save(folder, "users", "x%3Ay", "c.json", json.dumps({"more": 1, "users": USERS}, indent=3))
    save(folder, "cards", "007", "b.json", json.dumps({"cards": CARDS}, indent=1, ensure_ascii=False))
    return folder


def test_ingested_values_survive(spark, saved, tmp_path):
    output = str(tmp_path / "out")
    assert set(ingest.ingest_snapshot(spark, str(saved), output).values()) == {0}
    snapshot = ingest.latest_snapshot(spark, output)
    users = read_table(spark, snapshot, "users")
    assert sorted(users.groupBy("instance_id").count().collect()) == [("007", 3), ("x:y", 3)]
    assert users.where("id = 1 and displayName = '' and deleted is null and date_format(created, 'SSSSSS') = '123456'").count() == 2
    assert users.where(F.col("displayName") == USERS[1]["displayName"]).count() == 4
    cards = {r["id"]: r for r in read_table(spark, snapshot, "cards").collect()}
    first, second = cards[2 ** 62 + 1], cards[6]
    assert first["adminAllPages"] == [] and second["adminAllPages"] is None
    assert first["viewInfo"] == (None,) and second["viewInfo"] is None and second["resourceAccess"] == ([1, None],)
    details = rows_of_spark(read_table(spark, snapshot, "dataflow_details").select("id", "outputs", "scheduleInfo"))
    assert details == [(5, (), "{}"), (6, None, None)]
    report = {tuple(r)[:3]: tuple(r)[3:] for r in ingest.read_completeness(spark, output).collect()}
    assert report["users", "007", "deleted"] == (3, 2) and report["cards", "007", "adminAllPages"] == (2, 1)
    assert ("datasets", "007", "id") not in report


def test_ingested_tables_are_compressed_with_zstd(spark, saved, tmp_path):
    assert ingest.ingest_table(spark, str(saved), str(tmp_path / "out"), "users") == 0
    files = list((tmp_path / "out" / "users.parquet").glob("part-*"))
    assert files and all(f.name.endswith(".zstd.parquet") for f in files)


def test_damaged_pages_are_set_aside(spark, saved, tmp_path):
    whole = json.dumps({"users": USERS})
    damaged = [whole[:-1], whole[:40], "", '{"error": "timeout"}', '{"users": null}', whole + " x", "[]", '{"users": [{"id": "one"}]}']
    for n, text in enumerate(damaged):
        save(saved, "users", "i 9+%3A", f"{n}.json", text)
    save(saved, "users", "i 9+%3A", "fine.json", whole)
    save(saved, "dataflow_details", "i 9+%3A", "cut.json", '{"id": 7, "outputs": [')
    output = str(tmp_path / "out")
    counts = ingest.ingest_snapshot(spark, str(saved), output)
    assert {table: n for table, n in counts.items() if n} == {"users": len(damaged), "dataflow_details": 1}
    snapshot = ingest.latest_snapshot(spark, output)
    assert read_table(spark, snapshot, "users").where("instance_id = 'i 9+:'").count() == len(USERS)
    aside = spark.read.parquet(f"{snapshot}/damaged_pages")
    assert sorted(r["page"] for r in aside.where("table_name = 'users'").collect()) == sorted(damaged)
    assert {r["instance_id"] for r in aside.collect()} == {"i 9+:"}


def test_plan_counts_and_second_run(spark, small, tmp_path):
    output = str(tmp_path / "plans")
    first = rows_of_spark(change_plans.write_change_plans(spark, small, output))
    plans = change_plans.change_plans(Snapshot(spark, small))
    version = latest_version(spark, output, change_plans.COUNTS)
    for name, plan in plans.items():
        rows = plan.count()
        assert rows == sum(r[3] for r in first if r[0] == name) == spark.read.parquet(f"{version}/{name}").count()
    for name in change_plans.RENDERED:
        documents = spark.read.json(f"{version}/documents/{name}")
        assert documents.count() == plans[name].where("payload is not null").count() > 0
    assert rows_of_spark(change_plans.write_change_plans(spark, small, output)) == first
    again = latest_version(spark, output, change_plans.COUNTS)
    assert again != version
    for name in plans:
        assert spark.read.parquet(f"{again}/{name}").exceptAll(spark.read.parquet(f"{version}/{name}")).count() == 0


def test_a_named_dataset_replaces_the_member_dataset(spark, small):
    snap = Snapshot(spark, small)
    args = snap.templates, snap.usable_instances, snap.dataflow_details
    usual = plan_card_publication(*args)
    changed = plan_card_publication(*args, dataset_ids={usual.first()["instance_id"]: "made-up-dataset"})
    bound = changed.where(F.col("payload").contains("made-up-dataset"))
    assert [r[0] for r in bound.select("instance_id").distinct().collect()] == [usual.first()["instance_id"]]
    assert changed.count() == usual.count() and changed.exceptAll(usual).count() == bound.count()
