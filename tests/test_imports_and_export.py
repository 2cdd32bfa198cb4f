"""Control-file imports and the paged member export, on small files made up for the test."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from fleetscope.jobs import imports, member_export
from fleetscope.operators.numbering import numbered_rows
from fleetscope.sources.snapshot import read_table
from tests.oracle import assert_same, rows_of_spark

HEADER = "request_id,action,instance_id,displayName,email,group_id,role_id,requested_at\n"
GOOD = '''4611686018427387905,add_user,007,"Zoë ""Z"", Ltd
 two lines ", a@x.example ,,3,2024-01-30T10:00:00.123456Z
2,keep,,"",,5,,2024-01-30T10:00:00Z
'''
# damaged on purpose: a time in words, a record cut short, a word for a number, an id in words
DAMAGED = '''3,keep,i,"A
b",x@y.example,,,soon
5,keep,i,A,x@y.example
7,keep,i,"A, B",x@y.example,,admin,2024-01-30T10:00:00Z
eight,keep,i,A,,,,2024-01-30T10:00:00Z
9,keep,i,A,,,,2024-01-30T10:00:00Z,more
'''


def test_damaged_requests_do_not_spoil_others(spark, tmp_path):
    saved = tmp_path / "requests"
    saved.mkdir()
    (saved / "a.csv").write_text(HEADER + DAMAGED + GOOD, encoding="utf-8")
    (saved / "b.csv").write_text(HEADER + GOOD + DAMAGED, encoding="utf-8")
    output = str(tmp_path / "out")
    found = imports.import_user_requests(spark, str(saved), output)
    problems = sorted((r["problem"], r["request_id"]) for r in found.where("problem is not null").collect() if r["request_id"])
    assert problems == [("missing_fields", 5), ("missing_fields", 5), ("missing_fields", 9), ("missing_fields", 9),
                        ("requested_at", 3), ("requested_at", 3), ("role_id", 7), ("role_id", 7)]
    assert found.where("problem = 'request_id' and request_id is null and action is null").count() == 2
    version = imports.latest_import(spark, output)
    at = dt.datetime(2024, 1, 30, 10, 0)
    assert rows_of_spark(read_table(spark, version, "user_requests").distinct()) == [
        (2, "keep", None, "", None, 5, None, at),
        (2 ** 62 + 1, "add_user", "007", 'Zoë "Z", Ltd\n two lines ', " a@x.example ", None, 3, at.replace(microsecond=123456))]
    records = {r["record"] for r in spark.read.parquet(f"{version}/rejected").collect()}
    assert '3,keep,i,"A\nb",x@y.example,,,soon' in records and len(records) == 5


def test_other_headers_stop_the_import(spark, tmp_path):
    (tmp_path / "a.csv").write_text(HEADER.replace("action,instance_id", "instance_id,action") + GOOD, encoding="utf-8")
    with pytest.raises(Exception, match="header"):
        imports.import_user_requests(spark, str(tmp_path / "a.csv"), str(tmp_path / "out"))


def test_definitions_are_told_apart_by_content(spark, tmp_path):
    card = json.dumps({"urn": "1", "nested": {"cardId": 2}, "cardId": None}, indent=2) + "\r\n"
    documents = {"a b+c%.json": (card, "card"), "é.json": ('{"nested": {"cardId": 1}}', "dataflow"), "cut.json": (card[:30], None),
                 "empty.json": ("", None), "list.json": ('[{"cardId": 1}]', None), "two.json": ('{"cardId": 1}{"cardId": 2}', None), "no.json": ("{}", "dataflow")}
    for instance in ("i 1", "007"):
        (tmp_path / "saved" / instance).mkdir(parents=True)
        for name, (text, _) in documents.items():
            (tmp_path / "saved" / instance / name).write_bytes(text.encode())
    control = tmp_path / "control.csv"
    control.write_text("report_id,json_name,source_instance_id\n0012,a b+c%.json,007\n13,é.json,i 1\n", encoding="utf-8")
    found = imports.import_definitions(spark, str(tmp_path / "saved"), str(control), str(tmp_path / "out"))
    reports = {("007", "a b+c%.json"): "0012", ("i 1", "é.json"): "13"}
    assert {tuple(r) for r in found.collect()} == {
        (name, kind, reports.get((instance, name)), instance, text) for instance in ("i 1", "007") for name, (text, kind) in documents.items()}
    version = imports.latest_import(spark, str(tmp_path / "out"))
    assert read_table(spark, version, "templates").count() == 6
    assert spark.read.parquet(f"{version}/rejected").count() == 8


def test_rows_of_a_large_key_are_numbered_across_tasks(spark):
    rows = spark.range(5000, numPartitions=7).select(
        F.when(F.col("id") % 3 > 0, "big").when(F.col("id") % 3 == 0, F.nullif(F.concat(F.lit("k"), F.col("id") % 30), F.lit("k0"))).alias("key"),
        (F.col("id") * 7919 % 5000 / 2).cast("int").alias("at"))
    got = numbered_rows(rows, ["key"], ["at"]).collect()
    found = {}
    for row in got:
        found.setdefault(row["key"], []).append((row["number"], row["at"]))
    assert len(got) == 5000 and len(found) == 11
    for numbers in found.values():
        assert [n for n, _ in sorted(numbers)] == list(range(len(numbers)))
        assert [at for _, at in sorted(numbers)] == sorted(at for _, at in numbers)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_page_list_matches_sql(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    assert assert_same(member_export.run_export_member_pages(spark, root), root, member_export.MEMBER_PAGES_SQL) > 0
