import json

import pytest
from pyspark.sql import functions as F

from fleetscope.functions import json_text as J
from fleetscope.plans import templates as T
from tests.oracle import rows_of_spark, rows_of_sql

QUERIES = [
    (T, "run_template_bindings", T.TEMPLATE_BINDINGS_SQL),
    (T, "run_plan_card_publication", T.PLAN_CARD_PUBLICATION_SQL),
    (T, "run_plan_dataflow_copies", T.PLAN_DATAFLOW_COPIES_SQL),
]


def _parsed(rows, columns):
    """Rows with the payload column parsed, so key order and spacing do not matter."""
    if "payload" not in columns:
        return rows
    i = columns.index("payload")
    out = [r[:i] + (json.loads(r[i]) if r[i] is not None else None,) + r[i + 1:] for r in rows]
    return sorted(out, key=repr)


@pytest.mark.parametrize("mod,job,sql", QUERIES, ids=[q[1][4:] for q in QUERIES])
def test_matches_sql(spark, medium, mod, job, sql):
    df = getattr(mod, job)(spark, medium)
    got = _parsed(rows_of_spark(df), df.columns)
    want = _parsed(rows_of_sql(medium, sql), df.columns)
    assert len(got) == len(want) > 0
    assert got == want


def _people(spark):
    # Users and requests below are made up for the test.
    users = spark.createDataFrame(
        [(1, "i", "Ann", "ann@x.example", 2, False), (2, "i", "Ann B", " ANN@x.example", 3, False),
         (3, "i", "Bo", "bo@x.example", 2, False), (4, "i", "Cy", "cy@x.example", 1, True),
         (5, "j", "Bo", "bo@x.example", 1, None)],
        "id long, instance_id string, displayName string, emailAddress string, roleId long, "
        "deleted boolean")
    usable = spark.createDataFrame([("i", [(1, "Admin"), (2, "Editor")]), ("j", [(1, "Admin")])],
                                   "instance_id string, roles array<struct<id:long,name:string>>")
    return users, usable


def _requests(spark, rows):
    return spark.createDataFrame(rows, "request_id long, action string, instance_id string, "
                                       "displayName string, email string, group_id long, role_id long")


def test_rebind_and_set_fields(spark):
    df = spark.createDataFrame([('{"dataSourceId":"old","t":"bold","cardId":5,"x":{"y":[1,2]}}',),
                                ('{"t":"none"}',)], "d string")
    out = df.select(J.replace_text("d", J.first_value_of_key("d"), F.lit("new")).alias("r"),
                    J.set_top_level("d", cardId=F.lit(9).cast("bigint"),
                                    urn=F.lit("9")).alias("s")).collect()
    assert json.loads(out[0]["r"]) == {"dataSourceId": "new", "t": "bnew", "cardId": 5,
                                       "x": {"y": [1, 2]}}
    assert out[1]["r"] == '{"t":"none"}'
    assert json.loads(out[0]["s"]) == {"dataSourceId": "old", "t": "bold", "cardId": 9, "urn": "9",
                                       "x": {"y": [1, 2]}}


def test_card_publication_blank_card_id(spark, medium):
    plan = T.run_plan_card_publication(spark, medium)
    usable = spark.read.parquet(f"{medium}/instances.parquet").where(
        "fetch_ok AND publish_page_id IS NOT NULL AND publish_card_id IS NULL")
    row = plan.join(usable.select("instance_id"), "instance_id").where(
        "payload IS NOT NULL").first()
    doc = json.loads(row["payload"])
    assert doc["cardId"] == 0 and doc["urn"] == "0"


def test_template_side_broadcast_only_when_small(spark):
    from fleetscope.operators.relational import broadcast_if_small

    targets = spark.range(50).withColumnRenamed("id", "t")
    small = spark.range(3).withColumnRenamed("id", "s")
    hinted = targets.crossJoin(broadcast_if_small(small, max_rows=3))
    assert "BroadcastNestedLoopJoin" in hinted._jdf.queryExecution().executedPlan().toString()
    assert hinted.count() == 150
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        unhinted = targets.crossJoin(broadcast_if_small(small, max_rows=2))
        assert "Broadcast" not in unhinted._jdf.queryExecution().executedPlan().toString()
        assert unhinted.count() == 150
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
