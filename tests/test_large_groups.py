"""Policies that grant a large group: the work follows the policies and members, not their product."""

import pytest
from pyspark.sql import functions as F

from fleetscope.reports import policy_reach

POLICIES, MEMBERS = 300, 400
FEW = POLICIES * MEMBERS // 10


def _largest_output(df, node: str) -> int:
    """Runs a query and returns the most rows that any of its operators of a kind made."""
    df.collect()
    waiting, most = [df._jdf.queryExecution().executedPlan()], 0
    while waiting:
        plan = waiting.pop()
        kind = plan.getClass().getSimpleName()
        if kind == "AdaptiveSparkPlanExec":
            waiting.append(plan.executedPlan())
        elif kind.endswith("QueryStageExec"):
            waiting.append(plan.plan())
        metrics = plan.metrics()
        for name in ("numOutputRows", "shuffleRecordsWritten"):
            if node in kind and metrics.contains(name):
                most = max(most, metrics.apply(name).value())
        waiting += [plan.children().apply(i) for i in range(plan.children().size())]
    return most


@pytest.fixture(scope="module")
def tables(spark):
    """Each policy protects its own dataset and grants the one group, and user 0 directly."""
    ids = spark.range(POLICIES)
    parameter = F.struct(F.lit("Region").alias("name"), F.lit("EQUALS").alias("type"), F.lit("East").alias("value"))
    return {
        "policies": ids.select(
            F.col("id").alias("filterGroupId"), F.lit("i").alias("instance_id"), F.concat(F.lit("d"), "id").alias("dataset_id"),
            F.lit("p").alias("name"), F.lit("{}").alias("dataSourcePermissions"), F.array(F.lit(0).cast("long")).alias("userIds"),
            F.array(F.lit(9).cast("long")).alias("groupIds"), F.array(parameter).alias("parameters")),
        "group_members": spark.range(MEMBERS).select(
            F.lit(9).cast("long").alias("group_id"), F.lit("i").alias("instance_id"), F.col("id").alias("userId"), F.lit("g").alias("groupName")),
        "users": spark.range(MEMBERS + 1).select(
            "id", F.lit("i").alias("instance_id"), F.lit("Ann").alias("displayName"), F.lit("a@b.test").alias("emailAddress"),
            F.lit(False).alias("deleted"), F.lit(False).alias("support")),
        "datasets": ids.select(F.concat(F.lit("d"), "id").alias("id"), F.lit("i").alias("instance_id"), F.lit("D").alias("name")),
        "usable": spark.createDataFrame([("i", "c")], "instance_id string, client string"),
    }


def test_viewers_are_looked_up_without_all_members(spark, tables):
    cards = spark.createDataFrame(
        [(1, "i", ([1, MEMBERS],), [("d0", "D")])],
        "id long, instance_id string, resourceAccess struct<userIds:array<long>>, "
        "datasources array<struct<dataSourceId:string,dataSourceName:string>>")
    found = policy_reach.card_viewers_without_policy(cards, tables["policies"], tables["group_members"], tables["users"], tables["usable"])
    assert _largest_output(found, "Join") < FEW
    assert [tuple(r) for r in found.collect()] == [("i", "d0", MEMBERS, "Ann", 1)]
