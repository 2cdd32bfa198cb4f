"""Whom row-level policies reach: members of granted groups, and viewers whom no policy covers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.functions.columns import visible
from fleetscope.operators.relational import with_instance
from fleetscope.sources.snapshot import Snapshot


def group_policy_reach(policies: DataFrame, group_members: DataFrame, users: DataFrame, usable: DataFrame) -> DataFrame:
    """Per granted group, the policies that grant it and how many visible users are members.

    Policies and members are counted apart and meet as one row per group, so neither multiplies the other.
    """
    group = ["instance_id", "group_id"]
    grants = (with_instance(policies, usable).select("instance_id", "filterGroupId", F.explode(F.array_distinct("groupIds")).alias("group_id"))
              .where(F.col("group_id").isNotNull())
              .groupBy(*group).agg(F.sort_array(F.collect_set("filterGroupId")).alias("policies")))
    people = users.where(visible()).select("instance_id", F.col("id").alias("userId"), F.lit(True).alias("seen"))
    members = (group_members.groupBy(*group, "userId").agg(F.min("groupName").alias("groupName"))
               .join(people, ["instance_id", "userId"], "left")
               .groupBy(*group).agg(F.min("groupName").alias("groupName"), F.count("seen").alias("visible_members")))
    return grants.join(members, group, "left").select(
        *group, "groupName", "policies", F.coalesce("visible_members", F.lit(0)).alias("visible_members"))


def card_viewers_without_policy(cards: DataFrame, policies: DataFrame, group_members: DataFrame, users: DataFrame,
                                usable: DataFrame) -> DataFrame:
    """Visible users with access to cards of a protected dataset whom none of its policies reaches.

    Only the viewers' own groups are looked up, not every member that a policy grants.
    """
    dataset = ["instance_id", "dataset_id"]
    granted = policies.select(*dataset, "userIds", "groupIds")
    views = (with_instance(cards, usable)
             .select("instance_id", F.array_distinct("resourceAccess.userIds").alias("viewers"),
                     F.explode(F.array_distinct("datasources.dataSourceId")).alias("dataset_id"))
             .join(granted.select(*dataset), dataset, "left_semi")
             .select(*dataset, F.explode("viewers").alias("user_id"))
             .groupBy(*dataset, "user_id").agg(F.count(F.lit(1)).alias("cards")))
    members = group_members.select("instance_id", "group_id", F.col("userId").alias("user_id")).distinct()
    via = (views.select(*dataset, "user_id").join(members, ["instance_id", "user_id"])
           .join(granted.select(*dataset, F.explode("groupIds").alias("group_id")), [*dataset, "group_id"], "left_semi")
           .select(*dataset, "user_id"))
    reached = granted.select(*dataset, F.explode("userIds").alias("user_id")).unionByName(via)
    people = users.where(visible()).select("instance_id", F.col("id").alias("user_id"), F.col("displayName").alias("user_displayName"))
    return (views.join(reached, [*dataset, "user_id"], "left_anti").join(people, ["instance_id", "user_id"])
            .select(*dataset, "user_id", "user_displayName", "cards"))


# --- jobs over a snapshot folder -------------------------------------------------------

def run_group_policy_reach(spark: SparkSession, root: str) -> DataFrame:
    s = Snapshot(spark, root)
    return group_policy_reach(s.policies, s.group_members, s.users, s.usable_instances)


def run_card_viewers_without_policy(spark: SparkSession, root: str) -> DataFrame:
    s = Snapshot(spark, root)
    return card_viewers_without_policy(s.cards, s.policies, s.group_members, s.users, s.usable_instances)


# --- the same results in SQL, used to test the reports above -----------------------------

GROUP_POLICY_REACH_SQL = """
WITH granted AS (
  SELECT p.instance_id, p.filterGroupId AS policy, unnest(p.groupIds) AS group_id
  FROM policies p JOIN instances i ON i.instance_id = p.instance_id AND i.fetch_ok)
SELECT g.instance_id, g.group_id, min(m.groupName) AS groupName, list_sort(list_distinct(list(g.policy))) AS policies,
       count(DISTINCT u.id) AS visible_members
FROM granted g LEFT JOIN group_members m ON m.instance_id = g.instance_id AND m.group_id = g.group_id
LEFT JOIN users u ON u.instance_id = m.instance_id AND u.id = m.userId AND u.deleted IS NOT TRUE AND u.support IS NOT TRUE
WHERE g.group_id IS NOT NULL GROUP BY g.instance_id, g.group_id
"""

CARD_VIEWERS_WITHOUT_POLICY_SQL = """
WITH seen AS (
  SELECT DISTINCT c.instance_id, c.id, d.dataSourceId AS dataset_id, user_id
  FROM (SELECT instance_id, id, unnest(datasources) AS d, resourceAccess.userIds AS ids FROM cards) c,
       unnest(c.ids) AS v(user_id)),
reached AS (
  SELECT instance_id, dataset_id, unnest(userIds) AS user_id FROM policies
  UNION
  SELECT p.instance_id, p.dataset_id, m.userId
  FROM (SELECT instance_id, dataset_id, unnest(groupIds) AS group_id FROM policies) p
  JOIN group_members m ON m.instance_id = p.instance_id AND m.group_id = p.group_id)
SELECT s.instance_id, s.dataset_id, s.user_id, u.displayName AS user_displayName, count(*) AS cards
FROM seen s JOIN instances i ON i.instance_id = s.instance_id AND i.fetch_ok
JOIN users u ON u.instance_id = s.instance_id AND u.id = s.user_id AND u.deleted IS NOT TRUE AND u.support IS NOT TRUE
WHERE EXISTS (SELECT 1 FROM policies p WHERE p.instance_id = s.instance_id AND p.dataset_id = s.dataset_id)
  AND NOT EXISTS (SELECT 1 FROM reached r WHERE r.instance_id = s.instance_id AND r.dataset_id = s.dataset_id AND r.user_id = s.user_id)
GROUP BY ALL
"""
