"""Who owns the datasets, dataflows and cards: hand-overs and orphans."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.functions.columns import is_true
from fleetscope.operators.relational import with_instance
from fleetscope.plans.users import plan_user_removals
from fleetscope.reports.dataflows import latest_dataflows
from fleetscope.sources.snapshot import Snapshot

OWNER = "USER"


def card_owners(owners: Column) -> Column:
    """The owners of a card, an array of `id` and `type`; null unless the text is a JSON array of objects.

    Ids are text however they are written.
    """
    parsed = F.from_json(owners, "array<struct<id:string,type:string>>")
    return F.when(F.json_array_length(owners).isNotNull(), parsed)


def asset_owners(datasets: DataFrame, dataflows: DataFrame, cards: DataFrame) -> DataFrame:
    """Every user that owns an asset: `instance_id`, `owner_id`, `asset_kind`, `asset_id`, `asset_name`.

    Owner and asset ids are text, as the listings mix text and numbers.  Groups are left out,
    and so are owners without an id.  A flow belongs to the owner of its latest record.
    """
    def owned(rows: DataFrame, kind: str, owner: str, asset: str, name: str) -> DataFrame:
        return rows.select("instance_id", F.col(owner).alias("owner_id"), F.lit(kind).alias("asset_kind"),
                           F.col(asset).cast("string").alias("asset_id"), F.col(name).alias("asset_name"))

    flows = latest_dataflows(dataflows.select("instance_id", "databaseId", "fetched_at", "name", "ownedById", "ownedByType"))
    people = F.array_distinct(F.filter(card_owners(F.col("owners")), lambda o: o["type"] == OWNER)["id"])
    kinds = [owned(datasets.where(F.col("owner.type") == OWNER), "dataset", "owner.id", "id", "name"),
             owned(flows.where(F.col("ownedByType") == OWNER), "dataflow", "ownedById", "databaseId", "name"),
             owned(cards.select("instance_id", "id", "title", F.explode(people).alias("owner")), "card", "owner", "id", "title")]
    return kinds[0].unionByName(kinds[1]).unionByName(kinds[2]).where(F.col("owner_id").isNotNull())


def user_removal_handover(removals: DataFrame, owners: DataFrame) -> DataFrame:
    """What the users own whom the removal plan deletes, one row per user and asset."""
    leaving = removals.where(F.col("status") == "planned").select("instance_id", F.col("target_id").alias("owner_id")).distinct()
    return owners.join(leaving, ["instance_id", "owner_id"]).select(
        "instance_id", F.col("owner_id").cast("bigint").alias("user_id"), "asset_kind", "asset_id", "asset_name")


def card_owner_orphans(cards: DataFrame, users: DataFrame, usable: DataFrame) -> DataFrame:
    """Cards of which every owner is a user that is unknown in the instance or deleted.

    Only owners of cards that no group owns are looked up.  Support accounts can own cards.
    """
    owners = cards.select("instance_id", F.col("id").alias("card_id"), "title", card_owners(F.col("owners")).alias("owners"))
    personal = owners.where(~F.exists("owners", lambda o: o.isNull() | ~o["type"].eqNullSafe(OWNER)))
    named = with_instance(personal, usable).select("instance_id", "card_id", "title", F.explode("owners.id").alias("owner_id"))
    known = users.select("instance_id", F.col("id").cast("string").alias("owner_id"), is_true("deleted").alias("gone"))
    return (named.join(known, ["instance_id", "owner_id"], "left")
            .groupBy("instance_id", "card_id", "title")
            .agg(F.count_if(F.col("gone").isNull()).alias("unknown_owners"), F.count_if("gone").alias("deleted_owners"),
                 F.count_if(~F.col("gone")).alias("_present"))
            .where("_present = 0").drop("_present"))


# --- jobs over a snapshot folder -------------------------------------------------------

def run_user_removal_handover(spark: SparkSession, root: str) -> DataFrame:
    s = Snapshot(spark, root)
    removals = plan_user_removals(s.user_requests, s.users, s.usable_instances)
    return user_removal_handover(removals, asset_owners(s.datasets, s.dataflows, s.cards))


def run_card_owner_orphans(spark: SparkSession, root: str) -> DataFrame:
    s = Snapshot(spark, root)
    return card_owner_orphans(s.cards, s.users, s.usable_instances)


# --- the same results in SQL, used to test the reports above -----------------------------

_CARD_OWNERS = """
SELECT instance_id, id, title, json_extract_string(o, '$.id') AS owner_id, json_extract_string(o, '$.type') AS type
FROM (SELECT *, unnest(CAST(json_extract(owners, '$[*]') AS JSON[])) AS o FROM cards WHERE json_type(owners) = 'ARRAY')
"""

USER_REMOVAL_HANDOVER_SQL = f"""
WITH asked AS (
  SELECT DISTINCT i.instance_id, lower(trim(r.email, ' ')) AS email
  FROM user_requests r JOIN instances i ON i.fetch_ok AND (r.instance_id IS NULL OR r.instance_id = i.instance_id)
  WHERE r.action = 'remove_user' AND trim(r.email, ' ') <> ''),
leaving AS (
  SELECT a.instance_id, min(u.id) AS user_id
  FROM asked a JOIN users u ON u.instance_id = a.instance_id AND lower(trim(u.emailAddress, ' ')) = a.email
  WHERE u.deleted IS NOT TRUE GROUP BY a.instance_id, a.email HAVING count(*) = 1),
flows AS (SELECT * FROM dataflows QUALIFY row_number() OVER (PARTITION BY instance_id, databaseId ORDER BY fetched_at DESC) = 1),
owned AS (
  SELECT instance_id, owner.id AS owner_id, 'dataset' AS kind, id AS asset_id, name FROM datasets WHERE owner.type = 'USER'
  UNION ALL
  SELECT instance_id, ownedById, 'dataflow', CAST(databaseId AS VARCHAR), name FROM flows WHERE ownedByType = 'USER'
  UNION ALL
  SELECT DISTINCT instance_id, owner_id, 'card', CAST(id AS VARCHAR), title FROM ({_CARD_OWNERS}) WHERE type = 'USER')
SELECT l.instance_id, l.user_id, o.kind AS asset_kind, o.asset_id, o.name AS asset_name
FROM leaving l JOIN owned o ON o.instance_id = l.instance_id AND o.owner_id = CAST(l.user_id AS VARCHAR)
"""

CARD_OWNER_ORPHANS_SQL = f"""
SELECT c.instance_id, c.id AS card_id, c.title,
       count(*) FILTER (u.id IS NULL) AS unknown_owners, count(*) FILTER (u.deleted) AS deleted_owners
FROM ({_CARD_OWNERS}) c JOIN instances i ON i.instance_id = c.instance_id AND i.fetch_ok
LEFT JOIN users u ON u.instance_id = c.instance_id AND CAST(u.id AS VARCHAR) = c.owner_id AND c.type = 'USER'
GROUP BY ALL HAVING count(*) FILTER (c.type IS DISTINCT FROM 'USER' OR (u.id IS NOT NULL AND u.deleted IS NOT TRUE)) = 0
"""
