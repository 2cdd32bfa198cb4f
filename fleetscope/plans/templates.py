"""Exported card and dataflow definitions: their bindings and per-tenant renderings.

Every template is rendered for every target tenant.  Templates are a small exported
set, so the template side is broadcast after its size is measured (a larger set stays a
distributed cartesian join) and the target list streams past it.  Each rendering
starts from the original document, never from another target's rendering.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.functions.columns import keyword_match
from fleetscope.functions.json_text import (
    first_value_of_key, occurrences, replace_text, set_top_level, top_level)
from fleetscope.operators.relational import broadcast_if_small
from fleetscope.reports.dataflows import MEMBER_OUTPUT_KEYWORDS, dataflow_outputs
from fleetscope.sources.snapshot import Snapshot

PLAN_WITH_NAME = ["instance_id", "json_name", "action", "target_id", "payload", "status"]


def template_bindings(templates: DataFrame) -> DataFrame:
    source = first_value_of_key("document")
    return templates.select(
        "json_name", "kind", top_level("document", "cardId").try_cast("bigint").alias("card_id"),
        top_level("document", "urn").alias("urn"), source.alias("data_source_id"),
        F.coalesce(occurrences("document", source), F.lit(0)).alias("occurrences"))


def member_dataset_per_instance(details: DataFrame,
                                keywords: Sequence[str] = MEMBER_OUTPUT_KEYWORDS) -> DataFrame:
    """Each instance's member dataset: the first matching output of its lowest-id flow."""
    outputs = dataflow_outputs(details).where(
        keyword_match("dataSourceName", keywords, ()) & F.col("dataSourceId").isNotNull())
    return outputs.groupBy("instance_id").agg(
        F.min(F.struct("id", "position", "dataSourceId")).alias("_t")).select(
        "instance_id", F.col("_t.dataSourceId").alias("target_dataset_id"))


def plan_card_publication(templates: DataFrame, usable: DataFrame, details: DataFrame,
                          dataset_ids: Mapping[str, str] | None = None) -> DataFrame:
    """Each card definition for every tenant with a publishing page, bound to its member dataset.

    ``dataset_ids`` names another dataset for some instances.
    """
    chosen = usable.sparkSession.createDataFrame(list((dataset_ids or {}).items()), "instance_id string, _chosen string")
    cards = broadcast_if_small(template_bindings(templates).where(F.col("kind") == "card")
                               .join(templates.select("json_name", "document"), "json_name"))
    targets = (usable.where(F.col("publish_page_id").isNotNull())
               .select("instance_id", "publish_page_id", "publish_card_id")
               .join(member_dataset_per_instance(details), "instance_id", "left")
               .join(chosen, "instance_id", "left")
               .withColumn("target_dataset_id", F.coalesce("_chosen", "target_dataset_id")))
    pairs = targets.crossJoin(cards)
    card_id = F.coalesce("publish_card_id", F.lit(0)).cast("bigint")
    with_ids = set_top_level("document", cardId=card_id, urn=card_id.cast("string"))
    missing = F.col("data_source_id").isNotNull() & F.col("target_dataset_id").isNull()
    payload = F.when(~missing, replace_text(with_ids, "data_source_id", "target_dataset_id"))
    return pairs.select(
        "instance_id", "json_name", F.lit("publish_card").alias("action"),
        F.col("publish_page_id").cast("string").alias("target_id"), payload.alias("payload"),
        F.when(missing, "not_found").otherwise("planned").alias("status"))


def plan_dataflow_copies(templates: DataFrame, instances: DataFrame, usable: DataFrame) -> DataFrame:
    """Each dataflow definition for every other usable tenant, organisation prefix swapped."""
    prefixes = instances.select(F.col("instance_id").alias("source_instance_id"),
                                F.col("org_prefix").alias("_source_prefix"))
    flows = broadcast_if_small(templates.where(F.col("kind") == "dataflow")
                               .join(prefixes, "source_instance_id", "left"))
    targets = usable.select("instance_id", F.col("org_prefix").alias("_target_prefix"))
    pairs = targets.crossJoin(flows).where(F.col("instance_id") != F.col("source_instance_id"))
    return pairs.select(
        "instance_id", "json_name", F.lit("copy_dataflow").alias("action"),
        F.col("json_name").alias("target_id"),
        F.replace("document", "_source_prefix", "_target_prefix").alias("payload"),
        F.lit("planned").alias("status"))


# --- jobs over a snapshot folder -------------------------------------------------------

def run_template_bindings(spark: SparkSession, root: str) -> DataFrame:
    return template_bindings(Snapshot(spark, root).templates)


def run_plan_card_publication(spark: SparkSession, root: str) -> DataFrame:
    s = Snapshot(spark, root)
    return plan_card_publication(s.templates, s.usable_instances, s.dataflow_details)


def run_plan_dataflow_copies(spark: SparkSession, root: str) -> DataFrame:
    s = Snapshot(spark, root)
    return plan_dataflow_copies(s.templates, s.instances, s.usable_instances)


# --- the same results in SQL, used to test the plans above -------------------------------

_FIRST_SOURCE = r"""NULLIF(regexp_extract(document, '"dataSourceId"\s*:\s*"((?:[^"\\]|\\.)*)"', 1), '')"""

TEMPLATE_BINDINGS_SQL = f"""
WITH t AS (SELECT *, {_FIRST_SOURCE} AS src FROM templates)
SELECT json_name, kind, TRY_CAST(json_extract(document, '$.cardId') AS BIGINT) AS card_id,
       json_extract_string(document, '$.urn') AS urn, src AS data_source_id,
       CAST(CASE WHEN src IS NULL OR src = '' THEN 0
                 ELSE (length(document) - length(replace(document, src, ''))) // length(src)
            END AS INTEGER) AS occurrences
FROM t
"""

PLAN_CARD_PUBLICATION_SQL = f"""
WITH outs AS (
  SELECT d.instance_id, d.id, o.pos, o.item.dataSourceId AS ds
  FROM dataflow_details d,
       unnest(list_transform(d.outputs, lambda x, i: {{'item': x, 'pos': i}})) AS t(o)
  WHERE contains(lower(o.item.dataSourceName), 'members')
    AND contains(lower(o.item.dataSourceName), '[m][1]') AND o.item.dataSourceId IS NOT NULL),
target AS (SELECT instance_id, arg_min(ds, (id, pos)) AS ds FROM outs GROUP BY instance_id),
cards AS (SELECT *, {_FIRST_SOURCE} AS src FROM templates WHERE kind = 'card')
SELECT i.instance_id, c.json_name, 'publish_card' AS action,
       CAST(i.publish_page_id AS VARCHAR) AS target_id,
       CASE WHEN c.src IS NOT NULL AND t.ds IS NULL THEN NULL
            ELSE replace(CAST(json_merge_patch(c.document,
                   json_object('cardId', coalesce(i.publish_card_id, 0),
                               'urn', CAST(coalesce(i.publish_card_id, 0) AS VARCHAR)))
                   AS VARCHAR), coalesce(c.src, chr(0)), coalesce(t.ds, chr(0))) END AS payload,
       CASE WHEN c.src IS NOT NULL AND t.ds IS NULL THEN 'not_found' ELSE 'planned' END AS status
FROM instances i CROSS JOIN cards c
LEFT JOIN target t ON t.instance_id = i.instance_id
WHERE i.fetch_ok AND i.publish_page_id IS NOT NULL
"""

PLAN_DATAFLOW_COPIES_SQL = """
SELECT t.instance_id, f.json_name, 'copy_dataflow' AS action, f.json_name AS target_id,
       replace(f.document, s.org_prefix, t.org_prefix) AS payload, 'planned' AS status
FROM templates f
LEFT JOIN instances s ON s.instance_id = f.source_instance_id
JOIN instances t ON t.fetch_ok AND t.instance_id <> f.source_instance_id
WHERE f.kind = 'dataflow'
"""
