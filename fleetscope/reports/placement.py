"""Where cards appear and what feeds them: dashboards, and cards behind failed dataflows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.functions.columns import from_epoch_millis, is_true
from fleetscope.operators.relational import with_instance
from fleetscope.reports.runs import distinct_runs
from fleetscope.sources.snapshot import Snapshot


def dashboard_usage(cards: DataFrame, usable: DataFrame) -> DataFrame:
    """Cards, pages, source datasets and views of each dashboard that shows a card.

    Each card states facts about its dashboards (a card, a page, a source, a name), and equal facts
    count once.  So no nested list multiplies another, and one aggregation reads the cards once.
    """
    pages = F.filter("adminAllPages", lambda p: p["parentPageId"] != 0)
    shown = with_instance(cards.where(F.col("subscriptions").isNotNull()), usable).select(
        "instance_id", "id", "viewInfo.totalViewCount", "datasources", pages.alias("pages"))

    def fact(dashboard, kind: str, value, views=None):
        return F.struct(dashboard.alias("dashboard_id"), F.lit(kind).alias("kind"), value.cast("string").alias("value"),
                        (F.lit(None) if views is None else views).cast("bigint").alias("views"))

    boards = F.array_distinct("pages.parentPageId")
    sources = F.array_distinct("datasources.dataSourceId")
    facts = F.concat(
        F.transform(boards, lambda b: fact(b, "card", F.col("id"), F.col("totalViewCount"))),
        F.transform("pages", lambda p: fact(p["parentPageId"], "page", p["pageId"])),
        F.transform("pages", lambda p: fact(p["parentPageId"], "name", p["parentPageTitle"])),
        F.coalesce(F.flatten(F.transform(boards, lambda b: F.transform(sources, lambda s: fact(b, "dataset", s)))),
                   F.array().cast("array<struct<dashboard_id:bigint,kind:string,value:string,views:bigint>>")))
    once = (shown.select("instance_id", F.inline(facts)).where(F.col("value").isNotNull())
            .groupBy("instance_id", "dashboard_id", "kind", "value").agg(F.max("views").alias("views")))
    return once.groupBy("instance_id", "dashboard_id").agg(
        F.min(F.when(F.col("kind") == "name", F.col("value"))).alias("dashboard_name"),
        *[F.count_if(F.col("kind") == kind).alias(f"{kind}s") for kind in ("page", "card", "dataset")],
        F.coalesce(F.sum("views"), F.lit(0)).alias("viewCount"))


def reports_behind_failed_flows(executions: DataFrame, details: DataFrame, cards: DataFrame, usable: DataFrame) -> DataFrame:
    """Cards that use a dataset of a dataflow whose latest run failed, with its last success.

    The failure is followed from the run to the flow, its output datasets and their cards.  The
    run feed is first reduced to the failed flows, so the joins start from those few.
    """
    runs = distinct_runs(with_instance(executions, usable), "dataflow_id", "state", "failed", "lastUpdated")
    succeeded = (F.upper("state") == "SUCCESS") & ~is_true("failed")
    flows = runs.groupBy("instance_id", "dataflow_id").agg(
        F.max(F.struct("lastUpdated", "execution_id", "failed")).alias("latest"),
        F.max(F.when(succeeded, F.col("lastUpdated"))).alias("last_success")).where(F.col("latest.failed"))
    outputs = details.select("instance_id", F.col("id").alias("dataflow_id"),
                             F.explode(F.array_distinct("outputs.dataSourceId")).alias("dataset_id"))
    uses = cards.select("instance_id", F.col("id").alias("card_id"), "title", F.col("viewInfo.totalViewCount").alias("viewCount"),
                        F.explode(F.array_distinct("datasources.dataSourceId")).alias("dataset_id"))
    return (flows.join(outputs, ["instance_id", "dataflow_id"]).join(uses, ["instance_id", "dataset_id"])
            .select("instance_id", "dataflow_id", "dataset_id", "card_id", "title", "viewCount",
                    from_epoch_millis("latest.lastUpdated").alias("failed_at"), from_epoch_millis("last_success").alias("last_success")))


# --- jobs over a snapshot folder -------------------------------------------------------

def run_dashboard_usage(spark: SparkSession, root: str) -> DataFrame:
    s = Snapshot(spark, root)
    return dashboard_usage(s.cards, s.usable_instances)


def run_reports_behind_failed_flows(spark: SparkSession, root: str) -> DataFrame:
    s = Snapshot(spark, root)
    return reports_behind_failed_flows(s.executions, s.dataflow_details, s.cards, s.usable_instances)


# --- the same results in SQL, used to test the reports above -----------------------------

DASHBOARD_USAGE_SQL = """
WITH shown AS (
  SELECT c.instance_id, c.id, c.adminAllPages AS pages, c.datasources AS sources, coalesce(c.viewInfo.totalViewCount, 0) AS views
  FROM cards c JOIN instances i ON i.instance_id = c.instance_id AND i.fetch_ok WHERE c.subscriptions IS NOT NULL),
placed AS (SELECT instance_id, id, views, sources, unnest(pages) AS p FROM shown),
boards AS (SELECT *, p.parentPageId AS dashboard_id FROM placed WHERE p.parentPageId <> 0),
totals AS (
  SELECT instance_id, dashboard_id, count(*) AS cards, sum(views) AS views
  FROM (SELECT DISTINCT instance_id, dashboard_id, id, views FROM boards) GROUP BY ALL),
used AS (
  SELECT instance_id, dashboard_id, count(DISTINCT s.dataSourceId) AS datasets
  FROM (SELECT instance_id, dashboard_id, unnest(sources) AS s FROM boards) GROUP BY ALL)
SELECT b.instance_id, b.dashboard_id, min(b.p.parentPageTitle) AS dashboard_name, count(DISTINCT b.p.pageId) AS pages,
       any_value(t.cards) AS cards, coalesce(any_value(u.datasets), 0) AS datasets, CAST(any_value(t.views) AS BIGINT) AS viewCount
FROM boards b JOIN totals t USING (instance_id, dashboard_id) LEFT JOIN used u USING (instance_id, dashboard_id)
GROUP BY b.instance_id, b.dashboard_id
"""

REPORTS_BEHIND_FAILED_FLOWS_SQL = """
WITH runs AS (
  SELECT e.* FROM executions e JOIN instances i ON i.instance_id = e.instance_id AND i.fetch_ok
  QUALIFY row_number() OVER (PARTITION BY e.instance_id, e.execution_id ORDER BY e.received_at) = 1),
latest AS (
  SELECT * FROM runs
  QUALIFY row_number() OVER (PARTITION BY instance_id, dataflow_id ORDER BY lastUpdated DESC, execution_id DESC) = 1),
success AS (
  SELECT instance_id, dataflow_id, max(lastUpdated) AS at FROM runs
  WHERE upper(state) = 'SUCCESS' AND failed IS NOT TRUE GROUP BY ALL),
outs AS (SELECT DISTINCT instance_id, id, o.dataSourceId AS ds FROM (SELECT instance_id, id, unnest(outputs) AS o FROM dataflow_details)),
uses AS (SELECT DISTINCT instance_id, id, title, views, s.dataSourceId AS ds
  FROM (SELECT instance_id, id, title, viewInfo.totalViewCount AS views, unnest(datasources) AS s FROM cards))
SELECT l.instance_id, l.dataflow_id, o.ds AS dataset_id, u.id AS card_id, u.title, u.views AS viewCount,
       make_timestamp(l.lastUpdated * 1000) AS failed_at, make_timestamp(s.at * 1000) AS last_success
FROM latest l JOIN outs o ON o.instance_id = l.instance_id AND o.id = l.dataflow_id
JOIN uses u ON u.instance_id = o.instance_id AND u.ds = o.ds
LEFT JOIN success s ON s.instance_id = l.instance_id AND s.dataflow_id = l.dataflow_id
WHERE l.failed
"""
