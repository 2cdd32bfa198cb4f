"""Dataset and card audits of every usable instance."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.functions.columns import (
    blank_if_null, from_epoch_millis, from_epoch_seconds, is_true, json_array_text, keyword_match,
    wildcard_match)
from fleetscope.functions.timefmt import DAY_MS, as_datetime, as_millis
from fleetscope.operators.relational import top_k_per_group, with_instance
from fleetscope.sources.snapshot import Snapshot

EMPTY_DATASET_COLUMNS = ["id", "datasetName", "owner_id", "owner_name", "owner_type", "rowCount",
                         "client", "instance_id", "lastUpdated"]
EXTERNAL_DATASET_COLUMNS = ["id", "datasetName", "dataProviderType", "transportType", "owner_id",
                            "owner_name", "owner_type", "rowCount", "client", "instance_id",
                            "lastUpdated"]

# Provider facets of datasets the service itself produces; everything else came from outside.
INTERNAL_PROVIDERS = ("API", "DataFlow", "UsageStats", "Google BigQuery Service", "MySQL",
                      "MySQL SSH")


def _dataset_report(datasets: DataFrame, usable: DataFrame, columns: Sequence[str]) -> DataFrame:
    return with_instance(datasets, usable, "client").select(
        "id", F.col("name").alias("datasetName"), "dataProviderType", "transportType",
        blank_if_null("owner.id").alias("owner_id"), blank_if_null("owner.name").alias("owner_name"),
        blank_if_null("owner.type").alias("owner_type"), "rowCount", "client", "instance_id",
        from_epoch_millis("lastUpdated").alias("lastUpdated"),
    ).select(*columns)


def empty_datasets(datasets: DataFrame, usable: DataFrame) -> DataFrame:
    """Datasets holding exactly zero rows (an unknown row count is not zero)."""
    return _dataset_report(datasets.where(F.col("rowCount") == 0), usable, EMPTY_DATASET_COLUMNS)


def external_datasets(datasets: DataFrame, usable: DataFrame,
                      excluded: Sequence[str] = INTERNAL_PROVIDERS) -> DataFrame:
    """Datasets whose provider is not an internal one (exact match; NULL provider kept)."""
    kept = datasets.where(~F.coalesce(F.col("provider_name").isin(list(excluded)), F.lit(False)))
    return _dataset_report(kept, usable, EXTERNAL_DATASET_COLUMNS)


def buffered_dataset_sizes(datasets: DataFrame, usable: DataFrame, query: str = "Buffered",
                           limit: int | None = None) -> DataFrame:
    """Row and column counts of datasets matching ``*query*``; with a limit, only the
    newest ``limit`` matches per instance.  Unnamed datasets are dropped after the limit."""
    matches = with_instance(datasets.where(wildcard_match("name", query)), usable)
    if limit is not None:
        matches = top_k_per_group(matches, ["instance_id"],
                                  [F.col("create_date").desc(), F.col("id").asc()], limit)
    return (matches.where(F.col("name").isNotNull() & (F.col("name") != ""))
            .select("instance_id", "name", "rowCount", "columnCount", "id"))


def warehouse_totals(datasets: DataFrame, usable: DataFrame) -> DataFrame:
    """Dataset count and total rows per usable instance, 0 for instances without datasets."""
    totals = datasets.groupBy("instance_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.coalesce("rowCount", F.lit(0))).alias("rows"))
    return usable.join(totals, "instance_id", "left").select(
        "instance_id", "client",
        F.coalesce("n", F.lit(0)).cast("bigint").alias("dataSetCount"),
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("dataSetRowCount"))


def stamped_totals(datasets: DataFrame, usable: DataFrame,
                   as_of: datetime | str | None = None) -> DataFrame:
    """This run's totals stamped with its as-of time, ready to merge into the history."""
    stamp = F.lit(as_datetime(as_of)).cast("timestamp").alias("as_of")
    return warehouse_totals(datasets, usable).select(stamp, "*")


def merge_totals_history(history: DataFrame | None, run: DataFrame) -> DataFrame:
    """Earlier runs of other as-of times plus this run's rows (a rerun replaces itself)."""
    if history is None:
        return run
    stamps = run.select("as_of").distinct()
    return history.join(stamps, "as_of", "left_anti").unionByName(run)


def update_totals_history(path: str, datasets: DataFrame, usable: DataFrame,
                          as_of: datetime | str | None = None) -> None:
    """Write this run's totals into the history, replacing only rows of the same as-of."""
    from fleetscope.sources.tables import replace_run

    replace_run(path, stamped_totals(datasets, usable, as_of))


def search_datasets_by_name(datasets: DataFrame, usable: DataFrame,
                            query: str = "Members [M][1]") -> DataFrame:
    return with_instance(datasets.where(wildcard_match("name", query)), usable).select(
        "instance_id", "id", "name", from_epoch_millis("lastUpdated").alias("lastUpdated"))


def recently_updated_datasets(datasets: DataFrame, usable: DataFrame,
                              as_of: datetime | str | None = None, days: int = 1) -> DataFrame:
    end = as_millis(as_of)
    recent = datasets.where(F.col("lastUpdated").between(end - days * DAY_MS, end))
    return with_instance(recent, usable).select(
        "instance_id", "id", "name", from_epoch_millis("lastUpdated").alias("lastUpdated"))


def newest_datasets_per_instance(datasets: DataFrame, usable: DataFrame, k: int = 30) -> DataFrame:
    """The service's default listing: newest first, id as tie-break, first k per instance."""
    ranked = top_k_per_group(with_instance(datasets, usable), ["instance_id"],
                             [F.col("create_date").desc(), F.col("id").asc()], k)
    return ranked.select("instance_id", "position", "id", "name",
                         from_epoch_millis("create_date").alias("create_date"))


def datasets_by_keywords(datasets: DataFrame, usable: DataFrame,
                         include: Sequence[str] = ("members", "[m][1]"),
                         exclude: Sequence[str] = ("backup",)) -> DataFrame:
    return with_instance(datasets.where(keyword_match("name", include, exclude)), usable).select(
        "instance_id", "id", "name")


def unowned_datasets(datasets: DataFrame, users: DataFrame, usable: DataFrame) -> DataFrame:
    """Datasets with no owner, or owned by a user id that no user of the instance has."""
    rows = with_instance(datasets, usable)
    owner_ids = users.select("instance_id", F.col("id").cast("string").alias("_owner"),
                             F.lit(True).alias("_known"))
    checked = rows.join(owner_ids, (rows.instance_id == owner_ids.instance_id)
                        & (rows.owner.id == owner_ids._owner), "left").drop(owner_ids.instance_id)
    no_owner = F.col("owner").isNull() | F.col("owner.id").isNull() | (F.col("owner.id") == "")
    unknown = (F.col("owner.type") == "USER") & F.col("_known").isNull()
    reason = F.when(no_owner, "no_owner").when(unknown, "unknown_user")
    return (checked.select("instance_id", "id", "name", F.col("owner.id").alias("owner_id"),
                           reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def _card_sources(cards: DataFrame) -> DataFrame:
    """Distinct (instance, dataset id, card id) triples of cards' data sources."""
    return (cards.select("instance_id", F.col("id").alias("card_id"),
                         F.explode("datasources.dataSourceId").alias("dataset_id"))
            .where(F.col("dataset_id").isNotNull()).distinct())


def dataset_card_counts(datasets: DataFrame, cards: DataFrame) -> DataFrame:
    """The card count each dataset reports against the cards that really use it."""
    using = _card_sources(cards).groupBy("instance_id", "dataset_id").agg(
        F.count(F.lit(1)).alias("cards_using"))
    joined = datasets.select("instance_id", "id", "card_count").join(
        using.withColumnRenamed("dataset_id", "id"), ["instance_id", "id"], "left")
    cards_using = F.coalesce("cards_using", F.lit(0)).cast("bigint")
    return joined.select("instance_id", "id", "card_count", cards_using.alias("cards_using"),
                         (F.col("card_count") == cards_using).alias("matches"))


CARD_USAGE_COLUMNS = ["access", "card_id", "card_title", "created_at", "creator", "dashboard_id",
                      "dashboard_name", "dataset_id", "dataset_name", "instance_id", "owners",
                      "page_id", "page_name", "user_count", "viewCount", "pair_dataset_id"]


def card_usage(cards: DataFrame, datasets: DataFrame, users: DataFrame,
               usable: DataFrame) -> DataFrame:
    """One row per (dataset, card) pair: usage, creator, owners, access and placement.

    Each card is first reduced to the fields of the report and joined to its creator; only then it
    is paired with its data sources.  Popular datasets are handled by AQE's skew-join split.
    """
    page, source = F.get(F.col("adminAllPages"), 0), F.get(F.col("datasources"), 0)["dataSourceId"]
    subscribed, blank = F.col("subscriptions").isNotNull(), F.lit("")
    creators = users.select("instance_id", F.col("id").alias("creatorId"),
                            F.col("displayName").alias("creator"))
    user_count = users.groupBy("instance_id").agg(F.count(F.lit(1)).alias("_users"))
    shown = with_instance(cards, usable).select(
        "instance_id", "creatorId", F.col("id").alias("card_id"), F.col("title").alias("card_title"),
        json_array_text("resourceAccess.userIds").alias("access"),
        from_epoch_seconds("created").alias("created_at"), "owners", subscribed.alias("_subscribed"),
        F.when(subscribed, F.nullif(page["parentPageId"], F.lit(0))).alias("dashboard_id"),
        F.when(subscribed, page["parentPageTitle"]).otherwise(blank).alias("dashboard_name"),
        F.when(subscribed, F.nullif(page["pageId"], F.lit(0))).alias("page_id"),
        F.when(subscribed, page["title"]).otherwise(blank).alias("page_name"),
        F.col("viewInfo.totalViewCount").alias("viewCount"), source.alias("_first_source"),
        F.array_distinct("datasources.dataSourceId").alias("_sources"))
    names = datasets.select("instance_id", F.col("id").alias("_first_source"), F.col("name").alias("_first_name"))
    known = datasets.select("instance_id", F.col("id").alias("pair_dataset_id"))
    pairs = (shown.join(creators, ["instance_id", "creatorId"], "left")
             .join(user_count, "instance_id", "left")
             .join(names, ["instance_id", "_first_source"], "left")
             .withColumn("pair_dataset_id", F.explode("_sources"))
             .join(known, ["instance_id", "pair_dataset_id"]))
    return pairs.select(
        "access", "card_id", "card_title", "created_at", "creator", "dashboard_id", "dashboard_name",
        F.when(F.col("_subscribed"), F.col("_first_source")).otherwise(blank).alias("dataset_id"),
        F.when(F.col("_subscribed"), F.col("_first_name")).otherwise(blank).alias("dataset_name"),
        "instance_id", "owners", "page_id", "page_name",
        F.coalesce("_users", F.lit(0)).cast("bigint").alias("user_count"), "viewCount", "pair_dataset_id")


def cards_never_viewed(cards: DataFrame, users: DataFrame, usable: DataFrame) -> DataFrame:
    unseen = with_instance(cards.where(F.col("viewInfo.totalViewCount") == 0), usable)
    creators = users.select("instance_id", F.col("id").alias("creatorId"),
                            F.col("displayName").alias("creator"))
    return unseen.join(creators, ["instance_id", "creatorId"], "left").select(
        "instance_id", F.col("id").alias("card_id"), "title",
        from_epoch_seconds("created").alias("created_at"), "creator",
        F.coalesce(F.size("datasources"), F.lit(0)).cast("int").alias("sources"))


def unmigrated_hosts(instances: DataFrame) -> DataFrame:
    """Hosts of every region still on the old interface, whether or not the fetch worked."""
    return (instances.where(~F.col("migrated"))
            .select("host_name", F.col("host_region").alias("region")).distinct())


# Tables checked for rows of instances that no report may read.
QUARANTINED_TABLES = ("datasets", "dataflows", "users", "cards", "policies", "member_rows",
                      "executions")


def unusable_rows(table: DataFrame, instances: DataFrame) -> DataFrame:
    """Rows of a snapshot table whose instance failed to fetch or is not in the control table."""
    status = instances.select("instance_id", F.col("fetch_ok").alias("_fetch_ok"))
    return (table.join(status, "instance_id", "left")
            .where(~F.coalesce("_fetch_ok", F.lit(False))))


def write_quarantine(tables: dict[str, DataFrame], instances: DataFrame, path: str) -> None:
    """Copy the excluded rows of each table to ``<path>/<table>``."""
    for name, table in tables.items():
        (unusable_rows(table, instances).drop("_fetch_ok")
         .write.mode("overwrite").parquet(f"{path}/{name}"))


def quarantine_counts(tables: dict[str, DataFrame], instances: DataFrame) -> DataFrame:
    """Per table and instance, how many rows are excluded and why."""
    parts = []
    for name, table in tables.items():
        bad = unusable_rows(table.select("instance_id"), instances)
        parts.append(bad.groupBy("instance_id").agg(
            F.count(F.lit(1)).alias("rows"),
            F.max(F.col("_fetch_ok").isNotNull()).alias("_known"))
            .select(F.lit(name).alias("table_name"), "instance_id",
                    F.when(F.col("_known"), "fetch_failed").otherwise("unknown_instance")
                    .alias("reason"), "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def dataset_freshness_by_instance(datasets: DataFrame, usable: DataFrame,
                                  as_of: datetime | str | None = None) -> DataFrame:
    """Per usable instance, how many datasets were updated within 1, 7 and 30 days before
    as_of, how many not for more than 90 days, and the latest update."""
    end = as_millis(as_of)
    age = F.lit(end) - F.col("lastUpdated")

    def within(days: int):
        return F.count(F.when((age >= 0) & (age <= days * DAY_MS), 1))

    counts = datasets.groupBy("instance_id").agg(
        F.count(F.lit(1)).alias("n"), within(1).alias("d1"), within(7).alias("d7"),
        within(30).alias("d30"), F.count(F.when(age > 90 * DAY_MS, 1)).alias("old"),
        F.max("lastUpdated").alias("latest"))
    zero = F.lit(0)
    return usable.join(counts, "instance_id", "left").select(
        "instance_id", "client", F.coalesce("n", zero).cast("bigint").alias("datasets"),
        F.coalesce("d1", zero).cast("bigint").alias("updated_1d"),
        F.coalesce("d7", zero).cast("bigint").alias("updated_7d"),
        F.coalesce("d30", zero).cast("bigint").alias("updated_30d"),
        F.coalesce("old", zero).cast("bigint").alias("stale_90d"),
        from_epoch_millis("latest").alias("last_update"))


def cards_without_active_creator(cards: DataFrame, users: DataFrame, usable: DataFrame) -> DataFrame:
    """Cards whose creator is not an active user of the instance, to hand over before a purge.

    reason: 'unknown_creator' (no such user), 'deleted_creator' or 'support_creator'.
    """
    people = users.select("instance_id", F.col("id").alias("creatorId"), F.lit(True).alias("_known"),
                          F.coalesce("deleted", F.lit(False)).alias("_deleted"),
                          F.coalesce("support", F.lit(False)).alias("_support"))
    rows = with_instance(cards, usable).join(people, ["instance_id", "creatorId"], "left")
    reason = (F.when(F.col("_known").isNull(), "unknown_creator")
              .when(F.col("_deleted"), "deleted_creator")
              .when(F.col("_support"), "support_creator"))
    return (rows.select("instance_id", F.col("id").alias("card_id"), "title", "creatorId",
                        F.col("viewInfo.totalViewCount").alias("views"), reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def unprotected_member_datasets(datasets: DataFrame, policies: DataFrame, usable: DataFrame,
                                name: str = "Members [M][1]") -> DataFrame:
    """Member datasets of usable instances that no row-level policy covers."""
    from fleetscope.functions.columns import contains_ignore_case

    members = with_instance(datasets.where(is_true(contains_ignore_case("name", name))), usable,
                            "client")
    covered = policies.select("instance_id", F.col("dataset_id").alias("id")).distinct()
    return members.join(covered, ["instance_id", "id"], "left_anti").select(
        "instance_id", "client", "id", "name", F.col("rowCount"),
        from_epoch_millis("lastUpdated").alias("lastUpdated"))


def duplicate_dataset_names(datasets: DataFrame, usable: DataFrame) -> DataFrame:
    """Datasets of a usable instance whose name, trimmed and ignoring case, another
    dataset of the same instance also has: candidates to merge or rename.

    Copies per name are counted first (a partial aggregate, so a name held by a large
    share of the datasets is reduced in every task) and joined back to the datasets
    of the names held more than once; no window has to hold a whole name group.
    """
    named = with_instance(datasets.where(F.col("name").isNotNull()), usable, "client").withColumn(
        "name_key", F.lower(F.trim("name")))
    repeated = (named.groupBy("instance_id", "name_key").agg(F.count(F.lit(1)).alias("copies"))
                .where(F.col("copies") > 1))
    return named.join(repeated, ["instance_id", "name_key"]).select(
        "instance_id", "client", "name_key", "id", "name", "copies", "rowCount",
        from_epoch_millis("lastUpdated").alias("lastUpdated"))


# --- jobs over a snapshot folder -------------------------------------------------------

def run_duplicate_dataset_names(spark: SparkSession, root: str) -> DataFrame:
    s = Snapshot(spark, root)
    return duplicate_dataset_names(s.datasets, s.usable_instances)


def run_empty_datasets(spark: SparkSession, root: str) -> DataFrame:
    s = Snapshot(spark, root)
    return empty_datasets(s.datasets, s.usable_instances)


def run_external_datasets(spark: SparkSession, root: str) -> DataFrame:
    s = Snapshot(spark, root)
    return external_datasets(s.datasets, s.usable_instances)


def run_buffered_dataset_sizes(spark: SparkSession, root: str) -> DataFrame:
    s = Snapshot(spark, root)
    return buffered_dataset_sizes(s.datasets, s.usable_instances)


def run_warehouse_totals(spark: SparkSession, root: str) -> DataFrame:
    s = Snapshot(spark, root)
    return warehouse_totals(s.datasets, s.usable_instances)


def run_warehouse_totals_history(spark: SparkSession, root: str) -> DataFrame:
    s = Snapshot(spark, root)
    return merge_totals_history(None, stamped_totals(s.datasets, s.usable_instances))


def run_search_datasets_by_name(spark: SparkSession, root: str) -> DataFrame:
    s = Snapshot(spark, root)
    return search_datasets_by_name(s.datasets, s.usable_instances)


def run_recently_updated_datasets(spark: SparkSession, root: str) -> DataFrame:
    s = Snapshot(spark, root)
    return recently_updated_datasets(s.datasets, s.usable_instances)


def run_newest_datasets_per_instance(spark: SparkSession, root: str) -> DataFrame:
    s = Snapshot(spark, root)
    return newest_datasets_per_instance(s.datasets, s.usable_instances)


def run_datasets_by_keywords(spark: SparkSession, root: str) -> DataFrame:
    s = Snapshot(spark, root)
    return datasets_by_keywords(s.datasets, s.usable_instances)


def run_unowned_datasets(spark: SparkSession, root: str) -> DataFrame:
    s = Snapshot(spark, root)
    return unowned_datasets(s.datasets, s.users, s.usable_instances)


def run_dataset_card_counts(spark: SparkSession, root: str) -> DataFrame:
    s = Snapshot(spark, root)
    return dataset_card_counts(s.datasets, s.cards)


def run_card_usage(spark: SparkSession, root: str) -> DataFrame:
    s = Snapshot(spark, root)
    return card_usage(s.cards, s.datasets, s.users, s.usable_instances)


def run_cards_never_viewed(spark: SparkSession, root: str) -> DataFrame:
    s = Snapshot(spark, root)
    return cards_never_viewed(s.cards, s.users, s.usable_instances)


def run_unmigrated_hosts(spark: SparkSession, root: str) -> DataFrame:
    return unmigrated_hosts(Snapshot(spark, root).instances)


def run_dataset_freshness_by_instance(spark: SparkSession, root: str) -> DataFrame:
    s = Snapshot(spark, root)
    return dataset_freshness_by_instance(s.datasets, s.usable_instances)


def run_cards_without_active_creator(spark: SparkSession, root: str) -> DataFrame:
    s = Snapshot(spark, root)
    return cards_without_active_creator(s.cards, s.users, s.usable_instances)


def run_unprotected_member_datasets(spark: SparkSession, root: str) -> DataFrame:
    s = Snapshot(spark, root)
    return unprotected_member_datasets(s.datasets, s.policies, s.usable_instances)


def run_quarantine_unusable_rows(spark: SparkSession, root: str) -> DataFrame:
    s = Snapshot(spark, root)
    return quarantine_counts({t: s.table(t) for t in QUARANTINED_TABLES}, s.instances)


def instance_asset_summary(snap: Snapshot, as_of: datetime | str | None = None) -> DataFrame:
    """One overview row per usable instance: dataset, flow, card, user and policy counts."""
    from fleetscope.functions.columns import visible
    from fleetscope.operators.relational import count_per_instance
    from fleetscope.reports.dataflows import stale_dataflows

    usable = snap.usable_instances
    datasets = snap.datasets
    parts = [
        count_per_instance(datasets, usable, "datasets"),
        count_per_instance(datasets, usable, "empty_datasets", F.col("rowCount") == 0),
        count_per_instance(external_datasets(datasets, usable), usable, "external_datasets"),
        count_per_instance(snap.dataflows.select("instance_id", "databaseId").distinct(), usable,
                           "dataflows"),
        count_per_instance(stale_dataflows(snap.dataflows, snap.dataflow_details, usable, as_of), usable,
                           "stale_dataflows"),
        count_per_instance(snap.cards, usable, "cards"),
        count_per_instance(snap.users, usable, "visible_users", visible()),
        count_per_instance(snap.policies, usable, "policies"),
    ]
    summary = usable.select("instance_id", "client")
    for part in parts:
        summary = summary.join(part, "instance_id")
    return summary


def run_instance_asset_summary(spark: SparkSession, root: str) -> DataFrame:
    return instance_asset_summary(Snapshot(spark, root))


# --- the same results in SQL, used to test the jobs above --------------------------------

_USABLE = "JOIN instances i ON i.instance_id = d.instance_id AND i.fetch_ok"
_OWNER = ("coalesce(d.owner.id, '') AS owner_id, coalesce(d.owner.name, '') AS owner_name, "
          "coalesce(d.owner.type, '') AS owner_type")

EMPTY_DATASETS_SQL = f"""
SELECT d.id, d.name AS datasetName, {_OWNER}, d.rowCount, i.client, d.instance_id,
       epoch_ms(d.lastUpdated) AS lastUpdated
FROM datasets d {_USABLE}
WHERE d.rowCount = 0
"""

EXTERNAL_DATASETS_SQL = f"""
SELECT d.id, d.name AS datasetName, d.dataProviderType, d.transportType, {_OWNER}, d.rowCount,
       i.client, d.instance_id, epoch_ms(d.lastUpdated) AS lastUpdated
FROM datasets d {_USABLE}
WHERE d.provider_name IS NULL OR d.provider_name NOT IN
      ('API', 'DataFlow', 'UsageStats', 'Google BigQuery Service', 'MySQL', 'MySQL SSH')
"""

BUFFERED_DATASET_SIZES_SQL = f"""
SELECT d.instance_id, d.name, d.rowCount, d.columnCount, d.id
FROM datasets d {_USABLE}
WHERE contains(lower(d.name), 'buffered') AND d.name <> ''
"""

WAREHOUSE_TOTALS_SQL = """
SELECT i.instance_id, i.client, count(d.id) AS dataSetCount,
       coalesce(sum(coalesce(d.rowCount, 0)), 0)::BIGINT AS dataSetRowCount
FROM instances i LEFT JOIN datasets d ON d.instance_id = i.instance_id
WHERE i.fetch_ok
GROUP BY i.instance_id, i.client
"""

WAREHOUSE_TOTALS_HISTORY_SQL = f"""
SELECT TIMESTAMP '2024-01-31 00:00:00' AS as_of, * FROM ({WAREHOUSE_TOTALS_SQL})
"""

SEARCH_DATASETS_BY_NAME_SQL = f"""
SELECT d.instance_id, d.id, d.name, epoch_ms(d.lastUpdated) AS lastUpdated
FROM datasets d {_USABLE}
WHERE contains(lower(d.name), lower('Members [M][1]'))
"""

RECENTLY_UPDATED_DATASETS_SQL = f"""
SELECT d.instance_id, d.id, d.name, epoch_ms(d.lastUpdated) AS lastUpdated
FROM datasets d {_USABLE}
WHERE d.lastUpdated BETWEEN 1706659200000 - 86400000 AND 1706659200000
"""

NEWEST_DATASETS_PER_INSTANCE_SQL = f"""
SELECT * FROM (
  SELECT d.instance_id,
         CAST(row_number() OVER (PARTITION BY d.instance_id ORDER BY d.create_date DESC, d.id)
              AS INTEGER) AS position,
         d.id, d.name, epoch_ms(d.create_date) AS create_date
  FROM datasets d {_USABLE})
WHERE position <= 30
"""

DATASETS_BY_KEYWORDS_SQL = f"""
SELECT d.instance_id, d.id, d.name
FROM datasets d {_USABLE}
WHERE contains(lower(d.name), 'members') AND contains(lower(d.name), '[m][1]')
  AND NOT contains(lower(d.name), 'backup')
"""

UNOWNED_DATASETS_SQL = f"""
SELECT d.instance_id, d.id, d.name, d.owner.id AS owner_id,
       CASE WHEN d.owner IS NULL OR d.owner.id IS NULL OR d.owner.id = '' THEN 'no_owner'
            ELSE 'unknown_user' END AS reason
FROM datasets d {_USABLE}
WHERE d.owner IS NULL OR d.owner.id IS NULL OR d.owner.id = ''
   OR (d.owner.type = 'USER' AND NOT EXISTS (
        SELECT 1 FROM users u WHERE u.instance_id = d.instance_id
          AND CAST(u.id AS VARCHAR) = d.owner.id))
"""

DATASET_CARD_COUNTS_SQL = """
WITH srcs AS (
  SELECT DISTINCT c.instance_id, c.id AS card_id, s.dataSourceId AS dataset_id
  FROM cards c, unnest(c.datasources) AS t(s)
  WHERE s.dataSourceId IS NOT NULL),
used AS (SELECT instance_id, dataset_id, count(*) AS n FROM srcs GROUP BY ALL)
SELECT d.instance_id, d.id, d.card_count, coalesce(u.n, 0) AS cards_using,
       d.card_count = coalesce(u.n, 0) AS matches
FROM datasets d LEFT JOIN used u ON u.instance_id = d.instance_id AND u.dataset_id = d.id
"""

CARD_USAGE_SQL = """
WITH pairs AS (
  SELECT DISTINCT c.instance_id, c.id AS card_id, s.dataSourceId AS pair_dataset_id
  FROM cards c, unnest(c.datasources) AS t(s)
  JOIN datasets d ON d.instance_id = c.instance_id AND d.id = s.dataSourceId
  JOIN instances i ON i.instance_id = c.instance_id AND i.fetch_ok),
user_counts AS (SELECT instance_id, count(*) AS n FROM users GROUP BY instance_id)
SELECT coalesce(to_json(c.resourceAccess.userIds)::VARCHAR, '[]') AS access,
       c.id AS card_id, c.title AS card_title, make_timestamp(c.created * 1000000) AS created_at,
       u.displayName AS creator,
       CASE WHEN c.subscriptions IS NOT NULL THEN nullif(c.adminAllPages[1].parentPageId, 0) END
         AS dashboard_id,
       CASE WHEN c.subscriptions IS NULL THEN '' ELSE c.adminAllPages[1].parentPageTitle END
         AS dashboard_name,
       CASE WHEN c.subscriptions IS NULL THEN '' ELSE c.datasources[1].dataSourceId END AS dataset_id,
       CASE WHEN c.subscriptions IS NULL THEN '' ELSE fd.name END AS dataset_name,
       c.instance_id, c.owners,
       CASE WHEN c.subscriptions IS NOT NULL THEN nullif(c.adminAllPages[1].pageId, 0) END AS page_id,
       CASE WHEN c.subscriptions IS NULL THEN '' ELSE c.adminAllPages[1].title END AS page_name,
       coalesce(uc.n, 0) AS user_count, c.viewInfo.totalViewCount AS viewCount, p.pair_dataset_id
FROM pairs p
JOIN cards c ON c.instance_id = p.instance_id AND c.id = p.card_id
LEFT JOIN users u ON u.instance_id = c.instance_id AND u.id = c.creatorId
LEFT JOIN datasets fd ON fd.instance_id = c.instance_id AND fd.id = c.datasources[1].dataSourceId
LEFT JOIN user_counts uc ON uc.instance_id = c.instance_id
"""

CARDS_NEVER_VIEWED_SQL = """
SELECT c.instance_id, c.id AS card_id, c.title, make_timestamp(c.created * 1000000) AS created_at,
       u.displayName AS creator, CAST(coalesce(len(c.datasources), 0) AS INTEGER) AS sources
FROM cards c
JOIN instances i ON i.instance_id = c.instance_id AND i.fetch_ok
LEFT JOIN users u ON u.instance_id = c.instance_id AND u.id = c.creatorId
WHERE c.viewInfo.totalViewCount = 0
"""

UNMIGRATED_HOSTS_SQL = """
SELECT DISTINCT host_name, host_region AS region FROM instances WHERE NOT migrated
"""

QUARANTINE_UNUSABLE_ROWS_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, x.instance_id,
       CASE WHEN bool_or(i.instance_id IS NOT NULL) THEN 'fetch_failed' ELSE 'unknown_instance' END
         AS reason, count(*) AS rows
FROM {t} x LEFT JOIN instances i ON i.instance_id = x.instance_id
WHERE i.fetch_ok IS NOT TRUE GROUP BY x.instance_id
""" for t in QUARANTINED_TABLES)

INSTANCE_ASSET_SUMMARY_SQL = f"""
WITH usable AS (SELECT instance_id, client FROM instances WHERE fetch_ok),
ds AS (SELECT instance_id, count(*) AS n, count(*) FILTER (WHERE rowCount = 0) AS e
       FROM datasets GROUP BY ALL),
ext AS (SELECT instance_id, count(*) AS n FROM ({EXTERNAL_DATASETS_SQL}) GROUP BY ALL),
df AS (SELECT instance_id, count(DISTINCT databaseId) AS n FROM dataflows GROUP BY ALL),
latest AS (SELECT * FROM dataflows QUALIFY row_number() OVER (
             PARTITION BY instance_id, databaseId ORDER BY fetched_at DESC) = 1),
stale AS (SELECT instance_id, count(*) AS n FROM latest
          WHERE coalesce(dataFlowType NOT IN ('REDSHIFT', 'ADR'), true)
            AND last_run_date < 1706659200000 - 3 * 86400000 GROUP BY ALL),
cd AS (SELECT instance_id, count(*) AS n FROM cards GROUP BY ALL),
vu AS (SELECT instance_id, count(*) AS n FROM users
       WHERE deleted IS NOT TRUE AND support IS NOT TRUE GROUP BY ALL),
po AS (SELECT instance_id, count(*) AS n FROM policies GROUP BY ALL)
SELECT u.instance_id, u.client, coalesce(ds.n, 0) AS datasets, coalesce(ds.e, 0) AS empty_datasets,
       coalesce(ext.n, 0) AS external_datasets, coalesce(df.n, 0) AS dataflows,
       coalesce(stale.n, 0) AS stale_dataflows, coalesce(cd.n, 0) AS cards,
       coalesce(vu.n, 0) AS visible_users, coalesce(po.n, 0) AS policies
FROM usable u
LEFT JOIN ds USING (instance_id) LEFT JOIN ext USING (instance_id) LEFT JOIN df USING (instance_id)
LEFT JOIN stale USING (instance_id) LEFT JOIN cd USING (instance_id)
LEFT JOIN vu USING (instance_id) LEFT JOIN po USING (instance_id)
"""

DATASET_FRESHNESS_BY_INSTANCE_SQL = """
WITH aged AS (SELECT instance_id, lastUpdated, 1706659200000 - lastUpdated AS age FROM datasets),
counts AS (
  SELECT instance_id, count(*) AS n,
         count(*) FILTER (WHERE age BETWEEN 0 AND 86400000) AS d1,
         count(*) FILTER (WHERE age BETWEEN 0 AND 604800000) AS d7,
         count(*) FILTER (WHERE age BETWEEN 0 AND 2592000000) AS d30,
         count(*) FILTER (WHERE age > 7776000000) AS old, max(lastUpdated) AS latest
  FROM aged GROUP BY instance_id)
SELECT i.instance_id, i.client, coalesce(c.n, 0) AS datasets, coalesce(c.d1, 0) AS updated_1d,
       coalesce(c.d7, 0) AS updated_7d, coalesce(c.d30, 0) AS updated_30d,
       coalesce(c.old, 0) AS stale_90d, epoch_ms(c.latest) AS last_update
FROM instances i LEFT JOIN counts c ON c.instance_id = i.instance_id
WHERE i.fetch_ok
"""

CARDS_WITHOUT_ACTIVE_CREATOR_SQL = """
SELECT c.instance_id, c.id AS card_id, c.title, c.creatorId, c.viewInfo.totalViewCount AS views,
       CASE WHEN u.id IS NULL THEN 'unknown_creator' WHEN u.deleted THEN 'deleted_creator'
            ELSE 'support_creator' END AS reason
FROM cards c
JOIN instances i ON i.instance_id = c.instance_id AND i.fetch_ok
LEFT JOIN users u ON u.instance_id = c.instance_id AND u.id = c.creatorId
WHERE u.id IS NULL OR u.deleted OR u.support
"""

UNPROTECTED_MEMBER_DATASETS_SQL = """
SELECT d.instance_id, i.client, d.id, d.name, d.rowCount, epoch_ms(d.lastUpdated) AS lastUpdated
FROM datasets d JOIN instances i ON i.instance_id = d.instance_id AND i.fetch_ok
WHERE contains(lower(d.name), lower('Members [M][1]'))
  AND NOT EXISTS (SELECT 1 FROM policies p WHERE p.instance_id = d.instance_id AND p.dataset_id = d.id)
"""

DUPLICATE_DATASET_NAMES_SQL = """
WITH named AS (
  SELECT d.*, i.client, lower(trim(d.name)) AS name_key
  FROM datasets d JOIN instances i ON i.instance_id = d.instance_id AND i.fetch_ok
  WHERE d.name IS NOT NULL),
repeated AS (
  SELECT instance_id, name_key, count(*) AS copies FROM named GROUP BY ALL HAVING count(*) > 1)
SELECT n.instance_id, n.client, n.name_key, n.id, n.name, r.copies, n.rowCount,
       epoch_ms(n.lastUpdated) AS lastUpdated
FROM named n JOIN repeated r USING (instance_id, name_key)
"""
