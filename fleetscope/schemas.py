"""Declared schemas of the snapshot tables.

Snapshots are never read with schema inference: a declared schema keeps `instance_id`
a string, keeps nested JSON documents as text and makes a missing column an error
rather than a silent type change.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, B, I = T.StringType(), T.LongType(), T.BooleanType(), T.IntegerType()
TS = T.TimestampType()


def _struct(*fields: tuple) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


ROLE = _struct(("id", L), ("name", S))
OWNER = _struct(("id", S), ("name", S), ("type", S))
DATA_SOURCE = _struct(("dataSourceId", S), ("dataSourceName", S))
INPUT = _struct(("executeFlowWhenUpdated", B))
LAST_EXECUTION = _struct(("lastUpdated", L), ("state", S), ("failed", B))
PAGE = _struct(("pageId", L), ("title", S), ("parentPageId", L), ("parentPageTitle", S))
PARAMETER = _struct(("name", S), ("type", S), ("value", S))

INSTANCES = _struct(
    ("instance_id", S), ("client", S), ("username", S), ("fetch_ok", B), ("host_name", S),
    ("host_region", S), ("migrated", B), ("org_prefix", S), ("publish_page_id", L),
    ("publish_card_id", L), ("roles", T.ArrayType(ROLE)),
)
DATASETS = _struct(
    ("id", S), ("instance_id", S), ("name", S), ("dataProviderType", S), ("provider_name", S),
    ("transportType", S), ("owner", OWNER), ("rowCount", L), ("columnCount", L),
    ("lastUpdated", L), ("create_date", L), ("card_count", L),
)
MEMBER_ROWS = _struct(
    ("dataset_id", S), ("instance_id", S), ("email", S), ("account_status", S),
    ("row_index", L), ("exported_at", TS),
)
USERS = _struct(
    ("id", L), ("instance_id", S), ("displayName", S), ("emailAddress", S), ("roleId", L),
    ("deleted", B), ("support", B), ("created", TS),
)
GROUP_MEMBERS = _struct(("group_id", L), ("instance_id", S), ("userId", L), ("groupName", S))
DATAFLOWS = _struct(
    ("databaseId", L), ("instance_id", S), ("name", S), ("dataFlowType", S), ("abandoned", B),
    ("paused", B), ("customer", S), ("inputCount", L), ("outputCount", L), ("runCount", L),
    ("ownedById", S), ("ownedByName", S), ("ownedByType", S), ("status", S), ("winnerText", S),
    ("lastModified", L), ("last_run_date", L), ("create_date", L), ("fetched_at", TS),
)
DATAFLOW_DETAILS = _struct(
    ("id", L), ("instance_id", S), ("name", S), ("inputs", T.ArrayType(INPUT)),
    ("outputs", T.ArrayType(DATA_SOURCE)), ("scheduleInfo", S), ("lastExecution", LAST_EXECUTION),
)
CARDS = _struct(
    ("id", L), ("instance_id", S), ("title", S), ("created", L), ("creatorId", L), ("owners", S),
    ("subscriptions", S), ("resourceAccess", _struct(("userIds", T.ArrayType(L)))),
    ("viewInfo", _struct(("totalViewCount", L))), ("adminAllPages", T.ArrayType(PAGE)),
    ("datasources", T.ArrayType(DATA_SOURCE)),
)
POLICIES = _struct(
    ("filterGroupId", L), ("instance_id", S), ("dataset_id", S), ("name", S),
    ("dataSourcePermissions", S), ("userIds", T.ArrayType(L)), ("groupIds", T.ArrayType(L)),
    ("parameters", T.ArrayType(PARAMETER)),
)
EXECUTIONS = _struct(
    ("execution_id", L), ("instance_id", S), ("dataflow_id", L), ("state", S), ("failed", B),
    ("lastUpdated", L), ("received_at", TS),
)
USER_REQUESTS = _struct(
    ("request_id", L), ("action", S), ("instance_id", S), ("displayName", S), ("email", S),
    ("group_id", L), ("role_id", L), ("requested_at", TS),
)
TEMPLATES = _struct(
    ("json_name", S), ("kind", S), ("report_id", S), ("source_instance_id", S), ("document", S),
)

TABLES: dict[str, T.StructType] = {
    "instances": INSTANCES,
    "datasets": DATASETS,
    "member_rows": MEMBER_ROWS,
    "users": USERS,
    "group_members": GROUP_MEMBERS,
    "dataflows": DATAFLOWS,
    "dataflow_details": DATAFLOW_DETAILS,
    "cards": CARDS,
    "policies": POLICIES,
    "executions": EXECUTIONS,
    "user_requests": USER_REQUESTS,
    "templates": TEMPLATES,
}

# Change plans share one shape so that a single executor can apply any of them.
PLAN_COLUMNS = ["instance_id", "action", "target_id", "payload", "status"]
