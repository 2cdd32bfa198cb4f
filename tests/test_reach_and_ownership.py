"""Ownership, placement and policy reach against SQL, and on small rows made up for the test."""

import pytest

from fleetscope.reports import dataflows as D
from fleetscope.reports import ownership as O
from fleetscope.reports import placement as P
from fleetscope.reports import policy_reach as R
from fleetscope.schemas import CARDS, DATAFLOW_DETAILS, EXECUTIONS
from tests.oracle import assert_same, rows_of_spark

QUERIES = [
    (O, "run_user_removal_handover", O.USER_REMOVAL_HANDOVER_SQL),
    (O, "run_card_owner_orphans", O.CARD_OWNER_ORPHANS_SQL),
    (P, "run_dashboard_usage", P.DASHBOARD_USAGE_SQL),
    (P, "run_reports_behind_failed_flows", P.REPORTS_BEHIND_FAILED_FLOWS_SQL),
    (R, "run_group_policy_reach", R.GROUP_POLICY_REACH_SQL),
    (R, "run_card_viewers_without_policy", R.CARD_VIEWERS_WITHOUT_POLICY_SQL),
    (D, "run_standard_flow_coverage", D.STANDARD_FLOW_COVERAGE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("mod,job,sql", QUERIES, ids=[q[1][4:] for q in QUERIES])
def test_matches_sql(spark, data_dir, mod, job, sql, folder):
    assert assert_same(getattr(mod, job)(spark, f"{data_dir}/{folder}"), f"{data_dir}/{folder}", sql) > 0


def usable(spark):
    return spark.createDataFrame([("i",), ("j",)], "instance_id string")


def cards(spark, **columns):
    """One card per position of the given columns, in instance i."""
    rows = [dict(zip(columns, values), id=n, instance_id="i", title=f"card {n}") for n, values in enumerate(zip(*columns.values()))]
    return spark.createDataFrame([tuple(row.get(c) for c in CARDS.names) for row in rows], CARDS)


def test_owner_texts_of_all_kinds(spark):
    owners = ['[{"id":"1","type":"USER"}]', '[ {"type" : "USER", "x": {"id": 5}, "id" : 1 } , {"id":"1","type":"USER"}]',
              '[{"id":"9","type":"USER"},{"id":"1","type":"USER"},{"type":"USER"}]', '[{"id":"1","type":"USER"},{"id":"4","type":"GROUP"}]',
              '[{"id":"2","type":"USER"},{"id":"1","type":"USER"}]', '[]', None, '{"id":"1","type":"USER"}', 'oops', '[{"id":"1","type"', '["1"]',
              '[{"id":"01","type":"USER"}]', '[{"id":"3","type":"USER"}]']
    # user 1 is deleted, 2 is active, 3 is a support account; instance j has its own user 1
    users = spark.createDataFrame([(1, "i", True), (2, "i", None), (3, "i", False), (1, "j", False)], "id long, instance_id string, deleted boolean")
    found = O.card_owner_orphans(cards(spark, owners=owners), users, usable(spark))
    assert rows_of_spark(found.select("card_id", "unknown_owners", "deleted_owners")) == [(0, 0, 1), (1, 0, 2), (11, 1, 0), (2, 2, 1)]


def test_a_card_counts_once_for_each_dashboard(spark):
    page = lambda page, board, title="Sales": (page, "page", board, title)
    pages = [[page(1, 7), page(2, 7), page(2, 7, "Ads"), page(3, 8, None)], [page(1, 7)], [page(4, 0), page(5, None)], [], None, [page(None, 7)]]
    sources = [[("a", "A"), ("b", "B"), ("a", "A")], [("b", "B"), (None, "?")], [("c", "C")], [], [], None]
    views = [(10,), (5,), (1,), (1,), (1,), None]
    found = P.dashboard_usage(cards(spark, adminAllPages=pages, datasources=sources, viewInfo=views, subscriptions=["[]"] * 6), usable(spark))
    assert rows_of_spark(found) == [("i", 7, "Ads", 2, 3, 2, 15), ("i", 8, None, 1, 1, 2, 10)]


def test_failures_are_followed_from_late_and_repeated_runs(spark):
    import datetime as dt
    at = lambda day: dt.datetime(2024, 1, day)
    runs = [(1, "i", 5, "success", False, 1000, at(1)), (2, "i", 5, "FAILED", True, 3000, at(2)),
            (3, "i", 5, "SUCCESS", None, 2000, at(5)),                       # arrived late, ended earlier
            (4, "i", 6, "FAILED", True, 1000, at(1)), (4, "i", 6, "SUCCESS", False, 1000, at(2)),   # the first copy counts
            (5, "i", 8, "FAILED", True, 1000, at(1)), (6, "i", 8, "SUCCESS", False, 1000, at(1)),   # a tie goes to the later id
            (7, "i", 9, None, None, 1000, at(1))]
    details = [(flow, "i", None, None, [("a", "A"), ("a", "A"), (None, "?")] if flow != 6 else [("b", "B")], None, None) for flow in (5, 6, 8, 9)]
    found = P.reports_behind_failed_flows(
        spark.createDataFrame(runs, EXECUTIONS), spark.createDataFrame(details, DATAFLOW_DETAILS),
        cards(spark, datasources=[[("x", ""), ("a", "")], [("b", ""), ("b", "")], [(None, "")]]), usable(spark))
    epoch = lambda seconds: dt.datetime(1970, 1, 1) + dt.timedelta(seconds=seconds)
    assert [(r[1], r[2], r[3], *(t and t.replace(tzinfo=None) for t in r[6:])) for r in rows_of_spark(found)] == [
        (5, "a", 0, epoch(3), epoch(2)), (6, "b", 1, epoch(1), None)]
