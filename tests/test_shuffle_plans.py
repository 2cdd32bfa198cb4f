"""The reports with every join planned as a shuffle join and skew splitting forced.

At test scale the planner broadcasts almost every join; on a large fleet the same jobs run
as sort-merge joins whose skewed partitions AQE splits.  This runs the SQL comparisons in
that configuration.
"""

import pytest

from tests import test_assets, test_plans
from tests.oracle import rows_of_spark, rows_of_sql

SHUFFLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1KB",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1KB",
    "spark.sql.shuffle.partitions": "16",
}


@pytest.fixture()
def shuffled(spark):
    before = {k: spark.conf.get(k, None) for k in SHUFFLE_CONF}
    for k, v in SHUFFLE_CONF.items():
        spark.conf.set(k, v)
    yield spark
    for k, v in before.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


@pytest.mark.parametrize("mod,job,sql", test_plans.QUERIES, ids=[q[1][4:] for q in test_plans.QUERIES])
def test_plans_match_sql_with_shuffle_joins(shuffled, small, mod, job, sql):
    df = getattr(mod, job)(shuffled, small)
    got = test_plans._parsed(rows_of_spark(df), df.columns)
    assert got == test_plans._parsed(rows_of_sql(small, sql), df.columns)


def test_joins_are_not_broadcast(shuffled, small, capsys):
    test_assets.A.run_card_usage(shuffled, small).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
