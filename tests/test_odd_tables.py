"""Every job with a SQL form, on the small tables with nulls, repeated rows and keys."""

import pytest

from tests import  test_plans
from tests.oracle import rows_of_spark, rows_of_sql


@pytest.fixture(scope="module")
def odd(data_dir):
    return f"{data_dir}/odd"


@pytest.mark.parametrize("mod,job,sql", test_plans.QUERIES, ids=[q[1][4:] for q in test_plans.QUERIES])
def test_plans_match_sql_on_odd_tables(spark, odd, mod, job, sql):
    df = getattr(mod, job)(spark, odd)
    got = test_plans._parsed(rows_of_spark(df), df.columns)
    assert got == test_plans._parsed(rows_of_sql(odd, sql), df.columns)
