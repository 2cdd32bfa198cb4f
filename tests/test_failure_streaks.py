import random

import pytest
from pyspark.sql import functions as F

from fleetscope.reports import runs as R
from fleetscope.schemas import EXECUTIONS


def _brute_force(rows):
    """Streaks by walking each flow's runs in order (first arrival of each run)."""
    first = {}
    for r in sorted(rows, key=lambda r: r[6]):
        first.setdefault((r[1], r[0]), r)
    flows = {}
    for r in first.values():
        flows.setdefault((r[1], r[2]), []).append(r)
    out = {}
    for key, items in flows.items():
        items.sort(key=lambda r: (r[5], r[0]))
        longest = current = 0
        for r in items:
            current = current + 1 if r[4] is True else 0
            longest = max(longest, current)
        out[key] = (len(items), longest, current)
    return out


@pytest.mark.parametrize("seed,chunk", [(1, 1), (2, 5), (3, 50), (4, 1000), (5, 7)])
def test_streaks_equal_a_sequential_walk(spark, seed, chunk):
    # Runs below are generated for the test: several flows and instances, equal end times,
    # NULL flags, repeated deliveries and chunk sizes from 1 ms to the whole range.
    rng = random.Random(seed)
    rows, eid = [], 0
    from datetime import datetime, timedelta
    base = datetime(2024, 1, 1)
    for flow in range(6):
        for _ in range(rng.randint(1, 60)):
            eid += 1
            failed = rng.choice([True, True, False, None])
            row = (eid, f"i{flow % 2}", flow % 4, "S", failed, rng.randint(0, 200),
                   base + timedelta(seconds=eid))
            rows.append(row)
            if rng.random() < 0.1:
                rows.append(row[:6] + (row[6] + timedelta(minutes=1),))
    df = spark.createDataFrame(rows, EXECUTIONS)
    got = {(r.instance_id, r.dataflow_id): (r.runs, r.longest_streak, r.current_streak)
           for r in R.failure_streaks(df, chunk_ms=chunk).collect()}
    assert got == _brute_force(rows)


def test_streaks_on_the_feed(spark, medium):
    out = R.run_failure_streaks(spark, medium)
    assert out.where(F.col("current_streak") > F.col("longest_streak")).count() == 0
    assert out.count() == R.run_dataflow_failure_rates(spark, medium).count()
